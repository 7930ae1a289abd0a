"""Column-expression helpers shared by the operators (all JVM-side built-ins)."""

from ledgerlens.functions.columns import (
    as_double, guarded_pct, guarded_ratio, month_index, month_start, money_sum,
)
