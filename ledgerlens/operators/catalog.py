"""The metric catalogue applied to results: names and units, per-tenant
selection, dashboard cards and the shared-metric marketplace."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlens.functions.registry import METRIC_IDS, PLACEHOLDER_VALUES, VERTICALS, registry_frame
from ledgerlens.plans.broadcast import small_side


def describe_metrics(values: DataFrame, category: str | None = None) -> DataFrame:
    """Attach registry name, category, icon and unit to metric
    rows (keyed by ``metric_id``), optionally keeping one category.

    The registry is a fixed 67-row table, so it is always broadcast.
    """
    reg = registry_frame(values.sparkSession).drop("position")
    out = values.join(F.broadcast(reg), "metric_id", "left")
    return out if category is None else out.filter(F.col("category") == category)


def metric_categories(spark: SparkSession) -> DataFrame:
    """The registry's categories, sorted."""
    return registry_frame(spark).select("category").distinct().orderBy("category")


def tenant_metric_selection(accounts: DataFrame) -> DataFrame:
    """Registry metrics each tenant's dashboard shows.

    A known vertical allows every registry metric; any other (or no) vertical
    allows none. An empty selection shows all; otherwise the selected ids that
    exactly equal a registry id are shown, each once.
    """
    ids = F.array(*[F.lit(m) for m in METRIC_IDS])
    known = accounts.filter(F.col("vertical").isin(*VERTICALS))
    chosen = F.when(F.size(F.coalesce("selected_metrics", F.array())) == 0, ids) \
              .otherwise(F.array_intersect(F.col("selected_metrics"), ids))
    return known.select("tenant_id", F.explode(F.array_distinct(chosen)).alias("metric_id"))


def select_metrics(values: DataFrame, accounts: DataFrame) -> DataFrame:
    """Keep each tenant's metric rows that its dashboard shows (its vertical
    and selection allow); the selection is a small per-tenant table."""
    return values.join(tenant_metric_selection(accounts), ["tenant_id", "metric_id"], "left_semi")


def _fmt(value: Column, digits: int) -> Column:
    """Fixed-point text with round-half-even, matching the dashboard's formatting."""
    return F.format_string(f"%.{digits}f", F.bround(value, digits))


def metric_cards(values: DataFrame, deltas: DataFrame, by: Sequence[str] = ("tenant_id",)) -> DataFrame:
    """Dashboard cards: value, delta (0 if none), direction and display text.

    ``%`` metrics show one decimal and a percent sign, ``$`` metrics a dollar
    sign and two decimals, the rest one decimal and their unit. The ``arpu``
    delta belongs to ``average_revenue_per_user``. A placeholder metric that nothing
    measures shows a dash.
    """
    d = deltas.select(*by, F.when(F.col("metric_id") == "arpu", F.lit("average_revenue_per_user"))
                      .otherwise(F.col("metric_id")).alias("metric_id"), "delta_pct")
    cards = describe_metrics(values).join(d, [*by, "metric_id"], "left")
    delta = F.coalesce(F.col("delta_pct"), F.lit(0.0))
    v = F.coalesce(F.col("value"), F.lit(0.0))
    missing = F.col("value").isNull() & F.col("metric_id").isin(*PLACEHOLDER_VALUES)
    shown = (F.when(missing, "—").when(F.col("unit") == "%", F.concat(_fmt(v, 1), F.lit("%")))
              .when(F.col("unit") == "$", F.concat(F.lit("$"), _fmt(v, 2)))
              .otherwise(F.trim(F.concat(_fmt(v, 1), F.lit(" "), F.coalesce(F.col("unit"), F.lit(""))))))
    direction = F.when(delta > 0, "up").when(delta < 0, "down").otherwise("flat")
    delta_text = (F.when(delta > 0, F.concat(F.lit("+"), _fmt(delta, 1), F.lit("%")))
                   .when(delta < 0, F.concat(_fmt(delta, 1), F.lit("%"))).otherwise(F.lit("—")))
    return cards.select(*by, *[c for c in ("position",) if c in cards.columns], "metric_id", "name",
                        "category", "icon", "unit", "value", "basis", delta.alias("delta_pct"),
                        direction.alias("direction"), shown.alias("display_value"),
                        delta_text.alias("display_delta"))


def custom_metric_cards(snapshots: DataFrame, by: Sequence[str] = ("tenant_id",)) -> DataFrame:
    """A card for each custom metric of a snapshot, like those of ``metric_cards``. Custom metrics have no unit
    and no change to an earlier month; one that can't be computed shows a dash."""
    rows = snapshots.select(*by, F.inline("custom_metrics"))
    return rows.select(*by, F.col("metric_key").alias("metric_id"), "name", F.lit("custom").alias("category"),
                       F.lit("").alias("icon"), F.lit("").alias("unit"), "value",
                       F.when(F.col("value").isNull(), "unavailable").otherwise("measured").alias("basis"),
                       F.lit(0.0).alias("delta_pct"), F.lit("flat").alias("direction"),
                       F.coalesce(_fmt(F.col("value"), 1), F.lit("—")).alias("display_value"), F.lit("—").alias("display_delta"))


def shared_metric_listing(accounts: DataFrame) -> DataFrame:
    """For every viewer tenant, other tenants' public specs, flagged where the
    viewer already has a spec of exactly that name.

    The output is, by definition, viewers times listed specs. The listed specs
    (public ones only) are the small side: broadcast after a size check and
    matched to every viewer but their owner.
    """
    specs = accounts.select(F.col("tenant_id").alias("owner_tenant_id"),
                            F.explode("custom_metrics").alias("s"))
    listed = specs.filter(F.coalesce(F.col("s.is_public"), F.lit(False))).select(
        "owner_tenant_id", F.col("s.id").alias("spec_id"), F.col("s.name").alias("name"),
        F.col("s.aggregation").alias("aggregation"))
    viewers = accounts.select(F.col("tenant_id").alias("viewer_tenant_id"))
    owned = (specs.filter(F.col("s.name").isNotNull())
                  .select(F.col("owner_tenant_id").alias("viewer_tenant_id"), F.col("s.name").alias("name"))
                  .distinct().withColumn("installed", F.lit(True)))
    pairs = viewers.join(small_side(listed), F.col("viewer_tenant_id") != F.col("owner_tenant_id"))
    return (pairs.join(owned, ["viewer_tenant_id", "name"], "left")
                 .select("viewer_tenant_id", "owner_tenant_id", "spec_id", "name", "aggregation",
                         F.coalesce("installed", F.lit(False)).alias("installed")))
