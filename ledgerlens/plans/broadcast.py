"""Size-checked broadcast of small derived tables."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# A derived table is broadcast only when it has at most this many rows; beyond
# it the join falls back to a shuffle join chosen by the optimizer.
DEFAULT_BROADCAST_ROWS = 200_000


def fetch_bounded(df: DataFrame, max_rows: int = DEFAULT_BROADCAST_ROWS):
    """The rows of ``df`` as a pandas frame if there are at most ``max_rows``, else None."""
    pdf = df.limit(max_rows + 1).toPandas()
    return None if len(pdf) > max_rows else pdf


def bounded_local(df: DataFrame, max_rows: int = DEFAULT_BROADCAST_ROWS) -> tuple[DataFrame, int | None]:
    """Compute a derived table once, if it has at most ``max_rows`` rows.

    One job reads at most ``max_rows + 1`` rows (through Arrow). A table within
    the bound comes back as a local relation with its row count, so later plans
    neither recompute nor cache it; a larger one comes back unchanged (lazy)
    with ``None``.
    """
    pdf = fetch_bounded(df, max_rows)
    if pdf is None:
        return df, None
    return df.sparkSession.createDataFrame(pdf, schema=df.schema), len(pdf)


def broadcast_if(df: DataFrame, rows: int | None, max_rows: int = DEFAULT_BROADCAST_ROWS) -> DataFrame:
    """Hint a broadcast when ``rows`` (a proven upper bound of ``df``'s size) is small."""
    return F.broadcast(df) if rows is not None and rows <= max_rows else df


def small_side(df: DataFrame, max_rows: int = DEFAULT_BROADCAST_ROWS) -> DataFrame:
    """A derived table broadcast if it is proven small, else left to the optimizer."""
    local, n = bounded_local(df, max_rows)
    return broadcast_if(local, n, max_rows)
