"""Exported spreadsheet rows (arrays of cell text) normalised into ledger rows,
with the cleaning rules of the spreadsheet import."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerlens.plans.broadcast import small_side

SHEET_COLUMNS = ("user_id", "date", "revenue", "status", "last_activity_date", "support_ticket_text")


def rows_to_table(rows: DataFrame, key: str = "spreadsheet_id") -> DataFrame:
    """Bind each data row's cells to its sheet's header by position.

    Adds ``header`` and ``values`` (a map from header name to cell, with short
    rows padded with '' and surplus cells dropped). Copies of a row (same sheet
    and row number) are kept once. Headers (one per sheet) are the small side of
    the join.
    """
    rows = rows.dropDuplicates([key, "row_number"])
    header = small_side(rows.filter(F.col("row_number") == 1)
                            .select(key, F.transform("cells", lambda c: F.trim(c)).alias("header")))
    data = rows.filter(F.col("row_number") > 1).join(header, key)
    padded = F.transform("header", lambda _, i: F.coalesce(F.get(F.col("cells"), i), F.lit("")))
    return data.withColumn("values", padded)


def cell(name: str) -> Column:
    """The bound cell under header ``name`` (the first such column), null if absent."""
    pos = F.array_position(F.col("header"), F.lit(name)).cast("int")
    return F.when(pos > 0, F.try_element_at(F.col("values"), F.greatest(pos, F.lit(1))))


def _leading_date(c: Column) -> Column:
    iso = F.regexp_extract(c, r"^(\d{4}-\d{2}-\d{2})", 1)
    dotted = F.regexp_extract(c, r"^(\d{2}\.\d{2}\.\d{4})", 1)
    return F.coalesce(F.try_to_date(F.nullif(iso, F.lit("")), "yyyy-MM-dd"),
                      F.try_to_date(F.nullif(dotted, F.lit("")), "dd.MM.yyyy"))


def normalize_sheet(table: DataFrame) -> DataFrame:
    """Ledger rows from bound sheet rows: quote-free ids, dates cut to the day,
    revenue as a plain number or 0, and a two-valued status."""
    def has(name: str) -> Column:
        return F.array_contains(F.col("header"), F.lit(name))

    uid = F.regexp_replace(F.coalesce(cell("user_id"), F.lit("")), "['\"]", "")
    date = _leading_date(cell("date"))
    revenue_text = F.trim(F.coalesce(cell("revenue"), F.lit("")))
    revenue = F.when(revenue_text.rlike(r"^[+-]?(\d+\.?\d*|\.\d+)$"),
                     revenue_text.try_cast("decimal(18,2)"))
    status = F.lower(F.regexp_replace(F.coalesce(cell("status"), F.lit("")), r"^\s+|\s+$", ""))
    return table.select(
        "spreadsheet_id", "row_number", "tenant_id",
        F.nullif(uid, F.lit("")).alias("user_id"), date.alias("date"),
        F.coalesce(revenue, F.lit(0).cast("decimal(18,2)")).alias("revenue"),
        F.when(status.isin("active", "true", "1"), "active").otherwise("churned").alias("status"),
        F.when(has("last_activity_date"), _leading_date(cell("last_activity_date"))).otherwise(date)
        .alias("last_activity_date"),
        F.when(has("support_ticket_text"), cell("support_ticket_text")).otherwise(F.lit(""))
        .alias("support_ticket_text"))
