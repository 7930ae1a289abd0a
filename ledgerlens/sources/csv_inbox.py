"""Uploaded CSV files (one file body per row) conformed into ledger rows.

Parsing stays inside Spark: each body is split into records at line breaks
outside quotes, every record into any number of cells (double quotes quote
fields, doubled quotes stand for one), and cells are bound to ledger columns by
the file's own header, so column order does not matter.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

REQUIRED = ("user_id", "date", "revenue", "status")
CSV_COLUMNS = ("user_id", "date", "revenue", "status", "last_activity_date", "support_ticket_text",
               "visitors", "payment_status", "plan_type", "region")
# Cell texts that mean "no value".
NULL_TOKENS = ("", "NA", "N/A", "NaN", "null", "None")
# Every column a ledger may have, and how its text is read.
LEDGER_COLUMNS = {
    **dict.fromkeys(("row_id", "upload_id", "user_id", "visitors", "returns", "carts_started", "carts_completed"), "integer"),
    **dict.fromkeys(("date", "last_activity_date"), "date"),
    **dict.fromkeys(("revenue", "interest_income", "interest_expense", "cogs", "avg_inventory", "staff_count"), "decimal"),
    "is_fraud": "boolean",
}
ALL_COLUMNS = (*LEDGER_COLUMNS, "status", "support_ticket_text", "payment_status", "plan_type", "acquisition_channel",
               "region", "category", "product_name")
# A record: characters up to a line break that is not inside quotes. A quote opens a cell only at
# the cell's start; elsewhere, as in a 5" pipe, it is a character like any other. A cell: what follows a comma.
_RECORD = r'(?:[^"\r\n]++|(?<![^,\r\n])"(?:[^"]++|"")*+"|")++'
_CELL = r',("(?:[^"]++|"")*+"[^,]*+|[^,]*+)'

OUTPUT_SCHEMA = ("file_id bigint, line_number int, tenant_id string, user_id bigint, date date, "
                 "revenue decimal(18,2), status string, last_activity_date date, "
                 "support_ticket_text string, visitors bigint, payment_status string, "
                 "plan_type string, region string")

def _integer(c: Column) -> Column:
    return F.when(c.rlike(r"^[+-]?\d{1,18}$"), c.cast("bigint"))


def _iso_date(c: Column) -> Column:
    """``yyyy-MM-dd``, optionally followed by a time that is dropped; else null."""
    day = F.regexp_extract(c, r"^(\d{4}-\d{2}-\d{2})(?:[ T]\d{2}:\d{2}(?::\d{2}(?:\.\d+)?)?)?$", 1)
    return F.try_to_date(F.nullif(day, F.lit("")), "yyyy-MM-dd")


def _decimal(c: Column) -> Column:
    """A plain decimal number; null for anything else and for amounts too large for the ledger."""
    return F.when(c.rlike(r"^[+-]?(\d+\.?\d*|\.\d+)$"), c.try_cast("decimal(18,2)"))


def header_cell(name: str) -> Column:
    """The cell under header ``name`` (columns ``header`` and ``cells``), with
    the no-value tokens turned into null."""
    pos = F.array_position(F.col("header"), F.lit(name)).cast("int")
    raw = F.when(pos > 0, F.try_element_at(F.col("cells"), F.greatest(pos, F.lit(1))))
    return F.when(~raw.isin(*NULL_TOKENS), raw)


def typed(name: str, text: Column) -> Column:
    """The text of ledger column ``name`` as its type: integer ids and counts, ISO
    dates (a trailing time is dropped), decimal amounts, other text as is."""
    readers = {"integer": _integer, "date": _iso_date, "decimal": _decimal,
               "boolean": lambda c: c.try_cast("boolean")}
    return readers.get(LEDGER_COLUMNS.get(name, ""), lambda c: c)(text)


def conform_cells(columns: Sequence[str] = CSV_COLUMNS) -> list[Column]:
    """Typed ledger columns from cell text bound by header name."""
    return [typed(name, header_cell(name)).alias(name) for name in columns]


def cells_of(record: Column) -> Column:
    """The cells of one CSV record, quotes resolved."""
    raw = F.regexp_extract_all(F.concat(F.lit(","), record), F.lit(_CELL), F.lit(1))
    quoted = lambda c: F.length(c).between(2, 1 << 30) & F.startswith(c, F.lit('"')) & F.endswith(c, F.lit('"'))
    return F.transform(raw, lambda c: F.when(quoted(c), F.replace(
        F.substring(c, F.lit(2), F.length(c) - 2), F.lit('""'), F.lit('"'))).otherwise(c))


def split_files(raw_files: DataFrame) -> DataFrame:
    """One row per non-empty data record: ``file_id``, ``tenant_id``, ``path``,
    ``line_number`` (from 1), the file's ``header`` and the record's ``cells``.
    A file without data records gives one row with a null ``line_number``."""
    body = F.regexp_replace(F.col("body"), "^\ufeff", "")
    records = raw_files.select("file_id", "tenant_id", "path",
                               F.regexp_extract_all(body, F.lit(_RECORD), F.lit(0)).alias("records"))
    headed = records.select("file_id", "tenant_id", "path", F.transform(
        cells_of(F.coalesce(F.get("records", F.lit(0)), F.lit(""))), lambda c: F.trim(c)).alias("header"),
        F.slice("records", 2, 1 << 30).alias("records"))
    return headed.select("file_id", "tenant_id", "path", "header", F.posexplode_outer("records").alias("at", "record")).select(
        "file_id", "tenant_id", "path", "header", (F.col("at") + 1).alias("line_number"), cells_of(F.col("record")).alias("cells"))


def read_inbox(raw_files: DataFrame, columns: Sequence[str] = CSV_COLUMNS,
               keep: Sequence[str] = ()) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Conform an inbox of CSV files. ``keep`` names further columns of each line, such as its ``path``.

    Returns ``(rows, rejected, quarantined)``: conformed ledger rows of accepted
    files; rejected files with a reason (not ``.csv``, or a required column
    missing from the header); and data lines of accepted files lacking a
    customer id or date.
    """
    is_csv = F.lower(F.col("path")).endswith(".csv")
    missing = F.filter(F.array(*[F.lit(c) for c in REQUIRED]), lambda c: ~F.array_contains(F.col("header"), c))
    records = split_files(raw_files.filter(is_csv)).withColumn("missing", missing)
    rejected_header = records.filter((F.size("missing") > 0) & (F.coalesce("line_number", F.lit(1)) == 1)).select(
        "file_id", F.concat(F.lit("missing column: "), F.array_join("missing", ", ")).alias("reason"))
    data = records.filter((F.size("missing") == 0) & F.col("line_number").isNotNull())

    conformed = data.select("file_id", "line_number", "tenant_id", *keep, *conform_cells(columns))
    good = F.col("user_id").isNotNull() & F.col("date").isNotNull()
    rows = conformed.filter(good)
    quarantined = conformed.filter(~good).select(
        "file_id", "line_number", "tenant_id",
        F.when(F.col("user_id").isNull(), F.lit("missing user_id")).otherwise(F.lit("missing date"))
        .alias("reason"))
    not_csv = raw_files.filter(~is_csv).select("file_id", F.lit("not a .csv file").alias("reason"))
    rejected = not_csv.unionByName(rejected_header)
    return rows, rejected, quarantined


def files_as_inbox(files: DataFrame) -> DataFrame:
    """Rows of whole files (``path``, ``body``) shaped like the inbox table: a
    stable ``file_id`` from the path and the tenant from a ``tenant_id=<t>/`` folder."""
    return files.select(F.xxhash64("path").alias("file_id"),
                        F.regexp_extract("path", r"tenant_id=([^/]+)/", 1).alias("tenant_id"),
                        "path", "body")


def read_ledger_csv(spark, path: str) -> DataFrame:
    """Ledger rows of every ``.csv`` file under ``path`` (each file with its own
    header), with all ledger columns and the ``path`` and ``line_number`` they come from.
    Lines lacking a customer id or date are left out."""
    files = (spark.read.text(path, wholetext=True, recursiveFileLookup=True, pathGlobFilter="*.csv")
                  .select(F.col("_metadata.file_path").alias("path"), F.col("value").alias("body")))
    rows, _, _ = read_inbox(files_as_inbox(files), [c for c in ALL_COLUMNS if c not in ("row_id", "upload_id")],
                            keep=["path"])
    return rows


def conform_ledger(df: DataFrame, strict: bool = False,
                   date_formats: tuple[str, ...] = ()) -> DataFrame:
    """Conform a table of text columns to the ledger types.

    Fails naming every missing required column. No-value tokens become null;
    ids and counts must be integers, revenue a decimal number, dates ISO (a
    trailing time is dropped) or one of ``date_formats``. Rows lacking a
    customer id or date are dropped, or make the call fail when ``strict``.
    """
    missing = [c for c in REQUIRED if c not in df.columns]
    if missing:
        raise ValueError(f"missing required column(s): {', '.join(missing)}")

    def text(name: str) -> Column:
        raw = F.col(name).cast("string")
        return F.when(~raw.isin(*NULL_TOKENS), raw)

    def date(name: str) -> Column:
        value = text(name)
        return F.coalesce(_iso_date(value), *[F.try_to_date(value, f) for f in date_formats]) \
            if date_formats else _iso_date(value)

    known = [c for c in df.columns if c in ALL_COLUMNS]
    out = df.withColumns({c: date(c) if LEDGER_COLUMNS.get(c) == "date" else typed(c, text(c)) for c in known})
    bad = F.col("user_id").isNull() | F.col("date").isNull()
    if strict and out.filter(bad).limit(1).count():
        raise ValueError("rows without a customer id or date")
    return out.filter(~bad)
