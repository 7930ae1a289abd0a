"""One ledger from files of any supported kind, and from all of a service's imports."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerlens.session import shared_folder
from ledgerlens.sources.csv_inbox import read_ledger_csv
from ledgerlens.sources.workbooks import read_ledger_workbooks

# File kinds the ledger can be read from, by extension.
EXTENSIONS = (".csv", ".xlsx", ".parquet")
# Where a row comes from: the place of its source among all, its file, and its line there.
ORIGIN = ("source_number", "source_file", "source_line")


def number_rows(rows: DataFrame, order: Sequence[str]) -> DataFrame:
    """Add ``row_id``: 1, 2, ... in the order of the columns ``order``; an existing one is replaced.

    Rows are dealt to ranges, sorted within them and saved. Each range then starts
    where those before it end, so only one row per range is ever ordered in a
    single task, and a repeated read gives the same numbers.
    """
    spark, path = rows.sparkSession, shared_folder(rows.sparkSession, "numbered_rows")
    placed = rows.drop("row_id").repartitionByRange(*order).sortWithinPartitions(*order).withColumn(
        "place_in_range", F.monotonically_increasing_id())
    placed.write.mode("overwrite").parquet(path)
    # Spark's generated id holds the partition in its upper 31 bits and the row's place there in the others.
    placed = spark.read.parquet(path).withColumn("range_number", F.shiftright("place_in_range", 33))
    sizes = placed.groupBy("range_number").agg(F.count("*").alias("size"))
    before = Window.orderBy("range_number").rowsBetween(Window.unboundedPreceding, -1)
    starts = sizes.select("range_number", F.coalesce(F.sum("size").over(before), F.lit(0)).alias("start"))
    place = F.col("place_in_range").bitwiseAND(F.lit((1 << 33) - 1))
    return placed.join(starts, "range_number").withColumn("row_id", F.col("start") + place + 1).drop(
        "range_number", "place_in_range", "start")


def combine_ledgers(parts: Sequence[DataFrame]) -> DataFrame:
    """One ledger from several, each with the columns ``source_file`` and ``source_line``.

    Columns are matched by name; those that a part lacks are null. Where one part
    has customer ids as text, all are compared as text, so customer 7 of a file
    and customer '7' of a sheet are one. Rows are numbered in the order of parts,
    files and lines. Rows without a customer id or date are left out.
    """
    as_text = any(p.schema["user_id"].dataType.typeName() == "string" for p in parts)
    out = None
    for number, part in enumerate(parts):
        part = part.withColumns({"source_number": F.lit(number), "source_file": F.col("source_file").cast("string"),
                                 "source_line": F.col("source_line").cast("bigint")})
        if as_text:
            part = part.withColumn("user_id", F.col("user_id").cast("string"))
        out = part if out is None else out.unionByName(part, allowMissingColumns=True)
    usable = out.filter(F.col("user_id").isNotNull() & F.col("date").isNotNull())
    return number_rows(usable, ORIGIN).drop(*ORIGIN)


def imported_ledger(csv_rows: DataFrame, sheet_rows: DataFrame) -> DataFrame:
    """The ledger of all imports: conformed CSV lines by ``file_id``, then normalised sheet rows."""
    # Ids are padded, so that they sort as text the way they do as numbers.
    files = csv_rows.withColumn("source_file", F.lpad(F.col("file_id").cast("string"), 20, "0")).withColumnRenamed(
        "line_number", "source_line").drop("file_id")
    sheets = sheet_rows.withColumnsRenamed({"spreadsheet_id": "source_file", "row_number": "source_line"})
    return combine_ledgers([files, sheets])


def _read_parquet(spark: SparkSession, path: str) -> DataFrame:
    df = spark.read.parquet(path)
    if "row_id" in df.columns:  # the ledger's own order
        return df.withColumns({"source_file": F.lit(""), "source_line": F.col("row_id")})
    return df.select("*", F.col("_metadata.file_path").alias("source_file"), F.col("_metadata.row_index").alias("source_line"))


def read_ledger(spark: SparkSession, paths: Sequence[str]) -> DataFrame:
    """Read ledger files, choosing the reader by extension (``.csv``,
    ``.xlsx``, ``.parquet``); any other extension is refused. The parts are
    combined by ``combine_ledgers``: rows are numbered in file order, by path, file
    and line. A single Parquet ledger that has a ``row_id`` keeps it."""
    parts = []
    for path in paths:
        lower = path.lower().rstrip("/")
        if lower.endswith(".csv"):
            parts.append(read_ledger_csv(spark, path).drop("file_id"))
        elif lower.endswith(".xlsx"):
            parts.append(read_ledger_workbooks(spark, path))
        elif lower.endswith(".parquet"):
            parts.append(_read_parquet(spark, path))
        else:
            raise ValueError(f"unsupported ledger file (expected one of {', '.join(EXTENSIONS)}): {path}")
    if not parts:
        raise ValueError("no ledger files given")
    if len(parts) == 1 and "row_id" in parts[0].columns:
        return parts[0].drop("source_file", "source_line").filter(F.col("user_id").isNotNull() & F.col("date").isNotNull())
    return combine_ledgers([p.withColumnsRenamed({"path": "source_file", "line_number": "source_line"}) for p in parts])
