"""Shared pieces of the corpus operators: table reader, row splits, word pattern, ordered ids."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerlens.sources.tables import read_table

#: A word is a run of anything but ASCII white space.
WORD = r"[^\x20\x09-\x0D]+"
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def documents(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "documents")


def fold(doc_id: str, folds: int) -> Column:
    """Fold of a document: CRC-32 of its id written as text, modulo ``folds``."""
    return F.crc32(F.col(doc_id).cast("string").cast("binary")) % folds


def text_or_empty(name: str = "text") -> Column:
    return F.coalesce(F.col(name), F.lit(""))


def let(name: str, value: str, body: str) -> str:
    """SQL for ``body`` with ``name`` standing for ``value``, which is computed once."""
    return f"get(transform(array({value}), {name} -> {body}), 0)"


def ascii_words(name: str = "text") -> Column:
    """Words of a text with A-Z in lower case, as an array; null or blank text gives an empty array."""
    folded = F.translate(text_or_empty(name), UPPER, LOWER)
    return F.filter(F.split(folded, r"[\x20\x09-\x0D]+"), lambda w: w != "")


def next_ids(ids: DataFrame, partitions: int) -> DataFrame:
    """The successor of each ``doc_id`` in descending order; the last one's is the first.

    Ids are range-partitioned once and saved with their partition number, so the
    order within a range needs a window over that range alone and only one row
    per range (its largest id) is ordered in a single task. A single id follows itself.
    """
    ranged = (ids.select("doc_id").repartitionByRange(partitions, F.col("doc_id").desc())
              .withColumn("part", F.spark_partition_id()).checkpoint())
    first = ranged.groupBy("part").agg(F.max("doc_id").alias("first_id"))
    order = Window.orderBy("part")
    ends = first.select("part", F.coalesce(F.lead("first_id").over(order), F.max("first_id").over(
        order.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing))).alias("after_part"))
    within = Window.partitionBy("part").orderBy(F.desc("doc_id"))
    return (ranged.withColumn("inside", F.lead("doc_id").over(within)).join(ends, "part")
            .select("doc_id", F.coalesce("inside", "after_part").alias("next_id")))
