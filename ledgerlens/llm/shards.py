"""Balanced shards: vector bin packing of documents over bytes, tokens and rows."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerlens.llm.corpus import documents, text_or_empty

DIMENSIONS = ("size", "tokens", "rows")


def place_bundles(loads: np.ndarray, groups: np.ndarray, shards: int) -> np.ndarray:
    """Shard of each bundle (row of ``loads``, one column per dimension).

    Bundles go in order of their share of a shard. Each goes where the dot
    product of its load with the shard's residual capacity is highest; the first
    column counts as much as the others together.

    Bundles with the same number in ``groups`` go first and to one shard, as long
    as any shard has room for all of them; else each is placed by itself.
    """
    capacity = np.maximum(loads.sum(axis=0) / shards, 1e-9)
    share = loads / capacity * np.array([loads.shape[1] - 1.0] + [1.0] * (loads.shape[1] - 1))
    residual = np.tile(share.sum(axis=0) / shards, (shards, 1))
    placed = np.zeros(len(loads), dtype=np.int64)

    def place(members: np.ndarray, load: np.ndarray, allowed: np.ndarray | bool = True) -> None:
        placed[members] = best = int(np.argmax(np.where(allowed, residual @ load, -np.inf)))
        residual[best] -= load

    order = np.argsort(groups, kind="stable")
    together = np.split(order, np.flatnonzero(np.diff(groups[order])) + 1) if len(order) else []
    several = [(share[m].sum(axis=0), m) for m in together if len(m) > 1]
    single = [m[0] for m in together if len(m) == 1]
    for load, members in sorted(several, key=lambda x: -x[0].max()):
        room = (residual >= load).all(axis=1)
        if room.any():
            place(members, load, room)
        else:
            single += members.tolist()
    for i in sorted(single, key=lambda i: (-share[i, 0], i)):
        place(i, share[i])
    return placed


def assign_shards(docs: DataFrame, shards: int = 24, bundles_per_shard: int = 512) -> DataFrame:
    """Deal documents into ``shards`` of near-equal bytes, with tokens and rows balanced alongside.

    Equal texts form a group and go to one shard, unless no shard has room for the
    group. A group of more than ``1 / bundles_per_shard`` of a shard is counted and
    numbered in parts of about that size, by a hash of ``doc_id``; only a group
    without room is dealt by these parts. Small groups are bundled by hash. So the
    driver places at most a few times ``shards * bundles_per_shard`` bundles,
    whatever the number of documents.

    Null text counts as empty (8 bytes of row overhead, no tokens). Repeated rows
    are dealt like any others. An empty table gives an empty result. Columns
    other than ``doc_id`` and ``text`` are ignored.
    Returns doc_id, size, text_crc32, tokens, law, shard, slot, grown_shard.
    """
    spark = docs.sparkSession
    text = text_or_empty()
    rows = docs.select(
        "doc_id", (F.octet_length(text) + 8).cast("long").alias("size"),
        F.crc32(F.encode(text, "UTF-8")).alias("text_crc32"), F.xxhash64(text).alias("text_key"),
        F.regexp_count(text, F.lit(r"\S+")).cast("long").alias("tokens")).checkpoint()
    totals = rows.agg(F.sum("size"), F.sum("tokens"), F.count("*")).first()
    limits = [max(1.0, (t or 0) / shards / bundles_per_shard) for t in totals]
    groups = rows.groupBy("text_key").agg(F.sum("size").alias("size"), F.sum("tokens").alias("tokens"),
                                          F.count("*").alias("rows"))
    # Each large group holds a fixed share of some total, which bounds their number.
    parts = F.ceil(F.greatest(*[F.col(c) / limit for c, limit in zip(DIMENSIONS, limits)]))
    large = groups.where((parts > 1) & (F.col("rows") > 1)).select("text_key", F.least(parts, "rows").alias("parts"))
    bundled = rows.join(F.broadcast(large), "text_key", "left").withColumn("bundle", F.when(
        F.col("parts").isNull(), F.pmod("text_key", F.lit(shards * bundles_per_shard))).otherwise(
        F.xxhash64("text_key", F.pmod(F.xxhash64("doc_id"), F.col("parts")))))
    group = F.when(F.col("parts").isNull(), F.col("bundle")).otherwise(F.col("text_key"))
    loads = bundled.groupBy("bundle", group.alias("group")).agg(F.sum("size").alias("size"), F.sum("tokens").alias("tokens"),
                                          F.count("*").alias("rows")).orderBy("bundle").toPandas()
    loads["shard"] = place_bundles(loads[list(DIMENSIONS)].to_numpy(dtype=float).reshape(-1, 3),
                                   loads["group"].to_numpy(dtype=np.int64), shards)
    loads["base"] = loads.groupby("shard")["rows"].cumsum() - loads["rows"]
    plan = spark.createDataFrame(
        [tuple(int(v) for v in row) for row in loads[["bundle", "shard", "base"]].itertuples(index=False)],
        "bundle long, shard int, base long")
    inside = Window.partitionBy("bundle").orderBy("doc_id", "text_crc32")
    return (bundled.withColumn("place", F.row_number().over(inside)).join(F.broadcast(plan), "bundle")
            .select("doc_id", "size", "text_crc32", "tokens", F.lit("bytes").alias("law"), "shard",
                    (F.col("base") + F.col("place") - 1).alias("slot"), F.lit(None).cast("int").alias("grown_shard")))


def balanced_shards(spark: SparkSession, root: str) -> DataFrame:
    """All documents in 24 shards of near-equal bytes."""
    return assign_shards(documents(spark, root), shards=24)
