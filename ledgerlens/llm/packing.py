"""Best-fit packing of documents into token sequences of fixed capacity."""

from __future__ import annotations

import os
import zlib
from bisect import bisect_left, insort
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerlens.llm.corpus import documents
from ledgerlens.llm.word_ids import worker_ids

CAPACITY = 4096
#: Id that ends each document.
END = 1
#: Ranks within a length stay below 2 ** RANK_BITS.
RANK_BITS = 44


def cut_into_pieces(docs: DataFrame, tokenizer: str, capacity: int) -> DataFrame:
    """Token counts of every document's pieces, numbered per length within each partition."""
    definition = docs.sparkSession.sparkContext.broadcast(tokenizer)
    end = np.array([END], dtype="<u4").tobytes()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ids_of, part = worker_ids(definition.value).of_text, TaskContext.get().partitionId()
        seen = np.zeros(capacity + 1, dtype=np.int64)
        for batch in batches:
            rows = []
            for doc_id, text in zip(batch["doc_id"].to_pylist(), batch["text"]):
                ids = ids_of(text.as_py() or "") + end
                for piece, start in enumerate(range(0, len(ids) // 4, capacity)):
                    own = ids[4 * start:4 * (start + capacity)]
                    length = len(own) // 4
                    rows.append((doc_id, piece, start, length, zlib.crc32(own), part, seen[length]))
                    seen[length] += 1
            columns = zip(*rows) if rows else [[]] * 7
            yield pa.RecordBatch.from_arrays(
                [pa.array(c, t) for c, t in zip(columns, (pa.int64(), pa.int32(), *[pa.int64()] * 3, pa.int32(), pa.int64()))],
                ["doc_id", "piece", "start", "length", "ids_crc32", "part", "place"])

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(
        run, "doc_id long, piece int, start long, length long, ids_crc32 long, part int, place long")


def match_classes(counts: dict[int, int], capacity: int) -> np.ndarray:
    """Where the pieces of each length go: rows (length, first rank, first sequence, offset, number).

    ``counts`` has the number of pieces by length. Lengths go from the longest to
    the shortest. All pieces of a length are matched at once with the sequences
    whose gap is the successor of that length (the smallest that holds it), rank by
    rank; those gaps shrink, and what is left of the length sweeps on to the next
    gap. New sequences are opened only when no gap is large enough. The work
    depends on ``capacity`` alone, not on the number of pieces.
    """
    gaps: dict[int, list[tuple[int, int]]] = {}
    sizes: list[int] = []
    moves, opened = [], 0

    def add(size: int, first: int, n: int) -> None:
        if n and size:
            if not gaps.get(size):
                gaps[size] = []
                insort(sizes, size)
            gaps[size].append((first, n))

    for length in sorted(counts, reverse=True):
        rank, left = 0, counts[length]
        while left:
            at = bisect_left(sizes, length)
            if at == len(sizes):
                new = -(-left // (capacity // length))
                add(capacity, opened, new)
                opened += new
            size = sizes[at]
            first, n = gaps[size].pop()
            if not gaps[size]:
                sizes.pop(at)
            used = min(n, -(-left // (size // length)))
            add(size, first + used, n - used)
            room = size
            while left and room >= length:
                filled = min(used, left)
                moves.append((length, rank, first, capacity - room, filled))
                add(room, first + filled, used - filled)
                rank, left, used, room = rank + filled, left - filled, filled, room - length
            add(room, first, used)
    return np.array(sorted(moves), dtype=np.int64).reshape(-1, 5)


def pack_documents(docs: DataFrame, tokenizer: str, capacity: int = CAPACITY) -> DataFrame:
    """Pack all ``docs`` into as few sequences of at most ``capacity`` tokens as best fit finds.

    ``tokenizer`` is the path of a tokenizer definition (JSON) that the Spark driver
    can open; it must not join characters across white space. Each document ends
    with the id ``END``. Documents longer than ``capacity`` are cut into pieces of
    that length and a rest; no other is cut.

    A null or empty text is one piece with only the end id. Repeated rows are packed
    like any others. An empty table gives an empty result. Columns other than
    ``doc_id`` and ``text`` are ignored.
    Returns doc_id, piece, start (ids of the document before the piece), length,
    ids_crc32, sequence_id and offset (place in the sequence, without gaps).
    """
    with open(tokenizer, encoding="utf-8") as file:
        pieces = cut_into_pieces(docs, file.read(), capacity).checkpoint()
    before = Window.partitionBy("length").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    groups = pieces.groupBy("part", "length").agg(F.count("*").alias("n"))
    groups = groups.withColumn("before", F.coalesce(F.sum("n").over(before), F.lit(0))).drop("n")
    counts = {r[0]: r[1] for r in pieces.groupBy("length").count().collect()}  # capacity rows at most
    moves = match_classes(counts, capacity)
    shared = docs.sparkSession.sparkContext.broadcast(moves)

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        moves = shared.value
        keys = (moves[:, 0] << RANK_BITS) + moves[:, 1]
        for batch in batches:
            length, rank = batch["length"].to_numpy(), batch["rank"].to_numpy()
            at = np.searchsorted(keys, (length << RANK_BITS) + rank, side="right") - 1
            sequence = moves[at, 2] + rank - moves[at, 1]
            yield pa.RecordBatch.from_arrays(batch.columns[:5] + [pa.array(sequence), pa.array(moves[at, 3])],
                                             batch.schema.names[:5] + ["sequence_id", "offset"])

    ranked = pieces.join(groups, ["part", "length"]).select(
        "doc_id", "piece", "start", "length", "ids_crc32", (F.col("before") + F.col("place")).alias("rank"))
    return ranked.mapInArrow(place, "doc_id long, piece int, start long, length long, ids_crc32 long, "
                                    "sequence_id long, offset long")


def packed_sequences(spark: SparkSession, root: str) -> DataFrame:
    """All documents packed into sequences of 4096 tokens."""
    return pack_documents(documents(spark, root), os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
