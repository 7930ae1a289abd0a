"""Collocations: phrases whose words stand together far more often than chance would have it, per language.

Frequent phrases are found by partitioning. A phrase that occurs ``n`` times in
the corpus occurs at least ``n / k`` times in one of ``k`` shards. Each shard is
mined completely at this lower support, by 64-bit hashes of its phrases. The
locally frequent phrases of all shards are the candidates; a second pass counts
them over the whole corpus by their words, so the counts are exact.
"""

from __future__ import annotations

from array import array
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerlens.llm.corpus import LOWER, UPPER, documents, text_or_empty
from ledgerlens.llm.shingles import mix

#: Stands between pieces of text; no phrase crosses it. This byte never occurs in UTF-8.
END = b"\xff"
PIECE_ENDS = b".,;:!?\n\v\f\r"
FOLD = bytes.maketrans(UPPER.encode() + PIECE_ENDS, LOWER.encode() + END * len(PIECE_ENDS))
#: Bytes of text whose phrases are counted at once, and words that a task remembers.
BLOCK, REMEMBERED = 4 << 20, 300_000
#: Phrase hashes are dealt to buckets by range, one for each so many bytes of the corpus. Its
#: hashes take about twice this memory.
BUCKET = 8 << 20
#: Bits of the candidate filter per candidate, and the most it may have (128 MB). A fuller
#: filter lets more phrases through to the exact count; results stay the same.
BITS_PER_CANDIDATE, MOST_BITS = 8, 1 << 30
#: Spark counts bits in pages of this size.
PAGE = 1 << 15


class Numbers(dict):
    """Numbers the words of a task from 1 on; 0 is the end of a piece."""

    def __init__(self):
        super().__init__({END: 0})
        self.words, self.hashes = [END], array("Q", [0])

    def __missing__(self, word: bytes) -> int:
        self[word] = number = len(self.words)
        self.words.append(word)
        self.hashes.append(xxhash.xxh3_64_intdigest(word))
        return number


def blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[str, bytes]]:
    """Folded text of one language at a time, in blocks that end where a piece ends."""
    for batch in batches:
        langs = np.array(batch["lang"].to_pylist(), dtype=object)
        for lang in sorted(set(langs)):
            waiting, size = [], 0
            for text in batch["text"].filter(pa.array(langs == lang)):
                waiting.append(text.as_py().encode().translate(FOLD))
                size += len(waiting[-1])
                if size >= BLOCK:
                    yield from cut_blocks(lang, END.join(waiting))
                    waiting, size = [], 0
            yield from cut_blocks(lang, END.join(waiting))


def cut_blocks(lang: str, data: bytes) -> Iterator[tuple[str, bytes]]:
    start = 0
    while start < len(data):
        end = len(data) if len(data) - start <= 2 * BLOCK else data.rfind(END, start, start + BLOCK)
        if end <= start:  # a piece longer than a block stays whole
            end = data.find(END, start + BLOCK)
            end = len(data) if end < 0 else end
        yield lang, data[start:end]
        start = end + 1


def phrases(batches: Iterator[pa.RecordBatch], longest: int) -> Iterator[tuple]:
    """All phrases of each block by length: (lang, numbers, word ids, length, a place of each phrase, counts)."""
    numbers = Numbers()
    for lang, data in blocks(batches):
        if len(numbers) > REMEMBERED:
            numbers = Numbers()
        words = data.replace(END, b" " + END + b" ").split()
        ids = np.fromiter(map(numbers.__getitem__, words), np.int64, len(words))
        ids = np.append(ids, 0)
        at = np.flatnonzero(ids)
        group = ids[at]
        for length in range(1, longest + 1):
            if length > 1:
                following = ids[at + length - 1]
                at, group = at[following > 0], (group * len(numbers) + following)[following > 0]
            _, first, group, count = np.unique(group, return_index=True, return_inverse=True, return_counts=True)
            yield lang, numbers, ids, length, at[first], count


def phrase_hashes(lang: str, numbers: Numbers, ids: np.ndarray, length: int, at: np.ndarray) -> np.ndarray:
    words = np.array(numbers.hashes, np.uint64)
    out = np.full(len(at), xxhash.xxh3_64_intdigest(lang), np.uint64)
    for k in range(length):
        out = mix(out + words[ids[at + k]])
    return out


def _mine(longest: int, buckets: int):
    """Hashes and counts of all phrases of each block, packed by range of hashes."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hashes, counts = [], []
        for *block, length, at, count in phrases(batches, longest):
            hashes.append(phrase_hashes(*block, length, at))
            counts.append(count.astype(np.uint32))
            if length == longest:
                found, n = np.concatenate(hashes), np.concatenate(counts)
                order = np.argsort(found)
                found, n = found[order], n[order]
                bucket = ((found >> np.uint64(32)) * np.uint64(buckets) >> np.uint64(32)).astype(np.int64)
                cuts = np.append(np.flatnonzero(np.diff(bucket, prepend=-1)), len(bucket))
                yield pa.RecordBatch.from_arrays(
                    [pa.array(bucket[cuts[:-1]]), pa.LargeBinaryArray.from_buffers(
                        pa.large_binary(), len(cuts) - 1, [None, pa.py_buffer(8 * cuts), pa.py_buffer(found)]).cast(pa.binary()),
                     pa.LargeBinaryArray.from_buffers(
                        pa.large_binary(), len(cuts) - 1, [None, pa.py_buffer(4 * cuts), pa.py_buffer(n)]).cast(pa.binary())],
                    ["bucket", "phrases", "counts"])
                hashes, counts = [], []
    return run


def _frequent_in_shards(local: int):
    """Hashes of a bucket that reach the local support in any shard."""
    def run(table: pa.Table) -> pa.Table:
        shards, frequent = table["shard"].to_numpy(), []
        for shard in np.unique(shards):
            rows = table.filter(pa.array(shards == shard))
            found, n = (np.concatenate([np.frombuffer(v.as_buffer(), kind) for v in rows[name]])
                        for name, kind in (("phrases", np.int64), ("counts", np.uint32)))
            known, place = np.unique(found, return_inverse=True)
            frequent.append(known[np.bincount(place, n) >= local])
        return pa.table({"phrase": np.unique(np.concatenate(frequent))})
    return run


def bits_of(hashes: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """The two bits of a phrase in a filter of ``size`` bits (a power of two)."""
    return hashes & (size - 1), (hashes >> 32) & (size - 1)


def candidate_filter(candidates: DataFrame) -> np.ndarray:
    """Filter of two bits per phrase hash, in size proportional to their number."""
    size = PAGE
    wanted = candidates.count() * BITS_PER_CANDIDATE
    while size < min(wanted, MOST_BITS):
        size *= 2
    bits = candidates.select(F.explode(F.array(*[
        F.shiftright("phrase", shift).bitwiseAND(F.lit(size - 1)) for shift in (0, 32)])).alias("bit"))
    pages = bits.select((F.col("bit") + 1).alias("bit")).groupBy(F.bitmap_bucket_number("bit").alias("page")).agg(
        F.bitmap_construct_agg(F.bitmap_bit_position("bit")).alias("bits")).collect()
    table = np.zeros((size // PAGE, PAGE // 8), np.uint8)
    for page in pages:
        table[page["page"] - 1] = np.frombuffer(page["bits"], np.uint8)
    return table.ravel()


def _count(shared, longest: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = shared.value
        for lang, numbers, ids, length, at, count in phrases(batches, longest):
            hashes = phrase_hashes(lang, numbers, ids, length, at).view(np.int64)
            known = np.ones(len(at), bool)
            for bit in bits_of(hashes, 8 * len(table)):
                known &= (table[bit >> 3] >> (bit & 7).astype(np.uint8) & 1).astype(bool)
            found = [b" ".join([numbers.words[i] for i in row]).decode() for row in
                     ids[at[known][:, None] + np.arange(length)].tolist()]
            counts = count[known].tolist()
            if length == 1:  # the empty phrase stands at every word
                found.append("")
                counts.append(int(count.sum()))
            yield pa.RecordBatch.from_arrays(
                [pa.array([lang] * len(found), pa.string()), pa.array(found, pa.string()), pa.array(counts, pa.int64())],
                ["lang", "phrase", "n"])
    return run


def frequent_phrases(docs: DataFrame, longest: int = 3, support: int = 10, shards: int = 4) -> DataFrame:
    """Phrases of up to ``longest`` words that occur ``support`` times or more in their language, with exact counts.

    A row with an empty phrase holds the number of all words of a language.
    Returns lang, phrase (words joined by spaces), n.
    """
    texts = docs.select(F.coalesce("lang", F.lit("und")).alias("lang"), text_or_empty().alias("text"))
    buckets = 1 + (texts.agg(F.sum(F.octet_length("text"))).first()[0] or 0) // BUCKET
    # Input partitions are dealt to the shards, so each block belongs to one.
    mined = texts.mapInArrow(_mine(longest, buckets), "bucket long, phrases binary, counts binary").withColumn(
        "shard", F.spark_partition_id() % shards)
    candidates = mined.groupBy("bucket").applyInArrow(_frequent_in_shards(-(-support // shards)), "phrase long").checkpoint()
    shared = docs.sparkSession.sparkContext.broadcast(candidate_filter(candidates))
    counted = texts.mapInArrow(_count(shared, longest), "lang string, phrase string, n long")
    return counted.groupBy("lang", "phrase").agg(F.sum("n").alias("n")).where(F.col("n") >= support)


def collocations(docs: DataFrame, longest: int = 3, support: int = 10, absorbed_percent: int = 50, top: int = 2000,
                 shards: int = 4) -> DataFrame:
    """The ``top`` phrases of two words or more per language, by how much their parts depend on each other.

    A phrase occurs ``a`` times. Cut in two, its parts occur ``l`` and ``r`` times,
    and its score is the whole part of ``1000000 * a * a / (l * r)``; the cut with
    the least score counts, of equal ones the first. A phrase is left out if a
    longer one around it occurs at least ``absorbed_percent`` as often.

    Words are in lower case (A-Z) and end at spaces and tabs; phrases don't cross
    punctuation, line breaks or documents. A null language is ``und``; null and
    empty texts have no words. Repeated rows count each time. An empty table gives
    an empty result. Columns other than ``lang`` and ``text`` are ignored.
    Returns lang, rank, phrase, a, l, r, n (all words of the language), score.
    """
    frequent = frequent_phrases(docs, longest, support, shards).checkpoint()
    whole = frequent.where(F.col("phrase").contains(" ")).select("lang", "phrase", F.split("phrase", " ").alias("w"), F.col("n").alias("a"))
    parts = frequent.select("lang", F.col("phrase").alias("part"), "n")

    cuts = whole.select("lang", "phrase", "a", F.posexplode(F.expr(
        "transform(sequence(1, size(w) - 1), k -> struct(array_join(slice(w, 1, k), ' ') AS one, "
        "array_join(slice(w, k + 1, size(w)), ' ') AS two))")).alias("k", "cut")).select("lang", "phrase", "a", "k", "cut.*")
    sized = (cuts.join(parts.withColumnsRenamed({"part": "one", "n": "l"}), ["lang", "one"])
             .join(parts.withColumnsRenamed({"part": "two", "n": "r"}), ["lang", "two"]))
    # Decimals of 38 digits hold these products exactly for counts of up to 10^16.
    score = F.expr("CAST(1000000 * CAST(a AS DECIMAL(16)) * CAST(a AS DECIMAL(16)) AS DECIMAL(38)) "
                   "div (CAST(l AS DECIMAL(18)) * CAST(r AS DECIMAL(18)))")
    scored = sized.withColumn("score", score).groupBy("lang", "phrase", "a").agg(
        F.min(F.struct("score", "k", "l", "r")).alias("best")).select("lang", "phrase", "a", "best.l", "best.r", "best.score")

    inner = whole.where(F.size("w") > 2).select("lang", "a", F.explode(F.expr(
        "flatten(transform(sequence(2, size(w) - 1), s -> transform(sequence(1, size(w) - s + 1), "
        "i -> array_join(slice(w, i, s), ' '))))")).alias("phrase")).groupBy("lang", "phrase").agg(F.max("a").alias("around"))
    kept = scored.join(inner, ["lang", "phrase"], "left").where(
        F.col("around").isNull() | (100 * F.col("around") < absorbed_percent * F.col("a")))

    order = Window.partitionBy("lang").orderBy(F.desc("score"), F.desc("a"), "phrase")
    ranked = kept.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= top)
    return ranked.join(frequent.where("phrase = ''").select("lang", "n"), "lang").select(
        "lang", F.col("rank").cast("long"), "phrase", "a", "l", "r", "n", "score")


def document_collocations(spark: SparkSession, root: str) -> DataFrame:
    """The 2000 strongest collocations of each language of the documents."""
    return collocations(documents(spark, root))
