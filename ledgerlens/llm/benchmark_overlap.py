"""Benchmark passages in training documents, found by spaced seeds that tolerate replaced words."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlens.llm.corpus import ascii_words, documents, let
from ledgerlens.sources.tables import read_table

#: Word positions that count; words at the others may differ. Of passages of 15 to 40 words with a fifth of the words
#: replaced at random, at least 96% share a seed of one of these masks.
MASKS = ("1111011", "11010000111")
#: Items of fewer words are too common to tell anything; up to the shorter mask they are looked for as they are.
SHORTEST_ITEM = 5
#: An overlap has this share of equal words, and this many words or that share of the item.
LEAST_WORDS, LEAST_EQUAL = 13, 0.75
#: Up to this number, benchmark seeds (about 100 MB) are sent to every executor; more are joined by a shuffle.
BROADCAST_SEEDS = 2_000_000


def word_hashes() -> Column:
    return F.transform(ascii_words(), lambda word: F.xxhash64(word))


def seeds(words: str, masks: tuple[str, ...]) -> Column:
    """Seeds (at, seed) of the array column ``words``: for each mask, one at every position where it fits."""
    parts = []
    for mask in masks:
        hashed = ", ".join([f"'{mask}'"] + [f"get({words}, i + {k})" for k, on in enumerate(mask) if on == "1"])
        parts.append(f"if(size({words}) < {len(mask)}, array(), transform("
                     f"sequence(0, greatest(size({words}) - {len(mask)}, 0)), i -> struct(i AS at, xxhash64({hashed}) AS seed)))")
    return F.expr(f"concat({', '.join(parts)})")


def best_stretch(a: str, b: str) -> Column:
    """The stretch of two aligned word arrays with most equal words, the shortest of these: n_equal, n_less (minus its
    length), start; null if none is long and equal enough.

    Walking along the arrays, an equal word counts 1 and another one as much less as makes sums of 0 or more mean the
    least share. So a stretch may start where the sum was not above that at its end, and the earliest such place is
    looked up by the sum. Stretches start and end with equal words.
    """
    cost = round(LEAST_EQUAL / (1 - LEAST_EQUAL))
    steps = f"transform({a}, (x, i) -> if(coalesce(x = get({b}, i), false), 1, -{cost}))"
    sums = "aggregate(steps, array(0), (s, x) -> array_append(s, element_at(s, -1) + x))"
    # The first place where the sum had fallen to 0, -1, -2 and so on.
    fallen = ("aggregate(sequence(1, size(steps)), array(0), (f, i) -> if(-get(sums, i) < size(f), f, "
              "concat(f, array_repeat(i, 1 - get(sums, i) - size(f)))))")
    # The first equal word at or after each place.
    equal = ("aggregate(sequence(1, size(steps)), array(size(steps)), (e, i) -> "
             "array_prepend(e, if(get(steps, size(steps) - i) = 1, size(steps) - i, get(e, 0))))")
    stretches = ("transform(filter(sequence(1, size(steps)), i -> get(steps, i - 1) = 1), i -> "
                 + let("start", "get(equal, get(fallen, greatest(-get(sums, i), 0)))",
                       f"struct((get(sums, i) - get(sums, start) + {cost} * (i - start)) DIV {cost + 1} AS n_equal, "
                       "start - i AS n_less, start AS start)") + ")")
    enough = f"s -> -s.n_less >= {LEAST_WORDS} OR s.n_equal >= {LEAST_EQUAL} * size(steps)"
    return F.expr(let("steps", steps, let("sums", sums, let("fallen", fallen, let(
        "equal", equal, f"array_max(filter({stretches}, {enough}))")))))


def find_overlaps(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """Overlaps between the whole texts of ``docs`` and the items of ``benchmark`` (item_id, text).

    Equal seeds on both sides give alignments (position in the document minus
    position in the item). Along each alignment the whole item is compared word by
    word, and the best stretch counts, so a passage is found wherever words of the
    item were replaced, and also if only a part of it was copied.

    Returns, per document and item that overlap, the overlap with most equal words:
    doc_id, item_id, doc_start, item_start, n_words, n_equal (positions count words from 0).
    Null and empty texts and items of under five words overlap nothing; items of five
    or six words are found only as they are. Repeated rows give the same overlap once.
    Other columns are ignored.
    """
    items = benchmark.select("item_id", word_hashes().alias("item_words")).where(
        F.size("item_words") >= SHORTEST_ITEM).distinct().checkpoint()
    short = items.where(F.size("item_words") < len(MASKS[0])).select(F.size("item_words").alias("n")).distinct().collect()
    masks = MASKS + tuple("1" * row.n for row in sorted(short))
    wanted = (items.select("item_id", F.size("item_words").alias("item_size"), F.explode(seeds("item_words", masks)).alias("s"))
              .select("item_id", "item_size", F.col("s.at").alias("item_at"), "s.seed").distinct().checkpoint())
    if wanted.count() <= BROADCAST_SEEDS:
        wanted = F.broadcast(wanted)
    found = docs.select("doc_id", word_hashes().alias("words")).select("doc_id", F.explode(seeds("words", masks)).alias("s"))
    aligned = (found.select("doc_id", "s.at", "s.seed").join(wanted, "seed")
               .select("doc_id", F.struct("item_id", "item_size", (F.col("at") - F.col("item_at")).alias("shift")).alias("place"))
               .groupBy("doc_id").agg(F.collect_set("place").alias("places")))
    parts = let("words", "words", "transform(places, p -> struct(p.item_id AS item_id, p.shift AS shift, "
                "transform(sequence(0, p.item_size - 1), i -> get(words, i + p.shift)) AS part))")
    compared = (docs.select("doc_id", "text").join(aligned, "doc_id").select("doc_id", "places", word_hashes().alias("words"))
                .select("doc_id", F.explode(F.expr(parts)).alias("p")).select("doc_id", "p.*").join(items, "item_id")
                .select("doc_id", "item_id", "shift", best_stretch("item_words", "part").alias("best")))
    best = F.max(F.struct("best.n_equal", "best.n_less", -F.col("shift"), -F.col("best.start"))).alias("best")
    return compared.where("best IS NOT NULL").groupBy("doc_id", "item_id").agg(best).select(
        "doc_id", "item_id", (-F.col("best.col3") - F.col("best.col4")).alias("doc_start"), (-F.col("best.col4")).alias("item_start"),
        (-F.col("best.n_less")).alias("n_words"), "best.n_equal")


def contaminated_documents(spark: SparkSession, root: str) -> DataFrame:
    """Documents that hold passages of the benchmark, with the best overlap for each item."""
    return find_overlaps(documents(spark, root), read_table(spark, root, "benchmark"))
