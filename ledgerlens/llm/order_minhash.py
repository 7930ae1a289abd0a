"""Order MinHash: document fingerprints whose agreement follows the edit distance of word sequences."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlens.llm.corpus import documents, let, next_ids, text_or_empty

#: Words per shingle, and the number of tuples of two shingles in a fingerprint, as a power of two.
SHINGLE, LEVELS = 3, 6
#: A numbered shingle is one number: 31 bits of its hash above 31 bits of its place in the text.
PLACE = (1 << 31) - 1


def fingerprint(text: str) -> Column:
    """Order MinHash of the text column ``text``: an array of 16-bit tuple hashes; null for a null, empty or blank text.

    Each shingle of three words gets its number of occurrence in the text, so repeats stay apart. Hash function ``j``
    orders the numbered shingles by their hash with ``j`` added bit by bit (XOR) to its first bits. Of each function, the
    two least shingles of the whole text are hashed in text order. Those of one function are neighbours in the sorted
    hashes, so a text is sorted once for all functions. A text of fewer than three words is one shingle, and the
    tuples of a single shingle hold it alone.
    """
    slots, first = 1 << LEVELS, 31 + 31 - LEVELS
    parts = ", ".join(f"get(w, i + {k})" for k in range(SHINGLE))
    words = f"filter(split({text}, '\\\\s+'), x -> x != '')"
    placed = (f"sort_array(transform(sequence(0, greatest(size(w) - {SHINGLE}, 0)), "
              f"i -> (xxhash64({parts}) & {PLACE << 31}L) | i))")
    # How often a shingle stood before: equal neighbours are counted up to 1, 2, 4 and so on, as far as any has so many.
    repeats = let("r", f"transform(s, (x, i) -> if(shiftright(x, 31) = shiftright(get(s, i - 1), 31), 1, 0))",
                  "aggregate(sequence(0, 30), r, (r, k) -> if(array_max(r) < shiftleft(1, k), r, "
                  "transform(r, (n, i) -> if(n = shiftleft(1, k), n + get(r, i - n), n))))")
    numbered = (f"if(size(array_distinct(transform(s, x -> shiftright(x, 31)))) = size(s), s, " + let(
        "r", repeats, "sort_array(transform(s, (x, i) -> if(get(r, i) = 0, x, "
        f"(xxhash64(shiftright(x, 31), get(r, i)) & {PLACE << 31}L) | (x & {PLACE}L))))") + ")")
    # The two least shingles for each value of the first bits, and where those of each value begin.
    least = f"filter(t, (x, i) -> i < 2 OR shiftright(x, {first}) != shiftright(get(t, i - 2), {first}))"
    begins = (f"aggregate(sequence(0, size(c)), array(0), (b, i) -> concat(b, array_repeat(i, "
              f"CAST(coalesce(shiftright(get(c, i), {first}), {slots}) AS INT) - size(b) + 1)))")
    own = f"transform(sequence(0, {slots - 1}), j -> slice(c, get(b, j) + 1, least(2, get(b, j + 1) - get(b, j))))"
    # A function without two of its own goes on with the values that differ in the last bit, the last two and so on.
    filled = (f"aggregate(sequence(0, {LEVELS - 1}), {own}, (f, k) -> if(forall(f, p -> size(p) = 2), f, transform(f, (p, j) -> "
              "if(size(p) = 2, p, slice(concat(p, get(f, j ^ shiftleft(1, k))), 1, 2)))))")
    in_order = f"if(size(p) = 1 OR (get(p, 0) & {PLACE}L) < (get(p, 1) & {PLACE}L), p, reverse(p))"
    tuples = f"transform({filled}, p -> " + let(
        "q", in_order, "CAST(shiftright(xxhash64(shiftright(get(q, 0), 31), shiftright(get(q, 1), 31)), 48) AS SMALLINT)") + ")"
    return F.expr(let("w", words, "if(size(w) > 0, " + let("s", placed, let("t", numbered, let(
        "c", least, let("b", begins, tuples)))) + ", null)"))


def likeness(a: str, b: str) -> Column:
    """Share of equal tuples; 1 for two empty texts, 0 for one."""
    return F.expr(f"CASE WHEN {a} IS NULL AND {b} IS NULL THEN 1D WHEN {a} IS NULL OR {b} IS NULL THEN 0D ELSE "
                  f"size(filter(zip_with({a}, {b}, (x, y) -> x = y), e -> e)) / {1 << LEVELS}D END")


def as_text(tuples: str) -> Column:
    """A fingerprint as hexadecimal text, four digits for each tuple; empty for a text without words."""
    return F.expr(f"coalesce(array_join(transform({tuples}, x -> lpad(hex(x & 65535), 4, '0')), ''), '')")


def with_edited_text(docs: DataFrame, partitions: int) -> DataFrame:
    """Documents with ``next_id`` and ``edited``: the second half replaced by the start of the next document.

    The next document is the next smaller ``doc_id``; after the smallest comes the largest.
    """
    sizes = docs.select("doc_id", F.char_length("text").alias("n_chars"))
    wanted = next_ids(docs, partitions).join(sizes, "doc_id").select(
        F.col("doc_id").alias("for_id"), "next_id", F.expr("n_chars DIV 2").cast("int").alias("replaced")).checkpoint()
    starts = docs.join(wanted, docs["doc_id"] == wanted["next_id"]).select(
        "for_id", "next_id", "replaced", F.expr("left(text, replaced)").alias("start"))
    return docs.join(starts, docs["doc_id"] == starts["for_id"]).select(
        "doc_id", "next_id", "text", F.char_length("text").cast("long").alias("n_chars"),
        F.expr("concat(left(text, char_length(text) - replaced), start)").alias("edited"))


def edit_sensitivity(docs: DataFrame) -> DataFrame:
    """Fingerprints of each text and of its edited text, with their likeness and that to the next document.

    ``doc_id`` is the key of ``docs`` (never null); rows that repeat one are each
    compared with the others' edits. Null texts count as empty. An empty table gives
    an empty result. Other columns are ignored. Texts that are equal have equal
    fingerprints.
    """
    docs = docs.select("doc_id", text_or_empty().alias("text"))
    partitions = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    edited = with_edited_text(docs, partitions)
    full = edited.select("doc_id", "next_id", "n_chars", F.sha2(F.encode("edited", "UTF-8"), 256).alias("edited_sha256"),
                         fingerprint("text").alias("own"), fingerprint("edited").alias("other")).checkpoint()
    following = full.select(F.col("doc_id").alias("next_id"), F.col("own").alias("next_own"))
    return full.join(following, "next_id").select(
        "doc_id", "n_chars", "edited_sha256", as_text("own").alias("fingerprint"),
        as_text("other").alias("edited_fingerprint"), likeness("own", "other").alias("near_edited"),
        likeness("own", "next_own").alias("near_next"))


def document_fingerprints(spark: SparkSession, root: str) -> DataFrame:
    """Order MinHash fingerprints of all documents, tried on an edited text and on the next document."""
    return edit_sensitivity(documents(spark, root))
