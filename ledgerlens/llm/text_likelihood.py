"""How likely texts are under a language model learned from the corpus."""

from __future__ import annotations

import os
from array import array
from collections.abc import Callable, Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlens.llm import attention
from ledgerlens.llm.corpus import documents, fold
from ledgerlens.llm.shingles import HASHED_BYTES, text_slices, word_hashes
from ledgerlens.llm.word_ids import WordIds, worker_ids

#: Id that ends a text, and the word that stands for it here.
END, END_WORD = 1, b"\n"
#: Tokens that one task fits the attention model on, about, and how often the tasks' models are averaged if there are several.
FITTED_TOKENS, ROUNDS = 2_000_000, 3
#: At most this many words, the most common ones, are known by count in every task.
COMMON_WORDS = 2_000_000
#: Groups of rare token ids, by the common ids up to so many tokens before them.
GROUPS, NEAR = 16, 8
#: Characters scored at once (or one longer text), token ids counted at once, and words that a task keeps numbers of:
#: they bound its memory.
SLICE, COUNTED, NUMBERED = 1_000_000, 2_000_000, 300_000


class Counts(NamedTuple):
    """Word counts of the training texts: all tokens, distinct ones, ends, and the common words by hash."""
    total: int
    distinct: int
    ends: int
    words: np.ndarray
    n: np.ndarray


class Language(NamedTuple):
    model: attention.Model
    classes: np.ndarray  # class of each token id
    inside: np.ndarray   # natural log share of each token id in its class
    mixing: float        # weight of the word counts
    counts: Counts
    tokenizer: str


def count_words(train: DataFrame) -> DataFrame:
    """Occurrences of every distinct word (by 64-bit hash) in the texts of ``train``: word, n."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for _, data, offsets in text_slices(batch["text"], HASHED_BYTES):
                found, n = np.unique(word_hashes(data, offsets)[0], return_counts=True)
                yield pa.RecordBatch.from_arrays([pa.array(found.view(np.int64)), pa.array(n)], ["word", "n"])

    return train.select("text").mapInArrow(run, "word long, n long").groupBy("word").agg(F.sum("n").alias("n"))


def summarize(words: DataFrame, texts: int) -> Counts:
    total, distinct = words.agg(F.coalesce(F.sum("n"), F.lit(0)), F.count("*")).first()
    # A word with this count is one of COMMON_WORDS at most.
    common = words.where(F.col("n") * COMMON_WORDS >= total).toArrow().sort_by("word")
    return Counts(total + texts, distinct + (texts > 0), texts, common["word"].to_numpy(), common["n"].to_numpy())


def base_log10(counts: Counts, n: np.ndarray) -> np.ndarray:
    """Smoothed unigram probability of words that occur ``n`` times."""
    return np.log10((n + 0.5) / (counts.total + 0.5 * (counts.distinct + 1)))


def token_ids(texts: DataFrame, tokenizer: str) -> DataFrame:
    """Token ids of each text and its end, as little-endian 32-bit numbers: doc_id, ids."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ids, end = worker_ids(tokenizer), np.uint32(END).tobytes()
        for batch in batches:
            for begin, texts in slices(batch["text"]):
                coded = [b"".join([*(ids[w] for w in text[:-1]), end]) for text in texts]
                yield pa.RecordBatch.from_arrays(
                    [batch["doc_id"].slice(begin, len(texts)), pa.array(coded, pa.binary())], ["doc_id", "ids"])

    return texts.select(F.col("doc_id").cast("long"), "text").mapInArrow(run, "doc_id long, ids binary")


def stream_of(batch: pa.RecordBatch) -> np.ndarray:
    """The token ids of a batch of texts, one text after another."""
    return np.frombuffer(b"".join(batch["ids"].to_pylist()), dtype="<u4")


def tally(coded: DataFrame, count: Callable[[np.ndarray, np.ndarray], np.ndarray], size: int, apart: Iterable[int] = (0,)) -> np.ndarray:
    """Sum of ``count`` (``size`` numbers) over the tokens of all texts.

    It gets token ids, and for each of them the id that stands so many places later, for every number in ``apart``.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(size, dtype=np.int64)
        for batch in batches:
            stream = stream_of(batch)
            for places in apart:
                for begin in range(places, len(stream), COUNTED):
                    later = stream[begin:begin + COUNTED].astype(np.int64)
                    total += count(stream[begin - places:begin - places + len(later)], later)
        place = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(place), pa.array(total[place])], ["place", "n"])

    found = coded.mapInArrow(run, "place long, n long").groupBy("place").agg(F.sum("n").alias("n")).toArrow()
    total = np.zeros(size, dtype=np.int64)
    total[found["place"].to_numpy()] = found["n"].to_numpy()
    return total


def token_classes(coded: DataFrame, vocabulary: int) -> tuple[np.ndarray, np.ndarray]:
    """Class of every token id, and its natural log share in the class.

    Common ids have a class of their own. Rare ones are grouped by the common id
    that they follow most closely, which tells languages apart.
    """
    n = tally(coded, lambda _, ids: np.bincount(ids, minlength=vocabulary), vocabulary) + 0.01
    order = np.argsort(-n, kind="stable")
    own = attention.CLASSES - GROUPS
    classes, rest = np.zeros(len(n), dtype=np.int64), order[own:]
    classes[order[:own]] = np.arange(own)
    common = np.full(len(n), GROUPS)
    common[order[:GROUPS]] = np.arange(GROUPS)
    size = vocabulary * (GROUPS + 1)
    near = tally(coded, lambda before, ids: np.bincount(ids * (GROUPS + 1) + common[before], minlength=size), size,
                 range(1, NEAR + 1)).reshape(vocabulary, -1)[:, :GROUPS] + 0.1
    classes[rest] = own + (near / near.sum(axis=0))[rest].argmax(axis=1)
    return classes, np.log(n / np.bincount(classes, n, attention.CLASSES)[classes])


def fit_attention(coded: DataFrame, classes: np.ndarray) -> attention.Model:
    """Fit the attention model on all texts of ``coded``.

    Each task goes through its own texts, starting from a common model, and the
    tasks' models are averaged by their number of tokens. With several tasks the
    texts are dealt to ``ROUNDS``, each of which starts from the average before.
    """
    pairs = tally(coded, lambda ids, after: attention.count_pairs(classes[ids], classes[after]), attention.CLASSES ** 2, (1,))
    model, tasks = attention.start(pairs), int(pairs.sum()) // FITTED_TOKENS + 1
    rounds = ROUNDS if tasks > 1 else 1
    for number in range(rounds):
        def run(batches: Iterator[pa.RecordBatch], model: attention.Model = model) -> Iterator[pa.RecordBatch]:
            stream = np.concatenate([np.zeros(0, dtype="<u4"), *map(stream_of, batches)])
            fitted = np.concatenate([x.ravel() for x in attention.improve(model, classes[stream])]).astype(np.float64)
            yield pa.RecordBatch.from_arrays([pa.array(np.arange(len(fitted))), pa.array(fitted * len(stream)),
                                              pa.array(np.full(len(fitted), len(stream)))], ["place", "value", "tokens"])

        part = coded.where(F.pmod(F.xxhash64("doc_id", F.lit("round")), F.lit(rounds)) == number)
        dealt = part.repartition(-(-tasks // rounds), "doc_id").sortWithinPartitions("doc_id", "ids")
        found = dealt.mapInArrow(run, "place long, value double, tokens long").groupBy("place").agg(
            F.try_divide(F.sum("value"), F.sum("tokens")).alias("value")).orderBy("place").toArrow()["value"]
        if found.null_count == 0:
            sizes = np.cumsum([x.size for x in model])[:-1]
            model = attention.Model(*[x.astype(np.float32).reshape(old.shape) for x, old in zip(
                np.split(found.to_numpy(), sizes), model)])
    return attention.bounded(model)


class Words(dict):
    """Numbers the words of a task and keeps, per number, token classes and probabilities."""

    def __init__(self, language: Language, ids: WordIds):
        super().__init__()
        self.language, self.ids, self.new = language, ids, []
        self.flat, self.start, self.length = array("q"), array("q", [0]), array("q")
        self.inside, self.n, self.hashes = array("d"), array("q"), array("q")

    def __missing__(self, word: bytes) -> int:
        self[word] = number = len(self)
        self.new.append(word)
        return number

    def learn_new(self) -> None:
        """Fill in the tables for words numbered since the last call."""
        if not self.new:
            return
        language = self.language
        own = [np.frombuffer(self.ids[w] if w != END_WORD else np.uint32(END).tobytes(), dtype="<u4") for w in self.new]
        length = np.array([len(x) for x in own])
        ids = np.concatenate(own).astype(np.int64)
        self.flat.frombytes(language.classes[ids].tobytes())
        self.start.frombytes((self.start[-1] + np.cumsum(length)).tobytes())
        self.length.frombytes(length.tobytes())
        self.inside.frombytes(np.bincount(np.repeat(np.arange(len(own)), length), language.inside[ids], len(own)).tobytes())
        data = np.frombuffer(b" ".join(w if w != END_WORD else b"-" for w in self.new), dtype=np.uint8)
        hashes = word_hashes(data, np.array([0, len(data)]))[0].view(np.int64)
        counts = language.counts
        at = np.minimum(np.searchsorted(counts.words, hashes), max(len(counts.words) - 1, 0))
        n = np.where(counts.words[at] == hashes, counts.n[at], 0) if len(counts.words) else np.zeros(len(hashes), np.int64)
        n[[i for i, w in enumerate(self.new) if w == END_WORD]] = counts.ends
        self.n.frombytes(n.astype(np.int64).tobytes())
        self.hashes.frombytes(hashes.tobytes())
        self.new = []


def split(text: str) -> list[bytes]:
    return [*text.encode().lower().split(), END_WORD]


def word_probabilities(words: Words, texts: list[list[bytes]]) -> tuple[np.ndarray, np.ndarray]:
    """For all words of ``texts`` in turn: their number, and their log10 probability by attention alone."""
    numbers = np.fromiter((words[w] for text in texts for w in text), dtype=np.int64)
    words.learn_new()
    flat, start, length = (np.frombuffer(x, dtype=np.int64) for x in (words.flat, words.start, words.length))
    own = length[numbers]
    ends = np.cumsum(own)
    classes = flat[np.repeat(start[numbers] - ends + own, own) + np.arange(ends[-1])]
    # The end of the text before stands in front of each text.
    sizes = np.add.reduceat(own, np.cumsum([0, *map(len, texts)])[:-1])
    stream = np.insert(classes, np.cumsum(sizes) - sizes, words.language.classes[END])
    scores = attention.score_streams(words.language.model, stream, sizes + 1)
    of_word = np.bincount(np.repeat(np.arange(len(own)), own), scores, len(own))
    return numbers, (of_word + np.frombuffer(words.inside)[numbers]) / np.log(10)


def weigh_counts(texts: DataFrame, words: DataFrame, language: Language) -> float:
    """The weight of the word counts under which ``texts``, new to the attention model, are most likely.

    Their own words are taken out of the counts first. Probabilities by attention are rounded to a twentieth
    of a power of ten, so that a frequent word is a few rows.
    """
    shared = texts.sparkSession.sparkContext.broadcast(language)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = Words(shared.value, worker_ids(shared.value.tokenizer))
        for batch in batches:
            for _, part in slices(batch["text"]):
                numbers, attended = word_probabilities(table, part)
                inside = numbers != table[END_WORD]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.frombuffer(table.hashes, dtype=np.int64)[numbers[inside]]),
                     pa.array(np.round(attended[inside] * 20).astype(np.int64))], ["word", "level"])
                if len(table) > NUMBERED:
                    table = Words(shared.value, worker_ids(shared.value.tokenizer))

    seen = texts.select("text").mapInArrow(run, "word long, level long").groupBy("word", "level").agg(F.count("*").alias("times"))
    here = seen.groupBy("word").agg(F.sum("times").alias("here"), F.collect_list(F.struct("level", "times")).alias("seen"))
    found = here.join(words, "word").select((F.col("n") - F.col("here")).alias("left"), "here", "seen").checkpoint()
    tokens, gone = found.agg(F.coalesce(F.sum("here"), F.lit(0)), F.count_if(F.col("left") == 0)).first()
    if not tokens:
        return 0.5
    size = language.counts.total - tokens + 0.5 * (language.counts.distinct - gone + 1)
    base, weights = (F.col("left") + 0.5) / F.lit(size), np.linspace(0.01, 0.99, 50).tolist()
    each = found.select(base.alias("base"), F.explode("seen").alias("s")).select(
        "base", F.pow(F.lit(10.0), F.col("s.level") / 20).alias("attended"), "s.times")
    likely = each.agg(*[F.sum(F.col("times") * F.log10(F.lit(w) * F.col("base") + F.lit(1 - w) * F.col("attended")))
                        for w in weights]).first()
    return weights[int(np.argmax(likely))]


def learn(train: DataFrame, words: DataFrame, tokenizer: str) -> Language:
    """Fit the attention model, and mix it with the word counts of the whole of ``train``.

    Every text takes part: nine of ten, by a hash of ``doc_id``, fit the attention
    model, and the others tell how much the word counts weigh.
    """
    counts = summarize(words, train.count())
    apart = F.pmod(F.xxhash64("doc_id"), F.lit(10)) == 0
    coded = token_ids(train.where(~apart), tokenizer).checkpoint()
    vocabulary = max(worker_ids(tokenizer).tokenizer.get_vocab().values(), default=END) + 1
    classes, inside = token_classes(coded, vocabulary)
    language = Language(fit_attention(coded, classes), classes, inside, 0.5, counts, tokenizer)
    return language._replace(mixing=weigh_counts(train.where(apart), words, language))


def slices(texts: pa.Array) -> Iterator[tuple[int, list[list[bytes]]]]:
    """Index of the first text, and the words of consecutive texts, about ``SLICE`` characters together."""
    begin, size, held = 0, 0, []
    for i, text in enumerate(texts):
        text = text.as_py() or ""
        held.append(split(text))
        size += len(text)
        if size >= SLICE or i + 1 == len(texts):
            yield begin, held
            begin, size, held = i + 1, 0, []


def score_texts(docs: DataFrame, language: Language) -> DataFrame:
    """Score the common words of each whole text; its other words are listed by hash.

    Returns row (a number of its own), doc_id, n_tokens, score, n_known and base_sum
    over the common words, rare (the hash of each other word) and attended (the
    attention model's part of the probability, for each place of that word).
    """
    shared = docs.sparkSession.sparkContext.broadcast(language)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        language = shared.value
        words, row = Words(language, worker_ids(language.tokenizer)), TaskContext.get().partitionId() << 40
        weight = language.mixing
        for batch in batches:
            for begin, texts in slices(batch["text"]):
                numbers, attended = word_probabilities(words, texts)
                n = np.frombuffer(words.n, dtype=np.int64)[numbers]
                base = base_log10(language.counts, n)
                score = np.log10(weight * 10.0 ** base + (1 - weight) * 10.0 ** attended)
                sizes = np.array([len(text) for text in texts])
                first = np.cumsum(sizes) - sizes
                known = n > 0
                sums = [np.add.reduceat(x, first) for x in (
                    np.where(known, score, 0), known.astype(np.int64), np.where(known, base, 0))]
                rare, of_text = np.flatnonzero(~known), np.repeat(np.arange(len(texts)), sizes)
                hashes = np.frombuffer(words.hashes, dtype=np.int64)[numbers[rare]]
                order = np.lexsort((hashes, of_text[rare]))
                rare, hashes = rare[order], hashes[order]
                text = of_text[rare]
                # Places of one word in one text stand together.
                begins = np.flatnonzero(np.r_[len(rare) > 0, (np.diff(hashes) != 0) | (np.diff(text) != 0)])
                places = pa.ListArray.from_arrays(np.r_[begins, len(rare)].astype(np.int32),
                                                  (1 - weight) * 10.0 ** attended[rare])
                lists = np.searchsorted(text[begins], np.arange(len(texts) + 1)).astype(np.int32)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(row + np.arange(len(texts))), batch["doc_id"].slice(begin, len(texts)), pa.array(sizes),
                     *map(pa.array, sums), *(pa.ListArray.from_arrays(lists, x) for x in (hashes[begins], places))],
                    ["row", "doc_id", "n_tokens", "score", "n_known", "base_sum", "rare", "attended"])
                row += len(texts)
                if len(words) > NUMBERED:
                    words = Words(language, worker_ids(language.tokenizer))

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(
        run, "row long, doc_id long, n_tokens long, score double, n_known long, base_sum double, "
             "rare array<long>, attended array<array<double>>")


def text_likelihoods(docs: DataFrame, train: DataFrame, tokenizer: str) -> DataFrame:
    """Log10 probability of every text of ``docs``, under a model learned from ``train`` and under word counts alone.

    Words are runs of anything but ASCII white space, with A-Z in lower case; each
    text ends with one more token. ``tokenizer`` is a tokenizer's definition (JSON).

    Null and empty texts have that one token. Without training texts, all words are
    unknown. Repeated rows are scored alike, an empty table gives an empty result.
    Columns other than ``doc_id`` and ``text`` are ignored.
    Returns doc_id, n_tokens, n_known, train_tokens, base_score and score.
    """
    words = count_words(train).checkpoint()
    language = learn(train, words, tokenizer)
    scored = score_texts(docs, language).checkpoint()
    rare = scored.select("row", F.explode(F.arrays_zip("rare", "attended")).alias("w")).select("row", "w.rare", "w.attended")
    counts = language.counts
    share = (F.coalesce("n", F.lit(0)) + 0.5) / F.lit(counts.total + 0.5 * (counts.distinct + 1))
    found = rare.join(words, rare["rare"] == words["word"], "left").select(
        "row", "n", "attended", F.size("attended").alias("times"), share.alias("share")).groupBy("row").agg(
        F.sum(F.when(F.col("n") > 0, F.col("times")).otherwise(0)).alias("more_known"),
        F.sum(F.col("times") * F.log10("share")).alias("more_base"),
        F.sum(F.aggregate("attended", F.lit(0.0), lambda total, p: total + F.log10(
            F.lit(language.mixing) * F.col("share") + p))).alias("more_score"))
    return scored.drop("rare", "attended").join(found, "row", "left").select(
        "doc_id", "n_tokens", (F.col("n_known") + F.coalesce("more_known", F.lit(0))).alias("n_known"),
        F.lit(counts.total).cast("long").alias("train_tokens"),
        (F.col("base_sum") + F.coalesce("more_base", F.lit(0.0))).alias("base_score"),
        (F.col("score") + F.coalesce("more_score", F.lit(0.0))).alias("score"))


def document_likelihoods(spark: SparkSession, root: str) -> DataFrame:
    """Likelihood of every document, learned from four of five folds."""
    docs = documents(spark, root)
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"), encoding="utf-8") as file:
        scored = text_likelihoods(docs, docs.where(fold("doc_id", 5) != 1), file.read())
    return scored.withColumn("held_out", fold("doc_id", 5) == 1)
