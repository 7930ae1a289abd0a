"""Toxicity scores from a learned lexicon, misspellings included, with quotation told from abuse."""

from __future__ import annotations

import math
import re
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlens.llm.corpus import documents, fold
from ledgerlens.sources.tables import read_table

#: Labelled documents that the lexicon and the rates are learned from, at most.
TRAINING_DOCUMENTS = 20_000
THRESHOLD = 0.3
WORDS = re.compile(r"\w+")
QUOTES = {'"': '"', "“": "”", "„": "“", "«": "»", "‘": "’"}
#: Words that report what somebody else said.
REPORTING = {"said", "says", "called", "wrote", "quoted", "quote", "dijo", "dit", "sagte", "schrieb", "escribió", "écrit"}
WINDOW_WORDS, WINDOW_CHARS = 6, 80
#: Remembered words of a worker; the memory starts anew beyond this number.
REMEMBERED = 400_000


class Lexicon:
    """Trie of terms, walked together with the Levenshtein automaton of a word.

    A state of the automaton is a row of edit distances; branches whose row has
    no entry within the allowed distance are left. Terms of five letters or more
    match within one edit, shorter ones only exactly. ``exceptions`` are ordinary
    words near a term.
    """

    def __init__(self, terms: list[str], exceptions: set[str]):
        self.terms, self.exceptions, self.trie = set(terms), exceptions, {}
        for term in terms:
            node = self.trie
            for letter in term:
                node = node.setdefault(letter, {})
            node[""] = term
        # One edit leaves the first two or the last two letters as they are, and the length nearly so.
        near = [(t, n) for t in terms for n in range(len(t) - 1, len(t) + 2)]
        self.heads, self.tails = {(t[:2], n) for t, n in near}, {(t[-2:], n) for t, n in near}

    def match(self, word: str) -> str | None:
        if word in self.terms:
            return word
        size = len(word)
        if size < 4 or ((word[:2], size) not in self.heads and (word[-2:], size) not in self.tails):
            return None
        if word in self.exceptions:
            return None
        stack = [(self.trie, list(range(len(word) + 1)))]
        while stack:
            node, row = stack.pop()
            for letter, child in node.items():
                if letter == "":
                    if len(child) >= 5 and row[-1] <= 1:
                        return child
                    continue
                step = [row[0] + 1]
                for i, other in enumerate(word):
                    step.append(min(step[i] + 1, row[i + 1] + 1, row[i] + (letter != other)))
                if min(step) <= 1:
                    stack.append((child, step))
        return None


def is_quoted(text: str, start: int, end: int) -> bool:
    """Whether the term at [start, end) is cited: inside quotation marks, or just after a reporting word."""
    before, after = text[max(0, start - WINDOW_CHARS):start], text[end:end + WINDOW_CHARS]
    for opening, closing in QUOTES.items():
        open_at = before.rfind(opening)
        inside = before.count(opening) % 2 == 1 if opening == closing else open_at > before.rfind(closing)
        if open_at >= 0 and inside and closing in after:
            return True
    return not REPORTING.isdisjoint(WORDS.findall(before.lower())[-WINDOW_WORDS:])


class Scorer:
    """Counts abusive and quoted terms of texts; a worker keeps what it learned about words."""

    def __init__(self, lexicon: Lexicon):
        self.lexicon, self.clean, self.found = lexicon, set(), {}

    def count(self, text: str | None) -> tuple[int, int]:
        lowered = (text or "").lower()
        words = set(WORDS.findall(lowered))
        for word in words - self.clean - self.found.keys():
            term = self.lexicon.match(word)
            if term:
                self.found[word] = term
            else:
                self.clean.add(word)
        if len(self.clean) > REMEMBERED:
            self.clean = set()
        hits = words & self.found.keys()
        if not hits:
            return 0, 0
        quoted = [is_quoted(lowered, m.start(), m.end()) for m in WORDS.finditer(lowered) if m.group() in hits]
        return len(quoted) - sum(quoted), sum(quoted)


def count_terms(docs: DataFrame, lexicon: Lexicon) -> DataFrame:
    """Add ``n_abusive`` and ``n_quoted``, the lexicon terms of each whole text by their context."""
    def run(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        scorer = Scorer(lexicon)
        for texts in batches:
            yield pd.DataFrame([scorer.count(t) for t in texts], columns=["abusive", "quoted"])

    counts = F.pandas_udf(run, "abusive int, quoted int")
    return docs.withColumn("terms", counts("text"))


def evidence() -> F.Column:
    """Evidence class of a document: 0 no term, 1 only quoted terms, 2 to 5 by number of abusive terms."""
    return (F.when(F.col("terms.abusive") > 0, F.least(F.col("terms.abusive"), F.lit(4)) + 1)
            .when(F.col("terms.quoted") > 0, 1).otherwise(0))


def learn_lexicon(train: DataFrame) -> Lexicon:
    """Terms that mark toxic documents of ``train`` (text, toxic).

    A word's evidence counts each pair of neighbours once, so that passages copied
    between documents count once. A term's likelihood ratio against the base rate
    must exceed the number of words tried.
    """
    words = train.select("toxic", F.split(F.lower("text"), r"[^\p{L}\p{N}_]+").alias("w"))
    found = words.select("toxic", F.explode(F.expr(
        "transform(w, (x, i) -> struct(x AS word, hash(get(w, i - 1), get(w, i + 1)) AS around))")).alias("at"))
    contexts = found.groupBy("at.word", "at.around").agg(F.max("toxic").alias("toxic"))
    stats = contexts.groupBy("word").agg(F.sum("toxic").alias("k"), F.count("*").alias("n")).where(
        F.length("word") > 2).checkpoint()
    base = train.agg(F.avg("toxic")).first()[0]
    rate, tried = min(max(base or 0.0, 1e-3), 0.5), stats.count()
    p = (F.col("k") + 0.5) / (F.col("n") + 1)
    ratio = F.col("k") * F.log(p / rate) + (F.col("n") - F.col("k")) * F.log((1 - p) / (1 - rate))
    terms = [r.word for r in stats.where((p > 0.7) & (ratio > math.log(tried + 1) + 2)).select("word").collect()]
    lexicon = Lexicon(terms, set())
    near = F.pandas_udf(lambda ws: pd.Series([lexicon.match(w) is not None for w in ws]), "boolean")
    ordinary = stats.where((F.col("k") < F.col("n")) & ~F.col("word").isin(terms)).where(near("word"))
    return Lexicon(terms, {r.word for r in ordinary.select("word").collect()})


def learn_rates(train: DataFrame, lexicon: Lexicon) -> list[float]:
    """Share of toxic documents per evidence class, from ``train``.

    Rare classes lean on what is expected of them: no term 0.05, only quoted terms
    0.1, abusive terms 0.8, each weighing as much as ten documents. The rates never
    fall from one class to the next.
    """
    expected = [0.05, 0.1, 0.8, 0.8, 0.8, 0.8]
    seen = {r[0]: (r[1], r[2]) for r in count_terms(train, lexicon).groupBy(evidence()).agg(
        F.sum("toxic"), F.count("*")).collect()}
    rates: list[float] = []
    for level, prior in enumerate(expected):
        toxic, total = seen.get(level, (0, 0))
        rates.append(max([(toxic + 10 * prior) / (total + 10), *rates]))
    return rates


def score_toxicity(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Add ``score`` (0 to 1) and ``predicted`` (1 from a score of 0.3) to every row of ``docs``.

    Learns from rows of ``labels`` with a 0 or 1 in ``toxic`` whose document is in
    fold 0, 1 or 3 of four: at most ``TRAINING_DOCUMENTS`` of them, chosen by a
    hash of the id. Only the text decides a score. Null and empty texts score as
    texts without terms. Without labels no term is known and all score alike.
    Other columns pass through; columns named terms, score or predicted are replaced.
    """
    known = (labels.where(F.col("toxic").isin(0, 1) & (fold("doc_id", 4) != 2)).select("doc_id", "toxic")
             .orderBy(F.xxhash64("doc_id"), "doc_id", "toxic").limit(TRAINING_DOCUMENTS))
    train = docs.select("doc_id", "text").where("text IS NOT NULL").join(F.broadcast(known), "doc_id").select(
        "text", "toxic").checkpoint()
    lexicon = learn_lexicon(train)
    rates = F.array(*[F.lit(rate) for rate in learn_rates(train, lexicon)])
    return (count_terms(docs, lexicon).withColumn("score", F.get(rates, evidence()))
            .withColumn("predicted", (F.col("score") >= THRESHOLD).cast("int")))


def document_toxicity(spark: SparkSession, root: str) -> DataFrame:
    """Toxicity of every document, with the counts of abusive and quoted terms behind it."""
    scored = score_toxicity(documents(spark, root), read_table(spark, root, "labels"))
    return scored.select("doc_id", (fold("doc_id", 4) == 2).alias("held_out"), "score", "predicted",
                         F.col("terms.abusive").alias("n_abusive"), F.col("terms.quoted").alias("n_quoted"))
