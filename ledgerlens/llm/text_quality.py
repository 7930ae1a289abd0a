"""Text quality scores from a generalised additive model with pairwise interactions.

The model is a sum of lookup tables: one per feature and one per chosen pair of
features. Boosting goes round the features; each time a shallow tree over one
feature's bins is fitted to what is still unexplained, and added to that
feature's table. So every score can be read as a sum of a few named parts.
"""

from __future__ import annotations

import zlib
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlens.llm.corpus import documents, fold, text_or_empty
from ledgerlens.sources.tables import read_table

#: Labelled documents that the model is fitted on, at most.
TRAINING_DOCUMENTS = 20_000
THRESHOLD = 0.3
#: Bins per feature, and per side of a pair's table.
BINS, PAIR_BINS = 32, 8
#: Turns through all features (then pairs), share of each tree that is kept, pairs, and weight that pulls leaves to zero.
ROUNDS, RATE, PAIRS, PULL = 120, 0.15, 8, 2.0

_BYTE_CLASSES = {
    "upper": b"ABCDEFGHIJKLMNOPQRSTUVWXYZ", "digits": b"0123456789", "sentence_marks": b".,;:'\"-()", "calls": b"!?",
    "symbols": b"#$%&*+/<=>@[\\]^_`{|}~", "breaks": b"\n\r", "spaces": b" \t",
}
_CLASS_OF_BYTE = np.array([[byte in members for members in _BYTE_CLASSES.values()] for byte in range(256)], dtype=float)
FEATURES = ["length", *_BYTE_CLASSES, "word_length", "longest_word", "distinct_words", "repeated_neighbours", "distinct_lines",
            "compressed"]
#: Bytes compressed at once to see how much a text repeats itself.
PIECE = 32_768


def text_features(text: str) -> list[float]:
    """Features of one whole text, in the order of ``FEATURES``: mostly shares of bytes, words and lines."""
    data = text.encode()
    size, words, lines = len(data), data.split(), data.splitlines()
    shares = np.bincount(np.frombuffer(data, np.uint8), minlength=256) @ _CLASS_OF_BYTE / max(size, 1)
    count = max(len(words), 1)
    packed = sum(len(zlib.compress(data[i:i + PIECE], 1)) for i in range(0, size, PIECE))
    return [np.log1p(size), *shares, sum(map(len, words)) / count, np.log1p(max(map(len, words), default=0)),
            len(set(words)) / count, sum(map(bytes.__eq__, words[1:], words)) / count,
            len(set(lines)) / max(len(lines), 1), packed / max(size, 1)]


class AdditiveModel:
    """Lookup tables over binned features, fitted by cyclic boosting of shallow trees."""

    def __init__(self, rows: np.ndarray, labels: np.ndarray):
        """``rows`` has a column per feature, ``labels`` are 0 or 1. Without both labels every text scores alike."""
        known = len(labels)
        rate = (labels.sum() + 1) / (known + 2)
        self.base = float(np.log(rate / (1 - rate)))
        self.edges = [np.unique(np.quantile(column, np.linspace(0, 1, BINS + 1)[1:-1])) if known else np.zeros(0)
                      for column in rows.T]
        self.tables = np.zeros((rows.shape[1], BINS))
        self.pairs: list[tuple[int, int]] = []
        self.pair_tables = np.zeros((0, PAIR_BINS * PAIR_BINS))
        if 0 < labels.sum() < known:
            self._fit(self.bins(rows), labels.astype(float))

    def bins(self, rows: np.ndarray) -> np.ndarray:
        return np.stack([np.searchsorted(edges, column, "right") for edges, column in zip(self.edges, rows.T)], axis=1)

    @staticmethod
    def cell(bins: np.ndarray, pair: tuple[int, int]) -> np.ndarray:
        side = BINS // PAIR_BINS
        return bins[:, pair[0]] // side * PAIR_BINS + bins[:, pair[1]] // side

    def _fit(self, bins: np.ndarray, labels: np.ndarray) -> None:
        total = np.full(len(labels), self.base)

        def sums(cells: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
            chance = 1 / (1 + np.exp(-total))
            return (np.bincount(cells, labels - chance, size), np.bincount(cells, chance * (1 - chance), size))

        for _ in range(ROUNDS):
            for feature, table in enumerate(self.tables):
                step = RATE * interval_tree(*sums(bins[:, feature], BINS))
                table += step
                total += step[bins[:, feature]]
        shape = (PAIR_BINS, PAIR_BINS)
        gains = {pair: quadrants(*[s.reshape(shape) for s in sums(self.cell(bins, pair), PAIR_BINS ** 2)])[0]
                 for pair in combinations(range(bins.shape[1]), 2)}
        self.pairs = sorted(gains, key=lambda pair: (-gains[pair], pair))[:PAIRS]
        self.pair_tables = np.zeros((len(self.pairs), PAIR_BINS ** 2))
        cells = [self.cell(bins, pair) for pair in self.pairs]
        for _ in range(ROUNDS):
            for cell, table in zip(cells, self.pair_tables):
                step = RATE * quadrants(*[s.reshape(shape) for s in sums(cell, PAIR_BINS ** 2)])[1].ravel()
                table += step
                total += step[cell]

    def score(self, rows: np.ndarray) -> np.ndarray:
        """Chance of label 1 for each row of features: table entries added up, then squashed to 0..1."""
        bins = self.bins(rows)
        total = self.base + self.tables[np.arange(len(self.tables)), bins].sum(axis=1)
        for pair, table in zip(self.pairs, self.pair_tables):
            total += table[self.cell(bins, pair)]
        return 1 / (1 + np.exp(-total))


def leaf(slope: np.ndarray, weight: np.ndarray) -> np.ndarray:
    return slope / (weight + PULL)


def interval_tree(slopes: np.ndarray, weights: np.ndarray, depth: int = 2) -> np.ndarray:
    """Value per bin of a tree that halves the bins ``depth`` times where that explains most."""
    if depth == 0 or len(slopes) < 2:
        return np.full(len(slopes), leaf(slopes.sum(), weights.sum()))
    left, left_weight = np.cumsum(slopes)[:-1], np.cumsum(weights)[:-1]
    gain = left ** 2 / (left_weight + PULL) + (slopes.sum() - left) ** 2 / (weights.sum() - left_weight + PULL)
    at = int(np.argmax(gain)) + 1
    return np.r_[interval_tree(slopes[:at], weights[:at], depth - 1), interval_tree(slopes[at:], weights[at:], depth - 1)]


def quadrants(slopes: np.ndarray, weights: np.ndarray) -> tuple[float, np.ndarray]:
    """Gain and cell values of the tree that cuts a table once on each side, where that explains most."""
    corner, corner_weight = (np.cumsum(np.cumsum(s, 0), 1) for s in (slopes, weights))

    def split(c: np.ndarray) -> np.ndarray:
        inner, right, below = c[:-1, :-1], c[:-1, -1:], c[-1:, :-1]
        return np.stack([inner, right - inner, below - inner, c[-1, -1] - right - below + inner])

    slope, weight = split(corner), split(corner_weight)
    gain = (slope ** 2 / (weight + PULL)).sum(axis=0)
    i, j = np.unravel_index(int(np.argmax(gain)), gain.shape)
    values = leaf(slope[:, i, j], weight[:, i, j]).reshape(2, 2)
    return float(gain[i, j]), values[(np.arange(len(slopes)) > i).astype(int)][:, (np.arange(slopes.shape[1]) > j).astype(int)]


def feature_rows(texts: pa.Array) -> np.ndarray:
    return np.array([text_features(text.as_py()) for text in texts], dtype=float).reshape(-1, len(FEATURES))


def fit_quality(docs: DataFrame, labels: DataFrame) -> AdditiveModel:
    """The model of labelled documents outside fold 0 of five: at most ``TRAINING_DOCUMENTS``, chosen by a hash of the id."""
    known = (labels.where(F.col("quality").isin(0, 1) & (fold("doc_id", 5) != 0)).select("doc_id", "quality")
             .orderBy(F.xxhash64("doc_id"), "doc_id", "quality").limit(TRAINING_DOCUMENTS))
    measure = F.arrow_udf(lambda texts: pa.array(feature_rows(texts).tolist(), pa.list_(pa.float64())), "array<double>")
    rows = docs.select("doc_id", text_or_empty().alias("text")).join(F.broadcast(known), "doc_id").select(
        measure("text").alias("features"), "quality").toPandas()
    order = np.lexsort(np.array(rows["features"].tolist(), dtype=float).reshape(-1, len(FEATURES)).T)
    rows = rows.iloc[order]
    return AdditiveModel(np.array(rows["features"].tolist(), dtype=float).reshape(-1, len(FEATURES)),
                         rows["quality"].to_numpy(dtype=float))


def score_quality(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Add ``score`` (0 to 1, higher for better texts) and ``predicted`` (1 from a score of 0.3) to every row of ``docs``.

    Learns from ``labels`` with a 0 or 1 in ``quality``, see ``fit_quality``; only
    the text decides a score. Null texts score as empty ones. Without labels all
    score 0.5; if all labels agree, all score alike. Equal texts have equal scores.
    Other columns pass through; columns named score or predicted are replaced.
    """
    model = docs.sparkSession.sparkContext.broadcast(fit_quality(docs, labels))
    score = F.arrow_udf(lambda texts: pa.array(model.value.score(feature_rows(texts))), "double")
    return docs.withColumn("score", score(text_or_empty())).withColumn(
        "predicted", (F.col("score") >= THRESHOLD).cast("int"))


def document_quality(spark: SparkSession, root: str) -> DataFrame:
    """Quality of every document."""
    return score_quality(documents(spark, root), read_table(spark, root, "labels")).select(
        "doc_id", (fold("doc_id", 5) == 0).alias("held_out"), "score", "predicted")
