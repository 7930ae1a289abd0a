"""Language identification: per-word scores, and a Viterbi path that labels spans of mixed-language text."""

from __future__ import annotations

import sys
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlens.llm.corpus import documents, fold

#: Letter groups are hashed to this many slots, which bounds the model.
SLOTS = 1 << 16
#: Cost of changing the language between two words, in nats.
SWITCH = 8.0
#: First code point of each script range; the ranges end where the next one starts.
SCRIPTS = {0x0000: "latin", 0x0370: "greek", 0x0400: "cyrillic", 0x0530: "armenian", 0x0590: "hebrew",
           0x0600: "arabic", 0x0900: "indic", 0x0E00: "thai", 0x0F00: "other", 0x1100: "hangul", 0x1200: "other",
           0x1E00: "latin", 0x1F00: "greek", 0x2000: "other", 0x3040: "kana", 0x3100: "han", 0xAC00: "hangul",
           0xD800: "other", 0xF900: "han", 0xFB00: "latin", 0xFB1D: "hebrew", 0xFB50: "arabic", 0xFF00: "other"}
STARTS = np.array(list(SCRIPTS), dtype=np.uint32)
NAMES = sorted(set(SCRIPTS.values()))
SCRIPT_OF_RANGE = np.array([NAMES.index(name) for name in SCRIPTS.values()])
#: Whether each code point is a letter.
LETTER = np.fromiter((chr(c).isalpha() for c in range(sys.maxunicode + 1)), dtype=bool)
#: Characters handled at once, which bounds a task's memory.
SLICE = 2_000_000


class Words(NamedTuple):
    """Letters of several texts: their hash slots, the first letter of each word, its text and its script."""
    slots: np.ndarray
    starts: np.ndarray
    texts: np.ndarray
    scripts: np.ndarray


def letters_to_words(texts: list[str]) -> Words:
    """Split texts into words (runs of letters) and hash each letter with the two before it in its word."""
    codes = np.frombuffer("\n".join(texts).lower().encode("utf-32-le", "replace"), dtype=np.uint32)
    # Lower-casing may change a text's length, so the texts are told apart by their own lower-case lengths.
    ends = np.cumsum([len(t.lower()) + 1 for t in texts])
    where = np.flatnonzero(LETTER[codes])
    if not len(where):
        return Words(*[np.zeros(0, dtype=np.int64)] * 4)
    first = np.r_[True, np.diff(where) > 1]
    own = codes[where].astype(np.uint64)
    before = np.where(first, 1, np.r_[0, own[:-1]])
    further = np.where(first | np.r_[True, first[:-1]], 1, np.r_[0, 0, own[:-2]][:len(own)])
    mixed = (own * np.uint64(0x9E3779B97F4A7C15) + before.astype(np.uint64) * np.uint64(0xC2B2AE3D27D4EB4F)
             + further.astype(np.uint64) * np.uint64(0x165667B19E3779F9))
    slots = ((mixed ^ (mixed >> np.uint64(29))) * np.uint64(0xBF58476D1CE4E5B9) >> np.uint64(48)).astype(np.int64)
    starts = np.flatnonzero(first)
    scripts = SCRIPT_OF_RANGE[np.searchsorted(STARTS, codes[where[starts]], side="right") - 1]
    return Words(slots, starts, np.searchsorted(ends, where[starts], side="right"), scripts)


def slices(texts: list[str]) -> Iterator[tuple[int, list[str]]]:
    """Consecutive texts of about ``SLICE`` characters together, with the index of the first."""
    begin = size = 0
    for i, text in enumerate(texts):
        size += len(text)
        if size >= SLICE or i + 1 == len(texts):
            yield begin, texts[begin:i + 1]
            begin, size = i + 1, 0


class Model(NamedTuple):
    languages: list[str]
    weights: np.ndarray  # slot x language, log probability
    allowed: np.ndarray  # script x language


def learn(train: DataFrame) -> Model:
    """Letter-group and script frequencies per language, over all rows of ``train`` (text, lang)."""
    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        totals: dict[str, np.ndarray] = {}
        for batch in batches:
            for lang, texts in batch.groupby("lang")["text"]:
                total = totals.setdefault(lang, np.zeros(SLOTS + len(NAMES), dtype=np.int64))
                for _, part in slices(list(texts)):
                    words = letters_to_words(part)
                    total[:SLOTS] += np.bincount(words.slots, minlength=SLOTS)
                    total[SLOTS:] += np.bincount(words.scripts, minlength=len(NAMES))
        for lang, total in totals.items():
            used = np.flatnonzero(total)
            yield pd.DataFrame({"lang": lang, "slot": used, "n": total[used]})

    counts = (train.select("text", "lang").mapInPandas(count, "lang string, slot int, n long")
              .groupBy("lang", "slot").agg(F.sum("n").alias("n")).toPandas())
    languages = sorted(counts["lang"].unique())
    table = np.zeros((SLOTS + len(NAMES), len(languages)))
    table[counts["slot"], np.searchsorted(languages, counts["lang"])] = counts["n"]
    smoothed = table[:SLOTS] + 0.5
    shares = table[SLOTS:] / np.maximum(table[SLOTS:].sum(axis=0), 1)
    return Model(languages, np.log(smoothed / smoothed.sum(axis=0)).astype(np.float32), shares > 0.01)


def viterbi(scores: np.ndarray, first: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Best language per word of many texts at once; text i has ``counts[i]`` rows of ``scores`` from ``first[i]``.

    Step t treats word t of every text that has one. A word keeps the language of
    the word before or pays ``SWITCH``.
    """
    order = np.argsort(-counts, kind="stable")
    first, counts = first[order], counts[order]
    came = np.zeros(scores.shape, dtype=np.int8)
    best, keep = scores[first].astype(np.float64), np.arange(scores.shape[1], dtype=np.int8)
    last = np.empty_like(best)
    active = len(counts)
    for t in range(1, int(counts[0])):
        now = int(np.searchsorted(-counts, -t, side="left"))
        last[now:active] = best[now:active]
        active, best = now, best[:now]
        top = best.argmax(axis=1)
        jump = best[np.arange(now), top] - SWITCH
        stays = best >= jump[:, None]
        came[first[:now] + t] = np.where(stays, keep, top[:, None])
        best = np.where(stays, best, jump[:, None]) + scores[first[:now] + t]
    last[:active] = best
    path = np.zeros(len(scores), dtype=np.int64)
    state = last.argmax(axis=1)
    for t in range(int(counts[0]) - 1, -1, -1):
        now = int(np.searchsorted(-counts, -t, side="left"))
        at = first[:now] + t
        path[at] = state[:now]
        state[:now] = came[at, state[:now]]
    return path


def label_texts(texts: list[str], model: Model) -> pd.DataFrame:
    """Main language, its share of the letters, and the spans of each text."""
    out = pd.DataFrame({"lang_pred": "und", "score": 0.0, "spans": [[] for _ in texts]})
    words = letters_to_words(texts)
    if not len(words.starts) or not model.languages:
        return out
    scores = np.add.reduceat(model.weights[words.slots], words.starts, axis=0)
    narrowed = model.allowed[words.scripts]
    scores = np.where(narrowed | ~narrowed.any(axis=1, keepdims=True), scores, scores - 1e4)
    owners, first, counts = np.unique(words.texts, return_index=True, return_counts=True)
    path = viterbi(scores, first, counts)
    letters = np.diff(np.r_[words.starts, len(words.slots)])
    totals = np.zeros((len(texts), len(model.languages)))
    np.add.at(totals, (words.texts, path), letters)
    # A span begins where the text or the language changes.
    begins = np.flatnonzero(np.r_[True, (np.diff(words.texts) != 0) | (np.diff(path) != 0)])
    for begin, end in zip(begins, np.r_[begins[1:], len(path)]):
        text = words.texts[begin]
        out.at[text, "spans"].append((model.languages[path[begin]], int(end - begin)))
    main = totals[owners].argmax(axis=1)
    out.loc[owners, "lang_pred"] = np.array(model.languages, dtype=object)[main]
    out.loc[owners, "score"] = totals[owners, main] / totals[owners].sum(axis=1)
    return out


def identify_languages(docs: DataFrame, model: Model) -> DataFrame:
    """Add ``language``: lang_pred, score (its share of the letters) and spans (language, words) of each whole text.

    Null texts and texts without letters are ``und`` with score 0 and no spans. If
    no model language is written in a word's script, all of them compete for it.
    """
    spark = docs.sparkSession
    shared = spark.sparkContext.broadcast(model)

    def run(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            texts = [t or "" for t in batch]
            parts = [label_texts(part, shared.value) for _, part in slices(texts)]
            yield pd.concat(parts, ignore_index=True)

    kind = "lang_pred string, score double, spans array<struct<lang:string,words:int>>"
    return docs.withColumn("language", F.pandas_udf(run, kind)("text"))


def document_languages(spark: SparkSession, root: str) -> DataFrame:
    """Main language of every document, learned from three of four folds."""
    docs, held_out = documents(spark, root), fold("doc_id", 4) == 2
    model = learn(docs.where(~held_out & F.col("lang").isNotNull() & F.col("text").isNotNull()))
    return identify_languages(docs.select("doc_id", "text"), model).select(
        "doc_id", held_out.alias("held_out"), "language.lang_pred", "language.score",
        F.size("language.spans").alias("n_spans"))
