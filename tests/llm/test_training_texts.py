"""Infilling texts, collocations and quality scores against plain versions. All texts are made up for the tests."""

import collections
import hashlib
import os
import random
import re

import numpy as np
import pyarrow as pa
import pytest

from ledgerlens.llm import collocations, infilling, text_quality
from ledgerlens.sources.tables import read_table

SCHEMA = "doc_id long, text string, lang string, n int, phrase string, score string, form string"
LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


@pytest.fixture(scope="module")
def rows():
    rng = random.Random(5)
    words = ["red", "Red", "blue", "new", "york", "city", "öl", "a-b", "\x00", "x y"]
    texts = [None, "", "\n", "\n\n\n", "no end", "one\ntwo\n", "holds <S> itself\nand more", "<P", "é\n" * 50, "... ,,\t ;",
             "New York City, new york city.\nnew york\tcity", " ".join(rng.choice(words) for _ in range(4000))]
    for _ in range(80):
        texts.append("".join(rng.choice(words) + rng.choice([" ", " ", "  ", "\t", "\n", ". ", "<P>" if rng.random() < .02 else " "])
                             for _ in range(rng.randint(1, 60))))
    out = [(i, t, rng.choice(["en", "de", None]), 3, "p", "s", "f") for i, t in enumerate(texts)]
    return [*out, out[20], out[20], (None, "no id\nat all\n", "en", None, None, None, None)]


@pytest.fixture(scope="module")
def docs(spark, rows):
    return spark.createDataFrame(rows, SCHEMA).repartition(5).cache()


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], SCHEMA)


def rearranged(doc_id, text):
    text = text or ""
    lines = re.findall(r"[^\n]*\n|[^\n]+", text)
    digest = hashlib.sha256(f"7:{'' if doc_id is None else doc_id}".encode()).hexdigest()
    first, second, _, order = (int(digest[i:i + 8], 16) for i in range(0, 32, 8))
    one, two = sorted((first % (len(lines) + 1), second % (len(lines) + 1)))
    prefix, middle, suffix = ("".join(part) for part in (lines[:one], lines[one:two], lines[two:]))
    if not text or re.search("<[PSM]>", text):
        return len(lines), "plain", None, None, text
    if order % 100 < 50:
        return len(lines), "spm", len(prefix), len(middle), f"<S>{suffix}<P>{prefix}<M>{middle}"
    return len(lines), "psm", len(prefix), len(middle), f"<P>{prefix}<S>{suffix}<M>{middle}"


def test_infilling_matches_plain_cuts_and_restores_texts(docs, rows, empty):
    got = infilling.restore_texts(infilling.rearrange_for_infilling(docs)).collect()
    expected = collections.Counter((r[0], *rearranged(r[0], r[1]), r[1] or "") for r in rows)
    assert collections.Counter(map(tuple, got)) == expected
    assert {r.form for r in got} == {"plain", "spm", "psm"}
    assert infilling.restore_texts(infilling.rearrange_for_infilling(empty)).collect() == []


def test_infilling_leaves_out_the_stated_share(docs):
    forms = {r.form for r in infilling.rearrange_for_infilling(docs, moved_percent=0).collect()}
    assert forms == {"plain"}


def strongest(rows, support, absorbed, top):
    """Collocations of two and three words by counting everything in memory."""
    seen, words = collections.Counter(), collections.Counter()
    for _, text, lang, *_ in rows:
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", (text or "").translate(LOWER)):
            found = re.findall(r"[^\x20\x09]+", piece)
            words[lang or "und"] += len(found)
            for k in (1, 2, 3):
                seen.update((lang or "und", *found[i:i + k]) for i in range(len(found) - k + 1))
    out = collections.defaultdict(list)
    for (lang, *phrase), a in seen.items():
        if len(phrase) < 2 or a < support:
            continue
        around = [n for (other, *longer), n in seen.items() if other == lang and len(longer) == 3 > len(phrase)
                  and n >= support and phrase in (longer[:2], longer[1:])]
        if any(100 * n >= absorbed * a for n in around):
            continue
        cuts = [(seen[(lang, *phrase[:k])], seen[(lang, *phrase[k:])]) for k in range(1, len(phrase))]
        score, _, left, right = min((1_000_000 * a * a // (x * y), k, x, y) for k, (x, y) in enumerate(cuts))
        out[lang].append((-score, -a, " ".join(phrase).encode(), left, right))
    return {(lang, rank, phrase.decode(), -a, left, right, words[lang], -score) for lang, found in out.items()
            for rank, (score, a, phrase, left, right) in enumerate(sorted(found)[:top], 1)}


@pytest.mark.parametrize("support, absorbed, top, shards", [(10, 50, 2000, 4), (2, 80, 15, 1), (3, 100, 2000, 7)])
def test_collocations_match_full_counts(docs, rows, support, absorbed, top, shards):
    got = collocations.collocations(docs, support=support, absorbed_percent=absorbed, top=top, shards=shards).collect()
    expected = strongest(rows, support, absorbed, top)
    assert len(got) == len(expected) > 10
    assert set(map(tuple, got)) == expected


def test_collocations_across_small_blocks(monkeypatch, rows):
    """The same phrases are found whatever the size of a block, also where a piece is longer than one."""

    batch = pa.RecordBatch.from_pydict({"lang": ["en"] * len(rows), "text": [r[1] or "" for r in rows]})

    def counts():
        total = collections.Counter()
        for _, numbers, ids, length, at, count in collocations.phrases(iter([batch]), 3):
            for place, n in zip(at, count):
                total[tuple(numbers.words[i] for i in ids[place:place + length])] += int(n)
        return total

    whole = counts()
    monkeypatch.setattr(collocations, "BLOCK", 64)
    monkeypatch.setattr(collocations, "REMEMBERED", 3)
    assert counts() == whole


def test_collocation_scores_beyond_64_bits(spark, monkeypatch):
    big = 3_000_000_000_000
    counted = spark.createDataFrame([("en", "", 9 * big), ("en", "a", 2 * big), ("en", "b", big + 7), ("en", "a b", big + 1)],
                                    "lang string, phrase string, n long")
    monkeypatch.setattr(collocations, "frequent_phrases", lambda *_: counted)
    row = collocations.collocations(counted).collect()[0]
    assert row.score == 1_000_000 * (big + 1) ** 2 // (2 * big * (big + 7))


def test_no_collocations_of_nothing(empty):
    assert collocations.collocations(empty).collect() == []


def test_quality_of_held_out_documents(spark, data_dir):
    root = os.path.join(data_dir, "sf0.01")
    scored = text_quality.document_quality(spark, root).where("held_out").join(
        read_table(spark, root, "labels").where("quality IS NOT NULL"), "doc_id").toPandas()
    poor = scored[scored.quality == 0]
    assert len(poor) >= 5
    assert (scored.predicted == scored.quality).mean() >= 0.95
    assert (poor.predicted == 0).mean() >= 0.8
    assert scored.score.nunique() > len(scored) / 2


def test_quality_of_odd_rows(spark, docs, rows, empty):
    labels = spark.createDataFrame([(i, i % 2) for i in range(60)] + [(61, None), (None, 1)], "doc_id long, quality int")
    got = text_quality.score_quality(docs, labels).collect()
    assert len(got) == len(rows) and all(0 <= r.score <= 1 and r.predicted == (r.score >= 0.3) for r in got)
    assert len({r.score for r in got if not r.text}) == 1
    assert [r.n for r in got].count(3) == len(rows) - 1
    assert text_quality.score_quality(empty, labels).collect() == []
    assert {r.score for r in text_quality.score_quality(docs, labels.limit(0)).collect()} == {0.5}


def test_pair_tables_learn_what_single_features_cannot():
    rng = np.random.default_rng(1)
    rows = rng.random((4000, 3))
    labels = ((rows[:, 0] > .5) != (rows[:, 1] > .5)).astype(float)
    model = text_quality.AdditiveModel(rows[:3000], labels[:3000])
    assert (0, 1) in model.pairs
    assert ((model.score(rows[3000:]) > .5) == labels[3000:]).mean() > .95
