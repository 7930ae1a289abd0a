"""Corpus operators against plain versions, on small rows that include odd ones. All texts are made up for the tests."""

import hashlib
import os
import random
import tracemalloc
import zlib

import numpy as np
import pyarrow as pa
import pytest
import xxhash
from pyspark.sql import functions as F

from ledgerlens.llm import (
    attention, benchmark_overlap, html_text, language_spans, near_duplicates, order_minhash, packing,
    shards, text_likelihood, toxicity,
)
from ledgerlens.llm.shingles import shingle_sets

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, part int, length string"
WORDS = [a + b for a in ("ba", "ke", "lo", "mi", "nu", "ra", "so", "ti") for b in ("dan", "fel", "gor", "hun", "jas", "kip")]


def sentence(rng, n):
    return " ".join(rng.choice(WORDS) for _ in range(n))


@pytest.fixture(scope="module")
def texts():
    rng = random.Random(3)
    base = sentence(rng, 120)
    words = base.split()
    near = " ".join([*words[:60], "changed", *words[61:]])
    far = " ".join(words[:50]) + " " + sentence(rng, 70)
    out = [base, near, base, far, None, "", "   \n", "Two words", "two WORDS", "ärger über öl " * 40, sentence(rng, 5000)]
    return dict(enumerate(out + [sentence(rng, rng.randint(1, 60)) for _ in range(25)], start=10))


@pytest.fixture(scope="module")
def docs(spark, texts):
    """Documents with extra columns whose names the operators use themselves."""
    rows = [(i, t, "en", "s", len(t or ""), 7, "x") for i, t in texts.items()]
    return spark.createDataFrame(rows, SCHEMA).repartition(3).cache()


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], SCHEMA)


def shingles(text):
    words = (text or "").lower().split()
    return {tuple(words[i:i + 5]) for i in range(max(len(words) - 4, 1))} if words else set()


def test_near_duplicates_match_all_pairs(docs, texts, empty):
    sets = {i: shingles(t) for i, t in texts.items()}
    group = {i: i for i in texts}
    for _ in texts:
        for a in texts:
            for b in texts:
                common = len(sets[a] & sets[b])
                if sets[a] and 100 * common >= 75 * len(sets[a] | sets[b]):
                    group[a] = group[b] = min(group[a], group[b])
    got = near_duplicates.near_duplicate_groups(docs).collect()
    assert {r.doc_id: (r.n_shingles, r.component_id, r.kept) for r in got} == {
        i: (len(sets[i]), g, g == i) for i, g in group.items()}
    assert group[11] == 10 and group[13] == 13 and group[18] == 17
    assert near_duplicates.near_duplicate_groups(empty).count() == 0


def test_fingerprints_follow_edits(docs, texts, empty):
    got = {r.doc_id: r for r in order_minhash.edit_sensitivity(docs).collect()}
    ids = sorted(texts, reverse=True)
    for i, following in zip(ids, ids[1:] + ids[:1]):
        text, other = texts[i] or "", texts[following] or ""
        half = len(text) // 2
        edited = text[:len(text) - half] + other[:half]
        assert got[i].edited_sha256 == hashlib.sha256(edited.encode()).hexdigest()
        assert 0 <= got[i].near_edited <= 1 and 0 <= got[i].near_next <= 1
    assert got[10].fingerprint == got[12].fingerprint != got[13].fingerprint
    assert got[20].near_edited > got[20].near_next
    assert order_minhash.edit_sensitivity(empty).count() == 0


def plain_fingerprint(text):
    """For each of 64 hash functions, the two least numbered shingles of the whole text, hashed in text order."""
    def hashed(*values):
        seed = 42
        for v in values:
            seed = xxhash.xxh64_intdigest(v.encode() if isinstance(v, str) else v, seed)
        return seed

    def top(h):
        return h >> 31 & (1 << 31) - 1

    words, seen, numbered = text.split(), {}, []
    for at in range(max(len(words) - 2, min(len(words), 1))):
        h = top(hashed(*words[at:at + 3]))
        times = seen[h] = seen.get(h, -1) + 1
        numbered.append((top(hashed(h.to_bytes(8, "little"), times.to_bytes(4, "little"))) if times else h, at))
    least = [sorted(sorted(numbered, key=lambda n: (n[0] ^ j << 25, n[1]))[:2], key=lambda n: n[1]) for j in range(64)]
    return "".join(f"{hashed(*(h.to_bytes(8, 'little') for h, _ in pair)) >> 48:04X}" for pair in least if pair)


def test_fingerprints_match_a_plain_version(docs, texts):
    prints = docs.select("doc_id", order_minhash.fingerprint("text").alias("tuples")).select(
        "doc_id", order_minhash.as_text("tuples").alias("text"))
    got = {r.doc_id: r.text for r in prints.collect()}
    assert got == {i: plain_fingerprint(t or "") for i, t in texts.items()}


def test_fingerprints_tell_the_order_of_a_text(spark):
    rng = random.Random(12)
    rows = []
    for n in (50, 100, 250, 1000):
        for _ in range(30):
            words = [rng.choice(WORDS) + str(rng.randint(0, 99)) for _ in range(n)]
            rows.append((n, " ".join(words), " ".join(words[n // 2:] + words[:n // 2])))
    pairs = spark.createDataFrame(rows, "n int, a string, b string").select(
        "n", order_minhash.fingerprint("a").alias("a"), order_minhash.fingerprint("b").alias("b"))
    for n, near in pairs.select(
        "n", order_minhash.likeness("a", "b").alias("near")).groupBy("n").avg("near").collect():
        assert 0.3 < near < 0.6, n


def test_packing_is_gapless_and_exact(docs, texts, empty):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    from tokenizers import Tokenizer
    tokenizer = Tokenizer.from_file(path)
    got = sorted(packing.pack_documents(docs, path, capacity=256).collect(), key=lambda r: (r.doc_id, r.piece))
    expected = []
    for i, text in sorted(texts.items()):
        ids = np.array([*tokenizer.encode(text or "", add_special_tokens=False).ids, 1], dtype="<u4")
        expected += [(i, k, at, len(ids[at:at + 256]), zlib.crc32(ids[at:at + 256].tobytes()))
                     for k, at in enumerate(range(0, len(ids), 256))]
    assert [(r.doc_id, r.piece, r.start, r.length, r.ids_crc32) for r in got] == expected
    filled = {}
    for r in sorted(got, key=lambda r: (r.sequence_id, r.offset)):
        assert r.offset == filled.get(r.sequence_id, 0)
        filled[r.sequence_id] = r.offset + r.length
    assert max(filled.values()) <= 256 and len(filled) <= -(-sum(filled.values()) // 256) + 1
    assert packing.pack_documents(empty, path).count() == 0


def test_shards_are_balanced_and_slots_gapless(docs, texts, empty):
    got = shards.assign_shards(docs, shards=3).toPandas()
    assert len(got) == len(texts)
    assert all(sorted(g) == list(range(len(g))) for _, g in got.groupby("shard")["slot"])
    crc = dict(zip(got["doc_id"], got["text_crc32"]))
    assert all(crc[i] == zlib.crc32((t or "").encode()) for i, t in texts.items())
    assert shards.assign_shards(empty).count() == 0


def test_copies_share_a_shard_that_has_room(spark):
    rng = random.Random(6)
    copies = [t for n in (2, 3, 9, 40) for t in [sentence(rng, 20)] * n]
    rows = list(enumerate(copies + [sentence(rng, rng.randint(10, 30)) for _ in range(300)]))
    got = shards.assign_shards(spark.createDataFrame(rows, "doc_id long, text string"), shards=4).toPandas()
    assert got[got["doc_id"] < len(copies)].groupby("text_crc32")["shard"].nunique().tolist() == [1] * 4
    assert got.groupby("shard")["size"].sum().max() < 1.02 * got["size"].sum() / 4
    equal = spark.createDataFrame([(i, "one text") for i in range(400)], "doc_id long, text string")
    assert shards.assign_shards(equal, shards=4).groupBy("shard").count().count() == 4


def test_benchmark_passages_with_replaced_words(spark, empty):
    rng = random.Random(8)
    item = sentence(rng, 40)
    words = item.split()
    words[20] = "other"
    rows = [(1, f"{sentence(rng, 30)} {item.upper()} {sentence(rng, 30)}"), (2, " ".join(words)), (3, sentence(rng, 90)),
            (4, None), (5, ""), (5, "")]
    bench = spark.createDataFrame([(7, item), (8, None), (9, "too short")], "item_id long, text string")
    found = benchmark_overlap.find_overlaps(spark.createDataFrame(rows, "doc_id long, text string"), bench).collect()
    assert {(r.doc_id, r.item_id) for r in found} == {(1, 7), (2, 7)}
    first = next(r for r in found if r.doc_id == 1)
    assert (first.doc_start, first.n_words, first.n_equal) == (30, 40, 40)
    assert benchmark_overlap.find_overlaps(empty, bench).count() == 0


def test_most_passages_with_a_fifth_of_the_words_replaced_are_found(spark):
    rng = random.Random(9)
    items = {i: [rng.choice(WORDS) + str(rng.randint(0, 99)) for _ in range(20)] for i in range(300)}
    rows = []
    for i, words in items.items():
        changed = set(rng.sample(range(20), 4))
        rows.append((i, sentence(rng, 15) + " " + " ".join("new" if k in changed else w for k, w in enumerate(words))))
    middle = [rng.choice(WORDS) + str(rng.randint(0, 99)) for _ in range(59)]
    items |= {900: middle, 901: ["Exact", "copy", "of", "five", "words"], 902: middle[:4]}
    rows += [(900, " ".join([*middle[:20], *["x"] * 19, *middle[39:]])), (901, "an exact copy of five words"),
             (902, " ".join(middle[:4])), (903, "an exact copy of four words")]
    bench = spark.createDataFrame([(i, " ".join(w)) for i, w in items.items()], "item_id long, text string")
    found = benchmark_overlap.find_overlaps(spark.createDataFrame(rows, "doc_id long, text string"), bench).collect()
    pairs = {(r.doc_id, r.item_id): r for r in found}
    assert all(a == b for a, b in pairs) and sum(a < 300 for a, _ in pairs) >= 280
    assert {a for a, _ in pairs if a >= 300} == {900, 901}
    assert (pairs[900, 900].n_words, pairs[900, 900].n_equal) == (20, 20) and pairs[901, 901].doc_start == 1


def test_best_stretch_matches_all_stretches(spark):
    rng = random.Random(10)
    rows = [([1] * n, [rng.choice((1, 1, 1, 0, None)) for _ in range(n)]) for n in range(5, 45) for _ in range(4)]
    got = spark.createDataFrame(rows, "a array<int>, b array<int>").select("b", benchmark_overlap.best_stretch("a", "b").alias("s"))
    for b, s in got.collect():
        found = [(b[i:j].count(1), i - j) for i in range(len(b)) for j in range(i + 1, len(b) + 1) if b[i] == b[j - 1] == 1
                 and b[i:j].count(1) >= 0.75 * (j - i) and (j - i >= 13 or b[i:j].count(1) >= 0.75 * len(b))]
        assert (s and (s.n_equal, s.n_less)) == max(found, default=None)


def test_languages_and_their_spans(spark):
    """Two invented languages."""
    rng = random.Random(4)
    north = lambda n: " ".join(rng.choice(["skjel", "fjord", "hvem", "bjork", "kvelt"]) for _ in range(n))
    south = lambda n: " ".join(rng.choice(["amoria", "belluna", "casita", "dolcea", "enoria"]) for _ in range(n))
    train = spark.createDataFrame([("n", north(50)), ("s", south(50))] * 5, "lang string, text string")
    rows = [(1, north(20)), (2, south(20)), (3, north(30) + " " + south(10)), (4, None), (5, "12 34!"), (6, "")]
    out = language_spans.identify_languages(spark.createDataFrame(rows, "doc_id long, text string"), language_spans.learn(train))
    got = {r.doc_id: r.language for r in out.collect()}
    assert [got[i].lang_pred for i in range(1, 7)] == ["n", "s", "n", "und", "und", "und"]
    assert [(s.lang, s.words) for s in got[3].spans] == [("n", 30), ("s", 10)]
    assert got[4].score == 0 and 0.5 < got[3].score < 1


def test_only_letters_make_a_language():
    texts = ["！！，，", "１２", "", "\U00020000\U00020001", "a"]
    words = language_spans.letters_to_words(texts)
    assert sorted(set(words.texts.tolist())) == [3, 4]


def test_toxicity_finds_misspelled_terms_and_spares_quotation(spark):
    """The abusive term is an invented word."""
    lexicon = toxicity.Lexicon(["grumblex"], {"grumbles"})
    scorer = toxicity.Scorer(lexicon)
    assert scorer.count("you grumblex!") == scorer.count("you grumblx") == scorer.count("you GRUMMBLEX") == (1, 0)
    assert scorer.count('they wrote "grumblex" on it') == (0, 1)
    assert scorer.count("he grumbles") == scorer.count(None) == scorer.count("") == (0, 0)
    rng = random.Random(5)
    rows = [(i, sentence(rng, 20) + (" grumblex " + rng.choice(WORDS) if i % 4 == 0 else "")) for i in range(200)]
    docs = spark.createDataFrame([*rows, (900, None), (901, "")], "doc_id long, text string")
    labels = spark.createDataFrame([(i, int(i % 4 == 0)) for i in range(200)], "doc_id long, toxic int")
    got = {r.doc_id: r.predicted for r in toxicity.score_toxicity(docs, labels).collect()}
    assert all(got[i] == (i % 4 == 0) for i in range(200)) and got[900] == got[901] == 0
    assert toxicity.score_toxicity(docs.limit(0), labels).count() == 0


def test_page_text_layout():
    page = """<html><head><style>.ad {display: none}</style><title>t</title></head><body><h1>Head</h1><p>One <b>two</b>
      three<p>Next<div class="ad">hidden</div><ul><li>a<li>b</ul><table><tr><td>x<td>long cell<tr><td>wide one<td>y</table>"""
    assert html_text.visible_text(page) == "Head\n\nOne two three\n\nNext\n\n- a\n- b\n\nx         long cell\nwide one  y"
    assert html_text.visible_text(None) == html_text.visible_text("") == ""
    assert html_text.visible_text("<p>open <i>end") == "open end"


def test_page_text_without_end_of_head():
    for body in ("<body><p>seen</p>", "<p>seen", "<div>seen</div>", "seen"):
        assert html_text.visible_text(f"<html><head><meta charset=utf-8><title>t</title><style>p {{}}</style>{body}") == "seen"


def test_page_text_hidden_in_print_only():
    page = "<style{}>{}</style><p class=a>one</p><p class=b>two</p>"
    hide = ".a {display: none}"
    shown = {f"@media print {{{hide}}}": True, f"@media not screen{{{hide}}}": True, f"@media screen{{{hide}}}": False,
             f"@media print, screen {{{hide}}}": False, f"@media (min-width: 1px) {{{hide}}}": False,
             f"@media only print and (color) {{.b {{color: red}} {hide}}}": True, f"/* }} */ @import 'x'; {hide}": False,
             f"@media print {{.b {{display: none}}}} {hide}": False}
    for css, seen in shown.items():
        assert html_text.visible_text(page.format("", css)) == ("one\n\ntwo" if seen else "two"), css
    assert html_text.visible_text(page.format(" media=print", hide)) == "one\n\ntwo"


def test_page_text_of_broken_markup():
    text = html_text.visible_text
    assert text("<p>a<![foo[x]]>b") == "ab" and text("<p>a</p><![ ") == "a" and text("a<![CDATA[x]]>b") == "ab"
    assert text(f"<ol start={'9' * 5000}><li>a</ol>") == "1. a" and text("<ol start=-3><li>a<li>b</ol>") == "-3. a\n-2. b"
    for deep in ("<b>", "<div>", "<ul><li>", "<table><td>", "<i></b>"):
        assert text(deep * 20_000 + "end").endswith("end")
    rng = random.Random(2)
    parts = ["<", ">", "<!", "<![", "]]>", "<!--", "-->", "</", "&#", "&#99999999999;", "\n", " ", "a", "=", '"', "<pre>", "<style>",
             *(f"<{end}{tag}{rest}" for tag in "p li ol ul table tr td th caption pre div select option head body style b br".split()
               for end in ("", "/") for rest in (">", " hidden>", "/>", " style='display:none'>"))]
    for _ in range(3000):
        text("".join(rng.choice(parts) for _ in range(rng.randint(1, 40))))


def test_page_text_keeps_lines_of_preformatted_text():
    text = html_text.visible_text
    assert text("<p>x</p><pre>\nline1\n<b>line2</b>\n\n  <i>a</i> <i>b</i>\n</pre>y") == "x\n\nline1\nline2\n\n  a b\n\ny"


def test_page_text_hidden_by_tag_and_class():
    page = "<style>p.ad, DIV#x.y {{display:none}} ul li {{display:none}}</style>{}"
    for body, seen in {"<p class='big ad'>a": "", "<div class=ad>a": "a", "<div id=x class=y>a": "", "<div id=x>a": "a"}.items():
        assert html_text.visible_text(page.format(body)) == seen


def test_attention_scores_each_token_once():
    rng = np.random.default_rng(1)
    classes = rng.integers(0, 5, 4000)
    classes[1::2] = (classes[::2] + 1) % 5  # every second token follows from the one before
    model = attention.train(classes)
    long, short = classes[:300], classes[:2]
    both = attention.score_streams(model, np.r_[long, short], np.array([300, 2]))
    alone = attention.score_streams(model, long, np.array([300]))
    assert len(both) == 300 and np.allclose(both[:299], alone, atol=1e-4)
    assert both[:299:2].mean() > -0.6 > both[1:299:2].mean()


def test_tokens_of_long_texts_are_counted_in_pieces(spark, monkeypatch):
    monkeypatch.setattr(text_likelihood, "COUNTED", 4)
    ids = np.array([1, 2, 3, 1, 2, 3, 4, 1, 2, 1], dtype="<u4")

    def count(before, after):
        assert len(before) == len(after) <= 4
        return np.bincount(before * 5 + after, minlength=25)

    coded = spark.createDataFrame([(1, ids.tobytes())], "doc_id long, ids binary")
    expected = sum(np.bincount(ids[:-k] * 5 + ids[k:], minlength=25) for k in (1, 3))
    assert text_likelihood.tally(coded, count, 25, (1, 3)).tolist() == expected.tolist()


def test_hashing_words_takes_bounded_memory():
    texts = pa.array([" ".join(WORDS) * 40] * 800)
    tracemalloc.start()
    assert sum(map(len, shingle_sets(texts))) > 0
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert texts.nbytes > 6_000_000 and peak < 120_000_000


def test_likelihoods_beat_word_counts_on_new_texts(spark, docs, texts, empty):
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"), encoding="utf-8") as file:
        tokenizer = file.read()
    train = docs.where("doc_id != 13")
    got = {r.doc_id: r for r in text_likelihood.text_likelihoods(docs, train, tokenizer).collect()}
    counts = {}
    for i, text in texts.items():
        for word in [*(text or "").encode().lower().split(), None] if i != 13 else []:
            counts[word] = counts.get(word, 0) + 1
    total = sum(counts.values())
    for i, text in texts.items():
        words = [*(text or "").encode().lower().split(), None]
        base = sum(np.log10((counts.get(w, 0) + 0.5) / (total + 0.5 * (len(counts) + 1))) for w in words)
        assert (got[i].n_tokens, got[i].n_known, got[i].train_tokens) == (len(words), sum(w in counts for w in words), total)
        assert abs(got[i].base_score - base) < 1e-6 and got[i].score < 0
    assert abs(got[10].score - got[12].score) < 1e-4
    assert text_likelihood.text_likelihoods(empty, train, tokenizer).count() == 0
    assert text_likelihood.text_likelihoods(docs, empty, tokenizer).count() == len(texts)


def test_attention_learns_from_every_text(spark, monkeypatch):
    """Pairs of words that stand only in very long texts are learned too, by one task or by several."""
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"), encoding="utf-8") as file:
        tokenizer = file.read()
    rng = random.Random(4)
    rows = [(i, " ".join(rng.choice(("red house", "old tree")) for _ in range(20 if i % 10 else 6000))) for i in range(60)]
    rows = [(i, t if i % 10 else t.replace("red house", "green river")) for i, t in rows]
    train = spark.createDataFrame(rows, "doc_id long, text string")
    new = spark.createDataFrame([(1, "green river " * 30), (2, "river green " * 30)], "doc_id long, text string")
    for tokens in (text_likelihood.FITTED_TOKENS, 30_000):
        monkeypatch.setattr(text_likelihood, "FITTED_TOKENS", tokens)
        score = {r.doc_id: r.score for r in text_likelihood.text_likelihoods(new, train, tokenizer).collect()}
        assert score[1] > -25 and score[1] > score[2] - 1


def test_likelihoods_count_rare_words_in_full(docs, monkeypatch):
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"), encoding="utf-8") as file:
        tokenizer = file.read()
    scores = []
    for common in (text_likelihood.COMMON_WORDS, 0):
        monkeypatch.setattr(text_likelihood, "COMMON_WORDS", common)
        rows = text_likelihood.text_likelihoods(docs, docs, tokenizer).collect()
        scores.append([r.score for r in sorted(rows, key=lambda r: r.doc_id)])
    assert np.allclose(*scores, rtol=1e-6)


def test_pipeline_keeps_clean_documents(spark, data_dir):
    import corpus_pipeline
    docs = spark.read.parquet(os.path.join(data_dir, "sf0.001", "documents.parquet"))
    for name, stage in corpus_pipeline.STAGES[:-1]:
        left = stage(spark, docs, os.path.join(data_dir, "sf0.001"))
        assert left.columns == docs.columns
        assert left.count() > 0.7 * docs.count() and left.join(docs, "doc_id", "left_anti").count() == 0
    assert corpus_pipeline.run(spark, os.path.join(data_dir, "sf0.001")).where(F.col("length") > 4096).count() == 0
