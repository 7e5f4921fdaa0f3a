"""Each operator on small invented texts, with missing, empty, repeated and clashing values."""

import gzip
import hashlib
import math
import os
import re
import time
import zlib
from collections import Counter
from pathlib import Path

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from tessera.llm import cross_entropy, exact_dedup, language, line_dedup, packing, quality, toxicity, warc
from tessera.llm.bpe import encode_documents, word_tokens
from tessera.llm.tokens import byte_tokens

FOLDER = os.environ.get("TOKENIZER_DIR")
needs_tokenizers = pytest.mark.skipif(not FOLDER, reason="TOKENIZER_DIR is not set")
SCHEMA = "doc_id long, text string, score string, id int"
TEXTS = [None, "", " \n\t ", "Same Text", "same text", "ÉCOLE", "école", "1 2 3 !", "w " * 40000, "漢字 と かな <|endoftext|>"]


def table(spark, texts=TEXTS):
    rows = [(i, t, "clash", 1) for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, SCHEMA)


def vocabulary(name):
    return Path(FOLDER, name).read_text(encoding="utf-8")


def test_language_of_unseen_texts(spark):
    # Invented languages with different syllables.
    rng = np.random.default_rng(1)
    made = lambda parts: " ".join("".join(rng.choice(parts, 3)) for _ in range(30))
    rows = [(x, made(p)) for _ in range(20) for x, p in (("aa", ["ka", "ro", "mi"]), ("bb", ["sch", "elt", "un"]))]
    profiles = language.fit_language_profiles(spark.createDataFrame([*rows, (None, "x"), ("aa", None)], "lang string, text string"))
    texts = [made(["ka", "ro", "mi"]), made(["sch", "elt", "un"]).upper(), None, "12 !?", ""]
    got = [r.lang_pred for r in language.identify_language(table(spark, texts), profiles).orderBy("doc_id").collect()]
    assert got == ["aa", "bb", "und", "und", "und"]
    nothing = language.fit_language_profiles(spark.createDataFrame([], "lang string, text string"))
    assert {r.lang_pred for r in language.identify_language(table(spark), nothing).collect()} == {"und"}


def plain_cosines(texts, new):
    """TF-IDF cosines of a new text with all others, from the texts alone."""
    cut = [Counter(w[:4] for w in re.findall("[a-z]+", t.lower())) for t in [*texts, new]]
    holding = Counter(term for held in cut[:-1] for term in held)
    rarity = lambda term: math.log((1 + len(texts)) / (1 + holding[term])) + 1
    vectors = [{term: (1 + math.log(n)) * rarity(term) for term, n in held.items()} for held in cut]
    length = lambda v: math.sqrt(sum(x * x for x in v.values())) or 1
    last = vectors[-1]
    return [sum(x * last.get(t, 0) for t, x in v.items()) / length(v) / length(last) for v in vectors[:-1]]


def test_nearest_examples_equal_a_full_search(spark, monkeypatch):
    # Invented labels: some made-up rude words mark a text as toxic.
    rng = np.random.default_rng(2)
    rude, plain = ["grobbel", "snurk", "flabber"], [f"{a}{b}ing" for a in "bdfgk" for b in ("ala", "ore", "imu", "esi")]
    texts = [" ".join([*rng.choice(plain[i % 4 :: 4], 9), *(rng.choice(rude, 3) if i % 5 == 0 else [])]) for i in range(600)]  # every word in 2 to 20% of the texts
    known = spark.createDataFrame([*((i, int(i % 5 == 0)) for i in range(600)), (9999, 1), (3, None)], "doc_id long, toxic int")
    monkeypatch.setattr(toxicity, "FIRST_BLOCKS", 1)
    monkeypatch.setattr(toxicity, "COMMON_SHARE", 0.13)
    model = toxicity.fit_toxicity(table(spark, texts), known)
    opened = []
    search = toxicity.ToxicityModel.rare_parts
    monkeypatch.setattr(toxicity.ToxicityModel, "rare_parts", lambda m, blocks, *v: opened.append(len(blocks)) or search(m, blocks, *v))
    for text in ("a GROBBEL, and snurks", "flabber grobbel snurk snurk", f"{texts[7]} unseen", "balaing doreing"):
        places, cosines = model.neighbours(*model.vector(text.encode()), 5)
        expected = plain_cosines(texts, text)
        assert np.allclose(sorted(expected)[::-1][:5], cosines, atol=1e-6)
        assert np.allclose([expected[model.ids[p]] for p in places], cosines, atol=1e-6)
    assert model.largest.shape[1] == 5 and sum(opened) < 20
    new = table(spark, ["balaing and dore", "you grobbel snurk", None, ""])
    scored = toxicity.score_toxicity(new, model).orderBy("doc_id").collect()
    assert [r.predicted for r in scored] == [0, 1, 0, 0]
    assert all(0 <= r.score <= 1 for r in scored) and scored[1].evidence[0].toxic == 1
    empty = toxicity.fit_toxicity(table(spark, []), known)
    assert {r.score for r in toxicity.score_toxicity(new, empty).collect()} == {0.0}


def test_only_examples_of_opened_blocks_are_ranked(spark, monkeypatch):
    # Made-up texts and labels: each of five words fills one block of the index.
    texts = [["alfa", "brav", "char", "delt", "echo"][i % 5] for i in range(5 * toxicity.BLOCK)]
    known = spark.createDataFrame([(i, i % 2) for i in range(len(texts))], "doc_id long, toxic int")
    model = toxicity.fit_toxicity(table(spark, texts), known)
    monkeypatch.setattr(toxicity, "FIRST_BLOCKS", 1)
    ranked, partition = [], np.partition
    monkeypatch.setattr(np, "partition", lambda a, k: ranked.append(len(a)) or partition(a, k))
    places, _ = model.neighbours(*model.vector(b"delt"), 5)
    assert {texts[model.ids[p]] for p in places} == {"delt"} and ranked == [toxicity.BLOCK]


def test_scores_are_rates_of_toxic_texts():
    votes, rates = toxicity.rising_rates(np.array([0.1, 0.2, 0.3, 0.4, 0.5, 0.5]), np.array([0, 1, 0, 0, 1, 1]))
    assert votes.tolist() == [0.1, 0.2, 0.5] and rates.tolist() == [0, 1 / 3, 1]


def test_clean_words_that_begin_like_toxic_ones_stay_clean(spark):
    # Invented examples: insults among ordinary words, and the ordinary words alone.
    rng = np.random.default_rng(3)
    plain = [f"{a}{b}" for a in ("ba", "ce", "di", "fo", "gu") for b in ("lan", "mer", "nis", "pot")]
    texts = [" ".join([*rng.choice(plain, 8), *(["trash", "moron"] if i % 4 == 0 else [])]) for i in range(400)]
    labels = spark.createDataFrame([(i, int(i % 4 == 0)) for i in range(400)], "doc_id long, toxic int")
    model = toxicity.fit_toxicity(table(spark, texts), labels)
    assert len(model.labels) == 400 and all(w[:4] in model.terms for w in plain)
    new = ["The train leaves at nine.", "The committee met again and will publish more details.", "You moron, what trash."]
    scored = toxicity.score_toxicity(table(spark, new), model).orderBy("doc_id").collect()
    assert [r.predicted for r in scored] == [0, 0, 1]


@pytest.mark.parametrize("keep", ["smallest", "largest"])
def test_exact_duplicates_equal_grouping(spark, keep):
    texts = [*TEXTS, *["copy"] * 700, "Copy", *TEXTS]
    got = {r.doc_id: r for r in exact_dedup.exact_duplicates(table(spark, texts), keep=keep).collect()}
    groups = {}
    for i, t in enumerate(texts):
        groups.setdefault((t or "").encode().lower(), []).append(i)
    assert len(got) == len(texts)
    for content, ids in groups.items():
        stays = min(ids) if keep == "smallest" else max(ids)
        digest = hashlib.sha256(content).hexdigest()
        for i in ids:
            assert tuple(got[i]) == (i, stays, len(ids), i == stays, digest)
    assert exact_dedup.exact_duplicates(table(spark, [])).collect() == []


def plain_counts(text):
    """Counts by the definition, window by window."""
    words = [w for w in text.encode().split()]
    windows = [tuple(words[i : i + 8]) for i in range(len(words) - 7)]
    inside = {i + k for i, w in enumerate(windows) if windows.count(w) > 1 for k in range(8)}
    lines = [line for line in text.split("\n") if line.encode().split()]
    return (
        len(words),
        sum(len(w.decode()) for w in words),
        sum(text.count(c) for c in "#*$%&|<>"),
        sum(line in lines[:i] for i, line in enumerate(lines)),
        len(inside),
    )


@settings(max_examples=150, deadline=None)
@given(st.lists(st.sampled_from(["a", "b", "é#", "|", "\n", " \n", "c"]), max_size=60).map(" ".join))
def test_quality_counts_follow_their_definition(text):
    assert quality.text_counts(text.encode()) == plain_counts(text)


def test_quality_rules(spark):
    good = [f"this is invented text number {i} about the sea and the hills and a long walk home in the rain with {i * 7} birds overhead" for i in range(60)]
    junk = [" ".join(f"{w}***" for w in g.split()) for g in good[:30]]
    documents = table(spark, [*good, *junk, None, "", "few words"])
    labels = spark.createDataFrame([(i, 1) for i in range(50)], "doc_id long, quality int")
    ratios = quality.fit_quality(documents, labels)
    kept = [r.kept for r in quality.apply_quality_rules(documents, ratios).orderBy("doc_id").collect()]
    assert kept == [True] * 60 + [False] * 33
    assert not quality.fit_quality(table(spark, []), labels).any()


@needs_tokenizers
def test_packing_holds_every_token_once(spark):
    documents = table(spark, TEXTS * 3)
    pieces = packing.pack_documents(documents.repartition(3), vocabulary("byte_bpe_50k.json")).collect()
    tokenizer = Tokenizer.from_str(vocabulary("byte_bpe_50k.json"))
    line = {}
    for p in pieces:
        line[p.sequence_id * 1024 + p.offset] = p
    place, start = 0, {}
    for key in sorted(line):
        p = line[key]
        assert key == place and p.offset + p.length <= 1024 and p.start == start.get(p.doc_id, 0)
        ids = [*tokenizer.encode(TEXTS[p.doc_id % len(TEXTS)] or "", add_special_tokens=False).ids, 0]
        assert p.doc_tokens == len(ids)
        assert p.ids_crc32 == zlib.crc32(np.array(ids[p.start : p.start + p.length], "<u4").tobytes())
        start[p.doc_id] = p.start + p.length
        place += p.length
    assert len(start) == len(TEXTS) * 3 and place == sum(p.length for p in pieces)
    assert packing.pack_documents(table(spark, []), vocabulary("byte_bpe_50k.json")).collect() == []


@needs_tokenizers
@settings(max_examples=200, deadline=None)
@given(st.text(st.sampled_from("aAbcé ıİß'’s.,!0½́\u0085  \x1c\x1f\n漢한Σς<|>🙂"), max_size=80))
def test_encoders_equal_the_tokenizers_library(text):
    words, letters = word_tokens(vocabulary("word_bpe_49k.json")), byte_tokens(vocabulary("byte_bpe_50k.json"))
    assert words.encode(text) == words.whole(text)
    assert letters.encode(text).tolist() == letters.exact.encode(text, add_special_tokens=False).ids


@needs_tokenizers
def test_a_million_spaces_are_encoded_quickly():
    start = time.monotonic()
    assert len(byte_tokens(vocabulary("byte_bpe_50k.json")).encode("a" + " " * 1_000_000 + "b"))
    assert time.monotonic() - start < 10


@needs_tokenizers
def test_documents_survive_encoding(spark):
    tokenizer = Tokenizer.from_str(vocabulary("word_bpe_49k.json"))
    for r in encode_documents(table(spark), vocabulary("word_bpe_49k.json")).collect():
        ids = tokenizer.encode(TEXTS[r.doc_id] or "", add_special_tokens=False).ids
        assert np.frombuffer(r.ids, "<u4").tolist() == ids and r.n_tokens == len(ids)
        assert r.decoded == tokenizer.decode(ids, skip_special_tokens=False)


def plain_losses(texts, wanted):
    """Both mean losses of every text, from counts over all words and pairs, without a target text's own ones."""
    split = [t.lower().split() for t in texts]
    losses = []
    for counted in (wanted, range(len(texts))):
        total = sum(len(split[i]) for i in counted)
        unseen = 0.5 * total / sum(len(split[i]) for i in wanted)
        means = []
        for number, own in enumerate(split):
            others = [split[i] for i in counted if i != number or counted is not wanted]
            words, pairs = Counter(w for s in others for w in s), Counter(p for s in others for p in zip(s, s[1:]))
            shares = [(words[w] + unseen) / (total + 2 * unseen) for w in own]
            for i in range(1, len(own)):
                before = own[i - 1]
                shares[i] = (pairs[before, own[i]] + 20 * unseen * shares[i]) / (words[before] + 20 * unseen)
            means.append(-np.mean(np.log(shares or [1])))
        losses.append(means)
    return losses


def test_losses_equal_counts_over_all_words(spark, monkeypatch):
    rng = np.random.default_rng(5)
    texts = [" ".join(rng.choice(["sea", "moon", "Buy", "cheap", "now", "old"], rng.integers(1, 12))) for _ in range(90)]
    texts += ["once only", "once only", "rare é word", "", " "]
    wanted = set(range(0, 60, 2))
    labels = spark.createDataFrame([*((i, 1) for i in wanted), (4, 1), (1, 0), (3, None), (999, 1)], "doc_id long, quality int")
    target, background = plain_losses(texts, wanted)
    for size in (8 << 20, 300):
        monkeypatch.setattr(cross_entropy, "SLICE_TEXT", size)
        got = cross_entropy.loss_differences(table(spark, [*texts, None]).repartition(4), labels).orderBy("doc_id").collect()
        assert len(got) == len(texts) + 1 and [r.n_words for r in got[-4:]] == [3, 0, 0, 0]
        assert np.allclose([r.target_loss for r in got[:-1]], target, atol=1e-6)
        assert np.allclose([r.background_loss for r in got[:-1]], background, atol=1e-6)
    assert cross_entropy.loss_differences(table(spark, []), labels).count() == 0


def test_site_boilerplate_is_dropped_per_host(spark):
    rows = [(i, "a.example", f"Menu\nown text {i}\nMenu") for i in range(10)]
    rows += [(10, "b.example", "Menu\nother"), (11, None, None), (12, "", "Menu"), (13, "a.example", "own text 3")]
    got = {r.page_id: r for r in line_dedup.drop_site_boilerplate(spark.createDataFrame(rows, "page_id long, host string, text string")).collect()}
    assert got[3].text == "own text 3" and got[3].dropped_lines == 2
    assert got[10].text == "Menu\nother" and got[11].text == "" and got[12].text == "Menu" and len(got) == 14


def test_a_large_site_is_cleaned_in_parts(spark):
    rows = [(i, "a.example", f"Menu\nown text {i}") for i in range(900)]
    got = line_dedup.drop_site_boilerplate(spark.createDataFrame(rows, "page_id long, host string, text string")).collect()
    assert sorted((r.page_id, r.text, r.dropped_lines) for r in got) == [(i, f"own text {i}", 1) for i in range(900)]


def test_lines_on_a_few_percent_of_a_large_site_go(spark):
    rows = [(i, "a.example", f"own text {i}" + ("\nSee our offers" if i % 10 == 0 else "") + ("\nquoted twice" if i < 2 else "")) for i in range(1000)]
    got = line_dedup.drop_site_boilerplate(spark.createDataFrame(rows, "page_id long, host string, text string")).collect()
    assert sum(r.dropped_lines for r in got) == 100 and all("offers" not in r.text for r in got)
    assert sum("quoted twice" in r.text for r in got) == 2


def test_broken_and_very_long_texts_are_quick(spark):
    broken = "<p>seen</p>" + "<script><!-- " * 100_000
    pages = spark.createDataFrame([(1, "h", broken)], "page_id long, host string, html string")
    start = time.monotonic()
    assert warc.plain_text(broken.encode(), "text/html") == "seen"
    assert warc.plain_text(b"<p>seen" + b"<p " * 300_000, "text/html").startswith("seen")
    assert time.monotonic() - start < 2
    assert pages.select(line_dedup.visible_lines(F.col("html"))).first()[0].strip() == "seen"
    assert time.monotonic() - start < 10


def test_encoded_captures_give_their_text(spark):
    # A made-up capture: a compressed page sent in two chunks, with an empty header.
    body = gzip.compress(b"<p>packed text</p>")
    chunked = b"5\r\n" + body[:5] + b"\r\n" + f"{len(body) - 5:x};x=1\r\n".encode() + body[5:] + b"\r\n0\r\n\r\n"
    head = b"HTTP/1.1 200 OK\r\nTransfer-Encoding: chunked\r\nContent-Encoding: gzip\r\nX-Empty:\r\n\r\n"
    frame = spark.createDataFrame([(1, "<urn:uuid:1>", "u", "d", "sha1:SOURCE", bytearray(head + chunked))], "page_id long, record_id string, target_uri string, date string, sent string, block binary")
    got = {r.record_type: bytes(r.record) for r in warc.derive_records(frame, payload_digest="sent").collect()}
    assert b"\r\n\r\npacked text\r\n" in got["conversion"]
    assert b"source-payload-digest: sha1:SOURCE" in got["metadata"] and b"source-header-X-Empty: \r\n" in got["metadata"]


def test_derived_records_refer_to_their_response(spark):
    # A made-up capture, a block without HTTP headers and a missing one.
    block = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=latin-1\r\nETag: x1\r\n\r\n<p>caf\xe9 &amp; bar</p><script>no()</script><p>two"
    rows = [(1, "<urn:uuid:1>", "http://a.example/", "2023-01-01T00:00:00Z", bytearray(block)), (2, None, None, None, bytearray(b"<b>x</b>")), (3, "<urn:uuid:3>", "u", "d", None)]
    frame = spark.createDataFrame(rows, "page_id long, record_id string, target_uri string, date string, block binary")
    got = {(r.page_id, r.record_type): r for r in warc.derive_records(frame).collect()}
    assert len(got) == 6
    text, about = got[1, "conversion"], bytes(got[1, "metadata"].record)
    head, _, body = bytes(text.record).partition(b"\r\n\r\n")
    assert body == "café & bar\ntwo".encode() + b"\r\n\r\n" and f"Content-Length: {len(body) - 4}".encode() in head
    assert text.refers_to == "<urn:uuid:1>" and b"WARC-Refers-To: <urn:uuid:1>" in head
    assert b"source-header-ETag: x1" in about and warc.digest(block.partition(b"\r\n\r\n")[2]).encode() in about
    assert len({r.record_id for r in got.values()}) == 6
