"""Corpus operators against brute-force versions on small rows made up for the tests."""

from __future__ import annotations

import itertools
import os
import random
import re
import time
from collections import Counter

import numpy as np
import pytest
import tokenizers
from pyspark.sql import functions as F

from adtally.llm import (embeddings, fingerprints, labelled, languages, mixing, near_duplicates, packing, personal_data,
                         quality, repeated_passages, toxicity)
from adtally.llm.tokens import ByteTokens

DOCUMENT = "doc_id long, text string, lang string, source string"
WORDS = [a + b for a in "bdfgklmnprst" for b in ("a", "en", "ilo", "or", "ust")]


def prose(seed: int, n: int) -> list[str]:
    rng = random.Random(seed)
    return [rng.choice(WORDS) for _ in range(n)]


@pytest.fixture(scope="module")
def rows() -> list[tuple]:
    """Copies, near-copies, shared passages, odd and empty texts."""
    texts = [" ".join(prose(k, 60 + k)) for k in range(12)]
    for k in range(8):
        words = prose(1, 80)
        words[10 * k % 80] = "changed"
        texts.append(" ".join(words[:80 - k]))
    texts += [texts[3], texts[3], texts[3].upper(), "one", "One", "", None, " \t\n", "é😀" * 200, "ab" * 400,
              texts[5][100:260] + " end", "x" + texts[5][90:400]]
    return [(7 * k % 101, text, None if k % 9 == 0 else "en", f"s{k % 3}") for k, text in enumerate(texts)]


def components(ids, links) -> dict:
    lowest = {i: i for i in ids}
    changed = True
    while changed:
        changed = False
        for a, b in links:
            least = min(lowest[a], lowest[b])
            changed |= lowest[a] != least or lowest[b] != least
            lowest[a] = lowest[b] = least
    return lowest


@pytest.mark.parametrize("size", [2, 5])
def test_near_duplicates_match_all_pairs(spark, rows, size):
    def shingles(text):
        words = re.findall(r"[^\x20\x09-\x0D]+", "".join(c.lower() if "A" <= c <= "Z" else c for c in text or ""))
        return {tuple(words[i:i + size]) for i in range(len(words) - size + 1)} or ({tuple(words)} if words else set())
    sets = {r[0]: shingles(r[1]) for r in rows}
    links = [(a, b) for a, b in itertools.combinations(sets, 2)
             if sets[a] and 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b])]
    found = near_duplicates.near_duplicates(spark.createDataFrame(rows, DOCUMENT), size).collect()
    assert {r.doc_id: r.component_id for r in found} == components(sets, links)
    assert {r.doc_id: r.n_shingles for r in found} == {k: len(s) for k, s in sets.items()}


def test_a_large_node_of_near_copies_keeps_every_link(spark, monkeypatch):
    monkeypatch.setattr(near_duplicates, "SMALL_NODE", 10)
    monkeypatch.setattr(near_duplicates, "BLOCK", 7)
    base, rng, copies = prose(3, 120), random.Random(5), []
    for k in range(60):
        words = list(base)
        for _ in range(6):
            words[rng.randrange(120)] = f"w{rng.randrange(10**6)}"
        copies.append((k, " ".join(words), "en", "s"))
    sets = {k: {tuple(t.split()[i:i + 2]) for i in range(119)} for k, t, *_ in copies}
    links = [(a, b) for a, b in itertools.combinations(sets, 2) if 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b])]
    found = near_duplicates.near_duplicates(spark.createDataFrame(copies, DOCUMENT), 2).collect()
    assert {r.doc_id: r.component_id for r in found} == components(sets, links)


@pytest.mark.parametrize("common", [100, 3])
def test_repeated_passages_match_a_set_of_all_strings(spark, rows, monkeypatch, common):
    monkeypatch.setattr(repeated_passages, "COMMON", common)
    seen, expected = set(), {}
    for doc_id, text, *_ in sorted(rows):
        raw = (text or "").encode()
        strings = [raw[i:i + 50] for i in range(len(raw) - 49)]
        gone = {j for i, s in enumerate(strings) if s in seen for j in range(i, i + 50)}
        seen.update(strings)
        spans = sum(j - 1 not in gone for j in gone)
        expected[doc_id] = (len(raw), len(gone), spans, bytes(b for j, b in enumerate(raw) if j not in gone))
    found = repeated_passages.remove_repeated_passages(spark.createDataFrame(rows, DOCUMENT)).collect()
    assert {r.doc_id: (r.n_bytes, r.n_removed, r.n_spans, bytes(r.kept)) for r in found} == expected


def test_a_passage_that_many_documents_share_fills_no_bucket(spark):
    passage = " ".join(prose(1, 60))
    texts = [(k, f"{' '.join(prose(k + 10, 40))} {passage} {' '.join(prose(k + 5000, 40))}") for k in range(3000)]
    table = spark.createDataFrame(texts, "doc_id long, text string").coalesce(1)
    total = sum(len(t) for _, t in texts)
    dealt = table.mapInArrow(repeated_passages._deal(1000, 50, repeated_passages._common_strings(table, total)), repeated_passages._DEALT)
    most = dealt.where("runs > 0").groupBy("bucket").agg(F.sum("runs").alias("n")).agg(F.max("n")).first()[0]
    assert most < 1500


def test_packing_keeps_every_token_once(spark, rows):
    tokenizer = ByteTokens(os.environ["TOKENIZER_DIR"], added=True)
    pieces = packing.pack(spark.createDataFrame(rows, DOCUMENT), sequence_tokens=256).collect()
    texts, sequences = {}, {}
    for p in sorted(pieces, key=lambda p: (p.doc_id, p.start)):
        ids = np.frombuffer(p.ids, dtype="<u4").tolist()
        assert p.start == len(texts.setdefault(p.doc_id, []))
        texts[p.doc_id] += ids
        sequences.setdefault(p.sequence_id, []).append((p.offset, len(ids)))
    assert texts == {r[0]: [*tokenizer.encode(r[1] or ""), 0] for r in rows}
    for parts in sequences.values():
        ends = [sum(part) for part in sorted(parts)]
        assert [part[0] for part in sorted(parts)] == [0, *ends[:-1]] and ends[-1] <= 256


def test_packing_gives_the_ids_of_the_vocabulary_with_added_tokens(spark):
    reference = tokenizers.Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    # Texts made up for the test.
    texts = ["one <|endoftext|> two", "<|endoftext|>", "a  <|endoftext|><|endoftext|>\n\n b", "x<|endoftext|>y 12", "<|endoftext|", "plain  text "]
    table = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = {p.doc_id: np.frombuffer(p.ids, dtype="<u4").tolist() for p in packing.pack(table.coalesce(1)).collect()}
    assert found == {k: [*reference.encode(t, add_special_tokens=False).ids, 0] for k, t in enumerate(texts)}
    assert 50256 in found[0]


def test_level_packer_takes_the_level_with_least_squares():
    packer, rng = packing.LevelPacker(20), random.Random(1)
    for _ in range(500):
        size, before = rng.randrange(1, 20), packer.counts.copy()
        def squares(level):
            after = before.copy()
            after[level] -= level > 0
            after[level + size] += level + size < 20
            return int((after[1:20] ** 2).sum())
        allowed = [k for k in range(21 - size) if k == 0 or before[k]]
        _, level = packer.place(size)
        assert squares(level) == min(map(squares, allowed))


def test_embeddings_match_all_pairs(spark):
    rng = np.random.default_rng(2)
    base = rng.normal(size=(12, 32))
    vectors = [b + rng.normal(size=32) * 0.12 for b in base for _ in range(6)]
    table = [(k, v.tolist(), k % 2) for k, v in enumerate(vectors)] + [(90, vectors[0].tolist(), 0), (91, [0.0] * 32, 0),
             (92, None, 0), (93, [float("nan")] * 32, 0), (94, vectors[0].tolist(), None), (95, [], 0), (96, [1.0, None], 0)]
    unit = {k: np.array(v) / np.linalg.norm(v) for k, v, label in table if k < 91}
    label = {k: l for k, _, l in table}
    links = [(a, b) for a, b in itertools.combinations(unit, 2) if label[a] == label[b] and unit[a] @ unit[b] >= 0.93]
    count = Counter(itertools.chain(*links))
    found = embeddings.near_duplicate_vectors(spark.createDataFrame(table, "vec_id long, embedding array<double>, label long")).collect()
    assert {r.vec_id: (r.n_links, r.component_id) for r in found} == {
        k: (count[k], c) for k, c in components(label, links).items()}


@pytest.mark.parametrize("size", [1, 2, 4, 8, 16, 64, 300])
def test_most_embeddings_just_over_the_threshold_are_found(spark, size):
    rng = np.random.default_rng(4)
    vectors = np.repeat(rng.normal(size=(80, size)), 5, axis=0) + rng.normal(size=(400, size)) * 0.26
    unit = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    true = int((unit @ unit.T >= 0.93).sum()) - 400
    table = spark.createDataFrame([(k, v.tolist(), 1) for k, v in enumerate(vectors)], "vec_id long, embedding array<double>, label long")
    found = embeddings.near_duplicate_vectors(table).agg(F.sum("n_links")).first()[0]
    assert 0.97 * true <= found <= true


def test_personal_data_by_format_and_by_context(spark):
    # All numbers and addresses are made up for the test.
    texts = [f"please call my office at +1 (389) 555-{k:04d} today" for k in range(8)]
    texts += ["please call my office at 555-0123-77 today", "build 555-0199-12 is out", "a@b.c_d@e.f 300.1.1.1 1.2.3.4.5", None]
    table = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = {r.doc_id: [(s.kind, s.start, s.end) for s in r.spans] for r in personal_data.find_personal_data(table).collect()}
    assert found[0] == [("phone", 25, 42)]
    assert found[8] == [("phone", 25, 36)] and found[9] == [] and found[11] == []
    assert found[10] == [("email", 0, 5), ("email", 5, 11), ("ip", 22, 29)]
    clean = {r.doc_id: r.text for r in personal_data.redact(table).collect()}
    assert clean[0] == "please call my office at <PHONE> today" and clean[9] == texts[9] and clean[11] is None


def test_context_finds_spaced_numbers_spelled_addresses_and_text_edges(spark):
    # All numbers and addresses are made up for the test.
    texts = [f"please call my office at +1 (389) 555-{k:04d} today" for k in range(8)]
    texts += [f"Phone: +1 (389) 556-{k:04d}" for k in range(8)] + [f"+1 (389) 557-{k:04d} reaches me" for k in range(8)]
    texts += [f"write to me at jo{k}@example.org or a{k}@example.com" for k in range(8)]
    hidden = {"please call my office at {} today": ["0171 555 0199", "(030) 5550123", "555-0123-77"],
              "Phone: {}": ["555-0123-78", "01632 960 123"], "{} reaches me": ["555 0123 79"],
              "write to me at {} or never": ["jo [at] example.org", "jo.b at example dot org", "jo (AT) example (DOT) org"]}
    hidden = [(form, x) for form, found in hidden.items() for x in found]
    plain = ["the parts 0171 555 0188 are out", "we met at example.net once", "555-0123-66"]
    table = spark.createDataFrame(list(enumerate(texts + [f.format(x) for f, x in hidden] + plain)), "doc_id long, text string")
    clean = [r.text for r in personal_data.redact(table).orderBy("doc_id").collect()][len(texts):]
    assert clean == [f.format("<EMAIL>" if "write" in f else "<PHONE>") for f, _ in hidden] + plain


def test_very_many_spans_in_one_text(spark):
    # Addresses made up for the test.
    text = " ".join(f"é{k % 7} a{k}@example.org,b@c.d 10.0.{k % 256}.1" for k in range(15_000))
    row, = personal_data.redact(spark.createDataFrame([(1, text)], "doc_id long, text string")).collect()
    assert row.text == " ".join(f"é{k % 7} <EMAIL>,<EMAIL> <IP>" for k in range(15_000))


def test_mix_meets_weights_and_hands_shortages_to_siblings_first(spark):
    table = [(k, "w " * 10, "a" if k < 900 else "b", ("x" if k % 30 else "y") if k < 900 else "z") for k in range(1000)]
    docs = spark.createDataFrame(table, DOCUMENT)
    taken = mixing.mix_sources(docs, [F.col("lang"), F.col("source")], {("b",): 0.25}, budget_share=0.5, max_epochs=2)
    got = Counter((r.lang, r.source) for r in taken.collect())
    # 500 documents: 400 to a and 100 to b; y has 30 documents for two epochs, x takes the rest.
    assert got[("a", "y")] == 60 and abs(got[("a", "x")] - 340) <= 1 and abs(got[("b", "z")] - 100) <= 1


def test_fingerprints_compare_with_the_next_document(spark, rows):
    table = fingerprints.with_next(spark.createDataFrame(rows, DOCUMENT), "doc_id", F.col("doc_id"), "next")
    ids = sorted((r[0] for r in rows), reverse=True)
    assert {r.doc_id: r.next for r in table.collect()} == dict(zip(ids, ids[1:] + ids[:1]))
    a, b = " ".join(prose(1, 900)), " ".join(prose(2, 900))
    row = spark.createDataFrame([(a, a + " " + b)], "a string, b string").select(
        fingerprints.fingerprint(F.col("a")).alias("a"), fingerprints.fingerprint(F.col("b")).alias("b"))
    near = row.select(fingerprints.likeness(F.col("a"), F.col("b")), fingerprints.containment(F.col("a"), F.col("b"))).first()
    assert 0.35 < near[0] < 0.65 and near[1] == 1


def test_fingerprints_merge_into_those_of_the_whole(spark):
    texts = [" ".join(prose(k, n)) for k, n in enumerate([3, 5, 7, 40, 300, 0, 9])]
    words = lambda text: fingerprints.fingerprint(F.col(text))
    rows = spark.createDataFrame(list(itertools.permutations(texts, 2)), "a string, b string")
    for row in rows.select(fingerprints.merged(words("a"), words("b")).alias("merged"), words("a").alias("a"), words("b").alias("b")).collect():
        low = sorted({x for x in row.a + row.b if x < 2**32 // fingerprints.SCALE})
        assert row.merged == (low or sorted(row.a + row.b)[:1])


def test_fingerprint_report_of_no_documents(spark, tmp):
    spark.createDataFrame([], DOCUMENT).write.parquet(f"{tmp}/documents.parquet")
    assert fingerprints.fingerprint_report(spark, tmp).collect() == []


def test_documents_stay_where_they_are_when_leaves_are_few(spark, monkeypatch):
    docs = spark.createDataFrame([(k, "w " * (k % 30), "a", f"s{k % 3}") for k in range(200)], DOCUMENT)
    mix = lambda: sorted((r.doc_id, r.epoch) for r in mixing.production_mix(docs).collect())
    assert "Exchange hash" not in mixing.production_mix(docs)._jdf.queryExecution().toString()
    sent = mix()
    monkeypatch.setattr(mixing, "SENT_LEAVES", 0)
    assert mix() == sent and len(sent) > 100


def test_classifiers_on_held_out_texts(spark):
    rng, texts, labels = random.Random(3), [], []
    for k in range(400):
        words, bad = prose(k, 40 + k % 300), k % 4 == 0
        if bad:
            words[rng.randrange(len(words))] = "grumblewort"
        texts.append(" ".join(words))
        labels.append(float(bad))
    model = toxicity.fit(texts[:300], np.array(labels[:300]))
    scored = spark.createDataFrame([(t,) for t in texts[300:]], "text string").select(toxicity.toxicity_score("text", model).alias("s"))
    assert np.mean([(r.s >= 0.5) == bool(y) for r, y in zip(scored.collect(), labels[300:])]) > 0.95
    ruined = [t + " | # | # | # | #" * 12 if y else t for t, y in zip(texts, labels)]
    model = quality.fit(ruined[:300], 1 - np.array(labels[:300]))
    scored = spark.createDataFrame([(t,) for t in ruined[300:]], "text string").select(quality.quality_score("text", model).alias("s"))
    assert np.mean([(r.s < 0.5) == bool(y) for r, y in zip(scored.collect(), labels[300:])]) > 0.95


def test_labels_without_a_document_take_no_place_in_the_sample(spark):
    labels = spark.range(1000).selectExpr("id AS doc_id", "CAST(id % 2 AS int) AS toxic")
    documents = labels.where("doc_id % 100 < 2").selectExpr("doc_id", "concat('text ', doc_id) AS text")
    assert len(labelled.labelled_sample(documents, labels, "toxic", 20)) == 20
    assert len(labelled.labelled_sample(documents, labels, "toxic", 7)) == 7


def test_page_language_uses_all_evidence(spark):
    texts = [(k, " ".join(f"the{w}th" if k % 2 else f"der{w}ung" for w in prose(k, 30)), "en" if k % 2 else "de", "s") for k in range(20)]
    profiles = languages.language_profiles(spark.createDataFrame(texts, DOCUMENT))
    pages = [(k, f"http://www.site{k % 2}.{'com' if k % 2 else 'de'}/{k}", f"<html lang='{lang}'><script>x</script><p>{text}</p>")
             for k, text, lang, _ in texts]
    pages += [(50, "http://www.site0.de/empty", "<html></html>"), (51, None, None), (52, "http://new.org", pages[1][2])]
    found = {r.page_id: r for r in languages.identify_languages(
        spark.createDataFrame(pages, "page_id long, url string, html string"), profiles).collect()}
    assert all(found[k].lang == texts[k][2] for k in range(20))
    assert found[50].lang == "de" and found[50].text_lang is None and found[52].lang == "en" and len(found) == 23


def test_tags_left_open_take_the_rest_of_the_page(spark):
    pages = {"a <b>b</b> c": "a b c", "1 < 2 > 0": "1 < 2 > 0", "a<script>x</script >b<STYLE>y</style>c": "a b c",
             "a <script> b </style> c": "a", "a <p b": "a", None: "", "a <scripted>b": "a b", "x" + "<script " * 60_000: "x",
             "y" + "<script>" * 60_000: "y", "z" + "<" * 100_000 + "p>": "z" + "<" * 99_999}
    found = spark.createDataFrame([(p,) for p in pages], "html string").select("html", languages.visible_text(F.col("html")).alias("t"))
    started = time.monotonic()
    assert {r.html: r.t for r in found.collect()} == pages
    assert time.monotonic() - started < 20


OPERATORS = {
    "near_duplicates": lambda d: near_duplicates.without_near_duplicates(d),
    "repeated_passages": repeated_passages.remove_repeated_passages,
    "packing": packing.pack,
    "personal_data": personal_data.redact,
    "mixing": mixing.production_mix,
    "toxicity": lambda d: d.select("doc_id", toxicity.toxicity_score("text", toxicity.fit([], np.zeros(0)))),
    "quality": lambda d: d.select("doc_id", quality.quality_score("text", quality.fit([], np.zeros(0)))),
    "fingerprints": lambda d: fingerprints.with_next(d.select("doc_id", fingerprints.fingerprint(F.col("text")).alias("f")), "doc_id", F.col("f"), "n"),
}


@pytest.mark.parametrize("name", OPERATORS)
def test_odd_tables(spark, name):
    """Null ids, repeated rows and columns named like internal ones; then no rows at all."""
    schema = DOCUMENT + ", id long, node string, component string, epoch string, l0 string, spans string"
    odd = [(1, "some words here", None, None), (1, "some words here", None, None), (None, "no id", "en", "s"), (None, None, "", ""), (2, "", "de", "s")]
    table = spark.createDataFrame([(*r, 5, "n", "c", "e", "l", "s") for r in odd], schema)
    kept = {r.doc_id for r in OPERATORS[name](table).collect()}
    assert kept == {1, 2, None} or name == "mixing" and kept
    assert OPERATORS[name](table.limit(0)).collect() == []
