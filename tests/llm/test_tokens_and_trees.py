"""Token alignment, best-fit packing and the prefix trie against plain Python on small rows made up for the tests."""

from __future__ import annotations

import hashlib
import os
import random
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest
import sentencepiece
import tokenizers

from adtally.llm import best_fit, packing, prefix_trie, token_alignment
from adtally.llm.tokens import WordTokens

FOLDER = os.environ["TOKENIZER_DIR"]
TEXTS = ["Don't stop: 1,234 words — naïve café, 日本語 😀!", "", None, "a", " ", "  two  spaces ", "tab\tand\nline\r\n end ",
         "the cat sat on the mat", "the cat sat on the mat", "the mat", "<|endoftext|> and <s> are plain </s> here", "=" * 700,
         "▁ lower one eighth block", "é combining", "ΣΑΣ and ŞİŞ", "x" * 300 + " " * 300 + "y", "ﬁne ½ ①"]
DOCUMENT = "doc_id long, text string"


@pytest.fixture
def many_ranges(spark):
    """Keep small ranges apart, as large ones would be, so that work crosses their borders."""
    name = "spark.sql.adaptive.coalescePartitions.enabled"
    before = spark.conf.get(name)
    spark.conf.set(name, "false")
    yield
    spark.conf.set(name, before)


def token_bytes(text: str) -> list[list[tuple[int, bytes]]] | None:
    """The ids and bytes of both tokenizers' tokens, or None where they do not give the text back."""
    by_byte = tokenizers.Tokenizer.from_file(f"{FOLDER}/byte_bpe_50k.json")
    by_byte.encode_special_tokens = True
    plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = [b for b in range(256) if b not in plain]
    letters = {chr(b): b for b in plain} | {chr(256 + k): b for k, b in enumerate(others)}
    a = [(i, bytes(letters[c] for c in by_byte.id_to_token(i))) for i in by_byte.encode(" " + text).ids]
    pieces = sentencepiece.SentencePieceProcessor(model_file=f"{FOLDER}/piece_bpe_32k.model")
    b = [(i, bytes([int(pieces.id_to_piece(i)[3:-1], 16)]) if pieces.is_byte(i)
          else pieces.id_to_piece(i).replace("▁", " ").encode()) for i in pieces.encode(text)]
    whole = (" " + text).encode()
    return [a, b] if text and b"".join(t for _, t in a) == whole == b"".join(t for _, t in b) else None


def ends(tokens: list[tuple[int, bytes]]) -> list[int]:
    return np.cumsum([len(t) for _, t in tokens]).tolist()


def test_alignment_matches_a_comparison_of_all_tokens(spark):
    rows = [(k, text) for k, text in enumerate(TEXTS)]
    links, groups = {}, {}
    for key, text in rows:
        both = token_bytes(text or "")
        links[key], groups[key] = [], []
        if both:
            (a, b), (a_end, b_end) = both, map(ends, both)
            links[key] = [(a[i][0], b[j][0]) for i in range(len(a)) for j in range(len(b))
                          if a_end[i] - len(a[i][1]) < b_end[j] and b_end[j] - len(b[j][1]) < a_end[i]]
            cuts = [0, *sorted(set(a_end) & set(b_end))]
            groups[key] = [[[str(i) for (i, _), e in zip(side, at) if low < e <= high] for side, at in ((a, a_end), (b, b_end))]
                           for low, high in zip(cuts, cuts[1:])]
    count = Counter(link for held in links.values() for link in set(held))
    most = {a: max(n for (x, _), n in count.items() if x == a) for a, _ in count}
    documents = spark.createDataFrame(rows, DOCUMENT)
    written = {k: ";".join("|".join(",".join(side) for side in g) for g in found) for k, found in groups.items()}
    assert {r.doc_id: r.groups for r in token_alignment.token_groups(documents).collect()} == written
    assert sum(map(bool, written.values())) > 8 and not written[12]
    for row in token_alignment.align_tokens(documents).collect():
        held = links[row.doc_id]
        assert (row.n_groups, row.n_links) == (len(groups[row.doc_id]), len(held))
        assert (row.n_best, row.count_sum) == (sum(count[x] == most[x[0]] for x in held), sum(count[x] for x in held))
        text = written[row.doc_id]
        assert row.groups == (hashlib.sha256(text.encode()).hexdigest() if text else "")


def test_common_cuts_equal_an_intersection():
    rng = np.random.default_rng(2)
    for size in (1, 2, 5, 300):
        a, b, starts = [], [], [0]
        for k in range(6):  # texts of 1000 bytes each
            a.append(np.append(np.sort(rng.choice(999, size, replace=False)), 999) + 1000 * k)
            b.append(np.append(np.sort(rng.choice(999, 200, replace=False)), 999) + 1000 * k)
            starts.append(starts[-1] + size + 1)
        a, b = np.concatenate(a), np.concatenate(b)
        assert a[token_alignment.common_cuts(a, b, np.array(starts))].tolist() == np.intersect1d(a, b).tolist()


def test_word_tokens_are_those_of_the_tokenizer():
    plain = tokenizers.Tokenizer.from_file(f"{FOLDER}/word_bpe_49k.json")
    ids, at = WordTokens(FOLDER).encode(pa.array(TEXTS))
    assert [ids[i:j].tolist() for i, j in zip(at, at[1:])] == [plain.encode(t or "", add_special_tokens=False).ids for t in TEXTS]


def test_packing_takes_a_million_spaces(spark):
    plain = tokenizers.Tokenizer.from_file(f"{FOLDER}/byte_bpe_50k.json")
    text = "before" + " " * 1_000_000 + "<|endoftext|>"
    pieces = packing.pack(spark.createDataFrame([(1, text)], DOCUMENT)).collect()
    ids = np.concatenate([np.frombuffer(p.ids, "<u4") for p in sorted(pieces, key=lambda p: p.start)])
    assert ids.tolist() == [*plain.encode(text, add_special_tokens=False).ids, 0]


def best_fit_decreasing(sizes: list[int], capacity: int) -> int:
    gaps: list[int] = []
    for size in sorted(sizes, reverse=True):
        fitting = [g for g in gaps if g >= size]
        if fitting:
            gaps.remove(min(fitting))
        gaps.append((min(fitting) if fitting else capacity) - size)
    return len(gaps)


@pytest.mark.parametrize("name, sizes", [
    ("mixed", [random.Random(1).choice([3, 10, 30, 45, 60, 90]) for _ in range(600)]),
    ("one size", [34] * 200), ("whole sequences", [100] * 20), ("tiny", [1] * 950)])
def test_best_fit_needs_hardly_more_than_one_by_one(spark, many_ranges, name, sizes):
    items = spark.createDataFrame(list(enumerate(sizes)), "id long, size int")
    used = defaultdict(list)
    for row in best_fit.best_fit(items, 100).collect():
        used[row.sequence_id].append((row.offset, sizes[row.id]))
    assert sum(map(len, used.values())) == len(sizes)
    for pieces in used.values():
        pieces.sort()
        assert [offset for offset, _ in pieces] == [sum(s for _, s in pieces[:k]) for k in range(len(pieces))]
        assert sum(s for _, s in pieces) <= 100
    assert len(used) <= 1.02 * best_fit_decreasing(sizes, 100) + 1


def test_best_fit_packing_keeps_every_token(spark):
    rows = [(k, text) for k, text in enumerate([*TEXTS, "long words here " * 40, None])] + [(None, "no id"), (3, "a")]
    plain = tokenizers.Tokenizer.from_file(f"{FOLDER}/word_bpe_49k.json")
    found = defaultdict(list)
    for p in best_fit.pack_best_fit(spark.createDataFrame(rows, DOCUMENT), sequence_tokens=50).collect():
        found[p.doc_id].append((p.piece, p.start, np.frombuffer(p.ids, "<u4").tolist()))
        assert p.length == len(found[p.doc_id][-1][2]) <= 50
    for key, text in rows:
        if key != 3:  # two rows share this id
            pieces = sorted(found[key])
            assert [start for _, start, _ in pieces] == [50 * k for k in range(len(pieces))]
            assert sum((ids for *_, ids in pieces), []) == [*plain.encode(text or "", add_special_tokens=False).ids, 1]
    assert sorted(found[3]) == [(0, 0, [*plain.encode("a").ids, 1])] * 2


TURN = "conv_id long, turn long, role string, text string"


def trie(conversations: dict[int, tuple]) -> Counter:
    members, children = defaultdict(list), defaultdict(set)
    for key, turns in conversations.items():
        for depth in range(len(turns) + 1):
            members[turns[:depth]].append(key)
            if depth:
                children[turns[:depth - 1]].add(turns[:depth])
    below = lambda node: [node, *(x for child in children[node] for x in below(child))]
    found = Counter()
    for node, held in members.items():
        ended = ",".join(map(str, sorted(k for k in held if conversations[k] == node)))
        saved = sum((len(members[x]) - 1) * len(x[-1][1]) for x in below(node) if x)
        found[min(held), len(node), min(members[node[:-1]]) if node else None, len(held), len(children[node]),
              sum(not children[x] for x in below(node)), saved, hashlib.sha256(ended.encode()).hexdigest()] += 1
    return found


def test_prefix_trie_matches_all_beginnings(spark, many_ranges):
    rng, rows = random.Random(4), []
    for key in range(300):
        turns = 3 if key % 3 == 0 else rng.randrange(6)  # a third of all conversations are copies of one
        for turn in range(turns):
            said = 0 if key % 3 == 0 else rng.randrange(3)
            rows.append((key, turn or None, "user" if turn % 2 == 0 else None, "é" * said if said else None))
    rng.shuffle(rows)
    conversations = {key: () for key in range(300)}
    for key, turn, role, text in sorted(rows, key=lambda r: (r[0], r[1] or 0)):
        conversations[key] += ((role or "", text or ""),)
    found = prefix_trie.prefix_trie(spark.createDataFrame(rows, TURN), spark.range(300).withColumnRenamed("id", "conv_id"))
    assert Counter(map(tuple, found.collect())) == trie(conversations)


def test_empty_tables(spark):
    documents, turns = spark.createDataFrame([], DOCUMENT), spark.createDataFrame([], TURN)
    assert token_alignment.align_tokens(documents).collect() == []
    assert best_fit.pack_best_fit(documents).collect() == []
    assert prefix_trie.prefix_trie(turns).collect() == []
