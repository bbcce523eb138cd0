"""Align the tokens that two tokenizers make of the same text, and count which tokens stand for each other.

Where tokens of both end at one byte, the text can be cut.  Starting from the whole text, a common
end near the middle is looked up by bisection and both halves are cut again, until no half holds a
common end.  Such an interval is a group: tokens of both that stand for the same bytes.  All intervals of
a batch are cut side by side, so a batch takes as many steps as its longest text has levels.
"""

from __future__ import annotations

import hashlib
import os
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from adtally.llm.disk import prepare_checkpoints
from adtally.llm.textbytes import slices, text_bytes
from adtally.llm.tokens import ByteTokens
from adtally.session import scratch_path
from adtally.sources.tables import read_table

#: Bytes of text whose links are counted together before anything is shuffled.
BLOCK_BYTES = 2_000_000
#: Ids of the second tokenizer fit in this many bits of a pair's number.
ID_BITS = 20

_ENCODED = ("block long, doc_id long, n_a long, n_b long, n_groups long, n_links long, groups string, "
            "links binary, pairs array<long>, holders array<int>")
_ALIGNED = ("doc_id long, n_a long, n_b long, n_groups long, n_links long, n_best long, count_sum long, "
            "groups string")


def common_cuts(a: np.ndarray, b: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """The places in ``a`` of all token ends that ``b`` shares, in order.

    ``a`` and ``b`` hold the token ends of many texts, ascending; the last end of each text is
    common.  ``starts`` says where each text begins in ``a``, with the length of ``a`` at its end.
    """
    first, last = starts[:-1], starts[1:] - 1
    cuts = [last]
    while len(first):
        # Look from the middle of every interval outwards, first to the right, for an end that both share.
        middle, cut = (first + last - 1) // 2, np.full(len(first), -1)
        searched, distance = np.flatnonzero(last > first), 0
        while len(searched):
            at = middle[searched] + (distance + 1) // 2 * (1 if distance % 2 else -1)
            common = b[np.searchsorted(b, a[at])] == a[at]
            cut[searched[common]] = at[common]
            distance += 1
            searched = searched[~common]
            searched = searched[last[searched] - first[searched] > distance]
        found = cut >= 0  # intervals without a cut are done
        cuts.append(cut[found])
        first, last = np.concatenate([first[found], cut[found] + 1]), np.concatenate([cut[found], last[found]])
    return np.sort(np.concatenate(cuts))


class _Vocabulary:
    """One tokenizer's encoder, and the bytes of its tokens."""

    def __init__(self, encode, token_bytes: list[bytes]):
        self._encode, self._bytes = encode, pa.array(token_bytes, pa.large_binary())

    def encode(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """All ids, the number of each text's tokens, and the tokens' bytes with their ends."""
        ids = [np.array(self._encode(text), dtype=np.int64) for text in texts]
        everything = np.concatenate(ids)
        data, at = text_bytes(self._bytes.take(pa.array(everything)))
        return everything, np.array([len(x) for x in ids]), data, at


def _vocabularies(folder: str) -> tuple[_Vocabulary, _Vocabulary]:
    """The byte-level and the sentence-piece tokenizer, both reading a text with a space before it."""
    tokens = ByteTokens(folder, added=False)
    by_id = {i: token for token, i in tokens.ranks.items()}
    pieces = sentencepiece.SentencePieceProcessor(model_file=os.path.join(folder, "piece_bpe_32k.model"))
    as_bytes = [bytes([int(pieces.id_to_piece(i)[3:-1], 16)]) if pieces.is_byte(i)
                else pieces.id_to_piece(i).replace("\u2581", " ").encode() for i in range(pieces.get_piece_size())]
    return (_Vocabulary(lambda text: tokens.encode(" " + text), [by_id.get(i, b"") for i in range(max(by_id) + 1)]),
            _Vocabulary(pieces.encode, as_bytes))


def _encode(tokenizer_dir: str, digest: bool):
    """Align every text, and count per block of texts how many hold each linked pair of ids."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from pyspark import TaskContext

        vocabularies, block = _vocabularies(tokenizer_dir), TaskContext.get().partitionId() << 32
        width = 1 << ID_BITS
        written = pa.array([f"{i}{mark}" for mark in (",", "|", ";", "") for i in range(60_000)], pa.large_string())
        for batch in slices(batches, BLOCK_BYTES):
            n = batch.num_rows
            texts = [text or "" for text in batch.column("text").to_pylist()]
            expected = [b" " + text.encode() for text in texts]
            sides = [v.encode(texts) for v in vocabularies]
            whole = np.array([bool(text) for text in texts])
            for ids, counts, data, at in sides:
                edges = at[np.append(0, np.cumsum(counts))]
                whole &= [data[edges[k]:edges[k + 1]].tobytes() == expected[k] for k in range(n)]
            (a, n_a, a_end), (b, n_b, b_end) = [
                (ids[held], counts * whole, np.cumsum(np.diff(at)[held]))
                for ids, counts, _, at in sides for held in [np.repeat(whole, counts)]]
            a_start, b_start = np.append(0, np.cumsum(n_a)), np.append(0, np.cumsum(n_b))

            a_cut = common_cuts(a_end, b_end, np.unique(a_start)) if len(a) else np.zeros(0, np.int64)
            b_cut = np.searchsorted(b_end, a_end[a_cut])
            # Tokens in the order in which groups are written, each with the mark that follows it.
            a_mark, b_mark = np.zeros(len(a), np.int64), np.zeros(len(b), np.int64)
            a_mark[a_cut], b_mark[b_cut] = 1, 2
            a_group, b_group = np.cumsum(a_mark) - a_mark, np.cumsum(b_mark) // 2 - b_mark // 2
            b_mark[b_start[1:][whole] - 1] = 3
            order = np.empty(len(a) + len(b), dtype=np.int64)
            order[np.arange(len(a)) + np.append(0, b_cut + 1)[a_group]] = a + 60_000 * a_mark
            order[np.arange(len(b)) + (a_cut + 1)[b_group]] = b + 60_000 * b_mark
            text, at = text_bytes(written.take(pa.array(order)))
            edges = at[a_start + b_start]
            groups = [text[edges[k]:edges[k + 1]].tobytes() for k in range(n)]
            if digest:
                groups = [hashlib.sha256(g).hexdigest() if g else "" for g in groups]

            # Every stretch between two ends, of either side, lies in one token of each: a link.
            ends = np.concatenate([a_end, b_end])
            by_end = np.argsort(ends, kind="stable")
            is_last = np.append(np.diff(ends[by_end]) > 0, True)[:len(ends)]
            is_a = by_end < len(a_end)
            # How many tokens of each side end before the stretch does.
            in_a, in_b = [np.append(0, np.cumsum(side)[is_last])[:-1] for side in (is_a, ~is_a)]
            pair = a[in_a] * width + b[in_b]
            edges = np.searchsorted(in_a, a_start)
            by_pair = np.argsort(pair, kind="stable")
            is_first = np.append(True, np.diff(pair[by_pair]) > 0)[:len(pair)]
            # Common pairs get low numbers, which compress well.
            pairs, times = pair[by_pair][is_first], np.diff(np.append(np.flatnonzero(is_first), len(pair)))
            common_first = np.argsort(-times, kind="stable")
            number = np.empty(len(pairs), dtype=np.int64)
            number[common_first] = np.arange(len(pairs))
            link = np.empty(len(pair), dtype="<u4")
            link[by_pair] = number[np.cumsum(is_first) - 1]
            # A pair counts once per text; the sort above kept texts in order.
            row = np.repeat(np.arange(n), np.diff(edges))[by_pair]
            new_text = is_first | np.append(True, np.diff(row) != 0)[:len(pair)]
            holders = np.bincount(link[by_pair][new_text], minlength=len(pairs))
            links = [pa.compress(link[edges[k]:edges[k + 1]].view(np.uint8).reshape(-1, 4).T.tobytes(), "zstd", asbytes=True)
                     for k in range(n)]
            yield pa.RecordBatch.from_pydict({
                "block": pa.array([block] * (n + 1), pa.int64()),
                "doc_id": pa.array([*batch.column("doc_id").to_pylist(), None], pa.int64()),
                "n_a": pa.array([*n_a, None], pa.int64()), "n_b": pa.array([*n_b, None], pa.int64()),
                "n_groups": pa.array([*np.diff(np.searchsorted(a_cut, a_start)), None], pa.int64()),
                "n_links": pa.array([*np.diff(edges), None], pa.int64()),
                "groups": pa.array([*groups, None], pa.string()),
                "links": pa.array([*links, None], pa.binary()),
                "pairs": pa.array([None] * n + [pairs[common_first]], pa.list_(pa.int64())),
                "holders": pa.array([None] * n + [holders], pa.list_(pa.int32()))})
            block += 1
    return run


def _rate(documents: pa.Table, pairs: pa.Table) -> pa.Table:
    """Add up the corpus-wide counts of every document's links, for one block."""
    pairs = pairs.sort_by("number")
    count, best = pairs.column("count").to_numpy(), pairs.column("best").to_numpy().astype(np.int64)
    sums = []
    for size, held in zip(documents.column("n_links").to_pylist(), documents.column("links").to_pylist()):
        planes = np.frombuffer(pa.decompress(held, 4 * size, "zstd"), dtype=np.uint8).reshape(4, -1)
        links = np.ascontiguousarray(planes.T).view("<u4").ravel()
        sums.append((int(best[links].sum()), int(count[links].sum())))
    return documents.select(["doc_id", "n_a", "n_b", "n_groups", "n_links"]).append_column(
        "n_best", pa.array([s[0] for s in sums], pa.int64())).append_column(
        "count_sum", pa.array([s[1] for s in sums], pa.int64())).append_column("groups", documents.column("groups"))


def _encoded(documents: DataFrame, tokenizer_dir: str | None, digest: bool) -> DataFrame:
    return documents.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(
        _encode(tokenizer_dir or os.environ["TOKENIZER_DIR"], digest), _ENCODED)


def token_groups(documents: DataFrame, tokenizer_dir: str | None = None) -> DataFrame:
    """The groups of every document, as in ``a1,a2|b1;a3|b2,b3`` with the ids of both tokenizers.

    Both read the text with a space before it.  A text that is null or empty, or whose
    tokens do not give back its bytes (some tokenizers tidy up what they read), has no tokens and no groups.
    """
    return _encoded(documents, tokenizer_dir, False).where("pairs IS NULL").select("doc_id", "n_a", "n_b", "n_groups", "groups")


def align_tokens(documents: DataFrame, tokenizer_dir: str | None = None) -> DataFrame:
    """Per document, its groups and how common its links are in the corpus.

    A link is a pair of tokens, one of each tokenizer, whose bytes overlap; its count is the number of documents that
    hold the same pair of ids linked.  Returns ``doc_id``, ``n_a``, ``n_b``, ``n_groups``, ``n_links``, ``n_best`` (links
    that no other partner of the first id exceeds in count), ``count_sum`` and the SHA-256 of
    the groups as :func:`token_groups` writes them (empty without tokens).

    Repeated rows count each time; a null id stays null.  Pairs are counted per block of texts first, and only blocks'
    tables of distinct pairs are shuffled to sum them up.  A task holds one block, or one longer text.
    """
    spark = documents.sparkSession
    prepare_checkpoints(spark)
    folder = scratch_path(spark, "alignment")
    _encoded(documents, tokenizer_dir, True).write.parquet(folder)
    seen = spark.read.parquet(folder).where("pairs IS NOT NULL").select(
        "block", F.posexplode(F.arrays_zip("pairs", "holders")).alias("number", "held"))
    seen = seen.select("block", "number", F.col("held.pairs").alias("pair"), F.col("held.holders").alias("n"))
    partners = Window.partitionBy(F.shiftright("pair", ID_BITS))
    totals = (seen.groupBy("pair").agg(F.sum("n").alias("count"))
              .withColumn("best", F.col("count") == F.max("count").over(partners)))
    rated = seen.join(totals, "pair").select("block", "number", "count", "best")
    texts = spark.read.parquet(folder).where("pairs IS NULL").drop("pairs", "holders")
    return texts.groupBy("block").cogroup(rated.groupBy("block")).applyInArrow(_rate, _ALIGNED)


def aligned_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """How the tokens of two tokenizers line up in every document."""
    return align_tokens(read_table(spark, data_dir, "documents")).withColumnRenamed("groups", "groups_sha256")
