"""Remove passages that an earlier document holds already, to the byte.

The suffixes at a sample of positions are sorted, with the length of the prefix that neighbours share,
and the order of all other suffixes is induced from them.  The sample is
chosen by content: of the short strings inside every passage-long window, the one
with the least hash is the window's anchor, so equal windows have equal anchors at equal places.
Windows with one anchor meet in one bucket, and each bucket is sorted on its own.
The buckets' number grows with the corpus.  Strings that are common in a sample of it become anchors only
where a window has no other, and of equal runs of such windows each batch sends the first alone, so a
passage that many documents share does not fill a bucket.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from adtally.llm.disk import prepare_checkpoints
from adtally.llm.textbytes import SLICE_BYTES, mix, slices, text_bytes
from adtally.sources.tables import read_table

PASSAGE_BYTES = 50
ANCHOR_BYTES = 10
#: Corpus bytes whose windows share a bucket, about.
BUCKET_BYTES = 2_000_000

#: Bytes of text in which common strings are counted, and how often one occurs there at least.
SAMPLE_BYTES, COMMON = 8_000_000, 100
#: Strings are counted by the low bits of their hash.
COMMON_BITS = 22

#: Bytes of windows that a task gathers before it sends them, so that they compress well.
HELD_BYTES = 48_000_000

_DEALT = "bucket int, runs long, content binary, size long"


def _short_strings(data: np.ndarray) -> np.ndarray:
    """A number for the ``ANCHOR_BYTES`` bytes at every position."""
    n = len(data)
    packed = data[:max(0, n - ANCHOR_BYTES + 1)].astype(np.uint64)
    for k in range(1, ANCHOR_BYTES):
        packed = packed * np.uint64(0x100000001B3) + data[k:n - ANCHOR_BYTES + 1 + k][:len(packed)]
    return packed


def _slots(hashed: np.ndarray) -> np.ndarray:
    return (hashed & np.uint64((1 << COMMON_BITS) - 1)).astype(np.int64)


def _count_strings(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    counts = np.zeros(1 << COMMON_BITS, dtype=np.int64)
    for batch in slices(batches):
        counts += np.bincount(_slots(mix(_short_strings(text_bytes(batch.column("text"))[0]))), minlength=len(counts))
    slot = np.flatnonzero(counts)
    yield pa.RecordBatch.from_arrays([pa.array(slot), pa.array(counts[slot])], names=["slot", "n"])


def _common_strings(texts: DataFrame, total_bytes: int) -> np.ndarray:
    """Which slots hold common strings.  Any answer gives the same result; a good one keeps buckets small."""
    sample = texts.where(F.pmod(F.xxhash64("doc_id"), F.lit(1 + total_bytes // SAMPLE_BYTES)) == 0).select("text")
    found = (sample.mapInArrow(_count_strings, "slot long, n long").groupBy("slot").agg(F.sum("n").alias("n"))
             .where(F.col("n") >= COMMON).select("slot").toPandas())
    common = np.zeros(1 << COMMON_BITS, dtype=bool)
    common[found["slot"].to_numpy(dtype=np.int64)] = True
    return common


def _anchors(data: np.ndarray, starts: np.ndarray, length: int, common: np.ndarray) -> tuple[np.ndarray, ...]:
    """Runs of windows with one anchor: row, first and last window, anchor position, anchor hash, whether it is common."""
    n = len(data)
    if n < length:
        return (np.zeros(0, dtype=np.int64),) * 4 + (np.zeros(0, dtype=np.uint64), np.zeros(0, dtype=bool))
    packed = _short_strings(data)
    hashed = mix(packed)
    # The highest bit makes common strings the last choice.
    rank = hashed >> np.uint64(1) | common[_slots(hashed)].astype(np.uint64) << np.uint64(63)
    # The position in the low bits makes the leftmost of equal strings the anchor.
    bits = np.uint64(int(n).bit_length())
    least = (rank >> bits << bits) | np.arange(len(packed), dtype=np.uint64)
    width, reach = length - ANCHOR_BYTES + 1, 1
    while 2 * reach <= width:
        least = np.minimum(least[:-reach], least[reach:])
        reach *= 2
    if reach < width:
        least = np.minimum(least[:len(least) - (width - reach)], least[width - reach:])
    anchor = (least & ((np.uint64(1) << bits) - np.uint64(1))).astype(np.int64)
    inside = np.ones(len(anchor), dtype=bool)
    ends = (starts[1:-1, None] - np.arange(1, length)[None, :]).ravel()
    inside[ends[(ends >= 0) & (ends < len(inside))]] = False
    change = np.ones(len(anchor) + 1, dtype=bool)
    change[1:-1] = (anchor[1:] != anchor[:-1]) | (inside[1:] != inside[:-1])
    edges = np.flatnonzero(change)
    first, last = edges[:-1], edges[1:] - 1
    first, last = first[inside[first]], last[inside[first]]
    at = anchor[first]
    return np.searchsorted(starts, first, side="right") - 1, first, last, at, packed[at], rank[at] >> np.uint64(63) == 1


def _later_copies(data: np.ndarray, docs: np.ndarray, first: np.ndarray, sizes: np.ndarray, before: np.ndarray,
                  among: np.ndarray) -> np.ndarray:
    """Whether each run of windows is one of ``among`` and equals another of them in a document with a smaller id."""
    later, at = np.zeros(len(docs), dtype=bool), np.flatnonzero(among)
    if len(at):
        strings = np.zeros((len(at), sizes[at].max() + 1), dtype=np.uint8)
        strings[:, 0] = before[at]
        for k in range(strings.shape[1] - 1):
            held = np.flatnonzero(sizes[at] > k)
            strings[held, k + 1] = data[first[at[held]] + k] + 1  # as in _sorted_contexts
        _, name = np.unique(strings.view(f"S{strings.shape[1]}").ravel(), return_inverse=True)
        least = np.full(name.max() + 1, np.iinfo(np.int64).max)
        np.minimum.at(least, name, docs[at])
        later[at] = docs[at] > least[name]
    return later


def _joined(owner: np.ndarray, first: np.ndarray, end: np.ndarray) -> tuple[np.ndarray, ...]:
    """Equally ordered starts and ends of byte ranges, with those that touch made one."""
    order = np.lexsort((first, owner))
    owner, first, end = owner[order], first[order], end[order]
    new = np.ones(len(owner) + 1, dtype=bool)
    new[1:-1] = (owner[1:] != owner[:-1]) | (first[1:] > end[:-1])
    edges = np.flatnonzero(new)
    return owner[edges[:-1]], first[edges[:-1]], end[edges[1:] - 1]


def _first_copies(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Each batch with one row per distinct text, the one with the least id."""
    for batch in batches:
        text = batch.column("text").dictionary_encode().indices.to_numpy()
        order = np.lexsort((batch.column("doc_id").to_numpy(), text))
        new = np.append(True, text[order][1:] != text[order][:-1])[:len(order)]
        yield batch.take(pa.array(np.sort(order[new])))


def _deal(buckets: int, length: int, common: np.ndarray):
    """Send every run of windows, with its text, to the bucket of its anchor.

    Ranges that are already known to be repeated go to any bucket, in rows with a negative number of runs.
    """
    packed_common = np.packbits(common)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codec, common = pa.Codec("zstd", 6), np.unpackbits(packed_common).astype(bool)
        waiting: dict[int, list[tuple[np.ndarray, ...]]] = defaultdict(list)
        held = 0

        def dealt() -> pa.RecordBatch:
            rows = {"bucket": [], "runs": [], "content": [], "size": []}
            for bucket, parts in waiting.items():
                docs, starts, before, sizes, text = (np.concatenate(x) for x in zip(*parts))
                # Differences of ids and bytes sorted by significance compress well.
                docs = np.diff(docs, prepend=np.int64(0))
                numbers = np.stack([docs, starts.astype(np.int64)]).view(np.uint8).reshape(2, -1, 8)
                content = b"".join((np.ascontiguousarray(numbers.transpose(0, 2, 1)).tobytes(), before.tobytes(),
                                    sizes.tobytes(), text.tobytes()))
                for name, value in zip(rows, (bucket, len(docs), codec.compress(content, asbytes=True), len(content))):
                    rows[name].append(value)
            waiting.clear()
            return pa.RecordBatch.from_arrays([pa.array(v, k) for v, k in zip(
                rows.values(), (pa.int32(), pa.int64(), pa.binary(), pa.int64()))], names=list(rows))

        for batch in slices(_first_copies(batches)):
            data, starts = text_bytes(batch.column("text"))
            ids = batch.column("doc_id").to_numpy()
            row, first, last, anchor, hashed, shared = _anchors(data, starts, length, common)
            if not len(row):
                continue
            later = _later_copies(data, ids[row], first, last + length - first, anchor - first, shared)
            if later.any():
                begin = starts[row[later]]
                known = np.stack(_joined(ids[row[later]], first[later] - begin, last[later] + length - begin)).astype(np.int64)
                content = known.tobytes()
                yield pa.RecordBatch.from_arrays(
                    [pa.array([int(known[0, 0]) % buckets], pa.int32()), pa.array([-known.shape[1]], pa.int64()),
                     pa.array([codec.compress(content, asbytes=True)], pa.binary()), pa.array([len(content)], pa.int64())],
                    names=["bucket", "runs", "content", "size"])
                row, first, last, anchor, hashed = (x[~later] for x in (row, first, last, anchor, hashed))
            bucket = (mix(hashed ^ np.uint64(77)) % np.uint64(buckets)).astype(np.int64)
            order = np.argsort(bucket, kind="stable")
            row, first, last, anchor, bucket = (x[order] for x in (row, first, last, anchor, bucket))
            sizes = last + length - first
            offsets = np.concatenate([[0], np.cumsum(sizes)])
            text = data[np.arange(offsets[-1]) + np.repeat(first - offsets[:-1], sizes)]
            edges = np.append(np.flatnonzero(np.append(True, bucket[1:] != bucket[:-1])), len(bucket))
            for a, b in zip(edges[:-1], edges[1:]):
                waiting[int(bucket[a])].append((
                    ids[row[a:b]], first[a:b] - starts[row[a:b]], (anchor[a:b] - first[a:b]).astype(np.uint8),
                    sizes[a:b].astype(np.uint8), text[offsets[a]:offsets[b]]))
            held += len(text)
            if held > HELD_BYTES:
                yield dealt()
                held = 0
        if waiting:
            yield dealt()
    return run


def _undo_deal(table: pa.Table) -> tuple[np.ndarray, ...]:
    """Document, start, bytes before the anchor and size of a bucket's runs of windows, and their joined text."""
    codec, parts = pa.Codec("zstd", 6), []
    for runs, content, size in zip(*(table.column(c).to_pylist() for c in ("runs", "content", "size"))):
        raw = np.frombuffer(codec.decompress(content, decompressed_size=size, asbytes=True), dtype=np.uint8)
        numbers = np.ascontiguousarray(raw[:16 * runs].reshape(2, 8, runs).transpose(0, 2, 1)).view(np.int64)[..., 0]
        parts.append((np.cumsum(numbers[0]), numbers[1], raw[16 * runs:17 * runs].astype(np.int64),
                      raw[17 * runs:18 * runs].astype(np.int64), raw[18 * runs:]))
    return tuple(np.concatenate(x) for x in zip(*parts))


def _sorted_contexts(text: np.ndarray, at: np.ndarray, room: np.ndarray, step: int,
                     length: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Sort the strings that run from ``at`` forwards (step 1) or backwards (step -1).

    ``room`` is the length of each string.  Returns the order, the prefix each shares with the
    one before it and, in input order, the longest prefix it shares with any other.
    """
    strings = np.zeros((len(at), length), dtype=np.uint8)
    for k in range(length):
        held = np.flatnonzero(room > k)
        # UTF-8 has no byte 255, so one more than each byte leaves 0 for the end of a string.
        strings[held, k] = text[at[held] + step * k] + 1
    order = np.argsort(strings.view(f"S{length}").ravel(), kind="stable")
    strings, room = strings[order], room[order]
    differs = strings[1:] != strings[:-1]
    shared = np.where(differs.any(axis=1), differs.argmax(axis=1), length)
    shared = np.concatenate([[0], np.minimum(shared, np.minimum(room[1:], room[:-1])), [0]])
    longest = np.empty(len(at), dtype=np.int64)
    longest[order] = np.maximum(shared[1:], shared[:-1])
    return order, shared[:-1], longest


def _repeated_windows(docs: np.ndarray, before: np.ndarray, sizes: np.ndarray, text: np.ndarray,
                      length: int) -> tuple[np.ndarray, np.ndarray]:
    """The windows that also start in a document with a smaller id, as run of windows and bytes before its anchor."""
    anchor = np.cumsum(sizes) - sizes + before
    kept, runs, places = np.arange(len(docs)), [], []
    _, _, right = _sorted_contexts(text, anchor, sizes - before, 1, length)
    kept = kept[right >= ANCHOR_BYTES]
    if len(kept):
        _, _, left = _sorted_contexts(text, anchor[kept] - 1, before[kept], -1, length)
        kept = kept[left + right[kept] >= length]  # else no window around the anchor repeats
    if not len(kept):
        return kept, kept
    docs, before, sizes, anchor = docs[kept], before[kept], sizes[kept], anchor[kept]
    forward, shared_right, right = _sorted_contexts(text, anchor, sizes - before, 1, length)
    backward, shared_left, left = _sorted_contexts(text, anchor - 1, before, -1, length)
    most, least = np.minimum(before, left), np.maximum(before - (sizes - length), length - right)
    names = np.empty((2, len(kept)), dtype=np.int64)
    for t in range(length - ANCHOR_BYTES + 1):
        at = np.flatnonzero((least <= t) & (t <= most))
        if not len(at):
            continue
        # A window is its t bytes before the anchor and the rest after it; each side's rank comes from its sorted order.
        names[0, forward] = np.cumsum(shared_right < length - t)
        names[1, backward] = np.cumsum(shared_left < t) if t else 0
        window = names[0, at] * (len(kept) + 1) + names[1, at]
        order = np.argsort(window, kind="stable")
        at, window = at[order], window[order]
        first = np.flatnonzero(np.append(True, window[1:] != window[:-1]))
        source = np.repeat(np.minimum.reduceat(docs[at], first), np.diff(np.append(first, len(at))))
        later = at[docs[at] > source]
        runs.append(kept[later])
        places.append(np.full(len(later), t))
    return (np.concatenate(runs), np.concatenate(places)) if runs else (kept[:0], kept[:0])


def _repeats(length: int):
    """The byte ranges of a bucket's documents that its windows show to be repeated."""
    def run(table: pa.Table) -> pa.Table:
        runs = table.column("runs").to_numpy()
        codec, known = pa.Codec("zstd", 6), table.filter(pa.array(runs < 0))
        found = [np.frombuffer(codec.decompress(content, decompressed_size=size, asbytes=True), dtype=np.int64).reshape(3, -1)
                 for content, size in zip(known.column("content").to_pylist(), known.column("size").to_pylist())]
        if (runs > 0).any():
            docs, starts, before, sizes, text = _undo_deal(table.filter(pa.array(runs > 0)))
            at, places = _repeated_windows(docs, before, sizes, text, length)
            first = starts[at] + before[at] - places
            found.append(np.stack(_joined(docs[at], first, first + length)))
        return pa.table(dict(zip(("doc_id", "start", "end"), np.concatenate(found, axis=1))))
    return run


def _pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Each text compressed by itself, which shuffles a third less than Spark's own compression."""
    codec = pa.Codec("zstd", 3)
    for batch in slices(batches):
        data, starts = text_bytes(batch.column("text"))
        packed = [codec.compress(data[a:b].tobytes(), asbytes=True) for a, b in zip(starts[:-1], starts[1:])]
        yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(np.diff(starts)), pa.array(packed, pa.binary())],
                                         names=["doc_id", "size", "packed"])


def _unpack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The texts again, in batches of about ``SLICE_BYTES`` and at most one longer text."""
    codec = pa.Codec("zstd", 3)
    for batch in batches:
        sizes = batch.column("size").to_numpy()
        part = np.cumsum(sizes) // SLICE_BYTES
        edges = np.flatnonzero(np.concatenate([[True], part[1:] != part[:-1], [True]])) if len(part) else []
        for a, b in zip(edges[:-1], edges[1:]):
            texts = [codec.decompress(x.as_buffer(), decompressed_size=int(n), asbytes=True) if n else b""
                     for x, n in zip(batch.column("packed")[a:b], sizes[a:b])]
            yield pa.RecordBatch.from_arrays([batch.column("doc_id")[a:b], pa.array(texts, pa.large_binary()),
                                              batch.column("ranges")[a:b]], names=["doc_id", "text", "ranges"])


def _cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The bytes of each text outside its repeated ranges."""
    for batch in _unpack(batches):
        data, starts = text_bytes(batch.column("text"))
        kept, removed, spans = [], [], []
        for k, ranges in enumerate(batch.column("ranges")):
            own = data[starts[k]:starts[k + 1]]
            if ranges.is_valid and len(ranges.values):
                depth = np.zeros(len(own) + 1, dtype=np.int64)
                first, last = (np.minimum(x.to_numpy(), len(own)) for x in ranges.values.flatten())
                np.add.at(depth, first, 1)
                np.add.at(depth, last, -1)
                covered = np.cumsum(depth)[:-1] > 0
                spans.append(int(np.count_nonzero(covered[1:] & ~covered[:-1]) + covered[:1].sum()))
                own = own[~covered]
            else:
                spans.append(0)
            kept.append(own.tobytes())
            removed.append(int(starts[k + 1] - starts[k]) - len(own))
        yield pa.RecordBatch.from_arrays(
            [batch.column("doc_id"), pa.array(np.diff(starts)), pa.array(removed, pa.int64()), pa.array(spans, pa.int64()),
             pa.array(kept, pa.binary())], names=["doc_id", "n_bytes", "n_removed", "n_spans", "kept"])


def remove_repeated_passages(documents: DataFrame, length: int = PASSAGE_BYTES) -> DataFrame:
    """Cut every byte covered by a ``length``-byte string that also starts in a document with a smaller id.

    Returns ``doc_id``, ``n_bytes``, ``n_removed``, ``n_spans`` (removed runs) and ``kept`` (the remaining
    UTF-8 bytes, which may begin or end inside a character).  All strings are judged on the
    texts as they came in, and none crosses documents.  Only documents with an id take part; the others
    stay whole.  A null text is empty.  Repeated rows count as one document, so ids must not
    stand for different texts.  ``length`` lies between 11 and 127.
    """
    prepare_checkpoints(documents.sparkSession)
    texts = documents.select(F.col("doc_id").cast("long").alias("doc_id"), F.coalesce("text", F.lit("")).alias("text"))
    known = texts.select("doc_id", F.octet_length("text").cast("long").alias("n"), F.md5("text").alias("digest")).checkpoint()
    total = known.agg(F.sum("n")).first()[0] or 0
    buckets = 1 + total // BUCKET_BYTES
    # Whole copies need no search; the first of them alone is dealt out by each batch that holds some.
    first = known.where("doc_id IS NOT NULL").groupBy("n", "digest").agg(F.min("doc_id").alias("first"), F.max("doc_id").alias("last"))
    copies = (known.join(first.where((F.col("n") >= length) & (F.col("first") < F.col("last"))), ["n", "digest"])
              .where("doc_id > first").select("doc_id", F.lit(0).cast("long").alias("start"), F.col("n").alias("end")))
    with_id = texts.where(F.col("doc_id").isNotNull())
    dealt = with_id.mapInArrow(_deal(buckets, length, _common_strings(with_id, total)), _DEALT)
    found = dealt.groupBy("bucket").applyInArrow(_repeats(length), "doc_id long, start long, end long")
    ranges = found.union(copies).groupBy("doc_id").agg(F.collect_list(F.struct("start", "end")).alias("ranges"))
    packed = texts.mapInArrow(_pack, "doc_id long, size long, packed binary")
    return packed.join(ranges, "doc_id", "left").select("doc_id", "size", "packed", "ranges").mapInArrow(
        _cut, "doc_id long, n_bytes long, n_removed long, n_spans long, kept binary")


def without_repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """How much of every document repeats earlier ones, and a digest of what remains."""
    cut = remove_repeated_passages(read_table(spark, data_dir, "documents"))
    return cut.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))
