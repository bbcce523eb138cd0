"""Pack documents into training sequences of a fixed number of tokens.

Documents are placed one by one as they stream through a task.  One that fills
whole sequences does so; what remains goes into a partly filled sequence (a
window) chosen by the sum-of-squares rule: of all fill levels it fits, take
the one after which the squared counts of windows per level are least.  Only the array of
counts is searched, never the windows.
"""

from __future__ import annotations

import os
from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from adtally.llm.textbytes import slices
from adtally.llm.tokens import ByteTokens
from adtally.sources.tables import read_table

SEQUENCE_TOKENS = 1024
END_OF_DOCUMENT = 0

_PIECE = ("doc_id long, start long, doc_tokens long, sequence_id long, offset long, ids binary")


class LevelPacker:
    """Windows by fill level, and the counts that choose among them."""

    def __init__(self, capacity: int):
        self.capacity = capacity
        self.counts = np.zeros(capacity + 1, dtype=np.int64)
        self.open: dict[int, list[int]] = defaultdict(list)
        self.sequences = 0

    def new(self) -> int:
        self.sequences += 1
        return self.sequences - 1

    def place(self, size: int) -> tuple[int, int]:
        """The window that takes ``size`` tokens, fewer than a whole sequence, and the offset in it."""
        levels = np.arange(self.capacity - size + 1)
        change = 2 * self.counts[size:] + 1
        change[-1] = 0  # a full window is not counted any more
        change[1:] -= 2 * self.counts[1:self.capacity - size + 1] - 1
        change[1:][self.counts[1:self.capacity - size + 1] == 0] = np.iinfo(np.int64).max
        level = int(levels[::-1][np.argmin(change[::-1])])  # the fullest among equals
        window = self.open[level].pop() if level else self.new()
        self.counts[level] -= level > 0
        if level + size < self.capacity:
            self.counts[level + size] += 1
            self.open[level + size].append(window)
        return window, level

    def left_over(self) -> list[tuple[int, int]]:
        """The windows still open, emptiest first, with their fill level."""
        return [(window, level) for level in sorted(self.open) for window in self.open[level]]


def _pack(tokenizer_dir: str, capacity: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from pyspark import TaskContext

        tokens, packer = ByteTokens(tokenizer_dir, added=True), LevelPacker(capacity)
        first_id = TaskContext.get().partitionId() << 32
        waiting: dict[int, list[tuple]] = defaultdict(list)  # pieces of windows that are not full yet

        def batch_of(pieces: list[tuple]) -> pa.RecordBatch:
            columns = list(zip(*pieces))
            return pa.RecordBatch.from_arrays(
                [pa.array(columns[0], pa.int64()), pa.array(columns[1], pa.int64()), pa.array(columns[2], pa.int64()),
                 pa.array([first_id + x for x in columns[3]], pa.int64()), pa.array(columns[4], pa.int64()),
                 pa.array([x.tobytes() for x in columns[5]], pa.binary())],
                names=["doc_id", "start", "doc_tokens", "sequence_id", "offset", "ids"])

        for batch in slices(batches):
            ready = []
            for doc_id, text in zip(batch.column("doc_id").to_pylist(), batch.column("text").to_pylist()):
                ids = np.array([*tokens.encode(text or ""), END_OF_DOCUMENT], dtype="<u4")
                cut = len(ids) // capacity * capacity
                ready += [(doc_id, at, len(ids), packer.new(), 0, ids[at:at + capacity]) for at in range(0, cut, capacity)]
                if cut < len(ids):
                    window, offset = packer.place(len(ids) - cut)
                    waiting[window].append((doc_id, cut, len(ids), window, offset, ids[cut:]))
                    if offset + len(ids) - cut == capacity:
                        ready += waiting.pop(window)
            if ready:
                yield batch_of(ready)
        # The emptiest windows are cut up to fill the fullest, so that a task pads one sequence at most.
        windows = packer.left_over()
        while windows:
            window, level = windows.pop()
            pieces = waiting.pop(window)
            while level < capacity and windows:
                source, filled = windows[0]
                doc_id, start, total, _, offset, ids = waiting[source].pop()
                moved = min(len(ids), capacity - level)
                pieces.append((doc_id, start + len(ids) - moved, total, window, level, ids[len(ids) - moved:]))
                level += moved
                if moved < len(ids):
                    waiting[source].append((doc_id, start, total, source, offset, ids[:len(ids) - moved]))
                if filled == moved:
                    windows.pop(0)
                    del waiting[source]
                else:
                    windows[0] = (source, filled - moved)
            yield batch_of(pieces)
    return run


def pack(documents: DataFrame, tokenizer_dir: str | None = None, sequence_tokens: int = SEQUENCE_TOKENS) -> DataFrame:
    """Tokenize whole texts and pack them into sequences of at most ``sequence_tokens`` tokens.

    Returns the pieces: ``doc_id``, ``start`` (tokens of the document before the piece),
    ``doc_tokens``, ``sequence_id``, ``offset`` in the sequence and ``ids`` (unsigned
    little-endian 32-bit token ids).  Every document ends with token 0.  Each token lies in
    exactly one piece and the pieces of a sequence leave no gap.

    Each task packs the documents it reads, without a shuffle, and leaves one
    sequence at most that needs padding.  A null text is an empty one and
    yields its end token alone; repeated rows are packed each time; a null id stays null.
    ``tokenizer_dir`` must hold the vocabulary and its added tokens on every executor and defaults to ``TOKENIZER_DIR``.
    """
    rows = documents.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    return rows.mapInArrow(_pack(tokenizer_dir or os.environ["TOKENIZER_DIR"], sequence_tokens), _PIECE)


def packed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Where every piece of every document lies in the packed sequences, with a checksum of its tokens."""
    pieces = pack(read_table(spark, data_dir, "documents"))
    return pieces.select("doc_id", "start", (F.octet_length("ids") / 4).cast("long").alias("length"),
                         F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset")
