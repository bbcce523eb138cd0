"""Pack documents whole into as few training sequences as possible, in parallel best-fit steps.

Documents and the gaps of all sequences are sorted by size together.  Sweeping
upwards, every gap takes the largest document below it that no smaller gap took.  Each
task sweeps its own range of sizes; what it leaves over meets across tasks by rank.  Gaps shrink by what
they took, and the next step repeats this with the documents that are left.
"""

from __future__ import annotations

import os
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from adtally.llm.disk import prepare_checkpoints
from adtally.llm.textbytes import slices
from adtally.llm.tokens import WordTokens
from adtally.session import scratch_path
from adtally.sources.tables import read_table

SEQUENCE_TOKENS = 4096
END_OF_DOCUMENT = 1
#: Bytes of text that a task encodes at once.
ENCODED_BYTES = 4_000_000

_PIECES = "id long, doc_id long, piece int, start long, length int, ids binary"
_SWEPT = "task int, id long, size int, sequence_id long, level long"


def _cut(tokenizer_dir: str, capacity: int):
    """Encode documents and cut those longer than a sequence."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from pyspark import TaskContext

        tokens, next_id = WordTokens(tokenizer_dir), TaskContext.get().partitionId() << 40
        for batch in slices(batches, ENCODED_BYTES):
            ids, at = tokens.encode(batch.column("text"))
            n = batch.num_rows
            ids, at = np.insert(ids, at[1:], END_OF_DOCUMENT), at + np.arange(n + 1)  # every text gets its end
            pieces = -(-np.diff(at) // capacity)
            row = np.repeat(np.arange(n), pieces)
            piece = np.arange(len(row)) - np.repeat(np.cumsum(pieces) - pieces, pieces)
            start = piece * capacity
            length = np.minimum(capacity, np.diff(at)[row] - start)
            offsets = np.append(at[row] + start, len(ids)) * 4
            yield pa.RecordBatch.from_arrays([
                pa.array(np.arange(next_id, next_id + len(row))), batch.column("doc_id").take(pa.array(row)),
                pa.array(piece.astype(np.int32)), pa.array(start), pa.array(length.astype(np.int32)),
                pa.LargeBinaryArray.from_buffers(pa.large_binary(), len(row), [
                    None, pa.py_buffer(offsets.astype(np.int64)), pa.py_buffer(ids.astype("<u4"))]).cast(pa.binary())],
                names=["id", "doc_id", "piece", "start", "length", "ids"])
            next_id += len(row)
    return run


def _sweep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Match the documents and gaps of one range of sizes, which come in order.

    Yields matches, and what is left over with its level: the number of documents waiting below it.  A
    gap that found none has the level it would have taken from, counted from the range's start.
    """
    from pyspark import TaskContext

    task, waiting, missed = TaskContext.get().partitionId(), [], 0

    def rows(found: list[tuple]) -> pa.RecordBatch:
        columns = list(zip(*found)) or [()] * 4
        kinds = (pa.int64(), pa.int32(), pa.int64(), pa.int64())
        return pa.RecordBatch.from_arrays(
            [pa.array(np.full(len(found), task, dtype=np.int32)), *[pa.array(c, k) for c, k in zip(columns, kinds)]],
            names=["task", "id", "size", "sequence_id", "level"])

    for batch in batches:
        found = []
        for size, document, sequence in zip(*[batch.column(c).to_pylist() for c in ("size", "id", "sequence_id")]):
            if document is not None:
                waiting.append((document, size))
            elif waiting:
                found.append((*waiting.pop(), sequence, None))
            else:
                found.append((None, None, sequence, -missed))
                missed += 1
        yield rows(found)
    for first in range(0, len(waiting), 10_000):
        yield rows([(document, size, None, first + k + 1 - missed)
                    for k, (document, size) in enumerate(waiting[first:first + 10_000])])


def _match(items: DataFrame, gaps: DataFrame) -> DataFrame:
    """One step: documents (``id``, ``size``) with the sequence whose gap takes them, or null."""
    largest = items.agg(F.max("size")).scalar()
    # A gap that holds several of the largest documents takes as many in one step.
    share = F.greatest(F.lit(1), F.floor(F.col("gap") / largest)).cast("int")
    slots = gaps.select(F.floor(F.col("gap") / share).cast("int").alias("size"), "sequence_id",
                        F.explode(F.sequence(F.lit(1), share)).alias("slot"))
    order = ["size", "is_gap", "id", "sequence_id", "slot"]
    both = items.select("size", F.lit(False).alias("is_gap"), "id").unionByName(
        slots.withColumn("is_gap", F.lit(True)), allowMissingColumns=True)
    swept = (both.repartitionByRange(*order).sortWithinPartitions(*order)
             .mapInArrow(_sweep, _SWEPT).checkpoint())
    # Of a level, each task holds one gap at most, followed by one document at most.
    left = swept.where("level IS NOT NULL")
    rise = (left.groupBy("task").agg(F.sum(F.when(F.col("id").isNull(), -1).otherwise(1)).alias("rise"))
            .withColumn("below", F.sum("rise").over(Window.orderBy("task")) - F.col("rise")))
    following = Window.partitionBy("at").orderBy("task", F.col("id").isNotNull())
    across = (left.join(rise, "task").withColumn("at", F.col("level") + F.col("below"))
              .withColumn("sequence_id", F.lead("sequence_id").over(following)).where("id IS NOT NULL"))
    return swept.where("level IS NULL").select("id", "size", "sequence_id").union(
        across.select("id", "size", "sequence_id")).checkpoint()


def best_fit(items: DataFrame, capacity: int) -> DataFrame:
    """Give every item a sequence and a place there.

    ``items`` has a unique ``id`` (BIGINT) and a ``size`` (INT) from 1 to
    ``capacity``.  Returns ``id``, ``sequence_id`` (from 0) and ``offset``; the items of a
    sequence leave no gap.  As many sequences are opened as the items need at least, and more once some items fit
    nowhere.  About ten steps place all items, whatever their number.  Equal sizes are
    told apart by ``id``, so a size that very many items share is spread over tasks.
    """
    spark = items.sparkSession
    prepare_checkpoints(spark)
    fits = lambda frame: frame.agg(F.ceil(F.sum("size") / F.lit(capacity))).first()[0] or 0
    opened = fits(items)
    new = lambda first, last: spark.range(first, last).select(F.col("id").alias("sequence_id"), F.lit(capacity).alias("gap"))
    gaps, placed = new(0, opened), []
    while not items.isEmpty():
        matched = _match(items, gaps)
        placed.append(matched.where("sequence_id IS NOT NULL"))
        taken = placed[-1].groupBy("sequence_id").agg(F.sum("size").alias("taken"))
        gaps = (gaps.join(taken, "sequence_id", "left")
                .select("sequence_id", (F.col("gap") - F.coalesce("taken", F.lit(0))).cast("int").alias("gap"))
                .where("gap > 0").checkpoint())
        items = matched.where("sequence_id IS NULL").select("id", "size")
        more = fits(items.where(F.col("size") > F.coalesce(gaps.agg(F.max("gap")).scalar(), F.lit(0))))
        gaps, opened = gaps.union(new(opened, opened + more)), opened + more
    if not placed:
        return items.select("id", F.lit(0).cast("long").alias("sequence_id"), F.lit(0).cast("long").alias("offset"))
    rows = placed[0]
    for step in placed[1:]:
        rows = rows.union(step)
    before = Window.partitionBy("sequence_id").orderBy("id")
    return rows.select("id", "sequence_id", (F.sum("size").over(before) - F.col("size")).alias("offset"))


def pack_best_fit(documents: DataFrame, tokenizer_dir: str | None = None,
                  sequence_tokens: int = SEQUENCE_TOKENS) -> DataFrame:
    """Tokenize whole texts and pack them into as few sequences of ``sequence_tokens`` tokens as possible.

    Returns ``doc_id``, ``piece`` (from 0), ``start`` (tokens of the document before the piece),
    ``length``, ``ids_crc32``, ``ids`` (unsigned little-endian 32-bit token ids), ``sequence_id`` and
    ``offset``.  Only documents longer than a sequence are cut.  Every document ends with token 1,
    so a null or empty text yields that token alone.  Repeated rows are packed
    each time, a null id stays null, and an empty table gives an empty one.
    ``tokenizer_dir`` must hold the vocabulary on every executor and defaults to ``TOKENIZER_DIR``.

    Token ids are written to the checkpoint folder once and shuffled only if the caller reads them.
    """
    spark = documents.sparkSession
    prepare_checkpoints(spark)
    folder = scratch_path(spark, "pieces")
    (documents.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
     .mapInArrow(_cut(tokenizer_dir or os.environ["TOKENIZER_DIR"], sequence_tokens), _PIECES).write.parquet(folder))
    pieces = spark.read.parquet(folder)
    places = best_fit(pieces.select("id", F.col("length").alias("size")), sequence_tokens)
    return pieces.withColumn("ids_crc32", F.crc32("ids")).join(places, "id").select(
        "doc_id", "piece", "start", F.col("length").cast("long").alias("length"), "ids_crc32", "ids", "sequence_id", "offset")


def best_packed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Where every piece of every document lies in the fewest sequences, with a checksum of its tokens."""
    return pack_best_fit(read_table(spark, data_dir, "documents")).drop("ids")
