"""The tree of conversation beginnings, and what sharing them saves.

Every distinct sequence of first turns is a node.  Conversations are sorted by their turns and
split into ranges, so the conversations below a node lie side by side.  Only nodes that reach across
the border of two ranges are seen by several tasks: they form the skeleton, a small tree that
all tasks know.  Every other node is finished by the task that meets it; skeleton nodes are summed from the tasks' parts.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from dataclasses import dataclass, field

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from adtally.llm.disk import prepare_checkpoints

#: Bytes of a node's key in a path.
KEY = 16
NO_ENDS = hashlib.sha256(b"").hexdigest()

_NODE = ("kind string, node binary, parent binary, depth long, conv_id long, parent_conv_id long, n_convs long, "
         "n_children long, n_leaves long, saved_tokens long, chars long, ends_sha256 string")
_REPORT = ["conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens", "ends_sha256"]


@dataclass
class _Node:
    """A node whose conversations are being read."""

    key: bytes
    depth: int
    chars: int
    shared: bool  # part of the skeleton
    least: int | None = None
    convs: int = 0
    children: int = 0
    leaves: int = 0
    saved: int = 0
    ends: hashlib._Hash | None = None
    finished: list[tuple] = field(default_factory=list)  # children that still lack this node's least conversation

    def end(self, conversation: int) -> None:
        if self.ends is None:
            self.ends = hashlib.sha256(str(conversation).encode())
        else:
            self.ends.update(f",{conversation}".encode())

    def add(self, least: int, convs: int) -> None:
        self.least = least if self.least is None else min(self.least, least)
        self.convs += convs


def _close(node: _Node, parent: _Node | None) -> Iterator[tuple]:
    """Finish a node, add it to its parent, and yield the rows that are complete now."""
    if parent:
        parent.add(node.least, node.convs)
    if node.shared:
        yield ("part", node.key, parent.key if parent else None, node.depth, node.least, None, node.convs,
               node.children, node.leaves, node.saved, node.chars, None)
        return
    leaves, saved = node.leaves or 1, node.saved + (node.convs - 1) * node.chars
    parent.children += 1
    parent.leaves += leaves
    parent.saved += saved
    for row in node.finished:
        yield (*row[:5], node.least, *row[6:])
    row = ("node", node.key, parent.key, node.depth, node.least, None, node.convs, node.children, leaves, saved,
           node.chars, node.ends.hexdigest() if node.ends else NO_ENDS)
    if parent.shared:
        yield row
    else:
        parent.finished.append(row)


def _walk(skeleton: frozenset[bytes]):
    """Read sorted conversations and yield nodes, parts of skeleton nodes, and the conversations that end at those."""
    columns = [c.split()[0] for c in _NODE.split(", ")]
    kinds = {"binary": pa.binary(), "long": pa.int64(), "string": pa.string()}
    schema = pa.schema([(name, kinds[kind]) for name, kind in map(str.split, _NODE.split(", "))])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        stack, rows = [], []

        def close(depth: int) -> None:
            while len(stack) > depth:
                node = stack.pop()
                rows.extend(_close(node, stack[-1] if stack else None))

        def ready(least: int) -> Iterator[pa.RecordBatch]:
            if len(rows) > least:
                yield pa.RecordBatch.from_arrays([pa.array(c, schema.field(k).type) for k, c in enumerate(zip(*rows))], columns)
                rows.clear()

        for batch in batches:
            for conversation, path, chars in zip(*[batch.column(c).to_pylist() for c in ("conv_id", "path", "chars")]):
                if not stack:
                    stack.append(_Node(b"", 0, 0, True))
                depth = 0
                while depth < len(chars) and depth + 1 < len(stack) and stack[depth + 1].key == path[depth * KEY:(depth + 1) * KEY]:
                    depth += 1
                close(depth + 1)
                for k in range(depth, len(chars)):
                    key = path[k * KEY:(k + 1) * KEY]
                    stack.append(_Node(key, k + 1, chars[k], key in skeleton))
                stack[-1].add(conversation, 1)
                if stack[-1].shared:
                    rows.append(("end", stack[-1].key, None, None, conversation, *[None] * 7))
                else:
                    stack[-1].end(conversation)
                yield from ready(10_000)
        close(0)
        yield from ready(0)
    return run


def _hash_ends(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Digest the conversations of each node, which arrive in order; memory does not grow with their number."""
    key, digest = None, None

    def rows(done: list[tuple]) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array([d[0] for d in done], pa.binary()),
                                           pa.array([d[1].hexdigest() for d in done], pa.string())], ["node", "ends"])

    for batch in batches:
        done = []
        for node, conversation in zip(batch.column("node").to_pylist(), batch.column("conv_id").to_pylist()):
            if node == key:
                digest.update(f",{conversation}".encode())
                continue
            if digest:
                done.append((key, digest))
            key, digest = node, hashlib.sha256(str(conversation).encode())
        yield rows(done)
    yield rows([(key, digest)] if digest else [])


def _paths(turns: DataFrame, conversations: DataFrame | None) -> DataFrame:
    """Per conversation, the keys of its nodes from the first turn on, and each turn's length.

    A node's key is the digest of its parent's key and its turn, so equal beginnings have equal keys.
    """
    role, text = F.coalesce("role", F.lit("")), F.coalesce("text", F.lit(""))
    slim = turns.where("conv_id IS NOT NULL").select("conv_id", F.struct(
        F.col("turn").alias("turn"), role.alias("role"), F.concat(F.md5(role), F.md5(text)).alias("digest"),
        F.length(text).alias("chars")).alias("t"))
    told = slim.groupBy("conv_id").agg(F.sort_array(F.collect_list("t")).alias("t"))
    if conversations is not None:
        told = conversations.select("conv_id").where("conv_id IS NOT NULL").distinct().join(told, "conv_id", "left")
    told = told.withColumn("t", F.coalesce("t", F.expr("CAST(array() AS array<struct<turn:bigint,role:string,digest:string,chars:int>>)")))
    none = F.lit(b"").cast("binary")

    def add(state, turn):
        key = F.unhex(F.md5(F.concat(state["last"], F.encode(turn["digest"], "utf-8"))))
        return F.struct(key.alias("last"), F.concat(state["path"], key).alias("path"))

    path = F.aggregate("t", F.struct(none.alias("last"), none.alias("path")), add, lambda s: s["path"])
    return told.select(F.col("conv_id").cast("long").alias("conv_id"), path.alias("path"), F.col("t.chars").alias("chars"))


def _skeleton(ranges: DataFrame) -> frozenset[bytes]:
    """The keys of all nodes that reach across a border: what the last path of a range shares with the next one's first."""
    borders = ranges.groupBy("task").agg(F.min("path").alias("first"), F.max("path").alias("last")).orderBy("task").collect()
    shared = {b""}
    for before, after in zip(borders, borders[1:]):
        for at in range(0, len(before["last"]), KEY):
            key = bytes(before["last"][at:at + KEY])
            if key != bytes(after["first"][at:at + KEY]):
                break
            shared.add(key)
    return frozenset(shared)


def _sum_skeleton(found: DataFrame) -> DataFrame:
    """The finished skeleton nodes, from the parts that each task found."""
    ends = (found.where("kind = 'end'").select("node", "conv_id").repartition("node")
            .sortWithinPartitions("node", "conv_id").mapInArrow(_hash_ends, "node binary, ends string"))
    parts = found.where("kind = 'part'").groupBy("node").agg(
        F.first("parent").alias("parent"), F.first("depth").alias("depth"), F.min("conv_id").alias("conv_id"),
        *[F.sum(c).alias(c) for c in ("n_convs", "n_children", "n_leaves", "saved_tokens")], F.first("chars").alias("chars"))
    rows = {bytes(row["node"]): row.asDict() for row in parts.join(ends, "node", "left").collect()}
    for row in sorted(rows.values(), key=lambda row: -row["depth"]):
        row["n_leaves"] = row["n_leaves"] or 1
        row["saved_tokens"] += (row["n_convs"] - 1) * row["chars"]
        row["ends_sha256"] = row["ends"] or NO_ENDS
        parent = rows.get(bytes(row["parent"])) if row["parent"] is not None else None
        row["parent_conv_id"] = parent["conv_id"] if parent else None
        if parent:
            parent["n_children"] += 1
            parent["n_leaves"] += row["n_leaves"]
            parent["saved_tokens"] += row["saved_tokens"]
    columns = ["node", *_REPORT]
    kinds = dict(map(str.split, _NODE.split(", ")))
    return found.sparkSession.createDataFrame([tuple(row[c] for c in columns) for row in rows.values()],
                                              ", ".join(f"{c} {kinds[c]}" for c in columns))


def prefix_trie(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """One row per distinct beginning of a conversation, from the root (no turns) down.

    ``turns`` has ``conv_id``, ``turn``, ``role`` and ``text``; ``conversations`` may list more
    ``conv_id``, of conversations without turns.  Returns ``conv_id`` (the least of those that begin so), ``depth``, ``parent_conv_id`` (the
    parent's ``conv_id``), ``n_convs``, ``n_children``, ``n_leaves`` (childless nodes at or below), ``saved_tokens`` (characters
    that need not be read again at or below the node, if each shared turn is read once) and
    ``ends_sha256`` (digest of the ascending ids of conversations that end there, joined by commas).

    A null role or text is an empty one.  Turns with one number are ordered by role, then by a digest, null numbers
    first; repeated rows are turns of their own.  Rows without ``conv_id`` are left out.  Without conversations there are no nodes.

    Texts are reduced to digests before the first shuffle.  The skeleton has at most as many nodes as there are
    ranges times turns in a conversation, so it may go to the driver and to all tasks.  Equal conversations are
    told apart by id, so very many copies of one are spread over ranges.  One conversation's digests must fit in a task.
    """
    prepare_checkpoints(turns.sparkSession)
    ranges = (_paths(turns, conversations).repartitionByRange("path", "conv_id").sortWithinPartitions("path", "conv_id")
              .withColumn("task", F.spark_partition_id()).checkpoint())
    found = ranges.drop("task").mapInArrow(_walk(_skeleton(ranges)), _NODE).checkpoint()
    skeleton = _sum_skeleton(found).checkpoint()
    above = F.broadcast(skeleton.select(F.col("node").alias("parent"), F.col("conv_id").alias("above")))
    nodes = (found.where("kind = 'node'").join(above, "parent", "left")
             .withColumn("parent_conv_id", F.coalesce("parent_conv_id", "above")))
    return nodes.select(*_REPORT).union(skeleton.select(*_REPORT))
