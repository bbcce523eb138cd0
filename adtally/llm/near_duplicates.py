"""Near-duplicate documents from a chosen-path similarity join of their word shingles.

A document's shingle set is summarised by minwise tokens.  Several independent
trees start from the whole corpus; in each, a node hands its documents on to
child nodes by the tokens at a few chosen coordinates, so that alike documents
keep meeting while others part.  A node with few documents is compared
exhaustively.  Only links that hold on the full sets count.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from adtally.llm.components import connected_components
from adtally.llm.disk import prepare_checkpoints
from adtally.llm.textbytes import mix, shingles, slices, text_bytes, word_hashes
from adtally.sources.tables import read_table

TOKENS = 64
#: Trees and coordinates a root branches on.  A pair at similarity 0.8 misses all nine with odds of 5e-7.
TREES, ROOT_BRANCHES = 3, 3
#: Coordinates that a deeper node branches on.
BRANCHES = 2
#: Nodes of up to so many documents are compared exhaustively.
SMALL_NODE = 300
#: Levels of branching; a node still large then holds copies of one text, which share most tokens.
MAX_DEPTH = 5
#: Share of documents like the first one from which a large node counts as one crowd of near-copies.
CROWDED = 0.5
#: Documents on either side of a block that is compared on full sets.
BLOCK = 300
#: Standard errors that an estimate may lie below the threshold for a pair to be checked in full.
MARGIN = 4

_SKETCH = "doc_id long, n_shingles long, set_a long, set_b long, nodes array<long>, sketch binary"
_STEP = "a long, b long, node long, id long, sketch binary"


def _sketches(size: int):
    """The shingle count, set identity, first nodes and minwise tokens of every document."""
    multipliers = mix(np.arange(1, TOKENS + 1)) | np.uint64(1)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            n = batch.num_rows
            values, rows = shingles(*word_hashes(*text_bytes(batch.column("text"))), size)
            counts = np.bincount(rows, minlength=n)
            some = np.flatnonzero(counts)
            identity = np.zeros((2, n), dtype=np.uint64)
            least = np.zeros((TOKENS, n), dtype=np.uint64)
            if len(some):
                first = np.searchsorted(rows, some)
                for k, salt in enumerate((1, 2)):
                    identity[k, some] = np.add.reduceat(mix(values ^ np.uint64(salt << 40)), first)
                for k in range(TOKENS):
                    least[k, some] = np.minimum.reduceat(values * multipliers[k], first)
            tokens = mix(least)
            nodes = mix(tokens[:TREES * ROOT_BRANCHES] + np.arange(TREES * ROOT_BRANCHES, dtype=np.uint64)[:, None])
            yield pa.RecordBatch.from_arrays([
                batch.column("doc_id").cast(pa.int64()), pa.array(counts.astype(np.int64)),
                pa.array(identity[0].view(np.int64)), pa.array(identity[1].view(np.int64)),
                pa.ListArray.from_arrays(np.arange(n + 1, dtype=np.int32) * len(nodes),
                                         np.ascontiguousarray(nodes.T).view(np.int64).ravel()),
                pa.array([row.tobytes() for row in np.ascontiguousarray(tokens.T.astype(np.uint8))], pa.binary()),
            ], names=["doc_id", "n_shingles", "set_a", "set_b", "nodes", "sketch"])
    return run


def _full_sets(size: int):
    """The distinct shingle hashes of every document."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            values, rows = shingles(*word_hashes(*text_bytes(batch.column("text"))), size)
            offsets = np.searchsorted(rows, np.arange(batch.num_rows + 1)).astype(np.int32)
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id").cast(pa.int64()), pa.ListArray.from_arrays(offsets, values.view(np.int64))],
                names=["id", "shingles"])
    return run


def _rows(node=None, ids=None, tokens=None, a=None, b=None) -> pa.RecordBatch:
    """A batch of pairs, or of documents that go on to a node."""
    n = len(a if ids is None else ids)
    column = lambda x, kind: pa.nulls(n, kind) if x is None else pa.array(x, kind)
    return pa.RecordBatch.from_arrays(
        [column(a, pa.int64()), column(b, pa.int64()), column(node, pa.int64()),
         column(ids, pa.int64()), column(None if tokens is None else [t.tobytes() for t in tokens], pa.binary())],
        names=["a", "b", "node", "id", "sketch"])


def _strongest_links(ids: np.ndarray, tokens: np.ndarray, least_alike: int) -> Iterator[pa.RecordBatch]:
    """The strongest links that join all alike documents, fewer than there are documents."""
    alike = np.stack([(tokens == t).sum(axis=1) for t in tokens])
    best, to = np.full(len(ids), -1), np.zeros(len(ids), dtype=np.int64)
    reached, a, b = np.zeros(len(ids), dtype=bool), [], []
    for _ in ids:
        nearest = int(np.where(reached, -2, best).argmax())
        reached[nearest] = True
        if best[nearest] >= least_alike:
            a.append(min(ids[nearest], ids[to[nearest]]))
            b.append(max(ids[nearest], ids[to[nearest]]))
        closer = alike[nearest] > best
        best[closer], to[closer] = alike[nearest][closer], nearest
    yield _rows(a=a, b=b)


def _compare_nodes(least_alike: int, last: bool):
    """Compare the documents of small nodes; hand those of large nodes on to child nodes.

    Rows arrive sorted by node and id.  Memory holds one Arrow batch and at most
    ``SMALL_NODE`` rows besides, whatever the size of a node.  A large node whose
    documents are mostly alike would not part any more: all are paired with its
    first one, as in nodes still large at the ``last`` level, and so belong to one crowd.
    """
    def large_node(node, ids, tokens, pivot, crowded):
        close = (((tokens == pivot[1]).sum(axis=1) >= least_alike) | crowded) & (ids > pivot[0])
        yield _rows(a=np.full(int(close.sum()), pivot[0]), b=ids[close])
        if crowded:
            return
        for choice in mix(np.arange(1, BRANCHES + 1, dtype=np.uint64) + np.array([node]).view(np.uint64)):
            yield _rows(mix(choice + tokens[:, int(choice % np.uint64(TOKENS))]).view(np.int64), ids, tokens)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = (np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros((0, TOKENS), np.uint8))
        large, pivot, crowded = None, None, last
        for batch in _with_end(batches):
            if batch is not None:
                new = (batch.column("node").to_numpy(), batch.column("id").to_numpy(),
                       text_bytes(batch.column("sketch"))[0].reshape(-1, TOKENS))
                held = tuple(np.concatenate(x) for x in zip(held, new))
            node, ids, tokens = held
            if not len(node):
                continue
            first = np.flatnonzero(np.append(True, node[1:] != node[:-1]))
            sizes = np.diff(np.append(first, len(node)))
            open_end = batch is not None and sizes[-1] <= SMALL_NODE and node[-1] != large
            done = int(first[-1]) if open_end else len(node)
            is_large = (sizes > SMALL_NODE) | (node[first] == large)
            for k in np.flatnonzero(is_large):
                at = slice(first[k], first[k] + sizes[k])
                if node[at.start] != large:
                    large, pivot = node[at.start], (ids[at.start], tokens[at.start])
                    close = (tokens[at] == pivot[1]).sum(axis=1) >= least_alike
                    crowded = last or close.mean() >= CROWDED
                yield from large_node(large, ids[at], tokens[at], pivot, crowded)
            small = np.repeat(~is_large, sizes)[:done]
            group, own, own_tokens = node[:done][small], ids[:done][small], tokens[:done][small]
            links, at, step = np.zeros(len(group), dtype=np.int64), np.arange(len(group)), 1
            partner = np.zeros(len(group), dtype=np.int64)
            while len(at := at[at + step < len(group)]) and len(at := at[group[at] == group[at + step]]):
                alike = (own_tokens[at] == own_tokens[at + step]).sum(axis=1)
                close = at[alike >= least_alike]
                links[close] += 1
                links[close + step] += 1
                partner[close] = close + step
                step += 1
            alone = np.flatnonzero((links == 1) & (partner > 0))
            alone = alone[links[partner[alone]] == 1]
            yield _rows(a=own[alone], b=own[partner[alone]])
            links[alone] = links[partner[alone]] = 0
            more = np.flatnonzero(links)
            for part in np.split(more, np.flatnonzero(np.diff(group[more])) + 1) if len(more) else []:
                yield from _strongest_links(own[part], own_tokens[part], least_alike)
            held = (node[done:], ids[done:], tokens[done:])
    return run


def _with_end(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch | None]:
    yield from batches
    yield None


def _sets_of(ids: DataFrame, texts: DataFrame, shingle_words: int) -> DataFrame:
    wanted = ids.select(F.col("id").alias("doc_id")).distinct()
    return texts.join(wanted, "doc_id", "left_semi").mapInArrow(
        _full_sets(shingle_words), "id long, shingles array<long>").checkpoint()


def _confirmed(pairs: DataFrame, texts: DataFrame, shingle_words: int, percent: int) -> DataFrame:
    """The pairs whose full shingle sets are alike enough."""
    sets = _sets_of(pairs.select(F.explode(F.array("a", "b")).alias("id")), texts, shingle_words)
    left = sets.select(F.col("id").alias("a"), F.col("shingles").alias("x"))
    right = sets.select(F.col("id").alias("b"), F.col("shingles").alias("y"))
    return (pairs.join(left, "a").join(right, "b").withColumn("shared", F.size(F.array_intersect("x", "y")))
            .where(100 * F.col("shared") >= percent * (F.size("x") + F.size("y") - F.col("shared")))
            .select("a", "b").checkpoint())


def near_duplicates(documents: DataFrame, shingle_words: int = 5, percent: int = 80) -> DataFrame:
    """Group documents whose shingle sets have a Jaccard similarity of ``percent`` or more.

    ``documents`` has ``doc_id`` (BIGINT) and ``text``; other columns are
    ignored.  Returns per row ``doc_id``, ``n_shingles``, ``component_id`` (the least id
    reachable by links) and ``kept`` (whether the row has that id).

    Words are compared after lower-casing A-Z.  A text with fewer words than a
    shingle has one shingle, its words; a null, empty or blank text has none and links
    with nothing.  Documents with equal sets count as one before any
    comparison, so copies cost no pairs.  Rows that share an id are one
    document.  A row without an id keeps a null component and is kept.
    """
    prepare_checkpoints(documents.sparkSession)
    texts = documents.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    sketches = texts.mapInArrow(_sketches(shingle_words), _SKETCH).checkpoint()
    identity = ["set_a", "set_b", "n_shingles"]
    distinct = (sketches.where("n_shingles > 0 AND doc_id IS NOT NULL").groupBy(*identity)
                .agg(F.min("doc_id").alias("id"), F.min_by("nodes", "doc_id").alias("nodes"),
                     F.min_by("sketch", "doc_id").alias("sketch")))
    similarity = percent / 100
    least_alike = int(TOKENS * (similarity - MARGIN * (similarity * (1 - similarity) / TOKENS) ** 0.5))

    level = distinct.select(F.explode("nodes").alias("node"), "id", "sketch")
    steps = []
    for depth in range(1, MAX_DEPTH + 1):
        steps.append(level.repartition("node").sortWithinPartitions("node", "id")
                     .mapInArrow(_compare_nodes(least_alike, depth == MAX_DEPTH), _STEP).checkpoint())
        level = steps[-1].where("node IS NOT NULL").select("node", "id", "sketch")
        if level.isEmpty():
            break
    pairs = reduce(DataFrame.union, steps).where("a IS NOT NULL").select("a", "b").distinct().checkpoint()
    links = _confirmed(pairs, texts, shingle_words, percent)
    components = connected_components(links).checkpoint()
    more = _within_crowds(connected_components(pairs), components, texts, shingle_words, percent)
    if not more.isEmpty():
        components = connected_components(links.union(more)).checkpoint()

    member = (distinct.select(*identity, "id").join(components, "id", "left")
              .select(*identity, F.coalesce("component", "id").alias("component")))
    return (sketches.select("doc_id", *identity).join(member, identity, "left")
            .select("doc_id", "n_shingles",
                    F.when(F.col("doc_id").isNotNull(), F.coalesce("component", "doc_id")).alias("component_id"))
            .withColumn("kept", F.coalesce(F.col("doc_id") == F.col("component_id"), F.lit(True))))


def _within_crowds(crowds: DataFrame, components: DataFrame, texts: DataFrame, shingle_words: int,
                   percent: int) -> DataFrame:
    """Links between components of one crowd, all documents joined by pairs that looked alike.

    The trees name only the strongest pairs of a crowd.  Where some did not hold, every document outside
    the crowd's largest component is compared with the rest on full sets, block by
    block, so that no task holds a whole crowd and no pair becomes a row.
    """
    placed = (crowds.select("id", F.col("component").alias("crowd")).join(components, "id", "left")
              .select("crowd", "id", F.coalesce("component", "id").alias("component")))
    sizes = placed.groupBy("crowd", "component").agg(F.count("*").alias("n"))
    open_crowds = (sizes.groupBy("crowd").agg(F.sum("n").alias("size"), F.max("n").alias("largest"),
                                              F.max_by("component", F.struct("n", "component")).alias("main"))
                   .where("size > 2 AND largest < size"))
    placed = placed.join(open_crowds, "crowd").checkpoint()
    blocks = lambda n: F.ceil(n / BLOCK).cast("int")
    across, down = blocks(F.col("size")), blocks(F.col("size") - F.col("largest"))
    spread = F.xxhash64("id")
    as_member = F.transform(F.sequence(F.lit(0), down - 1), lambda i: F.struct(
        i.alias("i"), F.pmod(spread, across).cast("int").alias("j"), F.lit(False).alias("stray")))
    as_stray = F.transform(F.sequence(F.lit(0), across - 1), lambda j: F.struct(
        F.pmod(spread, down).cast("int").alias("i"), j.alias("j"), F.lit(True).alias("stray")))
    dealt = (placed.join(_sets_of(placed.select("id"), texts, shingle_words), "id")
             .withColumn("at", F.explode(F.when(F.col("component") == F.col("main"), as_member)
                                         .otherwise(F.concat(as_member, as_stray))))
             .select("crowd", "at.i", "at.j", "at.stray", "id", "component", "shingles"))
    return dealt.groupBy("crowd", "i", "j").applyInArrow(_compare_block(percent), "a long, b long").checkpoint()


def _compare_block(percent: int):
    """One link between each stray document of a block and every other component it is linked with there."""
    def run(table: pa.Table) -> pa.Table:
        table = table.combine_chunks()
        ids, component, stray = (table.column(c).to_numpy() for c in ("id", "component", "stray"))
        shingle_lists = table.column("shingles").combine_chunks()
        sizes = shingle_lists.value_lengths().to_numpy().astype(np.int64)
        values, owner = shingle_lists.flatten().to_numpy(), np.repeat(np.arange(len(ids)), sizes)
        order = np.argsort(values, kind="stable")
        values, owner = values[order], owner[order]
        number = np.cumsum(np.append(False, values[1:] != values[:-1]))
        strays, members = np.flatnonzero(stray), np.flatnonzero(~stray)
        shared = np.zeros((len(strays), len(members)), dtype=np.float32)
        place = np.empty(len(ids), dtype=np.int64)
        place[strays], place[members] = np.arange(len(strays)), np.arange(len(members))
        for first in range(0, int(number[-1]) + 1 if len(number) else 0, 4096):
            part = slice(*np.searchsorted(number, [first, first + 4096]))
            sides = []
            for side, of in ((strays, stray), (members, ~stray)):
                held = np.zeros((len(side), 4096), dtype=np.float32)
                mine = of[owner[part]]
                held[place[owner[part][mine]], number[part][mine] - first] = 1
                sides.append(held)
            shared += sides[0] @ sides[1].T
        union = sizes[strays][:, None] + sizes[members][None, :] - shared
        linked = (100 * shared >= percent * union) & (component[strays][:, None] != component[members][None, :])
        a, b = np.nonzero(linked)
        _, first = np.unique(np.stack([a, component[members][b]]), axis=1, return_index=True)
        return pa.table({"a": ids[strays][a[first]], "b": ids[members][b[first]]})
    return run


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of near-identical documents by their two-word shingles."""
    return near_duplicates(read_table(spark, data_dir, "documents"), shingle_words=2)


def without_near_duplicates(documents: DataFrame, shingle_words: int = 5, percent: int = 80) -> DataFrame:
    """The documents with one of each near-duplicate group, the one with the least id.

    Documents without words or without an id all stay.  Of rows that share an id, one stays.
    """
    groups = near_duplicates(documents, shingle_words, percent).select("doc_id", "kept").checkpoint()
    stay = documents.join(groups.where(~F.col("kept")).select("doc_id").distinct(), "doc_id", "left_anti")
    repeated = groups.where("doc_id IS NOT NULL").groupBy("doc_id").count().where("count > 1").select("doc_id").checkpoint()
    if not repeated.isEmpty():
        once = stay.join(repeated, "doc_id", "left_semi").dropDuplicates(["doc_id"])
        stay = stay.join(repeated, "doc_id", "left_anti").unionByName(once)
    return stay.select(*[F.col(f"`{c}`") for c in documents.columns])
