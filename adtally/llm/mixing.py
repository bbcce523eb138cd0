"""Mix a corpus to target weights over a tree of domains, languages and sources.

A token budget flows down the tree by the weights.  A branch with too little text
leaves its shortage to its siblings, and only what they cannot take either
goes to other branches higher up.  Each leaf then reads its documents in seeded
order, epoch after epoch, until its budget is used.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from adtally.llm.disk import prepare_checkpoints
from adtally.sources.tables import read_table

#: The leading bits of a document's place in an epoch form its bucket.  Buckets are summed first,
#: so that only the bucket in which a leaf's budget ends is looked at row by row.
BUCKET_BITS = 12
#: Leaves of which a row each, of about 100 bytes, may be sent to every task.
SENT_LEAVES = 200_000

#: Weights of the production mix, by path from the root; branches not named weigh 1.
WEIGHTS = {("short",): 1.0, ("medium",): 3.0, ("long",): 3.0}
WEIGHTS |= {(domain, language): weight for domain in ("short", "medium", "long")
            for language, weight in (("en", 6.0), ("de", 2.0), ("fr", 2.0), ("es", 1.5))}


def text_length_domain(text: Column) -> Column:
    """The domain of a document in the production mix: short notes, medium articles or long works."""
    length = F.length(F.coalesce(text, F.lit("")))
    return F.when(length < 600, "short").when(length < 6_000, "medium").otherwise("long")


def mix_sources(documents: DataFrame, tree: list[Column], weights: Mapping[tuple[str, ...], float],
                budget_share: float = 1.0, max_epochs: int = 4, seed: int = 11,
                epoch: str | None = "epoch") -> DataFrame:
    """Documents chosen to meet the weights, one row per document and epoch that takes it.

    ``tree`` gives each document's branch at every level, from the root down; a null
    branch is one of its own.  ``weights`` maps paths to relative weights
    among siblings: 1 where absent, and 0 leaves a branch out.  The budget is
    ``budget_share`` of all tokens (words) of the corpus, and no document is read more
    than ``max_epochs`` times.  All columns are kept; the epoch, from 1, is added as
    ``epoch`` unless that is None, and replaces a column of that name.

    A text without words counts as one token.  Repeated rows share a place in
    the order and are taken together.  An empty table gives an empty one.
    """
    prepare_checkpoints(documents.sparkSession)
    levels = [f"l{k}" for k in range(len(tree))]
    branch = [F.coalesce(c.cast("string"), F.lit("")).alias(name) for c, name in zip(tree, levels)]
    text = F.coalesce("text", F.lit(""))
    row_hash = F.xxhash64("doc_id", text)
    slim = documents.select(*branch, row_hash.alias("row_hash"),
                            F.greatest(F.lit(1), F.regexp_count(text, F.lit(r"\S+"))).cast("long").alias("tokens")).checkpoint()
    leaves = slim.groupBy(*levels).agg(F.sum("tokens").alias("available")).checkpoint()
    # Few leaves go to all tasks, so no document moves; with more, documents are shuffled to meet theirs.
    few = F.broadcast if leaves.count() <= SENT_LEAVES else lambda table: table
    plan = (_budgets(leaves, levels, weights, budget_share, max_epochs)
            .withColumn("whole", F.floor(F.col("budget") / F.col("available") + 1e-9))
            .withColumn("rest", F.greatest(F.lit(0.0), F.col("budget") - F.col("whole") * F.col("available")))
            .select(*levels, "whole", "rest").checkpoint())

    place = F.shiftrightunsigned(F.xxhash64(F.lit(seed), F.col("whole"), F.col("row_hash")), 1)
    placed = slim.join(few(plan), levels).withColumn("place", place).withColumn(
        "bucket", F.shiftright("place", 63 - BUCKET_BITS))
    up_to = Window.partitionBy(*levels).orderBy("bucket")
    buckets = placed.groupBy(*levels, "bucket").agg(F.sum("tokens").alias("n"), F.first("rest").alias("rest"))
    last = (buckets.withColumn("before", F.sum("n").over(up_to) - F.col("n"))
            .where("before <= rest AND before + n > rest").select(*levels, "bucket", (F.col("rest") - F.col("before")).alias("left")).checkpoint())
    within = Window.partitionBy(*levels).orderBy("place")
    ends = (placed.join(few(last), [*levels, "bucket"]).groupBy(*levels, "bucket", "place")
            .agg(F.sum("tokens").alias("n"), F.first("left").alias("left"))
            .withColumn("fits", F.sum("n").over(within) <= F.col("left")).groupBy(*levels, "bucket")
            .agg(F.max(F.when(F.col("fits"), F.col("place"))).alias("end"))
            .select(*levels, F.coalesce("end", F.shiftleft("bucket", 63 - BUCKET_BITS) - 1).alias("end")))
    ends = plan.join(ends, levels, "left").checkpoint()

    rows = documents.select(F.struct("*").alias("row"), row_hash.alias("row_hash"), *branch).join(few(ends), levels)
    taken = F.col("whole") + F.when(place <= F.col("end"), 1).otherwise(0)
    rows = (rows.withColumn("taken", taken.cast("int")).where("taken > 0")
            .select("row", F.explode(F.sequence(F.lit(1), "taken")).alias("n")))
    if epoch is None:
        return rows.select("row.*")
    return rows.select(*[F.col(f"row.`{c}`") for c in documents.columns if c != epoch], F.col("n").alias(epoch))


def _budgets(leaves: DataFrame, levels: list[str], weights: Mapping[tuple[str, ...], float],
             budget_share: float, max_epochs: int) -> DataFrame:
    """The token budget of every leaf, shared out from the root down.

    Siblings share their parent's budget by weight, but none gets more than its
    subtree can give.  With siblings sorted by what they can give per unit of weight, the
    fair rate is the greatest of the rates that would hold if all before were exhausted.  Each level is
    written before the next is planned, which keeps every plan small.
    """
    def weight(depth: int) -> Column:
        named = {path: w for path, w in weights.items() if len(path) == depth + 1}
        if not named:
            return F.lit(1.0)
        table = F.create_map(*[F.lit(x) for path, w in named.items() for x in ("\x1f".join(path), float(w))])
        return F.coalesce(table[F.concat_ws("\x1f", *levels[:depth + 1])], F.lit(1.0))

    usable = F.lit(True)
    for depth in range(len(levels)):
        usable &= weight(depth) > 0
    nodes = leaves.withColumn("room", F.when(usable, F.col("available") * float(max_epochs)).otherwise(0.0))
    parents = nodes.agg(F.least(F.sum("room"), F.sum("available") * float(budget_share)).alias("budget"),
                        F.lit(0).alias("root"))
    above: list[str] = []
    for depth, level in enumerate(levels):
        children = nodes.groupBy(*levels[:depth + 1]).agg(F.sum("room").alias("room")).withColumn("root", F.lit(0))
        children = children.withColumn("w", weight(depth)).where("room > 0 AND w > 0").withColumn("ratio", F.col("room") / F.col("w"))
        siblings = Window.partitionBy("root", *above)
        order = siblings.orderBy("ratio", level)
        rate = ((F.col("budget") - (F.sum("room").over(order) - F.col("room")))
                / F.sum("w").over(order.rowsBetween(Window.currentRow, Window.unboundedFollowing)))
        parents = (children.join(parents, ["root", *above]).withColumn("rate", rate)
                   .withColumn("rate", F.max("rate").over(siblings))
                   .select("root", *levels[:depth + 1], F.least("room", F.col("w") * F.col("rate")).alias("budget")).checkpoint())
        above.append(level)
    return leaves.join(parents.drop("root"), levels)


def production_mix(documents: DataFrame, epoch: str | None = "epoch") -> DataFrame:
    """``mix_sources`` with the production tree and weights."""
    tree = [text_length_domain(F.col("text")), F.col("lang"), F.col("source")]
    return mix_sources(documents, tree, WEIGHTS, epoch=epoch)


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """The documents of the production mix, once per epoch that takes them."""
    mixed = production_mix(read_table(spark, data_dir, "documents"))
    return mixed.select("doc_id", text_length_domain(F.col("text")).alias("domain"), "lang", "source", "epoch")
