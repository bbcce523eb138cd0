"""Connected components of a graph whose links are rows."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def connected_components(links: DataFrame) -> DataFrame:
    """The least id reachable from every id that has a link.

    ``links`` has two BIGINT columns, ``a`` and ``b``.  Returns ``id`` and
    ``component``.  Each round links every id to the least id among its
    neighbours and itself, first from above and then from below, which
    shortens long chains by a constant factor.  Only minima are aggregated, so an id
    with very many links needs no group in memory.  Every round is written to
    the checkpoint folder, so a lost executor costs no more than one round.
    Self-links, nulls and repeated links have no effect beyond listing the id.
    """
    edges = (links.where("a IS NOT NULL AND b IS NOT NULL")
             .select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct())
    edges = edges.checkpoint()
    last = None
    while True:
        both = edges.select("a", "b").union(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = both.groupBy("a").agg(F.min("b").alias("m")).select("a", F.least("a", "m").alias("m"))
        large = (both.where("b > a").join(least, "a")
                 .select(F.col("b").alias("a"), F.col("m").alias("b")))
        large = large.union(edges.where("a = b")).distinct()
        least = large.groupBy("a").agg(F.min("b").alias("m"))
        small = large.join(least, "a").select(F.explode(F.array(
            F.struct("a", F.col("m").alias("b")), F.struct(F.col("b").alias("a"), F.col("m").alias("b")))).alias("e"))
        edges = small.select("e.a", "e.b").distinct().checkpoint()
        state = edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == last:
            break
        last = state
    roots = edges.groupBy("a").agg(F.min("b").alias("component"))
    return roots.select(F.col("a").alias("id"), "component")
