"""Distinct-count estimates."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def approx_distinct(col: str, lg_k: int = 16) -> Column:
    """Estimated distinct count of ``col`` from an HLL sketch with ``2^lg_k`` buckets.

    Spark's DataSketches HLL keeps small groups as an exact list of hashed
    values and only switches to dense registers as a group grows, so small
    groups are nearly exact and large ones have a standard error of about
    ``1.04 / sqrt(2^lg_k)`` (0.4% for ``lg_k = 16``).  Memory per group and
    task is bounded by ``2^(lg_k - 1)`` bytes, and sketches merge across tasks.  The sketch skips
    empty strings, so each value gets a prefix; NULL does not count.
    """
    return F.hll_sketch_estimate(F.hll_sketch_agg(F.concat(F.lit("="), F.col(col).cast("string")), lg_k))
