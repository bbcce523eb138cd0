"""Near-duplicate embeddings found through spherical-cap filters.

A random product code gives many filter directions that share structure: a direction joins one codeword
per block of dimensions.  Each vector passes all filters whose direction it is close to,
found by decoding block by block.  Close vectors pass common filters; those that do
are compared exactly.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType

from adtally.llm.components import connected_components
from adtally.llm.disk import prepare_checkpoints
from adtally.sources.tables import read_table

#: Blocks of dimensions, the most codewords for each, and the independent codes.
BLOCKS, CODEWORDS, CODES = 2, 256, 6
#: Share of the pairs right at the least cosine that meet in a filter, and the random pairs it is measured on.
RECALL, TRIALS = 0.995, 400


def _matrix(column: pa.Array) -> np.ndarray:
    """Equally long lists of numbers as rows of a matrix."""
    return column.flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(len(column), -1)


def _scores(vectors: np.ndarray, turn: np.ndarray, words: np.ndarray) -> np.ndarray:
    """What each codeword of each block adds to a vector's closeness to a filter."""
    width = words.shape[1]
    turned = np.pad(vectors @ turn, ((0, 0), (0, width * BLOCKS - len(turn))))
    return np.einsum("nbw,bwc->bnc", turned.reshape(-1, BLOCKS, width), words)


@lru_cache(maxsize=16)
def _codes(seed: int, size: int, least_cosine: float) -> tuple[list, float]:
    """The codes for vectors of ``size`` dimensions, and how close a vector must be to the filters that it passes.

    That threshold is the highest at which random pairs of the least cosine still meet, whatever the
    dimension.  A few dimensions need few codewords to cover all directions.
    """
    rng, width = np.random.default_rng([seed, size]), -(-size // BLOCKS)
    words = rng.normal(size=(CODES, BLOCKS, width, min(CODEWORDS, 4 ** width)))
    words /= np.linalg.norm(words, axis=2, keepdims=True) * BLOCKS**0.5
    codes = [(np.linalg.qr(rng.normal(size=(size, size)))[0], w) for w in words]
    a, b = rng.normal(size=(2, TRIALS, size))
    a /= np.linalg.norm(a, axis=1, keepdims=True)
    b -= (a * b).sum(axis=1, keepdims=True) * a
    b /= np.maximum(np.linalg.norm(b, axis=1, keepdims=True), 1e-300)
    b = least_cosine * a + (1 - least_cosine**2) ** 0.5 * b
    meet = np.full(TRIALS, -np.inf)
    for code in codes:
        (a_left, a_right), (b_left, b_right) = _scores(a, *code), _scores(b, *code)
        for k in range(TRIALS):
            both = np.minimum(np.add.outer(a_left[k], a_right[k]), np.add.outer(b_left[k], b_right[k]))
            meet[k] = max(meet[k], both.max())
    return codes, float(np.quantile(meet, 1 - RECALL))


def _filters(seed: int, least_cosine: float):
    """The filters that each vector passes."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes = batch.column("vector").value_lengths().to_numpy()
            for size in np.unique(sizes):
                same = batch.filter(pa.array(sizes == size))
                vectors = _matrix(same.column("vector"))
                vectors = vectors / np.abs(vectors).max(axis=1, keepdims=True)
                vectors /= np.linalg.norm(vectors, axis=1, keepdims=True)
                codes, least = _codes(seed, int(size), least_cosine)
                for at in range(0, len(vectors), 1000):
                    for code, (turn, words) in enumerate(codes):
                        left, right = _scores(vectors[at:at + 1000], turn, words)
                        n = len(left)
                        # Only first codewords that the best second one could lift over the threshold go on.
                        row, first = np.nonzero(left >= least - right.max(axis=1, keepdims=True))
                        hit, second = np.nonzero(right[row] >= (least - left[row, first])[:, None])
                        passed = (int(size) * CODES + code) * CODEWORDS**BLOCKS + first[hit] * CODEWORDS + second
                        yield pa.RecordBatch.from_arrays(
                            [same.column("id").slice(at, n).take(pa.array(row[hit])),
                             same.column("label").slice(at, n).take(pa.array(row[hit])), pa.array(passed.astype(np.int64))],
                            names=["id", "label", "filter"])
    return run


@F.arrow_udf(DoubleType())
def _cosine(a: pa.Array, b: pa.Array) -> pa.Array:
    x, y = _matrix(a), _matrix(b)
    x, y = (v / np.abs(v).max(axis=1, keepdims=True) for v in (x, y))
    return pa.array((x * y).sum(axis=1) / (np.linalg.norm(x, axis=1) * np.linalg.norm(y, axis=1)))


def near_duplicate_vectors(vectors: DataFrame, least_cosine: float = 0.93, seed: int = 5) -> DataFrame:
    """Link vectors of equal label whose cosine is ``least_cosine`` or more.

    ``vectors`` has ``vec_id``, ``embedding`` and ``label``; other columns are ignored.  Returns per
    row ``vec_id``, ``n_links`` (other vectors linked directly), ``component_id`` (the least
    id reachable by links) and ``kept`` (whether the row has that id).

    Different vectors are compared where they pass a common filter, which 99.5% of the pairs right at the least cosine
    do, and more of the closer ones, in any number of dimensions.

    Equal vectors of a label count as one until the end, so copies cost no
    pairs.  Vectors that are null, empty or zero, hold a null, NaN or infinite component or have
    no label link with nothing, nor do vectors of different lengths or rows without an id.
    """
    prepare_checkpoints(vectors.sparkSession)
    rows = vectors.select(F.col("vec_id").cast("long").alias("vec_id"), F.col("label").cast("long").alias("label"),
                          F.col("embedding").cast("array<double>").alias("vector"))
    sound = (~F.exists("vector", lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
             & F.exists("vector", lambda x: x != 0) & F.col("label").isNotNull() & F.col("vec_id").isNotNull())
    classes = (rows.where(sound).groupBy("label", "vector")
               .agg(F.min("vec_id").alias("id"), F.count("*").alias("copies")).checkpoint())
    passed = classes.select("id", "label", "vector").mapInArrow(_filters(seed, least_cosine), "id long, label long, filter long")
    a, b = (passed.select(F.col("id").alias(end), "label", "filter") for end in "ab")
    pairs = a.join(b, ["label", "filter"]).where("a < b").select("a", "b").distinct()
    side = lambda end, name: classes.select(F.col("id").alias(end), F.col("vector").alias(name), F.col("copies").alias(f"{end}_copies"))
    links = (pairs.join(side("a", "x"), "a").join(side("b", "y"), "b")
             .where(_cosine("x", "y") >= least_cosine).select("a", "b", "a_copies", "b_copies").checkpoint())
    others = (links.select(F.col("a").alias("id"), F.col("b_copies").alias("n"))
              .union(links.select("b", "a_copies")).groupBy("id").agg(F.sum("n").alias("n")))
    members = (classes.join(others, "id", "left").join(connected_components(links.select("a", "b")), "id", "left")
               .select("label", "vector", (F.coalesce("n", F.lit(0)) + F.col("copies") - 1).alias("n_links"),
                       F.coalesce("component", "id").alias("component")))
    return (rows.join(members, ["label", "vector"], "left")
            .select("vec_id", F.when(sound, F.col("n_links")).otherwise(0).cast("long").alias("n_links"),
                    F.when(sound, F.col("component")).otherwise(F.col("vec_id")).alias("component_id"))
            .withColumn("kept", F.coalesce(F.col("vec_id") == F.col("component_id"), F.lit(True))))


def near_duplicate_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of near-identical embeddings within each label."""
    return near_duplicate_vectors(read_table(spark, data_dir, "embeddings"))
