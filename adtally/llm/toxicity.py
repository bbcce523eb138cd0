"""Toxicity scores from a character n-gram linear classifier.

Each feature tells whether a text holds an n-gram.  Before a logistic
regression is fitted, the features are scaled by their naive Bayes log-count
ratio (how much likelier the n-gram is in toxic texts), so that rare but telling
n-grams count from the start and common ones hardly at all.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from adtally.llm.labelled import labelled_sample
from adtally.llm.textbytes import LOWER, slices, text_bytes
from adtally.sources.tables import read_table

#: Lengths of the n-grams in UTF-8 bytes, after lower-casing A-Z.
SIZES = (4, 5, 6)
#: n-grams are hashed into 2**BITS buckets.
BITS = 20
#: Least evidence for which the regression weighs a bucket: its log-count ratio times the root of the number of texts with it.
MIN_EVIDENCE = 6.0
MAX_TRAINING_DOCUMENTS = 6_000


@dataclass(frozen=True)
class ToxicityModel:
    """Weights of n-gram buckets; a text's log-odds are the bias plus the weights of its buckets."""

    buckets: np.ndarray
    weights: np.ndarray
    bias: float

    def table(self) -> np.ndarray:
        table = np.zeros(1 << BITS, dtype=np.float32)
        table[self.buckets] = self.weights
        return table


def _buckets(data: np.ndarray, starts: np.ndarray, size: int) -> np.ndarray:
    """The bucket of the n-gram at every byte; 0 where the text ends before the n-gram does."""
    lower = LOWER[data].astype(np.uint64)
    n = len(lower)
    packed = lower[:max(0, n - size + 1)].copy()
    for k in range(1, size):
        packed |= lower[k:n - size + 1 + k] << np.uint64(8 * k)
    packed += np.uint64(size)
    buckets = (packed * np.uint64(0x9E3779B97F4A7C15) >> np.uint64(64 - BITS)).astype(np.int64)
    crossing = (starts[1:, None] - np.arange(1, size)[None, :]).ravel()
    buckets[crossing[(crossing >= 0) & (crossing < len(buckets))]] = 0
    return buckets


def _present(batch: pa.RecordBatch, wanted: np.ndarray | None = None) -> tuple[np.ndarray, np.ndarray]:
    """The distinct (row, bucket) pairs of a batch, of the ``wanted`` buckets only if given."""
    data, starts = text_bytes(batch.column("text"))
    keys = []
    for size in SIZES:
        buckets = _buckets(data, starts, size)
        at = np.flatnonzero(buckets if wanted is None else wanted[buckets])
        rows = np.searchsorted(starts, at, side="right") - 1
        keys.append((rows << BITS) | buckets[at])
    found = np.sort(np.concatenate(keys))
    found = found[np.append(True, found[1:] != found[:-1])] if len(found) else found
    return found >> BITS, found & ((1 << BITS) - 1)


def fit(texts: list[str], labels: np.ndarray, steps: int = 1_500, penalty: float = 2e-4) -> ToxicityModel:
    """Fit the classifier.  Without both classes among the labels, the score is their share for every text.

    Only n-grams that speak for toxicity count.  Harmless texts have no words of their own, so
    n-grams that speak against it would mostly tell long texts from short ones.  Training ends when the gradient is all but flat.
    """
    share = (labels.sum() + 0.5) / (len(labels) + 1) if len(labels) else 0.0
    bias = float(np.log(max(share, 1e-6) / max(1 - share, 1e-6)))
    if len(np.unique(labels)) < 2:
        return ToxicityModel(np.zeros(0, dtype=np.int64), np.zeros(0, dtype=np.float32), bias)
    column = pa.RecordBatch.from_pydict({"text": pa.array(texts, pa.string())})
    source = lambda: slices(iter([column]), 300_000)
    counts, first = np.zeros((2, 1 << BITS), dtype=np.float32), 0
    for batch in source():
        rows, buckets = _present(batch)
        toxic = labels[first + rows] == 1
        for k in (0, 1):
            counts[k] += np.bincount(buckets[toxic == k], minlength=1 << BITS)
        first += batch.num_rows
    smooth = counts + 0.5
    ratios = np.log(smooth[1] / smooth[1].sum()) - np.log(smooth[0] / smooth[0].sum())
    seen = counts.sum(axis=0)
    chosen = np.flatnonzero((ratios * np.sqrt(seen) >= MIN_EVIDENCE) & (seen >= 3))
    wanted = np.zeros(1 << BITS, dtype=bool)
    wanted[chosen] = True
    rows, columns, first = [], [], 0
    for batch in source():
        found, buckets = _present(batch, wanted)
        rows.append((first + found).astype(np.int32))
        columns.append(np.searchsorted(chosen, buckets).astype(np.int32))
        first += batch.num_rows
    row, column = np.concatenate(rows), np.concatenate(columns)
    scale = ratios[chosen]
    values = scale[column]
    weights, moments = np.zeros(len(chosen) + 1), np.zeros((2, len(chosen) + 1))
    weights[-1] = bias
    for step in range(1, steps + 1):
        margin = weights[-1] + np.bincount(row, values * weights[column], minlength=len(labels))
        error = (1 / (1 + np.exp(-np.clip(margin, -30, 30))) - labels) / len(labels)
        gradient = np.append(np.bincount(column, values * error[row], minlength=len(chosen)), error.sum())
        gradient[:-1] += penalty * weights[:-1]
        if np.abs(gradient).max() < 1e-5:
            break
        moments[0] += 0.1 * (gradient - moments[0])
        moments[1] += 0.001 * (gradient**2 - moments[1])
        weights -= 0.02 * (moments[0] / (1 - 0.9**step)) / (np.sqrt(moments[1] / (1 - 0.999**step)) + 1e-8)
    return ToxicityModel(chosen, (weights[:-1] * scale).astype(np.float32), float(weights[-1]))


def toxicity_score(text: str | Column, model: ToxicityModel) -> Column:
    """The probability that a text is toxic, from its whole length.  Null and empty texts get the model's bias."""

    @F.arrow_udf("double")
    def score(column: pa.Array) -> pa.Array:
        table, out = model.table(), []
        wanted = table != 0
        for batch in slices(iter([pa.RecordBatch.from_arrays([column], ["text"])])):
            rows, buckets = _present(batch, wanted)
            out.append(model.bias + np.bincount(rows, table[buckets], minlength=batch.num_rows))
        margin = np.concatenate(out) if out else np.zeros(0)
        return pa.array(1 / (1 + np.exp(-np.clip(margin, -30, 30))))

    return score(text)


def train_toxicity(documents: DataFrame, labels: DataFrame,
                   max_documents: int = MAX_TRAINING_DOCUMENTS) -> ToxicityModel:
    """Fit on at most ``max_documents`` rows of ``labels`` (doc_id, toxic) that have a document."""
    sample = labelled_sample(documents, labels, "toxic", max_documents)
    return fit(sample["text"].tolist(), sample["label"].to_numpy())


def toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's toxicity, from a model that never saw the held-out fifth of the labels."""
    documents, labels = read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "labels")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 5 == 0
    model = train_toxicity(documents, labels.where(~held_out))
    scored = documents.select("doc_id", held_out.alias("held_out"), toxicity_score("text", model).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= 0.5).cast("int"))
