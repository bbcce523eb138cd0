"""Document quality from attention-based multiple-instance learning.

A document is a bag of passages and only the bag has a label.  Every passage is
encoded, a gated attention network learns from the document labels which
passages matter, and the attention-weighted sum of the encodings is scored.
One ruined passage can so decide the score of a long document.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from adtally.llm.labelled import labelled_sample
from adtally.llm.textbytes import slices, text_bytes, word_hashes
from adtally.sources.tables import read_table

#: Bytes in a passage; the last one of a text may be shorter.
PASSAGE_BYTES = 500
HIDDEN = 24
MAX_TRAINING_DOCUMENTS = 4_000

#: Kinds of bytes whose neighbourhoods describe a passage's writing; the rest are kind 0.
KINDS = (b"abcdefghijklmnopqrstuvwxyz", b"ABCDEFGHIJKLMNOPQRSTUVWXYZ", b"0123456789", b" \t", b"\n\r",
         b".", b",;:'\"()-", b"!?", b"|/\\_<>{}[]=", b"#$%&*+@^~`", bytes(range(128, 256)))
_KIND = np.zeros(256, dtype=np.int64)
for _number, _members in enumerate(KINDS, 1):
    _KIND[list(_members)] = _number
_N = len(KINDS) + 1
N_FEATURES = _N * _N + 2


@dataclass(frozen=True)
class QualityModel:
    """Parameters of the encoder, the two attention branches and the scorer."""

    centre: np.ndarray
    spread: np.ndarray
    parameters: dict[str, np.ndarray]


def passages(batch: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray]:
    """Features of every passage and the row it belongs to.  An empty text has one empty passage.

    The features are the shares of neighbouring byte kinds, of words that
    repeat the word before, and the passage's length.
    """
    data, starts = text_bytes(batch.column("text"))
    lengths = np.diff(starts)
    counts = np.maximum(1, -(-lengths // PASSAGE_BYTES))
    first = np.concatenate([[0], np.cumsum(counts)])
    total = int(first[-1])
    row_of = np.repeat(np.arange(len(lengths)), counts)
    size = np.minimum(PASSAGE_BYTES, lengths[row_of] - (np.arange(total) - first[row_of]) * PASSAGE_BYTES)
    owner = np.repeat(np.arange(total), size)
    kind = _KIND[data]
    pairs = kind.copy()
    pairs[:-1] += _N * kind[1:]
    hist = np.bincount(owner * (_N * _N) + pairs, minlength=total * _N * _N).reshape(total, -1)
    words, rows = word_hashes(data, starts)
    repeats, n_words = np.zeros(total), np.ones(total)
    if len(words):
        same = np.zeros(len(words))
        same[1:] = (words[1:] == words[:-1]) & (rows[1:] == rows[:-1])
        per_row = np.searchsorted(rows, np.arange(len(lengths)))
        share = (np.arange(len(words)) - per_row[rows]) / np.maximum(1, np.bincount(rows, minlength=len(lengths)))[rows]
        at = first[rows] + (share * counts[rows]).astype(np.int64)
        repeats, n_words = np.bincount(at, same, minlength=total), np.maximum(1, np.bincount(at, minlength=total))
    features = np.empty((total, N_FEATURES), dtype=np.float32)
    features[:, :-2] = np.sqrt(hist / np.maximum(1, size)[:, None])
    features[:, -2] = repeats / n_words
    features[:, -1] = np.log1p(size) / 10
    return features, row_of


def _forward(x: np.ndarray, first: np.ndarray, rows: np.ndarray, p: dict[str, np.ndarray]) -> dict[str, np.ndarray]:
    encoded = np.tanh(x @ p["encode"] + p["encode_bias"])
    value, gate = np.tanh(encoded @ p["value"]), 1 / (1 + np.exp(-(encoded @ p["gate"])))
    energy = (value * gate) @ p["attend"]
    weight = np.exp(energy - np.maximum.reduceat(energy, first)[rows])
    weight /= np.add.reduceat(weight, first)[rows]
    bag = np.add.reduceat(encoded * weight[:, None], first, axis=0)
    score = 1 / (1 + np.exp(-np.clip(bag @ p["score"] + p["score_bias"], -30, 30)))
    return {"encoded": encoded, "value": value, "gate": gate, "weight": weight, "bag": bag, "score": score}


def fit(texts: list[str], labels: np.ndarray, steps: int = 250, seed: int = 7) -> QualityModel:
    """Fit by full-batch gradient steps.  Without texts of both labels, every text scores their share."""
    rng, share = np.random.default_rng(seed), (labels.sum() + 0.5) / (len(labels) + 1)
    shapes = {"encode": (N_FEATURES, HIDDEN), "encode_bias": (HIDDEN,), "value": (HIDDEN, HIDDEN),
              "gate": (HIDDEN, HIDDEN), "attend": (HIDDEN,), "score": (HIDDEN,), "score_bias": (1,)}
    p = {k: (rng.normal(size=s) / np.sqrt(s[0]) * (not k.endswith("bias"))).astype(np.float32) for k, s in shapes.items()}
    p["score_bias"][:] = np.log(share / (1 - share))
    if len(np.unique(labels)) < 2:
        p["score"][:] = 0
        return QualityModel(np.zeros(N_FEATURES, np.float32), np.ones(N_FEATURES, np.float32), p)
    features, owners, done = [], [], 0
    for batch in slices(iter([pa.RecordBatch.from_pydict({"text": pa.array(texts, pa.string())})]), 300_000):
        x, rows = passages(batch)
        features.append(x)
        owners.append(rows + done)
        done += batch.num_rows
    x, rows = np.concatenate(features), np.concatenate(owners)
    centre, spread = x.mean(axis=0), x.std(axis=0) + 0.02
    x = np.clip((x - centre) / spread, -6, 6)
    first = np.searchsorted(rows, np.arange(len(labels)))
    moments = {k: np.zeros((2, *v.shape), dtype=np.float32) for k, v in p.items()}
    for step in range(1, steps + 1):
        f = _forward(x, first, rows, p)
        error = ((f["score"] - labels) / len(labels)).astype(np.float32)
        to_bag = error[:, None] * p["score"]
        along = np.sum(to_bag[rows] * f["encoded"], axis=1)
        mean = np.add.reduceat(along * f["weight"], first)
        to_energy = f["weight"] * (along - mean[rows])
        to_value = to_energy[:, None] * p["attend"] * f["gate"] * (1 - f["value"]**2)
        to_gate = to_energy[:, None] * p["attend"] * f["value"] * f["gate"] * (1 - f["gate"])
        to_encoded = to_bag[rows] * f["weight"][:, None] + to_value @ p["value"].T + to_gate @ p["gate"].T
        to_encoded *= 1 - f["encoded"]**2
        gradients = {"encode": x.T @ to_encoded, "encode_bias": to_encoded.sum(axis=0),
                     "value": f["encoded"].T @ to_value, "gate": f["encoded"].T @ to_gate,
                     "attend": (f["value"] * f["gate"]).T @ to_energy, "score": f["bag"].T @ error,
                     "score_bias": error.sum(keepdims=True)}
        for k, g in gradients.items():
            g = g + 1e-4 * p[k] * (not k.endswith("bias"))
            moments[k][0] += 0.1 * (g - moments[k][0])
            moments[k][1] += 0.001 * (g**2 - moments[k][1])
            p[k] -= (0.01 * (moments[k][0] / (1 - 0.9**step))
                     / (np.sqrt(moments[k][1] / (1 - 0.999**step)) + 1e-8)).astype(np.float32)
    return QualityModel(centre, spread, p)


def quality_score(text: str | Column, model: QualityModel) -> Column:
    """The probability that a text is of good quality, from all its passages.  A null text is an empty one."""

    @F.arrow_udf("double")
    def score(column: pa.Array) -> pa.Array:
        out = []
        for batch in slices(iter([pa.RecordBatch.from_arrays([column], ["text"])])):
            x, rows = passages(batch)
            x = np.clip((x - model.centre) / model.spread, -6, 6)
            first = np.searchsorted(rows, np.arange(batch.num_rows))
            out.append(_forward(x, first, rows, model.parameters)["score"].astype(np.float64))
        return pa.array(np.concatenate(out) if out else np.zeros(0))

    return score(text)


def train_quality(documents: DataFrame, labels: DataFrame,
                  max_documents: int = MAX_TRAINING_DOCUMENTS) -> QualityModel:
    """Fit on at most ``max_documents`` rows of ``labels`` (doc_id, quality) that have a document."""
    sample = labelled_sample(documents, labels, "quality", max_documents)
    return fit(sample["text"].tolist(), sample["label"].to_numpy())


def quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's quality, from a model that never saw the held-out quarter of the labels."""
    documents, labels = read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "labels")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 4 == 2
    model = train_quality(documents, labels.where(~held_out))
    scored = documents.select("doc_id", held_out.alias("held_out"), quality_score("text", model).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= 0.7).cast("int"))
