"""A bounded sample of labelled texts for fitting a classifier on Spark's driver."""

from __future__ import annotations

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def labelled_sample(documents: DataFrame, labels: DataFrame, label: str, max_documents: int) -> pd.DataFrame:
    """At most ``max_documents`` labels that have a document, with its text, the same ones on every run.

    Rows are chosen by a hash of ``doc_id``.  Only the chosen ids, whose number
    is bounded, are broadcast to the documents.  Rows whose label is neither 0
    nor 1 are left out; a null text is an empty text.
    """
    chosen = (labels.where(F.col(label).isin(0, 1) & F.col("doc_id").isNotNull())
              .select("doc_id", F.col(label).cast("double").alias("label"))
              .join(documents.select("doc_id"), "doc_id", "left_semi")
              .orderBy(F.xxhash64("doc_id"), "doc_id", "label").limit(max_documents))
    texts = documents.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    found = texts.join(F.broadcast(chosen), "doc_id").toPandas()
    return found.sort_values(["doc_id", "text", "label"], ignore_index=True)
