"""The language of web pages, from several pieces of evidence at once.

Character n-grams say how likely a page's text is in each language.  The
declared markup language, the address suffix and the host add what they are worth, which
grouped aggregation over all pages measures: how often a declaration or suffix goes with texts of a
language, and which languages a host, its domain and the whole web publish in.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from adtally.llm.disk import prepare_checkpoints
from adtally.llm.textbytes import LOWER, mix, slices, text_bytes
from adtally.sources.tables import read_table

#: n-grams of so many bytes are counted in so many buckets.
NGRAM_BYTES, BUCKETS = 3, 1 << 13
#: Neighbouring n-grams overlap, so each counts as this share of an independent one.
INDEPENDENCE = 0.3
#: Pages' worth of its parent's distribution that a host or domain starts from.
PRIOR_PAGES = 5.0


def _ngrams(batch: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray]:
    """The n-gram buckets of all texts and the row of each."""
    data, starts = text_bytes(batch.column("text"))
    lower, n = LOWER[data].astype(np.uint64), max(0, len(data) - NGRAM_BYTES + 1)
    packed = sum((lower[k:n + k] << np.uint64(8 * k) for k in range(NGRAM_BYTES)), np.zeros(n, dtype=np.uint64))
    row = np.searchsorted(starts, np.arange(n), side="right") - 1
    whole = np.arange(n) + NGRAM_BYTES <= starts[row + 1]
    return (mix(packed[whole]) % np.uint64(BUCKETS)).astype(np.int64), row[whole]


def _count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    counts: dict[str, np.ndarray] = {}
    for batch in slices(batches):
        buckets, rows = _ngrams(batch)
        languages = np.array(batch.column("lang").to_pylist())
        for language in np.unique(languages):
            found = np.bincount(buckets[languages[rows] == language], minlength=BUCKETS)
            counts[str(language)] = counts.get(str(language), 0) + found
    for language, found in counts.items():
        some = np.flatnonzero(found)
        yield pa.RecordBatch.from_pydict({"lang": [language] * len(some), "bucket": some, "n": found[some]})


def language_profiles(documents: DataFrame) -> dict[str, np.ndarray]:
    """Log-probabilities of n-gram buckets per language, from all texts whose ``lang`` is known.

    The driver receives one count per language and bucket, whatever the size of the corpus.
    """
    known = documents.where("lang IS NOT NULL AND text IS NOT NULL").select("lang", "text")
    counts = (known.mapInArrow(_count, "lang string, bucket long, n long")
              .groupBy("lang", "bucket").agg(F.sum("n").alias("n")).toPandas())
    profiles = {}
    for language, rows in counts.groupby("lang"):
        found = np.full(BUCKETS, 0.5)
        found[rows["bucket"]] += rows["n"]
        profiles[str(language)] = np.log(found / found.sum()).astype(np.float32)
    return dict(sorted(profiles.items()))


def _text_evidence(text: Column, profiles: dict[str, np.ndarray]) -> Column:
    """The text's log-likelihood in each language, less that in the best one."""
    table = np.stack(list(profiles.values()))

    @F.arrow_udf("array<double>")
    def evidence(column: pa.Array) -> pa.Array:
        out = [np.zeros((0, len(table)))]
        for batch in slices(iter([pa.RecordBatch.from_arrays([column], ["text"])])):
            buckets, rows = _ngrams(batch)
            sums = np.stack([np.bincount(rows, p[buckets], minlength=batch.num_rows) for p in table], axis=1)
            out.append((sums - sums.max(axis=1, keepdims=True)) * INDEPENDENCE)
        found = np.concatenate(out)
        return pa.ListArray.from_arrays(np.arange(len(found) + 1, dtype=np.int32) * len(table), found.ravel())

    return evidence(text)


def visible_text(html: Column) -> Column:
    """The text of a page without markup, scripts and styles.

    As in a browser, a script, style or tag that is never closed takes the rest of the page.  So each character is
    looked at about once, however many tags are left open.
    """
    text = F.regexp_replace(F.coalesce(html, F.lit("")),
                            r"(?is)<(script|style)\b(?:.*?</\1\s*>|.*)|<[a-z/!?][^>]*(?:>|\z)", " ")
    return F.trim(F.regexp_replace(text, r"&[a-zA-Z#0-9]{1,10};|\s+", " "))


def identify_languages(pages: DataFrame, profiles: dict[str, np.ndarray]) -> DataFrame:
    """The likeliest language of each page and its probability.

    ``pages`` has ``page_id``, ``url`` and ``html``.  Returns ``page_id``, ``lang``,
    ``confidence``, ``declared``, ``host`` and ``text_lang`` (what the text alone suggests; null where
    it suggests nothing).  Missing evidence counts for nothing: a page without
    text, declaration and address gets the commonest language.  Without profiles all
    languages are null.  Every row gives one row.
    """
    prepare_checkpoints(pages.sparkSession)
    declared = F.lower(F.regexp_extract("html", r"(?i)<html[^>]*?\blang\s*=\s*[\"']?([a-z]{2,3})", 1))
    host = F.lower(F.regexp_extract("url", r"^[A-Za-z][A-Za-z0-9+.-]*://(?:[^/?#@]*@)?([^/?#:]+)", 1))
    rows = pages.select("page_id", F.coalesce(declared, F.lit("")).alias("declared"),
                        F.coalesce(host, F.lit("")).alias("host"), visible_text(F.col("html")).alias("text"))
    if not profiles:
        null = F.lit(None).cast("string")
        return rows.select("page_id", null.alias("lang"), F.lit(None).cast("double").alias("confidence"), "declared", "host", null.alias("text_lang"))
    n = range(len(profiles))
    names = F.array(*[F.lit(language) for language in profiles])
    rows = (rows.withColumn("evidence", _text_evidence(F.col("text"), profiles)).drop("text")
            .withColumn("suffix", F.substring_index("host", ".", -1)).withColumn("domain", F.substring_index("host", ".", -2)))
    weight = sum(F.exp(F.col("evidence")[k]) for k in n)
    rows = rows.select("*", *[(F.exp(F.col("evidence")[k]) / weight).alias(f"t{k}") for k in n]).checkpoint()

    def pages_by(*keys: str) -> DataFrame:
        """Pages per language, each shared out by what its text suggests."""
        return rows.groupBy(*keys).agg(*[F.sum(f"t{k}").alias(f"{keys[-1]}{k}") for k in n])

    total = rows.agg(*[F.sum(f"t{k}") for k in n]).first()
    total = [(x or 0.0) + 0.5 for x in total]
    share = [x / sum(total) for x in total]

    def smoothed(table: DataFrame, name: str, parent: list[Column]) -> DataFrame:
        size = sum(F.col(f"{name}{k}") for k in n)
        return table.select("*", *[((F.col(f"{name}{k}") + PRIOR_PAGES * parent[k]) / (size + PRIOR_PAGES)).alias(f"{name}_p{k}") for k in n])

    domains = smoothed(pages_by("domain"), "domain", [F.lit(x) for x in share])
    hosts = smoothed(pages_by("domain", "host").join(domains, "domain"), "host", [F.col(f"domain_p{k}") for k in n])
    fused = rows.join(hosts.select("host", *[f"host_p{k}" for k in n]), "host")
    for clue in ("declared", "suffix"):
        fused = fused.join(pages_by(clue), clue)
    # How much likelier the clue is among texts of the language than among all; none without the clue.
    lift = lambda clue, k: F.when(F.col(clue) == "", 0.0).otherwise(
        F.log((F.col(f"{clue}{k}") + share[k]) / total[k]))
    scores = [F.col("evidence")[k] + F.log(f"host_p{k}") + lift("declared", k) + lift("suffix", k) for k in n]
    fused = fused.withColumn("scores", F.array(*scores)).withColumn("best", F.array_max("scores"))
    sure = 1 / F.aggregate("scores", F.lit(0.0), lambda s, x: s + F.exp(x - F.col("best")))
    text_lang = F.when(F.array_min("evidence") < 0, F.get(names, F.array_position("evidence", F.lit(0.0)).cast("int") - 1))
    return fused.select("page_id", F.get(names, F.array_position("scores", F.col("best")).cast("int") - 1).alias("lang"),
                        sure.alias("confidence"), "declared", "host", text_lang.alias("text_lang"))


def page_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The language of every web page, with n-gram profiles from all documents of known language."""
    profiles = language_profiles(read_table(spark, data_dir, "documents"))
    return identify_languages(read_table(spark, data_dir, "pages"), profiles)
