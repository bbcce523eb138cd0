"""Document fingerprints that keep every shingle hash below a fixed fraction of the hash range.

A longer text keeps more hashes, so fingerprints of very unequal texts still tell
how much of one lies in the other, and the fingerprint of a collection is merged from its parts'.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from adtally.sources.tables import read_table

SHINGLE_WORDS = 5
#: One hash in so many is kept.
SCALE = 8


def fingerprint(text: Column) -> Column:
    """The kept 32-bit shingle hashes of a text, sorted.

    A text with fewer than five words is one shingle.  A text none of whose hashes lies below
    the fraction keeps its least one, so only texts without words have an empty fingerprint.
    """
    words = F.filter(F.split(F.coalesce(text, F.lit("")), r"[\x20\x09-\x0D]+"), lambda w: w != "")

    def hashes(w: Column) -> Column:
        first = F.sequence(F.lit(0), F.greatest(F.lit(0), F.size(w) - SHINGLE_WORDS))
        shingle = lambda i: F.shiftrightunsigned(F.xxhash64(*[F.get(w, i + k) for k in range(SHINGLE_WORDS)]), 32)
        return F.when(F.size(w) > 0, F.transform(first, shingle)).otherwise(F.expr("CAST(array() AS array<bigint>)"))

    # Binding each step to a lambda variable computes it once.
    return _let(_let(words, hashes), _kept)


def _kept(hashes: Column) -> Column:
    low = F.array_sort(F.array_distinct(F.filter(hashes, lambda x: x < 2**32 // SCALE)))
    return F.when((F.size(low) == 0) & (F.size(hashes) > 0), F.array(F.array_min(hashes))).otherwise(low)


def merged(a: Column, b: Column) -> Column:
    """The fingerprint of two collections together, from those of each.

    A hash that stood in for a part without low hashes goes as soon as the other part has one.
    """
    return _let(F.array_union(a, b), _kept)


def _let(value: Column, body) -> Column:
    return F.transform(F.array(value), body)[0]


def likeness(a: Column, b: Column) -> Column:
    """The estimated Jaccard similarity of two fingerprints; 1 for two empty ones."""
    shared = F.size(F.array_intersect(a, b))
    union = F.size(a) + F.size(b) - shared
    return F.when(union == 0, 1.0).otherwise(shared / union)


def containment(a: Column, b: Column) -> Column:
    """The estimated share of the first text's shingles that the second holds; 1 if the first has none."""
    return F.when(F.size(a) == 0, 1.0).otherwise(F.size(F.array_intersect(a, b)) / F.size(a))


def as_text(hashes: Column) -> Column:
    return F.array_join(F.transform(hashes, lambda h: F.lpad(F.hex(h), 8, "0")), "")


def with_next(rows: DataFrame, key: str, value: Column, name: str) -> DataFrame:
    """Add the ``value`` of the row with the next lower ``key``; the row with the least key gets that of the greatest.

    Rows are dealt to ranges of about equal size by quantiles of the key.  The greatest key
    of each range is also sent to the range above, where it follows the least, so no
    task sees more than its range.  Rows with equal keys follow each other in any order; null keys come last.
    """
    order = F.coalesce(F.col(key).cast("long"), F.lit(-2**63))
    parts = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    steps = F.array(*[F.lit((k + 1) / parts) for k in range(parts)])
    found = rows.agg(F.percentile_approx(order, steps, F.lit(100 * parts)), F.max(order)).first()
    if found[1] is None:
        return rows.withColumn(name, value)  # no rows, but the right type
    bounds = sorted({*found[0], found[1]})
    groups = [bounds[k:k + 64] for k in range(0, len(bounds), 64)]
    literal = lambda values: F.array(*[F.lit(v).cast("long") for v in values])
    group = F.size(F.filter(literal([g[-1] for g in groups]), lambda b: b < F.col("_order")))
    within = F.size(F.filter(F.get(F.array(*[literal(g) for g in groups]), group), lambda b: b < F.col("_order")))
    above = (F.col("_range") + 1) % len(bounds)
    is_bound = F.array_contains(F.get(F.array(*[literal(g) for g in groups]), group), F.col("_order"))
    places = F.when(is_bound, F.array(F.struct(F.col("_range").alias("r"), F.lit(False).alias("guard")),
                                      F.struct(above.alias("r"), F.lit(True).alias("guard")))).otherwise(
        F.array(F.struct(F.col("_range").alias("r"), F.lit(False).alias("guard"))))
    dealt = (rows.withColumn("_order", order).withColumn("_range", (group * 64 + within).cast("int"))
             .withColumn("_place", F.explode(places)))
    following = Window.partitionBy("_place.r").orderBy("_place.guard", F.desc("_order"))
    return (dealt.withColumn(name, F.lead(value).over(following)).where("NOT _place.guard")
            .drop("_order", "_range", "_place"))


def fingerprint_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's fingerprint, and how it compares with an edited copy and with the next document.

    The edited copy ends in the beginning of the next document instead of its own second half.  An empty table gives
    an empty report.
    """
    text = F.coalesce("text", F.lit(""))
    rows = read_table(spark, data_dir, "documents").select("doc_id", text.alias("text"), fingerprint(text).alias("own"))
    rows = with_next(rows, "doc_id", F.struct("text", "own"), "next")
    half = F.floor(F.length("text") / 2).cast("int")
    rows = rows.select("doc_id", F.length("text").cast("long").alias("n_chars"), "own", F.col("next.own").alias("next"),
                       F.concat(F.left("text", F.length("text") - half), F.left("next.text", half)).alias("edited_text"))
    rows = rows.withColumn("edited", fingerprint(F.col("edited_text")))
    own, edited, following = F.col("own"), F.col("edited"), F.col("next")
    return rows.select("doc_id", "n_chars", F.sha2("edited_text", 256).alias("edited_sha256"),
                       as_text(own).alias("fingerprint"), as_text(edited).alias("edited_fingerprint"),
                       likeness(own, edited).alias("near_edited"), likeness(own, following).alias("near_next"),
                       containment(own, edited).alias("held_by_edited"))
