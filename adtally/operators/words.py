"""Word operators: tokenizing text lines and counting tokens.

Tokens come from ``regexp_extract_all`` / ``split`` plus ``posexplode``, all
JVM-side.  Counting is a ``groupBy`` whose map-side partial aggregate plays the
part of a combiner, so frequent words (the corpus is Zipf-distributed) are
summed inside each task before the shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from adtally.functions.distinct import approx_distinct
from adtally.functions.tokens import space_tokens, whitespace_tokens

MODES = ("whitespace", "space")


def _tokens(line, mode: str):
    if mode == "whitespace":
        return whitespace_tokens(line)
    if mode == "space":
        return space_tokens(line)
    raise ValueError(f"mode must be one of {MODES}, got {mode!r}")


def tokenize(lines: DataFrame, mode: str = "whitespace", line_col: str = "line",
             keep: list[str] | None = None, with_pos: bool = False) -> DataFrame:
    """One row per token: ``(*keep, [pos,] token)``; ``pos`` counts from 1."""
    keep = keep or []
    arr = _tokens(F.col(line_col), mode)
    if with_pos:
        return (lines.select(*keep, F.posexplode(arr).alias("__p", "token"))
                .select(*keep, (F.col("__p") + 1).cast("int").alias("pos"), "token"))
    return lines.select(*keep, F.explode(arr).alias("token"))


def word_count(lines: DataFrame, mode: str = "whitespace", line_col: str = "line") -> DataFrame:
    """``(word, cnt)`` over all lines, repeated lines included."""
    return (tokenize(lines, mode, line_col).groupBy(F.col("token").alias("word"))
            .agg(F.count(F.lit(1)).alias("cnt")))


def word_count_per_file(lines: DataFrame, file_col: str = "src_file",
                        line_col: str = "line") -> DataFrame:
    """``(src_file, word, cnt)``: whitespace word counts per source file."""
    return (tokenize(lines, "whitespace", line_col, keep=[file_col])
            .groupBy(file_col, F.col("token").alias("word"))
            .agg(F.count(F.lit(1)).alias("cnt")))


def top_words(counts: DataFrame, k: int = 100) -> DataFrame:
    """The ``k`` most frequent words, ties by word bytes, ranked from 1.

    ``orderBy().limit()`` runs as a per-task top-k and one small merge.
    """
    order = [F.col("cnt").desc(), F.col("word").asc()]
    top = counts.orderBy(*order).limit(k)
    return top.select(F.row_number().over(Window.orderBy(*order)).cast("int").alias("rank"),
                      "word", "cnt")


def distinct_words_approx(lines: DataFrame, lg_k: int = 16, line_col: str = "line") -> DataFrame:
    """Estimated number of distinct whitespace words (HLL sketch, about 0.4% standard error)."""
    return tokenize(lines, "whitespace", line_col).agg(approx_distinct("token", lg_k).alias("n_words_est"))


# ASCII characters other than letters and digits.
_ASCII_MARKS = r"[\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"


def strip_marks(word: Column) -> Column:
    """A word without the ASCII characters other than letters and digits at its ends."""
    return F.regexp_replace(word, rf"\A{_ASCII_MARKS}|{_ASCII_MARKS}\z", "")


def file_keywords(lines: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` words that set each file apart: ``(src_file, rank, word, cnt, score)``.

    Words are in lower case without ASCII marks at their ends.  The score is the word's count in
    the file times ``ln(files / files holding the word)``, to six decimals; ties go by
    word bytes.  Words are cleaned after counting, once per distinct token of a file.
    """
    word = strip_marks(F.lower("word"))
    counts = (word_count_per_file(lines).groupBy("src_file", word.alias("word"))
              .agg(F.sum("cnt").alias("cnt")).filter(F.col("word") != ""))
    holding = counts.groupBy("word").agg(F.count(F.lit(1)).alias("__holding"))
    n_files = counts.select(F.count_distinct("src_file")).scalar()
    score = F.round(F.col("cnt") * F.ln(n_files / F.col("__holding")), 6)
    best = Window.partitionBy("src_file").orderBy(F.desc("score"), "word")
    return (counts.join(holding, "word").withColumn("score", score)
            .withColumn("rank", F.row_number().over(best)).filter(F.col("rank") <= k)
            .select("src_file", F.col("rank").cast("int").alias("rank"), "word", "cnt", "score"))
