"""Named word reports over the ``text_lines`` table of a data folder.

Each report is a function ``(spark, data_dir) -> DataFrame``; beside it is a
DuckDB statement of the same result.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from adtally.operators import sketches, words
from adtally.sources.tables import read_table

LINE_KEY = ["src_file", "line_no"]


def text_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "text_lines")


# Token lists of each text line in DuckDB, for both tokenizer rules.
TOKENS_SQL = r"""
toks AS (
  SELECT src_file, line_no, regexp_extract_all(line, '[^ \t\n\r\f]+') AS ws,
         CASE WHEN line = '' OR rtrim(line, ' ') <> '' THEN string_split(rtrim(line, ' '), ' ')
              ELSE []::VARCHAR[] END AS sp
  FROM text_lines
),
ws_tokens AS (SELECT src_file, line_no, unnest(range(1, len(ws) + 1)) AS pos, unnest(ws) AS token FROM toks),
sp_tokens AS (SELECT src_file, line_no, unnest(range(1, len(sp) + 1)) AS pos, unnest(sp) AS token FROM toks)"""


def _with(body: str) -> str:
    return "WITH " + TOKENS_SQL.strip() + "\n" + body


def tokenize_whitespace(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per whitespace token, with its 1-based position in the line."""
    return words.tokenize(text_lines(spark, data_dir), "whitespace", keep=LINE_KEY, with_pos=True)


TOKENIZE_WHITESPACE_SQL = _with(
    "SELECT src_file, line_no, CAST(pos AS INTEGER) AS pos, token FROM ws_tokens")


def tokenize_space(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per single-space token, empty tokens kept except trailing ones."""
    return words.tokenize(text_lines(spark, data_dir), "space", keep=LINE_KEY, with_pos=True)


TOKENIZE_SPACE_SQL = _with(
    "SELECT src_file, line_no, CAST(pos AS INTEGER) AS pos, token FROM sp_tokens")


def word_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Occurrences of each whitespace-separated word."""
    return words.word_count(text_lines(spark, data_dir), "whitespace")


WORD_COUNT_SQL = _with(
    "SELECT token AS word, CAST(count(*) AS BIGINT) AS cnt FROM ws_tokens GROUP BY token")


def word_count_space(spark: SparkSession, data_dir: str) -> DataFrame:
    """Occurrences of each single-space token, the empty token included."""
    return words.word_count(text_lines(spark, data_dir), "space")


WORD_COUNT_SPACE_SQL = _with(
    "SELECT token AS word, CAST(count(*) AS BIGINT) AS cnt FROM sp_tokens GROUP BY token")


def word_count_top_k(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 100 most frequent whitespace words."""
    return words.top_words(words.word_count(text_lines(spark, data_dir)), k=100)


WORD_COUNT_TOP_K_SQL = _with("""
SELECT CAST(row_number() OVER (ORDER BY cnt DESC, word COLLATE "C") AS INTEGER) AS rank, word, cnt
FROM (SELECT token AS word, CAST(count(*) AS BIGINT) AS cnt FROM ws_tokens GROUP BY token)
ORDER BY rank LIMIT 100""")


def word_count_per_file(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whitespace word counts per source file."""
    return words.word_count_per_file(text_lines(spark, data_dir))


WORD_COUNT_PER_FILE_SQL = _with(
    "SELECT src_file, token AS word, CAST(count(*) AS BIGINT) AS cnt FROM ws_tokens GROUP BY src_file, token")


def heavy_words_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Words holding at least 0.1% of all tokens, from a bounded-memory summary.

    Estimates are within 0.01% of the token count; nothing under 0.09% is
    reported.
    """
    tokens = words.tokenize(text_lines(spark, data_dir), "whitespace")
    return (sketches.frequent_items(tokens, "token", support=0.001, error=0.0001)
            .select(F.col("item").alias("word"), F.col("cnt").alias("est_cnt")))


def distinct_words_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimated number of distinct whitespace words (HLL sketch)."""
    return words.distinct_words_approx(text_lines(spark, data_dir))


def book_keywords(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten words that set each book apart from the rest of the corpus."""
    return words.file_keywords(text_lines(spark, data_dir), k=10)


BOOK_KEYWORDS_SQL = _with(r"""
, book_words AS (
  SELECT src_file, word, CAST(count(*) AS BIGINT) AS cnt FROM (
    SELECT src_file, regexp_replace(regexp_replace(lower(token), '^[\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+', ''),
                                    '[\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+$', '') AS word FROM ws_tokens)
  WHERE word <> '' GROUP BY src_file, word
),
scored AS (
  SELECT *, round(cnt * ln((SELECT count(DISTINCT src_file) FROM book_words)::DOUBLE
                           / count(*) OVER (PARTITION BY word)), 6) AS score FROM book_words
)
SELECT src_file, CAST(rank AS INTEGER) AS rank, word, cnt, score FROM (
  SELECT *, row_number() OVER (PARTITION BY src_file ORDER BY score DESC, word COLLATE "C") AS rank FROM scored)
WHERE rank <= 10""").replace(")\n\n, book", "),\nbook").replace(")\n, book", "),\nbook")
