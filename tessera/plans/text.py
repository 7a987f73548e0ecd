"""Word counts over prose lines.

Two tokenizers: ASCII words (letters, digits, underscore; split first, then
lower-cased) and Unicode words (lower-cased first, then split at anything but
Unicode letters, digits and underscore).  Tokens are exploded and counted with
a built-in aggregate, so very frequent words are combined on the map side.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.functions import ascii_tokens, is_alpha, strip_non_ascii, unicode_tokens
from tessera.operators import count_by, top_k
from tessera.sources import read_lines, read_table, write_table
from tessera.storage import work_dir


def ascii_word_counts(lines: DataFrame, col: str = "value", keep_empty: bool = False) -> DataFrame:
    """``(word, n)`` with ASCII word rules; the empty word is counted only with ``keep_empty``."""
    words = lines.select(F.explode(ascii_tokens(col, keep_empty)).alias("word"))
    return count_by(words, "word")


def word_count(spark: SparkSession, book_text: str) -> DataFrame:
    """Occurrences of each ASCII word in the plain-text book, most frequent first."""
    counts = ascii_word_counts(read_lines(spark, book_text))
    return counts.orderBy(F.col("n").desc(), F.col("word"))


def word_count_keep_empty(spark: SparkSession, tables: str) -> DataFrame:
    """ASCII word counts with the empty pieces at the ends of lines counted as a word."""
    return ascii_word_counts(read_table(spark, tables, "book_lines"), keep_empty=True)


def word_count_top_k(spark: SparkSession, tables: str, k: int = 20) -> DataFrame:
    """The ``k`` most frequent ASCII words, ties by word in code-point order."""
    counts = ascii_word_counts(read_table(spark, tables, "book_lines"))
    return top_k(counts, [F.col("n").desc(), F.col("word")], k)


def word_count_alpha(spark: SparkSession, tables: str) -> DataFrame:
    """Unicode word counts with an ASCII label, keeping words whose label is all ASCII letters.

    The label deletes non-ASCII characters, so different words can share a
    label; they stay separate rows.
    """
    lines = read_table(spark, tables, "book_lines")
    counts = count_by(lines.select(F.explode(unicode_tokens("value")).alias("word")), "word")
    labelled = counts.select("word", strip_non_ascii("word").alias("label"), "n")
    return labelled.where(is_alpha("label"))


def phrases(lines: DataFrame, path: str, col: str = "value") -> DataFrame:
    """``(first_word, second_word, n, lift)``: words that follow each other more often than chance would have it.

    ``lift`` is how many times more often.  Pairs are counted within lines and
    stored at ``path`` once; the totals per word come from those counts.
    """
    # Exploding an array of one element makes Spark split each line once.
    words = lines.select(F.explode(F.array(ascii_tokens(col))).alias("words")).where(F.size("words") > 1)
    after = F.slice("words", 2, F.size("words") - 1)
    pairs = words.select(F.inline(F.arrays_zip(F.slice("words", 1, F.size("words") - 1).alias("first_word"), after.alias("second_word"))))
    counts = write_table(count_by(pairs.toDF("first_word", "second_word"), "first_word", "second_word"), path)
    total = counts.agg(F.sum("n")).first()[0] or 0
    firsts = counts.groupBy("first_word").agg(F.sum("n").alias("n_first"))
    seconds = counts.groupBy("second_word").agg(F.sum("n").alias("n_second"))
    n, n_first, n_second = (F.col(c).cast("decimal(19,0)") for c in ("n", "n_first", "n_second"))
    likely = counts.join(firsts, "first_word").join(seconds, "second_word").where(n * F.lit(total).cast("decimal(19,0)") > n_first * n_second)
    lift = F.col("n") / F.col("n_first") * F.lit(float(total)) / F.col("n_second")
    return likely.select("first_word", "second_word", "n", lift.alias("lift"))


def word_phrases(spark: SparkSession, tables: str) -> DataFrame:
    """Set phrases of the prose: pairs of words that stand side by side unusually often."""
    return phrases(read_table(spark, tables, "book_lines"), work_dir(spark, "phrases"))


WORD_PHRASES_SQL = """
WITH l AS (SELECT list_filter(regexp_split_to_array(value, '[^A-Za-z0-9_]+'), lambda x: x <> '') AS w FROM book_lines),
p AS (SELECT unnest(list_zip(w[:-2], w[2:])) AS p FROM l WHERE len(w) > 1),
c AS (SELECT lower(p[1]) AS first_word, lower(p[2]) AS second_word, count(*) AS n FROM p GROUP BY ALL),
s AS (SELECT *, sum(n) OVER (PARTITION BY first_word) AS f, sum(n) OVER (PARTITION BY second_word) AS s, sum(n) OVER () AS t FROM c)
SELECT first_word, second_word, n, n * t / (f * s) AS lift FROM s WHERE n * t > f * s
"""

# DuckDB word splitting: the same character classes as the Spark tokenizers.
ASCII_WORDS_SQL = """
SELECT lower(w) AS word, count(*) AS n
FROM (SELECT unnest(regexp_split_to_array(value, '[^A-Za-z0-9_]+')) AS w FROM book_lines)
WHERE w <> '' GROUP BY 1
"""

WORD_COUNT_TOP_K_SQL = "SELECT * FROM (" + ASCII_WORDS_SQL + ") ORDER BY n DESC, word LIMIT 20"

WORD_COUNT_ALPHA_SQL = """
WITH w AS (SELECT unnest(regexp_split_to_array(lower(value), '[^\\p{L}\\p{N}_]+')) AS word FROM book_lines),
c AS (SELECT word, count(*) AS n FROM w WHERE word <> '' GROUP BY word)
SELECT word, regexp_replace(word, '[^\\x00-\\x7F]', '', 'g') AS label, n FROM c
WHERE regexp_full_match(regexp_replace(word, '[^\\x00-\\x7F]', '', 'g'), '[A-Za-z]+')
"""
