"""Quality rules whose thresholds follow the corpus.

A few fixed rules reject texts that are too short or mostly repetition.  The
other limits are fences around the middle of each language and source, read
from quantile sketches.  Sketches merge: those of a language's sources give
the language's own limits, which stand in for sources with few documents.
"""

from __future__ import annotations

from collections.abc import Iterator
from operator import eq

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from tessera.llm.documents import texts_of
from tessera.sources import read_table, write_table
from tessera.storage import work_dir

MIN_WORDS = 20
REPEAT_WORDS = 8
MAX_REPEAT_PERCENT = 30
SYMBOLS = b"#*$%&|<>"
COUNTS = ["n_words", "word_chars", "n_symbols", "n_lines", "n_dup_lines", "n_repeat_words", "n_echoes"]
# Measure -> the least distance of a fence from the median, for groups whose texts are nearly all alike.
MEASURES = {"word_length": 0.3, "symbol_rate": 0.05, "dup_line_rate": 0.2, "echo_rate": 0.03}
# A fence is FENCE times as far from the median as the quantile that leaves a share of TAIL on its side.
# Up to that share of a group may be junk without moving the fence to it.
TAIL = 0.1
FENCE = 6.0
# Groups with fewer documents use the limits of their language, or else of the corpus.
MIN_GROUP = 200


def repeated_words(words: list[bytes], window: int = REPEAT_WORDS) -> int:
    """How many words lie in a ``window``-word sequence that the text holds at least twice."""
    n = len(words) - window + 1
    if n < 2:
        return 0
    joined = b" ".join(words)
    ends = np.cumsum(np.fromiter(map(len, words), np.int64, len(words)) + 1) - 1
    starts = [0, *(ends[: n - 1] + 1).tolist()]
    seen: dict[bytes, int] = {}
    windows = [joined[s:e] for s, e in zip(starts, ends[window - 1 :].tolist())]
    if len(set(windows)) == n:
        return 0
    covered = np.zeros(len(words) + 1, np.int64)
    for i, w in enumerate(windows):
        first = seen.setdefault(w, i)
        if first != i:
            for j in (first, i):
                covered[j] += 1
                covered[j + window] -= 1
    return int((np.cumsum(covered) > 0).sum())


def text_counts(text: bytes) -> tuple[int, ...]:
    """The values of ``COUNTS`` for one text."""
    words = text.split()
    lines = [x for x in text.split(b"\n") if x and not x.isspace()]
    return (
        len(words),
        len(b"".join(words).decode()),
        len(text) - len(text.translate(None, SYMBOLS)),
        len(lines),
        len(lines) - len(set(lines)),
        repeated_words(words),
        sum(map(eq, words, words[1:])),
    )


def measured(docs: DataFrame, whole: bool = False) -> DataFrame:
    """``doc_id``, ``lang``, ``source``, the counts, and whether a fixed rule rejects the document.

    With ``whole``, the struct ``document`` carries all columns along.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = texts_of(pa.RecordBatch.from_struct_array(batch.column("document")))
            counts = list(zip(*map(text_counts, texts))) or [()] * len(COUNTS)
            columns = [*(batch.column(c) for c in carried), *(pa.array(c, pa.int64()) for c in counts)]
            yield pa.RecordBatch.from_arrays(columns, [*carried, *COUNTS])

    group = [F.col(c).cast("string").alias(c) if c in docs.columns else F.lit(None).cast("string").alias(c) for c in ("lang", "source")]
    document = F.struct(*[F.col(f"`{c}`") for c in (docs.columns if whole else ["text"])]).alias("document")
    rows = docs.select(F.col("doc_id").cast("bigint").alias("doc_id"), *group, document)
    carried = rows.columns if whole else rows.columns[:-1]
    schema = StructType([rows.schema[c] for c in carried] + [StructField(c, LongType()) for c in COUNTS])
    rows = rows.mapInArrow(run, schema)
    repeats = 100 * F.col("n_repeat_words") > MAX_REPEAT_PERCENT * F.col("n_words")
    per_word = F.greatest("n_words", F.lit(1))
    # One repeated line is normal, and would be a high share of a short text.
    dup_lines = F.greatest(F.col("n_dup_lines") - 1, F.lit(0)) / F.greatest("n_lines", F.lit(1))
    return rows.select(
        "*",
        ((F.col("n_words") < MIN_WORDS) | repeats).alias("base_failed"),
        (F.col("word_chars") / per_word).alias("word_length"),
        (F.col("n_symbols") / per_word).alias("symbol_rate"),
        dup_lines.alias("dup_line_rate"),
        (F.col("n_echoes") / per_word).alias("echo_rate"),
    )


def _sketches(rows: DataFrame, keys: list[str], merge: bool) -> DataFrame:
    """Documents and one quantile sketch per measure for each group, from values or from finer groups' sketches."""
    n = F.sum("n") if merge else F.count(F.lit(1))
    build = F.kll_merge_agg_double if merge else F.kll_sketch_agg_double
    return rows.groupBy(*keys).agg(n.alias("n"), *[build(m).alias(m) for m in MEASURES])


def limits(measures: DataFrame) -> DataFrame:
    """``(lang, source)`` with the lower and upper fence of every measure, as ``<measure>_low`` and ``_high``.

    Sketches are built once per language and source over every document that
    passes the fixed rules; coarser groups merge them.
    """
    sound = measures.where("NOT base_failed")
    own = write_table(_sketches(sound, ["lang", "source"], False), work_dir(measures.sparkSession, "quality-sketches"))
    wide = _sketches(own, ["lang"], True)
    whole = _sketches(own, [], True).first()
    own, wide = (df.select(*[F.col(c).alias(f"{c}_{tag}") for c in df.columns]) for df, tag in ((own, "own"), (wide, "wide")))
    found = own.join(wide, F.col("lang_own").eqNullSafe(F.col("lang_wide")), "left")

    def quantile(measure: str, q: float):
        sketch = F.when(F.col("n_own") >= MIN_GROUP, F.col(f"{measure}_own")).when(
            F.col("n_wide") >= MIN_GROUP, F.col(f"{measure}_wide")
        )
        return F.kll_sketch_get_quantile_double(F.coalesce(sketch, F.lit(whole[measure])), F.lit(q))

    fences = []
    for measure, least in MEASURES.items():
        low, middle, high = (quantile(measure, q) for q in (TAIL, 0.5, 1 - TAIL))
        fences.append((middle - F.greatest(F.lit(least), FENCE * (middle - low))).alias(f"{measure}_low"))
        fences.append((middle + F.greatest(F.lit(least), FENCE * (high - middle))).alias(f"{measure}_high"))
    return found.select(F.col("lang_own").alias("for_lang"), F.col("source_own").alias("for_source"), *fences)


def judge(docs: DataFrame, whole: bool = False) -> DataFrame:
    """Every document's counts, ``base_failed`` and ``kept``, and with ``whole`` the ``document`` itself.

    ``base_failed``: under 20 words, or over 30 % of the words in repeated
    8-word sequences.  ``kept``: not so, and word length, symbols per word,
    repeated lines and doubled words all within the fences of the document's
    language and source.  NULL texts have no words and fail; NULL languages
    and sources are groups of their own.
    """
    rows = write_table(measured(docs, whole), work_dir(docs.sparkSession, "quality-measures"))
    same = F.col("lang").eqNullSafe(F.col("for_lang")) & F.col("source").eqNullSafe(F.col("for_source"))
    inside = F.lit(True)
    for m in MEASURES:
        inside = inside & F.col(m).between(F.col(f"{m}_low"), F.col(f"{m}_high"))
    kept = ~F.col("base_failed") & F.coalesce(inside, F.lit(False))
    return rows.join(limits(rows), same, "left").select(
        "doc_id", *COUNTS, "base_failed", kept.alias("kept"), *["document"] * whole
    )


def passing(docs: DataFrame) -> DataFrame:
    """The documents that every quality rule keeps, columns unchanged.

    Texts are stored beside their counts, so they need no join to meet their verdict.
    """
    return judge(docs, whole=True).where("kept").select("document.*")


def document_quality(spark: SparkSession, tables: str) -> DataFrame:
    """Quality counts and verdict of every document."""
    found = judge(read_table(spark, tables, "documents").select("doc_id", "text", "lang", "source"))
    return found.select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept"
    )
