"""Finding benchmark passages in documents, with DataFrame expressions only.

Windows as long as a benchmark item are compared with the item: first by
SimHash fingerprint through a multi-index of 8-bit blocks, which finds every
item within the radius, then exactly by weighted similarity of their five-word
shingles.  Windows are cut at every start from which they hold one of an
item's rarest shingles, of which a similar window can't lack all.  A phrase
that many items or documents share therefore opens no windows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tessera.llm.documents import plain_words
from tessera.sources import read_table, write_table
from tessera.storage import work_dir

SHINGLE_WORDS = 5
MIN_SIMILARITY = 0.8
BLOCKS = 8
# Any fingerprint within 23 bits has one of eight blocks within two bits.
RADIUS = 23


def shingle_hashes(words: str, step: int = 1, size: int = SHINGLE_WORDS) -> Column:
    """``(at, h)`` of every ``step``-th run of ``size`` words of the array column ``words``."""
    parts = ", ".join(f"get({words}, p + {i})" for i in range(size))
    last = f"size({words}) - {size}"
    return F.expr(
        f"if({last} < 0, array(), transform(sequence(0, greatest({last}, 0), {step}), "
        f"p -> named_struct('at', p, 'h', xxhash64({parts}))))"
    ).cast("array<struct<at: int, h: bigint>>")


# Bit b is 1 if it is set in over half of the hashes.
FINGERPRINT = """
aggregate(sequence(0, 63), 0L, (acc, b) -> acc | if(
    2 * aggregate(hashes, 0, (s, h) -> s + bit_get(h, b)) > size(hashes), shiftleft(1L, b), 0L))
"""
# Each hash with how often it came before, so that set operations count repeats.
COUNTED = "transform({0}, (h, i) -> struct(h, size(filter(slice({0}, 1, i), x -> x = h))))"

# The hashes that the windows of each range of starts need, and those of each window.
PARTS = f"""
transform(ranges, r -> named_struct('size', r.size, 'low', r.low, 'high', r.high,
    'part', slice(all, r.low + 1, r.high - r.low + r.size - {SHINGLE_WORDS - 1})))
"""
WINDOWS = f"""
transform(sequence(low, high), p -> named_struct(
    'start', p, 'hashes', slice(part, p - low + 1, size - {SHINGLE_WORDS - 1})))
"""


def near_blocks(flips: int = RADIUS // BLOCKS) -> list[int]:
    """All 8-bit differences of at most ``flips`` bits."""
    return [x for x in range(256) if x.bit_count() <= flips]


def _block(b: str) -> str:
    return f"cast(shiftrightunsigned(fingerprint, {64 // BLOCKS} * {b}) & 255 AS int)"


def benchmark_items(benchmark: DataFrame) -> DataFrame:
    """``(item_id, size, hashes, fingerprint)`` of every item with at least five words."""
    rows = benchmark.select("item_id", plain_words(F.col("text")).alias("words")).where(F.size("words") >= SHINGLE_WORDS)
    hashed = rows.select("item_id", F.size("words").alias("size"), shingle_hashes("words").getField("h").alias("hashes"))
    return hashed.select("*", F.expr(FINGERPRINT).alias("fingerprint")).distinct()


def seed_step(items: DataFrame) -> int:
    """How many positions apart shingles may be looked up without missing a document with a similar window.

    A window of ``n`` shingles with similarity 0.8 lacks at most ``n / 9`` of
    them, so it has a run of common ones at least this long.
    """
    n = F.size("hashes")
    lost = F.floor(n / 9)
    return int(items.agg(F.min(F.floor((n - lost) / (lost + 1)))).first()[0] or 1)


def rarest_shingles(items: DataFrame, held: DataFrame) -> DataFrame:
    """``(size, h)``: of every item the shingles found least often in the documents, as many as needed.

    ``held`` has one row ``h`` per place of an item's shingle in a document.
    A window as long as an item of ``n`` shingles and with similarity 0.8 lacks
    at most ``n / 9`` of them, so it holds one of any ``n / 9 + 1``.
    """
    places = held.groupBy("h").agg(F.count(F.lit(1)).alias("n_places"))
    each = items.select("item_id", "size", "hashes", F.explode("hashes").alias("h")).join(places, "h", "left")
    ranked = F.array_sort(F.collect_list(F.struct(F.coalesce("n_places", F.lit(0)).alias("n_places"), "h")))
    return each.groupBy("item_id", "size", "hashes").agg(ranked.alias("ranked")).select(
        "size", F.explode(F.slice("ranked", 1, (F.floor(F.size("hashes") / 9) + 1).cast("int"))["h"]).alias("h")
    ).distinct()


def window_ranges(docs: DataFrame, items: DataFrame) -> DataFrame:
    """``(doc_id, size, low, high)``: the starts of all windows in ``docs (doc_id, text)`` that may be similar to an item.

    A look at every ``seed_step``-th shingle first tells which documents
    need all of theirs hashed.
    """
    spark = docs.sparkSession
    known = items.select(F.explode("hashes").alias("h")).distinct()

    def held(texts: DataFrame, step: int) -> DataFrame:
        words = texts.select("doc_id", plain_words(F.col("text")).alias("words"))
        places = words.select("doc_id", F.size("words").alias("n"), F.explode(shingle_hashes("words", step)).alias("s"))
        return places.select("doc_id", "n", F.col("s.at").alias("at"), F.col("s.h").alias("h")).join(known, "h")

    touched = write_table(held(docs, seed_step(items)).select("doc_id").distinct(), work_dir(spark, "benchmark-documents"))
    found = write_table(held(docs.join(touched, "doc_id", "left_semi"), 1), work_dir(spark, "benchmark-shingles"))
    found = found.join(rarest_shingles(items, found), "h")
    # An item's parts may have changed order, so a shingle's place in the item does not tell where the window starts.
    high = F.greatest(F.lit(0), F.least(F.col("at"), F.col("n") - F.col("size")))
    low = F.greatest(F.lit(0), F.col("at") + SHINGLE_WORDS - F.col("size"))
    before = F.lag("high", 1, -1).over(Window.partitionBy("doc_id", "size").orderBy("at"))
    ranges = found.select("doc_id", "size", "at", low.alias("low"), high.alias("high"))
    return ranges.select("doc_id", "size", F.greatest("low", before + 1).alias("low"), "high").where("low <= high")


def shared_hashes(x: str, y: str) -> Column:
    """How many hashes two array columns have in common, repeats counted."""
    # An array without repeats meets each hash of the other once at most, so plain sets tell the number.
    plain = (F.size(F.array_distinct(x)) == F.size(x)) | (F.size(F.array_distinct(y)) == F.size(y))
    counted = F.size(F.array_intersect(F.expr(COUNTED.format(x)), F.expr(COUNTED.format(y))))
    return F.when(plain, F.size(F.array_intersect(x, y))).otherwise(counted)


def similar_windows(windows: DataFrame, items: DataFrame, min_similarity: float) -> DataFrame:
    """``(doc_id, item_id, start, size, distance, similarity)`` of every window and item that are similar enough.

    A pair is compared where its first near block brings it together, so
    other near blocks do not repeat it and hashes are not shuffled to find repeats.
    """
    blocks = F.explode(F.expr(f"transform(sequence(0, {BLOCKS - 1}), b -> struct(b, {_block('b')} AS v))")).alias("k")
    index = items.select(
        "item_id", "size", F.col("hashes").alias("item_hashes"), F.col("fingerprint").alias("item_print"), blocks
    ).select("*", F.explode(F.lit(near_blocks())).alias("flip"))
    index = index.select("item_id", "size", "item_hashes", "item_print", F.col("k.b").alias("b"), F.col("k.v").bitwiseXOR(F.col("flip")).alias("v"))
    probes = windows.select("*", blocks)
    probes = probes.select("doc_id", "start", "size", "hashes", "fingerprint", F.col("k.b").alias("b"), F.col("k.v").alias("v"))

    apart = F.col("fingerprint").bitwiseXOR(F.col("item_print"))
    width = 64 // BLOCKS
    in_block = [F.bit_count(F.shiftrightunsigned(apart, width * b).bitwiseAND(F.lit(2**width - 1))) for b in range(BLOCKS)]
    first = F.coalesce(*[F.when(n <= RADIUS // BLOCKS, b) for b, n in enumerate(in_block)])
    near = probes.join(index, ["size", "b", "v"]).withColumn("distance", F.bit_count(apart))
    near = near.where((F.col("distance") <= RADIUS) & (F.col("b") == first))
    shared = shared_hashes("hashes", "item_hashes")
    similarity = shared / (F.size("hashes") + F.size("item_hashes") - shared)
    return near.select("doc_id", "item_id", "start", "size", "distance", similarity.alias("similarity")).where(F.col("similarity") >= min_similarity)


def contaminated(docs: DataFrame, benchmark: DataFrame, min_similarity: float = MIN_SIMILARITY) -> DataFrame:
    """``(doc_id, item_id, start, size, distance, similarity)`` of every item found in a document.

    ``start`` and ``size`` are in words; the best place of each item and
    document is given.  Items of fewer than five words are not searched for;
    NULL and empty texts hold nothing.
    """
    spark = docs.sparkSession
    items = write_table(benchmark_items(benchmark), work_dir(spark, "benchmark-items"))
    texts = docs.select(F.col("doc_id").cast("bigint").alias("doc_id"), "text")
    ranges = window_ranges(texts, items)
    ranges = ranges.groupBy("doc_id").agg(F.collect_list(F.struct("size", "low", "high")).alias("ranges"))
    ranges = write_table(ranges, work_dir(spark, "benchmark-windows"))

    held = texts.join(ranges, "doc_id")
    held = held.select("doc_id", "ranges", plain_words(F.col("text")).alias("words"))
    held = held.select("doc_id", "ranges", shingle_hashes("words").getField("h").alias("all"))
    windows = held.select("doc_id", F.expr(f"inline({PARTS})")).select("doc_id", "size", F.expr(f"inline({WINDOWS})"))
    # Stored, so that later conditions read the hashes instead of computing them again per pair.
    windows = write_table(windows.select("*", F.expr(FINGERPRINT).alias("fingerprint")), work_dir(spark, "benchmark-prints"))

    sure = similar_windows(windows, items, min_similarity)
    best = F.max_by(F.struct("start", "size", "distance", "similarity"), F.struct("similarity", -F.col("start"))).alias("best")
    return sure.groupBy("doc_id", "item_id").agg(best).select("doc_id", "item_id", "best.*")


def uncontaminated(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """The documents that hold no benchmark item, columns unchanged."""
    found = contaminated(docs, benchmark).select(F.col("doc_id").alias("found_id")).distinct()
    return docs.join(found, docs["doc_id"] == found["found_id"], "left_anti")


def benchmark_leaks(spark: SparkSession, tables: str) -> DataFrame:
    """Every benchmark item found in every document."""
    return contaminated(read_table(spark, tables, "documents"), read_table(spark, tables, "benchmark"))
