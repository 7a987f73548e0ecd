"""Near-duplicate documents by SimHash fingerprints and deletion-variant signatures.

A 64-bit fingerprint is cut into so few segments that two fingerprints within
the allowed distance agree, in at least one segment, in all bits but one.
Each segment is indexed once per bit with that bit left out, so such a pair
shares an index entry and an equality join finds it; the full distance is then
verified.  An index entry shared by many different fingerprints (a dense group
of near copies) is not paired up: its fingerprints are linked through common
neighbours half the distance away, which is exact and linear in their number.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.llm.components import components
from tessera.llm.documents import parts_for, texts_of, word_blocks
from tessera.sources import read_table, write_table
from tessera.storage import work_dir

SHINGLE_WORDS = 3
MAX_BITS = 2
HASH_SEED = 42
# Index entries with more different fingerprints than this count as dense.
DENSE = 16


def simhash(text: bytes, shingle: int = SHINGLE_WORDS) -> int:
    """The fingerprint of one text as a signed 64-bit integer.

    A-Z are lower-cased, every run of ``shingle`` words is hashed (repeats
    included), and a bit is 1 if it is set in over half the hashes.  Shorter
    texts are hashed whole; a text without words has fingerprint 0.
    """
    digest = xxhash.xxh64_digest
    ones, total, few = np.zeros(64, np.int64), 0, []
    for words in word_blocks(text.lower(), shingle - 1):
        if len(words) < shingle:
            few = words
            continue
        joined = b" ".join(words)
        ends = np.cumsum(np.fromiter(map(len, words), np.int64, len(words)) + 1) - 1
        starts = np.concatenate(([0], ends[:-1] + 1))
        hashes = b"".join(
            [digest(joined[s:e], HASH_SEED) for s, e in zip(starts.tolist(), ends[shingle - 1 :].tolist())]
        )
        bits = np.unpackbits(np.frombuffer(hashes, np.uint8).reshape(-1, 8), axis=1)
        ones += bits.sum(axis=0, dtype=np.int64)
        total += len(bits)
    if not total and few:
        return int.from_bytes(digest(b" ".join(few), HASH_SEED), "big", signed=True)
    return int.from_bytes(np.packbits(2 * ones > total).tobytes(), "big", signed=True)


def fingerprints(docs: DataFrame, shingle: int = SHINGLE_WORDS) -> DataFrame:
    """``(doc_id, fingerprint)`` of every document."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            prints = pa.array([simhash(t, shingle) for t in texts_of(batch)], pa.int64())
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), prints], ["doc_id", "fingerprint"])

    rows = docs.select(F.col("doc_id").cast("bigint").alias("doc_id"), "text")
    return rows.mapInArrow(run, "doc_id BIGINT, fingerprint BIGINT")


def _signed(x: int) -> int:
    return x - (1 << 64) if x >> 63 else x


def segment_masks(max_bits: int) -> list[int]:
    """One mask per segment and bit: the segment's other bits."""
    cuts = [64 * i // (max_bits // 2 + 1) for i in range(max_bits // 2 + 2)]
    whole = [(1 << hi) - (1 << lo) for lo, hi in zip(cuts, cuts[1:])]
    return [_signed(m & ~(1 << b)) for m in whole for b in range(64) if m >> b & 1]


def flips(radius: int) -> list[int]:
    """All 64-bit masks of at most ``radius`` bits."""
    found = level = {0}
    for _ in range(radius):
        level = {m | 1 << b for m in level for b in range(64)}
        found = found | level
    return [_signed(m) for m in sorted(found)]


def shared_entries(prints: DataFrame, max_bits: int) -> DataFrame:
    """``(variant, rest, fingerprint, n)``: the index entries that ``n`` > 1 fingerprints share.

    Spark judges the index by the size of ``prints``, which is 64 times
    smaller, and would collect it on the driver to broadcast it.  The joins of
    index entries therefore ask for a merge join.
    """
    if max_bits % 2:
        raise ValueError("max_bits must be even")
    masks = F.posexplode(F.lit(segment_masks(max_bits))).alias("variant", "mask")
    # There are 64 entries per fingerprint, so even a small table is spread over all tasks first.
    spread = prints.repartition(parts_for(prints, 0, 1))
    index = spread.select("fingerprint", masks).select(
        "variant", F.col("fingerprint").bitwiseAND(F.col("mask")).alias("rest"), "fingerprint"
    )
    shared = index.groupBy("variant", "rest").agg(F.count(F.lit(1)).alias("n")).where("n > 1")
    return index.join(shared.hint("merge"), ["variant", "rest"])


def link_fingerprints(prints: DataFrame, max_bits: int = MAX_BITS, dense: int = DENSE) -> DataFrame:
    """Links ``(a, b)`` that connect all different fingerprints within ``max_bits`` bits of each other.

    ``prints`` has one row per different ``fingerprint``.  ``max_bits`` is
    even.  Every pair within reach is linked directly or, in dense groups,
    through the least fingerprint around a common neighbour, all of which are
    within ``max_bits`` of each other.
    """
    members = write_table(shared_entries(prints, max_bits), work_dir(prints.sparkSession, "simhash-index"))
    entry = ["variant", "rest"]

    few = members.where(F.col("n") <= dense).drop("n")
    one, two = few.withColumnRenamed("fingerprint", "a"), few.withColumnRenamed("fingerprint", "b")
    near = F.bit_count(F.col("a").bitwiseXOR(F.col("b"))) <= max_bits
    pairs = one.join(two.hint("merge"), entry).where((F.col("a") < F.col("b")) & near).select("a", "b")

    crowd = members.where(F.col("n") > dense).select("fingerprint").distinct()
    around = crowd.select("fingerprint", F.explode(F.lit(flips(max_bits // 2))).alias("flip")).select(
        F.col("fingerprint").bitwiseXOR(F.col("flip")).alias("centre"), F.col("fingerprint").alias("a")
    )
    least = around.groupBy("centre").agg(F.min("a").alias("b"), F.count(F.lit(1)).alias("n")).where("n > 1")
    stars = around.join(least.hint("merge"), "centre").where(F.col("a") != F.col("b")).select("a", "b")
    return pairs.unionByName(stars).distinct()


def near_duplicates(docs: DataFrame, shingle: int = SHINGLE_WORDS, max_bits: int = MAX_BITS) -> DataFrame:
    """``(doc_id, fingerprint, component_id)`` for every document.

    Documents link when their fingerprints differ in at most ``max_bits``
    bits; ``component_id`` is the least ``doc_id`` that links reach, the
    document itself included.  NULL and empty texts have fingerprint 0 and
    link like any other.  Copies share one fingerprint and are grouped before
    any search, so their number does not matter.
    """
    prints = write_table(fingerprints(docs, shingle), work_dir(docs.sparkSession, "simhash"))
    first = prints.groupBy("fingerprint").agg(F.min("doc_id").alias("first_doc"))
    roots = components(link_fingerprints(first.select("fingerprint"), max_bits)).withColumnRenamed("node", "fingerprint")
    known = first.join(roots, "fingerprint", "left").withColumn("root", F.coalesce("component", "fingerprint"))
    least = known.groupBy("root").agg(F.min("first_doc").alias("component_id"))
    of_print = known.join(least, "root").select("fingerprint", "component_id")
    return prints.join(of_print, "fingerprint").select("doc_id", "fingerprint", "component_id")


def keep_one_per_group(docs: DataFrame, shingle: int = SHINGLE_WORDS, max_bits: int = MAX_BITS) -> DataFrame:
    """The documents without their near copies: of each group the least ``doc_id`` stays, columns unchanged."""
    copies = near_duplicates(docs, shingle, max_bits).where("doc_id <> component_id").select(F.col("doc_id").alias("copy"))
    # Copies are few beside the documents, whose texts then need not be sent anywhere.
    return docs.join(copies, docs["doc_id"] == copies["copy"], "left_anti")


def simhash_groups(spark: SparkSession, tables: str) -> DataFrame:
    """Every document's fingerprint as 16 hex digits and its group of near copies."""
    found = near_duplicates(read_table(spark, tables, "documents"))
    hexed = F.lower(F.lpad(F.hex("fingerprint"), 16, "0"))
    return found.select("doc_id", hexed.alias("fingerprint"), "component_id")
