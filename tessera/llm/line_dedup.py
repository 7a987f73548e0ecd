"""Removal of lines that an earlier document already holds, by probing a line index.

The index covers the distinct hashes of lines found in several documents.  It
is cut into shards, each a minimal perfect hash: a few bit arrays that give
every line of the shard its own slot, and arrays that hold, per slot, a
fingerprint, the number of documents and the least document.  Documents probe
these arrays with the hashes of their lines, so the lines themselves never
travel.  The index is a table and can be kept for documents that come later.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.llm.documents import beside_others, boxed, compressed, original_texts, parts_for, text_column, texts_of, unboxed
from tessera.sources import read_table, write_table
from tessera.storage import work_dir

MIN_CHARS = 10
# Aim of line hashes per shard, and of probes handled together.
SHARD_LINES = 200_000
PROBES = 500_000
# Bits per line in each level of the perfect hash.
SPACE = 2
STEP = 0x9E3779B97F4A7C15


def line_hashes(docs: DataFrame, min_chars: int = MIN_CHARS) -> DataFrame:
    """``(doc_id, line, high, low, fresh)``: the 128-bit hash of each line's key, if long enough.

    The key is the line without white space at its ends and with A-Z
    lower-cased; ``fresh`` marks its first line in the document.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for doc_id, text in zip(batch.column("doc_id").to_pylist(), texts_of(batch)):
                seen = set()
                for number, line in enumerate(text.lower().split(b"\n")):
                    key = line.strip()
                    if len(key) >= min_chars and (len(key) >= 4 * min_chars or len(key.decode()) >= min_chars):
                        digest = xxhash.xxh3_128_digest(key)
                        rows.append((doc_id, number, digest, digest not in seen))
                        seen.add(digest)
            if rows:
                ids, numbers, digests, fresh = zip(*rows)
                halves = np.frombuffer(b"".join(digests), "<i8").reshape(-1, 2)
                columns = [pa.array(x) for x in (ids, numbers, halves[:, 0].copy(), halves[:, 1].copy(), fresh)]
                yield pa.RecordBatch.from_arrays(columns, ["doc_id", "line", "high", "low", "fresh"])

    rows = docs.select(F.col("doc_id").cast("bigint").alias("doc_id"), "text")
    return rows.mapInArrow(run, "doc_id BIGINT, line BIGINT, high BIGINT, low BIGINT, fresh BOOLEAN")


def _place(high: np.ndarray, low: np.ndarray, level: int, size: int) -> np.ndarray:
    x = (high ^ (low * np.uint64(STEP * (2 * level + 1) % 2**64))) * np.uint64(STEP)
    return ((x ^ (x >> np.uint64(31))) % np.uint64(size)).astype(np.int64)


def perfect_hash(high: np.ndarray, low: np.ndarray) -> tuple[list[np.ndarray], np.ndarray]:
    """Bit arrays per level, and the slot of each key.

    A key takes the first level where no other remaining key falls on its
    bit; slots number the set bits, so there is one per key and none spare.
    """
    left, levels, place = np.arange(len(high)), [], np.zeros(len(high), np.int64)
    before = 0
    while len(left):
        size = SPACE * len(left) + 1
        at = _place(high[left], low[left], len(levels), size)
        bits = np.bincount(at, minlength=size) == 1
        alone = bits[at]
        place[left[alone]] = before + (np.cumsum(bits) - 1)[at[alone]]
        before += int(bits.sum())
        levels.append(bits)
        left = left[~alone]
    return levels, place


def slots(levels: list[np.ndarray], high: np.ndarray, low: np.ndarray) -> np.ndarray:
    """The slot each key would have, -1 for keys that find no set bit."""
    out, left, before = np.full(len(high), -1), np.arange(len(high)), 0
    for level, bits in enumerate(levels):
        at = _place(high[left], low[left], level, len(bits))
        hit = bits[at]
        out[left[hit]] = before + (np.cumsum(bits) - 1)[at[hit]]
        before += int(bits.sum())
        left = left[~hit]
    return out


INDEX = "shard BIGINT, sizes ARRAY<BIGINT>, bits BINARY, fingerprints BINARY, counts BINARY, first_docs BINARY"


def build_index(hashes: DataFrame, shards: int, min_docs: int = 2) -> DataFrame:
    """One row per shard with the arrays of the lines that at least ``min_docs`` documents hold."""
    lines = hashes.groupBy("high", "low").agg(
        F.count_if("fresh").alias("n_docs"), F.min("doc_id").alias("first_doc")
    ).where(F.col("n_docs") >= min_docs)

    def run(group: pa.Table) -> pa.Table:
        high, low = (group[c].to_numpy().view(np.uint64) for c in ("high", "low"))
        levels, slot = perfect_hash(high, low)

        def by_slot(values: np.ndarray) -> bytes:
            out = np.empty_like(values)
            out[slot] = values
            return out.tobytes()

        row = {
            "shard": group["shard"][0].as_py(),
            "sizes": [len(b) for b in levels],
            "bits": np.packbits(np.concatenate(levels)).tobytes(),
            "fingerprints": by_slot(low),
            "counts": by_slot(group["n_docs"].to_numpy()),
            "first_docs": by_slot(group["first_doc"].to_numpy()),
        }
        return pa.Table.from_pylist([row])

    return lines.withColumn("shard", F.pmod("high", F.lit(shards))).groupBy("shard").applyInArrow(run, INDEX)


def probe(index: DataFrame, hashes: DataFrame, shards: int) -> DataFrame:
    """``(doc_id, line, n_docs, first_doc)`` of every line that the index holds.

    Shards with many probes are copied, and their probes dealt over the
    copies, so a line that very many documents share is no bottleneck.
    """
    asked = hashes.select("doc_id", "line", "high", "low", F.pmod("high", F.lit(shards)).alias("shard"))
    copies = asked.groupBy("shard").agg(F.ceil(F.count(F.lit(1)) / PROBES).alias("copies"))
    asked = asked.join(copies, "shard").withColumn("copy", F.pmod(F.xxhash64("doc_id", "line"), "copies")).drop("copies")
    every = F.explode(F.sequence(F.lit(0).cast("bigint"), F.col("copies") - 1))
    arrays = index.join(copies, "shard").withColumn("copy", every).drop("copies")

    def run(shard: pa.Table, lines: pa.Table) -> pa.Table:
        names = ["doc_id", "line", "n_docs", "first_doc"]
        if not len(shard) or not len(lines):
            return pa.table({n: pa.array([], pa.int64()) for n in names})
        row = shard.slice(0, 1).to_pylist()[0]
        bits = np.unpackbits(np.frombuffer(row["bits"], np.uint8), count=sum(row["sizes"])).astype(bool)
        levels = np.split(bits, np.cumsum(row["sizes"])[:-1])
        high, low = (lines[c].to_numpy().view(np.uint64) for c in ("high", "low"))
        slot = slots(levels, high, low)
        hit = np.flatnonzero((slot >= 0) & (np.frombuffer(row["fingerprints"], np.uint64)[slot] == low))
        found = [np.frombuffer(row[c], np.int64)[slot[hit]] for c in ("counts", "first_docs")]
        return pa.table(dict(zip(names, [lines["doc_id"].to_numpy()[hit], lines["line"].to_numpy()[hit], *found])))

    return arrays.groupBy("shard", "copy").cogroup(asked.groupBy("shard", "copy")).applyInArrow(
        run, "doc_id BIGINT, line BIGINT, n_docs BIGINT, first_doc BIGINT"
    )


def remove_repeated_lines(docs: DataFrame, min_chars: int = MIN_CHARS) -> DataFrame:
    """Every document without the lines that a document with a lesser id holds too.

    Lines are compared without white space at their ends and without regard to
    the case of A-Z; keys of fewer than ``min_chars`` characters always stay.
    The document with the least id keeps all its lines.  Returns ``doc_id``,
    ``text``, ``n_lines``, ``n_dropped`` and ``others``, a struct of all
    further columns.  A NULL text counts as one empty line.
    """
    spark = docs.sparkSession
    hashes = write_table(line_hashes(docs, min_chars), work_dir(spark, "line-hashes"))
    shards = parts_for(hashes, hashes.count(), SHARD_LINES)
    index = write_table(build_index(hashes, shards), work_dir(spark, "line-index"))
    drop = probe(index, hashes, shards).where("doc_id <> first_doc").groupBy("doc_id").agg(F.collect_list("line").alias("drop"))
    rows = compressed(boxed(docs)).join(drop, "doc_id", "left")

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            kept, counts = [], []
            for text, numbers in zip(original_texts(batch), batch.column("drop").to_pylist()):
                lines = text.split(b"\n")
                gone = set(numbers or ())
                counts.append((len(lines), len(gone)))
                kept.append(b"\n".join([x for i, x in enumerate(lines) if i not in gone]) if gone else text)
            numbers = [pa.array(c, pa.int64()) for c in zip(*counts)] or [pa.array([], pa.int64())] * 2
            columns = [batch.column("doc_id"), text_column(kept), *numbers, batch.column("others")]
            yield pa.RecordBatch.from_arrays(columns, ["doc_id", "text", "n_lines", "n_dropped", "others"])

    return rows.mapInArrow(cut, beside_others("doc_id BIGINT, text STRING, n_lines BIGINT, n_dropped BIGINT", rows))


def without_repeated_lines(docs: DataFrame) -> DataFrame:
    """The documents with their columns unchanged but for the text; those left without text go."""
    left = remove_repeated_lines(docs).where("n_dropped = 0 OR trim(text) <> ''")
    return unboxed(left, docs.columns)


def repeated_line_removal(spark: SparkSession, tables: str) -> DataFrame:
    """What is left of every document after removing lines of earlier documents, as a digest."""
    left = remove_repeated_lines(read_table(spark, tables, "documents").select("doc_id", "text"))
    return left.select("doc_id", "n_lines", "n_dropped", F.sha2("text", 256).alias("kept_sha256"))
