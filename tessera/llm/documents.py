"""Reading documents in Arrow batches, and carrying their other columns along."""

from __future__ import annotations

import math
import re
from collections.abc import Iterator, Sequence

import pyarrow as pa
import zstandard
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

SPACE = re.compile(rb"[\x20\x09-\x0D]")
# Long texts are handled in blocks of about this many bytes.
BLOCK_BYTES = 1 << 20


def word_blocks(data: bytes, overlap: int = 0, size: int = BLOCK_BYTES) -> Iterator[list[bytes]]:
    """The words of ``data`` in blocks, each starting with the last ``overlap`` words of the one before.

    Words are runs of bytes other than space and ``\\x09``-``\\x0D``.  Windows
    of ``overlap + 1`` words therefore each lie in exactly one block.  A text
    without words gives one empty block.
    """
    if len(data) <= size:
        yield data.split()
        return
    tail: list[bytes] = []
    at = 0
    while at < len(data):
        found = SPACE.search(data, at + size)
        end = found.start() if found else len(data)
        words = tail + data[at:end].split()
        yield words
        tail = words[max(0, len(words) - overlap) :] if overlap else []
        at = end


def boxed(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """``(doc_id, text, others)``: every other column travels in one struct, so no name can clash."""
    rest = [F.col(f"`{c}`") for c in docs.columns if c not in (key, text)]
    others = F.struct(*rest) if rest else F.struct(F.lit(None).cast("int").alias("none"))
    return docs.select(F.col(key).cast("bigint").alias("doc_id"), F.col(text).alias("text"), others.alias("others"))


def unboxed(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """The columns of the original documents, in their order, after ``boxed``; ``n_chars`` follows the text."""
    own = {"doc_id": F.col("doc_id"), "text": F.col("text"), "n_chars": F.length("text").cast("bigint")}
    return df.select(*[own.get(c, F.col("others").getField(c)).alias(c) for c in columns])


def beside_others(fields: str, rows: DataFrame) -> StructType:
    """A schema of ``fields`` and the struct ``others`` of ``rows``, whose names may need quotes."""
    return StructType.fromDDL(fields).add(rows.schema["others"])


def text_bytes(docs: DataFrame, text: str = "text") -> int:
    """Bytes of all texts together, to size partitions and buckets by the data."""
    return int(docs.agg(F.sum(F.octet_length(F.col(text)))).first()[0] or 0)


def parts_for(df: DataFrame, size: float, each: float) -> int:
    """How many parts of about ``each`` hold ``size``, and no fewer than the session's shuffle partitions."""
    return max(int(df.sparkSession.conf.get("spark.sql.shuffle.partitions")), math.ceil(size / each))


def texts_of(batch: pa.RecordBatch, name: str = "text") -> Iterator[bytes]:
    """The UTF-8 bytes of a text column, NULL as empty."""
    column = batch.column(name)
    if pa.types.is_string(column.type) or pa.types.is_large_string(column.type):
        column = column.cast(pa.large_binary())
    return (x.as_py() or b"" for x in column)


def compressed(rows: DataFrame) -> DataFrame:
    """``boxed`` rows with each text compressed, for joins that have to send texts; NULL stays NULL."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        compress = zstandard.ZstdCompressor(level=6).compress
        for batch in batches:
            texts = batch.column("text").cast(pa.large_binary())
            small = pa.array([compress(t.as_py()) if t.is_valid else None for t in texts], pa.binary())
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), small, batch.column("others")], ["doc_id", "text", "others"])

    return rows.mapInArrow(run, beside_others("doc_id BIGINT, text BINARY", rows))


def original_texts(batch: pa.RecordBatch) -> Iterator[bytes]:
    """The texts of ``compressed`` rows, NULL as empty."""
    decompress = zstandard.ZstdDecompressor().decompress
    return (decompress(t) if t else b"" for t in texts_of(batch))


def text_column(texts: Sequence[bytes | None]) -> pa.Array:
    """UTF-8 bytes as a text column."""
    return pa.array(texts, pa.binary()).cast(pa.string())


def ascii_lower(c: Column) -> Column:
    """``c`` with A-Z lower-cased and every other character as it is."""
    return F.translate(c, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def plain_words(text: Column) -> Column:
    """The lower-cased words of ``text`` without ASCII punctuation; none for NULL."""
    spaced = F.regexp_replace(F.coalesce(ascii_lower(text), F.lit("")), r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+", " ")
    return F.array_remove(F.split(spaced, " "), "")
