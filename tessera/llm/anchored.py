"""Finding repeated windows without sending every window: runs that share an anchor.

A window of ``k`` tokens is assigned to its minimiser, the token sequence of
``m`` tokens inside it with the least hash.  Equal windows have equal
minimisers, and neighbouring windows mostly share theirs, so a run of them
travels as one string to the bucket of its minimiser.  Runs are packed into
compressed Arrow tables, one row per bucket and batch.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessera.llm.documents import compressed, texts_of

BASE = 0x9E3779B97F4A7C15 | 1
MIX = np.uint64(0xD6E8FEB86659FD93)
# Bits of a hash that give way to its place; blocks of text have fewer tokens.
PLACES = np.uint64((1 << 24) - 1)
# Packed runs are sent on once they hold about this many bytes.
FLUSH_BYTES = 12 << 20
# Aim of uncompressed bytes of runs in one bucket.
BUCKET_BYTES = 12 << 20

RUNS = pa.schema([
    ("key", pa.uint32()), ("doc_id", pa.int64()), ("first", pa.int64()), ("windows", pa.int64()), ("run", pa.large_binary())
])
# Levels of zstd; runs of words take less than half the CPU time at QUICK and are a few percent larger.
COMPACT = 6
QUICK = 3
SPANS = "doc_id BIGINT, start BIGINT, stop BIGINT"
SPAN_SCHEMA = pa.schema([("doc_id", pa.int64()), ("start", pa.int64()), ("stop", pa.int64())])


class RangeHash:
    """Polynomial hashes (modulo 2**64) of any byte range of a text."""

    _up = np.ones(1, np.uint64)
    _down = np.ones(1, np.uint64)

    def __init__(self, data: np.ndarray):
        if len(data) >= len(self._up):
            n = max(1 << 16, 2 * len(data))
            RangeHash._up = self._powers(BASE, n)
            RangeHash._down = self._powers(pow(BASE, -1, 1 << 64), n)
        coded = (data.astype(np.uint64) + np.uint64(1)) * self._down[: len(data)]
        self.sums = np.concatenate((np.zeros(1, np.uint64), np.cumsum(coded, dtype=np.uint64)))

    @staticmethod
    def _powers(base: int, n: int) -> np.ndarray:
        factors = np.full(n, base, np.uint64)
        factors[0] = 1
        return np.cumprod(factors, dtype=np.uint64)

    def __call__(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        x = (self.sums[ends] - self.sums[starts]) * self._up[starts]
        x = (x ^ (x >> np.uint64(32))) * MIX
        return x ^ (x >> np.uint64(29))


def least_of(x: np.ndarray, width: int) -> np.ndarray:
    """The least of every ``width`` neighbours."""
    n, span = len(x) - width + 1, 1
    while 2 * span <= width:
        x = np.minimum(x[:-span], x[span:])
        span *= 2
    return np.minimum(x[:n], x[width - span : width - span + n])


def runs_of(data: bytes, starts: np.ndarray, ends: np.ndarray, window: int, anchor: int) -> tuple[np.ndarray, ...]:
    """``(key, first, after, place)``: each run of windows with one minimiser, as window numbers ``first`` to ``after``.

    ``place`` is the token of the run, from 0, at which its minimiser starts.
    """
    if len(starts) < window:
        none = np.zeros(0, np.int64)
        return none.astype(np.uint32), none, none, none
    hashed = RangeHash(np.frombuffer(data, np.uint8))(starts[: len(starts) - anchor + 1], ends[anchor - 1 :])
    # With its place in the low bits, the first of equal hashes is the least, and a run ends where the least changes.
    least = least_of((hashed & ~PLACES) | np.arange(len(hashed), dtype=np.uint64), window - anchor + 1)
    first = np.concatenate(([0], np.flatnonzero(least[1:] != least[:-1]) + 1))
    after, least = np.concatenate((first[1:], [len(least)])), least[first]
    # Half a hash is enough to meet: runs that share it by chance are told apart when compared.
    key = ((least & ~PLACES) * MIX >> np.uint64(32)).astype(np.uint32)
    return key, first, after, (least & PLACES).astype(np.int64) - first


def pack(table: pa.Table, level: int = COMPACT) -> bytes:
    options = pa.ipc.IpcWriteOptions(compression=pa.Codec("zstd", compression_level=level))
    sink = pa.BufferOutputStream()
    with pa.ipc.new_stream(sink, table.schema, options=options) as out:
        out.write_table(table)
    return sink.getvalue().to_pybytes()


def unpack(payloads: pa.ChunkedArray) -> pa.Table:
    tables = [pa.ipc.open_stream(p.as_buffer()).read_all() for p in payloads]
    return pa.concat_tables(tables).combine_chunks()


def by_bucket(table: pa.Table, buckets: int) -> Iterator[tuple[int, pa.Table]]:
    """The runs of each bucket, chosen by the minimiser."""
    key = table["key"].to_numpy().astype(np.uint64) * MIX
    bucket = ((key >> np.uint64(33)) % np.uint64(buckets)).astype(np.int64)
    order = np.argsort(bucket, kind="stable")
    table = table.take(pa.array(order))
    found, at = np.unique(bucket[order], return_index=True)
    for b, lo, hi in zip(found.tolist(), at.tolist(), [*at[1:].tolist(), len(order)]):
        yield b, table.slice(lo, hi - lo)


def send_runs(
    docs: DataFrame,
    cut: Callable[[int, bytes], Iterator[tuple]],
    combine: Callable[[pa.Table], tuple[pa.Table, pa.Table]],
    buckets: int,
    columns: pa.Schema = RUNS,
    unsent: Sequence[str] = (),
    level: int = COMPACT,
) -> DataFrame:
    """``(bucket, runs, spans)``: the runs of all documents, packed per bucket and batch.

    ``cut`` gives the rows of ``columns`` for one document, those of ``RUNS``
    first; ``unsent`` names columns that the receiver can tell by itself.  ``combine`` settles
    what one batch can tell by itself: it returns the runs still to be
    compared and the spans already known to repeat, so a passage that many
    documents share is sent once per batch, not once per document.  ``level``
    tells how hard runs are compressed.
    """

    def flush(rows: list[tuple]) -> Iterator[pa.RecordBatch]:
        table = pa.Table.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), columns.types)], schema=columns)
        left, known = combine(table)
        settled = pack(known) if len(known) else None
        found = list(by_bucket(left, buckets)) if len(left) else []
        for b, part in found:
            yield pa.RecordBatch.from_arrays(
                [pa.array([b], pa.int64()), pa.array([pack(part.drop_columns([*unsent]), level)], pa.binary()), pa.array([settled], pa.binary())],
                ["bucket", "runs", "spans"],
            )
            settled = None

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows, held = [], 0
        for batch in batches:
            for doc_id, text in zip(batch.column("doc_id").to_pylist(), texts_of(batch)):
                for row in cut(doc_id, text):
                    rows.append(row)
                    held += len(row[4]) + 60
                    if held > FLUSH_BYTES:
                        yield from flush(rows)
                        rows, held = [], 0
        if rows:
            yield from flush(rows)

    source = docs.select(F.col("doc_id").cast("bigint").alias("doc_id"), "text")
    return source.mapInArrow(run, "bucket BIGINT, runs BINARY, spans BINARY")


def repeated_spans(sent: DataFrame, compare: Callable[[pa.Table], pa.Table]) -> DataFrame:
    """``(doc_id, start, stop)`` in tokens: what ``compare`` finds in each bucket and what batches had settled."""

    def run(group: pa.Table) -> pa.Table:
        known = group["spans"].drop_null()
        found = [compare(unpack(group["runs"]))]
        if len(known):
            found.append(unpack(known))
        return pa.concat_tables(found)

    return sent.groupBy("bucket").applyInArrow(run, SPANS)


def shared_keys(table: pa.Table) -> pa.Table:
    """The runs whose minimiser another run has too, ordered by minimiser."""
    key = table["key"].to_numpy()
    order = np.argsort(key, kind="stable")
    same = key[order][1:] == key[order][:-1]
    keep = np.concatenate((same, [False])) | np.concatenate(([False], same))
    return table.take(pa.array(order[keep]))


def spans_table(doc_id: np.ndarray, start: np.ndarray, stop: np.ndarray) -> pa.Table:
    """Spans as a table; neighbours of one document that touch or overlap are made one."""
    order = np.lexsort((start, doc_id))
    doc_id, start, stop = doc_id[order], start[order], stop[order]
    if len(order):
        # A span inside an earlier one can leave overlaps; they are merged when the text is cut.
        new = np.concatenate(([True], (doc_id[1:] != doc_id[:-1]) | (start[1:] > stop[:-1])))
        at = np.flatnonzero(new)
        doc_id, start, stop = doc_id[at], start[at], np.maximum.reduceat(stop, at)
    return pa.Table.from_arrays([pa.array(x, pa.int64()) for x in (doc_id, start, stop)], schema=SPAN_SCHEMA)


def with_spans(rows: DataFrame, spans: DataFrame) -> DataFrame:
    """``rows`` of ``boxed`` documents with their spans, NULL for none, and their text compressed for the way."""
    lists = spans.groupBy("doc_id").agg(F.sort_array(F.collect_list(F.struct("start", "stop"))).alias("spans"))
    return compressed(rows).join(lists, "doc_id", "left")


def merged(spans: list[dict] | None) -> list[tuple[int, int]]:
    """Sorted spans with overlapping and touching ones made one."""
    out: list[tuple[int, int]] = []
    for s in spans or ():
        if out and s["start"] <= out[-1][1]:
            out[-1] = (out[-1][0], max(out[-1][1], s["stop"]))
        else:
            out.append((s["start"], s["stop"]))
    return out

