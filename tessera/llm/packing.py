"""Packing tokenized documents into training sequences of a fixed length.

Only the histogram of piece lengths matters for the plan, and it has one bin
per length.  Patterns of two or three lengths that fill a sequence exactly are
repeated as often as a non-negative least-squares fit to the histogram says,
rounded down; the pieces left over are packed best fit, longest first, again
by counts.  Pieces then look up their place by length and rank.  Tasks number
the pieces of each length as they cut them, so a join with their counts, small
enough to broadcast on all but very large inputs, is all that ranks need.
"""

from __future__ import annotations

import os
import zlib
from collections.abc import Callable, Iterator
from functools import cache

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer
from tokenizers.pre_tokenizers import ByteLevel

from tessera.llm.documents import texts_of
from tessera.sources import read_table, write_table
from tessera.storage import work_dir

CAPACITY = 2048
SEPARATOR = 0
TOKENIZER = "byte_bpe_50k.json"
# Where byte-level vocabularies split a text before merging: contractions, letters, digits, signs, white space.
PIECES = r"'(?:[stmd]|re|ve|ll)| ?\p{L}++| ?\p{N}++| ?[^\s\p{L}\p{N}]++|\s+(?!\S)|\s+"
SWEEPS = 30


@cache
def encoder(path: str) -> Callable[[str], np.ndarray]:
    """Token ids of a text by the byte-level vocabulary in the file ``path``, built once per Python worker.

    ``tiktoken`` merges several times faster than the library whose format the
    file has, and gives the same ids.  It wants tokens as bytes, while the file
    shows each byte as a character, so one text with every UTF-8 byte tells
    which is which.
    """
    source = Tokenizer.from_file(path)
    leads = [0x800, *range(0x1000, 0x10000, 0x1000), 0x10000, *range(0x40000, 0x110000, 0x40000)]
    every = "".join(map(chr, [*range(0x800), *leads]))
    shown = ByteLevel(add_prefix_space=False, use_regex=False).pre_tokenize_str(every)
    byte = dict(zip("".join(x for x, _ in shown), every.encode()))
    special = {x.content: i for i, x in source.get_added_tokens_decoder().items()}
    tokens = source.get_vocab(with_added_tokens=False).items()
    ranks = {bytes(map(byte.get, t)): i for t, i in tokens if t not in special and byte.keys() >= set(t)}
    fast = tiktoken.Encoding(path, pat_str=PIECES, mergeable_ranks=ranks, special_tokens=special)

    def encode(text: str) -> np.ndarray:
        try:
            return fast.encode_to_numpy(text, allowed_special="all")
        except ValueError:  # a run of over a million blanks
            return np.array(source.encode(text, add_special_tokens=False).ids, "<u4")

    return encode


def token_pieces(docs: DataFrame, tokenizer: str, capacity: int = CAPACITY, with_ids: bool = False) -> DataFrame:
    """The pieces of every document: ``doc_id, piece, start, length, ids_crc32`` and, if asked for, ``ids``.

    ``part`` and ``rank`` number the pieces of one length: the task that cut
    the piece, and how many of that length the task had cut before.

    A document is its token ids and a closing separator.  Longer documents
    are cut into pieces of ``capacity`` tokens, of which the first may be
    shorter.  NULL texts count as empty.  ``tokenizer`` is the file of a
    byte-level tokenizer that every executor can read.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = encoder(tokenizer)
        end, part, seen = np.array([SEPARATOR], "<u4"), TaskContext.get().partitionId(), [0] * (capacity + 1)
        for batch in batches:
            rows = []
            for doc_id, text in zip(batch.column("doc_id").to_pylist(), texts_of(batch)):
                ids = np.append(encode(text.decode()), end).astype("<u4")
                total = len(ids)
                starts = [0, *range(total % capacity or capacity, total, capacity)]
                for piece, (start, stop) in enumerate(zip(starts, [*starts[1:], total])):
                    own, length = ids[start:stop], stop - start
                    row = (part, seen[length], doc_id, piece, start, length, zlib.crc32(own))
                    rows.append((*row, own.view("<i4")) if with_ids else row)
                    seen[length] += 1
            if rows:
                names = ["part", "rank", "doc_id", "piece", "start", "length", "ids_crc32", "ids"][: len(rows[0])]
                types = [pa.int64(), pa.int64(), pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.int64(), pa.list_(pa.int32())]
                columns = [pa.array(c, t) for c, t in zip(zip(*rows), types)]
                yield pa.RecordBatch.from_arrays(columns, names)

    schema = "part BIGINT, rank BIGINT, doc_id BIGINT, piece INT, start BIGINT, length BIGINT, ids_crc32 BIGINT" + ", ids ARRAY<INT>" * with_ids
    return docs.select(F.col("doc_id").cast("bigint").alias("doc_id"), "text").mapInArrow(run, schema)


def patterns(capacity: int) -> np.ndarray:
    """Lengths that fill a sequence exactly: every pair, and triples at regular steps (0 for no third)."""
    pairs = [(capacity - a, a, 0) for a in range(1, capacity // 2 + 1)]
    step = max(1, capacity // 128)
    triples = [
        (capacity - a - b, a, b)
        for b in range(step, capacity // 3 + 1, step)
        for a in range(b, (capacity - b) // 2 + 1, step)
    ]
    return np.array(pairs + triples, np.int64).reshape(-1, 3)


def fit_repeats(shapes: np.ndarray, histogram: np.ndarray, sweeps: int = SWEEPS) -> np.ndarray:
    """How often to repeat each pattern: least squares against the histogram, no repeat below zero.

    Projected gradient steps scaled by how many patterns share a length.
    """
    size = len(histogram)

    def uses(repeats: np.ndarray) -> np.ndarray:
        out = sum(np.bincount(shapes[:, i], repeats, size) for i in range(shapes.shape[1]))
        out[0] = 0
        return out

    shared = uses(np.ones(len(shapes)))
    pace = 1 / np.maximum(1, np.where(shapes > 0, shared[shapes], 0).max(axis=1))
    repeats = np.zeros(len(shapes))
    for _ in range(sweeps):
        gap = histogram - uses(repeats)
        gap[0] = 0
        repeats = np.maximum(0, repeats + pace * gap[shapes].sum(axis=1))
    return repeats


def best_fit(left: np.ndarray, capacity: int) -> list[tuple[list[int], int]]:
    """Sequences ``(lengths, how many)`` for the counted lengths: longest first, each where the least room stays.

    A sequence that took a piece has the least room for the next one of that
    length, so it takes as many as fit before another sequence gets any.
    """
    room: list[list[tuple[list[int], int]]] = [[] for _ in range(capacity + 1)]
    for length in range(capacity, 0, -1):
        count, space = int(left[length]), length
        while count:
            while space < capacity and not room[space]:
                space += 1
            each = min(space // length, count)
            held, n = room[space].pop() if room[space] else ([], count // each)
            used = min(n, count // each)
            if n > used:
                room[space].append((held, n - used))
            room[space - each * length].append((held + [length] * each, used))
            count -= used * each
    return [group for groups in room for group in groups]


def plan(histogram: np.ndarray, capacity: int) -> list[tuple[list[int], int]]:
    """Sequences ``(lengths, how many)`` that hold every counted piece once."""
    left, groups = histogram.copy(), []
    shapes = patterns(capacity)
    if len(shapes):
        repeats = np.floor(fit_repeats(shapes, histogram.astype(float))).astype(np.int64)
        for i in np.argsort(-repeats, kind="stable"):
            lengths = [int(x) for x in shapes[i] if x]
            n = min(int(repeats[i]), *(int(left[x]) // lengths.count(x) for x in lengths))
            if n > 0:
                groups.append((lengths, n))
                np.subtract.at(left, lengths, n)
    return groups + best_fit(left, capacity)


def pack(pieces: DataFrame, capacity: int = CAPACITY) -> DataFrame:
    """``pieces`` with ``sequence_id`` and ``offset``: their sequence and their place in it, without gaps.

    ``pieces`` needs ``length`` (1 to ``capacity``), ``part`` and ``rank`` as
    from ``token_pieces``; the latter two are left out of the result.  It must
    be a stored table, as it is read more than once.
    """
    counts = pieces.groupBy("length").count().collect()  # at most one row per length up to the capacity
    histogram = np.zeros(capacity + 1, np.int64)
    for row in counts:
        histogram[row["length"]] = row["count"]
    taken, sequence, places = np.zeros(capacity + 1, np.int64), 0, []
    for lengths, n in plan(histogram, capacity):
        offset = 0
        for length in lengths:
            places.append((length, taken[length], sequence, offset))
            taken[length] += n
            offset += length
        sequence += n
    table = np.array(sorted(places), np.int64).reshape(-1, 4)
    limit = int(histogram.max()) + 1
    starts = table[:, 0] * limit + table[:, 1]

    before = Window.partitionBy("length").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    sizes = pieces.groupBy("length", "part").agg(F.count(F.lit(1)).alias("n"))
    sizes = sizes.select("length", "part", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("before"))
    sizes = write_table(sizes, work_dir(pieces.sparkSession, "piece-ranks"))
    own = pieces.drop("part", "rank")
    ranked = pieces.join(sizes, ["length", "part"]).select(*own.columns, (F.col("before") + F.col("rank")).alias("rank"))
    names = [*own.columns, "sequence_id", "offset"]

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            length, rank = batch.column("length").to_numpy(), batch.column("rank").to_numpy()
            row = table[np.searchsorted(starts, length * limit + rank, "right") - 1]
            columns = [*batch.columns[:-1], pa.array(row[:, 2] + rank - row[:, 1]), pa.array(row[:, 3])]
            yield pa.RecordBatch.from_arrays(columns, names)

    fields = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in own.schema)
    return ranked.mapInArrow(place, f"{fields}, sequence_id BIGINT, offset BIGINT")


def packed_documents(docs: DataFrame, tokenizer: str | None = None, capacity: int = CAPACITY, with_ids: bool = False) -> DataFrame:
    """All documents as token pieces with their sequence and offset.

    ``tokenizer`` defaults to the byte-level vocabulary in the folder that the
    environment variable ``TOKENIZER_DIR`` names.
    """
    tokenizer = tokenizer or os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER)
    return pack(write_table(token_pieces(docs, tokenizer, capacity, with_ids), work_dir(docs.sparkSession, "pieces")), capacity)


def document_packing(spark: SparkSession, tables: str) -> DataFrame:
    """Every document's pieces, placed in sequences of at most 2048 tokens."""
    return packed_documents(read_table(spark, tables, "documents").select("doc_id", "text"))
