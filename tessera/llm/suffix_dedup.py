"""Removal of byte strings that an earlier document already holds.

Only strings of a threshold length matter, so suffixes are ordered no further
than that: a radix sort takes eight bytes at a time, most significant first,
and after each pass drops every suffix that is alone with its prefix.  Groups
left after the last pass are exactly the repeated strings.  The distributed
first pass deals suffixes out by their minimiser (see ``anchored``).

A string also shares the bytes just before or just after its minimiser with
its copies.  Runs that have neither in common with another run are dropped before any sorting.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.llm import anchored
from tessera.llm.anchored import MIX, RUNS, runs_of, shared_keys, spans_table
from tessera.llm.documents import BLOCK_BYTES, beside_others, boxed, original_texts, parts_for, text_bytes
from tessera.sources import read_table

WINDOW_BYTES = 50
ANCHOR_BYTES = 10
DIGIT = 8
# Bytes that the runs of a text have, as a multiple of the text.
OVERLAP = 3.6
# The place of a run's minimiser takes a byte, where the minimiser itself would take more than its text.
PLACED_RUNS = RUNS.append(pa.field("anchor", pa.uint16()))


def byte_runs(doc_id: int, text: bytes, window: int, anchor: int) -> Iterator[tuple]:
    """Runs of byte windows of one text: ``(key, doc_id, first byte, windows, bytes, place of the minimiser)``."""
    for at in range(0, max(1, len(text) - window + 1), BLOCK_BYTES):
        block = text[at : at + BLOCK_BYTES + window - 1]
        places = np.arange(len(block) + 1)
        keys, first, after, where = runs_of(block, places[:-1], places[1:], window, anchor)
        for key, f, a, p in zip(keys.tolist(), first.tolist(), after.tolist(), where.tolist()):
            yield key, doc_id, at + f, a - f, block[f : a + window - 1], p


def _digits(data: bytes) -> np.ndarray:
    """The eight bytes from every place of ``data`` on, as a number."""
    return np.ndarray((max(0, len(data) - DIGIT + 1),), "<u8", data, 0, (1,))


def _hash_at(digits: np.ndarray, start: np.ndarray, size: int) -> np.ndarray:
    """A hash of the ``size`` bytes from each start on."""
    out = np.zeros(len(start), np.uint64)
    for offset in [*range(0, size - DIGIT, DIGIT), size - DIGIT]:
        out = (out ^ digits[start + offset]) * MIX
        out ^= out >> np.uint64(32)
    return out


def _shared(x: np.ndarray) -> np.ndarray:
    """Which values occur more than once."""
    order = np.argsort(x, kind="stable")
    same = x[order][1:] == x[order][:-1]
    found = np.zeros(len(x), bool)
    found[order[1:][same]] = found[order[:-1][same]] = True
    return found


def with_partners(table: pa.Table, window: int, anchor: int) -> pa.Table:
    """The runs that may share a window with another run, with the ``key`` of their minimiser.

    A window has ``window - anchor`` bytes beside the minimiser, so at least
    half of them lie before it or at least half behind it.  Equal windows agree in those.
    """
    runs = table["run"].to_pylist()
    digits = _digits(b"".join(runs))
    size = table["windows"].to_numpy() + window - 1
    place = table["anchor"].to_numpy().astype(np.int64)
    at = np.cumsum(size) - size + place
    beside = (window - anchor) // 2
    partner = np.zeros(len(at), bool)
    for reaches, start in ((place >= beside, at - beside), (size - place - anchor >= beside, at)):
        rows = np.flatnonzero(reaches)
        partner[rows] |= _shared(_hash_at(digits, start[rows], anchor + beside))
    rows = np.flatnonzero(partner)
    return table.take(pa.array(rows)).append_column("key", pa.array(_hash_at(digits, at[rows], anchor)))


def settle(table: pa.Table, window: int) -> tuple[pa.Table, pa.Table]:
    """Keep each different run for its least document only; in later documents it repeats as a whole."""
    code = table["run"].combine_chunks().dictionary_encode().indices.to_numpy()
    doc, first = table["doc_id"].to_numpy(), table["first"].to_numpy()
    least = np.full(code.max(initial=-1) + 1, np.iinfo(np.int64).max)
    np.minimum.at(least, code, doc)
    later = doc > least[code]
    stop = first + table["windows"].to_numpy() + window - 1
    return table.filter(pa.array(~later)), spans_table(doc[later], first[later], stop[later])


def later_copies(data: bytes, at: np.ndarray, label: np.ndarray, doc: np.ndarray, window: int) -> np.ndarray:
    """Which suffixes start with ``window`` bytes that a suffix of a lesser document starts with too.

    Suffixes begin at ``at`` in ``data``; only those with the same ``label``
    are compared.
    """
    digits = _digits(data)
    live, label = np.arange(len(at)), label.copy()
    passes = [*range(0, window - DIGIT, DIGIT), window - DIGIT]
    for offset in passes:
        digit = digits[at[live] + offset]
        order = np.lexsort((digit, label[live]))
        live, digit = live[order], digit[order]
        mark = label[live]
        new = np.concatenate(([True], (mark[1:] != mark[:-1]) | (digit[1:] != digit[:-1])))[: len(live)]
        group = np.cumsum(new) - 1
        together = np.bincount(group)[group] > 1 if len(group) else np.zeros(0, bool)
        live = live[together]
        label[live] = group[together]
    if not len(live):
        return live
    mark = label[live]
    start = np.flatnonzero(np.concatenate(([True], mark[1:] != mark[:-1])))
    least = np.repeat(np.minimum.reduceat(doc[live], start), np.diff([*start, len(live)]))
    return live[doc[live] > least]


def repeats(table: pa.Table, window: int, anchor: int) -> pa.Table:
    """The bytes of one bucket's runs that lie in a window which a lesser document holds."""
    table, known = settle(with_partners(table, window, anchor), window)
    table = shared_keys(table)
    if not len(table):
        return known
    runs, key = table["run"].to_pylist(), table["key"].to_numpy()
    data = b"".join(runs)
    count = table["windows"].to_numpy()
    row = np.repeat(np.arange(len(count)), count)
    inside = np.arange(len(row)) - np.repeat(np.cumsum(count) - count, count)
    size = count + window - 1
    at = np.repeat(np.cumsum(size) - size, count) + inside
    label = np.cumsum(np.concatenate(([0], key[1:] != key[:-1])))[row]
    doc = table["doc_id"].to_numpy()[row]
    hit = later_copies(data, at, label, doc, window)
    start = table["first"].to_numpy()[row[hit]] + inside[hit]
    return pa.concat_tables([known, spans_table(doc[hit], start, start + window)])


def remove_earlier_strings(docs: DataFrame, window: int = WINDOW_BYTES, anchor: int = ANCHOR_BYTES) -> DataFrame:
    """Every document without the bytes covered by a string that a document with a lesser id holds.

    Strings have ``window`` bytes (at least 8) of UTF-8, lie in one document
    each and are judged on the input.  Returns ``doc_id``, ``kept`` (the
    bytes left, as BINARY, since a cut may fall inside a character),
    ``n_bytes``, ``n_removed``, ``n_spans`` (removed runs) and ``others``, a
    struct of all further columns.  A NULL text counts as empty.
    """
    if window < DIGIT:
        raise ValueError(f"window must be at least {DIGIT} bytes")
    anchor = max(min(anchor, window), DIGIT)
    buckets = parts_for(docs, OVERLAP * text_bytes(docs), anchored.BUCKET_BYTES)
    sent = anchored.send_runs(
        docs, lambda d, t: byte_runs(d, t, window, anchor), lambda table: settle(table, window), buckets,
        columns=PLACED_RUNS, unsent=["key"],
    )
    spans = anchored.repeated_spans(sent, lambda table: repeats(table, window, anchor))
    rows = anchored.with_spans(boxed(docs), spans)

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            kept, counts = [], []
            for text, found in zip(original_texts(batch), batch.column("spans")):
                spans, left, at = anchored.merged(found.as_py()), [], 0
                for start, stop in spans:
                    left.append(text[at:start])
                    at = stop
                kept.append(b"".join([*left, text[at:]]))
                counts.append((len(text), len(text) - len(kept[-1]), len(spans)))
            numbers = [pa.array(c, pa.int64()) for c in zip(*counts)] or [pa.array([], pa.int64())] * 3
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(kept, pa.binary()), *numbers, batch.column("others")],
                ["doc_id", "kept", "n_bytes", "n_removed", "n_spans", "others"],
            )

    return rows.mapInArrow(
        cut, beside_others("doc_id BIGINT, kept BINARY, n_bytes BIGINT, n_removed BIGINT, n_spans BIGINT", rows)
    )


def earlier_string_removal(spark: SparkSession, tables: str) -> DataFrame:
    """What is left of every document after removing 50-byte strings of earlier documents, as a digest."""
    left = remove_earlier_strings(read_table(spark, tables, "documents").select("doc_id", "text"))
    return left.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))
