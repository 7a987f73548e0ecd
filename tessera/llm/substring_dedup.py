"""Removal of word sequences that repeat anywhere in the corpus.

A window is a number of consecutive words of one document.  Windows travel in
runs that share a minimiser (see ``anchored``); in the bucket of the minimiser
they are sorted by hash and equal neighbours compared word for word, which
counts them exactly.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.llm import anchored
from tessera.llm.anchored import RangeHash, runs_of, shared_keys, spans_table
from tessera.llm.documents import beside_others, boxed, original_texts, parts_for, text_bytes, text_column, word_blocks
from tessera.sources import read_table

WINDOW_WORDS = 35
ANCHOR_WORDS = 5
# Bytes that the runs of a text have, as a multiple of the text.
OVERLAP = 3.3


def _bounds(joined: bytes) -> tuple[np.ndarray, np.ndarray]:
    """Where each word of a text with single spaces starts and ends."""
    space = np.flatnonzero(np.frombuffer(joined, np.uint8) == 32)
    return np.concatenate(([0], space + 1)), np.concatenate((space, [len(joined)]))


def word_runs(doc_id: int, text: bytes, window: int, anchor: int) -> Iterator[tuple]:
    """Runs of word windows of one text: ``(key, doc_id, first word, windows, words joined by a space)``."""
    at = 0
    for words in word_blocks(text, window - 1):
        if len(words) >= window:
            joined = b" ".join(words)
            starts, ends = _bounds(joined)
            keys, first, after, _ = runs_of(joined, starts, ends, window, anchor)
            lo, hi = starts[first].tolist(), ends[after + (window - 2)].tolist()
            for key, f, a, s, e in zip(keys.tolist(), first.tolist(), after.tolist(), lo, hi):
                yield key, doc_id, at + f, a - f, joined[s:e]
        at += max(0, len(words) - window + 1)


def _whole(table: pa.Table, rows: np.ndarray, window: int) -> pa.Table:
    """Spans that cover all words of the given runs."""
    first = table["first"].to_numpy()[rows]
    return spans_table(table["doc_id"].to_numpy()[rows], first, first + table["windows"].to_numpy()[rows] + window - 1)


def equal_runs(table: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    """``(first, repeated)``: the first row of each different run, and whether a row's run occurs more than once."""
    code = table["run"].combine_chunks().dictionary_encode().indices.to_numpy()
    _, first, back, count = np.unique(code, return_index=True, return_inverse=True, return_counts=True)
    return first, count[back] > 1


def settle(table: pa.Table, window: int) -> tuple[pa.Table, pa.Table]:
    """Runs that occur twice in a batch repeat as a whole; two of each go on as witnesses, the rest is settled."""
    code = table["run"].combine_chunks().dictionary_encode().indices.to_numpy()
    order = np.argsort(code, kind="stable")
    third = np.zeros(len(code), bool)
    third[order[2:]] = code[order[2:]] == code[order[:-2]]
    return table.filter(pa.array(~third)), _whole(table, np.flatnonzero(third), window)


def repeats(table: pa.Table, window: int) -> pa.Table:
    """The words of one bucket's runs that lie in a window occurring at least twice."""
    table = shared_keys(table)
    if not len(table):
        return _whole(table, np.zeros(0, np.int64), window)
    first, repeated = equal_runs(table)
    found = [_whole(table, np.flatnonzero(repeated), window)]
    # Each different run once; a run alone with its minimiser now has nothing left to be compared with.
    known = repeated[first]
    one = table.take(pa.array(first)).append_column("known", pa.array(known))
    one = shared_keys(one)
    if len(one):
        found.append(_window_repeats(one, window))
    return pa.concat_tables(found)


def _window_repeats(table: pa.Table, window: int) -> pa.Table:
    """Sort all windows of different runs and compare equal hashes word for word."""
    runs = table["run"].to_pylist()
    joined = b" ".join(runs)
    starts, ends = _bounds(joined)
    count = table["windows"].to_numpy()
    row = np.repeat(np.arange(len(count)), count)
    inside = np.arange(len(row)) - np.repeat(np.cumsum(count) - count, count)
    word = np.repeat(np.cumsum(count + window - 1) - (count + window - 1), count) + inside
    lo, hi = starts[word], ends[word + window - 1]
    hashed = RangeHash(np.frombuffer(joined, np.uint8))(lo, hi)
    order = np.argsort(hashed, kind="stable")
    same = np.flatnonzero(hashed[order][1:] == hashed[order][:-1])
    hit = np.zeros(len(row), bool)
    x, y = order[same], order[same + 1]
    for i, j, a, b, c, d in zip(*(v.tolist() for v in (x, y, lo[x], hi[x], lo[y], hi[y]))):
        if joined[a:b] == joined[c:d]:
            hit[i] = hit[j] = True
    hit = np.flatnonzero(hit)
    start = table["first"].to_numpy()[row[hit]] + inside[hit]
    return spans_table(table["doc_id"].to_numpy()[row[hit]], start, start + window)


def remove_repeated_words(docs: DataFrame, window: int = WINDOW_WORDS, anchor: int = ANCHOR_WORDS) -> DataFrame:
    """Every document without the words that lie in a repeated window.

    A window repeats if its word sequence also starts anywhere else, in the
    same document or another; windows are judged on the input.  Returns
    ``doc_id``, ``text`` (the words left, joined by single spaces),
    ``n_words``, ``n_removed`` and ``others``, a struct of all further
    columns.  NULL and empty texts have no words and give an empty text.
    """
    anchor = min(anchor, window)
    buckets = parts_for(docs, OVERLAP * text_bytes(docs), anchored.BUCKET_BYTES)
    sent = anchored.send_runs(
        docs, lambda d, t: word_runs(d, t, window, anchor), lambda table: settle(table, window), buckets,
        level=anchored.QUICK,
    )
    spans = anchored.repeated_spans(sent, lambda table: repeats(table, window))
    rows = anchored.with_spans(boxed(docs), spans)

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            kept, n_words, n_removed = [], [], []
            for text, found in zip(original_texts(batch), batch.column("spans")):
                words = text.split()
                n_words.append(len(words))
                for start, stop in reversed(anchored.merged(found.as_py())):
                    del words[start:stop]
                n_removed.append(n_words[-1] - len(words))
                kept.append(b" ".join(words))
            columns = [batch.column("doc_id"), text_column(kept), pa.array(n_words, pa.int64()), pa.array(n_removed, pa.int64())]
            yield pa.RecordBatch.from_arrays([*columns, batch.column("others")], ["doc_id", "text", "n_words", "n_removed", "others"])

    return rows.mapInArrow(cut, beside_others("doc_id BIGINT, text STRING, n_words BIGINT, n_removed BIGINT", rows))


def repeated_word_removal(spark: SparkSession, tables: str) -> DataFrame:
    """What is left of every document after removing repeated 35-word windows, as a digest."""
    docs = read_table(spark, tables, "documents").select("doc_id", "text")
    left = remove_repeated_words(docs)
    return left.select("doc_id", "n_words", "n_removed", F.sha2("text", 256).alias("kept_sha256"))
