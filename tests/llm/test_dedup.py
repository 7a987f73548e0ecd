"""Deduplication operators against brute force, on small invented documents with odd rows among them."""

import hashlib
import random
from collections import defaultdict

import pyarrow as pa
import pytest
import xxhash
from pyspark.sql import functions as F

from tessera.llm import anchored, line_dedup, quality, simhash_dedup, substring_dedup, suffix_dedup

SCHEMA = "doc_id BIGINT, text STRING, lang STRING, others STRING, n_lines INT"
WHITE = " \t\n\r\x0b\x0c"


@pytest.fixture(scope="module")
def rows():
    rng = random.Random(5)
    words = ["an", "Oak", "leaf", "fell", "straße", "é", "日本", "x", "over", "the", "Wall,", "again"]

    def text(n):
        return "".join(rng.choice(words) + rng.choice([" ", " ", " ", "\n", "  ", "\t"]) for _ in range(n))

    shared, long = text(30), text(4000)
    texts = [None, "", " \n ", "one", "two words", text(60), text(60), long, long, long + "end", "a " * 80, "na" * 90]
    texts += [text(15) + shared + text(15) for _ in range(8)] + [shared] * 3 + ["Same line here!\nother", "  same LINE here!\n\nSame line here!"]
    return [(100 - i, t, None, "x", 7) for i, t in enumerate(texts)]


def _lower(text):
    return "".join(c.lower() if "A" <= c <= "Z" else c for c in text)


def test_simhash_groups(spark, rows):
    prints = {}
    for doc_id, text, *_ in rows:
        words = _lower(text or "").encode().split()
        shingles = [b" ".join(words[i : i + 3]) for i in range(max(1, len(words) - 2))] if words else []
        hashes = [xxhash.xxh64_intdigest(s, 42) for s in shingles]
        prints[doc_id] = sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))
    group = {d: d for d in prints}
    for _ in prints:
        group = {d: min(group[e] for e in prints if (prints[d] ^ prints[e]).bit_count() <= 2) for d in prints}
    got = {r.doc_id: (r.fingerprint % 2**64, r.component_id) for r in simhash_dedup.near_duplicates(spark.createDataFrame(rows, SCHEMA)).collect()}
    assert got == {d: (prints[d], group[d]) for d in prints}


def test_dense_fingerprints_link_like_pairs(spark):
    rng = random.Random(1)
    prints = sorted({sum(1 << rng.randrange(12) for _ in range(2)) for _ in range(60)} | {1 << 40, 3 << 50})
    df = spark.createDataFrame([(p,) for p in prints], "fingerprint BIGINT")
    found = []
    for dense in (1, 1000):
        links = simhash_dedup.link_fingerprints(df, dense=dense)
        assert all((r.a ^ r.b).bit_count() <= 2 for r in links.collect())
        found.append(sorted(tuple(r) for r in simhash_dedup.components(links).collect()))
    assert found[0] == found[1]


@pytest.mark.parametrize("window", [6, 35])
def test_repeated_word_windows(spark, rows, window):
    words = {d: (t or "").encode().split() for d, t, *_ in rows}
    seen = defaultdict(int)
    for w in words.values():
        for i in range(len(w) - window + 1):
            seen[tuple(w[i : i + window])] += 1
    expected = {}
    for d, w in words.items():
        gone = {j for i in range(len(w) - window + 1) if seen[tuple(w[i : i + window])] > 1 for j in range(i, i + window)}
        expected[d] = (len(w), len(gone), b" ".join(x for j, x in enumerate(w) if j not in gone).decode())
    got = substring_dedup.remove_repeated_words(spark.createDataFrame(rows, SCHEMA), window).collect()
    assert {r.doc_id: (r.n_words, r.n_removed, r.text) for r in got} == expected
    assert {(r.others.others, r.others.n_lines) for r in got} == {("x", 7)}


def test_quickly_packed_runs_come_back_whole():
    rng = random.Random(4)
    words = ["".join(rng.choices("abcdefgh", k=rng.randint(2, 8))) for _ in range(2000)]
    runs = list(substring_dedup.word_runs(1, " ".join(rng.choices(words, k=20_000)).encode(), 35, 5))
    table = pa.Table.from_arrays([pa.array(c, t) for c, t in zip(zip(*runs), anchored.RUNS.types)], schema=anchored.RUNS)
    packed = anchored.pack(table, anchored.QUICK)
    assert anchored.unpack(pa.chunked_array([[packed]])).equals(table)
    assert len(packed) < 1.2 * len(anchored.pack(table))


def test_odd_rows_keep_their_words(spark):
    text = " ".join(map(str, range(40)))
    docs = [(1, text), (1, text), (2, None), (3, ""), (4, "one  two")]
    left = substring_dedup.remove_repeated_words(spark.createDataFrame(docs, "doc_id BIGINT, text STRING"))
    got = sorted((r.doc_id, r.n_words, r.n_removed, r.text) for r in left.collect())
    assert got == [(1, 40, 40, ""), (1, 40, 40, ""), (2, 0, 0, ""), (3, 0, 0, ""), (4, 2, 0, "one two")]


@pytest.mark.parametrize("window", [9, 50])
def test_strings_of_earlier_documents(spark, rows, window):
    first = {}
    texts = {d: (t or "").encode() for d, t, *_ in rows}
    for d in sorted(texts):
        for i in range(len(texts[d]) - window + 1):
            first.setdefault(texts[d][i : i + window], d)
    expected = {}
    for d, t in texts.items():
        gone = bytearray(len(t))
        for i in range(len(t) - window + 1):
            if first[t[i : i + window]] < d:
                gone[i : i + window] = b"\1" * window
        spans = len([x for x in bytes(gone).split(b"\0") if x])
        expected[d] = (len(t), sum(gone), spans, bytes(c for c, g in zip(t, gone) if not g))
    got = suffix_dedup.remove_earlier_strings(spark.createDataFrame(rows, SCHEMA), window).collect()
    assert {r.doc_id: (r.n_bytes, r.n_removed, r.n_spans, bytes(r.kept)) for r in got} == expected


def test_lines_of_earlier_documents(spark, rows):
    holders = defaultdict(set)
    for d, t, *_ in rows:
        for line in (t or "").split("\n"):
            holders[_lower(line.strip(WHITE))].add(d)
    expected = {}
    for d, t, *_ in rows:
        lines = (t or "").split("\n")
        kept = [x for x in lines if len(k := _lower(x.strip(WHITE))) < 10 or min(holders[k]) == d]
        expected[d] = (len(lines), len(lines) - len(kept), hashlib.sha256("\n".join(kept).encode()).hexdigest())
    got = line_dedup.remove_repeated_lines(spark.createDataFrame(rows, SCHEMA)).withColumn("digest", F.sha2("text", 256))
    assert {r.doc_id: (r.n_lines, r.n_dropped, r.digest) for r in got.collect()} == expected


def test_empty_table(spark):
    none = spark.createDataFrame([], SCHEMA)
    for run in (
        simhash_dedup.near_duplicates, substring_dedup.remove_repeated_words,
        suffix_dedup.remove_earlier_strings, line_dedup.remove_repeated_lines, line_dedup.without_repeated_lines,
    ):
        assert run(none).count() == 0


def test_stages_keep_the_columns(spark):
    text = "one line of some length\nand one more"
    docs = spark.createDataFrame(
        [(1, text, 36, "x"), (2, text + " here", 41, None), (3, None, None, "y")],
        "doc_id BIGINT, text STRING, n_chars BIGINT, `odd <name>` STRING",
    )
    by_line = line_dedup.without_repeated_lines(docs)
    assert by_line.columns == docs.columns
    assert {tuple(r) for r in by_line.collect()} >= {(1, text, 36, "x"), (2, "and one more here", 17, None)}
    single = simhash_dedup.keep_one_per_group(docs)
    assert single.columns == docs.columns
    assert {(1, text, 36, "x"), (3, None, None, "y")} <= {tuple(r) for r in single.collect()}
    assert quality.passing(docs).columns == docs.columns


def test_index_entries_are_never_broadcast(spark, capsys):
    prints = spark.range(500).select((F.col("id") * 3).alias("fingerprint"))
    simhash_dedup.shared_entries(prints, 2).explain()
    assert "Broadcast" not in capsys.readouterr().out


def test_minimisers_are_placed_with_one_hash_of_the_text(monkeypatch):
    hashed = []

    class Counted(anchored.RangeHash):
        def __init__(self, data):
            hashed.append(len(data))
            super().__init__(data)

    for module in (anchored, suffix_dedup):
        monkeypatch.setattr(module, "RangeHash", Counted, raising=False)
    # Made-up text with repeats, so that some windows hold their minimiser twice.
    text = b"".join(bytes([97 + i * i % 7]) * (i % 5) for i in range(400)) + b"abcdefghijkl" * 20
    runs = list(suffix_dedup.byte_runs(1, text, 50, 10))
    assert hashed == [len(text)]
    assert [r[2] for r in runs] == [0, *(r[2] + r[3] for r in runs[:-1])] and runs[-1][2] + runs[-1][3] == len(text) - 49
    keys = {}
    for key, _, _, windows, run, place in runs:
        assert windows - 1 <= place <= 40
        assert keys.setdefault(run[place : place + 10], key) == key
