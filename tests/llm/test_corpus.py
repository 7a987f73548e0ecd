"""Quality, decontamination, packing, licences, URLs and secrets on small invented rows."""

import os
import random
import zlib
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import Observation
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from tessera.llm import decontamination, license_scan, packing, quality, secret_scan, url_filter

DOCS = "doc_id BIGINT, text STRING, lang STRING, source STRING, kept_id INT"


def _text(rng, n):
    return " ".join("".join(rng.choices("abcdefgh", k=rng.randint(3, 7))) for _ in range(n))


def test_quality_limits_follow_the_group(spark):
    rng = random.Random(2)
    rows = [(i, _text(rng, 60), "en", f"s{i % 2}", 1) for i in range(60)]
    rows += [(100, " | ".join(_text(rng, 60).split()), "en", "s0", 1), (101, "so " * 40, "en", "s1", 1)]
    rows += [(102, None, None, None, 1), (103, "", "en", None, 1), (104, _text(rng, 50), None, "new", 1)]
    docs = spark.createDataFrame(rows, DOCS)
    got = {r.doc_id: r.kept for r in quality.judge(docs).collect()}
    assert {d for d, kept in got.items() if not kept} == {100, 101, 102, 103}
    assert quality.passing(docs).columns == docs.columns
    assert quality.judge(docs.limit(0)).count() == 0


def test_quality_fences_are_as_wide_as_the_group(spark):
    rng = random.Random(5)

    def words(length, n=60):
        return " ".join("".join(rng.choices("abcdefgh", k=length + i % 2)) for i in range(n))

    rows = [(i, words(5), "even", "s", 1) for i in range(250)]
    rows += [(1000 + i, words(3 + i % 5), "mixed", "s", 1) for i in range(250)]
    rows += [(5000, words(7), "even", "s", 1), (5001, words(7), "mixed", "s", 1)]
    got = {r.doc_id: r.kept for r in quality.judge(spark.createDataFrame(rows, DOCS)).collect()}
    assert {d for d, kept in got.items() if not kept} == {5000}


def test_texts_of_few_different_lines_fail(spark):
    rng = random.Random(5)
    lines = [_text(rng, 6) for _ in range(40)]
    rows = [(i, "\n".join(_text(rng, 6) for _ in range(20)), "en", "s", 1) for i in range(60)]
    rows += [(100, "\n".join(rng.choices(lines, k=100)), "en", "s", 1), (101, "\n".join([*lines[:3], lines[0]]), "en", "s", 1)]
    got = {r.doc_id: (r.base_failed, r.kept) for r in quality.judge(spark.createDataFrame(rows, DOCS)).collect()}
    assert got.pop(100) == (False, False)
    assert set(got.values()) == {(False, True)}


def test_benchmark_items_are_found_with_small_edits(spark):
    rng = random.Random(3)
    items = [(i, _text(rng, n)) for i, n in enumerate((15, 30, 59, 4))] + [(9, None), (8, "")]
    changed = items[2][1].split()
    changed[-1] = "other"
    rows = [(1, _text(rng, 40) + " " + items[0][1].upper() + ". " + _text(rng, 9)), (2, items[1][1]), (3, " ".join(changed))]
    rows += [(4, _text(rng, 200)), (5, None), (6, ""), (7, " ".join(items[1][1].split()[:12]))]
    docs = spark.createDataFrame(rows, "doc_id BIGINT, text STRING")
    bench = spark.createDataFrame(items, "item_id BIGINT, text STRING")
    found = {(r.doc_id, r.item_id): r.similarity for r in decontamination.contaminated(docs, bench).collect()}
    assert set(found) == {(1, 0), (2, 1), (3, 2)} and found[1, 0] == 1 and 0.8 <= found[3, 2] < 1
    assert {r.doc_id for r in decontamination.uncontaminated(docs, bench).collect()} == {4, 5, 6, 7}
    assert decontamination.contaminated(docs, bench.limit(0)).count() == 0


def test_benchmark_items_are_found_with_parts_in_another_order(spark):
    rng = random.Random(8)
    words = _text(rng, 60).split()
    swapped, moved = words[30:] + words[:30], words[10:] + words[:10]
    rows = [(i, " ".join([_text(rng, 83), *w, _text(rng, 71)])) for i, w in enumerate((swapped, moved))]
    docs = spark.createDataFrame(rows, "doc_id BIGINT, text STRING")
    bench = spark.createDataFrame([(1, " ".join(words))], "item_id BIGINT, text STRING")
    got = {r.doc_id: (r.start, r.size) for r in decontamination.contaminated(docs, bench).collect()}
    assert got == {0: (83, 60), 1: (83, 60)}


def test_phrases_shared_by_many_items_open_no_windows(spark):
    rng = random.Random(9)
    phrase = "which of the following is true"
    items = [f"{phrase} {_text(rng, 30 + i)}" for i in range(40)]
    texts = [f"{_text(rng, 90)} {phrase} {_text(rng, 90)}" for _ in range(20)] + [f"{_text(rng, 50)} {items[7]} {_text(rng, 50)}"]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id BIGINT, text STRING")
    bench = spark.createDataFrame(list(enumerate(items)), "item_id BIGINT, text STRING")
    ranges = decontamination.window_ranges(docs, decontamination.benchmark_items(bench))
    assert {(r.doc_id, r["size"]) for r in ranges.collect()} == {(20, 43)}
    assert [(r.doc_id, r.item_id, r.start) for r in decontamination.contaminated(docs, bench).collect()] == [(20, 7, 50)]


def test_repeated_shingles_count_as_often_as_both_sides_have_them(spark):
    rows = [([1, 2, 3], [2, 3, 4]), ([1, 1, 1, 2], [1, 1, 3]), ([5, 5], [5, 6]), ([7, 7, 8, 8, 8], [8, 8, 7, 7, 7]), ([1], [2]), ([], [1])]
    got = spark.createDataFrame(rows, "x ARRAY<BIGINT>, y ARRAY<BIGINT>").select("x", "y", decontamination.shared_hashes("x", "y").alias("n"))
    assert {(*r.x, None, *r.y): r.n for r in got.collect()} == {(*x, None, *y): (Counter(x) & Counter(y)).total() for x, y in rows}


def test_windows_and_items_are_compared_once_without_a_shuffle(spark):
    """Pairs that are near in several blocks come once, and windows with their hashes stay where they are."""
    hashes = list(range(100, 109))
    items = spark.createDataFrame([(1, 13, hashes, 0)], "item_id BIGINT, size INT, hashes ARRAY<BIGINT>, fingerprint BIGINT")
    prints = {1: 0, 2: 0b111, 3: -1, 4: 0b111 << 61, 5: sum(0b111 << 8 * b for b in range(7)), 6: sum(0b111 << 8 * b for b in range(8))}
    windows = spark.createDataFrame(
        [(d, 0, 13, hashes, p - (1 << 64) if p >= 1 << 63 else p) for d, p in prints.items()] + [(7, 0, 13, list(range(104, 113)), 0)],
        "doc_id BIGINT, start INT, size INT, hashes ARRAY<BIGINT>, fingerprint BIGINT",
    )
    found = decontamination.similar_windows(windows, F.broadcast(items), 0.8)
    assert sorted((r.doc_id, r.distance, r.similarity) for r in found.collect()) == [(1, 0, 1.0), (2, 3, 1.0), (4, 3, 1.0), (5, 21, 1.0)]
    assert "Exchange hashpartitioning" not in found._jdf.queryExecution().executedPlan().toString()


def test_odd_rows_hold_no_benchmark_items_of_their_own(spark):
    words = _text(random.Random(8), 30)
    docs = spark.createDataFrame([(1, words), (1, words), (2, None), (3, ""), (4, "a b")], "doc_id BIGINT, text STRING")
    bench = spark.createDataFrame([(1, words), (1, words), (2, None), (3, "a b")], "item_id BIGINT, text STRING")
    found = decontamination.contaminated(docs, bench).collect()
    assert [(r.doc_id, r.item_id, r.start, r.size, r.distance, r.similarity) for r in found] == [(1, 1, 0, 30, 0, 1.0)]


def test_encoder_gives_the_ids_of_the_file():
    path = os.path.join(os.environ["TOKENIZER_DIR"], packing.TOKENIZER)
    source, encode, rng = Tokenizer.from_file(path), packing.encoder(path), random.Random(3)
    # Invented texts of odd characters.
    parts = [*map(chr, range(0x180)), *["  ", " \n", "'ll", "<|endoftext|>", " the", "12", "\u3000", "\u4e2d", "\u00b2", "\U0001f600"] * 9]
    texts = ["".join(rng.choices(parts, k=rng.randrange(30))) for _ in range(3000)]
    for text in [*texts, "a" * 100_000, " " * 2_000_000 + "a"]:
        assert encode(text).tolist() == source.encode(text, add_special_tokens=False).ids


def test_packing_round_trip(spark):
    rng = random.Random(4)
    rows = [(i, _text(rng, rng.randint(0, 60)) + rng.choice(["", " ", "\n\n x", "  é"])) for i in range(80)] + [(99, None), (98, "")]
    docs = spark.createDataFrame(rows, "doc_id BIGINT, text STRING")
    got = packing.packed_documents(docs, capacity=64, with_ids=True).collect()
    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], packing.TOKENIZER))
    for doc_id, text in rows:
        pieces = sorted((r.piece, r) for r in got if r.doc_id == doc_id)
        assert [t for _, r in pieces for t in r.ids] == [*tokenizer.encode(text or "", add_special_tokens=False).ids, 0]
        assert all(r.length == 64 for _, r in pieces[1:])
        assert all(zlib.crc32(np.array(r.ids, "<u4").tobytes()) == r.ids_crc32 for _, r in pieces)
    filled = {}
    for r in sorted(got, key=lambda r: (r.sequence_id, r.offset)):
        assert r.offset == filled.get(r.sequence_id, 0)
        filled[r.sequence_id] = r.offset + r.length
    assert max(filled.values()) <= 64 and len(filled) <= -(-sum(filled.values()) // 64) + 3
    assert packing.packed_documents(docs.limit(0)).count() == 0


def test_licenses(spark):
    rows = [
        (1, "Licensed under the Apache License, Version 2.0."), (2, "mit license MIT-License"), (3, "permit license"),
        (4, None), (5, "Licensed under CC BY-NC 4.0."), (6, "the GNU general public licenses"),
    ]
    got = {r.doc_id: tuple(r)[1:7] for r in license_scan.scan_licenses(spark.createDataFrame(rows, "doc_id BIGINT, text STRING")).collect()}
    assert got == {
        1: (8, 1, 3, 3, "apache", "apache,apache-2.0"), 2: (4, 2, 0, 2, "mit", "mit"), 3: (2, 0, None, None, "", ""),
        4: (0, 0, None, None, "", ""), 5: (7, 0, None, None, "", "cc-by-nc-4.0"), 6: (5, 0, None, None, "", ""),
    }


def test_url_rules_and_templates(spark):
    urls = ["http://A.Example.net/en/1", "https://x.net/", "https://x.net", None, "no url", "http://y.org/fr/a?b://c", "http://net/q"]
    urls += [f"http://shop.test/spam/{i}" for i in range(30)] + [f"http://shop.test/good/{i}" for i in range(30)]
    pages = spark.createDataFrame(list(enumerate(urls)), "page_id BIGINT, url STRING")
    marks = [(i, int(i < 37)) for i in range(7, 67, 2)]
    got = {r.page_id: (r.host, r.path, r.rule, r.verdict) for r in url_filter.judge_urls(pages, spark.createDataFrame(marks, "page_id BIGINT, bad INT")).collect()}
    assert got[0] == ("a.example.net", "/en/1", "example.net/en/", "allow")
    assert got[1] == ("x.net", "/", "net/", "block") and got[2][:3] == ("x.net", "", None)
    assert got[3][:3] == got[4][:3] == ("", "", None)
    assert got[5] == ("y.org", "/fr/a", "org/fr/", "allow") and got[6][2:] == ("net/", "block")
    assert {got[i][3] for i in range(7, 37)} == {"block"} and {got[i][3] for i in range(37, 67)} == {"allow"}


def test_url_templates_tell_deep_and_crowded_sections_apart(spark):
    bad = [f"http://deep.test/a/b/c/spam/{i}" for i in range(30)] + [f"http://wide.test/spam/{i}" for i in range(60)]
    good = [f"http://deep.test/a/b/c/good/{i}" for i in range(30)] + [f"http://wide.test/page{i}/x" for i in range(60)]
    pages = spark.createDataFrame(list(enumerate(bad + good)), "page_id BIGINT, url STRING")
    marks = spark.createDataFrame([(i, int(i < 90)) for i in range(0, 180, 2)], "page_id BIGINT, bad INT")
    got = {r.page_id: r.verdict for r in url_filter.judge_urls(pages, marks).collect()}
    assert got == {i: "block" if i < 90 else "allow" for i in range(180)}


def test_secrets_on_held_out_findings(spark):
    # Keys, tokens and order numbers are made up for this test.
    rng = random.Random(6)
    rows = []
    for i in range(300):
        key = "".join(rng.choices("0123456789abcdef", k=32))
        rows.append((i, f"so token = {key} then" if i % 2 else f"see order {rng.randrange(10**17, 10**18)} then"))
    docs = spark.createDataFrame([*rows, (999, None), (998, "")], "doc_id BIGINT, text STRING")
    found = secret_scan.candidates(docs, secret_scan.frequent_words(docs))
    model = secret_scan.train(found.where("doc_id < 200").withColumn("secret", F.col("doc_id") % 2))
    held_out = secret_scan.judge(found.where("doc_id >= 200"), model).collect()
    right = sum(r.secret == bool(r.doc_id % 2) for r in held_out)
    assert len(held_out) == 100 and right >= 95


def test_secret_scan_with_few_or_no_labels(spark):
    # The tokens are made up for this test.
    docs = spark.createDataFrame([(1, "token = abcd1234abcd"), (2, "key: zz11zz11zz11"), (3, None)], "doc_id BIGINT, text STRING")
    # An observed query before leaves a listener in the session, which must not get into the model.
    seen = Observation()
    docs.observe(seen, F.count(F.lit(1)).alias("n")).collect()
    labels = {"none": F.lit(None).cast("int"), "one kind": F.lit(0), "both": (F.col("doc_id") == 1).cast("int")}
    got = {name: {r.doc_id: r.secret for r in secret_scan.scan(docs, label).collect()} for name, label in labels.items()}
    assert got == {"none": {1: True, 2: True}, "one kind": {1: False, 2: False}, "both": got["both"]}
    assert got["both"].keys() == {1, 2}
    assert secret_scan.scan(docs.limit(0), F.lit(1)).count() == 0


def test_short_and_odd_secrets_are_candidates():
    # All keys are made up for this test.
    cases = {
        'password = "k3yk3yk3yk3y"': "k3yk3yk3yk3y", "secret: ab!$%&cd": "ab!$%&cd", "so 'k!y$k%y&' then": "k!y$k%y&",
        "key QwErTyUiOpAsDfGhJk end": "QwErTyUiOpAsDfGhJk", '{"token": "four made up words"}': "four made up words",
        "token=0123456789abcdef": "0123456789abcdef", "schlüssel=größe!größe": "größe!größe",
    }
    for text, key in cases.items():
        data = text.encode()
        assert [data[a:b].decode() for a, b in secret_scan.spans(data)] == [key]


@pytest.mark.parametrize("capacity", [1, 7, 2048])
def test_plan_holds_every_piece_once(capacity):
    counts = np.random.default_rng(1).integers(0, 50, capacity + 1)
    counts[0] = 0
    held = np.zeros_like(counts)
    for lengths, n in packing.plan(counts, capacity):
        assert sum(lengths) <= capacity
        np.add.at(held, lengths, n)
    assert (held == counts).all()


@pytest.mark.parametrize("hot, others", [({1: 1000}, {}), ({100: 100_000}, {}), ({100: 100_000}, {1500: 10_000})])
def test_many_short_pieces_share_sequences(hot, others):
    counts = np.zeros(2049, np.int64)
    for length, n in (hot | others).items():
        counts[length] = n
    least = -(-int(counts @ np.arange(2049)) // 2048)
    assert sum(n for _, n in packing.plan(counts, 2048)) <= 1.03 * least
