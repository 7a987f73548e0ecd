"""The dataset manifest against a plain recursive Merkle tree."""

import hashlib

from pyspark.sql import functions as F

from tessera.llm.manifest import checked_rows

DOCS = "doc_id BIGINT, source STRING, lang STRING, n_chars INT, text STRING, leaf INT, row STRING"


def _sha(*parts):
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def _field(value):
    return "-" if value is None else f"{len(str(value).encode())}:{value}"


def _levels(nodes):
    levels = [nodes]
    while len(levels[-1]) > 1:
        below = levels[-1]
        levels.append([_sha(*below[i : i + 16]) for i in range(0, len(below), 16)])
    return levels


def _climb(levels, at, digest, siblings):
    for nodes in levels[:-1]:
        start = at // 16 * 16
        run = nodes[start : start + 16]
        siblings += run[: at - start] + run[at - start + 1 :]
        digest, at = _sha(*run[: at - start], digest, *run[at - start + 1 :]), at // 16
    return digest


def _expected(rows, change):
    sources = {}
    for row in rows:
        sources.setdefault(row[1], []).append((row[0] is not None, row[0] or 0, _sha(*map(_field, row[:5])), _sha(*map(_field, change(row)[:5]))))
    names = sorted(sources, key=lambda s: (s is not None, (s or "").encode()))
    trees = {s: _levels([r[2] for r in sorted(sources[s])]) for s in names}
    top = _levels([trees[s][-1][0] for s in names])
    root = top[-1][0]
    for place, name in enumerate(names):
        for at, (known, doc, leaf, other) in enumerate(sorted(sources[name])):
            siblings = []
            folded = _climb(top, place, _climb(trees[name], at, other, siblings), siblings)
            yield (doc if known else None, leaf, trees[name][-1][0], root, _sha(*siblings), folded, folded == root)


def test_proofs_match_a_plain_tree(spark):
    sizes = {"big": 700, "full": 256, "": 17, "one": 1, None: 16, "é": 2}
    rows = []
    for source, size in sizes.items():
        for _ in range(size):
            i = len(rows)
            rows.append((i * 7 % 2003, source, "en" if i % 3 else None, i if i % 5 else None, f"Text {i}é" if i % 11 else None, 1, "x"))
    rows += [(5000 + i, f"s{i}", "en", 1, "", 1, "x") for i in range(20)]
    rows += [(None, "big", "en", 3, "Abc", 1, "x"), (None, "big", "en", 3, "Abc", 1, "x")]
    docs = spark.createDataFrame(rows, DOCS)
    changed = F.when(F.col("doc_id") % 4 == 0, F.upper("text")).otherwise(F.col("text"))
    got = checked_rows(docs, {"text": changed}).collect()

    def change(row):
        return row if row[4] is None or row[0] is None or row[0] % 4 else (*row[:4], row[4].upper())

    key = lambda r: (r[0] is not None, r[0] or 0, r[1], r[2], r[4])
    assert sorted(map(tuple, got), key=key) == sorted(_expected(rows, change), key=key)


def test_small_tables(spark):
    docs = spark.createDataFrame([(1, None, None, None, None, 1, "x")], DOCS)
    row = checked_rows(docs, {}).first()
    assert row.leaf == row.subroot == row.root == row.folded_root == _sha("1:1", "-", "-", "-", "-")
    assert row.verified and row.proof_sha256 == _sha()
    assert checked_rows(docs.limit(0), {}).count() == 0
