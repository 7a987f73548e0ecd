"""The conversation trie and list ranking against plain Python.  All conversations are made up."""

import hashlib
import random
import zlib
from collections import defaultdict

from tessera.llm.list_ranking import sums_before
from tessera.llm.prefix_trie import ordered_turns, prefix_nodes, remixed

TURNS = "conv_id BIGINT, turn BIGINT, role STRING, text STRING, depth INT"


def _expected(rows):
    own = defaultdict(list)
    for conv, turn, role, text, _ in rows:
        if conv is not None:
            own[conv].append((turn is not None, turn or 0, role or "", text or ""))
    own = {c: [t[2:] for t in sorted(turns)] for c, turns in own.items()}
    lead = {c: zlib.crc32(str(c).encode()) % 9 for c in own}
    mixed = {c: own.get(c - c % 5, [])[: lead[c]] + own[c][lead[c] :] for c in own}
    members, children = defaultdict(list), defaultdict(int)
    leaves, saved = defaultdict(int), defaultdict(int)
    for conv, turns in mixed.items():
        for depth in range(len(turns) + 1):
            members[tuple(turns[:depth])].append(conv)
    for node in members:
        if node:
            children[node[:-1]] += 1
    for node in sorted(members, key=len, reverse=True):
        leaves[node] += not children[node]
        if node:
            saved[node] += (len(members[node]) - 1) * len(node[-1][1].encode())
            leaves[node[:-1]] += leaves[node]
            saved[node[:-1]] += saved[node]
    for node, convs in members.items():
        ends = ",".join(str(c) for c in sorted(convs) if len(mixed[c]) == len(node))
        parent = min(members[node[:-1]]) if node else None
        digest = hashlib.sha256(ends.encode()).hexdigest()
        yield min(convs), len(node), parent, len(convs), children[node], leaves[node], saved[node], digest


def _nodes(spark, rows, path, **options):
    turns, convs = remixed(*ordered_turns(spark.createDataFrame(rows, TURNS), path), f"{path}/plan")
    return prefix_nodes(turns, convs, path, **options)


def test_trie_matches_plain_python(spark, tmp_path):
    rng = random.Random(4)
    rows = []
    for conv in range(120):
        if conv % 35 == 0 and conv:
            continue
        for turn in range(rng.randint(1, 12)):
            rows.append((conv, turn, "user", f"é{rng.choice('aab')}" if turn < 3 else rng.choice("abc") * turn, 1))
    rows += [(200 + i, t, "user", f"same {t}", 1) for i in range(60) for t in range(10)]
    rows += [(7, 2, None, None, 1), (7, None, "user", "z", 1), (8, 1, "user", "a", 1), (8, 1, "user", "a", 1), (None, 1, "a", "b", 1)]
    # One conversation longer than a chunk, with empty turns among the others.
    rows += [(300, t, "user", "long" * (t % 3), 1) for t in range(5000)]
    got = _nodes(spark, rows, str(tmp_path / "trie"), short_tour=3000).collect()
    assert sorted(map(tuple, got), key=lambda r: r[:2]) == sorted(_expected(rows), key=lambda r: r[:2])


def test_no_conversations(spark, tmp_path):
    assert _nodes(spark, [], str(tmp_path / "none")).count() == 0


def test_sums_along_a_scattered_list(spark, tmp_path):
    ids = list(range(400))
    random.Random(1).shuffle(ids)
    items = [(a, b, a % 7, 1) for a, b in zip(ids, [*ids[1:], -1])]
    table = spark.createDataFrame(items, "id BIGINT, next BIGINT, weight BIGINT, steps BIGINT")
    got = {r.id: (r.weight, r.steps) for r in sums_before(table, ["weight", "steps"], str(tmp_path / "list"), short=30).collect()}
    assert got == {a: (sum(b % 7 for b in ids[:at]), at) for at, a in enumerate(ids)}
