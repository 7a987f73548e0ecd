"""Network measures against brute force, on sample tables and on small networks with hubs, ties and dead ends."""

import os
import random

import numpy as np
import pytest
from conftest import assert_same_rows

from tessera.plans import common_neighbours, network
from tessera.plans.graph import edges_from_lines

JOBS = [
    (network.vertex_clustering, network.VERTEX_CLUSTERING_SQL),
    (network.separation_path, network.SEPARATION_PATH_SQL),
    (network.vertex_link_suggestions, network.VERTEX_LINK_SUGGESTIONS_SQL),
]


def _random_lines(seed):
    """A network with a hub that lists everyone, repeated and one-way links, self-links and lone vertices."""
    rng = random.Random(seed)
    lines = [f"1 {' '.join(map(str, range(2, 60)))}", "70", "71 71", "72 73 73", "", " 74  5\t6 ", "1030 4"]
    return lines + [f"{rng.randint(2, 59)} {rng.randint(2, 59)} {rng.randint(2, 59)}" for _ in range(150)] + ["58 1030", "9 1030"]


@pytest.mark.parametrize("job,sql", JOBS, ids=[j[0].__name__ for j in JOBS])
def test_small_network(spark, tables, job, sql):
    folder, write = tables
    write("adjacency_lines", [(line,) for line in _random_lines(1)], "value STRING")
    write("vertex_names", [(1, "HUB"), (1030, 'THE "END"')], "vertex_id BIGINT, name STRING")
    assert_same_rows(job(spark, folder), folder, sql)


@pytest.mark.parametrize("job,sql", JOBS, ids=[j[0].__name__ for j in JOBS])
def test_sample_network(spark, data_dir, job, sql):
    folder = os.path.join(data_dir, "sf0.01")
    assert_same_rows(job(spark, folder), folder, sql)


def _solved(lines):
    """The values by a dense linear solve."""
    tokens = [[int(t) for t in line.split()] for line in lines if line.split()]
    ids = sorted({t for line in tokens for t in line})
    n, at = len(ids), {v: i for i, v in enumerate(ids)}
    flow = np.zeros((n, n))
    for first, *others in tokens:
        for other in others:
            flow[at[other], at[first]] += 1
    out = flow.sum(0)
    flow[:, out == 0], out[out == 0] = 1, n
    return dict(zip(ids, np.linalg.solve(np.eye(n) - 0.85 * flow / out, np.full(n, 0.15 / n))))


NETWORKS = {
    "hub and lone vertices": _random_lines(2),
    "one-way ring": [f"{i} {(i + 1) % 40}" for i in range(40)],
    "long way into a dead end": [f"{i} {i + 1}" for i in range(30)] + [f"{i} 0" for i in range(31, 60)],
    "no links": ["5", "6"],
}


@pytest.mark.parametrize("lines", NETWORKS.values(), ids=NETWORKS)
def test_importance_is_within_a_thousandth(spark, tmp_path, lines):
    edges = edges_from_lines(spark.createDataFrame([(line,) for line in lines], "value STRING"))
    got = {r.vertex_id: r.importance for r in network.importance(edges, str(tmp_path / "work")).collect()}
    expected = _solved(lines)
    assert got.keys() == expected.keys()
    assert max(abs(got[v] / expected[v] - 1) for v in got) < 1e-3
    assert abs(sum(got.values()) - 1) < 1e-3


def test_importance_of_nothing(spark, tmp_path):
    edges = spark.createDataFrame([], "src BIGINT, dst BIGINT")
    assert network.importance(edges, str(tmp_path / "work")).count() == 0


def _path(spark, folder, source, target, **options):
    return [r.vertex_id for r in network.separation_path(spark, folder, source, target, **options).collect()]


def test_path_choices(spark, tables):
    folder, write = tables
    # Two ways of equal length from 1 to 9; the one by 3 is smaller at the first step, though it goes on by 8.
    lines = ["1 4 3 3", "3 8 1", "4 2", "8 9", "2 9", "9 10", "20 21", *(f"{i} {i + 1}" for i in range(30, 42))]
    write("adjacency_lines", [(line,) for line in lines], "value STRING")
    write("vertex_names", [(1, "ONE"), (9, "NINE")], "vertex_id BIGINT, name STRING")
    assert _path(spark, folder, 1, 9) == [1, 3, 8, 9]
    assert _path(spark, folder, 9, 1) == []
    assert _path(spark, folder, 1, 1) == [1]
    assert _path(spark, folder, 30, 40) == list(range(30, 41))
    assert _path(spark, folder, 30, 41) == []
    assert [tuple(r) for r in network.separation_path(spark, folder, 8, 10).collect()] == [(0, 8, None), (1, 9, "NINE"), (2, 10, None)]


def test_importance_rounds_do_not_broadcast(spark, capsys):
    links = spark.createDataFrame([(1, 2, 1), (2, 1, 2)], "src BIGINT, dst BIGINT, n BIGINT")
    state = spark.createDataFrame([(1, 1, 1.0, 1.0), (2, 2, 1.0, 1.0)], "vertex_id BIGINT, leaves BIGINT, value DOUBLE, before DOUBLE")
    network.passed_on(links, state, 0.85).explain()
    assert "Broadcast" not in capsys.readouterr().out


def test_hub_neighbours_are_not_shuffled_as_pairs(spark, tmp_path, capsys):
    # 4,000 vertices around one hub make eight million pairs.
    edges = spark.range(2, 4002).selectExpr("1L AS src", "id AS dst")
    found = network.link_suggestions(edges, str(tmp_path / "work"))
    found.explain()
    assert "hashpartitioning(a#" not in capsys.readouterr().out
    best = {}
    for r in found.collect():
        best.setdefault(r.vertex_id, []).append(r.suggested_id)
    assert best == {v: [w for w in range(2, 13) if w != v][:10] for v in range(2, 4002)}
    around = edges.selectExpr("inline(array(struct(src AS vertex_id, dst AS neighbour), struct(dst AS vertex_id, src AS neighbour)))")
    sent = common_neighbours.lists_by_block(around, 1).selectExpr("sum(size(members) + size(others))").first()[0]
    assert sent <= 8000 * (common_neighbours.BLOCKS + 1)


@pytest.mark.parametrize("small", [{}, {"TASK_NEIGHBOURS": 20}, {"STEP": 50}, {"TASK_NEIGHBOURS": 50, "STEP": 1}])
def test_common_neighbours_in_parts(spark, monkeypatch, small):
    for name, value in small.items():
        monkeypatch.setattr(common_neighbours, name, value)
    rng = random.Random(5)
    links = {(a, b) for a, b in ((rng.choice([-1, 2, 3, rng.randint(4, 90)]), rng.randint(4, 90)) for _ in range(400)) if a != b}
    around = {(a, b) for a, b in links} | {(b, a) for a, b in links}
    near = {v: {b for a, b in around if a == v} for v, _ in around}
    expected = {}
    for v in near:
        shared = sorted((-len(near[v] & near[w]), w) for w in near if w != v and w not in near[v] and near[v] & near[w])
        expected.update({(v, i): (w, -n) for i, (n, w) in enumerate(shared[:4], 1)})
    table = spark.createDataFrame(sorted(around), "vertex_id BIGINT, neighbour BIGINT")
    rows = common_neighbours.most_common_neighbours(table, 4).collect()
    assert {(r.vertex_id, r["rank"]): (r.suggested_id, r.n_shared) for r in rows} == expected and len(rows) == len(expected)
