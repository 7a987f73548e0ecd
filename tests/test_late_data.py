"""Late and repeated input: months that come late, timestamps in any ISO form, hot keys, shared search folders."""

import datetime as dt

from tessera.operators import co_rated_pairs, pair_moments, rating_moments
from tessera.plans import clickstream, graph
from tessera.sources import read_json

RATING = "user_id BIGINT, movie_id BIGINT, rating INT, rated_at BIGINT"


def _rows(df):
    return sorted(tuple(r) for r in df.collect())


def test_json_timestamps_with_and_without_fractions(spark, tmp_path):
    path = tmp_path / "events.json"
    path.write_text(
        '{"event_id": 1, "received_at": "2024-02-01T10:00:00Z"}\n{"event_id": 1, "received_at": "2024-02-01T10:00:00.250000Z"}\n'
    )
    raw = read_json(spark, str(path), clickstream.EVENTS_SCHEMA)
    assert raw.where("received_at IS NULL").count() == 0
    first = clickstream.first_deliveries(raw).selectExpr("unix_micros(received_at) AS t").collect()
    assert [r.t for r in first] == [int(dt.datetime(2024, 2, 1, 10, tzinfo=dt.timezone.utc).timestamp()) * 10**6]


def test_every_hot_user_is_split(spark):
    rows = [(u, m, 1 + (u + m) % 5) for u in range(40) for m in range(12)] + [(0, 3, 2), (0, 3, 2), (1, 4, None)]
    r = spark.createDataFrame(rows, "user_id BIGINT, movie_id BIGINT, rating INT")
    plain = pair_moments(co_rated_pairs(r))
    assert _rows(rating_moments(r, hot_rows=2)) == _rows(plain)


def test_searches_share_a_folder_but_not_their_rounds(spark, tables, tmp_path):
    folder, write = tables
    write("adjacency_lines", [("1 2",), ("2 3",), ("3 4",), ("9 3",)], "value STRING")
    work = str(tmp_path / "search")
    assert _rows(graph.bfs_distances(spark, folder, 1, work=work)) == [(1, 0), (2, 1), (3, 2), (4, 3)]
    assert _rows(graph.bfs_distances(spark, folder, 9, work=work)) == [(3, 1), (4, 2), (9, 0)]
    assert _rows(graph.bfs_distances(spark, folder, 1, max_depth=1, work=work)) == [(1, 0), (2, 1)]
