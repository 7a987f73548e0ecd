"""Hand-sized inputs that pin each semantic decision of the jobs."""

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from tessera.functions import ascii_tokens, hour_bucket, parse_dmy_time, reformat_time
from tessera.operators import co_rated_pairs, extremes, mean_by, salted_join
from tessera.plans import clickstream, graph, spend, text
from tessera.sources import  split_valid, write_lines

RATINGS = "user_id BIGINT, movie_id BIGINT, rating INT, rated_at BIGINT"


def test_mean_is_a_true_mean_under_any_partitioning(spark):
    df = spark.createDataFrame([(30, 10), (30, 20), (30, 60)], "age BIGINT, friends BIGINT")
    for parts in (1, 3):
        row = mean_by(df.repartition(parts), "age", "friends").first()
        assert row.mean == 30.0


def test_repeated_rating_multiplies_pairs(spark):
    r = spark.createDataFrame([(1, 1, 3), (1, 1, 3), (1, 2, 4)], "user_id BIGINT, movie_id BIGINT, rating INT")
    assert co_rated_pairs(r).count() == 2


def test_salted_join_equals_plain_join(spark):
    rows = [(u % 3, i, (i * 7 + u) % 5 + 1) for u in range(30) for i in range(40)]
    r = spark.createDataFrame(rows, "user_id BIGINT, movie_id BIGINT, rating INT")
    salted = co_rated_pairs(r, hot_rows=10).collect()
    a = r.select("user_id", F.col("movie_id").alias("item1"), F.col("rating").alias("rating1"))
    b = r.select("user_id", F.col("movie_id").alias("item2"), F.col("rating").alias("rating2"))
    plain = a.join(b, "user_id").where("item1 < item2").select("user_id", "item1", "item2", "rating1", "rating2")
    assert sorted(salted) == sorted(plain.collect())
    x = spark.createDataFrame([(0, 1)], "user_id BIGINT, m BIGINT")
    assert salted_join(r, x, "user_id", hot_rows=5).count() == r.where("user_id = 0").count()


def test_station_range_missing_kind_is_null(spark):
    from tessera.operators import kind_range

    df = spark.createDataFrame([("s", "TMIN", 9.0), ("s", "TMIN", 10.0)], "station_id STRING, measure_type STRING, reading FLOAT")
    row = kind_range(df, "station_id", "measure_type", "reading").first()
    assert row.min_reading == 9.0 and row.max_reading is None


def test_ascii_words_drop_empty_unless_asked(spark):
    df = spark.createDataFrame([("Hi, hi!",)], "value STRING")
    assert dict(text.ascii_word_counts(df).collect()) == {"hi": 2}
    assert dict(text.ascii_word_counts(df, keep_empty=True).collect()) == {"hi": 2, "": 1}
    split_first = spark.createDataFrame([("Üiix",)], "value STRING").select(F.explode(ascii_tokens("value")))
    assert [r[0] for r in split_first.collect()] == ["iix"]


def test_unicode_words_keep_distinct_words_with_equal_labels(spark, tables):
    folder, write = tables
    write("book_lines", [("Café caf x1 é",)], "value STRING")
    got = {tuple(r) for r in text.word_count_alpha(spark, folder).collect()}
    assert got == {("café", "caf", 1), ("caf", "caf", 1)}


def test_hour_buckets_on_both_clocks(spark):
    df = spark.createDataFrame([("02/01/2024 03:00:00",), ("02/01/2024 15:00:00",)], "t STRING")
    t = parse_dmy_time("t")
    assert {r[0] for r in df.select(hour_bucket(t)).collect()} == {"2024/01/02 03", "2024/01/02 15"}
    assert {r[0] for r in df.select(hour_bucket(t, clock=12)).collect()} == {"2024/01/02 03"}


def test_event_time_ignores_session_zone(spark):
    old = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        df = spark.createDataFrame([("10/03/2024 02:30:00",), ("junk",), ("31/02/2024 10:00:00",)], "t STRING")
        got = [r[0] for r in df.select(reformat_time("t")).collect()]
    finally:
        spark.conf.set("spark.sql.session.timeZone", old)
    assert got == ["2024/03/10 02:30:00", None, None]


def _events(spark, rows):
    return spark.createDataFrame(rows, clickstream.EVENTS_SCHEMA)


def test_url_parts_and_domain(spark):
    at = dt.datetime(2024, 1, 1)
    ev = _events(
        spark,
        [(1, "click", (1,), "01/01/2024 00:00:00", "www.example.com/find/tiler?p=2", at), (2, "click", (1,), "01/01/2024 00:00:00", "example.com", at)],
    )
    n = clickstream.normalize(ev, keep_time=True)
    act = {r.section: r for r in clickstream.hourly_activity(n).collect()}
    assert act["find"].domain == "example.com"
    assert act[None].domain is None
    terms = {r.event_id: r.term for r in n.collect()}
    assert terms == {1: "tiler?p=2", 2: None}


def test_top_search_counts_identified_users(spark):
    at = dt.datetime(2024, 1, 1)
    rows = [(i, "search", (7,), "01/01/2024 00:00:00", "https://x.example.com/find/a", at) for i in range(2)]
    rows += [(10 + i, "search", None, "01/01/2024 00:00:00", "https://x.example.com/find/b", at) for i in range(3)]
    n = clickstream.normalize(_events(spark, rows), keep_time=True)
    (top,) = clickstream.top_search(clickstream.search_term_counts(n)).collect()
    assert (top.term, top.search_frequency) == ("a", 2)


def test_sessions_gap_rule_and_chunks(spark):
    base = dt.datetime(2024, 1, 1, 0, 50)
    offsets = [0, 30 * 60, 60 * 60 + 1, 61 * 60 + 1, 3 * 3600]
    rows = [(1, base + dt.timedelta(seconds=s)) for s in offsets] + [(2, base)]
    ev = spark.createDataFrame(rows, "user_id BIGINT, event_time TIMESTAMP_NTZ")
    got = sorted((r.user_id, r.session_start, r.n_events) for r in clickstream.sessions(ev, chunk_seconds=600).collect())
    assert got == [
        (1, base, 2),
        (1, base + dt.timedelta(seconds=3601), 2),
        (1, base + dt.timedelta(hours=3), 1),
        (2, base, 1),
    ]


def test_degree_counts_real_neighbours(spark, tables):
    folder, write = tables
    write("adjacency_lines", [("1 2 3 ",), ("1 3",), ("4",), ("   ",)], "value STRING")
    assert dict(graph.vertex_degree(spark, folder).collect()) == {1: 3, 4: 0}


@pytest.fixture
def diamond(tables):
    folder, write = tables
    write("adjacency_lines", [("1 2 3",), ("2 4",), ("3 4",), ("4 5",), ("5",)], "value STRING")
    return folder


@pytest.mark.parametrize("src,dst,expected", [(1, 4, (2, 2)), (1, 5, (3, 1)), (5, 1, (None, 0)), (1, 1, (0, 0))])
def test_separation(spark, diamond, src, dst, expected):
    (row,) = graph.degrees_of_separation(spark, diamond, src, dst).collect()
    assert (row.distance, row.hits) == expected


def test_search_stops_after_ten_rounds_and_resumes(spark, tables, tmp_path):
    folder, write = tables
    write("adjacency_lines", [(f"{i} {i + 1}",) for i in range(11)], "value STRING")
    full = dict(graph.bfs_distances(spark, folder, source=0).collect())
    assert 10 in full and 11 not in full
    work = str(tmp_path / "search")
    partial = dict(graph.bfs_distances(spark, folder, source=0, max_depth=4, work=work).collect())
    assert max(partial.values()) == 4
    resumed = dict(graph.bfs_distances(spark, folder, source=0, work=work).collect())
    assert resumed == full


def test_extremes_break_ties_by_smaller_key(spark):
    df = spark.createDataFrame([(7, 5), (3, 5), (9, 1)], "vertex_id BIGINT, degree BIGINT")
    got = {r.kind: r.vertex_id for r in extremes(df, "vertex_id", "degree").collect()}
    assert got == {"most": 3, "least": 9}


def test_text_sink_refuses_existing_folder(spark, tmp_path):
    df = spark.createDataFrame([(1,)], "x INT")
    path = str(tmp_path / "out")
    write_lines(df, path, "%d", "x")
    with pytest.raises(Exception):
        write_lines(df, path, "%d", "x")


def test_cent_sums(spark, tables):
    folder, write = tables
    write("spend_lines", [(1, 1, 0.10), (1, 2, 0.20)], "customer_id BIGINT, receipt_id BIGINT, amount FLOAT")
    (row,) = spend.top_spenders(spark, folder).collect()
    assert row.total_spent == 0.3


def test_split_valid_keeps_every_row_once(spark, tmp_path):
    df = spark.createDataFrame([(1, "a"), (2, None), (3, "c"), (3, "c")], "k INT, v STRING")
    acc, rej = split_valid(df, [("missing v", F.col("v").isNotNull())], str(tmp_path / "split"))
    assert sorted(acc.collect()) == sorted(df.where("v IS NOT NULL").collect())
    assert [(r.k, r.reason) for r in rej.collect()] == [(2, "missing v")]


def test_search_over_a_hub_with_and_without_broadcast(spark, tables):
    folder, write = tables
    # A hub (vertex 1) with many neighbours, each leading on to one more vertex.
    lines = [("1 " + " ".join(str(v) for v in range(100, 400)),)] + [(f"{v} {v + 1000}",) for v in range(100, 400)]
    lines += [("1 5",), ("5 1",)]
    write("adjacency_lines", lines, "value STRING")
    expected = {1: 0, 5: 1} | {v: 1 for v in range(100, 400)} | {v + 1000: 2 for v in range(100, 400)}
    assert dict(graph.bfs_distances(spark, folder, source=1).collect()) == expected
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        assert dict(graph.bfs_distances(spark, folder, source=1).collect()) == expected
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
    (row,) = graph.degrees_of_separation(spark, folder, 1, 1150).collect()
    assert (row.distance, row.hits) == (2, 1)
