"""Readers and writers: exact round trips through each text format."""

import datetime as dt

from pyspark.sql import functions as F

from tessera.plans.clickstream import EVENTS_SCHEMA
from tessera.sources import  read_json, read_lines, write_json

PEOPLE = "person_id BIGINT, name STRING, age BIGINT, num_friends BIGINT"
ROWS = [(1, "Ann ", 13, 5), (2, None, None, 7), (3, 'Bo "B", Jr', 19, None), (4, "Zoë", 40, 0), (5, "", 21, 3)]


def test_text_lines_round_trip(spark, tmp_path):
    lines = ["a b", "", "  lead", "trail  ", "tab\there"]
    path = str(tmp_path / "lines")
    spark.createDataFrame([(x,) for x in lines], "value STRING").coalesce(1).write.text(path)
    assert sorted(r.value for r in read_lines(spark, path).collect()) == sorted(lines)


def test_nested_json_round_trip_keeps_microseconds(spark, tmp_path):
    at = dt.datetime(2024, 2, 1, 10, 0, 1, 123456)
    rows = [(1, "click", (5,), "01/02/2024 10:00:00", None, at), (2, "view", None, None, "https://x", at), (3, "c", (None,), "t", "u", at)]
    df = spark.createDataFrame(rows, EVENTS_SCHEMA)
    path = str(tmp_path / "events")
    write_json(df, path)
    back = read_json(spark, path, EVENTS_SCHEMA)
    assert sorted(back.collect()) == sorted(df.collect())
    assert back.select(F.col("user.id")).where("event_id = 1").first()[0] == 5
