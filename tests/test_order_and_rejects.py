"""Results whose order matters, rejected purchase lines, and labels from a mapping."""

import os

from conftest import duckdb_result

from tessera.operators import map_values
from tessera.plans import reports, spend, text


def test_hourly_activity_is_in_order(spark, data_dir):
    folder = os.path.join(data_dir, "sf0.01")
    order = " ORDER BY domain NULLS FIRST, time_bucket NULLS FIRST, section NULLS FIRST"
    _, expected = duckdb_result(folder, f"SELECT * FROM ({reports.HOURLY_ACTIVITY_ORDERED_SQL}) {order}")
    assert [tuple(r) for r in reports.hourly_activity_ordered(spark, folder).collect()] == expected


def test_words_come_most_frequent_first(spark, tmp_path):
    book = tmp_path / "book.txt"
    book.write_text("b a c\nc b c d\n\nZ z")
    assert [tuple(r) for r in text.word_count(spark, str(book)).collect()] == [("c", 3), ("b", 2), ("z", 2), ("a", 1), ("d", 1)]


def test_rejected_purchase_lines_keep_their_text(spark, tmp_path):
    lines = tmp_path / "lines.csv"
    lines.write_text("1,2,3.5\n1,2,3.5\nx7,2,3.5\n1,,3.5\n1,2,abc\n1,2,-4\n")
    accepted = spend.spend_lines_load(spark, str(lines), f"{tmp_path}/out")
    assert accepted.columns == ["customer_id", "receipt_id", "amount"]
    assert sorted(map(tuple, accepted.collect())) == [(1, 2, -4.0), (1, 2, 3.5), (1, 2, 3.5)]
    rejected = spark.read.parquet(f"{tmp_path}/out/verdict=rejected")
    assert {(r["_corrupt_record"], r.reason) for r in rejected.collect()} == {
        ("x7,2,3.5", "unreadable field"), ("1,2,abc", "unreadable field"), (None, "missing receipt_id")
    }


def test_labels_from_a_mapping(spark):
    codes = spark.createDataFrame([(1,), (2,), (None,)], "code INT")
    assert [r.label for r in map_values(codes, "code", {1: "one"}).orderBy("code").collect()] == [None, "one", None]
