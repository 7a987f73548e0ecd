"""Streaming jobs over hand-built folders of files, including a restart with new files."""

import datetime as dt
import json
import os

from tessera.streaming import access_log as log_stream
from tessera.streaming import clickstream as event_stream


def _write_json(folder, name, rows):
    os.makedirs(folder, exist_ok=True)
    with open(os.path.join(folder, name), "w", encoding="utf-8") as f:
        for r in rows:
            f.write(json.dumps(r) + "\n")


def _event(eid, received, action="click", user=7, ts="01/02/2024 10:00:00", url="https://www.example.com/find/a"):
    return {
        "event_id": eid,
        "action": action,
        "user": None if user is None else {"id": user},
        "timestamp": ts,
        "url": url,
        "received_at": received,
    }


def test_event_dedup_keeps_first_delivery_across_restarts(spark, tmp_path):
    inbox = str(tmp_path / "events")
    sink, ckpt = str(tmp_path / "sink"), str(tmp_path / "ckpt")
    # Made-up events: event 1 delivered twice in one file, event 2 redelivered in a later file.
    _write_json(inbox, "a.json", [
        _event(1, "2024-02-01T10:00:01.000001Z"),
        _event(1, "2024-02-01T10:00:05.000000Z", action="purchase"),
        _event(2, "2024-02-01T10:00:02.000000Z"),
    ])
    first = {r.event_id: r for r in event_stream.events_stream_dedup(spark, inbox, sink=sink, checkpoint=ckpt).collect()}
    assert first[1].action == "click" and set(first) == {1, 2}
    _write_json(inbox, "b.json", [_event(2, "2024-02-02T09:00:00.000000Z", action="signup"), _event(3, "2024-02-02T09:00:01Z")])
    final = {r.event_id: r for r in event_stream.events_stream_dedup(spark, inbox, sink=sink, checkpoint=ckpt).collect()}
    assert set(final) == {1, 2, 3}
    assert final[2].action == "click"
    assert final[1].received_at == dt.datetime(2024, 2, 1, 10, 0, 1, 1)


def test_hourly_activity_counts_late_events(spark, tmp_path):
    inbox = str(tmp_path / "events")
    sink, ckpt = str(tmp_path / "sink"), str(tmp_path / "ckpt")
    _write_json(inbox, "a.json", [_event(1, "2024-02-01T10:00:00Z", user=1), _event(2, "2024-02-01T10:00:00Z", user=2)])
    event_stream.events_stream_hourly_activity(spark, inbox, sink=sink, checkpoint=ckpt)
    # A late event for the same hour, and an anonymous one.
    _write_json(inbox, "b.json", [_event(3, "2024-02-03T00:00:00Z", user=1), _event(4, "2024-02-03T00:00:00Z", user=None)])
    rows = event_stream.events_stream_hourly_activity(spark, inbox, sink=sink, checkpoint=ckpt).collect()
    (row,) = rows
    assert (row.time_bucket, row.domain, row.section) == ("2024/02/01 10", "example.com", "find")
    assert (row.event_counts, row.user_counts) == (4, 2)


def test_status_hourly_counts_late_lines(spark, tmp_path):
    inbox = tmp_path / "logs"
    inbox.mkdir()
    sink, ckpt = str(tmp_path / "sink"), str(tmp_path / "ckpt")
    # Made-up log lines for the test.
    (inbox / "a.log").write_text(
        '10.0.0.1 - - [01/Mar/2024:10:15:00 +0000] "GET /a HTTP/1.1" 200 5\n'
        '10.0.0.2 - - [01/Mar/2024:05:20:00 -0500] "GET /b HTTP/1.1" 404 -\n'
    )
    log_stream.access_log_stream_status_hourly(spark, str(inbox), sink=sink, checkpoint=ckpt)
    (inbox / "b.log").write_text('10.0.0.3 - - [01/Mar/2024:10:59:59 +0000] "GET /c" 200 1\n\n')
    got = {(r.hour, r.status): r.n for r in log_stream.access_log_stream_status_hourly(spark, str(inbox), sink=sink, checkpoint=ckpt).collect()}
    hour = dt.datetime(2024, 3, 1, 10)
    assert got == {(hour, 200): 2, (hour, 404): 1}


def test_field_stream_writes_each_line_once(spark, tmp_path):
    inbox = tmp_path / "logs"
    inbox.mkdir()
    sink, ckpt = str(tmp_path / "sink"), str(tmp_path / "ckpt")
    (inbox / "a.log").write_text('h - - [01/Mar/2024:10:15:00 +0000] "GET /a HTTP/1.1" 200 5\nsame\nsame\n')
    log_stream.access_log_stream_fields(spark, str(inbox), sink=sink, checkpoint=ckpt)
    (inbox / "b.log").write_text("\n")
    rows = log_stream.access_log_stream_fields(spark, str(inbox), sink=sink, checkpoint=ckpt).collect()
    assert len(rows) == 4
    assert sorted(r.host for r in rows) == ["", "h", "same", "same"]


def test_changelog_compaction_keeps_latest_rows(spark, tmp_path):
    from tessera.streaming.changelog import ChangelogTable

    table = ChangelogTable(spark, str(tmp_path / "log"), ["k"], compact_every=2)
    updates = [
        [("a", 1), (None, 1)],
        [("a", 2), ("b", 1)],
        [("c", 5)],
        [("b", 4), (None, 3)],
        [("d", 1)],
    ]
    for batch_id, rows in enumerate(updates):
        table.write_batch(spark.createDataFrame(rows, "k STRING, n BIGINT"), batch_id)
    table.write_batch(spark.createDataFrame(updates[3], "k STRING, n BIGINT"), 3)  # a replayed batch
    got = {r.k: r.n for r in table.current("k STRING, n BIGINT").collect()}
    assert got == {"a": 2, "b": 4, "c": 5, "d": 1, None: 3}
    assert sorted(os.listdir(str(tmp_path / "log"))).count("snapshot=4") == 1
