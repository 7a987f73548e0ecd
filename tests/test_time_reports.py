"""Traffic and user reports against SQL, on sample tables and on made-up rows at the edges."""

import datetime as dt
import os

import pytest
from conftest import assert_same_rows

from tessera.plans import journeys, traffic

JOBS = [
    (traffic.access_log_peak_rate, traffic.ACCESS_LOG_PEAK_RATE_SQL),
    (traffic.access_log_late_lines, traffic.ACCESS_LOG_LATE_LINES_SQL),
    (traffic.access_log_usual_traffic, traffic.ACCESS_LOG_USUAL_TRAFFIC_SQL),
    (journeys.events_search_purchases, journeys.EVENTS_SEARCH_PURCHASES_SQL),
    (journeys.events_weekly_retention, journeys.EVENTS_WEEKLY_RETENTION_SQL),
    (journeys.events_time_to_purchase, journeys.EVENTS_TIME_TO_PURCHASE_SQL),
]


@pytest.mark.parametrize("job,sql", JOBS, ids=[j[0].__name__ for j in JOBS])
@pytest.mark.parametrize("scale", ["sf0.01", "sf0.001"])
def test_sample_tables(spark, data_dir, job, sql, scale):
    folder = os.path.join(data_dir, scale)
    assert_same_rows(job(spark, folder), folder, sql)


def _line(host, when, status=200, offset="+0000"):
    return f'{host} - - [{when:%d/%b/%Y:%H:%M:%S} {offset}] "GET / HTTP/1.1" {status} 5'


def test_peaks_across_midnight(spark, tables):
    folder, write = tables
    night = dt.datetime(2024, 3, 5, 23, 30)
    at = [0, 0, 1799, 1800, 3599, 3600, 7200, 7201, 10799, 10800, 100_000]
    lines = [_line("a", night + dt.timedelta(seconds=s)) for s in at] + [_line("", night), "b - - no time", _line("b", night, offset="-0500")]
    write("access_log", [(line,) for line in lines], "value STRING")
    assert_same_rows(traffic.access_log_peak_rate(spark, folder), folder, traffic.ACCESS_LOG_PEAK_RATE_SQL)
    wide = {r.host: r.peak_requests for r in traffic.access_log_peak_rate(spark, folder, seconds=200_000).collect()}
    assert wide["a"] == len(at)
    assert {r.peak_requests for r in traffic.access_log_peak_rate(spark, folder, seconds=1).collect()} == {1, 2}


def test_lines_of_one_arrival_are_not_late_for_each_other(spark, tables):
    folder, write = tables
    noon = dt.datetime(2024, 3, 5, 12, tzinfo=dt.timezone.utc)
    minute = dt.timedelta(minutes=1)
    rows = [
        (noon, _line("a", noon)),
        (noon, _line("a", noon - 30 * minute)),
        (noon + minute, _line("a", noon - 10 * minute)),
        (noon + 2 * minute, _line("a", noon - 10 * minute - minute / 60)),
        (noon + 3000 * minute, _line("a", noon - 40 * minute)),
        (noon + 3000 * minute, "no time"),
    ]
    write("log_arrivals", rows, "received_at TIMESTAMP, value STRING")
    got = {(r.hour.hour, r.n_lines, r.n_late, r.max_lag_seconds) for r in traffic.access_log_late_lines(spark, folder).collect()}
    hours = {(noon.hour, 1, 0, 0), (noon.hour - 1, 4, 2, 2400)}
    assert {r[1:] for r in got} == {r[1:] for r in hours}
    assert_same_rows(traffic.access_log_late_lines(spark, folder), folder, traffic.ACCESS_LOG_LATE_LINES_SQL)


def test_one_logged_date_has_no_usual_traffic(spark, tables):
    folder, write = tables
    write("access_log", [(_line("a", dt.datetime(2024, 3, 5, 7), 500),)], "value STRING")
    rows = traffic.access_log_usual_traffic(spark, folder).collect()
    assert len(rows) == 24 and sum(r.n_errors for r in rows) == 1
    assert {r.usual_requests for r in rows} == {None}


def _events(write, rows):
    """Made-up events: (id, action, user, time, url)."""
    arrival = dt.datetime(2024, 1, 1)
    rows = [(i, action, (user,) if user else None, when, url, arrival) for i, action, user, when, url in rows]
    write("web_events", rows, "event_id BIGINT, action STRING, user STRUCT<id: BIGINT>, timestamp STRING, url STRING, received_at TIMESTAMP")


def test_purchases_count_for_the_search_strictly_before(spark, tables):
    folder, write = tables
    find = "https://a.b.c/find/"
    _events(write, [
        (1, "search", 1, "01/01/2024 10:00:00", find + "shoe"),
        (2, "search", 1, "01/01/2024 10:00:00", find + "boot"),
        (3, "PURCHASE", 1, "01/01/2024 10:00:00", "https://a.b.c/"),
        (4, "purchase", 1, "09/03/2024 10:00:00", find + "late"),
        (5, "purchase", 1, "09/03/2024 10:00:01", None),
        (6, "purchase", 2, "01/01/2024 10:00:00", find),
        (7, "purchase", 2, "02/01/2024 10:00:00", find[:-1]),
        (8, "search", None, "01/01/2024 10:00:00", find + "shoe"),
    ])
    got = {r.term: (r.n_searches, r.n_purchases, r.n_buyers) for r in journeys.events_search_purchases(spark, folder).collect()}
    assert got == {"shoe": (1, 0, 0), "boot": (1, 1, 1), "late": (1, 1, 1), "": (1, 1, 1)}
    assert_same_rows(journeys.events_search_purchases(spark, folder), folder, journeys.EVENTS_SEARCH_PURCHASES_SQL)


def test_weeks_over_the_end_of_a_year(spark, tables):
    folder, write = tables
    times = [(1, "31/12/2023 23:59:59"), (1, "01/01/2024 00:00:00"), (2, "30/12/2024 08:00:00"), (2, "05/01/2025 08:00:00"), (2, "06/01/2025 08:00:00")]
    _events(write, [(i, "click", user, when, "u") for i, (user, when) in enumerate(times)])
    got = {(str(r.cohort_week), r.weeks_later, r.cohort_size, r.n_users) for r in journeys.events_weekly_retention(spark, folder).collect()}
    assert got == {("2023-12-25", 0, 1, 1), ("2023-12-25", 1, 1, 1), ("2024-12-30", 0, 1, 1), ("2024-12-30", 1, 1, 1)}
