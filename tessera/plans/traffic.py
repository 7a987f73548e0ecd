"""Load and timeliness of web servers, from their access logs.

All instants are in UTC, and lines without a possible date and time are left
out.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tessera.functions import truncate_instant
from tessera.operators import greatest_before
from tessera.plans.access_log import FIELDS_SQL, INSTANT_SQL, parse_access_log, with_instant
from tessera.sources import read_table, write_table
from tessera.storage import work_dir

HOUR = 3600
DAY = 24 * HOUR
MICROSECONDS = 1_000_000


def _instants(spark: SparkSession, tables: str, table: str = "access_log") -> DataFrame:
    return with_instant(parse_access_log(read_table(spark, tables, table)))


def peak_rate(requests: DataFrame, seconds: int = HOUR) -> DataFrame:
    """``(host, n_requests, peak_requests, peak_start)`` of ``requests (host, instant)``.

    A span begins at any request and holds those of the next ``seconds``.
    Requests are first counted per host and second.  Each host's time is cut
    into days (or longer, for longer spans), which also get the beginning of the next
    one, so a crawler's requests are spread over many tasks.  Within a day a
    running total is read at the begin and at the end of every span.
    """
    day = max(DAY, seconds)
    counts = requests.groupBy("host", F.unix_seconds("instant").alias("second")).agg(F.count(F.lit(1)).alias("n"))
    second = F.col("second")
    own, earliest = F.floor(second / day), F.floor((second - seconds + 1) / day)
    # At an equal second, the end of a span comes before the requests.
    number = F.struct(F.lit(1).alias("counts"), second.alias("at"), F.col("n"))
    end = F.struct(F.lit(0).alias("counts"), (second + seconds).alias("at"), F.lit(0).cast("bigint").alias("n"))
    begun = counts.select("host", own.alias("day"), second.alias("start"), F.inline(F.array(number, end)))
    lent = counts.where(earliest < own).select(
        "host", earliest.alias("day"), F.lit(None).cast("bigint").alias("start"), F.lit(1).alias("counts"), second.alias("at"), "n"
    )
    so_far = Window.partitionBy("host", "day").orderBy("at", "counts").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    running = begun.unionByName(lent).withColumn("total", F.sum("n").over(so_far)).where(F.col("start").isNotNull())
    # The total at the end of the span, less the one before its first requests.
    change = F.when(F.col("counts") == 0, F.col("total")).otherwise(F.col("n") - F.col("total"))
    spans = running.groupBy("host", "day", "start").agg(F.sum(change).alias("held"), F.sum("n").alias("n"))
    peaks = spans.groupBy("host").agg(F.sum("n").alias("n_requests"), F.max(F.struct("held", (-F.col("start")).alias("earlier"))).alias("peak"))
    return peaks.select("host", "n_requests", F.col("peak.held").alias("peak_requests"), F.timestamp_seconds(-F.col("peak.earlier")).alias("peak_start"))


def access_log_peak_rate(spark: SparkSession, tables: str, seconds: int = HOUR) -> DataFrame:
    """The most requests that each client host made within any one hour."""
    return peak_rate(_instants(spark, tables), seconds)


_INSTANTS_SQL = FIELDS_SQL + f", i AS (SELECT *, {INSTANT_SQL} AS instant FROM f WHERE {INSTANT_SQL} IS NOT NULL)"

ACCESS_LOG_PEAK_RATE_SQL = _INSTANTS_SQL + """
, s AS (SELECT host, instant, count(*) OVER (PARTITION BY host ORDER BY instant
               RANGE BETWEEN CURRENT ROW AND INTERVAL 3599 SECOND FOLLOWING) AS held FROM i)
SELECT host, count(*) AS n_requests, max(held) AS peak_requests,
       arg_min(instant, (-held, instant))::TIMESTAMP AS peak_start FROM s GROUP BY host
"""


def late_lines(arrivals: DataFrame, minutes: int = 10) -> DataFrame:
    """``(hour, n_lines, n_late, max_lag_seconds)`` of ``arrivals (received_at, instant)``.

    A line's lag is how far it is behind the latest instant that had arrived
    before it, so the largest lag tells how long a stream has to wait for it.
    """
    lines = arrivals.groupBy(F.unix_micros("received_at").alias("arrived"), F.unix_seconds("instant").alias("second")).agg(
        F.count(F.lit(1)).alias("n")
    )
    lines = write_table(lines, work_dir(arrivals.sparkSession, "late-lines"))
    seen = greatest_before(lines, [], "arrived", F.col("second"), "latest", span=60 * MICROSECONDS)
    lag = F.greatest(F.coalesce(F.col("latest") - F.col("second"), F.lit(0)), F.lit(0))
    hour = F.timestamp_seconds(F.col("second") - F.pmod("second", F.lit(HOUR)))
    return seen.withColumn("lag", lag).groupBy(hour.alias("hour")).agg(
        F.sum("n").alias("n_lines"),
        F.sum(F.when(F.col("lag") > minutes * 60, F.col("n")).otherwise(0)).alias("n_late"),
        F.max("lag").alias("max_lag_seconds"),
    )


def access_log_late_lines(spark: SparkSession, tables: str, minutes: int = 10) -> DataFrame:
    """Per hour the lines that arrive over ``minutes`` behind, and the largest lag."""
    lines = read_table(spark, tables, "log_arrivals")
    arrivals = with_instant(parse_access_log(lines, keep=["received_at"]))
    return late_lines(arrivals, minutes)


ACCESS_LOG_LATE_LINES_SQL = _INSTANTS_SQL.replace("SELECT value,", "SELECT received_at, value,").replace("access_log", "log_arrivals") + """
, g AS (SELECT received_at, instant, max(instant) OVER (ORDER BY received_at
               RANGE BETWEEN UNBOUNDED PRECEDING AND INTERVAL 1 MICROSECOND PRECEDING) AS latest FROM i),
l AS (SELECT instant, greatest(coalesce(epoch(latest)::BIGINT - epoch(instant)::BIGINT, 0), 0) AS lag FROM g)
SELECT date_trunc('hour', instant)::TIMESTAMP AS hour, count(*) AS n_lines,
       count(*) FILTER (WHERE lag > 600) AS n_late, max(lag)::BIGINT AS max_lag_seconds FROM l GROUP BY 1
"""


def _median_of_others(values: Column, own: Column) -> Column:
    """The median of an array without one element equal to ``own``; NULL if nothing else is in it."""
    ordered = F.array_sort(values)
    left = F.size(values) - 1
    skipped = F.array_position(ordered, own) - 1

    def at(place: Column) -> Column:
        return F.get(ordered, F.when(place >= skipped, place + 1).otherwise(place).cast("int"))

    middle = (at(F.floor((left - 1) / 2)) + at(F.floor(left / 2))) / 2
    return F.when(left > 0, middle)


def usual_traffic(requests: DataFrame) -> DataFrame:
    """Every hour of every logged date beside the medians of that time of day on all other dates.

    ``requests (instant, status)`` are reduced to a row per hour first; the
    arrays behind the medians hold one number per date.
    """
    hour = F.unix_seconds(truncate_instant("instant", HOUR))
    failed = F.count(F.when(F.col("status").between(400, 599), F.lit(1)))
    hours = requests.groupBy(hour.alias("second")).agg(F.count(F.lit(1)).alias("n_requests"), failed.alias("n_errors"))
    of_day = F.floor(F.pmod("second", F.lit(DAY)) / HOUR)
    dates = hours.select(F.floor(F.col("second") / DAY).alias("date"), of_day.alias("hour"), "n_requests", "n_errors")
    none = F.lit(0).cast("bigint")
    empty = dates.select("date").distinct().select(
        "date", F.explode(F.sequence(F.lit(0), F.lit(23)).cast("array<bigint>")).alias("hour"), none.alias("n_requests"), none.alias("n_errors")
    )
    full = dates.unionByName(empty).groupBy("date", "hour").agg(F.sum("n_requests").alias("n_requests"), F.sum("n_errors").alias("n_errors"))
    days = full.groupBy("hour").agg(F.collect_list(F.struct("date", "n_requests", "n_errors")).alias("days"))
    usual = days.select("hour", "days", F.inline("days"))
    return usual.select(
        F.timestamp_seconds(F.col("date") * DAY + F.col("hour") * HOUR).alias("hour"),
        "n_requests",
        "n_errors",
        _median_of_others(F.col("days.n_requests"), F.col("n_requests")).alias("usual_requests"),
        _median_of_others(F.col("days.n_errors"), F.col("n_errors")).alias("usual_errors"),
    )


def access_log_usual_traffic(spark: SparkSession, tables: str) -> DataFrame:
    """Each hour's requests and errors beside what is usual at that time of day, to spot outages and surges."""
    return usual_traffic(_instants(spark, tables))


ACCESS_LOG_USUAL_TRAFFIC_SQL = _INSTANTS_SQL + """
, d AS (SELECT DISTINCT instant::TIMESTAMP::DATE AS day FROM i),
h AS (SELECT day, day + k * INTERVAL 1 HOUR AS hour, k FROM d, range(24) r(k)),
c AS (SELECT h.day, h.hour, k, count(i.instant) AS n_requests, count(*) FILTER (WHERE i.status BETWEEN 400 AND 599) AS n_errors
      FROM h LEFT JOIN i ON date_trunc('hour', i.instant::TIMESTAMP) = h.hour GROUP BY ALL)
SELECT c.hour, c.n_requests, c.n_errors, median(o.n_requests) AS usual_requests, median(o.n_errors) AS usual_errors
FROM c LEFT JOIN c o ON o.k = c.k AND o.day <> c.day GROUP BY ALL
"""
