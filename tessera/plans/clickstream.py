"""Clickstream analytics over raw web events.

Raw events arrive as JSON Lines: ``event_id, action, user {id}, timestamp,
url, received_at``.  ``timestamp`` is wall-clock event time as
``dd/MM/yyyy HH:mm:ss`` text; it is parsed by calendar fields into a
``TIMESTAMP_NTZ``, so no time zone or daylight-saving rule takes part.  URLs
without a scheme get ``https://``; the URL's slash-separated parts 2, 3 and 4
are the host, the site section and the term.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tessera.functions import host_domain, hour_bucket, month_bucket, ntz_text, parse_dmy_time, token_at, with_scheme
from tessera.operators import checkpointed, first_per_group, top_per_group
from tessera.sources import read_json, read_table, split_valid, write_table
from tessera.storage import work_dir

EVENTS_SCHEMA = (
    "event_id BIGINT, action STRING, user STRUCT<id: BIGINT>, timestamp STRING, url STRING, received_at TIMESTAMP"
)
EVENT_COLUMNS = ["event_id", "action", "user", "timestamp", "url", "received_at"]
NORMALIZED_VIEW = "events_normalized"
SEARCH_MARKER = "/find/"


def normalize(raw: DataFrame, keep_time: bool = False) -> DataFrame:
    """Normalized events, one row per raw row.

    Columns ``event_id, action, user_id, timestamp, cleaned_url, host, section,
    term``; with ``keep_time`` also ``event_time`` (``TIMESTAMP_NTZ``) for
    bucketing.  ``timestamp`` is the event time as ``yyyy/MM/dd HH:mm:ss``.
    """
    parsed = raw.select(
        "event_id",
        "action",
        F.col("user.id").alias("user_id"),
        parse_dmy_time("timestamp").alias("event_time"),
        with_scheme("url").alias("cleaned_url"),
    )
    out = parsed.select(
        "event_id",
        "action",
        "user_id",
        ntz_text("event_time").alias("timestamp"),
        "cleaned_url",
        token_at("cleaned_url", "/", 2).alias("host"),
        token_at("cleaned_url", "/", 3).alias("section"),
        token_at("cleaned_url", "/", 4).alias("term"),
        *(["event_time"] if keep_time else []),
    )
    return out


def _events(spark: SparkSession, tables: str) -> DataFrame:
    return read_table(spark, tables, "web_events")


def events_normalize(spark: SparkSession, events_json: str) -> DataFrame:
    """Normalize JSON Lines events (declared nested schema) and register the view ``events_normalized``."""
    raw = read_json(spark, events_json, EVENTS_SCHEMA)
    normalize(raw).createOrReplaceTempView(NORMALIZED_VIEW)
    return spark.table(NORMALIZED_VIEW)


def hourly_activity(events: DataFrame, clock: int = 24) -> DataFrame:
    """Rows and distinct users per (hour bucket, domain, section) of normalized events with time."""
    keyed = events.select(
        hour_bucket("event_time", clock).alias("time_bucket"), host_domain("host").alias("domain"), "section", "user_id"
    )
    return keyed.groupBy("time_bucket", "domain", "section").agg(
        F.count(F.lit(1)).alias("event_counts"), F.count_distinct("user_id").alias("user_counts")
    )


def events_hourly_activity(spark: SparkSession, tables: str) -> DataFrame:
    """Events and distinct users per hour (yyyy/MM/dd HH), domain and section."""
    return hourly_activity(normalize(_events(spark, tables), keep_time=True))


def events_hourly_activity_12h(spark: SparkSession, tables: str) -> DataFrame:
    """Hourly activity with hours on a 12-hour clock without AM or PM, so both halves of a day meet."""
    return hourly_activity(normalize(_events(spark, tables), keep_time=True), clock=12)


def searches(events: DataFrame) -> DataFrame:
    """Search rows: a cleaned URL containing ``/find/`` and a readable time, with ``month_bucket``."""
    return events.where(F.col("cleaned_url").contains(SEARCH_MARKER) & F.col("event_time").isNotNull()).withColumn(
        "month_bucket", month_bucket("event_time")
    )


def search_term_counts(events: DataFrame) -> DataFrame:
    """Per (month, term): searches by identified users and all search rows."""
    return (
        searches(events)
        .groupBy("month_bucket", "term")
        .agg(F.count("user_id").alias("search_frequency"), F.count(F.lit(1)).alias("n_rows"))
    )


def events_search_term_counts(spark: SparkSession, tables: str) -> DataFrame:
    """Search counts for every (month, term)."""
    return search_term_counts(normalize(_events(spark, tables), keep_time=True))


def top_search(counts: DataFrame) -> DataFrame:
    """The most searched term per month: highest frequency, then the smaller term, NULL term last."""
    order = [-F.col("search_frequency"), F.col("term").isNull(), F.col("term")]
    return first_per_group(counts, ["month_bucket"], order, ["term", "search_frequency"])


def events_top_search_monthly(spark: SparkSession, tables: str) -> DataFrame:
    """The most searched term of each month."""
    return top_search(search_term_counts(normalize(_events(spark, tables), keep_time=True)))


def events_daily_active_users(spark: SparkSession, tables: str) -> DataFrame:
    """Per day of event time: distinct events and distinct identified users."""
    ev = normalize(_events(spark, tables), keep_time=True).where(F.col("event_time").isNotNull())
    return ev.groupBy(F.to_date("event_time").alias("day")).agg(
        F.count_distinct("event_id").alias("n_events"), F.count_distinct("user_id").alias("n_users")
    )


def first_deliveries(raw: DataFrame) -> DataFrame:
    """One row per event id: the earliest ``received_at``, then the least action, timestamp, url, user id.

    NULLs sort first.  A map-side-combined aggregate, so repeated deliveries
    are dropped before the shuffle.
    """
    order = [F.col(c) for c in ("received_at", "action", "timestamp", "url")] + [F.col("user.id")]
    cols = ["action", "user", "timestamp", "url", "received_at"]
    return first_per_group(raw, ["event_id"], order, cols).select(*EVENT_COLUMNS)


def events_dedup(spark: SparkSession, tables: str, out: str | None = None) -> DataFrame:
    """Write one row per event (its first delivery) as a table and return it."""
    out = out or work_dir(spark, "events_dedup")
    return write_table(first_deliveries(_events(spark, tables)), out)


def events_validate(spark: SparkSession, events_json: str, out: str | None = None) -> DataFrame:
    """Validate JSON Lines events read with the declared schema.

    Rows without a URL or a readable event time are quarantined with the
    reason in ``<out>/verdict=rejected``; the rest are written unchanged to
    ``<out>/verdict=accepted`` and returned.  Anonymous rows are valid.
    """
    out = out or work_dir(spark, "events_validate")
    raw = read_json(spark, events_json, EVENTS_SCHEMA)
    checks = [("missing url", F.col("url").isNotNull()), ("unreadable event time", parse_dmy_time("timestamp").isNotNull())]
    accepted, _ = split_valid(raw, checks, out)
    return accepted


def ntz_seconds(ts: str | Column) -> Column:
    t = F.col(ts) if isinstance(ts, str) else ts
    return F.unix_date(F.to_date(t)).cast("bigint") * 86400 + F.hour(t) * 3600 + F.minute(t) * 60 + F.second(t)


def sessions(
    events: DataFrame, gap_seconds: int = 1800, chunk_seconds: int = 3600, user: str = "user_id", ts: str = "event_time"
) -> DataFrame:
    """Split each user's events into sessions separated by more than ``gap_seconds``.

    Returns ``(user_id, session_start, session_end, n_events)``.  A gap of
    exactly ``gap_seconds`` stays in the session.

    Events are windowed per (user, time chunk), never per user, so one
    very active user is spread over many tasks.  Chunk-level summaries (one
    row per user and active chunk) carry session boundaries across chunks.
    """
    e = events.select(F.col(user).alias("user_id"), F.col(ts).alias("t")).withColumn("s", ntz_seconds("t"))
    # The narrow event projection feeds several joins: store it once in the
    # shared checkpoint folder instead of recomputing its input for each.
    e = checkpointed(e.withColumn("chunk", F.floor(F.col("s") / chunk_seconds)))
    per_chunk = e.groupBy("user_id", "chunk").agg(F.min("s").alias("first_s"), F.max("s").alias("last_s"))
    by_chunk = Window.partitionBy("user_id").orderBy("chunk")
    per_chunk = per_chunk.withColumn("prev_last", F.lag("last_s").over(by_chunk)).select(
        "user_id",
        "chunk",
        (F.col("prev_last").isNull() | (F.col("first_s") - F.col("prev_last") > gap_seconds)).alias("first_starts"),
    )
    in_chunk = Window.partitionBy("user_id", "chunk").orderBy("s")
    marked = e.join(per_chunk, ["user_id", "chunk"]).withColumn("prev", F.lag("s").over(in_chunk))
    marked = marked.withColumn(
        "starts", F.when(F.col("prev").isNull(), F.col("first_starts")).otherwise(F.col("s") - F.col("prev") > gap_seconds)
    )
    running = in_chunk.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    marked = marked.withColumn("local_start", F.max(F.when(F.col("starts"), F.col("s"))).over(running))
    last_start = marked.groupBy("user_id", "chunk").agg(F.max(F.when(F.col("starts"), F.col("s"))).alias("last_start"))
    before = by_chunk.rowsBetween(Window.unboundedPreceding, -1)
    carried = last_start.withColumn("carried", F.last("last_start", ignorenulls=True).over(before)).select(
        "user_id", "chunk", "carried"
    )
    keyed = marked.join(carried, ["user_id", "chunk"]).withColumn(
        "session_s", F.coalesce(F.col("local_start"), F.col("carried"))
    )
    return keyed.groupBy("user_id", "session_s").agg(
        F.min("t").alias("session_start"), F.max("t").alias("session_end"), F.count(F.lit(1)).alias("n_events")
    ).select("user_id", "session_start", "session_end", "n_events")


def events_sessions(spark: SparkSession, tables: str, gap_minutes: int = 30) -> DataFrame:
    """User sessions over first deliveries with a user and a readable time."""
    ev = normalize(first_deliveries(_events(spark, tables)), keep_time=True)
    ev = ev.where(F.col("user_id").isNotNull() & F.col("event_time").isNotNull())
    return sessions(ev, gap_seconds=gap_minutes * 60)


def events_approx_hourly_users(spark: SparkSession, tables: str, lg_k: int = 14) -> DataFrame:
    """Approximate distinct users per (hour bucket, domain) from mergeable HLL sketches.

    Sketches with ``2**lg_k`` buckets (relative error about 1% at
    ``lg_k=14``) are built per partition and merged; small groups are counted
    exactly by the sketch's list mode.  A group without users gives 0.
    """
    ev = normalize(_events(spark, tables), keep_time=True)
    keyed = ev.select(hour_bucket("event_time").alias("time_bucket"), host_domain("host").alias("domain"), "user_id")
    sketch = F.hll_sketch_agg("user_id", lg_k)
    return keyed.groupBy("time_bucket", "domain").agg(
        F.hll_sketch_estimate(sketch).cast("bigint").alias("approx_users")
    )


def events_approx_top_terms(spark: SparkSession, tables: str, k: int = 5) -> DataFrame:
    """The ``k`` most searched terms per month, or all if there are fewer.

    Counts per month and term are combined on the map side and ranked, so a
    month of equally rare terms still has its rows and every count is exact.
    """
    counts = events_search_term_counts(spark, tables).where(F.col("term").isNotNull())
    ranked = top_per_group(counts, ["month_bucket"], [F.col("search_frequency").desc(), F.col("term")], n=k, rank_col="rank")
    out = ranked.select("month_bucket", F.col("rank").cast("int").alias("rank"), "term", F.col("search_frequency").alias("est_frequency"))
    return out.orderBy("month_bucket", "rank")


# DuckDB normalization of web_events, for checking.
NORMALIZED_SQL = r"""
WITH n0 AS (
  SELECT event_id, action, "user".id AS user_id,
         CASE WHEN regexp_full_match(timestamp, '\d{2}/\d{2}/\d{4} \d{2}:\d{2}:[0-5]\d')
              THEN try_strptime(timestamp, '%d/%m/%Y %H:%M:%S') END AS event_time,
         CASE WHEN url LIKE '%://%' THEN url ELSE 'https://' || url END AS cleaned_url
  FROM web_events),
n AS (
  SELECT event_id, action, user_id, strftime(event_time, '%Y/%m/%d %H:%M:%S') AS timestamp, cleaned_url,
         string_split(cleaned_url, '/')[3] AS host, string_split(cleaned_url, '/')[4] AS section,
         string_split(cleaned_url, '/')[5] AS term, event_time
  FROM n0)
"""

_DOMAIN_SQL = (
    "CASE WHEN len(string_split(host, '.')) >= 3 "
    "THEN string_split(host, '.')[2] || '.' || string_split(host, '.')[3] END"
)

EVENTS_HOURLY_ACTIVITY_SQL = NORMALIZED_SQL + f"""
SELECT strftime(event_time, '%Y/%m/%d %H') AS time_bucket, {_DOMAIN_SQL} AS domain, section,
       count(*) AS event_counts, count(DISTINCT user_id) AS user_counts
FROM n GROUP BY ALL
"""

_SEARCH_COUNTS_SQL = NORMALIZED_SQL + """
, c AS (SELECT strftime(event_time, '%Y%m') AS month_bucket, term, count(user_id) AS search_frequency,
               count(*) AS n_rows
        FROM n WHERE cleaned_url LIKE '%/find/%' AND event_time IS NOT NULL GROUP BY ALL)
"""

EVENTS_SEARCH_TERM_COUNTS_SQL = _SEARCH_COUNTS_SQL + "SELECT * FROM c"

EVENTS_TOP_SEARCH_MONTHLY_SQL = _SEARCH_COUNTS_SQL + """
SELECT month_bucket, term, search_frequency FROM (
  SELECT *, row_number() OVER (PARTITION BY month_bucket
                               ORDER BY search_frequency DESC, term ASC NULLS LAST) AS rn FROM c)
WHERE rn = 1
"""

EVENTS_DAILY_ACTIVE_USERS_SQL = NORMALIZED_SQL + """
SELECT event_time::DATE AS day, count(DISTINCT event_id) AS n_events, count(DISTINCT user_id) AS n_users
FROM n WHERE event_time IS NOT NULL GROUP BY 1
"""

DEDUP_SQL = """
SELECT event_id, action, "user", timestamp, url, received_at FROM (
  SELECT *, row_number() OVER (PARTITION BY event_id ORDER BY received_at NULLS FIRST, action NULLS FIRST,
                               timestamp NULLS FIRST, url NULLS FIRST, "user".id NULLS FIRST) AS rn
  FROM web_events) WHERE rn = 1
"""

EVENTS_DEDUP_SQL = DEDUP_SQL

EVENTS_SESSIONS_SQL = NORMALIZED_SQL.replace("FROM web_events", "FROM (" + DEDUP_SQL + ")") + """
, e AS (SELECT user_id, event_time AS t FROM n WHERE user_id IS NOT NULL AND event_time IS NOT NULL),
g AS (SELECT *, CASE WHEN lag(t) OVER w IS NULL OR t - lag(t) OVER w > INTERVAL 30 MINUTE THEN 1 ELSE 0 END AS st
      FROM e WINDOW w AS (PARTITION BY user_id ORDER BY t)),
k AS (SELECT *, sum(st) OVER (PARTITION BY user_id ORDER BY t ROWS UNBOUNDED PRECEDING) AS sid FROM g)
SELECT user_id, min(t) AS session_start, max(t) AS session_end, count(*) AS n_events FROM k GROUP BY user_id, sid
"""


FUNNEL_STAGES = ("page_view", "add_to_cart", "purchase")


def events_monthly_funnel(spark: SparkSession, tables: str) -> DataFrame:
    """Monthly purchase funnel: distinct identified users who viewed, carted and bought.

    Actions are compared lower-cased; only rows with a user and a readable
    event time count.  ``cart_rate`` is carters per viewer and
    ``purchase_rate`` buyers per carter (NULL when the base is 0).  Users are
    made distinct per (month, stage) first, so a very active month or user is
    combined map-side before the shuffle.
    """
    ev = normalize(_events(spark, tables), keep_time=True)
    stage = F.lower("action")
    rows = ev.where(F.col("user_id").isNotNull() & F.col("event_time").isNotNull() & stage.isin(*FUNNEL_STAGES))
    distinct = rows.select(month_bucket("event_time").alias("month_bucket"), stage.alias("stage"), "user_id").distinct()
    per = distinct.groupBy("month_bucket").agg(
        *[F.count(F.when(F.col("stage") == s, F.lit(1))).alias(name) for s, name in zip(FUNNEL_STAGES, ("viewers", "carters", "buyers"))]
    )
    return per.select(
        "month_bucket",
        "viewers",
        "carters",
        "buyers",
        _ratio("carters", "viewers").alias("cart_rate"),
        _ratio("buyers", "carters").alias("purchase_rate"),
    )


def _ratio(num: str, den: str) -> Column:
    return F.when(F.col(den) > 0, F.col(num) / F.col(den))


EVENTS_MONTHLY_FUNNEL_SQL = NORMALIZED_SQL + """
, s AS (SELECT DISTINCT strftime(event_time, '%Y%m') AS month_bucket, lower(action) AS stage, user_id FROM n
        WHERE user_id IS NOT NULL AND event_time IS NOT NULL AND lower(action) IN ('page_view', 'add_to_cart', 'purchase')),
c AS (SELECT month_bucket, count(*) FILTER (WHERE stage = 'page_view') AS viewers,
             count(*) FILTER (WHERE stage = 'add_to_cart') AS carters,
             count(*) FILTER (WHERE stage = 'purchase') AS buyers
      FROM s GROUP BY month_bucket)
SELECT month_bucket, viewers, carters, buyers,
       CASE WHEN viewers > 0 THEN carters / viewers END AS cart_rate,
       CASE WHEN carters > 0 THEN buyers / carters END AS purchase_rate
FROM c
"""
