"""Clickstream jobs as Structured Streaming queries over a folder of JSON event files.

Events are read with the declared schema as files appear.  No watermark is
set: events however late still count, so the state keeps one entry per key
of each aggregate (per event id for deduplication).  For large state, run
these queries with the RocksDB state store provider.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.functions import host_domain, hour_bucket
from tessera.plans.clickstream import EVENT_COLUMNS, EVENTS_SCHEMA, normalize, searches, top_search
from tessera.storage import work_dir
from tessera.streaming.changelog import ChangelogTable

ACTIVITY_SCHEMA = "time_bucket STRING, domain STRING, section STRING, user_id BIGINT, n BIGINT"
TERM_SCHEMA = "month_bucket STRING, term STRING, search_frequency BIGINT"


def read_event_stream(spark: SparkSession, events_folder: str, files_per_batch: int | None = None) -> DataFrame:
    """JSON event files from ``events_folder`` as a stream, typed by the declared schema.

    ``files_per_batch`` caps the files per micro-batch (no cap by default).
    """
    reader = spark.readStream.schema(EVENTS_SCHEMA)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.json(events_folder)


def _run(df: DataFrame, mode: str, checkpoint: str, table: ChangelogTable) -> None:
    query = (
        df.writeStream.outputMode(mode)
        .option("checkpointLocation", checkpoint)
        .foreachBatch(table.write_batch)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()


FIRST_SCHEMA = (
    "event_id BIGINT, first STRUCT<received_at: TIMESTAMP, action: STRING, timestamp: STRING, url: STRING, "
    "uid: BIGINT, user: STRUCT<id: BIGINT>>"
)


def events_stream_dedup(
    spark: SparkSession,
    events_folder: str,
    sink: str | None = None,
    checkpoint: str | None = None,
    files_per_batch: int | None = None,
) -> DataFrame:
    """One row per event, its first delivery, kept current as events stream in.

    The state holds one row per event id: the least delivery by arrival time,
    then action, timestamp, url and user id (NULLs first), so the result does
    not depend on batch boundaries, file order or restarts.  Each batch
    writes only the events it touched to the changelog table; the sink's
    current content is the latest row of each event.
    """
    base = work_dir(spark, "events_stream_dedup")
    table = ChangelogTable(spark, sink or f"{base}/sink", ["event_id"])
    events = read_event_stream(spark, events_folder, files_per_batch)
    first = F.min(
        F.struct(
            "received_at", "action", "timestamp", "url", F.col("user.id").alias("uid"), F.col("user").alias("user")
        )
    ).alias("first")
    _run(events.groupBy("event_id").agg(first), "update", checkpoint or f"{base}/checkpoint", table)
    current = table.current(FIRST_SCHEMA)
    return current.select("event_id", *[F.col(f"first.{c}").alias(c) for c in EVENT_COLUMNS[1:]])


def events_stream_hourly_activity(
    spark: SparkSession,
    events_folder: str,
    sink: str | None = None,
    checkpoint: str | None = None,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Hourly activity per domain and section, kept current as events arrive.

    The stream keeps one running count per (hour, domain, section, user);
    the result sums them per (hour, domain, section) and counts the distinct
    non-NULL users, so distinct counts stay exact however late events come.
    """
    base = work_dir(spark, "events_stream_hourly_activity")
    keys = ["time_bucket", "domain", "section", "user_id"]
    table = ChangelogTable(spark, sink or f"{base}/sink", keys)
    ev = normalize(read_event_stream(spark, events_folder, files_per_batch), keep_time=True)
    keyed = ev.select(hour_bucket("event_time").alias("time_bucket"), host_domain("host").alias("domain"), "section", "user_id")
    _run(keyed.groupBy(*keys).agg(F.count(F.lit(1)).alias("n")), "update", checkpoint or f"{base}/checkpoint", table)
    per_user = table.current(ACTIVITY_SCHEMA)
    return per_user.groupBy("time_bucket", "domain", "section").agg(
        F.sum("n").cast("bigint").alias("event_counts"), F.count("user_id").alias("user_counts")
    )


def events_stream_top_search(
    spark: SparkSession,
    events_folder: str,
    sink: str | None = None,
    checkpoint: str | None = None,
    files_per_batch: int | None = None,
) -> DataFrame:
    """The most searched term per month, kept current as events arrive."""
    base = work_dir(spark, "events_stream_top_search")
    table = ChangelogTable(spark, sink or f"{base}/sink", ["month_bucket", "term"])
    s = searches(normalize(read_event_stream(spark, events_folder, files_per_batch), keep_time=True))
    counts = s.groupBy("month_bucket", "term").agg(F.count("user_id").alias("search_frequency"))
    _run(counts, "update", checkpoint or f"{base}/checkpoint", table)
    return top_search(table.current(TERM_SCHEMA))
