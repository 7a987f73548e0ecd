"""Access-log jobs as Structured Streaming queries over a folder of log files.

Each query reads new files from ``log_folder`` as they appear, keeps its
progress in ``checkpoint`` and writes to ``sink``; running it again with the
same folders resumes where it stopped, and neither loses nor repeats lines.
``run`` processes everything available now and returns the sink's content.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.functions import truncate_instant
from tessera.plans.access_log import parse_access_log, with_instant
from tessera.storage import work_dir
from tessera.streaming.changelog import ChangelogTable

FIELDS_SCHEMA = (
    "host STRING, timestamp STRING, method STRING, endpoint STRING, protocol STRING, status INT, content_size INT"
)
STATUS_HOURLY_SCHEMA = "hour TIMESTAMP, status INT, n BIGINT"


def _lines(spark: SparkSession, log_folder: str, files_per_batch: int | None) -> DataFrame:
    reader = spark.readStream.format("text")
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.load(log_folder)


def access_log_stream_fields(
    spark: SparkSession,
    log_folder: str,
    sink: str | None = None,
    checkpoint: str | None = None,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Parse log lines as files arrive and append the fields to a Parquet sink.

    The file sink commits each batch in its own log, so a restart neither
    loses nor doubles lines.  Returns the sink's content after all files
    available now are processed.
    """
    base = work_dir(spark, "access_log_stream_fields")
    sink = sink or f"{base}/sink"
    checkpoint = checkpoint or f"{base}/checkpoint"
    fields = parse_access_log(_lines(spark, log_folder, files_per_batch))
    query = (
        fields.writeStream.format("parquet")
        .option("path", sink)
        .option("checkpointLocation", checkpoint)
        .outputMode("append")
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    return spark.read.schema(FIELDS_SCHEMA).parquet(sink)


def access_log_stream_status_hourly(
    spark: SparkSession,
    log_folder: str,
    sink: str | None = None,
    checkpoint: str | None = None,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Running request counts per UTC hour and status; late lines update their hour.

    No watermark is set, so a line however late still counts: the state holds
    one counter per (hour, status).  Updated counters go to a changelog table;
    the result is the latest counter of every key.
    """
    base = work_dir(spark, "access_log_stream_status_hourly")
    table = ChangelogTable(spark, sink or f"{base}/sink", ["hour", "status"])
    checkpoint = checkpoint or f"{base}/checkpoint"
    fields = with_instant(parse_access_log(_lines(spark, log_folder, files_per_batch)))
    counts = fields.groupBy(truncate_instant("instant", 3600).alias("hour"), "status").agg(
        F.count(F.lit(1)).alias("n")
    )
    query = (
        counts.writeStream.outputMode("update")
        .option("checkpointLocation", checkpoint)
        .foreachBatch(table.write_batch)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    return table.current(STATUS_HOURLY_SCHEMA)
