"""Weather station reports over daily observations.

Readings are tenths of a degree Celsius for ``TMAX``, ``TMIN``, ``TAVG`` and
tenths of a millimetre for ``PRCP`` and ``SNOW``; kinds are matched exactly and
readings always compared as numbers.  Rows with a quality flag carry absurd
values: the validated reports leave them out, the legacy ones keep them.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.functions import to_fahrenheit
from tessera.operators import first_per_group, kind_range, where_equal
from tessera.sources import read_csv, read_table, split_valid
from tessera.storage import work_dir

READINGS_SCHEMA = "station_id STRING, obs_date BIGINT, measure_type STRING, reading FLOAT"


def _clean(readings: DataFrame) -> DataFrame:
    return readings.where(F.col("q_flag").isNull() & F.col("reading").isNotNull())


def _tenths(c: str | Column) -> Column:
    col = F.col(c) if isinstance(c, str) else c
    return col.cast("double") / F.lit(10)


def station_min_fahrenheit(spark: SparkSession, readings_csv: str) -> DataFrame:
    """Lowest TMIN reading per station in Fahrenheit, rounded to 2 places.

    Reads headerless CSV ``station, date, kind, value`` with the declared
    schema.  All TMIN rows count, flagged ones too; NULL when a station's TMIN
    readings are all NULL.
    """
    readings = read_csv(spark, readings_csv, READINGS_SCHEMA)
    tmin = where_equal(readings, "measure_type", "TMIN")
    return tmin.groupBy("station_id").agg(to_fahrenheit(F.min("reading"), scale=0.1).alias("min_fahrenheit"))


def station_min_max(spark: SparkSession, tables: str) -> DataFrame:
    """Per station: lowest TMIN and highest TMAX reading in stored units, flagged rows included."""
    readings = read_table(spark, tables, "weather_readings")
    return kind_range(readings, "station_id", "measure_type", "reading")


STATION_MIN_MAX_SQL = """
SELECT station_id,
       min(CASE WHEN measure_type = 'TMIN' THEN reading::DOUBLE END) AS min_reading,
       max(CASE WHEN measure_type = 'TMAX' THEN reading::DOUBLE END) AS max_reading
FROM weather_readings WHERE measure_type IN ('TMIN', 'TMAX') GROUP BY station_id
"""


def weather_quality_split(spark: SparkSession, tables: str, out: str | None = None) -> DataFrame:
    """Set aside flagged or empty readings and write the clean rest as a table.

    Accepted rows (no quality flag, a reading present) are written unchanged
    to ``<out>/verdict=accepted`` and returned; rejected rows go to
    ``<out>/verdict=rejected`` with the reason.
    """
    out = out or work_dir(spark, "weather_quality_split")
    readings = read_table(spark, tables, "weather_readings")
    checks = [("quality flag set", F.col("q_flag").isNull()), ("reading missing", F.col("reading").isNotNull())]
    accepted, _ = split_valid(readings, checks, out)
    return accepted


WEATHER_QUALITY_SPLIT_SQL = "SELECT * FROM weather_readings WHERE q_flag IS NULL AND reading IS NOT NULL"


def station_daily_range(spark: SparkSession, tables: str) -> DataFrame:
    """Per station and day with both kinds: highest TMAX, lowest TMIN and their difference, in degrees."""
    readings = _clean(read_table(spark, tables, "weather_readings"))
    day = kind_range(readings, ["station_id", "obs_date"], "measure_type", "reading")
    both = day.where(F.col("min_reading").isNotNull() & F.col("max_reading").isNotNull())
    tmax = _tenths("max_reading")
    tmin = _tenths("min_reading")
    return both.select("station_id", "obs_date", tmax.alias("tmax_c"), tmin.alias("tmin_c"), (tmax - tmin).alias("range_c"))


STATION_DAILY_RANGE_SQL = """
SELECT station_id, obs_date, tmax_c, tmin_c, tmax_c - tmin_c AS range_c FROM (
  SELECT station_id, obs_date,
         max(CASE WHEN measure_type = 'TMAX' THEN reading::DOUBLE END) / 10 AS tmax_c,
         min(CASE WHEN measure_type = 'TMIN' THEN reading::DOUBLE END) / 10 AS tmin_c
  FROM weather_readings WHERE q_flag IS NULL AND reading IS NOT NULL
  GROUP BY station_id, obs_date) t
WHERE tmax_c IS NOT NULL AND tmin_c IS NOT NULL
"""


def station_monthly_summary(spark: SparkSession, tables: str) -> DataFrame:
    """Per station and month (yyyymm): clean-reading count, extremes in degrees, precipitation in mm."""
    readings = _clean(read_table(spark, tables, "weather_readings"))
    kind = F.col("measure_type")
    value = F.col("reading").cast("double")
    return readings.groupBy("station_id", (F.col("obs_date") / 100).cast("bigint").alias("month")).agg(
        F.count(F.lit(1)).alias("n_readings"),
        (F.min(F.when(kind == "TMIN", value)) / 10).alias("min_tmin_c"),
        (F.max(F.when(kind == "TMAX", value)) / 10).alias("max_tmax_c"),
        (F.sum(F.when(kind == "PRCP", value)) / 10).alias("total_prcp_mm"),
    )


STATION_MONTHLY_SUMMARY_SQL = """
SELECT station_id, obs_date // 100 AS month, count(*) AS n_readings,
       min(CASE WHEN measure_type = 'TMIN' THEN reading::DOUBLE END) / 10 AS min_tmin_c,
       max(CASE WHEN measure_type = 'TMAX' THEN reading::DOUBLE END) / 10 AS max_tmax_c,
       sum(CASE WHEN measure_type = 'PRCP' THEN reading::DOUBLE END) / 10 AS total_prcp_mm
FROM weather_readings WHERE q_flag IS NULL AND reading IS NOT NULL
GROUP BY station_id, obs_date // 100
"""


def station_coldest_day(spark: SparkSession, tables: str) -> DataFrame:
    """Per station: its lowest clean TMIN in degrees and the earliest date it occurred."""
    readings = _clean(read_table(spark, tables, "weather_readings"))
    tmin = where_equal(readings, "measure_type", "TMIN").select(
        "station_id", "obs_date", F.col("reading").cast("double").alias("reading")
    )
    first = first_per_group(tmin, ["station_id"], [F.col("reading"), F.col("obs_date")], ["obs_date", "reading"])
    return first.select("station_id", "obs_date", _tenths("reading").alias("tmin_c"))


STATION_COLDEST_DAY_SQL = """
SELECT station_id, arg_min(obs_date, (reading::DOUBLE, obs_date)) AS obs_date, min(reading::DOUBLE) / 10 AS tmin_c
FROM weather_readings WHERE q_flag IS NULL AND reading IS NOT NULL AND measure_type = 'TMIN'
GROUP BY station_id
"""
