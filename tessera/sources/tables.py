"""Columnar tables: reading named Parquet tables from a folder, writing result
tables, and splitting rows into accepted and quarantined parts in one pass."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tessera.storage import path_exists

ACCEPTED = "accepted"
REJECTED = "rejected"


def read_table(spark: SparkSession, folder: str, name: str, schema: StructType | str | None = None) -> DataFrame:
    """The Parquet table ``name`` stored as ``<folder>/<name>.parquet``.

    With ``schema`` the columns are read as declared (no inference from the
    file footers beyond matching by name).
    """
    reader = spark.read
    if schema is not None:
        reader = reader.schema(schema)
    return reader.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def write_table(df: DataFrame, path: str, *, partition_by: Sequence[str] = ()) -> DataFrame:
    """Write ``df`` as Parquet at a new ``path`` and return the written table.

    Reading the result back cuts the lineage: later steps start from the
    stored files instead of recomputing the plan.
    """
    writer = df.write.mode("errorifexists")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
    return df.sparkSession.read.parquet(path)


def rejection_reason(checks: Sequence[tuple[str, Column]]) -> Column:
    """The name of the first failed check, NULL when every check passes.

    Each check is ``(reason, condition)``; a NULL condition counts as failed.
    """
    reason = F.lit(None).cast("string")
    for name, cond in reversed(list(checks)):
        reason = F.when(~F.coalesce(cond, F.lit(False)), F.lit(name)).otherwise(reason)
    return reason


def split_valid(
    df: DataFrame, checks: Sequence[tuple[str, Column]], path: str
) -> tuple[DataFrame, DataFrame]:
    """Validate rows and write both parts in a single pass over the input.

    Rows passing every check land in ``<path>/verdict=accepted`` with their
    columns unchanged; the others land in ``<path>/verdict=rejected`` with an
    extra ``reason`` column naming the first failed check.  Every input row is
    written exactly once.  Returns ``(accepted, rejected)`` read back from the
    written folders.
    """
    cols = df.columns
    reason = rejection_reason(checks)
    marked = df.select(
        *cols,
        reason.alias("reason"),
    ).withColumn("verdict", F.when(F.col("reason").isNull(), F.lit(ACCEPTED)).otherwise(F.lit(REJECTED)))
    marked.write.mode("errorifexists").partitionBy("verdict").parquet(path)
    spark = df.sparkSession
    schema = marked.drop("verdict").schema

    def part(verdict: str) -> DataFrame:
        folder = f"{path}/verdict={verdict}"
        if path_exists(spark, folder):
            return spark.read.schema(schema).parquet(folder)
        return spark.createDataFrame([], schema)

    return part(ACCEPTED).select(*cols), part(REJECTED)
