"""JSON Lines documents, nested objects included."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

# Timestamps keep their microseconds when written to JSON text; any ISO 8601 form is read.
TIMESTAMP_FORMAT = "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX"


def read_json(spark: SparkSession, path: str, schema: StructType | str | None = None) -> DataFrame:
    """Read JSON Lines (one document per line).

    With ``schema`` nothing is inferred and a field of the wrong type becomes
    NULL; without it Spark infers the schema in an extra pass.  Nested objects
    become struct columns (``col("user.id")``).
    """
    reader = spark.read.option("mode", "PERMISSIVE")
    if schema is not None:
        reader = reader.schema(schema)
    return reader.json(path)


def write_json(df, path: str) -> None:
    """Write JSON Lines; fails when ``path`` exists."""
    df.write.mode("errorifexists").option("timestampFormat", TIMESTAMP_FORMAT).json(path)
