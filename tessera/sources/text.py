"""Plain-text lines in and out."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F


def read_lines(spark: SparkSession, path: str) -> DataFrame:
    """One row per line of the text files at ``path`` (a file, folder or glob).

    The single column is ``value STRING``; empty lines are kept.
    """
    return spark.read.text(path)


def write_lines(df: DataFrame, path: str, template: str, *cols: str | Column) -> None:
    """Write one text line per row, formatted with ``template`` (printf style).

    Lines land in part files under ``path``; the write fails when ``path``
    already exists, so an earlier result is never replaced silently.  Rows are
    written in no particular order unless the caller sorts first.
    """
    df.select(F.format_string(template, *cols).alias("value")).write.mode("errorifexists").text(path)
