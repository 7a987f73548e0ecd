"""Purchase reports: spend per customer, top spenders, receipt totals, validated loads.

Purchase lines are ``customer_id, receipt_id, amount`` with the amount a
32-bit float of currency units.  Every amount is rounded to whole cents and
summed as a DECIMAL, so totals are exact and independent of row order and
partitioning, then returned as doubles.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.functions import cents
from tessera.operators import top_k
from tessera.sources import read_csv, read_table, split_valid
from tessera.storage import work_dir

SPEND_SCHEMA = "customer_id BIGINT, receipt_id BIGINT, amount FLOAT"


def spend_per_customer(lines: DataFrame) -> DataFrame:
    """``(customer_id, total_spent)``: exact cent sums, NULL when all amounts are NULL."""
    return lines.groupBy("customer_id").agg(F.sum(cents("amount")).cast("double").alias("total_spent"))


def customer_total_spend(spark: SparkSession, spend_csv: str) -> DataFrame:
    """Total spent per customer, from headerless CSV read with the declared schema."""
    return spend_per_customer(read_csv(spark, spend_csv, SPEND_SCHEMA))


def top_spenders(spark: SparkSession, tables: str, k: int = 5) -> DataFrame:
    """The ``k`` customers with the largest total spend; ties to the smaller id, NULL totals last."""
    totals = spend_per_customer(read_table(spark, tables, "spend_lines").select("customer_id", "amount"))
    return top_k(totals, [F.col("total_spent").desc_nulls_last(), F.col("customer_id")], k)


TOP_SPENDERS_SQL = """
SELECT customer_id, sum(round(amount::DOUBLE, 2)::DECIMAL(18,2))::DOUBLE AS total_spent
FROM spend_lines GROUP BY customer_id
ORDER BY total_spent DESC NULLS LAST, customer_id LIMIT 5
"""


def customer_receipt_totals(spark: SparkSession, tables: str) -> DataFrame:
    """Per receipt: its customer, line count (repeats included) and exact cent total."""
    lines = read_table(spark, tables, "spend_lines")
    return lines.groupBy("receipt_id").agg(
        F.min("customer_id").alias("customer_id"),
        F.count(F.lit(1)).alias("n_lines"),
        F.sum(cents("amount")).cast("double").alias("total"),
    )


CUSTOMER_RECEIPT_TOTALS_SQL = """
SELECT receipt_id, min(customer_id) AS customer_id, count(*) AS n_lines,
       sum(round(amount::DOUBLE, 2)::DECIMAL(18,2))::DOUBLE AS total
FROM spend_lines GROUP BY receipt_id
"""


def spend_lines_load(spark: SparkSession, spend_csv: str, out: str | None = None) -> DataFrame:
    """Load purchase-line CSV with the declared schema and quarantine incomplete lines.

    A line with an unreadable field is rejected with its raw text in
    ``_corrupt_record``, one with a missing field with the name of the first
    such field as its reason.  Accepted lines are written to
    ``<out>/verdict=accepted`` and returned; rejected ones go to
    ``<out>/verdict=rejected``.  Each input line lands in exactly one part.
    """
    out = out or work_dir(spark, "spend_lines_load")
    # The reader keeps the text of lines that do not fit the schema in this column.
    lines = read_csv(spark, spend_csv, f"{SPEND_SCHEMA}, _corrupt_record STRING")
    present = {c: F.col(c).isNotNull() for c in ("customer_id", "receipt_id", "amount")}
    complete = present["customer_id"] & present["receipt_id"] & present["amount"]
    checks = [("unreadable field", complete | F.col("_corrupt_record").isNull()), *((f"missing {c}", there) for c, there in present.items())]
    accepted, _ = split_valid(lines, checks, out)
    return accepted.drop("_corrupt_record")
