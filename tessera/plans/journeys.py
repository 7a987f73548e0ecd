"""What users do over time: searches that lead to purchases, returning users, time to the first purchase.

Only events with a user and a readable event time take part.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tessera.operators import greatest_before
from tessera.plans.clickstream import DEDUP_SQL, NORMALIZED_SQL, SEARCH_MARKER, first_deliveries, normalize, ntz_seconds
from tessera.sources import read_table, write_table
from tessera.storage import work_dir

DAY = 86_400
WEEK = 7 * DAY


def _known(raw: DataFrame) -> DataFrame:
    events = normalize(raw, keep_time=True).where(F.col("user_id").isNotNull() & F.col("event_time").isNotNull())
    return events.withColumn("second", ntz_seconds("event_time")).withColumn("buys", F.lower("action") == "purchase")


def purchases_by_search(events: DataFrame, path: str) -> DataFrame:
    """``(term, n_searches, n_purchases, n_buyers)``: each purchase counts for the buyer's last search before it.

    ``events`` holds one row per event.  Only searches and purchases are kept,
    and the last search is looked up by ranges of a week, so users with very
    many events are spread over several tasks.
    """
    search = F.coalesce(F.col("cleaned_url").contains(SEARCH_MARKER), F.lit(False))
    steps = events.withColumn("searches", search).where(F.col("searches") | F.col("buys"))
    steps = write_table(steps.select("user_id", "second", "event_id", "term", "searches", "buys"), path)
    latest = F.when(F.col("searches"), F.struct("second", "event_id", "term"))
    credited = greatest_before(steps, ["user_id"], "second", latest, "search", span=WEEK)
    none = F.lit(None).cast("bigint")
    search_row = F.when(F.col("searches"), F.struct(F.col("term"), F.lit(1).alias("searched"), none.alias("buyer")))
    purchase_row = F.when(
        F.col("buys") & F.col("search").isNotNull(), F.struct(F.col("search.term").alias("term"), F.lit(0).alias("searched"), F.col("user_id").alias("buyer"))
    )
    rows = credited.select(F.explode(F.array(search_row, purchase_row)).alias("row")).where(F.col("row").isNotNull()).select("row.*")
    return rows.groupBy("term").agg(
        F.sum("searched").alias("n_searches"), F.count("buyer").alias("n_purchases"), F.count_distinct("buyer").alias("n_buyers")
    )


def events_search_purchases(spark: SparkSession, tables: str) -> DataFrame:
    """Which searched terms lead to purchases."""
    events = _known(first_deliveries(read_table(spark, tables, "web_events")))
    return purchases_by_search(events, work_dir(spark, "search-purchases"))


EVENTS_SEARCH_PURCHASES_SQL = NORMALIZED_SQL.replace("FROM web_events", "FROM (" + DEDUP_SQL + ")") + """
, k AS (SELECT * FROM n WHERE user_id IS NOT NULL AND event_time IS NOT NULL),
s AS (SELECT * FROM k WHERE cleaned_url LIKE '%/find/%'),
p AS (SELECT p.event_id, p.user_id, s.term, row_number() OVER (PARTITION BY p.event_id ORDER BY s.event_time DESC, s.event_id DESC) AS rn
      FROM k p JOIN s ON s.user_id = p.user_id AND s.event_time < p.event_time WHERE lower(p.action) = 'purchase')
SELECT t.term, t.n_searches, count(p.event_id) AS n_purchases, count(DISTINCT p.user_id) AS n_buyers
FROM (SELECT term, count(*) AS n_searches FROM s GROUP BY term) t LEFT JOIN p ON p.term IS NOT DISTINCT FROM t.term AND rn = 1
GROUP BY ALL
"""


def weekly_retention(events: DataFrame) -> DataFrame:
    """``(cohort_week, weeks_later, cohort_size, n_users, retention)`` for users first seen in the same week.

    Events are reduced to the distinct weeks of each user before anything else.
    """
    week = F.trunc(F.to_date("event_time"), "week")
    users = events.groupBy("user_id").agg(F.collect_set(week).alias("weeks"))
    active = users.select(F.array_min("weeks").alias("cohort_week"), F.explode("weeks").alias("week"))
    later = (F.datediff("week", "cohort_week") / 7).cast("int")
    counts = active.groupBy("cohort_week", later.alias("weeks_later")).agg(F.count(F.lit(1)).alias("n_users"))
    # One row per pair of weeks is left here.
    first = F.max(F.when(F.col("weeks_later") == 0, F.col("n_users"))).over(Window.partitionBy("cohort_week"))
    sized = counts.withColumn("cohort_size", first)
    return sized.select("cohort_week", "weeks_later", "cohort_size", "n_users", (F.col("n_users") / F.col("cohort_size")).alias("retention"))


def events_weekly_retention(spark: SparkSession, tables: str) -> DataFrame:
    """How many of the users first seen in a week come back in each later week."""
    return weekly_retention(_known(read_table(spark, tables, "web_events")))


_KNOWN_SQL = NORMALIZED_SQL + ", k AS (SELECT * FROM n WHERE user_id IS NOT NULL AND event_time IS NOT NULL)"

EVENTS_WEEKLY_RETENTION_SQL = _KNOWN_SQL + """
, w AS (SELECT DISTINCT user_id, date_trunc('week', event_time)::DATE AS week FROM k),
c AS (SELECT user_id, min(week) AS cohort_week FROM w GROUP BY user_id),
s AS (SELECT cohort_week, count(*) AS cohort_size FROM c GROUP BY 1),
r AS (SELECT cohort_week, ((week - cohort_week) // 7)::INT AS weeks_later, count(*) AS n_users FROM w JOIN c USING (user_id) GROUP BY ALL)
SELECT cohort_week, weeks_later, cohort_size, n_users, n_users / cohort_size AS retention FROM r JOIN s USING (cohort_week)
"""


def time_to_purchase(events: DataFrame) -> DataFrame:
    """``(days, n_at_risk, n_buyers, share_bought)``: how long after their first event users buy.

    Users who have not bought count as long as they were watched, up to the
    latest event of all (a Kaplan-Meier estimate).  There is one row per
    number of days left when the shares are multiplied up.
    """
    users = events.groupBy("user_id").agg(F.min("second").alias("first"), F.min(F.when(F.col("buys"), F.col("second"))).alias("bought"))
    latest = events.agg(F.max("second").alias("latest"))
    spans = users.join(F.broadcast(latest)).select(
        F.floor((F.coalesce("bought", "latest") - F.col("first")) / DAY).cast("int").alias("days"), F.col("bought").isNotNull().alias("bought")
    )
    counts = spans.groupBy("days").agg(F.count(F.lit(1)).alias("n"), F.count(F.when(F.col("bought"), F.lit(1))).alias("n_buyers"))
    longer, so_far = Window.orderBy(F.col("days").desc()), Window.orderBy("days")
    risk = counts.withColumn("n_at_risk", F.sum("n").over(longer)).where(F.col("n_buyers") > 0)
    stay = F.collect_list(1 - F.col("n_buyers") / F.col("n_at_risk")).over(so_far)
    bought = 1 - F.aggregate(stay, F.lit(1.0), lambda product, share: product * share)
    return risk.select("days", "n_at_risk", "n_buyers", bought.alias("share_bought"))


def events_time_to_purchase(spark: SparkSession, tables: str) -> DataFrame:
    """The share of new users with a first purchase within each number of days."""
    return time_to_purchase(_known(read_table(spark, tables, "web_events")))


EVENTS_TIME_TO_PURCHASE_SQL = _KNOWN_SQL + """
, u AS (SELECT user_id, min(event_time) AS first, min(event_time) FILTER (WHERE lower(action) = 'purchase') AS bought FROM k GROUP BY 1),
d AS (SELECT ((epoch(coalesce(bought, (SELECT max(event_time) FROM k)))::BIGINT - epoch(first)::BIGINT) // 86400)::INT AS days, bought IS NOT NULL AS b FROM u),
c AS (SELECT days, count(*) FILTER (WHERE b) AS n_buyers, sum(count(*)) OVER (ORDER BY days DESC)::BIGINT AS n_at_risk FROM d GROUP BY days)
SELECT days, n_at_risk, n_buyers, 1 - product(1 - n_buyers / n_at_risk) OVER (ORDER BY days) AS share_bought FROM c WHERE n_buyers > 0
"""
