"""Small reports built directly on the operators: labelled customers, group counts,
SQL with common table expressions, previews, printable labels, ordered
reports, strong similar pairs, shared cached inputs and key-spread counts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.functions import label, month_bucket
from tessera.operators import cached, count_by, preview, run_sql, sort_by, spread, with_group_count
from tessera.plans.clickstream import EVENTS_HOURLY_ACTIVITY_SQL, EVENTS_TOP_SEARCH_MONTHLY_SQL, NORMALIZED_SQL, hourly_activity, normalize, searches
from tessera.plans.similarity import MIN_PAIRS, MIN_SCORE, SIMILARITY_SCORES_SQL, most_rated_movie, scores_with
from tessera.plans.spend import top_spenders
from tessera.sources import read_table


def customer_nations(spark: SparkSession, tables: str) -> DataFrame:
    """Every customer with the name of its nation, NULL for an unknown one."""
    nation = read_table(spark, tables, "nation").select(F.col("n_nationkey").alias("c_nationkey"), F.col("n_name").alias("nation"))
    customers = read_table(spark, tables, "customer").select("c_custkey", "c_nationkey")
    return customers.join(nation, "c_nationkey", "left").select("c_custkey", "c_nationkey", "nation")


CUSTOMER_NATIONS_SQL = """
SELECT c_custkey, c_nationkey, n_name AS nation FROM customer LEFT JOIN nation ON c_nationkey = n_nationkey
"""


def search_group_counts(spark: SparkSession, tables: str) -> DataFrame:
    """Every search row with the number of identified searches of its month and action."""
    s = searches(normalize(read_table(spark, tables, "web_events"), keep_time=True))
    rows = s.select("event_id", "month_bucket", "action", "user_id")
    return with_group_count(rows, ["month_bucket", "action"], "user_id", name="group_searches").drop("user_id")


SEARCH_GROUP_COUNTS_SQL = NORMALIZED_SQL + """
, s AS (SELECT event_id, strftime(event_time, '%Y%m') AS month_bucket, action, user_id FROM n
        WHERE cleaned_url LIKE '%/find/%' AND event_time IS NOT NULL)
SELECT event_id, month_bucket, action,
       count(user_id) OVER (PARTITION BY month_bucket, action) AS group_searches
FROM s
"""

MONTHLY_WINNERS = """
WITH hits AS (
  SELECT month, term, count(user_id) AS n FROM events
  WHERE contains(cleaned_url, '/find/') AND month IS NOT NULL GROUP BY month, term
), best AS (
  SELECT month, min(struct(-n AS fewer, isnull(term) AS unnamed, term)) AS first FROM hits GROUP BY month
)
SELECT month AS month_bucket, first.term, -first.fewer AS search_frequency FROM best
"""


def top_search_sql(spark: SparkSession, tables: str) -> DataFrame:
    """The most searched term per month, stated as SQL with chained common table expressions."""
    ev = normalize(read_table(spark, tables, "web_events"), keep_time=True)
    return run_sql(spark, MONTHLY_WINNERS, events=ev.withColumn("month", month_bucket("event_time")))


TOP_SEARCH_SQL = EVENTS_TOP_SEARCH_MONTHLY_SQL


def people_preview(spark: SparkSession, tables: str, n: int = 5) -> DataFrame:
    """The first ``n`` people by id."""
    persons = read_table(spark, tables, "persons")
    return preview(persons, n, order=[F.col("person_id"), F.col("name"), F.col("age"), F.col("num_friends")])


PEOPLE_PREVIEW_SQL = "SELECT * FROM persons ORDER BY person_id, name, age, num_friends LIMIT 5"


def top_spender_labels(spark: SparkSession, tables: str) -> DataFrame:
    """The top spenders as fixed-width printable lines: id padded to 10, total with 2 decimals."""
    top = top_spenders(spark, tables)
    return top.select(label("%-10d %12.2f", "customer_id", "total_spent").alias("label"))


TOP_SPENDER_LABELS_SQL = """
SELECT printf('%-10d %12.2f', customer_id, total_spent) AS label FROM (
  SELECT customer_id, sum(round(amount::DOUBLE, 2)::DECIMAL(18,2))::DOUBLE AS total_spent
  FROM spend_lines GROUP BY customer_id ORDER BY total_spent DESC NULLS LAST, customer_id LIMIT 5)
"""


def hourly_activity_ordered(spark: SparkSession, tables: str) -> DataFrame:
    """Hourly activity ordered by domain, hour bucket and section (NULLs first)."""
    act = hourly_activity(normalize(read_table(spark, tables, "web_events"), keep_time=True))
    return sort_by(act, "domain", "time_bucket", "section")


HOURLY_ACTIVITY_ORDERED_SQL = EVENTS_HOURLY_ACTIVITY_SQL


def strong_pairs_of_most_rated(
    spark: SparkSession, tables: str, min_score: float = MIN_SCORE, min_pairs: int = MIN_PAIRS
) -> DataFrame:
    """Similar pairs of the most-rated movie, above strict thresholds; only its raters are paired."""
    ratings = read_table(spark, tables, "ratings").select("user_id", "movie_id", "rating")
    chosen = most_rated_movie(ratings)
    strong = scores_with(ratings, chosen).where((F.col("score") > min_score) & (F.col("num_pairs") > min_pairs))
    both = strong.join(F.broadcast(chosen.select(F.col("movie_id").alias("m"))), F.col("movie_id") != F.col("m"))
    return both.select(F.least("movie_id", "m").alias("item1"), F.greatest("movie_id", "m").alias("item2"), "score", "num_pairs")


STRONG_PAIRS_OF_MOST_RATED_SQL = """
WITH s AS (""" + SIMILARITY_SCORES_SQL + """),
m AS (SELECT arg_min(movie_id, (-n, movie_id)) AS m FROM (SELECT movie_id, count(*) AS n FROM ratings GROUP BY 1))
SELECT item1, item2, score, num_pairs FROM s, m WHERE (item1 = m OR item2 = m) AND score > 0.97 AND num_pairs > 50
"""


def cached_age_summary(spark: SparkSession, tables: str) -> DataFrame:
    """Head count and mean friends per age from one cached read of the people table."""
    people = cached(read_table(spark, tables, "persons").select("age", "num_friends"))
    counts = count_by(people, "age")
    means = people.groupBy("age").agg(F.avg(F.col("num_friends").cast("double")).alias("mean_friends"))
    return counts.join(means, counts["age"].eqNullSafe(means["age"])).select(counts["age"], "n", "mean_friends")


CACHED_AGE_SUMMARY_SQL = "SELECT age, count(*) AS n, avg(num_friends::DOUBLE) AS mean_friends FROM persons GROUP BY age"


def ratings_per_user_spread(spark: SparkSession, tables: str, parts: int | None = None) -> DataFrame:
    """Rating rows per user after hash-partitioning the ratings by user."""
    ratings = read_table(spark, tables, "ratings").select("user_id")
    return count_by(spread(ratings, ["user_id"], parts), "user_id")


RATINGS_PER_USER_SPREAD_SQL = "SELECT user_id, count(*) AS n FROM ratings GROUP BY user_id"
