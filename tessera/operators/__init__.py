"""DataFrame-to-DataFrame building blocks shared by the analyses."""
from tessera.operators.earlier import greatest_before
from tessera.operators.joins import co_rated_pairs, least_title, pair_moments, rating_moments, salted_join, with_titles
from tessera.operators.ranking import extremes, first_per_group, preview, sort_by, top_k, top_per_group
from tessera.operators.relational import (
    activity,
    count_by,
    derive,
    histogram,
    kind_range,
    mean_by,
    min_by_key,
    project,
    run_sql,
    sum_by,
    where_contains,
    where_equal,
    where_range,
    with_group_count,
)
from tessera.operators.udf import map_values

__all__ = [
    "activity",
    "count_by",
    "derive",
    "extremes",
    "first_per_group",
    "greatest_before",
    "histogram",
    "kind_range",
    "least_title",
    "map_values",
    "mean_by",
    "min_by_key",
    "preview",
    "project",
    "rating_moments",
    "run_sql",
    "salted_join",
    "sort_by",
    "sum_by",
    "top_k",
    "top_per_group",
    "where_contains",
    "where_equal",
    "where_range",
    "with_group_count",
    "with_titles",
]
