"""URL filtering by explicit rules and by a tree of path templates.

Rules name a host and a path prefix and hold for the host's subdomains too.
URLs without a rule are judged by their template: per host, many rare segments
at one place of the path become a wildcard, sibling branches whose labelled pages look
alike are merged, and a template is blocked when its labelled pages, smoothed
towards the overall rate, are mostly bad.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.llm.documents import ascii_lower
from tessera.sources import read_table, write_table
from tessera.storage import work_dir

# Host and path prefix -> verdict.
RULES = [("net", "/", "block"), ("example.net", "/en/", "allow"), ("example.com", "/de/", "block"), ("org", "/fr/", "allow")]
# Segments with fewer pages than BRANCH_PAGES are variable where at least VALUES of them meet.
VALUES = 8
BRANCH_PAGES = 4
# Branches within this many standard errors of their siblings' common rate are merged.
ALIKE = 2.0
# Labelled pages that the overall rate counts for, and the share of bad ones from which a template is blocked.
PRIOR_PAGES = 5.0
MAX_BAD = 0.5


def host_and_path(url: Column) -> tuple[Column, Column]:
    """The host in lower case and the path; both empty for NULL and for text without ``://``."""
    rest = F.coalesce(F.regexp_extract(url, r"(?s)^.*?://(.*)$", 1), F.lit(""))
    host = ascii_lower(F.regexp_extract(rest, r"(?s)^([^/?#]*)", 1))
    return host, F.regexp_extract(rest, r"(?s)^[^/?#]*([^?#]*)", 1)


def with_rules(pages: DataFrame, rules: Sequence[tuple[str, str, str]]) -> DataFrame:
    """``pages (host, path, ...)`` with ``rule`` and ``rule_verdict`` of the longest fitting rule, else NULL.

    Rules are looked up once per different host, by the host and each of its
    parent domains.
    """
    table = pages.sparkSession.createDataFrame(list(rules), "on STRING, prefix STRING, says STRING")
    hosts = pages.select("host").distinct()
    labels = F.split("host", r"\.")
    parents = F.transform(F.sequence(F.lit(1), F.size(labels)), lambda i: F.array_join(F.slice(labels, i, F.size(labels)), "."))
    fitting = hosts.select("host", F.explode(parents).alias("on")).join(table, "on")
    rule = F.struct(F.length(F.concat("on", "prefix")).alias("n"), F.concat("on", "prefix").alias("rule"), "prefix", "says")
    lists = fitting.groupBy("host").agg(F.sort_array(F.collect_set(rule), asc=False).alias("rules"))
    first = F.get(F.filter("rules", lambda r: F.startswith(F.col("path"), r["prefix"])), 0)
    return pages.join(lists, "host", "left").withColumn("hit", first).select(
        *pages.columns, F.col("hit.rule").alias("rule"), F.col("hit.says").alias("rule_verdict")
    )


def templates(paths: DataFrame) -> DataFrame:
    """``(host, path, template)`` for counted ``paths (host, path, pages, labelled, bad)``.

    The tree is built level by level.  At each node the segments are counted;
    many rare ones become ``*``, and of the others those with a common rate
    of bad pages become ``+``.  A branch ends with its paths, or where its
    labelled pages are all good or all bad, as more segments tell nothing then.
    """
    segments = F.filter(F.split("path", "/"), lambda s: s != "")
    tree, level, ended = paths.select("*", segments.alias("segments"), F.lit("").alias("template")), 0, []
    while True:
        segment = F.coalesce(F.get("segments", F.lit(level)), F.lit(""))
        tree = tree.withColumn("segment", segment)
        branches = tree.groupBy("host", "template", "segment").agg(*[F.sum(c).alias(c) for c in ("pages", "labelled", "bad")])
        rare = (F.col("pages") < BRANCH_PAGES) & (F.col("segment") != "")
        nodes = branches.groupBy("host", "template").agg(
            F.count_if(rare).alias("rare_values"), (F.sum("bad") / F.greatest(F.sum("labelled"), F.lit(1))).alias("rate")
        )
        error = F.sqrt(F.col("rate") * (1 - F.col("rate")) / F.greatest("labelled", F.lit(1)))
        alike = F.abs(F.col("bad") / F.greatest("labelled", F.lit(1)) - F.col("rate")) <= ALIKE * error
        grows = (F.col("segment") != "") & (F.col("rate") > 0) & (F.col("rate") < 1)
        name = F.when(~grows, "").when(rare & (F.col("rare_values") >= VALUES), "/*").when(
            (F.col("labelled") == 0) | alike, "/+").otherwise(F.concat(F.lit("/"), "segment"))
        named = branches.join(nodes, ["host", "template"]).select("host", "template", "segment", name.alias("name"), grows.alias("grows"))
        tree = tree.join(named, ["host", "template", "segment"]).withColumn("template", F.concat("template", "name"))
        # Each level reads the tree several times, so it is stored instead of computed anew.
        tree = write_table(tree.drop("name", "segment"), work_dir(paths.sparkSession, "url-tree"))
        ended.append(tree.where("NOT grows").select("host", "path", "template", "pages", "labelled", "bad"))
        tree, level = tree.where("grows").drop("grows"), level + 1
        if tree.isEmpty():
            return reduce(DataFrame.unionAll, ended)


def judge_urls(
    pages: DataFrame, labelled: DataFrame, rules: Sequence[tuple[str, str, str]] = RULES
) -> DataFrame:
    """``(page_id, host, path, rule, verdict)`` for every row of ``pages (page_id, url)``.

    ``labelled (page_id, bad)`` says of some pages whether they are bad (0 or
    1).  A rule decides where one fits, else the template of the path; pages
    of templates without labels follow the overall rate.  NULL urls have an
    empty host and path and share one template.
    """
    host, path = host_and_path(F.col("url"))
    rows = pages.select("page_id", host.alias("host"), path.alias("path"))
    marks = labelled.groupBy(F.col("page_id").alias("marked")).agg(F.max("bad").alias("bad"))
    counted = rows.join(marks, F.col("page_id") == F.col("marked"), "left").groupBy("host", "path").agg(
        F.count(F.lit(1)).alias("pages"), F.count("bad").alias("labelled"), F.coalesce(F.sum("bad"), F.lit(0)).alias("bad")
    )
    tree = write_table(templates(counted), work_dir(pages.sparkSession, "url-templates"))
    overall = tree.agg(F.sum("bad") / F.greatest(F.sum("labelled"), F.lit(1))).first()[0] or 0.0
    purity = (F.sum("bad") + PRIOR_PAGES * overall) / (F.sum("labelled") + PRIOR_PAGES)
    judged = tree.groupBy("host", "template").agg((purity > MAX_BAD).alias("blocked"))
    by_path = tree.join(judged, ["host", "template"]).select("host", "path", "blocked")
    verdict = F.coalesce("rule_verdict", F.when(F.col("blocked"), "block").otherwise("allow"))
    return with_rules(rows, rules).join(by_path, ["host", "path"], "left").select(
        "page_id", "host", "path", "rule", verdict.alias("verdict")
    )


def page_verdicts(spark: SparkSession, tables: str) -> DataFrame:
    """A verdict for every page; pages are labelled through the document whose id their path ends in."""
    pages = read_table(spark, tables, "pages").select("page_id", "url")
    number = F.regexp_extract(host_and_path(F.col("url"))[1], r"(\d+)[^/\d]*/?$", 1).try_cast("bigint")
    labels = read_table(spark, tables, "labels").select(
        "doc_id", ((F.col("quality") == 0) | (F.col("toxic") == 1)).cast("int").alias("bad")
    )
    marked = pages.select("page_id", number.alias("doc_id")).join(labels, "doc_id").select("page_id", "bad")
    return judge_urls(pages, marked)
