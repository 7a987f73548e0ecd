"""tessera: analytics jobs written as Spark DataFrame plans.

The package reads delimited, JSON and plain-text data, and runs people and
purchase reports, weather summaries, movie rating statistics, item-to-item
cosine similarity with recommendations, graph degree and breadth-first
search, word counts, access-log parsing and clickstream reports, in batch and
as Structured Streaming queries.

Layout:

* ``sources``    readers and writers (text lines, CSV, JSON, tables, quarantine)
* ``functions``  column expressions (tokenizers, URL parts, time buckets, ...)
* ``operators``  DataFrame-to-DataFrame building blocks (aggregates, joins, top-k)
* ``plans``      the analyses, one function per job
* ``streaming``  the same analyses kept current over a growing input folder
"""

__all__ = ["functions", "operators", "plans", "sources", "streaming", "storage"]
