"""Operators that prepare text corpora for language-model training.

Each module holds one operator over a ``documents`` table (``doc_id``,
``text`` and any further columns) and, at its end, a query function taking
``(spark, tables)`` that applies it to a folder of Parquet tables.
"""
