"""The one Python UDF: mapping codes to labels from a small broadcast dictionary.

Prefer a join with the dimension table (``with_titles``) whenever the mapping
is a table; this exists for mappings that live in code and are small.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Largest mapping accepted; it is shipped to every executor.
MAX_MAPPING_ENTRIES = 100_000


def map_values(df: DataFrame, col: str, mapping: Mapping, out: str = "label") -> DataFrame:
    """Add ``out``: ``mapping[col]`` as text, NULL for an unknown or NULL key.

    The mapping is broadcast once per executor and applied in Arrow batches.
    """
    if len(mapping) > MAX_MAPPING_ENTRIES:
        raise ValueError(f"mapping has {len(mapping)} entries; join with a table instead")
    bc = df.sparkSession.sparkContext.broadcast(dict(mapping))

    @F.udf("string", useArrow=True)
    def _lookup(key):
        value = bc.value.get(key)
        return None if value is None else str(value)

    return df.withColumn(out, _lookup(F.col(col)))
