"""A fault-tolerant table for the updated rows of a streaming aggregation.

In ``update`` output mode each micro-batch emits the current aggregate of
every key it touched.  ``ChangelogTable`` appends those rows, tagged with the
batch id, into a new attempt folder per batch; a batch replayed after a
failure finds its committed attempt and writes nothing, and an interrupted
attempt is ignored.  The current result is the row of each key from its
latest batch.  Writes are proportional to the keys a batch touches, not to
the size of the result.
"""

from __future__ import annotations

import uuid
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.operators import first_per_group
from tessera.storage import is_committed, list_dirs

BATCH_COL = "_batch"


class ChangelogTable:
    """Changelog of updated rows, compacted into a snapshot every ``compact_every`` batches.

    Reading the current rows takes the latest committed snapshot and the
    batches after it, so reads stay proportional to the live keys plus recent
    updates however long the stream runs.
    """

    def __init__(self, spark: SparkSession, path: str, keys: Sequence[str], compact_every: int = 100):
        self.spark = spark
        self.path = path.rstrip("/")
        self.keys = list(keys)
        self.compact_every = compact_every

    def _committed(self, folder: str) -> str | None:
        for d in list_dirs(self.spark, folder):
            if d.startswith("attempt=") and is_committed(self.spark, f"{folder}/{d}"):
                return f"{folder}/{d}"
        return None

    def _attempt(self, folder: str) -> str:
        return f"{folder}/attempt={uuid.uuid4().hex[:12]}"

    def _numbered(self, prefix: str) -> dict[int, str]:
        """Number to committed folder for ``<prefix>=<n>`` entries."""
        found = {}
        for d in list_dirs(self.spark, self.path):
            if d.startswith(prefix + "="):
                p = self._committed(f"{self.path}/{d}")
                if p:
                    found[int(d.split("=", 1)[1])] = p
        return found

    def write_batch(self, batch: DataFrame, batch_id: int) -> None:
        """``foreachBatch`` callback: store the batch's updated rows once; compact now and then."""
        folder = f"{self.path}/batch={batch_id}"
        if self._committed(folder) is None:
            batch.withColumn(BATCH_COL, F.lit(batch_id).cast("bigint")).write.parquet(self._attempt(folder))
        if self.compact_every and batch_id > 0 and batch_id % self.compact_every == 0:
            self.compact(batch_id)

    def compact(self, upto: int) -> None:
        """Write the current rows as of batch ``upto`` as a snapshot (once)."""
        folder = f"{self.path}/snapshot={upto}"
        if self._committed(folder) is not None:
            return
        rows = self._rows(upto)
        if rows is not None:
            latest = first_per_group(rows, self.keys, [-F.col(BATCH_COL)], [c for c in rows.columns if c not in self.keys])
            latest.write.parquet(self._attempt(folder))

    def _rows(self, upto: int | None = None) -> DataFrame | None:
        snapshots = {n: p for n, p in self._numbered("snapshot").items() if upto is None or n <= upto}
        base = max(snapshots) if snapshots else -1
        batches = [p for n, p in sorted(self._numbered("batch").items()) if n > base and (upto is None or n <= upto)]
        paths = ([snapshots[base]] if snapshots else []) + batches
        if not paths:
            return None
        return self.spark.read.parquet(*paths)

    def current(self, ddl: str) -> DataFrame:
        """The latest row of every key, with the columns of the DDL schema ``ddl``."""
        schema = self.spark.createDataFrame([], ddl).schema
        cols = [f.name for f in schema.fields]
        rows = self._rows()
        if rows is None:
            return self.spark.createDataFrame([], schema)
        values = [c for c in cols if c not in self.keys]
        latest = first_per_group(rows, self.keys, [-F.col(BATCH_COL)], values)
        return latest.select(*cols)
