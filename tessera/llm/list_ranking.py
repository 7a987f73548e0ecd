"""Sums along a linked list whose items lie anywhere in the cluster."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tessera.sources import write_table

END = -1
# A list of at most this many items is summed in one task.
SHORT_LIST = 100_000


def _sums_of_short_list(batches: Iterator[pa.RecordBatch], sums: list[str]) -> Iterator[pa.RecordBatch]:
    """The sums before each item, by doubling the distance that every item looks ahead."""
    found = list(batches)
    if not found:
        return
    table = pa.Table.from_batches(found)
    ids = table["id"].to_numpy()
    order = np.argsort(ids)
    ids, after = ids[order], table["next"].to_numpy()[order]
    # The place behind the last item stands for the end and adds nothing.
    ahead = np.append(np.where(after == END, len(ids), np.searchsorted(ids, after)), len(ids))
    rest = [np.append(table[c].to_numpy()[order], 0) for c in sums]
    while (ahead < len(ids)).any():
        rest = [r + r[ahead] for r in rest]
        ahead = ahead[ahead]
    before = [r.max() - r[:-1] for r in rest]
    yield pa.RecordBatch.from_arrays([pa.array(ids), *map(pa.array, before)], names=["id", *sums])


def sums_before(items: DataFrame, sums: list[str], path: str, short: int = SHORT_LIST) -> DataFrame:
    """``(id, *sums)``: for every item of one linked list the sums over all items before it.

    ``items`` is a stored table ``(id, next, *sums)`` of 64-bit integers, none of the sums
    negative; ``next`` of the last item is -1.  Every round tosses a coin per
    item and takes out those with heads whose predecessor has tails, about a
    quarter of the list: the predecessor takes over their sums and their
    successor.  When at most ``short`` items are left, one task sums them, and
    the rounds are undone in reverse, each item adding its predecessor's old
    sums to that one's result.  The work over all rounds is about four times the list.
    """
    live, removed = items.select("id", "next", *sums), []
    while live.count() > short:
        turn = len(removed)

        def heads(item: Column) -> Column:
            return (item != END) & (F.xxhash64(item, F.lit(turn)) % 2 == 0)

        keeps = live.where(~heads(F.col("id")))
        takes = keeps.where(heads(F.col("next"))).select(*[F.col(c).alias(f"_{c}") for c in live.columns])
        met = takes.join(live.where(heads(F.col("id"))), F.col("_next") == F.col("id"), "right")
        none = F.lit(None).cast("bigint")
        alone = F.col("_id").isNull()
        merged = F.struct(
            F.coalesce("_id", "id").alias("id"),
            F.col("next"),
            *[(F.coalesce(F.col(f"_{c}"), F.lit(0)) + F.col(c)).alias(c) for c in sums],
            none.alias("taken_by"),
        )
        gone = F.struct(F.col("id"), F.col("next"), *[F.col(f"_{c}").alias(c) for c in sums], F.col("_id").alias("taken_by"))
        pairs = met.select(F.explode(F.when(alone, F.array(merged)).otherwise(F.array(merged, gone))).alias("item")).select("item.*")
        rest = keeps.where(~heads(F.col("next"))).withColumn("taken_by", none)
        both = pairs.unionByName(rest).withColumn("gone", F.col("taken_by").isNotNull().cast("int"))
        stored = write_table(both, f"{path}/removal={turn}", partition_by=["gone"])
        live = stored.where(F.col("gone") == 0).select("id", "next", *sums)
        removed.append(stored.where(F.col("gone") == 1).select("id", "taken_by", *sums))
    schema = ", ".join(f"{c} BIGINT" for c in ("id", *sums))
    last = live.repartition(1).mapInArrow(lambda batches: _sums_of_short_list(batches, sums), schema)
    known = write_table(last, f"{path}/short")
    for turn in range(len(removed) - 1, -1, -1):
        back = removed[turn].select("id", F.col("taken_by"), *[F.col(c).alias(f"_{c}") for c in sums])
        found = back.join(known.withColumnRenamed("id", "taken_by"), "taken_by").select(
            "id", *[(F.col(c) + F.col(f"_{c}")).alias(c) for c in sums]
        )
        known = known.unionByName(write_table(found, f"{path}/return={turn}"))
    return known
