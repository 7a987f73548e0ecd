"""A Merkle tree over the rows of a dataset, and checks of single rows against its root.

Every row has a digest.  The rows of one source form a tree in which up to 16
consecutive nodes share a parent, and the roots of the sources form one more
tree above them.  All digests are SHA-256 in hex, so a child fills exactly one
block of its parent's hash.  A parent keeps a copy of the hash state before
each of its children; checking a changed child resumes that state and hashes
only the child and its right siblings.

The tree is built and walked in blocks of two levels (256 nodes), so that no
task holds more than a block, however many rows a source has.
"""

from __future__ import annotations

import hashlib
import string
from collections.abc import Iterator, Mapping, Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tessera.llm.ordered import numbered, with_group_facts
from tessera.sources import read_table, write_table
from tessera.storage import work_dir

FAN_OUT = 16
BLOCK = FAN_OUT * FAN_OUT
HEX = 64
FIELDS = ("doc_id", "source", "lang", "n_chars", "text")


def row_digest(values: Sequence[Column]) -> Column:
    """SHA-256 of the values in order, each as ``<bytes>:<value>``, or ``-`` for NULL."""
    texts = [v.cast("string") for v in values]
    parts = [F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-")) for t in texts]
    return F.sha2(F.concat(*parts), 256)


class Parent:
    """A parent of up to 16 children: the hash state before each of them, and all their digests."""

    def __init__(self, children: str):
        self.children = children.encode()
        state = hashlib.sha256()
        self.states = []
        for at in range(0, len(self.children), HEX):
            self.states.append(state.copy())
            state.update(self.children[at : at + HEX])

    def with_child(self, slot: int, digest: bytes) -> bytes:
        """The parent's digest if the child at ``slot`` had this digest."""
        state = self.states[slot].copy()
        state.update(digest)
        state.update(self.children[(slot + 1) * HEX :])
        return state.hexdigest().encode()

    def siblings(self, slot: int) -> bytes:
        return self.children[: slot * HEX] + self.children[(slot + 1) * HEX :]


def _joined(digests: Column) -> Column:
    return F.array_join(digests, "")


def _blocks(nodes: DataFrame, more: Sequence[str] = ()) -> DataFrame:
    """Up to 256 consecutive ``nodes (tree, size, at, digest)`` of a tree in one row, with their parents' digests.

    ``size`` is the number of nodes of the tree at this height.  A tree of one
    node is its own root; up to 16 nodes need one level of parents, others two.
    """
    members = F.sort_array(F.collect_list(F.struct("at", "digest", *more)))
    grouped = nodes.groupBy("tree", "size", F.floor(F.col("at") / BLOCK).alias("block")).agg(members.alias("nodes"))
    runs = F.sequence(F.lit(0), F.floor((F.size("nodes") - 1) / FAN_OUT).cast("int"))
    parents = F.transform(runs, lambda i: F.sha2(_joined(F.slice("nodes.digest", i * FAN_OUT + 1, FAN_OUT)), 256))
    grouped = grouped.withColumn("parents", parents)
    top = F.when(F.col("size") == 1, F.col("nodes")[0]["digest"]).when(F.col("size") <= FAN_OUT, F.col("parents")[0])
    return grouped.withColumn("top", top.otherwise(F.sha2(_joined(F.col("parents")), 256)))


def _build(nodes: DataFrame, largest: int, path: str, more: Sequence[str] = ()) -> list[DataFrame]:
    """The blocks of all trees, from the given nodes up to the roots, a stored table per two levels."""
    heights = []
    while True:
        heights.append(write_table(_blocks(nodes, more), f"{path}/height={len(heights)}"))
        if largest <= BLOCK:
            return heights
        above = F.ceil(F.col("size") / BLOCK)
        nodes = heights[-1].where(F.col("size") > BLOCK).select(
            "tree", above.alias("size"), F.col("block").alias("at"), F.col("top").alias("digest")
        )
        largest, more = -(-largest // BLOCK), ()


def _roots(heights: list[DataFrame]) -> DataFrame:
    """``(tree, digest)`` of every tree's last node."""
    ends = [h.where(F.col("size") <= BLOCK).select("tree", F.col("top").alias("digest")) for h in heights]
    found = ends[0]
    for end in ends[1:]:
        found = found.unionByName(end)
    return found


def _node_paths(blocks: DataFrame, kept: Sequence[str]) -> DataFrame:
    """For every node of the blocks its way to the top: ``path``, an array of ``(children of the parent, slot)``."""

    def step(children: Column, slot: Column) -> Column:
        return F.struct(_joined(children).alias("children"), slot.cast("int").alias("slot"))

    at = F.col("_at")
    run = F.floor(at / FAN_OUT).cast("int")
    first = step(F.slice("nodes.digest", run * FAN_OUT + 1, FAN_OUT), at % FAN_OUT)
    own = F.when(F.col("size") == 1, F.slice(F.array(first), 1, 0)).when(F.col("size") <= FAN_OUT, F.array(first))
    own = own.otherwise(F.array(first, step(F.col("parents"), run)))
    rows = blocks.select("*", F.posexplode("nodes").alias("_at", "node"))
    return rows.select("tree", "node", F.concat(own, F.col("path")).alias("path"), *kept)


def _block_paths(heights: list[DataFrame], ends: DataFrame) -> DataFrame:
    """The lowest blocks with the ``path`` above them; ``ends (tree, path, subroot)`` continues each tree's root."""
    above = None
    for blocks in reversed(heights):
        last = blocks.where(F.col("size") <= BLOCK).join(ends, "tree")
        if above is not None:
            inner = above.select("tree", F.col("node.at").alias("block"), "path", "subroot")
            last = last.unionByName(blocks.where(F.col("size") > BLOCK).join(inner, ["tree", "block"]))
        if blocks is not heights[0]:
            above = _node_paths(last, ["subroot"])
    return last


def _fold(batches: Iterator[pa.RecordBatch], root: str, schema: pa.Schema) -> Iterator[pa.RecordBatch]:
    """Check every row of a block: its siblings up to the root, and the root that its presented digest leads to."""
    for batch in batches:
        for block in batch.to_pylist():
            nodes, size = block["nodes"], block["size"]
            digests = "".join(n["digest"] for n in nodes)
            runs = [Parent(digests[i : i + FAN_OUT * HEX]) for i in range(0, len(digests), FAN_OUT * HEX)]
            upper = [(Parent(step["children"]), step["slot"]) for step in block["path"]]
            top = Parent("".join(block["parents"])) if size > FAN_OUT else None
            shared = b"".join(parent.siblings(slot) for parent, slot in upper)
            columns: dict[str, list] = {name: [] for name in schema.names}
            for at, node in enumerate(nodes):
                run, slot = divmod(at, FAN_OUT)
                proof = hashlib.sha256()
                digest = (node["presented"] or node["digest"]).encode()
                if size > 1:
                    proof.update(runs[run].siblings(slot))
                    digest = runs[run].with_child(slot, digest)
                if top:
                    proof.update(top.siblings(run))
                    digest = top.with_child(run, digest)
                proof.update(shared)
                for parent, place in upper:
                    digest = parent.with_child(place, digest)
                folded = digest.decode()
                values = (node["id"], node["digest"], block["subroot"], root, proof.hexdigest(), folded, folded == root)
                for column, value in zip(columns.values(), values):
                    column.append(value)
            yield pa.RecordBatch.from_pydict(columns, schema=schema)


def checked_rows(
    docs: DataFrame,
    presented: Mapping[str, Column],
    fields: Sequence[str] = FIELDS,
    key: str = "doc_id",
    source: str = "source",
) -> DataFrame:
    """Build the manifest of ``docs`` and check a presented version of each row against its root.

    ``presented`` holds the fields that may have been changed since, as
    expressions over the row.  Returns per row ``(key, leaf, subroot, root,
    proof_sha256, folded_root, verified)``: the row's own digest, the root of its
    source, the root of everything, a digest of the siblings that prove the
    row (bottom up, left to right), the root that the presented row leads to,
    and whether that is the true one.

    Rows of a source are ordered by key, NULL first, and by digest where keys
    are equal; sources by their UTF-8 bytes, NULL first.  Repeated rows are
    leaves of their own.  An empty table gives no rows.
    """
    spark = docs.sparkSession
    work = work_dir(spark, "manifest")
    field = {f: F.col(f"`{f}`") for f in fields}
    leaf = row_digest(list(field.values()))
    other = row_digest(list((field | dict(presented)).values()))
    changed = F.lit(False)
    for name, value in presented.items():
        changed = changed | ~value.eqNullSafe(field[name])
    leaves = docs.select(
        # NULL comes before every source, and no source is taken for it.
        F.coalesce(F.concat(F.lit("="), F.col(f"`{source}`").cast("string")), F.lit("")).alias("tree"),
        F.col(f"`{key}`").alias("id"),
        leaf.alias("digest"),
        F.when(changed, other).alias("presented"),
    )
    leaves = write_table(leaves, f"{work}/leaves")
    rows = numbered(leaves, [F.col("tree"), F.col("id"), F.col("digest")], f"{work}/ordered")
    trees = write_table(
        rows.groupBy("tree").agg(F.min("row").alias("first"), F.count(F.lit(1)).alias("size")), f"{work}/trees"
    )
    nodes = with_group_facts(rows, "tree", trees).withColumn("at", F.col("row") - F.col("first"))
    largest = trees.agg(F.max("size")).first()[0] or 0
    lower = _build(nodes, largest, f"{work}/sources", ["id", "presented"])

    roots = numbered(_roots(lower), [F.col("tree")], f"{work}/roots")
    n_trees = trees.count()
    tops = roots.select(
        F.lit("").alias("tree"), F.lit(n_trees).cast("bigint").alias("size"), F.col("row").alias("at"), "digest", F.col("tree").alias("source")
    )
    upper = _build(tops, n_trees, f"{work}/all", ["source"])
    found = _roots(upper).first()
    start = spark.createDataFrame([("", [], "")], "tree STRING, path ARRAY<STRUCT<children: STRING, slot: INT>>, subroot STRING")
    above = _node_paths(_block_paths(upper, start), [])
    ends = above.select(F.col("node.source").alias("tree"), "path", F.col("node.digest").alias("subroot"))
    blocks = _block_paths(lower, write_table(ends, f"{work}/ends")).select("size", "nodes", "parents", "path", "subroot")

    root = found.digest if found else ""
    kind = docs.select(F.col(f"`{key}`").alias(key)).schema
    names = ["leaf", "subroot", "root", "proof_sha256", "folded_root"]
    schema = StructType(kind.fields)
    for name in names:
        schema = schema.add(name, "string")
    schema = schema.add("verified", "boolean")
    arrow = _arrow_schema(spark, schema)
    return blocks.mapInArrow(lambda batches: _fold(batches, root, arrow), schema)


def _arrow_schema(spark: SparkSession, schema: StructType) -> pa.Schema:
    return spark.createDataFrame([], schema).toArrow().schema


def tampering_report(spark: SparkSession, tables: str) -> DataFrame:
    """Check the documents table after the capital letters of a fifth of its texts were changed."""
    docs = read_table(spark, tables, "documents")
    lowered = F.translate("text", string.ascii_uppercase, string.ascii_lowercase)
    tampered = F.crc32(F.col("doc_id").cast("string")) % 5 == 0
    return checked_rows(docs, {"text": F.when(tampered, lowered).otherwise(F.col("text"))})
