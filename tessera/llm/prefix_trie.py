"""What conversations have in common from their first turn on, as a trie.

A node is a distinct sequence of first turns; the conversations that start
with it are its members.  The trie tells how many tokens a prefix cache saves:
a turn that ``n`` conversations share has to be read once instead of ``n`` times.

Totals over subtrees come from an Euler tour: every node is entered and left
once, each step knows the next one, and the sums along the whole tour
(``list_ranking``) at both steps of a node differ by its subtree.  So neither
deep nor wide tries need a task that sees a whole subtree.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tessera.llm.list_ranking import END, SHORT_LIST, sums_before
from tessera.llm.ordered import numbered, with_group_facts
from tessera.sources import read_table, write_table
from tessera.storage import work_dir

# Turns of one conversation that a task sums at once, and ids that are joined to one text.
CHUNK = 4096
MIX_MOST = 8
MARKS = [f"mark{i}" for i in range(4)]
NO_ENDS = hashlib.sha256(b"").hexdigest()


def ordered_turns(conversations: DataFrame, path: str) -> tuple[DataFrame, DataFrame]:
    """``(conv_id, turn_hash, n_bytes, row, part)`` in order of turn, and ``(conv_id, first, n_turns)``.

    Turns are ordered by number, NULL first, then role and text.  A missing
    role or text counts as empty.  Rows without a conversation take no part.
    """
    role, text = (F.coalesce(F.col(c), F.lit("")) for c in ("role", "text"))
    turns = conversations.where(F.col("conv_id").isNotNull()).select(
        F.col("conv_id").cast("bigint").alias("conv_id"),
        "turn",
        role.alias("role"),
        text.alias("text"),
        F.md5(F.concat(F.octet_length(role).cast("string"), F.lit(":"), role, text)).alias("turn_hash"),
        F.octet_length(text).cast("bigint").alias("n_bytes"),
    )
    order = [F.col(c) for c in ("conv_id", "turn", "role", "text")]
    rows = numbered(turns, order, f"{path}/turns", without=("turn", "role", "text"))
    convs = rows.groupBy("conv_id").agg(F.min("row").alias("first"), F.count(F.lit(1)).alias("n_turns"))
    return rows, write_table(convs, f"{path}/conversations")


def _node(marks: list[Column], depth: Column) -> Column:
    return F.md5(F.concat_ws(",", *[m.cast("string") for m in marks], depth.cast("string")))


def _prefixes(turns: DataFrame) -> DataFrame:
    """``(conv_id, depth, node, parent, n_bytes, is_last)`` for every turn.

    A prefix is known by the sum of four 32-bit hashes over its turns and their
    places.  Sums can be taken in chunks, so a long conversation is spread
    over many tasks.
    """
    hashes = [F.xxhash64(F.lit(seed), "at", "turn_hash") for seed in (1, 2)]
    halves = [half for h in hashes for half in (F.shiftrightunsigned(h, 32), h.bitwiseAND(0xFFFFFFFF))]
    marked = turns.select("*", *[h.alias(f"_{m}") for m, h in zip(MARKS, halves)], F.floor(F.col("at") / CHUNK).alias("chunk"))
    per_chunk = marked.groupBy("conv_id", "chunk").agg(*[F.sum(f"_{m}").alias(m) for m in MARKS])
    earlier = Window.partitionBy("conv_id").orderBy("chunk").rowsBetween(Window.unboundedPreceding, -1)
    before = per_chunk.select("conv_id", "chunk", *[F.sum(m).over(earlier).alias(f"before_{m}") for m in MARKS])
    running = Window.partitionBy("conv_id", "chunk").orderBy("at").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    summed = marked.select("*", *[F.sum(f"_{m}").over(running).alias(m) for m in MARKS])
    summed = summed.join(before.where(F.col("chunk") > 0), ["conv_id", "chunk"], "left")
    here = [F.col(m) + F.coalesce(F.col(f"before_{m}"), F.lit(0)) for m in MARKS]
    there = [h - F.col(f"_{m}") for h, m in zip(here, MARKS)]
    depth = F.col("at") + 1
    return summed.select(
        "conv_id", depth.alias("depth"), _node(here, depth).alias("node"), _node(there, F.col("at")).alias("parent"), "n_bytes", "is_last"
    )


def _list_digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """SHA-256 of each node's ids, read as a stream of its texts in order."""
    node, digest = None, None
    for batch in batches:
        nodes, digests = [], []
        for key, ids in zip(batch["node"].to_pylist(), batch["ids"].to_pylist()):
            if key != node:
                if node is not None:
                    nodes.append(node)
                    digests.append(digest.hexdigest())
                node, digest = key, hashlib.sha256(ids.encode())
            else:
                digest.update(b"," + ids.encode())
        yield pa.RecordBatch.from_pydict({"node": pa.array(nodes, pa.string()), "ends_sha256": pa.array(digests, pa.string())})
    if node is not None:
        yield pa.RecordBatch.from_pydict({"node": [node], "ends_sha256": [digest.hexdigest()]})


def _end_digests(ends: DataFrame, path: str) -> DataFrame:
    """``(node, ends_sha256)`` over the ascending, comma-joined ids of the conversations that end there.

    A SHA-256 can only be taken in order, so a node's ids pass through one task,
    as texts of up to 4096 ids that it reads one after the other.
    """
    rows = numbered(ends, [F.col("node"), F.col("conv_id")], path).withColumn("chunk", F.floor(F.col("row") / CHUNK))
    ids = F.array_join(F.sort_array(F.collect_list("conv_id")).cast("array<string>"), ",")
    texts = rows.groupBy("node", "chunk").agg(ids.alias("ids"))
    streams = texts.repartition("node").sortWithinPartitions("node", "chunk").select("node", "ids")
    return streams.mapInArrow(_list_digest, "node STRING, ends_sha256 STRING")


def prefix_nodes(turns: DataFrame, convs: DataFrame, path: str, short_tour: int = SHORT_LIST) -> DataFrame:
    """The trie of all conversations, a row per node.

    ``turns (conv_id, at, turn_hash, n_bytes, is_last)`` holds every turn at its
    place from 0, ``convs (conv_id, length)`` every conversation, those without
    turns included.  Returns ``conv_id`` (the smallest member), ``depth``,
    ``parent_conv_id``, ``n_convs`` (members), ``n_children``, ``n_leaves`` (in
    the subtree), ``saved_tokens`` (bytes that members share, over the
    subtree) and ``ends_sha256`` (of the members that end at the node).  No
    conversations give no nodes.
    """
    root = _node([F.lit(0)] * len(MARKS), F.lit(0))
    starts = convs.select(
        "conv_id", F.lit(0).cast("bigint").alias("depth"), root.alias("node"), F.lit("").alias("parent"),
        F.lit(0).cast("bigint").alias("n_bytes"), (F.col("length") == 0).alias("is_last"),
    )
    prefixes = write_table(_prefixes(turns).unionByName(starts), f"{path}/prefixes")
    nodes = prefixes.groupBy("node", "parent", "depth").agg(
        F.min("conv_id").alias("conv_id"), F.count(F.lit(1)).alias("n_convs"), F.max("n_bytes").alias("n_bytes")
    )
    # Siblings follow each other in this order, and the root comes first.
    rows = numbered(write_table(nodes, f"{path}/nodes"), [F.col("parent"), F.col("conv_id")], f"{path}/siblings")
    families = rows.groupBy(F.col("parent").alias("node")).agg(F.min("row").alias("first_child"), F.count(F.lit(1)).alias("n_children"))
    families = write_table(families, f"{path}/families")
    parents = rows.select("node", F.col("row").alias("parent_row"), F.col("conv_id").alias("parent_conv_id")).join(families, "node")
    parents = parents.select(
        F.col("node").alias("parent"), "parent_row", "parent_conv_id", (F.col("first_child") + F.col("n_children") - 1).alias("last_sibling")
    )
    linked = with_group_facts(rows, "parent", parents).join(families, "node", "left").drop("part")
    linked = write_table(linked, f"{path}/linked")

    enter, leave = F.col("row") * 2, F.col("row") * 2 + 1
    no_weight = F.lit(0).cast("bigint")
    entering = F.struct(
        enter.alias("id"),
        F.coalesce(F.col("first_child") * 2, leave).alias("next"),
        F.when(F.col("first_child").isNull(), 1).otherwise(0).cast("bigint").alias("n_leaves"),
        ((F.col("n_convs") - 1) * F.col("n_bytes")).alias("saved_tokens"),
    )
    onward = F.when(F.col("row") < F.col("last_sibling"), enter + 2).otherwise(F.col("parent_row") * 2 + 1)
    leaving = F.struct(
        leave.alias("id"), F.coalesce(onward, F.lit(END)).alias("next"), no_weight.alias("n_leaves"), no_weight.alias("saved_tokens")
    )
    sums = ["n_leaves", "saved_tokens"]
    tour = write_table(linked.select(F.inline(F.array(entering, leaving))), f"{path}/tour")
    along = sums_before(tour, sums, f"{path}/ranking", short_tour)
    # Weights are never negative, so leaving a node has the larger sum.
    subtrees = along.groupBy(F.floor(F.col("id") / 2).alias("row")).agg(*[(F.max(c) - F.min(c)).alias(c) for c in sums])
    ends = _end_digests(prefixes.where("is_last").select("node", "conv_id"), f"{path}/ends")
    full = linked.join(subtrees, "row").join(ends, "node", "left")
    return full.select(
        "conv_id", "depth", "parent_conv_id", "n_convs", F.coalesce("n_children", F.lit(0)).cast("bigint").alias("n_children"), *sums,
        F.coalesce("ends_sha256", F.lit(NO_ENDS)).alias("ends_sha256"),
    )


def remixed(rows: DataFrame, convs: DataFrame, path: str) -> tuple[DataFrame, DataFrame]:
    """Conversations that begin like the first one of their five and go on with their own turns.

    Conversation ``c`` takes the first ``h`` turns of ``c - c % 5``, where ``h``
    is the CRC-32 of its id modulo 9, and then its own turns after the first ``h``.
    """
    lead = F.crc32(F.col("conv_id").cast("string")) % (MIX_MOST + 1)
    own = convs.select("*", lead.alias("lead"), (F.col("conv_id") - F.col("conv_id") % 5).alias("base"))
    models = convs.select(F.col("conv_id").alias("base"), F.col("n_turns").alias("base_turns"))
    plan = own.join(models, "base", "left").withColumn("taken", F.least("lead", F.coalesce("base_turns", F.lit(0))))
    plan = write_table(plan.withColumn("length", F.col("taken") + F.greatest(F.col("n_turns") - F.col("lead"), F.lit(0))), path)
    placed = with_group_facts(rows, "conv_id", plan).withColumn("own_at", F.col("row") - F.col("first"))

    def turns(found: DataFrame, at: Column) -> DataFrame:
        last = at == F.col("length") - 1
        return found.select("conv_id", at.alias("at"), "turn_hash", "n_bytes", last.alias("is_last"))

    rest = turns(placed.where(F.col("own_at") >= F.col("lead")), F.col("taken") + F.col("own_at") - F.col("lead"))
    first = placed.where(F.col("own_at") < MIX_MOST).select(F.col("conv_id").alias("base"), "own_at", "turn_hash", "n_bytes")
    begun = first.join(plan.select("conv_id", "base", "taken", "length"), "base").where(F.col("own_at") < F.col("taken"))
    return turns(begun, F.col("own_at")).unionByName(rest), plan.select("conv_id", "length")


def conversation_prefixes(spark: SparkSession, tables: str) -> DataFrame:
    """The trie of the remixed conversations table, a row per distinct sequence of first turns."""
    work = work_dir(spark, "prefix-trie")
    rows, convs = ordered_turns(read_table(spark, tables, "conversations"), work)
    turns, convs = remixed(rows, convs, f"{work}/plan")
    return prefix_nodes(turns, convs, work)
