"""The trie of conversations that begin alike, with totals over every subtree.

A node is a distinct beginning: the first turns of one or more conversations. A
hash of the turns so far names it. Totals over subtrees come from parallel tree
contraction: each round first compresses chains of single children into their
last node, then rakes the leaves into their parents, so long conversations and
deep nesting both shrink fast; the compressed nodes get their totals back in
reverse order.

Odd input: a null role or text counts as empty; null turns come first, and rows
that share a turn are ordered by role and by a hash of their text; a repeated
row is one more turn; rows without a conv_id are one conversation; an empty
table gives the root alone. Other columns are left out.
"""

from __future__ import annotations

import pickle
from collections.abc import Iterator
from typing import NamedTuple

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from arbline.llm.ordered import groups, in_order
from arbline.llm.tables import written

#: Beginnings are hashed as numbers below a prime, turn by turn.
PRIME, FACTOR = (1 << 127) - 1, 0x5DEECE66D1F3A7B94C0F2E8B3A6D9157
ROOT = bytes(16)
#: Depths that one window compresses in the first round, and how much wider each further round reaches.
CHAIN, WIDEN = 1024, 8


class Trie(NamedTuple):
    """``nodes``: node, parent, depth, conv_id (its smallest conversation), parent_conv_id, n_convs,
    n_children, n_leaves, saved. ``ends``: conv_id and the node at which that conversation ends."""

    nodes: DataFrame
    ends: DataFrame


def codes_of(rows: pa.Table) -> list[int]:
    """A number for what each turn says."""
    return [((a & (1 << 64) - 1) << 63) ^ (b & (1 << 64) - 1) for a, b in zip(rows["said"].to_pylist(), rows["said_too"].to_pylist())]


def name(value: int) -> bytes:
    return value.to_bytes(16, "big")


def beginnings(turns: DataFrame) -> DataFrame:
    """Every turn with the node it leads to: conv_id, depth, node, parent, length of its text."""
    empty = lambda column: F.coalesce(F.col(column), F.lit("")).alias(column)
    turns = turns.select(F.col("conv_id").cast("bigint"), F.col("turn").cast("bigint"), empty("role"), empty("text"))
    order = ["conv_id", "turn", "role", "said", "said_too"]
    rows = in_order(turns.select("conv_id", "turn", "role", F.xxhash64("role", "text").alias("said"), F.xxhash64("text", "role").alias("said_too"),
                                 F.length("text").cast("bigint").alias("length"), F.monotonically_increasing_id().alias("row")), *order, "row")

    def ends(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Length and hash of a partition's last conversation, and whether the partition holds nothing else."""
        last = alone = None
        for group in groups(batches):
            alone, last = last is None, group
        if last:
            value = 0
            for code in codes_of(last):
                value = (value * FACTOR + code) % PRIME
            yield pa.record_batch({"ends": pa.array([pickle.dumps((TaskContext.get().partitionId(), alone, last["conv_id"][0].as_py(), len(last), value))])})

    # One row for each partition, whatever the conversations hold.
    before, now = {}, (None, 0, 0)
    for part, alone, conv, length, value in sorted(pickle.loads(row.ends) for row in rows.mapInArrow(ends, "ends binary").collect()):
        before[part] = now
        if alone and now[1] and now[0] == conv:
            length, value = now[1] + length, (now[2] * pow(FACTOR, length, PRIME) + value) % PRIME
        now = conv, length, value

    def extend(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known, depth, value = before.get(TaskContext.get().partitionId(), (None, 0, 0))
        for i, group in enumerate(groups(batches)):
            conv = group["conv_id"][0].as_py()
            if i or conv != known:
                depth = value = 0
            nodes = [name(value)]
            for code in codes_of(group):
                value = (value * FACTOR + code) % PRIME
                nodes.append(name(value))
            yield pa.record_batch({"conv_id": group["conv_id"].combine_chunks(), "depth": pa.array(range(depth + 1, depth + len(nodes)), pa.int64()),
                                   "node": pa.array(nodes[1:], pa.binary()), "parent": pa.array(nodes[:-1], pa.binary()),
                                   "length": group["length"].combine_chunks()})

    return rows.mapInArrow(extend, "conv_id bigint, depth bigint, node binary, parent binary, length bigint")


def subtree_sums(nodes: DataFrame, *values: str) -> DataFrame:
    """Sums of ``values`` over the subtree of every node: node and one column for each value.

    ``nodes`` has node, parent (null for the root), and a path and depth such that
    children continue their parent's path where they can; other trees only take more rounds.
    """
    spliced, raked, totals = [], [], []
    active = nodes.select("node", "parent", "path", "depth", *values, *[F.lit(0).cast("bigint").alias(f"{v}_above") for v in values])
    while True:
        # Compress: a chain of single children becomes its last node, which keeps what stood above it.
        children = active.groupBy("parent").agg(F.count("*").alias("children"), F.min("path").alias("next"))
        coin = lambda path: F.xxhash64(path, F.lit(len(raked))) % 2 == 0
        joins_next = (F.col("children") == 1) & ~F.col("path").eqNullSafe(F.col("next")) & coin("path") & ~coin("next")
        linked = (active.join(children.withColumnRenamed("parent", "node"), "node", "left")
                  .withColumn("path", F.when(joins_next, F.col("next")).otherwise(F.col("path"))))
        stretch = [F.col("path"), F.floor(F.col("depth") / (CHAIN * WIDEN ** len(raked)))]
        down = Window.partitionBy(*stretch).orderBy("depth", "node")
        follows = (F.lag("node").over(down) == F.col("parent")) & (F.lag("children").over(down) == 1)
        chained = linked.withColumn("starts", F.when(follows, 0).otherwise(1)).withColumn("chain", F.sum("starts").over(down))
        chain = Window.partitionBy(*stretch, "chain").orderBy("depth", "node")
        whole, rest = chain.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing), chain.rowsBetween(0, Window.unboundedFollowing)
        sums = []
        for v in values:
            above = F.col(f"{v}_above")
            sums += [(F.sum(v).over(rest) + F.sum(above).over(rest) - above - F.last(v).over(whole)).alias(f"{v}_below"),
                     (F.sum(v).over(whole) + F.sum(above).over(whole) - F.last(v).over(whole)).alias(f"{v}_chain")]
        done = written(chained.select("node", F.first("parent").over(whole).alias("parent"), "path", "depth", "children", *values, *sums,
                                      F.last("node").over(whole).alias("last")), "contracted")
        # Rake: leaves are complete and add their sums to their parents.
        kept = done.where("node = last")
        leaves = kept.where("children IS NULL")
        spliced.append(done.where("node != last"))
        raked.append(leaves.select("node", *values))
        active = kept.where("children IS NOT NULL")
        if active.isEmpty():
            break
        given = leaves.groupBy(F.col("parent").alias("node")).agg(*[F.sum(F.col(v) + F.col(f"{v}_chain")).alias(f"{v}_given") for v in values])
        active = active.join(given, "node", "left").select(
            "node", "parent", "path", "depth", *[(F.col(v) + F.coalesce(f"{v}_given", F.lit(0))).alias(v) for v in values],
            *[F.col(f"{v}_chain").alias(f"{v}_above") for v in values])
    # Expand: a compressed node has the total of its chain's last node and what lies between.
    for chain in reversed(spliced):
        known = raked[0]
        for more in raked[1:] + totals:
            known = known.unionByName(more)
        known = known.select(F.col("node").alias("last"), *[F.col(v).alias(f"{v}_total") for v in values])
        totals.append(written(chain.join(known, "last").select("node", *[(F.col(f"{v}_total") + F.col(f"{v}_below")).alias(v) for v in values]), "expanded"))
    every = raked[0]
    for more in raked[1:] + totals:
        every = every.unionByName(more)
    return every


def prefix_trie(turns: DataFrame, conversations: DataFrame | None = None) -> Trie:
    """The trie of ``turns`` (conv_id, turn, role, text).

    ``conversations`` (conv_id) may name all conversations, so that those without
    turns count at the root. ``saved`` sums, over a node's subtree, the characters of
    each node's last text for every conversation but the first that has it.
    """
    begun = written(beginnings(turns), "beginnings")
    ends = begun.groupBy("conv_id").agg(F.max_by("node", "depth").alias("node"))
    if conversations is not None:
        every = conversations.select(F.col("conv_id").cast("bigint")).distinct()
        ends = every.join(ends, "conv_id", "left").select("conv_id", F.coalesce("node", F.lit(ROOT)).alias("node"))
    ends = written(ends, "ends")
    root = ends.agg(F.lit(ROOT).alias("node"), F.lit(None).cast("binary").alias("parent"), F.lit(0).cast("bigint").alias("depth"),
                    F.min("conv_id").alias("conv_id"), F.count("*").alias("n_convs"), F.lit(0).cast("bigint").alias("length"))
    nodes = written(begun.groupBy("node").agg(
        F.min("parent").alias("parent"), F.min("depth").alias("depth"), F.min("conv_id").alias("conv_id"), F.count("*").alias("n_convs"),
        F.min("length").alias("length")).unionByName(root), "nodes")
    children = nodes.groupBy(F.col("parent").alias("node")).agg(F.count("*").alias("n_children"))
    nodes = written(nodes.join(children, "node", "left").withColumn("n_children", F.coalesce("n_children", F.lit(0))), "trie")
    sums = subtree_sums(nodes.select("node", "parent", F.col("conv_id").alias("path"), "depth", ((F.col("n_convs") - 1) * F.col("length")).alias("saved"),
                                     (F.col("n_children") == 0).cast("bigint").alias("n_leaves")), "saved", "n_leaves")
    parents = nodes.select(F.col("node").alias("parent"), F.col("conv_id").alias("parent_conv_id"))
    return Trie(nodes.drop("length").join(parents, "parent", "left").join(sums, "node"), ends)
