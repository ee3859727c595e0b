"""A Merkle manifest: one root digest for a table, and a witness for every row.

The rows of each group form a tree in which up to 16 neighbours make one node; the
groups' roots form the top tree in the same way.  Trees are built by appending: a
node that is appended opens a step of a witness for all rows below it, and every
sibling that is completed later extends that step.  Tasks append the rows of aligned
blocks of up to 4096; a block's root is then one more node to append, one level up.
So a witness is worked out from its own block and a small table of what lies above,
and nobody holds more than a block.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from marketlens.operators.graph import stored

#: Neighbours that make one node.
FAN = 16
#: Levels of a tree that one task builds: blocks of 16^3 rows.
LEVELS = 3

STEPS = "array<struct<before: string, after: string>>"
_STEPS = pa.list_(pa.struct([("before", pa.string()), ("after", pa.string())]))


def digest(*values: Column) -> Column:
    """Lower-case hex SHA-256 of several values: each is its UTF-8 length, a colon and its text, null is a dash."""
    texts = [v.cast("string") for v in values]
    return F.sha2(F.concat(*[F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-"))
                             for t in texts]), 256)


def folded(leaf: Column, witness: Column) -> Column:
    """The root that a row's digest and its witness lead to."""
    return F.aggregate(witness, leaf, lambda node, step: F.sha2(F.concat(step["before"], node, step["after"]), 256))


class Block:
    """Consecutive nodes of one tree, appended one by one; ``top`` is their root once closed."""

    def __init__(self, height: int):
        self.witnesses: list[list[dict]] = []
        self.open: list[list[tuple[str, dict]]] = [[] for _ in range(height)]  # by level: nodes without a parent yet
        self.first = [0] * height  # by level: the first leaf below them
        self.top = ""

    def append(self, node: str) -> None:
        self.witnesses.append([])
        self._append(node, 0, len(self.witnesses) - 1)

    def _append(self, node: str, level: int, first: int) -> None:
        if level == len(self.open):
            self.top = node
            return
        siblings = self.open[level]
        for _, step in siblings:
            step["after"] += node
        step = {"before": "".join(n for n, _ in siblings), "after": ""}
        for witness in self.witnesses[first:]:
            witness.append(step)
        siblings.append((node, step))
        if len(siblings) == FAN:
            self._complete(level)

    def _complete(self, level: int) -> None:
        parent = hashlib.sha256("".join(n for n, _ in self.open[level]).encode()).hexdigest()
        first, self.first[level] = self.first[level], len(self.witnesses)
        self.open[level] = []
        self._append(parent, level + 1, first)

    def close(self) -> None:
        for level in range(len(self.open)):
            if self.open[level]:
                self._complete(level)


def _append(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Add ``top`` and ``witness`` to rows that arrive block by block and in order."""
    waiting: list[pa.RecordBatch] = []
    tops: list[str] = []
    witnesses: list[list[dict]] = []
    block, above = None, []

    def close() -> None:
        if block:
            block.close()
            tops.extend([block.top] * len(block.witnesses))
            witnesses.extend(w + above for w in block.witnesses)

    def ready() -> Iterator[pa.RecordBatch]:
        while waiting and len(tops) >= (n := waiting[0].num_rows):
            batch = waiting.pop(0)
            yield pa.record_batch([*batch.columns, pa.array(tops[:n], pa.string()), pa.array(witnesses[:n], _STEPS)],
                                  names=[*batch.schema.names, "top", "witness"])
            del tops[:n], witnesses[:n]

    for batch in batches:
        waiting.append(batch)
        columns = (batch.column(c).to_pylist() for c in ("starts", "height", "node"))
        for i, (starts, height, node) in enumerate(zip(*columns)):
            if starts:
                close()
                block, above = Block(height), batch.column("above")[i].as_py() or []
            block.append(node)
        yield from ready()
    close()
    yield from ready()


def _numbered(nodes: DataFrame, *order: str) -> DataFrame:
    """Number the nodes of each ``tree`` from 0 in the given order; ``size`` is the tree's number of nodes.

    Nodes are dealt to tasks by ranges and numbered there; the nodes before a
    task's own come from one row per task and tree.
    """
    ranged = stored(nodes.repartitionByRange("tree", *order).sortWithinPartitions("tree", *order)
                    .withColumns({"task": F.spark_partition_id(), "at": F.monotonically_increasing_id()}), "manifest-nodes")
    tree = Window.partitionBy("tree")
    counts = ranged.groupBy("tree", "task").agg(F.count("*").alias("n"), F.min("at").alias("first")).select(
        F.col("tree").alias("same_tree"), F.col("task").alias("same_task"), F.sum("n").over(tree).alias("size"),
        (F.sum("n").over(tree.orderBy("task")) - F.col("n") - F.col("first")).alias("shift"))
    return ranged.join(counts, F.col("tree").eqNullSafe(F.col("same_tree")) & (F.col("task") == F.col("same_task"))).select(
        *nodes.columns, (F.col("at") + F.col("shift")).alias("number"), "size")


def _appended(nodes: DataFrame, levels: int, above: DataFrame | None = None) -> DataFrame:
    """``nodes`` with ``top``, the root of the block, and ``witness``, which goes on with
    the witness of that root in ``above``, where given."""
    width = FAN ** levels
    height = sum(F.when(F.col("size") > FAN ** k, 1).otherwise(0) for k in range(levels))
    nodes = nodes.withColumns({"block": F.floor(F.col("number") / width), "starts": F.col("number") % width == 0,
                               "height": height})
    if above is None:
        nodes = nodes.withColumn("above", F.lit(None).cast(STEPS))
    else:  # the first row of a block brings the witness along for all of them
        same = F.col("tree").eqNullSafe(F.col("above_tree")) & (F.col("block") == F.col("above_number"))
        nodes = nodes.join(above.withColumnsRenamed({"tree": "above_tree", "number": "above_number", "witness": "above"}),
                           same).drop("above_tree", "above_number").withColumn("above", F.when(F.col("starts"), F.col("above")))
    found = StructType.fromDDL(f"top string, witness {STEPS}")
    return nodes.repartition("tree", "block").sortWithinPartitions("tree", "number").mapInArrow(
        _append, StructType(nodes.schema.fields + found.fields))


def _roots_of_blocks(nodes: DataFrame, levels: int) -> DataFrame:
    return stored(_appended(nodes, levels).where("starts").select(
        "tree", F.col("top").alias("node"), F.col("block").alias("number"),
        F.ceil(F.col("size") / FAN ** levels).alias("size")), "manifest-blocks")


def _witnessed(nodes: DataFrame, levels: int) -> DataFrame:
    """``tree``, ``number``, ``witness`` up to the root of the tree, and that root as ``top``."""
    if nodes.where(F.col("size") > FAN ** levels).isEmpty():
        return _appended(nodes, levels).select("tree", "number", "witness", "top")
    above = _witnessed(_roots_of_blocks(nodes, levels), levels).withColumnRenamed("top", "root")
    return _appended(nodes, levels, above).select("tree", "number", "witness", F.col("root").alias("top"))


def manifest(rows: DataFrame, group: str = "source", order: str = "doc_id", leaf: str = "leaf",
             levels: int = LEVELS) -> DataFrame:
    """Build the tree over ``rows``, whose column ``leaf`` holds their digests.

    Within a group rows ascend by ``order``, then by digest; groups ascend bytewise, and a
    null comes first in both.  Returns per row: ``row`` (the given row as a struct, so its
    column names are free), ``subroot`` (root of its group), ``root`` (of the whole table) and
    ``witness``: from the bottom up, the digests ``before`` and ``after`` the row's
    own node among the up to 16 that make the next one.  ``folded`` turns a row's digest and witness
    into the root again.  Repeated rows are leaves of their own; an empty table gives no rows.

    Rows travel with their digests: leave out long columns before, not after.
    """
    leaves = _numbered(rows.select(F.col(group).alias("tree"), F.col(order).alias("place"), F.col(leaf).alias("node"),
                                   F.struct(*[F.col(f"`{c}`") for c in rows.columns]).alias("row")), "place", "node")
    blocks = _roots_of_blocks(leaves, levels)
    in_group = stored(_witnessed(blocks, levels), "manifest-groups")
    subroots = in_group.where("number = 0").select(F.lit(0).alias("tree"), F.col("tree").alias("place"), F.col("top").alias("node"))
    top = _numbered(subroots, "place")
    at_top = _witnessed(top, levels).withColumnRenamed("number", "place_number").join(
        top.select(F.col("number").alias("place_number"), "place"), "place_number").select(
        "place", F.col("witness").alias("upper"), F.col("top").alias("root"))
    above = in_group.join(at_top, F.col("tree").eqNullSafe(F.col("place"))).select(
        "tree", "number", F.concat("witness", "upper").alias("witness"), F.col("top").alias("subroot"), "root")
    return _appended(leaves, levels, above).select("row", "subroot", "root", "witness")
