"""The trie of all conversations: how often each beginning of a conversation is shared.

A burst trie: a container holds what follows one beginning, as sorted sequences of turn
digests.  All conversations start in one container.  One that holds too many sequences
bursts: its beginning becomes a node of its own, and each next turn gets a container.
The containers that are left are small; tasks sort them and sweep over the sequences
once, which yields their nodes from the bottom up.  The few nodes above the
containers are summed up last.  Equal conversations are merged before all this, so
neither copies nor a common first turn gather in one task.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketlens.operators.graph import stored

#: Different sequences in a container before it bursts.
CONTAINER = 4096
#: Bytes of a turn's digest.
TURN = 16
#: Conversation ids that are joined into one text before it is hashed.
IDS_AT_ONCE = 10_000

NODE = "conv_id long, depth int, parent_conv_id long, n_convs long, n_children long, n_leaves long, saved long, ends string"
_SEQUENCE = pa.schema([("turns", pa.binary()), ("sizes", pa.list_(pa.int64())), ("n", pa.int64()), ("low", pa.int64()),
                       ("ends", pa.string())])
_NODE = pa.schema([("conv_id", pa.int64()), ("depth", pa.int32()), ("parent_conv_id", pa.int64()), ("n_convs", pa.int64()),
                   ("n_children", pa.int64()), ("n_leaves", pa.int64()), ("saved", pa.int64()), ("ends", pa.string()),
                   ("head", pa.string()), ("above", pa.string())])


def _batch(rows: list[tuple], schema: pa.Schema) -> pa.RecordBatch:
    return pa.record_batch([pa.array(c, f.type) for c, f in zip(zip(*rows), schema)], schema=schema)


def _merge_copies(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One row per sequence from its rows, which follow each other by ascending ids."""
    turns, sizes, n, low, ids, rows = None, None, 0, 0, hashlib.sha256(), []
    for batch in batches:
        for row in zip(*(batch.column(c).to_pylist() for c in ("turns", "sizes", "n", "low", "ids"))):
            if row[0] == turns:
                n += row[2]
                ids.update(b",")
            else:
                if turns is not None:
                    rows.append((turns, sizes, n, low, ids.hexdigest()))
                turns, sizes, n, low, ids = *row[:4], hashlib.sha256()
            ids.update(row[4].encode())
        if rows:
            yield _batch(rows, _SEQUENCE)
            rows = []
    if turns is not None:
        yield _batch([(turns, sizes, n, low, ids.hexdigest())], _SEQUENCE)


def _sequences(turns: DataFrame, conversations: DataFrame | None) -> DataFrame:
    """Each distinct sequence of turns once: ``turns`` (digests), ``sizes`` (bytes of their texts), ``n``
    conversations, ``low`` (their smallest id) and ``ends`` (digest of all their ids)."""
    role, text = (F.coalesce(F.col(c), F.lit("")) for c in ("role", "text"))
    said = F.struct("turn", role.alias("role"), F.md5(F.concat(F.octet_length(role).cast("string"), F.lit(":"), role, text)).alias("id"),
                    F.octet_length(text).cast("long").alias("size"))
    rows = turns.select("conv_id", said.alias("said"))
    if conversations is not None:
        rows = rows.unionByName(conversations.select("conv_id", F.lit(None).cast(rows.schema["said"].dataType).alias("said")))
    whole = rows.where("conv_id is not null").groupBy("conv_id").agg(F.sort_array(F.collect_list("said")).alias("said")).select(
        F.col("conv_id").cast("long").alias("conv_id"), F.unhex(F.array_join("said.id", "")).alias("turns"), F.col("said.size").alias("sizes"))
    # ids differ, so no group has more rows than IDS_AT_ONCE, however many copies there are
    parts = whole.groupBy("turns", F.floor(F.col("conv_id") / IDS_AT_ONCE).alias("part")).agg(
        F.first("sizes").alias("sizes"), F.count("*").alias("n"), F.min("conv_id").alias("low"),
        F.array_join(F.sort_array(F.collect_list("conv_id")).cast("array<string>"), ",").alias("ids"))
    return stored(parts.repartition("turns").sortWithinPartitions("turns", "part").mapInArrow(
        _merge_copies, "turns binary, sizes array<long>, n long, low long, ends string"), "conversations")


class Node:
    """A beginning of conversations whose continuations are still being read."""

    def __init__(self, depth: int, size: int):
        self.depth, self.size = depth, size
        self.n = self.leaves = self.saved = self.n_children = 0
        self.low: int | None = None
        self.ends: str | None = None
        self.children: list[tuple] = []  # rows that lack their parent's smallest id

    def add(self, n: int, low: int) -> None:
        self.n += n
        self.low = low if self.low is None else min(self.low, low)

    def row(self) -> tuple:
        """What is known of this node once all below it is read."""
        self.leaves = self.leaves or 1
        self.saved += (self.n - 1) * self.size
        return self.low, self.depth, self.n, self.n_children, self.leaves, self.saved, self.ends


def _sweep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The nodes of containers whose sequences arrive in order."""
    path: list[Node] = []  # from the container's own beginning down to the latest sequence
    container, latest, rows = None, b"", []

    def close(depth: int) -> None:
        """Complete the nodes that are deeper."""
        while path and path[-1].depth > depth:
            node = path.pop()
            low, at, *rest = row = node.row()
            rows.extend((child[0], child[1], low, *child[2:], None, None) for child in node.children)
            if path:
                parent = path[-1]
                parent.add(node.n, low)
                parent.leaves += node.leaves
                parent.saved += node.saved
                parent.n_children += 1
                parent.children.append(row)
            else:
                head, above, parent_low = container
                rows.append((low, at, parent_low, *rest, head, above))

    names = ("head", "above", "parent", "depth", "turns", "sizes", "n", "low", "ends")
    for batch in batches:
        for head, above, parent, depth, turns, sizes, n, low, ends in zip(*(batch.column(c).to_pylist() for c in names)):
            if container is None or container[0] != head:
                close(-1)
                container = head, above, parent
                path.append(Node(depth, sizes[depth - 1] if depth else 0))
            else:
                shared = depth
                while (shared + 1) * TURN <= len(latest) and latest[shared * TURN:(shared + 1) * TURN] == turns[shared * TURN:(shared + 1) * TURN]:
                    shared += 1
                close(shared)
            path.extend(Node(at + 1, sizes[at]) for at in range(path[-1].depth, len(sizes)))
            path[-1].add(n, low)
            path[-1].ends, latest = ends, turns
            if len(rows) >= 4096:
                yield _batch(rows, _NODE)
                rows = []
    close(-1)
    if rows:
        yield _batch(rows, _NODE)


def prefix_trie(turns: DataFrame, conversations: DataFrame | None = None, container: int = CONTAINER) -> DataFrame:
    """One row per different beginning of the conversations in ``turns`` (``conv_id``, ``turn``, ``role``, ``text``).

    ``conv_id`` is the smallest id of the conversations that begin so and ``depth`` the number of
    turns in the beginning (0: all conversations).  ``parent_conv_id`` is that of the beginning without its
    last turn, ``n_convs`` counts conversations, ``n_children`` the different next turns, ``n_leaves`` the
    different whole conversations that no other goes on from.  ``saved`` is how many bytes of text are spared, here and below, if a
    shared turn is kept once.  ``ends`` is the SHA-256 of the ids, ascending and joined by
    commas, of conversations that end here.

    Turns follow each other by ``turn``, null first, then by role and a digest of the text.  A null role or text counts as
    empty, turns without a conversation are left out, and repeated rows are turns of their own.  ``conversations``
    may name ids that have no turns; they end at depth 0.  Without conversations there are no
    rows.  A conversation is one row of 24 bytes per turn.
    """
    rows = _sequences(turns, conversations).withColumns({
        "head": F.lit(""), "above": F.lit(None).cast("string"), "parent": F.lit(None).cast("long")})
    containers, burst = [], []
    while True:
        depth = len(burst)
        at_end = F.length("turns") == TURN * depth
        heads = rows.groupBy("head").agg(
            F.count("*").alias("sequences"), F.sum("n").alias("n_convs"), F.min("low").alias("conv_id"), F.first("above").alias("above"),
            F.first("parent").alias("parent_conv_id"), F.max(F.when(at_end, F.col("ends"))).alias("ends"),
            F.first(F.get("sizes", F.lit(depth - 1))).alias("size"))
        big = stored(heads.where(F.col("sequences") > container), "trie-heads")
        if big.isEmpty():
            containers.append(rows.withColumn("depth", F.lit(depth)))
            break
        containers.append(rows.join(big, "head", "left_anti").withColumn("depth", F.lit(depth)))
        burst.append(big)
        next_turn = F.substring("turns", TURN * depth + 1, TURN)
        rows = stored(rows.where(~at_end).join(big.select("head", F.col("conv_id").alias("smallest")), "head").select(
            "turns", "sizes", "n", "low", "ends", F.md5(F.concat("head", F.hex(next_turn))).alias("head"), F.col("head").alias("above"),
            F.col("smallest").alias("parent")), "trie-containers")
    left = containers[0]
    for more in containers[1:]:
        left = left.unionByName(more)
    nodes = left.repartition("head").sortWithinPartitions("head", "turns").mapInArrow(_sweep, f"{NODE}, head string, above string")
    if not burst:
        return nodes.drop("head", "above")
    nodes = stored(nodes, "trie-nodes")
    below = nodes.where("above is not null")
    for depth in reversed(range(len(burst))):
        sums = below.where(F.col("depth") == depth + 1).groupBy(F.col("above").alias("head")).agg(
            F.count("*").alias("n_children"), F.sum("n_leaves").alias("n_leaves"), F.sum("saved").alias("saved_below"))
        own = (F.col("n_convs") - 1) * F.coalesce("size", F.lit(0))
        level = burst[depth].join(sums, "head").withColumns({"depth": F.lit(depth), "saved": F.col("saved_below") + own}).select(nodes.columns)
        nodes, below = nodes.unionByName(level), below.unionByName(level)
    return nodes.drop("head", "above")
