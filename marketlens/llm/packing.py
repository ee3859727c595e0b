"""Best-fit packing of documents into training sequences of a fixed capacity.

Each task encodes its own documents and best-fits their pieces into sequences,
longest first.  Sequences that come out nearly full are final.  The others are
treated as items themselves and merged up a tree: groups of neighbouring tasks
best-fit their underfull sequences into each other, pass on what is still
underfull, and so on until one group is left.  Only the small table of underfull
sequences moves between tasks, never the documents.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlens.llm.tokens import encoder, vocabulary
from marketlens.operators.graph import stored
from marketlens.sources.tables import read_table

CAPACITY = 2048
#: Ids that a task gathers before it packs them.
WINDOW = 8_000_000
#: A sequence this full is final.
NEARLY_FULL = 0.99
#: Groups that merge into one at each level of the tree.
FAN_IN = 8
#: Underfull sequences that a group passes on; the fullest beyond them are final.  That costs no room: two
#: sequences over half full never fit together, and best-fit leaves a group at most one that is not,
#: so a merge has at most FAN_IN sequences to place, for which the emptiest of each group are enough.
PASSED_ON = 20_000


def best_fit(sizes: np.ndarray, capacity: int) -> tuple[np.ndarray, np.ndarray]:
    """Bin and offset of every item: longest first, each into the fullest bin with room for it."""
    bins, offsets = np.zeros(len(sizes), np.int64), np.zeros(len(sizes), np.int64)
    by_room: list[list[int]] = [[] for _ in range(capacity + 1)]
    rooms, n = 0, 0  # bit r of rooms: some bin has exactly r places left
    for i in np.argsort(-sizes, kind="stable").tolist():
        size = int(sizes[i])
        fitting = rooms >> size
        if fitting:
            room = size + (fitting & -fitting).bit_length() - 1
            bin_ = by_room[room].pop()
            if not by_room[room]:
                rooms ^= 1 << room
        else:
            room, bin_, n = capacity, n, n + 1
        bins[i], offsets[i] = bin_, capacity - room
        if room > size:
            by_room[room - size].append(bin_)
            rooms |= 1 << (room - size)
    return bins, offsets


def _packed_locally(docs: DataFrame, tokenizer: str, capacity: int, end_id: int) -> DataFrame:
    """Pieces with their ids and their place in the task's own sequences."""
    fields = [("doc_id", pa.int64()), ("piece", pa.int32()), ("start", pa.int64()), ("length", pa.int64()),
              ("ids", pa.binary()), ("bin", pa.int64()), ("offset", pa.int64()), ("fill", pa.int64())]
    end = np.array([end_id], "<u4").tobytes()

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode, first = encoder(tokenizer), TaskContext.get().partitionId() << 40
        pieces: list[tuple] = []
        waiting = 0

        def packed() -> Iterator[pa.RecordBatch]:
            nonlocal first
            sizes = np.array([p[3] for p in pieces], np.int64)
            bins, offsets = best_fit(sizes, capacity)
            fill = np.bincount(bins, sizes).astype(np.int64)[bins]
            for at in range(0, len(pieces), 4096):
                part = slice(at, at + 4096)
                columns = [*zip(*pieces[part]), bins[part] + first, offsets[part], fill[part]]
                yield pa.record_batch([pa.array(c, kind) for c, (_, kind) in zip(columns, fields)], names=[f for f, _ in fields])
            first += int(bins.max()) + 1
            pieces.clear()

        for batch in batches:
            for doc_id, text in zip(batch.column("doc_id").to_pylist(), batch.column("text")):
                ids = encode.encode(text.as_py()) + end
                for k, at in enumerate(range(0, len(ids), 4 * capacity)):
                    piece = ids[at:at + 4 * capacity]
                    pieces.append((doc_id, k, at // 4, len(piece) // 4, piece))
                waiting += len(ids) // 4
                if waiting >= WINDOW:
                    yield from packed()
                    waiting = 0
        if pieces:
            yield from packed()

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(
        pack, "doc_id long, piece int, start long, length long, ids binary, bin long, offset long, fill long")


def _merged(underfull: DataFrame, capacity: int, last: bool) -> DataFrame:
    """One level of the tree: best-fit each group's underfull sequences into each other."""
    def merge(group: pd.DataFrame) -> pd.DataFrame:
        bins, offsets = best_fit(group["fill"].to_numpy(), capacity)
        fill = np.bincount(bins, group["fill"]).astype(np.int64)
        moved: list[list] = [[] for _ in fill]
        for bin_, offset, members in zip(bins, offsets, group["members"]):
            moved[bin_] += [(m["bin"], m["base"] + offset) for m in members]
        final = fill >= NEARLY_FULL * capacity
        final[np.argsort(fill, kind="stable")[PASSED_ON:]] = True
        return pd.DataFrame({"node": group["node"].iloc[0], "fill": fill, "members": moved, "final": final | last})

    return (underfull.withColumn("node", F.floor(F.col("node") / FAN_IN))
            .groupBy("node").applyInPandas(merge, "node long, fill long, members array<struct<bin: long, base: long>>, final boolean"))


def pack(docs: DataFrame, tokenizer: str, capacity: int = CAPACITY, end_id: int = 0,
         outputs: dict[str, Column] | None = None) -> DataFrame:
    """Place every document in sequences of at most ``capacity`` tokens, using few of them.

    A document is the ids of its whole text and then ``end_id``; only one longer
    than ``capacity`` is cut, into full pieces and a rest.  One row per piece:
    ``doc_id``, ``piece`` (from 0), ``start`` (the document's ids before it),
    ``length``, ``sequence_id``, ``offset`` (its place there; sequences have no gaps),
    and ``outputs``: columns computed from ``ids``, the piece's ids as little-endian
    unsigned 32-bit integers, by default those ids.

    A null text counts as empty (one piece with ``end_id``), rows with a null or
    repeated ``doc_id`` are packed like any other, other columns are ignored, and an
    empty table gives no rows.
    """
    outputs = outputs or {"ids": F.col("ids")}
    placed = stored(_packed_locally(docs, tokenizer, capacity, end_id)
                    .select("doc_id", "piece", "start", "length", *[c.alias(n) for n, c in outputs.items()],
                            "bin", "offset", "fill"), "packed")
    full = F.col("fill") >= NEARLY_FULL * capacity
    underfull = placed.where(~full & (F.col("offset") == 0)).select(  # one row per sequence
        F.shiftright("bin", 40).alias("node"), "fill",
        F.array(F.struct("bin", F.lit(0).cast("long").alias("base"))).alias("members"))
    node = underfull.agg(F.max("node")).first()[0]
    finals = []
    while node is not None:
        level = stored(_merged(underfull, capacity, last=node < FAN_IN), "merged")
        finals.append(level.where("final"))
        underfull, node = level.where("not final"), None if node < FAN_IN else node // FAN_IN
    columns = ["doc_id", "piece", "start", "length", *outputs]
    kept = placed.where(full).select(*columns, F.col("bin").alias("sequence_id"), "offset")
    if not finals:
        return kept
    # one small table says where all merged sequences went, so the pieces are read once more, not once a level
    moved = reduce(DataFrame.unionByName, finals).select(F.col("members")[0]["bin"].alias("sequence_id"), F.inline("members"))
    return kept.unionByName(placed.where(~full).join(moved, "bin").select(
        *columns, "sequence_id", (F.col("offset") + F.col("base")).alias("offset")))


def run_packing(spark: SparkSession, folder: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Pack all documents; a piece's ids are given by their unsigned CRC-32."""
    packed = pack(read_table(spark, folder, "documents"), vocabulary("word_bpe_49k.json", tokenizer_dir),
                  outputs={"ids_crc32": F.crc32("ids")})
    return packed.select("doc_id", "piece", "start", "length", "ids_crc32", "sequence_id", "offset")
