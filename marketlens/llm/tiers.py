"""Packing documents into sequences of several context sizes, without padding.

Documents are routed to the smallest context that holds them.  The tiers are packed
from the longest context down: each document opens a sequence, and the gap behind it
is filled with the largest documents of shorter tiers that fit, at last with the head of
a document that is cut there.  What does not fill the smallest context goes on to a
second round, where the leftovers of many tasks are packed in the same way.  The
sequences of a context are dealt to training steps so that all steps have about the
same number of tokens and the same attention work.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlens.llm.tokens import encoder, vocabulary
from marketlens.operators.graph import stored
from marketlens.sources.tables import read_table

#: Context sizes; the longest bounds every sequence.
CONTEXTS = (256, 512, 1024, 2048, 4096)
#: Tokens of one training step.
STEP_TOKENS = 1 << 16
#: Ids that a task gathers before it packs them.
WINDOW = 8_000_000
#: Tasks whose leftovers are packed together.
TOGETHER = 1024

PIECE = "doc_id long, start long, length long, ids binary, doc_tokens long, sequence_id long, offset long, context int, step long"
_KINDS = dict(doc_id=pa.int64(), start=pa.int64(), length=pa.int64(), ids=pa.binary(), doc_tokens=pa.int64(),
              sequence_id=pa.int64(), offset=pa.int64(), context=pa.int32(), step=pa.int64())


class Lengths:
    """Runs of tokens (item, start, length), found by length."""

    def __init__(self) -> None:
        self.runs: dict[int, list[tuple[int, int]]] = {}
        self.present = 0  # bit n: some run has n tokens

    def put(self, item: int, start: int, length: int) -> None:
        self.runs.setdefault(length, []).append((item, start))
        self.present |= 1 << length

    def take(self, room: int) -> tuple[int, int, int] | None:
        """The longest run of at most ``room`` tokens."""
        length = (self.present & ((2 << room) - 1)).bit_length() - 1
        if length < 0:
            return None
        item, start = self.runs[length].pop()
        if not self.runs[length]:
            self.present ^= 1 << length
        return item, start, length


def fill_tiers(sizes: Iterable[int], contexts: tuple[int, ...], smaller: tuple[int, ...] = ()) -> list[tuple[int, list[tuple[int, int, int]]]]:
    """Sequences as (context, runs) that hold every token of every item once.

    All are full but the last, which is shorter than the smallest context and has context 0.
    With ``smaller`` contexts, from 1 up, that one is cut into full ones too.
    """
    longest, waiting, sequences = contexts[-1], Lengths(), []
    for item, size in enumerate(sizes):
        whole = size // longest * longest
        sequences += [(longest, [(item, at, longest)]) for at in range(0, whole, longest)]
        if size > whole:
            waiting.put(item, whole, size - whole)
    while run := waiting.take(longest):
        context = next(c for c in contexts if c >= run[2])
        runs, room = [run], context - run[2]
        while room and (run := waiting.take(room) or waiting.take(longest)):
            item, start, length = run
            if length > room:
                waiting.put(item, start + room, length - room)
                length = room
            runs.append((item, start, length))
            room -= length
        if not room:
            sequences.append((context, runs))
            continue
        left = context - room  # no document is left to fill the gap: cut the sequence into smaller full ones
        while left:
            context, head = max((c for c in smaller + contexts if c <= left), default=0), []
            room = context or left
            left -= room
            while room:
                item, start, length = runs.pop(0)
                if length > room:
                    runs.insert(0, (item, start + room, length - room))
                    length = room
                head.append((item, start, length))
                room -= length
            sequences.append((context, head))
    return sequences


def deal_steps(contexts: np.ndarray, work: np.ndarray, step_tokens: int) -> np.ndarray:
    """A step for each sequence: one context in a step, with even shares of tokens and work."""
    steps, first = np.zeros(len(contexts), np.int64), 0
    for context in np.unique(contexts):
        heaviest_first = np.flatnonzero(contexts == context)
        heaviest_first = heaviest_first[np.argsort(-work[heaviest_first], kind="stable")]
        n = -(-len(heaviest_first) * int(context) // step_tokens) or 1
        row, column = np.divmod(np.arange(len(heaviest_first)), n)
        steps[heaviest_first] = first + np.where(row % 2, n - 1 - column, column)  # there and back again
        first += n
    return steps


def _packed(items: Iterable[tuple[int, int, int, bytes]], contexts: tuple[int, ...], smaller: tuple[int, ...],
            step_tokens: int, first: int, window_ids: int) -> Iterator[pa.RecordBatch]:
    """Pack runs of ids, given as (document, tokens before, tokens of the document, ids), window by window."""
    window: list[tuple[int, int, int, bytes]] = []

    def packed() -> Iterator[pa.RecordBatch]:
        nonlocal first
        sequences = fill_tiers([len(i[3]) // 4 for i in window], contexts, smaller)
        steps = deal_steps(np.array([c for c, _ in sequences]),
                           np.array([sum(n * n for *_, n in runs) for _, runs in sequences]), step_tokens)
        rows: list[tuple] = []
        for k, (context, runs) in enumerate(sequences):
            offset = 0
            for item, start, length in runs:
                doc_id, before, tokens, ids = window[item]
                rows.append((doc_id, before + start, length, ids[4 * start:4 * (start + length)], tokens,
                             first + k, offset, context, first + int(steps[k])))
                offset += length
            if len(rows) >= 4096 or k == len(sequences) - 1:
                yield pa.record_batch([pa.array(c, t) for c, t in zip(zip(*rows), _KINDS.values())], names=list(_KINDS))
                rows = []
        first += len(sequences)
        window.clear()

    waiting = 0
    for item in items:
        window.append(item)
        waiting += len(item[3]) // 4
        if waiting >= window_ids:
            yield from packed()
            waiting = 0
    if window:
        yield from packed()


def pack_tiers(docs: DataFrame, tokenizer: str, contexts: tuple[int, ...] = CONTEXTS, end_id: int = 2,
               step_tokens: int = STEP_TOKENS, outputs: dict[str, Column] | None = None, window: int = WINDOW) -> DataFrame:
    """Pack all documents into sequences whose lengths are exactly the given ``contexts``, powers of two in ascending order.

    A document is the ids of its whole text and then ``end_id``.  It is cut where it is longer
    than the longest context or closes a gap.  One row per piece: ``doc_id``, ``start`` (the document's
    ids before it), ``length``, ``doc_tokens``, ``sequence_id``, ``offset`` (its place there, without gaps),
    ``context`` (the sequence's length), ``step`` (sequences to train on together) and ``outputs``:
    columns computed from ``ids``, the piece's ids as little-endian unsigned 32-bit integers,
    by default those ids.  The last leftovers, fewer tokens than the smallest context for
    every 1,024 tasks, end in sequences of smaller powers of two.  A task packs ``window`` ids at a time.

    A null text counts as empty (``end_id`` alone), rows with a null or repeated ``doc_id`` are packed
    like any other, other columns are ignored, and an empty table gives no rows.
    """
    end = np.array([end_id], "<u4").tobytes()
    outputs = outputs or {"ids": F.col("ids")}

    def documents(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = encoder(tokenizer)
        items = ((doc_id, 0, len(ids) // 4, ids) for batch in batches
                 for doc_id, text in zip(batch.column("doc_id").to_pylist(), batch.column("text"))
                 for ids in [encode.encode(text.as_py()) + end])
        yield from _packed(items, contexts, (), step_tokens, TaskContext.get().partitionId() << 40, window)

    def leftovers(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        items = (row for batch in batches for row in zip(*(c.to_pylist() for c in batch.columns)))
        smaller = tuple(1 << k for k in range(contexts[0].bit_length() - 1))
        yield from _packed(items, contexts, smaller, step_tokens, -1 - TaskContext.get().partitionId() << 40, WINDOW)

    columns = [F.col(c) for c in ("doc_id", "start", "length", "doc_tokens", "sequence_id", "offset", "context", "step")]
    columns += [column.alias(name) for name, column in outputs.items()]
    first = stored(docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(documents, PIECE).select(
        *columns, F.when(F.col("context") == 0, F.col("ids")).alias("left_ids")), "tiers")
    task = F.floor(F.shiftright("sequence_id", 40) / TOGETHER)
    second = (first.where("context = 0").repartition(task).select("doc_id", "start", "doc_tokens", "left_ids")
              .mapInArrow(leftovers, PIECE).select(*columns))
    return first.where("context > 0").drop("left_ids").unionByName(second)


def run_tiers(spark: SparkSession, folder: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Pack all documents into contexts of up to 4,096 tokens; a piece's ids are given by their unsigned CRC-32."""
    return pack_tiers(read_table(spark, folder, "documents"), vocabulary("word_bpe_49k.json", tokenizer_dir),
                      outputs={"ids_crc32": F.crc32("ids")}).select(
        "doc_id", "start", "length", "ids_crc32", "doc_tokens", "sequence_id", "offset", "context", "step")
