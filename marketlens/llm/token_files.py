"""Training text as token ids in Arrow stream files of equal-length sequences.

Each file holds the ids of a range of documents, end to end, cut into sequences
of one length: column ``tokens`` is a fixed-size list of ids, column ``mask``
marks the real ones (only the last sequence of a file is padded).  All record
batches but the last have the same number of sequences, so a reader that maps
the file finds any token by arithmetic and gets it without a copy.  An index
table says where each document lies.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from marketlens.llm import files
from marketlens.llm.tokens import encoder, vocabulary
from marketlens.operators.graph import stored
from marketlens.session import scratch_path
from marketlens.sources.tables import read_table

SEQUENCE = 2048
#: Sequences per record batch.
ROWS = 256


class TokenWriter:
    """Writes ids as equal-length sequences; ids are 16-bit where the vocabulary allows."""

    def __init__(self, path: str, vocabulary_size: int, length: int = SEQUENCE):
        self.length, self.dtype = length, np.dtype("<u2" if vocabulary_size <= 1 << 16 else "<u4")
        self.schema = pa.schema([
            ("tokens", pa.list_(pa.from_numpy_dtype(self.dtype), length)), ("mask", pa.list_(pa.bool_(), length))])
        self.sink = files.open_output(path)
        self.stream = pa.ipc.new_stream(self.sink, self.schema)
        self.waiting: list[np.ndarray] = []
        self.n_waiting = self.n_tokens = 0

    def add(self, ids: np.ndarray) -> None:
        self.waiting.append(ids.astype(self.dtype))
        self.n_waiting += len(ids)
        self.n_tokens += len(ids)
        if self.n_waiting >= ROWS * self.length:
            ids = np.concatenate(self.waiting)
            whole = len(ids) // (ROWS * self.length) * ROWS * self.length
            for at in range(0, whole, ROWS * self.length):
                self._write(ids[at:at + ROWS * self.length])
            self.waiting, self.n_waiting = [ids[whole:]], len(ids) - whole

    def _write(self, ids: np.ndarray) -> None:
        pad = -len(ids) % self.length
        tokens = pa.array(np.concatenate([ids, np.zeros(pad, self.dtype)]))
        mask = pa.array(np.arange(len(tokens)) < len(ids))
        self.stream.write_batch(pa.record_batch([
            pa.FixedSizeListArray.from_arrays(tokens, self.length),
            pa.FixedSizeListArray.from_arrays(mask, self.length)], schema=self.schema))

    def close(self) -> None:
        if self.n_waiting:
            self._write(np.concatenate(self.waiting))
        self.stream.close()
        self.sink.close()


class TokenFile:
    """Random access to the ids of one file."""

    def __init__(self, path: str):
        self.batches = list(pa.ipc.open_stream(files.open_input(path)))
        self.length = self.batches[0].schema.field("tokens").type.list_size if self.batches else SEQUENCE

    def sequences(self, batch: int) -> np.ndarray:
        """The sequences of one record batch as a matrix over the file's own memory."""
        return self.batches[batch].column("tokens").flatten().to_numpy().reshape(-1, self.length)

    def tokens(self, start: int, n: int) -> np.ndarray:
        """``n`` ids from position ``start``, also across sequences."""
        parts, size = [], ROWS * self.length
        while n > 0:
            part = self.sequences(start // size).reshape(-1)[start % size:start % size + n]
            parts.append(part)
            start, n = start + len(part), n - len(part)
        return parts[0] if len(parts) == 1 else np.concatenate(parts or [np.zeros(0, "<u2")])


def write_token_files(docs: DataFrame, folder: str, tokenizer: str, end_id: int = 0,
                      length: int = SEQUENCE) -> DataFrame:
    """Encode every text, end each document with ``end_id``, and write the ids in
    ascending order of ``doc_id``.

    Returns the index, one row per document: ``doc_id``, ``file``, ``part`` (the
    file's place among the files), ``at`` (first id, within the file) and
    ``n_tokens``.  A null text counts as empty, a null ``doc_id`` comes first, rows
    that repeat a ``doc_id`` follow each other, and an empty table writes nothing.
    Other columns of ``docs`` are ignored.  Range partitioning spreads the
    documents evenly; a task holds one record batch of ids at a time.
    """
    folder = files.full_address(docs.sparkSession, folder)

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode, part, writer, path = encoder(tokenizer), TaskContext.get().partitionId(), None, ""
        end = np.array([end_id], "<u4").tobytes()
        for batch in batches:
            starts, sizes = [], []
            for text in batch.column("text"):
                if writer is None:
                    path = files.new_file(folder, ".arrow")
                    writer = TokenWriter(path, encode.tokenizer.get_vocab_size(), length)
                ids = np.frombuffer(encode.encode(text.as_py()) + end, "<u4")
                starts.append(writer.n_tokens)
                sizes.append(len(ids))
                writer.add(ids)
            yield pa.record_batch({
                "doc_id": batch.column("doc_id"), "file": pa.array([path] * len(sizes), pa.string()),
                "part": pa.array([part] * len(sizes), pa.int64()), "at": pa.array(starts, pa.int64()),
                "n_tokens": pa.array(sizes, pa.int64())})
        if writer:
            writer.close()

    spread = F.xxhash64("text")
    ordered = (docs.select(F.col("doc_id").cast("long"), "text").repartitionByRange("doc_id", spread)
               .sortWithinPartitions("doc_id", spread))
    return stored(ordered.mapInArrow(write, "doc_id long, file string, part long, at long, n_tokens long"), "token-index")


def token_digests(index: DataFrame) -> DataFrame:
    """Read every document back from its file: ``doc_id``, ``start`` (ids of all
    documents before it), ``n_tokens``, ``ids_crc32`` of the ids as little-endian
    unsigned 32-bit integers."""
    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        path, file = None, None
        for batch in batches:
            sums = []
            for name, at, n in zip(*(batch.column(c).to_pylist() for c in ("file", "at", "n_tokens"))):
                if name != path:
                    path, file = name, TokenFile(name)
                sums.append(zlib.crc32(file.tokens(at, n).astype("<u4").tobytes()))
            yield pa.record_batch({
                "doc_id": batch.column("doc_id"), "part": batch.column("part"), "at": batch.column("at"),
                "n_tokens": batch.column("n_tokens"), "ids_crc32": pa.array(sums, pa.int64())})

    # one row per file
    before = index.groupBy("part").agg(F.sum("n_tokens").alias("n")).select(
        "part", (F.sum("n").over(Window.orderBy("part")) - F.col("n")).alias("before"))
    found = index.mapInArrow(read, "doc_id long, part long, at long, n_tokens long, ids_crc32 long")
    return found.join(before, "part").select("doc_id", (F.col("before") + F.col("at")).alias("start"), "n_tokens", "ids_crc32")


def run_token_files(spark: SparkSession, folder: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Write all documents as token files and return what a reader finds in them."""
    index = write_token_files(read_table(spark, folder, "documents"), scratch_path(spark, "tokens"),
                              vocabulary("byte_bpe_50k.json", tokenizer_dir))
    return token_digests(index)
