"""Text quality by supervised subword embeddings.

Every word and character n-gram of a text is hashed to a learned vector; the
vectors are averaged per document and a softmax layer tells good from bad.  The
model is trained with stochastic gradient descent on a bounded sample of labelled
documents.  Since the output is linear in the average, a trained model is one
number per hash bucket, and scoring a text is a mean of table lookups.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StructField, StructType

from marketlens.llm.rows import free_name
from marketlens.sources.tables import read_table

BUCKETS = 1 << 18
#: Lengths in bytes of the character n-grams.
NGRAMS = (3, 5)
#: Labelled documents used for training, at most; those with the smallest hashed ids.
SAMPLE = 4000
DIMENSIONS, EPOCHS, RATE = 8, 8, 0.5
#: Scores from here on count as good.
GOOD = 0.7
#: Bytes of text hashed at once, and what follows each text there: nothing spans two texts.
BLOCK, END = 1 << 19, b"\0" * max(NGRAMS)

_BASE = np.uint64(0x9E3779B97F4A7C15)
_INVERSE = np.uint64(pow(int(_BASE), -1, 1 << 64))
_POWERS: list[np.ndarray] = []


def _powers() -> list[np.ndarray]:
    if not _POWERS:
        for base in (_BASE, _INVERSE):
            steps = np.full(BLOCK + 2 * len(END), base, np.uint64)
            steps[0] = 1
            _POWERS.append(np.cumprod(steps))
    return _POWERS


def _buckets(hashes: np.ndarray) -> np.ndarray:
    return ((hashes ^ (hashes >> np.uint64(29))) * np.uint64(0xBF58476D1CE4E5B9)) >> np.uint64(64 - 18)


def features(block: bytes) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Buckets of all words, then of all n-grams of each length, with the byte where each starts.

    Hashes are differences of one running polynomial sum, so no word is cut out.  Every
    text in the block is followed by ``END``, where no feature starts.
    """
    data = np.frombuffer(block, np.uint8)
    powers, inverses = _powers()
    sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum((data.astype(np.uint64) + np.uint64(1)) * powers[:len(data)])])
    blank = np.concatenate([[True], (data == 0) | (data == 32) | ((data >= 9) & (data <= 13)), [True]])
    edges = np.flatnonzero(blank[1:] != blank[:-1])
    starts, ends = edges[::2], edges[1::2]
    yield _buckets((sums[ends] - sums[starts]) * inverses[starts] + np.uint64(1)), starts
    for n in NGRAMS:
        if len(data) >= n:
            at = np.flatnonzero(data[:len(data) - n + 1])
            yield _buckets((sums[at + n] - sums[at]) * inverses[at] + np.uint64(n)), at


def _parts(text: str | None) -> Iterator[bytes]:
    """A text in blocks, cut at a blank where there is one."""
    data = (text or "").encode("utf-8", "replace")
    while len(data) > BLOCK:
        cut = data.rfind(b" ", 1, BLOCK)
        cut = BLOCK if cut < 0 else cut
        yield data[:cut]
        data = data[cut:]
    yield data


@dataclass
class Model:
    """A document's logit is ``bias`` plus the mean of ``weights`` over its features."""

    weights: np.ndarray
    bias: float

    def scores(self, texts: list[str | None]) -> np.ndarray:
        """Probability of good quality per text; a text without features gets the bias alone."""
        totals, counts = np.zeros(len(texts)), np.zeros(len(texts))
        waiting: list[tuple[int, bytes]] = []
        size = 0

        def add() -> None:
            owners = np.array([i for i, _ in waiting])
            ends = np.cumsum([len(part) + len(END) for _, part in waiting])
            for buckets, starts in features(b"".join(part + END for _, part in waiting)):
                owner = owners[np.searchsorted(ends, starts, side="right")] if len(owners) > 1 else np.full(len(starts), owners[0])
                totals[:] += np.bincount(owner, self.weights[buckets], len(texts))
                counts[:] += np.bincount(owner, minlength=len(texts))
            waiting.clear()

        for i, text in enumerate(texts):
            for part in _parts(text):
                if waiting and size + len(part) + len(END) > BLOCK:
                    add()
                    size = 0
                waiting.append((i, part))
                size += len(part) + len(END)
        if waiting:
            add()
        return 1 / (1 + np.exp(-(self.bias + totals / np.maximum(counts, 1))))


def _sample(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Distinct features and their shares, as bytes, of the labelled documents to learn from."""
    chosen = (labels.where("doc_id is not null and quality is not null").groupBy("doc_id")
              .agg((F.avg("quality") >= 0.5).cast("int").alias("good")).orderBy(F.xxhash64("doc_id"), "doc_id").limit(SAMPLE))

    def extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for text in batch.column("text"):
                counts = np.zeros(0, np.int64)
                for part in _parts(text.as_py()):
                    for buckets, _ in features(part + END):
                        more = np.bincount(buckets.astype(np.int64), minlength=BUCKETS)
                        counts = more if not len(counts) else counts + more
                used = np.flatnonzero(counts)
                rows.append((used.astype("<u4").tobytes(), (counts[used] / max(1, counts.sum())).astype("<f4").tobytes()))
            yield pa.record_batch({"doc_id": batch.column("doc_id"), "good": batch.column("good"),
                                   "buckets": pa.array([r[0] for r in rows], pa.binary()),
                                   "shares": pa.array([r[1] for r in rows], pa.binary())})

    return (docs.select("doc_id", "text").join(chosen, "doc_id").select(F.col("doc_id").cast("long"), "good", "text")
            .mapInArrow(extract, "doc_id long, good int, buckets binary, shares binary"))


def fit(samples: list[tuple[np.ndarray, np.ndarray, int]]) -> Model:
    """Stochastic gradient descent over ``(buckets, shares, label)`` of every sample."""
    good = np.array([label for *_, label in samples], float)
    share = float(np.clip((good.sum() + 0.01) / (len(good) + 0.01), 0.001, 0.999))
    bias = float(np.log(share / (1 - share)))
    if len(set(good)) < 2:
        return Model(np.zeros(BUCKETS, np.float32), bias)
    random = np.random.default_rng(0)
    vectors = random.uniform(-1, 1, (BUCKETS, DIMENSIONS)).astype(np.float32) / DIMENSIONS
    output, offset = np.zeros((DIMENSIONS, 2), np.float32), np.array([-bias / 2, bias / 2], np.float32)
    for epoch in range(EPOCHS):
        for step, i in enumerate(random.permutation(len(samples))):
            buckets, shares, label = samples[i]
            rate = RATE * (1 - (epoch + step / len(samples)) / EPOCHS)
            mean = shares @ vectors[buckets]
            logits = mean @ output + offset
            error = np.exp(logits - logits.max())
            error /= error.sum()
            error[label] -= 1
            back = output @ error
            output -= rate * np.outer(mean, error)
            offset -= 0.1 * rate * error
            # a feature's share of one document is tiny, so its vector learns at a scaled rate
            vectors[buckets] -= (rate * np.sqrt(len(shares))) * np.outer(shares, back)
    return Model(vectors @ (output[:, 1] - output[:, 0]), float(offset[1] - offset[0]))


def train(docs: DataFrame, labels: DataFrame) -> Model:
    """Learn from ``labels`` (``doc_id``, ``quality`` 0 or 1), at most 4,000 of its documents.

    One task fits the model to that bounded sample, so only the model reaches the
    driver.  Documents with several labels count by their majority, null labels are
    left out.  Without labels of both kinds there is nothing to tell apart: every text
    then gets the share of good labels, or 1 if there are none.
    """
    def learn(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = sorted(r for batch in batches for r in zip(*(batch.column(c).to_pylist() for c in ("doc_id", "buckets", "shares", "good"))))
        model = fit([(np.frombuffer(b, "<u4"), np.frombuffer(s, "<f4"), good) for _, b, s, good in rows])
        yield pa.record_batch({"weights": pa.array([model.weights.astype("<f4").tobytes()]), "bias": pa.array([model.bias])})

    learned = _sample(docs, labels).repartition(1).mapInArrow(learn, "weights binary, bias double").first()
    return Model(np.frombuffer(learned["weights"], "<f4"), learned["bias"]) if learned else fit([])


def held_out(doc_id: Column) -> Column:
    """A quarter of all ids, kept away from training so that accuracy can be measured."""
    return F.coalesce(F.pmod(F.crc32(doc_id.cast("string").cast("binary")), F.lit(4)) == 2, F.lit(False))


def with_scores(docs: DataFrame, model: Model, name: str = "score") -> DataFrame:
    """``docs`` with the score of each whole text as a last column; underscores are added to a ``name`` that is taken."""
    name = free_name(docs, name)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield batch.append_column(name, pa.array(model.scores(batch.column("text").to_pylist())))

    return docs.mapInArrow(score, StructType([*docs.schema, StructField(name, DoubleType())]))


def good_documents(docs: DataFrame, examples: DataFrame, labels: DataFrame) -> DataFrame:
    """The rows of ``docs`` that a classifier trained on labelled ``examples`` finds good; all columns stay."""
    model = train(examples, labels)

    def keep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield batch.filter(pa.array(model.scores(batch.column("text").to_pylist()) >= GOOD))

    return docs.mapInArrow(keep, docs.schema)


def run_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Score all documents with a classifier that never saw the held-out quarter of the labels."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    labels = read_table(spark, folder, "labels").where(~held_out(F.col("doc_id")))
    scored = with_scores(docs, train(docs, labels))
    return scored.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), "score",
                         (F.col("score") >= GOOD).cast("int").alias("predicted"))
