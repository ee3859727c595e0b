"""Running streaming queries and reading their results back.

Sinks are idempotent, so a micro-batch that is retried after a failure does
not deliver twice:

* append-only results go to a file sink, which commits each batch once;
* changing results (update mode) go through ``foreachBatch`` into a new
  ``<path>/batch_id=<n>/attempt=<clock>`` folder; readers take each batch's
  newest attempt, so a retried batch replaces its earlier delivery;
  ``latest_rows`` keeps, per key, the row of the newest batch.

A table given a way to merge its rows is merged every ``MERGE_EVERY`` batches: one
folder then stands for all batches up to it, so what a reader opens does not
grow with the number of batches.
"""

from __future__ import annotations

import datetime as dt
import re
import time
import uuid
from collections.abc import Callable, Iterable, Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from marketlens.session import scratch_path

# state store for large keyed state: off-heap, with incremental checkpoints
ROCKSDB = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"

#: Groups of keys that share keyed state.
STATE_GROUPS = 4096
#: Batches of a stream's table between two merges.
MERGE_EVERY = 20
#: Start of the attempt names that hold a merged table; rows present before the first batch have number -1.
MERGED, BEFORE_ALL = "merged-", -1


def start(df: DataFrame, checkpoint: str, *, path: str | None = None, fmt: str = "parquet",
          mode: str = "append", foreach_batch: Callable | None = None,
          name: str | None = None, trigger: dict | None = None,
          wait: bool = True, stateful: bool = True) -> StreamingQuery:
    """Start ``df`` and, for the default available-now trigger, wait for it to finish.

    ``trigger`` takes ``DataStreamWriter.trigger`` keywords, for instance
    ``{"processingTime": "5 seconds"}`` for a continuously running job.  A new
    checkpoint fixes the number of state partitions for the life of the query;
    it is set to the cluster's core count rather than the batch shuffle setting,
    and state is kept in RocksDB, which holds days of dedup or join state off-heap.
    Without keyed state (``stateful=False``) nothing has to be fixed, and micro-batches are
    shuffled like any other job, in as many parts as the session says.
    """
    spark = df.sparkSession
    writer = (df.writeStream.outputMode(mode).option("checkpointLocation", checkpoint)
              .trigger(**(trigger or {"availableNow": True})))
    if name:
        writer = writer.queryName(name)
    if foreach_batch is not None:
        writer = writer.foreachBatch(foreach_batch)
    elif path is None:
        writer = writer.format(fmt)
    else:
        writer = writer.format(fmt).option("path", path)
    settings = {"spark.sql.shuffle.partitions": str(spark.sparkContext.defaultParallelism),
                "spark.sql.streaming.stateStore.providerClass": ROCKSDB}
    if not stateful:
        settings = {}
    previous = {k: spark.conf.get(k, None) for k in settings}
    for k, v in settings.items():  # an existing checkpoint keeps the settings it was made with
        spark.conf.set(k, v)
    try:
        query = writer.start()
    finally:
        for k, v in previous.items():
            if v is None:
                spark.conf.unset(k)
            else:
                spark.conf.set(k, v)
    if wait and trigger is None:
        query.awaitTermination()
    return query


def state_group(key: str) -> Column:
    """The group of a key, for state handled by Python functions.

    A call and its data frames cost far more than a few rows, so a function serves all
    keys of a group at once: however many keys there are, a batch makes at most
    ``STATE_GROUPS`` calls.  Null keys have a group of their own, null.
    """
    return F.when(F.col(key).isNotNull(), F.pmod(F.xxhash64(key), F.lit(STATE_GROUPS)))


def attempt_path(path: str, batch_id: int, prefix: str = "") -> str:
    """A new folder for one attempt at delivering a batch.

    Attempt names hold the clock in nanoseconds, so a retry sorts after
    the attempt it replaces.
    """
    return f"{path}/batch_id={batch_id}/attempt={prefix}{time.time_ns():020d}-{uuid.uuid4().hex[:8]}"


def write_batch(df: DataFrame, path: str, batch_id: int, fmt: str = "parquet", prefix: str = "",
                partition_by: Sequence[str] = ()) -> str:
    """Write one batch to a new attempt folder, and return that."""
    folder = attempt_path(path, batch_id, prefix)
    df.write.mode("errorifexists").format(fmt).save(folder, partitionBy=list(partition_by) or None)
    return folder


def write_initial(df: DataFrame, path: str) -> None:
    """Rows that a table holds before its stream delivers the first batch."""
    write_batch(df, path, BEFORE_ALL, prefix=MERGED)


def current_attempts(attempts: Iterable[tuple[int, str]]) -> dict[int, str]:
    """Of all attempts, the one to read of each batch that is not yet merged into a later one.

    A merge is written before the batch after it, so it counts once that batch
    is there; one that broke off half way is passed over.
    """
    ordered = sorted(attempts)
    last = ordered[-1][0] if ordered else BEFORE_ALL
    merged = {b: a for b, a in ordered if a.startswith(MERGED) and (b < last or b == BEFORE_ALL)}
    start = max(merged, default=None)
    later = {b: a for b, a in ordered if not a.startswith(MERGED) and (start is None or b > start)}
    return later if start is None else {start: merged[start]} | later


def read_batches(spark: SparkSession, path: str, schema: str | None = None, fmt: str = "parquet",
                 before: int | None = None) -> DataFrame:
    """The rows that ``batch_writer`` delivered (newest attempt of each batch), with ``batch_id``;
    rows of merged batches carry the number of the last one.

    With ``schema``, a stream that never delivered a batch reads as an empty table; any
    other failure to read is an error.  ``before`` leaves out that batch and later ones.
    """
    try:
        rows = spark.read.format(fmt).load(path)
    except AnalysisException as error:
        if schema is None or error.getCondition() not in ("PATH_NOT_FOUND", "UNABLE_TO_INFER_SCHEMA"):
            raise
        return spark.createDataFrame([], f"{schema}, batch_id int")
    found = {re.search(r"/batch_id=(-?\d+)/attempt=([^/]+)/", file).groups() for file in rows.inputFiles()}
    current = current_attempts((int(b), a) for b, a in found if before is None or int(b) < before)
    folders = [f"{path}/batch_id={b}/attempt={a}" for b, a in current.items()]
    if not folders:
        return rows.limit(0).drop("attempt")
    return spark.read.format(fmt).schema(rows.schema).option("basePath", path).load(folders).drop("attempt")


def _remove(spark: SparkSession, folder: str) -> None:
    target = spark._jvm.org.apache.hadoop.fs.Path(folder)
    target.getFileSystem(spark._jsc.hadoopConfiguration()).delete(target, True)


def batch_writer(path: str, fmt: str = "parquet", merge: Callable[[DataFrame], DataFrame] | None = None,
                 every: int | None = None, partition_by: Sequence[str] = ()) -> Callable[[DataFrame, int], None]:
    """``foreachBatch`` function writing each batch to a fresh attempt folder.

    ``merge`` turns rows of several batches (with ``batch_id``) into rows that can stand
    for all of them.  Folders that this writer made are removed once two merges have
    passed them, so a reader or a retried batch still finds what it needs.
    """
    every = every or MERGE_EVERY
    made: list[tuple[int, str]] = []
    merges: list[int] = []

    def write(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        if merge and batch_id and batch_id % every == 0:
            table = merge(read_batches(spark, path, before=batch_id))
            made.append((batch_id - 1, write_batch(table, path, batch_id - 1, fmt, MERGED, partition_by)))
            if batch_id - 1 not in merges:
                merges.append(batch_id - 1)
        made.append((batch_id, write_batch(batch, path, batch_id, fmt, partition_by=partition_by)))
        for old in [m for m in made if len(merges) > 1 and m[0] < merges[-2]]:
            _remove(spark, old[1])
            made.remove(old)
    return write


def latest_rows(batches: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Per key, the row written by the newest batch (an upsert applied in order)."""
    cols = [c for c in batches.columns if c not in (*keys, "batch_id")]
    best = F.max_by(F.struct(*[F.col(c) for c in cols]), F.col("batch_id")).alias("__r")
    return batches.groupBy(*keys).agg(best).select(*keys, *[F.col(f"__r.{c}").alias(c) for c in cols])


def new_and_earlier(spark: SparkSession, path: str, batch_id: int, schema: str, reach: int = 0) -> tuple[DataFrame, DataFrame]:
    """The rows of a batch, and those of earlier batches within ``reach`` days of any of them.

    For tables partitioned by ``day``: only the folders of those days are read, so what a
    batch costs follows the batch, and a row finds its partners however late it arrives.
    """
    rows = read_batches(spark, path, schema)
    new = rows.where(F.col("batch_id") == batch_id)
    days = [r.day for r in new.select("day").where("day is not null").distinct().collect()]  # one per day
    near = {day + dt.timedelta(shift) for day in days for shift in range(-reach, reach + 1)}
    return new, rows.where((F.col("batch_id") < batch_id) & F.col("day").isin(sorted(near)))


def upsert_run(df: DataFrame, keys: Sequence[str], name: str, checkpoint: str | None = None,
               out: str | None = None) -> DataFrame:
    """Run an update-mode aggregation to completion and return its final table."""
    spark = df.sparkSession
    out = out or scratch_path(spark, f"{name}-table")
    checkpoint = checkpoint or scratch_path(spark, f"{name}-checkpoint")
    start(df, checkpoint, mode="update", foreach_batch=batch_writer(out, merge=lambda rows: latest_rows(rows, keys)))
    schema = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in df.schema.fields)
    return latest_rows(read_batches(spark, out, schema), keys)


def append_run(df: DataFrame, name: str, checkpoint: str | None = None,
               out: str | None = None) -> DataFrame:
    """Run an append-mode query into a file sink and return what it wrote."""
    spark = df.sparkSession
    out = out or scratch_path(spark, f"{name}-out")
    checkpoint = checkpoint or scratch_path(spark, f"{name}-checkpoint")
    start(df, checkpoint, path=out, mode="append")
    return spark.read.schema(df.schema).parquet(out)


def merged_run(df: DataFrame, build: Callable[[DataFrame], DataFrame], merge: Callable[[DataFrame], DataFrame], name: str,
               checkpoint: str | None = None, out: str | None = None) -> DataFrame:
    """Aggregate each micro-batch alone with ``build``, and put the parts together with ``merge``.

    For aggregates whose parts can be merged: no state is kept between batches, a batch
    costs what its own rows cost, and every row counts however late it arrives.
    """
    spark = df.sparkSession
    out = out or scratch_path(spark, f"{name}-parts")
    write = batch_writer(out, merge=merge)
    start(df, checkpoint or scratch_path(spark, f"{name}-checkpoint"),
          foreach_batch=lambda batch, batch_id: write(build(batch), batch_id), stateful=False)
    schema = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in build(df).schema.fields)
    return merge(read_batches(spark, out, schema))
