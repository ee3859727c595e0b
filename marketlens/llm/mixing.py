"""Mixing sources to target weights by entropy balancing.

Each source should contribute a target number of words.  Among all ways to
repeat or drop documents that reach the targets, entropy balancing takes the one
closest to using every document once: a document's rate is its size
exponentially tilted, ``min(cap, exp(tilt * size))``, with one tilt per source.
The tilts solve a convex dual problem, here by Newton iterations whose gradient
and curvature are Spark aggregates over a (source, size) histogram.  Rates are
then rounded to whole copies.
"""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlens.llm.rows import free_name, row_key
from marketlens.operators.graph import stored
from marketlens.sources.tables import read_table

#: No document is used more often than this, and no source beyond this multiple of its words.
CAP = 3
#: Relative error of a source's words at which its tilt is settled.
CLOSE = 1e-5
#: Documents that are rounded together.
ROUNDED_TOGETHER = 2_000


def words(text: Column) -> Column:
    """Number of words: runs of characters other than ASCII white space; 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long")


def targets(sizes: dict[str | None, int], weights: dict[str | None, float] | None = None,
            cap: float = CAP) -> dict[str | None, float]:
    """Words wanted from each source: all words shared by weight, none above ``cap``
    times its own; what a source cannot give is shared among the others.

    By default the sources in code-point order, null last, weigh 1, 2, 3, 1, 2, 3, ...
    """
    ordered = sorted(sizes, key=lambda s: (s is None, s or ""))
    weights = weights or {s: 1 + i % 3 for i, s in enumerate(ordered)}
    rest, open_, found = float(sum(sizes.values())), list(ordered), {}
    while open_:
        total = sum(weights[s] for s in open_)
        full = [s for s in open_ if rest * weights[s] / total > cap * sizes[s]]
        if not full:
            return found | {s: rest * weights[s] / total for s in open_}
        found |= {s: float(cap * sizes[s]) for s in full}
        rest -= sum(found[s] for s in full)
        open_ = [s for s in open_ if s not in found]
    return found


def _per_source(spark: SparkSession, **columns: list) -> DataFrame:
    """A local table with a row per source, whose size the planner knows."""
    return spark.createDataFrame(pa.table(columns))


def _tilts(histogram: DataFrame, wanted: dict[int, float], sizes: dict[int, int], cap: float) -> dict[int, float]:
    """The tilt of each source: safeguarded Newton steps on the logarithm of its words."""
    spark = histogram.sparkSession
    tilts = {s: math.inf if t >= cap * sizes[s] * (1 - CLOSE) else 0.0 if t else -math.inf for s, t in wanted.items()}
    active = {s for s, t in wanted.items() if sizes[s] and tilts[s] == 0.0}
    low, high = dict.fromkeys(active, -math.inf), dict.fromkeys(active, math.inf)
    rate = F.exp(F.col("tilt") * F.col("size"))
    used = F.col("n") * F.col("size") * F.least(rate, F.lit(float(cap)))
    slope = F.when(rate < cap, F.col("n") * F.col("size") * F.col("size") * rate).otherwise(0.0)
    while active:
        now = _per_source(spark, source_no=list(active), tilt=[tilts[s] for s in active])
        for s, f, d in histogram.join(now, "source_no").groupBy("source_no").agg(F.sum(used), F.sum(slope)).collect():
            if abs(f - wanted[s]) <= CLOSE * wanted[s]:
                active.discard(s)
                continue
            (high if f > wanted[s] else low)[s] = tilts[s]
            step = tilts[s] + (math.log(wanted[s] / f) * f / d if f > 0 and d > 0 else math.nan)
            if not low[s] < step < high[s]:  # outside what is known: halve, or widen an open end
                ends = [x for x in (low[s], high[s]) if math.isfinite(x)]
                step = sum(ends) / 2 if len(ends) == 2 else ends[0] * 2 + (1e-3 if f < wanted[s] else -1e-3)
            if step == tilts[s] or high[s] - low[s] <= 1e-15 * abs(step):
                active.discard(s)
            tilts[s] = step
    return tilts


def _rounded(rates: DataFrame, cap: int) -> DataFrame:
    """Whole copies for every row.

    Rows are rounded in groups by the hash of their key, the largest first, each so
    that the words taken so far follow the words due; what is left over at the
    end is less than the smallest documents of the group.
    """
    def round_group(group: pd.DataFrame) -> pd.DataFrame:
        group = group.sort_values(["size", "row_key"], ascending=[False, True])
        copies, owed = np.zeros(len(group), np.int32), 0.0
        for i, (size, n, rate) in enumerate(zip(group["size"].tolist(), group["n"].tolist(), group["rate"].tolist())):
            owed += n * size * rate
            copies[i] = min(cap, max(0, math.floor(owed / (n * size) + 0.5))) if size else min(cap, round(rate))
            owed -= n * size * int(copies[i])
        return group[["source_no", "row_key", "size"]].assign(copies=copies)

    return rates.groupBy("source_no", "chunk").applyInPandas(round_group, "source_no long, row_key long, size long, copies int")


def mix(docs: DataFrame, weights: dict[str | None, float] | None = None, cap: int = CAP) -> DataFrame:
    """``docs`` with, for every row, ``size`` (words), ``source_size`` (words of its
    source), ``target`` (words wanted from its source) and ``copies`` (0 to ``cap``).

    A mix is made for sources that somebody weighs, so per-source totals fit on the
    driver; everything per document stays on the cluster.  Documents without words get
    one copy.  A null source is a source of its own.  Rows that are equal in
    ``doc_id``, ``text`` and ``source`` get equal copies, and reruns agree.  If
    ``docs`` has a column of one of these names, the new one ends in an underscore.
    An empty table gives an empty result.
    """
    spark = docs.sparkSession
    sizes = stored(docs.select(row_key().alias("row_key"), "source", words(F.col("text")).alias("size"))
                   .groupBy("row_key", "source", "size").agg(F.count("*").alias("n")), "mix-sizes")
    found = sizes.groupBy("source").agg(F.sum(F.col("n") * F.col("size")), F.count("*")).collect()
    number = {source: i for i, (source, *_) in enumerate(found)}
    wanted = targets({source: size for source, size, _ in found}, weights, cap)
    plan = _per_source(
        spark, source=pa.array(list(number), pa.string()), source_no=list(number.values()),
        source_size=[size for _, size, _ in found], target=[wanted[s] for s in number],
        chunks=[-(-rows // ROUNDED_TOGETHER) for *_, rows in found])
    sized = sizes.join(plan, sizes["source"].eqNullSafe(plan["source"])).drop(plan["source"])
    histogram = stored(sized.groupBy("source_no", "size").agg(F.sum("n").cast("double").alias("n")), "mix-histogram")
    tilts = _tilts(histogram, {number[s]: t for s, t in wanted.items()}, {number[s]: size for s, size, _ in found}, cap)
    tilt = _per_source(spark, source_no=list(tilts), tilt=list(tilts.values()))
    rate = F.when(F.col("tilt") == math.inf, float(cap)).otherwise(
        F.least(F.exp(F.col("tilt") * F.col("size")), F.lit(float(cap))))
    rates = sized.join(tilt, "source_no").select(
        "source_no", F.pmod(F.xxhash64("row_key", "size"), F.col("chunks")).alias("chunk"), "row_key", "size", "n",
        F.when(F.col("size") == 0, 1.0).otherwise(rate).alias("rate"))
    new = {c: free_name(docs, c) for c in ("size", "source_size", "target", "copies")}
    key, source = free_name(docs, "mix_key"), free_name(docs, "mix_source")
    decided = _rounded(rates, cap).join(plan, "source_no").select(
        F.col("row_key").alias(key), F.col("source").alias(source), *[F.col(c).alias(n) for c, n in new.items()])
    return (docs.withColumn(key, row_key()).join(decided.withColumnRenamed(key, key + "_"),
                                                 (F.col(key) == F.col(key + "_")) & docs["source"].eqNullSafe(F.col(source)))
            .drop(key, key + "_", source))


def mixed_documents(docs: DataFrame) -> DataFrame:
    """Every document as often as the default mix takes it."""
    mixed = mix(docs)
    copies = mixed.columns[-1]
    return mixed.where(F.col(copies) > 0).withColumn(copies, F.explode(F.array_repeat(F.lit(1), F.col(copies)))).select(docs.columns)


def run_mix(spark: SparkSession, folder: str) -> DataFrame:
    """Mix all documents by the default weights; ``taken`` is the words that the mix takes of each."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text", "source")
    return mix(docs).select("doc_id", "size", "source_size", "target", (F.col("size") * F.col("copies")).alias("taken"))
