"""Near-duplicate embeddings by a pivot-permutation index.

Each vector is described by its nearest reference points (pivots) in order.
Vectors that point the same way see the same pivots first, so an inverted list
per pivot brings candidates together; pairs that share enough of their pivots are
verified by their cosine.  A list is compared in blocks of bounded size, and each
block reports counts and one link per vector and group, never its pairs.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlens.llm.vectors import matrix, nearest, pivots, usable
from marketlens.operators.graph import component_labels, stored
from marketlens.sources.tables import read_table

SIMILARITY = 0.98
#: Pivots at most, pivots that describe a vector, and how many of those a pair must share.
PIVOTS, DESCRIBED_BY, SHARED = 2048, 8, 2
#: How much less alike than linked vectors two pivots are.  Were there many pivots in a large group
#: of near copies, its members would see different ones first and not meet.
APART = 0.08
#: Vectors of a list that are compared at once with as many others.
BLOCK = 1000


def _filed(vectors: DataFrame, similarity: float) -> DataFrame:
    """A row per vector and pivot of its description: ``pivot`` and the whole sorted description."""
    points = pivots(vectors, PIVOTS, similarity - APART)

    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if not len(batch):
                continue
            unit = matrix(batch.column("vector"))
            unit /= np.linalg.norm(unit, axis=1, keepdims=True)
            near = np.sort(nearest(points, unit, DESCRIBED_BY), axis=1).astype(np.int32)
            yield batch.append_column("pivots", pa.array(list(near), pa.list_(pa.int32())))

    described = vectors.mapInArrow(describe, "id long, label int, n long, vector array<float>, pivots array<int>")
    return described.withColumn("pivot", F.explode("pivots"))


def _linked(similarity: float, shared: int):
    def compare(group: pd.DataFrame) -> pd.DataFrame:
        """Links between the first and the second block (the same one if only it is there)."""
        pivot = int(group["pivot"].iloc[0])
        sides = [g for _, g in group.groupby("side")]
        first, second = sides[0], sides[-1]
        units, uses = [], []
        width = 1 + max(int(max(p)) for p in group["pivots"])
        for side in (first, second):
            unit = np.stack(side["vector"].to_numpy()).astype(np.float64)
            units.append(unit / np.linalg.norm(unit, axis=1, keepdims=True))
            use = np.zeros((len(side), width), np.float32)
            use[np.arange(len(side))[:, None], np.stack(side["pivots"].to_numpy())] = 1
            uses.append(use)
        # where there are fewer pivots than a pair must share, all of them will do
        least = min(shared, len(group["pivots"].iloc[0]))
        # a pair that shares several lists counts in the first of them
        linked = (units[0] @ units[1].T >= similarity) & (uses[0] @ uses[1].T >= least) & (
            uses[0][:, :pivot] @ uses[1][:, :pivot].T == 0)
        ids = [s["id"].to_numpy() for s in (first, second)]
        if len(sides) == 1:
            np.fill_diagonal(linked, False)
        sizes = [s["n"].to_numpy() for s in (first, second)]
        counts = [linked @ sizes[1]] if len(sides) == 1 else [linked @ sizes[1], linked.T @ sizes[0]]
        # smallest id reachable within the blocks, which stands for all their links
        low = [i.copy() for i in ids]
        while True:
            new = [np.minimum(low[0], np.where(linked, low[1][None, :], np.iinfo(np.int64).max).min(axis=1)),
                   np.minimum(low[1], np.where(linked, low[0][:, None], np.iinfo(np.int64).max).min(axis=0))]
            if len(sides) == 1:
                new = [np.minimum(*new)] * 2
            if all((a == b).all() for a, b in zip(new, low)):
                break
            low = new
        found = pd.DataFrame({"id": np.concatenate(ids[:len(counts)]), "links": np.concatenate(counts),
                              "low": np.concatenate(low[:len(counts)])})
        return found[found["links"] > 0]

    return compare


def near_duplicates(embeddings: DataFrame, similarity: float = SIMILARITY, shared: int = SHARED) -> DataFrame:
    """``vec_id``, ``n_links`` and ``component_id`` for every row of ``vec_id``, ``embedding``, ``label``.

    Two vectors are linked if their labels are equal and not null and their cosine,
    in double precision, is at least ``similarity``; equal vectors count as one until
    the end.  ``component_id`` is the smallest ``vec_id`` reachable by links.  Vectors
    that are null, zero or hold null or non-finite components, and rows without a
    label or id, link with nothing.  Other columns are ignored.
    """
    rows = embeddings.select("vec_id", F.col("embedding").cast("array<float>").alias("vector"), F.col("label").cast("int"))
    good = rows.where(usable(F.col("vector")) & F.col("label").isNotNull() & F.col("vec_id").isNotNull())
    distinct = stored(good.groupBy("label", "vector").agg(F.min("vec_id").alias("id"), F.count("*").alias("n"))
                      .select("id", "label", "n", "vector"), "distinct-vectors")
    filed = stored(_filed(distinct, similarity), "pivot-lists")
    # a long list is cut into blocks, and every two blocks meet once
    blocks = filed.groupBy("label", "pivot").agg(F.ceil(F.count("*") / BLOCK).cast("int").alias("blocks"))
    own = F.pmod(F.xxhash64("id"), F.col("blocks")).cast("int")
    meets = F.transform(F.sequence(F.lit(0), F.col("blocks") - 1), lambda other: F.struct(
        F.least(own, other).alias("a"), F.greatest(own, other).alias("b"), F.when(own <= other, 0).otherwise(1).alias("side")))
    met = (filed.join(blocks, ["label", "pivot"]).select("label", "pivot", "id", "n", "vector", "pivots", F.inline(meets)))
    found = stored(met.groupBy("label", "pivot", "a", "b").applyInPandas(
        _linked(similarity, shared), "id long, links long, low long"), "vector-links")
    links = found.groupBy("id").agg(F.sum("links").alias("links"))
    components = component_labels(found.select(F.col("id").alias("src"), F.col("low").alias("dst")))
    classes = (distinct.join(links, "id", "left").join(components, "id", "left")
               .select("label", "vector", (F.coalesce("links", F.lit(0)) + F.col("n") - 1).alias("n_links"),
                       F.coalesce("component", "id").alias("component_id")))
    named = good.join(classes, ["label", "vector"]).select("vec_id", "n_links", "component_id")
    alone = rows.where(~(usable(F.col("vector")) & F.col("label").isNotNull() & F.col("vec_id").isNotNull()))
    return named.unionByName(alone.select("vec_id", F.lit(0).cast("long").alias("n_links"), F.col("vec_id").alias("component_id")))


def run_near_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """Links and groups of all embeddings; the vector that names its group is kept."""
    return near_duplicates(read_table(spark, folder, "embeddings")).select(
        "vec_id", "n_links", "component_id", F.col("vec_id").eqNullSafe(F.col("component_id")).alias("kept"))
