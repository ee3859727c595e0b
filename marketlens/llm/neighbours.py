"""Approximate nearest neighbours over a graph built by NN-descent.

Neighbours of a vector's neighbours are likely its neighbours too.  Starting from
rough lists, each round lets all vectors that name the same vector (or are named
by it) meet there, compares them, and keeps the best for each.  Queries then
search the graph greedily: they expand the closest vectors found so far until
nothing closer turns up.  Both are loops of Spark joins; tasks only multiply small
matrices.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from marketlens.llm.vectors import matrix, nearest, pivots, usable
from marketlens.operators.graph import stored
from marketlens.sources.tables import read_table

#: Neighbours of a vector in the graph, and vectors that a query keeps in view.
DEGREE, IN_VIEW = 24, 64
#: Nearest pivots whose lists a vector starts in, and vectors that are compared at once.
START_LISTS, MOST_PIVOTS, MET_AT_ONCE = 10, 4096, 3000
#: The graph is done when a round changes less than this share of its links; a search,
#: when a round brings less than a quarter of it into view.
SETTLED = 0.02


def _codes(column: pa.Array) -> np.ndarray:
    """Half-precision vectors stored as bytes; enough to navigate, results are scored on the originals."""
    return np.frombuffer(b"".join(column.to_pylist()), np.float16).reshape(len(column), -1).astype(np.float32)


def _meetings(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[np.ndarray, ...]]:
    """Rows sorted by ``place``, cut into groups of one place and bounded size."""
    rest: tuple[np.ndarray, ...] | None = None
    for batch in batches:
        if not len(batch):
            continue
        rows = (batch.column("place").to_numpy(), batch.column("id").to_numpy(), _codes(batch.column("code")), batch.column("worst").to_numpy())
        if rest is not None:
            rows = tuple(np.concatenate(p) for p in zip(rest, rows))
        edges = [0, *(np.flatnonzero(rows[0][1:] != rows[0][:-1]) + 1).tolist()]
        for a, b in zip(edges, edges[1:]):
            for at in range(a, b, MET_AT_ONCE):
                yield tuple(p[at:min(b, at + MET_AT_ONCE)] for p in rows)
        rest = tuple(p[edges[-1]:] for p in rows)
        while len(rest[0]) > MET_AT_ONCE:
            yield tuple(p[:MET_AT_ONCE] for p in rest)
            rest = tuple(p[MET_AT_ONCE:] for p in rest)
    if rest is not None:
        yield rest


def _compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """For every vector at a meeting, the best others there that beat its worst neighbour."""
    found: list[tuple[np.ndarray, ...]] = []
    size = 0

    def batch() -> pa.RecordBatch:
        ids, others, scores = (np.concatenate(p) for p in zip(*found))
        return pa.record_batch({"id": ids, "other": others, "score": scores})

    for _, ids, codes, worst in _meetings(batches):
        scores = codes @ codes.T
        np.fill_diagonal(scores, -np.inf)
        if len(ids) > DEGREE + 1:
            least = np.partition(scores, -DEGREE, axis=1)[:, -DEGREE]
            worst = np.maximum(worst, np.nextafter(least, np.float32(-np.inf)))
        a, b = np.nonzero(scores > worst[:, None])
        found.append((ids[a], ids[b], scores[a, b]))
        size += len(a)
        if size > 100_000:
            yield batch()
            found, size = [], 0
    if found:
        yield batch()


def _best(links: DataFrame, key: str, n: int) -> DataFrame:
    """The ``n`` best distinct others of each ``key``."""
    by_score = Window.partitionBy(key).orderBy(F.desc("score"), "other")
    return (links.repartition(key).groupBy(key, "other").agg(F.max("score").alias("score"))
            .withColumn("place", F.row_number().over(by_score)).where(F.col("place") <= n).drop("place"))


def build_graph(nodes: DataFrame, degree: int = DEGREE) -> DataFrame:
    """``(id, other, score)``: about the ``degree`` nearest others of every node (``id``, ``code``, ``vector``)."""
    points = pivots(nodes, MOST_PIVOTS)

    def start(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if len(batch):
                near = nearest(points, _codes(batch.column("code")), START_LISTS)
                yield pa.record_batch({"id": batch.column("id"), "code": batch.column("code"), "lists": pa.array(list(near), pa.list_(pa.int64()))})

    meet = "id long, other long, score float"
    # besides its pivots' lists a node starts in one random list, so that no part of the graph is cut off
    random = -1 - F.pmod(F.xxhash64("id"), F.lit(len(points)))
    begun = (nodes.select("id", "code").mapInArrow(start, "id long, code binary, lists array<long>")
             .select("id", "code", F.lit(float("-inf")).cast("float").alias("worst"), F.explode(F.concat("lists", F.array(random))).alias("place")))
    graph = stored(_best(begun.repartition("place").sortWithinPartitions("place", F.xxhash64("id")).mapInArrow(_compare, meet), "id", degree), "neighbours")
    total = graph.count()
    while total:
        worst = graph.groupBy("id").agg(F.when(F.count("*") >= degree, F.min("score")).otherwise(float("-inf")).cast("float").alias("worst"))
        ready = nodes.select("id", "code").join(worst, "id")
        met = graph.select(F.col("other").alias("place"), "id").union(graph.select(F.col("id").alias("place"), F.col("other").alias("id"))).distinct()
        better = (met.join(ready, "id").repartition("place").sortWithinPartitions("place").mapInArrow(_compare, meet))
        next_ = stored(_best(graph.unionByName(better), "id", degree), "neighbours")
        changed = next_.join(graph, ["id", "other"], "left_anti").count()
        graph = next_
        if changed <= SETTLED * total:
            break
    return graph


def search(graph: DataFrame, nodes: DataFrame, queries: DataFrame, in_view: int = IN_VIEW) -> DataFrame:
    """``(query, other)``: the nodes nearest to each query, itself a node (column ``query``), by greedy search."""
    links = stored(graph.select(F.col("other").alias("place"), "id").union(
        graph.select(F.col("id").alias("place"), F.col("other").alias("id"))).distinct(), "graph-links")
    asked = stored(queries.join(nodes.select(F.col("id").alias("query"), F.col("code").alias("asked")), "query"), "queries")

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if len(batch):
                scores = np.einsum("ij,ij->i", _codes(batch.column("asked")), _codes(batch.column("code")))
                yield pa.record_batch({"query": batch.column("query"), "other": batch.column("id"), "score": scores})

    view = stored(asked.select("query").join(graph, F.col("query") == F.col("id")).select("query", "other", "score"), "view")
    frontier = view
    while frontier.count() > SETTLED / 4 * view.count():
        reached = (frontier.select("query", F.col("other").alias("place")).join(links, "place").select("query", "id").distinct()
                   .where("query <> id").join(view.withColumnRenamed("other", "id"), ["query", "id"], "left_anti"))
        scored = (reached.join(nodes.select("id", "code"), "id").join(asked, "query")
                  .mapInArrow(score, "query long, other long, score float"))
        next_ = stored(_best(view.unionByName(scored), "query", in_view), "view")
        frontier = next_.join(view, ["query", "other"], "left_anti")
        view = next_
    return view.select("query", "other").unionByName(asked.select("query", F.col("query").alias("other")))


def _product(a: str, b: str) -> Column:
    return F.aggregate(F.zip_with(a, b, lambda x, y: x.cast("double") * y.cast("double")), F.lit(0.0), lambda s, x: s + x)


def nearest_neighbours(embeddings: DataFrame, is_query: Column, k: int = 20) -> DataFrame:
    """The ``k`` rows with the largest inner product with each query row: ``query_id``,
    ``rank`` (from 1), ``vec_id``, ``score`` (double precision, on the original vectors).

    Ties go to the smaller ``vec_id``; a query is not its own neighbour, copies of it
    are.  Equal vectors are one node of the graph.  Rows with a null id take no part,
    nor do vectors that are null, zero or hold null or non-finite components; rows that
    repeat an id and its vector count once; other columns are ignored.  The search is
    approximate: it is meant for vectors of similar length and finds well over 0.9 of
    the true neighbours.
    """
    good = embeddings.select("vec_id", F.col("embedding").cast("array<float>").alias("vector")).where(
        F.col("vec_id").isNotNull() & usable(F.col("vector")))
    distinct = stored(good.groupBy("vector").agg(F.min("vec_id").alias("id")).select("id", "vector"), "distinct-vectors")
    longest = distinct.agg(F.max(_product("vector", "vector"))).first()[0]

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if len(batch):
                codes = (matrix(batch.column("vector")) / longest ** 0.5).astype(np.float16)
                yield batch.append_column("code", pa.array([c.tobytes() for c in codes], pa.binary()))

    nodes = stored(distinct.mapInArrow(encode, "id long, vector array<float>, code binary"), "nodes")
    rows = stored(good.join(distinct, "vector").select("vec_id", "id").distinct(), "node-rows")
    queries = rows.where(is_query).select(F.col("vec_id").alias("query_id"), F.col("id").alias("query"))
    found = search(build_graph(nodes), nodes, queries.select("query").distinct())
    a, b = (nodes.select(F.col("id").alias(name), F.col("vector").alias(f"{name}_vector")) for name in ("query", "other"))
    scored = found.join(b, "other").join(a, "query").select("query", "other", _product("query_vector", "other_vector").alias("score"))
    # of equal vectors only the first k can be in a result, and one more where the query is among them
    first = rows.withColumn("copy", F.row_number().over(Window.partitionBy("id").orderBy("vec_id"))).where(F.col("copy") <= k + 1)
    by_score = Window.partitionBy("query", "query_id").orderBy(F.desc("score"), "vec_id")
    return (queries.join(scored, "query").join(first.select(F.col("id").alias("other"), "vec_id"), "other").where("vec_id <> query_id")
            .withColumn("rank", F.row_number().over(by_score)).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score"))


def run_nearest_neighbours(spark: SparkSession, folder: str) -> DataFrame:
    """The 20 nearest neighbours of every row whose id is divisible by 20, among all embeddings."""
    return nearest_neighbours(read_table(spark, folder, "embeddings"), F.col("vec_id") % 20 == 0)
