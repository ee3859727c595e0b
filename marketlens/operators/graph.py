"""Graphs as two tables — ``vertices(id, value)`` and ``edges(src, dst, …)`` — and
iterative algorithms written as loops of joins and aggregations.

Every round of an iteration writes what the next one needs as a table in the
session's shared checkpoint folder and reads it back, so plans stay the size of
one round however long the paths are, and a lost executor costs one round at
most.  Iterations stop as soon as a round changes nothing.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marketlens.session import scratch_path


def stored(df: DataFrame, name: str) -> DataFrame:
    """``df`` written to the shared checkpoint folder and read back: its plan is a scan."""
    path = scratch_path(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def build(edges: DataFrame, vertices: DataFrame | None = None, init: Column | None = None) -> DataFrame:
    """Vertices of a graph: the given ones plus every edge end not among them.

    Vertices missing from ``vertices`` get ``init`` (null by default).
    """
    ends = edges.select(F.col("src").alias("id")).union(edges.select(F.col("dst").alias("id"))).distinct()
    if vertices is None:
        return ends.select("id", (init if init is not None else F.lit(None)).alias("value"))
    extra = ends.join(vertices.select("id"), "id", "left_anti")
    value_type = vertices.schema["value"].dataType
    return vertices.select("id", "value").unionByName(
        extra.select("id", (init if init is not None else F.lit(None)).cast(value_type).alias("value")))


def subgraph(vertices: DataFrame, edges: DataFrame, vertex_pred: Column | None = None,
             edge_pred: Column | None = None) -> tuple[DataFrame, DataFrame]:
    """Keep vertices and edges passing the predicates; removed vertices take their edges."""
    v = vertices.where(vertex_pred) if vertex_pred is not None else vertices
    e = edges.where(edge_pred) if edge_pred is not None else edges
    ids = v.select("id")
    e = (e.join(ids.withColumnRenamed("id", "src"), "src", "left_semi")
         .join(ids.withColumnRenamed("id", "dst"), "dst", "left_semi"))
    return v, e.select(edges.columns)


def difference(vertices: DataFrame, edges: DataFrame, removed: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Remove the ``removed`` vertices and every edge touching them."""
    gone = removed.select("id")
    v = vertices.join(gone, "id", "left_anti")
    e = (edges.join(gone.withColumnRenamed("id", "src"), "src", "left_anti")
         .join(gone.withColumnRenamed("id", "dst"), "dst", "left_anti"))
    return v, e.select(edges.columns)


def union(a: tuple[DataFrame, DataFrame], b: tuple[DataFrame, DataFrame]) -> tuple[DataFrame, DataFrame]:
    """Distinct vertices (the first graph's value wins) and all edges of both."""
    va, ea = a
    vb, eb = b
    v = va.unionByName(vb.join(va.select("id"), "id", "left_anti"))
    return v, ea.unionByName(eb)


def reverse(edges: DataFrame) -> DataFrame:
    others = [c for c in edges.columns if c not in ("src", "dst")]
    return edges.select(F.col("dst").alias("src"), F.col("src").alias("dst"), *others)


def add_vertices(vertices: DataFrame, new: DataFrame) -> DataFrame:
    """Add vertices; ids already present keep their value."""
    return vertices.unionByName(new.join(vertices.select("id"), "id", "left_anti"))


def out_degrees(vertices: DataFrame, edges: DataFrame, weight: str | None = None) -> DataFrame:
    """Distinct out-neighbours per vertex (0 if none) and the largest outgoing weight."""
    aggs = [F.count_distinct("dst").alias("out_degree")]
    if weight:
        aggs.append(F.max(weight).alias(f"max_out_{weight}"))
    per_src = edges.groupBy("src").agg(*aggs)
    out = vertices.select("id").join(per_src.withColumnRenamed("src", "id"), "id", "left")
    return out.withColumn("out_degree", F.coalesce("out_degree", F.lit(0)).cast("long"))


def reduce_in_neighbors(vertices: DataFrame, edges: DataFrame) -> DataFrame:
    """Sum of the values of the distinct vertices with an edge into each vertex."""
    pairs = edges.select("src", "dst").distinct()
    return (pairs.join(vertices.select(F.col("id").alias("src"), "value"), "src", "left")
            .groupBy(F.col("dst").alias("id")).agg(F.sum("value").alias("neighbor_sum")))


def shortest_paths(vertices: DataFrame, edges: DataFrame, source, cost: str = "cost",
                   max_steps: int = 10) -> DataFrame:
    """Smallest total ``cost`` of a directed path from ``source`` using at most
    ``max_steps`` edges; 0 at the source, null where unreached.

    Hop-bounded Bellman-Ford: each round relaxes only the edges leaving the
    vertices improved in the previous round, and stops early when none were.
    """
    spark = vertices.sparkSession
    e = stored(edges.groupBy("src", "dst").agg(F.min(cost).alias("cost")), "path-edges")
    # step 0 holds the source; every later step holds the vertices that it improved
    steps = stored(spark.range(1).select(F.lit(source).cast(vertices.schema["id"].dataType).alias("id"),
                                         F.lit(0).cast(e.schema["cost"].dataType).alias("d")), "path-steps")
    best = steps
    for _ in range(max_steps):
        offers = (steps.join(e, steps["id"] == e["src"])
                  .groupBy(F.col("dst").alias("id")).agg(F.min(F.col("d") + F.col("cost")).alias("d")))
        steps = stored(offers.join(best.withColumnRenamed("d", "old"), "id", "left")
                       .where(F.col("old").isNull() | (F.col("d") < F.col("old"))).select("id", "d"), "path-steps")
        if steps.isEmpty():
            break
        best = stored(best.unionByName(steps).groupBy("id").agg(F.min("d").alias("d")), "path-best")
    return vertices.select("id").join(best, "id", "left").select("id", F.col("d").alias("distance"))


def component_labels(edges: DataFrame) -> DataFrame:
    """``(id, component)`` for every end of an edge: the smallest id reachable, ignoring direction.

    Alternates two star operations until the links no longer change: each
    vertex first hands its larger neighbours, then its smaller ones, to the
    smallest vertex around it.  The links shrink to stars centred on the answer
    in about log2(length of the longest path) rounds, so long chains are no
    problem, and no vertex's neighbours are ever gathered into one row: a hub's
    links pass through plain joins, which skew splitting can divide.
    """
    links = stored(edges.where("src <> dst").select(F.greatest("src", "dst").alias("a"), F.least("src", "dst").alias("b"))
                   .distinct(), "component-links")
    before = None
    while (now := links.agg(F.count("*"), F.bit_xor(F.xxhash64("a", "b"))).first()) != before:
        before = now
        both = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
        low = both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("low"))
        wide = stored(both.where("b > a").join(low, "a").select(F.col("b").alias("a"), F.col("low").alias("b"))
                      .distinct(), "component-links")
        low = wide.groupBy("a").agg(F.min("b").alias("low"))
        links = stored(wide.join(low, "a").where("b <> low").select(F.col("b").alias("a"), F.col("low").alias("b"))
                       .unionByName(low.select("a", F.col("low").alias("b"))).distinct(), "component-links")
    return links.select(F.col("a").alias("id"), F.col("b").alias("component")).unionByName(
        links.select(F.col("b").alias("id"), F.col("b").alias("component")).distinct())


def connected_components(vertices: DataFrame, edges: DataFrame) -> DataFrame:
    """Label every vertex with the smallest id reachable from it, ignoring direction;
    a vertex without links is its own component."""
    labels = component_labels(edges.select("src", "dst"))
    return vertices.select("id").join(labels, "id", "left").select(
        "id", F.coalesce("component", "id").alias("component"))


def visit_shares(vertices: DataFrame, edges: DataFrame, weight: str, follow: float = 0.85,
                 settled: float = 1e-12) -> DataFrame:
    """Share of its steps that an endless random walk spends at each vertex, as ``(id, score)``.

    With probability ``follow`` the walk takes an edge that leaves its vertex, chosen by ``weight``; else,
    and always where no edge leaves, it jumps to any vertex.  Rounds end when all scores
    together change by less than ``settled``; each brings them closer by the factor ``follow`` at least.
    """
    n = vertices.count()
    leaving = edges.groupBy("src").agg(F.sum(weight).alias("leaving"))
    steps = stored(edges.join(leaving, "src").select("src", "dst", (follow * F.col(weight) / F.col("leaving")).alias("step")), "walk-steps")
    scores = stored(vertices.select("id").join(leaving.withColumnRenamed("src", "id"), "id", "left").select(
        "id", F.col("leaving").isNull().alias("stuck"), F.lit(1 / max(n, 1)).alias("score"), F.lit(1.0).alias("change")), "walk")
    while True:
        change, stuck = scores.agg(F.sum("change"), F.sum(F.when(F.col("stuck"), F.col("score")).otherwise(0.0))).first()
        if not n or change < settled:
            return scores.select("id", "score")
        arriving = (steps.join(scores.select(F.col("id").alias("src"), "score"), "src")
                    .groupBy(F.col("dst").alias("id")).agg(F.sum(F.col("score") * F.col("step")).alias("arriving")))
        score = F.coalesce("arriving", F.lit(0.0)) + F.lit((1 - follow + follow * stuck) / n)
        scores = stored(scores.join(arriving, "id", "left").select(
            "id", "stuck", score.alias("score"), F.abs(score - F.col("score")).alias("change")), "walk")


def update_edges(edges: DataFrame, values: DataFrame, on: list[str], column: str,
                 delta: str = "delta") -> DataFrame:
    """Add ``values[delta]`` to ``column`` of the edges matched on ``on`` (by
    source, or by both ends); other edges are unchanged."""
    matched = edges.join(values.select(*on, delta), on, "left")
    updated = matched.withColumn(column, F.col(column) + F.coalesce(F.col(delta), F.lit(0)))
    return updated.select(edges.columns)
