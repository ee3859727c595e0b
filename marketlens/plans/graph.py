"""Shop co-visit graph and its analyses.

For each user, views are ordered by (time, shop); two consecutive views of
different shops make a transition from the earlier shop to the later one.
Ordering is done per (user, day) with the previous day's last view carried
over, so a user with a huge history is spread over many tasks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlens.operators import graph
from marketlens.operators.relational import previous_in_order
from marketlens.session import scratch_path
from marketlens.sources.tables import read_table

HOT_SHOP = 17


def transitions(views: DataFrame) -> DataFrame:
    """Edges ``(src, dst, transitions)`` of the co-visit graph."""
    ordered = previous_in_order(
        views.select("user_id", "shop_id", "view_time"), ["user_id"], ["view_time", "shop_id"],
        F.to_date("view_time"), ["shop_id"])
    moves = ordered.where(F.col("prev_shop_id").isNotNull() & (F.col("prev_shop_id") != F.col("shop_id")))
    return (moves.groupBy(F.col("prev_shop_id").alias("src"), F.col("shop_id").alias("dst"))
            .agg(F.count(F.lit(1)).alias("transitions")))


def co_visit_graph(views: DataFrame, shops: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Vertices (every known shop and every edge end; value = per_pay) and edges."""
    edges = graph.stored(transitions(views), "co-visits")  # read several times by what follows
    vertices = graph.build(edges, shops.select(F.col("shop_id").alias("id"), F.col("per_pay").alias("value")))
    return vertices, edges


def _load(spark: SparkSession, base: str) -> tuple[DataFrame, DataFrame]:
    return co_visit_graph(read_table(spark, base, "user_view"), read_table(spark, base, "shop_info"))


def run_out_degrees(spark: SparkSession, base: str) -> DataFrame:
    v, e = _load(spark, base)
    return graph.out_degrees(v, e, "transitions").select(
        F.col("id").alias("shop_id"), "out_degree", "max_out_transitions")


def run_reduce_neighbors(spark: SparkSession, base: str) -> DataFrame:
    v, e = _load(spark, base)
    return graph.reduce_in_neighbors(v, e).select(
        F.col("id").alias("shop_id"), F.col("neighbor_sum").cast("long").alias("neighbor_sum"))


def run_shop_paths(spark: SparkSession, base: str) -> DataFrame:
    v, e = _load(spark, base)
    costed = e.withColumn("cost", F.expr("CAST((100 + transitions - 1) div transitions AS BIGINT)"))
    return graph.shortest_paths(v, costed, HOT_SHOP, "cost", 10).select(
        F.col("id").alias("shop_id"), "distance")


def run_components(spark: SparkSession, base: str) -> DataFrame:
    v, e = _load(spark, base)
    return graph.connected_components(v, e).select(F.col("id").alias("shop_id"), "component")


def run_shop_rank(spark: SparkSession, base: str) -> DataFrame:
    """How often a visitor who keeps following the co-visit graph arrives at each shop."""
    v, e = _load(spark, base)
    return graph.visit_shares(v, e, "transitions").withColumnRenamed("id", "shop_id")


def run_subgraph_difference(spark: SparkSession, base: str) -> DataFrame:
    v, e = _load(spark, base)
    v, e = graph.difference(v, e, spark.createDataFrame([(HOT_SHOP,)], "id long"))
    v, e = graph.subgraph(v, e, F.col("value") >= 5, F.col("transitions") >= 2)
    return e.select("src", "dst", "transitions")


def refreshed(stored_graph: tuple[DataFrame, DataFrame], views: DataFrame, shops: DataFrame, folder: str) -> tuple[DataFrame, DataFrame]:
    """A stored graph brought up to date with new ``views`` alone, stored under ``folder``.

    An edge in both graphs gets the sum of its transitions.  Earlier views are not read; what a
    refresh costs follows the size of the graph and of the new views.
    """
    vertices, edges = graph.union(stored_graph, co_visit_graph(views, shops))
    edges = edges.groupBy("src", "dst").agg(F.sum("transitions").alias("transitions"))
    return store_graph((vertices, edges), folder)


def store_graph(graph_: tuple[DataFrame, DataFrame], folder: str) -> tuple[DataFrame, DataFrame]:
    """Write vertices and edges as two tables under ``folder`` and return what they hold."""
    for table, name in zip(graph_, ("vertices", "edges")):
        table.write.parquet(f"{folder}/{name}")
    spark = graph_[0].sparkSession
    return tuple(spark.read.schema(t.schema).parquet(f"{folder}/{n}") for t, n in zip(graph_, ("vertices", "edges")))


def run_monthly_refresh(spark: SparkSession, base: str) -> DataFrame:
    """The co-visit graph up to May, refreshed with the views of June: a row per vertex and outgoing edge."""
    views, shops = read_table(spark, base, "user_view"), read_table(spark, base, "shop_info")
    june = F.col("view_time") >= F.lit("2016-06-01").cast("timestamp")
    before = store_graph(co_visit_graph(views.where(~june), shops), scratch_path(spark, "graph-may"))
    vertices, edges = refreshed(before, views.where(june), shops, scratch_path(spark, "graph-june"))
    return vertices.join(edges.withColumnRenamed("src", "id"), "id", "left").select(
        F.col("id").alias("shop_id"), F.col("value").alias("per_pay"), "dst", F.coalesce("transitions", F.lit(0)).alias("transitions"))


GRAPH_CTE = """
WITH o AS (
  SELECT user_id, shop_id,
         lag(shop_id) OVER (PARTITION BY user_id ORDER BY view_time, shop_id) AS prev
  FROM user_view),
e AS (
  SELECT prev AS src, shop_id AS dst, count(*) AS transitions
  FROM o WHERE prev IS NOT NULL AND prev <> shop_id GROUP BY 1, 2),
ends AS (SELECT src AS id FROM e UNION SELECT dst FROM e),
vx AS (
  SELECT shop_id AS id, per_pay AS value FROM shop_info
  UNION ALL
  SELECT id, NULL FROM ends WHERE id NOT IN (SELECT shop_id FROM shop_info))
"""

OUT_DEGREES_SQL = GRAPH_CTE + """
SELECT vx.id AS shop_id, count(e.dst) AS out_degree, max(e.transitions) AS max_out_transitions
FROM vx LEFT JOIN e ON e.src = vx.id GROUP BY vx.id
"""

REDUCE_NEIGHBORS_SQL = GRAPH_CTE + """
SELECT e.dst AS shop_id, CAST(sum(vx.value) AS BIGINT) AS neighbor_sum
FROM e LEFT JOIN vx ON vx.id = e.src GROUP BY e.dst
"""

SUBGRAPH_DIFFERENCE_SQL = GRAPH_CTE + """
, kept AS (SELECT id FROM vx WHERE value >= 5 AND id <> 17)
SELECT src, dst, transitions FROM e
WHERE transitions >= 2 AND src IN (SELECT id FROM kept) AND dst IN (SELECT id FROM kept)
"""


MONTHLY_REFRESH_SQL = GRAPH_CTE.replace("PARTITION BY user_id", "PARTITION BY user_id, view_time >= TIMESTAMPTZ '2016-06-01 00:00:00+00'") + """
SELECT vx.id AS shop_id, vx.value AS per_pay, e.dst, coalesce(e.transitions, 0) AS transitions
FROM vx LEFT JOIN e ON e.src = vx.id
"""


def _paths_sql(steps: int = 10) -> str:
    parts = [GRAPH_CTE, ", ec AS (SELECT src, dst, (100 + transitions - 1) // transitions AS cost FROM e)",
             ", d0 AS (SELECT 17::BIGINT AS id, 0::BIGINT AS d)"]
    for i in range(1, steps + 1):
        parts.append(
            f", d{i} AS (SELECT id, min(d) AS d FROM (SELECT id, d FROM d{i - 1} UNION ALL "
            f"SELECT ec.dst, p.d + ec.cost FROM d{i - 1} p JOIN ec ON ec.src = p.id) GROUP BY id)")
    parts.append(f"SELECT vx.id AS shop_id, d{steps}.d AS distance FROM vx LEFT JOIN d{steps} ON d{steps}.id = vx.id")
    return "\n".join(parts)


SHOP_PATHS_SQL = _paths_sql(10)

COMPONENTS_SQL = GRAPH_CTE.replace("WITH o AS", "WITH RECURSIVE o AS") + """
, u AS (SELECT src AS a, dst AS b FROM e UNION SELECT dst, src FROM e),
reach(a, b) AS (
  SELECT id, id FROM vx
  UNION
  SELECT r.a, u.b FROM reach r JOIN u ON u.a = r.b)
SELECT a AS shop_id, min(b) AS component FROM reach GROUP BY a
"""
