import pytest

from marketlens.operators import graph as g
from marketlens.plans import graph
from tests.compare import assert_matches_sql

CASES = [
    (graph.run_out_degrees, graph.OUT_DEGREES_SQL),
    (graph.run_reduce_neighbors, graph.REDUCE_NEIGHBORS_SQL),
    (graph.run_shop_paths, graph.SHOP_PATHS_SQL),
    (graph.run_components, graph.COMPONENTS_SQL),
    (graph.run_subgraph_difference, graph.SUBGRAPH_DIFFERENCE_SQL),
    (graph.run_monthly_refresh, graph.MONTHLY_REFRESH_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[x[0].__name__ for x in CASES])
def test_graph_match_sql(spark, base, duck, job, sql):
    assert_matches_sql(job(spark, base), duck, sql)


@pytest.mark.parametrize("job,sql", CASES, ids=[x[0].__name__ for x in CASES])
def test_graph_on_odd_rows(spark, odd, duck_odd, job, sql):
    assert_matches_sql(job(spark, odd), duck_odd, sql)


def test_small_graph_fixture(spark):
    pairs = [(1, 2), (1, 3), (2, 3), (3, 4), (3, 5), (4, 5), (5, 1)]
    edges = spark.createDataFrame([(s, d, 10 * s + d) for s, d in pairs], "src long, dst long, weight long")
    vertices = spark.createDataFrame([(i, i) for i in range(1, 6)], "id long, value long")
    dist = {r.id: r.distance for r in g.shortest_paths(vertices, edges, 1, "weight").collect()}
    assert dist == {1: 0, 2: 12, 3: 13, 4: 47, 5: 48}
    deg = {r.id: (r.out_degree, r.max_out_weight) for r in g.out_degrees(vertices, edges, "weight").collect()}
    assert deg == {1: (2, 13), 2: (1, 23), 3: (2, 35), 4: (1, 45), 5: (1, 51)}
    nb = {r.id: r.neighbor_sum for r in g.reduce_in_neighbors(vertices, edges).collect()}
    assert nb == {1: 5, 2: 1, 3: 3, 4: 3, 5: 7}
    comp = {r.id: r.component for r in g.connected_components(vertices, edges).collect()}
    assert set(comp.values()) == {1}


def test_long_chain(spark):
    edges = spark.range(1, 50).selectExpr("id as src", "id + 1 as dst", "2L as cost")
    vertices = spark.range(1, 51)
    assert {r.component for r in g.connected_components(vertices, edges).collect()} == {1}
    dist = {r.id: r.distance for r in g.shortest_paths(vertices, edges, 1).collect()}
    assert dist == {i: 2 * (i - 1) if i <= 11 else None for i in range(1, 51)}
