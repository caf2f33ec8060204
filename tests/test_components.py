"""Connected components of long chains, stars and separate vertices."""

from __future__ import annotations

from clinlake.operators.components import connected_components


def test_chain_star_and_single(spark):
    chain = [(i, i + 1) for i in range(1000, 1150)]
    star = [(5, i) for i in range(6, 20)]
    edges = spark.createDataFrame([*chain, *star, (3, 3)], "src long, dst long")
    vertices = spark.createDataFrame([(i,) for i in [3, *range(5, 20), *range(1000, 1151)]], "id long")
    found = {r.id: r.component for r in connected_components(vertices, edges).collect()}
    assert found == {3: 3} | {i: 5 for i in range(5, 20)} | {i: 1000 for i in range(1000, 1151)}


def test_no_edges(spark):
    vertices = spark.createDataFrame([("a",), ("b",)], "id string")
    edges = spark.createDataFrame([], "src string, dst string")
    assert {tuple(r) for r in connected_components(vertices, edges).collect()} == {("a", "a"), ("b", "b")}
