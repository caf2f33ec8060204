"""Connected components of a large, sparse graph with DataFrames.

Two steps alternate until the edges stop changing.  The first ties every larger
neighbour of a vertex to the smallest vertex of its neighbourhood, the second
ties a vertex and its smaller neighbours to the smallest of them.  Distances
shrink geometrically, so a chain of a million vertices needs a few dozen rounds
rather than a million, and there is no round limit: the result is always
complete.  At the end each component is a star around its smallest vertex.

Edges are written to the shared checkpoint folder after each round, which keeps
plans short and lets a lost executor's work be redone from files.  Callers
should build edges as stars (each member tied to one representative of its
group), never as all pairs within a group.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clinlake.session import discard, store


def _tie_larger(edges: DataFrame) -> DataFrame:
    both = edges.select("a", "b").unionByName(
        edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
    least = both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("m"))
    return both.join(least, "a").filter(F.col("b") > F.col("a")).select(F.col("b").alias("a"), F.col("m").alias("b"))


def _tie_smaller(edges: DataFrame) -> DataFrame:
    down = edges.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
    least = down.groupBy("a").agg(F.min("b").alias("m"))
    moved = down.join(least, "a").select(F.col("b").alias("a"), F.col("m").alias("b"))
    return moved.unionByName(least.select("a", F.col("m").alias("b")))


def _tidy(edges: DataFrame) -> DataFrame:
    return edges.filter(F.col("a") != F.col("b")).distinct()


def component_stars(edges: DataFrame) -> DataFrame:
    """``id, component`` for each vertex that is not the smallest of its component.

    ``edges`` has ``src`` and ``dst`` of any one ordered type (undirected; loops,
    nulls and repeats are ignored).
    """
    spark = edges.sparkSession
    current, path = store(_tidy(edges.select(F.col("src").alias("a"), F.col("dst").alias("b"))),
                          "edges")
    seen = None
    while True:
        state = current.agg(F.count(F.lit(1)), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)")),
                            F.bit_xor(F.xxhash64("b", "a"))).first()
        if state == seen or not state[0]:
            return current.select(F.col("a").alias("id"), F.col("b").alias("component"))
        seen = state
        following, new_path = store(_tidy(_tie_smaller(_tidy(_tie_larger(current)))), "edges")
        discard(spark, path)
        current, path = following, new_path


def connected_components(vertices: DataFrame, edges: DataFrame) -> DataFrame:
    """Component label (its smallest vertex id) per vertex, followed to any depth.

    ``vertices`` has column ``id``; ``edges`` has ``src`` and ``dst``
    (undirected).  Returns ``id, component``.
    """
    stars = component_stars(edges)
    return (vertices.select("id").distinct().join(stars, "id", "left")
            .select("id", F.coalesce("component", "id").alias("component")))
