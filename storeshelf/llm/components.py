"""Connected components of a graph that may be as large as the corpus."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from storeshelf.llm.text import stored


def connected_components(edges: DataFrame) -> DataFrame:
    """`node`, `component` (the smallest node reachable) for every node of the edges `a`, `b`.

    Alternates two steps until nothing changes: every larger neighbour of a node is tied to the
    smallest node around it, then every smaller one. The work is joins and grouped minima. The minima
    are stored before the joins: a join that shares its shuffle with an aggregate can't be split, so
    one task would get all links of a node. Plans stay short as well.
    """
    edges = stored(edges.where("a <> b").select(F.greatest("a", "b").alias("u"), F.least("a", "b").alias("v"))
                   .distinct(), "links")
    mark = _mark(edges)
    while True:
        both = edges.union(edges.select("v", "u"))
        lowest = stored(both.groupBy("u").agg(F.min("v").alias("m")).select("u", F.least("u", "m").alias("m")),
                        "minima")
        large = stored(both.where("v > u").join(lowest, "u").select(F.col("v").alias("u"), F.col("m").alias("v"))
                       .distinct(), "links")
        lowest = stored(large.groupBy("u").agg(F.min("v").alias("m")), "minima")
        small = large.join(lowest, "u").where("v <> m").select(F.col("v").alias("u"), F.col("m").alias("v"))
        edges = stored(small.union(lowest).distinct(), "links")
        last, mark = mark, _mark(edges)
        if mark == last:
            return (edges.select(F.col("u").alias("node"), F.col("v").alias("component"))
                    .union(edges.select("v", "v").distinct()))


def _mark(edges: DataFrame) -> tuple:
    return tuple(edges.agg(F.count("*"), F.bit_xor(F.xxhash64("u", "v"))).first())
