"""Connected components of a graph whose edges are rows."""

from pyspark.sql import DataFrame, functions as F

from tidemark.llm.staging import staged


def components(edges: DataFrame) -> DataFrame:
    """(node, root) for every node of the edges (a, b); root is the component's smallest node.

    Alternates two steps until nothing changes: each node hands its larger
    neighbours to its smallest one, then each hands on its smaller ones too.
    Stars form in about log(nodes) rounds. Each round is written to the shared
    folder. Null ends and edges from a node to itself link nothing.
    """
    edges = edges.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).where("a > b").distinct()
    edges, before = staged(edges, "links"), None
    while True:
        both = edges.unionAll(edges.select(F.col("b"), F.col("a"))).toDF("u", "v")
        least = both.groupBy("u").agg(F.least(F.min("v"), F.col("u")).alias("m"))
        large = both.where("v > u").join(least, "u").select(F.col("v").alias("u"), F.col("m").alias("v"))
        large = large.where("u > v").distinct()
        least = large.groupBy("u").agg(F.min("v").alias("m"))
        small = large.join(least, "u").select(F.col("v").alias("a"), F.col("m").alias("b"))
        small = small.unionAll(least.toDF("a", "b")).where("a > b").distinct()
        edges = staged(small, "links")
        now = edges.agg(F.count("*"), F.expr("bit_xor(xxhash64(a, b))")).first()
        if now == before:
            break
        before = now
    return edges.select(F.col("a").alias("node"), F.col("b").alias("root")).unionAll(
        edges.select(F.col("b"), F.col("b")).distinct())
