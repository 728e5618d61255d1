"""Connected components of a large graph given as links between ids."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gridmill.runtime import write_and_reload


def connected_components(links: DataFrame, folder: str) -> DataFrame:
    """(node, root) for every node of ``links`` (a, b): the smallest id each one is connected to.

    Alternates two moves until nothing changes: link each node's larger
    neighbours to its smallest one, then link its smaller neighbours, and
    itself, to the smallest. Both keep the components and flatten every one
    into a star around its smallest node, in a number of steps that grows with
    the logarithm of its size. Only minima are gathered per node, so a node
    with very many links costs no more memory than others. Each step is written
    under ``folder``. An empty graph gives no rows.
    """
    links = write_and_reload(
        links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).filter("a <> b").distinct(),
        f"{folder}/step0")
    seen, step = None, 0
    while (state := _summary(links)) != seen and state[0]:
        seen, step = state, step + 1
        both = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = both.groupBy("a").agg(F.min("b").alias("m")).select("a", F.least("a", "m").alias("m"))
        larger = both.filter("b > a").join(least, "a").select(F.col("b").alias("a"), F.col("m").alias("b")).distinct()
        least = larger.groupBy("a").agg(F.min("b").alias("m"))
        smaller = larger.join(least, "a").select("a", "b", "m")
        links = write_and_reload(
            smaller.select(F.explode(F.array(F.struct("a", "m"), F.struct(F.col("b").alias("a"), "m"))).alias("x"))
            .select("x.a", F.col("x.m").alias("b")).filter("a <> b").distinct(),
            f"{folder}/step{step}")
    return links.select(F.col("a").alias("node"), F.col("b").alias("root")).unionByName(
        links.select(F.col("b").alias("node"), F.col("b").alias("root")).distinct())


def _summary(links: DataFrame) -> tuple:
    """Number of links and a sum over them that tells two sets of links apart."""
    return tuple(links.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first())
