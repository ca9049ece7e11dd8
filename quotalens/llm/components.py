"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from collections.abc import Iterable, Iterator

from pyspark.sql import DataFrame, functions as F

from quotalens.llm.storage import store


def spanning(links: Iterable[tuple[int, int]]) -> Iterator[tuple[int, int]]:
    """Of a task's own links, those that join nodes which the ones before left apart."""
    parent: dict[int, int] = {}

    def root(node: int) -> int:
        while parent.setdefault(node, node) != node:
            parent[node] = parent[parent[node]]
            node = parent[node]
        return node

    for a, b in links:
        one, two = root(a), root(b)
        if one != two:
            parent[two] = one
            yield a, b


def connected(links: DataFrame) -> DataFrame:
    """(node, component) of every linked node; the component is named by its smallest node.

    links: two columns of ids, in either order, repeats allowed. Rounds of two steps point every
    node at the smallest one it can see, first among all its neighbours, then among the smaller
    ones, until nothing changes; their number grows with the logarithm of a component's size.
    """
    one, two = links.columns
    edges = store(links.where(F.col(one) != F.col(two)).select(F.greatest(one, two).alias("hi"), F.least(one, two).alias("lo")).distinct(), "links")
    seen = None
    while True:
        state = edges.agg(F.count("*"), F.sum(F.xxhash64("hi", "lo").cast("decimal(20,0)"))).first()
        if state == seen or state[0] == 0:
            break
        seen = state
        both = edges.unionAll(edges.select("lo", "hi")).toDF("u", "v")
        least = both.groupBy("u").agg(F.min("v").alias("m")).select("u", F.least("u", "m").alias("m"))
        large = both.where(F.col("v") > F.col("u")).join(least, "u").select(F.col("v").alias("hi"), F.col("m").alias("lo")).distinct()
        lowest = large.groupBy("hi").agg(F.min("lo").alias("m"))
        small = large.join(lowest, "hi").where(F.col("lo") != F.col("m")).select(F.col("lo").alias("hi"), F.col("m").alias("lo"))
        edges = store(small.unionAll(lowest.select("hi", F.col("m").alias("lo"))).distinct(), "links")
    return edges.select(F.col("hi").alias("node"), F.col("lo").alias("component")).unionAll(
        edges.select(F.col("lo").alias("node"), F.col("lo").alias("component")).distinct())
