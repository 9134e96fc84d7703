"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .tables import stored


def _star(links: DataFrame, larger: bool) -> DataFrame:
    """Link each node's larger (or else smaller) neighbours to its smallest one, itself included."""
    both = links.unionByName(links.selectExpr("b as a", "a as b")) if larger else links
    least = both.groupBy("a").agg(F.min("b").alias("least")).withColumn("least", F.least("a", "least"))
    moved = both.join(least, "a")
    if larger:
        return moved.filter("b > a").selectExpr("b as a", "least as b")
    # The node itself is linked to the least as well as its neighbours are.
    return moved.selectExpr("b as a", "least as b").unionByName(least.selectExpr("a", "least as b")).filter("a > b")


def _settled(links: DataFrame) -> bool:
    """Whether every node is either the smallest of its component or linked to that one alone."""
    ends = links.selectExpr("a as node", "1 as up", "0 as down").unionByName(
        links.selectExpr("b as node", "0 as up", "1 as down"))
    return ends.groupBy("node").agg(F.sum("up").alias("up"), F.max("down").alias("down")).filter("up + down > 1").count() == 0


def components(links: DataFrame) -> DataFrame:
    """Columns node and component, the smallest node reachable, for every node of links (a, b).

    Alternates the two star operations until all links lead straight to the
    smallest node. Each keeps the number of links, so a node with very many
    neighbours stays a table of rows; no neighbourhood is gathered. The order
    of a and b, repeated links and links of a node to itself have no effect.
    """
    links = stored(links.selectExpr("greatest(a, b) as a", "least(a, b) as b").filter("a > b").distinct(), "links")
    while not _settled(links):
        links = stored(_star(_star(links, True).distinct(), False).distinct(), "links")
    return links.selectExpr("a as node", "b as component").unionByName(
        links.selectExpr("b as node", "b as component").distinct())
