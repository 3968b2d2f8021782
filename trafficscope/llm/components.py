"""Connected components of a graph held as an edge table."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from trafficscope.session import shared_root

#: A key with over 1/HOT_KEYS of all rows is joined by broadcast; there are fewer than HOT_KEYS of them.
HOT_KEYS = 1_000


def join_summary(rows: DataFrame, summary: DataFrame, key: str, total: int) -> DataFrame:
    """Inner join of ``rows``, ``total`` in number, with their ``summary``.

    The summary has one row for each key, with the number ``n`` of the key's rows. Keys with a large
    share of all rows are joined where their rows are, so that no task gets all rows of one key.
    """
    hot = F.broadcast(summary.filter(F.col("n") * HOT_KEYS > total))
    rest = rows.join(hot.select(key), key, "left_anti")
    return rows.join(hot, key).unionByName(rest.join(summary, key))


def _with_lowest(edges: DataFrame) -> DataFrame:
    """The distinct ``edges(a, b)`` with ``m``, the smallest ``b`` of their ``a``; they are shuffled once, by ``a``."""
    return edges.repartition("a").distinct().withColumn("m", F.min("b").over(Window.partitionBy("a")))


def _pairs(links: DataFrame, names: tuple[str, str], *ends: tuple[str, str]) -> DataFrame:
    """A row with columns ``names`` for each of ``ends``, two columns of ``links``."""
    return links.select(F.inline(F.array(*(F.struct(*(F.col(c).alias(n) for c, n in zip(end, names))) for end in ends))))


def connected_components(edges: DataFrame) -> DataFrame:
    """``(node, component)`` for every node of the undirected edges ``(a, b)``.

    ``component`` is the smallest node reachable. Each round points the larger neighbours of a
    node at its smallest neighbour, then the node and its smaller neighbours at the smallest one;
    the number of edges never grows and stars remain after a few rounds. A round shuffles the edges
    twice and ends in the shared checkpoint folder; all edges of a node meet in one task, which sorts
    them and spills what memory doesn't hold. No round follows once every node points at one component.
    Nulls and self-loops are ignored (an isolated node has no edge, so the caller keeps it as its own component).
    """
    shared_root(edges.sparkSession)
    links = (edges.select("a", "b").filter("a <> b")
             .select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
             .distinct().checkpoint())
    while True:
        found = (_pairs(links, ("node", "component"), ("a", "b"), ("b", "b"))
                 .groupBy("node").agg(F.min("component").alias("component"), F.max("component").alias("other")))
        if found.filter("component <> other").isEmpty():
            return found.select("node", "component")
        large = (_with_lowest(_pairs(links, ("a", "b"), ("a", "b"), ("b", "a"))).filter("b > a")
                 .select(F.col("b").alias("a"), F.least("a", "m").alias("b")))
        # the edge to the smallest neighbour stays, all others move to it
        links = (_with_lowest(large)
                 .select(F.when(F.col("b") == F.col("m"), F.col("a")).otherwise(F.col("b")).alias("a"), F.col("m").alias("b")).checkpoint())
