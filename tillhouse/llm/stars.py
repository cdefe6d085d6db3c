"""Connected components by alternating large-star and small-star (Kiveris et al., 2014)."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    greatest,
    least,
    posexplode,
    when,
)

from tillhouse.operators.joins import attach
from tillhouse.storage.scratch import materialize


def find_star_components(input_edges_df: DataFrame) -> DataFrame:
    """Label each node ``id`` in the edges ``a``, ``b`` with the minimum ID in its ``component``.

    Edges are undirected and may be duplicated; self-loops and edges with a null endpoint are
    ignored. Both steps preserve the components and never increase the edge count. After O(log^2 n)
    iterations, only a few in practice, each component is a star centred on its minimum node. A
    node's neighbours are only aggregated or looked up through a salted join, so a high-degree node
    never overloads a single task.
    """
    endpoints = [greatest("a", "b").alias("high"), least("a", "b").alias("low")]
    edges_df = materialize(
        input_edges_df.select(endpoints).filter("high > low").distinct(), "links"
    )
    while not _is_star_forest(edges_df):
        edges_df = materialize(
            _small_star(materialize(_large_star(edges_df), "links")), "links"
        )
    return edges_df.union(edges_df.select("low", "low").distinct()).toDF(
        "id", "component"
    )


def _large_star(edges_df: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the minimum of that node and its neighbours."""
    joined_df = attach(
        edges_df, {"low": _find_min_neighbours(edges_df)}, spread_by=["high"]
    )
    return joined_df.select("high", coalesce("least", "low").alias("low"))


def _small_star(edges_df: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to its minimum neighbour."""
    joined_df = attach(
        edges_df, {"high": _find_min_neighbours(edges_df)}, spread_by=["low"]
    )
    new_high = when(col("low") == col("least"), col("high")).otherwise(col("low"))
    return joined_df.select(
        new_high.alias("high"), col("least").alias("low")
    ).distinct()


def _find_min_neighbours(edges_df: DataFrame) -> DataFrame:
    return edges_df.groupBy(col("high").alias("id")).agg(F.min("low").alias("least"))


def _is_star_forest(edges_df: DataFrame) -> bool:
    """Return whether every node with a smaller neighbour has degree 1."""
    endpoints_df = edges_df.select(
        posexplode(array("low", "high")).alias("is_high", "node")
    )
    nodes_df = endpoints_df.groupBy("node").agg(
        F.max("is_high").alias("is_high"), count("*").alias("degree")
    )
    return nodes_df.filter("is_high = 1 AND degree > 1").count() == 0
