"""Connected components by iterative graph contraction (Bögeholz, Brand and Todor, 2020)."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    explode,
    greatest,
    least,
    lit,
    struct,
    xxhash64,
)

from tillhouse.operators.joins import attach
from tillhouse.storage.scratch import materialize


def connected_components(edges: DataFrame) -> DataFrame:
    """Return ``id`` and ``component`` for every node with an edge (``a``, ``b``) to another node.

    Each component is labelled with one of its node ids. The choice is arbitrary but deterministic.

    Each iteration merges every node into the node with the smallest hash among itself and its
    neighbours. The graph shrinks by a constant factor per iteration regardless of its shape, so a
    path of n nodes takes about log n iterations, and converged components add no further cost.
    High-degree nodes are only aggregated or looked up; their edges are never collected in one task.
    """
    mappings = []
    edges = materialize(_deduplicate_edges(edges), "edges")
    while not edges.isEmpty():
        mapping = materialize(_find_min_neighbours(edges, seed=len(mappings)), "merges")
        mappings.append(mapping)
        lookups = {
            endpoint: mapping.withColumnRenamed("component", f"new_{endpoint}")
            for endpoint in "ab"
        }
        contracted = (
            attach(edges, lookups, spread_by=["a", "b"])
            .select("new_a", "new_b")
            .toDF("a", "b")
        )
        edges = materialize(_deduplicate_edges(contracted), "edges")
    if not mappings:
        return edges.toDF("id", "component")

    # Compose the mappings from the last (smallest) to the first, so each is joined only once.
    components = mappings.pop()
    for prev_mapping in reversed(mappings):
        joined = attach(
            prev_mapping,
            {"component": components.toDF("id", "final")},
            spread_by=["id"],
        )
        final_component = coalesce("final", "component").alias("component")
        components = materialize(joined.select("id", final_component), "components")
    return components


def _deduplicate_edges(edges: DataFrame) -> DataFrame:
    """Deduplicate undirected edges and drop self-loops."""
    normalized = edges.select(least("a", "b").alias("a"), greatest("a", "b").alias("b"))
    return normalized.filter(col("a") != col("b")).distinct()


def _find_min_neighbours(edges: DataFrame, seed: int) -> DataFrame:
    hashed = [
        struct(xxhash64(lit(seed), endpoint), col(endpoint).alias("node"))
        for endpoint in "ab"
    ]
    candidates = edges.select(
        explode(array("a", "b")).alias("id"), least(*hashed).alias("least")
    )
    return candidates.groupBy("id").agg(F.min("least")["node"].alias("component"))
