"""Connected components by randomised contraction.

Each node picks the node with the smallest hash in its neighbourhood as its leader, and the graph is
contracted onto those leaders. Each iteration shrinks it by a constant factor on average, so even a long
chain takes a logarithmic number of iterations (Bögeholz, Brand and Todor, "In-database connected
component analysis", ICDE 2020). No neighbourhood or component is ever collected in one place.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starmart.operators.joins import lookup_join
from starmart.storage.scratch import materialize


def connected_components(edges: DataFrame) -> DataFrame:
    """Return each ``node`` of a two-column edge list with its ``component`` (smallest node id) and component ``size``."""
    leaders = _find_component_roots(materialize(edges.toDF("a", "b")), seed=0)
    components = leaders.groupBy("leader").agg(
        F.min("node").alias("component"), F.count("*").alias("size")
    )
    return lookup_join(leaders, components, "leader", "inner").drop("leader")


def _find_component_roots(edges: DataFrame, seed: int) -> DataFrame:
    """Map each ``node`` to a ``leader`` shared by all nodes in its component."""
    min_hash_endpoint = F.least(
        *(
            F.struct(
                F.xxhash64(F.lit(seed), endpoint).alias("lot"),
                F.col(endpoint).alias("node"),
            )
            for endpoint in "ab"
        )
    )
    candidates = edges.select(
        F.explode(F.array("a", "b")).alias("node"), min_hash_endpoint.alias("offer")
    )
    leaders = materialize(
        candidates.groupBy("node").agg(F.min("offer")["node"].alias("leader"))
    )

    relabeled_edges = edges
    for endpoint in "ab":
        relabeled_edges = lookup_join(
            relabeled_edges,
            leaders.toDF(endpoint, f"new_{endpoint}"),
            endpoint,
            "inner",
            keys_from=edges,
        )
    leader_edges = relabeled_edges.filter("new_a != new_b").selectExpr(
        "least(new_a, new_b) AS a", "greatest(new_a, new_b) AS b"
    )
    contracted_edges = materialize(leader_edges.distinct())
    if contracted_edges.isEmpty():
        return leaders

    roots = _find_component_roots(contracted_edges, seed + 1)
    leaders_with_roots = lookup_join(leaders, roots.toDF("leader", "above"), "leader")
    return materialize(
        leaders_with_roots.selectExpr("node", "coalesce(above, leader) AS leader")
    )
