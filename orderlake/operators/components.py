"""Connected components by randomised contraction (Bögeholz, Brand and Todor, ICDE 2020)."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import array, explode, expr, lit, min_by, xxhash64

from orderlake.operators.joins import lookup
from orderlake.sources.scratch import Scratch, materialize


def connected_components(edges: DataFrame) -> DataFrame:
    """Find the connected components of an undirected graph with edge columns ``a`` and ``b``.

    Returns ``node`` and ``component`` for every node with an edge to another node; the label is one
    of the component's nodes. Each iteration maps every node to the lowest pseudo-random priority
    among itself and its neighbours, shrinking any graph, even long chains, by a constant factor.
    Iterations are checkpointed to shared storage, so losing an executor reruns only its own tasks.
    """
    symmetric_edges = expr("inline(array(struct(a, b), struct(b AS a, a AS b)))")
    with Scratch(edges.sparkSession) as scratch:
        active_edges = scratch.save(
            edges.filter("a <> b").select(symmetric_edges).distinct()
        )
        mappings = []
        has_edges = not active_edges.isEmpty()
        while has_edges:
            contracted = scratch.save(_contract_edges(active_edges, seed=len(mappings)))
            mappings.append(
                contracted.selectExpr("a AS node", "a_leader AS component").distinct()
            )
            cross_edges = contracted.filter("a_leader <> b_leader")
            has_edges = not cross_edges.isEmpty()
            active_edges = cross_edges.selectExpr(
                "a_leader AS a", "b_leader AS b"
            ).distinct()

        labels = edges.selectExpr("a AS node", "a AS component").limit(0)
        for mapping in reversed(mappings):
            final_labels = labels.selectExpr("node AS component", "component AS final")
            labels = lookup(mapping, final_labels, ["component"]).selectExpr(
                "node", "coalesce(final, component) AS component"
            )
        return materialize(labels)


def _contract_edges(edges: DataFrame, seed: int) -> DataFrame:
    """Join each edge with the leader nodes that its two endpoints contract into."""
    leaders = (
        edges.select("a", explode(array("a", "b")).alias("candidate"))
        .groupBy("a")
        .agg(min_by("candidate", xxhash64(lit(seed), "candidate")).alias("leader"))
    )
    with_a_leader = lookup(edges, leaders.toDF("a", "a_leader"), ["a"], "inner")
    return lookup(with_a_leader, leaders.toDF("b", "b_leader"), ["b"], "inner")
