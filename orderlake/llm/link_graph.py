"""Connected components for graphs made up mostly of small clusters, such as similarity graphs."""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_set,
    explode,
    lit,
    pmod,
    sort_array,
    xxhash64,
)

from orderlake.llm.workspace import Workspace
from orderlake.operators.components import connected_components
from orderlake.operators.joins import lookup


def find_components(
    links: DataFrame, edges_per_shard: int, workspace: Workspace
) -> DataFrame:
    """Label each ``node`` with a representative node of its connected ``component``.

    ``links`` is a materialized edge list with columns ``a`` and ``b``. Shards of about
    ``edges_per_shard`` edges are contracted in memory. Only the edges between their local
    components go to the general algorithm, which needs several shuffles per iteration.
    """
    shard = pmod(xxhash64("a", "b"), lit(links.count() // edges_per_shard + 1))
    node_type = links.schema["a"].dataType.simpleString()
    sharded = links.withColumn("shard", shard).groupBy("shard")
    local_roots = workspace.save(
        sharded.applyInArrow(_find_local_roots, f"node {node_type}, root {node_type}")
    )

    nodes = local_roots.groupBy("node").agg(
        sort_array(collect_set("root")).alias("roots")
    )
    root_edges = nodes.select(col("roots")[0].alias("a"), explode("roots").alias("b"))
    root_components = connected_components(root_edges).withColumnRenamed("node", "root")
    labelled = lookup(
        nodes.select("node", col("roots")[0].alias("root")), root_components, ["root"]
    )
    return labelled.select("node", coalesce("component", "root").alias("component"))


def _find_local_roots(links: pa.Table) -> pa.Table:
    """Find each node's root within one shard by hooking and pointer jumping.

    Each iteration attaches roots to their lowest neighbour and compresses the paths, until no
    edge connects two different trees.
    """
    endpoints = pc.dictionary_encode(
        pa.concat_arrays([*links["a"].chunks, *links["b"].chunks])
    )
    a, b = np.split(endpoints.indices.to_numpy(), 2)
    roots = np.arange(len(endpoints.dictionary))
    while len(a):
        np.minimum.at(roots, np.maximum(a, b), np.minimum(a, b))
        while (roots[roots] != roots).any():
            roots = roots[roots]
        roots_differ = roots[a] != roots[b]
        a = roots[a[roots_differ]]
        b = roots[b[roots_differ]]
    return pa.table(
        {"node": endpoints.dictionary, "root": endpoints.dictionary.take(roots)}
    )
