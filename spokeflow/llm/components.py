"""Distributed connected components, computed without collecting edges to the driver."""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spokeflow.llm.batches import (
    Batches,
    flatten_columns,
    coalesce_batches,
    make_group_boundary_finder,
    align_batches_to_groups,
)
from spokeflow.sources.scratch import Store

_EDGES_PER_BATCH = 1 << 20


def _find_component_roots(n_nodes: int, src: np.ndarray, dst: np.ndarray) -> np.ndarray:
    root = np.arange(n_nodes)
    while np.any(root[src] != root[dst]):
        np.minimum.at(
            root, np.maximum(root[src], root[dst]), np.minimum(root[src], root[dst])
        )
        while np.any(root[root] != root):
            root = root[root]
    return root


def _contract_edges(edges: Batches) -> Batches:
    """Contract each batch to one edge per non-root node, pointing to the smallest node in its local component."""
    for batch in coalesce_batches(
        align_batches_to_groups(edges, make_group_boundary_finder("node")),
        _EDGES_PER_BATCH,
    ):
        nodes, endpoints = np.unique(
            np.concatenate(flatten_columns(batch, "node", "root")), return_inverse=True
        )
        roots = nodes[_find_component_roots(len(nodes), *endpoints.reshape(2, -1))]
        yield pa.record_batch({"node": nodes, "root": roots}).filter(roots < nodes)


def connected_components(
    edges: DataFrame, store: Store, edges_per_task: int = _EDGES_PER_BATCH
) -> DataFrame:
    """Given edges ``(node, root)``, return each ``node`` with the smallest node in its component as ``root``.

    Root nodes have no output row. Each iteration contracts the edges within each task, then applies
    pointer jumping to halve the length of long chains. Edges are partitioned by their larger endpoint
    to avoid skew from high-degree nodes.
    """
    edges = store(
        edges.select(
            F.greatest("node", "root").alias("node"),
            F.least("node", "root").alias("root"),
        )
    )
    # Larger partitions let each task contract more edges, reducing the number of iterations.
    n_tasks = 1 + edges.count() // edges_per_task
    while True:
        partitioned_edges = (
            edges.repartition("node").coalesce(n_tasks).sortWithinPartitions("node")
        )
        contracted = partitioned_edges.mapInArrow(
            _contract_edges, "node bigint, root bigint"
        )
        contracted = store(
            contracted.groupBy("node").agg(F.collect_set("root").alias("roots"))
        )
        parents = contracted.select(
            F.col("node").alias("root"), F.array_min("roots").alias("above")
        )
        edges = contracted.select(
            "node", F.size("roots").alias("n_roots"), F.explode("roots").alias("root")
        )
        edges = edges.join(parents, "root", "left")
        if not edges.filter(
            (F.col("n_roots") > 1) | F.col("above").isNotNull()
        ).count():
            return contracted.select("node", F.array_min("roots").alias("root"))
        edges = edges.select("node", F.coalesce("above", "root").alias("root"))
