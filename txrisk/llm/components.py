"""Cluster near-duplicates into connected components without materializing all pairs in a cluster."""

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from txrisk.operators.graphs import connected_components, label_components
from txrisk.operators.skew import lookup
from txrisk.session import checkpoint, register_pickle_by_value

register_pickle_by_value(__name__)


class SpanningForest:
    """A batched union-find over the edges that one task finds, using O(``n_nodes``) memory."""

    def __init__(self, n_nodes: int):
        self._root = np.arange(n_nodes)
        self._pending = []
        self._n_pending = 0

    def link(self, left: np.ndarray, right: np.ndarray) -> None:
        endpoint_roots = self._root[np.stack([left, right])]
        self._pending.append(endpoint_roots[:, endpoint_roots[0] != endpoint_roots[1]])
        self._n_pending += self._pending[-1].shape[1]
        if self._n_pending > len(self._root):
            self.roots()

    def roots(self) -> np.ndarray:
        """Merge pending edges and return the smallest node index in each node's component."""
        if self._n_pending:
            self._root = label_components(*np.hstack(self._pending), len(self._root))[
                self._root
            ]
        self._pending, self._n_pending = [], 0
        return self._root


def with_component_id(nodes: DataFrame, edges: DataFrame) -> DataFrame:
    """Replace ``first_id`` with ``component_id``, the minimum ``first_id`` in each node's connected component."""
    connected_nodes = checkpoint(
        connected_components(edges).join(nodes.select("node", "first_id"), "node")
    )
    component_ids = connected_nodes.groupBy("root").agg(
        F.min("first_id").alias("component_id")
    )
    labels = lookup(connected_nodes, component_ids, ["root"], ["node"]).select(
        "node", "component_id"
    )
    labelled = nodes.join(labels, "node", "left")
    return labelled.withColumn(
        "component_id", F.coalesce("component_id", "first_id")
    ).drop("first_id")
