"""Connected components and shortest paths that scale to long chains and high-degree nodes."""

import math
from collections import defaultdict, deque
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from txrisk.operators.frames import union_all
from txrisk.operators.skew import lookup
from txrisk.session import checkpoint, register_pickle_by_value, get_shuffle_partitions

register_pickle_by_value(__name__)

BLOCK_ROWS = 500_000


def label_components(src: np.ndarray, dst: np.ndarray, n_nodes: int) -> np.ndarray:
    """Label each node, indexed from 0, with the lowest node index in its connected component."""
    parent = np.arange(n_nodes)
    while (parent[src] != parent[dst]).any():
        src_root, dst_root = parent[src], parent[dst]
        np.minimum.at(
            parent, np.maximum(src_root, dst_root), np.minimum(src_root, dst_root)
        )
        while (parent[parent] != parent).any():
            parent = parent[parent]
    return parent


def _contract_partition(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Map each node to the lowest-ranked node reachable from it within the partition."""
    non_empty_batches = [batch for batch in batches if len(batch)]
    if not non_empty_batches:
        return
    edges = pd.concat(non_empty_batches)
    endpoints = pd.DataFrame(
        {
            "node": pd.concat([edges.a, edges.b]),
            "rank": pd.concat([edges.rank_a, edges.rank_b]),
        }
    )
    nodes = endpoints.drop_duplicates("node").sort_values("rank", ignore_index=True)
    node_index = pd.Index(nodes.node)
    roots = nodes.iloc[
        label_components(
            node_index.get_indexer(edges.a), node_index.get_indexer(edges.b), len(nodes)
        )
    ]
    yield pd.DataFrame(
        {
            "node": nodes.node,
            "root": roots.node.to_numpy(),
            "rank": roots["rank"].to_numpy(),
        }
    )


def _with_node_ranks(edges: DataFrame, depth: int) -> DataFrame:
    return edges.select(
        "a",
        "b",
        *(
            F.xxhash64(F.lit(depth), endpoint).alias(f"rank_{endpoint}")
            for endpoint in "ab"
        ),
    )


def _contract_to_stars(ranked_edges: DataFrame) -> DataFrame:
    node_type = ranked_edges.schema["a"].dataType.simpleString()
    return checkpoint(
        ranked_edges.mapInPandas(
            _contract_partition, f"node {node_type}, root {node_type}, rank long"
        )
    )


def connected_components(
    edges: DataFrame, depth: int = 0, block_rows: int = BLOCK_ROWS
) -> DataFrame:
    """Map each ``node`` to its component's ``root``, given edges with non-null endpoints ``a`` and ``b``.

    Each task contracts its partition's edges into stars. A node that appears in several partitions
    links their roots, and these root edges form a smaller graph that is solved recursively. Roots are
    chosen by a different hash at each depth, so even a long chain shrinks by a constant factor.
    Rebalancing bounds partition size and splits the edges of high-degree nodes. Once at most
    ``block_rows`` root edges remain, a single task contracts them.
    """
    keyed_edges = _with_node_ranks(edges, depth).withColumn(
        "anchor", F.least("rank_a", "rank_b")
    )
    stars = _contract_to_stars(keyed_edges.hint("rebalance", "anchor"))
    roots = stars.groupBy("node").agg(
        F.min_by("root", F.struct("rank", "root")).alias("root")
    )
    # A node appears at most once per task, so this join has no hot key.
    root_edges = (
        stars.join(roots.toDF("node", "a"), "node")
        .selectExpr("a", "root AS b")
        .where("a != b")
        .distinct()
    )
    root_edges = checkpoint(root_edges)
    n_root_edges = root_edges.count()
    if not n_root_edges:
        return stars.select("node", "root").distinct()
    if n_root_edges <= block_rows:
        merged_roots = _contract_to_stars(
            _with_node_ranks(root_edges, depth + 1).repartition(1)
        ).drop("rank")
    else:
        merged_roots = connected_components(root_edges, depth + 1, block_rows)
    merged_roots = merged_roots.toDF("root", "merged")
    return checkpoint(
        lookup(roots, merged_roots, ["root"], ["node"]).selectExpr(
            "node", "coalesce(merged, root) AS root"
        )
    )


def _bfs_block(members: pd.DataFrame) -> pd.DataFrame:
    """Run a linear-time multi-source BFS on one block, starting from rows with a non-null ``nearest``."""
    groups_by_node = defaultdict(list)
    nodes_by_group = defaultdict(list)
    for group, node in zip(members.group, members.node):
        groups_by_node[node].append(group)
        nodes_by_group[group].append(node)
    # The queue stays sorted by distance and then by source, so ties go to the lowest source.
    sources = members.dropna(subset="nearest").sort_values("nearest")
    visited = {
        node: (0, nearest) for node, nearest in zip(sources.node, sources.nearest)
    }
    queue = deque(visited)
    while queue:
        node = queue.popleft()
        hops, nearest = visited[node]
        for group in groups_by_node[node]:
            unvisited = [
                neighbour
                for neighbour in nodes_by_group.pop(group, ())
                if neighbour not in visited
            ]
            visited.update(dict.fromkeys(unvisited, (hops + 1, nearest)))
            queue.extend(unvisited)
    return pd.DataFrame(
        [(node, *result) for node, result in visited.items()],
        columns=["node", "hops", "nearest"],
    )


def _bfs_by_block(members: DataFrame, block_key: Column) -> DataFrame:
    blocks = members.select(
        "group", "node", "nearest", block_key.alias("block")
    ).groupBy("block")
    return blocks.applyInPandas(_bfs_block, "node string, hops int, nearest string")


def _distributed_bfs(members: DataFrame, block_rows: int) -> DataFrame:
    """Run a join-based BFS, one level per iteration, until the remaining rows fit in one block.

    Most nodes of a very large component are within a few hops of a high-degree node, so this
    rarely takes many iterations.
    """
    frontier = checkpoint(
        members.dropna(subset="nearest")
        .selectExpr("node", "0 AS hops", "nearest")
        .distinct()
    )
    levels = [frontier]
    remaining_df = members.select("group", "node")
    while not frontier.isEmpty():
        if remaining_df.count() <= block_rows:
            tail_df = _bfs_by_block(
                remaining_df.join(frontier, "node", "left"), F.lit("tail")
            ).where("hops > 0")
            return union_all(
                [*levels, tail_df.withColumn("hops", F.col("hops") + len(levels) - 1)]
            )
        frontier_members = lookup(remaining_df, frontier, ["node"], ["group"], "inner")
        group_sources = frontier_members.groupBy("group").agg(
            F.min("nearest").alias("nearest")
        )
        propagated_df = checkpoint(
            lookup(remaining_df, group_sources, ["group"], ["node"])
        )
        # A group is removed once it is reached, so its only visited nodes are in the current frontier.
        frontier = checkpoint(
            propagated_df.where(F.col("nearest").isNotNull())
            .groupBy("node")
            .agg(F.lit(len(levels)).alias("hops"), F.min("nearest").alias("nearest"))
            .join(frontier, "node", "anti")
        )
        remaining_df = propagated_df.where(F.col("nearest").isNull()).drop("nearest")
        levels.append(frontier)
    return union_all(levels)


def find_nearest_sources(members: DataFrame, block_rows: int = BLOCK_ROWS) -> DataFrame:
    """Return each reachable ``node`` with its ``hops`` to the ``nearest`` source; ties go to the lowest source.

    ``members`` has the columns ``group``, ``node``, ``is_source`` and ``component``, and all nodes
    in a group are neighbours. Components of up to ``block_rows`` rows are hashed into blocks and
    searched in memory, regardless of path length. Larger components use a join-based BFS.
    """
    members = members.withColumn("nearest", F.when(F.col("is_source"), F.col("node")))
    component_sizes = checkpoint(
        members.groupBy("component").agg(F.count("*").alias("size"))
    )
    n_rows, max_size = component_sizes.agg(F.sum("size"), F.max("size")).first()
    distributed_results = []
    if max_size and max_size > block_rows:
        members = checkpoint(
            lookup(members, component_sizes, ["component"], ["group", "node"])
        )
        distributed_results.append(
            _distributed_bfs(members.where(F.col("size") > block_rows), block_rows)
        )
        members = members.where(F.col("size") <= block_rows)
    n_blocks = max(
        get_shuffle_partitions(members.sparkSession),
        math.ceil((n_rows or 0) / block_rows),
    )
    return union_all(
        [
            _bfs_by_block(members, F.pmod(F.xxhash64("component"), F.lit(n_blocks))),
            *distributed_results,
        ]
    )
