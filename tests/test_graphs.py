import random
from collections import defaultdict

import pytest

from tests.compare import assert_matches_sql, assert_same_rows
from tests.datasets import disputes, history, make_transaction
from txrisk.operators import graphs, rings
from txrisk.plans.behaviour_sql import FRAUD_LINK_DISTANCE
from txrisk.sources.tables import read_tables


def make_group_purchases(groups):
    """Build transactions in which all users in a group make one identical purchase."""
    return [
        make_transaction(user_id=user, amount=2000.0 + index)
        for index, group in enumerate(groups)
        for user in group
    ]


def search(groups, sources):
    """Return each reachable user's distance and nearest source, using a reference breadth-first search."""
    neighbours = defaultdict(set)
    for group in groups:
        for user in group:
            neighbours[user] |= set(group)
    visited = frontier = {source: (0, source) for source in sources}
    while frontier:
        candidates = sorted(
            ((hops + 1, source), neighbour)
            for user, (hops, source) in frontier.items()
            for neighbour in neighbours[user]
        )
        frontier = {
            neighbour: candidate
            for candidate, neighbour in reversed(candidates)
            if neighbour not in visited
        }
        visited = {**visited, **frontier}
    return visited


@pytest.mark.parametrize("block_rows", [0, graphs.BLOCK_ROWS])
def test_connected_components_merge_across_partitions(spark, configure, block_rows):
    configure(
        {
            "spark.sql.adaptive.coalescePartitions.enabled": "false",
            "spark.sql.shuffle.partitions": "4",
        }
    )
    rng = random.Random(2)
    chain_edges = [(f"c{n:04d}", f"c{n + 1:04d}") for n in range(400)]
    star_edges = [("hub", f"s{n}") for n in range(400)]
    random_edges = [
        (f"r{rng.randrange(300)}", f"q{rng.randrange(300)}") for _ in range(300)
    ]
    edges = chain_edges + star_edges + random_edges
    components = defaultdict(set)
    edges_df = spark.createDataFrame(edges, "a string, b string")
    for node, root in graphs.connected_components(
        edges_df, block_rows=block_rows
    ).collect():
        components[root].add(node)
    assert sum(map(len, components.values())) == len(
        {node for edge in edges for node in edge}
    )
    assert all(
        members == set(search(edges, [root])) for root, members in components.items()
    )


def test_ring_id_is_min_user_id_in_code_point_order(spark):
    rows = make_group_purchases(
        [("😀", "～"), ("b", "c", "c"), ("c", "a"), ("alone", "alone")]
    )
    rows += [
        make_transaction(user_id=user, amount=1000.0) for user in ("small", "change")
    ]
    expected = [
        ("😀", "～", 2),
        ("～", "～", 2),
        ("a", "a", 3),
        ("b", "a", 3),
        ("c", "a", 3),
    ]
    assert_same_rows(rings.fraud_rings(history(spark, rows)).collect(), expected)


@pytest.mark.parametrize(
    ("chain_length", "block_rows"), [(5000, graphs.BLOCK_ROWS), (5, 4), (300, 596)]
)
def test_in_task_and_join_based_link_distance_match_reference_bfs(
    spark, chain_length, block_rows
):
    groups = [(f"c{n}", f"c{n + 1}") for n in range(chain_length)]
    groups += [
        ("m2", "tie"),
        ("m1", "tie", "near"),
        ("near", "far"),
        ("lost", "too"),
        ("m3", "pair"),
    ]
    fraud_users = ["c0", "m1", "m2", "m3"]
    rows = [
        make_transaction(user_id=user) for user in [*fraud_users, "unlinked"]
    ] + make_group_purchases(groups)
    result_df = rings.fraud_link_distance(
        history(spark, rows), disputes(spark, range(5)), block_rows=block_rows
    )
    reachable = search(groups, fraud_users)
    users = {user for group in groups for user in group}
    assert_same_rows(
        result_df.collect(),
        [(user, *reachable.get(user, (None, None))) for user in users],
    )


def test_join_based_link_distance_matches_sql_on_shop_data(spark, shop_data):
    result_df = rings.fraud_link_distance(
        *read_tables(spark, shop_data, "tx_history", "chargebacks"), block_rows=10
    )
    assert_matches_sql(result_df, shop_data, FRAUD_LINK_DISTANCE)
