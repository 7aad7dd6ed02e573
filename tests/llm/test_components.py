import random

import pytest

from quotelake.llm.components import assign_component_leaders
from quotelake.llm.corpus import store
from tests.llm.support import find_components, sort_rows, collect_sorted_rows

NUM_NODES = 1500


@pytest.fixture
def uncoalesced(spark):
    """Disable AQE partition coalescing so that even small inputs need multiple passes."""
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    yield
    spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")


def test_leader_is_lowest_rank_in_chain_star_and_small_components(
    spark, uncoalesced, tiny_pieces
):
    rng = random.Random(1)
    node_ids = rng.sample(range(NUM_NODES), NUM_NODES)
    edges = [
        *zip(node_ids[:400], node_ids[1:401]),
        *((node_ids[500], leaf) for leaf in node_ids[501:1000]),
    ]
    edges += [tuple(rng.sample(node_ids[1000:], 2)) for _ in range(150)] + edges[:20]
    nodes_df = spark.range(NUM_NODES).selectExpr("id AS node", "-id AS rank")
    edges_df = store(spark.createDataFrame(edges, "node long, root long"), "links")
    expected = [
        (node, -max(members))
        for node, members in enumerate(find_components(NUM_NODES, edges))
    ]
    assert collect_sorted_rows(
        assign_component_leaders(nodes_df, edges_df), "node", "leader"
    ) == sort_rows(expected)
