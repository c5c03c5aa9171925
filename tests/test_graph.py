import random
from collections import Counter
from itertools import pairwise
from pathlib import Path
from urllib.parse import urlparse

from dimwright.operators.graph import find_roots, find_connected_components
from dimwright.sources.scratch import shared_folder
from tests.helpers import to_multiset, create_df


def test_find_roots_matches_sequential_traversal(spark, either_path):
    rng = random.Random(0)
    parents = dict(pairwise(rng.sample(range(150), 150)))
    parents |= {200: 201, 201: 202, 202: 200, 203: 202, 204: 203, 210: 211, 211: 210}
    parents |= dict.fromkeys(range(300, 500), 7)
    parents |= {node: rng.randrange(600, 720) for node in range(600, 700)}

    def traverse_to_root(node):
        current, depth = node, 0
        while current in parents:
            current, depth = parents[current], depth + 1
            if depth > len(parents):
                return node, None, None
        return node, current, depth

    roots_df = find_roots(create_df(spark, parents.items(), "node long, parent long"))
    assert to_multiset(roots_df, "node", "root", "depth") == Counter(
        map(traverse_to_root, parents)
    )


def test_connected_components_match_naive_union_find(spark, either_path):
    rng = random.Random(0)
    edges = [
        *pairwise(rng.sample(range(100), 100)),
        *pairwise(range(100, 140)),
        *((399, leaf) for leaf in range(200, 399)),
        *((rng.randrange(500, 700), rng.randrange(500, 700)) for _ in range(120)),
        *[(800, 800), (801, 802), (802, 801), (801, 802)],
    ]
    components = {}
    for node, neighbor in edges:
        merged = components.get(node, {node}) | components.get(neighbor, {neighbor})
        components |= dict.fromkeys(merged, merged)
    expected = Counter(
        (node, min(members))
        for node, members in components.items()
        if node != min(members)
    )
    assert (
        to_multiset(
            find_connected_components(create_df(spark, edges, "node long, other long"))
        )
        == expected
    )


def test_retains_only_final_iteration_checkpoint(spark):
    def count_checkpoints():
        return len(list(Path(urlparse(shared_folder(spark)).path).glob("*/pinned-*")))

    chain_df = spark.range(8).selectExpr(
        "id + 1 AS node", "id AS parent", "id AS other"
    )
    initial_count = count_checkpoints()
    assert (
        find_roots(chain_df).count() == find_connected_components(chain_df).count() == 8
    )
    assert count_checkpoints() == initial_count + 2
