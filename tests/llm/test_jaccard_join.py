import random

import numpy as np
import pytest
from podiumcast.llm.components import connected_components
from podiumcast.llm.shingle_sets import ShingleSetGroup, SimilarityConfig
from tests.helpers import sorted_rows


def test_group_links_match_exact_jaccard_for_dense_and_sparse_tokens():
    rng = np.random.default_rng(2)
    sets = [
        np.union1d(rng.choice(1500, 1400, replace=False), rng.integers(2000, 9000, 40))
        for _ in range(90)
    ]
    expected = [
        [
            100 * len(np.intersect1d(a, b)) >= 83 * len(np.union1d(a, b))
            for b in sets[:50]
        ]
        for a in sets[50:]
    ]
    linked = ShingleSetGroup(sets[:50]).links(sets[50:], SimilarityConfig(1, 83))
    assert linked.tolist() == expected and 0.1 < linked.mean() < 0.9


def test_group_union_prunes_query_without_computing_overlaps(monkeypatch):
    monkeypatch.setattr(
        ShingleSetGroup, "_overlaps", lambda *_: pytest.fail("The group was opened")
    )
    assert (
        not ShingleSetGroup([np.arange(10), np.arange(5, 15)])
        .links([np.arange(8, 18)], SimilarityConfig(1, 80))
        .any()
    )


def test_connected_components_of_long_shuffled_chain_and_star(spark):
    chain = random.Random(3).sample(range(1, 61), 60)
    edges = [*zip(chain, chain[1:]), *[(500, leaf) for leaf in range(400, 450)], (7, 7)]
    components_df = connected_components(
        spark.createDataFrame(edges, "one bigint, other bigint")
    )
    assert dict(sorted_rows(components_df)) == dict.fromkeys(
        range(2, 61), 1
    ) | dict.fromkeys([*range(401, 450), 500], 400)
