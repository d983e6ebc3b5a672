"""Tests for secret scanning. All keys and passwords in this module are synthetic."""

import random

import numpy as np
import pytest

from podiumcast.llm import randomness, reports
from podiumcast.llm.randomness import ENCODINGS, infer_encoding, randomness_p_value
from podiumcast.llm.secret_scan import compute_fdr_thresholds
from tests.helpers import assert_rows, input_rows
from tests.llm import brute_force

NON_SECRETS = [
    "AbstractSingletonProxyFactoryBean",
    "getElementsByTagNameAndClassName",
    "usr/local/share/applications/defaults",
    "how-to-bake-the-best-bread-in-2024",
    "MAXIMUM_NUMBER_OF_OPEN_CONNECTIONS",
    "abcdefghijklmnopqrstuvwxyz0123456789",
    "Aa1Aa1Aa1Aa1Aa1Aa1Aa1Aa1Aa1",
    "123e4567-e89b-12d3-a456-426614174000",
]


def random_key(rng: random.Random, encoding: str, length: int) -> str:
    return "".join(rng.choices("".join(ENCODINGS[encoding]), k=length))


def test_pattern_findings_match_brute_force_with_multiple_blocks_per_task(spark, large):
    texts = {row["doc_id"]: row["text"] for row in input_rows(large, "documents")}
    assert_rows(
        reports.secret_findings(spark, large).toArrow().select(range(5)),
        brute_force.pattern_secrets(texts),
    )


def test_infers_smallest_matching_encoding():
    texts = [
        "0a9f",
        "0A9F",
        "QZ27",
        "z0a9",
        "Z0A9",
        "aZ09",
        "a+/Z",
        "a-_Z",
        "words",
        "2024",
        "a+-b",
    ]
    assert list(map(infer_encoding, texts)) == [*ENCODINGS, None, None, None]


@pytest.mark.parametrize("encoding", ENCODINGS)
@pytest.mark.parametrize("length", [20, 100])
def test_p_values_of_random_keys_are_approximately_uniform(encoding, length):
    rng = random.Random(1)
    p_values = np.array(
        [
            randomness_p_value(random_key(rng, encoding, length), encoding)
            for _ in range(600)
        ]
    )
    assert (p_values < 0.01).mean() < 0.04 and 0.4 < np.median(p_values) < 0.62


def test_each_randomness_test_detects_its_target_pattern():
    assert (
        randomness.symbol_uniformity_test([1, 5, 9, 12] * 10, 16)
        < 1e-6
        < randomness.symbol_uniformity_test(range(16), 16)
    )
    assert randomness.class_uniformity_test([0] * 39 + [1], [10, 26]) < 1e-6
    assert (
        max(
            randomness.runs_test([0] * 20 + [1] * 20), randomness.runs_test([0, 1] * 20)
        )
        < 1e-6
    )
    assert randomness.serial_correlation_test(range(40)) < 1e-6


def test_fdr_thresholds_are_per_length_band_and_ignore_duplicates(spark):
    mostly_random = [(8, 0.001), *[(8, 0.05 * step) for step in range(1, 20)]]
    mostly_structured = [(9, 0.001), (9, 0.5), *[(9, 1e-9)] * 18]
    rows = [
        (digest, *row) for digest, row in enumerate(mostly_random + mostly_structured)
    ]
    candidates_df = spark.createDataFrame(
        rows + rows[:1] * 50, "digest bigint, band int, p_value double"
    )
    assert compute_fdr_thresholds(candidates_df, 0.01) == {9: 30}
