import random
from collections import Counter

import pytest
from pyspark.sql import functions as F
from podiumcast.llm.mixing import MixtureConfig, compute_leaf_budgets, mix_sources
from tests.helpers import sorted_rows

LEAVES = [
    ("web", "en", 1000),
    ("web", "de", 50),
    ("books", "en", 100),
    ("books", "de", 1000),
    ("spam", "en", 9999),
]


@pytest.mark.parametrize(
    "tokens, languages, expected",
    [
        (160, {}, [40, 40, 40, 40]),
        # The web/de shortfall is reallocated to web/en, not to books.
        (600, {}, [250, 50, 100, 200]),
        # Books get more than half of the budget only after the web data is exhausted.
        (2140, {}, [1000, 50, 100, 990]),
        (9000, {}, [1000, 50, 100, 1000]),
        (160, {"en": 3, "books/en": 0}, [60, 20, None, 80]),
        (0, {}, [0, 0, 0, 0]),
    ],
)
def test_shortfall_is_reallocated_to_siblings_before_ancestors(
    spark, tokens, languages, expected
):
    mixture = MixtureConfig(
        {"domain": {"spam": 0}, "lang": languages}, tokens=tokens, max_epochs=1
    )
    budgets = sorted_rows(
        compute_leaf_budgets(
            spark.createDataFrame(LEAVES, [*mixture.path, "tokens"]), mixture
        )
    )
    assert budgets == sorted(
        (*leaf[:2], budget)
        for leaf, budget in zip(LEAVES, expected)
        if budget is not None
    )


def test_each_leaf_samples_in_seeded_epoch_order_until_budget_is_met(spark):
    rng = random.Random(1)
    rows = [
        (doc_id, rng.choices("abc", [20, 4, 1])[0], rng.randint(1, 50))
        for doc_id in range(2000)
    ]
    docs_df = spark.createDataFrame(rows, "doc_id bigint, source string, size int")
    mixture = MixtureConfig({"source": {}}, tokens=36_001, max_epochs=3, seed=7)
    mixed_df = mix_sources(docs_df, mixture, F.col("size"))

    sizes = Counter()
    for _, source, size in rows:
        sizes[source] += size
    remaining = mixture.tokens - 3 * sizes["c"]
    budgets = {
        "a": remaining // 2,
        "b": remaining - remaining // 2,
        "c": 3 * sizes["c"],
    }
    expected = []
    assert budgets["a"] < sizes["a"] and sizes["b"] < budgets["b"] < 3 * sizes["b"]
    epochs_df = docs_df.withColumn(
        "epoch", F.explode(F.lit([0, 1, 2]).cast("array<bigint>"))
    )
    for row in epochs_df.orderBy(
        "epoch", F.xxhash64(F.lit(7), "epoch", "doc_id")
    ).collect():
        if budgets[row["source"]] > 0:
            expected.append((row["doc_id"], row["epoch"]))
            budgets[row["source"]] -= row["size"]
    assert sorted_rows(mixed_df, "doc_id", "epoch") == sorted(expected)


@pytest.mark.parametrize(
    "options", [{"weights": {}}, {"weights": {"lang": {"en": -1}}}, {"max_epochs": 0}]
)
def test_rejects_invalid_mixture_config(options):
    with pytest.raises(ValueError, match="A mixture needs"):
        MixtureConfig(**{"weights": {"lang": {}}, **options})
