import math
import random
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from podiumcast.llm import reports
from podiumcast.llm.attention import (
    AttentionModel,
    Trainer,
    ModelShape,
    estimate_emissions,
    init_weights,
)
from podiumcast.llm.corpus import read_documents
from podiumcast.llm.lm_scoring import TrainingConfig, score_documents
from podiumcast.llm.subwords import load_tokenizer_definition
from tests.helpers import input_rows
from tests.llm import brute_force

SHAPE = ModelShape(width=4, components=3, context=6, stride=4)
VOCABULARY = 5
FAST_TRAINING = TrainingConfig(warm_up_steps=50)


@pytest.fixture
def model() -> AttentionModel:
    """Return a randomly initialized double-precision model."""
    rng = np.random.default_rng(1)
    weights = {
        name: rng.normal(size=values.shape)
        for name, values in init_weights(SHAPE, VOCABULARY, 0).items()
    }
    return AttentionModel(
        SHAPE, weights, rng.dirichlet([1] * (VOCABULARY + 1), SHAPE.components).T.copy()
    )


def token_scores(model: AttentionModel, ids: list[int]) -> np.ndarray:
    return model.log_probabilities(
        model.windows(np.array(ids), np.array([len(ids)]))
    ).ravel()[: len(ids) + 1]


def test_windows_predict_every_token_and_eos_exactly_once(model):
    texts = [[], [1], [1, 2, 3], [4, 3, 2, 1], [0, 1, 2, 3, 4] * 5]
    windows = model.windows(
        np.concatenate(texts), np.array([len(text) for text in texts])
    )
    for text_no, text in enumerate(texts):
        mask = windows.text_no == text_no
        targets = [
            row[-SHAPE.stride :][:n_targets]
            for row, n_targets in zip(windows.tokens[mask], windows.live[mask])
        ]
        assert np.concatenate(targets).tolist() == [*text, model.boundary]


def test_batched_scores_match_per_token_reference(model):
    ids = [3, 1, 4, 1, 0, 2, 2, 4, 0, 3, 1]
    weights = model.weights
    expected = 0.0
    padded = [model.boundary] * 3 + ids + [model.boundary]
    for pos in range(len(ids) + 1):
        context = weights["embedding"][padded[pos - pos % SHAPE.stride : pos + 3]]
        attention = np.exp(
            context @ (context[-1] @ weights["query_key"])
            + weights["distance"][: len(context)][::-1]
        )
        attn_output = attention @ context / attention.sum()
        mixture = np.exp(
            context[-1] @ weights["own_output"]
            + attn_output @ weights["value_output"]
            + weights["bias"]
        )
        expected += math.log10(
            model.emissions[padded[pos + 3]] @ mixture / mixture.sum()
        )
    assert model.score(np.array([0, 0, *ids]), np.array([2, len(ids)]), 2)[
        1
    ] == pytest.approx(expected)


def test_model_is_causal_and_next_token_probabilities_sum_to_one(model):
    prefix = [3, 1, 4, 1, 0, 2]
    log_probs = [
        token_scores(model, [*prefix, token, 1]) for token in range(VOCABULARY)
    ] + [token_scores(model, prefix)]
    assert all(scores[:6] == pytest.approx(log_probs[0][:6]) for scores in log_probs)
    assert sum(math.exp(scores[6]) for scores in log_probs) == pytest.approx(1)


def test_float32_model_is_normalized_and_approximates_float64_scores(model):
    weights = {
        name: (values / 2).astype(np.float32) for name, values in model.weights.items()
    }
    model_fp32 = AttentionModel(SHAPE, weights, model.emissions.astype(np.float32))
    model_fp64 = AttentionModel(
        SHAPE,
        {name: values.astype(float) for name, values in weights.items()},
        model.emissions,
    )
    sequences = [[3, 1, 4, token] for token in range(VOCABULARY)] + [[3, 1, 4]]
    assert sum(
        math.exp(token_scores(model_fp32, ids)[3]) for ids in sequences
    ) == pytest.approx(1, rel=1e-5)
    text = [3, 1, 4, 1, 0] * 9
    assert token_scores(model_fp32, text) == pytest.approx(
        token_scores(model_fp64, text), abs=0.05
    )


def test_gradients_match_finite_differences(model):
    batch = model.windows(np.arange(17) * 7 % 5, np.array([10, 7]))
    counts = np.zeros_like(model.emissions)
    gradients, _ = model.gradients(batch, counts)
    assert counts.sum() == pytest.approx(19)
    for name, values in model.weights.items():
        for index in np.ndindex(values.shape):
            likelihoods = []
            for step in (1e-6, -2e-6):
                values[index] += step
                likelihoods.append(model.log_probabilities(batch).sum())
            values[index] += 1e-6
            assert gradients[name][index] == pytest.approx(
                (likelihoods[0] - likelihoods[1]) / 2e-6, abs=1e-5
            )


def test_attention_learns_dependencies_beyond_previous_token():
    # Every second token is 0, and the others repeat the token two positions earlier.
    rng = np.random.default_rng(2)
    shape = ModelShape(width=8, components=8, context=8, stride=4)
    initial_model = AttentionModel(
        shape, init_weights(shape, VOCABULARY, 0), estimate_emissions(np.zeros((6, 8)))
    )
    ids = np.concatenate([[token, 0] * 20 for token in rng.integers(1, 5, 64)])
    windows = initial_model.windows(ids, np.full(64, 40))
    trainer = Trainer(initial_model, 0.02)
    for _ in range(200):
        trainer.step(windows)
        trainer.model.emissions = estimate_emissions(trainer.expected_counts)
        trainer.expected_counts *= 0.8
    assert np.exp(token_scores(trainer.model, [3, 0] * 8)[2:16:2]).min() > 0.8


def test_model_beats_unigram_baseline_on_held_out_texts(spark, small):
    scores = reports.language_model_scores(spark, small).toPandas().set_index("doc_id")
    tokenizer = Tokenizer.from_str(load_tokenizer_definition())
    texts = {
        row["doc_id"]: brute_force.lower(row["text"])
        for row in input_rows(small, "documents")
    }
    ids = {doc_id: [*tokenizer.encode(text).ids, -1] for doc_id, text in texts.items()}
    counts = Counter(
        token for doc_id in scores.query("not held_out").index for token in ids[doc_id]
    )
    held_out = scores.query("held_out")
    total = counts.total() + 0.03 * tokenizer.get_vocab_size()
    baseline = sum(
        math.log10((counts[token] + 0.03) / total)
        for doc_id in held_out.index
        for token in ids[doc_id]
    )
    assert (scores["n_subwords"] + 1).to_dict() == {
        doc_id: len(tokens) for doc_id, tokens in ids.items()
    }
    assert held_out["score"].sum() > 0.9 * baseline


def test_model_is_independent_of_held_out_texts_and_partitioning(spark, small):
    docs_df = read_documents(spark, small).where("doc_id < 40")
    held_out = F.col("doc_id") >= 30
    changed_df = docs_df.withColumn(
        "text", F.when(held_out, "other words").otherwise(F.col("text"))
    ).repartition(3)
    first, second = (
        score_documents(df, held_out, FAST_TRAINING).where(~held_out).toPandas()
        for df in (docs_df, changed_df)
    )
    assert dict(zip(first["doc_id"], first["score"])) == pytest.approx(
        dict(zip(second["doc_id"], second["score"]))
    )
