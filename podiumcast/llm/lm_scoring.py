"""Score documents with a self-attention language model trained on the corpus itself.

Training uses every token of every training document. The documents are partitioned into shards, each
shard trains its own model replica, and Spark averages the replicas and sums their token counts. Averaging
requires the replicas' components to be aligned, so all start from one model warmed up on a bounded sample.
Sharding and ordering are determined by the document ids and the seed, independent of cluster size.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import cycle, islice

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from podiumcast.llm.attention import (
    AttentionModel,
    Trainer,
    ModelShape,
    estimate_emissions,
    init_weights,
)
from podiumcast.llm.corpus import select_document_texts
from podiumcast.llm.subwords import (
    broadcast_encoder,
    load_tokenizer_definition,
    vocabulary_size,
)
from podiumcast.llm.word_counts import compute_unigram_scores
from podiumcast.llm.words import iter_blocks
from podiumcast.scratch import materialize

_SCORING_WINDOWS = 2048
_WARM_UP_WINDOWS = 128
_WARM_UP_STEPS_PER_REFIT = 25
# The shard count and the tokens per shard both scale with the square root of the corpus size.
_MIN_SHARD_TOKENS = 150_000


@dataclass(frozen=True)
class TrainingConfig:
    """Warm-up reads at most ``warm_up_documents * warm_up_tokens_each`` tokens; each epoch reads all tokens."""

    shape: ModelShape = ModelShape()
    epochs: int = 1
    learning_rate: float = 0.01
    batch_windows: int = 384
    warm_up_documents: int = 2048
    warm_up_tokens_each: int = 1024
    warm_up_steps: int = 1000
    seed: int = 0


def _unpack_token_ids(
    block: pa.RecordBatch | pa.Table, id_dtype: np.dtype
) -> tuple[np.ndarray, np.ndarray]:
    return (
        np.frombuffer(b"".join(block["ids"].to_pylist()), id_dtype),
        block["n_subwords"].to_numpy(),
    )


def _flatten_parameters(
    weights: dict[str, np.ndarray], counts: np.ndarray
) -> np.ndarray:
    return np.concatenate([values.ravel() for values in (*weights.values(), counts)])


def _warm_up(
    encoded_df: DataFrame, num_docs: int, vocab_size: int, config: TrainingConfig
) -> AttentionModel:
    """Fit an initial model on the leading tokens of a seeded sample of documents."""
    shape = config.shape
    id_dtype = np.min_scalar_type(vocab_size)
    counts = np.zeros((vocab_size + 1, shape.components))
    model = AttentionModel(
        shape, init_weights(shape, vocab_size, config.seed), estimate_emissions(counts)
    )
    prefix_length = F.least("n_subwords", F.lit(config.warm_up_tokens_each))
    prefix_ids = F.substring("ids", F.lit(1), prefix_length * id_dtype.itemsize)
    sample = (
        encoded_df.filter(
            F.pmod("order", F.lit(max(num_docs // config.warm_up_documents, 1))) == 0
        )
        .select("order", prefix_length.alias("n_subwords"), prefix_ids.alias("ids"))
        .orderBy("order")
        .limit(config.warm_up_documents)
        .toArrow()
    )
    if not len(sample):
        return model

    windows = model.windows(*_unpack_token_ids(sample, id_dtype))
    order = np.random.default_rng(config.seed).permutation(len(windows.live))
    trainer = Trainer(model, 2 * config.learning_rate)
    for step, batch in enumerate(
        islice(cycle(windows.batches(_WARM_UP_WINDOWS, order)), config.warm_up_steps), 1
    ):
        trainer.step(batch)
        if step % _WARM_UP_STEPS_PER_REFIT == 0:
            trainer.model.emissions = estimate_emissions(trainer.expected_counts)
            trainer.expected_counts *= 0.25
    return trainer.model


def _train_epoch(
    sharded_df: DataFrame,
    total_tokens: int,
    model: AttentionModel,
    config: TrainingConfig,
) -> AttentionModel:
    """Train a model replica on each partition and average the replicas, weighted by token count."""
    broadcast_params = sharded_df.sparkSession.sparkContext.broadcast(
        (model.weights, model.emissions)
    )

    def train_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        base_model = AttentionModel(config.shape, *broadcast_params.value)
        trainer = Trainer(base_model, config.learning_rate)
        rng = np.random.default_rng(config.seed)
        shard_tokens = 0
        for block in iter_blocks(batches, "ids"):
            windows = base_model.windows(
                *_unpack_token_ids(block, np.min_scalar_type(base_model.boundary))
            )
            for batch in windows.batches(
                config.batch_windows, rng.permutation(len(windows.live))
            ):
                trainer.step(batch)
            shard_tokens += int(windows.live.sum())
        token_fraction = shard_tokens / total_tokens
        deltas = {
            name: (values - base_model.weights[name]) * token_fraction
            for name, values in trainer.model.weights.items()
        }
        updates = _flatten_parameters(deltas, trainer.expected_counts)
        yield pa.record_batch(
            {"place": np.flatnonzero(updates), "amount": updates[updates != 0]}
        )

    # The driver collects at most one row per parameter, regardless of corpus size.
    sums = (
        sharded_df.mapInArrow(train_partition, "place bigint, amount double")
        .groupBy("place")
        .agg(F.sum("amount"))
        .toArrow()
    )
    sizes = [values.size for values in model.weights.values()]
    updates = np.zeros(sum(sizes) + model.emissions.size)
    updates[sums[0].to_numpy()] = sums[1].to_numpy()
    *deltas, counts = np.split(updates, np.cumsum(sizes))
    weights = {
        name: (values + delta.reshape(values.shape)).astype(np.float32)
        for (name, values), delta in zip(model.weights.items(), deltas)
    }
    return AttentionModel(
        config.shape, weights, estimate_emissions(counts.reshape(model.emissions.shape))
    )


def encode_subwords(texts_df: DataFrame, definition: str) -> DataFrame:
    """Tokenize ASCII-lowercased ``text`` and replace it with ``n_subwords`` and the packed token ``ids``."""
    get_encoder = broadcast_encoder(texts_df.sparkSession, definition)
    id_dtype = np.min_scalar_type(vocabulary_size(definition))

    def encode_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in iter_blocks(batches):
            ids, counts = get_encoder().encode(pc.ascii_lower(block["text"]))
            packed = [
                chunk.tobytes()
                for chunk in np.split(
                    ids.astype(id_dtype, copy=False), np.cumsum(counts)[:-1]
                )
            ]
            output_batch = block.drop_columns("text").append_column(
                "n_subwords", pa.array(counts)
            )
            yield output_batch.append_column("ids", pa.array(packed, pa.binary()))

    return texts_df.mapInArrow(
        encode_partition,
        f"{texts_df.drop('text').schema.toNullable().toDDL()}, n_subwords bigint, ids binary",
    )


def train_language_model(
    encoded_df: DataFrame, vocab_size: int, config: TrainingConfig = TrainingConfig()
) -> AttentionModel:
    """Train on the output of :func:`encode_subwords`. Empty input yields a uniform token distribution."""
    num_docs, total_tokens = encoded_df.agg(
        F.count("*"), F.sum(F.col("n_subwords") + 1)
    ).first()

    def with_shuffle_key(epoch: int) -> DataFrame:
        shuffle_key = F.xxhash64(F.lit(config.seed), F.lit(epoch), "doc_id").alias(
            "order"
        )
        return encoded_df.select(shuffle_key, "n_subwords", "ids")

    model = _warm_up(with_shuffle_key(-1), num_docs, vocab_size, config)
    for epoch in range(config.epochs if num_docs else 0):
        sharded_df = with_shuffle_key(epoch).repartition(
            math.isqrt(total_tokens // _MIN_SHARD_TOKENS) + 1, "order"
        )
        model = _train_epoch(
            sharded_df.sortWithinPartitions("order"), total_tokens, model, config
        )
    return model


def score_subwords(encoded_df: DataFrame, model: AttentionModel) -> DataFrame:
    """Return ``doc_id``, ``n_subwords`` and the log10 probability ``score`` per row of :func:`encode_subwords`."""
    shape = model.shape
    broadcast_params = encoded_df.sparkSession.sparkContext.broadcast(
        (model.weights, model.emissions)
    )

    def score_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        scorer = AttentionModel(shape, *broadcast_params.value)
        for block in iter_blocks(batches, "ids"):
            scores = scorer.score(
                *_unpack_token_ids(block, np.min_scalar_type(scorer.boundary)),
                _SCORING_WINDOWS,
            )
            yield block.drop_columns("ids").append_column("score", pa.array(scores))

    input_df = encoded_df.select("doc_id", "n_subwords", "ids")
    return input_df.mapInArrow(
        score_partition, "doc_id bigint, n_subwords bigint, score double"
    )


def score_documents(
    docs_df: DataFrame,
    held_out: Column,
    config: TrainingConfig = TrainingConfig(),
    tokenizer: str | None = None,
) -> DataFrame:
    """Train on documents not matching ``held_out``, a predicate on ``doc_id``, then score all documents.

    ``score`` is the log10 probability of the full text, including the end-of-text token, and ``perplexity`` is
    per subword. The columns from :func:`podiumcast.llm.word_counts.compute_unigram_scores` come first.

    A null or empty text has only the end-of-text token, and long texts are never truncated. Rows are
    deduplicated by ``doc_id``, and null ids are dropped. A null ``held_out`` is treated as false.
    With no training documents the token distribution is uniform, and empty input returns no rows. Other
    columns are ignored.
    """
    definition = load_tokenizer_definition(tokenizer)
    texts_df = select_document_texts(docs_df).withColumn(
        "held_out", F.coalesce(held_out, F.lit(False))
    )
    encoded_df = materialize(encode_subwords(texts_df, definition))
    model = train_language_model(
        encoded_df.filter(~F.col("held_out")), vocabulary_size(definition), config
    )
    scores_df = score_subwords(encoded_df, model).select(
        "doc_id",
        "score",
        "n_subwords",
        F.pow(10.0, -F.col("score") / (F.col("n_subwords") + 1)).alias("perplexity"),
    )
    return compute_unigram_scores(texts_df).join(scores_df, "doc_id")
