"""Word-level unigram model with add-one smoothing, used as a baseline for language model evaluation."""

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import accumulate

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from podiumcast.llm.arrays import build_list_array
from podiumcast.llm.words import Words, iter_blocks
from podiumcast.scratch import materialize

# Broadcast at most this many of the most frequent words and join the rest. The join is cheap
# because rare words are a small share of the text, and free of skew because none is a hot key.
MAX_BROADCAST_WORDS = 1 << 19
_BATCH_BYTES = 1 << 25


@dataclass(frozen=True)
class _Vocabulary:
    common: Broadcast
    rare: DataFrame
    words: int
    different_words: int


def _count_batch_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in iter_blocks(batches, size=_BATCH_BYTES):
        hashes = [
            Words(block["text"], lower=True).hashes.view(np.int64)
            for block in iter_blocks([batch])
        ]
        yield pa.record_batch(
            pc.value_counts(pa.chunked_array(hashes, pa.int64())).flatten(),
            ["word", "count"],
        )


def _build_vocabulary(train_df: DataFrame) -> _Vocabulary:
    partial_counts = train_df.select("text").mapInArrow(
        _count_batch_words, "word bigint, count bigint"
    )
    # Counts are already pre-aggregated within each task, so shuffle them without a map-side combine.
    counts = materialize(
        partial_counts.repartition("word")
        .groupBy("word")
        .agg(F.sum("count").alias("count"))
    )
    log2_bucket = F.length(F.bin("count"))
    buckets = sorted(
        counts.groupBy(log2_bucket).agg(F.count("*"), F.sum("count")).collect(),
        reverse=True,
    )
    cumulative = accumulate(n_distinct for _, n_distinct, _ in buckets)
    is_rare = log2_bucket <= next(
        (
            row[0]
            for row, total in zip(buckets, cumulative)
            if total > MAX_BROADCAST_WORDS
        ),
        0,
    )
    common = [column.to_numpy() for column in counts.where(~is_rare).toArrow().columns]
    return _Vocabulary(
        train_df.sparkSession.sparkContext.broadcast(common),
        counts.where(is_rare),
        words=sum(n_words for _, _, n_words in buckets),
        different_words=sum(n_distinct for _, n_distinct, _ in buckets),
    )


def compute_unigram_scores(texts: DataFrame) -> DataFrame:
    """Score documents (``doc_id``, ``text``, ``held_out``) using word counts from the rows not held out.

    Each text is tokenized into ASCII-lowercased words plus an end-of-text token. The result includes
    ``n_tokens``, ``n_known`` (tokens seen in training), ``train_tokens`` and the log10 probability
    ``base_score``. A token seen c times in N training tokens with vocabulary size V has probability
    (c + 1) / (N + V + 1).
    """
    train_df = texts.where(~F.col("held_out"))
    vocabulary = _build_vocabulary(train_df)
    n_end_tokens = train_df.count()
    common_bc = vocabulary.common

    def score_common_words(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        # Words missing from the index get position -1, which selects the appended 0.
        index = pd.Index(common_bc.value[0])
        log_counts = np.append(np.log10(common_bc.value[1] + 1), 0)
        for block in iter_blocks(batches):
            words = Words(block["text"], lower=True)
            hashes = words.hashes.view(np.int64)
            vocab_indices = index.get_indexer(hashes)
            unmatched = np.flatnonzero(vocab_indices < 0)
            n_unmatched = np.diff(np.searchsorted(unmatched, words.offsets))
            yield pa.record_batch(
                {
                    "doc_id": block["doc_id"],
                    "held_out": block["held_out"],
                    "n_words": words.counts,
                    "n_common": words.counts - n_unmatched,
                    "common_sum": [
                        doc.sum()
                        for doc in np.split(
                            log_counts.take(vocab_indices), words.offsets[1:-1]
                        )
                    ],
                    "others": build_list_array(hashes[unmatched], n_unmatched),
                }
            )

    schema = "doc_id bigint, held_out boolean, n_words bigint, n_common bigint, common_sum double, others array<bigint>"
    common_scores = materialize(texts.mapInArrow(score_common_words, schema))
    rare_scores = (
        common_scores.select("doc_id", F.explode("others").alias("word"))
        .join(vocabulary.rare, "word")
        .groupBy("doc_id")
        .agg(
            F.count("*").alias("n_rare"),
            F.sum(F.log10(F.col("count") + 1)).alias("rare_sum"),
        )
    )
    n_tokens = F.col("n_words") + 1
    train_tokens = vocabulary.words + n_end_tokens
    denominator = train_tokens + vocabulary.different_words + min(n_end_tokens, 1) + 1
    log_numerator = (
        F.col("common_sum") + F.col("rare_sum") + F.log10(F.lit(n_end_tokens + 1))
    )
    return (
        common_scores.join(rare_scores, "doc_id", "left")
        .fillna(0, ["n_rare", "rare_sum"])
        .select(
            "doc_id",
            "held_out",
            n_tokens.alias("n_tokens"),
            (F.col("n_common") + F.col("n_rare") + min(n_end_tokens, 1)).alias(
                "n_known"
            ),
            F.lit(train_tokens).cast("bigint").alias("train_tokens"),
            (log_numerator - n_tokens * F.log10(F.lit(denominator))).alias(
                "base_score"
            ),
        )
    )
