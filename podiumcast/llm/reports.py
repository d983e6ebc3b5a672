"""One job per operator, each run on the full corpus of a source folder with the project's default settings."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from podiumcast.llm.corpus import read_benchmark, read_documents
from podiumcast.llm.decontamination import find_benchmark_overlaps
from podiumcast.llm.jaccard_join import jaccard_join
from podiumcast.llm.license_scan import scan_licenses
from podiumcast.llm.lm_scoring import score_documents
from podiumcast.llm.secret_scan import PATTERNS, find_secrets
from podiumcast.llm.shingle_sets import SimilarityConfig
from podiumcast.llm.stages import apply_quality_rules, mix_corpus, store_tokens
from podiumcast.llm.substring_dedup import remove_repeated_substrings
from podiumcast.llm.suffix_dedup import remove_repeated_passages

STRICT_NEAR_DUPLICATE_SIMILARITY = SimilarityConfig(shingle_words=4, percent=85)


def _format_spans(spans: Column | str, *fields: str) -> Column:
    """Format spans as a comma-separated string, joining each span's ``fields`` with colons."""
    return F.array_join(
        F.transform(
            spans, lambda span: F.concat_ws(":", *[span[field] for field in fields])
        ),
        ",",
    )


def language_model_scores(spark: SparkSession, source: str) -> DataFrame:
    """Score every document with a language model trained on the corpus, holding out one document in seven."""
    held_out = F.crc32(F.col("doc_id").cast("string")) % 7 == 2
    return score_documents(read_documents(spark, source), held_out)


def quality_verdicts(spark: SparkSession, source: str) -> DataFrame:
    """Report whether each document passes the quality filter, with the supporting metrics and reasons."""
    return apply_quality_rules(read_documents(spark, source)).select(
        "doc_id",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        "base_failed",
        "kept",
        "p_good",
        F.array_join("objections", ",").alias("objections"),
    )


def secret_findings(spark: SparkSession, source: str) -> DataFrame:
    """Report the secrets in each document as ``kind:start:end`` spans, without exposing their values.

    ``base_sha256`` is a digest of the spans matched by the fixed patterns. ``value_sha256`` is a digest of
    the same spans narrowed to the secret values.
    """

    def count_secrets(kind: str) -> Column:
        return (
            F.size(F.filter("secrets", lambda span: span["kind"] == kind))
            .cast("bigint")
            .alias(f"n_{kind}")
        )

    def value_sort_key(span: Column) -> Column:
        precedence = F.array_position(F.lit(list(PATTERNS)), span["kind"])
        start, *other_fields = [
            span[field].alias(field) for field in ("value_start", "kind", "end")
        ]
        return F.struct(start, precedence, *other_fields)

    pattern_spans = F.filter("secrets", lambda span: span["kind"].isin(*PATTERNS))
    value_spans = F.sort_array(F.transform(pattern_spans, value_sort_key))
    return find_secrets(read_documents(spark, source)).select(
        "doc_id",
        *map(count_secrets, PATTERNS),
        F.sha2(_format_spans(pattern_spans, "kind", "start", "end"), 256).alias(
            "base_sha256"
        ),
        _format_spans("secrets", "kind", "start", "end").alias("spans"),
        F.sha2(_format_spans(value_spans, "kind", "value_start", "end"), 256).alias(
            "value_sha256"
        ),
    )


def source_mixture(spark: SparkSession, source: str) -> DataFrame:
    """Sample documents for the training mixture, returning one row per document and epoch."""
    level_cols = [
        F.col("path")[depth].alias(name)
        for depth, name in enumerate(["domain", "lang", "source"])
    ]
    return mix_corpus(read_documents(spark, source)).select(
        "doc_id", "epoch", *level_cols, "n_tokens", "sort_key"
    )


def repeated_passages(spark: SparkSession, source: str) -> DataFrame:
    """Return every document after removing passages of 50 or more words that occur in an earlier document."""
    deduplicated_df = remove_repeated_passages(
        read_documents(spark, source), min_words=50
    )
    return deduplicated_df.withColumn("spans", _format_spans("spans", "start", "end"))


def repeated_substrings(spark: SparkSession, source: str) -> DataFrame:
    """Report what is removed from each document by deduplicating 13-word sequences against earlier documents.

    ``kept_sha256`` is a digest of the remaining words joined by single spaces.
    """
    normalized_text = F.trim(
        F.regexp_replace(F.nvl("text", F.lit("")), r"[ \t-\r]{2,}|[\t-\r]", " ")
    )
    return remove_repeated_substrings(
        read_documents(spark, source), min_words=13
    ).select(
        "doc_id",
        "n_words",
        "n_removed",
        F.sha2(normalized_text, 256).alias("kept_sha256"),
        _format_spans("spans", "start", "end").alias("spans"),
    )


def license_labels(spark: SparkSession, source: str) -> DataFrame:
    """Label every document with the licenses it mentions. The base columns cover only the pinned phrases."""
    pinned = F.filter("detections", lambda detection: detection["pinned"])
    return scan_licenses(read_documents(spark, source)).select(
        "doc_id",
        "n_words",
        F.size(pinned).cast("bigint").alias("n_base"),
        F.array_min(pinned["start"]).alias("first_word"),
        F.array_max(pinned["start"]).alias("last_word"),
        F.array_join(F.sort_array(F.array_distinct(pinned["label"])), ",").alias(
            "base_labels"
        ),
        F.array_join("labels", ",").alias("labels"),
        "score",
    )


def near_duplicate_components(spark: SparkSession, source: str) -> DataFrame:
    """Group near-duplicate documents into connected components and count each document's links."""
    return jaccard_join(read_documents(spark, source), STRICT_NEAR_DUPLICATE_SIMILARITY)


def token_files(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Write the corpus to a token store, read it back and return a checksum for each document."""
    return store_tokens(spark, read_documents(spark, source), source, output)


def contaminated_documents(spark: SparkSession, source: str) -> DataFrame:
    """List the documents that overlap the benchmark, each with its longest overlap."""
    overlaps_df = find_benchmark_overlaps(
        read_documents(spark, source), read_benchmark(spark, source)
    )
    overlap_words = (F.col("end") - F.col("start")).alias("overlap_words")
    longest = F.max(F.struct(overlap_words, "item_id", "start", "end", "n_substituted"))
    return (
        overlaps_df.groupBy("doc_id")
        .agg(F.count("*").alias("n_overlaps"), longest.alias("longest"))
        .select("doc_id", "n_overlaps", "longest.*")
    )
