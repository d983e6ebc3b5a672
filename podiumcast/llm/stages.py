"""Pipeline stages from a raw corpus to token files. Each takes a session, documents and the source folder.

All but the last return rows of the input documents with every column preserved, regardless of its name.
They treat rows with the same ``doc_id`` as one document and drop rows with a null ``doc_id``. Null texts
are treated as empty, long texts are not truncated, and empty input yields empty output.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from podiumcast import filesystem
from podiumcast.llm.corpus import read_benchmark, select_documents
from podiumcast.llm.decontamination import find_benchmark_overlaps
from podiumcast.llm.jaccard_join import jaccard_join
from podiumcast.llm.mixing import MixtureConfig, mix_sources
from podiumcast.llm.quality_rules import assess_quality
from podiumcast.llm.shingle_sets import SimilarityConfig
from podiumcast.llm.token_store import read_token_store, write_token_store
from podiumcast.scratch import output_folder, scratch_scope

Stage = Callable[[SparkSession, DataFrame, str], DataFrame]

NEAR_DUPLICATE_SIMILARITY = SimilarityConfig(shingle_words=5, percent=80)
EOS_TOKEN_ID = 2
# The corpus has no domain labels, so documents are classified by length. Values are minimum sizes in bytes.
DOMAIN_MIN_LENGTHS = {"longform": 12_000, "article": 1_000, "snippet": 0}
MIXTURE = MixtureConfig(
    weights={
        "domain": {"longform": 0.25, "article": 0.65, "snippet": 0.1},
        "lang": {"en": 3.0, "de": 1.0, "fr": 1.0, "es": 1.0},
        "source": {},
    },
    share=0.8,
    max_epochs=2,
)


def apply_quality_rules(docs: DataFrame) -> DataFrame:
    """Flag documents that pass the quality assessment as ``kept``.

    Documents with under 20 words or over 30% repeated words are flagged ``base_failed`` and never kept.
    """
    base_failed = (F.col("n_words") < 20) | (
        100 * F.col("n_repeat_words") > 30 * F.col("n_words")
    )
    return assess_quality(docs).withColumns(
        {"base_failed": base_failed, "kept": ~base_failed & F.col("accepted")}
    )


def mix_corpus(docs: DataFrame) -> DataFrame:
    """Sample documents according to ``MIXTURE``, returning one row per document and epoch."""
    text_bytes = F.nvl(F.octet_length("text"), F.lit(0))
    domain = F.coalesce(
        *[
            F.when(text_bytes >= min_bytes, name)
            for name, min_bytes in DOMAIN_MIN_LENGTHS.items()
        ]
    )
    return mix_sources(
        docs.select("doc_id", "text", domain.alias("domain"), "lang", "source"), MIXTURE
    )


def keep_good_quality(spark: SparkSession, docs: DataFrame, source: str) -> DataFrame:
    """Keep the documents that pass the quality rules. Documents with null or empty text are dropped."""
    return select_documents(
        docs, apply_quality_rules(docs).filter(~F.col("kept")), "anti"
    )


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, source: str
) -> DataFrame:
    """Keep the document with the lowest id in each near-duplicate group. Documents with no words are all kept."""
    components_df = jaccard_join(docs, NEAR_DUPLICATE_SIMILARITY, count_links=False)
    return select_documents(
        docs, components_df.filter("doc_id != component_id"), "anti"
    )


def drop_contaminated(spark: SparkSession, docs: DataFrame, source: str) -> DataFrame:
    """Drop documents that overlap any item in the source folder's benchmark. Documents with no words are kept."""
    return select_documents(
        docs, find_benchmark_overlaps(docs, read_benchmark(spark, source)), "anti"
    )


def mix_to_target_weights(
    spark: SparkSession, docs: DataFrame, source: str
) -> DataFrame:
    """Return each document as many times as ``MIXTURE`` samples it. A null language or source is its own group."""
    return select_documents(docs, mix_corpus(docs), "inner")


def store_tokens(
    spark: SparkSession, docs: DataFrame, source: str, output: str | None = None
) -> DataFrame:
    """Write every row, including duplicates, to ``token_store`` under ``output`` and read the files back.

    The result has each row's ``doc_id``, ``start``, ``n_tokens`` and ``ids_crc32``.
    """
    store_path = f"{output_folder(spark, output)}/token_store"
    write_token_store(docs, store_path, EOS_TOKEN_ID)
    n_tokens = F.expr("octet_length(ids) div 4").alias("n_tokens")
    return read_token_store(spark, store_path).select(
        "doc_id", "start", n_tokens, F.crc32("ids").alias("ids_crc32")
    )


def run_stages(
    spark: SparkSession,
    stages: Sequence[tuple[str, Stage]],
    docs: DataFrame,
    source: str,
    folder: str,
) -> DataFrame:
    """Run the stages in order, writing each result to a new Parquet table in ``folder`` for the next to read."""
    for name, _ in stages:
        if filesystem.exists(spark, f"{folder}/{name}"):
            raise FileExistsError(f"{folder} holds the result of an earlier run.")
    for name, stage in stages:
        with scratch_scope(spark):
            stage(spark, docs, source).write.parquet(f"{folder}/{name}")
        docs = spark.read.parquet(f"{folder}/{name}")
    return docs
