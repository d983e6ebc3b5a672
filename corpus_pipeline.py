"""Build token files from a raw corpus: filter, deduplicate, decontaminate, mix and tokenize."""

import sys
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from podiumcast.llm import cli, stages
from podiumcast.llm.corpus import read_documents
from podiumcast.scratch import output_folder

STAGES = [
    ("quality_rules", stages.keep_good_quality),
    ("jaccard_join", stages.drop_near_duplicates),
    ("decontamination", stages.drop_contaminated),
    ("mixing", stages.mix_to_target_weights),
    ("token_ids", stages.store_tokens),
]


def run(spark: SparkSession, sf_dir: str, output: str | None = None) -> DataFrame:
    """Apply ``STAGES`` to the documents in ``sf_dir``, and return one row per stored document.

    Each stage's table and the ``token_store`` are written to ``output``, which defaults to a new shared directory.
    """
    output_dir = output_folder(spark, output)
    *filter_stages, (store_name, store_fn) = STAGES
    steps = [*filter_stages, (store_name, partial(store_fn, output=output_dir))]
    return stages.run_stages(
        spark, steps, read_documents(spark, sf_dir), sf_dir, output_dir
    )


if __name__ == "__main__":
    sys.exit(cli.main(jobs=[run]))
