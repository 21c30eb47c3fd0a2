"""Build a training mix from raw documents in five stages, materializing the output of each.

    spark-submit --conf spark.checkpoint.dir=SHARED corpus_pipeline.py DATA_DIR OUTPUT

``DATA_DIR`` contains ``documents.parquet`` and ``benchmark.parquet``. Every stage preserves all
input columns, regardless of their names, and returns an empty DataFrame for empty input.
"""

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, length, when, xxhash64

from tallyhouse.llm import corpus
from tallyhouse.llm.credentials import fit_corpus_randomness_model, redact_secrets
from tallyhouse.llm.decontamination import drop_contaminated
from tallyhouse.llm.language import fit_corpus_dictionaries, filter_identified_languages
from tallyhouse.llm.mixing import mix_sources
from tallyhouse.llm.simhash import drop_near_duplicates
from tallyhouse.operators.joins import unique_column_name
from tallyhouse.session import build_session
from tallyhouse.storage.scratch import ScratchFolder, scratch_scope


def identify_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop texts with no clear match to a learned language, including null and letterless ones."""
    return filter_identified_languages(docs, fit_corpus_dictionaries(spark, sf_dir))


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove exact and near duplicates, keeping the lowest id in each group (nulls last)."""
    return drop_near_duplicates(docs)


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents in which at least 5% of the words overlap with the benchmark.

    Null texts are kept, and duplicate rows are kept or dropped together.
    """
    return drop_contaminated(docs, corpus.benchmark(spark, sf_dir))


def remove_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Redact secrets and update ``n_chars`` for changed texts. Keeps all rows, even null texts."""
    hash_col = unique_column_name("_digest", docs)
    redacted_df = redact_secrets(
        docs.withColumn(hash_col, xxhash64("text")), fit_corpus_randomness_model(docs)
    )
    new_length = when(xxhash64("text") != col(hash_col), length("text"))
    return redacted_df.withColumn("n_chars", coalesce(new_length, "n_chars")).drop(
        hash_col
    )


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Upsample or downsample each source, including null, to its target. ``copy`` numbers repeats."""
    return mix_sources(docs)


STAGES = [
    ("language_id", identify_language),
    ("simhash_near_dedup", remove_near_duplicates),
    ("benchmark_decontamination", decontaminate),
    ("secret_scan", remove_secrets),
    ("source_mixing", mix),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Build the training mix, checkpointing each stage as Parquet in the shared folder."""
    docs = corpus.documents(spark, sf_dir)
    previous_folder = None
    for _, stage in STAGES:
        folder = ScratchFolder(spark)
        with scratch_scope():
            docs = folder.hold(stage(spark, docs, sf_dir))
        if previous_folder:
            previous_folder.discard()
        previous_folder = folder
    return docs


def main() -> None:
    """Write the training mix of a data folder to a new Parquet folder."""
    parser = argparse.ArgumentParser(description=main.__doc__)
    parser.add_argument("data_dir")
    parser.add_argument("output")
    args = parser.parse_args()
    with scratch_scope():
        run(build_session(), args.data_dir).write.parquet(args.output)


if __name__ == "__main__":
    main()
