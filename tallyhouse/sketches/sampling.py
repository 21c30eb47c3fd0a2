"""Deterministic stratified sampling of transactions for manual review."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, least, lit, struct, xxhash64

from tallyhouse.operators.numbering import top_n_per_group
from tallyhouse.plans.staging import to_staging
from tallyhouse.sources import datasets


def stratified_sample(
    staging_df: DataFrame, per_stratum: int = 100, seed: int = 0
) -> DataFrame:
    """Uniformly sample up to ``per_stratum`` distinct IDs per payment type and fraud label.

    The IDs with the lowest hashes are selected, so row order, duplicates and reruns do not affect
    the sample. ``weight`` is the number of IDs that each sampled ID represents.
    """
    population_df = (
        staging_df.filter(col("id_transaction").isNotNull())
        .select("payment_type", "is_fraud", "id_transaction")
        .distinct()
        .select(struct("payment_type", "is_fraud").alias("stratum"), "id_transaction")
    )
    id_hash = xxhash64(lit(seed), "stratum", "id_transaction")
    sample_df = top_n_per_group(
        population_df, ["stratum"], [id_hash, "id_transaction"], per_stratum
    )
    sizes_df = population_df.groupBy("stratum").agg(
        count("id_transaction").alias("stratum_size")
    )
    weight = col("stratum_size") / least("stratum_size", lit(per_stratum))
    return sample_df.join(sizes_df, "stratum").select(
        "stratum.*", "id_transaction", "stratum_size", weight.alias("weight")
    )


def review_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a weighted sample of up to 100 transactions per payment type and fraud label."""
    return stratified_sample(to_staging(datasets.raw_transactions(spark, data_dir)))
