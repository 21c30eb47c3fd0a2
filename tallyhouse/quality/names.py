"""Detection of account number variants with surrounding whitespace or a lowercase prefix.

Account names are matched exactly everywhere else, so each variant gets its own dimension key and
fails to match the watchlist.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import bool_or, col, count, regexp_extract, upper, zeroifnull

from tallyhouse.functions.values import is_transfer
from tallyhouse.operators.joins import balanced_join
from tallyhouse.sources import datasets
from tallyhouse.storage.scratch import materialize

_ACCOUNT_NUMBER_PATTERN = r"\A[ \t]*+([CMcm][0-9]++)[ \t]*+\z"


def find_misspelt_accounts(raw_df: DataFrame) -> DataFrame:
    """Count uses of each non-canonical ``spelling`` of an ``account`` as sender or recipient.

    ``n_proper_uses`` counts uses of the canonical spelling. ``evades_watchlist`` is true if the
    canonical spelling has received a fraudulent transfer and the variant has not.
    """
    is_fraud_transfer = is_transfer() & (col("isFraud") == 1)
    is_watchlisted = bool_or(
        (is_fraud_transfer & (col("role") == "nameDest")).eqNullSafe(True)
    )
    names_df = materialize(
        raw_df.unpivot(
            ["type", "isFraud"], ["nameOrig", "nameDest"], "role", "spelling"
        )
        .groupBy("spelling")
        .agg(count("*").alias("n_uses"), is_watchlisted.alias("listed"))
    )
    canonical_name = upper(regexp_extract("spelling", _ACCOUNT_NUMBER_PATTERN, 1))
    variants_df = names_df.withColumn("account", canonical_name).filter(
        "account NOT IN ('', spelling)"
    )
    canonical_df = names_df.toDF("account", "n_proper_uses", "proper_listed")
    return balanced_join(
        materialize(variants_df), canonical_df, ["account"], "left"
    ).select(
        "account",
        "spelling",
        "n_uses",
        zeroifnull("n_proper_uses").alias("n_proper_uses"),
        (col("proper_listed") & ~col("listed"))
        .eqNullSafe(True)
        .alias("evades_watchlist"),
    )


def account_name_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whitespace and case variants that duplicate an account or bypass alerts."""
    return find_misspelt_accounts(datasets.raw_transactions(spark, data_dir))
