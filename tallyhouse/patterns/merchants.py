"""Point-of-compromise detection: merchants whose customers are defrauded soon after a purchase."""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, col, count, count_if

from tallyhouse.functions.clock import interval_literal
from tallyhouse.functions.values import is_merchant, is_transfer
from tallyhouse.operators.joins import balanced_join
from tallyhouse.sources import datasets
from tallyhouse.storage.scratch import materialize


def find_compromised_merchants(
    transactions: DataFrame, lookback: timedelta = timedelta(hours=168)
) -> DataFrame:
    """Return merchants that a victim paid at most ``lookback`` before first being defrauded.

    A victim sends a fraudulent transfer and receives none, which excludes mules. ``lift`` is the
    merchant's victim rate divided by the victim rate across all merchants.
    """
    valid_rows = transactions.dropna(subset=["nameOrig", "nameDest", "timestamp"])
    fraud_transfers = valid_rows.filter(is_transfer() & (col("isFraud") == 1))
    fraud_senders = fraud_transfers.groupBy("nameOrig").agg(
        F.min("timestamp").alias("robbed_at")
    )
    mules = fraud_transfers.select(col("nameDest").alias("nameOrig")).distinct()
    victims = materialize(fraud_senders.join(mules, "nameOrig", "anti"))
    purchases = valid_rows.filter(is_merchant("nameDest")).select(
        "nameOrig", "nameDest", "timestamp"
    )
    purchase_time = col("timestamp")
    fraud_time = col("robbed_at")
    is_exposed = (purchase_time < fraud_time) & (
        fraud_time - purchase_time <= interval_literal(lookback)
    )
    merchants = materialize(
        balanced_join(purchases, victims, ["nameOrig"], "left")
        .groupBy("nameDest", "nameOrig")
        .agg(bool_or(is_exposed).alias("exposed"))
        .groupBy(col("nameDest").alias("merchant"))
        .agg(count_if("exposed").alias("n_victims"), count("*").alias("n_customers"))
    )
    baseline_rate = merchants.agg(F.sum("n_victims") / F.sum("n_customers")).scalar()
    lift = col("n_victims") / col("n_customers") / baseline_rate
    return merchants.filter(col("n_victims") > 0).withColumn("lift", lift)


def compromised_merchants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each merchant's customers who were defrauded within a week of a purchase there."""
    return find_compromised_merchants(datasets.raw_transactions(spark, data_dir))
