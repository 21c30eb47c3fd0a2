"""Edge list construction for the account transfer graph."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from tallyhouse.functions.values import is_transfer


def build_transfer_edges(transactions: DataFrame) -> DataFrame:
    """Return one edge per transfer between distinct, non-null accounts. ``fraud`` is never null."""
    return transactions.filter(
        is_transfer() & (col("nameOrig") != col("nameDest"))
    ).select(
        col("nameOrig").alias("src"),
        col("nameDest").alias("dst"),
        "amount",
        col("isFraud").eqNullSafe(1).alias("fraud"),
        col("timestamp").alias("time"),
    )
