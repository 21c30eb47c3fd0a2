"""Transaction ID gap detection. Source IDs are sequential, so a gap may indicate missing rows."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    col,
    count_if,
    isnotnull,
    lit,
    try_add,
    try_subtract,
    when,
)

from tallyhouse.functions.values import indicator
from tallyhouse.operators.running import with_running_aggregates
from tallyhouse.sources import datasets
from tallyhouse.storage.scratch import materialize


def find_id_gaps(raw_df: DataFrame, changes_df: DataFrame) -> DataFrame:
    """Return each missing ID range between two landed IDs and how many were loaded later."""

    def select_ids(df: DataFrame, is_landed: bool) -> DataFrame:
        return df.select(
            col("transactionID").alias("id"), lit(is_landed).alias("landed")
        )

    all_ids_df = select_ids(raw_df, True).union(select_ids(changes_df, False)).dropna()
    # All IDs form one group. Materialize its key so Spark cannot constant-fold it out of the joins.
    group_key = lit(0).alias("sequence")
    ids_df = materialize(
        all_ids_df.groupBy("id").agg(group_key, bool_or("landed").alias("landed"))
    )
    landed_id = when(col("landed"), col("id"))
    return (
        with_running_aggregates(
            ids_df, ["sequence"], ["id"], maxima={"last_landed": landed_id}
        )
        .withColumn("first_missing", try_add("last_landed", lit(1)))
        .filter(col("first_missing") <= try_subtract("id", indicator(col("landed"))))
        .groupBy("first_missing")
        .agg(
            (F.min(landed_id) - 1).alias("last_missing"),
            count_if(~col("landed")).alias("n_loaded_since"),
        )
        .filter(isnotnull("last_missing"))
    )


def id_sequence_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report transaction ID ranges missing from the landed table, to raise with the supplier."""
    raw_df = datasets.raw_transactions(spark, data_dir)
    return find_id_gaps(raw_df, datasets.transaction_loads(spark, data_dir))
