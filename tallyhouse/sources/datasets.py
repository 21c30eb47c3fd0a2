"""Source datasets: four Parquet tables in a single data directory."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import DateType, LongType, StructField, StructType

from tallyhouse.schema import RAW_SCHEMA
from tallyhouse.sources.exports import Exports
from tallyhouse.sources.topics import FolderTopic

LOAD_SCHEMA = StructType(
    [
        StructField("change_id", LongType()),
        StructField("load_date", DateType()),
        *RAW_SCHEMA,
    ]
)


def raw_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the raw batch transactions table."""
    return spark.read.schema(RAW_SCHEMA).parquet(f"{data_dir}/raw_transactions.parquet")


def transaction_loads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the incremental nightly loads of new, late-arriving and corrected transactions."""
    return spark.read.schema(LOAD_SCHEMA).parquet(
        f"{data_dir}/transaction_loads.parquet"
    )


def csv_lines(spark: SparkSession, data_dir: str) -> Exports:
    """Return the CSV exports, archived as one row per line."""
    return Exports(spark, f"{data_dir}/csv_lines.parquet")


def topic_messages(spark: SparkSession, data_dir: str) -> FolderTopic:
    """Return the messages delivered by the payments topic subscription."""
    return FolderTopic(spark, f"{data_dir}/topic_messages.parquet")
