"""SCD Type 2 history of each transaction's fraud label, for point-in-time queries."""

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, equal_null, isnotnull, isnull, lit, zeroifnull

from tallyhouse.incremental.loads import (
    Load,
    IncrementalTable,
    build_id_range_layout,
    replay_loads,
)
from tallyhouse.operators.joins import balanced_join
from tallyhouse.storage.scratch import materialize
from tallyhouse.storage.warehouse import Warehouse

HISTORY_TABLE = "fraud_label_history"

_ID_COLUMN = "transactionID"


class LabelHistory:
    """One row per id and label version, valid from one load date until the label changes.

    ``valid_from`` is null for labels from the raw table; ``valid_to`` is null for current labels.
    """

    def __init__(self, warehouse: Warehouse):
        self._table = IncrementalTable(warehouse, HISTORY_TABLE)

    def start(self, raw: DataFrame) -> None:
        """Create the first version for each raw id, using the highest code if its rows conflict."""
        if not self._table.is_started():
            labels_df = (
                raw.filter(isnotnull(_ID_COLUMN))
                .groupBy(_ID_COLUMN)
                .agg(F.max("isFraud").alias("label"))
            )
            self._table.start(
                _open_label_versions(labels_df, lit(1), None),
                build_id_range_layout(raw, _ID_COLUMN),
            )

    def apply(self, load: Load) -> None:
        """Close the current version and open a new one for each id whose label changed."""
        if not self._table.lacks(load):
            return
        incoming_df = load.winners.select(_ID_COLUMN, col("isFraud").alias("label"))
        partitions = self._table.layout.partitions_of(incoming_df)
        current_df = self._table.read(partitions).filter("is_current")
        has_version = col("version_no").isNotNull()
        joined_df = balanced_join(incoming_df, current_df, [_ID_COLUMN], "left")
        changed_df = materialize(
            joined_df.filter(~(has_version & equal_null("label", "isFraud")))
        )
        expiry_cols = {"valid_to": lit(load.load_date), "is_current": lit(False)}
        closed_df = (
            changed_df.filter(has_version).withColumns(expiry_cols).drop("label")
        )
        opened_df = _open_label_versions(
            changed_df, zeroifnull("version_no") + 1, load.load_date
        )
        versions_df = opened_df.unionByName(closed_df)
        self._table.merge(
            load, closed_df.select(_ID_COLUMN, "version_no"), versions_df, partitions
        )

    def read(self) -> DataFrame:
        """Return all label versions."""
        return self._table.read()


def get_labels_as_of(history_df: DataFrame, as_of_date: date) -> DataFrame:
    """Return each transaction's label after all loads up to and including ``as_of_date``."""
    has_started = isnull("valid_from") | (col("valid_from") <= as_of_date)
    not_expired = isnull("valid_to") | (col("valid_to") > as_of_date)
    return history_df.filter(has_started & not_expired).select(_ID_COLUMN, "isFraud")


def fraud_label_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every version of each transaction's fraud label across the nightly loads."""
    return replay_loads(spark, data_dir, LabelHistory)


def _open_label_versions(
    labels_df: DataFrame, version_no: Column, valid_from: date | None
) -> DataFrame:
    return labels_df.select(
        _ID_COLUMN,
        version_no.cast("long").alias("version_no"),
        col("label").alias("isFraud"),
        lit(valid_from).cast("date").alias("valid_from"),
        lit(None).cast("date").alias("valid_to"),
        lit(True).alias("is_current"),
    )
