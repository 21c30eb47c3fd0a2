"""Serving layer: a unified view of batch and streaming data, and their reconciliation."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, array_compact, col, count, greatest, lit, when

from tallyhouse.plans.staging import to_staging
from tallyhouse.schema import RAW_FIELDS, STAGING_COLUMNS
from tallyhouse.sources import datasets
from tallyhouse.sources.messages import decode_payloads, message_transactions
from tallyhouse.streaming.tables import latest_versions, published_versions


def current_view(raw: DataFrame, deliveries: DataFrame) -> DataFrame:
    """Return all batch staging rows, plus the latest version of each stream-only transaction."""
    stream_latest = latest_versions(published_versions(deliveries))
    batch_staged = to_staging(raw, lit("batch").alias("origin"))
    existing_ids = batch_staged.select("id_transaction").distinct()
    stream_only = stream_latest.join(existing_ids, "id_transaction", "anti")
    return batch_staged.union(stream_only.select(*STAGING_COLUMNS, lit("stream")))


def reconcile(raw: DataFrame, deliveries: DataFrame) -> DataFrame:
    """Classify each transaction id as ``batch_only``, ``stream_only``, ``match`` or ``differs``.

    For ``differs``, ``differing_fields`` lists the fields whose values vary across the id's rows.
    """
    payloads = deliveries.select("message_id", "payload").distinct()
    messages = message_transactions(decode_payloads(payloads))
    fields = [name for name in RAW_FIELDS if name != "transactionID"]
    n_rows = count("*")
    n_stream = count("message_id")
    mismatch_flags = [
        ((F.min(name) != F.max(name)) | ~count(name).isin(lit(0), n_rows)).alias(name)
        for name in fields
    ]
    stats_by_id = (
        raw.unionByName(messages, allowMissingColumns=True)
        .filter(col("transactionID").isNotNull())
        .groupBy("transactionID")
        .agg(
            (n_rows - n_stream).alias("n_batch"),
            n_stream.alias("n_stream"),
            *mismatch_flags
        )
    )
    in_both = (col("n_batch") > 0) & (col("n_stream") > 0)
    mismatches = array_compact(
        array(*[when(in_both & col(name), name) for name in fields])
    )
    status = (
        when(col("n_stream") == 0, "batch_only")
        .when(col("n_batch") == 0, "stream_only")
        .when(greatest(*fields), "differs")
        .otherwise("match")
    )
    result_columns = [status.alias("status"), mismatches.alias("differing_fields")]
    return stats_by_id.select("transactionID", "n_batch", "n_stream", *result_columns)


def batch_stream_view(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all batch transactions, plus those found only in the stream."""
    deliveries = datasets.topic_messages(spark, data_dir).read()
    return current_view(datasets.raw_transactions(spark, data_dir), deliveries)


def batch_stream_reconcile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile the batch table with the stream, flagging missing and mismatched transactions."""
    deliveries = datasets.topic_messages(spark, data_dir).read()
    return reconcile(datasets.raw_transactions(spark, data_dir), deliveries)
