"""Detection of publishing gaps on the topic, distinguishing idle periods from outages."""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, col, count_if, isnotnull, isnull, when

from tallyhouse.functions.clock import HOUR, floor_time, interval_literal
from tallyhouse.functions.values import total
from tallyhouse.operators.running import with_running_aggregates
from tallyhouse.sources import datasets
from tallyhouse.sources.messages import decode_payloads, event_time
from tallyhouse.sources.topics import DELIVERY_SCHEMA
from tallyhouse.storage.scratch import materialize


def find_outages(
    deliveries: DataFrame, min_gap: timedelta = timedelta(minutes=30)
) -> DataFrame:
    """Find gaps of at least ``min_gap`` between consecutive publish times.

    ``n_held_up`` counts the valid messages whose event time falls strictly inside the gap. It is
    near 0 for an idle period and equals the backlog after an outage.
    """
    messages = decode_payloads(deliveries.select(*DELIVERY_SCHEMA.names).distinct())
    payment_time = when(isnull("reason"), event_time()).alias("payment_time")
    is_publish_time = col("kind") == "publish_time"
    timeline = materialize(
        messages.select("publish_time", payment_time)
        .unpivot([], None, "kind", "time")
        .groupBy("time")
        .agg(
            bool_or(is_publish_time).alias("published"),
            count_if(~is_publish_time).alias("n_paid"),
        )
    ).filter(isnotnull("time"))
    publish_time = when(col("published"), col("time"))
    hour = floor_time("time", HOUR)
    return (
        with_running_aggregates(
            timeline, [], ["time"], maxima={"silent_from": publish_time}, slices=hour
        )
        .groupBy("silent_from")
        .agg(
            F.min(publish_time).alias("silent_until"),
            total(when(~col("published"), col("n_paid"))).alias("n_held_up"),
        )
        .filter(col("silent_until") >= col("silent_from") + interval_literal(min_gap))
    )


def stream_outages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return publishing gaps of at least 30 minutes and the number of payments each delayed."""
    return find_outages(datasets.topic_messages(spark, data_dir).read())
