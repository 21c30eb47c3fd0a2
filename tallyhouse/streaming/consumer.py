"""Source streams for streaming tables, emitting each valid message of a topic exactly once."""

from functools import reduce
from operator import or_

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from tallyhouse.functions.values import evaluate_once
from tallyhouse.sources.messages import (
    decode_payloads,
    event_time,
    may_hold,
    valid_messages,
)
from tallyhouse.sources.topics import Topic
from tallyhouse.streaming.runner import Pace


def read_message_stream(topic: Topic, trigger: Pace, *payment_types: str) -> DataFrame:
    """Stream valid, deduplicated messages: ``message_id``, ``publish_time`` and the 13 fields.

    Decoding runs after the shuffle by message ID, so it is evenly distributed for any topic.
    If ``payment_types`` are given, most other messages are filtered out before that shuffle.
    """
    deliveries = topic.subscribe(trigger.batch_size)
    if payment_types:
        deliveries = deliveries.filter(reduce(or_, map(may_hold, payment_types)))
    messages = valid_messages(decode_payloads(topic.without_redeliveries(deliveries)))
    return (
        messages.filter(col("type").isin(*payment_types)) if payment_types else messages
    )


def read_transaction_stream(
    topic: Topic, trigger: Pace, *payment_types: str
) -> DataFrame:
    """Read the message stream with ``timestamp`` set to each message's event time."""
    return read_message_stream(topic, trigger, *payment_types).withColumn(
        "timestamp", evaluate_once(event_time())
    )
