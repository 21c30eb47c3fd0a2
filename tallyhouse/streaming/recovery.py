"""Recovery of dead letters whose payloads are complete but incorrectly encoded or formatted.

Repairs never impute values, and repaired payloads must pass the same strict decoding as any other
message. Truncated payloads and those with invalid numeric values are not recovered.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    coalesce,
    col,
    decode,
    regexp_replace,
    try_parse_json,
    try_validate_utf8,
    try_variant_get,
    when,
)
from pyspark.sql.types import DataType, DoubleType, LongType

from tallyhouse.functions.values import evaluate_once
from tallyhouse.schema import MESSAGE_SCHEMA
from tallyhouse.sources import datasets
from tallyhouse.sources.messages import decode_payloads, valid_messages
from tallyhouse.storage.warehouse import Warehouse
from tallyhouse.streaming.ingest import DEAD_LETTER_SCHEMA, DEAD_LETTER_TABLE, Ingest
from tallyhouse.streaming.runner import AVAILABLE_NOW, Pace
from tallyhouse.streaming.sinks import stream_to_append_table

RECOVERED_TABLE = "recovered_transactions"


def _field_name_pattern(*data_types: DataType) -> str:
    return "|".join(
        field.name for field in MESSAGE_SCHEMA if field.dataType in data_types
    )


# Each rule is (field name pattern, malformed value pattern, replacement).
_REPAIR_RULES = (
    (
        _field_name_pattern(LongType(), DoubleType()),
        r'"(?<number>-?[0-9][0-9.eE+-]*+)"',
        "${number}",
    ),
    (_field_name_pattern(LongType()), r"(?<number>-?[0-9]{1,15}+)\.0++", "${number}"),
    ("isFraud|isFlaggedFraud", "true", "1"),
    ("isFraud|isFlaggedFraud", "false", "0"),
    ("|".join(MESSAGE_SCHEMA.names), "NaN", "null"),
)


def recover_transactions(dead_letters: DataFrame) -> DataFrame:
    """Repair dead letters and return the valid ones, with the original reason as ``fault``.

    Repairs cover Latin-1 text, objects wrapped in a JSON string or single-element array, quoted
    numbers, integers with a trailing ``.0``, boolean flags, and NaN used for null.
    """
    repaired = evaluate_once(
        _repair_values(_unwrap_json(_decode_text(col("payload")))).cast("binary")
    )
    candidates = dead_letters.select(
        "message_id",
        "publish_time",
        col("reason").alias("fault"),
        repaired.alias("payload"),
    )
    return valid_messages(decode_payloads(candidates))


def replay_dead_letters(
    warehouse: Warehouse, trigger: Pace = AVAILABLE_NOW
) -> DataFrame:
    """Append transactions recovered from new dead letters to the recovered table and return it.

    Like the stream table, it has one row per delivery. The dead-letter table is not modified.
    """
    dead_letters = warehouse.append_table(DEAD_LETTER_TABLE, DEAD_LETTER_SCHEMA).stream(
        trigger.batch_size
    )
    return stream_to_append_table(
        recover_transactions(dead_letters), warehouse, RECOVERED_TABLE, trigger
    )


def dead_letter_replay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Consume the topic and return the transactions recovered from its dead letters."""
    warehouse = Warehouse.temporary(spark)
    Ingest(datasets.topic_messages(spark, data_dir), warehouse).run()
    return replay_dead_letters(warehouse)


def _decode_text(payload: Column) -> Column:
    return coalesce(
        try_validate_utf8(payload.cast("string")), decode(payload, "ISO-8859-1")
    )


def _unwrap_json(text: Column) -> Column:
    string_content = try_variant_get(try_parse_json(text), "$", "string")
    array_content = regexp_replace(text, r"(?s)\A\s*+\[(.*)\]\s*+\z", "$1")
    return when(
        text.rlike(r'\A\s*+"(?:[^"\\]++|\\.)*+"\s*+\z'), string_content
    ).otherwise(array_content)


def _repair_values(text: Column) -> Column:
    for field_pattern, value_pattern, replacement in _REPAIR_RULES:
        pattern = rf'(?<key>"(?:{field_pattern})"\s*+:\s*+){value_pattern}(?=\s*+[,}}])'
        text = regexp_replace(text, pattern, "${key}" + replacement)
    return text
