"""Data catalogue for the batch job: models, lineage and column descriptions."""

from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.plans.landing import RAW_TABLE
from tallyhouse.plans.nested import NESTED_MARTS
from tallyhouse.plans.partitioned import BY_DAY, BY_HOUR_AND_LABEL, BY_HOUR_AND_TYPE
from tallyhouse.plans.staging import STAGING_VIEW
from tallyhouse.plans.star import DIMENSIONS, FACT_TABLE
from tallyhouse.quality.column_tests import RESULTS_TABLE
from tallyhouse.schema import STAGING_SOURCES
from tallyhouse.session import create_small_dataframe

LAYERS = ("source", "staging", "warehouse", "datamart")


@dataclass(frozen=True)
class Model:
    """A table or view built by the job. ``details`` is the SQL for each row's detail count."""

    name: str
    layer: str
    upstream: tuple[str, ...]
    description: str
    details: str | None = None


MODELS = (
    Model(RAW_TABLE, "source", (), "One typed row per valid line of the export files."),
    Model(
        STAGING_VIEW,
        "staging",
        (RAW_TABLE,),
        "The raw rows, renamed and with flags as labels.",
    ),
    Model(
        RESULTS_TABLE,
        "staging",
        (STAGING_VIEW,),
        "One row per declared test.",
        "failures",
    ),
    *[
        Model(
            dimension.table,
            "warehouse",
            (STAGING_VIEW,),
            f"Each distinct {dimension.text}.",
        )
        for dimension in DIMENSIONS
    ],
    Model(
        FACT_TABLE,
        "warehouse",
        (STAGING_VIEW, *[dimension.table for dimension in DIMENSIONS]),
        "The staging rows that have a type, a sender and a recipient, with their keys.",
    ),
    *[
        Model(
            mart.table,
            "datamart",
            (FACT_TABLE,),
            f"The fraudulent or flagged cases of each {mart.owner.text}, as parallel arrays.",
            "size(is_fraud)",
        )
        for mart in NESTED_MARTS
    ],
    Model(BY_DAY.table, "datamart", (FACT_TABLE,), "The fact by day."),
    Model(
        BY_HOUR_AND_LABEL.table,
        "datamart",
        (FACT_TABLE,),
        "The fact by hour and fraud label.",
    ),
    Model(
        BY_HOUR_AND_TYPE.table,
        "datamart",
        (FACT_TABLE,),
        "The fact by hour and payment type.",
    ),
)

_COLUMN_DESCRIPTIONS = {
    "id_transaction": "The source's number for the transaction; not always unique.",
    "step": "The hour of the month, counted from 1.",
    "date_transaction": "When it happened, without a time zone.",
    "payment_type": "The kind of payment, as the source spelt it.",
    "amount": "The money moved.",
    "name_sender": "The account that started it.",
    "old_balance_sender": "What the sender held before.",
    "new_balance_sender": "What the sender held after.",
    "name_recipient": "The other account; merchants start with M.",
    "old_balance_recipient": "What the recipient held before; unknown for merchants.",
    "new_balance_recipient": "What the recipient held after; unknown for merchants.",
    "is_fraud": "Whether it is known to be fraud.",
    "is_flagged_fraud": "Whether the source flagged it as a transfer above the limit.",
    **{
        dimension.key: f"The surrogate key of {dimension.table}."
        for dimension in DIMENSIONS
    },
    "p_day": "The partition: the date of the transaction.",
    "p_hour": "The partition: the full hour of the transaction.",
    "column_name": "The tested staging column.",
    "test_name": "The kind of test.",
    "failures": "Null rows, or distinct offending values.",
    "status": "PASS, or the severity of a test with failures.",
}
_RAW_COLUMN_DESCRIPTIONS = {
    field: _COLUMN_DESCRIPTIONS[name] for name, field in STAGING_SOURCES.items()
}

_CATALOGUE_SCHEMA = (
    "model string, layer string, description string, upstream array<string>, "
    "columns array<struct<name: string, type: string, description: string>>"
)


def build_catalogue(
    spark: SparkSession, model_dfs: Mapping[Model, DataFrame]
) -> DataFrame:
    """Return one row per model with its upstream dependencies and stored schema."""
    descriptions = _COLUMN_DESCRIPTIONS | _RAW_COLUMN_DESCRIPTIONS
    entries = []
    for model, df in model_dfs.items():
        columns = [
            (name, data_type, descriptions.get(name)) for name, data_type in df.dtypes
        ]
        entries.append(
            (model.name, model.layer, model.description, model.upstream, columns)
        )
    return create_small_dataframe(spark, entries, _CATALOGUE_SCHEMA)
