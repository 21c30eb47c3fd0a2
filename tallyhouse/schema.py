"""Transaction schemas and payments domain constants."""

from pyspark.sql.types import (
    DoubleType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

# The 13 transaction fields, in export file column order.
RAW_SCHEMA = StructType(
    [
        StructField("transactionID", LongType()),
        StructField("step", LongType()),
        StructField("type", StringType()),
        StructField("amount", DoubleType()),
        StructField("nameOrig", StringType()),
        StructField("oldbalanceOrg", DoubleType()),
        StructField("newbalanceOrig", DoubleType()),
        StructField("nameDest", StringType()),
        StructField("oldbalanceDest", DoubleType()),
        StructField("newbalanceDest", DoubleType()),
        StructField("isFraud", LongType()),
        StructField("isFlaggedFraud", LongType()),
        StructField("timestamp", TimestampNTZType()),
    ]
)
RAW_FIELDS = tuple(RAW_SCHEMA.names)

# Messages and the stream table store the timestamp as an unvalidated string.
MESSAGE_SCHEMA = StructType(
    [*RAW_SCHEMA.fields[:-1], StructField("timestamp", StringType())]
)

# Maps each staging column, in order, to its raw source field.
STAGING_SOURCES = {
    "id_transaction": "transactionID",
    "step": "step",
    "date_transaction": "timestamp",
    "payment_type": "type",
    "amount": "amount",
    "name_sender": "nameOrig",
    "old_balance_sender": "oldbalanceOrg",
    "new_balance_sender": "newbalanceOrig",
    "name_recipient": "nameDest",
    "old_balance_recipient": "oldbalanceDest",
    "new_balance_recipient": "newbalanceDest",
    "is_fraud": "isFraud",
    "is_flagged_fraud": "isFlaggedFraud",
}
STAGING_COLUMNS = tuple(STAGING_SOURCES)
LABEL_COLUMNS = ("is_fraud", "is_flagged_fraud")

# The labels for flag codes 0 and 1.
NOT_FRAUD = "Not Fraud"
FRAUD = "Fraud"

# The accepted payment types.
PAYMENT_TYPES = ("CASH_IN", "CASH_OUT", "DEBIT", "PAYMENT", "TRANSFER")

# The source system is meant to flag single transfers above this amount.
TRANSFER_LIMIT = 200_000

# A step is one hour; the source numbers the hours of a month from 1.
STEPS_PER_DAY = 24
STEPS_PER_WEEK = 168
LAST_STEP = 744

# Equality tolerance for monetary amounts, which have two decimal places.
HALF_CENT = 0.005
