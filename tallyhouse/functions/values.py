"""Expressions for amounts, flags and account names."""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count_if,
    explode,
    expr,
    lit,
    transform,
    when,
)

from tallyhouse.schema import FRAUD, NOT_FRAUD, TRANSFER_LIMIT


def as_column(value: Column | str) -> Column:
    """Convert a column name to a Column, or return a Column unchanged."""
    return col(value) if isinstance(value, str) else value


def is_finite(value: Column | str) -> Column:
    """True unless the value is null, NaN or infinite; never null."""
    # Spark orders NaN above infinity, so one comparison rules out both.
    return coalesce(F.abs(value) < float("inf"), lit(False))


def is_positive(value: Column | str) -> Column:
    """True for a finite positive value; null for null. Supports Parquet predicate pushdown."""
    return (as_column(value) > 0) & (as_column(value) < float("inf"))


def positive_or_null(value: Column | str) -> Column:
    """Return the value if it is finite and positive, otherwise null."""
    return when(is_positive(value), as_column(value))


def indicator(condition: Column) -> Column:
    """Return 1 where the condition is true and 0 where it is false or null."""
    return when(condition, 1).otherwise(0).cast("long")


def total(value: Column | str) -> Column:
    """Sum the non-null values, returning 0 if there are none."""
    return coalesce(F.sum(value), lit(0))


def finite_total(value: Column | str) -> Column:
    """Sum the finite values, returning 0 if there are none."""
    return total(when(is_finite(value), as_column(value)))


def flag_label(flag_col: str) -> Column:
    """Map a 0/1 fraud flag to its label, and any other code to null."""
    return expr(flag_label_sql(flag_col))


def flag_label_sql(flag_col: str) -> str:
    """Return ``flag_label`` as a SQL expression, for use in a view."""
    return f"CASE `{flag_col}` WHEN 0 THEN '{NOT_FRAUD}' WHEN 1 THEN '{FRAUD}' END"


def is_merchant(account_name: Column | str) -> Column:
    """True for merchant accounts, which have no balance data in the source; never null."""
    return coalesce(as_column(account_name).startswith("M"), lit(False))


def fraud_count() -> Column:
    """Count the raw transactions labelled as fraud."""
    return count_if(col("isFraud") == 1)


def is_transfer() -> Column:
    """True for raw transactions that are transfers."""
    return col("type") == "TRANSFER"


def is_cash_out() -> Column:
    """True for raw transactions that are cash-outs."""
    return col("type") == "CASH_OUT"


def is_over_limit() -> Column:
    """True for raw transfers over ``TRANSFER_LIMIT``, which the source should flag; never null."""
    exceeds_limit = is_finite("amount") & (col("amount") > TRANSFER_LIMIT)
    return coalesce(is_transfer() & exceeds_limit, lit(False))


def evaluate_once(value: Column) -> Column:
    """Evaluate the expression once per row, regardless of how often it is referenced downstream.

    Catalyst inlines a projected expression into every filter that it pushes below the projection,
    which would parse a line or message once per field. A generator acts as an optimization barrier.
    """
    return explode(array(value))


def given(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return ``func(value)``, evaluating ``value`` only once even inside a conditional branch."""
    return transform(array(value), func)[0]
