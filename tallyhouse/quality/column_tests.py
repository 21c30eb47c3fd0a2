"""Declarative column tests, evaluated at table or row level."""

import logging
from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce
from operator import or_
from typing import Literal

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    array_compact,
    col,
    count,
    inline,
    lit,
    size,
    struct,
    when,
)

from tallyhouse.functions.values import total
from tallyhouse.operators.joins import balanced_join
from tallyhouse.plans.staging import to_staging
from tallyhouse.schema import (
    FRAUD,
    LABEL_COLUMNS,
    NOT_FRAUD,
    PAYMENT_TYPES,
    STAGING_COLUMNS,
)
from tallyhouse.sources import datasets
from tallyhouse.storage.scratch import materialize
from tallyhouse.storage.warehouse import Warehouse

RESULTS_TABLE = "staging_tests"
CLEAN_TABLE = "staging_clean"
QUARANTINE_TABLE = "staging_quarantine"

log = logging.getLogger(__name__)


class FailedTestError(RuntimeError):
    """Raised when a test with severity ``error`` fails."""


@dataclass(frozen=True)
class ColumnTest:
    """A data quality check on one column. Only ``not_null`` treats nulls as failures."""

    column: str
    kind: Literal["unique", "not_null", "accepted_values"]
    values: tuple = ()
    severity: Literal["warn", "error"] = "warn"

    def __post_init__(self) -> None:
        if self.kind not in ("unique", "not_null", "accepted_values"):
            raise ValueError(f"unknown kind of test: {self.kind}")
        if self.severity not in ("warn", "error"):
            raise ValueError(f"unknown severity: {self.severity}")

    @property
    def label(self) -> str:
        """The test's name in failure reports."""
        return f"{self.kind}:{self.column}"

    def fails(self) -> Column:
        """Return a predicate for failing rows. ``unique`` tests need ``flag_duplicates`` first."""
        if self.kind == "unique":
            return col(_duplicate_flag_name(self.column))
        if self.kind == "not_null":
            return col(self.column).isNull()
        return ~col(self.column).isin(*self.values)


STAGING_TESTS = (
    ColumnTest("id_transaction", "unique"),
    *[
        ColumnTest(column, "not_null")
        for column in STAGING_COLUMNS
        if column != "amount"
    ],
    ColumnTest("payment_type", "accepted_values", PAYMENT_TYPES),
    *[
        ColumnTest(column, "accepted_values", (FRAUD, NOT_FRAUD))
        for column in LABEL_COLUMNS
    ],
)


def run_tests(df: DataFrame, tests: Sequence[ColumnTest]) -> DataFrame:
    """Return one row per test with its ``failures`` and a ``status`` of PASS, WARN or ERROR.

    ``failures`` counts rows for ``not_null`` and distinct invalid values for the other kinds. Each
    ``unique`` test reads only its own column; all other tests share one scan.
    """
    results = [
        _duplicate_values(df, test).agg(
            array(_test_result_struct(test, count("*"))).alias("outcomes")
        )
        for test in tests
        if test.kind == "unique"
    ]
    if row_tests := [test for test in tests if test.kind != "unique"]:
        results.append(_row_level_test_results(df, row_tests))
    return reduce(DataFrame.union, results).select(inline("outcomes"))


def check_staging(
    staging: DataFrame,
    warehouse: Warehouse,
    tests: Sequence[ColumnTest] = STAGING_TESTS,
) -> DataFrame:
    """Write and return the test results. Warnings are logged; only errors fail the run."""
    results = warehouse.store(RESULTS_TABLE, run_tests(staging, tests))
    failed = {"WARN": [], "ERROR": []}
    for result in results.filter(col("status") != "PASS").collect():
        failed[result.status].append(
            f"{result.test_name}:{result.column_name} ({result.failures})"
        )
    if failed["WARN"]:
        log.warning(
            "staging tests with failures: %s", ", ".join(sorted(failed["WARN"]))
        )
    if failed["ERROR"]:
        raise FailedTestError(", ".join(sorted(failed["ERROR"])))
    return results


def flag_duplicates(df: DataFrame, tests: Sequence[ColumnTest]) -> DataFrame:
    """Add a flag column per ``unique`` test that marks all rows with a duplicated value."""
    flagged = df
    for test in tests:
        if test.kind == "unique":
            duplicates = materialize(_duplicate_values(df, test))
            flags = duplicates.withColumn(_duplicate_flag_name(test.column), lit(True))
            flagged = balanced_join(flagged, flags, [test.column], "left", keys_like=df)
    return flagged


def with_failed_tests(df: DataFrame, tests: Sequence[ColumnTest]) -> DataFrame:
    """Add a ``failed_tests`` array with the sorted labels of the tests that each row fails."""
    sorted_tests = sorted(tests, key=lambda test: test.label)
    failed_labels = array_compact(
        array(*[when(test.fails(), test.label) for test in sorted_tests])
    )
    return flag_duplicates(df, tests).select(
        *df.columns, failed_labels.alias("failed_tests")
    )


def quarantine_staging(
    staging: DataFrame,
    warehouse: Warehouse,
    tests: Sequence[ColumnTest] = STAGING_TESTS,
) -> DataFrame:
    """Split staging into a clean table and a quarantine table, and return the latter."""
    checked = with_failed_tests(staging, tests)
    is_valid = size("failed_tests") == 0
    tables = {
        CLEAN_TABLE: checked.filter(is_valid).drop("failed_tests"),
        QUARANTINE_TABLE: checked.filter(~is_valid),
    }
    return warehouse.store_all(tables)[QUARANTINE_TABLE]


def staging_tests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the sixteen staging tests and report each as PASS or WARN."""
    staging = to_staging(datasets.raw_transactions(spark, data_dir))
    return check_staging(staging, Warehouse.temporary(spark))


def staging_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the staging rows that fail any test, each with its list of failed tests."""
    staging = to_staging(datasets.raw_transactions(spark, data_dir))
    return quarantine_staging(staging, Warehouse.temporary(spark))


def _duplicate_flag_name(column: str) -> str:
    return f"_repeated_{column}"


def _duplicate_values(df: DataFrame, test: ColumnTest) -> DataFrame:
    """Return the values that fail a ``unique`` test."""
    values = df.select(test.column).filter(col(test.column).isNotNull())
    value_counts = values.groupBy(test.column).agg(count("*").alias("_n_rows"))
    return value_counts.filter(col("_n_rows") > 1).select(test.column)


def _row_level_test_results(df: DataFrame, tests: Sequence[ColumnTest]) -> DataFrame:
    """Return the results of row-level tests as an ``outcomes`` array.

    Failing rows are counted with one grouping set per ``accepted_values`` test, plus one shared by
    all null flags.
    """
    violations = []
    results = []
    null_flags = []
    value_grouping_sets = []
    for i, test in enumerate(tests):
        name = f"offence_{i}"
        if test.kind == "not_null":
            violation = test.fails()
            failures = total(when(col(name), col("count")))
            null_flags.append(name)
        else:
            violation = when(test.fails(), col(test.column))
            failures = count(name)
            value_grouping_sets.append([name])
        violations.append(violation.alias(name))
        results.append(_test_result_struct(test, failures))
    failing_rows = df.filter(reduce(or_, [test.fails() for test in tests])).select(
        violations
    )
    counts = failing_rows.groupingSets(
        [*value_grouping_sets, null_flags], *failing_rows.columns
    ).count()
    return counts.agg(array(*results).alias("outcomes"))


def _test_result_struct(test: ColumnTest, failures: Column) -> Column:
    return struct(
        lit(test.column).alias("column_name"),
        lit(test.kind).alias("test_name"),
        failures.alias("failures"),
        when(failures > 0, test.severity.upper()).otherwise("PASS").alias("status"),
    )
