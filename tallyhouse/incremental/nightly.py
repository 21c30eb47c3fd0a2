"""Nightly pipeline that applies each load to all twelve models and publishes them together."""

from collections.abc import Callable
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from tallyhouse.functions.values import finite_total
from tallyhouse.incremental.loads import (
    IncrementalModel,
    Load,
    IncrementalTable,
    replay_loads,
)
from tallyhouse.incremental.star import (
    CurrentFact,
    CurrentNestedMart,
    IncrementalPartitionedMart,
    IncrementalDimension,
)
from tallyhouse.incremental.transactions import CurrentTransactions
from tallyhouse.plans.landing import RAW_TABLE
from tallyhouse.plans.models import MODELS
from tallyhouse.plans.nested import NESTED_MARTS
from tallyhouse.plans.partitioned import PARTITIONED_MARTS
from tallyhouse.plans.refresh import compute_model_stats
from tallyhouse.plans.staging import STAGING_VIEW, to_staging
from tallyhouse.plans.star import DIMENSIONS, FACT_TABLE
from tallyhouse.quality.column_tests import RESULTS_TABLE, STAGING_TESTS, run_tests
from tallyhouse.session import run_concurrently
from tallyhouse.storage.layouts import Layout
from tallyhouse.storage.warehouse import Warehouse

TESTS_TABLE = "nightly_tests"
METRICS_TABLE = "nightly_figures"

_RUN_LAYOUT = Layout("p_run", "run_no")


@dataclass(frozen=True)
class NightlyWarehouse:
    """Updates all models incrementally. An interrupted run resumes with its unfinished tables."""

    warehouse: Warehouse

    def start(self, raw: DataFrame) -> None:
        """Run the initial build (run 0) of all models from the raw table."""
        if self._figures().is_started():
            self.warehouse.register_all()
        else:
            self._run(None, lambda model: model.start(raw))

    def apply(self, load: Load) -> None:
        """Apply a load to all models as the next run. Skip it if already applied."""
        if self._figures().lacks(load):
            self._run(load, lambda model: model.apply(load))

    def read(self) -> DataFrame:
        """Return the size metrics published for each model and run."""
        return self._figures().read()

    def _figures(self) -> IncrementalTable:
        return IncrementalTable(self.warehouse, METRICS_TABLE)

    def _run(
        self, load: Load | None, update_model: Callable[[IncrementalModel], None]
    ) -> None:
        run_no = self._figures().n_loads() + 1 if load else 0
        with self.warehouse.release(
            f"nightly-{load.load_date if load else 'start'}"
        ) as draft:
            dimensions = {
                dim.table: IncrementalDimension(draft, dim) for dim in DIMENSIONS
            }
            marts = {
                mart.table: IncrementalPartitionedMart(draft, mart)
                for mart in PARTITIONED_MARTS
            }
            marts |= {
                mart.table: CurrentNestedMart(draft, mart) for mart in NESTED_MARTS
            }
            transaction_models = {
                RAW_TABLE: CurrentTransactions(draft),
                FACT_TABLE: CurrentFact(draft, marts.values()),
            }
            for model_group in (dimensions, transaction_models):
                run_concurrently(draft.spark, update_model, model_group.values())
            model_dfs = {
                name: model.read()
                for name, model in (dimensions | transaction_models | marts).items()
            }
            model_dfs[STAGING_VIEW] = to_staging(model_dfs[RAW_TABLE])
            test_results = run_tests(model_dfs[STAGING_VIEW], STAGING_TESTS)
            model_dfs[RESULTS_TABLE] = _record(
                IncrementalTable(draft, TESTS_TABLE), test_results, run_no, load
            )
            model_stats = [
                compute_model_stats(model, model_dfs[model.name], finite_total)
                for model in MODELS
            ]
            metrics = reduce(DataFrame.union, model_stats).drop("layer")
            _record(IncrementalTable(draft, METRICS_TABLE), metrics, run_no, load)


def nightly_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply each nightly load to all twelve models and return their size metrics per run."""
    return replay_loads(spark, data_dir, NightlyWarehouse)


def _record(
    table: IncrementalTable, df: DataFrame, run_no: int, load: Load | None
) -> DataFrame:
    """Write a run's rows to a run history table and return the stored rows for that run."""
    load_date = lit(load and load.load_date).cast("date").alias("load_date")
    run_df = df.select(lit(run_no).cast("long").alias("run_no"), load_date, "*")
    if not table.is_started():
        table.start(run_df, _RUN_LAYOUT)
    elif load and table.lacks(load):
        table.replace(load, run_df, [str(run_no)])
    return table.read([str(run_no)])
