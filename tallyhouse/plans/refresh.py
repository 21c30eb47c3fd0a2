"""End-to-end batch job: load exports, build and test staging, then the star schema and marts."""

from collections.abc import Callable, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import count, expr, lit

from tallyhouse.functions.values import total
from tallyhouse.plans.landing import RAW_TABLE, land_exports
from tallyhouse.plans.models import LAYERS, MODELS, Model, build_catalogue
from tallyhouse.plans.nested import NESTED_MARTS
from tallyhouse.plans.partitioned import PARTITIONED_MARTS
from tallyhouse.plans.staging import STAGING_VIEW, to_staging, create_staging_view
from tallyhouse.plans.star import FACT_TABLE, write_star_schema
from tallyhouse.quality.column_tests import check_staging
from tallyhouse.session import run_concurrently
from tallyhouse.sources import datasets
from tallyhouse.sources.exports import Exports
from tallyhouse.storage.warehouse import Warehouse

CATALOGUE_TABLE = "catalogue"


def refresh(
    exports: Exports | None,
    warehouse: Warehouse,
    layers: Sequence[str] = LAYERS,
    strict: bool = False,
) -> DataFrame:
    """Rebuild the selected layers in order, write the catalogue and return per-model statistics.

    Each layer reads the previous layer's stored output, so any layer can run independently; only
    ``source`` needs ``exports``. Every model is fully overwritten, so an interrupted job is safe
    to rerun. The dimensions and all tables that reference their keys are published together.
    """
    if unknown := sorted(set(layers) - set(LAYERS)):
        raise ValueError(f"unknown layers {unknown}; choose from {LAYERS}")
    if "source" in layers:
        if exports is None:
            raise ValueError("the source layer needs export files")
        land_exports(exports, warehouse, strict)
    if "staging" in layers:
        check_staging(create_staging_view(warehouse), warehouse)
    with warehouse.release() as draft:
        if "warehouse" in layers:
            write_star_schema(to_staging(draft.read(RAW_TABLE)), draft)
        if "datamart" in layers:
            write_marts(draft.read(FACT_TABLE), draft)
    model_dfs = _read_models(warehouse)
    warehouse.store(CATALOGUE_TABLE, build_catalogue(warehouse.spark, model_dfs))
    return reduce(
        DataFrame.union,
        [compute_model_stats(model, df) for model, df in model_dfs.items()],
    )


def write_marts(fact: DataFrame, warehouse: Warehouse) -> None:
    """Overwrite all five marts concurrently."""
    marts = (*PARTITIONED_MARTS, *NESTED_MARTS)
    run_concurrently(warehouse.spark, lambda mart: mart.store(fact, warehouse), marts)


def compute_model_stats(
    model: Model, df: DataFrame, sum_fn: Callable[[str], Column] = total
) -> DataFrame:
    """Return one row with a model's row count and, if applicable, detail count and total amount."""
    n_details = total(expr(model.details)) if model.details else lit(None)
    total_amount = sum_fn("amount") if "amount" in df.columns else lit(None)
    return df.agg(
        lit(model.name).alias("model"),
        lit(model.layer).alias("layer"),
        count("*").alias("n_rows"),
        n_details.cast("long").alias("n_details"),
        total_amount.cast("double").alias("total_amount"),
    )


def batch_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the full batch job and return statistics for each of its twelve models."""
    return refresh(datasets.csv_lines(spark, data_dir), Warehouse.temporary(spark))


def _read_models(warehouse: Warehouse) -> dict[Model, DataFrame]:
    model_dfs = {}
    for model in MODELS:
        if model.name == STAGING_VIEW:
            model_dfs[model] = to_staging(warehouse.read(RAW_TABLE))
        elif warehouse.table(model.name).exists():
            model_dfs[model] = warehouse.read(model.name)
    return model_dfs
