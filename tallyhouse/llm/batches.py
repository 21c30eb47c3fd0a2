"""Apply Python functions to Arrow batches whose byte size is independent of text length."""

from collections.abc import Callable

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import StructType

from tallyhouse.llm.rows import with_fields

_ARROW_BATCH_BYTES_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"
_MAX_BATCH_BYTES = 6 << 20


def limit_arrow_batch_size(spark: SparkSession) -> None:
    """Cap Arrow batches at a few megabytes unless the session already sets a limit."""
    if spark.conf.get(_ARROW_BATCH_BYTES_KEY, None) is None:
        spark.conf.set(_ARROW_BATCH_BYTES_KEY, _MAX_BATCH_BYTES)


def with_computed_columns(
    df: DataFrame, row_fn: Callable[..., tuple], schema: str, *inputs: Column
) -> DataFrame:
    """Apply ``row_fn`` to each row's ``inputs`` and add the result columns in ``schema``."""
    limit_arrow_batch_size(df.sparkSession)
    return_type = StructType.fromDDL(schema)
    arrow_type = to_arrow_type(return_type)

    def compute_batch(*columns: pa.Array) -> pa.Array:
        records = [
            row_fn(*[value.as_py() for value in values]) for values in zip(*columns)
        ]
        return pa.array(records, arrow_type)

    # Mark the UDF nondeterministic so a filter on its output does not evaluate it twice.
    batch_udf = arrow_udf(compute_batch, return_type).asNondeterministic()
    return with_fields(df, batch_udf(*inputs))
