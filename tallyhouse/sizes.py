"""DataFrame size estimates from plan statistics. These affect execution strategy, never results."""

from pyspark.sql import DataFrame

# Approximate upper bound on the ratio of shuffle size to Parquet size.
_SHUFFLE_EXPANSION_FACTOR = 8


def fits_broadcast(frame: DataFrame) -> bool:
    """Whether the frame's estimated size is within ``spark.sql.autoBroadcastJoinThreshold``."""
    threshold = _get_conf_bytes(frame, "spark.sql.autoBroadcastJoinThreshold")
    return _plan_size_bytes(_optimized_plan(frame)) <= threshold


def estimate_input_bytes(frame: DataFrame) -> int:
    """Estimate the total size of the DataFrame's inputs in bytes."""
    leaves = _optimized_plan(frame).collectLeaves()
    return sum(_plan_size_bytes(leaves.apply(i)) for i in range(leaves.size()))


def estimate_shuffle_partitions(frame: DataFrame) -> float:
    """Estimate how many shuffle partitions of the advisory size the inputs would fill."""
    partition_bytes = _get_conf_bytes(
        frame, "spark.sql.adaptive.advisoryPartitionSizeInBytes"
    )
    return estimate_input_bytes(frame) * _SHUFFLE_EXPANSION_FACTOR / partition_bytes


def _optimized_plan(frame: DataFrame):
    return frame._jdf.queryExecution().optimizedPlan()


def _plan_size_bytes(plan) -> int:
    return int(plan.stats().sizeInBytes())


def _get_conf_bytes(frame: DataFrame, key: str) -> int:
    spark = frame.sparkSession
    conf_value = spark.conf.get(key)
    if conf_value.startswith("-"):
        return -1
    return spark._jvm.org.apache.spark.network.util.JavaUtils.byteStringAsBytes(
        conf_value
    )
