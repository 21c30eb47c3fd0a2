"""Running and rolling aggregates for groups of any size.

A window partitioned by account sorts the largest account in a single task. These operators split
each group into range buckets, aggregate within the buckets in parallel, and carry forward only one
summary row per bucket to the later buckets.
"""

from collections.abc import Mapping, Sequence
from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    collect_set,
    explode,
    get,
    greatest,
    isnotnull,
    lit,
    pmod,
    size,
    sort_array,
    struct,
    when,
    xxhash64,
    zeroifnull,
)

from tallyhouse.functions.clock import MICROSECOND, microseconds_since
from tallyhouse.functions.values import as_column
from tallyhouse.session import get_shuffle_partitions

_SAMPLES_PER_BUCKET = 32
_BUCKETS_PER_TASK = 4
_MAX_BUCKETS = 1 << 15

Measures = Mapping[str, Column | str]


def with_running_aggregates(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    sums: Measures | None = None,
    maxima: Measures | None = None,
    slices: Column | None = None,
    slices_like: DataFrame | None = None,
) -> DataFrame:
    """Add running sums and maxima over the strictly preceding rows of each group.

    Keys must not be null, and rows must be unique on ``keys`` and ``order``. With no preceding rows,
    a sum is 0 and a maximum is null. The maximum of a struct that starts with the order columns
    gives the previous row. ``slices`` is an optional bucket expression, such as the day, that must
    be non-decreasing in ``order``. Without it, evenly sized buckets are derived from a sample of
    ``df``, or of the cheaper ``slices_like``.
    """
    sums, maxima = sums or {}, maxima or {}
    measures = {name: (F.sum, value) for name, value in sums.items()}
    measures |= {name: (F.max, value) for name, value in maxima.items()}
    if slices is None:
        bucketed = _with_range_buckets(
            df, keys, order, df if slices_like is None else slices_like
        )
    else:
        bucketed = df.withColumns({"_slice": slices, "_is_cut": lit(True)})

    def preceding_window(
        partition_cols: Sequence[str], order_cols: Sequence[str]
    ) -> Window:
        window = Window.partitionBy(*partition_cols).orderBy(*order_cols)
        return window.rowsBetween(Window.unboundedPreceding, -1)

    summaries = (
        bucketed.filter("_is_cut")
        .groupBy(*keys, "_slice")
        .agg(
            *[
                aggregate(value).alias(name)
                for name, (aggregate, value) in measures.items()
            ]
        )
    )
    prefix_aggregates = summaries.select(
        *keys,
        "_slice",
        *[
            aggregate(name)
            .over(preceding_window(keys, ["_slice"]))
            .alias(f"_before_{name}")
            for name, (aggregate, _) in measures.items()
        ],
    )
    results = []
    for name, (aggregate, value) in measures.items():
        in_bucket = aggregate(value).over(preceding_window([*keys, "_slice"], order))
        prefix_col = f"_before_{name}"
        if name in sums:
            results.append((zeroifnull(in_bucket) + zeroifnull(prefix_col)).alias(name))
        else:
            results.append(greatest(in_bucket, prefix_col).alias(name))
    return bucketed.join(prefix_aggregates, [*keys, "_slice"], "left").select(
        *df.columns, *results
    )


def with_rolling_sums(
    df: DataFrame,
    keys: Sequence[str],
    time_col: str,
    span: timedelta,
    sums: Measures,
    shorter_counts: Mapping[str, tuple[str, timedelta]] | None = None,
) -> DataFrame:
    """Add per-group rolling sums over the preceding ``span``, excluding the current row.

    ``df`` must have one row per group and timestamp, which bounds a group's window partition by the
    number of distinct timestamps in two spans. ``shorter_counts`` adds sums of integer columns over
    shorter spans.

    Time is split into buckets of length ``span``. Each window is then two running sums: a prefix of
    the current bucket and a suffix of the previous one. This takes linear time, whereas a sliding
    frame is quadratic, and avoids the floating-point error of subtracting large amounts.
    """
    span_micros = span // MICROSECOND
    is_carryover = col("_carried")
    bucket_start = col("_tick") - pmod("_tick", lit(span_micros))
    bucketed = (
        df.withColumn("_tick", microseconds_since(time_col))
        .withColumn("_carried", explode(lit([False, True])))
        .withColumn(
            "_tile",
            when(is_carryover, bucket_start + span_micros).otherwise(bucket_start),
        )
    )
    bucket_window = Window.partitionBy(*keys, "_tile")

    def sum_older_than(value: Column | str, age_micros: int) -> Column:
        frame = bucket_window.orderBy("_tick").rangeBetween(
            Window.unboundedPreceding, -age_micros - 1
        )
        return zeroifnull(F.sum(value).over(frame))

    suffix_window = bucket_window.orderBy(pmod("_tick", lit(span_micros)).desc())
    results = []
    for name, value in sums.items():
        current_bucket_sum = sum_older_than(when(~is_carryover, as_column(value)), 0)
        previous_bucket_sum = F.sum(when(is_carryover, as_column(value))).over(
            suffix_window
        )
        results.append(
            (current_bucket_sum + zeroifnull(previous_bucket_sum)).alias(name)
        )
    for name, (count, lookback) in (shorter_counts or {}).items():
        if lookback > span:
            raise ValueError(f"{name} looks back further than the span of {span}")
        results.append(
            (
                sum_older_than(count, 0)
                - sum_older_than(count, lookback // MICROSECOND)
            ).alias(name)
        )
    return (
        bucketed.select(*df.columns, is_carryover, *results)
        .filter(~is_carryover)
        .drop("_carried")
    )


def _with_range_buckets(
    df: DataFrame, keys: Sequence[str], order: Sequence[str], model: DataFrame
) -> DataFrame:
    """Add the bucket index ``_slice``, and ``_is_cut`` to flag groups with multiple buckets."""
    n_buckets = min(
        get_shuffle_partitions(df.sparkSession) * _BUCKETS_PER_TASK, _MAX_BUCKETS
    )
    sample_modulus = model.count() // (n_buckets * _SAMPLES_PER_BUCKET) + 1
    group_hash = xxhash64(lit(0), *keys).alias("_group")
    sort_key = struct(*order)
    # Hash-based sampling is deterministic across plan evaluations and selects at most about
    # n_buckets * _SAMPLES_PER_BUCKET distinct rows, regardless of input size.
    sample = sort_array(collect_set(sort_key))
    bounds = (
        model.filter(pmod(xxhash64(*keys, *order), lit(sample_modulus)) == 0)
        .groupBy(group_hash)
        .agg(
            F.filter(sample, lambda _, i: (i + 1) % _SAMPLES_PER_BUCKET == 0).alias(
                "_bounds"
            )
        )
        .filter(size("_bounds") > 0)
    )
    bucketed = df.select("*", group_hash, lit(0).alias("_slice"))
    bucketed = bucketed.join(broadcast(bounds), "_group", "left")
    # Binary search over the bounds, unrolled so that it stays in generated code.
    for bit in reversed(range(n_buckets.bit_length())):
        candidate = col("_slice") + (1 << bit)
        meets_bound = get("_bounds", candidate - 1) <= sort_key
        bucketed = bucketed.withColumn(
            "_slice", when(meets_bound, candidate).otherwise(col("_slice"))
        )
    return bucketed.withColumn("_is_cut", isnotnull("_bounds")).drop(
        "_group", "_bounds"
    )
