"""Week-ahead forecast of hourly transaction volume, a baseline for staffing and outage alerts."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    floor,
    greatest,
    lit,
    max_by,
    try_divide,
    var_samp,
    when,
    zeroifnull,
)

from tallyhouse.reports.dashboard import hourly_counts
from tallyhouse.schema import STEPS_PER_DAY, STEPS_PER_WEEK
from tallyhouse.sources import datasets


def forecast_week(raw: DataFrame, history_weeks: int = 3) -> DataFrame:
    """Return hourly forecast and actual counts by type for the week after ``history_weeks``.

    Shrinks the historical hour-of-week mean towards a multiplicative seasonal baseline (payment
    type x hour of day x weekday). The mean's weight is the fraction of residual variance not
    explained by sampling noise, so low-volume series are smoothed and high-volume series are not.
    """
    history_steps = history_weeks * STEPS_PER_WEEK
    step, count = col("step"), col("n_rows")
    history_count = when(step <= history_steps, count)
    hourly_stats = (
        hourly_counts(raw, history_steps + STEPS_PER_WEEK)
        .groupBy("payment_type", ((step - 1) % STEPS_PER_WEEK).alias("slot"))
        .agg(
            F.max(step).alias("step"),
            max_by(count, step).alias("n_actual"),
            max_by(count, when(step <= history_steps, step)).alias("n_week_before"),
            avg(history_count).alias("mean"),
            (
                coalesce(var_samp(history_count), avg(history_count)) / history_weeks
            ).alias("noise"),
        )
    )

    def window_avg(value: Column | str, *partition_cols: Column | str) -> Column:
        return avg(value).over(Window.partitionBy(*partition_cols))

    hour = col("slot") % STEPS_PER_DAY
    weekday = floor(col("slot") / STEPS_PER_DAY)
    seasonality = col("shape")
    residual = col("mean") - col("rhythm")
    seasonal_index = zeroifnull(
        try_divide(seasonality, window_avg(seasonality, "payment_type"))
    )
    residual_variance = window_avg(residual**2, "payment_type")
    noise_ratio = try_divide(window_avg("noise", "payment_type"), residual_variance)
    forecast = col("rhythm") + greatest(1 - noise_ratio, lit(0.0)) * residual
    return (
        hourly_stats.withColumn(
            "shape", window_avg("mean", hour) * window_avg("mean", weekday)
        )
        .withColumn("rhythm", window_avg("mean", "payment_type") * seasonal_index)
        .select(
            "step",
            "payment_type",
            "n_actual",
            "n_week_before",
            forecast.alias("forecast"),
        )
    )


def hourly_volume_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast the fourth week's hourly volume by payment type from the first three weeks."""
    return forecast_week(datasets.raw_transactions(spark, data_dir))
