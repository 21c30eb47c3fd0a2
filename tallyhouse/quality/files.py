"""Pre-load validation of delivered export files."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, col, count_if, when

from tallyhouse.schema import RAW_FIELDS
from tallyhouse.sources import datasets
from tallyhouse.sources.exports import in_accepted_file, is_data_line
from tallyhouse.sources.lines import parse_lines


def audit_files(lines_df: DataFrame) -> DataFrame:
    """Return one row per file with its line counts and first failed check.

    ``status`` is ``wrong_suffix``, ``bad_header``, ``empty``, ``malformed`` or ``ok``.
    """
    is_header = (col("line_no") == 1) & (col("line_text") == ",".join(RAW_FIELDS))
    is_invalid = is_data_line() & col("reason").isNotNull()
    file_stats_df = (
        parse_lines(lines_df)
        .groupBy("file_name")
        .agg(
            bool_or(is_header).alias("header_ok"),
            count_if(is_data_line()).alias("n_lines"),
            count_if(is_invalid).alias("n_invalid"),
            F.min(when(is_invalid, col("line_no"))).alias("first_invalid"),
        )
    )
    status = (
        when(~in_accepted_file(), "wrong_suffix")
        .when(~col("header_ok"), "bad_header")
        .when(col("n_lines") == 0, "empty")
        .when(col("n_invalid") > 0, "malformed")
        .otherwise("ok")
    )
    return file_stats_df.select(
        "file_name", status.alias("status"), *file_stats_df.columns[1:]
    )


def csv_file_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate each delivered file's suffix, header and data lines before loading."""
    return audit_files(datasets.csv_lines(spark, data_dir).lines())
