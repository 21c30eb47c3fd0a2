"""Watchlist of known fraud recipients, and a Bloom filter of it that stores no account names.

The blocked Bloom filter is stored as a table of 64-bit words. All bits for a name fall in one
word, so building takes one aggregation and probing takes one join, regardless of watchlist size.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import bit_or, col, expr, isnotnull, lit, pmod, xxhash64

from tallyhouse.functions.values import is_transfer
from tallyhouse.operators.joins import balanced_join
from tallyhouse.sources import datasets
from tallyhouse.storage.warehouse import Warehouse

BLOOM_FILTER_TABLE = "watchlist_summary"

# These settings give a false positive rate of about 1 in 10,000.
_NAMES_PER_WORD = 2
_BITS_PER_NAME = 8


def build_watchlist(raw_df: DataFrame) -> DataFrame:
    """Return each distinct ``account`` that has received a fraudulent transfer."""
    fraud_df = raw_df.filter(is_transfer() & (col("isFraud") == 1))
    return fraud_df.select(col("nameDest").alias("account")).dropna().distinct()


def build_bloom_filter(accounts: DataFrame) -> DataFrame:
    """Return the Bloom filter's non-zero words, each with the filter length in ``n_words``."""
    n_words = accounts.count() // _NAMES_PER_WORD + 1
    return accounts.groupBy(_word_index("account", n_words).alias("word_no")).agg(
        bit_or(_bit_mask("account")).alias("word"),
        lit(n_words).cast("long").alias("n_words"),
    )


def probe_bloom_filter(
    df: DataFrame, account_col: str, bloom_filter: DataFrame
) -> DataFrame:
    """Add ``maybe_listed``, which is true for all watchlisted names and rare false positives."""
    (n_words,) = bloom_filter.select("n_words").first() or (1,)
    indexed_df = df.withColumn("word_no", _word_index(account_col, n_words))
    all_bits_set = (
        col("word")
        .bitwiseAND(_bit_mask(account_col))
        .eqNullSafe(_bit_mask(account_col))
    )
    return balanced_join(indexed_df, bloom_filter, ["word_no"], "left").select(
        *df.columns, (isnotnull(account_col) & all_bits_set).alias("maybe_listed")
    )


def approx_watchlist_screen(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store the watchlist's Bloom filter and screen recipients in the nightly loads against it."""
    watchlist_df = build_watchlist(datasets.raw_transactions(spark, data_dir))
    bloom_filter = Warehouse.temporary(spark).store(
        BLOOM_FILTER_TABLE, build_bloom_filter(watchlist_df)
    )
    loads_df = datasets.transaction_loads(spark, data_dir)
    return probe_bloom_filter(
        loads_df.select("change_id", "transactionID", "nameDest"),
        "nameDest",
        bloom_filter,
    )


def _word_index(account_col: str, n_words: int) -> Column:
    return pmod(xxhash64(lit("word"), account_col), lit(n_words))


def _bit_mask(account_col: str) -> Column:
    """Return the account's 64-bit mask. Each bit position is a six-bit slice of a single hash."""
    hash_expr = f"xxhash64('bits', `{account_col}`)"
    return expr(
        " | ".join(
            f"shiftleft(1L, int(shiftright({hash_expr}, {6 * n}) & 63))"
            for n in range(_BITS_PER_NAME)
        )
    )
