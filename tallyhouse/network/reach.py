"""Taint propagation, distance to mule accounts and PageRank on the transfer graph."""

import math

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, col, count, greatest, lit, struct, when

from tallyhouse.functions.values import is_positive
from tallyhouse.network.transfers import build_transfer_edges
from tallyhouse.operators.graphs import Graph, symmetrise_edges, pagerank
from tallyhouse.operators.joins import balanced_join
from tallyhouse.sources import datasets
from tallyhouse.storage.scratch import materialize

# Only relative weights matter. Scaling down prevents overflow, whose NaNs would never converge.
_WEIGHT_SCALE = 2.0**-44


def trace_taint(transactions: DataFrame) -> DataFrame:
    """Return each recipient of tainted transfers with their earliest time and count.

    A transfer is tainted if it is fraudulent, or if its sender received a tainted transfer at or
    before that time.
    """
    transfers = build_transfer_edges(transactions).filter(col("time").isNotNull())
    fraud_recipients = (
        transfers.filter("fraud")
        .groupBy("dst")
        .agg(F.min("time"))
        .toDF("node", "value")
    )
    after_taint = col("time") >= col("value")
    graph = Graph(transfers.select("src", "dst", "time").distinct())
    taint_times = graph.spread_minimum(fraud_recipients, when(after_taint, col("time")))
    return (
        balanced_join(
            transfers, taint_times.withColumnRenamed("node", "src"), ["src"], "left"
        )
        .filter(col("fraud") | after_taint)
        .groupBy(col("dst").alias("account"))
        .agg(
            F.min("time").alias("tainted_since"),
            count("*").alias("n_tainted"),
            bool_or("fraud").alias("direct"),
        )
    )


def find_nearest_mules(transactions: DataFrame) -> DataFrame:
    """Return each account's nearest mule (recipient of a fraudulent transfer) and hop distance."""
    transfers = build_transfer_edges(transactions)

    def make_route(hops: Column, mule: Column) -> Column:
        return struct(hops.cast("long").alias("hops"), mule.alias("nearest_mule"))

    mules = transfers.filter("fraud").select(col("dst").alias("node")).distinct()
    graph = Graph(symmetrise_edges(transfers))
    routes = graph.spread_minimum(
        mules.withColumn("value", make_route(lit(0), col("node"))),
        make_route(col("value.hops") + 1, col("value.nearest_mule")),
    )
    accounts = graph.nodes().join(routes, "node", "left")
    return accounts.select(col("node").alias("account"), "value.*")


def rank_accounts(
    transactions: DataFrame, damping: float = 0.85, tolerance: float = 9e-4
) -> DataFrame:
    """Compute amount-weighted PageRank, with each score's relative error within ``tolerance``."""
    positive_transfers = build_transfer_edges(transactions).filter(
        is_positive("amount")
    )
    weight = F.sum(greatest(col("amount") * _WEIGHT_SCALE, lit(math.ulp(0))))
    edges = materialize(
        positive_transfers.groupBy("src", "dst").agg(weight.alias("weight"))
    )
    return pagerank(edges, damping, tolerance).toDF("account", "score")


def tainted_funds_trace(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trace stolen funds forward in time to every account they could have reached."""
    return trace_taint(datasets.raw_transactions(spark, data_dir))


def mule_distance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each account's hop distance to the nearest known recipient of stolen funds."""
    return find_nearest_mules(datasets.raw_transactions(spark, data_dir))


def account_pagerank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each account's PageRank, weighted by transfer amount. Scores sum to 1."""
    return rank_accounts(datasets.raw_transactions(spark, data_dir))
