"""Connected components, cycles and communities in the account transfer graph."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if

from tallyhouse.functions.values import total
from tallyhouse.network.transfers import build_transfer_edges
from tallyhouse.operators.components import (
    connected_components,
    modularity_communities,
    strongly_connected_components,
)
from tallyhouse.operators.graphs import reverse_edges, find_directed_triangles
from tallyhouse.operators.joins import balanced_join
from tallyhouse.sources import datasets
from tallyhouse.storage.scratch import materialize


def find_fraud_rings(transactions: DataFrame) -> DataFrame:
    """Label accounts in fraudulent transfers with their ring's id, size and transfer count."""
    edges = materialize(
        build_transfer_edges(transactions).filter("fraud").groupBy("src", "dst").count()
    )
    members = connected_components(edges).toDF("account", "ring")
    sent_counts = edges.groupBy(col("src").alias("account")).agg(
        F.sum("count").alias("n_sent")
    )
    ring_stats = (
        members.join(sent_counts, "account", "left")
        .groupBy("ring")
        .agg(count("*").alias("n_accounts"), total("n_sent").alias("n_transfers"))
    )
    joined = balanced_join(members, materialize(ring_stats), ["ring"])
    return joined.select("account", "ring", "n_accounts", "n_transfers")


def find_cyclic_groups(transactions: DataFrame) -> DataFrame:
    """Return each account on a cycle with the id and size of its strongly connected component."""
    return strongly_connected_components(build_transfer_edges(transactions)).toDF(
        "account", "loop_name", "n_accounts"
    )


def find_round_trips(transactions: DataFrame) -> DataFrame:
    """Return each three-account cycle, smallest account name first, with its transfer count."""
    edges = (
        build_transfer_edges(transactions)
        .groupBy("src", "dst")
        .agg(count("*").alias("weight"))
    )
    cycles = find_directed_triangles(materialize(edges))
    return cycles.toDF("account_a", "account_b", "account_c", "n_transfers")


def find_communities(transactions: DataFrame) -> DataFrame:
    """Return the community, degree and fraudulent transfer count of each account in the graph."""
    edges = build_transfer_edges(transactions)
    undirected_edges = materialize(
        edges.union(reverse_edges(edges))
        .groupBy("src", "dst")
        .agg(count_if("fraud").alias("n_fraud"))
    )
    account_stats = undirected_edges.groupBy(col("src").alias("account")).agg(
        count("*").alias("n_links"), F.sum("n_fraud").alias("n_fraud")
    )
    return (
        modularity_communities(undirected_edges)
        .toDF("account", "community")
        .join(account_stats, "account")
    )


def fraud_rings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report groups of accounts connected directly or indirectly by fraudulent transfers."""
    return find_fraud_rings(datasets.raw_transactions(spark, data_dir))


def transfer_loops(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report groups of accounts connected by transfer cycles of any length."""
    return find_cyclic_groups(datasets.raw_transactions(spark, data_dir))


def round_trip_transfers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report directed transfer cycles of three accounts."""
    return find_round_trips(datasets.raw_transactions(spark, data_dir))


def account_communities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report densely connected account communities to show where fraud is concentrated."""
    return find_communities(datasets.raw_transactions(spark, data_dir))
