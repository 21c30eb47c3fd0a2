"""Graph clustering: forest roots, connected and strongly connected components, and communities."""

from collections.abc import Callable
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    count_if,
    greatest,
    least,
    lit,
    posexplode,
    struct,
    xxhash64,
    zeroifnull,
)

from tallyhouse.operators.graphs import (
    Graph,
    symmetrise_edges,
    reverse_edges,
    with_endpoint_values,
)
from tallyhouse.operators.joins import balanced_join
from tallyhouse.session import run_concurrently
from tallyhouse.storage.scratch import LoopState, materialize


def find_roots(parents: DataFrame) -> DataFrame:
    """Return the ``root`` and ``depth`` of each ``node`` that has a ``parent`` in a forest.

    Pointer jumping doubles the distance covered in each iteration, so a chain of a million nodes
    takes about twenty iterations.
    """
    checkpoint = LoopState()
    paths = parents.select(
        "node",
        col("parent").alias("root"),
        lit(1).cast("long").alias("depth"),
        lit(False).alias("ended"),
    )
    while not paths.filter("NOT ended").isEmpty():
        next_paths = paths.toDF("root", "next_root", "next_depth", "next_ended")
        extended = balanced_join(
            paths.filter("NOT ended"), next_paths, ["root"], "left"
        ).select(
            "node",
            coalesce("next_root", "root"),
            col("depth") + zeroifnull("next_depth"),
            coalesce("next_ended", lit(True)),
        )
        paths = checkpoint.advance(paths.filter("ended").union(extended))
    return paths.drop("ended")


def connected_components(edges: DataFrame) -> DataFrame:
    """Label each ``node`` with its ``group``: the minimum node in its weakly connected component.

    Each group merges into its smallest neighbour if that neighbour has a lower ID, which at least
    halves the number of groups every two iterations.
    """

    def find_min_neighbours(weighted_edges: DataFrame) -> DataFrame | None:
        descending = weighted_edges.filter(col("dst") < col("src"))
        if descending.isEmpty():
            return None
        return materialize(
            descending.groupBy("src").agg(F.min("dst")).toDF("node", "parent")
        )

    return _contract_graph(edges, find_min_neighbours)


def modularity_communities(edges: DataFrame, min_gain: float = 0.02) -> DataFrame:
    """Label each ``node`` with its ``group``: the minimum node in its community.

    In each iteration, every community merges with the neighbour that gives the largest modularity
    gain. Merging stops when an iteration's total gain would be below ``min_gain``. Ties are broken
    by hash, so the result is deterministic.
    """

    def find_best_neighbours(weighted_edges: DataFrame) -> DataFrame | None:
        volumes = weighted_edges.groupBy(col("src").alias("node")).agg(
            F.sum("weight").alias("volume")
        )
        total_weight = float(weighted_edges.agg(F.sum("weight")).first()[0] or 1)
        expected = col("src_volume").cast("double") * col("dst_volume") / total_weight
        gain = (2 * (col("weight") - expected) / total_weight).alias("gain")
        # Both endpoints rank an edge identically, so the only possible cycles are mutual pairs.
        endpoints = [least("src", "dst"), greatest("src", "dst")]
        best_edges = materialize(
            with_endpoint_values(
                weighted_edges.filter(col("src") != col("dst")), volumes, "volume"
            )
            .filter(gain > 0)
            .groupBy("src")
            .agg(
                F.max(struct(gain, xxhash64(*endpoints), *endpoints, "dst")).alias(
                    "best"
                )
            )
            .select("src", "best.dst", "best.gain")
        )
        reversed_edges = reverse_edges(best_edges).filter(col("src") < col("dst"))
        merges = materialize(best_edges.join(reversed_edges, ["src", "dst"], "anti"))
        if (merges.agg(F.sum("gain")).first()[0] or 0) < min_gain:
            return None
        return merges.select("src", "dst").toDF("node", "parent")

    return relabel_by_min_node(_contract_graph(edges, find_best_neighbours)).drop(
        "size"
    )


def strongly_connected_components(edges: DataFrame) -> DataFrame:
    """Return each ``node`` on a directed cycle with its ``group`` (minimum node) and ``size``.

    Each node is labelled with the top-ranked node that reaches it and the top-ranked node that it
    reaches. If the two match, it belongs to that node's component. An edge whose endpoints have
    different label pairs cannot be on a cycle, so the remaining graph splits into subgraphs that
    are all processed in parallel in the next iteration.
    """
    edges = materialize(edges.select("src", "dst").distinct())
    components = [edges.limit(0).toDF("node", "group")]
    while not (ranks := _rank_inner_nodes(edges)).isEmpty():
        edges = materialize(
            with_endpoint_values(edges, ranks, "value").select("src", "dst")
        )
        labels = _compute_reachability_labels(edges, ranks)
        assigned = labels.filter(col("label.forward") == col("label.backward"))
        components.append(assigned.select("node", "label.forward"))
        unassigned = labels.filter(col("label.forward") != col("label.backward"))
        edges = materialize(
            with_endpoint_values(edges, unassigned, "label")
            .filter(col("src_label") == col("dst_label"))
            .select("src", "dst")
        )
    return relabel_by_min_node(reduce(DataFrame.union, components)).filter(
        col("size") > 1
    )


def relabel_by_min_node(members: DataFrame) -> DataFrame:
    """Relabel each ``group`` with its minimum ``node`` and add its ``size``."""
    groups = members.groupBy("group").agg(
        F.min("node").alias("least"), count("*").alias("size")
    )
    joined = balanced_join(members, groups, ["group"])
    return joined.select("node", col("least").alias("group"), "size")


def _contract_graph(
    edges: DataFrame, choose_parents: Callable[[DataFrame], DataFrame | None]
) -> DataFrame:
    """Repeatedly contract each tree into its root until ``choose_parents`` returns None."""
    weighted_edges = materialize(
        symmetrise_edges(edges).withColumn("weight", lit(1).cast("long"))
    )
    members = weighted_edges.select(
        col("src").alias("node"), col("src").alias("group")
    ).distinct()
    edges_checkpoint = LoopState()
    members_checkpoint = LoopState()
    while (parents := choose_parents(weighted_edges)) is not None:
        roots = find_roots(parents)
        merged = _replace_with_roots(weighted_edges, roots, "src", "dst").groupBy(
            "src", "dst"
        )
        weighted_edges, members = run_concurrently(
            edges.sparkSession,
            lambda args: LoopState.advance(*args),
            [
                (edges_checkpoint, merged.agg(F.sum("weight").alias("weight"))),
                (members_checkpoint, _replace_with_roots(members, roots, "group")),
            ],
        )
    return members


def _replace_with_roots(df: DataFrame, roots: DataFrame, *columns: str) -> DataFrame:
    """Replace the nodes in ``columns`` with their roots."""
    result = df
    for column in columns:
        root_lookup = roots.select(col("node").alias(column), "root")
        result = balanced_join(result, root_lookup, [column], "left", keys_like=df)
        result = result.withColumn(column, coalesce("root", column)).select(*df.columns)
    return result


def _rank_inner_nodes(edges: DataFrame) -> DataFrame:
    """Rank nodes with in- and out-edges, highest degree product first, as they are on most cycles."""
    endpoints = edges.select(posexplode(array("src", "dst")).alias("end", "node"))
    out_degree = count_if(col("end") == 0)
    in_degree = count_if(col("end") == 1)
    degree_products = endpoints.groupBy("node").agg(
        (out_degree.cast("double") * in_degree).alias("through")
    )
    rank = struct(
        (-col("through")).alias("idleness"), F.hash("node").alias("draw"), "node"
    )
    return materialize(
        degree_products.filter(col("through") > 0).select("node", rank.alias("value"))
    )


def _compute_reachability_labels(edges: DataFrame, ranks: DataFrame) -> DataFrame:
    def propagate_top_rank(directed_edges: DataFrame) -> DataFrame:
        return (
            Graph(directed_edges)
            .spread_minimum(ranks, col("value"))
            .select("node", "value.node")
        )

    directions = [edges, reverse_edges(edges)]
    forward, backward = run_concurrently(
        edges.sparkSession, propagate_top_rank, directions
    )
    joined = forward.toDF("node", "forward").join(
        backward.toDF("node", "backward"), "node"
    )
    return materialize(
        joined.select("node", struct("forward", "backward").alias("label"))
    )
