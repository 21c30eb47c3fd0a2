"""Graph utilities and Pregel-style iterative message passing."""

from collections.abc import Callable, Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    col,
    explode,
    inline,
    least,
    lit,
    named_struct,
    struct,
    when,
    zeroifnull,
)

from tallyhouse.operators.joins import HotKeys, balanced_join
from tallyhouse.session import get_shuffle_partitions
from tallyhouse.storage.scratch import LoopState, ScratchFolder, materialize


def get_nodes(edges: DataFrame) -> DataFrame:
    """Return each distinct ``node`` that is the ``src`` or ``dst`` of an edge."""
    return edges.select(explode(array("src", "dst")).alias("node")).distinct()


def reverse_edges(edges: DataFrame) -> DataFrame:
    """Swap ``src`` and ``dst`` on every edge."""
    return edges.withColumns({"src": col("dst"), "dst": col("src")})


def symmetrise_edges(edges: DataFrame) -> DataFrame:
    """Return one edge in each direction for every pair of adjacent nodes."""
    pairs = array(
        struct("src", "dst"), named_struct(lit("src"), "dst", lit("dst"), "src")
    )
    return edges.select(inline(pairs)).distinct()


def with_endpoint_values(edges: DataFrame, nodes: DataFrame, column: str) -> DataFrame:
    """Add a node column as ``src_<column>`` and ``dst_<column>``, dropping unmatched edges."""
    joined = edges
    for endpoint in ("src", "dst"):
        values = nodes.select(
            col("node").alias(endpoint), col(column).alias(f"{endpoint}_{column}")
        )
        joined = balanced_join(joined, values, [endpoint], keys_like=edges)
    return joined


class Graph:
    """A directed graph of ``src`` to ``dst`` edges, materialized once for message passing.

    Edges and node state are bucketed identically, so a superstep shuffles only the messages from
    active nodes. Edges from hubs (high out-degree nodes) are stored separately to avoid bucket skew.
    """

    def __init__(self, edges: DataFrame):
        self._all_edges = materialize(edges)
        self._width = get_shuffle_partitions(edges.sparkSession)
        self._hubs = HotKeys.of(self._all_edges, ["src"])
        non_hub_edges = self._all_edges.filter(~self._hubs.held()).repartition(
            self._width, "src"
        )
        self._edges = ScratchFolder(edges.sparkSession).hold_bucketed(
            non_hub_edges, "src"
        )
        self._hub_edges = None
        if self._hubs.hashes:
            hub_edges = self._all_edges.filter(self._hubs.held())
            self._hub_edges = materialize(
                hub_edges.repartition(self._width, *edges.columns)
            )

    def nodes(self) -> DataFrame:
        """Return each distinct ``node`` in the graph."""
        return get_nodes(self._all_edges)

    def inboxes(
        self, state: DataFrame, message: Column, combine: Callable[[Column], Column]
    ) -> DataFrame:
        """Aggregate the messages from active nodes into one ``inbox`` per destination ``node``."""
        senders = state.filter("active").withColumnRenamed("node", "src")
        active_edges = self._edges.join(senders.hint("shuffle_hash"), "src")
        if self._hub_edges is not None:
            # Safe to broadcast: HotKeys caps the number of hubs, and each has one state row.
            hubs = broadcast(senders.filter(self._hubs.held()))
            active_edges = active_edges.union(self._hub_edges.join(hubs, "src"))
        return active_edges.groupBy(col("dst").alias("node")).agg(
            combine(message).alias("inbox")
        )

    def settle(
        self,
        state: DataFrame,
        message: Column,
        combine: Callable[[Column], Column],
        update: Mapping[str, Column],
    ) -> DataFrame:
        """Run supersteps until no node is active, with no iteration limit, and return the state.

        ``state`` has one row per ``node``, with ``active`` and other state columns. In a superstep,
        each active node sends ``message``, an expression over its state and the edge, along its
        out-edges. ``combine`` aggregates incoming messages into ``inbox``, and ``update`` maps each
        state column to its next value. A node not yet in the state starts with nulls.
        """
        update_exprs = [value.alias(name) for name, value in update.items()]
        checkpoint = LoopState(bucket_key="node")
        state = checkpoint.advance(state.repartition(self._width, "node"))
        while not state.filter("active").isEmpty():
            inboxes = self.inboxes(state, message, combine).hint("shuffle_hash")
            state = checkpoint.advance(
                state.join(inboxes, "node", "full").select("node", *update_exprs)
            )
        return state.drop("active")

    def spread_minimum(self, seeds: DataFrame, message: Column) -> DataFrame:
        """Propagate the minimum ``value`` from the seeds to each node, omitting unreached nodes.

        ``message`` is the ``value`` to send along an edge, or null if the edge cannot be traversed.
        """
        min_value = least("value", "inbox")
        update = {"value": min_value, "active": ~min_value.eqNullSafe(col("value"))}
        converged = self.settle(
            seeds.withColumn("active", lit(True)), message, F.min, update
        )
        return converged.filter(col("value").isNotNull())


def pagerank(edges: DataFrame, damping: float, tolerance: float) -> DataFrame:
    """Compute each node's weighted PageRank ``score`` to a relative error of ``tolerance``.

    ``edges`` must be distinct and have a positive ``weight``. Each node starts with a residual of 1
    and pushes its accumulated residual whenever that exceeds the tolerance. The final residual at
    any node is at most ``tolerance`` times the initial one, which by linearity also bounds the
    relative error of every total. Dangling nodes need no special handling: normalising the totals
    to sum to 1 is equivalent to redistributing their score uniformly.
    """
    out_weights = edges.groupBy("src").agg(F.sum("weight").alias("sent"))
    share = (col("weight") / col("sent") * damping).alias("share")
    graph = Graph(
        balanced_join(edges, out_weights, ["src"]).select("src", "dst", share)
    )
    received = zeroifnull("inbox")
    residual = when(col("active"), received).otherwise(col("pending") + received)
    total = col("total") + received
    initial_state = {"total": lit(1.0), "pending": lit(1.0), "active": lit(True)}
    converged = graph.settle(
        graph.nodes().withColumns(initial_state),
        message=col("pending") * col("share"),
        combine=F.sum,
        update={"total": total, "pending": residual, "active": residual > tolerance},
    )
    score = col("total") / converged.agg(F.sum("total")).scalar()
    return converged.select("node", score.alias("score"))


def find_directed_triangles(edges: DataFrame) -> DataFrame:
    """Return each directed triangle ``a`` -> ``b`` -> ``c`` once, with its total ``weight``.

    ``a`` is the minimum node. ``edges`` must be distinct and have no self-loops. Each triangle is
    enumerated from its lowest-degree node, which avoids pairing a hub's edges with each other:
    with m edges, a node has at most sqrt(2m) neighbours of equal or higher degree.
    """
    degrees = (
        edges.select(explode(array("src", "dst")).alias("node")).groupBy("node").count()
    )
    is_ascending = struct("src_count", "src") < struct("dst_count", "dst")
    with_degrees = with_endpoint_values(edges, degrees, "count")
    ranked = materialize(
        with_degrees.select("src", "dst", "weight", is_ascending.alias("rising"))
    )

    def alias_edges(df: DataFrame, src_col: str, dst_col: str) -> DataFrame:
        return df.select("src", "dst", "weight").toDF(
            src_col, dst_col, f"weight_{src_col}"
        )

    ascending = ranked.filter("rising")
    descending = ranked.filter("NOT rising")
    wedges = alias_edges(ascending, "a", "b").join(
        alias_edges(descending, "c", "a"), "a"
    )
    cycles = balanced_join(wedges, alias_edges(ranked, "b", "c"), ["b", "c"])
    min_rotation = least(
        array("a", "b", "c"), array("b", "c", "a"), array("c", "a", "b")
    )
    return cycles.select(
        *[min_rotation[position].alias(name) for position, name in enumerate("abc")],
        (col("weight_a") + col("weight_b") + col("weight_c")).alias("weight"),
    )
