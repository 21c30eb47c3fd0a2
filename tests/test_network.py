"""Check network analyses against brute force on a graph with a hub, chain, cycles and edge cases."""

import random
from collections import Counter, defaultdict
from itertools import pairwise

import numpy as np
import pytest

from tallyhouse.network import groups, reach
from tallyhouse.patterns.cash_outs import cashout_origin_trace
from tests.support import (
    INF,
    NAN,
    assert_matches_definition,
    assert_same_rows,
    timestamp_at,
    frame,
    read_table,
    collect_rows,
    transfer,
    write_data_dir,
)


@pytest.fixture(scope="module")
def graph_dir(tmp_path_factory):
    rng = random.Random(5)
    names = [f"C{n}" for n in range(90)]
    rng.shuffle(names)
    chain = names[:16]
    cycle = names[16:24]
    account_pool = ["", "Ａ", "\U0001f600", *names[24:]]
    rows = [
        transfer(src, dst, timestamp=timestamp_at(minutes=n), isFraud=int(n == 0))
        for n, (src, dst) in enumerate(pairwise(chain))
    ]
    rows += [transfer(src, dst, isFraud=1) for src, dst in pairwise([*cycle, cycle[0]])]
    for _ in range(130):
        parties = rng.choice(account_pool), rng.choice(
            [account_pool[0], *rng.choices(account_pool, k=2)]
        )
        amount = rng.choice([1.0, 20.0, 300.0, 4e6, 0.0, None, NAN, INF])
        label = rng.choice([*[0] * 12, 1, 2, None])
        timestamp = timestamp_at(hours=rng.randrange(5))
        rows.append(
            transfer(*parties, amount=amount, isFraud=label, timestamp=timestamp)
        )
    rows += [
        transfer(chain[-1], "agent", type="CASH_OUT", timestamp=timestamp_at(hours=1)),
        transfer("apart", "aside"),
        transfer("self", "self", isFraud=1),
        transfer(None, "unpaid", isFraud=1),
        *rows[20:30],
    ]
    return write_data_dir(tmp_path_factory.mktemp("graph"), raw_transactions=rows)


def read_transfers(data_dir):
    return [
        (row["nameOrig"], row["nameDest"], row["amount"], row["isFraud"] == 1)
        for row in read_table(data_dir, "raw_transactions")
        if row["type"] == "TRANSFER"
        and len({row["nameOrig"], row["nameDest"], None}) == 3
    ]


def build_adjacency_list(data_dir):
    adjacency = defaultdict(set)
    for sender, recipient, *_ in read_transfers(data_dir):
        adjacency[sender].add(recipient)
        adjacency[recipient].add(sender)
    return adjacency


def distances_from(source, adjacency):
    distances, queue = {source: 0}, [source]
    for account in queue:
        for neighbour in adjacency[account] - distances.keys():
            distances[neighbour] = distances[account] + 1
            queue.append(neighbour)
    return distances


@pytest.mark.parametrize(
    "query",
    [
        groups.fraud_rings,
        groups.transfer_loops,
        groups.round_trip_transfers,
        reach.tainted_funds_trace,
        cashout_origin_trace,
    ],
)
def test_long_paths_are_fully_traversed(spark, graph_dir, query):
    assert_matches_definition(query(spark, graph_dir), query.__name__, graph_dir)


def test_mule_distance_matches_bfs_from_each_mule(shuffling, graph_dir):
    adjacency = build_adjacency_list(graph_dir)
    mule_distances = defaultdict(list)
    for mule in {
        recipient for _, recipient, _, is_fraud in read_transfers(graph_dir) if is_fraud
    }:
        for account, hops in distances_from(mule, adjacency).items():
            mule_distances[account].append((hops, mule))
    expected = [
        (account, *min(mule_distances[account], default=(None, None)))
        for account in adjacency
    ]
    assert {None, 14} <= {hops for _, hops, _ in expected}
    assert_same_rows(reach.mule_distance(shuffling, graph_dir), expected)


def test_pagerank_approximates_exact_solution(spark, graph_dir):
    weighted_edges = [
        edge[:3] for edge in read_transfers(graph_dir) if 0 < (edge[2] or 0) < INF
    ]
    accounts = sorted({name for edge in weighted_edges for name in edge[:2]})
    n_nodes = len(accounts)
    weights = np.zeros((len(accounts), len(accounts)))
    for sender, recipient, amount in weighted_edges:
        weights[accounts.index(recipient), accounts.index(sender)] += amount
    weights[:, weights.sum(axis=0) == 0] = 1
    transition_matrix = weights / weights.sum(axis=0)
    expected = np.linalg.solve(
        np.eye(n_nodes) - 0.85 * transition_matrix, np.full(n_nodes, 0.15 / n_nodes)
    )
    scores = dict(collect_rows(reach.account_pagerank(spark, graph_dir)))
    assert scores == pytest.approx(dict(zip(accounts, expected)), rel=1e-3)
    assert sum(scores.values()) == pytest.approx(1)


def test_pagerank_handles_extreme_amounts(spark):
    rows = [
        *[transfer("C1", "C2", amount=1.7e308)] * 3,
        transfer("C2", "C1", amount=5e-324),
    ]
    assert_same_rows(
        reach.rank_accounts(frame(spark, rows), 0.2), [("C1", 0.5), ("C2", 0.5)]
    )


def test_communities_are_connected_deterministic_and_labelled_by_min_account(
    spark, shuffling, graph_dir
):
    rows = collect_rows(groups.account_communities(spark, graph_dir))
    adjacency = build_adjacency_list(graph_dir)
    transfers = read_transfers(graph_dir)
    fraud_counts = Counter(
        name for *parties, _, is_fraud in transfers if is_fraud for name in parties
    )
    assert sorted(row[0] for row in rows) == sorted(adjacency)
    for account, community, degree, n_fraud in rows:
        assert (degree, n_fraud) == (len(adjacency[account]), fraud_counts[account])
        assert community == min(row[0] for row in rows if row[1] == community)
        assert community in distances_from(account, adjacency)
    assert_same_rows(groups.account_communities(shuffling, graph_dir), rows)


def test_communities_meet_modularity_threshold_on_medium_dataset(spark, medium_dir):
    membership = dict(
        row[:2] for row in collect_rows(groups.account_communities(spark, medium_dir))
    )
    internal_degree, volumes = 0, Counter()
    for account, neighbours in build_adjacency_list(medium_dir).items():
        internal_degree += sum(
            membership[neighbour] == membership[account] for neighbour in neighbours
        )
        volumes[membership[account]] += len(neighbours)
    total_degree = volumes.total()
    assert (
        internal_degree / total_degree
        - sum((volume / total_degree) ** 2 for volume in volumes.values())
        >= 0.45
    )


@pytest.mark.parametrize(
    "query", [reach.mule_distance, reach.account_pagerank, groups.account_communities]
)
def test_empty_input_returns_no_accounts(spark, empty_dir, query):
    assert query(spark, empty_dir).collect() == []
