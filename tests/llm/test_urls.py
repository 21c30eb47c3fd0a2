"""Test URL rule precedence, and trust and distrust scores against their closed-form solution."""

import numpy as np
import pytest

from tallyhouse.llm.urls import (
    ALLOW,
    BLOCK,
    Rule,
    apply_rules,
    classify_urls,
    url_verdicts,
)
from tallyhouse.session import create_small_dataframe
from tests.llm.support import (
    assert_conflicting_columns_preserved,
    table,
    with_conflicting_columns,
)

# Synthetic link graph: each host has one page that links to the listed hosts.
LINKS = {
    "good.test": ["friend.test", "torn.test"],
    "friend.test": ["good.test"],
    "torn.test": ["bad.test"],
    "shady.test": ["bad.test", "listed.test"],
    "feeder.test": ["shady.test"],
    "bad.test": ["victim.test"],
    "victim.test": [],
    "other.test": ["bad.test"],
}


def test_equal_length_rules_prefer_longer_host_then_block(spark):
    rules = [
        Rule(BLOCK, "b", "/xy"),
        Rule(ALLOW, "a.b"),
        Rule(ALLOW, "c"),
        Rule(BLOCK, "c"),
    ]
    pages_df = create_small_dataframe(
        spark, [("s://a.b/xy",), ("s://c/",)], "url string"
    )
    assert [row.verdict for row in apply_rules(pages_df, rules).collect()] == [
        ALLOW,
        BLOCK,
    ]


def test_propagates_trust_forward_and_distrust_backward(shuffling):
    def build_html(host):
        anchors = [
            f'<A class="x" HREF="https://{target.upper()}/p">' for target in LINKS[host]
        ]
        return "".join(
            [*anchors, *anchors, f"<a href=//{host}/self><a href='/relative'>"]
        )

    def solve_scores(adjacency, seeds):
        transition = adjacency / np.maximum(adjacency.sum(axis=1, keepdims=True), 1)
        seed_vector = [float(host in seeds) for host in hosts]
        return dict(
            zip(
                LINKS,
                np.linalg.solve(np.eye(len(hosts)) - 0.4 * transition.T, seed_vector),
            )
        )

    hosts = [*LINKS, "listed.test"]
    adjacency = np.array([[b in LINKS.get(a, []) for b in hosts] for a in hosts], float)
    pages = table(
        "pages",
        [(n, f"http://{host}/", build_html(host)) for n, host in enumerate(LINKS)],
    )
    classified_df = classify_urls(
        with_conflicting_columns(shuffling.createDataFrame(pages)),
        rules=[Rule(ALLOW, "good.test"), Rule(BLOCK, "bad.test")],
        seeds=create_small_dataframe(
            shuffling, [("Listed.test", BLOCK)], "host string, verdict string"
        ),
        damping=0.4,
        tolerance=0.004,
    )
    rows = assert_conflicting_columns_preserved(classified_df, ["host", "verdict"])
    trust, distrust = (
        {row["host"]: row[name] for row in rows} for name in ("trust", "distrust")
    )
    assert trust == pytest.approx(solve_scores(adjacency, {"good.test"}), abs=0.004)
    assert distrust == pytest.approx(
        solve_scores(adjacency.T, {"bad.test", "listed.test"}), abs=0.004
    )
    blocked = {row["host"] for row in rows if row["verdict"] == BLOCK}
    assert blocked == {"bad.test", "shady.test", "feeder.test", "other.test"}
