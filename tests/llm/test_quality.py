"""Test prior estimation and quality filtering on hosts with known failure rates."""

import numpy as np
import pytest

from tallyhouse.llm.quality import fit_prior, evaluate_quality, quality_verdicts
from tallyhouse.session import create_small_dataframe
from tests.llm.support import (
    document,
    generate_text,
    table,
    with_conflicting_columns,
)


def test_fit_prior_recovers_beta_parameters(spark):
    rng = np.random.default_rng(0)
    n_docs = rng.integers(1, 60, 5000)
    counts = zip(n_docs.tolist(), rng.binomial(n_docs, rng.beta(2, 8, 5000)).tolist())
    prior = fit_prior(
        create_small_dataframe(spark, counts, "n_docs long, n_failed long")
    )
    assert (prior.mean, prior.strength) == pytest.approx((0.2, 10), rel=0.15)


def test_drops_host_only_with_sufficient_evidence(shuffling):
    good = generate_text(0, 30)
    noisy = generate_text(1, 30).replace(" ", "$ ")
    short = "too short"
    texts_by_host = {
        **{f"fine{n}": [good] * 30 + [noisy] * (n % 5) for n in range(40)},
        "farm": [good] * 5 + [noisy] * 45,
        "unlucky": [good, noisy, noisy],
        None: [good, *[noisy] * 30, short],
    }
    rows = [
        document(None, text, source=host)
        for host, texts in texts_by_host.items()
        for text in texts
    ]
    docs_df = with_conflicting_columns(
        shuffling.createDataFrame(table("documents", rows))
    )
    results = evaluate_quality(docs_df).collect()
    assert len(results) == len(rows)
    dropped = {(row.host, *row.failed_rules) for row in results if not row.kept}
    assert dropped == {("farm",), ("farm", "symbol_heavy"), (None, "too_short")}
