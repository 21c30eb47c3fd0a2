"""Sketch estimates and samples stay within their documented error bounds."""

from bisect import bisect_left, bisect_right
from collections import Counter, defaultdict
from datetime import date, timedelta
from math import isfinite
from statistics import median

import pytest

from tallyhouse.plans.staging import to_staging
from tallyhouse.sketches import activity, distribution, sampling, watchlist
from tallyhouse.sources import datasets
from tests.support import assert_same_rows, read_table, collect_rows

LABELS = {0: "Not Fraud", 1: "Fraud"}


@pytest.fixture(params=["medium_dir", "awkward_dir", "empty_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


@pytest.fixture
def raw(data_dir):
    return read_table(data_dir, "raw_transactions")


def group_by_type_and_label(rows, field):
    groups = defaultdict(list)
    for row in rows:
        if row[field] is not None and isfinite(row[field]):
            groups[row["type"], LABELS.get(row["isFraud"])].append(row[field])
    return groups


def approx_distinct_count(rows, field):
    return pytest.approx(len({row[field] for row in rows} - {None}), rel=0.05, abs=2)


def test_active_account_estimates_are_within_tolerance(spark, data_dir, raw):
    rows_by_day = defaultdict(list)
    for row in raw:
        if row["timestamp"]:
            rows_by_day[row["timestamp"].date()].append(row)
    estimates = collect_rows(activity.approx_active_accounts(spark, data_dir))
    assert sorted(row[0] for row in estimates) == sorted(rows_by_day)
    for day, n_rows, n_senders, n_recipients, n_weekly_senders in estimates:
        week_rows = [
            row
            for offset in range(7)
            for row in rows_by_day[day - timedelta(days=offset)]
        ]
        assert n_rows == len(rows_by_day[day])
        assert n_senders == approx_distinct_count(rows_by_day[day], "nameOrig")
        assert n_recipients == approx_distinct_count(rows_by_day[day], "nameDest")
        assert n_weekly_senders == approx_distinct_count(week_rows, "nameOrig")


def test_daily_sketches_merge_over_date_range(spark, data_dir, raw):
    start, end = date(2023, 7, 3), date(2023, 7, 14)
    rows = [
        row
        for row in raw
        if row["timestamp"] and start <= row["timestamp"].date() <= end
    ]
    sketches_df = activity.build_daily_sketches(
        datasets.raw_transactions(spark, data_dir)
    )
    expected = (
        len(rows),
        approx_distinct_count(rows, "nameOrig"),
        approx_distinct_count(rows, "nameDest"),
    )
    assert collect_rows(
        activity.estimate_activity_between(sketches_df, start, end)
    ) == [expected]


def test_amount_quantiles_are_within_rank_error(spark, data_dir, raw):
    groups = group_by_type_and_label(raw, "amount")
    quantiles = collect_rows(distribution.approx_amount_quantiles(spark, data_dir))
    assert Counter(row[:2] for row in quantiles) == dict.fromkeys(groups, 4)
    for *group_key, percentile, n_rows, amount in quantiles:
        amounts = sorted(groups[tuple(group_key)])
        tolerance = n_rows / 1000 + 1
        min_rank = bisect_left(amounts, amount) + 1
        max_rank = bisect_right(amounts, amount)
        assert n_rows == len(amounts) and amount in amounts
        assert min_rank - tolerance <= n_rows * percentile / 100 <= max_rank + tolerance


def test_heavy_hitter_recipients_match_exact_counts(spark, data_dir, raw):
    counts = Counter(row["nameDest"] for row in raw if row["nameDest"] is not None)
    n_total = counts.total()
    expected = [
        (name, count, n_total)
        for name, count in counts.items()
        if count * 200 >= n_total
    ]
    assert_same_rows(distribution.approx_heavy_recipients(spark, data_dir), expected)


def test_watchlist_screen_has_no_false_negatives_and_few_false_positives(
    spark, data_dir, raw
):
    fraud_transfers = [
        row for row in raw if (row["type"], row["isFraud"]) == ("TRANSFER", 1)
    ]
    watchlisted = {row["nameDest"] for row in fraud_transfers} - {None}
    screened = watchlist.approx_watchlist_screen(spark, data_dir).collect()
    assert len(screened) == len(read_table(data_dir, "transaction_loads"))
    positives, negatives = (
        {row.nameDest for row in screened if row.maybe_listed is flag}
        for flag in (True, False)
    )
    assert positives | negatives == {row.nameDest for row in screened}
    assert not negatives & (watchlisted | positives) and None not in positives
    assert len(positives - watchlisted) <= max(3, len(negatives) / 100)


def test_stratified_sample_is_uniform_weighted_and_deterministic(spark, data_dir, raw):
    strata = {
        key: set(ids)
        for key, ids in group_by_type_and_label(raw, "transactionID").items()
    }
    sample = collect_rows(sampling.review_sample(spark, data_dir))
    assert len(sample) == sum(min(len(ids), 100) for ids in strata.values())
    for key, ids in strata.items():
        sample_by_id, median_id = {
            row[2]: row[3:] for row in sample if row[:2] == key
        }, median(ids)
        assert len(sample_by_id) == min(len(ids), 100) and sample_by_id.keys() <= ids
        assert set(sample_by_id.values()) == {(len(ids), len(ids) / len(sample_by_id))}
        assert (
            len(ids) <= 100
            or 25 <= sum(txn_id <= median_id for txn_id in sample_by_id) <= 75
        )
    staging_df = to_staging(datasets.raw_transactions(spark, data_dir))
    assert_same_rows(
        sampling.stratified_sample(staging_df.union(staging_df).repartition(3)), sample
    )
