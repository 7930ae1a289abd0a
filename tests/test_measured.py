"""Measured metrics against the reports that they are taken from, and peer comparisons against a plain count."""

import os
from statistics import median

import pytest
from ledgerlens.operators import cohorts
from ledgerlens.plans import measured, metrics
from ledgerlens.sources.tables import read_table


def test_tenants_compare_with_their_vertical(spark, data_dir):
    root = os.path.join(data_dir, "odd")
    vertical = {r.tenant_id: r.vertical for r in read_table(spark, root, "accounts").collect() if r.vertical is not None}
    groups = {}
    for r in metrics.registry_metric_values(spark, root).collect():
        if r.basis == "measured" and r.tenant_id in vertical:
            groups.setdefault((vertical[r.tenant_id], r.metric_id), {})[r.tenant_id] = r.value
    expected = {(t, m): (v, value, len(peers), pytest.approx(median(peers.values())), 1 + sum(p > value for p in peers.values()))
                for (v, m), peers in groups.items() for t, value in peers.items()}
    got = measured.vertical_benchmarks(spark, root).collect()
    assert {(r.tenant_id, r.metric_id): (r.vertical, r.value, r.peers, r.peer_median, r["rank"]) for r in got} == expected
    assert len(got) == len(expected)


def test_retention_keeps_months_after_a_pause(spark):
    """Rows are made up for the test: nobody pays in March."""
    rows = [("t", 1, "2024-01-05", 10), ("t", 1, "2024-02-05", 10), ("t", 2, "2024-04-05", 10), ("t", 2, "2024-05-05", 5)]
    ledger = spark.createDataFrame(rows, "tenant_id string, user_id long, date string, revenue int").selectExpr(
        "tenant_id", "user_id", "CAST(date AS DATE) AS date", "CAST(revenue AS DECIMAL(18,2)) AS revenue", "'active' AS status")
    got = {r.month_start.month: r for r in cohorts.textbook_revenue_retention(ledger).collect()}
    assert {m: r.net_revenue_retention for m, r in got.items()} == {2: 100, 3: 0, 4: None, 5: 50}
    assert (got[3].logo_churn_rate, got[4].opening_customers) == (100, 0)
