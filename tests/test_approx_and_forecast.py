"""Approximate aggregates against exact counts, and the trend forecast against
series with a known answer."""

import math
import os

import duckdb
import pytest

from ledgerlens.operators import forecast
from ledgerlens.plans import engagement
from ledgerlens.plans import forecast as forecast_jobs


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_approx_monthly_active_users_within_five_percent(spark, data_dir, folder):
    root = os.path.join(data_dir, folder)
    exact = dict(((t, m), (u, n)) for t, m, u, n in duckdb.sql(f"""
        SELECT tenant_id, CAST(date_trunc('month', ts) AS DATE), count(DISTINCT user_id), count(*)
        FROM read_parquet('{root}/app_events.parquet') WHERE user_id IS NOT NULL GROUP BY ALL""").fetchall())
    got = {(r.tenant_id, r.month_start): r for r in engagement.approx_monthly_active_users(spark, root).collect()}
    assert set(got) == set(exact)
    for k, (users, n) in exact.items():
        assert got[k].events_total == n
        assert abs(got[k].approx_users - users) <= 0.05 * users, (k, got[k].approx_users, users)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_revenue_quantiles_rank_within_one_percent(spark, data_dir, folder):
    root = os.path.join(data_dir, folder)
    groups = {}
    for t, m, v in duckdb.sql(f"""
            SELECT tenant_id, CAST(date_trunc('month', date) AS DATE), CAST(revenue AS DOUBLE)
            FROM read_parquet('{root}/payments.parquet')
            WHERE user_id IS NOT NULL AND date IS NOT NULL AND status = 'active' AND revenue > 0""").fetchall():
        groups.setdefault((t, m), []).append(v)
    got = {(r.tenant_id, r.month_start): r for r in forecast_jobs.approx_revenue_quantiles(spark, root).collect()}
    assert set(got) == set(groups)
    for k, values in groups.items():
        values.sort()
        n = len(values)
        assert got[k].n_payments == n
        tol = max(1, math.ceil(0.01 * n))
        for q, v in ((0.5, got[k].p50), (0.9, got[k].p90), (0.99, got[k].p99)):
            target = math.ceil(q * n)
            ranks = [i + 1 for i, x in enumerate(values) if x == v]
            assert ranks and min(abs(r - target) for r in ranks) <= tol, (k, q, v)


def test_forecast_recovers_a_linear_trend(spark):
    # Made-up ledger: one tenant whose monthly active revenue grows by 100 a month.
    rows = [(i, 1, "t", 7, f"2024-{m:02d}-28", 1000 + 100 * m, "active") for i, m in enumerate(range(1, 10))]
    ledger = spark.createDataFrame(rows, "row_id long, upload_id long, tenant_id string, user_id long, "
                                         "date string, revenue int, status string") \
                  .selectExpr("row_id", "upload_id", "tenant_id", "user_id", "to_date(date) AS date",
                              "CAST(revenue AS DECIMAL(18,2)) AS revenue", "status")
    out = {r.horizon: r for r in forecast.mrr_forecast(ledger).collect()}
    assert sorted(out) == [1, 2, 3]
    # The clock (28 September) is not a month end, so September is left out.
    for h in (1, 2, 3):
        assert str(out[h].month_start) == f"2024-{8 + h:02d}-01"
        assert math.isclose(out[h].forecast_mrr, 1000 + 100 * (8 + h), rel_tol=1e-9)
        assert math.isclose(out[h].lower, out[h].upper, abs_tol=1e-6)
