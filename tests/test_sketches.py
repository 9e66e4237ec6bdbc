"""Approximate jobs stay within their error bounds of exact brute-force answers."""

from __future__ import annotations

import datetime as dt
import math

from pyspark.sql import functions as F

from fundlens import jobs
from fundlens.operators.cashflow import distinct_transfers
from fundlens.operators.sketches import heavy_hitter_funds, transfer_amount_quantiles
from fundlens.sources.catalog import Catalog
from tests.builders import money, table


def test_approx_headcount_close_to_exact(spark, sf001):
    exact = {r.fund_id: r.main_event_members for r in jobs.main_event_headcount(spark, sf001).collect()}
    approx = {r.fund_id: r.main_event_members for r in jobs.approx_main_event_headcount(spark, sf001).collect()}
    assert set(exact) == set(approx)
    errors = [abs(approx[k] - exact[k]) / exact[k] for k in exact]
    assert all(e <= 0.25 for e in errors)
    assert sum(e <= 0.10 for e in errors) >= 0.95 * len(errors)


def test_approx_payers_close_to_exact(spark, sf001):
    cat = Catalog.parquet(spark, sf001)
    paid = cat.bills.where(F.col("settled_at").isNotNull() & F.col("member_id").isNotNull())
    exact = {
        r.franchise_id: r.n
        for r in paid.join(cat.funds.select("fund_id", "franchise_id"), "fund_id")
        .groupBy("franchise_id")
        .agg(F.countDistinct("member_id").alias("n"))
        .collect()
    }
    approx = {r.franchise_id: r.payers for r in jobs.approx_payers_per_franchise(spark, sf001).collect()}
    assert set(exact) == set(approx)
    errors = [abs(approx[k] - exact[k]) / exact[k] for k in exact]
    assert all(e <= 0.15 for e in errors)
    assert sum(e <= 0.05 for e in errors) >= 0.95 * len(errors)


def test_quantiles_have_ranks_near_target(spark, sf001):
    cat = Catalog.parquet(spark, sf001)
    rows = distinct_transfers(cat.transfers, "account_type", "amount").where(F.col("amount").isNotNull())
    by_type: dict = {}
    for r in rows.select("account_type", "amount").collect():
        by_type.setdefault(r.account_type, []).append(r.amount)
    out = jobs.transfer_amount_quantiles(spark, sf001).collect()
    assert {r.account_type for r in out} == set(by_type)
    for r in out:
        values = sorted(by_type[r.account_type])
        n = len(values)
        assert r.transfers == n
        for q, v in ((0.5, r.p50), (0.9, r.p90), (0.99, r.p99)):
            target = math.ceil(q * n)
            lo = sum(1 for x in values if x < v) + 1
            hi = sum(1 for x in values if x <= v)
            assert v in values
            assert lo - 0.01 * n <= target <= hi + 0.01 * n, (r.account_type, q)


def test_heavy_hitters_cover_every_fund_over_one_percent(spark, sf001):
    cat = Catalog.parquet(spark, sf001)
    counts = {r.fund_id: r["count"] for r in cat.transfers.groupBy("fund_id").count().collect()}
    n = sum(counts.values())
    out = {r.fund_id: r for r in jobs.heavy_hitter_funds(spark, sf001).collect()}
    for fund, c in counts.items():
        if c >= 0.01 * n:
            assert fund in out
        if c < 0.005 * n:
            assert fund not in out
    for fund, r in out.items():
        assert abs(r.approx_rows - counts[fund]) <= 0.005 * n
        assert math.isclose(r.share, r.approx_rows / n)


def test_heavy_hitters_with_a_hot_fund_and_many_small_ones(spark):
    # made-up feed: fund 7 holds a third of the rows, 3 and 4 hold 2% each, 2000 funds one row each
    rows = [(7,)] * 1500 + [(3,)] * 90 + [(4,)] * 90 + [(1000 + i,) for i in range(2000)] + [(5,)] * 20
    df = spark.createDataFrame(rows, "fund_id bigint").repartition(6)
    out = {r.fund_id: r.approx_rows for r in heavy_hitter_funds(df).collect()}
    assert out == {7: 1500, 3: 90, 4: 90}


def test_quantiles_are_stored_amounts_even_where_doubles_cannot_tell(spark):
    amounts = ["1234567890123458.78", "1234567890123458.78", "1.00"]
    rows = [{"transfer_id": i, "fund_id": 1, "account_type": "SPDX", "amount": money(a)} for i, a in enumerate(amounts)]
    row = transfer_amount_quantiles(table(spark, "transfers", rows)).first()
    assert (row.transfers, row.p50, row.p90, row.p99) == (3, *[money("1234567890123458.78")] * 3)


def test_payers_of_any_period_come_from_stored_days(spark, sf001):
    cat = Catalog.parquet(spark, sf001)
    day = dt.date(2025, 6, 1)
    periods = [(day, day), (day - dt.timedelta(40), day), (dt.date(2024, 1, 1), dt.date(2027, 1, 1)), (day, day), (day, dt.date(2025, 5, 1))]
    got = {(r.franchise_id, r.first_day, r.last_day): r.payers for r in jobs.payer_counts_by_period(spark, sf001, periods).collect()}
    paid = cat.bills.where("settled_at is not null and member_id is not null").join(cat.funds.select("fund_id", "franchise_id"), "fund_id")
    exact = {}
    for a, b in set(periods):
        rows = paid.where(F.to_date("settled_at").between(a, b)).groupBy("franchise_id").agg(F.countDistinct("member_id").alias("n"))
        exact |= {(r.franchise_id, a, b): r.n for r in rows.collect()}
    assert set(got) == set(exact)
    errors = [abs(got[k] - exact[k]) / exact[k] for k in exact]
    assert max(errors) <= 0.15 and sum(e <= 0.05 for e in errors) >= 0.95 * len(errors)
    assert jobs.payer_counts_by_period(spark, sf001, []).count() == 0
    recent = {(r.first_day, r.last_day) for r in jobs.payer_counts_by_period(spark, sf001).collect()}
    assert recent == {(a, dt.date(2026, 3, 14)) for a in (dt.date(2026, 2, 13), dt.date(2025, 12, 15), dt.date(2025, 3, 15))}


def test_quantiles_go_to_the_transfers(spark, sf001):
    """Transfers are shuffled by their id alone, and never broadcast or gathered by account type."""
    plan = transfer_amount_quantiles(Catalog.parquet(spark, sf001).transfers)._jdf.queryExecution().sparkPlan().toString()
    assert "BroadcastHashJoin" in plan and "BuildRight" in plan and "SortMergeJoin" not in plan
