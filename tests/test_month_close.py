"""Months of transfers that stay as they were once closed."""

from __future__ import annotations

import tempfile

from fundlens import jobs
from fundlens.operators.cashflow import transfer_month_close
from fundlens.sources.catalog import Catalog
from tests.compare import normalise


def test_closed_months_are_not_worked_out_again(spark, sf001):
    transfers, out = Catalog.parquet(spark, sf001).transfers, tempfile.mkdtemp()
    first = normalise(tuple(r) for r in transfer_month_close(transfers, out).collect())
    newest = transfers.selectExpr("trunc(max(loaded_at), 'month') as m").first().m
    rest = transfers.where(f"loaded_at >= timestamp_ntz'{newest}'")
    assert normalise(tuple(r) for r in transfer_month_close(rest, out).collect()) == first


def test_statement_adds_up_to_the_monthly_cash_flow(spark, sf001):
    months = jobs.fund_statement(spark, sf001).groupBy("fund_id", "happened_at", "amount").count()
    months = months.selectExpr("fund_id", "trunc(happened_at, 'month') as month", "amount * count as amount").groupBy("fund_id", "month").sum("amount")
    wanted = {(r.fund_id, r.month): r.net for r in jobs.fund_monthly_cash_flow(spark, sf001).collect()}
    got = {tuple(r)[:2]: r[2] for r in months.collect()}
    assert all(got.get(k, 0) == v for k, v in wanted.items()) and set(got) <= set(wanted)
