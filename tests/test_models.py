"""Predictive jobs: known signals in made-up tables, exact forecast arithmetic."""

from __future__ import annotations

import datetime as dt
from decimal import ROUND_HALF_UP, Decimal

from pyspark.sql import functions as F

from fundlens import jobs
from fundlens.models import risk
from fundlens.models.features import bill_features
from fundlens.models.forecast import fund_balance_forecast
from fundlens.operators.cashflow import fund_monthly_cash_flow
from fundlens.operators.ledger import request_outflows
from fundlens.rules import DEFAULT_RULES
from fundlens.sources.catalog import Catalog
from tests.builders import catalog, money, ts

AS_OF = ts("2025-07-01")


def _bill(number, member, due, settled, fund=1, **more):
    return {"bill_id": number, "fund_id": fund, "member_id": member, "is_active": True, "account_type": "SPDX",
            "original_due_at": ts(due), "settled_at": ts(settled), "paid_amount": money(10), "charge_types": [], **more}


def test_rescission_scores_every_live_fund(spark, sf001):
    out = jobs.rescission_risk_model(spark, sf001)
    live = Catalog.parquet(spark, sf001).funds.where(
        F.col("is_active").eqNullSafe(True) & (F.col("status").isNull() | ~F.col("status").isin(10, 11, 12))
    )
    assert sorted(r.fund_id for r in out.collect()) == sorted(r.fund_id for r in live.collect())
    assert out.where((F.col("rescission_risk") < 0) | (F.col("rescission_risk") > 1)).count() == 0


def test_rescission_risk_follows_late_payment(spark):
    """Made-up funds: those that pay late rescinded, the others held their ball."""
    funds, bills = [], []
    for fund in range(1, 81):
        pays_late = fund % 2 == 1
        status = (11 if pays_late else 12) if fund <= 40 else 5
        funds.append({"fund_id": fund, "franchise_id": 1, "status": status, "is_active": True, "client_type": 15, "plans": []})
        for i in range(5):
            settled = "2025-03-01" if pays_late and i != fund % 5 else "2025-01-05"
            bills.append(_bill(fund * 10 + i, fund, "2025-01-10", settled, fund))
    out = {r.fund_id: r.at_risk for r in risk.rescission_risk(catalog(spark, funds=funds, bills=bills)).collect()}
    assert out == {fund: fund % 2 == 1 for fund in range(41, 81)}


def test_late_settlement_scores_open_bills(spark, sf001):
    out = jobs.late_settlement_model(spark, sf001)
    open_bills = Catalog.parquet(spark, sf001).bills.where(F.col("is_active").eqNullSafe(True) & F.col("settled_at").isNull())
    assert out.count() == open_bills.count() == out.select("bill_id").distinct().count()
    assert out.join(open_bills, "bill_id", "left_anti").count() == 0
    assert out.where((F.col("original_due_at") < DEFAULT_RULES.as_of) & ~F.col("predicted_late")).count() == 0


def test_late_settlement_follows_the_members_habit(spark):
    """Made-up members: odd ones always pay late, even ones on time; each has a bill ahead."""
    bills = []
    for member in range(1, 41):
        for month in range(1, 7):
            day = "20" if member % 2 else "05"
            bills.append(_bill(member * 10 + month, member, f"2025-{month:02}-10", f"2025-{month:02}-{day}"))
        bills.append(_bill(member * 10, member, "2025-08-10", None))
    bills.append(_bill(1, 2, "2025-06-30", None))  # a good payer's bill that is already overdue
    out = {r.bill_id: r for r in risk.late_settlement(catalog(spark, bills=bills), AS_OF).collect()}
    assert out.pop(1).late_probability == 1.0
    assert {b: r.predicted_late for b, r in out.items()} == {m * 10: m % 2 == 1 for m in range(1, 41)}


def test_history_holds_only_bills_due_earlier(spark):
    bills = [
        _bill(1, 7, "2025-01-10", "2025-02-01"),  # late
        _bill(2, 7, "2025-02-10", "2025-02-01"),
        _bill(3, 7, "2025-02-10", None),  # overdue
        _bill(4, 7, "2025-03-10", None, is_active=False),  # cancelled: no outcome
        _bill(5, 7, "2025-08-10", None),
        _bill(6, 7, "2025-09-10", None),  # the bill before it has no outcome yet
        _bill(7, None, "2025-09-10", None),
    ]
    out = {r.bill_id: (r.late, r.member_history, round(r.member_late_ratio, 3))
           for r in bill_features(catalog(spark, bills=bills), AS_OF).collect()}
    assert out == {1: (1, 0, 0.5), 2: (0, 1, 0.667), 3: (1, 1, 0.667), 4: (None, 3, 0.6), 5: (None, 3, 0.6),
                   6: (None, 3, 0.6), 7: (None, 0, 0.5)}


def test_forecast_by_hand(spark):
    funds = [{"fund_id": i, "franchise_id": 1, "plans": [], "ball_at": ts(ball)}
             for i, ball in ((1, "2025-09-20"), (2, "2025-03-20"), (3, "2025-09-01"), (4, None))]
    bills = [_bill(10 * f + i, f, "2025-01-01", day, f, paid_amount=money(60))
             for f in (1, 2, 4) for i, day in enumerate(("2025-01-15", "2025-04-15", "2025-07-02"))]
    requests = [{"request_id": f, "fund_id": f, "is_enabled": True, "account_type": "SPDX", "receivable_amount": money(7),
                 "third_approved_at": ts("2025-06-01")} for f in (1, 2)]
    out = fund_balance_forecast(catalog(spark, funds=funds, bills=bills, payment_requests=requests), AS_OF)
    got = {r.fund_id: (r.known_balance, r.months_to_ball, r.forecast_balance) for r in out.collect()}
    # 120 over six months, two months ahead and 7 pending; the ball of fund 2 is past; fund 3 never moved money
    assert got == {1: (120, 2, 153), 2: (60, 0, 60), 3: (0, 2, 0)}


def test_forecast_matches_brute_force(spark, sf001):
    cat = Catalog.parquet(spark, sf001)
    cutoff = DEFAULT_RULES.as_of.date().replace(day=1)
    flow = fund_monthly_cash_flow(cat.bills, cat.payment_requests, cat.bank_fees, cat.transfers).collect()
    pending = {r.fund_id: r.pending_outflow or 0 for r in request_outflows(cat.payment_requests).collect()}

    def months(a: dt.date, b: dt.date) -> int:
        return (a.year - b.year) * 12 + a.month - b.month

    want = {}
    for fund in cat.funds.where("ball_at is not null").select("fund_id", "ball_at").collect():
        ball = fund.ball_at.date().replace(day=1)
        past = [r for r in flow if r.fund_id == fund.fund_id and r.month < min(ball, cutoff)]
        total = sum((r.net for r in past), Decimal(0))
        average = Decimal(0)
        if past:
            average = (total / months(min(ball, cutoff), min(r.month for r in past))).quantize(Decimal("0.01"), ROUND_HALF_UP)
        ahead = max(0, months(ball, cutoff))
        want[fund.fund_id] = total + average * ahead - (pending.get(fund.fund_id, 0) if ball >= cutoff else 0)
    assert {r.fund_id: r.forecast_balance for r in jobs.fund_balance_forecast(spark, sf001).collect()} == want
