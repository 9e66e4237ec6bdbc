"""Receipts allocated to requests: funds swept in several pieces, and sums that must add up on both sides."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from fundlens import jobs
from fundlens.operators import allocation
from fundlens.operators.ledger import outflow_requests, receipt_bills
from fundlens.sources.catalog import Catalog
from tests.builders import catalog, money, ts


def test_amounts_add_up_on_both_sides(spark, sf001):
    c = Catalog.parquet(spark, sf001)
    rows = jobs.receipt_allocation(spark, sf001).cache()
    value = F.col("value").cast("decimal(28,2)")
    for key, wanted in (
        ("bill_id", receipt_bills(c.bills).where("paid_amount > 0").select("bill_id", F.col("paid_amount").cast("decimal(28,2)"))),
        ("request_id", outflow_requests(c.payment_requests).where("cleared_at is not null and fund_id is not null and value > 0").select("request_id", value)),
    ):
        sums = rows.where(F.col(key).isNotNull()).groupBy(key).agg(F.sum("allocated_amount").cast("decimal(28,2)"))
        assert sums.exceptAll(wanted).count() == 0 == wanted.exceptAll(sums).count()
    both = rows.groupBy("fund_id").agg(F.max(F.col("bill_id").isNull()).alias("a"), F.max(F.col("request_id").isNull()).alias("b"))
    assert both.where("a and b").count() == 0


def test_a_receipt_is_split_over_requests(spark):
    bills = [
        {"bill_id": i, "fund_id": 1, "is_active": True, "account_type": "SPDX", "charge_types": [], "paid_amount": money(a), "settled_at": ts(t)}
        for i, a, t in ((1, 100, "2025-03-01"), (2, 50, "2025-01-01"), (3, 30, "2025-03-01"))
    ]
    requests = [
        {"request_id": i, "fund_id": 1, "is_enabled": True, "account_type": "SPDX", "receivable_amount": money(a), "cleared_at": ts(t)}
        for i, a, t in ((10, 70, "2025-02-01"), (11, 60, "2025-02-02"))
    ]
    c = catalog(spark, bills=bills, payment_requests=requests)
    got = allocation.receipt_allocation(c.bills, c.payment_requests).collect()
    assert sorted(((r.bill_id, r.request_id or 0, int(r.allocated_amount)) for r in got)) == [(1, 0, 20), (1, 10, 20), (1, 11, 60), (2, 10, 50), (3, 0, 30)]
