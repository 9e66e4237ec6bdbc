"""Per-fund and per-bill features for the predictive jobs."""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fundlens.functions.predicates import flag_filter, lenient_member
from fundlens.operators.ledger import ledger_terms
from fundlens.rules import DEFAULT_RULES, Rules
from fundlens.sources.catalog import Catalog

SECONDS_PER_DAY = 86_400.0


def _days(later: str, earlier: str):
    return F.timestamp_diff("SECOND", F.col(earlier), F.col(later)) / F.lit(SECONDS_PER_DAY)


def fund_payment_features(cat: Catalog, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Payment behaviour of each fund: bills, lateness, members and money flows.

    Every input is reduced to fund grain before the joins; missing figures are 0.
    """
    settled = F.col("settled_at").isNotNull()
    late = settled & (F.col("settled_at") > F.col("original_due_at"))
    bills = cat.bills.groupBy("fund_id").agg(
        F.count(F.lit(1)).alias("bills"),
        F.avg(settled.cast("double")).alias("settled_ratio"),
        F.avg(F.when(settled, late.cast("double"))).alias("late_ratio"),
        F.avg(F.when(late, _days("settled_at", "original_due_at"))).alias("avg_days_late"),
        F.sum(F.when(settled, F.col("paid_amount"))).cast("double").alias("paid_total"),
    )
    members = cat.members.groupBy("fund_id").agg(
        F.count(F.lit(1)).alias("members"),
        F.avg((~lenient_member(rules)).cast("double")).alias("gone_ratio"),
    )
    terms = ledger_terms(cat.bills, cat.payment_requests, cat.bank_fees, cat.transfers, rules).select(
        "fund_id",
        (F.col("receipts") + F.col("transfer_in")).cast("double").alias("credit"),
        (F.col("pending_outflow") + F.col("cleared_outflow") + F.col("bank_fee_total") + F.col("transfer_out"))
        .cast("double")
        .alias("debit"),
    )
    funds = cat.funds.select(
        "fund_id",
        "franchise_id",
        "status",
        "is_active",
        F.col("budget").cast("double").alias("budget"),
        F.col("planned_members").cast("double").alias("planned_members"),
        (F.col("client_type") == F.lit(rules.metric_client_type)).cast("double").alias("metric_client"),
        F.col("client_type").isin(list(rules.portfolio_client_types)).cast("double").alias("portfolio_client"),
    )
    joined = funds.join(bills, "fund_id", "left").join(members, "fund_id", "left").join(terms, "fund_id", "left")
    numeric = [
        "budget", "planned_members", "metric_client", "portfolio_client", "bills", "settled_ratio", "late_ratio",
        "avg_days_late", "paid_total", "members", "gone_ratio", "credit", "debit",
    ]
    filled = joined.select(
        "fund_id", "franchise_id", "status", "is_active",
        *[F.coalesce(F.col(c).cast("double"), F.lit(0.0)).alias(c) for c in numeric],
    )
    return filled.withColumn("balance_per_budget", F.when(F.col("budget") > 0, (F.col("credit") - F.col("debit")) / F.col("budget")).otherwise(0.0)).withColumn(
        "paid_per_member", F.when(F.col("members") > 0, F.col("paid_total") / F.col("members")).otherwise(0.0)
    )


FUND_FEATURES = [
    "budget", "planned_members", "metric_client", "portfolio_client", "bills", "settled_ratio", "late_ratio",
    "avg_days_late", "paid_total", "members", "gone_ratio", "credit", "debit", "balance_per_budget",
    "paid_per_member",
]


def bill_features(cat: Catalog, as_of: _dt.datetime | None = None, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Per bill: its own terms, its fund's, and how its member paid the bills due before it.

    A bill due before ``as_of`` has a known outcome, ``late`` (1 when it was not settled
    by its due date, 0 otherwise); ``late`` is null for later bills and for inactive ones
    that were never settled.  Only known outcomes enter a member's history, and only
    those of bills due earlier, which are known by the time the bill itself is due.
    """
    due, settled = F.col("original_due_at"), F.col("settled_at")
    known = (due < F.lit(as_of or rules.as_of).cast("timestamp_ntz")) & (settled.isNotNull() | flag_filter("is_active", True))
    late = F.when(known, (settled.isNull() | (settled > due)).cast("double"))
    earlier = Window.partitionBy("member_id").orderBy("original_due_at").rowsBetween(Window.unboundedPreceding, -1)
    history = (
        cat.bills.where(F.col("member_id").isNotNull())
        .groupBy("member_id", "original_due_at")
        .agg(F.count(late).alias("bills"), F.coalesce(F.sum(late), F.lit(0.0)).alias("late_bills"))
        .select(
            "member_id",
            "original_due_at",
            F.sum("bills").over(earlier).alias("member_history"),
            F.sum("late_bills").over(earlier).alias("member_late"),
        )
    )
    member = cat.members.select("member_id", lenient_member(rules).cast("double").alias("member_eligible"))
    fund = cat.funds.select(
        "fund_id",
        (F.col("client_type") == F.lit(rules.metric_client_type)).cast("double").alias("metric_client"),
        F.col("budget").cast("double").alias("budget"),
    )
    bills = cat.bills.select(
        "bill_id", "fund_id", "member_id", "is_active", "original_due_at", "settled_at",
        late.alias("late"),
        F.size("charge_types").alias("charges"),
        (F.col("account_type") == F.lit(rules.account_type)).alias("on_account"),
        F.month("original_due_at").alias("due_month"),
    )
    rows = (
        bills.join(history, ["member_id", "original_due_at"], "left")
        .join(member, "member_id", "left")
        .join(fund, "fund_id", "left")
        .withColumn("member_late_ratio", (F.coalesce("member_late", F.lit(0.0)) + 1) / (F.coalesce("member_history", F.lit(0)) + 2))
    )
    return rows.select(
        "bill_id", "fund_id", "member_id", "is_active", "original_due_at", "settled_at", "late",
        *[F.coalesce(F.col(c).cast("double"), F.lit(0.0)).alias(c) for c in BILL_FEATURES],
    )


BILL_FEATURES = [
    "charges", "on_account", "due_month", "member_eligible", "metric_client", "budget", "member_history",
    "member_late_ratio",
]
