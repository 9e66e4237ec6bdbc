"""Analyses built on the reports: roll-ups, follow-up lists and readiness checks."""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fundlens.functions.expressions import member_target, safe_ratio
from fundlens.functions.predicates import flag_filter
from fundlens.operators import fees, funds as fundops, ledger, members
from fundlens.plans import reports
from fundlens.rules import DEFAULT_RULES, Rules
from fundlens.sources.catalog import Catalog

BALANCE_TYPE = "decimal(38,2)"


def franchise_portfolio_summary(cat: Catalog, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """The actuals report rolled up to franchises."""
    rows = reports.portfolio_actuals_rows(cat, rules)
    return rows.groupBy("franchise_id").agg(
        F.max("franchise_name").alias("franchise_name"),
        F.count(F.lit(1)).alias("funds"),
        F.sum("total_credit").cast(BALANCE_TYPE).alias("total_credit"),
        F.sum("total_debit").cast(BALANCE_TYPE).alias("total_debit"),
        F.sum("projected_balance").cast(BALANCE_TYPE).alias("projected_balance"),
    )


def collection_portfolio_summary(cat: Catalog, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Per collection portfolio: funds, summed projected balance, funds in the red."""
    rows = reports.portfolio_actuals_rows(cat, rules)
    return rows.groupBy("collection_portfolio").agg(
        F.count(F.lit(1)).alias("funds"),
        F.sum("projected_balance").cast(BALANCE_TYPE).alias("projected_balance"),
        F.count_if(F.col("projected_balance") < 0).alias("negative_funds"),
    )


def negative_balance_funds(cat: Catalog, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Actuals rows with a projected balance below zero, for collection follow-up."""
    return (
        reports.portfolio_actuals(cat, rules)
        .where(F.col("projected_balance") < 0)
        .select("fund_id", "franchise_name", "fund_name", "total_credit", "total_debit", "projected_balance")
    )


def funds_missing_first_bill(cat: Catalog, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Projection-scope funds without an active bill (their first due date is blank)."""
    active = cat.bills.where(flag_filter("is_active", True)).select("fund_id").distinct()
    return fundops.projection_scope_rows(cat.funds, cat.franchises, rules).join(active, "fund_id", "left_anti")


def enrollment_rate(cat: Catalog, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Per metric-scope fund: main-event headcount as a share of the member target."""
    metric = fundops.profile_scope(cat.funds, cat.franchises, rules).where("in_metric_scope")
    headcount = members.main_event_headcount(cat.contracted_events, cat.members, metric.select("fund_id"), rules)
    rows = metric.join(headcount, "fund_id", "left").select(
        "fund_id",
        F.coalesce(F.col("main_event_members"), F.lit(0)).cast("bigint").alias("main_event_members"),
        member_target().alias("member_target"),
    )
    return rows.withColumn("enrollment_rate", safe_ratio("main_event_members", "member_target"))


def ball_readiness(
    cat: Catalog, as_of: _dt.datetime | None = None, horizon_days: int = 90, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Profile funds whose ball falls in ``[as_of, as_of + horizon_days)``.

    Shows headcount against target and the fund's projected balance.
    """
    start = F.lit(as_of or rules.as_of).cast("timestamp_ntz")
    end = start + F.make_dt_interval(F.lit(horizon_days))
    profile = reports.fund_profile(cat, rules).where((F.col("ball_at") >= start) & (F.col("ball_at") < end))
    balance = ledger.fund_balance(
        cat.funds.join(profile.select("fund_id"), "fund_id", "left_semi"),
        cat.bills,
        cat.payment_requests,
        cat.bank_fees,
        cat.transfers,
        rules,
    )
    return profile.join(balance, "fund_id", "left").select(
        "fund_id",
        "ball_at",
        "member_target",
        "main_event_members",
        safe_ratio("main_event_members", "member_target").alias("fill_ratio"),
        "projected_balance",
    )


def attach_fund_metrics(funds: DataFrame, *metrics: DataFrame) -> DataFrame:
    """Left-join per-fund metric frames (each one row per fund) onto funds.

    Every metric is already at fund grain, so the joins cannot multiply rows and
    ledgers never multiply each other.
    """
    out = funds
    for metric in metrics:
        out = out.join(metric, "fund_id", "left")
    return out


def fund_metrics(cat: Catalog, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Every per-fund figure of the reports side by side, for every fund.

    Fees (initial, replanned, in force), first due date, the ledger terms and
    balance, main-event headcount and active plan value of metric-scope funds.
    Missing money and counts are 0; a fund without active bills has no first due
    date.
    """
    metric = fundops.metric_scope_funds(cat.funds, cat.franchises, rules)
    pivot = fees.fee_pivot(cat.fund_fees, rules)
    in_force = fees.current_fee(cat.fund_fees, rules)
    terms = ledger.ledger_terms(cat.bills, cat.payment_requests, cat.bank_fees, cat.transfers, rules)
    headcount = members.main_event_headcount(cat.contracted_events, cat.members, metric, rules)
    value = members.plan_value_active(cat.members, cat.funds, metric, rules)
    rows = attach_fund_metrics(cat.funds.select("fund_id", "fund_name"), pivot, in_force, terms, headcount, value)
    money = "decimal(18,2)"
    total = "decimal(28,2)"
    return rows.select(
        "fund_id",
        "fund_name",
        F.coalesce(F.col("initial_fee"), F.lit(0).cast(money)).alias("initial_fee"),
        F.coalesce(F.col("replanned_fee"), F.lit(0).cast(money)).alias("replanned_fee"),
        F.coalesce(F.col("current_fee"), F.lit(0).cast(money)).alias("current_fee"),
        "first_due_at",
        *[F.coalesce(F.col(n), F.lit(0).cast(total)).alias(n) for n in ledger.LEDGER_TERMS],
        *ledger.balance_columns(),
        F.coalesce(F.col("main_event_members"), F.lit(0)).cast("bigint").alias("main_event_members"),
        F.coalesce(F.col("plan_value_total"), F.lit(0).cast(total)).alias("plan_value_total"),
    )


def portfolio_totals(cat: Catalog, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """The actuals report totalled by franchise, collection portfolio and client type, with all subtotals.

    A null in one of the three columns covers all its values; the report lists no fund
    without them.
    """
    sums = {name: F.sum(name).cast("decimal(38,2)").alias(name) for name in ("total_credit", "total_debit", "projected_balance")}
    rows = reports.portfolio_actuals_rows(cat, rules)
    return rows.cube("franchise_id", "collection_portfolio", "client_type").agg(F.count(F.lit(1)).alias("funds"), *sums.values())
