"""The four financial reports.

Each report takes a :class:`~fundlens.sources.catalog.Catalog` and returns an
unpaged, lazy DataFrame under plain column names; ``fundlens.plans.output`` pages
it, labels it and exports it.

* ``portfolio_projection``: live portfolio funds with budget, initial fee and its
  ratio, key dates and the plan value of eligible members.
* ``portfolio_actuals``: collected portfolio funds with the fee in force, total
  credit, total debit and projected balance from the four ledgers.
* ``fee_payments``: approved payment requests for the franchise fee services.
* ``fund_profile``: active funds with member target, status, main-event
  headcount, plan value, fees, own-account intent and related funds.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fundlens.functions.expressions import (
    effective_contract_date,
    fee_ratio,
    flag_label,
    member_target,
    round_money,
    status_label,
)
from fundlens.operators import fees, funds as fundops, ledger, members, payments
from fundlens.rules import DEFAULT_RULES, OWN_ACCOUNT_LABELS, Rules
from fundlens.sources.catalog import Catalog

PROJECTION_COLUMNS = [
    "franchise_name",
    "fund_id",
    "fund_name",
    "budget",
    "fee_ratio",
    "initial_fee",
    "effective_contract_at",
    "first_due_at",
    "ball_at",
    "plan_value_total",
]

ACTUALS_COLUMNS = [
    "franchise_name",
    "fund_id",
    "fund_name",
    "budget",
    "fee_ratio",
    "current_fee",
    "effective_contract_at",
    "first_due_at",
    "ball_at",
    "total_credit",
    "total_debit",
    "projected_balance",
]

PROFILE_COLUMNS = [
    "fund_id",
    "member_target",
    "status_label",
    "ball_at",
    "main_event_members",
    "plan_value_total",
    "initial_fee",
    "replanned_fee",
    "own_account_label",
    "related_funds",
]

# Sort keys that totally order each report, for stable paging.
REPORT_ORDER = {
    "portfolio_projection": ["fund_id", "initial_fee"],
    "portfolio_actuals": ["fund_id"],
    "fee_payments": ["fund_id", "request_id", "payee_id", "service_name", "item_name"],
    "fund_profile": ["fund_id"],
}

# Keys under which each report has one row.
REPORT_KEYS = {
    "portfolio_projection": ["fund_id", "initial_fee"],
    "portfolio_actuals": ["fund_id"],
    "fee_payments": ["request_id", "payee_id", "service_name", "item_name"],
    "fund_profile": ["fund_id"],
}


def portfolio_projection(cat: Catalog, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Projected portfolio: one row per live portfolio fund and distinct initial fee.

    A fund needs at least one member priced by one of its plans.  Initial-fee
    entries are not deduplicated: each distinct amount gives a row, and ``n``
    entries with the same amount multiply that row's plan value by ``n``.  The
    fee entries are reduced to (fund, amount, n) and joined after members are
    summed, which gives the same numbers without a member-by-fee blow-up.
    """
    scope = fundops.projection_scope(cat.funds, cat.franchises, rules)
    value = members.plan_value_conditional(cat.members, cat.funds, rules)
    fee_groups = fees.initial_fee_groups(cat.fund_fees, rules)
    due = ledger.first_bill_due(cat.bills)
    rows = (
        scope.join(value, "fund_id", "inner")
        .join(fee_groups, "fund_id", "left")
        .join(due, "fund_id", "left")
    )
    total = (F.col("plan_value_total") * F.coalesce(F.col("entries"), F.lit(1))).cast("decimal(28,2)")
    return rows.select(
        "franchise_name",
        "fund_id",
        "fund_name",
        "budget",
        fee_ratio("initial_fee", "budget").alias("fee_ratio"),
        "initial_fee",
        effective_contract_date().alias("effective_contract_at"),
        "first_due_at",
        "ball_at",
        total.alias("plan_value_total"),
    )


def portfolio_actuals_rows(cat: Catalog, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """The actuals report plus the franchise id, collection portfolio and client type of each fund."""
    scope = fundops.actuals_scope(cat.funds, cat.franchises, rules)
    fee = fees.current_fee(cat.fund_fees, rules)
    terms = ledger.ledger_terms(cat.bills, cat.payment_requests, cat.bank_fees, cat.transfers, rules)
    rows = scope.join(fee, "fund_id", "inner").join(terms, "fund_id", "left")
    return rows.select(
        "franchise_name",
        "fund_id",
        "fund_name",
        "budget",
        fee_ratio("current_fee", "budget", rounded=True).alias("fee_ratio"),
        "current_fee",
        effective_contract_date().alias("effective_contract_at"),
        "first_due_at",
        "ball_at",
        *ledger.balance_columns(),
        "franchise_id",
        "collection_portfolio",
        "client_type",
    )


def portfolio_actuals(cat: Catalog, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Actuals: credit, debit and projected balance of collected portfolio funds."""
    return portfolio_actuals_rows(cat, rules).select(ACTUALS_COLUMNS)


def fee_payments(cat: Catalog, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Approved fee payment requests, classed as advance or last instalment."""
    return payments.fee_payments(
        cat.payment_requests, cat.suppliers, cat.franchises, cat.payees, cat.funds, cat.op_catalog, rules
    )


def fund_profile(cat: Catalog, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Fund profile: one row per active fund of an event-fund franchise.

    Member metrics (headcount and plan value) are computed only for funds in the
    metric scope; other funds show 0 there but their real fees.
    """
    scope = fundops.profile_scope(cat.funds, cat.franchises, rules)
    metric = scope.where("in_metric_scope").select("fund_id")
    headcount = members.main_event_headcount(cat.contracted_events, cat.members, metric, rules)
    value = members.plan_value_active(cat.members, cat.funds, metric, rules)
    pivot = fees.fee_pivot(cat.fund_fees, rules)
    rows = (
        scope.join(headcount, "fund_id", "left")
        .join(value, "fund_id", "left")
        .join(pivot, "fund_id", "left")
    )
    zero_money = F.lit(0).cast("decimal(18,2)")
    return rows.select(
        "fund_id",
        member_target().alias("member_target"),
        status_label("status").alias("status_label"),
        "ball_at",
        F.coalesce(F.col("main_event_members"), F.lit(0)).cast("bigint").alias("main_event_members"),
        F.coalesce(round_money("plan_value_total"), F.lit(0).cast("decimal(28,2)")).alias("plan_value_total"),
        F.coalesce(F.col("initial_fee"), zero_money).alias("initial_fee"),
        F.coalesce(F.col("replanned_fee"), zero_money).alias("replanned_fee"),
        flag_label("wants_own_account", *OWN_ACCOUNT_LABELS, null_is=OWN_ACCOUNT_LABELS[1]).alias(
            "own_account_label"
        ),
        F.when(F.col("group_id").isNotNull(), F.col("related_funds")).alias("related_funds"),
    )


REPORTS = {
    "portfolio_projection": portfolio_projection,
    "portfolio_actuals": portfolio_actuals,
    "fee_payments": fee_payments,
    "fund_profile": fund_profile,
}
