"""Runnable jobs: one function per query, each taking ``(spark, folder)``.

``folder`` holds the operational tables as ``{name}.parquet``.  Each job reads them
through a typed :class:`~fundlens.sources.catalog.Catalog` and returns a lazy
DataFrame, except the jobs that store data (ingest, streaming, export, refresh),
which do their writes in a fresh folder under the session's checkpoint folder and
return what they stored.
"""

from __future__ import annotations

from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession

from fundlens.operators import (
    allocation as _allocation,
    cashflow as _cashflow,
    fees as _fees,
    funds as _funds,
    graph as _graph,
    history as _history,
    identities as _identities,
    ledger as _ledger,
    members as _members,
    payments as _payments,
    quality as _quality,
    sketches as _sketches,
)
from fundlens.plans import output as _output, reports as _reports, rollups as _rollups
from fundlens.rules import DEFAULT_RULES
from fundlens.sources import ingest as _ingest
from fundlens.sources.catalog import Catalog
from fundlens.sources.storage import is_directory, run_folder, stored
from fundlens.streaming import fees as _fee_stream, transfers as _stream

PAGE_LIMIT = 5000
PAGE_OFFSET = 0


def _cat(spark: SparkSession, folder: str) -> Catalog:
    return Catalog.parquet(spark, folder)


def _metric_funds(c: Catalog) -> DataFrame:
    return _funds.metric_scope_funds(c.funds, c.franchises)


# Reports -------------------------------------------------------------------


def portfolio_projection(spark: SparkSession, folder: str) -> DataFrame:
    return _reports.portfolio_projection(_cat(spark, folder))


def portfolio_actuals(spark: SparkSession, folder: str) -> DataFrame:
    return _reports.portfolio_actuals(_cat(spark, folder))


def fee_payments(spark: SparkSession, folder: str) -> DataFrame:
    return _reports.fee_payments(_cat(spark, folder))


def fund_profile(spark: SparkSession, folder: str) -> DataFrame:
    return _reports.fund_profile(_cat(spark, folder))


def _page(name: str, spark: SparkSession, folder: str, limit: int, offset: int) -> DataFrame:
    df = _reports.REPORTS[name](_cat(spark, folder))
    return _output.report_page(df, _reports.REPORT_ORDER[name], limit, offset)


def portfolio_projection_page(spark, folder, limit: int = PAGE_LIMIT, offset: int = PAGE_OFFSET) -> DataFrame:
    return _page("portfolio_projection", spark, folder, limit, offset)


def portfolio_actuals_page(spark, folder, limit: int = PAGE_LIMIT, offset: int = PAGE_OFFSET) -> DataFrame:
    return _page("portfolio_actuals", spark, folder, limit, offset)


def fee_payments_page(spark, folder, limit: int = PAGE_LIMIT, offset: int = PAGE_OFFSET) -> DataFrame:
    return _page("fee_payments", spark, folder, limit, offset)


def fund_profile_page(spark, folder, limit: int = PAGE_LIMIT, offset: int = PAGE_OFFSET) -> DataFrame:
    return _page("fund_profile", spark, folder, limit, offset)


# Scopes and fund attributes ----------------------------------------------------


def projection_scope(spark: SparkSession, folder: str) -> DataFrame:
    c = _cat(spark, folder)
    return _funds.projection_scope_rows(c.funds, c.franchises)


def actuals_scope(spark: SparkSession, folder: str) -> DataFrame:
    c = _cat(spark, folder)
    return _funds.actuals_scope_rows(c.funds, c.franchises)


def profile_scope(spark: SparkSession, folder: str) -> DataFrame:
    c = _cat(spark, folder)
    return _funds.profile_scope_rows(c.funds, c.franchises)


def funds_with_franchise(spark: SparkSession, folder: str) -> DataFrame:
    c = _cat(spark, folder)
    return _funds.funds_with_franchise(c.funds, c.franchises)


def fund_labels(spark: SparkSession, folder: str) -> DataFrame:
    return _funds.fund_labels(_cat(spark, folder).funds)


# Fees ----------------------------------------------------------------------------


def current_fee(spark: SparkSession, folder: str) -> DataFrame:
    return _fees.current_fee(_cat(spark, folder).fund_fees)


def fee_pivot(spark: SparkSession, folder: str) -> DataFrame:
    return _fees.fee_pivot(_cat(spark, folder).fund_fees)


def funds_with_fee(spark: SparkSession, folder: str) -> DataFrame:
    c = _cat(spark, folder)
    return _fees.funds_with_fee(c.funds, c.fund_fees)


def fund_fee_ratios(spark: SparkSession, folder: str) -> DataFrame:
    c = _cat(spark, folder)
    return _fees.fund_fee_ratios(c.funds, c.fund_fees)


def duplicate_fee_entries(spark: SparkSession, folder: str) -> DataFrame:
    return _fees.duplicate_fee_entries(_cat(spark, folder).fund_fees)


def fee_changes(spark: SparkSession, folder: str) -> DataFrame:
    return _fees.fee_changes(_cat(spark, folder).fund_fees)


# Members ---------------------------------------------------------------------------


def eligible_members(spark: SparkSession, folder: str) -> DataFrame:
    return _members.eligible_members(_cat(spark, folder).members)


def member_plan_values(spark: SparkSession, folder: str) -> DataFrame:
    c = _cat(spark, folder)
    return _members.member_plan_values(c.members, c.funds)


def plan_value_conditional(spark: SparkSession, folder: str) -> DataFrame:
    c = _cat(spark, folder)
    return _members.plan_value_conditional(c.members, c.funds)


def plan_value_active(spark: SparkSession, folder: str) -> DataFrame:
    c = _cat(spark, folder)
    return _members.plan_value_active(c.members, c.funds, _metric_funds(c))


def plan_mix(spark: SparkSession, folder: str) -> DataFrame:
    c = _cat(spark, folder)
    return _members.plan_mix(c.members, c.funds)


def main_event_enrollments(spark: SparkSession, folder: str) -> DataFrame:
    c = _cat(spark, folder)
    return _members.main_event_enrollments(c.contracted_events, c.members)


def main_event_headcount(spark: SparkSession, folder: str) -> DataFrame:
    c = _cat(spark, folder)
    return _members.main_event_headcount(c.contracted_events, c.members, _metric_funds(c))


def approx_main_event_headcount(spark: SparkSession, folder: str) -> DataFrame:
    c = _cat(spark, folder)
    return _members.approx_main_event_headcount(c.contracted_events, c.members, _metric_funds(c))


def enrollment_rate(spark: SparkSession, folder: str) -> DataFrame:
    return _rollups.enrollment_rate(_cat(spark, folder))


def payment_cohorts(spark: SparkSession, folder: str, as_of: datetime | None = None) -> DataFrame:
    c = _cat(spark, folder)
    return _members.payment_cohorts(c.members, c.bills, as_of)


# Ledgers and balances -----------------------------------------------------------------


def first_bill_due(spark: SparkSession, folder: str) -> DataFrame:
    return _ledger.first_bill_due(_cat(spark, folder).bills)


def bills_without_charge(spark: SparkSession, folder: str) -> DataFrame:
    return _ledger.bills_without_charge(_cat(spark, folder).bills)


def receipt_bills(spark: SparkSession, folder: str) -> DataFrame:
    return _ledger.receipt_bills(_cat(spark, folder).bills)


def settled_receipts(spark: SparkSession, folder: str) -> DataFrame:
    return _ledger.settled_receipts(_cat(spark, folder).bills)


def request_outflows(spark: SparkSession, folder: str) -> DataFrame:
    return _ledger.request_outflows(_cat(spark, folder).payment_requests)


def spdx_bank_fees(spark: SparkSession, folder: str) -> DataFrame:
    c = _cat(spark, folder)
    return _ledger.spdx_bank_fees(c.bank_fees, c.bills)


def bank_fee_totals(spark: SparkSession, folder: str) -> DataFrame:
    c = _cat(spark, folder)
    return _ledger.bank_fee_totals(c.bank_fees, c.bills)


def transfer_totals(spark: SparkSession, folder: str) -> DataFrame:
    return _ledger.transfer_totals(_cat(spark, folder).transfers)


def fund_balance(spark: SparkSession, folder: str) -> DataFrame:
    c = _cat(spark, folder)
    return _ledger.fund_balance(c.funds, c.bills, c.payment_requests, c.bank_fees, c.transfers)


def fund_monthly_cash_flow(spark: SparkSession, folder: str) -> DataFrame:
    c = _cat(spark, folder)
    return _cashflow.fund_monthly_cash_flow(c.bills, c.payment_requests, c.bank_fees, c.transfers)


def fund_running_balance(spark: SparkSession, folder: str) -> DataFrame:
    return _cashflow.fund_running_balance(_cat(spark, folder).transfers)


def fund_statement(spark: SparkSession, folder: str) -> DataFrame:
    c = _cat(spark, folder)
    return _cashflow.fund_statement(c.bills, c.payment_requests, c.bank_fees, c.transfers)


def overdue_bills(spark: SparkSession, folder: str, as_of: datetime | None = None) -> DataFrame:
    return _cashflow.overdue_bills(_cat(spark, folder).bills, as_of)


def fund_collection_rate(spark: SparkSession, folder: str) -> DataFrame:
    c = _cat(spark, folder)
    return _cashflow.fund_collection_rate(c.bills, c.bill_amounts)


def fund_projected_cash_flow(spark: SparkSession, folder: str, as_of: datetime | None = None) -> DataFrame:
    c = _cat(spark, folder)
    balance = _ledger.fund_balance(c.funds, c.bills, c.payment_requests, c.bank_fees, c.transfers)
    return _cashflow.fund_projected_cash_flow(c.funds, c.bills, c.bill_amounts, balance, as_of)


def receipt_allocation(spark: SparkSession, folder: str) -> DataFrame:
    c = _cat(spark, folder)
    return _allocation.receipt_allocation(c.bills, c.payment_requests)


def peak_arrears(spark: SparkSession, folder: str, as_of: datetime | None = None) -> DataFrame:
    c = _cat(spark, folder)
    return _cashflow.peak_arrears(c.bills, c.bill_amounts, as_of)


def member_payment_summary(spark: SparkSession, folder: str) -> DataFrame:
    c = _cat(spark, folder)
    return _cashflow.member_payment_summary(c.bills, c.members)


def fund_metrics(spark: SparkSession, folder: str) -> DataFrame:
    return _rollups.fund_metrics(_cat(spark, folder))


def franchise_portfolio_summary(spark: SparkSession, folder: str) -> DataFrame:
    return _rollups.franchise_portfolio_summary(_cat(spark, folder))


def collection_portfolio_summary(spark: SparkSession, folder: str) -> DataFrame:
    return _rollups.collection_portfolio_summary(_cat(spark, folder))


def portfolio_totals(spark: SparkSession, folder: str) -> DataFrame:
    return _rollups.portfolio_totals(_cat(spark, folder))


def negative_balance_funds(spark: SparkSession, folder: str) -> DataFrame:
    return _rollups.negative_balance_funds(_cat(spark, folder))


def funds_missing_first_bill(spark: SparkSession, folder: str) -> DataFrame:
    return _rollups.funds_missing_first_bill(_cat(spark, folder))


def ball_readiness(spark: SparkSession, folder: str, as_of: datetime | None = None) -> DataFrame:
    return _rollups.ball_readiness(_cat(spark, folder), as_of)


# Status histories ------------------------------------------------------------------------


def member_churn(spark: SparkSession, folder: str) -> DataFrame:
    c = _cat(spark, folder)
    return _history.member_churn(c.members, c.member_status_changes)


def fund_rescission_survival(spark: SparkSession, folder: str, as_of: datetime | None = None) -> DataFrame:
    c = _cat(spark, folder)
    return _history.fund_rescission_survival(c.funds, c.fund_status_changes, as_of)


def bill_member_status(spark: SparkSession, folder: str) -> DataFrame:
    c = _cat(spark, folder)
    return _history.bill_member_status(c.bills, c.member_status_changes)


def status_outlook(spark: SparkSession, folder: str, as_of: datetime | None = None) -> DataFrame:
    return _history.status_outlook(_cat(spark, folder).fund_status_changes, as_of)


# Payment requests ------------------------------------------------------------------------


def approved_requests(spark: SparkSession, folder: str) -> DataFrame:
    return _payments.approved_requests(_cat(spark, folder).payment_requests)


def request_lines(spark: SparkSession, folder: str) -> DataFrame:
    c = _cat(spark, folder)
    return _payments.request_lines(c.payment_requests, c.op_catalog)


def request_parties(spark: SparkSession, folder: str) -> DataFrame:
    c = _cat(spark, folder)
    return _payments.request_parties(c.payment_requests, c.suppliers, c.franchises, c.payees, c.funds)


def fee_service_requests(spark: SparkSession, folder: str) -> DataFrame:
    c = _cat(spark, folder)
    return _payments.fee_service_requests(c.payment_requests, c.op_catalog)


def supplier_documents(spark: SparkSession, folder: str) -> DataFrame:
    return _payments.supplier_documents(_cat(spark, folder).suppliers)


def request_revenue_type(spark: SparkSession, folder: str) -> DataFrame:
    c = _cat(spark, folder)
    return _payments.request_revenue_type(c.payment_requests, c.funds)


def supplier_fee_payment_totals(spark: SparkSession, folder: str) -> DataFrame:
    return _payments.supplier_fee_payment_totals(_reports.fee_payments(_cat(spark, folder)))


def fee_payment_timeline(spark: SparkSession, folder: str) -> DataFrame:
    return _payments.fee_payment_timeline(_reports.fee_payments(_cat(spark, folder)))


def supplier_concentration(spark: SparkSession, folder: str) -> DataFrame:
    c = _cat(spark, folder)
    return _payments.supplier_concentration(c.payment_requests, c.funds, c.suppliers)


def top_suppliers_by_payable(spark: SparkSession, folder: str) -> DataFrame:
    c = _cat(spark, folder)
    return _payments.top_suppliers_by_payable(c.payment_requests, c.suppliers)


def request_status_counts(spark: SparkSession, folder: str) -> DataFrame:
    return _payments.request_status_counts(_cat(spark, folder).payment_requests)


def approval_to_clearing_lag(spark: SparkSession, folder: str) -> DataFrame:
    return _payments.approval_to_clearing_lag(_cat(spark, folder).payment_requests)


# Data quality ----------------------------------------------------------------------------


def dangling_references(spark: SparkSession, folder: str) -> DataFrame:
    return _quality.dangling_references(_cat(spark, folder))


def account_type_anomalies(spark: SparkSession, folder: str) -> DataFrame:
    return _quality.account_type_anomalies(_cat(spark, folder))


def replayed_transfers(spark: SparkSession, folder: str) -> DataFrame:
    return _quality.replayed_transfers(_cat(spark, folder).transfers)


def late_transfers(spark: SparkSession, folder: str) -> DataFrame:
    return _quality.late_transfers(_cat(spark, folder).transfers)


def bank_fee_fund_mismatch(spark: SparkSession, folder: str) -> DataFrame:
    c = _cat(spark, folder)
    return _quality.bank_fee_fund_mismatch(c.bank_fees, c.bills)


def supplier_identities(spark: SparkSession, folder: str) -> DataFrame:
    return _identities.supplier_identities(_cat(spark, folder).suppliers)


# Graph and sketches ------------------------------------------------------------------------


def related_fund_components(spark: SparkSession, folder: str) -> DataFrame:
    return _graph.related_fund_components(_cat(spark, folder).funds)


def transfer_amount_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    return _sketches.transfer_amount_quantiles(_cat(spark, folder).transfers)


def heavy_hitter_funds(spark: SparkSession, folder: str) -> DataFrame:
    return _sketches.heavy_hitter_funds(_cat(spark, folder).transfers)


def approx_payers_per_franchise(spark: SparkSession, folder: str) -> DataFrame:
    c = _cat(spark, folder)
    return _sketches.approx_payers_per_franchise(c.bills, c.funds)


def payer_counts_by_period(spark: SparkSession, folder: str, periods: list[tuple[date, date]] | None = None) -> DataFrame:
    c = _cat(spark, folder)
    daily = stored(_sketches.payer_summaries(c.bills, c.funds), "payer_counts_by_period")
    return _sketches.payers_in_periods(daily, periods if periods is not None else _sketches.recent_periods(DEFAULT_RULES.as_of.date()))


# Jobs that store data ------------------------------------------------------------------------


def table_ingest(spark: SparkSession, folder: str) -> DataFrame:
    return _ingest.table_ingest(spark, folder, run_folder(spark, "table_ingest"))


def _feed(spark: SparkSession, folder: str, table: str) -> tuple[str, str | None]:
    """Where the rows of a table land: the table's own folder, or its single file."""
    path = f"{folder.rstrip('/')}/{table}.parquet"
    if is_directory(spark, path):
        return path, None
    return folder, f"{table}.parquet"


def transfer_feed_ingest(spark: SparkSession, folder: str) -> DataFrame:
    run = run_folder(spark, "transfer_feed_ingest")
    source, pattern = _feed(spark, folder, "transfers")
    return _stream.ingest_transfer_feed(spark, source, f"{run}/table", f"{run}/checkpoint", pattern=pattern)


def transfer_balance_stream(spark: SparkSession, folder: str) -> DataFrame:
    run = run_folder(spark, "transfer_balance_stream")
    source, pattern = _feed(spark, folder, "transfers")
    return _stream.transfer_balance_stream(spark, source, f"{run}/table", f"{run}/checkpoint", pattern=pattern)


def daily_transfer_totals_stream(spark: SparkSession, folder: str) -> DataFrame:
    run = run_folder(spark, "daily_transfer_totals_stream")
    source, pattern = _feed(spark, folder, "transfers")
    return _stream.daily_transfer_totals_stream(
        spark, source, f"{run}/table", f"{run}/late", f"{run}/checkpoint", pattern=pattern
    )


def bank_fee_match_stream(spark: SparkSession, folder: str) -> DataFrame:
    run, closing = run_folder(spark, "bank_fee_match_stream"), run_folder(spark, "bank_fee_match_stream")
    feeds = _feed(spark, folder, "bank_fees"), _feed(spark, folder, "bills")
    return _fee_stream.match_bank_fees(spark, *feeds, f"{run}/table", closing, f"{run}/checkpoint")


def transfer_month_close(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Give the same ``out`` each month to keep closed months as they were stored."""
    return _cashflow.transfer_month_close(_cat(spark, folder).transfers, out or run_folder(spark, "transfer_month_close"))


def report_json_export(spark: SparkSession, folder: str, out: str | None = None, replace: bool = False) -> DataFrame:
    """With ``replace``, the report folders of an earlier run in ``out`` are replaced."""
    return _output.report_json_export(_cat(spark, folder), out or run_folder(spark, "report_json_export"), replace=replace)


def report_tables_refresh(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    return _output.report_tables_refresh(_cat(spark, folder), out or run_folder(spark, "report_tables_refresh"))


# Predictive jobs -------------------------------------------------------------------------------


def rescission_risk_model(spark: SparkSession, folder: str) -> DataFrame:
    from fundlens.models.risk import rescission_risk

    return rescission_risk(_cat(spark, folder))


def late_settlement_model(spark: SparkSession, folder: str, as_of: datetime | None = None) -> DataFrame:
    from fundlens.models.risk import late_settlement

    return late_settlement(_cat(spark, folder), as_of)


def fund_balance_forecast(spark: SparkSession, folder: str, as_of: datetime | None = None) -> DataFrame:
    from fundlens.models.forecast import fund_balance_forecast as forecast

    return forecast(_cat(spark, folder), as_of)
