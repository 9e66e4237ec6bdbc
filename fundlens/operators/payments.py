"""Payment requests: approval filters, parties, catalog lines and fee payments.

A request pays a supplier's payee for catalog services and items.  The fee
payment report keeps approved requests that pay for the franchise fee services;
the (service, item) lines of a request are resolved and filtered first, and only
the matching ones are joined to supplier, payee and fund.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fundlens.functions.expressions import (
    days_before_ball,
    flag_label,
    month_start,
    revenue_type,
    safe_ratio,
    supplier_document,
)
from fundlens.functions.predicates import after, fee_service_match, flag_filter, text_filter
from fundlens.operators.funds import event_fund_franchises
from fundlens.rules import DEFAULT_RULES, OWN_UNIT_LABELS, Rules


def approved_request_rows(payment_requests: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Requests approved a second time strictly after the cutoff, for new
    registrations, whose (non-NULL) description does not mention margin.

    The enabled flag and account type are deliberately not tested.
    """
    return payment_requests.where(
        after("second_approved_at", rules.approval_cutoff)
        & flag_filter("is_new_registration", True)
        & text_filter("description", rules.excluded_description_text, negate=True)
    )


def approved_requests(payment_requests: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    return approved_request_rows(payment_requests, rules).select(
        "request_id", "fund_id", "supplier_id", "second_approved_at", "description"
    )


def with_lines(requests: DataFrame, op_catalog: DataFrame) -> DataFrame:
    """``requests`` with a row for each pair of its distinct services and items, and their names.

    A NULL or empty list counts as one NULL id.  Both lists are expanded on the
    request's own row, so requests are read once and never joined to themselves.
    """
    services = op_catalog.select(F.col("entry_id").alias("service_id"), F.col("entry_name").alias("service_name"))
    items = op_catalog.select(F.col("entry_id").alias("item_id"), F.col("entry_name").alias("item_name"), "parent_service_id")
    parents = services.toDF("parent_service_id", "parent_service_name")
    return (
        requests.withColumn("service_id", F.explode_outer(F.array_distinct("service_ids")))
        .withColumn("item_id", F.explode_outer(F.array_distinct("item_ids")))
        .drop("service_ids", "item_ids")
        .join(services, "service_id", "left")
        .join(items, "item_id", "left")
        .join(parents, "parent_service_id", "left")
    )


def request_lines(payment_requests: DataFrame, op_catalog: DataFrame) -> DataFrame:
    """Each request's (service, item) pairs with service, item and parent-service names."""
    return with_lines(payment_requests.select("request_id", "service_ids", "item_ids"), op_catalog).select(
        "request_id", "service_id", "service_name", "item_id", "item_name", "parent_service_name"
    )


def fee_service_requests(payment_requests: DataFrame, op_catalog: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Requests paying for the fee services, with the number of matching pairs."""
    return (
        request_lines(payment_requests, op_catalog)
        .where(fee_service_match("service_name", "parent_service_name", rules))
        .groupBy("request_id")
        .agg(F.count(F.lit(1)).alias("matching_pairs"))
    )


def request_party_rows(
    payment_requests, suppliers, franchises, payees, funds, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Requests of enabled suppliers of event-fund franchises, with payees and fund.

    The payee join compares the request's payee reference with the payee's
    *supplier* id, as the operational system does; it may match several payees.
    A request without a matching payee or fund keeps NULLs there.
    """
    sup = suppliers.where(flag_filter("is_enabled", True)).select(
        "supplier_id",
        "supplier_name",
        "supplier_type",
        "company_tax_id",
        "person_tax_id",
        "is_own_unit",
        "classification",
        "category_name",
        F.col("franchise_id").alias("supplier_franchise_id"),
    )
    fr = event_fund_franchises(franchises, rules).select(
        F.col("franchise_id").alias("supplier_franchise_id"), "franchise_name", "franchise_tax_id"
    )
    pay = payees.select(F.col("supplier_id").alias("payee_ref"), "payee_id", "payee_name")
    fnd = funds.select("fund_id", "fund_name", "ball_at")
    return (
        payment_requests.join(sup, "supplier_id", "inner")
        .join(fr, "supplier_franchise_id", "inner")
        .join(pay, "payee_ref", "left")
        .join(fnd, "fund_id", "left")
    )


def request_parties(payment_requests, suppliers, franchises, payees, funds, rules: Rules = DEFAULT_RULES) -> DataFrame:
    return request_party_rows(payment_requests, suppliers, franchises, payees, funds, rules).select(
        "request_id",
        "fund_id",
        "supplier_id",
        "supplier_name",
        "franchise_name",
        "franchise_tax_id",
        "category_name",
        "payee_id",
        "payee_name",
        "fund_name",
        "ball_at",
    )


FEE_PAYMENT_COLUMNS = [
    "fund_id",
    "fund_name",
    "franchise_name",
    "supplier_name",
    "category_name",
    "payable_amount",
    "second_approved_at",
    "franchise_tax_id",
    "supplier_id",
    "supplier_type",
    "supplier_document",
    "own_unit_label",
    "classification",
    "payee_id",
    "payee_name",
    "request_id",
    "service_name",
    "description",
    "ball_at",
    "revenue_type",
    "item_name",
    "cleared_at",
]


def fee_payments(
    payment_requests, suppliers, franchises, payees, funds, op_catalog, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Approved fee payment requests with supplier, payee, service and item.

    ``payable_amount`` repeats on every row of a request and is not additive over
    rows.  Identical rows are output once.
    """
    lines = with_lines(approved_request_rows(payment_requests, rules), op_catalog).where(
        fee_service_match("service_name", "parent_service_name", rules)
    )
    rows = request_party_rows(lines, suppliers, franchises, payees, funds, rules)
    return rows.select(
        "fund_id",
        "fund_name",
        "franchise_name",
        "supplier_name",
        "category_name",
        "payable_amount",
        "second_approved_at",
        "franchise_tax_id",
        "supplier_id",
        "supplier_type",
        supplier_document().alias("supplier_document"),
        flag_label("is_own_unit", *OWN_UNIT_LABELS, null_is=OWN_UNIT_LABELS[0]).alias("own_unit_label"),
        "classification",
        "payee_id",
        "payee_name",
        "request_id",
        "service_name",
        "description",
        "ball_at",
        revenue_type(days_before_ball(), rules).alias("revenue_type"),
        "item_name",
        "cleared_at",
    ).distinct()


def supplier_documents(suppliers: DataFrame) -> DataFrame:
    """Each supplier's tax document and own-unit label as the fee report shows them."""
    return suppliers.select(
        "supplier_id",
        supplier_document().alias("supplier_document"),
        flag_label("is_own_unit", *OWN_UNIT_LABELS, null_is=OWN_UNIT_LABELS[0]).alias("own_unit_label"),
    )


def request_revenue_type(payment_requests: DataFrame, funds: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Requests of known funds classed as last instalment or advance."""
    days = days_before_ball()
    return (
        payment_requests.select("request_id", "fund_id", "cleared_at")
        .join(funds.select("fund_id", "ball_at"), "fund_id", "inner")
        .select("request_id", "fund_id", days.alias("days_before_ball"))
        .withColumn("revenue_type", revenue_type("days_before_ball", rules))
    )


def supplier_fee_payment_totals(fee_payment_rows: DataFrame) -> DataFrame:
    """Per supplier: distinct fee payment requests and their amount, once per request."""
    per_request = fee_payment_rows.groupBy("supplier_id", "request_id").agg(
        F.max("supplier_name").alias("supplier_name"), F.max("payable_amount").alias("payable_amount")
    )
    return per_request.groupBy("supplier_id").agg(
        F.max("supplier_name").alias("supplier_name"),
        F.count(F.lit(1)).alias("requests"),
        F.coalesce(F.sum("payable_amount"), F.lit(0)).cast("decimal(28,2)").alias("payable_total"),
    )


def top_suppliers_by_payable(
    payment_requests: DataFrame, suppliers: DataFrame, top: int = 20, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """The ``top`` suppliers by payable amount of approved requests since the cutoff.

    The sort keeps only ``top`` rows per task before the final merge.
    """
    totals = (
        approved_request_rows(payment_requests, rules)
        .where(F.col("supplier_id").isNotNull())
        .groupBy("supplier_id")
        .agg(F.coalesce(F.sum("payable_amount"), F.lit(0)).cast("decimal(28,2)").alias("payable_total"))
    )
    best = totals.orderBy(F.desc("payable_total"), F.asc("supplier_id")).limit(top)
    ranked = best.withColumn(
        "rank", F.row_number().over(Window.orderBy(F.desc("payable_total"), F.asc("supplier_id"))).cast("int")
    )
    names = suppliers.select("supplier_id", "supplier_name")
    return ranked.join(names, "supplier_id", "left").select("rank", "supplier_id", "supplier_name", "payable_total")


def supplier_concentration(
    payment_requests: DataFrame, funds: DataFrame, suppliers: DataFrame, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Each franchise's suppliers by approved payable amount, with their single and running shares.

    A request counts for the franchise of its fund.  The ranking sorts one row per
    franchise and supplier, not requests.
    """
    totals = (
        approved_request_rows(payment_requests, rules)
        .where(F.col("supplier_id").isNotNull())
        .join(funds.select("fund_id", "franchise_id"), "fund_id")
        .groupBy("franchise_id", "supplier_id")
        .agg(F.coalesce(F.sum("payable_amount"), F.lit(0)).cast("decimal(28,2)").alias("payable_total"))
    )
    franchise = Window.partitionBy("franchise_id")
    best_first = franchise.orderBy(F.desc("payable_total"), "supplier_id")
    so_far = F.sum("payable_total").over(best_first.rowsBetween(Window.unboundedPreceding, Window.currentRow))
    ranked = totals.select(
        "*",
        F.row_number().over(best_first).alias("supplier_rank"),
        so_far.alias("so_far"),
        F.sum("payable_total").over(franchise).alias("franchise_total"),
    )
    return ranked.join(suppliers.select("supplier_id", "supplier_name"), "supplier_id", "left").select(
        "franchise_id",
        "supplier_rank",
        "supplier_id",
        "supplier_name",
        "payable_total",
        safe_ratio("payable_total", "franchise_total").alias("share"),
        safe_ratio("so_far", "franchise_total").alias("cumulative_share"),
    )


def fee_payment_timeline(fee_payment_rows: DataFrame) -> DataFrame:
    """Per fund and month of second approval: fee payment requests and their amount, once per request."""
    per_request = fee_payment_rows.groupBy("request_id").agg(
        F.max("fund_id").alias("fund_id"),
        month_start(F.max("second_approved_at")).alias("month"),
        F.max("payable_amount").alias("payable_amount"),
    )
    return per_request.groupBy("fund_id", "month").agg(
        F.count(F.lit(1)).alias("requests"),
        F.coalesce(F.sum("payable_amount"), F.lit(0)).cast("decimal(28,2)").alias("payable_total"),
    )


def request_status_counts(payment_requests: DataFrame) -> DataFrame:
    """Requests per fund by approval stage: open, second approval, third approval, cleared."""
    cleared = F.col("cleared_at").isNotNull()
    third = ~cleared & F.col("third_approved_at").isNotNull()
    second = ~cleared & F.col("third_approved_at").isNull() & F.col("second_approved_at").isNotNull()
    opened = ~cleared & F.col("third_approved_at").isNull() & F.col("second_approved_at").isNull()
    return payment_requests.groupBy("fund_id").agg(
        F.count_if(opened).alias("open"),
        F.count_if(second).alias("approved_2"),
        F.count_if(third).alias("approved_3"),
        F.count_if(cleared).alias("cleared"),
    )


def approval_to_clearing_lag(payment_requests: DataFrame) -> DataFrame:
    """Per clearing month: cleared requests and their lag in days from third approval."""
    lag = F.timestamp_diff("MICROSECOND", F.col("third_approved_at"), F.col("cleared_at")) / F.lit(86_400_000_000.0)
    return (
        payment_requests.where(F.col("third_approved_at").isNotNull() & F.col("cleared_at").isNotNull())
        .select(F.trunc(F.to_date("cleared_at"), "month").alias("month"), lag.alias("lag_days"))
        .groupBy("month")
        .agg(
            F.count(F.lit(1)).alias("requests"),
            F.avg("lag_days").alias("avg_lag_days"),
            F.max("lag_days").alias("max_lag_days"),
        )
    )
