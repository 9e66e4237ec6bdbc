"""The four money ledgers of a fund and its balance.

Credits are settled bill receipts and incoming transfers; debits are payment
request outflows, bank fees and outgoing transfers.  Each ledger is reduced to
fund grain on its own (a partial aggregate before the shuffle) and only then
joined to funds, so ledgers never multiply each other.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fundlens.functions.expressions import money_sum, zero_fill
from fundlens.functions.predicates import code_filter, excludes_charge, flag_filter, milestone_filter
from fundlens.rules import DEFAULT_RULES, Rules

SUM_TYPE = "decimal(28,2)"
BALANCE_TYPE = "decimal(38,2)"


def money_zero() -> Column:
    """A zero of the stored money type.

    An untyped 0 would widen decimal(18,2) to decimal(20,2), which no longer fits a
    long and moves every row onto the slow arbitrary-precision path.
    """
    return F.lit(0).cast("decimal(18,2)")


def first_bill_due(bills: DataFrame) -> DataFrame:
    """Earliest original due date of each fund's active bills, paid or not."""
    return (
        bills.where(flag_filter("is_active", True))
        .groupBy("fund_id")
        .agg(F.min("original_due_at").alias("first_due_at"))
    )


def bills_without_charge(bills: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Bills none of whose charges has the excluding type, whatever their state."""
    return bills.where(excludes_charge("charge_types", rules.excluded_charge_type)).select(
        "bill_id", "fund_id", "member_id", "is_active", "account_type", "paid_amount", "settled_at"
    )


def collectable_bills(bills: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Active bills on the reported account type (exact text) without the excluding charge, paid or not."""
    return bills.where(
        flag_filter("is_active", True)
        & code_filter("account_type", rules.account_type)
        & excludes_charge("charge_types", rules.excluded_charge_type)
    )


def receipt_bills(bills: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Bills whose payment is a receipt: active, settled, on the reported account type
    (exact text) and free of the excluding charge type."""
    return bills.where(
        flag_filter("is_active", True)
        & code_filter("account_type", rules.account_type)
        & milestone_filter("settled_at")
        & excludes_charge("charge_types", rules.excluded_charge_type)
    ).select("bill_id", "fund_id", "paid_amount", "settled_at")


def settled_receipts(bills: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    return (
        receipt_bills(bills, rules)
        .groupBy("fund_id")
        .agg(money_sum("paid_amount").alias("receipts"))
    )


def outflow_requests(payment_requests: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Enabled requests on the reported account type, with value = receivable + bank fee."""
    return payment_requests.where(
        flag_filter("is_enabled", True) & code_filter("account_type", rules.account_type)
    ).withColumn(
        "value", F.coalesce(F.col("receivable_amount"), money_zero()) + F.coalesce(F.col("bank_fee"), money_zero())
    )


def request_outflows(payment_requests: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Pending (third approval, not cleared) and cleared outflows per fund.

    A cleared request counts whether or not it was approved; one with neither
    milestone counts nowhere.  A NULL fund id forms its own row.
    """
    cleared = milestone_filter("cleared_at")
    pending = milestone_filter("cleared_at", reached=False) & milestone_filter("third_approved_at")
    v = F.col("value")
    return (
        outflow_requests(payment_requests, rules)
        .groupBy("fund_id")
        .agg(
            money_sum(F.when(pending, v).otherwise(F.lit(0).cast("decimal(19,2)"))).alias("pending_outflow"),
            money_sum(F.when(cleared, v).otherwise(F.lit(0).cast("decimal(19,2)"))).alias("cleared_outflow"),
        )
    )


def spdx_bank_fees(bank_fees: DataFrame, bills: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Bank fee rows (repeats kept) whose bill is on the reported account type.

    A semi join: bills only filter fee rows, so a fee row is never duplicated.
    """
    on_type = bills.where(code_filter("account_type", rules.account_type)).select("bill_id")
    return bank_fees.join(on_type, "bill_id", "left_semi").select("bill_id", "fund_id", "amount", "charged_at")


def bank_fee_totals(bank_fees: DataFrame, bills: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Bank fees per fund, attributed to the fee row's own fund."""
    return (
        spdx_bank_fees(bank_fees, bills, rules)
        .groupBy("fund_id")
        .agg(money_sum("amount").alias("bank_fee_total"))
    )


def credit_test(rules: Rules = DEFAULT_RULES) -> Column:
    return F.col("direction") == F.lit(rules.credit_direction)


def debit_test(rules: Rules = DEFAULT_RULES) -> Column:
    """Any non-NULL direction other than the exact credit code ('cred' is a debit)."""
    return F.col("direction").isNotNull() & (F.col("direction") != F.lit(rules.credit_direction))


def transfer_totals(transfers: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Incoming and outgoing transfers per fund on the reported account type.

    Every delivered row counts as the source holds it, replays included.  A NULL
    direction lands on neither side.  A fund holding a large share of the feed is
    absorbed by the partial aggregate before the shuffle.
    """
    amount = F.col("amount")
    return (
        transfers.where(code_filter("account_type", rules.account_type))
        .groupBy("fund_id")
        .agg(
            money_sum(F.when(credit_test(rules), amount).otherwise(money_zero())).alias("transfer_in"),
            money_sum(F.when(debit_test(rules), amount).otherwise(money_zero())).alias("transfer_out"),
        )
    )


def active_bill_figures(bills: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """First due date and receipts per fund from one scan and one shuffle of bills.

    Both figures read only active bills; receipts add the receipt conditions.
    """
    receipt = (
        code_filter("account_type", rules.account_type)
        & milestone_filter("settled_at")
        & excludes_charge("charge_types", rules.excluded_charge_type)
    )
    return (
        bills.where(flag_filter("is_active", True))
        .groupBy("fund_id")
        .agg(
            F.min("original_due_at").alias("first_due_at"),
            money_sum(F.when(receipt, F.col("paid_amount"))).alias("receipts"),
        )
    )


LEDGER_TERMS = ["receipts", "transfer_in", "transfer_out", "pending_outflow", "cleared_outflow", "bank_fee_total"]


def ledger_terms(bills, payment_requests, bank_fees, transfers, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """All ledger terms per fund, outer-combined by fund id (NULL fund ids dropped),
    plus the first due date of the fund's active bills.

    The per-fund aggregates are unioned and re-aggregated instead of chained
    through full outer joins.  Each part is already hash-partitioned by fund id, so
    the union keeps that partitioning and the re-aggregation needs no shuffle.
    """
    zero = F.lit(0).cast(SUM_TYPE)
    no_date = F.lit(None).cast("timestamp_ntz")

    def shape(df: DataFrame, first_due_at: Column = no_date, **cols: Column) -> DataFrame:
        return df.where(F.col("fund_id").isNotNull()).select(
            "fund_id",
            first_due_at.alias("first_due_at"),
            *[(cols[n] if n in cols else zero).cast(SUM_TYPE).alias(n) for n in LEDGER_TERMS],
        )

    r = active_bill_figures(bills, rules)
    t = transfer_totals(transfers, rules)
    o = request_outflows(payment_requests, rules)
    b = bank_fee_totals(bank_fees, bills, rules)
    parts = (
        shape(r, first_due_at=F.col("first_due_at"), receipts=F.col("receipts"))
        .unionByName(shape(t, transfer_in=F.col("transfer_in"), transfer_out=F.col("transfer_out")))
        .unionByName(
            shape(o, pending_outflow=F.col("pending_outflow"), cleared_outflow=F.col("cleared_outflow"))
        )
        .unionByName(shape(b, bank_fee_total=F.col("bank_fee_total")))
    )
    return parts.groupBy("fund_id").agg(
        F.min("first_due_at").alias("first_due_at"),
        *[F.sum(n).cast(SUM_TYPE).alias(n) for n in LEDGER_TERMS],
    )


def balance_columns() -> list[Column]:
    """Credit, debit and projected balance from ledger terms; a missing term is 0."""

    def z(name: str) -> Column:
        return zero_fill(name)

    credit = (z("receipts") + z("transfer_in")).cast(BALANCE_TYPE)
    debit = (z("pending_outflow") + z("cleared_outflow") + z("bank_fee_total") + z("transfer_out")).cast(
        BALANCE_TYPE
    )
    return [
        credit.alias("total_credit"),
        debit.alias("total_debit"),
        (credit - debit).cast(BALANCE_TYPE).alias("projected_balance"),
    ]


def fund_balance(funds, bills, payment_requests, bank_fees, transfers, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Credit, debit and projected balance of every fund, regardless of report scope."""
    terms = ledger_terms(bills, payment_requests, bank_fees, transfers, rules)
    return funds.select("fund_id").join(terms, "fund_id", "left").select("fund_id", *balance_columns())
