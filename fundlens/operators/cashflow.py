"""Time-resolved money movement: monthly cash flow, daily running balance, overdue bills.

Transfers are counted once per ``transfer_id`` here.  Deduplication happens after
filtering and projecting to the few columns needed, so the shuffle keyed by
transfer id carries as little as possible.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fundlens.functions.expressions import money_sum, month_start, safe_ratio
from fundlens.functions.predicates import code_filter, flag_filter
from fundlens.operators.ledger import (
    money_zero,
    SUM_TYPE,
    collectable_bills,
    credit_test,
    debit_test,
    outflow_requests,
    receipt_bills,
    spdx_bank_fees,
)
from fundlens.rules import DEFAULT_RULES, Rules
from fundlens.sources.storage import list_names, stored


def distinct_transfers(transfers: DataFrame, *columns: str | Column) -> DataFrame:
    """One row per transfer id, keeping ``columns``; replayed copies are identical.

    ``columns`` may be derived expressions: deriving compact values (a day, a
    signed amount) before deduplicating keeps the shuffle narrow.  Transfer ids are
    nearly all distinct, so a map-side partial aggregate would only build large
    hash tables without reducing the data; the rows are hash partitioned by
    transfer id first (AQE sizes the partitions), and the deduplication then runs
    within each partition without a second shuffle.
    """
    cols = [F.col("transfer_id"), *[F.col(c) if isinstance(c, str) else c for c in columns if not (isinstance(c, str) and c == "transfer_id")]]
    return transfers.select(cols).repartition("transfer_id").dropDuplicates(["transfer_id"])


def signed_amount(rules: Rules = DEFAULT_RULES) -> Column:
    """+amount for a credit, -amount for another non-NULL direction, else 0."""
    a = F.coalesce(F.col("amount"), money_zero())
    return F.when(credit_test(rules), a).when(debit_test(rules), -a).otherwise(money_zero())


def fund_monthly_cash_flow(bills, payment_requests, bank_fees, transfers, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Per fund and calendar month: reported-account money in and out by when it moved.

    Each source is aggregated to (fund, month) on its own, in its own money type,
    and the five fund-month aggregates are then combined.  They all arrive
    hash-partitioned by (fund, month), so the final combination needs no shuffle.
    """
    measures = ["receipts", "transfer_in", "transfer_out", "cleared_outflow", "bank_fees"]
    zero = F.lit(0).cast(SUM_TYPE)

    def part(df: DataFrame, ts: str, **vals: Column) -> DataFrame:
        sums = (
            df.where(F.col("fund_id").isNotNull())
            .select("fund_id", month_start(ts).alias("month"), *[v.alias(m) for m, v in vals.items()])
            .groupBy("fund_id", "month")
            .agg(*[F.coalesce(money_sum(m), zero).alias(m) for m in vals])
        )
        return sums.select("fund_id", "month", *[F.col(m) if m in vals else zero.alias(m) for m in measures])

    receipts = part(receipt_bills(bills, rules), "settled_at", receipts=F.col("paid_amount"))
    cleared = part(
        outflow_requests(payment_requests, rules).where(F.col("cleared_at").isNotNull()),
        "cleared_at",
        cleared_outflow=F.col("value"),
    )
    fees = part(spdx_bank_fees(bank_fees, bills, rules), "charged_at", bank_fees=F.col("amount"))
    moves = distinct_transfers(
        transfers.where(code_filter("account_type", rules.account_type)),
        "fund_id",
        "moved_at",
        F.when(credit_test(rules), F.col("amount")).otherwise(money_zero()).alias("t_in"),
        F.when(debit_test(rules), F.col("amount")).otherwise(money_zero()).alias("t_out"),
    )
    moved = part(moves, "moved_at", transfer_in=F.col("t_in"), transfer_out=F.col("t_out"))
    out = (
        receipts.unionByName(cleared)
        .unionByName(fees)
        .unionByName(moved)
        .groupBy("fund_id", "month")
        .agg(*[F.sum(m).cast(SUM_TYPE).alias(m) for m in measures])
    )
    net = (
        F.col("receipts") + F.col("transfer_in") - F.col("cleared_outflow") - F.col("bank_fees") - F.col("transfer_out")
    )
    return out.withColumn("net", net.cast("decimal(38,2)"))


def fund_running_balance(transfers: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Per fund and day: the reported-account transfer net and the running balance.

    Transfers are first reduced to fund-day grain, so the running-sum window sorts
    at most one row per day of each fund even for a fund with a huge feed.
    """
    moves = distinct_transfers(
        transfers.where(code_filter("account_type", rules.account_type)),
        "fund_id",
        F.to_date("moved_at").alias("day"),
        signed_amount(rules).alias("signed"),
    )
    daily = (
        moves.groupBy("fund_id", "day")
        .agg(money_sum("signed").alias("day_net"))
    )
    upto = Window.partitionBy("fund_id").orderBy("day").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return daily.withColumn("running_balance", F.sum("day_net").over(upto).cast("decimal(38,2)"))


def fund_collection_rate(bills: DataFrame, bill_amounts: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Per fund and month due: what was billed and what of it was paid, whenever that was.

    Bills without a billed amount are counted apart and left out of both sums.
    """
    rows = collectable_bills(bills, rules).join(bill_amounts, "bill_id", "left")
    priced = F.col("billed_amount").isNotNull()
    zero = F.lit(0).cast(SUM_TYPE)
    return (
        rows.groupBy("fund_id", month_start("original_due_at").alias("month"))
        .agg(
            F.count(F.lit(1)).alias("bills"),
            F.count_if(~priced).alias("unpriced_bills"),
            F.coalesce(money_sum("billed_amount"), zero).alias("billed_total"),
            F.coalesce(money_sum(F.when(priced & F.col("settled_at").isNotNull(), F.col("paid_amount"))), zero).alias("settled_total"),
        )
        .withColumn("collection_rate", safe_ratio("settled_total", "billed_total"))
    )


def fund_projected_cash_flow(
    funds: DataFrame,
    bills: DataFrame,
    bill_amounts: DataFrame,
    fund_balance: DataFrame,
    as_of: _dt.datetime | None = None,
    rules: Rules = DEFAULT_RULES,
) -> DataFrame:
    """Each fund's balance month by month if its bills due from ``as_of`` on are paid in full and on time.

    Every fund has a row for the month of ``as_of``, and one for each later month in
    which such a bill falls due.  Overdue bills are not expected to bring in anything.
    """
    start = F.lit(as_of or rules.as_of).cast("timestamp_ntz")
    expected = (
        collectable_bills(bills, rules)
        .where(F.col("settled_at").isNull() & (F.col("original_due_at") >= start))
        .join(bill_amounts, "bill_id", "left")
        .groupBy("fund_id", month_start("original_due_at").alias("month"))
        .agg(F.count(F.lit(1)).alias("n"), money_sum("billed_amount").alias("receipts"))
    )
    this_month = funds.select("fund_id", month_start(start).alias("month"), F.lit(0).alias("n"), F.lit(0).cast(SUM_TYPE).alias("receipts"))
    months = (
        this_month.unionByName(expected)
        .groupBy("fund_id", "month")
        .agg(F.sum("n").alias("expected_bills"), F.coalesce(F.sum("receipts"), F.lit(0)).cast(SUM_TYPE).alias("expected_receipts"))
    )
    so_far = F.sum("expected_receipts").over(Window.partitionBy("fund_id").orderBy("month"))
    closing = (F.col("projected_balance") + so_far).cast("decimal(38,2)")
    return (
        months.join(funds.select("fund_id", "ball_at"), "fund_id")
        .join(fund_balance.select("fund_id", "projected_balance"), "fund_id")
        .withColumn("closing_balance", closing)
        .select(
            "fund_id",
            "month",
            "expected_bills",
            (F.col("closing_balance") - F.col("expected_receipts")).cast("decimal(38,2)").alias("opening_balance"),
            "expected_receipts",
            "closing_balance",
            F.coalesce(F.col("month").cast("timestamp_ntz") > F.col("ball_at"), F.lit(False)).alias("after_ball"),
        )
    )


def overdue_bills(bills: DataFrame, as_of: _dt.datetime | None = None, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Per fund: active bills still unsettled and due strictly before ``as_of``."""
    due = F.col("original_due_at") < F.lit(as_of or rules.as_of).cast("timestamp_ntz")
    return (
        bills.where(flag_filter("is_active", True) & F.col("settled_at").isNull() & due)
        .groupBy("fund_id")
        .agg(F.count(F.lit(1)).alias("overdue_bills"), F.min("original_due_at").alias("oldest_due_at"))
    )


def member_payment_summary(bills: DataFrame, members: DataFrame) -> DataFrame:
    """Per member: bills issued and settled, amount paid on settled bills, last settlement.

    Bills are aggregated to member grain before they meet the members table.
    """
    settled = F.col("settled_at").isNotNull()
    per_member = (
        bills.where(F.col("member_id").isNotNull())
        .groupBy("member_id")
        .agg(
            F.count(F.lit(1)).alias("bills"),
            F.count_if(settled).alias("settled_bills"),
            money_sum(F.when(settled, F.col("paid_amount"))).alias("paid_total"),
            F.max("settled_at").alias("last_settled_at"),
        )
    )
    return members.select("member_id", "fund_id").join(per_member, "member_id", "left").select(
        "member_id",
        "fund_id",
        F.coalesce(F.col("bills"), F.lit(0)).cast("bigint").alias("bills"),
        F.coalesce(F.col("settled_bills"), F.lit(0)).cast("bigint").alias("settled_bills"),
        F.coalesce(F.col("paid_total"), F.lit(0)).cast("decimal(28,2)").alias("paid_total"),
        "last_settled_at",
    )


def daily_transfer_totals(transfers: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Per fund and movement day: credit, debit and the number of transfers.

    Used by the streaming job on each batch of on-time rows; over a static table it
    gives the same figures.
    """
    amount = F.col("amount")
    return (
        transfers.select("fund_id", F.to_date("moved_at").alias("day"), "direction", "amount")
        .groupBy("fund_id", "day")
        .agg(
            money_sum(F.when(credit_test(rules), F.coalesce(amount, money_zero())).otherwise(money_zero())).alias(
                "credit"
            ),
            money_sum(F.when(debit_test(rules), F.coalesce(amount, money_zero())).otherwise(money_zero())).alias(
                "debit"
            ),
            F.count(F.lit(1)).alias("transfers"),
        )
    )


def peak_arrears(
    bills: DataFrame, bill_amounts: DataFrame, as_of: _dt.datetime | None = None, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Per fund, the largest amount overdue at any midnight up to ``as_of``, the first day it stood so, and how many bills.

    A bill is overdue from the first midnight after it fell due until it is settled.
    These two days are its only effect, so the running totals pass over one row for each
    fund and day and not over bills.
    """
    last = F.to_date(F.lit(as_of or rules.as_of).cast("timestamp_ntz"))
    start = F.date_add(F.to_date("original_due_at"), 1)
    settled_day = F.to_date("settled_at")
    stop = F.when(F.col("settled_at") > settled_day.cast("timestamp_ntz"), F.date_add(settled_day, 1)).otherwise(settled_day)
    overdue = (
        bills.where(flag_filter("is_active", True) & (start <= last) & (F.col("settled_at").isNull() | (start < stop)))
        .select("bill_id", "fund_id", start.alias("start"), stop.alias("stop"))
        .join(bill_amounts.select("bill_id", F.coalesce("billed_amount", money_zero()).alias("amount")), "bill_id", "left")
    )
    amount = F.coalesce("amount", money_zero())
    changes = F.array(
        F.struct(F.col("start").alias("day"), amount.alias("amount"), F.lit(1).alias("bills")),
        F.struct(F.col("stop").alias("day"), (-amount).alias("amount"), F.lit(-1).alias("bills")),
    )
    daily = (
        overdue.select("fund_id", F.explode(changes).alias("change"))
        .select("fund_id", "change.*")
        .where(F.col("day") <= last)
        .groupBy("fund_id", "day")
        .agg(money_sum("amount").alias("amount"), F.sum("bills").alias("bills"))
    )
    upto = Window.partitionBy("fund_id").orderBy("day").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    standing = daily.select(
        "fund_id", "day", F.sum("amount").over(upto).cast(SUM_TYPE).alias("amount"), F.sum("bills").over(upto).alias("bills")
    ).where(F.col("bills") > 0)
    peak = F.max_by(F.struct("day", "amount", "bills"), F.struct("amount", -F.unix_date("day")))
    return standing.groupBy("fund_id").agg(peak.alias("peak")).select(
        "fund_id", F.col("peak.day").alias("peak_day"), F.col("peak.amount").alias("peak_amount"), F.col("peak.bills").alias("peak_bills")
    )


def fund_statement(bills, payment_requests, bank_fees, transfers, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Every dated movement of each fund, money in as a positive amount, with the balance after it.

    The balance before each day comes from daily sums, so only the movements of one day
    are put in order together, however many a fund has.  Movements without a fund, an
    amount or a direction are left out.
    """

    def part(df: DataFrame, kind: str, source: str, at: str, amount: Column) -> DataFrame:
        return df.select("fund_id", F.col(at).alias("happened_at"), F.lit(kind).alias("kind"), F.col(source).alias("source_id"), amount.cast(SUM_TYPE).alias("amount"))

    moves = distinct_transfers(
        transfers.where(code_filter("account_type", rules.account_type)),
        "fund_id", "moved_at",
        F.when(credit_test(rules), F.col("amount")).when(debit_test(rules), -F.col("amount")).alias("signed"),
    )
    cleared = outflow_requests(payment_requests, rules).where(F.col("cleared_at").isNotNull())
    rows = (
        part(receipt_bills(bills, rules), "receipt", "bill_id", "settled_at", F.col("paid_amount"))
        .unionByName(part(moves, "transfer", "transfer_id", "moved_at", F.col("signed")))
        .unionByName(part(cleared, "request", "request_id", "cleared_at", -F.col("value")))
        .unionByName(part(spdx_bank_fees(bank_fees, bills, rules), "bank_fee", "bill_id", "charged_at", -F.col("amount")))
        .where("fund_id is not null and amount is not null")
        .withColumn("day", F.to_date("happened_at"))
    )
    rows = stored(rows, "fund_statement")
    before = Window.partitionBy("fund_id").orderBy("day").rowsBetween(Window.unboundedPreceding, -1)
    days = rows.groupBy("fund_id", "day").agg(F.sum("amount").alias("net"))
    opening = days.select("fund_id", "day", F.coalesce(F.sum("net").over(before), F.lit(0)).cast("decimal(38,2)").alias("opening"))
    upto = Window.partitionBy("fund_id", "day").orderBy("happened_at", "kind", "source_id", "amount").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    balance = (F.col("opening") + F.sum("amount").over(upto)).cast("decimal(38,2)")
    return rows.join(opening, ["fund_id", "day"]).select("fund_id", "happened_at", "kind", "source_id", "amount", balance.alias("balance"))


def _booked(transfers: DataFrame, rules: Rules) -> DataFrame:
    """(fund_id, month, regular_net, late_transfers, late_net) by the month in which transfers arrived."""
    moves = distinct_transfers(
        transfers, "fund_id", month_start("loaded_at").alias("month"),
        (month_start("moved_at") < month_start("loaded_at")).alias("late"), signed_amount(rules).alias("signed"),
    )
    zero = money_zero()
    return moves.groupBy("fund_id", "month").agg(
        money_sum(F.when(~F.col("late"), F.col("signed")).otherwise(zero)).alias("regular_net"),
        F.count_if("late").alias("late_transfers"),
        money_sum(F.when(F.col("late"), F.col("signed")).otherwise(zero)).alias("late_net"),
    )


def transfer_month_close(transfers: DataFrame, table_path: str, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Each fund's monthly account of transfers, where a closed month stays as it was stored.

    Transfers are booked in the month in which they arrive.  A month closes when a transfer
    of a later month is there: it is then added to the table at ``table_path``, a partition
    for each month.  Later runs read only transfers that arrived after the closed months.
    The newest month is worked out anew each time and not stored.
    """
    spark = transfers.sparkSession
    counted = transfers.where(code_filter("account_type", rules.account_type))
    columns = "fund_id bigint, regular_net decimal(28,2), late_transfers bigint, late_net decimal(28,2), month date"
    names = [c.split()[0] for c in columns.split(", ")]
    if list_names(spark, table_path):
        last = spark.read.schema(columns).parquet(table_path).agg(F.max("month")).first()[0]
        if last is not None:
            counted = counted.where(F.col("loaded_at") >= F.add_months(F.lit(last), 1).cast("timestamp_ntz"))
    newest = counted.agg(month_start(F.max("loaded_at"))).first()[0]
    months = stored(_booked(counted, rules).select(names), "transfer_month_close")
    months.where(F.col("month") < F.lit(newest)).repartition("month").write.mode("append").partitionBy("month").parquet(table_path)
    rows = spark.read.schema(columns).parquet(table_path).unionByName(months.where(F.col("month") == F.lit(newest)))
    upto = Window.partitionBy("fund_id").orderBy("month").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    closing = F.sum(F.col("regular_net") + F.col("late_net")).over(upto).cast("decimal(38,2)")
    return rows.select("fund_id", "month", "regular_net", "late_transfers", "late_net", closing.alias("closing_balance"))
