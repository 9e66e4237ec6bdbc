"""Forecast each fund's projected balance at its ball date.

The known balance is the sum of the fund's monthly reported-account cash flow, up to
the month of ``as_of`` or the month of the ball, whichever comes first.  A fund whose
ball is past keeps it.  For the others, the average monthly net (from the first
movement on, quiet months counting as 0) is added for every month left until the ball,
and outflows that are approved but not yet cleared are taken off.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fundlens.operators.cashflow import fund_monthly_cash_flow
from fundlens.operators.ledger import request_outflows
from fundlens.rules import DEFAULT_RULES, Rules
from fundlens.sources.catalog import Catalog


def fund_balance_forecast(cat: Catalog, as_of: _dt.datetime | None = None, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """One row for each fund with a ball date; funds without movements start from 0."""
    cutoff_month = F.trunc(F.to_date(F.lit(as_of or rules.as_of).cast("timestamp_ntz")), "month")
    ball_month = F.trunc(F.to_date("ball_at"), "month")
    funds = cat.funds.where(F.col("ball_at").isNotNull()).select(
        "fund_id",
        "ball_at",
        F.least(ball_month, cutoff_month).alias("known_until"),
        F.greatest(F.lit(0), F.months_between(ball_month, cutoff_month).cast("int")).alias("months_to_ball"),
        (ball_month >= cutoff_month).alias("ahead"),
    )
    history = (
        fund_monthly_cash_flow(cat.bills, cat.payment_requests, cat.bank_fees, cat.transfers, rules)
        .join(funds.select("fund_id", "known_until"), "fund_id")
        .where(F.col("month") < F.col("known_until"))
        .groupBy("fund_id")
        .agg(F.sum("net").alias("net"), F.min("month").alias("first_month"), F.count(F.lit(1)).alias("months"))
    )
    pending = request_outflows(cat.payment_requests, rules).select("fund_id", F.col("pending_outflow").alias("pending"))

    def amount(value: Column) -> Column:
        return F.coalesce(value, F.lit(0)).cast("decimal(38,2)")

    return (
        funds.join(history, "fund_id", "left")
        .join(pending, "fund_id", "left")
        .select(
            "fund_id",
            "ball_at",
            F.coalesce("months", F.lit(0)).alias("active_months"),
            F.coalesce(F.months_between("known_until", "first_month").cast("int"), F.lit(0)).alias("months_observed"),
            amount(F.col("net")).alias("known_balance"),
            "months_to_ball",
            amount(F.when(F.col("ahead"), F.col("pending"))).alias("pending_outflow"),
        )
        .withColumn("avg_monthly_net", amount(F.try_divide("known_balance", "months_observed")))
        .withColumn(
            "forecast_balance",
            amount(F.col("known_balance") + F.col("avg_monthly_net") * F.col("months_to_ball") - F.col("pending_outflow")),
        )
    )
