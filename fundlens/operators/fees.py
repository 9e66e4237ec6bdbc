"""Fund fees: the fee in force, the fee pivot, duplicates and changes.

Every per-fund fee figure is one ``groupBy("fund_id")`` with conditional
aggregates, so Spark runs a partial aggregate before the shuffle and a fund with
many fee rows never lands in one task as raw rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fundlens.functions.expressions import fee_ratio
from fundlens.rules import DEFAULT_RULES, Rules


def _fee_rows(fund_fees: DataFrame, rules: Rules) -> DataFrame:
    return fund_fees.where(F.col("fee_type").isin(rules.initial_fee_type, rules.replanned_fee_type))


def fee_pivot(fund_fees: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Per fund with a fee of either type: the largest initial and replanned amounts.

    Written as conditional maxima rather than ``pivot`` so that it takes one shuffle.
    """
    t = F.col("fee_type")
    return (
        _fee_rows(fund_fees, rules)
        .groupBy("fund_id")
        .agg(
            F.max(F.when(t == rules.initial_fee_type, F.col("amount"))).alias("initial_fee"),
            F.max(F.when(t == rules.replanned_fee_type, F.col("amount"))).alias("replanned_fee"),
        )
    )


def current_fee(fund_fees: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """The fee in force per fund.

    Priority goes by the existence of an entry: any replanned entry wins, even with
    a NULL amount, and then the largest replanned amount is taken; otherwise the
    largest initial amount.  Computed as a single aggregate instead of ranking rows.
    """
    t = F.col("fee_type")
    agg = (
        _fee_rows(fund_fees, rules)
        .groupBy("fund_id")
        .agg(
            F.max((t == rules.replanned_fee_type).cast("int")).alias("_has_replanned"),
            F.max(F.when(t == rules.replanned_fee_type, F.col("amount"))).alias("_replanned"),
            F.max(F.when(t == rules.initial_fee_type, F.col("amount"))).alias("_initial"),
        )
    )
    return agg.select(
        "fund_id",
        F.when(F.col("_has_replanned") == 1, F.col("_replanned"))
        .otherwise(F.col("_initial"))
        .alias("current_fee"),
    )


def funds_with_fee(funds: DataFrame, fund_fees: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Funds joined to the fee in force; funds with no initial or replanned fee drop out."""
    return funds.select("fund_id", "fund_name", "budget").join(current_fee(fund_fees, rules), "fund_id", "inner")


def initial_fee_groups(fund_fees: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Initial-fee entries reduced to (fund, amount, entries); a NULL amount is a group."""
    return (
        fund_fees.where(F.col("fee_type") == rules.initial_fee_type)
        .groupBy("fund_id", "amount")
        .agg(F.count(F.lit(1)).alias("entries"))
        .withColumnRenamed("amount", "initial_fee")
    )


def fund_fee_ratios(funds: DataFrame, fund_fees: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Initial and current fee of each fund with a fee, as fractions of the budget."""
    both = fee_pivot(fund_fees, rules).join(current_fee(fund_fees, rules), "fund_id")
    return (
        funds.select("fund_id", "budget")
        .join(both, "fund_id", "inner")
        .select(
            "fund_id",
            "budget",
            "initial_fee",
            "current_fee",
            fee_ratio("initial_fee", "budget").alias("initial_ratio"),
            fee_ratio("current_fee", "budget", rounded=True).alias("current_ratio"),
        )
    )


def duplicate_fee_entries(fund_fees: DataFrame) -> DataFrame:
    """Fee entries repeating the same fund, type and amount (NULL amount included)."""
    return (
        fund_fees.groupBy("fund_id", "fee_type", "amount")
        .agg(F.count(F.lit(1)).alias("entries"), F.min("created_at").alias("first_created_at"))
        .where(F.col("entries") > 1)
    )


def fee_changes(fund_fees: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Funds whose replanned fee differs from the initial fee, with the change."""
    p = fee_pivot(fund_fees, rules).where(
        F.col("initial_fee").isNotNull()
        & F.col("replanned_fee").isNotNull()
        & (F.col("initial_fee") != F.col("replanned_fee"))
    )
    change = (F.col("replanned_fee") - F.col("initial_fee")).cast("decimal(19,2)")
    return p.select(
        "fund_id",
        "initial_fee",
        "replanned_fee",
        change.alias("change"),
        F.when(
            F.col("initial_fee") != 0, change.cast("double") / F.col("initial_fee").cast("double")
        ).alias("change_ratio"),
    )
