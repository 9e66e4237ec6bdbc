"""Members: eligibility, plan pricing, plan value and main-event headcount.

Member counts per fund are heavily skewed, so plan values are computed from
members pre-aggregated to (fund, plan, eligibility) before they meet the fund's
plan list.  That keeps one hot fund from becoming one huge join task, and the
join input shrinks from members to distinct fund plans.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fundlens.functions.expressions import month_start
from fundlens.functions.predicates import lenient_member, strict_member
from fundlens.operators.funds import fund_plans
from fundlens.rules import DEFAULT_RULES, Rules


def eligible_members(members: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Each member's lenient (plan value) and strict (headcount) eligibility."""
    return members.select(
        "member_id",
        "fund_id",
        lenient_member(rules).alias("lenient"),
        strict_member(rules).alias("strict"),
    )


def member_plan_join(members: DataFrame, funds: DataFrame, how: str = "inner") -> DataFrame:
    """Members with the value of their fund's entry for their plan, by (fund, plan).

    ``how="inner"`` drops members whose plan the fund does not list; ``"left"``
    keeps them with a NULL value.  A plan listed twice gives the member twice.
    """
    return members.join(fund_plans(funds), ["fund_id", "plan_id"], how)


def member_plan_values(members: DataFrame, funds: DataFrame) -> DataFrame:
    """Members priced by their fund's entry for their plan; unmatched members drop out."""
    return member_plan_join(members.select("member_id", "fund_id", "plan_id"), funds, "inner").select(
        "member_id", "fund_id", "plan_id", "plan_value"
    )


def _members_by_plan(members: DataFrame, rules: Rules) -> DataFrame:
    """Members counted per (fund, plan) as lenient and total; a partial aggregate."""
    lenient = lenient_member(rules)
    return (
        members.where(F.col("fund_id").isNotNull())
        .groupBy("fund_id", "plan_id")
        .agg(
            F.count_if(lenient).alias("lenient_members"),
            F.count(F.lit(1)).alias("all_members"),
        )
    )


def plan_value_conditional(members: DataFrame, funds: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Per fund with a priced member: the plan value of leniently eligible members.

    An ineligible priced member adds 0 but keeps its fund present.  The total is
    NULL only when every eligible member's plan value is NULL.
    """
    counted = _members_by_plan(members, rules).join(fund_plans(funds), ["fund_id", "plan_id"], "inner")
    lenient_n = F.col("lenient_members")
    other_n = F.col("all_members") - lenient_n
    return counted.groupBy("fund_id").agg(
        F.sum(
            F.when(lenient_n > 0, F.col("plan_value") * lenient_n)
        ).alias("_eligible_value"),
        F.sum(other_n).alias("_ineligible"),
    ).select(
        "fund_id",
        # Ineligible members add an explicit 0, so the sum is NULL only when no
        # member contributes a value and none is ineligible.
        F.round(
            F.when(
                F.col("_ineligible") > 0, F.coalesce(F.col("_eligible_value"), F.lit(0))
            ).otherwise(F.col("_eligible_value")),
            2,
        )
        .cast("decimal(28,2)")
        .alias("plan_value_total"),
    )


def plan_value_active(members: DataFrame, funds: DataFrame, metric_funds: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Per metric-scope fund: the plan value of leniently eligible members.

    A fund without members counts as one empty member and gets a NULL total; a fund
    whose members are all ineligible gets no row; members whose plan the fund does
    not list add NULL.
    """
    by_plan = _members_by_plan(members, rules).join(metric_funds.select("fund_id"), "fund_id", "left_semi")
    priced = by_plan.join(fund_plans(funds), ["fund_id", "plan_id"], "left")
    per_fund = priced.groupBy("fund_id").agg(
        F.sum("lenient_members").alias("_lenient"),
        F.sum(F.when(F.col("lenient_members") > 0, F.col("plan_value") * F.col("lenient_members"))).alias(
            "_value"
        ),
    )
    joined = metric_funds.select("fund_id").join(per_fund, "fund_id", "left")
    return joined.where(F.col("_lenient").isNull() | (F.col("_lenient") > 0)).select(
        "fund_id", F.col("_value").cast("decimal(28,2)").alias("plan_value_total")
    )


def plan_mix(members: DataFrame, funds: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Per fund and plan: leniently eligible members who chose it and their value.

    A plan that a fund lists twice counts its members once and the value of both entries.
    """
    counted = (
        members.where(lenient_member(rules) & F.col("fund_id").isNotNull())
        .groupBy("fund_id", "plan_id")
        .agg(F.count(F.lit(1)).alias("n"))
        .join(fund_plans(funds), ["fund_id", "plan_id"], "inner")
    )
    return counted.groupBy("fund_id", "plan_id").agg(
        F.max("n").alias("members"),
        F.max("plan_value").alias("plan_value"),
        F.sum(F.col("plan_value") * F.col("n")).cast("decimal(28,2)").alias("value_total"),
    )


def main_event_enrollments(contracted_events: DataFrame, members: DataFrame) -> DataFrame:
    """Distinct enrolments of members in a main event of their own fund."""
    enrolled = (
        contracted_events.where(F.col("is_main").eqNullSafe(True))
        .select("event_id", "fund_id", F.explode(F.array_distinct("member_ids")).alias("member_id"))
        .where(F.col("member_id").isNotNull())
    )
    return enrolled.join(members.select("member_id", "fund_id"), ["member_id", "fund_id"], "left_semi").select(
        "event_id", "fund_id", "member_id"
    )


def _strict_main_event_members(contracted_events, members, metric_funds, rules) -> DataFrame:
    """(fund, member) rows: strictly eligible members listed in a main event of their
    own metric-scope fund; repeats are kept."""
    strict = members.where(strict_member(rules)).select("member_id", "fund_id")
    listed = (
        contracted_events.where(F.col("is_main").eqNullSafe(True))
        .join(metric_funds.select("fund_id"), "fund_id", "left_semi")
        .select("fund_id", F.explode("member_ids").alias("member_id"))
        .where(F.col("member_id").isNotNull())
    )
    return listed.join(strict, ["member_id", "fund_id"], "left_semi")


def main_event_headcount(contracted_events, members, metric_funds, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Per metric-scope fund: distinct strictly eligible members in a main event.

    Distinct (fund, member) pairs come first: that step is keyed by member as well
    as fund, so a fund with a huge enrolment is spread over many tasks; the count
    per fund is then a partial aggregate.
    """
    pairs = _strict_main_event_members(contracted_events, members, metric_funds, rules).distinct()
    return pairs.groupBy("fund_id").agg(F.count(F.lit(1)).alias("main_event_members"))


def approx_main_event_headcount(
    contracted_events, members, metric_funds, rules: Rules = DEFAULT_RULES, rsd: float = 0.02
) -> DataFrame:
    """Main-event headcount estimated with HyperLogLog++ sketches.

    Each task keeps one fixed-size sketch per fund and only sketches are shuffled,
    so the cost does not grow with the number of enrolments per fund.
    """
    enrolled = _strict_main_event_members(contracted_events, members, metric_funds, rules)
    return enrolled.groupBy("fund_id").agg(
        F.approx_count_distinct("member_id", rsd).cast("bigint").alias("main_event_members")
    )


def payment_cohorts(members: DataFrame, bills: DataFrame, as_of: _dt.datetime | None = None, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Per month of joining and month since: how many of those who joined settled a bill in it.

    Only months that ended by ``as_of`` count.  Bills are reduced to one row for each member
    and month before they meet the members; months in which nobody paid are kept.
    """
    open_month = F.trunc(F.lit(as_of or rules.as_of).cast("timestamp_ntz").cast("date"), "month")
    joined = members.select("member_id", month_start("joined_at").alias("cohort_month"))
    paid = bills.where(F.col("settled_at") < open_month.cast("timestamp_ntz")).select("member_id", month_start("settled_at").alias("month")).distinct()
    since = F.months_between("month", "cohort_month").cast("int").alias("months_since")
    payers = paid.join(joined, "member_id").where("month >= cohort_month").groupBy("cohort_month", since).agg(F.count(F.lit(1)).alias("payers"))
    last = F.months_between(open_month, "cohort_month").cast("int") - 1
    cohorts = joined.where(F.col("cohort_month") < open_month).groupBy("cohort_month").agg(F.count(F.lit(1)).alias("members"))
    months = cohorts.select("cohort_month", F.explode(F.sequence(F.lit(0), last)).alias("months_since"), "members")
    n = F.coalesce("payers", F.lit(0).cast("bigint"))
    return months.join(payers, ["cohort_month", "months_since"], "left").select(
        "cohort_month", "months_since", "members", n.alias("payers"), (n / F.col("members")).alias("payer_share")
    )
