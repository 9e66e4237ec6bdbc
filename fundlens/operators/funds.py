"""Fund populations of the reports and the fund-to-franchise join.

The four reports each admit a different set of funds, so there is deliberately no
shared "valid fund" filter.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fundlens.functions.expressions import effective_contract_date, member_target, status_label
from fundlens.functions.expressions import flag_label
from fundlens.functions.predicates import code_filter, flag_filter, list_filter, text_filter
from fundlens.rules import DEFAULT_RULES, OWN_ACCOUNT_LABELS, Rules


def fund_franchise_join(funds: DataFrame, franchises: DataFrame) -> DataFrame:
    """Funds with their franchise's attributes; funds of unknown franchises drop out.

    ``franchises`` is a dimension table; Spark broadcasts it when its measured size
    is under the broadcast threshold and falls back to a sort-merge join otherwise.
    """
    fr = franchises.select("franchise_id", "franchise_name", "category", "franchise_tax_id")
    return funds.join(fr, "franchise_id", "inner")


def funds_with_franchise(funds: DataFrame, franchises: DataFrame) -> DataFrame:
    return fund_franchise_join(funds, franchises).select(
        "fund_id", "fund_name", "franchise_id", "franchise_name", "category", "franchise_tax_id"
    )


def event_fund_franchises(franchises: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Franchises of the event-fund category, compared as exact text (' 2' fails)."""
    return franchises.where(code_filter("category", rules.fund_category))


def projection_scope(funds: DataFrame, franchises: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Funds the projection report may list.

    Live portfolio funds: client type 15 or 17, not test, not advisory-only, active,
    status known and not rescinding or rescinded.  NULL fails every test.
    """
    scoped = funds.where(
        list_filter("client_type", rules.portfolio_client_types)
        & flag_filter("is_test", False)
        & flag_filter("is_advisory_only", False)
        & flag_filter("is_active", True)
        & list_filter("status", rules.excluded_fund_statuses, negate=True)
    )
    fr = event_fund_franchises(franchises, rules).select("franchise_id", "franchise_name")
    return scoped.join(fr, "franchise_id", "inner")


def projection_scope_rows(funds: DataFrame, franchises: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    return projection_scope(funds, franchises, rules).select("fund_id", "franchise_id", "franchise_name")


def is_mirror_fund(rules: Rules = DEFAULT_RULES):
    """A mirror fund is recognised only by its name containing the marker text."""
    return F.coalesce(text_filter("fund_name", rules.mirror_fund_marker), F.lit(False))


def actuals_scope(funds: DataFrame, franchises: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Funds the actuals report may list, with the mirror-fund exceptions.

    Client type 15 or 17, or 16 for a mirror fund; not a test fund unless mirror.
    """
    mirror = F.col("is_mirror")
    scoped = (
        funds.where(
            flag_filter("is_active", True)
            & flag_filter("is_advisory_only", False)
            & list_filter("collection_portfolio", rules.collection_portfolios)
        )
        .withColumn("is_mirror", is_mirror_fund(rules))
        .where(
            (
                list_filter("client_type", rules.portfolio_client_types)
                | (code_filter("client_type", rules.mirror_client_type) & mirror)
            )
            & (flag_filter("is_test", False) | mirror)
        )
    )
    fr = event_fund_franchises(franchises, rules).select("franchise_id", "franchise_name")
    return scoped.join(fr, "franchise_id", "inner")


def actuals_scope_rows(funds: DataFrame, franchises: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    return actuals_scope(funds, franchises, rules).select("fund_id", "franchise_id", "is_mirror")


def profile_scope(funds: DataFrame, franchises: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Active funds of event-fund franchises, flagged with whether member metrics apply.

    Member metrics cover client type 15 funds that are not flagged as test.
    """
    fr = event_fund_franchises(franchises, rules).select("franchise_id")
    return (
        funds.where(flag_filter("is_active", True))
        .join(fr, "franchise_id", "left_semi")
        .withColumn(
            "in_metric_scope",
            code_filter("client_type", rules.metric_client_type).eqNullSafe(True)
            & ~flag_filter("is_test", True),
        )
    )


def profile_scope_rows(funds: DataFrame, franchises: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    return profile_scope(funds, franchises, rules).select("fund_id", "in_metric_scope")


def metric_scope_funds(funds: DataFrame, franchises: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Ids of the profile-scope funds whose member metrics are computed."""
    return profile_scope(funds, franchises, rules).where("in_metric_scope").select("fund_id")


def fund_labels(funds: DataFrame) -> DataFrame:
    """Member target, status label, own-account label and effective contract date."""
    return funds.select(
        "fund_id",
        member_target().alias("member_target"),
        status_label("status").alias("status_label"),
        flag_label("wants_own_account", *OWN_ACCOUNT_LABELS, null_is=OWN_ACCOUNT_LABELS[1]).alias(
            "own_account_label"
        ),
        effective_contract_date().alias("effective_contract_at"),
    )


def fund_plans(funds: DataFrame) -> DataFrame:
    """The plans each fund offers, one row per (fund, plan entry)."""
    return funds.select("fund_id", F.explode("plans").alias("p")).select(
        "fund_id", F.col("p.plan_id").alias("plan_id"), F.col("p.plan_value").alias("plan_value")
    )
