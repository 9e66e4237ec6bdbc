"""Approximate analytics with bounded memory per task.

Distinct counts use HyperLogLog++ (``approx_count_distinct``) and quantiles use
Greenwald-Khanna summaries (``percentile_approx``): each task keeps a fixed-size
sketch per group and only sketches cross the shuffle.
"""

from __future__ import annotations

from collections.abc import Iterable
from datetime import date, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fundlens.operators.cashflow import distinct_transfers


def transfer_amount_quantiles(transfers: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Approximate median, 90th and 99th percentile of transfer amounts per account type.

    ``accuracy`` bounds the rank error to about 1/accuracy of the group size; the
    returned values are amounts present in the data.
    """
    rows = distinct_transfers(transfers, "account_type", "amount").where(F.col("amount").isNotNull())
    q = F.percentile_approx("amount", [0.5, 0.9, 0.99], accuracy)
    found = rows.groupBy("account_type").agg(F.count(F.lit(1)).alias("transfers"), q.cast("array<double>").alias("q"))

    # percentile_approx works on doubles, which do not tell large amounts apart by cents:
    # look up the stored amount that each percentile stands for.  There is one row of
    # percentiles for each account type, so they go to the transfers and not the reverse.
    near = transfers.select(F.col("account_type").alias("type"), "amount", F.col("amount").cast("double").alias("as_double"))
    stored = near.join(F.broadcast(found), F.col("account_type").eqNullSafe(F.col("type")) & F.array_contains("q", F.col("as_double")))
    return stored.groupBy("account_type").agg(
        F.max("transfers").alias("transfers"),
        *(F.min(F.when(F.col("as_double") == F.col("q")[i], F.col("amount"))).alias(p) for i, p in enumerate(("p50", "p90", "p99"))),
    )


def heavy_hitter_funds(transfers: DataFrame, min_share: float = 0.01) -> DataFrame:
    """Funds producing at least ``min_share`` of all delivered transfer rows.

    Counts are exact: rows are counted by fund within each task before the shuffle,
    and the aggregate spills to disk, so memory stays bounded with any number of funds.
    """
    total = transfers.select(F.count(F.lit(1))).scalar()
    counts = transfers.groupBy("fund_id").agg(F.count(F.lit(1)).alias("approx_rows"))
    return counts.where(F.col("approx_rows") >= total * F.lit(min_share)).select(
        "fund_id", "approx_rows", (F.col("approx_rows") / total).cast("double").alias("share")
    )


def approx_payers_per_franchise(bills: DataFrame, funds: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Approximate distinct members per franchise who settled at least one bill."""
    paid = bills.where(F.col("settled_at").isNotNull() & F.col("member_id").isNotNull()).select(
        "fund_id", "member_id"
    )
    return (
        paid.join(funds.select("fund_id", "franchise_id"), "fund_id", "inner")
        .groupBy("franchise_id")
        .agg(F.approx_count_distinct("member_id", rsd).cast("bigint").alias("payers"))
    )


def payer_summaries(bills: DataFrame, funds: DataFrame, precision: int = 13) -> DataFrame:
    """(franchise_id, day, payers): a mergeable sketch of the members who paid that day.

    ``precision`` sets the size of a sketch: 2 ** precision buckets at most, for an error
    of about 1.04 / 2 ** (precision / 2).
    """
    paid = bills.where(F.col("settled_at").isNotNull() & F.col("member_id").isNotNull())
    return (
        paid.select("fund_id", "member_id", F.to_date("settled_at").alias("day"))
        .join(funds.select("fund_id", "franchise_id"), "fund_id")
        .groupBy("franchise_id", "day")
        .agg(F.hll_sketch_agg("member_id", precision).alias("payers"))
    )


def payers_in_periods(summaries: DataFrame, periods: Iterable[tuple[date, date]]) -> DataFrame:
    """Distinct payers per franchise for each period of days, both ends included, from :func:`payer_summaries` alone."""
    distinct = sorted(set(periods)) or [(date(1970, 1, 2), date(1970, 1, 1))]  # the latter holds no day
    all_periods = F.array(*(F.struct(F.lit(a).alias("first_day"), F.lit(b).alias("last_day")) for a, b in distinct))
    holding = F.filter(all_periods, lambda p: F.col("day").between(p["first_day"], p["last_day"]))
    return (
        summaries.select("franchise_id", "payers", F.inline(holding))
        .groupBy("franchise_id", "first_day", "last_day")
        .agg(F.hll_sketch_estimate(F.hll_union_agg("payers")).alias("payers"))
    )


def recent_periods(as_of: date, days: Iterable[int] = (30, 90, 365)) -> list[tuple[date, date]]:
    """The periods of so many days that end the day before ``as_of``."""
    return [(as_of - timedelta(n), as_of - timedelta(1)) for n in days]
