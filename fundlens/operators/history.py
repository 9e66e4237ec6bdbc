"""Analyses of status histories: member churn, status when bills fell due, how long funds last and where they are heading."""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fundlens.functions.expressions import month_start, safe_ratio
from fundlens.rules import DEFAULT_RULES, Rules


def member_churn(members: DataFrame, status_changes: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Per fund and month: members present at its start and end, and those who joined and left between.

    A member's last entry in a month says whether they are present when the next month
    begins, so the history is first reduced to one row per member and month.  Months
    without entries repeat the count before them.
    """
    last = F.max(F.struct("changed_at", "change_id", "status"))["status"]
    gone = F.coalesce(F.col("status").isin(list(rules.excluded_member_statuses)), F.lit(False))
    by_month = Window.partitionBy("member_id").orderBy("month")
    moves = (
        status_changes.groupBy("member_id", month_start("changed_at").alias("month"))
        .agg(last.alias("status"))
        .select("member_id", "month", (~gone).alias("present"))
        .withColumn("before", F.coalesce(F.lag("present").over(by_month), F.lit(False)))
        .join(members.where(F.col("fund_id").isNotNull()).select("member_id", "fund_id"), "member_id")
        .groupBy("fund_id", "month")
        .agg(
            F.count_if(F.col("present") & ~F.col("before")).alias("joined"),
            F.count_if(~F.col("present") & F.col("before")).alias("left"),
        )
    )
    fund = Window.partitionBy("fund_id").orderBy("month")
    until = F.coalesce(F.add_months(F.lead("month").over(fund), -1), F.col("month"))
    counted = moves.select(
        "fund_id", "joined", "left",
        F.sum(F.col("joined") - F.col("left")).over(fund).alias("closing_members"),
        F.sequence("month", until, F.expr("interval 1 month")).alias("months"),
    )
    first = F.col("place") == 0
    return (
        counted.select("*", F.posexplode("months").alias("place", "month"))
        .withColumn("joined_members", F.when(first, F.col("joined")).otherwise(F.lit(0)))
        .withColumn("left_members", F.when(first, F.col("left")).otherwise(F.lit(0)))
        .withColumn("opening_members", F.col("closing_members") - F.col("joined_members") + F.col("left_members"))
        .select(
            "fund_id", "month", "opening_members", "joined_members", "left_members", "closing_members",
            safe_ratio("left_members", "opening_members").alias("churn_rate"),
        )
    )


def fund_rescission_survival(
    funds: DataFrame, status_changes: DataFrame, as_of: _dt.datetime | None = None, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Per client type, the share of funds not yet rescinding after each number of days.

    The Kaplan-Meier estimate: funds whose ball was held, or that are still running at
    ``as_of``, count as at risk up to their last day.  Funds are counted by duration
    before the running figures, so those sort days and not funds.
    """
    end = F.lit(as_of or rules.as_of).cast("timestamp_ntz")
    ends = F.col("status").isin([*rules.excluded_fund_statuses, rules.completed_fund_status])
    ending = F.min(F.when(ends, F.struct("changed_at", "change_id", "status")))
    observed = (
        status_changes.where(F.col("changed_at") < end)
        .groupBy("fund_id")
        .agg(F.min("changed_at").alias("start"), ending.alias("ending"))
        .join(funds.select("fund_id", "client_type"), "fund_id")
    )
    rescinds = F.coalesce(F.col("ending.status").isin(list(rules.excluded_fund_statuses)), F.lit(False))
    days = F.timestamp_diff("DAY", F.col("start"), F.coalesce("ending.changed_at", end))
    by_day = (
        observed.groupBy("client_type", days.alias("duration_days"))
        .agg(F.count(F.lit(1)).alias("funds"), F.count_if(rescinds).alias("rescinded"))
    )
    kind = Window.partitionBy("client_type")
    at_risk = F.sum("funds").over(kind.orderBy(F.desc("duration_days")))
    survival = F.product(1 - F.col("rescinded") / F.col("at_risk")).over(kind.orderBy("duration_days"))
    return (
        by_day.withColumn("at_risk", at_risk)
        .where(F.col("rescinded") > 0)
        .select("client_type", "duration_days", "at_risk", "rescinded", survival.alias("survival"))
    )


def bill_member_status(bills: DataFrame, status_changes: DataFrame) -> DataFrame:
    """Each bill with the status its member had when it fell due, and since when.

    Every entry of a history holds from its own time to that of the next, so a bill meets
    one entry at most.  Bills without a member, or due before the member's first entry,
    have neither status nor date.
    """
    history = Window.partitionBy("member_id").orderBy("changed_at", "change_id")
    entries = status_changes.select(
        "member_id",
        F.col("status").alias("status_at_due"),
        F.col("changed_at").alias("status_since"),
        F.lead("changed_at").over(history).alias("until"),
    )
    due = F.col("original_due_at")
    in_force = (
        (bills["member_id"] == entries["member_id"]) & (due >= F.col("status_since")) & (F.col("until").isNull() | (due < F.col("until")))
    )
    return bills.join(entries, in_force, "left").select(
        "bill_id", "fund_id", bills["member_id"], "original_due_at", "status_at_due", "status_since"
    )


def status_outlook(
    status_changes: DataFrame, as_of: _dt.datetime | None = None, months: int = 12, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Expected share of funds in each status in the coming months, if they keep changing as they have so far.

    Starts from the last month that ended by ``as_of``.  Moves from each month's end to the
    next are counted for every two statuses; a fund that stays counts as a move as well.
    Only these counts, one for each two status codes, are brought together to project them.
    """
    month_of = F.trunc(F.lit(as_of or rules.as_of).cast("timestamp_ntz").cast("date"), "month")
    base = F.add_months(month_of, -1)
    last = F.max(F.struct("changed_at", "change_id", "status"))["status"]
    history = Window.partitionBy("fund_id").orderBy("month")
    held = (
        status_changes.where(F.col("changed_at") < month_of.cast("timestamp_ntz"))
        .groupBy("fund_id", month_start("changed_at").alias("month"))
        .agg(last.alias("status"))
        .select("status", F.struct(F.lead("month").over(history).alias("month"), F.lead("status").over(history).alias("status")).alias("next"), "month")
    )
    stays = F.months_between(F.coalesce("next.month", base), "month").cast("bigint") - F.when(F.col("next.month").isNotNull(), 1).otherwise(0)
    moves = F.array(
        F.struct(F.col("status").alias("to"), stays.alias("n"), F.col("next.month").isNull().cast("bigint").alias("now")),
        F.struct(F.col("next.status").alias("to"), F.col("next.month").isNotNull().cast("bigint").alias("n"), F.lit(0).cast("bigint").alias("now")),
    )
    counts = (
        held.select("status", F.explode(moves).alias("move"))
        .groupBy("status", "move.to")
        .agg(F.sum("move.n").alias("n"), F.sum("move.now").alias("now"))
        .select("status", "to", "n", "now", base.alias("base"))
        .collect()
    )
    spark = status_changes.sparkSession
    columns = "months_ahead int, month date, status int, expected_share double"
    if not counts:
        return spark.createDataFrame([], columns)
    statuses = sorted({r["status"] for r in counts}, key=lambda s: (s is None, s))
    moved = {s: sum(r["n"] for r in counts if r["status"] == s) for s in statuses}
    funds = sum(r["now"] for r in counts)
    shares = {s: sum(r["now"] for r in counts if r["status"] == s) / funds for s in statuses}
    rows, month = [], counts[0]["base"]
    for ahead in range(months + 1):
        rows += [(ahead, month, s, shares[s]) for s in statuses]
        month = (month + _dt.timedelta(days=31)).replace(day=1)
        after = {s: shares[s] if not moved[s] else 0.0 for s in statuses}
        for r in counts:
            if r["n"]:
                after[r["to"]] += shares[r["status"]] * r["n"] / moved[r["status"]]
        shares = after
    return spark.createDataFrame(rows, columns)
