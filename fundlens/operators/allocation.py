"""Which receipts paid for which payment requests, first in, first out.

Laid end to end in order of time, a fund's receipts cover stretches of its running
total, and so do its requests.  A receipt pays for the requests whose stretches it
overlaps.  The overlaps come from one sweep over the places where stretches begin, so
receipts and requests are never paired to be tested.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fundlens.functions.expressions import money_sum
from fundlens.functions.predicates import milestone_filter
from fundlens.operators.ledger import SUM_TYPE, outflow_requests, receipt_bills
from fundlens.rules import DEFAULT_RULES, Rules

#: Receipts and requests that one sweep covers; funds with more are swept in several pieces.
SWEEP_ROWS = 100_000

_TOTAL = "decimal(38,2)"


def _stretches(rows: DataFrame) -> DataFrame:
    """Adds ``start`` and ``stop`` to (kind, fund_id, id, at, amount): the part of the running total each row covers.

    Totals of days are added up first, so that no window sorts more than one day of a fund.
    """
    keys = ["kind", "fund_id", "day"]
    dated = rows.withColumn("day", F.to_date("at"))
    earlier = Window.partitionBy("kind", "fund_id").orderBy("day").rowsBetween(Window.unboundedPreceding, -1)
    days = dated.groupBy(keys).agg(money_sum("amount").alias("total"))
    before = days.select(*keys, F.coalesce(F.sum("total").over(earlier), F.lit(0)).cast(_TOTAL).alias("before"))
    upto = Window.partitionBy(keys).orderBy("at", "id").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    stop = (F.col("before") + F.sum("amount").over(upto)).cast(_TOTAL)
    return dated.join(before, keys).withColumn("stop", stop).withColumn("start", (F.col("stop") - F.col("amount")).cast(_TOTAL))


def receipt_allocation(bills: DataFrame, payment_requests: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Per bill and request it pays for, the amount; what is left of either forms a row without the other.

    Receipts go in order of settlement and requests in order of clearing, ties by id.  A
    receipt may be later than the request it pays for.
    """
    receipts = receipt_bills(bills, rules).select(
        F.lit("bill").alias("kind"), "fund_id", F.col("bill_id").alias("id"), F.col("settled_at").alias("at"), F.col("paid_amount").alias("amount")
    )
    requests = outflow_requests(payment_requests, rules).where(milestone_filter("cleared_at")).select(
        F.lit("request").alias("kind"), "fund_id", F.col("request_id").alias("id"), F.col("cleared_at").alias("at"), F.col("value").alias("amount")
    )
    rows = receipts.unionByName(requests).where(F.col("fund_id").isNotNull() & (F.col("amount") > 0))

    sums = rows.groupBy("kind", "fund_id").agg(money_sum("amount").cast(_TOTAL).alias("total"), F.count(F.lit(1)).alias("n"))
    pieces = F.ceil(F.sum("n") / SWEEP_ROWS)
    funds = sums.groupBy("fund_id").agg(
        F.max("total").alias("end"), F.ceil(F.max("total") / pieces, F.lit(2)).cast(_TOTAL).alias("width")
    )
    piece = F.explode(F.expr("sequence(start div width, (stop - 0.01) div width)"))
    begin = F.greatest("start", F.col("piece") * F.col("width")).cast(_TOTAL)
    begins = (
        _stretches(rows).join(funds, "fund_id")
        .select("kind", "fund_id", "id", "start", "end", "width", piece.alias("piece"))
        .select("kind", "fund_id", "id", "end", "width", "piece", begin.alias("begin"))
    )
    over = sums.join(funds, "fund_id").select(
        "kind", "fund_id", F.lit(None).cast("bigint").alias("id"), "end", "width",
        F.expr("total div width").alias("piece"), F.col("total").alias("begin"),
    )
    sweep = Window.partitionBy("fund_id", "piece").orderBy("begin")
    upto = sweep.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    piece_end = F.least("end", (F.col("piece") + 1) * F.col("width"))

    def current(kind: str):
        return F.last(F.when(F.col("kind") == kind, F.struct("id")), ignorenulls=True).over(upto)["id"]

    parts = begins.unionByName(over).select(
        "fund_id",
        current("bill").alias("bill_id"),
        current("request").alias("request_id"),
        (F.coalesce(F.lead("begin").over(sweep), piece_end) - F.col("begin")).cast(SUM_TYPE).alias("part"),
    )
    return parts.where(F.col("part") > 0).groupBy("fund_id", "bill_id", "request_id").agg(money_sum("part").alias("allocated_amount"))
