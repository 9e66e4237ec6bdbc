"""Bank fees joined to the settlement of their bill while both arrive as feeds.

A bill may settle any time before or after its fee was charged, and either may arrive
first, so no time limit can tell that a fee has no settlement; only the end of both feeds
does.  All rows therefore carry one event time.  When the feeds have ended, a closing row
with a later time moves the watermark past all others: fees without a settlement come out,
once, and the join drops its state.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fundlens.streaming.transfers import read_feed, run_to_end, use_rocksdb_state

#: Event times of all rows, and of the row that closes the feeds.
ARRIVAL, CLOSING = "2000-01-01", "2100-01-01"

MATCH_COLUMNS = "bill_id bigint, fund_id bigint, amount decimal(18,2), charged_at timestamp_ntz, settled_at timestamp_ntz, paid_amount decimal(18,2)"


def _until_closed(feed: DataFrame, closing: str, side: str) -> DataFrame:
    """The feed with the closing rows of the folder ``closing``.

    A closing row has its own bill id on each ``side``: the two must not match, and the join
    would skip a row without an id before seeing its time.

    The condition always holds.  It keeps all columns nullable in batches without closing
    rows too, since the stored state must have the same types in every batch.
    """
    rows = feed.sparkSession.readStream.schema(f"arrived_at timestamp, {side} bigint").parquet(closing).withColumnRenamed(side, "bill_id")
    always = F.length(F.concat_ws("", F.col("bill_id").cast("string"))) >= 0
    columns = {c: F.col(c) for c in feed.columns} | {"arrived_at": F.lit(ARRIVAL).cast("timestamp")}
    timed = feed.select(*(F.when(always, value).alias(name) for name, value in columns.items()))
    return timed.unionByName(rows, allowMissingColumns=True).withWatermark("arrived_at", "1 day")


def with_settlements(fees: DataFrame, settled: DataFrame) -> DataFrame:
    """Each fee with the settlement of its bill.

    The event time is part of the join key, so the join tells by its keys alone which state
    to drop; with a range of times it would read all stored rows after every batch.
    """
    same = F.expr("fee.bill_id = bill.bill_id and fee.arrived_at = bill.arrived_at")
    joined = fees.alias("fee").join(settled.alias("bill"), same, "left")
    return joined.select("fee.bill_id", "fund_id", "amount", "charged_at", "settled_at", "paid_amount")


def match_bank_fees(
    spark: SparkSession,
    fees: tuple[str, str | None],
    bills: tuple[str, str | None],
    table: str,
    closing: str,
    checkpoint: str,
    close: bool = True,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Each bank fee with the settlement of its bill; both null for an unsettled or unknown bill.

    ``fees`` and ``bills`` are (folder, file pattern) of the two feeds.  Matched fees are in
    ``table`` as soon as both sides have arrived.  With ``close``, the feeds end with what has
    landed, and the rest of the fees follows; without it, the next run goes on from here.
    A stopped run goes on where it was, and neither repeats nor loses a fee.  ``closing`` is
    an existing folder that this job alone writes to.
    """
    use_rocksdb_state(spark)

    def run() -> None:
        fee = _until_closed(read_feed(spark, "bank_fees", *fees, max_files_per_trigger), closing, "fee_side")
        bill = read_feed(spark, "bills", *bills, max_files_per_trigger).where(F.col("settled_at").isNotNull())
        settled = _until_closed(bill.select("bill_id", "settled_at", "paid_amount"), closing, "bill_side")
        run_to_end(
            with_settlements(fee, settled).writeStream.format("parquet").option("path", table).option("checkpointLocation", checkpoint).outputMode("append")
        )

    run()
    if close:
        closed = spark.range(1).select(F.lit(CLOSING).cast("timestamp").alias("arrived_at"), F.lit(-1).cast("long").alias("fee_side"), F.lit(-2).cast("long").alias("bill_side"))
        closed.coalesce(1).write.mode("append").parquet(closing)
        run()
    return spark.read.schema(MATCH_COLUMNS).parquet(table)
