"""Streaming jobs over the balance-transfer feed.

The feed delivers transfer rows as files landing in a folder, roughly in arrival
(``loaded_at``) order; some deliveries are replays, exact copies of an earlier row.
Every job here:

* reads the landing folder with ``readStream`` under the declared schema;
* drops replays with a streaming ``dropDuplicates`` on ``transfer_id``, whose
  keys live in the checkpointed state store (RocksDB when available), so a replay
  is recognised however late it comes;
* writes through a sink that is idempotent per micro-batch, and keeps its
  progress in a checkpoint folder, so stopping and restarting the job at any
  point neither loses nor duplicates rows.

Each job runs with an ``availableNow`` trigger: it processes what has landed and
stops, which suits scheduled runs; the same plan runs continuously with a
processing-time trigger.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from fundlens.functions.expressions import money_sum
from fundlens.functions.predicates import code_filter
from fundlens.operators.cashflow import daily_transfer_totals
from fundlens.operators.ledger import credit_test, debit_test, money_zero
from fundlens.rules import DEFAULT_RULES, Rules
from fundlens.schemas import SCHEMAS
from fundlens.sources.storage import list_names, touch

ROCKSDB_PROVIDER = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
COUNT_STATE_ROWS = "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows"
RESERVE_DISK = "spark.sql.streaming.stateStore.rocksdb.allowFAllocate"


def use_rocksdb_state(spark: SparkSession) -> None:
    """Keep streaming state in RocksDB (on local disk, checkpointed) unless configured.

    To count its rows, RocksDB would look up every key before writing it.  Only progress
    reports show that count, so rows are not counted unless configured.  Nor is disk space
    reserved ahead: a join has four stores in each partition, and each would reserve megabytes.
    """
    key = "spark.sql.streaming.stateStore.providerClass"
    current = spark.conf.get(key, None)
    if not current or current.endswith("HDFSBackedStateStoreProvider"):
        spark.conf.set(key, ROCKSDB_PROVIDER)
    for key in (COUNT_STATE_ROWS, RESERVE_DISK):
        if spark.conf.get(key, None) is None:
            spark.conf.set(key, "false")


def read_feed(
    spark: SparkSession, table: str, source: str, pattern: str | None = None, max_files_per_trigger: int | None = None
) -> DataFrame:
    """Rows of ``table`` as a streaming DataFrame over the files in ``source``."""
    reader = spark.readStream.schema(SCHEMAS[table])
    if pattern:
        reader = reader.option("pathGlobFilter", pattern)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(source)


def without_replays(feed: DataFrame) -> DataFrame:
    """Drop replayed deliveries: the first row of each ``transfer_id`` is kept."""
    return feed.dropDuplicates(["transfer_id"])


def run_to_end(stream: DataStreamWriter) -> None:
    """Process what has landed in the feeds, and stop."""
    query = stream.trigger(availableNow=True).start()
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()


class BatchLog:
    """An append-only log of micro-batch outputs holding each batch exactly once.

    A batch is written to a fresh attempt folder and then committed by a marker
    ``_commits/{batch:012d}-{attempt}``.  A batch that a restarted query replays is
    skipped when a marker for it exists; an attempt stopped before its marker is
    never read.  Nothing is overwritten or deleted.
    """

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path.rstrip("/")

    def committed(self) -> dict[int, str]:
        out: dict[int, str] = {}
        for name in list_names(self.spark, f"{self.path}/_commits"):
            batch, _, attempt = name.partition("-")
            out.setdefault(int(batch), attempt)
        return out

    def write(self, df: DataFrame, batch_id: int) -> None:
        if batch_id in self.committed():
            return
        attempt = uuid.uuid4().hex
        df.withColumn("batch_id", F.lit(batch_id).cast("bigint")).write.parquet(f"{self.path}/data/{attempt}")
        touch(self.spark, f"{self.path}/_commits/{batch_id:012d}-{attempt}")

    def read(self, schema: str) -> DataFrame:
        paths = [f"{self.path}/data/{a}" for a in self.committed().values()]
        if not paths:
            return self.spark.createDataFrame([], schema)
        return self.spark.read.schema(schema).parquet(*paths)


def ingest_transfer_feed(
    spark: SparkSession,
    source: str,
    table_path: str,
    checkpoint_path: str,
    pattern: str | None = None,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Append the feed, without replays, to a stored Parquet table and return it.

    The Parquet file sink records committed batches in its own log, so a restarted
    run neither loses nor duplicates rows; readers of ``table_path`` see only
    committed files.
    """
    use_rocksdb_state(spark)
    feed = without_replays(read_feed(spark, "transfers", source, pattern, max_files_per_trigger))
    run_to_end(
        feed.writeStream.format("parquet")
        .option("path", table_path)
        .option("checkpointLocation", checkpoint_path)
        .outputMode("append")
    )
    return spark.read.schema(SCHEMAS["transfers"]).parquet(table_path)


def transfer_balance_stream(
    spark: SparkSession,
    source: str,
    table_path: str,
    checkpoint_path: str,
    pattern: str | None = None,
    max_files_per_trigger: int | None = None,
    rules: Rules = DEFAULT_RULES,
) -> DataFrame:
    """Keep each fund's running credit and debit on the reported account type.

    A stateful streaming aggregation updates the per-fund totals; each batch's
    updated funds are written to a batch log, and the result is the latest row of
    each fund.
    """
    use_rocksdb_state(spark)
    feed = read_feed(spark, "transfers", source, pattern, max_files_per_trigger)
    counted = without_replays(feed.where(code_filter("account_type", rules.account_type)))
    amount = F.coalesce(F.col("amount"), money_zero())
    totals = counted.groupBy("fund_id").agg(
        money_sum(F.when(credit_test(rules), amount).otherwise(money_zero())).alias("transfer_in"),
        money_sum(F.when(debit_test(rules), amount).otherwise(money_zero())).alias("transfer_out"),
    )
    log = BatchLog(spark, table_path)
    run_to_end(
        totals.writeStream.outputMode("update")
        .foreachBatch(log.write)
        .option("checkpointLocation", checkpoint_path)
    )
    return latest_fund_balances(spark, table_path)


def latest_fund_balances(spark: SparkSession, table_path: str) -> DataFrame:
    """The current per-fund totals from the batch log: the latest row of each fund."""
    schema = "fund_id bigint, transfer_in decimal(28,2), transfer_out decimal(28,2), batch_id bigint"
    log = BatchLog(spark, table_path).read(schema)
    latest = log.groupBy("fund_id").agg(
        F.max_by(F.struct("transfer_in", "transfer_out"), F.col("batch_id")).alias("t")
    )
    return latest.select(
        "fund_id",
        F.col("t.transfer_in").alias("transfer_in"),
        F.col("t.transfer_out").alias("transfer_out"),
        (F.col("t.transfer_in") - F.col("t.transfer_out")).cast("decimal(29,2)").alias("net"),
    )


def daily_transfer_totals_stream(
    spark: SparkSession,
    source: str,
    table_path: str,
    late_path: str,
    checkpoint_path: str,
    pattern: str | None = None,
    max_files_per_trigger: int | None = None,
    max_delay_days: int = 7,
    rules: Rules = DEFAULT_RULES,
) -> DataFrame:
    """Daily credit and debit per fund by movement day, late rows set aside.

    A row is late when it arrived more than ``max_delay_days`` after it happened;
    late rows go to a side table and are not counted.  Each batch's on-time rows are
    reduced to per-(fund, day) partial totals in a batch log; the result merges the
    partials.  Partial totals are additive, so a day that spans batches is exact.
    """
    use_rocksdb_state(spark)
    feed = without_replays(read_feed(spark, "transfers", source, pattern, max_files_per_trigger))
    late_test = F.col("loaded_at") > F.col("moved_at") + F.make_dt_interval(F.lit(max_delay_days))

    late_log, daily_log = BatchLog(spark, late_path), BatchLog(spark, table_path)

    def write(batch: DataFrame, batch_id: int) -> None:
        batch.persist()
        try:
            late_log.write(batch.where(late_test), batch_id)
            daily_log.write(daily_transfer_totals(batch.where(~late_test), rules), batch_id)
        finally:
            batch.unpersist()

    run_to_end(
        feed.writeStream.outputMode("append")
        .foreachBatch(write)
        .option("checkpointLocation", checkpoint_path)
    )
    return merged_daily_totals(spark, table_path)


def late_transfer_rows(spark: SparkSession, late_path: str) -> DataFrame:
    """The transfers the daily job set aside as late, one row per transfer."""
    cols = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in SCHEMAS["transfers"].fields)
    return BatchLog(spark, late_path).read(f"{cols}, batch_id bigint").drop("batch_id")


def merged_daily_totals(spark: SparkSession, table_path: str) -> DataFrame:
    """Merge the per-batch daily partial totals into one row per fund and day."""
    schema = "fund_id bigint, day date, credit decimal(28,2), debit decimal(28,2), transfers bigint, batch_id bigint"
    return (
        BatchLog(spark, table_path)
        .read(schema)
        .groupBy("fund_id", "day")
        .agg(
            F.sum("credit").cast("decimal(28,2)").alias("credit"),
            F.sum("debit").cast("decimal(28,2)").alias("debit"),
            F.sum("transfers").cast("bigint").alias("transfers"),
        )
    )
