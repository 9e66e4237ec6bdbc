"""Streaming jobs over a landing folder that fills up between runs.

The feed is the sample transfers table cut into arrival-ordered files, with
replayed copies of earlier rows mixed into later files.  Each job runs, stops,
and runs again on the same checkpoint after more files land; the final result
must equal the batch answer over the distinct transfers.
"""

from __future__ import annotations

import tempfile

import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.parquet as pq
from pyspark.sql import functions as F

from fundlens.operators.cashflow import daily_transfer_totals
from fundlens.operators.ledger import transfer_totals
from fundlens.streaming import transfers as stream


def _feed_files(tiny: str, parts: int = 5) -> list[pa.Table]:
    t = pq.read_table(f"{tiny}/transfers.parquet")
    t = t.take(pc.sort_indices(t, sort_keys=[("loaded_at", "ascending"), ("transfer_id", "ascending")]))
    size = -(-t.num_rows // parts)
    chunks = [t.slice(i * size, size) for i in range(parts)]
    # replay the first rows of the first file in the last two files
    chunks[3] = pa.concat_tables([chunks[3], chunks[0].slice(0, 25)])
    chunks[4] = pa.concat_tables([chunks[4], chunks[0].slice(10, 25), chunks[2].slice(0, 5)])
    return chunks


def _land(folder: str, chunks, start: int) -> None:
    for i, chunk in enumerate(chunks, start):
        pq.write_table(chunk, f"{folder}/feed-{i:03d}.parquet")


def test_feed_ingest_survives_restart(spark, tiny):
    landing, out = tempfile.mkdtemp(), tempfile.mkdtemp()
    chunks = _feed_files(tiny)
    _land(landing, chunks[:2], 0)
    args = (spark, landing, f"{out}/table", f"{out}/checkpoint")
    first = stream.ingest_transfer_feed(*args, max_files_per_trigger=1).count()
    _land(landing, chunks[2:], 2)
    stored = stream.ingest_transfer_feed(*args, max_files_per_trigger=1)
    again = stream.ingest_transfer_feed(*args, max_files_per_trigger=1)
    source = spark.read.parquet(f"{tiny}/transfers.parquet").distinct()
    assert first < stored.count()
    assert stored.count() == stored.select("transfer_id").distinct().count() == source.count()
    assert stored.exceptAll(source).count() == 0 and source.exceptAll(stored).count() == 0
    assert again.count() == stored.count()


def test_balance_stream_counts_each_transfer_once(spark, tiny):
    landing, out = tempfile.mkdtemp(), tempfile.mkdtemp()
    chunks = _feed_files(tiny)
    _land(landing, chunks[:3], 0)
    args = (spark, landing, f"{out}/table", f"{out}/checkpoint")
    stream.transfer_balance_stream(*args, max_files_per_trigger=2)
    _land(landing, chunks[3:], 3)
    got = stream.transfer_balance_stream(*args, max_files_per_trigger=2)
    distinct = spark.read.parquet(f"{tiny}/transfers.parquet").distinct()
    want = transfer_totals(distinct).withColumn("net", (F.col("transfer_in") - F.col("transfer_out")).cast("decimal(29,2)"))
    assert got.exceptAll(want).count() == 0 and want.exceptAll(got).count() == 0


def test_state_rows_are_counted_only_on_request(spark, tiny):
    """A job that has counted its state rows goes on without, and the other way round."""
    landing, out = tempfile.mkdtemp(), tempfile.mkdtemp()
    chunks = _feed_files(tiny)
    counting, plain = spark.newSession(), spark.newSession()
    counting.conf.set(stream.COUNT_STATE_ROWS, "true")
    for i, session in enumerate([counting, plain, counting, plain, plain]):
        _land(landing, chunks[i : i + 1], i)
        got = stream.transfer_balance_stream(session, landing, f"{out}/table", f"{out}/checkpoint")
    assert (counting.conf.get(stream.COUNT_STATE_ROWS), plain.conf.get(stream.COUNT_STATE_ROWS)) == ("true", "false")
    assert plain.conf.get(stream.RESERVE_DISK) == "false"
    want = transfer_totals(plain.read.parquet(f"{tiny}/transfers.parquet").distinct())
    got = got.drop("net")
    assert got.exceptAll(want).count() == 0 and want.exceptAll(got).count() == 0


def test_daily_stream_sets_late_rows_aside(spark, tiny):
    landing, out = tempfile.mkdtemp(), tempfile.mkdtemp()
    chunks = _feed_files(tiny)
    _land(landing, chunks[:4], 0)
    args = (spark, landing, f"{out}/table", f"{out}/late", f"{out}/checkpoint")
    stream.daily_transfer_totals_stream(*args, max_files_per_trigger=1)
    _land(landing, chunks[4:], 4)
    got = stream.daily_transfer_totals_stream(*args, max_files_per_trigger=1)
    distinct = spark.read.parquet(f"{tiny}/transfers.parquet").distinct()
    late = F.col("loaded_at") > F.col("moved_at") + F.expr("INTERVAL 7 DAYS")
    want = daily_transfer_totals(distinct.where(~late))
    assert got.exceptAll(want).count() == 0 and want.exceptAll(got).count() == 0
    side = stream.late_transfer_rows(spark, f"{out}/late")
    assert side.count() == distinct.where(late).count()
    assert side.select("transfer_id").distinct().count() == side.count()


def test_batch_log_skips_a_replayed_batch(spark):
    log = stream.BatchLog(spark, tempfile.mkdtemp())
    one = spark.createDataFrame([(1,)], "x int")
    log.write(one, 0)
    log.write(spark.createDataFrame([(2,)], "x int"), 0)  # a replay of batch 0 after a restart
    log.write(one, 1)
    assert sorted((r.x, r.batch_id) for r in log.read("x int, batch_id bigint").collect()) == [(1, 0), (1, 1)]
