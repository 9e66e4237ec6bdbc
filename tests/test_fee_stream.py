"""Bank fees and settlements that land in turns, over several runs of the same job."""

from __future__ import annotations

import tempfile
from collections import Counter
from datetime import datetime

import pyarrow.parquet as pq
import pytest
from fundlens.schemas import SCHEMAS
from fundlens.streaming.fees import match_bank_fees, with_settlements


def _land(table: str, source: str, folder: str, parts: list[int]) -> None:
    rows = pq.read_table(f"{source}/{table}.parquet")
    size = -(-rows.num_rows // 4)
    for part in parts:
        pq.write_table(rows.slice(part * size, size), f"{folder}/part-{part}.parquet")


def test_old_state_is_found_by_its_keys(spark, capsys):
    ticks = spark.readStream.format("rate").load().withColumnRenamed("timestamp", "arrived_at").withWatermark("arrived_at", "1 day")
    fees = ticks.selectExpr("value as bill_id", "value as fund_id", "value as amount", "value as charged_at", "arrived_at")
    settled = ticks.selectExpr("value as bill_id", "value as settled_at", "value as paid_amount", "arrived_at")
    with_settlements(fees, settled).explain()
    plan = capsys.readouterr().out
    assert "left key predicate" in plan and "right key predicate" in plan and "value predicate" not in plan


def test_odd_rows(spark):
    """Repeated fees, missing ids, a bill delivered twice, and bills without a settlement or without a fee."""
    fees, bills, out, closing = (tempfile.mkdtemp() for _ in range(4))

    def land(table: str, folder: str, rows: list[dict]) -> None:
        schema = SCHEMAS[table]
        spark.createDataFrame([tuple(r.get(c) for c in schema.names) for r in rows], schema).write.mode("append").parquet(folder)

    land("bank_fees", fees, [{"bill_id": b, "fund_id": 7} for b in (1, 1, 2, 3, 9, None)])
    day = datetime(2024, 5, 1)
    land("bills", bills, [{"bill_id": b, "settled_at": day if b != 2 else None} for b in (1, 2, 3, 3, 4, None)])
    got = match_bank_fees(spark, (fees, None), (bills, None), f"{out}/table", closing, f"{out}/checkpoint")
    want = {(1, day): 2, (2, None): 1, (3, day): 2, (9, None): 1, (None, None): 1}
    assert Counter((r.bill_id, r.settled_at) for r in got.collect()) == want
