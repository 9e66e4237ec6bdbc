"""Validated ingest: bad rows are quarantined with a reason, transfer repeats stored once."""

from __future__ import annotations

import json
import shutil
import tempfile
from decimal import Decimal

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql.types import StructType

from fundlens.schemas import SCHEMAS, TABLE_NAMES
from fundlens.sources.ingest import table_ingest, validate
from fundlens.sources.jdbc import JdbcSplit, jdbc_options


def test_ingest_partitions_rows(spark, tiny):
    source = tempfile.mkdtemp()
    for name in TABLE_NAMES:
        if name not in ("fund_fees", "transfers"):
            shutil.copy(f"{tiny}/{name}.parquet", f"{source}/{name}.parquet")
    # fund fees stored with three decimals and a string type code: two rows cannot be represented
    fees = pa.table({
        "fee_id": pa.array([1, 2, None, 4], pa.int64()),
        "fund_id": pa.array([1, 1, 2, 2], pa.int64()),
        "fee_type": pa.array(["6", "x", "4", "4"]),
        "amount": pa.array([Decimal("10.000"), Decimal("1.000"), Decimal("3.000"), Decimal("1.005")], pa.decimal128(20, 3)),
        "created_at": pa.array([0, 0, 0, 0], pa.timestamp("us")),
    })
    pq.write_table(fees, f"{source}/fund_fees.parquet")
    transfers = pq.read_table(f"{tiny}/transfers.parquet")
    pq.write_table(pa.concat_tables([transfers, transfers.slice(0, 7)]), f"{source}/transfers.parquet")
    out = tempfile.mkdtemp()
    result = {r.table_name: r for r in table_ingest(spark, source, out).collect()}
    f = result["fund_fees"]
    assert (f.rows_read, f.rows_stored, f.rows_quarantined, f.rows_repeated) == (4, 1, 3, 0)
    t = result["transfers"]
    distinct = spark.read.parquet(f"{tiny}/transfers.parquet").distinct().count()
    assert t.rows_read == transfers.num_rows + 7 and t.rows_stored == distinct
    assert t.rows_repeated == t.rows_read - distinct and t.rows_quarantined == 0
    for r in result.values():
        assert r.rows_stored + r.rows_quarantined + r.rows_repeated == r.rows_read
    bad = {json.loads(r.row_json)["fee_id"]: r.reason for r in spark.read.parquet(f"{out}/quarantine/fund_fees").collect()}
    assert set(bad) == {2, None, 4}
    assert "fee_type" in bad[2] and "null key" in bad[None] and "amount" in bad[4]
    stored = spark.read.parquet(f"{out}/tables/fund_fees").collect()
    assert [(r.fee_id, r.fee_type, r.amount) for r in stored] == [(1, 6, Decimal("10.00"))]


def test_values_that_would_change_are_bad_rows(spark):
    # made-up fees as text, and plans with a text id and three decimals
    fees = spark.createDataFrame([(1, "12.34"), (2, "12.345"), (3, "x"), (4, None)], "fee_id long, amount string")
    fees = fees.selectExpr("fee_id", "1L fund_id", "6 fee_type", "amount", "timestamp_ntz'2026-01-01' created_at")
    reasons = {r.fee_id: r._reason for r in validate(fees, SCHEMAS["fund_fees"]).collect()}
    assert [k for k, v in reasons.items() if v] == [2, 3]

    plans = StructType([SCHEMAS["funds"]["fund_id"], SCHEMAS["funds"]["plans"]])
    stored = "fund_id long, plans array<struct<plan_value:decimal(18,3),plan_id:string>>"
    rows = [(1, [(Decimal("10.500"), "7")]), (2, [(Decimal("10.005"), "7")]), (3, [(Decimal("1.000"), "x1")]), (4, None), (5, [None])]
    found = {r.fund_id: r for r in validate(spark.createDataFrame(rows, stored), plans).collect()}
    assert [k for k, r in found.items() if r._reason] == [2, 3]
    assert found[1].plans == [(7, Decimal("10.50"))] and found[5].plans == [None]


def test_missing_columns_are_an_error(spark):
    with pytest.raises(ValueError, match="fee_type"):
        validate(spark.createDataFrame([(1,)], "fee_id long"), SCHEMAS["fund_fees"])


def test_jdbc_options_split_reads():
    opts = jdbc_options("jdbc:postgresql://db/ops", "tb", JdbcSplit("id", 1, 1000, 8))
    assert opts["partitionColumn"] == "id" and opts["numPartitions"] == "8"
    assert opts["lowerBound"] == "1" and opts["upperBound"] == "1000"
    assert "password" not in opts and "user" not in opts
