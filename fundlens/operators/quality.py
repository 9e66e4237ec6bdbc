"""Data-quality checks over the operational tables.

These jobs measure the defects the reports silently absorb: dangling references,
unrecognised account types, replayed and late transfer deliveries, and bank fees
booked to another fund than their bill's.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType

from fundlens.functions.expressions import money_sum
from fundlens.rules import DEFAULT_RULES, Rules
from fundlens.sources.catalog import Catalog


#: What each table refers to: its column, and the table and key that hold the value.  Lists refer by each element.
REFERENCES = {
    "funds": {"franchise_id": ("franchises", "franchise_id")},
    "suppliers": {"franchise_id": ("franchises", "franchise_id")},
    "members": {"fund_id": ("funds", "fund_id")},
    "bills": {"member_id": ("members", "member_id")},
    "bank_fees": {"bill_id": ("bills", "bill_id")},
    "contracted_events": {"member_ids": ("members", "member_id")},
    "op_catalog": {"parent_service_id": ("op_catalog", "entry_id")},
    "payment_requests": {
        "fund_id": ("funds", "fund_id"),
        "supplier_id": ("suppliers", "supplier_id"),
        "payee_ref": ("payees", "payee_id"),
        "service_ids": ("op_catalog", "entry_id"),
        "item_ids": ("op_catalog", "entry_id"),
    },
}


def _references(cat: Catalog, table: str) -> DataFrame:
    """(reference, target, value, n): all values that a table refers to, from one scan, each with its number of rows.

    Every reference also has a row without a value, so that it is listed if it has none.
    """
    rows, all_values = cat[table], []
    for column, (target, _) in REFERENCES[table].items():
        values = F.col(column) if isinstance(rows.schema[column].dataType, ArrayType) else F.array(column)
        named = [F.lit(f"{table}.{column}").alias("reference"), F.lit(target).alias("target")]
        all_values.append(F.transform(F.coalesce(values, F.array().cast("array<bigint>")), lambda v: F.struct(*named, v.alias("value"))))
    found = rows.select(F.inline(F.concat(*all_values))).where(F.col("value").isNotNull())
    names = [(f"{table}.{column}", target, None, 0) for column, (target, _) in REFERENCES[table].items()]
    listed = cat.spark.createDataFrame(names, "reference string, target string, value bigint, n bigint")
    return found.groupBy("reference", "target", "value").agg(F.count(F.lit(1)).alias("n")).unionByName(listed)


def dangling_references(cat: Catalog) -> DataFrame:
    """Per reference (``table.column``): non-NULL values checked and values matching no key.

    List references count each element, repeats included.  Values are counted before they
    meet the keys, so one that many rows refer to is a single row of the join.
    """
    refs = reduce(DataFrame.unionByName, (_references(cat, table) for table in REFERENCES))
    targets = sorted({target for columns in REFERENCES.values() for target in columns.values()})
    keys = reduce(
        DataFrame.unionByName,
        (cat[table].select(F.lit(table).alias("target"), F.col(key).alias("value"), F.lit(True).alias("on_file")) for table, key in targets),
    )
    missing = F.when(F.col("on_file").isNull(), F.col("n")).otherwise(0)
    return (
        refs.join(keys.where(F.col("value").isNotNull()).distinct(), ["target", "value"], "left")
        .groupBy("reference")
        .agg(F.sum("n").alias("checked"), F.sum(missing).alias("dangling"))
    )


def account_type_anomalies(cat: Catalog, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Account type values the reports will not recognise, with row counts per table.

    Values are compared as exact text, so case and spacing variants are reported
    unchanged; NULL is reported as its own value.
    """
    known = list(rules.known_account_types)
    out = None
    for table in ("bills", "payment_requests", "transfers"):
        df = (
            cat.table(table)
            .where(~F.coalesce(F.col("account_type").isin(known), F.lit(False)))
            .groupBy("account_type")
            .agg(F.count(F.lit(1)).alias("rows"))
            .select(F.lit(table).alias("table_name"), "account_type", "rows")
        )
        out = df if out is None else out.unionByName(df)
    return out


def replayed_transfers(transfers: DataFrame) -> DataFrame:
    """Per fund with a replay: delivered rows, distinct transfers and replays.

    Counted in two aggregation steps keyed first by (fund, transfer) so that a fund
    holding a large share of the feed is spread over many tasks.  The rows are hash
    partitioned by transfer id before the first step, since a map-side partial
    aggregate over nearly unique keys would not reduce them.
    """
    per_transfer = (
        transfers.select("fund_id", "transfer_id")
        .repartition("transfer_id")
        .groupBy("fund_id", "transfer_id")
        .agg(F.count(F.lit(1)).alias("copies"))
    )
    return (
        per_transfer.groupBy("fund_id")
        .agg(F.sum("copies").alias("rows"), F.count(F.lit(1)).alias("distinct_transfers"))
        .withColumn("replays", F.col("rows") - F.col("distinct_transfers"))
        .where(F.col("replays") > 0)
    )


def late_transfers(transfers: DataFrame, min_delay_seconds: int = 172_800) -> DataFrame:
    """Distinct transfers that arrived more than ``min_delay_seconds`` after they happened.

    Late rows are filtered before deduplication, so only they are shuffled.
    """
    delay = F.timestamp_diff("MICROSECOND", F.col("moved_at"), F.col("loaded_at"))
    late = transfers.where(delay > F.lit(min_delay_seconds * 1_000_000))
    return late.dropDuplicates(["transfer_id"]).select(
        "transfer_id",
        "fund_id",
        "amount",
        "moved_at",
        "loaded_at",
        F.timestamp_diff("SECOND", F.col("moved_at"), F.col("loaded_at")).cast("bigint").alias("delay_seconds"),
    )


def bank_fee_fund_mismatch(bank_fees: DataFrame, bills: DataFrame) -> DataFrame:
    """Bank fees booked to another fund than their bill's, per bill and fee fund."""
    b = bills.select("bill_id", F.col("fund_id").alias("bill_fund_id"))
    return (
        bank_fees.select("bill_id", F.col("fund_id").alias("fee_fund_id"), "amount")
        .join(b, "bill_id", "inner")
        .where(~F.col("fee_fund_id").eqNullSafe(F.col("bill_fund_id")))
        .groupBy("bill_id", "fee_fund_id", "bill_fund_id")
        .agg(F.count(F.lit(1)).alias("fee_rows"), money_sum("amount").alias("amount"))
    )
