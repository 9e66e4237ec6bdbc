"""Snapshot load of the operational tables from a relational database over JDBC.

Each relation is read with partitioned parallel reads (a numeric column split into
ranges, one query per range), conformed to the declared schema and written as a
typed Parquet table.  Credentials travel only in the connection properties and
never reach a DataFrame or a stored file.
"""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from fundlens.schemas import SCHEMAS, TABLE_NAMES
from fundlens.sources.catalog import conform


@dataclass(frozen=True)
class JdbcSplit:
    """How to split one relation's read: ``partitions`` ranges of ``column``."""

    column: str
    lower: int
    upper: int
    partitions: int


def jdbc_options(
    url: str, relation: str, split: JdbcSplit | None = None, fetch_size: int = 10_000
) -> dict[str, str]:
    """Reader options for one relation (connection properties are added separately)."""
    opts = {
        "url": url,
        "dbtable": relation,
        "fetchsize": str(fetch_size),
        "preferTimestampNTZ": "true",
    }
    if split is not None:
        if split.partitions < 1 or split.upper < split.lower:
            raise ValueError(f"bad split for {relation}: {split}")
        opts.update(
            partitionColumn=split.column,
            lowerBound=str(split.lower),
            upperBound=str(split.upper),
            numPartitions=str(split.partitions),
        )
    return opts


def jdbc_scan(
    spark: SparkSession,
    url: str,
    name: str,
    properties: Mapping[str, str],
    split: JdbcSplit | None = None,
    relation: str | None = None,
) -> DataFrame:
    """Read one relation as a typed table.

    ``properties`` carries the user, password and driver; ``relation`` is the
    database's name for the table when it differs from ours.
    """
    reader = spark.read.format("jdbc").options(**jdbc_options(url, relation or name, split))
    reader = reader.options(**dict(properties))
    return conform(reader.load(), SCHEMAS[name])


def database_snapshot_load(
    spark: SparkSession,
    url: str,
    properties: Mapping[str, str],
    out_dir: str,
    splits: Mapping[str, JdbcSplit] | None = None,
    relations: Mapping[str, str] | None = None,
    tables=TABLE_NAMES,
) -> DataFrame:
    """Copy each relation into ``out_dir/{name}`` and return rows copied per table.

    ``out_dir`` must not hold the tables yet: existing data is never replaced.
    """
    splits = splits or {}
    relations = relations or {}
    out = []
    for name in tables:
        df = jdbc_scan(spark, url, name, properties, splits.get(name), relations.get(name))
        path = f"{out_dir.rstrip('/')}/{name}"
        df.write.parquet(path)
        out.append((name, spark.read.parquet(path).count()))
    return spark.createDataFrame(out, "table_name string, rows_copied bigint")
