"""Typed access to the operational tables.

A ``Catalog`` hands out one DataFrame per table, conformed to the declared schema
of :mod:`fundlens.schemas`.  Conforming is a projection with casts that are no-ops
when the stored types already match, so Catalyst still pushes filters and column
pruning into the Parquet scan.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from fundlens.schemas import SCHEMAS


def conform(df: DataFrame, schema: StructType) -> DataFrame:
    """Select the declared columns in declared order, cast to the declared types."""
    present = {f.name: f.dataType for f in df.schema.fields}
    cols: list[Column] = []
    for field in schema.fields:
        if field.name not in present:
            raise ValueError(f"column {field.name!r} missing from input")
        c = F.col(field.name)
        if present[field.name] != field.dataType:
            c = c.cast(field.dataType)
        cols.append(c.alias(field.name))
    return df.select(cols)


def table_scan(spark: SparkSession, path: str, name: str) -> DataFrame:
    """Read one stored table (Parquet file or folder) under its declared schema."""
    return conform(spark.read.parquet(path), SCHEMAS[name])


class Catalog:
    """Named, typed DataFrames of the operational tables.

    ``Catalog.parquet(spark, folder)`` reads ``{folder}/{name}.parquet``;
    ``Catalog.from_frames(spark, frames)`` wraps DataFrames built elsewhere (a JDBC
    snapshot, a test fixture).
    """

    def __init__(self, spark: SparkSession, loader, names):
        self.spark = spark
        self._loader = loader
        self._names = tuple(names)
        self._cache: dict[str, DataFrame] = {}

    @classmethod
    def parquet(cls, spark: SparkSession, folder: str) -> "Catalog":
        folder = folder.rstrip("/")
        return cls(spark, lambda n: table_scan(spark, f"{folder}/{n}.parquet", n), SCHEMAS)

    @classmethod
    def from_frames(cls, spark: SparkSession, frames: Mapping[str, DataFrame]) -> "Catalog":
        def load(name: str) -> DataFrame:
            if name not in frames:
                raise KeyError(f"table {name!r} not provided")
            return conform(frames[name], SCHEMAS[name]) if name in SCHEMAS else frames[name]

        return cls(spark, load, frames.keys())

    def table(self, name: str) -> DataFrame:
        if name not in self._cache:
            self._cache[name] = self._loader(name)
        return self._cache[name]

    __getitem__ = table

    def __getattr__(self, name: str) -> DataFrame:
        if name.startswith("_") or name not in SCHEMAS:
            raise AttributeError(name)
        return self.table(name)
