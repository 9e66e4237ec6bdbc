"""Build small typed tables from Python rows for hand-computed test cases."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from pyspark.sql import DataFrame, SparkSession

from fundlens.schemas import SCHEMAS
from fundlens.sources.catalog import Catalog


def money(x) -> Decimal | None:
    return None if x is None else Decimal(str(x)).quantize(Decimal("0.01"))


def ts(text: str | None) -> dt.datetime | None:
    return None if text is None else dt.datetime.fromisoformat(text)


def table(spark: SparkSession, name: str, rows: list[dict]) -> DataFrame:
    """A table of ``name``'s declared schema; missing columns are NULL."""
    schema = SCHEMAS[name]
    data = [tuple(r.get(f.name) for f in schema.fields) for r in rows]
    return spark.createDataFrame(data, schema)


def catalog(spark: SparkSession, **tables: list[dict]) -> Catalog:
    """A catalog of the given tables, every other table empty."""
    frames = {name: table(spark, name, tables.get(name, [])) for name in SCHEMAS}
    return Catalog.from_frames(spark, frames)
