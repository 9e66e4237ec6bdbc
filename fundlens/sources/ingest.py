"""Validated ingest of raw tables into typed Parquet tables, with a quarantine.

Each raw table is read as it is stored and checked against its declared schema:
a row is bad when its key is NULL or a value does not fit its declared type (a
failed cast, or a number that would change when cast, such as a third decimal
place on money), also inside lists.  A missing column is an error.  Good rows are stored as typed Parquet; bad rows go to a
quarantine table with the table name, the raw row as JSON and the reason.
Transfer rows that exactly repeat an earlier row are stored once.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DataType, DecimalType, NumericType, StringType, StructType

from fundlens.schemas import SCHEMAS, TABLE_NAMES

# Tables whose exact repeated rows are replayed deliveries, stored once.
DEDUPLICATED_TABLES = ("transfers",)


def _typed(value: Column, stored: DataType, target: DataType) -> Column:
    """The value in its declared type, NULL where it has none; struct fields go by name."""
    if stored.simpleString() == target.simpleString():
        return value
    if isinstance(stored, ArrayType) and isinstance(target, ArrayType):
        return F.transform(value, lambda x: _typed(x, stored.elementType, target.elementType))
    if isinstance(stored, StructType) and isinstance(target, StructType):
        fields = [_typed(value[f.name], stored[f.name].dataType, f.dataType).alias(f.name) for f in target.fields]
        return F.when(value.isNotNull(), F.struct(*fields))
    return value.try_cast(target)


def _fits(value: Column, stored: DataType, target: DataType) -> Column:
    """Whether a value, with all that is nested in it, keeps its meaning in its declared type."""
    if stored.simpleString() == target.simpleString():
        return F.lit(True)
    if isinstance(stored, ArrayType) and isinstance(target, ArrayType):
        return value.isNull() | F.forall(value, lambda x: _fits(x, stored.elementType, target.elementType))
    if isinstance(stored, StructType) and isinstance(target, StructType):
        fits = F.lit(True)
        for f in target.fields:
            fits = fits & _fits(value[f.name], stored[f.name].dataType, f.dataType)
        return value.isNull() | fits
    typed, same = value.try_cast(target), F.lit(True)
    if isinstance(stored, NumericType) and isinstance(target, NumericType):
        same = typed.cast(stored) == value
    elif isinstance(stored, StringType) and isinstance(target, DecimalType):
        same = typed == value.try_cast(DecimalType(38, 18))
    return value.isNull() | F.coalesce(typed.isNotNull() & same, F.lit(False))


def _missing(stored: DataType, target: DataType, path: str = "") -> list[str]:
    """Names of declared columns, nested ones included, that the stored type lacks."""
    if isinstance(stored, ArrayType) and isinstance(target, ArrayType):
        return _missing(stored.elementType, target.elementType, path)
    if not (isinstance(stored, StructType) and isinstance(target, StructType)):
        return []
    found = []
    for f in target.fields:
        here = f"{path}.{f.name}" if path else f.name
        found += _missing(stored[f.name].dataType, f.dataType, here) if f.name in stored.names else [here]
    return found


def validate(raw: DataFrame, schema: StructType) -> DataFrame:
    """Typed columns plus ``_reason`` (NULL for a good row) and ``_raw`` (row as JSON).

    Raises ``ValueError`` when a declared column is missing from ``raw``.
    """
    missing = _missing(raw.schema, schema)
    if missing:
        raise ValueError(f"declared columns missing from input: {', '.join(missing)}")
    key = schema.fields[0].name
    reason = F.when(F.col(key).isNull(), F.lit(f"null key {key}"))
    for field in schema.fields:
        stored = raw.schema[field.name].dataType
        if stored.simpleString() != field.dataType.simpleString():
            text = f"value of {field.name} does not fit {field.dataType.simpleString()}"
            reason = reason.when(~_fits(F.col(field.name), stored, field.dataType), F.lit(text))
    return raw.select(
        *(_typed(F.col(f.name), raw.schema[f.name].dataType, f.dataType).alias(f.name) for f in schema.fields),
        reason.alias("_reason"),
        F.to_json(F.struct(*[F.col(c) for c in raw.columns]), {"ignoreNullFields": "false"}).alias("_raw"),
    )


def ingest_table(spark: SparkSession, raw: DataFrame, name: str, out_dir: str) -> tuple[int, int, int, int]:
    """Validate and store one table; returns (read, stored, quarantined, repeated).

    The counts come from the footers of the files read and written, so they are exact
    even if tasks run again after an executor is lost.
    """
    schema = SCHEMAS[name]
    checked = validate(raw, schema)
    good = checked.where(F.col("_reason").isNull()).select([f.name for f in schema.fields])
    if name in DEDUPLICATED_TABLES:
        good = good.dropDuplicates()
    bad = checked.where(F.col("_reason").isNotNull()).select(
        F.lit(name).alias("table_name"), F.col("_raw").alias("row_json"), F.col("_reason").alias("reason")
    )
    table_path = f"{out_dir}/tables/{name}"
    quarantine_path = f"{out_dir}/quarantine/{name}"
    good.write.parquet(table_path)
    bad.write.parquet(quarantine_path)
    read = raw.count()
    stored = spark.read.parquet(table_path).count()
    quarantined = spark.read.parquet(quarantine_path).count()
    return read, stored, quarantined, read - stored - quarantined


def table_ingest(spark: SparkSession, source_dir: str, out_dir: str, tables=TABLE_NAMES) -> DataFrame:
    """Ingest every raw table of ``source_dir`` (``{name}.parquet``) into ``out_dir``.

    ``out_dir`` must not hold the tables yet: existing data is never replaced.
    Returns one row per table with rows read, stored, quarantined and repeated; the
    last three partition the first.
    """
    out = []
    for name in tables:
        raw = spark.read.parquet(f"{source_dir.rstrip('/')}/{name}.parquet")
        out.append((name, *ingest_table(spark, raw, name, out_dir.rstrip("/"))))
    return spark.createDataFrame(
        out, "table_name string, rows_read bigint, rows_stored bigint, rows_quarantined bigint, rows_repeated bigint"
    )
