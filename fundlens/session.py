"""A Spark session configured for the fundlens jobs, sized to the input.

The shuffle partition count is derived from the input size so that each shuffle
partition holds about ``target_partition_bytes`` before AQE coalesces small ones;
file splits are capped at the same size.  Other settings: adaptive execution
with skew-join splitting, RocksDB for streaming state, UTC as session zone (the
tables use zone-less timestamps, so the zone only affects display), and the UI
left off for batch runs.
"""

from __future__ import annotations

import math

from pyspark.sql import SparkSession

TARGET_PARTITION_BYTES = 256 * 1024 * 1024


def shuffle_partitions_for(input_bytes: int, target_partition_bytes: int = TARGET_PARTITION_BYTES, minimum: int = 8) -> int:
    """Shuffle partitions so that a full shuffle of the input lands near the target size."""
    return max(minimum, math.ceil(input_bytes / target_partition_bytes))


def folder_bytes(spark: SparkSession, folder: str) -> int:
    """Total size of the files under ``folder`` (one Hadoop listing, no data read)."""
    jvm = spark.sparkContext._jvm
    path = jvm.org.apache.hadoop.fs.Path(folder)
    fs = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return int(fs.getContentSummary(path).getLength())


def session_settings(input_bytes: int | None = None) -> dict[str, str]:
    settings = {
        "spark.sql.adaptive.enabled": "true",
        "spark.sql.adaptive.coalescePartitions.enabled": "true",
        "spark.sql.adaptive.skewJoin.enabled": "true",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": str(TARGET_PARTITION_BYTES),
        "spark.sql.files.maxPartitionBytes": str(TARGET_PARTITION_BYTES),
        "spark.sql.session.timeZone": "UTC",
        "spark.sql.streaming.stateStore.providerClass": (
            "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
        ),
        "spark.ui.enabled": "false",
    }
    if input_bytes is not None:
        settings["spark.sql.shuffle.partitions"] = str(shuffle_partitions_for(input_bytes))
    return settings


def build_session(app_name: str = "fundlens", input_bytes: int | None = None) -> SparkSession:
    """Create or reuse a session with :func:`session_settings` applied."""
    builder = SparkSession.builder.appName(app_name)
    for key, value in session_settings(input_bytes).items():
        builder = builder.config(key, value)
    return builder.getOrCreate()
