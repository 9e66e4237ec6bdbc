"""Where jobs keep state, checkpoints and stored tables.

Jobs that must survive executor loss write to the shared folder the cluster names
in ``spark.checkpoint.dir``.  On a cluster that setting is required.  In local
mode (a single machine, where local disk is the whole cluster) a fresh folder is
created for the session when it is unset.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession


def _configured_dir(spark: SparkSession) -> str | None:
    value = spark.conf.get("spark.checkpoint.dir", None)
    if value:
        return value
    jdir = spark.sparkContext._jsc.sc().getCheckpointDir()
    return jdir.get() if jdir.isDefined() else None


def checkpoint_root(spark: SparkSession) -> str:
    """The session's checkpoint folder, setting it for a local session if unset."""
    found = _configured_dir(spark)
    if found:
        spark.sparkContext.setCheckpointDir(found)
        return found.rstrip("/")
    master = spark.sparkContext.master
    if master != "local" and not master.startswith("local["):
        raise RuntimeError("set spark.checkpoint.dir to a folder shared by the cluster")
    folder = tempfile.mkdtemp(prefix="fundlens-checkpoints-")
    spark.conf.set("spark.checkpoint.dir", folder)
    spark.sparkContext.setCheckpointDir(folder)
    return folder


def run_folder(spark: SparkSession, job: str) -> str:
    """A new, empty folder for one run of ``job`` under the checkpoint root."""
    path = f"{checkpoint_root(spark)}/{job}/{uuid.uuid4().hex}"
    hpath, fs = _fs(spark, path)
    fs.mkdirs(hpath)
    return path


def stored(df: DataFrame, job: str) -> DataFrame:
    """Write ``df`` as a table under the checkpoint root and read it back.

    Later plans start from the stored rows, so a lost executor costs no more than
    the tasks it ran, and the table can be joined as a plain scan, which lets
    adaptive execution split its skewed keys.  The table stays until the checkpoint
    folder is cleaned, because lazy results may still read it.
    """
    spark = df.sparkSession
    path = f"{checkpoint_root(spark)}/{job}/{uuid.uuid4().hex}"
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def is_directory(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` is a folder (a table written as many files) rather than a file."""
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return bool(fs.exists(hpath) and fs.getFileStatus(hpath).isDirectory())


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    return hpath, hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())


def touch(spark: SparkSession, path: str) -> None:
    """Create an empty marker file (and its parent folders)."""
    hpath, fs = _fs(spark, path)
    fs.create(hpath, False).close()


def list_names(spark: SparkSession, folder: str) -> list[str]:
    """Names of the entries of ``folder``; empty when it does not exist."""
    hpath, fs = _fs(spark, folder)
    if not fs.exists(hpath):
        return []
    return sorted(status.getPath().getName() for status in fs.listStatus(hpath))
