"""Writers for exports, and what Spark's file system says about written folders."""

from __future__ import annotations

import re

from py4j.protocol import Py4JJavaError
from pyspark.sql import DataFrame, SparkSession


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    return hpath.getFileSystem(conf), hpath, jvm


def list_names(spark: SparkSession, path: str) -> list[str]:
    """Names of the entries directly under ``path`` (empty if it does not exist)."""
    fs, hpath, _ = _fs(spark, path)
    if not fs.exists(hpath):
        return []
    return [status.getPath().getName() for status in fs.listStatus(hpath)]


def glob_escaped(path: str) -> str:
    """``path`` as a glob pattern that matches itself alone."""
    return re.sub(r"([\[\]{}*?\\])", r"\\\1", path)


def matching_paths(spark: SparkSession, folder: str, pattern: str) -> list[str]:
    """Paths under ``folder`` that match a glob pattern (empty if it does not exist)."""
    fs, hpath, _ = _fs(spark, f"{glob_escaped(folder.rstrip('/'))}/{pattern}")
    return [str(status.getPath()) for status in fs.globStatus(hpath) or []]


def path_exists(spark: SparkSession, path: str) -> bool:
    fs, hpath, _ = _fs(spark, path)
    return bool(fs.exists(hpath))


def is_committed(spark: SparkSession, path: str) -> bool:
    """Whether a write to ``path`` has ever finished; a stopped first write leaves no marker."""
    return path_exists(spark, f"{path.rstrip('/')}/_SUCCESS")


def is_directory(spark: SparkSession, path: str) -> bool:
    fs, hpath, _ = _fs(spark, path)
    return bool(fs.exists(hpath)) and bool(fs.getFileStatus(hpath).isDirectory())


def is_writable(spark: SparkSession, folder: str) -> bool:
    """Whether the permissions of ``folder`` let this user add to it; links are followed."""
    fs, hpath, jvm = _fs(spark, folder)
    try:
        target = fs.resolvePath(hpath)
        if target.toUri().getScheme() == "file":  # local permissions are read from a link itself
            target = jvm.org.apache.hadoop.fs.Path(jvm.java.io.File(target.toUri().getPath()).getCanonicalPath())
            fs = jvm.org.apache.hadoop.fs.FileSystem.getLocal(spark.sparkContext._jsc.hadoopConfiguration())
        else:
            fs = target.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
        fs.access(target, jvm.org.apache.hadoop.fs.permission.FsAction.WRITE)
    except Py4JJavaError as error:
        if "AccessControlException" in error.java_exception.getClass().getName():
            return False
        raise
    return True


def write_csv(df: DataFrame, path: str, partition_by: list[str] | None = None) -> None:
    """Write CSV with a header row, one folder per partition value if given."""
    writer = df.write.mode("errorifexists").option("header", True)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.csv(path)


def write_json(df: DataFrame, path: str) -> None:
    """Write JSON records, keys in column order, NULL fields written as null."""
    df.write.mode("errorifexists").option("ignoreNullFields", False).json(path)


def write_jdbc(df: DataFrame, url: str, table: str, properties: dict,
               mode: str = "append") -> None:
    """Append (or overwrite) a database table in batched inserts, one transaction per task."""
    df.write.jdbc(url, table, mode=mode, properties=properties)
