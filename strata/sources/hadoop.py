"""Small files and folders that a lakehouse publishes whole or not at all.

Data is written under a hidden name and then renamed, so readers see all of a
micro-batch or nothing, and a second attempt finds what the first one finished.
What a crash leaves behind stays hidden.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession


def _located(spark: SparkSession, path: str):
    found = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return found.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), found


def make_dirs(spark: SparkSession, path: str) -> None:
    """Create a folder (and its parents) on whatever file system holds it."""
    files, folder = _located(spark, path)
    files.mkdirs(folder)


def exists(spark: SparkSession, path: str) -> bool:
    files, found = _located(spark, path)
    return files.exists(found)


def folder_bytes(spark: SparkSession, path: str) -> int:
    """Size of all files under a folder."""
    files, found = _located(spark, path)
    return files.getContentSummary(found).getLength()


def _hidden(path: str) -> str:
    folder, name = path.rsplit("/", 1)
    return f"{folder}/_{name}.{uuid.uuid4().hex[:12]}"


def _publish(spark: SparkSession, hidden: str, path: str) -> None:
    files, source = _located(spark, hidden)
    if not files.rename(source, _located(spark, path)[1]):
        raise OSError(f"could not move {hidden} to {path}")


def write_text_once(spark: SparkSession, path: str, text: str) -> bool:
    """Write a small text file unless it exists; whether it was written."""
    if exists(spark, path):
        return False
    hidden = _hidden(path)
    files, found = _located(spark, hidden)
    out = files.create(found)
    try:
        out.write(text.encode("utf-8"))
    finally:
        out.close()
    _publish(spark, hidden, path)
    return True


def write_folder_once(rows: DataFrame, path: str) -> bool:
    """Write ``rows`` as a Parquet folder unless it exists; whether they were written."""
    spark = rows.sparkSession
    if exists(spark, path):
        return False
    hidden = _hidden(path)
    rows.write.parquet(hidden)
    _publish(spark, hidden, path)
    return True


def remove_folder(spark: SparkSession, path: str) -> None:
    """Remove a folder that the caller has written in this run."""
    files, folder = _located(spark, path)
    files.delete(folder, True)
