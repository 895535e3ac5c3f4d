"""Publish job outputs so that reruns overwrite them and failures cannot corrupt them.

A rerun writes to the ``_drafts`` staging directory and then swaps the result into place. The
previous output is backed up under ``_replaced``; nothing is deleted. Spark readers ignore both
directories.

The swap takes two renames. If a job fails between them, ``resolve_output_path`` still resolves to
the previous output, and the next write to that name completes the swap first.
"""

import posixpath

from pyspark.sql import DataFrame, DataFrameWriter, SparkSession

from karmalens.sources import storage

_STAGING_DIR = "_drafts"
_BACKUP_DIR = "_replaced"


def publish_table(df: DataFrame, folder: str, name: str) -> DataFrame:
    """Write a DataFrame as Parquet to ``folder/name`` and return a DataFrame that reads it back."""
    path = publish_parquet(df, folder, name)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def publish_parquet(df: DataFrame, folder: str, name: str) -> str:
    """Write a DataFrame as Parquet to ``folder/name`` and return the output path."""
    return _publish(df.sparkSession, df.write.format("parquet"), folder, name)


def publish_text(lines: DataFrame, folder: str, name: str) -> str:
    """Write a single string column as text files to ``folder/name`` and return the output path."""
    return _publish(lines.sparkSession, lines.write.format("text"), folder, name)


def is_published(spark: SparkSession, path: str) -> bool:
    """Return whether the write to a path completed, based on its ``_SUCCESS`` marker."""
    return storage.exists(spark, storage.join(path, "_SUCCESS"))


def resolve_output_path(spark: SparkSession, path: str) -> str:
    """Return the path to read an output from, using its backup if a swap was interrupted."""
    folder, name = posixpath.split(path.rstrip("/"))
    version = _find_interrupted_swap(spark, folder, name)
    return storage.join(folder, _BACKUP_DIR, version) if version else path


def _find_interrupted_swap(spark: SparkSession, folder: str, name: str) -> str | None:
    """Return the version that is still staged after the output was moved to backup, if any."""
    if storage.exists(spark, storage.join(folder, name)):
        return None
    for version in storage.list_names(spark, storage.join(folder, _STAGING_DIR)):
        backup_path = storage.join(folder, _BACKUP_DIR, version)
        if version.rpartition("-")[0] == name and storage.exists(spark, backup_path):
            return version
    return None


def _publish(
    spark: SparkSession, writer: DataFrameWriter, folder: str, name: str
) -> str:
    writer = writer.option("mapreduce.fileoutputcommitter.marksuccessfuljobs", True)
    target_path = storage.join(folder, name)
    if pending_version := _find_interrupted_swap(spark, folder, name):
        storage.rename(
            spark, storage.join(folder, _STAGING_DIR, pending_version), target_path
        )
    elif not storage.exists(spark, target_path):
        writer.save(target_path)
        return target_path
    version = storage.generate_unique_name(name)
    staging_path = storage.join(folder, _STAGING_DIR, version)
    writer.save(staging_path)
    storage.rename(spark, target_path, storage.join(folder, _BACKUP_DIR, version))
    storage.rename(spark, staging_path, target_path)
    return target_path
