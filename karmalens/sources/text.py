"""Line-based readers for directories of text files."""

from pyspark.sql import Column, DataFrame, DataFrameReader, SparkSession
from pyspark.sql.functions import lit, regexp_replace, replace, substr, url_decode
from pyspark.sql.streaming import DataStreamReader

from karmalens.sources import storage

_SCHEME_AND_HOST_PATTERN = "^[^/]*(//[^/]*)?"
_PART_FILE_PATTERN = "/part-[0-9]{5,}(-[^/]*)?$"


def read_lines(
    reader: DataFrameReader | DataStreamReader, path: str | list[str]
) -> DataFrame:
    """Read each line of a file, directory tree or glob as ``file_name`` and ``line_text``.

    Pass ``spark.read`` or ``spark.readStream``. Large files are split across tasks. Line feed is
    the only line separator, so a carriage return inside a value does not split the record.
    """
    lines_df = reader.text(path, lineSep="\n", recursiveFileLookup=True)
    return lines_df.selectExpr("_metadata.file_path AS file_name", "value AS line_text")


def read_dump_lines(
    spark: SparkSession, dump_path: str, files: list[str] | None = None
) -> DataFrame:
    """Read a dump, or a subset of its files, with ``file_name`` set by ``relative_file_name``."""
    decoded_path = url_decode(replace("file_name", lit("+"), lit("%2B")))
    lines_df = read_lines(spark.read, dump_path if files is None else files)
    return lines_df.withColumn(
        "file_name", relative_file_name(spark, dump_path, decoded_path)
    )


def relative_file_name(
    spark: SparkSession, dump_path: str, file_path: Column
) -> Column:
    """Return a file's path relative to the dump directory, independent of the dump's location.

    Spark part files in a subdirectory are treated as a single file named after that subdirectory.
    """
    base_dir = storage.get_base_dir(spark, dump_path).rstrip("/")
    relative_path = substr(
        regexp_replace(file_path, _SCHEME_AND_HOST_PATTERN, ""), lit(len(base_dir) + 2)
    )
    return regexp_replace(relative_path, _PART_FILE_PATTERN, "")
