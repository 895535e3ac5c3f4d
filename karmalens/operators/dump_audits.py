"""Data quality checks to run on raw dumps before they are loaded.

Both take scanned records with the columns ``dump``, ``file_name``, ``record`` and ``is_row``.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    expr,
    posexplode_outer,
    sha2,
    transform,
    unhex,
)

from karmalens.functions.records import (
    attribute_number,
    extract_attributes,
    name_of,
    parse_numeric_value,
)
from karmalens.operators.joins import lookup_join
from karmalens.sources.scratch import materialize


def profile_attributes(records: DataFrame) -> DataFrame:
    """Count the records in each file where each attribute is present, missing or numeric.

    Only the first occurrence of an attribute in a record is counted. The text is read once, and
    only counts are shuffled.
    """
    attributes = (
        records.filter("is_row")
        .select("dump", "file_name", extract_attributes("record").alias("pairs"))
        .withColumn("names", transform("pairs", name_of))
        .select(
            "dump",
            "file_name",
            "names",
            posexplode_outer("pairs").alias("place", "pair"),
        )
        .withColumn("attribute", expr("names[place]"))
        .filter("place IS NULL OR array_position(names, attribute) = place + 1")
    )
    counts = attributes.groupBy("dump", "file_name", "attribute").agg(
        count("*").alias("record_count"),
        count(parse_numeric_value("pair")).alias("number_count"),
        expr("""max(length(pair)) - length(attribute || '=""') AS max_length"""),
        # Each record has one row at position 0 or null, so these sum to the file's record count.
        expr("count_if(coalesce(place, 0) = 0) AS leading_count"),
    )
    file_record_count = F.sum("leading_count").over(
        Window.partitionBy("dump", "file_name")
    )
    return counts.select(
        "dump",
        "file_name",
        "attribute",
        "record_count",
        (file_record_count - col("record_count")).alias("missing_count"),
        "number_count",
        "max_length",
    ).filter("attribute IS NOT NULL")


def find_duplicate_ids(records: DataFrame) -> DataFrame:
    """Return the duplicate ids in each dump, with counts of their distinct versions and files.

    Also requires a ``line_id`` column. The text is read once and replaced by SHA-256 digests, so
    post bodies are never shuffled. A plain count then selects the few ids that need the more
    expensive distinct counts.
    """
    digests = records.filter("is_row").select(
        "dump",
        "file_name",
        "line_id",
        attribute_number("record", "Id").alias("record_id"),
        unhex(sha2("record", 256)).alias("digest"),
    )
    digests_with_id = materialize(digests, "digests").filter("record_id IS NOT NULL")
    duplicates = (
        digests_with_id.groupBy("dump", "record_id").count().filter("count > 1")
    )
    candidate_ids = materialize(
        duplicates.select("record_id").distinct(), "repeated_ids"
    )
    return (
        lookup_join(digests_with_id, "record_id", candidate_ids)
        .groupBy("dump", "record_id")
        .agg(
            count("*").alias("record_count"),
            count_distinct("digest").alias("version_count"),
            count_distinct("file_name").alias("file_count"),
            F.min("line_id").alias("first_line_id"),
        )
        .filter("record_count > 1")
    )
