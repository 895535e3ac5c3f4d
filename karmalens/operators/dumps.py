"""Parse raw dump lines into typed records, tagging invalid ones with a reject reason."""

from collections.abc import Iterable
from dataclasses import dataclass, replace
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    col,
    count,
    expr,
    inline,
    isnotnull,
    lit,
    posexplode_outer,
    struct,
    when,
)

from karmalens.functions.records import (
    attribute_number,
    attribute_text,
    has_attribute,
    extract_records,
)

NOT_A_ROW = "not_a_row"
MISSING_ATTRIBUTE = "missing_attribute"
BAD_NUMBER = "bad_number"
REJECT_REASONS = (NOT_A_ROW, MISSING_ATTRIBUTE, BAD_NUMBER)


@dataclass(frozen=True)
class Field:
    """Mapping from a record attribute to an output column."""

    attribute: str
    column: str
    numeric: bool = True
    required: bool = True

    def value(self, record: Column) -> Column:
        """Extract the attribute as a typed column, null where it is missing or malformed."""
        extract = attribute_number if self.numeric else attribute_text
        return extract(record, self.attribute).alias(self.column)


@dataclass(frozen=True)
class DumpFormat:
    """Schema of the fields read from one type of dump."""

    name: str
    fields: tuple[Field, ...]

    @property
    def columns(self) -> list[str]:
        """The output column names."""
        return [field.column for field in self.fields]

    def required_only(self) -> "DumpFormat":
        """Return a format with the same validation that skips parsing the optional fields."""
        return replace(
            self, fields=tuple(field for field in self.fields if field.required)
        )

    def lenient(self) -> "DumpFormat":
        """Return a format that accepts every record, with null for missing or malformed values."""
        return replace(
            self, fields=tuple(replace(field, required=False) for field in self.fields)
        )


USERS = DumpFormat(
    "users",
    (
        Field("Id", "user_id"),
        Field("Reputation", "reputation"),
        Field("UpVotes", "up_votes"),
        Field("DownVotes", "down_votes"),
    ),
)
POSTS = DumpFormat(
    "posts",
    (Field("Id", "post_id", required=False), Field("OwnerUserId", "owner_user_id")),
)
BADGES = DumpFormat(
    "badges",
    (
        Field("Id", "award_id", required=False),
        Field("UserId", "user_id"),
        Field("Name", "badge_name", numeric=False),
    ),
)
CATALOG = DumpFormat(
    "catalog",
    (
        Field("Id", "catalog_id"),
        Field("Name", "badge_name", numeric=False),
        Field("Type", "badge_type"),
        Field("Colour", "colour"),
    ),
)
SITE_DUMPS = (USERS, POSTS, BADGES)


def scan_records(lines: DataFrame) -> DataFrame:
    """Explode ``line_text`` into one row per record, with ``record_no``, ``record`` and ``is_row``.

    A line with no records yields one row with ``record_no`` 0 and the whole line as ``record``.
    """
    passthrough_columns = [column for column in lines.columns if column != "line_text"]
    exploded = posexplode_outer(extract_records("line_text")).alias("_place", "_found")
    return lines.select("*", exploded).selectExpr(
        *passthrough_columns,
        "coalesce(_place + 1, 0) AS record_no",
        "coalesce(_found, line_text) AS record",
        "_found IS NOT NULL AS is_row",
    )


def validate_records(records: DataFrame, dump_format: DumpFormat) -> DataFrame:
    """Add the format's typed columns and ``reject_reason``, which is null for a valid record.

    All typed columns are null for a line with no records, even if it contains attribute fragments.
    """
    values = struct(
        *(field.value(expr("if(is_row, record, NULL)")) for field in dump_format.fields)
    )
    required_fields = dump_format.required_only().fields
    reason = (
        when(~col("is_row"), NOT_A_ROW)
        .when(_all_of(isnotnull(field.column) for field in required_fields), None)
        .when(
            _all_of(
                has_attribute("record", field.attribute) for field in required_fields
            ),
            BAD_NUMBER,
        )
        .otherwise(MISSING_ATTRIBUTE)
    )
    # The inline generator blocks predicate pushdown, so later filters do not repeat the extraction.
    return records.select("*", inline(array(values))).withColumn(
        "reject_reason", reason
    )


def parse_dump(lines: DataFrame, dump_format: DumpFormat) -> DataFrame:
    """Split lines into records and validate them."""
    return validate_records(scan_records(lines), dump_format)


def nullify_unless_rejected(validated: DataFrame, *columns: str) -> DataFrame:
    """Set ``columns`` to null in valid rows, whose raw text is large and no longer needed."""
    return validated.withColumns(
        {
            column: expr(f"if(reject_reason IS NULL, NULL, {column})")
            for column in columns
        }
    )


def count_rejects(validated: DataFrame, *keys: str) -> DataFrame:
    """Count rejected records as ``record_count``, grouped by ``keys`` and reject reason."""
    record_count = count("reject_reason").alias("record_count")
    return (
        validated.groupBy(*keys, "reject_reason")
        .agg(record_count)
        .filter("record_count > 0")
    )


def _all_of(conditions: Iterable[Column]) -> Column:
    return reduce(and_, conditions, lit(True))
