"""Expressions for parsing the ``<row Name="value" ... />`` records of a dump.

Dumps are not well-formed XML: tags may be unclosed and lines may be truncated. Parsing them line
by line keeps the files splittable and limits any corruption to one record. Attributes are matched
by exact, case-sensitive name, the first occurrence is used, and entities are not decoded by
default. A valid number is an optional minus sign followed by ASCII digits, and fits in 64 bits.
"""

import re

from pyspark.sql import Column
from pyspark.sql.functions import (
    lit,
    nullif,
    regexp_extract,
    regexp_extract_all,
    regexp_substr,
    replace,
    rlike,
    substr,
    substring_index,
)

# A record ends at the first ">" outside quotes. The pattern avoids backtracking and recursion,
# so it matches in a single pass regardless of the length or number of values.
_RECORD_PATTERN = r'<row[ \t](?>[^>"]*)(?:"(?>[^"]*)"(?>[^>"]*))*+>'
_ATTRIBUTE_PATTERN = r'[ \t]((?>\w+)="(?>[^"]*)")'
_NUMBER_PATTERN = "-?[0-9]+"
_TIMESTAMP_PATTERN = r"(?!0000)\d{4}-\d\d-\d\dT\d\d:\d\d:\d\d\.\d{3}"
# XML entities used in dumps. The ampersand must come last to prevent double decoding.
_ENTITIES = {
    "&lt;": "<",
    "&gt;": ">",
    "&quot;": '"',
    "&apos;": "'",
    "&#xA;": "\n",
    "&#xD;": "\r",
    "&#x9;": "\t",
    "&amp;": "&",
}


def extract_records(line: Column | str) -> Column:
    """Extract the records on a line as an array, in order of appearance."""
    return regexp_extract_all(line, lit(_RECORD_PATTERN), 0)


def extract_attributes(record: Column | str) -> Column:
    """Extract a record's ``Name="value"`` strings as an array, in order of appearance."""
    return regexp_extract_all(record, lit(_ATTRIBUTE_PATTERN), 1)


def name_of(attribute: Column | str) -> Column:
    """Extract the name from a ``Name="value"`` string."""
    return substring_index(attribute, "=", 1)


def parse_numeric_value(attribute: Column | str) -> Column:
    """Parse the value of a ``Name="value"`` string as a bigint, or return null if it is invalid."""
    return _extract_number(attribute, rf'\A\w+="({_NUMBER_PATTERN})"')


def has_attribute(record: Column | str, name: str) -> Column:
    """Check whether a record has the named attribute."""
    return rlike(record, lit(f'{_attribute_prefix_pattern(name)}[^"]*"'))


def attribute_text(record: Column | str, name: str) -> Column:
    """Return an attribute's value as a string, or null if it is missing."""
    attribute = regexp_substr(
        record, lit(f'{_attribute_prefix_pattern(name)}(?>[^"]*)(?=")')
    )
    return substr(attribute, lit(len(name) + 3))


def attribute_number(record: Column | str, name: str) -> Column:
    """Return an attribute's value as a bigint, or null if it is missing or invalid."""
    # The digits are optional so that a malformed first occurrence ends the search.
    return _extract_number(
        record, f'{_attribute_prefix_pattern(name)}(?:({_NUMBER_PATTERN})")?'
    )


def extract_timestamp_attribute(record: Column | str, name: str) -> Column:
    """Parse a timestamp attribute such as 2020-01-31T23:59:59.123; null if missing or invalid."""
    text = regexp_extract(
        record, f'{_attribute_prefix_pattern(name)}(?:({_TIMESTAMP_PATTERN})")?', 1
    )
    return nullif(text, lit("")).try_cast("timestamp_ntz")


def decode_entities(value: Column) -> Column:
    """Decode the XML entities in an attribute value."""
    for entity, character in _ENTITIES.items():
        value = replace(value, lit(entity), lit(character))
    return value


def _attribute_prefix_pattern(name: str) -> str:
    # Starting with the literal lets the regex engine scan long bodies quickly; the lookbehind then
    # rejects longer names, such as AccountId when matching Id.
    literal = f'{re.escape(name)}="'
    return rf"{literal}(?<=[ \t]{literal})"


def _extract_number(text: Column | str, pattern: str) -> Column:
    return nullif(regexp_extract(text, pattern, 1), lit("")).try_cast("bigint")
