"""Tests for parsing dump lines into validated records. The malformed lines are synthetic."""

import random

import pytest

from karmalens.operators import dumps
from karmalens.session import overridden, create_local_df
from karmalens.sources.text import read_lines
from tests.support import assert_rows, get_physical_plan, write_lines


def create_lines_df(spark, lines):
    return create_local_df(spark, enumerate(lines), "line_id bigint, line_text string")


def user_record(reputation):
    return f'<row Id="1" Reputation="{reputation}" UpVotes="2" DownVotes="3" />'


def test_records_end_at_first_unquoted_closing_bracket(spark):
    lines = [
        'x<row a="/>">y<row\tb="2"/>\r',
        "",
        "<row>",
        '<row a="open>',
        '<Row a="1">',
    ]
    assert_rows(
        dumps.scan_records(create_lines_df(spark, lines)),
        [
            (0, 1, '<row a="/>">', True),
            (0, 2, '<row\tb="2"/>', True),
            *((line_id, 0, lines[line_id], False) for line_id in range(1, 5)),
        ],
    )


def test_attributes_match_exact_name_and_use_first_occurrence(spark):
    line = '<row AccountId="9" DownVotes="3" id="8"\tId="-01" Id="7" UpVotes="2" Reputation="5">'
    parsed_df = dumps.parse_dump(create_lines_df(spark, [line]), dumps.USERS)
    assert_rows(
        parsed_df.select(*dumps.USERS.columns, "reject_reason"), [(-1, 5, 2, 3, None)]
    )


def test_numbers_must_be_ascii_integers_in_int64_range(spark):
    valid = {
        "-0": 0,
        "0" * 30 + "7": 7,
        str(2**63 - 1): 2**63 - 1,
        str(-(2**63)): -(2**63),
    }
    invalid = [
        "",
        "-",
        "--1",
        " 7",
        "7 ",
        "7\r",
        "+3",
        "12.5",
        "12.",
        "1e3",
        "7L",
        "٣",
        str(2**63),
    ]
    parsed_df = dumps.parse_dump(
        create_lines_df(spark, map(user_record, [*valid, *invalid])), dumps.USERS
    )
    assert_rows(
        parsed_df.select("reputation", "reject_reason"),
        [
            *((number, None) for number in valid.values()),
            *[(None, "bad_number")] * len(invalid),
        ],
    )


def test_reports_first_matching_reject_reason(spark):
    lines = [
        '<row UserId="1" Name="cut',
        '<row UserId="x" />',
        '<row UserId="x" Name="" />',
        '<row Id="x" UserId="1" Name="" />',
    ]
    parsed_df = dumps.parse_dump(create_lines_df(spark, lines), dumps.BADGES)
    assert_rows(
        parsed_df.select("line_id", "award_id", "user_id", "reject_reason"),
        [
            (0, None, None, "not_a_row"),
            (1, None, None, "missing_attribute"),
            (2, None, None, "bad_number"),
            (3, None, 1, None),
        ],
    )


def reference_parse_line(line):
    """Split a line into records by scanning it character by character."""
    records, start = [], line.find("<row")
    while start >= 0:
        end, in_quotes = start + 4, False
        while end < len(line) and (in_quotes or line[end] != ">"):
            in_quotes ^= line[end] == '"'
            end += 1
        is_complete = end < len(line) and line[start + 4] in " \t"
        records += [line[start : end + 1]] * is_complete
        start = line.find("<row", end if is_complete else start + 1)
    return records


def reference_validate_record(record):
    """Return the user ID, badge name and reject reason for a badge record."""
    tokens = record.split('"')
    raw_user_id, badge_name = (
        next(
            (
                value
                for prefix, value in zip(tokens, tokens[1:-1])
                if prefix.endswith((f" {attribute}=", f"\t{attribute}="))
            ),
            None,
        )
        for attribute in ("UserId", "Name")
    )
    user_id = (
        int(raw_user_id)
        if raw_user_id and raw_user_id.removeprefix("-").isdigit()
        else None
    )
    if raw_user_id is None or badge_name is None:
        return user_id, badge_name, "missing_attribute"
    return user_id, badge_name, "bad_number" if user_id is None else None


def test_parser_matches_reference_on_fuzzed_input(spark):
    rng = random.Random(0)
    tokens = [
        "<row ",
        "<row\t",
        "<row",
        ' UserId="',
        '\tName="',
        'UserId="',
        ' UserId="4"',
    ]
    tokens += [">", "/>", '"', '7"', ' Name="é"', "-", "0", " ", "\r", "🧭"]
    lines = ["".join(rng.choices(tokens, k=rng.randrange(30))) for _ in range(20_000)]
    parsed_df = dumps.parse_dump(create_lines_df(spark, lines), dumps.BADGES).filter(
        "is_row"
    )
    assert_rows(
        parsed_df.select(
            "line_id", "record_no", "record", "user_id", "badge_name", "reject_reason"
        ),
        [
            (line_id, record_no, record, *reference_validate_record(record))
            for line_id, line in enumerate(lines)
            for record_no, record in enumerate(reference_parse_line(line), start=1)
        ],
    )


def test_parses_record_with_long_value_and_many_attributes(spark):
    line = f'<row Body="{"a/> " * 500_000}"' + ' x="y"' * 50_000 + ' OwnerUserId="5" />'
    parsed_df = dumps.parse_dump(create_lines_df(spark, [line]), dumps.POSTS)
    assert_rows(parsed_df.select("owner_user_id"), [(5,)])


def test_reject_reason_filter_does_not_duplicate_regexp_extract(spark, tmp_path):
    path = write_lines(tmp_path / "users.xml", [user_record(1)])
    parsed_df = dumps.parse_dump(read_lines(spark.read, path), dumps.USERS)
    plan = get_physical_plan(parsed_df.filter("reject_reason IS NULL"))
    assert plan.count("regexp_extract(") == len(dumps.USERS.fields)


@pytest.fixture
def small_splits(spark):
    with overridden(spark, {"spark.sql.files.maxPartitionBytes": "10000"}):
        yield


def test_file_is_split_into_partitions_only_at_line_feeds(
    spark, tmp_path, small_splits
):
    lines = [f'<row Id="{post_id}" Body="a\rb" />\r' for post_id in range(3000)]
    lines_df = read_lines(spark.read, write_lines(tmp_path / "posts.xml", lines))
    assert lines_df.selectExpr("spark_partition_id()").distinct().count() > 5
    assert_rows(lines_df.select("line_text"), zip(lines))
