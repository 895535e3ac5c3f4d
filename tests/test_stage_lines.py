"""Tests for rendering and parsing the text layouts. The malformed lines are synthetic."""

import pytest

from karmalens.functions import layouts
from karmalens.operators.stage_lines import parse_lines, parse_valid_rows, render_lines
from karmalens.session import create_local_df
from tests.support import assert_rows

NUMBERS = [0, -1, 2**63 - 1, -(2**63), 42]
NAMES = ["", 'say "hi" ,3)', "$1 \\ {x}", "Café\r\N{LINE SEPARATOR}", " padded "]


@pytest.mark.parametrize(
    "layout", layouts.STAGE_LAYOUTS.values(), ids=layouts.STAGE_LAYOUTS
)
def test_layout_round_trip_preserves_rows(spark, layout):
    column_values = [
        NAMES if column in layouts.TEXT_FIELDS else NUMBERS for column in layout.columns
    ]
    rows = [
        tuple(values[(n + offset) % 5] for offset, values in enumerate(column_values))
        for n in range(5)
    ]
    ddl = ", ".join(
        f"{column} {'string' if values is NAMES else 'bigint'}"
        for column, values in zip(layout.columns, column_values)
    )
    assert_rows(
        parse_valid_rows(
            render_lines(create_local_df(spark, rows, ddl), layout), layout
        ),
        rows,
    )


def test_tier_counts_accept_unquoted_values_and_reject_unbalanced_quotes(spark):
    template = '(UserId="1",Questions={Bronze=%s Silver=2 Gold="3"} Answers={Bronze=4 Silver=5 Gold=6})'
    lines_df = create_local_df(
        spark, [(template % n,) for n in ["1", '"1"', '"1', '1"']], "line_text string"
    )
    assert_rows(
        parse_valid_rows(lines_df, layouts.TIER_COUNTS), [(1, 1, 2, 3, 4, 5, 6)] * 2
    )


def test_parse_lines_skips_sentinels_and_sets_reject_reasons(spark):
    expected_reasons = {
        '(UserId="-007",PostCount="3")': None,
        '(UserId="7",PostCount=3)': "layout_mismatch",
        '(UserId="7",PostCount="3")\r': "layout_mismatch",
        '(UserId="7",PostCount="+3")': "layout_mismatch",
        "7": "layout_mismatch",
        "": "layout_mismatch",
        f'(UserId="7",PostCount="{2**63}")': "number_too_large",
    }
    sentinel_lines = [f'({key},PostCount="4")' for key in layouts.SENTINEL_KEYS]
    lines_df = create_local_df(
        spark, zip([*expected_reasons, *sentinel_lines]), "line_text string"
    )
    parsed_df = parse_lines(lines_df, layouts.POST_COUNTS)
    assert_rows(
        parsed_df.select("line_text", "reject_reason"), expected_reasons.items()
    )
