"""Test question thread and orphan answer results and query plans on synthetic posts."""

from datetime import datetime

import pytest

from karmalens.operators.threads import find_orphan_answers, question_threads
from karmalens.schemas import build_ddl
from karmalens.session import overridden, create_local_df
from karmalens.sources.scratch import materialize
from tests.support import assert_rows, get_physical_plan

NUMERIC_COLUMNS_DDL = build_ddl(["post_id", "post_type", "parent_id", "post_score"])
POSTS_SCHEMA = f"{NUMERIC_COLUMNS_DDL}, created_at timestamp_ntz, owner_label string"
EARLY = datetime(2020, 1, 1)
LATE = datetime(2020, 1, 1, 0, 0, 2)
BROADCAST_THRESHOLD_KEY = "spark.sql.autoBroadcastJoinThreshold"


@pytest.fixture(scope="module")
def many_posts(spark):
    """Return posts where each odd ID answers the preceding question and question 0 is missing."""
    posts_df = spark.range(1, 40_000, numPartitions=2).selectExpr(
        "id AS post_id",
        "id % 2 + 1 AS post_type",
        "if(id % 2 = 1, id - 1, NULL) AS parent_id",
        "id % 7 AS post_score",
        "TIMESTAMP_NTZ '2020-01-01' AS created_at",
        "'Good' AS owner_label",
    )
    return materialize(posts_df, "posts")


@pytest.mark.parametrize("limit", ["10m", "-1"])
def test_threads_exclude_orphan_answers_and_other_post_types(spark, limit):
    orphan_rows = [
        (20, 2, None, 1, EARLY, "Good"),
        (21, 2, 21, 1, EARLY, "Bad"),
        (22, 2, 10, 1, EARLY, "Bad"),
        (23, 2, 11, 1, EARLY, "Bad"),
        (24, 2, 99, None, None, "Ownerless"),
        (25, 2, 99, 1, LATE, "Good"),
    ]
    rows = [
        (1, 1, None, 50, EARLY, "Good"),
        (2, 1, 1, 50, None, "Bad"),
        (3, 1, 3, None, None, None),
        (4, 2, 1, -(2**63), None, "Bad"),
        (5, 2, 1, None, LATE, "Unlabelled"),
        (6, 2, 2, 2**63 - 1, LATE, "Good"),
        (10, 5, 1, 99, EARLY, "Good"),
        (11, None, 1, 99, EARLY, "Good"),
    ]
    posts_df = create_local_df(spark, rows + orphan_rows, POSTS_SCHEMA)
    with overridden(spark, {BROADCAST_THRESHOLD_KEY: limit}):
        assert_rows(
            question_threads(posts_df),
            [
                (1, "Good", 2, 0, 1, 5, "Unlabelled", 4, "Bad", 2000),
                (2, "Bad", 1, 1, 0, 6, "Good", 6, "Good", None),
                (3, None, 0, 0, 0, None, None, None, None, None),
            ],
        )
        assert_rows(find_orphan_answers(posts_df), orphan_rows)


def test_empty_input_returns_no_threads_or_orphans(spark):
    posts_df = create_local_df(spark, [], POSTS_SCHEMA)
    assert (
        question_threads(posts_df).collect()
        == find_orphan_answers(posts_df).collect()
        == []
    )


def test_threads_plan_has_one_scan_and_one_shuffle(many_posts, no_broadcasts):
    plan = get_physical_plan(question_threads(many_posts))
    assert (plan.count("FileScan"), plan.count("Exchange")) == (1, 1)


def test_orphan_detection_avoids_shuffle_when_orphans_are_few(spark, many_posts):
    with overridden(spark, {BROADCAST_THRESHOLD_KEY: "16k"}):
        orphans_df = find_orphan_answers(many_posts)
        assert "Exchange hashpartitioning" not in get_physical_plan(orphans_df)
        assert_rows(orphans_df.select("post_id"), [(1,)])
