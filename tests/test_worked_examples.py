"""Test individual operators on small inputs against hand-calculated results."""

import hashlib
from datetime import date, datetime, timedelta

import pytest

from karmalens import schemas
from karmalens.clustering import quality, steps, variants
from karmalens.clustering.fit import StoppingCriteria
from karmalens.clustering.model import Model
from karmalens.clustering.score_kmeans import fit_scores
from karmalens.operators import catalog_audits, dump_audits, label_reports
from karmalens.operators.activity import monthly_history
from karmalens.operators.dumps import scan_records
from karmalens.operators.periods import label_periods
from karmalens.operators.posts import users_with_post_summary
from karmalens.operators.sampling import seeded_sample
from karmalens.operators.stage_lines import audit_profiles
from karmalens.session import create_local_df
from tests.support import as_vector, assert_rows, create_features_df

MAY = datetime(2024, 5, 31, 23, 59)
JUNE = datetime(2024, 6, 1)
CATALOG = [(1, "Ask", 0, 1), (2, "Ask", 0, 3), (3, "Help", 1, 3), (4, "Dud", 1, -1)]


def model(*centroids):
    return Model(tuple(map(as_vector, centroids)))


def sort_by_seeded_hash(seed, user_ids):
    return sorted(
        user_ids,
        key=lambda user_id: hashlib.md5(f"{seed}:{user_id}".encode()).hexdigest(),
    )


@pytest.fixture
def users(spark):
    rows = [
        (user_id, 10 * user_id, 0, 0, None, f"user {user_id}", None)
        for user_id in range(5)
    ]
    return create_local_df(spark, rows, schemas.USERS_SCHEMA)


@pytest.fixture
def posts(spark):
    rows = [
        (2**63 - 1, 1, 1, 5, MAY),
        (-(2**63), 1, 2, 5, JUNE),
        (3, 1, 2, -(2**31), None),
        (4, 2, 7, None, JUNE),
        (5, 9, 1, 2, JUNE),
        (6, None, 1, 4, JUNE),
    ]
    return create_local_df(
        spark, [(*row, JUNE, "") for row in rows], schemas.POSTS_SCHEMA
    )


@pytest.fixture
def awards(spark):
    rows = [
        (1, "Ask", MAY),
        (1, "Ask", JUNE),
        (2, "Ask", None),
        (2, "Dud", MAY),
        (9, "as k", MAY),
    ]
    return create_local_df(
        spark, [(i, *row, JUNE) for i, row in enumerate(rows)], schemas.AWARDS_SCHEMA
    )


@pytest.fixture
def catalog(spark):
    return create_local_df(spark, CATALOG, schemas.CATALOG_SCHEMA)


@pytest.fixture
def labels(spark):
    rows = [(0, 1, "Bad"), (1, 90, "Good"), (2, 2, "Bad"), (3, 4, "Bad"), (4, 9, "Bad")]
    return create_local_df(spark, rows, "user_id bigint, score bigint, label string")


def test_distance_sums_signed_differences_and_ties_keep_current_cluster(spark):
    features_df = create_features_df(spark, [5, 5, (9, -5, 0, 0), 6])
    centroids = model(0, (20, -10, 0, 0))
    distances_df = steps.compute_centroid_distances(
        features_df.filter("user_id = 2"), centroids
    )
    assert_rows(distances_df, [(2, 1, 4), (2, 2, 6)])
    assigned_df = features_df.selectExpr(
        "*", "array(1, 2, 2, 1)[int(user_id)] AS cluster"
    )
    assert_rows(
        steps.reassign(assigned_df, centroids).select(
            "previous_cluster", "cluster", "distance"
        ),
        [(1, 1, 5), (2, 2, 5), (2, 1, 4), (1, 2, 4)],
    )


def test_centroid_means_are_truncated_toward_zero_per_feature(spark):
    assigned_df = create_features_df(
        spark, [(-40, 1, 1, 0), (-5, 2, 0, -1)]
    ).selectExpr("*", "1 AS cluster")
    assert_rows(steps.compute_cluster_centroids(assigned_df), [(1, -22, 1, 0, 0, 2)])


def test_sample_is_ordered_by_hash_of_seed_and_user_id(spark):
    sample_df = seeded_sample(
        spark.range(-5, 20).toDF("user_id").repartition(3), size=4, seed=33
    )
    assert_rows(
        sample_df, enumerate(sort_by_seeded_hash(33, range(-5, 20))[:4], start=1)
    )


def test_fit_can_stop_at_max_shift_before_assignments_converge(spark):
    # The centroids move from (0, 2) to (0, 10), then (1, 14), then (2, 22).
    features_df = create_features_df(spark, [0, 2, 6, 22])
    initial_model = model(0, 2)
    early_fit = fit_scores(
        features_df, start=initial_model, stop=StoppingCriteria(max_shift=4)
    )
    assert (early_fit.iterations, early_fit.model.scores, early_fit.shifts) == (
        2,
        [1, 14],
        [1, 4],
    )
    assert [cluster.user_count for cluster in early_fit.clusters] == [3, 1]
    assert fit_scores(
        features_df, start=initial_model, stop=StoppingCriteria(max_shift=3)
    ).model.scores == [2, 22]


def test_initializations_yield_different_clusterings_and_lowest_cost_is_selected(spark):
    # Initializing from users 0 and 1 clusters user 1 with user 2. Any other pair clusters users 0 and 1.
    features_df = create_features_df(spark, [0, 10, 24])
    suboptimal_flags = []
    for run in range(10):
        first_id = sort_by_seeded_hash(50 + run, range(3))[0]
        suboptimal_flags.append(
            {first_id, sort_by_seeded_hash(100 + run, {0, 1, 2} - {first_id})[0]}
            == {0, 1}
        )
    expected = [
        (
            run,
            *((2, 1, 98) if is_suboptimal else (1, 2, 50)),
            run == suboptimal_flags.index(False),
        )
        for run, is_suboptimal in enumerate(suboptimal_flags)
    ]
    assert_rows(variants.compare_initializations(features_df).drop("rounds"), expected)
    expected_stability = [
        (0, 0, 0, True),
        (1, 10, sum(suboptimal_flags), False),
        (2, 24, 10, True),
    ]
    assert_rows(variants.compute_label_stability(features_df), expected_stability)


def test_outliers_are_ranked_by_distance_and_then_id(spark, users):
    features_df = create_features_df(spark, [0, 1, 8, 104, 100])
    assert_rows(
        quality.find_outliers(
            features_df,
            fit_scores(features_df, start=model(0, 100)),
            users,
            per_cluster=2,
        ),
        [
            (1, 1, 2, "user 2", 8, 5),
            (1, 2, 0, "user 0", 0, 3),
            (2, 1, 3, "user 3", 104, 2),
            (2, 2, 4, "user 4", 100, 2),
        ],
    )


def test_post_summaries_break_ties_by_lowest_id_and_skip_nulls(users, posts):
    assert_rows(
        users_with_post_summary(users.filter("user_id < 3"), posts),
        [
            (0, 0, 0, 0, 0, 0, None, None, None),
            (1, 10, 3, 1, 2, 10 - 2**31, MAY, JUNE, -(2**63)),
            (2, 20, 1, 0, 0, 0, JUNE, JUNE, None),
        ],
    )


def test_monthly_history_sums_badges_before_truncating(posts, awards, catalog):
    may, june = date(2024, 5, 1), date(2024, 6, 1)
    expected = [
        (1, may, 1, 0, 0),
        (1, june, 2, 1, 0),
        (2, june, 1, 0, 0),
        (9, june, 1, 0, 0),
    ]
    assert_rows(monthly_history(posts, awards, catalog), expected)


def test_catalog_audits_report_coverage_and_revision_impact(
    users, posts, awards, catalog
):
    assert_rows(
        catalog_audits.audit_catalog_coverage(awards, catalog),
        [
            ("Ask", "scored", 3, 2, None),
            ("Help", "scored", 0, 0, None),
            ("Dud", "worthless", 1, 1, None),
            ("as k", "unlisted", 1, 1, "Ask"),
        ],
    )
    assert_rows(
        catalog_audits.revision_impact(users, posts, awards, catalog), [(1, 0, 0, 1, 0)]
    )


def test_dump_audits_profile_attributes_and_find_duplicate_ids(spark):
    # The duplicate and malformed attributes are synthetic test data.
    lines = [
        ("a", '<row Id="7" Name="é&lt;" Id="long"/><row Id="x"/>'),
        ("b", '<row Id="007"/><row Id="007"/>'),
        ("b", '<row Id="7"'),
    ]
    rows = [("users", line_id, *line) for line_id, line in enumerate(lines, start=5)]
    schema = f"dump string, {schemas.DUMP_LINES_SCHEMA}"
    records_df = scan_records(create_local_df(spark, rows, schema))
    assert_rows(
        dump_audits.profile_attributes(records_df).drop("dump"),
        [("a", "Id", 2, 0, 1, 1), ("a", "Name", 1, 1, 0, 5), ("b", "Id", 2, 0, 2, 3)],
    )
    assert_rows(dump_audits.find_duplicate_ids(records_df), [("users", 7, 3, 2, 2, 5)])


def test_profile_audit_flags_mismatched_and_missing_records(spark):
    def create_df(rows, *columns):
        return create_local_df(spark, rows, schemas.build_ddl(["user_id", *columns]))

    tiers = (1, 0, 0, 0, 0, 0)
    profile_rows = [(1, -7, 0, 0, *tiers, 2, -3), *[(2, -7, 0, 0, *tiers, 2, 3)] * 2]
    audit_df = audit_profiles(
        create_df(profile_rows, *schemas.PROFILE_COLUMNS[1:]),
        create_df(
            [(1, *tiers), (2, *tiers), (2, *reversed(tiers))], *schemas.TIER_COLUMNS
        ),
        create_df([(1, 2), (3, 1)], "post_count"),
    )
    assert_rows(
        audit_df, [(1, 1, "same", "same", True), (2, 2, "differs", "missing", False)]
    )


def test_label_summary_uses_lower_median(labels):
    expected = [
        ("Bad", "score", 4, 1, 2, 9, 4.0),
        ("Good", "score", 1, 90, 90, 90, 90.0),
    ]
    assert_rows(label_reports.summarise_by_label(labels, ["score"]), expected)


def test_posts_are_labelled_by_owner_and_aggregated_by_month(posts, labels):
    assert_rows(
        label_reports.label_posts(posts, labels).select("owner_score", "owner_label"),
        [*[(90, "Good")] * 3, (2, "Bad"), (None, "Unlabelled"), (None, "Ownerless")],
    )
    june_rows = [("Good", 1, 1, 5.0), ("Bad", 1, 1, None), ("Unlabelled", 1, 1, 2.0)]
    june_rows = [
        (date(2024, 6, 1), *row, 0.25) for row in [*june_rows, ("Ownerless", 1, 0, 4.0)]
    ]
    may_row = (date(2024, 5, 1), "Good", 1, 1, 5.0, 1.0)
    assert_rows(label_reports.monthly_posts(posts, labels), [may_row, *june_rows])


def test_badge_lift_counts_distinct_holders(awards, labels):
    assert_rows(
        label_reports.badge_lift(awards, labels),
        [("Ask", 1, 1, 2.5), ("Dud", 0, 1, 0.0)],
    )


def test_review_agreement_compares_label_with_latest_good_or_bad_verdict(spark, labels):
    reviews = [(1, "Good", JUNE), (1, "Bad", MAY), (2, "Bad", MAY), (2, "Good", MAY)]
    reviews += [(3, "Bad", MAY), (3, "Unsure", JUNE), (4, "Bad", MAY), (9, "Bad", MAY)]
    reviews = create_local_df(
        spark, [(i, *row) for i, row in enumerate(reviews)], schemas.REVIEWS_SCHEMA
    )
    assert_rows(
        label_reports.review_agreement(labels, reviews),
        [
            ("Good", "Good", 1, 1.0, 0.5),
            ("Good", "Bad", 0, 0.0, 0.0),
            ("Bad", "Good", 1, 1 / 3, 0.5),
            ("Bad", "Bad", 2, 2 / 3, 1.0),
        ],
    )


def test_label_periods_span_hour_boundaries(spark):
    timestamps = [
        None,
        *(JUNE + timedelta(minutes=m) for m in (0, 70, 80, 90, 130, 200, 210)),
    ]
    label_history = ["Bad", "Bad", "Bad", "Good", "Bad", "Bad", "Good", "Good"]
    state_rows = [
        (1, ts, score, label)
        for score, (ts, label) in enumerate(zip(timestamps, label_history))
    ]
    schema = "user_id bigint, updated_at timestamp_ntz, score bigint, label string"
    assert_rows(
        label_periods(
            create_local_df(spark, [*state_rows, (2, MAY, None, "Unlabelled")], schema)
        ),
        [
            (1, 1, "Bad", 0, None, timestamps[3]),
            (1, 2, "Good", 3, timestamps[3], timestamps[4]),
            (1, 3, "Bad", 4, timestamps[4], timestamps[6]),
            (1, 4, "Good", 6, timestamps[6], None),
            (2, 1, "Unlabelled", None, MAY, None),
        ],
    )
