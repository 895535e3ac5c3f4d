"""Jobs that count badges and posts per user from raw dumps and export the counts as text."""

from pyspark.sql import DataFrame, SparkSession

from karmalens.functions import layouts
from karmalens.operators import badges, dumps
from karmalens.operators.stage_lines import parse_valid_rows
from karmalens.plans.export import export_stage
from karmalens.plans.result import JobResult, log_report, preview
from karmalens.plans.screening import TextInputs
from karmalens.session import run_concurrently
from karmalens.sources.text import read_lines


def tier_counts_from_dump(
    inputs: TextInputs, badges_dir: str, catalog_path: str | None
) -> DataFrame:
    """Compute per-user tier counts from a badge dump."""
    awards, catalog = run_concurrently(
        inputs.spark,
        lambda: inputs.tallies(badges_dir, dumps.BADGES.required_only()),
        lambda: inputs.catalog(catalog_path),
    )
    return badges.tier_counts(awards, catalog, copies="records")


def post_counts_from_dump(
    inputs: TextInputs, posts_dir: str, parsed_posts: DataFrame | None = None
) -> DataFrame:
    """Compute per-user post counts from a post dump, reusing cached ``parsed_posts`` if given."""
    owner_counts = inputs.tallies(posts_dir, dumps.POSTS.required_only(), parsed_posts)
    return owner_counts.selectExpr("owner_user_id AS user_id", "records AS post_count")


def count_tiers(
    spark: SparkSession,
    badges_dir: str,
    catalog_path: str | None,
    output_dir: str,
    words: bool = False,
    swap_kinds: bool = False,
) -> JobResult:
    """Write each user's six tier counts to ``tier_counts``, or to ``tier_words`` if ``words``.

    With ``swap_kinds``, answer badges are reported under Questions, and vice versa.
    """
    with TextInputs(spark, output_dir) as inputs:
        counts = tier_counts_from_dump(inputs, badges_dir, catalog_path)
        if swap_kinds:
            counts = badges.swap_kinds(counts)
        layout = layouts.TIER_WORDS if words else layouts.TIER_COUNTS
        path = export_stage(counts, layout, output_dir)
    return JobResult(spark, path, layout, inputs.rejects)


def count_badge_names(
    spark: SparkSession, badges_dir: str, output_dir: str
) -> JobResult:
    """Write the award count per user and badge name to ``name_counts``."""
    with TextInputs(spark, output_dir) as inputs:
        awards = inputs.tallies(badges_dir, dumps.BADGES.required_only())
        counts = awards.withColumnRenamed("records", "award_count")
        path = export_stage(counts, layouts.NAME_COUNTS, output_dir)
    return JobResult(spark, path, layouts.NAME_COUNTS, inputs.rejects)


def count_posts(spark: SparkSession, posts_dir: str, output_dir: str) -> JobResult:
    """Write each owner's post count to ``post_counts`` and preview up to 100 rows."""
    layout = layouts.POST_COUNTS
    with TextInputs(spark, output_dir) as inputs:
        path = export_stage(
            post_counts_from_dump(inputs, posts_dir), layout, output_dir
        )
    sample = preview(parse_valid_rows(read_lines(spark.read, path), layout), layout)
    reject_counts = inputs.rejects[dumps.POSTS.name]
    malformed_count = reject_counts.get(dumps.NOT_A_ROW, 0)
    summary = f"{sum(reject_counts.values()) - malformed_count} ownerless posts, {malformed_count} unusable lines"
    return JobResult(
        spark, path, layout, inputs.rejects, sample + log_report([summary])
    )
