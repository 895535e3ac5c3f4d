"""Export stage tables as text, with one output directory per layout."""

from collections.abc import Mapping
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit

from karmalens.functions import layouts
from karmalens.functions.layouts import LineLayout
from karmalens.operators import badges, profiles
from karmalens.operators.stage_lines import render_lines
from karmalens.plans.screening import write_quarantine
from karmalens.plans.site_steps import site_post_counts, site_tier_counts
from karmalens.session import run_concurrently
from karmalens.sources.outputs import publish_text
from karmalens.sources.scratch import materialize
from karmalens.sources.site import Site

LINE_FEED_IN_NAME = "line_feed_in_name"


def export_stage(rows: DataFrame, layout: LineLayout, output_dir: str) -> str:
    """Write rows as text to a directory named after the layout, and return its path."""
    return publish_text(render_lines(rows, layout), output_dir, layout.name)


def export_stages(
    stages: Mapping[LineLayout, DataFrame], output_dir: str
) -> dict[LineLayout, str]:
    """Export multiple stages concurrently and return their paths."""
    spark = next(iter(stages.values())).sparkSession
    write_tasks = (
        partial(export_stage, df, layout, output_dir) for layout, df in stages.items()
    )
    return dict(zip(stages, run_concurrently(spark, *write_tasks)))


def export_site(site: Site, output_dir: str) -> dict[LineLayout, str]:
    """Export all seven stages from a site's typed tables, computing each count once.

    Counts for badge names that contain a newline are quarantined, since they would break the
    line-based format.
    """
    tier_counts, post_counts, name_counts = run_concurrently(
        site.spark,
        lambda: materialize(site_tier_counts(site), "tier_counts"),
        lambda: materialize(site_post_counts(site), "post_counts"),
        lambda: _writable_name_counts(site, output_dir),
    )
    user_badges = profiles.join_badges(site.users(), tier_counts)
    user_badges_posts = profiles.join_posts(user_badges, post_counts)
    stages = {
        layouts.NAME_COUNTS: name_counts,
        layouts.TIER_COUNTS: tier_counts,
        layouts.TIER_WORDS: tier_counts,
        layouts.POST_COUNTS: post_counts,
        layouts.USER_BADGES: user_badges,
        layouts.USER_BADGES_POSTS: user_badges_posts,
        layouts.PROFILES: profiles.add_post_ratio(user_badges_posts),
    }
    return export_stages(stages, output_dir)


def _writable_name_counts(site: Site, output_dir: str) -> DataFrame:
    counts = materialize(badges.name_counts(site.awards()), "name_counts")
    has_newline = col("badge_name").contains("\n")
    rejected = counts.filter(has_newline).withColumn(
        "reject_reason", lit(LINE_FEED_IN_NAME)
    )
    write_quarantine(rejected, output_dir, layouts.NAME_COUNTS.name)
    return counts.filter(~has_newline)
