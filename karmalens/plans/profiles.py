"""Job that joins the raw user dump with the exported badge and post counts."""

import logging

from pyspark.sql import SparkSession

from karmalens.functions import layouts
from karmalens.operators import dumps
from karmalens.operators.joins import lookup_join
from karmalens.operators.profiles import add_post_ratio
from karmalens.operators.stage_lines import latest_counts
from karmalens.plans.export import export_stages
from karmalens.plans.result import JobResult, preview
from karmalens.plans.screening import TextInputs
from karmalens.session import run_concurrently
from karmalens.sources.scratch import materialize

log = logging.getLogger(__name__)


def assemble_profiles(
    spark: SparkSession,
    users_dir: str,
    tier_counts_dir: str,
    post_counts_dir: str,
    output_dir: str,
) -> JobResult:
    """Write ``user_badges``, ``user_badges_posts`` and ``profiles``, and preview the profiles.

    User records are not deduplicated, so duplicates in the dump also appear in the output. The
    count inputs are deduplicated per user by ``latest_counts``, and a warning reports how many
    users had conflicting rows. All three outputs are derived from a single join.
    """
    with TextInputs(spark, output_dir) as inputs:
        users, tier_counts, post_counts = run_concurrently(
            spark,
            lambda: inputs.dump(users_dir, dumps.USERS),
            lambda: inputs.stage(tier_counts_dir, layouts.TIER_COUNTS),
            lambda: inputs.stage(post_counts_dir, layouts.POST_COUNTS),
        )
        tier_counts = latest_counts(tier_counts, "tiers_differ")
        post_counts = latest_counts(post_counts, "posts_differ")
        joined = lookup_join(users, "user_id", tier_counts, post_counts, how="left")
        user_badges = materialize(joined.filter("q_bronze IS NOT NULL"), "user_badges")
    profiles = add_post_ratio(user_badges.filter("post_count > 0"))
    stages = {
        layouts.USER_BADGES: user_badges,
        layouts.USER_BADGES_POSTS: profiles,
        layouts.PROFILES: profiles,
    }
    paths, sample, conflict_count = run_concurrently(
        spark,
        lambda: export_stages(stages, output_dir),
        lambda: preview(profiles, layouts.PROFILES),
        user_badges.filter("tiers_differ OR posts_differ")
        .select("user_id")
        .distinct()
        .count,
    )
    if conflict_count:
        log.warning(
            "%d users have count lines that differ; the highest were used",
            conflict_count,
        )
    return JobResult(
        spark, paths[layouts.PROFILES], layouts.PROFILES, inputs.rejects, sample
    )
