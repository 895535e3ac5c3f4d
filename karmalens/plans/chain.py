"""End-to-end pipeline from the four raw dumps to a Good or Bad label for every active user."""

import logging
from collections.abc import Callable, Sequence
from dataclasses import astuple, dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import count, expr, lit

from karmalens.clustering.fit import MAX_ITERATIONS, StoppingCriteria
from karmalens.clustering.score_kmeans import fit_scores
from karmalens.clustering.seeds import DEFAULT_SEEDS
from karmalens.operators import dumps
from karmalens.operators.profiles import select_features, profiles_from_records
from karmalens.operators.unions import union_by_name
from karmalens.plans.counts import post_counts_from_dump, tier_counts_from_dump
from karmalens.plans.labelling import publish_fit
from karmalens.plans.screening import TextInputs
from karmalens.plans.stages import StageStore, files_fingerprints, fingerprint
from karmalens.schemas import GOOD, TIER_COLUMNS
from karmalens.session import run_concurrently

log = logging.getLogger(__name__)

_CONTROL_TOTALS = {
    "tier_counts": f"sum({' + '.join(TIER_COLUMNS)})",
    "post_counts": "sum(post_count)",
    "profiles": "sum(post_ratio)",
    "labels": f"count_if(label = '{GOOD}')",
}


@dataclass(frozen=True)
class DumpPaths:
    """Paths to the raw dumps. The default badge catalog is used if ``catalog`` is None."""

    users: str
    posts: str
    badges: str
    catalog: str | None = None


def label_dumps(
    paths: DumpPaths,
    store: StageStore,
    seeds: Sequence[int] = DEFAULT_SEEDS,
    max_iterations: int = MAX_ITERATIONS,
    resume: bool = False,
    parse_posts: Callable[[], DataFrame] | None = None,
) -> set[str]:
    """Run the ``tier_counts``, ``post_counts``, ``profiles`` and ``labels`` stages.

    Also writes ``clusters``, a new ``model`` version and quarantined records to the store's
    directory. With ``resume``, a completed stage is reused unless its input dumps, upstream stages
    or settings have changed. Returns the names of the reused stages.

    A job that also reads the post dump can share its cached, owner-validated records through
    ``parse_posts``. It is called after the files are fingerprinted, so a stage's completion marker
    never covers a file that arrived too late to be read.
    """
    fingerprints = _stage_fingerprints(paths, store, [list(seeds), max_iterations])
    reused_stages = {
        stage
        for stage in fingerprints
        if resume and store.is_current(stage, fingerprints[stage])
    }

    def run_stage(stage: str, build: Callable[[TextInputs], DataFrame]) -> None:
        log.info(
            "%s: %s",
            stage,
            "kept from an earlier run" if stage in reused_stages else "running",
        )
        if stage not in reused_stages:
            with TextInputs(store.spark, store.folder) as inputs:
                output_df = build(inputs)
            store.complete(stage, output_df.schema, fingerprints[stage])

    def build_tier_counts(inputs: TextInputs) -> DataFrame:
        return store.write(
            "tier_counts", tier_counts_from_dump(inputs, paths.badges, paths.catalog)
        )

    def build_post_counts(inputs: TextInputs) -> DataFrame:
        parsed_posts = parse_posts() if parse_posts else None
        return store.write(
            "post_counts", post_counts_from_dump(inputs, paths.posts, parsed_posts)
        )

    def build_profiles(inputs: TextInputs) -> DataFrame:
        users = inputs.dump(paths.users, dumps.USERS)
        profiles = profiles_from_records(
            users, store.read("tier_counts"), store.read("post_counts")
        )
        return store.write("profiles", profiles)

    def build_labels(_: TextInputs) -> DataFrame:
        features = select_features(store.read("profiles"))
        fit = fit_scores(features, seeds, stop=StoppingCriteria(max_iterations))
        labels = store.write("labels", fit.label(features))
        publish_fit(store.spark, fit, store.folder)
        return labels

    run_concurrently(
        store.spark,
        lambda: run_stage("tier_counts", build_tier_counts),
        lambda: run_stage("post_counts", build_post_counts),
    )
    run_stage("profiles", build_profiles)
    run_stage("labels", build_labels)
    return reused_stages


def stage_totals(store: StageStore, kept: set[str]) -> DataFrame:
    """Return each stage's row count, control total for comparing runs, and ``reused`` flag."""
    return union_by_name(
        *(
            store.read(stage).select(
                lit(stage).alias("stage"),
                count("*").alias("row_count"),
                expr(f"coalesce({total_expr}, 0) AS control_total"),
                lit(stage in kept).alias("reused"),
            )
            for stage, total_expr in _CONTROL_TOTALS.items()
        )
    )


def _stage_fingerprints(
    paths: DumpPaths, store: StageStore, settings: list
) -> dict[str, str]:
    users, posts, badges, catalog = files_fingerprints(store.spark, *astuple(paths))
    return {
        "tier_counts": fingerprint(badges, catalog),
        "post_counts": fingerprint(posts),
        "profiles": fingerprint(users, posts, badges, catalog),
        "labels": fingerprint(users, posts, badges, catalog, settings),
    }
