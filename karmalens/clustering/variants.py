"""Score k-means variants: multi-start, multi-tier, feature ablation, cohorts and sampling."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, lit, posexplode

from karmalens.clustering.fit import Fit
from karmalens.clustering.model import Model
from karmalens.clustering.score_kmeans import (
    fit_groups,
    fit_scores,
    label_groups,
    new_fit,
    run_fits,
)
from karmalens.clustering.seeds import (
    DEFAULT_SEEDS,
    SamplingSpec,
    TooFewUsersError,
    get_default_seeds,
    sample_initial_users_batch,
    sample_initial_users,
)
from karmalens.functions import ratios
from karmalens.functions.cases import build_case_sql
from karmalens.functions.numbers import to_wide_decimal
from karmalens.operators.sampling import sample_by_score
from karmalens.schemas import BAD, FEATURE_COLUMNS, GOOD
from karmalens.session import create_local_df
from karmalens.sources.scratch import materialize


def fit_multi_start(features: DataFrame, starts: int) -> list[Fit]:
    """Fit several initialisations in shared passes. Run ``i`` offsets both default seeds by ``i``."""
    specs = [SamplingSpec([seed + i for seed in DEFAULT_SEEDS]) for i in range(starts)]
    initial_users = sample_initial_users_batch(features, specs)
    if not initial_users:
        raise TooFewUsersError("2 clusters need 2 distinct scores")
    fits = {i: new_fit(Model.from_rows(initial_users[i])) for i in range(starts)}
    return list(run_fits(features, fits).values())


def compare_initializations(features: DataFrame, starts: int = 10) -> DataFrame:
    """Return the cluster sizes and cost of each initialisation, flagging the lowest-cost one.

    The cost is the exact sum of squared score distances between users and their centroids.
    """
    fits = fit_multi_start(features, starts)
    costs = _compute_costs(features, fits)
    rows = [
        (
            start_no,
            fit.iterations,
            *(fit.clusters[cluster - 1].user_count for cluster in fit.model.ranking),
            costs[start_no],
            start_no == costs.index(min(costs)),
        )
        for start_no, fit in enumerate(fits)
    ]
    return create_local_df(
        features.sparkSession,
        rows,
        "start_no int, rounds int, good_count bigint, bad_count bigint, "
        "cost decimal(38, 0), is_best boolean",
    )


def compute_label_stability(features: DataFrame, starts: int = 10) -> DataFrame:
    """Count the initialisations that label each user Good, and flag whether they all agree."""
    good_count_sql = " + ".join(
        f"int({fit.label_sql()} = '{GOOD}')"
        for fit in fit_multi_start(features, starts)
    )
    return features.selectExpr(
        "user_id",
        "score",
        f"{good_count_sql} AS good_starts",
        f"good_starts IN (0, {starts}) AS is_stable",
    )


def cluster_into_tiers(features: DataFrame, tiers: int) -> DataFrame:
    """Cluster users into any number of tiers. Tier 1 has the highest centroid score."""
    fit = fit_scores(features, get_default_seeds(tiers))
    tier_by_cluster = {
        cluster: rank for rank, cluster in enumerate(fit.model.ranking, start=1)
    }
    return fit.label(features).selectExpr(
        "user_id",
        "cluster",
        f"{_centroid_score_sql(fit)} AS centroid_score",
        f"{build_case_sql('cluster', tier_by_cluster)} AS tier",
    )


def run_feature_ablation(features: DataFrame, full_fit: Fit) -> DataFrame:
    """Refit with each feature set to 0 in turn, and count the labels that change.

    The four fits share their passes, and both labels are computed on the same row, avoiding a join.
    """
    variants_df = (
        features.selectExpr("*", f"{full_fit.label_sql()} AS full_label")
        .select(
            "*",
            posexplode(lit(list(FEATURE_COLUMNS))).alias("variant", "dropped_feature"),
        )
        .withColumns(
            {
                name: expr(f"if(variant = {i}, 0, {name})")
                for i, name in enumerate(FEATURE_COLUMNS)
            }
        )
        .withColumn("score", ratios.score())
    )
    initial_users = sample_initial_users_batch(
        features, [SamplingSpec(without=feature) for feature in FEATURE_COLUMNS]
    )
    initial_fits = {
        variant: new_fit(Model.from_rows(users))
        for variant, users in initial_users.items()
    }
    fits = run_fits(variants_df, initial_fits, by="variant")
    iterations_sql = build_case_sql(
        "variant", {variant: fit.iterations for variant, fit in fits.items()}
    )
    return (
        label_groups(variants_df, fits, "variant")
        .filter("label IS NOT NULL")
        .groupBy("dropped_feature", expr(f"int({iterations_sql}) AS rounds"))
        .agg(
            expr(f"count_if(label = '{GOOD}') AS good_count"),
            expr(f"count_if(full_label = '{GOOD}' AND label = '{BAD}') AS good_to_bad"),
            expr(f"count_if(full_label = '{BAD}' AND label = '{GOOD}') AS bad_to_good"),
        )
    )


def label_cohorts(features: DataFrame) -> DataFrame:
    """Cluster and label users within each ``join_year`` cohort. Nulls form a separate cohort."""
    return label_groups(features, fit_groups(features, "join_year"), "join_year")


def fit_on_sample(
    features: DataFrame, share: float = 0.1, min_users: int = 1000, seed: int = 33
) -> Model:
    """Fit on a sample of roughly ``share`` of the users, with a minimum of about ``min_users``.

    A few outlier scores can determine a split, so the sample is stratified and retains them all.
    The fit uses the same initial centroids as a full fit, which leads to the same local optimum.
    """
    initial_fit = new_fit(Model.from_rows(sample_initial_users(features)))
    sample_df = materialize(sample_by_score(features, share, min_users, seed), "sample")
    return run_fits(sample_df, {None: initial_fit}, weight="weight")[None].model


def _centroid_score_sql(fit: Fit) -> str:
    """Build SQL for the final centroid score of each row's cluster."""
    return f"bigint({build_case_sql(fit.membership.sql(), dict(enumerate(fit.model.scores, start=1)))})"


def _compute_costs(features: DataFrame, fits: list[Fit]) -> list[int]:
    residuals = [
        to_wide_decimal("score") - expr(_centroid_score_sql(fit)) for fit in fits
    ]
    histogram_df = features.groupBy("score").count()
    costs_df = histogram_df.agg(
        *(F.sum(residual * residual * col("count")) for residual in residuals)
    )
    return [int(cost) for cost in costs_df.collect()[0]]
