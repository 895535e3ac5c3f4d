"""Job that clusters exported user profiles."""

from collections.abc import Sequence

from pyspark.sql import Row, SparkSession

from karmalens.clustering.fit import MAX_ITERATIONS, StoppingCriteria
from karmalens.clustering.reports import build_cluster_summary, select_exemplars
from karmalens.clustering.score_kmeans import fit_scores
from karmalens.clustering.seeds import DEFAULT_SEEDS
from karmalens.functions import layouts
from karmalens.operators.profiles import add_features
from karmalens.plans.result import JobResult, log_report
from karmalens.plans.screening import TextInputs
from karmalens.schemas import FEATURE_COLUMNS
from karmalens.sources import storage
from karmalens.sources.outputs import publish_table


def cluster_profiles(
    spark: SparkSession,
    profiles_dir: str,
    output_dir: str,
    seeds: Sequence[int] = DEFAULT_SEEDS,
    max_iterations: int = MAX_ITERATIONS,
) -> JobResult:
    """Write each cluster's centroid, size and exemplar user to ``clusters`` and log a summary."""
    with TextInputs(spark, output_dir) as inputs:
        profiles = add_features(inputs.stage(profiles_dir, layouts.PROFILES))
        fit = fit_scores(profiles, seeds, stop=StoppingCriteria(max_iterations))
        summary = build_cluster_summary(spark, fit).join(
            select_exemplars(profiles, fit), "cluster", "left"
        )
        clusters = publish_table(
            summary.selectExpr(
                "cluster",
                *FEATURE_COLUMNS,
                "user_count",
                "user_id AS exemplar_user_id",
                "description",
            ),
            output_dir,
            "clusters",
        )
    report = log_report(
        [_describe_cluster(cluster) for cluster in sorted(clusters.collect())]
    )
    path = storage.join(output_dir, "clusters")
    return JobResult(spark, path, clusters.schema, inputs.rejects, report)


def _describe_cluster(cluster: Row) -> str:
    centroid = " ".join(f"{feature}={cluster[feature]}" for feature in FEATURE_COLUMNS)
    return (
        f"cluster {cluster.cluster}: {cluster.user_count} users around {centroid}; "
        f"example: {cluster.description or 'none'}"
    )
