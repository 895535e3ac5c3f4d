"""Signed-log transformation and standardisation of the four heavy-tailed features."""

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import array, avg, expr, lit, stddev_pop, when

from karmalens.functions.numbers import signed_log
from karmalens.schemas import FEATURE_COLUMNS

SCALED_COLUMNS = ("vote_z", "post_z", "question_z", "answer_z")


@dataclass(frozen=True)
class ScalingParams:
    """The mean and population standard deviation of each feature's signed logarithm."""

    means: tuple[float, ...]
    deviations: tuple[float, ...]

    def apply(self, features: DataFrame) -> DataFrame:
        """Add the four z-score columns. Features with zero variance are scaled to 0."""
        z_scores = (
            (signed_log(feature) - mean) / stddev if stddev else lit(0.0)
            for feature, mean, stddev in zip(
                FEATURE_COLUMNS, self.means, self.deviations
            )
        )
        return features.withColumns(dict(zip(SCALED_COLUMNS, z_scores)))


def fit_scaling(features: DataFrame) -> ScalingParams:
    """Compute the scaling parameters in a single pass."""
    log_features = [signed_log(feature) for feature in FEATURE_COLUMNS]
    # Detect constant features on the raw integers, where floating-point error cannot mask them.
    stddevs = (
        when(
            expr(f"min({feature}) < max({feature})"), stddev_pop(log_feature)
        ).otherwise(0.0)
        for feature, log_feature in zip(FEATURE_COLUMNS, log_features)
    )
    stats = features.agg(array(*map(avg, log_features)), array(*stddevs)).collect()[0]
    return ScalingParams(tuple(mean or 0.0 for mean in stats[0]), tuple(stats[1]))
