"""Soft assignment to the Good and Bad segments using a two-component Gaussian mixture.

The mixture is fitted to the signed square root of the score, which gives low and high scorers
similar variance. With a shared variance it is the soft counterpart of k-means with k=2, and the
probability of being Good is non-decreasing in the score.
"""

import logging
import math
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, expr, var_pop

from karmalens.clustering.fit import MAX_ITERATIONS
from karmalens.clustering.seeds import TooFewUsersError
from karmalens.functions.numbers import logistic
from karmalens.schemas import BAD, GOOD
from karmalens.sources.scratch import materialize

log = logging.getLogger(__name__)

_SIGNED_SQRT_SCORE_SQL = "signum(score) * sqrt(abs(double(score)))"
# Both thresholds are relative to the overall spread of the square-root scores.
_MIN_VARIANCE = 1e-9
_TOLERANCE = 1e-7


@dataclass(frozen=True)
class Mixture:
    """The Good mixing weight, component means and shared variance, on the square-root scale."""

    good_share: float
    good_mean: float
    bad_mean: float
    variance: float
    converged: bool = False

    def good_probability(self, sqrt_score: Column) -> Column:
        """Return the posterior probability of the Good segment for a signed square-root score."""
        slope = (self.good_mean - self.bad_mean) / self.variance
        midpoint = (self.good_mean + self.bad_mean) / 2
        prior_log_odds = math.log(self.good_share / (1 - self.good_share))
        return logistic((sqrt_score - midpoint) * slope + prior_log_odds)

    def memberships(self, features: DataFrame) -> DataFrame:
        """Add both segment probabilities, the most likely ``label`` and the ``converged`` flag."""
        posterior = self.good_probability(expr(_SIGNED_SQRT_SCORE_SQL))
        return features.withColumn("good_probability", posterior).selectExpr(
            "*",
            "1 - good_probability AS bad_probability",
            f"if(good_probability > 0.5, '{GOOD}', '{BAD}') AS label",
            f"{self.converged} AS converged",
        )


def fit_mixture(features: DataFrame, max_iterations: int = MAX_ITERATIONS) -> Mixture:
    """Fit the mixture by expectation maximisation (EM), initialised by splitting at the mean.

    Each iteration is one Spark aggregation over the exact score histogram. It returns two
    sufficient statistics, the Good component's mixing weight and its weighted first moment about
    the overall mean, from which all parameters are derived.
    """
    sqrt_scores_df = features.select(expr(_SIGNED_SQRT_SCORE_SQL).alias("root"))
    user_count, mean, variance = sqrt_scores_df.agg(
        count("*"), avg("root"), var_pop("root")
    ).first()
    histogram_df = materialize(sqrt_scores_df.groupBy("root").count(), "histogram")
    if histogram_df.count() < 2:
        raise TooFewUsersError("a mixture needs 2 distinct scores")

    sqrt_score = col("root")
    posterior = (sqrt_score > mean).cast("double")
    previous_stats = (math.inf, math.inf)
    for _ in range(max(max_iterations, 1)):
        weight = posterior * col("count") / user_count
        good_share, moment = histogram_df.agg(
            F.sum(weight), F.sum(weight * (sqrt_score - mean))
        ).collect()[0]
        pooled_variance = max(
            variance - moment**2 / (good_share * (1 - good_share)),
            variance * _MIN_VARIANCE,
        )
        mixture = Mixture(
            good_share,
            mean + moment / good_share,
            mean - moment / (1 - good_share),
            pooled_variance,
        )
        stats = good_share, moment / math.sqrt(variance)
        if math.dist(stats, previous_stats) < _TOLERANCE:
            return replace(mixture, converged=True)
        posterior = mixture.good_probability(sqrt_score)
        previous_stats = stats
    log.warning("the mixture has not converged in %d iterations", max_iterations)
    return mixture
