"""Logistic regression for the probability that a user is Good, with holdout evaluation."""

import logging
import math
from collections.abc import Sequence
from dataclasses import asdict, dataclass
from functools import partial

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import array, col

from karmalens.functions.numbers import logistic, signed_log, weighted_sum
from karmalens.schemas import GOOD
from karmalens.session import run_concurrently
from karmalens.sources.documents import DocumentLog
from karmalens.sources.scratch import materialize

log = logging.getLogger(__name__)

HOLDOUT_MODULUS = 5

# Gaussian prior (L2 regularisation) on each standardised weight. It stabilises fits on small
# training sets and has less effect on large ones.
_PRIOR_PRECISION = 10.0
_MIN_PENALTY = 1e-3
_TOLERANCE = 1e-4


@dataclass(frozen=True)
class LogisticModel:
    """Logistic regression coefficients for the signed-log-transformed input columns."""

    weights: dict[str, float]
    intercept: float

    def probability(self) -> Column:
        """Return the predicted probability for a row that contains the input columns."""
        log_features = map(signed_log, self.weights)
        return logistic(
            weighted_sum(log_features, self.weights.values(), self.intercept)
        )

    @classmethod
    def load(cls, spark: SparkSession, model_dir: str) -> "LogisticModel":
        """Load the latest model that ``train_and_predict`` saved to ``model_dir``."""
        return cls(**DocumentLog(spark, model_dir).read()["model"])


@dataclass(frozen=True)
class HoldoutReport:
    """Holdout metrics for the model and its baselines: one feature, and the training Good rate."""

    users: int
    area_under_roc: float | None
    baseline_area_under_roc: float | None
    squared_error: float | None
    baseline_squared_error: float | None


def train_and_predict(
    users: DataFrame,
    target_col: str,
    input_cols: Sequence[str],
    baseline_col: str,
    model_dir: str,
) -> DataFrame:
    """Train a classifier and add ``held_out`` and ``good_probability`` to every user.

    The model is trained on users outside the holdout set whose ``target_col`` is not null. It is
    saved to ``model_dir`` with its holdout report, which is also logged.
    """
    examples_df = materialize(
        users.selectExpr(
            "*",
            f"user_id % {HOLDOUT_MODULUS} = 0 AS held_out",
            f"double({target_col} = '{GOOD}') AS is_good",
        ),
        "examples",
    )
    labelled_df = examples_df.filter("is_good IS NOT NULL")
    model, good_rate = _train(labelled_df.filter("NOT held_out"), input_cols)
    prediction_cols = {"good_probability": model.probability()}
    report = _evaluate(
        labelled_df.filter("held_out").withColumns(prediction_cols),
        baseline_col,
        good_rate,
    )
    log.info("%s model on held-out users: %s", target_col, report)
    document = {"model": asdict(model), "held_out": asdict(report)}
    DocumentLog(users.sparkSession, model_dir).append(document)
    return examples_df.withColumns(prediction_cols).drop("is_good")


def _train(
    train_df: DataFrame, input_cols: Sequence[str]
) -> tuple[LogisticModel, float]:
    user_count, good_count = train_df.selectExpr(
        "count(*)", "count_if(is_good = 1)"
    ).collect()[0]
    if good_count in (0, user_count):
        # With fewer than two classes, use an intercept-only model with the smoothed Good rate.
        return LogisticModel(
            {}, math.log((good_count + 1) / (user_count - good_count + 1))
        ), good_count / max(user_count, 1)
    vectors_df = train_df.select(
        col("is_good").alias("label"),
        array_to_vector(array(*map(signed_log, input_cols))).alias("features"),
    )
    reg_param = max(_PRIOR_PRECISION / user_count, _MIN_PENALTY)
    lr_model = LogisticRegression(regParam=reg_param, tol=_TOLERANCE).fit(vectors_df)
    weights = dict(zip(input_cols, lr_model.coefficients.toArray().tolist()))
    return LogisticModel(weights, lr_model.intercept), good_count / user_count


def _evaluate(
    holdout_df: DataFrame, baseline_col: str, good_rate: float
) -> HoldoutReport:
    user_count, good_count, mse, baseline_mse = holdout_df.selectExpr(
        "count(*)",
        "count_if(is_good = 1)",
        "avg(pow(is_good - good_probability, 2))",
        f"avg(pow(is_good - {good_rate!r}D, 2))",
    ).collect()[0]
    auc_scores = [None, None]
    if 0 < good_count < user_count:
        auc_tasks = (
            partial(_area_under_roc, holdout_df, column)
            for column in ("good_probability", baseline_col)
        )
        auc_scores = run_concurrently(holdout_df.sparkSession, *auc_tasks)
    return HoldoutReport(user_count, *auc_scores, mse, baseline_mse)


def _area_under_roc(rows: DataFrame, ranking: str) -> float:
    scored_df = rows.selectExpr(
        "is_good AS label", f"double({ranking}) AS rawPrediction"
    )
    return BinaryClassificationEvaluator(numBins=0).evaluate(scored_df)
