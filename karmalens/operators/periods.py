"""Build each user's label history as contiguous, non-overlapping periods (SCD Type 2)."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    desc,
    expr,
    lag,
    lead,
    max_by,
    row_number,
    struct,
)

from karmalens.sources.scratch import materialize

_HOUR_INDEX = "(updated_at - TIMESTAMP_NTZ '0001-01-01') div INTERVAL 1 HOUR"


def label_periods(states: DataFrame) -> DataFrame:
    """Collapse each user's consecutive states with the same ``label`` into periods numbered from 1.

    ``states`` has a ``score`` and a label for each ``user_id`` and ``updated_at``; null timestamps
    sort first. A period is valid from its first state (inclusive) to the next period's (exclusive).

    Runs are detected per user and hour, and the per-user window sees only hourly summaries.
    This avoids skew by spreading an account with a large share of all updates over many tasks.
    """
    runs = materialize(_runs_within_hours(states), "runs")
    runs_with_offsets = runs.join(_compute_hour_offsets(runs), ["user_id", "hour"])
    return runs_with_offsets.filter("run_no > continued").selectExpr(
        "user_id",
        "earlier_periods + run_no - continued AS period_no",
        "label",
        "score AS start_score",
        "updated_at AS valid_from",
        "coalesce(run_end, later_start) AS valid_to",
    )


def _runs_within_hours(states: DataFrame) -> DataFrame:
    hour_window = Window.partitionBy("user_id", "hour").orderBy("updated_at")
    return (
        states.selectExpr(
            "user_id", "updated_at", "score", "label", f"nvl({_HOUR_INDEX}, -1) AS hour"
        )
        .withColumn(
            "is_start", ~lag("label").over(hour_window).eqNullSafe(col("label"))
        )
        .filter("is_start")
        .withColumn("run_no", row_number().over(hour_window))
        .withColumn("run_end", lead("updated_at").over(hour_window))
    )


def _compute_hour_offsets(runs: DataFrame) -> DataFrame:
    """Compute the offsets needed to merge each user's hourly runs into periods.

    ``continued`` is 1 if the hour's first run extends the previous period, ``earlier_periods``
    counts periods started in earlier hours, and ``later_start`` is the first period start in any
    later hour.
    """
    hourly_summary = runs.groupBy("user_id", "hour").agg(
        count("*").alias("runs"),
        F.min(struct("run_no", "label", "updated_at", "run_end")).alias("opening"),
        max_by("label", "run_no").alias("closing_label"),
    )
    asc_window = Window.partitionBy("user_id").orderBy("hour")
    desc_window = Window.partitionBy("user_id").orderBy(desc("hour"))
    is_continuation = (
        lag("closing_label").over(asc_window).eqNullSafe(col("opening.label"))
    )
    new_periods = col("runs") - col("continued")
    first_start = expr("if(continued = 1, opening.run_end, opening.updated_at)")
    next_start = F.min(first_start).over(
        desc_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    return hourly_summary.withColumn("continued", is_continuation.cast("int")).select(
        "user_id",
        "hour",
        "continued",
        (F.sum(new_periods).over(asc_window) - new_periods).alias("earlier_periods"),
        next_start.alias("later_start"),
    )
