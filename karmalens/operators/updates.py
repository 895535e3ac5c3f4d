"""Apply user updates that may be late, duplicated or out of order."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, max_by, struct, when

from karmalens.functions import ratios
from karmalens.functions.numbers import encode_sort_key
from karmalens.operators.joins import lookup_join
from karmalens.operators.profiles import add_features
from karmalens.operators.unions import union_by_name
from karmalens.schemas import FEATURE_COLUMNS, USER_METRIC_COLUMNS, build_ddl

USER_STATE_SCHEMA = (
    f"{build_ddl(['user_id', *USER_METRIC_COLUMNS])}, "
    "is_deleted boolean, updated_at timestamp_ntz, update_id bigint"
)

_MICROSECOND_INDEX = (
    "(updated_at - TIMESTAMP_NTZ '0001-01-01') div INTERVAL 1 MICROSECOND"
)


def get_latest_per_user(df: DataFrame, *order: str) -> DataFrame:
    """Return each user's latest row by the ``order`` columns, treating null as the oldest.

    Uses an aggregation instead of a window so that skewed users are reduced before the shuffle.
    """
    value_columns = [
        column for column in df.columns if column not in ("user_id", *order)
    ]
    latest = F.max(struct(*order, *value_columns)).alias("newest")
    return df.groupBy("user_id").agg(latest).select("user_id", "newest.*")


def initial_states(users: DataFrame) -> DataFrame:
    """Convert the user table to initial state rows, which any update supersedes."""
    return users.selectExpr(
        "user_id",
        *USER_METRIC_COLUMNS,
        "false AS is_deleted",
        "CAST(NULL AS timestamp_ntz) AS updated_at",
        "CAST(NULL AS bigint) AS update_id",
    )


def newest_states(states: DataFrame) -> DataFrame:
    """Return each user's latest state, keeping tombstones so late updates cannot undo a delete."""
    # Rows with equal sort keys are duplicates, so every max_by column comes from the same state.
    sort_key = encode_sort_key(f"nvl({_MICROSECOND_INDEX}, -1)", "nvl(update_id, 0)")
    ranked = states.withColumn("rank", sort_key)
    columns = (
        column for column in states.columns if column not in ("user_id", "loaded_at")
    )
    return ranked.groupBy("user_id").agg(
        *(max_by(name, "rank").alias(name) for name in columns)
    )


def filter_deleted_users(states: DataFrame) -> DataFrame:
    """Drop deleted users and return the remaining users' metrics and ``last_update_id``."""
    return states.filter("NOT is_deleted").selectExpr(
        "user_id", *USER_METRIC_COLUMNS, "update_id AS last_update_id"
    )


def apply_updates(users: DataFrame, updates: DataFrame) -> DataFrame:
    """Return the user table after applying each user's latest insert, update or delete."""
    return filter_deleted_users(
        newest_states(union_by_name(initial_states(users), updates))
    )


def add_state_features(states: DataFrame, activity: DataFrame) -> DataFrame:
    """Add features to one state row per user. ``score`` is null if the state yields no profile."""
    # A left join cannot broadcast its small left side, so pre-filter activity with a semi join.
    matched_activity = activity.join(states, "user_id", "left_semi")
    return _add_state_score(states.join(matched_activity, "user_id", "left"))


def scored_history(
    users: DataFrame, updates: DataFrame, activity: DataFrame
) -> DataFrame:
    """Return each user's state history with features. The highest update id wins timestamp ties."""
    states = updates.groupBy("user_id", "updated_at").agg(
        *(
            max_by(name, "update_id").alias(name)
            for name in (*USER_METRIC_COLUMNS, "is_deleted")
        )
    )
    return _add_state_score(
        lookup_join(
            union_by_name(initial_states(users), states),
            "user_id",
            activity,
            how="left",
        )
    )


def diff_features(old_df: DataFrame, new_df: DataFrame) -> DataFrame:
    """Return the inserts, updates and deletes that turn ``old_df`` into ``new_df``."""
    has_changed = " OR ".join(
        f"old.{feature} <> new.{feature}" for feature in FEATURE_COLUMNS
    )
    change_type = (
        when(col("old.score").isNull(), "insert")
        .when(col("new.score").isNull(), "delete")
        .when(expr(has_changed), "update")
    )
    return (
        old_df.alias("old")
        .join(new_df.alias("new"), "user_id", "full")
        .select(
            "user_id",
            change_type.alias("change_type"),
            *(f"new.{feature}" for feature in FEATURE_COLUMNS),
            col("old.score").alias("old_score"),
            col("new.score").alias("new_score"),
        )
        .filter("change_type IS NOT NULL")
    )


def _add_state_score(joined: DataFrame) -> DataFrame:
    features = add_features(joined.withColumn("post_ratio", ratios.post_ratio()))
    return features.withColumn("score", expr("if(is_deleted, NULL, score)"))
