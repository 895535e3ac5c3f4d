"""Jobs that incrementally update the user, activity and feature tables.

New rows are merged in one batch per ``loaded_at`` month, however old that month is. Each run scans
its sources once, and reprocessing rows is idempotent. Site-level jobs read only new or modified
files. Pass ``until`` to defer rows loaded at or after that time to a later run.
"""

from collections.abc import Iterator
from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_set, when, year

from karmalens import schemas
from karmalens.functions.calendar import timestamp_ntz_literal, month_start
from karmalens.operators import updates as user_updates
from karmalens.operators.activity import deduplicated_events, sum_activity
from karmalens.operators.profiles import features_from_activity
from karmalens.schemas import (
    ACTIVITY_COUNT_COLUMNS,
    FEATURE_COLUMNS,
    FEATURE_AND_SCORE_COLUMNS,
    build_ddl,
)
from karmalens.sources.files import ProcessedFileLog
from karmalens.sources.ledger import TransactionalLog
from karmalens.sources.merged_table import MergedTable
from karmalens.sources.scratch import materialize
from karmalens.sources.site import Site

_FIRST_BATCH = 0
_EVENT_LEDGER_SCHEMA = "is_post boolean, event_id bigint, load_month date"


def user_table(spark: SparkSession, table_dir: str) -> MergedTable:
    """Return the table of latest user states, including tombstones for deleted users."""
    return MergedTable(
        spark, table_dir, user_updates.USER_STATE_SCHEMA, user_updates.newest_states
    )


def upsert_users(
    table: MergedTable,
    users: DataFrame,
    updates: DataFrame,
    until: datetime | None = None,
) -> DataFrame:
    """Initialize the table from ``users``, merge the updates, and return the current users."""
    table.merge(_FIRST_BATCH, user_updates.initial_states(users))
    for batch_df, _ in _monthly_batches(updates, until):
        table.merge(table.next_batch, user_updates.newest_states(batch_df))
    return user_updates.filter_deleted_users(table.read())


def upsert_site_users(
    site: Site, table_dir: str, until: datetime | None = None
) -> DataFrame:
    """Merge the site's unprocessed update files into the user table at ``table_dir``."""
    file_log = ProcessedFileLog(site.spark, table_dir)
    table = user_table(site.spark, table_dir)
    with file_log.new_rows(
        site.path("user_updates"), schemas.UPDATES_SCHEMA, finish=not until
    ) as updates:
        return upsert_users(table, site.users(), updates, until)


def activity_table(spark: SparkSession, table_dir: str) -> MergedTable:
    """Return the table of post counts and tier counts per active user."""
    return MergedTable(
        spark, table_dir, build_ddl(["user_id", *ACTIVITY_COUNT_COLUMNS]), sum_activity
    )


def merge_activity(
    table: MergedTable,
    posts: DataFrame,
    awards: DataFrame,
    catalog: DataFrame,
    history_end: datetime = datetime.min,
    until: datetime | None = None,
) -> DataFrame:
    """Merge posts and awards that have not been counted yet, and return the updated counts.

    Rows loaded before ``history_end`` form a single backfill batch. A ledger tracks processed ids
    by load month. Duplicates share the same ``loaded_at``, so each batch only needs to check the
    ledger entries for its own months.
    """
    ledger = TransactionalLog(table, _EVENT_LEDGER_SCHEMA)
    events = deduplicated_events(posts, awards, catalog)
    for batch_df, months in _monthly_batches(events, until, history_end):
        processed_ids = ledger.read().filter(col("load_month").isin(months))
        new_events = ledger.enter(
            batch_df.join(processed_ids, ["is_post", "event_id"], "left_anti")
        )
        table.merge(table.next_batch, sum_activity(new_events))
    return table.read()


def merge_site_activity(
    site: Site,
    table_dir: str,
    history_end: datetime = datetime.min,
    until: datetime | None = None,
) -> DataFrame:
    """Merge the site's unprocessed post and award files into the activity table at ``table_dir``."""
    file_log = ProcessedFileLog(site.spark, table_dir)
    table = activity_table(site.spark, table_dir)
    with (
        file_log.new_rows(
            site.path("forum_posts"), schemas.POSTS_SCHEMA, finish=not until
        ) as posts,
        file_log.new_rows(
            site.path("badge_awards"), schemas.AWARDS_SCHEMA, finish=not until
        ) as awards,
    ):
        return merge_activity(table, posts, awards, site.catalog(), history_end, until)


class FeatureTable:
    """User features, updated in numbered batches. Deletes are stored as rows with null features."""

    def __init__(self, spark: SparkSession, table_dir: str) -> None:
        self._table = MergedTable(
            spark,
            table_dir,
            build_ddl(["user_id", "batch_no", *FEATURE_AND_SCORE_COLUMNS]),
            lambda df: user_updates.get_latest_per_user(df, "batch_no"),
        )

    @property
    def last_batch(self) -> int | None:
        """The number of the last applied batch, if any."""
        return self._table.last_batch

    def replace(self, batch_no: int, features: DataFrame) -> bool:
        """Upsert the given users' features. Return False if the batch was already applied."""
        return self._table.merge(
            batch_no, features.selectExpr("*", f"{batch_no}L AS batch_no")
        )

    def apply_changes(self, batch_no: int, changes: DataFrame) -> bool:
        """Apply a change set from ``changes_after``. This operation is idempotent."""
        features = changes.selectExpr("user_id", *FEATURE_COLUMNS, "new_score AS score")
        return self.replace(batch_no, features)

    def changes_after(self, updates: DataFrame, activity: DataFrame) -> DataFrame:
        """Compute the feature inserts, updates and deletes that result from user updates.

        Only updated users are recomputed. ``activity`` is the join of tier counts and post counts.
        """
        states = user_updates.newest_states(updates)
        new_features = features_from_activity(
            user_updates.filter_deleted_users(states), activity
        )
        return user_updates.diff_features(
            self.read().join(states, "user_id", "left_semi"), new_features
        )

    def read(self) -> DataFrame:
        """Return the current features, excluding deleted users."""
        return self._table.read().filter("score IS NOT NULL").drop("batch_no")


def refresh_features(
    table: FeatureTable, users: DataFrame, updates: DataFrame, activity: DataFrame
) -> DataFrame:
    """Initialize the table from ``users``, apply all updates to date, and return the change set."""
    table.replace(_FIRST_BATCH, features_from_activity(users, activity))
    changes = materialize(table.changes_after(updates, activity), "changes")
    table.apply_changes(table.last_batch + 1, changes)
    return changes


def _monthly_batches(
    df: DataFrame, until: datetime | None, history_end: datetime = datetime.min
) -> Iterator[tuple[DataFrame, list[date]]]:
    """Yield each batch with its ``load_month`` values, oldest first. ``df`` is scanned once."""
    if until:
        df = df.filter(col("loaded_at") < timestamp_ntz_literal(until))
    month = month_start("loaded_at")
    batch_key = when(
        col("loaded_at") >= timestamp_ntz_literal(history_end),
        year(month) * 100 + F.month(month),
    )
    keyed_df = df.withColumns({"load_month": month, "batch": batch_key.otherwise(0)})
    staged_df = materialize(keyed_df, "pending", partition_by="batch")
    months_by_batch = staged_df.groupBy("batch").agg(collect_set("load_month"))
    for batch_id, months in sorted(months_by_batch.collect()):
        yield staged_df.filter(col("batch") == batch_id).drop("batch"), months
