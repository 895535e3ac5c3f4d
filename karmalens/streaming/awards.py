"""Streaming jobs for badge awards, where duplicates can arrive at any time."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import expr
from pyspark.sql.streaming import StreamingQuery

from karmalens import schemas
from karmalens.operators.badges import one_hot_encode_tiers, scored_awards, sum_tiers
from karmalens.sources.merged_table import MergedTable
from karmalens.sources.scratch import cached
from karmalens.streaming.batch_table import BatchTable
from karmalens.streaming.deliveries import deduplicate_stream
from karmalens.streaming.runner import StreamJob

MAX_DELAY_HOURS = 168

_DAY_KEYS = ("award_day", "kind", "colour")


def tier_count_table(job: StreamJob) -> MergedTable:
    """Return the table of per-user tier counts written by ``start_tier_counts``."""
    ddl = schemas.build_ddl(["user_id", *schemas.TIER_COLUMNS])
    return MergedTable(job.spark, job.path("tier_counts"), ddl, sum_tiers)


def start_tier_counts(
    job: StreamJob, input_dir: str, catalog_df: DataFrame
) -> StreamingQuery:
    """Start a query that deduplicates scored awards and adds them to each user's tier counts."""
    table = tier_count_table(job)
    scored_df = scored_awards(job.rows(input_dir, schemas.AWARDS_SCHEMA), catalog_df)
    deduplicated_df = deduplicate_stream(
        scored_df.select("award_id", "user_id", "kind", "colour"), "award_id"
    )
    return job.start(
        deduplicated_df,
        lambda batch_id, batch_df: table.merge(
            batch_id, sum_tiers(one_hot_encode_tiers(batch_df))
        ),
    )


def daily_count_table(job: StreamJob) -> MergedTable:
    """Return the table of on-time award counts written by ``start_daily_counts``."""
    ddl = "award_day date, kind string, colour int, award_count bigint"
    return MergedTable(
        job.spark, job.path("daily_awards"), ddl, _sum_daily_counts, _DAY_KEYS
    )


def late_award_table(job: StreamJob) -> BatchTable:
    """Return the table of scored awards quarantined for arriving late or missing a timestamp."""
    ddl = f"{schemas.AWARDS_SCHEMA}, kind string, colour int"
    return BatchTable(job.spark, job.path("late_awards"), ddl)


def start_daily_counts(
    job: StreamJob,
    input_dir: str,
    catalog_df: DataFrame,
    max_delay_hours: int = MAX_DELAY_HOURS,
) -> StreamingQuery:
    """Start a query that counts scored awards per day, kind and colour and quarantines late ones.

    Lateness is determined from each award's ``awarded_at`` and ``loaded_at``. A watermark would
    make it depend on file arrival order.
    """
    counts_table = daily_count_table(job)
    is_on_time = expr(
        f"coalesce(loaded_at <= awarded_at + INTERVAL {int(max_delay_hours)} HOURS, false)"
    )

    def process_batch(batch_id: int, batch_df: DataFrame) -> bool:
        with cached(batch_df) as awards_df:
            late_award_table(job).append(batch_id, awards_df.filter(~is_on_time))
            on_time_df = awards_df.filter(is_on_time).selectExpr(
                "CAST(awarded_at AS date) AS award_day",
                "kind",
                "colour",
                "1L AS award_count",
            )
            counts_table.merge(batch_id, _sum_daily_counts(on_time_df))
        return True

    scored_df = scored_awards(job.rows(input_dir, schemas.AWARDS_SCHEMA), catalog_df)
    deduplicated_df = deduplicate_stream(
        scored_df.withColumn("colour", expr("int(colour)")), "award_id"
    )
    return job.start(deduplicated_df, process_batch)


def _sum_daily_counts(rows: DataFrame) -> DataFrame:
    return rows.groupBy(*_DAY_KEYS).agg(F.sum("award_count").alias("award_count"))
