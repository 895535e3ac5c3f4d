"""Render and parse stage tables as text lines, and audit existing exports."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_and,
    bool_or,
    col,
    count,
    explode,
    lit,
    size,
    struct,
    when,
)

from karmalens.functions import ratios
from karmalens.functions.layouts import TEXT_FIELDS, LineLayout, is_sentinel
from karmalens.operators.unions import union_by_name
from karmalens.schemas import TIER_COLUMNS

LAYOUT_MISMATCH = "layout_mismatch"
NUMBER_TOO_LARGE = "number_too_large"


def render_lines(df: DataFrame, layout: LineLayout) -> DataFrame:
    """Format each row as a single ``line_text`` column using the given layout."""
    return df.select(layout.render().alias("line_text"))


def parse_lines(lines: DataFrame, layout: LineLayout) -> DataFrame:
    """Add the layout's typed columns and ``reject_reason``. Sentinel lines are skipped."""
    cast_exprs = [
        f"try_cast(get(_fields, {index}) AS {'string' if column in TEXT_FIELDS else 'bigint'})"
        for index, column in enumerate(layout.columns)
    ]
    reject_reason = when(size("_fields") != len(cast_exprs), LAYOUT_MISMATCH).when(
        F.expr(" OR ".join(f"{expr} IS NULL" for expr in cast_exprs)), NUMBER_TOO_LARGE
    )
    # Wrap the fields in explode() so that downstream filters do not re-evaluate the match.
    return (
        lines.filter(~is_sentinel("line_text"))
        .withColumn("_fields", explode(array(layout.fields_in("line_text"))))
        .select(
            *lines.columns,
            *(
                F.expr(f"{expr} AS {column}")
                for expr, column in zip(cast_exprs, layout.columns)
            ),
            reject_reason.alias("reject_reason"),
        )
    )


def parse_valid_rows(lines: DataFrame, layout: LineLayout) -> DataFrame:
    """Parse the lines and return the typed columns of the valid ones."""
    return (
        parse_lines(lines, layout)
        .filter("reject_reason IS NULL")
        .select(*layout.columns)
    )


def latest_counts(df: DataFrame, conflict_column: str) -> DataFrame:
    """Deduplicate exported counts, keeping the latest row for each user.

    Lines have no timestamp, but activity only increases, so the row with the highest total is
    treated as the latest. Ties are broken by the higher count, column by column. A boolean column
    named by ``conflict_column`` flags users whose rows differ.
    """
    count_columns = [column for column in df.columns if column != "user_id"]
    total = sum(col(column).cast("decimal(20, 0)") for column in count_columns)
    sort_key = struct(total.alias("total"), *count_columns)
    bounds = df.groupBy("user_id").agg(
        F.max(sort_key).alias("latest"), F.min(sort_key).alias("earliest")
    )
    has_conflict = (col("latest") != col("earliest")).alias(conflict_column)
    return bounds.select(
        "user_id", *(f"latest.{column}" for column in count_columns), has_conflict
    )


def audit_profiles(
    profiles: DataFrame, tier_counts: DataFrame, post_counts: DataFrame
) -> DataFrame:
    """Reconcile each user's exported profile rows with their source counts.

    Any input may have multiple rows per user. All rows agree on a count if and only if its minimum
    equals its maximum, so a single aggregation replaces many-to-many joins.
    """
    ratio_ok = ratios.post_ratio().eqNullSafe(col("post_ratio"))
    combined = union_by_name(
        profiles.withColumns({"source": lit("profiles"), "ratio_ok": ratio_ok}),
        tier_counts.withColumn("source", lit("tier_counts")),
        post_counts.withColumn("source", lit("post_counts")),
    )
    return (
        combined.groupBy("user_id")
        .agg(
            count("ratio_ok").alias("profile_lines"),
            _compare_counts("tier_counts", TIER_COLUMNS).alias("tier_check"),
            _compare_counts("post_counts", ["post_count"]).alias("post_check"),
            bool_and("ratio_ok").alias("ratio_ok"),
        )
        .filter("profile_lines > 0")
    )


def _compare_counts(source: str, columns: Sequence[str]) -> Column:
    all_equal = " AND ".join(f"min({column}) = max({column})" for column in columns)
    return (
        when(~bool_or(col("source") == source), "missing")
        .when(F.expr(all_equal), "same")
        .otherwise("differs")
    )
