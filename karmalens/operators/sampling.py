"""Deterministic sampling by user id hash, independent of row order and partitioning."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import (
    broadcast,
    col,
    concat_ws,
    floor,
    lit,
    md5,
    row_number,
    xxhash64,
)

from karmalens.functions.numbers import signed_log
from karmalens.session import create_local_df

PREVIEW_SIZE = 100
PREVIEW_SEED = 33

# All 64-bit scores fit in 350 strata.
_STRATA_PER_LOG_UNIT = 4


def shuffle_key(seed: int) -> Column:
    """Return a seeded pseudorandom sort key for users: the MD5 of ``seed:user_id``."""
    return md5(concat_ws(":", lit(seed), "user_id"))


def take_sample(
    df: DataFrame, size: int = PREVIEW_SIZE, seed: int = PREVIEW_SEED
) -> DataFrame:
    """Sample up to ``size`` rows without replacement, returned in draw order.

    Each task emits only its top ``size`` rows, which avoids a global sort.
    """
    return df.orderBy(*_sample_sort_keys(df, seed)).limit(size)


def seeded_sample(
    df: DataFrame, size: int = PREVIEW_SIZE, seed: int = PREVIEW_SEED
) -> DataFrame:
    """Sample up to ``size`` rows and add their 1-based draw order as ``draw_no``."""
    draw_no = row_number().over(Window.orderBy(*_sample_sort_keys(df, seed)))
    return take_sample(df, size, seed).select(draw_no.alias("draw_no"), "*")


def sample_by_score(
    features: DataFrame, fraction: float, min_users: int, seed: int
) -> DataFrame:
    """Draw a stratified sample of about ``fraction`` of the users, or ``min_users`` if larger.

    Users are stratified by the sign and magnitude of their score. Each stratum contributes about
    the same number of users, so the sparse strata of a heavy tail are kept in full. ``weight`` is
    the number of users that each sampled row represents.
    """
    stratum = floor(signed_log("score") * _STRATA_PER_LOG_UNIT)
    stratum_sizes = dict(features.groupBy(stratum).count().collect())
    remaining = max(fraction * sum(stratum_sizes.values()), min_users, 1)
    weights = {}
    for stratum_id in sorted(
        stratum_sizes, key=lambda stratum_id: (stratum_sizes[stratum_id], stratum_id)
    ):
        quota = max(remaining / (len(stratum_sizes) - len(weights)), 1)
        weights[stratum_id] = max(round(stratum_sizes[stratum_id] / quota), 1)
        remaining -= stratum_sizes[stratum_id] / weights[stratum_id]
    strata = create_local_df(
        features.sparkSession, weights.items(), "stratum bigint, weight bigint"
    )
    weighted = features.join(broadcast(strata), stratum == col("stratum")).drop(
        "stratum"
    )
    return weighted.filter(xxhash64(lit(seed), "user_id") % col("weight") == 0)


def _sample_sort_keys(df: DataFrame, seed: int) -> list[Column | str]:
    return [
        shuffle_key(seed),
        "user_id",
        *(name for name in df.columns if name != "user_id"),
    ]
