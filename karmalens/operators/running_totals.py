"""Compute exact running totals over a whole table without a single-partition sort."""

from collections import defaultdict
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import broadcast, coalesce, col, expr, lit

from karmalens.functions.numbers import exact_sum
from karmalens.schemas import build_ddl
from karmalens.session import get_shuffle_partitions, create_local_df
from karmalens.sources.scratch import materialize

_MAX_RANGES = 1024


def running_totals(
    histogram: DataFrame,
    order: str,
    sum_columns: Sequence[str],
    group_columns: Sequence[str] = (),
) -> DataFrame:
    """Add ``<column>_below`` and ``<column>_total`` as exact decimals for each integer sum column.

    ``_below`` sums the rows in the same group with a lower ``order``; ``_total`` sums the group.
    ``histogram`` must have one row per group and value, and a bounded number of groups.

    Values are range-partitioned at their quantiles into ranges of roughly equal size. A window
    runs within each range, and a small broadcast table adds the sums of the preceding ranges.
    """
    histogram = materialize(histogram, "histogram")
    bucketed = histogram.withColumn("_range", _range_index(histogram, order))
    keys = [*group_columns, "_range"]
    preceding_rows = (
        Window.partitionBy(*keys)
        .orderBy(order)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    prefix_sums = {
        f"{column}_below": col(f"{column}_below")
        + coalesce(exact_sum(column).over(preceding_rows), lit(0))
        for column in sum_columns
    }
    offsets = broadcast(_range_offsets(bucketed, keys, sum_columns))
    return bucketed.join(offsets, keys).withColumns(prefix_sums).drop("_range")


def _range_index(histogram: DataFrame, order: str) -> Column:
    num_ranges = min(
        max(get_shuffle_partitions(histogram.sparkSession), 2), _MAX_RANGES
    )
    probabilities = [i / num_ranges for i in range(1, num_ranges)]
    boundaries = histogram.approxQuantile(
        order, probabilities, relativeError=0.1 / num_ranges
    ) or [0.0]
    boundaries_sql = ", ".join(f"{boundary!r}D" for boundary in sorted(set(boundaries)))
    return expr(f"size(filter(array({boundaries_sql}), cut -> cut < {order}))")


def _range_offsets(
    bucketed: DataFrame, keys: Sequence[str], sum_columns: Sequence[str]
) -> DataFrame:
    """Return the offsets and group totals of each range: at most ``_MAX_RANGES`` rows per group."""
    range_sums = bucketed.groupBy(*keys).agg(
        *(exact_sum(column).alias(column) for column in sum_columns)
    )
    totals: dict[tuple, list[int]] = defaultdict(lambda: [0] * len(sum_columns))
    offsets = {}
    for row in sorted(range_sums.collect(), key=lambda row: row["_range"]):
        key = tuple(row[: len(keys)])
        offsets[key] = totals[key[:-1]]
        totals[key[:-1]] = [
            offset + int(row[column])
            for offset, column in zip(offsets[key], sum_columns)
        ]
    key_fields = [
        f"{key} {bucketed.schema[key].dataType.simpleString()}" for key in keys
    ]
    output_columns = [
        f"{column}_{suffix}" for suffix in ("below", "total") for column in sum_columns
    ]
    return create_local_df(
        bucketed.sparkSession,
        [
            (*key, *prefix_sums, *totals[key[:-1]])
            for key, prefix_sums in offsets.items()
        ],
        ", ".join([*key_fields, build_ddl(output_columns, "decimal(38, 0)")]),
    )
