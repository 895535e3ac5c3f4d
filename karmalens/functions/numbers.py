"""Numeric expressions shared by the reports and the models."""

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import exp, expr, lit


def to_wide_decimal(column: str) -> Column:
    """Cast an integer column to decimal(38, 0), for products and sums that overflow 64 bits."""
    return expr(f"CAST({column} AS decimal(38, 0))")


def exact_sum(column: str) -> Column:
    """Sum an integer column as a decimal to avoid overflow, regardless of row count."""
    return F.sum(to_wide_decimal(column))


def encode_sort_key(primary: str, secondary: str) -> Column:
    """Pack two integers into a decimal that sorts by ``primary`` (up to 18 digits), then ``secondary``.

    Unlike a struct, this lets ``min`` and ``max`` run in a hash aggregate, without a sort.
    """
    return expr(f"CAST({primary} AS decimal(18, 0)) * {2**64}BD + {secondary}")


def signed_log(column: str) -> Column:
    """Compute ``sign(x) * ln(1 + |x|)``, compressing heavy tails but preserving order, sign and zero."""
    return expr(f"signum({column}) * log1p(abs(double({column})))")


def weighted_sum(
    columns: Iterable[Column], weights: Iterable[float], offset: float = 0
) -> Column:
    """Return the weighted sum of the columns plus ``offset``."""
    terms = (
        column * float(weight) for column, weight in zip(columns, weights, strict=True)
    )
    return sum(terms, lit(float(offset)))


def logistic(log_odds: Column) -> Column:
    """Convert log odds to a probability."""
    return 1 / (1 + exp(-log_odds))
