"""Date expressions for TIMESTAMP_NTZ values, independent of the session time zone."""

from datetime import datetime

from pyspark.sql import Column
from pyspark.sql.functions import expr


def month_start(timestamp: str) -> Column:
    """Return the first day of the timestamp's month as a date."""
    return expr(f"trunc(CAST({timestamp} AS date), 'month')")


def timestamp_ntz_literal(timestamp: datetime) -> Column:
    """Build a TIMESTAMP_NTZ literal, which allows Parquet filter pushdown on columns of that type."""
    return expr(f"TIMESTAMP_NTZ '{timestamp.isoformat()}'")
