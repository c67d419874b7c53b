"""Time-based split helpers for jobs that train on earlier rows and evaluate on later ones."""

from datetime import UTC, date, datetime, timedelta

from pyspark.sql import Column
from pyspark.sql.functions import col, expr, lit

DEFAULT_CUTOFF = "2025-03-01"


def is_before(column: str, cutoff: str) -> Column:
    """Check whether a timestamp precedes an ISO date or datetime. A cutoff without a time zone is treated as UTC."""
    cutoff_ts = datetime.fromisoformat(cutoff)
    return col(column) < lit(
        cutoff_ts if cutoff_ts.tzinfo else cutoff_ts.replace(tzinfo=UTC)
    )


def utc_month(column: str) -> Column:
    """Truncate a timestamp to the first day of its UTC month, regardless of the session time zone."""
    return expr(
        f"trunc(date_from_unix_date(int(floor(unix_seconds(`{column}`) / 86400))), 'month')"
    )


def in_month(column: str, month_start: date) -> Column:
    """Check whether a timestamp falls in a UTC month, using a range filter to allow Parquet predicate pushdown."""
    next_month_start = (month_start + timedelta(days=31)).replace(day=1)
    return ~is_before(column, month_start.isoformat()) & is_before(
        column, next_month_start.isoformat()
    )
