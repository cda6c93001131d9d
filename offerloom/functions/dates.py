"""Date column expressions. They operate on dates, so the session time zone has no effect."""

from pyspark.sql import Column
from pyspark.sql.functions import trunc


def week_start(date_col: Column) -> Column:
    """Truncate a date or timestamp to the Monday of its week."""
    return trunc(date_col.cast("date"), "week")


def month_start(date_col: Column) -> Column:
    """Truncate a date or timestamp to the first day of its month."""
    return trunc(date_col.cast("date"), "month")
