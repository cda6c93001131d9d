"""Text column expressions."""

from pyspark.sql import Column
from pyspark.sql.functions import initcap, translate


def is_currently_held(status: Column) -> Column:
    """Return whether a bureau status is 'Have now', ignoring case and surrounding whitespace."""
    return status.rlike(r"(?iU)\A\s*have now\s*\z")


def format_display_label(code: Column) -> Column:
    """Turn ``food_processing`` into ``Food Processing``."""
    return initcap(translate(code, "_", " "))


def format_fixed_point(value: Column, decimals: int) -> Column:
    """Format ``value`` with exactly ``decimals`` decimal places, rounding half up."""
    return value.cast(f"decimal(18, {decimals})").cast("string")
