"""Number formatting for the dashboard. Uses half-even rounding and preserves nulls."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from holdfast.functions.numeric import ColumnOrName, as_column


def format_whole_number(value: ColumnOrName) -> Column:
    """Format a value as a whole number with thousands separators, such as ``1,475``."""
    return F.format_number(value, 0)


def format_percent(fraction: ColumnOrName, decimals: int = 0) -> Column:
    """Format a fraction as a percentage, such as ``37.5%``."""
    return F.concat(F.format_number(as_column(fraction) * 100, decimals), F.lit("%"))
