"""Null-preserving arithmetic that handles numeric edge cases without raising errors."""

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

ColumnOrName = Column | str


def as_column(value: ColumnOrName) -> Column:
    """Convert a column name to a Column; return a Column unchanged."""
    return F.col(value) if isinstance(value, str) else value


def is_finite(value: ColumnOrName) -> Column:
    """Return false for infinities and for NaN, which Spark orders above every number."""
    return F.abs(value) < math.inf


def finite_or_null(value: ColumnOrName) -> Column:
    """Replace NaN and infinities with null."""
    return F.when(is_finite(value), as_column(value))


def as_indicator(condition: Column) -> Column:
    """Cast a condition to 1 or 0 so that it can be summed and averaged, preserving nulls."""
    return condition.cast("int")


def total(value: ColumnOrName, where: Column | None = None) -> Column:
    """Sum over the rows matching ``where``, returning 0 rather than null if there are none."""
    filtered_value = (
        as_column(value) if where is None else F.when(where, as_column(value))
    )
    return F.coalesce(F.sum(filtered_value), F.lit(0))


def mean_and_variance(value: ColumnOrName) -> Column:
    """Aggregate to a struct of ``mean`` and population ``variance``.

    A constant column yields exactly its value and 0. Merging partial aggregates would otherwise
    introduce floating-point error, which is amplified when dividing by the standard deviation.
    """
    is_constant = F.min(value) == F.max(value)
    return F.struct(
        F.when(is_constant, F.min(value)).otherwise(F.avg(value)).alias("mean"),
        F.when(is_constant, 0.0).otherwise(F.var_pop(value)).alias("variance"),
    )


def ratio_or_zero(numerator: ColumnOrName, denominator: ColumnOrName) -> Column:
    """Divide, returning 0 if the denominator is zero or either operand is null."""
    return F.coalesce(F.try_divide(numerator, denominator), F.lit(0.0))


def int_div(numerator: Column, denominator: Column | int) -> Column:
    """Divide integers, truncating towards zero. Exact for any bigint."""
    return F.call_function("div", numerator, F.lit(denominator))


def ceil_div(numerator: Column, denominator: int) -> Column:
    """Divide a non-negative integer, rounding up."""
    return int_div(numerator + (denominator - 1), denominator)


def clip(value: Column, low: float, high: float) -> Column:
    """Clamp a value to ``[low, high]``. Unlike ``least`` and ``greatest``, this preserves nulls."""
    return F.when(value < low, low).when(value > high, high).otherwise(value)


def round_half_even(value: Column, decimals: int = 0) -> Column:
    """Scale the double, round half to even and scale back, as NumPy and pandas do.

    Spark's ``round`` and ``bround`` use the decimal representation and differ on values like 0.575.
    """
    scale = 10.0**decimals
    return F.rint(value * scale) / scale


def double_array_literal(values: list[float]) -> Column:
    """Build an array literal of finite doubles in a single JVM call, regardless of its length."""
    return F.expr(f"array({', '.join(f'{float(value)!r}D' for value in values)})")
