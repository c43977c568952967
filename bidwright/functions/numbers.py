"""Strict numeric parsing. Unlike Spark's casts, these parsers reject `nan`, `1d` and padded strings."""

from pyspark.sql import Column
from pyspark.sql import functions as F

NUMBER_PATTERN = r"[+-]?\d+(?:\.\d+)?(?:[eE][+-]?\d+)?"


def finite_or_null(number: Column) -> Column:
    """Replace NaN and infinite values with null."""
    return F.when(F.abs(number) < float("inf"), number)


def parse_number(text: Column) -> Column:
    """Parse a decimal string as a finite double, or return null if it is invalid."""
    return F.when(
        text.rlike(rf"\A{NUMBER_PATTERN}\z"), finite_or_null(text.try_cast("double"))
    )


def parse_int(text: Column) -> Column:
    """Parse `text` as a 32-bit integer, or return null if it is invalid."""
    return F.when(text.rlike(r"\A[+-]?\d+\z"), text.try_cast("int"))


def total(amount: Column | str) -> Column:
    """Aggregate function: sum `amount`, treating nulls as zero."""
    return F.coalesce(F.sum(amount), F.lit(0.0))
