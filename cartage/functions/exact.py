"""Sum and mean aggregates that are exact to the cent regardless of row order.

Amounts are stored as doubles but interpreted as their decimal string representation. Summing the doubles would
make the last digits depend on partitioning, which would in turn affect halfway rounding and ranking ties.

All aggregates ignore nulls and return null if there are no values. On decimal overflow, they fall back to
double arithmetic instead of failing the job.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

_EXACT_TYPE = "DECIMAL(37, 18)"
# Whole-cent amounts of up to 15 digits round-trip exactly through a double and its string representation.
_CENTS_TYPE = "DECIMAL(15, 0)"


def as_decimal(column: str) -> Column:
    """Cast a double to the decimal matching its string representation, or null if it exceeds 19 integer digits."""
    return F.expr(f"try_cast({column} AS {_EXACT_TYPE})")


def total(column: str) -> Column:
    """Return the exact sum as the nearest double."""
    return F.expr(f"coalesce(double({_decimal_sum(column)}), sum({column}))")


def rounded_total(column: str) -> Column:
    """Return the exact sum rounded to two decimal places, with ties away from zero."""
    return F.expr(f"coalesce(double(round({_decimal_sum(column)}, 2)), sum({column}))")


def mean(column: str) -> Column:
    """Return the exact mean as the nearest double."""
    return F.expr(f"coalesce(double({_decimal_mean(column)}), {_double_mean(column)})")


def rounded_mean(column: str) -> Column:
    """Return the exact mean rounded to two decimal places, with ties away from zero."""
    return F.expr(
        f"coalesce(double(round({_decimal_mean(column)}, 2)), {_double_mean(column)})"
    )


def _decimal_sum(column: str) -> str:
    """Build the SQL for an exact sum. Nearly all values are whole cents, which skip the string conversion."""
    cents = f"rint({column} * 100D)"
    is_whole_cents = f"({cents} / 100 = {column} AND abs({cents}) < 1e15)"
    fast_path_sum = f"coalesce(sum(if({is_whole_cents}, CAST(bigint({cents}) AS {_CENTS_TYPE}), NULL)), 0) * 0.01"
    slow_path_sum = (
        f"try_sum(if({is_whole_cents}, NULL, try_cast({column} AS {_EXACT_TYPE})))"
    )
    slow_path_max_abs = f"max(if({is_whole_cents}, 0D, abs(double({column}))))"
    checked_slow_path_sum = f"CASE WHEN {slow_path_max_abs} = 0 THEN 0 WHEN {slow_path_max_abs} < 1e19 THEN {slow_path_sum} END"
    return f"(try_cast({fast_path_sum} AS {_EXACT_TYPE}) + try_cast({checked_slow_path_sum} AS {_EXACT_TYPE}))"


def _decimal_mean(column: str) -> str:
    return f"try_divide({_decimal_sum(column)}, count({column}))"


def _double_mean(column: str) -> str:
    return f"try_divide(sum({column}), count({column}))"
