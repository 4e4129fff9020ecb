"""Running sums that support retracting values without residual floating-point error.

Adding a very large value to a double permanently loses cent precision. A tally is an accumulator struct that sums
regular values as decimals and tracks very large values separately until all of them have been retracted.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

from cartage.functions.exact import as_decimal

_LARGE_VALUE_THRESHOLD = 1e12
_TALLY_SCHEMA = (
    "struct<n_values: bigint, ordinary: decimal(38,18), n_huge: bigint, huge: double>"
)


def to_tally(column: str, sign: int) -> Column:
    """Build a tally that adds a value, or retracts it if ``sign`` is -1. Nulls are ignored."""
    value = F.col(column)
    decimal_value = as_decimal(column)
    is_large = F.coalesce(F.abs(value) >= _LARGE_VALUE_THRESHOLD, F.lit(False))
    return F.struct(
        value.isNotNull().cast("int") * sign,
        F.when(~is_large, decimal_value if sign > 0 else -decimal_value),
        is_large.cast("int") * sign,
        F.when(is_large, value * sign),
    ).cast(_TALLY_SCHEMA)


def merge_tallies(tally_column: str) -> Column:
    """Aggregate a column of tallies into a single tally."""
    n_values, regular_sum, n_large, large_sum = (
        F.sum(f"{tally_column}.{field}")
        for field in ("n_values", "ordinary", "n_huge", "huge")
    )
    return F.struct(
        n_values, regular_sum, n_large, F.when(n_large != 0, large_sum)
    ).cast(_TALLY_SCHEMA)


def total(tally_column: str) -> Column:
    """Return the sum of the values remaining in a tally, or null if there are none."""
    regular_sum, large_sum = (
        F.zeroifnull(F.col(tally_column)[field].cast("double"))
        for field in ("ordinary", "huge")
    )
    return F.when(F.col(tally_column)["n_values"] > 0, regular_sum + large_sum)
