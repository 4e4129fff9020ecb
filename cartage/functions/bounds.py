"""Column expressions for clipping values to a range."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def clip(value: str | Column, low: float, high: float) -> Column:
    """Clip a value to ``[low, high]`` so that a single outlier cannot dominate a model. Nulls are preserved."""
    value = F.col(value) if isinstance(value, str) else value
    return (
        F.when(value < low, low)
        .when(value > high, high)
        .otherwise(value)
        .cast("double")
    )
