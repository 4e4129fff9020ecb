"""Deterministic deduplication by key.

``dropDuplicates`` keeps an arbitrary row, so results can differ between runs, or between two outputs of
the same run. These operators use aggregates: each task reduces its input to one row per key before the
shuffle, so even a heavily skewed key shuffles only one row per task.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def keep_greatest(
    rows: DataFrame, keys: Sequence[str], first_by: Sequence[str | Column] = ()
) -> DataFrame:
    """Keep the maximum row per key, comparing by ``first_by`` and then by the remaining columns in order.

    Null keys are grouped together, and null values sort lowest.
    """
    return _deduplicate(rows, keys, first_by, F.max)


def keep_least(
    rows: DataFrame, keys: Sequence[str], first_by: Sequence[str | Column] = ()
) -> DataFrame:
    """Keep the minimum row per key, using the same ordering as ``keep_greatest``."""
    return _deduplicate(rows, keys, first_by, F.min)


def _deduplicate(
    rows: DataFrame,
    keys: Sequence[str],
    first_by: Sequence[str | Column],
    agg_func: Callable[[Column], Column],
) -> DataFrame:
    order_cols = [name for name in first_by if isinstance(name, str)]
    remaining_cols = [
        name for name in rows.columns if name not in keys and name not in order_cols
    ]
    deduplicated = rows.groupBy(*keys).agg(
        agg_func(F.struct(*first_by, *remaining_cols)).alias("_picked")
    )
    return deduplicated.select(*keys, "_picked.*").select(rows.columns)
