"""Top-N, ranking and median operators that never sort a large group in a single task."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cartage.operators.joins import lookup_join, null_safe_join
from cartage.operators.sequences import ROW_BITS_PER_SEGMENT, Sequences
from cartage.runtime import materialize


def top_n(rows: DataFrame, order_by: Sequence[str | Column], n: int) -> DataFrame:
    """Return the top ``n`` rows, with ``rank_no`` as the first column. Each task emits only its local top ``n``."""
    top_rows = rows.orderBy(*order_by).limit(n)
    return top_rows.select(
        F.row_number().over(Window.orderBy(*order_by)).alias("rank_no"), "*"
    )


def top_n_per_group(
    rows: DataFrame, keys: Sequence[str], order_by: Sequence[str | Column], n: int
) -> DataFrame:
    """Return the top ``n`` rows of each group, with ``rank_no``.

    Spark also applies the limit before the shuffle, so a large group shuffles only ``n`` rows per task.
    """
    row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    return rows.withColumn("rank_no", row_number).where(F.col("rank_no") <= n)


def with_row_number(
    rows: DataFrame, keys: Sequence[str], order_by: Sequence[str], output_col: str
) -> DataFrame:
    """Number the rows of each group from 1, in ascending order."""
    return (
        Sequences.cut_evenly(rows, keys, order_by)
        .with_running_sums(**{output_col: F.lit(1)})
        .rows()
    )


def with_rank_by_count(
    rows: DataFrame, keys: Sequence[str], count_col: str, output_col: str
) -> DataFrame:
    """Rank the rows of each group by ``count_col`` in descending order. Ties share a rank.

    Only the distinct counts are sorted. There are few, since k distinct counts sum to at least k(k-1)/2.
    """
    preceding = (
        Window.partitionBy(*keys)
        .orderBy(F.desc(count_col))
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    ties = rows.groupBy(*keys, count_col).agg(F.count("*").alias("_ties"))
    ranks = ties.select(
        *keys,
        count_col,
        (F.coalesce(F.sum("_ties").over(preceding), F.lit(0)) + 1).alias(output_col)
    )
    return null_safe_join(rows, ranks, [*keys, count_col])


def compute_exact_medians(
    rows: DataFrame,
    keys: Sequence[str],
    value_col: str,
    output_col: str,
    max_rows_in_memory: int = 2**ROW_BITS_PER_SEGMENT,
) -> DataFrame:
    """Return the median of each group with non-null values: the middle value, or the mean of the middle two.

    Spark's ``median`` holds all distinct values of a group in memory, so the few groups with more than
    ``max_rows_in_memory`` rows use a distributed sort and cumulative counts. ``rows`` is scanned more than once.
    """
    non_null_rows = rows.where(F.col(value_col).isNotNull())
    group_sizes = non_null_rows.groupBy(*keys).agg(F.count("*").alias("_size"))
    large_groups = materialize(group_sizes.where(F.col("_size") > max_rows_in_memory))
    histogram = non_null_rows.groupBy(*keys, value_col).agg(
        F.count("*").alias("_copies")
    )
    joined = lookup_join(
        histogram, large_groups, keys, nulls_match=True, probe=non_null_rows
    )
    cumulative_count = F.col("_reached")
    size = F.col("_size")
    small_group_medians = (
        joined.where(size.isNull())
        .groupBy(*keys)
        .agg(F.percentile(value_col, 0.5, F.col("_copies")).alias(output_col))
    )
    if large_groups.isEmpty():
        return small_group_medians
    sequences = Sequences.cut_evenly(
        materialize(joined.where(size.isNotNull())), keys, [value_col]
    )
    spans_midpoint = (2 * (cumulative_count - F.col("_copies")) <= size) & (
        size <= 2 * cumulative_count
    )
    middle_values = (
        sequences.with_running_sums(_reached=F.col("_copies"))
        .rows()
        .where(spans_midpoint)
    )
    return small_group_medians.unionByName(
        middle_values.groupBy(*keys).agg(F.avg(value_col).alias(output_col))
    )
