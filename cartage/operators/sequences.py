"""Skew-resistant ``lag``, ``lead``, running totals and run aggregation over sequences of any length.

A window puts all rows of a key into one task, which fails when a single truck, customer or ranking accounts for
a large share of the data. Instead, each sequence is split into consecutive segments. Windows run within each
segment, and one summary row per segment carries state across segment boundaries.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from cartage.functions.utc import period_number, add_seconds, seconds_between
from cartage.runtime import materialize

_KEY = "_sequence"
_SEGMENT = "_segment"
# Segments from ``cut_evenly`` hold at most 2^16 rows. Many small segments balance better than one per task.
ROW_BITS_PER_SEGMENT = 16
# Segments from ``of_steps`` span this many lookback intervals, so about 4% of the rows are replicated.
_LOOKBACKS_PER_SEGMENT = 24

# An aggregate that can merge its own partial results, such as ``sum``, ``min`` or ``max``.
AggregateFunction = Callable[[str | Column], Column]


@dataclass(frozen=True)
class Sequences:
    """Rows that form one ordered sequence per key. The sort order is ascending and should be unique within a key."""

    _rows: DataFrame
    _order: Sequence[str]

    @classmethod
    def cut_at(
        cls,
        rows: DataFrame,
        keys: Sequence[str],
        order_by: Sequence[str],
        segment_id: Column,
    ) -> "Sequences":
        """Split by ``segment_id``, a number that is non-decreasing in sort order, such as the day.

        This is the cheap option, suited to data with a bounded number of rows per key and segment.
        """
        return cls(
            rows.withColumns({_KEY: _key_struct(keys), _SEGMENT: segment_id}), order_by
        )

    @classmethod
    def cut_evenly(
        cls, rows: DataFrame, keys: Sequence[str], order_by: Sequence[str]
    ) -> "Sequences":
        """Split into segments of bounded size, regardless of skew. Without keys, all rows form one sequence.

        Spark samples ``rows`` to choose the range boundaries, so it should be cheap to scan. The result is
        materialized immediately, since resampling would produce different boundaries.
        """
        # These ids increase in sort order and are consecutive within each partition.
        segment_id = F.shiftright(F.monotonically_increasing_id(), ROW_BITS_PER_SEGMENT)
        return cls.cut_at(
            rows.orderBy(*keys, *order_by), keys, order_by, segment_id
        ).stored()

    @classmethod
    def of_steps(
        cls,
        rows: DataFrame,
        keys: Sequence[str],
        order_by: Sequence[str],
        lookback: int,
    ) -> "Sequences":
        """Split by time (``order_by[0]``) and add ``previous``: the preceding row, if within ``lookback`` seconds.

        The last ``lookback`` seconds of each segment are replicated into the next, so ``rows`` is scanned only once.
        """
        time_col = order_by[0]
        period = _LOOKBACKS_PER_SEGMENT * lookback
        own_segment = period_number(time_col, period)
        last_segment = period_number(add_seconds(time_col, lookback), period)
        replicated = cls.cut_at(
            rows, keys, order_by, F.explode(F.sequence(own_segment, last_segment))
        )
        is_within_lookback = (
            seconds_between(f"previous.{time_col}", time_col) <= lookback
        )
        return (
            replicated.with_column(
                "previous",
                F.lag(F.struct(rows.drop(*keys).columns)).over(
                    replicated._inside_segment()
                ),
            )
            .with_column("previous", F.when(is_within_lookback, F.col("previous")))
            .where(F.col(_SEGMENT) == own_segment)
        )

    def rows(self) -> DataFrame:
        """Return the rows with any added columns, dropping the internal key and segment columns."""
        return self._rows.drop(_KEY, _SEGMENT)

    def with_column(self, name: str, expr: Column) -> "Sequences":
        """Add or replace a column that is not a key or sort column."""
        return replace(self, _rows=self._rows.withColumn(name, expr))

    def where(self, condition: Column) -> "Sequences":
        """Filter the rows. The remaining rows become adjacent in their sequence."""
        return replace(self, _rows=self._rows.where(condition))

    def stored(self) -> "Sequences":
        """Materialize the rows. Use this to break up long chains, since every step scans its input twice."""
        return replace(self, _rows=materialize(self._rows))

    def with_previous(self, *columns: str) -> "Sequences":
        """Add ``previous``: a struct of the preceding row's sort columns and ``columns``; null for the first row."""
        return self._with_neighbour("previous", columns, F.lag, F.max)

    def with_next(self, *columns: str) -> "Sequences":
        """Add ``next``: a struct of the following row's sort columns and ``columns``; null for the last row."""
        return self._with_neighbour("next", columns, F.lead, F.min)

    def with_running_sums(self, **exprs: Column) -> "Sequences":
        """Add a running sum column for each expression, up to and including the current row."""
        return self._with_running(
            exprs, F.sum, lambda local, carry: F.coalesce(local + carry, local, carry)
        )

    def with_running_maxima(self, **exprs: Column) -> "Sequences":
        """Add a running maximum column for each expression, up to and including the current row."""
        return self._with_running(exprs, F.max, F.greatest)

    def runs(
        self,
        run_col: str,
        begins: Column,
        alike: Sequence[str] = (),
        **measures: tuple[AggregateFunction, str | Column],
    ) -> DataFrame:
        """Aggregate each run of consecutive rows into its keys, a 1-based run number in ``run_col`` and the measures.

        ``begins`` marks the first row of every run. The columns in ``alike`` must be constant within a run.
        Runs are partially aggregated within each segment before anything is materialized or shuffled again.
        """
        local_run_number = F.sum(begins.cast("int")).over(self._rows_so_far())
        grouped = self._rows.withColumn(run_col, local_run_number).groupBy(
            _KEY, _SEGMENT, run_col, *alike
        )
        partials = materialize(
            grouped.agg(
                *(agg_fn(expr).alias(name) for name, (agg_fn, expr) in measures.items())
            )
        )
        run_counts = partials.groupBy(_KEY, _SEGMENT).agg(F.max(run_col).alias(run_col))
        offsets = run_counts.select(
            _KEY,
            _SEGMENT,
            F.sum(run_col).over(_preceding_segments_window()).alias("_carried"),
        )
        numbered = self._join(partials, offsets).withColumn(
            run_col, F.col(run_col) + F.coalesce("_carried", F.lit(0))
        )
        final_aggs = [
            agg_fn(name).alias(name) for name, (agg_fn, _) in measures.items()
        ]
        return (
            numbered.groupBy(_KEY, run_col, *alike)
            .agg(*final_aggs)
            .select(f"{_KEY}.*", run_col, *alike, *measures)
        )

    def _with_neighbour(
        self,
        name: str,
        columns: Sequence[str],
        offset_fn: Callable,
        boundary_fn: AggregateFunction,
    ) -> "Sequences":
        row = F.struct(*self._order, *columns)
        boundaries = self._rows.groupBy(_KEY, _SEGMENT).agg(
            boundary_fn(row).alias("_edge")
        )
        carryover = boundaries.select(
            _KEY, _SEGMENT, offset_fn("_edge").over(_segment_window()).alias("_carried")
        )
        joined = self._join(
            self._rows.withColumn(name, offset_fn(row).over(self._inside_segment())),
            carryover,
        )
        return replace(
            self,
            _rows=joined.withColumn(name, F.coalesce(name, "_carried")).drop(
                "_carried"
            ),
        )

    def _with_running(
        self, exprs: dict[str, Column], agg_fn: AggregateFunction, combine_fn: Callable
    ) -> "Sequences":
        preceding_segments = _preceding_segments_window()
        running_window = self._rows_so_far()
        totals = self._rows.groupBy(_KEY, _SEGMENT).agg(
            *(agg_fn(expr).alias(name) for name, expr in exprs.items())
        )
        preceding_totals = F.struct(
            *(agg_fn(name).over(preceding_segments).alias(name) for name in exprs)
        )
        has_preceding = F.row_number().over(_segment_window()) > 1
        carryover = totals.select(
            _KEY, _SEGMENT, F.when(has_preceding, preceding_totals).alias("_carried")
        )
        windowed = self._rows.withColumns(
            {name: agg_fn(expr).over(running_window) for name, expr in exprs.items()}
        )
        combined = {
            name: combine_fn(F.col(name), F.col("_carried")[name]) for name in exprs
        }
        return replace(
            self,
            _rows=self._join(windowed, carryover)
            .withColumns(combined)
            .drop("_carried"),
        )

    def _inside_segment(self) -> WindowSpec:
        return Window.partitionBy(_KEY, _SEGMENT).orderBy(*self._order)

    def _rows_so_far(self) -> WindowSpec:
        return self._inside_segment().rowsBetween(Window.unboundedPreceding, 0)

    @staticmethod
    def _join(windowed: DataFrame, carryover: DataFrame) -> DataFrame:
        """Join the segment summaries. Only they are shuffled, since ``windowed`` is already partitioned and sorted."""
        return windowed.join(
            carryover.where(F.col("_carried").isNotNull()), [_KEY, _SEGMENT], "left"
        )


def _key_struct(keys: Sequence[str]) -> Column:
    """Pack the keys into a null-safe join key: a struct that is never null and whose null fields compare equal."""
    return F.struct(*keys) if keys else F.lit(0)


def _segment_window() -> WindowSpec:
    return Window.partitionBy(_KEY).orderBy(_SEGMENT)


def _preceding_segments_window() -> WindowSpec:
    return _segment_window().rowsBetween(Window.unboundedPreceding, -1)
