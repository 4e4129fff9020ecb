"""Incremental, gap-based sessionization of truck events that handles arbitrarily late data.

A session window would hold every session in state and process all of a truck's events in one task. Instead, sessions
are stored split at hour boundaries. Each batch rewrites only the affected hours, and readers merge across hours.
"""

from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from cartage.functions.utc import HOUR, hour_label, period_number, seconds_between
from cartage.operators.frames import cached
from cartage.operators.sequences import AggregateFunction
from cartage.sources.lake import Lake
from cartage.streaming.running import start


@dataclass(frozen=True)
class Sessionizer:
    """Merges a truck's sessions when they are at most ``gap`` seconds apart.

    Rows contain ``id_camion``, ``started``, ``ended`` and the measure columns. ``gap`` must divide an hour evenly.
    """

    gap: int
    measures: Mapping[str, AggregateFunction]

    def hourly_pieces(self, sessions: DataFrame) -> DataFrame:
        """Merge sessions within each hour.

        Sessions that start in the same ``gap``-sized time bucket always merge. Pre-aggregating by bucket
        leaves only a few dozen rows to sort per truck and hour, regardless of event volume.
        """
        pre_aggregated = self._merged(
            sessions.withColumn("slot", period_number("started", self.gap)), "slot"
        )
        return self._chained(
            pre_aggregated.withColumn("hour", period_number("started", HOUR)), "hour"
        )

    def whole(self, hourly_sessions: DataFrame) -> DataFrame:
        """Merge hourly sessions across hour boundaries."""
        return self._chained(hourly_sessions)

    def _chained(self, sessions: DataFrame, *partition_cols: str) -> DataFrame:
        window_spec = Window.partitionBy("id_camion", *partition_cols).orderBy(
            "started"
        )
        max_previous_end = F.max("ended").over(
            window_spec.rowsBetween(Window.unboundedPreceding, -1)
        )
        new_session_flag = F.when(
            seconds_between(max_previous_end, "started") <= self.gap, 0
        ).otherwise(1)
        numbered_sessions = sessions.withColumn("begins", new_session_flag).withColumn(
            "chain_no", F.sum("begins").over(window_spec)
        )
        return self._merged(numbered_sessions, *partition_cols, "chain_no")

    def _merged(self, sessions: DataFrame, *group_cols: str) -> DataFrame:
        aggregations = {"started": F.min, "ended": F.max, **self.measures}
        merged = sessions.groupBy("id_camion", *group_cols).agg(
            *(agg_fn(name).alias(name) for name, agg_fn in aggregations.items())
        )
        return merged.drop(*group_cols)


def start_hourly_sessions(
    event_sessions: DataFrame,
    sessionizer: Sessionizer,
    lake: Lake,
    table_name: str,
    every: str | None,
) -> StreamingQuery:
    """Start a query that merges a stream of single-event sessions into the hourly sessions in ``table_name``."""
    table = lake.table(table_name, hour_label("started")).create(event_sessions.schema)

    def merge_batch(batch: DataFrame, batch_id: int) -> None:
        with cached(batch):
            affected_hours = table.partitions_of(batch)
            table.replace_partitions(
                sessionizer.hourly_pieces(
                    batch.unionByName(table.read(affected_hours))
                ),
                affected_hours,
                batch_id,
            )

    return start(event_sessions, lake, table_name, merge_batch, every)
