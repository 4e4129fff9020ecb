"""Streaming aggregation of flows between zones, with corrections for arbitrarily late events.

A move links two consecutive events of a truck at most an hour apart, so an event affects only its own and adjacent
hours. Each micro-batch computes its trucks' moves in those hours with and without the new events and applies the
delta. The cost scales with the batch size and fleet size, not with the stream's history.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from cartage.functions import tallies
from cartage.functions.utc import (
    HOUR,
    hour_label,
    period_start,
    add_seconds,
    seconds_between,
)
from cartage.operators.frames import cached, union_all
from cartage.operators.sequences import Sequences
from cartage.plans import layout
from cartage.sources.lake import DEFAULT_PARTITION, Lake
from cartage.sources.payloads import decode_events
from cartage.streaming.running import read_archive_stream, start

_ZONE_PAIR_KEYS = ["from_zone", "to_zone"]


def start_zone_flows(
    records: DataFrame, lake: Lake, every: str | None = None
) -> StreamingQuery:
    """Start a query that maintains the move count, truck count, mean duration and tonnage per zone pair.

    Events are stored last so that retries are safe. If a batch fails before that, its events are still new on
    replay, while totals that were already committed skip the batch by its ID.
    """
    events = decode_events(records).select(
        "id_camion", "event_time", "zona", "toneladas"
    )
    stays_table = lake.table(layout.SILVER_ZONE_STAYS, hour_label("event_time")).create(
        events.schema
    )
    truck_flows_table = lake.table(layout.SILVER_TRUCK_FLOWS).create(
        _sum_deltas(_compute_move_deltas(stays_table.read([]), 1), "id_camion").schema
    )
    zone_flows_table = lake.table(layout.GOLD_ZONE_FLOWS).create(
        _aggregate_flows(truck_flows_table.read([])).schema
    )
    hour_start = period_start("event_time", HOUR)
    surrounding_hours = F.explode(
        F.array(
            add_seconds(hour_start, -HOUR), hour_start, add_seconds(hour_start, HOUR)
        )
    )

    def apply_deltas(batch_df: DataFrame, batch_id: int) -> None:
        with cached(_build_zone_stays(batch_df)) as new_stays:
            affected_hours = new_stays.select(
                "id_camion", surrounding_hours.alias("hour")
            ).distinct()
            candidate_stays = stays_table.read(
                stays_table.partitions_of(
                    affected_hours.withColumnRenamed("hour", "event_time")
                )
            )
            affected_stays = (
                candidate_stays.withColumn("hour", hour_start)
                .join(affected_hours, ["id_camion", "hour"], "left_semi")
                .drop("hour")
            )
            totals_and_deltas = union_all(
                [
                    truck_flows_table.read(),
                    _compute_move_deltas(affected_stays, -1),
                    _compute_move_deltas(affected_stays.unionByName(new_stays), 1),
                ]
            )
            truck_flows_table.replace_partitions(
                _sum_deltas(totals_and_deltas, "id_camion"),
                [DEFAULT_PARTITION],
                batch_id,
            )
            zone_flows_table.replace(_aggregate_flows(truck_flows_table.read()))
            stays_table.append(new_stays, batch_id)

    return start(
        events.dropna(subset=["id_camion", "zona"]),
        lake,
        layout.GOLD_ZONE_FLOWS,
        apply_deltas,
        every,
    )


def live_zone_transitions(
    spark: SparkSession, data_dir: str, lake_dir: str | None = None
) -> DataFrame:
    """Update the flows between zones from the topic archive, with late events correcting earlier moves."""
    lake = Lake(spark, lake_dir)
    start_zone_flows(read_archive_stream(spark, data_dir), lake).awaitTermination()
    return lake.table(layout.GOLD_ZONE_FLOWS).read()


def _build_zone_stays(events: DataFrame) -> DataFrame:
    """Return the maximum load per truck, event time and zone.

    Events in the same second are ordered by zone and load, so the heaviest load is the one that leaves the zone.
    """
    return events.groupBy("id_camion", "event_time", "zona").agg(
        F.max("toneladas").alias("toneladas")
    )


def _compute_move_deltas(events: DataFrame, sign: int) -> DataFrame:
    """Return deltas that add the moves in ``events`` to the totals (``sign=1``) or retract them (``sign=-1``)."""
    steps = Sequences.of_steps(
        _build_zone_stays(events), ["id_camion"], ["event_time", "zona"], HOUR
    ).rows()
    return steps.where(F.col("previous.zona") != F.col("zona")).select(
        F.col("previous.zona").alias("from_zone"),
        F.col("zona").alias("to_zone"),
        "id_camion",
        F.lit(sign).alias("n_moves"),
        (seconds_between("previous.event_time", "event_time") * sign).alias(
            "n_seconds"
        ),
        tallies.to_tally("previous.toneladas", sign).alias("load"),
    )


def _sum_deltas(deltas: DataFrame, *extra_keys: str) -> DataFrame:
    sum_columns = deltas.drop(*_ZONE_PAIR_KEYS, "id_camion", "load").columns
    grouped = deltas.groupBy(*_ZONE_PAIR_KEYS, *extra_keys)
    totals = grouped.agg(
        *(F.sum(name).alias(name) for name in sum_columns),
        tallies.merge_tallies("load").alias("load")
    )
    return totals.where(F.col("n_moves") > 0)


def _aggregate_flows(truck_flows: DataFrame) -> DataFrame:
    mean_seconds = (F.col("n_seconds") / F.col("n_moves")).alias("mean_seconds")
    totals = _sum_deltas(truck_flows.withColumn("trucks", F.lit(1)))
    return totals.select(
        *_ZONE_PAIR_KEYS,
        "n_moves",
        "trucks",
        mean_seconds,
        tallies.total("load").alias("tonnes")
    )
