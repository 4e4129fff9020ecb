"""GPS track and trip analytics based on live truck position events."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cartage.functions.fleet import SLOW_KMH, MAX_SPEED_KMH
from cartage.functions.geo import great_circle_km, is_valid_position
from cartage.functions.utc import HOUR, MINUTE, period_number, seconds_between
from cartage.operators.dedup import keep_least
from cartage.operators.sequences import Sequences
from cartage.sources.payloads import load_events

# A gap between GPS fixes longer than this ends a trip.
MAX_GAP_SECONDS = 300

_FIX_COLUMNS = ["id_camion", "event_time", "lat", "lon"]


def filter_valid_positions(events: DataFrame) -> DataFrame:
    """Return the events with valid coordinates."""
    return events.where(is_valid_position(F.col("lat"), F.col("lon")))


def track_legs(events: DataFrame) -> DataFrame:
    """Return each GPS fix with ``n_seconds`` and ``km`` since the previous fix (no gap limit) and a ``jump`` flag."""
    sequences = Sequences.cut_at(
        extract_gps_fixes(events),
        ["id_camion"],
        ["event_time"],
        period_number("event_time", HOUR),
    )
    return (
        _with_leg_metrics(sequences.with_previous("lat", "lon"))
        .rows()
        .select(*_FIX_COLUMNS, "n_seconds", "km", "jump")
    )


def build_continuous_legs(events: DataFrame) -> Sequences:
    """Build legs like ``track_legs``, plus the ``previous`` fix. It and the leg metrics are null after a long gap."""
    return _with_leg_metrics(
        Sequences.of_steps(
            extract_gps_fixes(events), ["id_camion"], ["event_time"], MAX_GAP_SECONDS
        )
    )


def trips(events: DataFrame) -> DataFrame:
    """Sessionize tracks into trips at long gaps. Distance excludes GPS jumps and movement between trips."""
    trips_df = build_continuous_legs(events).runs(
        "trip_no",
        begins=F.col("previous").isNull(),
        started=(F.min, "event_time"),
        ended=(F.max, "event_time"),
        n_fixes=(F.sum, F.lit(1)),
        km=(F.sum, F.coalesce(F.when(~F.col("jump"), F.col("km")), F.lit(0.0))),
        n_jumps=(F.sum, F.col("jump").cast("int")),
    )
    minutes = (seconds_between("started", "ended") / MINUTE).alias("trip_minutes")
    return trips_df.select(
        "id_camion", "trip_no", "started", "ended", minutes, "n_fixes", "km", "n_jumps"
    )


def crawls(events: DataFrame, min_seconds: int = 2 * MINUTE) -> DataFrame:
    """Return the intervals of at least ``min_seconds`` in which a truck was stopped or moving slowly.

    Speed is derived from GPS fixes, not the device's reported speed. ``lat`` and ``lon`` are the starting position.
    """
    is_slow = F.coalesce(
        F.col("km") * HOUR < F.col("n_seconds") * SLOW_KMH, F.lit(False)
    )
    intervals_df = build_continuous_legs(events).runs(
        "stretch_no",
        begins=~is_slow,
        first=(F.min, F.struct(F.col("event_time").alias("started"), "lat", "lon")),
        ended=(F.max, "event_time"),
        km=(F.sum, F.when(is_slow, F.col("km"))),
    )
    duration = seconds_between("first.started", "ended")
    long_intervals_df = intervals_df.where(duration >= min_seconds)
    return long_intervals_df.select(
        "id_camion", "first.*", "ended", duration.alias("n_seconds"), "km"
    )


def ids_in_many_places(
    events: DataFrame, min_legs: int = 20, min_jump_ratio: float = 0.25
) -> DataFrame:
    """Return the truck IDs whose GPS jump ratio indicates that multiple devices share the ID."""
    legs_df = build_continuous_legs(events).rows().where(F.col("previous").isNotNull())
    jump_stats_df = legs_df.groupBy("id_camion").agg(
        F.count("*").alias("n_legs"),
        F.count_if("jump").alias("n_jumps"),
        (F.count_if("jump") / F.count("*")).alias("jump_share"),
    )
    return jump_stats_df.where(
        (F.col("n_legs") >= min_legs) & (F.col("jump_share") >= min_jump_ratio)
    )


def truck_track_legs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the time and distance between each truck's consecutive GPS fixes and flag impossible speeds."""
    return track_legs(load_events(spark, data_dir))


def truck_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each truck's trips with duration and distance, since most devices never report a travel time."""
    return trips(load_events(spark, data_dir))


def truck_crawls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find where and for how long each truck was stopped or moving slowly, regardless of its reported state."""
    return crawls(load_events(spark, data_dir))


def shared_truck_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find truck IDs shared by multiple devices, whose metrics must not be attributed to a single truck."""
    return ids_in_many_places(load_events(spark, data_dir))


def extract_gps_fixes(events: DataFrame, *extra_columns: str) -> DataFrame:
    """Deduplicate valid positions per truck and second by lowest topic partition and offset, keeping ``extra_columns``.

    This caps a track at 3600 rows per hour, even when many devices share an ID.
    """
    positions_df = (
        filter_valid_positions(events)
        .dropna(subset="id_camion")
        .select(*_FIX_COLUMNS, *extra_columns, "particion", "posicion")
    )
    return keep_least(
        positions_df, ["id_camion", "event_time"], ["particion", "posicion"]
    ).select(*_FIX_COLUMNS, *extra_columns)


def _with_leg_metrics(fixes: Sequences) -> Sequences:
    return (
        fixes.with_column(
            "n_seconds", seconds_between("previous.event_time", "event_time")
        )
        .with_column(
            "km",
            great_circle_km(
                F.col("previous.lat"), F.col("previous.lon"), F.col("lat"), F.col("lon")
            ),
        )
        .with_column(
            "jump",
            F.coalesce(
                F.col("km") * HOUR > F.col("n_seconds") * MAX_SPEED_KMH, F.lit(False)
            ),
        )
    )
