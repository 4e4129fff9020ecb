"""Fleet reports from stored telemetry.

Many devices send the same factory-default id, so readings can be heavily skewed towards one truck id. These
reports never sort all of a truck's readings in a single task.
"""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cartage.functions.exact import mean, total
from cartage.functions.fleet import is_alert
from cartage.functions.utc import HOUR, period_number, seconds_between, utc_date
from cartage.operators.ranking import compute_exact_medians, with_rank_by_count
from cartage.operators.sequences import Sequences
from cartage.plans.silver import load_readings, silver_sales_clean
from cartage.runtime import materialize

# Readings more than this many seconds apart are not treated as continuous.
_MAX_GAP_SECONDS = 3600
_MAX_FILL_HOURS = 24


def sales_beside_fleet(sales: DataFrame, readings: DataFrame) -> DataFrame:
    """Full outer join daily sales and fleet metrics. Counts are 0 and sums are null where a side has no rows."""
    sales_by_day = sales.dropna(subset="fecha").groupBy("fecha")
    fleet_by_day = _with_date(readings).groupBy("fecha")
    daily_sales = sales_by_day.agg(
        F.count("*").alias("n_sales"), total("monto").alias("revenue")
    )
    daily_fleet = fleet_by_day.agg(
        F.count("*").alias("n_readings"),
        F.count_distinct("id_camion").alias("trucks"),
        F.count_if(is_alert()).alias("alerts"),
        total("toneladas").alias("tonnes"),
    )
    return daily_sales.join(daily_fleet, "fecha", "full").fillna(
        0, ["n_sales", "n_readings", "trucks", "alerts"]
    )


def daily_scorecards(readings: DataFrame) -> DataFrame:
    """Compute zone count, median speed, mean load, alert count and fleet-wide alert rank per truck and day."""
    keys = ["id_camion", "fecha"]
    required_cols = [*keys, "zona", "velocidad", "toneladas", is_alert().alias("alert")]
    dated_readings = materialize(_with_date(readings).select(required_cols))
    scorecards = dated_readings.groupBy(keys).agg(
        F.count("*").alias("n_readings"),
        F.count_distinct("zona").alias("n_zones"),
        mean("toneladas").alias("mean_tonnes"),
        F.count_if("alert").alias("alerts"),
    )
    ranked = with_rank_by_count(scorecards, ["fecha"], "alerts", "alert_rank")
    return ranked.join(
        compute_exact_medians(dated_readings, keys, "velocidad", "median_speed"),
        keys,
        "left",
    ).select(
        *keys,
        "n_readings",
        "n_zones",
        "median_speed",
        "mean_tonnes",
        "alerts",
        "alert_rank"
    )


def state_spells(readings: DataFrame) -> DataFrame:
    """Sessionize each truck's readings by state. A state change or a long gap starts a new session."""
    valid_readings = readings.dropna(subset=["fecha_hora", "estado"])
    state_counts = valid_readings.groupBy("id_camion", "fecha_hora", "estado").agg(
        F.count("*").alias("n_readings")
    )
    sessions = _build_daily_sequences(state_counts, "estado").runs(
        "spell_no",
        begins=~F.col("previous.estado").eqNullSafe(F.col("estado")),
        alike=["estado"],
        started=(F.min, "fecha_hora"),
        ended=(F.max, "fecha_hora"),
        n_readings=(F.sum, "n_readings"),
    )
    duration = seconds_between("started", "ended").alias("n_seconds")
    return sessions.select(
        "id_camion", "spell_no", "estado", "started", "ended", duration, "n_readings"
    )


def zone_flows(readings: DataFrame) -> DataFrame:
    """Compute transition counts, mean travel time and total departure load for each pair of zones.

    Readings in the same second are ordered by zone and load, so the maximum load in a zone is the departure load.
    """
    valid_readings = readings.dropna(subset=["fecha_hora", "zona"])
    zone_loads = valid_readings.groupBy("id_camion", "fecha_hora", "zona").agg(
        F.max("toneladas").alias("toneladas")
    )
    transitions = (
        _build_daily_sequences(zone_loads, "zona")
        .rows()
        .where(F.col("previous.zona") != F.col("zona"))
    )
    return transitions.groupBy(
        F.col("previous.zona").alias("from_zone"), F.col("zona").alias("to_zone")
    ).agg(
        F.count("*").alias("n_moves"),
        F.count_distinct("id_camion").alias("trucks"),
        F.avg(seconds_between("previous.fecha_hora", "fecha_hora")).alias(
            "mean_seconds"
        ),
        total("previous.toneladas").alias("tonnes"),
    )


def hourly_yard_capacity(readings: DataFrame) -> DataFrame:
    """Compute hourly mean yard capacity per zone, forward-filling gaps between readings for up to 24 hours."""
    valid_readings = readings.dropna(subset=["fecha_hora", "capacidad_patio"])
    hourly = valid_readings.groupBy(
        "zona", period_number("fecha_hora", HOUR).alias("hour")
    ).agg(F.count("*").alias("n_readings"), F.avg("capacidad_patio").alias("capacity"))
    gap_hours = (
        F.lead("hour").over(Window.partitionBy("zona").orderBy("hour"))
        - F.col("hour")
        - 1
    )
    fill_hours = F.least(F.coalesce(gap_hours, F.lit(0)), F.lit(_MAX_FILL_HOURS)).cast(
        "int"
    )
    series = hourly.withColumn("to_fill", fill_hours).withColumn(
        "hours_stale", F.explode(F.sequence(F.lit(0), "to_fill"))
    )
    return series.select(
        "zona",
        F.timestamp_seconds((F.col("hour") + F.col("hours_stale")) * HOUR).alias(
            "hour_start"
        ),
        F.when(F.col("hours_stale") == 0, F.col("n_readings"))
        .otherwise(0)
        .alias("n_readings"),
        "capacity",
        "hours_stale",
    )


def daily_sales_and_fleet(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join daily sales with daily fleet load and delay metrics."""
    return sales_beside_fleet(
        silver_sales_clean(spark, data_dir), load_readings(spark, data_dir)
    )


def truck_daily_scorecard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a daily scorecard per truck: zones, median speed, load, alerts and rank in the fleet."""
    return daily_scorecards(load_readings(spark, data_dir))


def truck_state_spells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessionize readings by truck state to measure how long delays and maintenance last."""
    return state_spells(load_readings(spark, data_dir))


def zone_transitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count transitions between zones and report their travel time and load."""
    return zone_flows(load_readings(spark, data_dir))


def yard_capacity_hourly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resample yard capacity to an hourly series per zone, forward-filling missing hours."""
    return hourly_yard_capacity(load_readings(spark, data_dir))


def _with_date(readings: DataFrame) -> DataFrame:
    return readings.dropna(subset="fecha_hora").withColumn(
        "fecha", utc_date("fecha_hora")
    )


def _build_daily_sequences(df: DataFrame, tiebreaker_col: str) -> Sequences:
    """Build per-truck sequences. One row per second and tiebreaker bounds each daily segment, even for shared ids."""
    return Sequences.of_steps(
        df, ["id_camion"], ["fecha_hora", tiebreaker_col], _MAX_GAP_SECONDS
    )
