"""Generate synthetic sales, customers and truck reports at any scale, to load-test a lake.

Every value is derived from the seed and the row ID, so the same seed produces the same rows on any cluster.
"""

import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cartage.functions.draws import RandomColumns
from cartage.functions.fleet import ACTIVE, DELAYED, MAINTENANCE
from cartage.functions.retail import expected_amount
from cartage.runtime import get_parallelism

# Categorical values in the synthetic data and their relative frequencies.
CHANNEL_SHARES = {"POS": 0.40, "WEB": 0.42, "APP": 0.162, "MARKETPLACE": 0.018}
SEGMENT_SHARES = {"Premium": 0.25, "Regular": 0.45, "Nuevo": 0.255, "Mayorista": 0.045}
CITY_SHARES = {
    "Guatemala": 0.35,
    "Quetzaltenango": 0.3575,
    "Huehuetenango": 0.219375,
    "Escuintla": 0.0658125,
    "Petén": 0.0073125,
}
STATE_SHARES = {ACTIVE: 0.6, DELAYED: 0.2, MAINTENANCE: 0.2}
ZONES = ["NORTE", "SUR", "CENTRO", "OCCIDENTE", "ORIENTE"]
COUNTRY = "Guatemala"

_ROWS_PER_TASK = 5_000_000


def generate_sales(
    spark: SparkSession, num_rows: int, seed: int, run_date: datetime.date
) -> DataFrame:
    """Generate sales of 500 products to 10,000 customers in 25 stores, over the year ending on ``run_date``."""
    rng = RandomColumns("id_venta", seed)
    sales = _generate_ids(spark, num_rows, "id_venta").withColumns(
        {
            "id_cliente": rng.integer("customer", 1, 10_000).cast("bigint"),
            "id_producto": rng.integer("product", 1, 500).cast("bigint"),
            "cantidad": rng.integer("quantity", 1, 5),
            "precio_unitario": rng.hundredths("price", 10, 500),
            "descuento": rng.hundredths("discount", 0, 0.20),
            "fecha": F.date_sub(F.lit(run_date), rng.integer("days_ago", 0, 364)),
            "canal": rng.weighted_choice("channel", CHANNEL_SHARES),
            "tienda": rng.choice(
                "store", [f"Tienda-{number}" for number in range(1, 26)]
            ),
            "pais": F.lit(COUNTRY),
        }
    )
    return sales.withColumn("monto", expected_amount().cast("double"))


def generate_customers(spark: SparkSession, num_rows: int, seed: int) -> DataFrame:
    """Generate customers with a tenure of up to six years."""
    rng = RandomColumns("id_cliente", seed)
    return _generate_ids(spark, num_rows, "id_cliente").withColumns(
        {
            "segmento": rng.weighted_choice("segment", SEGMENT_SHARES),
            "ciudad": rng.weighted_choice("city", CITY_SHARES),
            "antiguedad_meses": rng.integer("tenure", 1, 72),
        }
    )


def generate_telemetry(
    spark: SparkSession, num_rows: int, seed: int, run_time: datetime.datetime
) -> DataFrame:
    """Generate readings for 100 trucks over the 24 hours before ``run_time``. A naive datetime is treated as UTC."""
    rng = RandomColumns("id_evento", seed)
    reading_time = _seconds_before(run_time, 60 * rng.integer("minutes_ago", 1, 1440))
    return _generate_ids(spark, num_rows, "id_evento").withColumns(
        {**_truck_report_columns(rng), "fecha_hora": reading_time}
    )


def generate_live_events(
    spark: SparkSession,
    num_rows: int,
    seed: int,
    run_time: datetime.datetime,
    lookback_seconds: int = 60,
) -> DataFrame:
    """Generate ready-to-publish events with GPS coordinates, over the ``lookback_seconds`` up to ``run_time``."""
    rng = RandomColumns("id_evento", seed)
    live_columns = {
        "lat": rng.integer("lat", 14_000_000, 16_000_000) / 1_000_000,
        "lon": rng.integer("lon", -91_800_000, -89_000_000) / 1_000_000,
        "event_time": _seconds_before(
            run_time, rng.integer("seconds_ago", 0, lookback_seconds - 1)
        ),
    }
    return (
        _generate_ids(spark, num_rows, "id_evento")
        .withColumns(_truck_report_columns(rng) | live_columns)
        .drop("id_evento")
    )


def _truck_report_columns(rng: RandomColumns) -> dict[str, Column]:
    return {
        "id_camion": F.concat(
            F.lit("CAM-"), F.lpad(rng.integer("truck", 1, 100).cast("string"), 3, "0")
        ),
        "zona": rng.choice("zone", ZONES),
        "estado": rng.weighted_choice("state", STATE_SHARES),
        "velocidad": rng.hundredths("speed", 5, 90),
        "toneladas": rng.hundredths("load", 1, 25),
        "capacidad_patio": rng.integer("yard", 40, 100),
    }


def _generate_ids(spark: SparkSession, num_rows: int, id_column: str) -> DataFrame:
    num_partitions = max(get_parallelism(spark), num_rows // _ROWS_PER_TASK)
    return spark.range(1, num_rows + 1, numPartitions=num_partitions).toDF(id_column)


def _seconds_before(reference_time: datetime.datetime, seconds: Column) -> Column:
    aware_time = (
        reference_time
        if reference_time.tzinfo
        else reference_time.replace(tzinfo=datetime.UTC)
    )
    return F.timestamp_seconds(int(aware_time.timestamp()) - seconds)
