"""Silver layer: typed, deduplicated rows ready for aggregation.

Deduplication runs before invalid rows are filtered out. If the retained version of a sale is invalid, the sale is
dropped rather than falling back to another version.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cartage import schemas
from cartage.functions.parsing import (
    empty_to_null,
    parse_date,
    parse_number,
    parse_utc_time,
    parse_whole_number,
)
from cartage.functions.retail import CUSTOMER_DEFAULTS, is_valid_sale
from cartage.functions.utc import month_label
from cartage.operators.dedup import keep_greatest
from cartage.operators.joins import (
    bloom_filter_non_matches,
    lookup_join,
    bloom_filter_matches,
)
from cartage.plans import layout
from cartage.runtime import materialize
from cartage.sources.lake import Lake, Table
from cartage.sources.tables import read_table


def typed_sale_columns(raw_sales: DataFrame) -> dict[str, Column]:
    """Return typed expressions for the eleven sale columns. Input ids may be numeric or, from a file, strings."""
    dtypes = dict(raw_sales.dtypes)

    def parse_id(name: str) -> Column:
        return (
            parse_whole_number(F.col(name), "bigint")
            if dtypes[name] == "string"
            else F.col(name)
        )

    return {
        "id_venta": parse_id("id_venta"),
        "id_cliente": parse_id("id_cliente"),
        "id_producto": parse_id("id_producto"),
        "cantidad": parse_whole_number(F.col("cantidad")),
        "precio_unitario": parse_number(F.col("precio_unitario")),
        "descuento": parse_number(F.col("descuento")),
        "fecha": parse_date(F.col("fecha")),
        "canal": empty_to_null(F.col("canal")),
        "tienda": empty_to_null(F.col("tienda")),
        "pais": empty_to_null(F.col("pais")),
        "monto": parse_number(F.col("monto")),
    }


def typed_reading_columns() -> dict[str, Column]:
    """Return typed expressions for the eight telemetry columns. Codes stay exactly as the device sent them."""
    return {
        "id_evento": parse_whole_number(F.col("id_evento"), "bigint"),
        "id_camion": F.col("id_camion"),
        "zona": F.col("zona"),
        "estado": F.col("estado"),
        "velocidad": parse_number(F.col("velocidad")),
        "toneladas": parse_number(F.col("toneladas")),
        "capacidad_patio": parse_whole_number(F.col("capacidad_patio")),
        "fecha_hora": parse_utc_time(F.col("fecha_hora")),
    }


def clean_sales(raw_sales: DataFrame) -> DataFrame:
    """Cast the sales, keep the greatest row per id, and drop those without a customer or a positive amount."""
    return keep_greatest(_cast_sales(raw_sales), ["id_venta"]).where(is_valid_sale())


def clean_stored_sales(raw_sales: DataFrame) -> DataFrame:
    """Like ``clean_sales``, for a table that is cheap to rescan. Avoids shuffling sales whose id is unique."""
    keyed = raw_sales.withColumn("_id", typed_sale_columns(raw_sales)["id_venta"])
    duplicate_ids = materialize(
        keyed.groupBy("_id").count().where("count > 1").select("_id")
    )
    unique_sales = _cast_sales(
        bloom_filter_non_matches(keyed, duplicate_ids, "_id")
    ).where(is_valid_sale())
    return unique_sales.unionByName(
        clean_sales(bloom_filter_matches(keyed, duplicate_ids, "_id"))
    )


def _cast_sales(raw_sales: DataFrame) -> DataFrame:
    return raw_sales.withColumns(typed_sale_columns(raw_sales)).select(
        schemas.SALES.names
    )


def clean_customers(raw_customers: DataFrame) -> DataFrame:
    """Deduplicate customers, keeping the greatest row per id, then fill in a missing segment or city."""
    return keep_greatest(
        raw_customers.select(schemas.CUSTOMERS.names), ["id_cliente"]
    ).fillna(CUSTOMER_DEFAULTS)


def with_customer_attributes(
    sales: DataFrame, customers: DataFrame, buyer_ids: DataFrame | None = None
) -> DataFrame:
    """Add customer attributes (null for unmatched customers) and year and month columns to clean sales.

    ``buyer_ids`` may be any DataFrame that has the sales' ``id_cliente`` values and is cheaper to scan.
    """
    joined = lookup_join(
        sales,
        customers.select(schemas.CUSTOMERS.names),
        ["id_cliente"],
        probe=buyer_ids,
    )
    return joined.withColumns({"anio": F.year("fecha"), "mes": F.month("fecha")})


def enrich_sales(raw_sales: DataFrame, customers: DataFrame) -> DataFrame:
    """Clean the raw sales and enrich them with attributes from the clean ``customers``."""
    return with_customer_attributes(
        clean_sales(raw_sales), customers, _cast_sales(raw_sales).select("id_cliente")
    )


def mark_as_initial_load(rows: DataFrame) -> DataFrame:
    """Add null arrival columns so that initial-load rows sort as older than any delivery."""
    return rows.withColumns(
        {
            "recibido_en": F.lit(None).cast("timestamp"),
            "id_linea": F.lit(None).cast("bigint"),
        }
    )


def sales_table(lake: Lake) -> Table:
    """Return the month-partitioned silver sales table that batch runs overwrite, merges update and reports read.

    Partitions are always written in full, so each task writes its own rows without a shuffle by month.
    """
    return lake.table(layout.SILVER_SALES, month_label(F.col("fecha")), gather=False)


def store_customers(lake: Lake, raw_customers: DataFrame) -> DataFrame:
    """Overwrite the silver customers from the raw customer master, and return them."""
    return lake.table(layout.SILVER_CUSTOMERS).replace(
        mark_as_initial_load(clean_customers(raw_customers))
    )


def store_sales(
    lake: Lake, raw_sales: DataFrame, raw_customers: DataFrame
) -> DataFrame:
    """Overwrite the silver customers and sales, reset the incremental merge and mart state, and return the sales."""
    for name in (layout.SILVER_APPLIED_LINES, *layout.PENDING_KEY_TABLES.values()):
        lake.table(name).withdraw()
    customers = store_customers(lake, raw_customers)
    buyer_ids = _cast_sales(raw_sales).select("id_cliente")
    return sales_table(lake).replace(
        with_customer_attributes(clean_stored_sales(raw_sales), customers, buyer_ids)
    )


def clean_telemetry(raw_readings: DataFrame) -> DataFrame:
    """Cast the readings, keep the greatest row per id, and drop those without a truck id.

    Deduplication uses the raw id string, so ``7`` and ``07`` are distinct readings.
    """
    keyed = raw_readings.select(
        *schemas.TELEMETRY.names, F.col("id_evento").alias("id_as_sent")
    )
    deduplicated = keep_greatest(
        keyed.withColumns(typed_reading_columns()), ["id_as_sent"]
    )
    return deduplicated.drop("id_as_sent").where(F.col("id_camion").isNotNull())


def silver_sales_clean(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cast and deduplicate the raw sales, and drop those without a customer or a positive amount."""
    return clean_sales(read_table(spark, data_dir, "ventas"))


def silver_customers_clean(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate the raw customer master, and fill in defaults for a missing segment or city."""
    return clean_customers(read_table(spark, data_dir, "clientes"))


def load_enriched_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the enriched sales from a data directory without writing them to the lake."""
    return enrich_sales(
        read_table(spark, data_dir, "ventas"), silver_customers_clean(spark, data_dir)
    )


def load_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the clean truck readings from a data directory without writing them to the lake."""
    return clean_telemetry(read_table(spark, data_dir, "gps_camiones"))


def silver_sales_enriched(
    spark: SparkSession, data_dir: str, lake_dir: str | None = None
) -> DataFrame:
    """Overwrite the silver sales table with clean sales enriched with customer attributes, year and month."""
    return store_sales(
        Lake(spark, lake_dir),
        *(read_table(spark, data_dir, name) for name in ("ventas", "clientes"))
    )


def silver_telemetry_clean(
    spark: SparkSession, data_dir: str, lake_dir: str | None = None
) -> DataFrame:
    """Overwrite the silver telemetry table with typed, deduplicated readings that have a truck id."""
    return (
        Lake(spark, lake_dir)
        .table(layout.SILVER_TELEMETRY)
        .replace(load_readings(spark, data_dir))
    )
