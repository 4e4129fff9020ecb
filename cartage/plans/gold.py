"""The gold layer: the four marts that dashboards read.

Marts are stored unsorted. Sort order only matters for presentation, so it is applied to extracts and previews.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cartage.functions.exact import rounded_mean, rounded_total
from cartage.operators.ranking import top_n
from cartage.plans import layout
from cartage.plans.silver import (
    load_readings,
    silver_customers_clean,
    silver_sales_clean,
)
from cartage.sources.lake import Lake


@dataclass(frozen=True)
class Mart:
    """A data mart definition: its table, key columns and main measure."""

    table: str
    keys: tuple[str, ...]
    amount: str
    largest_first: bool = False
    # The sales column that determines which mart rows are affected by a changed sale.
    follows: str | None = None

    @property
    def extract_name(self) -> str:
        return self.table.replace("/", "_")

    def order(self) -> list[Column]:
        """Return the mart's display sort order. Including the keys makes it deterministic."""
        key_cols = [F.col(key) for key in self.keys]
        return [F.desc(self.amount), *key_cols] if self.largest_first else key_cols

    def replace(self, lake: Lake, rows: DataFrame) -> DataFrame:
        """Overwrite the mart. The next refresh is a full recompute, as ``rows`` need not come from the silver tables."""
        if self.follows:
            lake.table(layout.PENDING_KEY_TABLES[self.follows]).withdraw()
        return lake.table(self.table).replace(rows)


CUSTOMER_MART = Mart(
    layout.GOLD_CUSTOMERS,
    ("id_cliente",),
    "total_compra",
    largest_first=True,
    follows="id_cliente",
)
MONTHLY_MART = Mart(
    layout.GOLD_MONTHLY_SALES,
    ("anio", "mes", "canal"),
    "ventas_totales",
    follows="fecha",
)
PRODUCT_MART = Mart(
    layout.GOLD_PRODUCTS,
    ("id_producto",),
    "ventas_totales",
    largest_first=True,
    follows="id_producto",
)
FLEET_MART = Mart(layout.GOLD_FLEET, ("zona", "estado"), "toneladas_transportadas")
MARTS = (CUSTOMER_MART, MONTHLY_MART, PRODUCT_MART, FLEET_MART)


def build_customer_value(sales: DataFrame, customers: DataFrame) -> DataFrame:
    """Compute total spend, purchase count and mean ticket per customer, with segment and city where available.

    Aggregating before joining the customer master reduces the walk-in account to one row, which avoids join skew.
    """
    spend = sales.groupBy("id_cliente").agg(
        rounded_total("monto").alias("total_compra"),
        F.count("*").alias("cantidad_compras"),
        rounded_mean("monto").alias("ticket_promedio"),
    )
    return spend.join(customers, "id_cliente", "left").select(
        "id_cliente", "segmento", "ciudad", *spend.columns[1:]
    )


def build_monthly_channel_sales(sales: DataFrame) -> DataFrame:
    """Compute revenue, transactions and mean ticket by month and channel. Undated sales get a null year and month."""
    return sales.groupBy(
        F.year("fecha").alias("anio"), F.month("fecha").alias("mes"), "canal"
    ).agg(
        rounded_total("monto").alias("ventas_totales"),
        F.count("*").alias("transacciones"),
        rounded_mean("monto").alias("ticket_promedio"),
    )


def build_product_sales(sales: DataFrame) -> DataFrame:
    """Compute revenue and units sold for each product with sales."""
    return sales.groupBy("id_producto").agg(
        rounded_total("monto").alias("ventas_totales"),
        F.sum("cantidad").alias("unidades_vendidas"),
    )


def build_fleet_summary(readings: DataFrame) -> DataFrame:
    """Compute distinct trucks, tonnes, mean speed and mean yard capacity by zone and state."""
    return readings.groupBy(*FLEET_MART.keys).agg(
        F.count_distinct("id_camion").alias("camiones"),
        rounded_total("toneladas").alias("toneladas_transportadas"),
        rounded_mean("velocidad").alias("velocidad_promedio"),
        rounded_mean("capacidad_patio").alias("capacidad_patio_promedio"),
    )


def build_sales_marts(sales: DataFrame, customers: DataFrame) -> dict[Mart, DataFrame]:
    """Build the customer, monthly and product marts from cleaned sales."""
    return {
        CUSTOMER_MART: build_customer_value(sales, customers),
        MONTHLY_MART: build_monthly_channel_sales(sales),
        PRODUCT_MART: build_product_sales(sales),
    }


def load_customer_value(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the customer mart from ``data_dir`` without writing it."""
    return build_customer_value(
        silver_sales_clean(spark, data_dir), silver_customers_clean(spark, data_dir)
    )


def gold_customer_value(
    spark: SparkSession, data_dir: str, lake_dir: str | None = None
) -> DataFrame:
    """Overwrite the customer mart: total spend, purchase count and mean ticket per customer."""
    return CUSTOMER_MART.replace(
        Lake(spark, lake_dir), load_customer_value(spark, data_dir)
    )


def gold_monthly_channel_sales(
    spark: SparkSession, data_dir: str, lake_dir: str | None = None
) -> DataFrame:
    """Overwrite the monthly mart: revenue, transactions and mean ticket by month and channel."""
    monthly_sales = build_monthly_channel_sales(silver_sales_clean(spark, data_dir))
    return MONTHLY_MART.replace(Lake(spark, lake_dir), monthly_sales)


def gold_product_sales(
    spark: SparkSession, data_dir: str, lake_dir: str | None = None
) -> DataFrame:
    """Overwrite the product mart: revenue and units sold per product."""
    return PRODUCT_MART.replace(
        Lake(spark, lake_dir), build_product_sales(silver_sales_clean(spark, data_dir))
    )


def gold_fleet_summary(
    spark: SparkSession, data_dir: str, lake_dir: str | None = None
) -> DataFrame:
    """Overwrite the fleet mart: trucks, tonnes, mean speed and mean yard capacity by zone and state."""
    return FLEET_MART.replace(
        Lake(spark, lake_dir), build_fleet_summary(load_readings(spark, data_dir))
    )


def top_customers(spark: SparkSession, data_dir: str, size: int = 10) -> DataFrame:
    """Return the top ``size`` customers by total spend, breaking ties by lowest id."""
    return top_n(load_customer_value(spark, data_dir), CUSTOMER_MART.order(), size)
