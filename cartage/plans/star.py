"""Sales star schema that lets dashboards filter by customer, product, store, channel and date.

Surrogate keys never change. Each load assigns keys only to new dimension members, in natural key order, so the keys
are reproducible. Dimensions are written before the facts, and an interrupted load can be rerun safely.

Joins between dimension-sized tables use sort-merge. Both sides are similar in size, so broadcasting one through the
driver would save little.
"""

from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cartage.operators.joins import lookup_join, null_safe_join
from cartage.operators.ranking import with_row_number
from cartage.plans import layout
from cartage.plans.merges import read_current_customers, merge_deliveries
from cartage.plans.silver import sales_table, silver_sales_enriched
from cartage.runtime import materialize, run_concurrently
from cartage.sources.lake import Lake, Table
from cartage.sources.tables import read_table

# Maps each surrogate key in the fact table to its dimension table and natural key columns.
DIMENSIONS = {
    "customer_key": (layout.GOLD_CUSTOMER_DIMENSION, ["id_cliente"]),
    "product_key": (layout.GOLD_PRODUCT_DIMENSION, ["id_producto"]),
    "store_key": (layout.GOLD_STORE_DIMENSION, ["pais", "tienda"]),
    "channel_key": (layout.GOLD_CHANNEL_DIMENSION, ["canal"]),
}


def load_star_schema(lake: Lake, sales: DataFrame, customers: DataFrame) -> DataFrame:
    """Update the dimensions from all clean sales and customers, then overwrite and return the fact table.

    Both inputs are scanned several times. Null is a regular dimension member, and a null date gets date key 0.
    """

    def load_dimension(surrogate_key: str) -> DataFrame:
        table_name, natural_key = DIMENSIONS[surrogate_key]
        if table_name != layout.GOLD_CUSTOMER_DIMENSION:
            return lake.table(table_name).replace(
                _assign_surrogate_keys(
                    sales.select(natural_key), lake.table(table_name), surrogate_key
                )
            )
        members = _assign_surrogate_keys(
            sales.select(natural_key).union(customers.select(natural_key)),
            lake.table(table_name),
            surrogate_key,
        )
        attributes = customers.select(*natural_key, "segmento", "ciudad").hint("merge")
        return lake.table(table_name).replace(
            null_safe_join(members, attributes, natural_key, "left")
        )

    def load_date_dimension() -> None:
        date_columns = [
            _date_key(),
            "fecha",
            F.year("fecha").alias("anio"),
            F.month("fecha").alias("mes"),
        ]
        dates = sales.select("fecha").distinct().select(date_columns)
        lake.table(layout.GOLD_DATE_DIMENSION).create(dates.schema).upsert(
            dates, ["date_key"]
        )

    *dimensions, _ = run_concurrently(
        lake.spark,
        *(partial(load_dimension, key) for key in DIMENSIONS),
        load_date_dimension,
    )
    facts = sales.select(
        "id_venta",
        "fecha",
        "cantidad",
        "monto",
        *(name for _, key_columns in DIMENSIONS.values() for name in key_columns),
    )
    for (surrogate_key, (_, natural_key)), members in zip(
        DIMENSIONS.items(), dimensions, strict=True
    ):
        facts = lookup_join(
            facts,
            members.select(surrogate_key, *natural_key),
            natural_key,
            "inner",
            nulls_match=True,
            probe=sales,
        )
    return lake.table(layout.GOLD_SALES_FACTS).replace(
        facts.select("id_venta", *DIMENSIONS, _date_key(), "cantidad", "monto")
    )


def sales_star_schema(
    spark: SparkSession, data_dir: str, lake_dir: str | None = None
) -> DataFrame:
    """Load the sales fact table and its dimensions, reload them after merging the deliveries, and return the facts."""
    lake = Lake(spark, lake_dir)
    load_star_schema(
        lake,
        silver_sales_enriched(spark, data_dir, lake.root),
        read_current_customers(lake),
    )
    merge_deliveries(
        lake,
        read_table(spark, data_dir, "ventas_csv"),
        read_table(spark, data_dir, "clientes_json"),
    )
    return load_star_schema(
        lake, sales_table(lake).read(), read_current_customers(lake)
    )


def _assign_surrogate_keys(
    members: DataFrame, dimension: Table, surrogate_key: str
) -> DataFrame:
    """Return the existing members with their keys, plus new members with sequential keys above the current maximum."""
    empty_dimension = members.select(
        F.lit(0).cast("bigint").alias(surrogate_key), "*"
    ).limit(0)
    existing = (
        dimension.read().select(empty_dimension.columns)
        if dimension.exists()
        else empty_dimension
    )
    new_members = materialize(
        null_safe_join(
            materialize(members.distinct()),
            existing.hint("merge"),
            members.columns,
            "anti",
        )
    )
    numbered = with_row_number(new_members, [], members.columns, surrogate_key)
    (max_key,) = existing.agg(F.zeroifnull(F.max(surrogate_key))).first()
    return existing.unionByName(
        numbered.withColumn(surrogate_key, F.col(surrogate_key) + max_key)
    )


def _date_key() -> Column:
    return F.zeroifnull(
        F.year("fecha") * 10_000 + F.month("fecha") * 100 + F.day("fecha")
    ).alias("date_key")
