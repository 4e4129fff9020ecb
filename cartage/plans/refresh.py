"""Incrementally refresh the sales marts from the silver sales.

Before modifying sales, writers record the affected customers, dates and products as pending keys. A refresh
recomputes only those keys and then clears them, so it can be rerun after an interruption. A mart without a
pending-key table gets a full refresh.
"""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cartage.functions.retail import is_valid_sale
from cartage.functions.utc import month_label
from cartage.operators.joins import lookup_join, null_safe_join
from cartage.plans import layout, merges
from cartage.plans.export import export_mart
from cartage.plans.gold import (
    CUSTOMER_MART,
    MARTS,
    MONTHLY_MART,
    Mart,
    build_customer_value,
    build_sales_marts,
)
from cartage.plans.silver import (
    sales_table,
    silver_customers_clean,
    silver_sales_clean,
    silver_sales_enriched,
    mark_as_initial_load,
)
from cartage.runtime import materialize, run_concurrently
from cartage.sources.deliveries import parse_customer_lines, parse_sales_lines
from cartage.sources.lake import Lake
from cartage.sources.tables import read_table


def refresh_mart(lake: Lake, mart: Mart) -> DataFrame:
    """Recompute the mart rows whose underlying sales have changed, and return the mart."""
    sales = sales_table(lake)
    customers = lake.table(layout.SILVER_CUSTOMERS).read()
    pending_table = lake.table(layout.PENDING_KEY_TABLES[mart.follows])
    key_columns = [mart.follows]
    is_monthly = mart is MONTHLY_MART
    mart_table = lake.table(
        mart.table,
        month_label(F.make_date("anio", "mes", F.lit(1))) if is_monthly else None,
        False,
    )

    def aggregate_sales(source_sales: DataFrame) -> DataFrame:
        return build_sales_marts(source_sales, customers)[mart]

    if not pending_table.exists():
        mart_table.replace(aggregate_sales(sales.read()))
    elif is_monthly:
        months = sales.partitions_of(pending_table.read())
        mart_table.replace_partitions(aggregate_sales(sales.read(months)), months)
    else:
        affected_keys = materialize(pending_table.read().distinct())
        recomputed = aggregate_sales(
            lookup_join(
                sales.read(), affected_keys, key_columns, "inner", nulls_match=True
            )
        )
        mart_table.replace(
            null_safe_join(
                mart_table.read(), affected_keys, key_columns, "left_anti"
            ).unionByName(recomputed)
        )
    pending_table.withdraw()
    pending_table.create(sales.read([]).select(key_columns).schema)
    return mart_table.read()


def publish_sales_marts(lake: Lake, export_dir: str) -> None:
    """Refresh the three sales marts and overwrite their extracts."""

    def publish(mart: Mart) -> None:
        refresh_mart(lake, mart)
        export_mart(lake, export_dir, mart)

    run_concurrently(
        lake.spark, *(partial(publish, mart) for mart in MARTS if mart.follows)
    )


def diff_customer_marts(old_mart: DataFrame, new_mart: DataFrame) -> DataFrame:
    """Return the inserts, updates and deletes between two versions of the customer mart, with the previous total."""
    tracked_values = F.struct("segmento", "ciudad", "total_compra", "cantidad_compras")
    before, after = F.col("before"), F.col("after")
    old_values = old_mart.select("id_cliente", tracked_values.alias("before"))
    joined = new_mart.withColumn("after", tracked_values).join(
        old_values, "id_cliente", "full"
    )
    change_kind = (
        F.when(before.isNull(), "insert")
        .when(after.isNull(), "delete")
        .when(before != after, "update")
    )
    return joined.where(change_kind.isNotNull()).select(
        "id_cliente",
        change_kind.alias("change_kind"),
        *new_mart.columns[1:],
        before["total_compra"].alias("old_total")
    )


def gold_monthly_incremental(
    spark: SparkSession, data_dir: str, lake_dir: str | None = None
) -> DataFrame:
    """Build the monthly mart from a data directory, refresh it from the deliveries, and flag the ``changed`` rows."""
    return _refresh_and_flag_changes(
        Lake(spark, lake_dir), data_dir, MONTHLY_MART, "ventas_csv"
    )


def gold_customer_incremental(
    spark: SparkSession, data_dir: str, lake_dir: str | None = None
) -> DataFrame:
    """Build the customer mart from a data directory, then recompute only the customers affected by the deliveries."""
    return _refresh_and_flag_changes(
        Lake(spark, lake_dir), data_dir, CUSTOMER_MART, "ventas_csv", "clientes_json"
    )


def gold_customer_changes(
    spark: SparkSession, data_dir: str, lake_dir: str | None = None
) -> DataFrame:
    """Store the customer mart changes caused by the deliveries, so that dashboards can load them incrementally."""
    required_columns = ["id_venta", "id_cliente", "monto"]
    sales_lines = parse_sales_lines(read_table(spark, data_dir, "ventas_csv"))
    sales, changes = run_concurrently(
        spark,
        lambda: materialize(
            silver_sales_clean(spark, data_dir).select(required_columns)
        ),
        lambda: materialize(
            merges.get_latest_sale_changes(sales_lines).select(required_columns)
        ),
    )
    customers = mark_as_initial_load(silver_customers_clean(spark, data_dir))
    customer_lines = parse_customer_lines(read_table(spark, data_dir, "clientes_json"))
    old_mart = build_customer_value(sales, customers)
    new_mart = build_customer_value(
        merges.apply_sale_changes(sales, changes).where(is_valid_sale()),
        merges.apply_customer_changes(customers, customer_lines),
    )
    return (
        Lake(spark, lake_dir)
        .table(layout.GOLD_CUSTOMER_CHANGES)
        .replace(diff_customer_marts(old_mart, new_mart))
    )


def _refresh_and_flag_changes(
    lake: Lake, data_dir: str, mart: Mart, *delivery_tables: str
) -> DataFrame:
    """Return the mart after merging the deliveries, with new and modified rows flagged as ``changed``.

    The comparison ignores ``ticket_promedio`` in the customer mart.
    """
    silver_sales_enriched(lake.spark, data_dir, lake.root)
    before = materialize(refresh_mart(lake, mart))
    before = before.drop("ticket_promedio") if mart is CUSTOMER_MART else before
    merges.merge_deliveries(
        lake, *(read_table(lake.spark, data_dir, name) for name in delivery_tables)
    )
    after = refresh_mart(lake, mart)
    return null_safe_join(
        after, before.withColumn("changed", F.lit(False)), before.columns, "left"
    ).fillna(True)
