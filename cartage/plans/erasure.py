"""The erasure job: delete customers from every lake table and from the extracts.

Every step is idempotent, so an interrupted job can simply be rerun. Raw sources and deliveries are not owned by the
lake and are left unchanged; a later batch run or merge reingests any customer data they still contain.
"""

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cartage.functions.parsing import parse_whole_number
from cartage.operators.joins import lookup_join, bloom_filter_matches, sparse_left_join
from cartage.plans import layout
from cartage.plans.merges import record_pending_changes
from cartage.plans.refresh import publish_sales_marts
from cartage.plans.silver import sales_table
from cartage.runtime import materialize, run_concurrently
from cartage.sources.lake import Lake, Table
from cartage.sources.storage import Storage

_ALREADY_ERASED = {
    layout.SILVER_SALES,
    layout.GOLD_CUSTOMERS,
    *layout.PENDING_KEY_TABLES.values(),
}


def erase_customers(ids: DataFrame, lake: Lake, export_dir: str) -> list[str]:
    """Delete all rows whose ``id_cliente`` is in ``ids``, which may be of any size.

    Superseded files still contain those rows. They are purged only if the current run wrote them, since the library
    never deletes files from earlier runs. Returns the remaining directories; delete them to complete the erasure.
    """
    erased_ids = materialize(
        ids.select(
            F.col("id_cliente").cast("bigint").alias("_id"),
            F.lit(True).alias("_erased"),
        ).distinct()
    )
    sales = sales_table(lake)
    affected_months = record_pending_changes(
        lake,
        bloom_filter_matches(
            _with_typed_customer_id(sales.read()), erased_ids, "_id"
        ).join(erased_ids, "_id"),
    )

    def erase_from_sales() -> None:
        sales.replace_partitions(
            _drop_erased_customers(sales.read(affected_months), erased_ids),
            affected_months,
        )
        publish_sales_marts(lake, export_dir)

    def erase_from_table(table: Table) -> None:
        table.replace(_drop_erased_customers(table.read(), erased_ids))

    # No mart reads from bronze, so its tables can be rewritten while the marts are refreshed.
    bronze_tables = _find_tables_with_customer_id(lake, "bronze")
    run_concurrently(
        lake.spark,
        erase_from_sales,
        *(partial(erase_from_table, table) for table in bronze_tables.values()),
    )

    model_dirs = (
        f"models/{name}" for name in Storage(lake.spark).names(f"{lake.root}/models")
    )
    pii_tables = _find_tables_with_customer_id(lake, *layout.LAYERS, *model_dirs)
    for name in pii_tables.keys() - bronze_tables.keys() - _ALREADY_ERASED:
        erase_from_table(pii_tables[name])
    facts = lake.table(layout.GOLD_SALES_FACTS)
    if facts.exists():
        remaining_keys = (
            lake.table(layout.GOLD_CUSTOMER_DIMENSION).read().select("customer_key")
        )
        facts.replace(
            lookup_join(facts.read(), remaining_keys, ["customer_key"], "inner").select(
                facts.read([]).columns
            )
        )
    return [path for table in [*pii_tables.values(), facts] for path in table.purge()]


def _find_tables_with_customer_id(lake: Lake, *layers: str) -> dict[str, Table]:
    return {
        name: table
        for name, table in lake.tables_in(*layers).items()
        if "id_cliente" in table.read([]).columns
    }


def _with_typed_customer_id(rows: DataFrame) -> DataFrame:
    """Add the numeric customer id as ``_id``. In bronze and quarantine tables the id may still be a string."""
    is_string = dict(rows.dtypes)["id_cliente"] == "string"
    return rows.withColumn(
        "_id",
        (
            parse_whole_number(F.col("id_cliente"), "bigint")
            if is_string
            else F.col("id_cliente")
        ),
    )


def _drop_erased_customers(rows: DataFrame, erased_ids: DataFrame) -> DataFrame:
    return (
        sparse_left_join(_with_typed_customer_id(rows), erased_ids, "_id")
        .where(F.col("_erased").isNull())
        .drop("_id", "_erased")
    )
