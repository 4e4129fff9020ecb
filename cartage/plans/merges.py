"""Merge incremental deliveries into the stored silver tables.

The lake tracks the line that last changed each sale and customer, and only a newer line replaces it. Merges are
therefore idempotent and independent of delivery order and batching, and an interrupted merge can be rerun safely.
"""

from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from cartage import schemas
from cartage.functions.retail import CUSTOMER_DEFAULTS, is_valid_sale
from cartage.operators.dedup import keep_greatest
from cartage.operators.frames import empty_frame, union_all
from cartage.operators.joins import lookup_join, anti_join_large_table
from cartage.plans import layout
from cartage.plans.silver import (
    load_readings,
    sales_table,
    silver_sales_enriched,
    store_customers,
    typed_reading_columns,
    typed_sale_columns,
    with_customer_attributes,
)
from cartage.runtime import materialize, run_concurrently
from cartage.sources.deliveries import (
    parse_customer_lines,
    parse_sales_lines,
    parse_telemetry_documents,
    explode_readings,
)
from cartage.sources.lake import Lake, Table
from cartage.sources.tables import read_table

# Ordering columns for delivered lines. Initial-load rows have nulls here, which sort as oldest.
ARRIVAL_COLUMNS = ["recibido_en", "id_linea"]

_ARRIVAL_FIELDS = [schemas.SALES_LINES[name] for name in ARRIVAL_COLUMNS]
_CUSTOMER_ATTRIBUTES = schemas.CUSTOMERS.names[1:]


def sales_line_reject_reason(parsed_lines: DataFrame) -> Column:
    """Return the reason a delivered sales line is rejected, or null if it can be merged."""
    is_missing_id = typed_sale_columns(parsed_lines)["id_venta"].isNull()
    return F.when(F.col("malformed"), "malformed").when(is_missing_id, "no_id")


def get_latest_sale_changes(parsed_lines: DataFrame) -> DataFrame:
    """Return the latest accepted line per sale, with typed columns. A line that is not a valid sale is a cancellation."""
    accepted = parsed_lines.where(sales_line_reject_reason(parsed_lines).isNull())
    changes = accepted.withColumns(typed_sale_columns(accepted)).select(
        *schemas.SALES.names, *ARRIVAL_COLUMNS
    )
    return keep_greatest(changes, ["id_venta"], ARRIVAL_COLUMNS)


def filter_newer_than_stored(
    changes: DataFrame, stored: DataFrame, key: str = "id_venta"
) -> DataFrame:
    """Return the changes newer than their key's latest stored version, with that version (if any) in ``replaces``.

    ``stored`` may hold several versions of a key. As long as ``changes`` is small enough to broadcast, ``stored`` is
    scanned without a shuffle.
    """
    matched = stored.join(changes.select(key), key, "left_semi")
    version = F.struct(*ARRIVAL_COLUMNS, *stored.drop(key, *ARRIVAL_COLUMNS).columns)
    latest_stored = matched.groupBy(key).agg(F.max(version).alias("replaces"))
    stored_arrival = F.struct(
        *(F.col("replaces")[name].alias(name) for name in ARRIVAL_COLUMNS)
    )
    return changes.join(latest_stored, key, "left").where(
        F.struct(*ARRIVAL_COLUMNS) > stored_arrival
    )


def apply_sale_changes(sales: DataFrame, changes: DataFrame) -> DataFrame:
    """Upsert the changes into the sales by sale id. The result still includes cancellation rows."""
    return sales.join(changes.select("id_venta"), "id_venta", "left_anti").unionByName(
        changes
    )


def get_customer_changes(parsed_lines: DataFrame) -> DataFrame:
    """Return the delivered customer records that have an id, with defaults for a missing segment or city."""
    accepted = parsed_lines.where(F.col("id_cliente").isNotNull())
    return accepted.select(*schemas.CUSTOMERS.names, *ARRIVAL_COLUMNS).fillna(
        CUSTOMER_DEFAULTS
    )


def apply_customer_changes(customers: DataFrame, parsed_lines: DataFrame) -> DataFrame:
    """Upsert delivered lines, keeping the latest record per customer. ``customers`` must have the arrival columns."""
    return keep_greatest(
        customers.unionByName(get_customer_changes(parsed_lines)),
        ["id_cliente"],
        ARRIVAL_COLUMNS,
    )


def read_current_sales(lake: Lake) -> DataFrame:
    """Read the current valid sales, each with the ``id_linea`` that last changed it."""
    sales = sales_table(lake).read().select(schemas.SALES.names)
    return sales.join(
        _applied_lines_table(lake).read().drop("recibido_en"), "id_venta", "left"
    )


def read_current_customers(lake: Lake) -> DataFrame:
    """Read the current customer records, each with its ``updated_at`` timestamp."""
    return (
        lake.table(layout.SILVER_CUSTOMERS)
        .read()
        .drop("id_linea")
        .withColumnRenamed("recibido_en", "updated_at")
    )


def merge_deliveries(
    lake: Lake,
    sales_lines: DataFrame | None = None,
    customer_lines: DataFrame | None = None,
) -> None:
    """Insert, update and cancel sales, and propagate each customer's latest record to the master and all their sales.

    Rejected lines are quarantined, and only the affected month partitions are rewritten. Lines are marked as applied
    last, so the next run reprocesses them after an interruption.
    """
    sale_changes, customer_changes = run_concurrently(
        lake.spark,
        partial(_get_new_sale_changes, lake, sales_lines),
        partial(_get_new_customer_changes, lake, customer_lines),
    )
    if sales_lines is not None or sales_table(lake).exists():
        _rewrite_sales(lake, sale_changes.drop(*ARRIVAL_COLUMNS), customer_changes)
    if sales_lines is not None:
        _applied_lines_table(lake).upsert(
            sale_changes.select("id_venta", *ARRIVAL_COLUMNS), ["id_venta"]
        )
    if customer_lines is not None:
        lake.table(layout.SILVER_CUSTOMERS).upsert(customer_changes, ["id_cliente"])


def record_pending_changes(lake: Lake, sales: DataFrame) -> list[str]:
    """Record pending mart keys for sales about to be inserted, updated or deleted; return their month partitions."""
    affected_keys = materialize(sales.select(*layout.PENDING_KEY_TABLES))
    for column, table_name in layout.PENDING_KEY_TABLES.items():
        if lake.table(table_name).exists():
            lake.table(table_name).append(affected_keys.select(column).distinct())
    return sales_table(lake).partitions_of(affected_keys)


def store_readings(lake: Lake, readings: DataFrame) -> None:
    """Initialize the silver telemetry table from clean readings, which have no source document."""
    lake.table(layout.SILVER_TELEMETRY).replace(readings)


def append_new_readings(lake: Lake, documents: DataFrame) -> DataFrame:
    """Append readings with new ids to the silver telemetry table, each with its ``id_archivo``; return the table.

    New readings are deduplicated by id, keeping the earliest arrival. Existing rows are never updated, and invalid
    documents are quarantined.
    """
    table = lake.table(layout.SILVER_TELEMETRY)
    parsed = materialize(parse_telemetry_documents(documents))
    _quarantine_rejects(
        lake.table(layout.QUARANTINE_DOCUMENTS),
        parsed.drop("readings", "malformed"),
        F.col("reason"),
    )
    typed = explode_readings(parsed).withColumns(typed_reading_columns())
    # Invert the sort keys so that keep_greatest selects the earliest arrival.
    inverted_arrival = [
        F.bitwise_not(F.unix_micros("recibido_en")),
        F.bitwise_not("id_archivo"),
    ]
    candidates = keep_greatest(
        typed.dropna(subset=["id_evento", "id_camion"]), ["id_evento"], inverted_arrival
    )
    candidates = materialize(candidates.select(*schemas.TELEMETRY.names, "id_archivo"))
    table.append(
        anti_join_large_table(
            candidates, table.read().dropna(subset="id_evento"), ["id_evento"]
        )
    )
    return table.read()


def sales_upsert(
    spark: SparkSession, data_dir: str, lake_dir: str | None = None
) -> DataFrame:
    """Store the clean sales from a data directory, merge its deliveries into them, and return the result."""
    lake = Lake(spark, lake_dir)
    silver_sales_enriched(spark, data_dir, lake.root)
    merge_deliveries(lake, sales_lines=read_table(spark, data_dir, "ventas_csv"))
    return read_current_sales(lake)


def customer_upsert(
    spark: SparkSession, data_dir: str, lake_dir: str | None = None
) -> DataFrame:
    """Store the customer master from a data directory, merge its deliveries into it, and return the result."""
    lake = Lake(spark, lake_dir)
    store_customers(lake, read_table(spark, data_dir, "clientes"))
    merge_deliveries(lake, customer_lines=read_table(spark, data_dir, "clientes_json"))
    return read_current_customers(lake)


def telemetry_append_new(
    spark: SparkSession, data_dir: str, lake_dir: str | None = None
) -> DataFrame:
    """Store the clean readings from a data directory, append new ones from its XML documents, and return the result."""
    lake = Lake(spark, lake_dir)
    store_readings(lake, load_readings(spark, data_dir))
    return append_new_readings(lake, read_table(spark, data_dir, "gps_xml"))


def _applied_lines_table(lake: Lake) -> Table:
    """Return the table of each sale's latest applied line. Cancellations act as tombstones that block older lines."""
    return lake.table(layout.SILVER_APPLIED_LINES).create(
        StructType([schemas.SALES["id_venta"], *_ARRIVAL_FIELDS])
    )


def _get_new_sale_changes(lake: Lake, lines: DataFrame | None) -> DataFrame:
    if lines is None:
        return get_latest_sale_changes(
            parse_sales_lines(empty_frame(lake.spark, schemas.SALES_LINES))
        )
    parsed = materialize(parse_sales_lines(lines))
    _quarantine_rejects(
        lake.table(layout.QUARANTINE_SALES_LINES),
        parsed,
        sales_line_reject_reason(parsed),
    )
    return materialize(
        filter_newer_than_stored(
            get_latest_sale_changes(parsed), _applied_lines_table(lake).read()
        ).drop("replaces")
    )


def _get_new_customer_changes(lake: Lake, lines: DataFrame | None) -> DataFrame:
    stored = lake.table(layout.SILVER_CUSTOMERS).read()
    if lines is None:
        return stored.limit(0)
    parsed = materialize(parse_customer_lines(lines))
    reject_reason = F.when(F.col("malformed"), "malformed").when(
        F.col("id_cliente").isNull(), "no_id"
    )
    _quarantine_rejects(
        lake.table(layout.QUARANTINE_CUSTOMER_LINES), parsed, reject_reason
    )
    latest_changes = keep_greatest(
        get_customer_changes(parsed), ["id_cliente"], ARRIVAL_COLUMNS
    )
    return materialize(
        filter_newer_than_stored(latest_changes, stored, "id_cliente").drop("replaces")
    )


def _rewrite_sales(
    lake: Lake, sale_changes: DataFrame, customer_changes: DataFrame
) -> None:
    """Rewrite the affected month partitions. A sale that changes month affects both its old and new partitions."""
    table = sales_table(lake)
    stored = table.read()
    # Shuffling the delivered sales is cheaper than broadcasting the whole customer master through the driver.
    changes = materialize(
        with_customer_attributes(
            sale_changes, lake.table(layout.SILVER_CUSTOMERS).read().hint("merge")
        )
    )
    customer_records = customer_changes.select(
        "id_cliente", F.struct(*_CUSTOMER_ATTRIBUTES).alias("record")
    )
    superseded = stored.join(changes.select("id_venta"), "id_venta", "left_semi")
    stale = lookup_join(stored, customer_records, ["id_cliente"], "inner").where(
        F.col("record") != F.struct(*_CUSTOMER_ATTRIBUTES)
    )
    months = record_pending_changes(
        lake,
        union_all([changes.where(is_valid_sale()), superseded, stale.drop("record")]),
    )

    merged = apply_sale_changes(table.read(months), changes).where(is_valid_sale())
    attributes = F.coalesce("record", F.struct(*_CUSTOMER_ATTRIBUTES))
    updated = lookup_join(merged, customer_records, ["id_cliente"], probe=stored)
    table.replace_partitions(
        updated.withColumns(
            {name: attributes[name] for name in _CUSTOMER_ATTRIBUTES}
        ).select(stored.columns),
        months,
    )


def _quarantine_rejects(table: Table, parsed: DataFrame, reject_reason: Column) -> None:
    """Append rejected lines or documents with their ``reason``, skipping ids (the first column) already quarantined."""
    rejected = parsed.withColumn("reason", reject_reason).where(
        F.col("reason").isNotNull()
    )
    table.append(
        anti_join_large_table(
            rejected, table.create(rejected.schema).read(), rejected.columns[:1]
        )
    )
