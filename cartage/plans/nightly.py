"""Nightly job: merge incremental deliveries into the batch job's silver tables, then refresh the marts and extracts.

A missing silver table is first loaded from its raw table. Every step is idempotent, so an interrupted job can be
rerun safely.
"""

from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cartage.operators.frames import union_all
from cartage.plans import layout, merges
from cartage.plans.export import publish_marts
from cartage.plans.gold import FLEET_MART, MARTS, build_fleet_summary
from cartage.plans.lakehouse import control_totals
from cartage.plans.refresh import publish_sales_marts
from cartage.plans.silver import load_readings, sales_table, silver_sales_enriched
from cartage.runtime import materialize, run_concurrently
from cartage.sources.lake import Lake
from cartage.sources.tables import read_table

# Key columns of each table the job modifies. Readings have no unique key, so all their columns are used.
_TABLE_KEYS = {
    layout.SILVER_SALES: ("id_venta",),
    layout.SILVER_TELEMETRY: ("*",),
    **{mart.table: mart.keys for mart in MARTS},
}


def apply_deliveries(data_dir: str, lake: Lake, export_dir: str) -> None:
    """Merge the deliveries from a data directory, and refresh all four marts and their extracts."""
    read_delivery = partial(read_table, lake.spark, data_dir)

    def process_sales() -> None:
        if not sales_table(lake).exists():
            silver_sales_enriched(lake.spark, data_dir, lake.root)
        merges.merge_deliveries(
            lake, read_delivery("ventas_csv"), read_delivery("clientes_json")
        )
        publish_sales_marts(lake, export_dir)

    def process_telemetry() -> None:
        if not lake.table(layout.SILVER_TELEMETRY).exists():
            merges.store_readings(lake, load_readings(lake.spark, data_dir))
        readings = merges.append_new_readings(lake, read_delivery("gps_xml"))
        publish_marts(lake, export_dir, {FLEET_MART: build_fleet_summary(readings)})

    run_concurrently(lake.spark, process_sales, process_telemetry)


def apply_and_audit_deliveries(data_dir: str, lake: Lake, export_dir: str) -> DataFrame:
    """Run the job on a populated lake; return control totals and insert, update and delete counts per table."""
    table_columns = {
        table_name: lake.table(table_name).read([]).columns
        for table_name in _TABLE_KEYS
    }

    def fingerprint_table(table_name: str, sign: int) -> DataFrame:
        return _fingerprint_rows(
            lake.table(table_name).read().select(table_columns[table_name]),
            _TABLE_KEYS[table_name],
            sign,
        )

    snapshots = run_concurrently(
        lake.spark,
        *(
            partial(materialize, fingerprint_table(table_name, -1))
            for table_name in _TABLE_KEYS
        )
    )
    apply_deliveries(data_dir, lake, export_dir)
    change_counts = union_all(
        _count_changes(before.union(fingerprint_table(table_name, 1))).withColumn(
            "table_name", F.lit(table_name)
        )
        for table_name, before in zip(_TABLE_KEYS, snapshots, strict=True)
    )
    return (
        control_totals(lake)
        .where(F.col("table_name").isin(*_TABLE_KEYS))
        .join(change_counts, "table_name")
    )


def _fingerprint_rows(
    rows: DataFrame, key_columns: Sequence[str], sign: int
) -> DataFrame:
    # xxhash64 skips nulls, so also hash a null indicator for each column.
    row_hash = F.xxhash64(*rows.columns, *map(F.isnull, rows.columns))
    return rows.select(
        *key_columns, row_hash.alias("_values"), F.lit(sign).alias("_sign")
    )


def _count_changes(fingerprints: DataFrame) -> DataFrame:
    """Return a single row with the counts of inserted, updated and deleted keys."""
    key_columns = fingerprints.drop("_values", "_sign").columns
    # A key's before and after rows come from different files, so map-side aggregation would not reduce the shuffle.
    grouped = fingerprints.repartition(*key_columns).groupBy(key_columns)
    key_diffs = grouped.agg(
        F.sum("_sign").alias("gain"),
        (F.min("_values") != F.max("_values")).alias("differs"),
    )
    return key_diffs.agg(
        F.zeroifnull(F.sum(F.greatest("gain", F.lit(0)))).alias("inserted"),
        F.count_if("differs").alias("updated"),
        F.zeroifnull(F.sum(F.greatest(-F.col("gain"), F.lit(0)))).alias("deleted"),
    )
