"""Customer history: SCD Type 2 versions of each customer's segment and city, and as-of lookups for sales."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cartage.functions.utc import utc_date
from cartage.operators.dedup import keep_greatest
from cartage.operators.frames import union_all
from cartage.operators.joins import as_of_join
from cartage.operators.sequences import Sequences
from cartage.plans import layout
from cartage.plans.merges import get_customer_changes
from cartage.plans.silver import (
    clean_sales,
    silver_customers_clean,
    mark_as_initial_load,
)
from cartage.runtime import materialize
from cartage.sources.deliveries import parse_customer_lines
from cartage.sources.lake import Lake
from cartage.sources.tables import read_table

_TRACKED_COLUMNS = ["segmento", "ciudad"]


def merge_customer_records(
    master: DataFrame, lines: DataFrame, *existing_records: DataFrame
) -> DataFrame:
    """Merge the cleaned master, raw lines and existing records into one record per customer and timestamp.

    Master rows have a null timestamp and sort first. For lines with the same timestamp, the highest line id is kept.
    """
    records = union_all(
        [
            mark_as_initial_load(master),
            get_customer_changes(parse_customer_lines(lines)),
            *existing_records,
        ]
    )
    return keep_greatest(
        records.dropna(subset="id_cliente"), ["id_cliente", "recibido_en"], ["id_linea"]
    )


def build_customer_versions(records: DataFrame) -> DataFrame:
    """Build one SCD Type 2 version per interval in which a customer's segment and city were unchanged.

    Versions have no overlaps or gaps: ``valid_to`` is exclusive, and open-ended bounds are null.
    """
    tracked = records.select("id_cliente", "recibido_en", *_TRACKED_COLUMNS)
    sequences = Sequences.cut_evenly(tracked, ["id_cliente"], ["recibido_en"])
    is_unchanged = F.struct(*_TRACKED_COLUMNS) == F.struct(
        *(F.col("previous")[name].alias(name) for name in _TRACKED_COLUMNS)
    )
    version_starts = (
        sequences.with_previous(*_TRACKED_COLUMNS)
        .where(F.col("previous").isNull() | ~is_unchanged)
        .stored()
    )
    versions = version_starts.with_running_sums(version_no=F.lit(1)).with_next().rows()
    return versions.select(
        "id_cliente",
        F.col("version_no").cast("int"),
        *_TRACKED_COLUMNS,
        F.col("recibido_en").alias("valid_from"),
        F.col("next.recibido_en").alias("valid_to"),
    )


def update_customer_history(
    lake: Lake, master: DataFrame, lines: DataFrame
) -> DataFrame:
    """Merge raw lines into the stored records, then rebuild and return the history table.

    No-op records are stored too, because a late-arriving line can turn them into changes.
    """
    table = lake.table(layout.SILVER_CUSTOMER_RECORDS)
    existing_records = (
        [table.read().dropna(subset="recibido_en")] if table.exists() else []
    )
    records = table.replace(merge_customer_records(master, lines, *existing_records))
    return lake.table(layout.SILVER_CUSTOMER_HISTORY).replace(
        build_customer_versions(records)
    )


def with_version_at_sale(
    sales: DataFrame, versions: DataFrame, probe: DataFrame | None = None
) -> DataFrame:
    """Join each sale to the customer version valid at 00:00 UTC on the sale date. Unmatched sales get nulls.

    Only the latest version as of each midnight can match, so versions are deduplicated by customer and day.
    """
    just_before_start = F.timestamp_micros(F.unix_micros("valid_from") - 1)
    effective_date = F.date_add(utc_date(just_before_start), 1)
    timeline = versions.select(
        "id_cliente", effective_date.alias("fecha"), "version_no", *_TRACKED_COLUMNS
    )
    return as_of_join(
        sales,
        keep_greatest(timeline, ["id_cliente", "fecha"]),
        "id_cliente",
        "fecha",
        probe,
    )


def customer_history(
    spark: SparkSession, data_dir: str, lake_dir: str | None = None
) -> DataFrame:
    """Store every version of each customer's segment and city, with its validity interval."""
    master = silver_customers_clean(spark, data_dir)
    return update_customer_history(
        Lake(spark, lake_dir), master, read_table(spark, data_dir, "clientes_json")
    )


def sales_segment_as_of(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enrich each cleaned sale with its customer's segment and city as of the sale date."""
    raw_sales = read_table(spark, data_dir, "ventas")
    records = merge_customer_records(
        silver_customers_clean(spark, data_dir),
        read_table(spark, data_dir, "clientes_json"),
    )
    sales = clean_sales(raw_sales).select("id_venta", "id_cliente", "fecha", "monto")
    return with_version_at_sale(
        sales, build_customer_versions(materialize(records)), probe=raw_sales
    )
