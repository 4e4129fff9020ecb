"""Daily store totals, updated incrementally as sales files arrive.

A correction must retract the sale's previous version from the totals, so the job keeps a ledger of the versions
it has applied. Each batch appends its new versions to the ledger and applies their deltas to the totals;
neither table is ever fully recomputed.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from cartage.functions import tallies
from cartage.functions.retail import is_valid_sale
from cartage.functions.utc import month_label
from cartage.operators.frames import cached, empty_frame, union_all
from cartage.plans import layout
from cartage.plans.merges import (
    ARRIVAL_COLUMNS,
    filter_newer_than_stored,
    get_latest_sale_changes,
)
from cartage.sources.deliveries import parse_sales_lines
from cartage.sources.lake import Lake
from cartage.sources.tables import stream_table
from cartage.streaming.running import start

# The ledger is partitioned by id ranges of this many bits. Sale ids are sequential, so a batch touches few ranges.
# Ranges are assigned modulo a fixed partition count, which bounds the partitions however sparse the ids are.
_ID_BITS_PER_RANGE = 24
_LEDGER_PARTITIONS = 4096


def start_store_totals(
    lines: DataFrame, lake: Lake, every: str | None = None
) -> StreamingQuery:
    """Start a query that maintains the sale count and revenue per store and day from a stream of raw sales lines.

    The totals are committed before the ledger. After a failure between the two writes, the retried batch is still
    appended to the ledger, while the totals table skips it as already committed.
    """
    parsed = parse_sales_lines(lines)
    empty_versions = _build_sale_versions(empty_frame(lake.spark, parsed.schema))
    id_partition = F.pmod(
        F.shiftright("id_venta", _ID_BITS_PER_RANGE), _LEDGER_PARTITIONS
    ).cast("string")
    ledger = lake.table(layout.SILVER_SALE_VERSIONS, id_partition).create(
        empty_versions.schema
    )
    totals = lake.table(layout.GOLD_STORE_TOTALS, month_label(F.col("fecha")))
    totals.create(_sum_deltas(_compute_deltas(empty_versions, 1)).schema)

    def apply_batch(batch: DataFrame, batch_id: int) -> None:
        with cached(_build_sale_versions(batch)) as changes:
            with cached(
                filter_newer_than_stored(
                    changes, ledger.read(ledger.partitions_of(changes))
                )
            ) as new_versions:
                deltas = union_all(
                    [
                        _compute_deltas(new_versions, 1),
                        _compute_deltas(new_versions.select("replaces.*"), -1),
                    ]
                )
                affected_months = totals.partitions_of(deltas)
                daily_totals = _sum_deltas(
                    deltas.unionByName(
                        totals.read(affected_months).select(deltas.columns)
                    )
                )
                totals.replace_partitions(daily_totals, affected_months, batch_id)
                ledger.append(new_versions.drop("replaces"), batch_id)

    return start(parsed, lake, layout.GOLD_STORE_TOTALS, apply_batch, every)


def live_store_sales(
    spark: SparkSession, data_dir: str, lake_dir: str | None = None
) -> DataFrame:
    """Stream the sales files and return daily store totals, retracting corrected and cancelled versions."""
    lake = Lake(spark, lake_dir)
    start_store_totals(
        stream_table(spark, data_dir, "ventas_csv"), lake
    ).awaitTermination()
    return lake.table(layout.GOLD_STORE_TOTALS).read().drop("tally")


def _build_sale_versions(parsed_lines: DataFrame) -> DataFrame:
    """Return the latest version of each sale, with a null ``monto`` if it is not a valid sale."""
    valid_amount = F.when(is_valid_sale(), F.col("monto")).alias("monto")
    return get_latest_sale_changes(parsed_lines).select(
        "id_venta", "tienda", "fecha", valid_amount, *ARRIVAL_COLUMNS
    )


def _compute_deltas(versions: DataFrame, sign: int) -> DataFrame:
    """Return the deltas that add these versions to the totals (``sign=1``) or retract them (``sign=-1``)."""
    return versions.dropna(subset="monto").select(
        "tienda", "fecha", tallies.to_tally("monto", sign).alias("tally")
    )


def _sum_deltas(deltas: DataFrame) -> DataFrame:
    daily_totals = deltas.groupBy("tienda", "fecha").agg(
        tallies.merge_tallies("tally").alias("tally")
    )
    metrics = [
        F.col("tally.n_values").alias("n_sales"),
        tallies.total("tally").alias("revenue"),
    ]
    return daily_totals.select("tienda", "fecha", *metrics, "tally").where(
        F.col("n_sales") > 0
    )
