"""Rows rejected during cleaning and their rejection reasons. The key is the first column of every raw table."""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cartage.functions.retail import sale_rejection_reason
from cartage.operators.joins import lookup_join, bloom_filter_matches
from cartage.plans import layout
from cartage.plans.silver import typed_reading_columns, typed_sale_columns
from cartage.quality.sources import check_sources
from cartage.runtime import materialize
from cartage.sources.lake import Lake
from cartage.sources.tables import read_table


@dataclass(frozen=True)
class Cleaning:
    """Cleaning rules: deduplicate to the greatest row per key by ``typed``, then reject it if ``fault`` is not null."""

    typed: dict[str, Column]
    fault: Column

    @classmethod
    def of_sales(cls, raw: DataFrame) -> "Cleaning":
        typed_columns = typed_sale_columns(raw)
        return cls(
            typed_columns,
            sale_rejection_reason(typed_columns["id_cliente"], typed_columns["monto"]),
        )

    @classmethod
    def of_customers(cls, raw: DataFrame) -> "Cleaning":
        return cls(
            {name: F.col(name) for name in raw.columns}, F.lit(None).cast("string")
        )

    @classmethod
    def of_readings(cls, _raw: DataFrame) -> "Cleaning":
        return cls(
            typed_reading_columns(), F.when(F.col("id_camion").isNull(), "no_truck")
        )

    def of_winner(self, value: Column) -> Column:
        """Return a per-key aggregate that selects ``value`` from the row retained by deduplication."""
        return F.max(F.struct(*self.typed.values(), value.alias("value")))["value"]


_CLEANING_RULES = {
    "ventas": Cleaning.of_sales,
    "clientes": Cleaning.of_customers,
    "gps_camiones": Cleaning.of_readings,
}


def find_rejected_rows(raw: DataFrame, rules: Cleaning) -> DataFrame:
    """Return the raw rows excluded from silver, each with its ``reason``; ``n_rows`` counts identical rows.

    Rows dropped by deduplication are marked ``duplicate``. The retained row is rejected only if it fails validation.
    """
    key = raw.columns[0]
    raw_record = F.struct(*raw.columns)
    candidates = materialize(
        _get_key_versions(raw, _has_duplicates() | F.bool_or(rules.fault.isNotNull()))
    )
    retained = candidates.groupBy(key).agg(rules.of_winner(raw_record).alias("winner"))

    n_retained = (raw_record == F.col("winner")).cast("bigint")
    duplicate_outcome = F.struct(
        F.lit("duplicate").alias("reason"),
        (F.col("n_rows") - n_retained).alias("n_rows"),
    )
    validation_outcome = F.struct(
        rules.fault.alias("reason"), n_retained.alias("n_rows")
    )
    versions = lookup_join(candidates, retained, [key], nulls_match=True)
    outcomes = versions.select(
        *raw.columns, F.inline(F.array(duplicate_outcome, validation_outcome))
    )
    return outcomes.where(F.col("reason").isNotNull() & (F.col("n_rows") > 0))


def reconcile_row_counts(raw: DataFrame, rules: Cleaning) -> DataFrame:
    """Break down a raw table's row count into exact duplicates, key duplicates, filtered rows and retained rows.

    Rows are first counted as if all keys were unique, then the counts are adjusted for the few duplicate keys.
    """
    n_rows = F.col("n_rows")
    valid_flag = rules.fault.isNull().cast("bigint")
    base_counts = raw.select(F.lit(1).alias("raw_rows"), valid_flag.alias("kept"))
    versions_by_key = _get_key_versions(raw, _has_duplicates()).groupBy(raw.columns[0])
    adjustments = versions_by_key.agg(
        F.sum(n_rows - 1).alias("exact_repeats"),
        (F.count("*") - 1).alias("key_repeats"),
        (rules.of_winner(valid_flag) - F.sum(n_rows * valid_flag)).alias("kept"),
    )
    counts = base_counts.unionByName(adjustments, allowMissingColumns=True)
    totals = counts.agg(*(F.sum(name).alias(name) for name in counts.columns)).fillna(0)
    n_filtered = (
        F.col("raw_rows")
        - F.col("exact_repeats")
        - F.col("key_repeats")
        - F.col("kept")
    )
    return totals.select(
        "raw_rows", "exact_repeats", "key_repeats", n_filtered.alias("filtered"), "kept"
    )


def find_key_conflicts(raw: DataFrame) -> DataFrame:
    """Return the keys with conflicting rows and the columns that differ. Null counts as a distinct value."""
    key, *value_columns = raw.columns

    def has_conflict(name: str) -> Column:
        return (F.min(name) != F.max(name)) | F.count(name).between(1, F.count("*") - 1)

    versions_by_key = _get_key_versions(raw, _has_duplicates()).groupBy(
        F.col(key).alias("key_text")
    )
    conflicts = versions_by_key.agg(
        F.sum("n_rows").alias("n_rows"),
        F.count("*").alias("n_versions"),
        F.concat_ws(
            ",", *(F.when(has_conflict(name), name) for name in value_columns)
        ).alias("differing"),
    ).where(F.col("n_versions") > 1)
    return conflicts.withColumn("key_text", F.col("key_text").cast("string"))


def sales_rejects(
    spark: SparkSession, data_dir: str, lake_dir: str | None = None
) -> DataFrame:
    """Quarantine the raw sales rejected during cleaning and return row counts by sale and reason."""
    raw = read_table(spark, data_dir, "ventas")
    quarantined = (
        Lake(spark, lake_dir)
        .table(layout.QUARANTINE_SALES)
        .replace(find_rejected_rows(raw, Cleaning.of_sales(raw)))
    )
    return quarantined.groupBy("id_venta", "reason").agg(
        F.sum("n_rows").alias("n_rows")
    )


def telemetry_rejects(
    spark: SparkSession, data_dir: str, lake_dir: str | None = None
) -> DataFrame:
    """Quarantine the raw truck readings rejected during cleaning and return them with the rejection reason."""
    raw = read_table(spark, data_dir, "gps_camiones")
    rejects = find_rejected_rows(raw, Cleaning.of_readings(raw))
    return Lake(spark, lake_dir).table(layout.QUARANTINE_READINGS).replace(rejects)


def cleaning_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile row counts between bronze and silver for each of the three sources."""

    def reconcile_table(name: str) -> DataFrame:
        raw = read_table(spark, data_dir, name)
        return reconcile_row_counts(raw, _CLEANING_RULES[name](raw))

    return check_sources(spark, reconcile_table)


def duplicate_key_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """List duplicate keys with conflicting values in the three sources, for data owners to resolve."""
    return check_sources(
        spark, lambda name: find_key_conflicts(read_table(spark, data_dir, name))
    )


def _get_key_versions(raw: DataFrame, key_condition: Column) -> DataFrame:
    """Return the distinct rows and their counts (``n_rows``) for keys that satisfy the aggregate ``key_condition``.

    Few keys match, and finding them shuffles only keys. The full rows go through a Bloom filter instead of a join,
    so exact duplicates are partially aggregated before their only shuffle. The few false positives are harmless.
    """
    key = raw.columns[0]
    matching_keys = materialize(
        raw.groupBy(key).agg(key_condition.alias("wanted")).where("wanted").select(key)
    )
    return (
        bloom_filter_matches(raw, matching_keys, key)
        .groupBy(raw.columns)
        .agg(F.count("*").alias("n_rows"))
    )


def _has_duplicates() -> Column:
    return F.count("*") > 1
