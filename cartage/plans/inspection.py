"""The inspection job: report which of the main tables exist, with row counts and previews.

The job is read-only. Missing tables are reported rather than raising an error.
"""

from collections.abc import Iterable, Mapping
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cartage.operators.frames import union_all
from cartage.plans import layout
from cartage.sources.lake import Lake

# The tables to inspect, and the number of rows to preview from each.
PREVIEW_LIMITS = {
    layout.BRONZE_SALES: 5,
    layout.SILVER_SALES: 5,
    layout.GOLD_CUSTOMERS: 10,
    layout.GOLD_MONTHLY_SALES: 20,
    layout.GOLD_PRODUCTS: 10,
    layout.GOLD_FLEET: 20,
    layout.GOLD_KPI_HISTORY: 20,
}


@dataclass(frozen=True)
class Inspection:
    """Inspection results: ``report`` has one row per table, and ``previews`` has a few rows of each existing table."""

    report: DataFrame
    previews: dict[str, DataFrame]


def inspect_lake(lake: Lake, limits: Mapping[str, int] = PREVIEW_LIMITS) -> Inspection:
    """Count and preview the tables named in ``limits``. Counts are null for missing tables."""
    tables = {
        name: lake.table(name).read() for name in limits if lake.table(name).exists()
    }

    def summarize_table(name: str) -> DataFrame:
        exists = name in tables
        if exists:
            count_df = tables[name].agg(F.count("*").alias("n_rows"))
        else:
            count_df = lake.spark.range(1).select(
                F.lit(None).cast("bigint").alias("n_rows")
            )
        preview_count = F.when(
            F.lit(exists), F.least("n_rows", F.lit(limits[name]))
        ).cast("int")
        return count_df.select(
            F.lit(name).alias("table_name"),
            F.lit(exists).alias("present"),
            "n_rows",
            preview_count.alias("preview_rows"),
        )

    previews = {name: df.limit(limits[name]) for name, df in tables.items()}
    return Inspection(union_all(map(summarize_table, limits)), previews)


def profile_as_external_reader(lake: Lake, table_names: Iterable[str]) -> DataFrame:
    """Profile tables as plain Parquet, as external tools read them: column types, row counts and non-empty counts."""

    def profile_table(name: str) -> DataFrame:
        df = lake.spark.read.parquet(f"{lake.root}/{name}")
        aliased_df = df.toDF(*(f"_{index}" for index in range(len(df.columns))))
        column_stats = (
            F.struct(
                F.lit(name).alias("table_name"),
                F.lit(column).alias("column_name"),
                F.lit(dtype).alias("data_type"),
                F.count("*").alias("n_rows"),
                (
                    F.count_if(F.col(alias) != "")
                    if dtype == "string"
                    else F.count(alias)
                ).alias("n_values"),
            )
            for alias, (column, dtype) in zip(
                aliased_df.columns, df.dtypes, strict=True
            )
        )
        return aliased_df.agg(F.array(*column_stats).alias("columns")).select(
            F.inline("columns")
        )

    return union_all(map(profile_table, table_names))
