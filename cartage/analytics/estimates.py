"""Approximate summaries of the sales table: sketches, percentiles and a weighted sample."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cartage.operators.ranking import with_row_number
from cartage.operators.sampling import stratified_sample
from cartage.plans import layout
from cartage.plans.silver import load_enriched_sales, silver_sales_clean
from cartage.sources.lake import Lake

# 2^14 registers: at most 16 kB per sketch, and a standard error of 0.8%.
_SKETCH_BITS = 14
# Bounds the percentile rank error to 1/10,000 of the group size.
_PERCENTILE_ACCURACY = 10_000
_PERCENTILES = {"p50": 0.5, "p90": 0.9, "p99": 0.99}


def daily_buyer_sketches(sales: DataFrame) -> DataFrame:
    """Compute the sale count and a HyperLogLog sketch of buyers per channel and day."""
    by_day = sales.dropna(subset="fecha").groupBy("canal", "fecha")
    return by_day.agg(
        F.count("*").alias("n_sales"),
        F.hll_sketch_agg("id_cliente", _SKETCH_BITS).alias("sketch"),
    )


def buyers_by_period(sketches: DataFrame) -> DataFrame:
    """Merge daily sketches into monthly and all-time estimates per channel. All-time rows have a null month."""
    monthly = sketches.withColumn("month_start", F.trunc("fecha", "month"))
    return monthly.groupingSets(
        [["canal", "month_start"], ["canal"]], "canal", "month_start"
    ).agg(
        F.sum("n_sales").alias("n_sales"),
        F.hll_sketch_estimate(F.hll_union_agg("sketch")).alias("buyers"),
    )


def ticket_percentiles(enriched: DataFrame) -> DataFrame:
    """Estimate the median and upper percentiles of sale amount by segment and channel, using mergeable summaries."""
    estimates = F.percentile_approx(
        "monto", list(_PERCENTILES.values()), _PERCENTILE_ACCURACY
    )
    return enriched.groupBy("segmento", "canal").agg(
        F.count("*").alias("n_sales"),
        *(estimates[index].alias(name) for index, name in enumerate(_PERCENTILES)),
    )


def dashboard_sample(sales: DataFrame, one_in: int = 100, seed: int = 42) -> DataFrame:
    """Draw a sample stratified by month and channel. The sum of ``weight * monto`` approximates total revenue."""
    strata = ["anio", "mes", "canal"]
    df = sales.select(
        F.year("fecha").alias("anio"),
        F.month("fecha").alias("mes"),
        "canal",
        "id_venta",
        "monto",
    )
    sampled = with_row_number(
        stratified_sample(df, strata, "id_venta", one_in, seed),
        strata,
        ["id_venta"],
        "draw_no",
    )
    return sampled.select(*strata, "draw_no", "id_venta", "monto", "weight")


def approx_distinct_buyers(
    spark: SparkSession, data_dir: str, lake_dir: str | None = None
) -> DataFrame:
    """Write daily sketches to the lake, then use them to estimate monthly and all-time distinct buyers per channel."""
    sketches = daily_buyer_sketches(silver_sales_clean(spark, data_dir))
    return buyers_by_period(
        Lake(spark, lake_dir).table(layout.GOLD_DAILY_BUYERS).replace(sketches)
    )


def approx_ticket_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the median and upper percentiles of the sale amount by customer segment and channel."""
    return ticket_percentiles(load_enriched_sales(spark, data_dir))


def sales_stratified_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Draw a weighted 1% sample of sales for dashboards, covering every month and channel."""
    return dashboard_sample(silver_sales_clean(spark, data_dir))
