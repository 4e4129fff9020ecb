"""Sales reports by store, channel, month and product."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cartage.functions.exact import total
from cartage.operators.joins import null_safe_join
from cartage.operators.ranking import top_n_per_group
from cartage.plans.gold import build_monthly_channel_sales
from cartage.plans.silver import load_enriched_sales, silver_sales_clean

_WEEK_DAYS = 7
_BASELINE_DAYS = 28
_OUTLIER_DEVIATIONS = 3


def rollup_by_store(sales: DataFrame) -> DataFrame:
    """Roll up sales, revenue, units and distinct buyers by country, store and channel, including a grand total.

    ``level_no`` is the number of active grouping columns, which distinguishes subtotals from groups with null keys.
    Sales are pre-aggregated per buyer because the rollup expands each input row into four.
    """
    dimensions = ["pais", "tienda", "canal"]
    per_buyer = sales.groupBy(*dimensions, "id_cliente").agg(
        F.count("*").alias("n_sales"),
        total("monto").alias("revenue"),
        F.sum("cantidad").alias("units"),
    )
    rolled_up = per_buyer.rollup(*dimensions).agg(
        (len(dimensions) - F.bit_count(F.grouping_id())).alias("level_no"),
        F.sum("n_sales").alias("n_sales"),
        total("revenue").alias("revenue"),
        F.sum("units").alias("units"),
        F.count_distinct("id_cliente").alias("buyers"),
    )
    return rolled_up.select(
        "level_no", *dimensions, "n_sales", "revenue", "units", "buyers"
    )


def channel_growth(monthly: DataFrame) -> DataFrame:
    """Compute month-over-month growth, year-to-date revenue and monthly share per channel from the monthly mart."""
    revenue = F.col("ventas_totales")
    prev_month_window = (
        Window.partitionBy("canal")
        .orderBy(F.col("anio") * 12 + F.col("mes"))
        .rangeBetween(-1, -1)
    )
    prev_revenue = F.max(revenue).over(prev_month_window)
    return monthly.dropna(subset="anio").select(
        "anio",
        "mes",
        "canal",
        revenue,
        prev_revenue.alias("previous_total"),
        F.try_divide(revenue, prev_revenue).alias("growth_factor"),
        F.sum(revenue)
        .over(Window.partitionBy("canal", "anio").orderBy("mes"))
        .alias("year_to_date"),
        F.try_divide(
            revenue, F.sum(revenue).over(Window.partitionBy("anio", "mes"))
        ).alias("month_share"),
    )


def revenue_bridge(sales: DataFrame) -> DataFrame:
    """Decompose each channel's month-over-month revenue change into volume, price, and gained or lost products.

    Sales without a product or a positive quantity have no unit price; their change goes to ``other_effect``. Monthly
    totals are exploded into their own month and the next, so sales are scanned once and no self-join is needed.
    """
    product = F.when(F.col("cantidad") > 0, F.col("id_producto")).alias("product")
    by_month = sales.dropna(subset="fecha").groupBy(
        "canal", F.trunc("fecha", "month").alias("month"), product
    )
    totals = by_month.agg(
        F.struct(
            total("monto").alias("revenue"), F.sum("cantidad").alias("units")
        ).alias("sold")
    )
    exploded = totals.withColumn(
        "month_start", F.explode(F.array("month", F.add_months("month", 1)))
    )
    is_current = F.col("month") == F.col("month_start")
    paired = exploded.groupBy("canal", "month_start", "product").agg(
        F.max(F.when(is_current, F.col("sold"))).alias("now"),
        F.max(F.when(~is_current, F.col("sold"))).alias("before"),
    )
    revenue = F.col("now.revenue")
    prev_revenue = F.col("before.revenue")
    is_priced = F.col("product").isNotNull()
    volume_effect = F.when(
        is_priced,
        (F.col("now.units") - F.col("before.units"))
        * F.try_divide(prev_revenue, "before.units"),
    )
    measures = {
        "revenue": revenue,
        "previous_revenue": prev_revenue,
        "volume_effect": volume_effect,
        "price_effect": revenue - prev_revenue - volume_effect,
        "gained": F.when(is_priced & prev_revenue.isNull(), revenue),
        "lost": F.when(is_priced & revenue.isNull(), prev_revenue),
        "other_effect": F.when(
            ~is_priced, F.zeroifnull(revenue) - F.zeroifnull(prev_revenue)
        ),
    }
    grouped = paired.withColumns(measures).groupBy("canal", "month_start")
    return (
        grouped.agg(*(total(name).alias(name) for name in measures))
        .dropna(subset="revenue")
        .fillna(0.0)
    )


def daily_trend(sales: DataFrame) -> DataFrame:
    """Compute daily and rolling 7-day revenue per store, flagging high outliers against the previous 28 days.

    Days without sales count as 0 but have no row. The baseline variance therefore combines the variance
    within days with sales and the between-group variance of days with and without sales.
    """
    daily = (
        sales.dropna(subset="fecha")
        .groupBy("tienda", "fecha")
        .agg(total("monto").alias("revenue"))
    )
    store_window = Window.partitionBy("tienda").orderBy(F.unix_date("fecha"))

    def over_baseline(aggregate: Column) -> Column:
        return F.coalesce(
            aggregate.over(store_window.rangeBetween(-_BASELINE_DAYS, -1)), F.lit(0)
        )

    rolling_stats = daily.withColumns(
        {
            "week_revenue": F.sum("revenue").over(
                store_window.rangeBetween(1 - _WEEK_DAYS, 0)
            ),
            "open_share": over_baseline(F.count("*")) / _BASELINE_DAYS,
            "open_mean": over_baseline(F.avg("revenue")),
            "open_variance": over_baseline(F.var_pop("revenue")),
        }
    )
    open_share = F.col("open_share")
    open_mean = F.col("open_mean")
    baseline_mean = open_share * open_mean
    baseline_sd = F.sqrt(
        open_share * (F.col("open_variance") + (1 - open_share) * open_mean * open_mean)
    )
    is_outlier = (baseline_sd > 0) & (
        F.col("revenue") - baseline_mean > _OUTLIER_DEVIATIONS * baseline_sd
    )
    return rolling_stats.select(
        *daily.columns,
        "week_revenue",
        baseline_mean.alias("base_mean"),
        baseline_sd.alias("base_sd"),
        is_outlier.alias("unusual")
    )


def best_sellers(enriched: DataFrame, size: int = 5) -> DataFrame:
    """Return the top ``size`` products by revenue per customer city and segment, with their revenue share."""
    keys = ["ciudad", "segmento"]
    products = (
        enriched.dropna(subset="id_producto")
        .groupBy(*keys, "id_producto")
        .agg(total("monto").alias("revenue"))
    )
    top_products = top_n_per_group(
        products, keys, [F.desc("revenue"), "id_producto"], size
    )
    group_totals = products.groupBy(*keys).agg(total("revenue").alias("group_revenue"))
    share = F.col("revenue") / F.col("group_revenue")
    return null_safe_join(top_products, group_totals, keys).select(
        *keys, "rank_no", "id_producto", "revenue", share.alias("revenue_share")
    )


def discount_response(sales: DataFrame) -> DataFrame:
    """Fit a least-squares linear regression of quantity on discount for each product.

    Constant columns are detected by comparing min and max, since floating-point error can make their variance nonzero.
    """
    valid_sales = sales.dropna(subset=["id_producto", "cantidad", "descuento"])
    discount_varies = F.min("descuento") < F.max("descuento")
    quantity_varies = F.min("cantidad") < F.max("cantidad")
    covariance = F.covar_pop("cantidad", "descuento")
    slope = F.when(
        discount_varies & quantity_varies,
        F.try_divide(covariance, F.var_pop("descuento")),
    )
    slope = slope.when(discount_varies, 0.0)
    return valid_sales.groupBy("id_producto").agg(
        F.count("*").alias("n_sales"),
        slope.alias("slope"),
        (F.avg("cantidad") - slope * F.avg("descuento")).alias("intercept"),
        F.when(
            quantity_varies, F.try_divide(slope * covariance, F.var_pop("cantidad"))
        ).alias("r_squared"),
    )


def sales_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate revenue, units and buyers by country, store and channel, with subtotals for drill-down."""
    return rollup_by_store(silver_sales_clean(spark, data_dir))


def monthly_channel_growth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each channel's month-over-month growth, year-to-date revenue and share of monthly revenue."""
    return channel_growth(
        build_monthly_channel_sales(silver_sales_clean(spark, data_dir))
    )


def revenue_price_volume_bridge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Attribute each channel's monthly revenue change to volume, price, and products that start or stop selling."""
    return revenue_bridge(silver_sales_clean(spark, data_dir))


def store_daily_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report daily revenue per store and flag spikes above its trailing four-week baseline."""
    return daily_trend(silver_sales_clean(spark, data_dir))


def top_products_per_city(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the five best-selling products for each customer city and segment, for local assortment planning."""
    return best_sellers(load_enriched_sales(spark, data_dir))


def discount_response_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate how quantity sold changes with the discount for each product."""
    return discount_response(silver_sales_clean(spark, data_dir))
