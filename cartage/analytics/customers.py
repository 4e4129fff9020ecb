"""Customer reports: ABC classification, RFM scores, cohort retention and active buyers.

Every report aggregates sales per customer first, so the high-volume walk-in account does not cause skew.
"""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cartage.functions.exact import as_decimal, total
from cartage.operators.sequences import Sequences
from cartage.plans.silver import silver_sales_clean
from cartage.runtime import materialize

# A customer is in class A, or else B, if higher-ranked customers account for less than this percentage of revenue.
_CLASS_A_PERCENT, _CLASS_B_PERCENT = 80, 95
_SCORE_BUCKETS = 5
_ACTIVE_WINDOW_DAYS = (1, 7, 30)


def abc_classes(sales: DataFrame) -> DataFrame:
    """Rank customers by revenue (lowest id wins ties) and classify them by the cumulative share ranked above them."""
    customers = materialize(
        sales.groupBy("id_cliente").agg(total("monto").alias("revenue"))
    )
    (total_revenue,) = customers.agg(total("revenue")).first()
    keyed = customers.withColumns(
        {"shortfall": -F.col("revenue"), "overall": F.lit(total_revenue).cast("double")}
    )
    ranking = Sequences.cut_evenly(keyed, [], ["shortfall", "id_cliente"])
    ranked = ranking.with_running_sums(
        rank_no=F.lit(1), held=F.col("revenue"), held_exactly=as_decimal("revenue")
    )

    def is_prior_share_below(percent: int) -> Column:
        decimal_check = (
            F.col("held_exactly") - as_decimal("revenue")
        ) * 100 < as_decimal("overall") * percent
        return F.coalesce(
            decimal_check,
            (F.col("held") - F.col("revenue")) * 100 < F.col("overall") * percent,
        )

    abc_class = F.when(is_prior_share_below(_CLASS_A_PERCENT), "A").when(
        is_prior_share_below(_CLASS_B_PERCENT), "B"
    )
    running_total = F.when(as_decimal("overall").isNull(), F.col("held")).otherwise(
        F.col("held_exactly").cast("double")
    )
    return ranked.rows().select(
        "id_cliente",
        "revenue",
        "rank_no",
        (running_total / F.col("overall")).alias("cumulative_share"),
        abc_class.otherwise("C").alias("abc_class"),
    )


def recency_frequency_spend(sales: DataFrame) -> DataFrame:
    """Compute days since last purchase, sale count and revenue per customer, ignoring undated sales.

    Recency is relative to the latest sale date in the dataset. The aggregate is materialized and cheap to rescan.
    """
    by_customer = sales.dropna(subset="fecha").groupBy("id_cliente")
    customers = materialize(
        by_customer.agg(
            F.max("fecha").alias("last_date"),
            F.count("*").alias("n_sales"),
            total("monto").alias("revenue"),
        )
    )
    (as_of_date,) = customers.agg(F.max("last_date")).first()
    recency = F.datediff(F.lit(as_of_date), "last_date").alias("recency_days")
    return customers.select("id_cliente", recency, "n_sales", "revenue")


def rfm_scores(sales: DataFrame) -> DataFrame:
    """Assign RFM quintile scores from 1 to 5, based on the fraction of customers with a strictly worse value.

    Only distinct values are sorted. This yields four thresholds per score, which each customer is compared against.
    """
    customers = recency_frequency_spend(sales)
    metrics = {
        "r_score": -F.col("recency_days"),
        "f_score": F.col("n_sales"),
        "m_score": F.col("revenue"),
    }
    metrics = {
        score_name: metric.cast("double") for score_name, metric in metrics.items()
    }
    unpivoted = customers.withColumns(metrics).unpivot(
        [], list(metrics), "score", "merit"
    )
    counts = unpivoted.groupBy("score", "merit").agg(F.count("*").alias("n_tied"))
    cumulative = (
        Sequences.cut_evenly(counts, ["score"], ["merit"])
        .with_running_sums(n_reached=F.col("n_tied"))
        .rows()
    )
    n_below = F.col("n_reached") - F.col("n_tied")
    bucket = (
        F.floor(F.try_divide(_SCORE_BUCKETS * n_below, F.lit(customers.count()))) + 1
    )
    thresholds = (
        cumulative.groupBy("score", bucket.cast("int").alias("step"))
        .agg(F.min("merit").alias("lowest"))
        .collect()
    )

    def build_score(score_name: str) -> Column:
        result = F.lit(1)
        for threshold in thresholds:
            if threshold.score == score_name:
                result = F.greatest(
                    result,
                    F.when(metrics[score_name] >= threshold.lowest, threshold.step),
                )
        return result

    return customers.withColumns(
        {score_name: build_score(score_name) for score_name in metrics}
    )


def cohort_retention(sales: DataFrame) -> DataFrame:
    """Compute monthly buyers, retention and revenue for cohorts defined by first-purchase month."""
    dated_sales = sales.dropna(subset="fecha").withColumn(
        "month", F.trunc("fecha", "month")
    )
    monthly = dated_sales.groupBy("id_cliente", "month").agg(
        total("monto").alias("revenue")
    )
    with_cohort = monthly.withColumn(
        "cohort_month", F.min("month").over(Window.partitionBy("id_cliente"))
    )
    months_since = (
        F.months_between("month", "cohort_month").cast("int").alias("months_since")
    )
    cohort_metrics = with_cohort.groupBy("cohort_month", months_since).agg(
        F.count("*").alias("buyers"), total("revenue").alias("revenue")
    )
    # Every cohort member buys in the first month, so the maximum buyer count is the cohort size.
    cohort_size = F.max("buyers").over(Window.partitionBy("cohort_month"))
    return cohort_metrics.select(
        "cohort_month",
        "months_since",
        "buyers",
        cohort_size.alias("cohort_size"),
        (F.col("buyers") / cohort_size).alias("retention"),
        "revenue",
    )


def active_buyers(sales: DataFrame) -> DataFrame:
    """Count new buyers and exact rolling 1-, 7- and 30-day distinct buyers per channel for each day with sales.

    A visit keeps a buyer active until the window expires or their next visit. Each rolling count is therefore a
    running sum of activations minus expirations, which avoids duplicating each sale across thirty windows.
    """
    visits = (
        sales.dropna(subset="fecha").select("canal", "id_cliente", "fecha").distinct()
    )
    buyer_window = Window.partitionBy("canal", "id_cliente").orderBy("fecha")
    days_to_next = F.least(
        F.datediff(F.lead("fecha").over(buyer_window), "fecha"),
        F.lit(max(_ACTIVE_WINDOW_DAYS)),
    )
    visit_counts = (
        visits.withColumns(
            {
                "until_next": days_to_next,
                "is_first": F.lag("fecha").over(buyer_window).isNull(),
            }
        )
        .groupBy("canal", "fecha", "until_next")
        .agg(F.count("*").alias("n_visits"), F.count_if("is_first").alias("n_first"))
    )

    durations = {
        f"buyers_{days}d": F.least("until_next", F.lit(days))
        for days in _ACTIVE_WINDOW_DAYS
    }
    boundaries = visit_counts.withColumn(
        "days_on", F.explode(F.array_distinct(F.array(F.lit(0), *durations.values())))
    )
    is_start = F.col("days_on") == 0
    n_visits = F.col("n_visits")
    deltas = boundaries.groupBy(
        "canal", F.date_add("fecha", F.col("days_on")).alias("fecha")
    ).agg(
        *(
            F.sum(
                F.when(is_start, n_visits).when(F.col("days_on") == days, -n_visits)
            ).alias(name)
            for name, days in durations.items()
        ),
        F.sum(F.when(is_start, F.col("n_first"))).alias("new_buyers"),
    )
    running_window = Window.partitionBy("canal").orderBy("fecha")
    return deltas.withColumns(
        {name: F.sum(name).over(running_window) for name in durations}
    ).dropna(subset="new_buyers")


def customer_abc_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify customers as A, B or C by their contribution to total revenue."""
    return abc_classes(silver_sales_clean(spark, data_dir))


def customer_rfm_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every customer from 1 to 5 on recency, frequency and monetary value, for campaign targeting."""
    return rfm_scores(silver_sales_clean(spark, data_dir))


def customer_cohort_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report customer retention and revenue by first-purchase month."""
    return cohort_retention(silver_sales_clean(spark, data_dir))


def rolling_active_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute exact daily, weekly and monthly active buyer counts per channel for every day with sales."""
    return active_buyers(silver_sales_clean(spark, data_dir))
