"""Forecast daily revenue per store.

A forecast is the store's level times a day-of-week weight. A single store's data is too noisy to estimate
weekly seasonality, so the weights are fitted across all stores; the level is an exponentially weighted mean
that favours recent weeks. Both are plain aggregates, so fitting needs no iterations or per-store tasks.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cartage.functions.bounds import clip
from cartage.functions.exact import total
from cartage.models.evaluation import last_training_day, model_table
from cartage.plans.silver import silver_sales_clean
from cartage.runtime import materialize
from cartage.sources.lake import Lake

MODEL = "store_forecast"
HORIZON_DAYS = 28
_WEEK_DAYS = 7
# Weekly exponential decay with a half-life of six weeks.
_DECAY_FACTOR = 0.5 ** (1 / 6)
# Smooth the level of new stores by assuming this many prior days with zero revenue.
_SMOOTHING_DAYS = 2
_MAX_DAILY_REVENUE = 1e15


def daily_revenue(sales: DataFrame) -> DataFrame:
    """Aggregate revenue by store and date. Days without sales are omitted."""
    return (
        sales.dropna(subset=["fecha", "tienda"])
        .groupBy("tienda", "fecha")
        .agg(total("monto").alias("revenue"))
    )


def forecast_stores(
    daily_sales: DataFrame, cutoff: Column, horizon: int = HORIZON_DAYS
) -> DataFrame:
    """Forecast the ``horizon`` days after ``cutoff`` for stores with sales in the ``horizon`` days up to it."""
    age_days = F.datediff(cutoff, "fecha")
    decay_weight = F.pow(_DECAY_FACTOR, F.floor(age_days / _WEEK_DAYS))
    weighted_revenue = F.sum(
        decay_weight * clip("revenue", 0, _MAX_DAILY_REVENUE)
    ).alias("revenue")
    history = daily_sales.where(age_days >= 0)

    weekday_revenue = dict(
        history.groupBy(F.weekday("fecha")).agg(weighted_revenue).collect()
    )
    total_revenue = sum(weekday_revenue.values()) or 1.0
    weights = F.lit(
        [
            _WEEK_DAYS * weekday_revenue.get(day, 0.0) / total_revenue
            for day in range(_WEEK_DAYS)
        ]
    )

    # Day-of-week weights sum to seven, so the decayed weights of a store's full weeks form a geometric series.
    weeks = F.floor(F.col("days_open") / _WEEK_DAYS)
    remainder_days = F.col("days_open") % _WEEK_DAYS
    weights_by_lag = F.array(
        *(weights[F.weekday(F.date_sub(cutoff, lag))] for lag in range(_WEEK_DAYS))
    )
    remainder_weight = F.aggregate(
        F.slice(weights_by_lag, 1, remainder_days), F.lit(0.0), lambda acc, x: acc + x
    )
    weighted_days = (
        _WEEK_DAYS * (1 - F.pow(_DECAY_FACTOR, weeks)) / (1 - _DECAY_FACTOR)
        + F.pow(_DECAY_FACTOR, weeks) * remainder_weight
    )

    stores = history.groupBy("tienda").agg(
        weighted_revenue,
        (F.max(age_days) + 1).alias("days_open"),
        F.min(age_days).alias("idle"),
    )
    levels = stores.where(F.col("idle") < horizon).withColumn(
        "level", F.col("revenue") / (weighted_days + _SMOOTHING_DAYS)
    )
    future_days = levels.withColumn(
        "fecha",
        F.explode(F.sequence(F.date_add(cutoff, 1), F.date_add(cutoff, horizon))),
    )
    return future_days.select(
        "tienda",
        "fecha",
        (F.col("level") * weights[F.weekday("fecha")]).alias("forecast"),
    )


def train_and_test(sales: DataFrame, lake: Lake) -> DataFrame:
    """Backtest on the latest four weeks, and save the scores and RMSE alongside a seasonal naive baseline."""
    daily_sales = materialize(daily_revenue(sales))
    cutoff = last_training_day(daily_sales, "fecha", HORIZON_DAYS)
    baseline_date = F.date_sub(cutoff, F.pmod(F.datediff(cutoff, "fecha"), _WEEK_DAYS))
    scores = model_table(lake, MODEL, "scores").replace(
        forecast_stores(daily_sales, cutoff)
        .withColumn("repeated_day", baseline_date)
        .join(
            daily_sales.toDF("tienda", "repeated_day", "baseline"),
            ["tienda", "repeated_day"],
            "left",
        )
        .join(
            daily_sales.toDF("tienda", "fecha", "actual"), ["tienda", "fecha"], "left"
        )
        .select("tienda", "fecha", "actual", "forecast", "baseline")
        .fillna(0, ["actual", "baseline"])
    )
    metrics = scores.agg(
        F.count("*").alias("n_held_out"),
        F.sqrt(F.avg((F.col("forecast") - F.col("actual")) ** 2)).alias("rmse"),
        F.sqrt(F.avg((F.col("baseline") - F.col("actual")) ** 2)).alias(
            "baseline_rmse"
        ),
    )
    model_table(lake, MODEL, "quality").replace(metrics)
    return scores.drop("baseline")


def store_sales_forecast(
    spark: SparkSession, data_dir: str, lake_dir: str | None = None
) -> DataFrame:
    """Forecast four weeks of daily revenue per store, and return the forecasts with the actuals."""
    return train_and_test(silver_sales_clean(spark, data_dir), Lake(spark, lake_dir))
