"""Tests that models beat simple baselines on holdout data, avoid data leakage and handle edge-case rows."""

import datetime
from collections import Counter, defaultdict
from itertools import islice

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from cartage.functions.retail import SEGMENTS
from cartage.models import (
    anomalies,
    churn,
    clusters,
    delay_risk,
    forecast,
    recommendations,
    segments,
)
from cartage.models.evaluation import load_model, model_table
from cartage.plans.silver import (
    load_readings,
    silver_customers_clean,
    silver_sales_clean,
)
from tests.support import (
    assert_same_rows,
    run_reference_sql,
    collect_dicts,
    create_df,
    collect_tuples,
)


def roc_auc(rows: list[dict], label_col: str) -> float:
    scores_pdf = pd.DataFrame(rows)
    positive_ranks = scores_pdf["risk"].rank()[scores_pdf[label_col]]
    return (positive_ranks.mean() - (len(positive_ranks) + 1) / 2) / (
        len(scores_pdf) - len(positive_ranks)
    )


def quality(lake, model_name: str) -> dict:
    (row,) = collect_dicts(model_table(lake, model_name, "quality").read())
    return row


def split_sales(
    data_dir: str, holdout_days: int, required_col: str = "fecha"
) -> tuple[list, list, datetime.date]:
    """Return the training sales, the holdout sales and the cutoff date (the last day of the training period)."""
    sales = [
        row
        for row in run_reference_sql("silver_sales_clean", data_dir)
        if None not in (row["fecha"], row[required_col])
    ]
    cutoff = max(row["fecha"] for row in sales) - datetime.timedelta(holdout_days)
    return (
        [row for row in sales if row["fecha"] <= cutoff],
        [row for row in sales if row["fecha"] > cutoff],
        cutoff,
    )


def products_by_customer(rows: list[dict]) -> dict[int, set[int]]:
    products = defaultdict(set)
    for row in rows:
        products[row["id_cliente"]].add(row["id_producto"])
    return products


def test_churn_model_meets_auc_threshold(spark, sample, lake):
    scores = collect_dicts(churn.customer_churn_model(spark, sample, lake.root))
    train_rows, holdout_rows, cutoff = split_sales(sample, 90)
    retained_ids = {row["id_cliente"] for row in holdout_rows}
    expected = {
        row["id_cliente"]: row["id_cliente"] not in retained_ids for row in train_rows
    }
    assert sorted((row["id_cliente"], row["churned"]) for row in scores) == sorted(
        expected.items()
    )
    assert roc_auc(scores, "churned") >= 0.75
    assert quality(lake, churn.MODEL)["roc_auc"] == pytest.approx(
        roc_auc(scores, "churned"), abs=0.001
    )

    visits_df = churn.get_visit_days(silver_sales_clean(spark, sample))
    assert_same_rows(
        collect_dicts(
            churn.score_churn(visits_df, F.lit(cutoff), load_model(lake, churn.MODEL))
        ),
        scores,
    )


def test_churn_features_use_full_visit_history(spark):
    cutoff = datetime.date(2026, 6, 30)
    visits = [
        (customer_id, cutoff - datetime.timedelta(age))
        for customer_id, ages in enumerate([(5, 900), (5, 500, 900)])
        for age in ages
    ]
    infrequent_customer, frequent_customer = collect_dicts(
        churn._build_features(
            create_df(spark, "id_cliente int, fecha date", visits), F.lit(cutoff)
        ).orderBy("id_cliente")
    )
    assert (
        infrequent_customer["visits_per_month"] < frequent_customer["visits_per_month"]
    )


def test_churn_risk_ignores_holdout_purchases(spark, awkward, lake):
    sales_df, (*_, cutoff) = silver_sales_clean(spark, awkward), split_sales(
        awkward, 90
    )
    altered_df = sales_df.withColumn(
        "id_cliente", F.when(F.col("fecha") > cutoff, 1).otherwise(F.col("id_cliente"))
    )
    risks, altered_risks = (
        dict(collect_tuples(churn.train_and_test(df, lake).drop("churned")))
        for df in (sales_df, altered_df)
    )
    assert risks == pytest.approx(altered_risks)
    assert all(0 <= risk <= 1 for risk in risks.values())


def test_delay_risk_model_meets_auc_threshold(spark, sample, lake):
    scores = collect_dicts(delay_risk.delay_risk_model(spark, sample, lake.root))
    readings = [
        row
        for row in run_reference_sql("silver_telemetry_clean", sample)
        if row["estado"] is not None
    ]
    last_day = max(row["fecha_hora"] for row in readings if row["fecha_hora"]).date()
    holdout_rows = [
        row
        for row in readings
        if row["fecha_hora"] and (last_day - row["fecha_hora"].date()).days < 7
    ]
    expected = Counter(
        (row["id_evento"], row["estado"] == "RETRASADO") for row in holdout_rows
    )
    assert Counter((row["id_evento"], row["delayed"]) for row in scores) == expected
    assert roc_auc(scores, "delayed") >= 0.62
    assert quality(lake, delay_risk.MODEL)["roc_auc"] == pytest.approx(
        roc_auc(scores, "delayed"), abs=0.001
    )

    schema = "zona string, fecha_hora timestamp, toneladas double, capacidad_patio int"
    edge_cases_df = create_df(
        spark, schema, [(None, None, None, None), ("UNSEEN", None, 1e300, -5)]
    )
    risks_df = delay_risk.score_delay_risk(
        edge_cases_df, load_model(lake, delay_risk.MODEL)
    )
    assert all(0 < row["risk"] < 1 for row in collect_dicts(risks_df))


def test_delay_risk_ignores_holdout_labels(spark, samples, lake):
    readings_df = load_readings(spark, str(samples / "sf0.001"))
    scores = collect_dicts(delay_risk.train_and_test(readings_df, lake))
    holdout_start = min(row["fecha_hora"] for row in scores).replace(
        tzinfo=datetime.UTC
    )
    is_holdout = (F.col("fecha_hora") >= holdout_start) & F.col("estado").isNotNull()
    altered_df = readings_df.withColumn(
        "estado", F.when(is_holdout, "RETRASADO").otherwise(F.col("estado"))
    )
    altered_scores = collect_dicts(delay_risk.train_and_test(altered_df, lake))
    assert sorted(row["risk"] for row in altered_scores) == pytest.approx(
        sorted(row["risk"] for row in scores)
    )


def test_segment_model_beats_majority_class_baseline(spark, sample, lake):
    rows = collect_dicts(segments.missing_segment_model(spark, sample, lake.root))
    customers = [
        row
        for row in run_reference_sql("silver_customers_clean", sample)
        if row["id_cliente"] is not None
    ]
    assert len(rows) == len(customers)
    for row in rows:
        expected_split = "train" if row["id_cliente"] % 5 else "test"
        assert row["used_for"] == (
            expected_split if row["segmento"] in SEGMENTS else "fill"
        )
        assert row["predicted"] in SEGMENTS
    ((majority_class, _),) = Counter(
        row["segmento"] for row in rows if row["used_for"] == "train"
    ).most_common(1)
    test_rows = [row for row in rows if row["used_for"] == "test"]
    accuracy = np.mean([row["predicted"] == row["segmento"] for row in test_rows])
    assert (
        accuracy
        >= np.mean([row["segmento"] == majority_class for row in test_rows]) + 0.1
    )
    assert quality(lake, segments.MODEL)["accuracy"] == pytest.approx(accuracy)


def test_segment_model_ignores_holdout_labels(spark, awkward, lake):
    customers_df = silver_customers_clean(spark, awkward)
    sales_df = silver_sales_clean(spark, awkward)
    altered_label = F.when(F.col("id_cliente") % 5 == 0, "Mayorista").otherwise(
        F.col("segmento")
    )
    predictions, altered_predictions = (
        dict(
            collect_tuples(
                segments.predict_customer_segments(df, sales_df, lake).select(
                    "id_cliente", "predicted"
                )
            )
        )
        for df in (customers_df, customers_df.withColumn("segmento", altered_label))
    )
    assert predictions == altered_predictions
    assert set(predictions.values()) == {"Premium", "Regular"}


def test_forecast_beats_seasonal_naive_baseline(spark, sample, lake):
    rows = collect_dicts(forecast.store_sales_forecast(spark, sample, lake.root))
    train_rows, holdout_rows, cutoff = split_sales(sample, 28, "tienda")
    revenue = Counter()
    for sale in train_rows + holdout_rows:
        revenue[sale["tienda"], (sale["fecha"] - cutoff).days] += sale["monto"]
    forecasts = {(row["tienda"], (row["fecha"] - cutoff).days): row for row in rows}
    assert forecasts.keys() == {
        (store, horizon)
        for store, day_offset in revenue
        if -28 < day_offset <= 0
        for horizon in range(1, 29)
    }
    assert [row["actual"] for row in forecasts.values()] == pytest.approx(
        [revenue[key] for key in forecasts]
    )
    squared_error = sum((row["forecast"] - row["actual"]) ** 2 for row in rows)
    assert squared_error < sum(
        (revenue[store, -(-horizon % 7)] - revenue[store, horizon]) ** 2
        for store, horizon in forecasts
    )
    assert quality(lake, forecast.MODEL)["rmse"] == pytest.approx(
        np.sqrt(squared_error / len(rows))
    )


def test_forecast_weights_full_store_history(spark):
    cutoff = datetime.date(2026, 6, 30)

    def compute_mean_forecast(*older_sales: tuple[int, float]) -> float:
        daily_sales = [
            ("a", cutoff - datetime.timedelta(age), revenue)
            for age, revenue in [*enumerate([70.0] * 7), *older_sales]
        ]
        forecasts = collect_dicts(
            forecast.forecast_stores(
                create_df(
                    spark, "tienda string, fecha date, revenue double", daily_sales
                ),
                F.lit(cutoff),
            )
        )
        return sum(row["forecast"] for row in forecasts) / len(forecasts)

    assert compute_mean_forecast((400, 7000.0)) > compute_mean_forecast((400, 70.0))
    assert compute_mean_forecast((20_003, 0.0)) == pytest.approx(
        490 / (2 + sum(0.5 ** (age // 7 / 6) for age in range(20_004)))
    )
    assert compute_mean_forecast((10, 0.0)) == pytest.approx(
        490 / (2 + 7 + 4 * 0.5 ** (1 / 6))
    )


def test_forecast_ignores_holdout_amounts(spark, sample, lake):
    sales_df, (*_, cutoff) = silver_sales_clean(spark, sample), split_sales(
        sample, 28, "tienda"
    )
    altered_df = sales_df.withColumn(
        "monto", F.when(F.col("fecha") > cutoff, 1e6).otherwise(F.col("monto"))
    )
    forecasts, altered_forecasts = (
        collect_dicts(forecast.train_and_test(df, lake))
        for df in (sales_df, altered_df)
    )
    assert_same_rows(altered_forecasts, forecasts, ignoring=["actual"])
    assert all(row["forecast"] >= 0 for row in forecasts)


def test_recommendations_beat_popularity_baseline(spark, sample, lake):
    recommended = products_by_customer(
        collect_dicts(recommendations.product_recommendations(spark, sample, lake.root))
    )
    train_products, holdout_products = map(
        products_by_customer, split_sales(sample, 60, "id_producto")[:2]
    )
    buyer_counts = Counter(
        product for products in train_products.values() for product in products
    )
    ranked_products = sorted(
        buyer_counts, key=lambda product: (-buyer_counts[product], product)
    )
    baseline = {
        customer: set(
            islice((item for item in ranked_products if item not in purchased), 5)
        )
        for customer, purchased in train_products.items()
    }
    hits, baseline_hits = (
        sum(
            len(predicted[customer] & holdout_products[customer])
            for customer in train_products
        )
        for predicted in (recommended, baseline)
    )
    assert hits > baseline_hits
    assert quality(lake, recommendations.MODEL) == {
        "n_offers": 5 * len(train_products),
        "hits": hits,
    }


def test_recommendations_exclude_purchased_products_and_ignore_holdout_sales(
    spark, awkward, lake
):
    sales_df, (train_rows, _, cutoff) = silver_sales_clean(spark, awkward), split_sales(
        awkward, 60, "id_producto"
    )
    altered_df = sales_df.withColumn(
        "id_cliente", F.when(F.col("fecha") > cutoff, 1).otherwise(F.col("id_cliente"))
    )
    rows, altered_rows = (
        collect_dicts(recommendations.train_and_test(df, lake))
        for df in (sales_df, altered_df)
    )
    assert_same_rows(altered_rows, rows)
    recommended = products_by_customer(rows)
    catalogue = {row["id_producto"] for row in train_rows}
    for customer, purchased in products_by_customer(train_rows).items():
        assert recommended[customer] <= catalogue - purchased
        ranks = sorted(row["rank_no"] for row in rows if row["id_cliente"] == customer)
        assert ranks == list(range(1, min(5, len(catalogue - purchased)) + 1))


def test_clusters_beat_spend_quintile_baseline_and_are_deterministic(
    spark, sample, lake, configure
):
    assignments_df = clusters.customer_clusters(spark, sample, lake.root)
    customers_pdf = pd.DataFrame(collect_dicts(assignments_df)).merge(
        pd.DataFrame(run_reference_sql("customer_rfm_scores", sample))
    )
    assert len(customers_pdf) == assignments_df.count()
    log_features = np.log1p(customers_pdf[["recency_days", "n_sales", "revenue"]])
    scaled_features = (log_features - log_features.mean()) / log_features.std(ddof=0)

    def compute_inertia(labels: pd.Series) -> float:
        return (
            ((scaled_features - scaled_features.groupby(labels).transform("mean")) ** 2)
            .to_numpy()
            .sum()
        )

    centroids = scaled_features.groupby(customers_pdf["cluster_no"]).mean()
    nearest_cluster = (
        ((scaled_features.to_numpy()[:, None] - centroids.to_numpy()) ** 2)
        .sum(axis=2)
        .argmin(axis=1)
    )
    assert list(centroids.index) == [0, 1, 2, 3, 4]
    assert np.mean(nearest_cluster == customers_pdf["cluster_no"]) >= 0.95
    assert compute_inertia(customers_pdf["cluster_no"]) <= 0.9 * compute_inertia(
        customers_pdf["m_score"]
    )

    configure("spark.sql.shuffle.partitions", "7")
    assert_same_rows(
        collect_dicts(clusters.customer_clusters(spark, sample)),
        collect_dicts(assignments_df),
    )


def test_identical_customers_share_one_cluster(spark):
    schema = "id_cliente bigint, recency_days int, n_sales bigint, revenue double"
    customers_df = create_df(
        spark, schema, [(customer_id, 3, 1, 9.5) for customer_id in range(7)]
    )
    assignments_df = clusters.assign_clusters(
        customers_df, clusters.fit_clusters(customers_df)
    )
    assert {row["cluster_no"] for row in collect_dicts(assignments_df)} == {0}


def test_anomaly_scoring_uses_per_truck_baseline(spark):
    speeds = {"a": range(30, 35), "b": range(80, 85)}
    normal_rows = [
        (truck, "SUR", "ACTIVO", kmh, 10, 70)
        for truck in speeds
        for kmh in speeds[truck]
    ] * 180
    expected_findings = {
        ("a", "SUR", "ACTIVO", 82.5, 10, 70): "odd",
        ("b", "SUR", "ACTIVO", 82.5, 10, 70): "normal",
        ("b", "SUR", "ACTIVO", 999.9, 10, 70): "faulty_sensor",
        ("b", None, None, None, None, None): "incomplete",
    }
    schema = "id_camion string, zona string, estado string, velocidad double, toneladas double, capacidad_patio int"
    readings_df = create_df(spark, schema, [*normal_rows, *expected_findings])
    scored_df = anomalies.score_readings(
        readings_df, anomalies.fit_baseline(readings_df)
    )
    assert {row[:6]: row[-1] for row in collect_tuples(scored_df)} == dict.fromkeys(
        normal_rows, "normal"
    ) | expected_findings


def test_anomaly_scoring_covers_all_edge_case_readings(spark, awkward):
    scored_rows = collect_dicts(anomalies.telemetry_anomaly_scores(spark, awkward))
    assert_same_rows(
        scored_rows,
        run_reference_sql("silver_telemetry_clean", awkward),
        ["score", "measure", "finding"],
    )
    assert all(row["score"] >= 0 for row in scored_rows)
    assert {
        row["finding"] for row in scored_rows if row["velocidad"] in (-1, 999.9)
    } == {"faulty_sensor"}
