"""Predict missing customer segments with a classifier trained on labelled customers."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cartage.functions.bounds import clip
from cartage.functions.retail import CHANNELS, SEGMENTS
from cartage.models.classifier import fit_classifier
from cartage.models.evaluation import model_table
from cartage.plans.silver import silver_customers_clean, silver_sales_clean
from cartage.runtime import materialize
from cartage.sources.lake import Lake

MODEL = "segments"
# Labelled customers whose id is divisible by this value are held out as the test set.
_TEST_SPLIT_MODULUS = 5
# The customer master uses sentinel values such as -1 and 999 for unknown tenure.
_MAX_MONTHS = 600


def predict_customer_segments(
    customers: DataFrame, sales: DataFrame, lake: Lake
) -> DataFrame:
    """Return a ``predicted`` segment for every customer, and save the accuracy on the test split."""
    purchase_features = _purchase_features(sales)
    profile_features = _profile_features()
    is_labelled = F.col("segmento").isin(*SEGMENTS)
    split = F.when(
        is_labelled & (F.col("id_cliente") % _TEST_SPLIT_MODULUS == 0), "test"
    ).when(is_labelled, "train")
    profiles = customers.dropna(subset="id_cliente").withColumns(
        {**profile_features, "used_for": split.otherwise("fill")}
    )
    features_df = materialize(
        profiles.join(purchase_features, "id_cliente", "left").fillna(0, ["purchases"])
    )

    train_df = features_df.where(F.col("used_for") == "train")
    labels = [
        row.segmento
        for row in train_df.groupBy("segmento")
        .count()
        .orderBy(F.desc("count"), "segmento")
        .collect()
    ]
    label_array = F.lit(labels).cast("array<string>")
    if len(labels) > 1:
        examples = train_df.withColumns(
            {
                "label": F.array_position(label_array, F.col("segmento")) - 1,
                "weight": F.lit(1),
            }
        )
        scored = fit_classifier(
            examples, [*profile_features, *purchase_features.columns[1:]]
        ).transform(features_df)
    else:
        scored = features_df.withColumn("prediction", F.lit(0))
    predicted_segment = F.get(label_array, F.col("prediction").cast("int"))
    predictions = scored.select(
        "id_cliente", "segmento", "used_for", predicted_segment.alias("predicted")
    )
    model_table(lake, MODEL, "quality").replace(
        _evaluate_accuracy(predictions, commonest=F.get(label_array, 0))
    )
    return predictions


def missing_segment_model(
    spark: SparkSession, data_dir: str, lake_dir: str | None = None
) -> DataFrame:
    """Predict segments missing from the customer master using purchase behaviour, city and tenure."""
    customers = silver_customers_clean(spark, data_dir)
    sales = silver_sales_clean(spark, data_dir)
    return predict_customer_segments(customers, sales, Lake(spark, lake_dir))


def _profile_features() -> dict[str, Column]:
    tenure_months = F.when(
        F.col("antiguedad_meses").between(0, _MAX_MONTHS), F.col("antiguedad_meses")
    )
    return {
        "city": F.col("ciudad"),
        "half_years": F.ceil(tenure_months / 6).cast("string"),
    }


def _purchase_features(sales: DataFrame) -> DataFrame:
    channel = F.upper(F.trim("canal"))
    return sales.groupBy("id_cliente").agg(
        F.log1p(F.count("*")).alias("purchases"),
        (4 * F.avg(F.log(clip("cantidad", 1, 1000)))).alias("bulk"),
        (30 * F.avg(clip("descuento", 0, 1))).alias("discounts"),
        *(
            (4 * F.avg((channel == name).cast("int"))).alias(f"via_{name}")
            for name in CHANNELS
        ),
    )


def _evaluate_accuracy(predictions: DataFrame, commonest: Column) -> DataFrame:
    """Compute test accuracy for the model and for a baseline that always predicts the majority class."""
    return predictions.where(F.col("used_for") == "test").agg(
        F.count("*").alias("n_held_out"),
        F.avg((F.col("predicted") == F.col("segmento")).cast("int")).alias("accuracy"),
        F.avg((commonest == F.col("segmento")).cast("int")).alias("baseline_accuracy"),
    )
