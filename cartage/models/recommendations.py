"""Recommend new products to each customer based on co-purchase history.

Uses item-to-item collaborative filtering (Deshpande and Karypis, 2004). The model is a short list of neighbours
per product, so the cost per customer scales with their purchase history rather than the catalogue size.
"""

import math

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cartage.models.evaluation import last_training_day, model_table
from cartage.operators.cooccurrence import top_partners_by_surplus
from cartage.operators.frames import union_all
from cartage.operators.joins import lookup_join
from cartage.operators.ranking import top_n_per_group, with_row_number
from cartage.plans import layout
from cartage.plans.silver import silver_sales_clean
from cartage.runtime import materialize, run_concurrently
from cartage.sources.lake import Lake

MODEL = "recommendations"
HOLDOUT_DAYS = 60
# Sum scores as scaled integers so that totals and ties are deterministic across runs.
_VOTE_SCALE = 1e9


def recommend(sales: DataFrame, top_n: int = 5, n_neighbours: int = 20) -> DataFrame:
    """Return each customer's ``top_n`` unpurchased products, padding short lists with best-sellers.

    All product pairs are scored, and each product contributes to the scores of its top ``n_neighbours`` neighbours.
    """
    purchases = materialize(
        sales.groupBy("id_cliente", F.col("id_producto").alias("item")).agg(
            F.log1p(F.count("*")).alias("liking")
        )
    )
    histories = materialize(
        purchases.groupBy("id_cliente").agg(F.collect_list("item").alias("items"))
    )
    exploded = histories.select(
        (F.size("items") - 1).alias("others"), F.explode("items").alias("item")
    )
    item_stats = materialize(
        exploded.groupBy("item").agg(
            F.count("*").alias("buyers"), F.sum("others").alias("contacts")
        )
    )
    neighbours, popular_items = run_concurrently(
        sales.sparkSession,
        lambda: materialize(_find_item_neighbours(histories, item_stats, n_neighbours)),
        lambda: materialize(_build_popularity_fallback(item_stats)),
    )

    # Take (purchased product count + `top_n`) best-sellers so that enough remain after excluding past purchases.
    ranks = histories.select(
        "id_cliente",
        F.explode(F.sequence(F.lit(1), F.size("items") + top_n)).alias("place"),
    )
    candidate_lists = union_all(
        df.select("id_cliente", "liking", "ballot")
        for df in (
            lookup_join(purchases, neighbours, ["item"], "inner"),
            lookup_join(ranks, popular_items, ["place"], "inner").withColumn(
                "liking", F.lit(1.0)
            ),
            purchases.withColumn("ballot", F.array(_vote("item", F.lit(None)))),
        )
    )
    # Explode candidate arrays after repartitioning to shuffle fewer rows. A null `vote` marks a purchased product.
    candidates = candidate_lists.repartition("id_cliente").select(
        "id_cliente", "liking", F.inline("ballot")
    )
    scores = candidates.groupBy("id_cliente", "id_producto").agg(
        F.sum((F.col("liking") * F.col("vote") * _VOTE_SCALE).cast("bigint")).alias(
            "score"
        ),
        F.bool_or(F.col("vote").isNull()).alias("bought"),
    )
    top_items = top_n_per_group(
        scores.where(~F.col("bought")),
        ["id_cliente"],
        [F.desc("score"), "id_producto"],
        top_n,
    )
    return top_items.select("id_cliente", "rank_no", "id_producto")


def train_and_test(sales: DataFrame, lake: Lake) -> DataFrame:
    """Train with the latest 60 days held out, overwrite the offers table, and save the holdout hit count."""
    valid_sales = materialize(
        sales.dropna(subset=["fecha", "id_producto"]).select(
            "id_cliente", "id_producto", "fecha"
        )
    )
    is_train = F.col("fecha") <= last_training_day(valid_sales, "fecha", HOLDOUT_DAYS)
    offers = lake.table(layout.GOLD_OFFERS).replace(
        recommend(valid_sales.where(is_train))
    )
    holdout = (
        valid_sales.where(~is_train)
        .select("id_cliente", "id_producto", F.lit(True).alias("hit"))
        .distinct()
    )
    offers_with_hits = offers.join(holdout, ["id_cliente", "id_producto"], "left")
    metrics = offers_with_hits.agg(
        F.count("*").alias("n_offers"), F.count("hit").alias("hits")
    )
    model_table(lake, MODEL, "quality").replace(metrics)
    return offers


def product_recommendations(
    spark: SparkSession, data_dir: str, lake_dir: str | None = None
) -> DataFrame:
    """Recommend five new products to each customer based on purchase history."""
    return train_and_test(silver_sales_clean(spark, data_dir), Lake(spark, lake_dir))


def _find_item_neighbours(
    histories: DataFrame, item_stats: DataFrame, n_neighbours: int
) -> DataFrame:
    """Collect each product's neighbours into ``ballot``, scored by observed minus expected co-purchases.

    Subtracting the expected count corrects for popularity bias; otherwise best-sellers would dominate every list.
    """
    n_products, total_pairs = item_stats.agg(F.count("*"), F.sum("contacts")).first()
    weights = item_stats.select(
        "item", (F.col("contacts") / math.sqrt(total_pairs or 1)).alias("weight")
    )
    pairs = top_partners_by_surplus(
        histories, n_products, min_count=2, size=n_neighbours, weights=weights
    ).join(item_stats, "item")
    # A shrinkage term of ten buyers damps the similarity scores of products with low support.
    similarity = F.col("surplus") / (F.col("buyers") + 10)
    return (
        pairs.where(similarity > 0)
        .groupBy("item")
        .agg(F.collect_list(_vote("partner", similarity)).alias("ballot"))
    )


def _build_popularity_fallback(item_stats: DataFrame) -> DataFrame:
    """Return one fallback candidate per popularity rank (``place``), with a score only large enough to break ties."""
    ranked = with_row_number(
        item_stats.withColumn("rarity", -F.col("buyers")),
        [],
        ["rarity", "item"],
        "place",
    )
    return ranked.select(
        F.col("place").cast("int"),
        F.array(_vote("item", 1e-4 / F.col("place"))).alias("ballot"),
    )


def _vote(product_col: str, score: Column) -> Column:
    return F.struct(
        F.col(product_col).alias("id_producto"), score.cast("double").alias("vote")
    )
