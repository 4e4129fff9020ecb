"""Market basket analysis. A basket is the set of distinct products per customer, day and store."""

import math
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cartage.operators.cooccurrence import top_partners
from cartage.operators.itemsets import find_frequent_itemsets
from cartage.plans.silver import silver_sales_clean
from cartage.runtime import materialize


@dataclass(frozen=True)
class Baskets:
    """Materialized baskets as ``items`` arrays, and the number of baskets containing each ``item``."""

    sets: DataFrame
    products: DataFrame

    @classmethod
    def of(cls, sales: DataFrame) -> "Baskets":
        """Build baskets from sales. Items are deduplicated before the shuffle, so the catalogue bounds basket size."""
        line_items = sales.dropna(subset=["fecha", "tienda", "id_producto"])
        baskets = line_items.groupBy("id_cliente", "fecha", "tienda").agg(
            F.collect_set("id_producto").alias("items")
        )
        itemsets = materialize(baskets.select(F.sort_array("items").alias("items")))
        items = itemsets.select(F.explode("items").alias("item"))
        return cls(itemsets, items.groupBy("item").agg(F.count("*").alias("n_item")))


def product_affinities(
    sales: DataFrame, size: int = 5, min_together: int = 2
) -> DataFrame:
    """Return the top co-purchased products for each product, with association rule confidence and lift."""
    baskets = Baskets.of(sales)
    item_counts = materialize(baskets.products)
    top_pairs = top_partners(baskets.sets, item_counts.count(), min_together, size)
    confidence = F.col("n_together") / F.col("n_item")
    return (
        top_pairs.join(item_counts, "item")
        .join(item_counts.toDF("partner", "n_partner"), "partner")
        .select(
            F.col("item").alias("id_producto"),
            "rank_no",
            F.col("partner").alias("partner_id"),
            "n_together",
            confidence.alias("confidence"),
            (confidence * baskets.sets.count() / F.col("n_partner")).alias("lift"),
        )
    )


def frequent_bundles(
    sales: DataFrame, max_size: int = 5, one_in: int = 5000, min_baskets: int = 3
) -> DataFrame:
    """Find itemsets of 2 to ``max_size`` products with support >= ``1 / one_in`` and count >= ``min_baskets``."""
    baskets = Baskets.of(sales)
    n_baskets = baskets.sets.count()
    min_count = max(min_baskets, math.ceil(n_baskets / one_in))
    return find_frequent_itemsets(baskets.sets, min_count, max_size).select(
        F.col("items").alias("products"),
        F.size("items").alias("set_size"),
        F.col("n_sets").alias("n_baskets"),
        (F.col("n_sets") / n_baskets).alias("support"),
    )


def product_affinity_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the top five co-purchased products for each product, for placement and cross-selling."""
    return product_affinities(silver_sales_clean(spark, data_dir))


def frequent_product_sets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find all sets of two to five products that are frequently bought together."""
    return frequent_bundles(silver_sales_clean(spark, data_dir))
