"""Mine frequent itemsets up to a maximum size.

MLlib's FP-growth has no size limit: a few large baskets that share forty products generate 2^40 itemsets.
This implementation drops infrequent items, then extends itemsets one item at a time. Within a basket, only
frequent itemsets are extended, and only by items that form a frequent pair with every member. A basket's
output is therefore bounded by the number of viable candidates, regardless of its size.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cartage.operators.cooccurrence import count_pairs
from cartage.operators.frames import union_all, with_computed_once
from cartage.operators.joins import lookup_join
from cartage.runtime import materialize


def find_frequent_itemsets(
    baskets: DataFrame, min_count: int, max_size: int
) -> DataFrame:
    """Return ``items`` and ``n_sets`` for itemsets of size 2 to ``max_size`` found in at least ``min_count`` baskets.

    ``baskets`` must have an ``items`` array of distinct ids in ascending order. It is scanned more than once.
    """
    item_counts = (
        baskets.select(F.explode("items").alias("item")).groupBy("item").count()
    )
    frequent_items = materialize(
        item_counts.where(F.col("count") >= min_count).select("item")
    )
    baskets = materialize(
        _restrict_to_items(
            baskets.select("items", F.lit(1).alias("n_sets")), frequent_items, 2
        )
    )
    pairs = count_pairs(baskets, frequent_items.count(), min_count).where(
        F.col("item") < F.col("partner")
    )
    levels = [
        materialize(
            pairs.select(
                F.array("item", "partner").alias("items"),
                F.col("n_together").alias("n_sets"),
            )
        )
    ]
    pair_extensions = materialize(_get_allowed_extensions(levels[0]))

    # A branch is a `prefix` shared by `n_sets` baskets, with its candidate extension items in `rest`.
    paired_items = materialize(
        levels[0].select(F.explode("items").alias("item")).distinct()
    )
    suffixes = _restrict_to_items(baskets, paired_items, 3).withColumnRenamed(
        "items", "rest"
    )
    branches = _prune_branches(
        _expand_branches(
            suffixes.withColumn("prefix", F.array().cast("array<bigint>"))
        ),
        pair_extensions,
        _last_item(),
        2,
    )
    for size in range(3, max_size + 1):
        # Apriori property: a frequent itemset needs `size` frequent subsets at the previous level.
        if levels[-1].count() < size:
            break
        if size > 3:
            branches = _prune_branches(
                branches,
                materialize(_get_allowed_extensions(levels[-1])),
                F.col("prefix"),
                2,
            )
        expanded = _prune_branches(
            _expand_branches(branches), pair_extensions, _last_item(), 1
        )
        branches = materialize(
            expanded.groupBy("prefix", "rest").agg(F.sum("n_sets").alias("n_sets"))
        )
        levels.append(
            materialize(_count_extensions(branches).where(F.col("n_sets") >= min_count))
        )
    return union_all(levels)


def _restrict_to_items(
    baskets: DataFrame, allowed_items: DataFrame, min_size: int
) -> DataFrame:
    """Filter baskets to ``allowed_items``, drop those smaller than ``min_size``, and aggregate duplicates."""
    distinct_baskets = (
        baskets.where(F.size("items") >= min_size)
        .groupBy("items")
        .agg(F.sum("n_sets").alias("n_sets"))
    )
    hashed = with_computed_once(
        distinct_baskets, "name", F.unhex(F.sha2(F.col("items").cast("string"), 256))
    )
    basket_items = lookup_join(
        hashed.select("name", "n_sets", F.explode("items").alias("item")),
        allowed_items,
        ["item"],
        "inner",
    )
    filtered = basket_items.groupBy("name", "n_sets").agg(
        F.sort_array(F.collect_list("item")).alias("items")
    )
    return (
        filtered.where(F.size("items") >= min_size)
        .groupBy("items")
        .agg(F.sum("n_sets").alias("n_sets"))
    )


def _get_allowed_extensions(itemsets: DataFrame) -> DataFrame:
    """For each prefix (``stem``), collect the ``allowed`` items that extend it to one of ``itemsets``."""
    prefix = F.slice("items", 1, F.size("items") - 1)
    return itemsets.groupBy(prefix.alias("stem")).agg(
        F.collect_list(F.element_at("items", -1)).alias("allowed")
    )


def _expand_branches(branches: DataFrame) -> DataFrame:
    """Branch on each item of ``rest`` but the last, appending it to ``prefix`` and keeping later items as ``rest``."""
    extension_items = F.slice("rest", 1, F.size("rest") - 1)
    return branches.select(
        "*", F.posexplode(extension_items).alias("place", "item")
    ).select(
        F.array_append("prefix", F.col("item")).alias("prefix"),
        F.slice("rest", F.col("place") + 2, F.size("rest")).alias("rest"),
        "n_sets",
    )


def _prune_branches(
    branches: DataFrame, extensions: DataFrame, join_key: Column, min_remaining: int
) -> DataFrame:
    """Filter ``rest`` to the extensions of ``join_key``, and drop branches with under ``min_remaining`` items left."""
    joined = lookup_join(
        branches.withColumn("stem", join_key), extensions, ["stem"], "inner"
    )
    pruned = with_computed_once(joined, "kept", F.array_intersect("rest", "allowed"))
    return pruned.where(F.size("kept") >= min_remaining).select(
        "prefix", F.sort_array("kept").alias("rest"), "n_sets"
    )


def _count_extensions(branches: DataFrame) -> DataFrame:
    extended = branches.select("prefix", F.explode("rest").alias("item"), "n_sets")
    return extended.groupBy(F.array_append("prefix", F.col("item")).alias("items")).agg(
        F.sum("n_sets").alias("n_sets")
    )


def _last_item() -> Column:
    return F.slice("prefix", -1, 1)
