"""Compute exact item co-occurrence counts without exploding large baskets into pairs.

A single basket of the walk-in account can contain the whole catalogue, which would produce billions of pairs.
Instead, items are hashed into blocks, and the co-occurrence matrix is partitioned into one tile per block pair.
Each tile receives only the basket items in its two blocks. A task accumulates them in a bounded-size matrix
and returns only the requested counts, so the work for a large basket is distributed across all tiles.
A small basket whose items all fall in different blocks still costs one row per pair; identical rows are aggregated.
"""

import math
import sys
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cartage.operators.frames import empty_frame
from cartage.operators.ranking import top_n_per_group
from cartage.runtime import get_parallelism, get_shuffle_partitions

# Pickle this module by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# A tile with this many items per side takes 32 MB.
_BLOCK_ITEMS = 2048
# A basket that covers at least this many cells of a tile is added in a single submatrix update.
RECTANGLE_CELLS = 1024
_TILE_KEYS = ["row_block", "column_block"]
_PAIRS_SCHEMA = "item bigint, partner bigint, n_together bigint, surplus double"


def count_pairs(baskets: DataFrame, n_items: int, min_count: int) -> DataFrame:
    """Return ``item``, ``partner`` and ``n_together`` for pairs in at least ``min_count`` baskets, in both directions.

    ``baskets`` has an ``items`` array of distinct ids, and an optional ``n_sets`` count for pre-aggregated rows.
    ``n_items`` is the catalogue size.
    """
    return _count_by_tile(baskets, n_items, min_count).drop("surplus")


def top_partners(
    baskets: DataFrame, n_items: int, min_count: int, size: int
) -> DataFrame:
    """Return each item's top ``size`` pairs from ``count_pairs`` with ``rank_no``, breaking ties by lowest id."""
    return top_partners_by_surplus(baskets, n_items, min_count, size, None).drop(
        "surplus"
    )


def top_partners_by_surplus(
    baskets: DataFrame,
    n_items: int,
    min_count: int,
    size: int,
    weights: DataFrame | None,
) -> DataFrame:
    """Like ``top_partners``, but rank by ``surplus``: the pair count minus the product of the two item weights.

    ``weights`` has columns ``item`` and ``weight``. Pairs are scored within each tile before top-N pruning.
    """
    top_pairs_per_tile = _count_by_tile(baskets, n_items, min_count, size, weights)
    return top_n_per_group(
        top_pairs_per_tile, ["item"], [F.desc("surplus"), "partner"], size
    )


def _count_by_tile(
    baskets: DataFrame,
    n_items: int,
    min_count: int,
    top_n: int | None = None,
    weights: DataFrame | None = None,
) -> DataFrame:
    def count_tile(
        tile_key: tuple[pa.Scalar, ...], batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        row_items, column_items, counts, item_weights = _build_count_matrix(batches)
        if tile_key[0] == tile_key[1]:
            counts[row_items[:, None] == column_items] = 0
        else:
            yield _select_pairs(
                column_items, row_items, counts.T, item_weights, min_count, top_n
            )
        yield _select_pairs(
            row_items, column_items, counts, item_weights, min_count, top_n
        )

    n_partitions = min(
        get_shuffle_partitions(baskets.sparkSession),
        2 * get_parallelism(baskets.sparkSession),
    )
    n_blocks = max(math.ceil(n_items / _BLOCK_ITEMS), math.isqrt(4 * n_partitions))
    weights = (
        empty_frame(baskets.sparkSession, "struct<item: bigint, weight: double>")
        if weights is None
        else weights
    )
    inputs = _tile_inputs(baskets, n_blocks).unionByName(
        _tile_weights(weights, n_blocks), allowMissingColumns=True
    )
    # Small inputs can be expensive here, so set the partition count to stop AQE from coalescing by size.
    return (
        inputs.repartition(n_partitions, *_TILE_KEYS)
        .groupBy(_TILE_KEYS)
        .applyInArrow(count_tile, _PAIRS_SCHEMA)
    )


def _tile_weights(weights: DataFrame, n_blocks: int) -> DataFrame:
    """Replicate each block's item weights to every tile that includes the block."""
    by_block = weights.groupBy(F.pmod(F.xxhash64("item"), n_blocks).alias("own"))
    block_weights = by_block.agg(
        F.collect_list(F.struct("item", "weight")).alias("weights")
    )
    replicated = block_weights.withColumn(
        "other", F.explode(F.sequence(F.lit(0), F.lit(n_blocks - 1)))
    )
    return replicated.select(
        F.least("own", "other"), F.greatest("own", "other"), "weights"
    ).toDF(*_TILE_KEYS, "weights")


def _tile_inputs(baskets: DataFrame, n_blocks: int) -> DataFrame:
    """Split baskets into per-tile item lists, aggregating identical inputs to limit skew from popular items."""

    def get_block_id(item):
        return F.pmod(F.xxhash64(item), n_blocks)

    def build_block(block_id):
        return F.struct(
            block_id.alias("block"),
            F.filter("items", lambda item: get_block_id(item) == block_id).alias(
                "items"
            ),
        )

    item_blocks = F.transform(
        F.array_sort(F.array_distinct(F.transform("items", get_block_id))), build_block
    )
    return (
        baskets.where(F.size("items") > 1)
        .select(
            item_blocks.alias("pieces"),
            "n_sets" if "n_sets" in baskets.columns else F.lit(1).alias("n_sets"),
        )
        .select("pieces", "n_sets", F.explode_outer("pieces").alias("row"))
        .select("row", "n_sets", F.explode_outer("pieces").alias("column"))
        .where(F.col("row.block") <= F.col("column.block"))
        .where((F.col("row.block") < F.col("column.block")) | (F.size("row.items") > 1))
        .groupBy(
            F.col("row.block").alias("row_block"),
            F.col("column.block").alias("column_block"),
            F.col("row.items").alias("row_items"),
            F.col("column.items").alias("column_items"),
        )
        .agg(F.sum("n_sets").alias("n_sets"))
    )


def _build_count_matrix(
    batches: Iterator[pa.RecordBatch],
) -> tuple[np.ndarray, np.ndarray, np.ndarray, dict[int, float]]:
    """Return a tile's row items, column items, count matrix and item weights."""
    row_items = column_items = np.empty(0, np.int64)
    counts = np.zeros((0, 0), np.int64)
    item_weights = {}
    for batch in batches:
        item_weights.update(
            zip(
                *(
                    column.to_pylist()
                    for column in batch["weights"].flatten().flatten()
                ),
                strict=True
            )
        )
        basket_batch = batch.filter(batch["n_sets"].is_valid())
        row_lists, column_lists = (
            basket_batch["row_items"],
            basket_batch["column_items"],
        )
        rows, row_items = _index_items(row_lists.flatten().to_numpy(), row_items)
        columns, column_items = _index_items(
            column_lists.flatten().to_numpy(), column_items
        )
        if counts.shape != (len(row_items), len(column_items)):
            counts = np.pad(
                counts,
                [
                    (0, len(row_items) - counts.shape[0]),
                    (0, len(column_items) - counts.shape[1]),
                ],
            )
        heights, widths = (
            lists.value_lengths().to_numpy().astype(np.int64)
            for lists in (row_lists, column_lists)
        )
        _accumulate_sets(
            counts, rows, heights, columns, widths, basket_batch["n_sets"].to_numpy()
        )
    return row_items, column_items, counts, item_weights


def _accumulate_sets(
    counts: np.ndarray,
    rows: np.ndarray,
    heights: np.ndarray,
    columns: np.ndarray,
    widths: np.ndarray,
    n_sets: np.ndarray,
) -> None:
    """For each basket i, add ``n_sets[i]`` to ``counts`` at the next ``heights[i]`` rows and ``widths[i]`` columns."""
    row_ends = np.cumsum(heights)
    column_ends = np.cumsum(widths)
    is_large = heights * widths >= RECTANGLE_CELLS
    for i in np.flatnonzero(is_large):
        basket_rows = rows[row_ends[i] - heights[i] : row_ends[i]]
        basket_columns = columns[column_ends[i] - widths[i] : column_ends[i]]
        counts[np.ix_(basket_rows, basket_columns)] += n_sets[i]

    # Vectorize across small baskets: each iteration updates one row of every basket that has rows left.
    basket_idx = np.repeat(np.arange(len(widths)), widths)
    for offset in range(heights[~is_large].max(initial=0)):
        is_active = (offset < heights[basket_idx]) & ~is_large[basket_idx]
        basket_idx = basket_idx[is_active]
        columns = columns[is_active]
        np.add.at(
            counts.reshape(-1),
            rows[row_ends[basket_idx] - 1 - offset] * counts.shape[1] + columns,
            n_sets[basket_idx],
        )


def _index_items(
    items: np.ndarray, vocabulary: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the indices of ``items`` and the updated vocabulary, with unseen items appended."""
    codes, updated_vocabulary = pd.factorize(np.concatenate([vocabulary, items]))
    return codes[len(vocabulary) :], updated_vocabulary


def _select_pairs(
    items: np.ndarray,
    partners: np.ndarray,
    counts: np.ndarray,
    item_weights: dict[int, float],
    min_count: int,
    top_n: int | None,
) -> pa.RecordBatch:
    """Return pairs with a count of at least ``min_count``, optionally limited to each item's ``top_n`` by surplus."""
    rows, columns = np.nonzero(counts >= min_count)
    row_weights, column_weights = (
        np.array([item_weights.get(item, 0.0) for item in ids.tolist()])
        for ids in (items, partners)
    )
    pair_counts = counts[rows, columns]
    surplus = pair_counts - row_weights[rows] * column_weights[columns]
    pairs = pa.record_batch(
        {
            "item": items[rows],
            "partner": partners[columns],
            "n_together": pair_counts,
            "surplus": surplus,
        }
    )
    if top_n is None:
        return pairs
    sort_order = np.lexsort((partners[columns], -surplus, rows))
    return pairs.take(
        sort_order[np.arange(len(rows)) - np.searchsorted(rows, rows) < top_n]
    )
