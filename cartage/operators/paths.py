"""Shortest paths from every cell of the map grid to the nearest of many goals.

Relaxing all edges in lockstep takes one Spark job per edge of the longest path. Instead, the grid is partitioned
into square tiles, each task runs Dijkstra's algorithm on a whole tile, and only routes that leave a tile wait for
the next iteration. The tiling shifts by half a tile each iteration, so roads along tile boundaries add no overhead.
"""

import heapq
import sys
from collections import defaultdict
from itertools import cycle

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame, GroupedData
from pyspark.sql import functions as F

from cartage.operators.dedup import keep_least
from cartage.runtime import materialize

# Pickle this module by value so the tile solver also runs on executors that do not have the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

_TILE_KEYS = ["tile_y", "tile_x"]
# A route leads from cell (y, x) to a goal. It is pending until that cell's incoming edges have been relaxed.
_ROUTE_COLUMNS = ["cost", "goal_y", "goal_x", "y", "x"]
_ROUTE_SCHEMA = "cost bigint, goal_y int, goal_x int, y int, x int, pending boolean"
_EDGE_COLUMNS = ["to_y", "to_x", "from_y", "from_x", "cost"]


def find_nearest_goals(
    edges: DataFrame, goals: DataFrame, tile_size: int = 64
) -> DataFrame:
    """Return ``y``, ``x``, ``cost``, ``goal_y`` and ``goal_x`` for every cell that can reach a goal.

    ``edges`` holds directed edges (``from_y``, ``from_x``, ``to_y``, ``to_x``) with a non-negative ``cost`` and is
    scanned in every iteration. ``goals`` has ``y`` and ``x``. Ties go to the goal with the lowest coordinates.
    """
    initial_cols = [
        F.lit(0).cast("bigint").alias("cost"),
        F.col("y").alias("goal_y"),
        F.col("x").alias("goal_x"),
    ]
    routes = goals.select(*initial_cols, "y", "x", F.lit(True).alias("pending"))
    for offset in cycle([tile_size // 2, 0]):
        pending = _with_tile(routes.where("pending"), "y", "x", tile_size, offset)
        if pending.isEmpty():
            break
        tile_routes = _group_by_pending_tiles(
            pending, _with_tile(routes, "y", "x", tile_size, offset)
        )
        tile_edges = _group_by_pending_tiles(
            pending, _with_tile(edges, "to_y", "to_x", tile_size, offset)
        )
        new_routes = tile_routes.cogroup(tile_edges).applyInPandas(
            _make_tile_solver(tile_size, offset), _ROUTE_SCHEMA
        )
        routes = materialize(keep_least(routes.unionByName(new_routes), ["y", "x"]))
    return routes.drop("pending")


def _with_tile(
    rows: DataFrame, y_col: str, x_col: str, tile_size: int, offset: int
) -> DataFrame:
    tile_y, tile_x = (
        F.floor((F.col(axis) + offset) / tile_size) for axis in (y_col, x_col)
    )
    return rows.withColumns({"tile_y": tile_y, "tile_x": tile_x})


def _group_by_pending_tiles(pending: DataFrame, rows: DataFrame) -> GroupedData:
    return rows.join(pending.select(_TILE_KEYS), _TILE_KEYS, "left_semi").groupBy(
        _TILE_KEYS
    )


def _make_tile_solver(tile_size: int, offset: int):
    def solve_tile(
        tile: tuple, routes: pd.DataFrame, edges: pd.DataFrame
    ) -> pd.DataFrame:
        """Run Dijkstra's algorithm backwards from the pending routes. Cells reached outside the tile stay pending."""
        incoming_edges = defaultdict(list)
        for to_y, to_x, *edge in edges[_EDGE_COLUMNS].itertuples(index=False):
            incoming_edges[to_y, to_x].append(edge)
        best_routes = {
            route[3:]: route
            for route in routes[_ROUTE_COLUMNS].itertuples(index=False, name=None)
        }
        queue = sorted(
            routes.loc[routes["pending"], _ROUTE_COLUMNS].itertuples(
                index=False, name=None
            )
        )
        new_routes = []
        while queue:
            cost, goal_y, goal_x, y, x = route = heapq.heappop(queue)
            if route > best_routes[y, x]:
                continue
            is_outside_tile = (
                (y + offset) // tile_size,
                (x + offset) // tile_size,
            ) != tile
            new_routes.append((*route, is_outside_tile))
            for from_y, from_x, edge_cost in incoming_edges.get((y, x), ()):
                candidate = (cost + edge_cost, goal_y, goal_x, from_y, from_x)
                if (from_y, from_x) not in best_routes or candidate < best_routes[
                    from_y, from_x
                ]:
                    best_routes[from_y, from_x] = candidate
                    heapq.heappush(queue, candidate)
        return pd.DataFrame(new_routes, columns=[*_ROUTE_COLUMNS, "pending"])

    return solve_tile
