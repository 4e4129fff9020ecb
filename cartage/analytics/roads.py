"""Road network reports derived from fleet GPS positions: traffic, congestion and workshop travel times."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cartage.analytics.tracks import build_continuous_legs, filter_valid_positions
from cartage.functions.exact import mean
from cartage.functions.fleet import MAINTENANCE, is_alert
from cartage.functions.geo import grid_cell, position_to_cell
from cartage.operators.components import connected_components
from cartage.operators.joins import lookup_join
from cartage.operators.paths import find_nearest_goals
from cartage.runtime import materialize, run_concurrently
from cartage.sources.payloads import load_events

_HOT_MIN_EVENTS = 5
# Adjacency is symmetric, so four of the eight neighbour offsets cover every edge.
_NEIGHBOUR_OFFSETS = [(0, 1), (1, -1), (1, 0), (1, 1)]


def heatmap(events: DataFrame) -> DataFrame:
    """Compute event, truck, alert and maintenance counts and mean speed for each grid cell with events."""
    cell = position_to_cell(F.col("lat"), F.col("lon"))
    by_cell = filter_valid_positions(events).groupBy(*_coordinates(cell, "cell"))
    return by_cell.agg(
        F.count("*").alias("n_events"),
        F.count_distinct("id_camion").alias("trucks"),
        F.count_if(is_alert()).alias("alerts"),
        F.count_if(F.col("estado") == MAINTENANCE).alias("n_maintenance"),
        mean("velocidad").alias("mean_speed"),
    )


def hotspots(cells: DataFrame) -> DataFrame:
    """Cluster the heatmap's hot cells into connected components, each identified by its minimum cell.

    A cell is hot if it meets the minimum event count and at least half are alerts. Adjacency includes diagonals.
    """
    y, x = F.col("cell_y"), F.col("cell_x")
    is_hot = (F.col("n_events") >= _HOT_MIN_EVENTS) & (
        2 * F.col("alerts") >= F.col("n_events")
    )
    hot_cells = materialize(
        cells.where(is_hot).select(y, x, "alerts", grid_cell(y, x).alias("node"))
    )
    neighbours = F.array(*(grid_cell(y + dy, x + dx) for dy, dx in _NEIGHBOUR_OFFSETS))
    edges = hot_cells.select(F.col("node").alias("a"), F.explode(neighbours).alias("b"))
    components = connected_components(
        edges.join(hot_cells.select(F.col("node").alias("b")), "b", "left_semi")
    )
    members = materialize(
        hot_cells.join(components, "node", "left").withColumn(
            "root", F.coalesce("root", "node")
        )
    )
    totals = members.groupBy("root").agg(
        F.count("*").alias("hotspot_cells"), F.sum("alerts").alias("hotspot_alerts")
    )
    return lookup_join(members, totals, ["root"]).select(
        y, x, *_coordinates(F.col("root"), "hotspot"), "hotspot_cells", "hotspot_alerts"
    )


def build_road_edges(events: DataFrame) -> DataFrame:
    """Build directed edges between cells from observed truck movements, with the minimum travel time as ``cost``."""
    origin = position_to_cell(F.col("previous.lat"), F.col("previous.lon"))
    target = position_to_cell(F.col("lat"), F.col("lon"))
    transitions = (
        build_continuous_legs(events)
        .rows()
        .where(F.col("previous").isNotNull() & ~F.col("jump") & (origin != target))
    )
    by_edge = transitions.groupBy(
        *_coordinates(origin, "from"), *_coordinates(target, "to")
    )
    return by_edge.agg(F.min("n_seconds").alias("cost"))


def times_to_workshop(events: DataFrame) -> DataFrame:
    """Compute the shortest travel time from each cell to a cell with maintenance events, or null if unreachable."""
    required_cols = [
        "particion",
        "posicion",
        "id_camion",
        "event_time",
        "lat",
        "lon",
        "estado",
        "velocidad",
    ]
    positions = materialize(filter_valid_positions(events).select(required_cols))
    cells, edges = run_concurrently(
        events.sparkSession,
        lambda: materialize(
            heatmap(positions).select("cell_y", "cell_x", "n_maintenance")
        ),
        lambda: materialize(build_road_edges(positions)),
    )
    workshops = cells.where(F.col("n_maintenance") > 0).select(
        F.col("cell_y").alias("y"), F.col("cell_x").alias("x")
    )
    routes = find_nearest_goals(edges, workshops).select(
        F.col("y").alias("cell_y"),
        F.col("x").alias("cell_x"),
        F.col("cost").alias("n_seconds"),
        F.col("goal_y").alias("workshop_y"),
        F.col("goal_x").alias("workshop_x"),
    )
    return cells.drop("n_maintenance").join(routes, ["cell_y", "cell_x"], "left")


def position_heatmap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a grid heatmap of traffic, speed, alerts and maintenance from live truck positions."""
    return heatmap(load_events(spark, data_dir))


def delay_hotspots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster adjacent grid cells with high delay alert rates into congestion hotspots."""
    return hotspots(position_heatmap(spark, data_dir))


def workshop_travel_times(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the shortest travel time from each grid cell to a workshop, based on observed fleet movements."""
    return times_to_workshop(load_events(spark, data_dir))


def _coordinates(cell: Column, prefix: str) -> list[Column]:
    return [cell["y"].alias(f"{prefix}_y"), cell["x"].alias(f"{prefix}_x")]
