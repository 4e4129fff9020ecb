"""Nearest-neighbour search for a relief truck to replace one that is delayed or in maintenance.

A 3D grid index avoids cross joining reports with the whole fleet. Each report is joined only to trucks in the eight
surrounding cubes and the same minute bucket. The best match is guaranteed to be the nearest truck if it is within half
a cube's side. Unmatched reports are retried with larger cubes, the largest of which cover the globe. Denser fleets
start with smaller cubes, so the number of candidates per report is roughly independent of fleet size. Cartesian
coordinates need no special handling at the poles or the antimeridian.
"""

from itertools import product

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cartage.analytics.tracks import extract_gps_fixes
from cartage.functions.fleet import ACTIVE, DELAYED, MAINTENANCE
from cartage.functions.geo import EARTH_RADIUS_KM, great_circle_km
from cartage.functions.utc import HOUR, MINUTE, period_number
from cartage.operators.frames import union_all
from cartage.operators.joins import bloom_filter_matches
from cartage.operators.sequences import Sequences
from cartage.runtime import materialize
from cartage.sources.payloads import load_events

# A GPS fix older than this many seconds is too stale to locate the truck.
MAX_FIX_AGE_SECONDS = 300

_RADIUS_GROWTH_FACTOR = 8
_SEARCH_RADII_KM = [0.6 * _RADIUS_GROWTH_FACTOR**step for step in range(6)]
# Target occupancy of a typical truck's cube. Cubes shrink to meet it, but never below GPS precision.
_TRUCKS_PER_CUBE = 32
_MIN_RADIUS_KM = 0.001


def nearest_relief(events: DataFrame) -> DataFrame:
    """For each delayed or maintenance GPS fix, find the nearest other truck whose latest fix is recent and active."""
    fixes = materialize(
        extract_gps_fixes(events, "estado").withColumns(
            {"second": F.unix_seconds("event_time"), **_cartesian_coordinates()}
        )
    )
    ordered = (
        Sequences.cut_at(
            fixes, ["id_camion"], ["second"], period_number("event_time", HOUR)
        )
        .with_next()
        .rows()
    )
    valid_until = F.least(
        F.col("next.second") - 1, F.col("second") + MAX_FIX_AGE_SECONDS
    )
    active_fixes = materialize(
        ordered.where(F.col("estado") == ACTIVE)
        .withColumn("until", valid_until)
        .drop("next")
    )

    pending = fixes.where(F.col("estado").isin(DELAYED, MAINTENANCE))
    results = []
    for radius_km in _choose_search_radii(active_fixes):
        matches = materialize(_nearest_around(pending, active_fixes, radius_km))
        is_final = _is_final(F.col("best.km"), radius_km)
        results.append(matches.where(is_final))
        pending = matches.where(~is_final).drop("best")
        if pending.isEmpty():
            break
    return union_all(results).select(
        "id_camion",
        "event_time",
        "estado",
        "best.relief_truck",
        "best.km",
        "best.age_seconds",
    )


def nearest_relief_truck(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the nearest active truck for every delay or maintenance report."""
    return nearest_relief(load_events(spark, data_dir))


def _cartesian_coordinates() -> dict[str, Column]:
    lat, lon = F.radians("lat"), F.radians("lon")
    unit_vector = {
        "x": F.cos(lat) * F.cos(lon),
        "y": F.cos(lat) * F.sin(lon),
        "z": F.sin(lat),
    }
    return {
        axis: EARTH_RADIUS_KM * component for axis, component in unit_vector.items()
    }


def _minute_bucket(second: str) -> Column:
    return F.floor(F.col(second) / MINUTE)


def _cube_key(
    reach: float, minute: Column, offsets: tuple[int, ...] = (0, 0, 0)
) -> Column:
    indices = (
        F.floor(F.col(axis) / (2 * reach) + offset / 2)
        for axis, offset in zip("xyz", offsets, strict=True)
    )
    return F.xxhash64(minute, *indices)


def _place(reach: float) -> Column:
    """Explode a GPS fix into one cube key for each minute of its validity interval."""
    minutes = F.sequence(_minute_bucket("second"), _minute_bucket("until"))
    return F.explode(
        F.transform(minutes, lambda minute: _cube_key(reach, minute))
    ).alias("place")


def _choose_search_radii(stands: DataFrame) -> list[float]:
    """Return the search radii in ascending order. They affect performance only, never the result."""

    def is_too_dense(reach: float) -> bool:
        cubes = stands.select(_place(reach)).groupBy("place").count()
        n_trucks = F.col("count").cast("double")
        return bool(
            cubes.agg(
                F.sum(n_trucks * n_trucks) > _TRUCKS_PER_CUBE * F.sum(n_trucks)
            ).first()[0]
        )

    radii = list(_SEARCH_RADII_KM)
    while radii[0] / _RADIUS_GROWTH_FACTOR >= _MIN_RADIUS_KM and is_too_dense(radii[0]):
        radii.insert(0, radii[0] / _RADIUS_GROWTH_FACTOR)
    return radii


def _nearest_around(reports: DataFrame, stands: DataFrame, reach: float) -> DataFrame:
    """Add a ``best`` column with the nearest candidate within ``reach`` km of each report, or null if there is none."""
    candidates = reports.unionByName(
        _nearest_by_cube(reports, stands, reach), allowMissingColumns=True
    )
    return candidates.groupBy(reports.columns).agg(F.min("option").alias("best"))


def _nearest_by_cube(reports: DataFrame, stands: DataFrame, reach: float) -> DataFrame:
    """Return one ``option`` row for each nearest candidate within ``reach`` km, per report and surrounding cube.

    Taking the minimum of a struct would make Spark sort all report-truck pairs. Aggregating the minimum distance
    needs no sort, so it is computed first and then joined back to find the trucks at that distance.
    """
    cube_keys = (
        _cube_key(reach, _minute_bucket("second"), offsets)
        for offsets in product((-1, 1), repeat=3)
    )
    probes = reports.withColumn("cube", F.explode(F.array(*cube_keys)))
    fix = F.struct("id_camion", "second", "until", "lat", "lon").alias("other")
    indexed = bloom_filter_matches(
        stands.select(fix, _place(reach)), probes.selectExpr("cube AS place"), "place"
    ).hint("merge")

    other = F.col("other")
    is_candidate = F.col("second").between(other["second"], other["until"]) & (
        other["id_camion"] != F.col("id_camion")
    )
    join_cond = (F.col("cube") == F.col("place")) & is_candidate
    km = great_circle_km(F.col("lat"), F.col("lon"), other["lat"], other["lon"])
    min_distances = (
        probes.join(indexed, join_cond)
        .groupBy(probes.columns)
        .agg(F.min(km).alias("km"))
    )
    nearest = min_distances.where(_is_final(F.col("km"), reach)).join(
        indexed, join_cond & F.when(is_candidate, km <= F.col("km"))
    )
    age = F.col("second") - other["second"]
    candidate = F.struct(
        "km", other["id_camion"].alias("relief_truck"), age.alias("age_seconds")
    )
    return nearest.select(*reports.columns, candidate.alias("option"))


def _is_final(km: Column, reach: float) -> Column:
    """Check whether the result is final, meaning a larger search radius cannot find a closer truck."""
    return F.coalesce(km < reach, F.lit(False)) | F.lit(reach > 2 * EARTH_RADIUS_KM)
