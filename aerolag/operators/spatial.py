"""Geospatial joins between points and sites, implemented as equi-joins on grid cells.

Both inputs need ``latitude`` and ``longitude`` columns. Rows with null coordinates never match.
"""

import math
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from aerolag.functions.geo import EARTH_RADIUS_KM, great_circle_km, unit_vector
from aerolag.storage.scratch import materialize_with_metrics

_AXES = ("_x", "_y", "_z")
_MAX_DISTANCE_KM = math.pi * EARTH_RADIUS_KM
_RADIUS_GROWTH_FACTOR = 4
# Widen cells slightly so floating-point error cannot drop a match at a cell boundary.
_CELL_MARGIN = 1e-9


def join_within(
    points: DataFrame,
    sites: DataFrame,
    site_key: str,
    radius_km: float,
    how: str = "inner",
) -> DataFrame:
    """Join each point to all sites within ``radius_km``, adding ``site_key`` and ``distance_km``.

    Uses a 3D grid with cells as wide as the radius. Each site is replicated into its neighbouring
    cells, so a point is only compared with the sites in a single cell.
    """
    width = (
        2 * math.sin(min(radius_km, _MAX_DISTANCE_KM) / (2 * EARTH_RADIUS_KM))
        + _CELL_MARGIN
    )
    position = F.struct("latitude", "longitude")
    cell = {
        axis: F.floor(value / width)
        for axis, value in zip(_AXES, unit_vector(position))
    }

    site_cells = sites
    for axis, index in cell.items():
        site_cells = site_cells.withColumn(
            axis, F.explode(F.sequence(index - 1, index + 1))
        )
    site_cells = site_cells.select(site_key, position.alias("_site"), *_AXES)

    distance = great_circle_km(position, F.col("_site"))
    same_cell = [index == F.col(axis) for axis, index in cell.items()]
    joined = points.join(site_cells, [*same_cell, distance <= radius_km], how)
    return joined.select(*points.columns, site_key, distance.alias("distance_km"))


def join_nearest(
    points: DataFrame, sites: DataFrame, site_key: str, initial_radius_km: float = 400.0
) -> DataFrame:
    """Join each distinct point to its nearest site at any distance, adding ``distance_km``.

    Ties go to the smallest ``site_key``. Points with no site within ``initial_radius_km`` are
    retried with an increasing radius, so the initial radius only affects performance.
    """
    matched_dfs = []
    pending = points.dropna(subset=["latitude", "longitude"])
    radius_km = initial_radius_km
    is_unmatched = F.col("_nearest").isNull()
    while True:
        results, metrics = materialize_with_metrics(
            join_within(pending, sites, site_key, radius_km, how="left")
            .groupBy(*points.columns)
            .agg(_nearest(site_key).alias("_nearest")),
            unmatched=F.count_if(is_unmatched),
        )
        if not metrics["unmatched"] or radius_km > _MAX_DISTANCE_KM:
            matched = reduce(DataFrame.unionByName, matched_dfs, results)
            return matched.select(
                *points.columns, f"_nearest.{site_key}", "_nearest.distance_km"
            )
        matched_dfs.append(results.filter(~is_unmatched))
        pending = results.filter(is_unmatched).drop("_nearest")
        radius_km *= _RADIUS_GROWTH_FACTOR


def _nearest(site_key: str) -> Column:
    return F.min(F.when(F.col(site_key).isNotNull(), F.struct("distance_km", site_key)))
