"""Nearest neighbours on the sphere, exact and without comparing all pairs.

Places are points on the unit sphere in three dimensions, where neither the poles nor the 180th meridian is a border.
They lie in cells that are halved along each axis several times per level. A search starts at the coarsest cells and
goes down: the corners of the places in a cell bound how near and how far its nearest place can be, and only cells that
may hold a nearer place than every other cell promises are opened. Each level is an equi-join on the cell.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rivulet.session import checkpoint_dir

EARTH_RADIUS_KM = 6371.0
# Halvings per axis at each level. The last cells are about three kilometres wide.
LEVELS = (3, 6, 9, 12)
# Room for rounding in the bounds, as a share of the radius: a few micrometres.
_SLACK = 1e-12


def great_circle_km(lat_a: str, lon_a: str, lat_b: str, lon_b: str) -> Column:
    """Distance in kilometres between coordinates in degrees."""
    half = lambda a, b: F.sin(F.radians(F.col(b) - F.col(a)) / 2)
    part = half(lat_a, lat_b) ** 2 + F.cos(F.radians(lat_a)) * F.cos(F.radians(lat_b)) * half(lon_a, lon_b) ** 2
    return 2 * EARTH_RADIUS_KM * F.asin(F.least(F.sqrt(part), F.lit(1.0)))


def _cell(bits: int) -> Column:
    place = lambda axis: F.least(F.floor((F.col(axis) + 1) * 2 ** (bits - 1)), F.lit(2**bits - 1))
    return (place("x") * 4**bits + place("y") * 2**bits + place("z")).cast("bigint")


def nearest_of_other_groups(stations: DataFrame, group: str = "origin", id_col: str = "station_id", lat: str = "lat", lon: str = "lon") -> DataFrame:
    """For every station and every other group, that group's nearest station and ``distance_km``.

    Stations are the distinct rows with valid coordinates. Of equally near ones, the smallest id is taken, then the
    smallest latitude and longitude. Distances count as equal within a micrometre. There should be few groups.
    """
    checkpoint_dir(stations.sparkSession)
    rows = stations.select(F.col(group).alias("origin"), F.col(id_col).alias("id"), F.col(lat).alias("lat"), F.col(lon).alias("lon"))
    rows = rows.where("lat between -90 and 90 and lon between -180 and 180").distinct().checkpoint()
    # Stations at one place share their answer, and only the smallest id of a place can be one.
    places = rows.groupBy("origin", "lat", "lon").agg(F.min("id").alias("id")).select(
        "*", (F.cos(F.radians("lat")) * F.cos(F.radians("lon"))).alias("x"), (F.cos(F.radians("lat")) * F.sin(F.radians("lon"))).alias("y"), F.sin(F.radians("lat")).alias("z"))
    groups = F.array(*[F.lit(r[0]) for r in rows.select("origin").distinct().collect()]).cast(f"array<{rows.schema['origin'].dataType.simpleString()}>")

    asked = ["origin", "lat", "lon", "x", "y", "z", "match_origin"]
    search = places.drop("id").withColumn("match_origin", F.explode(F.filter(groups, lambda g: g != F.col("origin")))).withColumn("cell", F.lit(0).cast("bigint"))
    corners = [f(axis).alias(f"{name}_{axis}") for axis in "xyz" for f, name in ((F.min, "low"), (F.max, "high"))]
    for above, bits in zip((0, *LEVELS), LEVELS):
        parent = _cell(above) if above else F.lit(0).cast("bigint")
        boxes = places.groupBy(F.col("origin").alias("match_origin"), parent.alias("parent"), _cell(bits).alias("cell")).agg(*corners)
        # There are at most 8**3 cells of a group on the first level.
        found = search.withColumnRenamed("cell", "parent").join(boxes if above else F.broadcast(boxes), ["match_origin", "parent"])
        apart = [(F.col(f"low_{a}") - F.col(a), F.col(a) - F.col(f"high_{a}")) for a in "xyz"]
        near = F.sqrt(sum((F.greatest(below, over, F.lit(0.0)) ** 2 for below, over in apart), F.lit(0.0)))
        far = F.sqrt(sum((F.greatest(F.abs(below), F.abs(over)) ** 2 for below, over in apart), F.lit(0.0)))
        reach = F.min("far").over(Window.partitionBy("origin", "lat", "lon", "match_origin"))
        search = found.select(*asked, "cell", near.alias("near"), far.alias("far")).withColumn("reach", reach).where(F.col("near") <= F.col("reach") + _SLACK).select(*asked, "cell")

    matches = places.select(F.col("origin").alias("match_origin"), _cell(LEVELS[-1]).alias("cell"), F.col("id").alias("match_id"), F.col("lat").alias("match_lat"), F.col("lon").alias("match_lon"))
    distance = great_circle_km("lat", "lon", "match_lat", "match_lon")
    best = search.join(matches, ["match_origin", "cell"]).withColumn("km", distance).groupBy("origin", "lat", "lon", "match_origin").agg(
        F.min(F.struct(F.round("km", 9).alias("about"), "match_id", "match_lat", "match_lon", "km")).alias("best"))
    return rows.join(best, ["origin", "lat", "lon"]).select(
        F.col("origin").alias(group), F.col("id").alias(id_col), F.col("lat").alias(lat), F.col("lon").alias(lon), F.col("match_origin").alias(f"match_{group}"),
        F.col("best.match_id").alias(f"match_{id_col}"), F.col("best.match_lat").alias(f"match_{lat}"), F.col("best.match_lon").alias(f"match_{lon}"), F.col("best.km").alias("distance_km"))
