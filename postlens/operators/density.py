"""Density clusters of places on the globe, over a grid instead of all pairs.

Places are points on the unit sphere, so that neither the 180th meridian nor the poles are special. Coarse cells are as
wide as the radius: whatever is near a place lies in its cell or one next to it. All places of a fine cell are near each
other, so dense places are linked by fine cells, and a crowded cell makes no more links than any other.
"""

from __future__ import annotations

import math
from itertools import product

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from postlens.operators.graph import components
from postlens.sources.tables import stored

EARTH_KM = 6371.0
AXES = ("x", "y", "z")


def cells(width: float) -> list[Column]:
    """The cell of a grid of that width that a place lies in."""
    return [F.floor(F.col(a) / width).cast("long") for a in AXES]


def near(places: DataFrame, others: DataFrame, chord: float) -> DataFrame:
    """Each place with all ``others`` within reach, itself included if it is one; their columns start with ``o_``."""
    steps = F.array(*(F.struct(*(F.lit(s).alias(f"d{a}") for s, a in zip(step, AXES))) for step in product((-1, 0, 1), repeat=3)))
    around = places.select("*", F.inline(steps)).withColumn("cell", F.struct(*((c + F.col(f"d{a}")).alias(a) for c, a in zip(cells(chord), AXES))))
    held = others.withColumn("cell", F.struct(*(c.alias(a) for c, a in zip(cells(chord), AXES))))
    held = held.select("cell", *(F.col(c).alias(f"o_{c}") for c in others.columns))
    far = sum(((F.col(a) - F.col(f"o_{a}")) ** 2 for a in AXES), F.lit(0.0))
    return around.join(held, "cell").withColumn("distance", F.sqrt(far)).where(F.col("distance") <= chord).drop("cell", *(f"d{a}" for a in AXES))


def density_clusters(points: DataFrame, radius_km: float, least: int) -> DataFrame:
    """(lon, lat, spot_id, near, dense) of every place that belongs to a cluster of ``points`` (id, lon, lat).

    A place is dense if at least ``least`` points, its own included, lie within the radius; ``near`` is their number.
    Chains of near dense places make one cluster, whose ``spot_id`` is its least dense point's id. Another place joins
    the cluster of the closest dense one (of equally close ones, that with the least id).
    """
    chord = 2 * math.sin(radius_km / EARTH_KM / 2)
    lon, lat = F.radians("lon"), F.radians("lat")
    places = points.groupBy("lon", "lat").agg(F.count(F.lit(1)).alias("n"), F.min("id").alias("id"))
    places = stored(places.withColumns({"x": F.cos(lat) * F.cos(lon), "y": F.cos(lat) * F.sin(lon), "z": F.sin(lat)}), "density")
    counts = near(places.drop("n"), places.select("n", *AXES), chord).groupBy("lon", "lat").agg(F.sum("o_n").alias("near"))
    places = stored(places.join(counts, ["lon", "lat"]).withColumn("dense", F.col("near") >= least), "density")

    fine = F.struct(*(c.alias(a) for c, a in zip(cells(chord * 0.57), AXES)))  # less than the radius across
    dense = places.where("dense").select("lon", "lat", "id", *AXES, fine.alias("fine"))
    heads = stored(dense.groupBy("fine").agg(F.min("id").alias("head")), "density")
    dense = stored(dense.join(heads, "fine").drop("fine"), "density")
    links = near(dense.select("head", *AXES), dense.select("head", *AXES), chord).where("head < o_head").select("head", "o_head").distinct()
    roots = stored(components(links), "density")
    dense = dense.join(roots.toDF("head", "root"), "head", "left").withColumn("spot_id", F.coalesce("root", "head"))
    dense = stored(dense.select("lon", "lat", "id", "spot_id", *AXES), "density")
    joins = near(places.where("not dense").select("lon", "lat", *AXES), dense.select("id", "spot_id", *AXES), chord)
    joins = joins.groupBy("lon", "lat").agg(F.min(F.struct("distance", "o_id", "o_spot_id"))["o_spot_id"].alias("spot_id"))
    found = dense.select("lon", "lat", "spot_id").unionByName(joins)
    return found.join(places.select("lon", "lat", "near", "dense", "id"), ["lon", "lat"])
