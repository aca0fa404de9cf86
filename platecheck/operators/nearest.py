"""Nearest neighbours on the globe, by grid cells that grow until they hold the answer."""

from __future__ import annotations

import math
import uuid

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from platecheck.sinks.shared import own_folder, shared_work_dir

EARTH_RADIUS_M = 6_371_000.0
#: Distances that differ by less count as equal.
TIE_M = 0.001
#: Each round's cells are so many times wider.
GROWTH = 3


def distance_m(lat_a: Column, lon_a: Column, lat_b: Column, lon_b: Column) -> Column:
    """Great-circle distance in metres between points in degrees."""
    lat_a, lon_a, lat_b, lon_b = (F.radians(c.cast("double")) for c in (lat_a, lon_a, lat_b, lon_b))
    square = lambda x: F.pow(F.sin(x / 2), F.lit(2.0))
    h = square(lat_b - lat_a) + F.cos(lat_a) * F.cos(lat_b) * square(lon_b - lon_a)
    return F.lit(2 * EARTH_RADIUS_M) * F.asin(F.least(F.sqrt(h), F.lit(1.0)))


def nearest_elsewhere(places: DataFrame, targets: DataFrame, name: str) -> DataFrame:
    """``latitude``, ``longitude``, ``distance_m`` and ``name`` of the nearest target at another spot.

    Both inputs have one row per spot.  Ties go to the least ``name``; places
    without any target elsewhere are left out.  A round looks at a place's
    cell and the eight around it, and settles the places whose answer lies
    nearer than anything outside them could.  The first cells hold about one
    target each, so the work follows the number of places, not their product
    with the targets.  Distances across the 180th meridian are not found.
    """
    spark = places.sparkSession
    spots = places.select("latitude", "longitude").union(targets.select("latitude", "longitude"))
    ends = [f(c).cast("double") for c in ("latitude", "longitude") for f in (F.min, F.max)]
    south, north, west, east = spots.agg(*ends).first()
    count = targets.count()
    if south is None or not count:
        return places.select("latitude", "longitude", F.lit(None).cast("double").alias("distance_m"), F.lit(None).cast("string").alias(name)).limit(0)
    width = max(north - south, east - west, 1e-6)
    size = width / math.sqrt(count)

    work = own_folder(f"{shared_work_dir(spark)}/nearest-{uuid.uuid4().hex}")
    around = F.array(*[F.lit(k) for k in (-1, 0, 1)])
    cell = lambda c: F.floor(F.col(c).cast("double") / size)
    place = Window.partitionBy("latitude", "longitude")
    settled, left = [], places.select("latitude", "longitude")
    while True:
        there = targets.select(F.col("latitude").alias("lat"), F.col("longitude").alias("lon"), name, cell("latitude").alias("row"), cell("longitude").alias("column"))
        here = left.withColumn("row", F.explode(F.transform(around, lambda k: k + cell("latitude"))))
        here = here.withColumn("column", F.explode(F.transform(around, lambda k: k + cell("longitude"))))
        pairs = here.join(there.hint("merge"), ["row", "column"]).where("latitude != lat OR longitude != lon").select(
            "latitude", "longitude", name, distance_m(F.col("latitude"), F.col("longitude"), F.col("lat"), F.col("lon")).alias("distance_m")
        )
        near = pairs.withColumn("least", F.min("distance_m").over(place)).where(F.col("distance_m") <= F.col("least") + TIE_M)
        best = near.groupBy("latitude", "longitude").agg(F.min("least").alias("distance_m"), F.min(name).alias(name))
        # No target outside the nine cells is nearer than this.
        highest = F.radians(F.least(F.abs(F.col("latitude").cast("double")) + size, F.lit(90.0)))
        reach = F.lit(2 * EARTH_RADIUS_M) * F.asin(F.cos(highest) * math.sin(math.radians(min(size, 180.0)) / 2))
        last = size > width
        sure = F.lit(True) if last else F.coalesce(F.col("distance_m") + TIE_M < reach, F.lit(False))
        found = left.join(best.hint("merge"), ["latitude", "longitude"], "left").withColumn("sure", sure)
        path = f"{work}/{len(settled)}"
        found.write.parquet(path)
        found = spark.read.schema(found.schema).parquet(path)
        settled.append(found.where("sure AND distance_m IS NOT NULL").drop("sure"))
        left = found.where("NOT sure").select("latitude", "longitude")
        if last or left.isEmpty():
            break
        size *= GROWTH
    out = settled[0]
    for more in settled[1:]:
        out = out.union(more)
    return out
