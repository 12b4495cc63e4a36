"""Each listing's price against the nearest similar listings.

Places are found through a grid of latitude bands, each cut into cells of about equal width, at
several sizes.  A listing is compared within the finest cells that are sure to hold enough others,
so crowded neighbourhoods are searched in small steps and lonely ones up to the full distance.
Neighbours meet in one task, so only listings are shuffled and never the pairs of them.
The grid closes at the 180th meridian and holds few cells near the poles.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lodgepole.functions.values import ratio
from lodgepole.operators.lineage import reuse

EARTH_KM = 6371.0
#: Cell sizes: the search distance, and then a quarter of the size before.
LEVELS = 6
#: Distances compared at once, which bounds the memory of a task.
PAIRS_AT_ONCE = 1_000_000
PLACE = ["property_type", "bedrooms", "property_latitude", "property_longitude"]
ROW = ["property_id", *PLACE, "base_price"]
CELL = ["property_type", "bedrooms", "level", "band", "cell"]


def distance_km(lat_a: np.ndarray, lon_a: np.ndarray, lat_b: np.ndarray, lon_b: np.ndarray) -> np.ndarray:
    """Great-circle distance of points in degrees (haversine formula)."""
    half_lat, half_lon = np.sin(np.radians(lat_b - lat_a) / 2), np.sin(np.radians(lon_b - lon_a) / 2)
    chord = half_lat * half_lat + np.cos(np.radians(lat_a)) * np.cos(np.radians(lat_b)) * half_lon * half_lon
    return 2 * EARTH_KM * np.arcsin(np.sqrt(np.minimum(chord, 1.0)))


def on_sphere(lat: np.ndarray, lon: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The points on a globe of radius 1."""
    lat, lon = np.radians(lat), np.radians(lon)
    return np.cos(lat) * np.cos(lon), np.cos(lat) * np.sin(lon), np.sin(lat)


def band_height(level: Column, km: float) -> Column:
    """Degrees of latitude per band."""
    return F.degrees(F.lit(km / EARTH_KM)) / F.pow(F.lit(4.0), level)


def cells_in_band(band: Column, height: Column) -> Column:
    """Cells around the globe such that none is narrower than the band is high."""
    farthest = F.least(F.greatest(F.abs(band * height - 90), F.abs((band + 1) * height - 90)), F.lit(90.0))
    return F.greatest(F.floor(360 * F.cos(F.radians(farthest)) / height), F.lit(1))


def with_levels(places: DataFrame) -> DataFrame:
    return places.withColumn("level", F.explode(F.sequence(F.lit(0), F.lit(LEVELS - 1))))


def with_cell(places: DataFrame, km: float) -> DataFrame:
    """The places with the `band` and `cell` of their `level` that hold them."""
    banded = places.withColumn("band", F.floor((F.col("property_latitude") + 90) / band_height(F.col("level"), km)))
    around = cells_in_band(F.col("band"), band_height(F.col("level"), km))
    return banded.withColumn("cell", F.floor((F.col("property_longitude") + 180) / 360 * around) % around)


def with_cells_around(places: DataFrame, km: float) -> DataFrame:
    """The places once per cell of their `level` that lies within `radius` degrees of them."""
    lat, lon, radius = F.col("property_latitude"), F.col("property_longitude"), F.col("radius")
    height = band_height(F.col("level"), km)
    bands = F.sequence(F.floor((lat - radius + 90) / height), F.floor((lat + radius + 90) / height))
    width = F.degrees(F.asin(F.least(F.sin(F.radians(radius)) / F.cos(F.radians(lat)), F.lit(1.0)))) + 1e-9
    reach = F.when(F.abs(lat) + radius >= 90, 180.0).otherwise(width)
    around = F.col("around")
    first = F.floor((lon - reach + 180) / 360 * around)
    last = F.least(F.floor((lon + reach + 180) / 360 * around), first + around - 1)
    return (
        places.withColumn("band", F.explode(bands))
        .withColumn("around", cells_in_band(F.col("band"), height))
        .withColumn("cell", F.explode(F.sequence(first, last)))
        .withColumn("cell", F.pmod("cell", around))
        .drop("around")
    )


def first_of_each_place(listings: DataFrame, n: int) -> DataFrame:
    """The rows that can be among the `n` first of their place for a listing of any property.

    That takes the first rows of n + 1 properties, so a place shared by very many stays small.
    """
    per_property = Window.partitionBy(*PLACE, "property_id").orderBy("base_price")
    few = listings.withColumn("nth", F.row_number().over(per_property)).where(F.col("nth") <= n)
    ranked = few.withColumn("nth", F.dense_rank().over(Window.partitionBy(*PLACE).orderBy("property_id")))
    return ranked.where(F.col("nth") <= n + 1).drop("nth")


def search_level(candidates: DataFrame, places: DataFrame, n: int, km: float) -> DataFrame:
    """Every place with the finest `level` whose cell has more than `n` properties, or else the coarsest."""
    crowded = with_cell(with_levels(candidates), km).groupBy(*CELL).agg(F.count_distinct("property_id").alias("n")).where(F.col("n") > n)
    found = with_cell(with_levels(places), km).join(crowded.select(*CELL), CELL).groupBy(*PLACE).agg(F.max("level").alias("level"))
    return places.join(found, PLACE, "left").select(*PLACE, F.coalesce("level", F.lit(0)).alias("level"))


def search_radius(km: float) -> Column:
    """Degrees around a place of a `level` that are sure to hold its nearest others.

    That is the diagonal of a cell, which is wider near the poles, and at most the full distance.
    """
    diagonal = F.when(F.abs("property_latitude") > 85, 3.2).otherwise(1.6) * band_height(F.col("level"), km)
    return F.least(diagonal, band_height(F.lit(0), km)) * (1 + 1e-9)


def nearest_others(wanted: pa.Table, others: pa.Table, n: int, km: float) -> pa.Table:
    """`wanted` with the count, median price and largest distance of the `n` nearest `others`."""
    ids, lat, lon = (wanted[c].to_numpy() for c in ("property_id", "property_latitude", "property_longitude"))
    others = others.sort_by("other_property_latitude")
    other_id, other_lat, other_lon, price = (
        others[f"other_{c}"].to_numpy() for c in ("property_id", "property_latitude", "property_longitude", "base_price")
    )
    points, other_points = on_sphere(lat, lon), on_sphere(other_lat, other_lon)
    count, median, farthest = np.zeros(len(ids), np.int64), np.full(len(ids), np.nan), np.full(len(ids), np.nan)
    order = np.argsort(lat)
    reach = np.degrees(km / EARTH_KM) * (1 + 1e-9)
    for rows in np.array_split(order, max(1, len(ids) * len(other_id) // PAIRS_AT_ONCE)):
        if not len(rows):
            continue
        near = slice(*np.searchsorted(other_lat, [lat[rows[0]] - reach, lat[rows[-1]] + reach]))
        # Straight lines through the globe are quick to compare; only the shortest are measured along it.
        line = sum((a[rows, None] - b[None, near]) ** 2 for a, b in zip(points, other_points, strict=True))
        line[ids[rows, None] == other_id[None, near]] = np.inf
        if not line.size:
            continue
        last = np.partition(line, min(n, line.shape[1]) - 1, axis=1)[:, min(n, line.shape[1]) - 1]
        row, other = np.nonzero((line <= (np.sqrt(last) + 1e-13)[:, None] ** 2) & np.isfinite(line))
        other += near.start
        far = distance_km(lat[rows[row]], lon[rows[row]], other_lat[other], other_lon[other])
        row, other, far = (x[far <= km] for x in (row, other, far))
        first = np.lexsort((price[other], other_id[other], far, row))
        row, other, far = row[first], other[first], far[first]
        kept = np.arange(len(row)) - np.searchsorted(row, row) < n
        row, far, cost = row[kept], far[kept], price[other[kept]]
        found, start, size = np.unique(row, return_index=True, return_counts=True)
        cost = cost[np.lexsort((cost, row))]
        count[rows[found]] = size
        median[rows[found]] = (cost[start + (size - 1) // 2] + cost[start + size // 2]) / 2
        farthest[rows[found]] = far[start + size - 1]
    none = count == 0
    for name, column in (("comparable_count", pa.array(count)), ("median_price", pa.array(median, mask=none)), ("farthest_km", pa.array(farthest, mask=none))):
        wanted = wanted.append_column(name, column)
    return wanted.select([*ROW, "comparable_count", "median_price", "farthest_km"])


def nearby_price_comparison(listings: DataFrame, comparables: int = 10, km: float = 25.0) -> DataFrame:
    """Per distinct priced listing with coordinates: its price against the nearest similar ones.

    Similar are other properties of the same type and bedrooms at most `km` away, nearest first,
    then by property and price.  Without any, the median, distance and ratio are NULL.
    """
    lat, lon = F.col("property_latitude"), F.col("property_longitude")
    rows = reuse(listings.select(*ROW).dropna().where((F.abs(lat) <= 90) & (F.abs(lon) <= 180)).distinct())
    candidates = reuse(first_of_each_place(rows, comparables))
    levels = search_level(candidates, rows.select(*PLACE).distinct(), comparables, km)
    # Places are searched together with all others in the cell of the next coarser level.
    wanted = reuse(with_cell(rows.join(levels, PLACE).withColumn("level", F.col("level") - 1), km))
    reaching = with_levels(candidates).withColumn("radius", search_radius(km)).withColumn("level", F.col("level") - 1)
    others = with_cells_around(reaching, km).join(wanted.select(*CELL).distinct(), CELL, "left_semi")
    others = others.select(*(F.col(c).alias(f"other_{c}") for c in [*CELL, "property_id", *PLACE[2:], "base_price"]))

    def compare(places: pa.Table, around: pa.Table) -> pa.Table:
        return nearest_others(places, around, comparables, km)

    kinds = {f.name: f.dataType.simpleString() for f in rows.schema}
    schema = ", ".join(f"{name} {kinds[name]}" for name in ROW) + ", comparable_count long, median_price double, farthest_km double"
    compared = wanted.groupBy(*CELL).cogroup(others.groupBy(*(f"other_{c}" for c in CELL))).applyInArrow(compare, schema)
    return compared.withColumn("price_ratio", ratio(F.col("base_price"), F.col("median_price")))
