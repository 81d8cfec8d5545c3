"""Compare wells with their nearest neighbours in the same basin and formation."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wellscope.session import materialize

EARTH_KM = 6371.0
NEIGHBOURS = 5
# Space is halved this often in each direction; the smallest cells are 12 m wide.
LEVELS = 20
FIELD = ["basin", "formation"]
PLACE = [*FIELD, "latitude", "longitude"]
AXES = ["x", "y", "z"]


def great_circle_km(a: str, b: str) -> Column:
    """Distance of two places, given the prefixes of their latitude and longitude columns."""
    lat1, lat2 = F.radians(f"{a}latitude"), F.radians(f"{b}latitude")
    half = F.pow(F.sin((lat2 - lat1) / 2), 2) + F.cos(lat1) * F.cos(lat2) * F.pow(F.sin(F.radians(F.col(f"{b}longitude") - F.col(f"{a}longitude")) / 2), 2)
    return 2 * EARTH_KM * F.asin(F.sqrt(F.least(half, F.lit(1.0))))


def cell(position: Column, level: Column) -> Column:
    """The cell of a coordinate from -1 to 1 when that range is halved ``level`` times."""
    return F.floor((position + 1) * 0.4999999999 * F.pow(F.lit(2.0), level))


def places_of(wells: DataFrame) -> DataFrame:
    """Every place of a field with the first wells there, as many as can be neighbours of one well, and its position on the unit sphere."""
    first = F.row_number().over(Window.partitionBy(*PLACE).orderBy("well_id"))
    lat, lon = F.radians("latitude"), F.radians("longitude")
    return (wells.select(*PLACE, "well_id").withColumn("nth", first).where(F.col("nth") <= NEIGHBOURS + 1)
            .groupBy(*PLACE).agg(F.sort_array(F.collect_list("well_id")).alias("ids"))
            .select("*", (F.cos(lat) * F.cos(lon)).alias("x"), (F.cos(lat) * F.sin(lon)).alias("y"), F.sin(lat).alias("z")))


def nearest_in_cells(asked: DataFrame, cells: DataFrame) -> DataFrame:
    """For each place asked for, the nearest wells in its cells: column ``nearest`` of (km, well_id), nearest first."""
    others = cells.select(*FIELD, "level", *[f"cell_{a}" for a in AXES], F.col("latitude").alias("other_latitude"),
                          F.col("longitude").alias("other_longitude"), "ids")
    pairs = asked.join(others, [*FIELD, "level", *[f"cell_{a}" for a in AXES]]).withColumn("km", great_circle_km("", "other_"))
    found = pairs.select(*PLACE, "level", *AXES, "km", F.explode("ids").alias("well_id"))
    return found.groupBy(*PLACE, "level", *AXES).agg(
        F.slice(F.array_sort(F.collect_list(F.struct("km", "well_id"))), 1, NEIGHBOURS + 1).alias("nearest"))


def nearest_wells(wells: DataFrame) -> DataFrame:
    """The nearest other wells of the same basin and formation: well_id, ``nearest`` (km, well_id; equal distances by id).

    Every place looks first into the smallest cell around it that holds enough wells. The farthest of these limits how far
    it must look into the cells around. So a field of any size is searched without pairing its wells, and wells at one place
    are searched for once.
    """
    places = materialize(places_of(wells), "well_places")
    cells = places.withColumn("level", F.explode(F.sequence(F.lit(0), F.lit(LEVELS)))).select(
        "*", *[cell(F.col(a), F.col("level")).alias(f"cell_{a}") for a in AXES])
    keys = [*FIELD, "level", *[f"cell_{a}" for a in AXES]]
    full = cells.groupBy(*keys).agg(F.sum(F.size("ids")).alias("wells")).where(F.col("wells") > NEIGHBOURS)
    level = cells.join(full, keys).groupBy(*PLACE).agg(F.max("level").alias("level"))
    asked = places.drop("ids").join(level, PLACE, "left").withColumn("level", F.coalesce("level", F.lit(0)))
    own = asked.select("*", *[cell(F.col(a), F.col("level")).alias(f"cell_{a}") for a in AXES])
    near = materialize(nearest_in_cells(own, cells), "near_wells")

    # The straight line to the farthest well so far, a little longer against rounding; without enough wells the first cell held them all.
    farthest = F.when(F.size("nearest") > NEIGHBOURS, F.element_at("nearest", -1)["km"])
    reach = F.coalesce(2 * F.sin(farthest / (2 * EARTH_KM)) * (1 + 1e-9) + 1e-9, F.lit(0.0))
    around = near.withColumn("reach", reach).drop("nearest")
    for a in AXES:
        low, high = (cell(F.greatest(F.lit(-1.0), F.least(F.lit(1.0), F.col(a) + side * F.col("reach"))), F.col("level")) for side in (-1, 1))
        around = around.withColumn(f"cell_{a}", F.explode(F.sequence(low, high)))
    found = nearest_in_cells(around, cells).select(*PLACE, "nearest")
    others = F.filter("nearest", lambda x: x["well_id"] != F.col("well_id"))
    return wells.select(*PLACE, "well_id").join(found, PLACE).select("well_id", F.slice(others, 1, NEIGHBOURS).alias("nearest"))


def compare_with_offsets(summaries: DataFrame) -> DataFrame:
    """Each well's shortfall beside that of its nearest neighbours; ``summaries`` must be a written table.

    Wells without known coordinates are left out, also as neighbours. A well without neighbours has an empty list,
    no distance and no median.
    """
    known = [F.col(c).isNotNull() & ~F.isnan(c) for c in ("latitude", "longitude")]
    wells = summaries.where(known[0] & known[1]).select(*PLACE, "well_id", "variance_pct", "flagged")
    near = materialize(nearest_wells(wells), "nearest_wells")
    other = wells.select(F.col("well_id").alias("neighbour"), F.col("variance_pct").alias("v"), F.col("flagged").alias("f"))
    figures = (near.select("well_id", F.explode("nearest.well_id").alias("neighbour")).join(other, "neighbour")
               .groupBy("well_id").agg(F.count_if("f").alias("n"), F.median("v").alias("median")))
    return wells.join(near, "well_id").join(figures, "well_id", "left").select(
        "well_id", "variance_pct", "flagged", F.col("nearest.well_id").alias("neighbour_ids"),
        F.try_element_at("nearest", F.lit(-1))["km"].alias("farthest_km"),
        F.coalesce("n", F.lit(0)).cast("long").alias("neighbours_flagged"), F.col("median").alias("neighbour_variance_pct"))
