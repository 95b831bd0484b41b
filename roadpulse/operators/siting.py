"""Where further response bases bring help closest to severe incidents.

Sites are chosen one after the other, each the one that shortens the mean distance most.
A site only matters to incidents that are closer to it than to any base so far.  So each
incident looks for sites no further than its nearest base: on a grid whose cells are about
as wide as that distance, in the cells around its own.

This search is made once.  What a site gains can only shrink as bases are added, so its
last known gain bounds every later one, and a later step works out again only the few sites
whose bound exceeds the best gain found: a pass over the incidents, without a join.

Incidents at one position are one place with a weight.  Sites stand in the grid of every
width, a few rows each; where one cell holds very many places, the join is divided by Spark's
adaptive execution, because all that follows is a sum for each site.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roadpulse.config import EARTH_RADIUS_KM
from roadpulse.functions.geo import haversine_km
from roadpulse.functions.grid import cell_of, neighbour_cells
from roadpulse.operators.zones import with_nearest_zone
from roadpulse.sources.storage import cut_lineage

SITE_SCHEMA = ("step int, road_segment_id string, lat double, lon double, mean_distance_km double, "
               "incidents_served long")
_FARTHEST_KM = math.pi * EARTH_RADIUS_KM + 1  # where there is no base at all
_FINEST = 24  # cells of less than a metre
_SUM = "decimal(28,12)"  # sums of decimals do not depend on the order of the rows, so ties stay ties


# So many sites are worked out again in one pass.
_AT_ONCE = 8
_PLACES_PER_TASK = 500_000


def _width(level):
    return F.lit(2.0) / F.pow(F.lit(2.0), level)


def first_gains(places: DataFrame, candidates: DataFrame) -> DataFrame:
    """The candidates with ``gain``, the kilometres that each one alone would save all places together.

    ``places`` has lat, lon, n (incidents there) and away (km to the nearest base).
    """
    sites = candidates.select("road_segment_id", F.col("lat").alias("_lat"), F.col("lon").alias("_lon"),
                              F.explode(F.sequence(F.lit(0), F.lit(_FINEST))).alias("level"))
    sites = sites.withColumn("cell", cell_of("_lat", "_lon", _width(F.col("level"))))
    chord = 2 * F.sin(F.least(F.col("away") / (2 * EARTH_RADIUS_KM), F.lit(math.pi / 2))) * 1.000001
    level = F.least(F.floor(F.log2(2 / F.greatest(chord, F.lit(1e-7)))), F.lit(_FINEST))
    around = (places.withColumn("level", F.greatest(level, F.lit(0)).cast("int"))
              .withColumn("cell", F.explode(neighbour_cells(cell_of("lat", "lon", _width(F.col("level")))))))
    saved = F.greatest(F.lit(0.0), F.col("away") - haversine_km("lat", "lon", "_lat", "_lon"))
    gains = around.join(sites, ["level", "cell"]).groupBy("road_segment_id").agg(
        F.sum((saved * F.col("n")).cast(_SUM)).alias("gain"))
    return candidates.join(gains, "road_segment_id", "left").withColumn("gain", F.coalesce("gain", F.lit(0)))


def gains_now(places: DataFrame, sites: list) -> list[tuple]:
    """For each of a few sites, the kilometres that it would save now and the incidents closer to it than to any base."""
    sums = []
    for site in sites:
        km = haversine_km("lat", "lon", F.lit(site.lat), F.lit(site.lon))
        sums += [F.sum((F.greatest(F.lit(0.0), F.col("away") - km) * F.col("n")).cast(_SUM)),
                 F.sum(F.when(km < F.col("away"), F.col("n")))]
    found = [value or 0 for value in places.agg(*sums).first()]
    return list(zip(found[::2], found[1::2]))


def propose_sites(severe: DataFrame, bases: DataFrame, candidates: DataFrame, sites: int = 5) -> DataFrame:
    """The chosen sites in order, with the mean distance after each and the incidents it is now closest to.

    ``severe`` needs lat and lon, ``bases`` the columns of the response zones, and ``candidates``
    (road_segment_id, lat, lon).  At equal gains the least road_segment_id is taken.  Without
    severe incidents no mean exists, and sites follow their ids.
    """
    places = severe.where("lat IS NOT NULL AND lon IS NOT NULL").groupBy("lat", "lon").agg(F.count(F.lit(1)).alias("n"))
    places = cut_lineage(with_nearest_zone(places, bases).select(
        "lat", "lon", "n", F.coalesce("_zone.distance_km", F.lit(_FARTHEST_KM)).alias("away")))
    # Places take little room but much work, so they are spread over all cores whatever their size.
    tasks = max(severe.sparkSession.sparkContext.defaultParallelism, places.count() // _PLACES_PER_TASK + 1)
    places = cut_lineage(places.repartition(tasks))
    ranked = cut_lineage(first_gains(places, candidates.select("road_segment_id", "lat", "lon")))

    chosen: list[tuple] = []
    sites_seen, bounds = {}, {}  # by id: the site, and (minus its last known gain, id), which ranks it
    last, more = None, True  # how far the ranked candidates have been fetched
    for step in range(1, sites + 1):
        served = {}  # of the sites worked out in this step
        while True:
            best = min((bounds[s] for s in served), default=None)
            doubtful = sorted(b for s, b in bounds.items() if s not in served and (best is None or b < best))[:_AT_ONCE]
            if doubtful:
                names = [name for _, name in doubtful]
                for name, (gain, incidents) in zip(names, gains_now(places, [sites_seen[s] for s in names])):
                    bounds[name], served[name] = (-gain, name), incidents
            elif more and (best is None or last is None or last < best):
                rest = ranked if last is None else ranked.where(
                    (F.col("gain") < -last[0]) | ((F.col("gain") == -last[0]) & (F.col("road_segment_id") > last[1])))
                rows = rest.orderBy(F.desc("gain"), "road_segment_id").limit(_AT_ONCE).collect()
                more = len(rows) == _AT_ONCE
                for row in rows:
                    last = (-row.gain, row.road_segment_id)
                    sites_seen[row.road_segment_id], bounds[row.road_segment_id] = row, last
            else:
                break
        if best is None:
            break
        site = sites_seen[best[1]]
        del bounds[best[1]]
        places = cut_lineage(places.withColumn(
            "away", F.least("away", haversine_km("lat", "lon", F.lit(site.lat), F.lit(site.lon)))))
        mean = places.agg((F.sum((F.col("away") * F.col("n")).cast(_SUM)).cast("double") / F.sum("n")).alias("km")).first().km
        chosen.append((step, site.road_segment_id, site.lat, site.lon, mean, served[site.road_segment_id]))
    return severe.sparkSession.createDataFrame(chosen, SITE_SCHEMA)
