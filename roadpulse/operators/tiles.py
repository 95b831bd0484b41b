"""Incident counts on web-map tiles, at every zoom level of the map.

Incidents are counted once, on the tiles of the deepest level.  A tile holds exactly four
tiles of the next level, so all other levels are sums over those tiles and no incident is
read or shuffled again.  A place with very many incidents is one tile after the first
partial aggregation, in each task.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from roadpulse.functions.numeric import round_half_even
from roadpulse.sources.incidents import CLEAN_INCIDENTS_SQL

# The map opens at the first level; beyond the last one single incidents are shown.
FIRST_ZOOM, LAST_ZOOM = 6, 14
# Web Mercator maps are square: they end at this latitude, north and south.
MAX_LATITUDE = 85.0511

TILE_SCHEMA = T.StructType([
    T.StructField("zoom", T.IntegerType()), T.StructField("x", T.IntegerType()), T.StructField("y", T.IntegerType()),
    T.StructField("incidents", T.LongType()), T.StructField("severe_incidents", T.LongType()),
    T.StructField("avg_severity", T.DoubleType())])


def tile_of(zoom: int) -> tuple[Column, Column]:
    """Column and row of the tile that holds (lat, lon); 180 degrees east belongs to the last column."""
    n = 2 ** zoom
    lat = F.radians(F.greatest(F.lit(-MAX_LATITUDE), F.least(F.lit(MAX_LATITUDE), F.col("lat"))))
    x = F.least(F.floor(n * (F.col("lon") + 180.0) / 360.0), F.lit(n - 1))
    y = F.floor(n * (1.0 - F.log(F.tan(lat) + 1.0 / F.cos(lat)) / math.pi) / 2.0)
    return x.cast("int"), y.cast("int")


def map_tiles(clean: DataFrame, first: int = FIRST_ZOOM, last: int = LAST_ZOOM) -> DataFrame:
    """(zoom, x, y, incidents, severe_incidents, avg_severity) of every tile with incidents."""
    x, y = tile_of(last)
    deepest = clean.groupBy(x.alias("x"), y.alias("y")).agg(
        F.count(F.lit(1)).alias("incidents"), F.count_if(F.col("severity") >= 3).alias("severe"),
        F.count("severity").alias("rated"), F.sum("severity").alias("total"))
    up = F.lit(2) ** (F.lit(last) - F.col("zoom"))
    every = deepest.withColumn("zoom", F.explode(F.sequence(F.lit(first), F.lit(last))))
    return (every.groupBy("zoom", F.floor(F.col("x") / up).cast("int").alias("x"),
                          F.floor(F.col("y") / up).cast("int").alias("y"))
            .agg(F.sum("incidents").alias("incidents"), F.sum("severe").alias("severe_incidents"),
                 round_half_even(F.try_divide(F.sum("total"), F.sum("rated")), 2).alias("avg_severity")))


# DuckDB SQL of the same tiles, counted from the incidents at each level.
MAP_TILES_SQL = CLEAN_INCIDENTS_SQL + f"""
, placed AS (
  SELECT zoom, lon, severity, radians(greatest(-{MAX_LATITUDE}, least({MAX_LATITUDE}, lat))) AS phi, pow(2, zoom) AS n
  FROM clean CROSS JOIN range({FIRST_ZOOM}, {LAST_ZOOM + 1}) AS z(zoom))
SELECT CAST(zoom AS INTEGER) AS zoom, CAST(least(floor(n * (lon + 180) / 360), n - 1) AS INTEGER) AS x,
       CAST(floor(n * (1 - ln(tan(phi) + 1 / cos(phi)) / pi()) / 2) AS INTEGER) AS y,
       count(*) AS incidents, count(*) FILTER (WHERE severity >= 3) AS severe_incidents,
       round_even(avg(severity) * 100, 0) / 100 AS avg_severity
FROM placed GROUP BY ALL"""
