"""Nearest response zone of points, and per-zone incident load.

The answer for a row is the least struct (distance, zone_order, zone_id, name) over
all zones, so the declaration order breaks ties.  A few zones become one term each
of an expression, without join or shuffle.  More than ``INLINE_ZONES`` stay in their
table and are searched by grid cells.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from roadpulse.functions.geo import haversine_km
from roadpulse.functions.numeric import round_half_even
from roadpulse.operators.nearest import nearest_sites
from roadpulse.sources.incidents import CLEAN_INCIDENTS_SQL

# Up to so many zones become a term each of the generated code.
INLINE_ZONES = 64


def zone_rows(zones: DataFrame) -> list:
    """The zones in declaration order."""
    rows = zones.select("zone_order", "zone_id", "name", "lat", "lon").collect()
    return sorted(rows, key=lambda r: r["zone_order"])


def nearest_zone_struct(lat: Column, lon: Column, zones: list) -> Column:
    """Struct (distance_km, zone_order, zone_id, name) of the nearest zone; null if no zones."""
    if not zones:
        return F.lit(None).cast("struct<distance_km:double,zone_order:int,zone_id:string,name:string>")
    cands = [F.struct(haversine_km(lat, lon, F.lit(float(z["lat"])), F.lit(float(z["lon"]))).alias("distance_km"),
                      F.lit(int(z["zone_order"])).alias("zone_order"),
                      F.lit(z["zone_id"]).alias("zone_id"),
                      F.lit(z["name"]).alias("name")) for z in zones]
    return cands[0] if len(cands) == 1 else F.least(*cands)


def with_nearest_zone(rows: DataFrame, zones: DataFrame, lat: str = "lat", lon: str = "lon") -> DataFrame:
    """Rows with ``_zone``, the struct (distance_km, zone_order, zone_id, name) of their nearest zone."""
    few = zone_rows(zones.limit(INLINE_ZONES + 1))
    if len(few) <= INLINE_ZONES:
        return rows.withColumn("_zone", nearest_zone_struct(F.col(lat), F.col(lon), few))
    found = nearest_sites(rows.select(F.col(lat).alias("lat"), F.col(lon).alias("lon")), zones,
                          ["zone_order", "zone_id", "name"])
    found = found.select(F.col("lat").alias("_lat"), F.col("lon").alias("_lon"), F.col("nearest").alias("_zone"))
    return rows.join(found, (F.col(lat) == F.col("_lat")) & (F.col(lon) == F.col("_lon")), "left").drop("_lat", "_lon")


def nearest_zone(clean: DataFrame, zones: DataFrame) -> DataFrame:
    """For each incident, the nearest zone and its unrounded distance."""
    return with_nearest_zone(clean.select("incident_id", "lat", "lon"), zones).select(
        "incident_id", F.col("_zone.zone_id").alias("zone_id"), F.col("_zone.distance_km").alias("distance_km"))


def zone_incident_load(clean: DataFrame, zones: DataFrame) -> DataFrame:
    """Per zone: incidents nearest to it, their mean distance (1 decimal), severe ones."""
    assigned = with_nearest_zone(clean.select("severity", "lat", "lon"), zones).select(
        F.col("_zone.zone_id").alias("zone_id"), F.col("_zone.distance_km").alias("distance_km"), "severity")
    load = assigned.groupBy("zone_id").agg(
        F.count(F.lit(1)).alias("incidents"),
        round_half_even(F.avg("distance_km"), 1).alias("avg_distance_km"),
        F.count_if(F.col("severity") >= 3).alias("severe_incidents"))
    return (zones.select("zone_order", "zone_id").join(load, "zone_id", "left")
            .orderBy("zone_order")
            .select("zone_id", F.coalesce("incidents", F.lit(0).cast("long")).alias("incidents"),
                    "avg_distance_km",
                    F.coalesce("severe_incidents", F.lit(0).cast("long")).alias("severe_incidents")))


def haversine_sql(lat1: str, lon1: str, lat2: str, lon2: str) -> str:
    """DuckDB text of the same haversine distance (a capped at 1), in km."""
    a = (f"(pow(sin((radians({lat2}) - radians({lat1})) / 2), 2) + cos(radians({lat1})) * cos(radians({lat2}))"
         f" * pow(sin((radians({lon2}) - radians({lon1})) / 2), 2))")
    return f"(CAST(12742.0 AS DOUBLE) * asin(sqrt(CASE WHEN {a} > 1 THEN 1.0 ELSE {a} END)))"


_NEAREST_CTE = f"""
, zone_dist AS (
  SELECT c.incident_id, c.severity, z.zone_id, z.zone_order, {haversine_sql('c.lat', 'c.lon', 'z.lat', 'z.lon')} AS d
  FROM clean c CROSS JOIN response_zones z)
, nearest AS (
  SELECT incident_id, any_value(severity) AS severity, arg_min(zone_id, (d, zone_order)) AS zone_id,
         min(d) AS distance_km
  FROM zone_dist GROUP BY incident_id)"""


NEAREST_ZONE_SQL = CLEAN_INCIDENTS_SQL + _NEAREST_CTE + """
SELECT incident_id, zone_id, distance_km FROM nearest"""

ZONE_INCIDENT_LOAD_SQL = CLEAN_INCIDENTS_SQL + _NEAREST_CTE + """
SELECT z.zone_id, count(n.incident_id) AS incidents,
       round_even(avg(n.distance_km) * 10, 0) / 10 AS avg_distance_km,
       count(n.incident_id) FILTER (WHERE n.severity >= 3) AS severe_incidents
FROM response_zones z LEFT JOIN nearest n ON n.zone_id = z.zone_id
GROUP BY z.zone_id, z.zone_order ORDER BY z.zone_order"""
