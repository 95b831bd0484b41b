"""What follows from what: secondary incidents, recurring hotspots and pile-ups over time."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from roadpulse.config import EARTH_RADIUS_KM, ClusterParams
from roadpulse.functions.geo import chord_for_km, haversine_km, unit_vector
from roadpulse.functions.grid import cell_of
from roadpulse.operators import evaluations as ev
from roadpulse.operators import hotspots as hs
from roadpulse.operators.components import connected_components
from roadpulse.operators.lookup import join_small
from roadpulse.sources.storage import cut_lineage

_MARGIN = 1.000001
# Blocks of time in which incidents look for earlier ones, in widths of the time they look back.
_BLOCK_WIDTHS = 6


def _reached_cells(lat: str, lon: str, chord: float, side: float) -> Column:
    """The cells that a ball around a position can touch; the side must be at least twice the chord."""
    axes = unit_vector(lat, lon)
    reach = chord * _MARGIN
    corners = [F.struct(*[F.floor((v + s * reach) / side).alias(name) for v, s, name in zip(axes, signs, ("cx", "cy", "cz"))])
               for signs in ((i, j, k) for i in (-1, 1) for j in (-1, 1) for k in (-1, 1))]
    return F.array_distinct(F.array(*corners))


def _latest_near(rows: pd.DataFrame, width: int, eps_km: float) -> pd.DataFrame:
    """For each own row, the latest earlier row within ``width`` and ``eps_km``, at equal times that of the least id."""
    rows = rows.sort_values(["t", "incident_id"], ascending=[True, False], ignore_index=True)
    t, lat, lon = rows["t"].to_numpy(), np.radians(rows["lat"].to_numpy()), np.radians(rows["lon"].to_numpy())
    waiting, later, earlier = np.flatnonzero(rows["own"].to_numpy()), [], []
    back = 0
    while len(waiting):
        back += 1
        waiting = waiting[waiting >= back]
        waiting = waiting[t[waiting] - t[waiting - back] <= width]
        other = waiting - back
        a = (np.sin((lat[other] - lat[waiting]) / 2) ** 2
             + np.cos(lat[waiting]) * np.cos(lat[other]) * np.sin((lon[other] - lon[waiting]) / 2) ** 2)
        near = (t[other] < t[waiting]) & (2 * EARTH_RADIUS_KM * np.arcsin(np.sqrt(np.minimum(a, 1.0))) <= eps_km)
        later.append(waiting[near])
        earlier.append(other[near])
        waiting = waiting[~near]
    now, before = (rows.iloc[np.concatenate([np.empty(0, int), *found])].reset_index(drop=True) for found in (later, earlier))
    return pd.DataFrame({"incident_id": now["incident_id"], "primary_id": before["incident_id"], "since": now["t"] - before["t"],
                         "lat": now["lat"], "lon": now["lon"], "_lat": before["lat"], "_lon": before["lon"]})


def secondary_incidents(clean: DataFrame, eps_km: float = 5.0, eps_minutes: float = 120.0) -> DataFrame:
    """(incident_id, primary_id, minutes_after, distance_km): incidents that an earlier one may have caused.

    The primary is the latest earlier incident on the same highway within the distance and
    the time.  Incidents move once, to the others of their highway and block of time; only those
    at the end of a block are copied, to the next one.  There each looks back one incident at
    a time until it meets one close by, which on a busy road takes few steps.
    """
    width = int(eps_minutes * 60_000_000)
    block = max(_BLOCK_WIDTHS * width, 1)
    own = F.floor(F.col("t") / block)
    rows = (clean.where(F.col("highway_id").isNotNull())
            .select("incident_id", F.unix_micros("timestamp").alias("t"), "lat", "lon", "highway_id")
            .withColumn("_block", F.explode(F.array_compact(F.array(
                own, F.when(F.col("t") >= (own + 1) * block - width, own + 1)))))
            .withColumn("own", F.col("_block") == own))
    found = rows.groupBy("highway_id", "_block").applyInPandas(
        lambda group: _latest_near(group, width, eps_km),
        "incident_id string, primary_id string, since long, lat double, lon double, _lat double, _lon double")
    return found.select("incident_id", "primary_id", (F.col("since").cast("double") / 6e7).alias("minutes_after"),
                        haversine_km("lat", "lon", "_lat", "_lon").alias("distance_km"))


def hotspot_persistence(baseline: DataFrame, current: DataFrame, eps_km: float = 5.0) -> tuple[DataFrame, DataFrame]:
    """Baseline hotspots with the current ones near them, and the current ones near none.

    A hotspot is near another if their centres are at most ``eps_km`` apart.
    """
    chord = chord_for_km(eps_km)
    side = 4 * chord
    now = current.select(F.col("cluster_id").alias("current"), F.col("center_lat").alias("_lat"),
                         F.col("center_lon").alias("_lon")).withColumn(
        "_cell", F.explode(_reached_cells("_lat", "_lon", chord, side)))
    near = cut_lineage(
        baseline.withColumn("_cell", cell_of("center_lat", "center_lon", side)).join(now, "_cell")
        .where(haversine_km("center_lat", "center_lon", "_lat", "_lon") <= eps_km).select("cluster_id", "current"))
    counts = near.groupBy("cluster_id").agg(F.count(F.lit(1)).alias("_n"))
    n = F.coalesce("_n", F.lit(0).cast("long"))
    recurring = baseline.join(counts, "cluster_id", "left").select(
        "cluster_id", "center_lat", "center_lon", "incident_count", n.alias("current_hotspots"),
        (n > 0).alias("is_recurring"))
    return recurring, current.join(near.select(F.col("current").alias("cluster_id")), "cluster_id", "left_anti")


def track_hotspots(rows: DataFrame, deliveries: DataFrame, minutes: float = 60.0,
                   params: ClusterParams = ClusterParams()) -> DataFrame:
    """One row per pile-up of a live feed: when it showed, how large it grew, whether it is still open.

    ``rows`` are clean incidents with the ``delivery`` that brought them; ``deliveries`` lists
    all deliveries, also those that brought nothing of use.  Hotspots of different
    evaluations belong to one pile-up if they share an incident, directly or through others.
    """
    rows = cut_lineage(ev.first_deliveries(rows))
    times = cut_lineage(ev.evaluation_times(rows, deliveries))
    seen = cut_lineage(ev.window_rows(rows, times, minutes))
    members = cut_lineage(hs.st_dbscan(seen, params, "evaluation").where("st_cluster_id >= 0")
                          .select("evaluation", "incident_id", F.col("st_cluster_id").alias("spot")))
    shared = members.groupBy("incident_id").agg(F.min("spot").alias("src"))
    links = members.join(shared, "incident_id").select("src", F.col("spot").alias("dst")).distinct()
    events = cut_lineage(connected_components(links, members.select(F.col("spot").alias("node"))))
    known = (members.join(events.toDF("spot", "event"), "spot")
             .join(rows.select("incident_id", "timestamp"), "incident_id"))
    sizes = known.groupBy("event", "evaluation").agg(F.count(F.lit(1)).alias("_size"))
    shown = join_small(sizes, times, "evaluation", "inner").groupBy("event").agg(
        F.min("as_of").alias("first_seen"), F.max("as_of").alias("last_seen"),
        F.count(F.lit(1)).alias("evaluations"), F.max("_size").alias("peak_incidents"),
        F.max("evaluation").alias("_last"))
    who = known.groupBy("event", "incident_id").agg(F.min("timestamp").alias("timestamp")).groupBy("event").agg(
        F.min(F.struct("timestamp", "incident_id")).alias("_first"), F.count(F.lit(1)).alias("incidents"))
    end = times.agg(F.max("evaluation").alias("_end"))
    return shown.join(who, "event").join(F.broadcast(end)).select(
        F.col("_first.incident_id").alias("event_id"), "first_seen", "last_seen", "evaluations", "incidents",
        "peak_incidents", (F.col("_last") == F.col("_end")).alias("is_open"))
