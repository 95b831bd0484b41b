"""Alert dispatch: candidates, cooldown, greedy suppression and alert records.

A run at time ``as_of`` turns hotspots of the last 24 hours into alerts.
Candidates are hotspots with enough incidents and a high enough mean
severity, ranked by size (ties by cluster id).  Visiting them in rank order, a
candidate is suppressed when a ledger alert raised within the cooldown, or a
candidate already accepted in this run, lies closer than the base radius;
otherwise it becomes an alert routed to the nearest response zone.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from roadpulse.config import RECOMMENDED_ACTIONS, AlertParams
from roadpulse.functions.geo import chord_for_km, haversine_km
from roadpulse.functions.grid import cell_of, neighbour_cells
from roadpulse.functions.numeric import round_half_even
from roadpulse.operators.alert_state import ledger_alerts
from roadpulse.operators.hotspots import RECENT_HOTSPOTS_SQL
from roadpulse.operators.lookup import is_small
from roadpulse.operators.pairs import radius_join
from roadpulse.operators.zones import haversine_sql, with_nearest_zone
from roadpulse.sources.incidents import micros_literal
from roadpulse.sources.schema import HOTSPOT_COLUMNS
from roadpulse.sources.storage import cut_lineage

ALERT_COLUMNS = ["cluster_id", "alert_id", "timestamp", "lat", "lon", "radius_km", "severity", "incident_count",
                 "avg_severity", "recommended_action", "assigned_zone", "assigned_zone_name",
                 "distance_to_zone_km", "status", "highway_id"]

ALERT_RECORD_SCHEMA = T.StructType([
    T.StructField("cluster_id", T.LongType()),
    T.StructField("alert_id", T.StringType()),
    T.StructField("timestamp", T.TimestampType()),
    T.StructField("lat", T.DoubleType()),
    T.StructField("lon", T.DoubleType()),
    T.StructField("radius_km", T.DoubleType()),
    T.StructField("severity", T.IntegerType()),
    T.StructField("incident_count", T.LongType()),
    T.StructField("avg_severity", T.DoubleType()),
    T.StructField("recommended_action", T.StringType()),
    T.StructField("assigned_zone", T.StringType()),
    T.StructField("assigned_zone_name", T.StringType()),
    T.StructField("distance_to_zone_km", T.DoubleType()),
    T.StructField("status", T.StringType()),
    T.StructField("highway_id", T.StringType()),
])

_CELL_MARGIN = 1.000001


def alert_candidates(hotspots: DataFrame, params: AlertParams = AlertParams()) -> DataFrame:
    """Hotspots large and severe enough to alert on, in rank order."""
    return (hotspots.where((F.col("incident_count") >= params.count_threshold)
                           & (F.col("avg_severity") >= params.severity_threshold))
            .orderBy(F.desc("incident_count"), F.asc("cluster_id")).select(*HOTSPOT_COLUMNS))


def cooled_down(candidates: DataFrame, ledger: DataFrame, as_of_micros: int,
                params: AlertParams = AlertParams()) -> DataFrame:
    """Candidate cluster ids blocked by a ledger alert raised within the cooldown.

    Blocking alerts are those with timestamp in [as_of - cooldown, as_of], of
    any status, closer than the base radius (their own radius is ignored).
    The match is a grid equi-join on cells as wide as the base radius.
    """
    lo = micros_literal(int(as_of_micros - params.cooldown_minutes * 60_000_000))
    recent = (ledger_alerts(ledger)
              .where((F.col("timestamp") >= lo) & (F.col("timestamp") <= micros_literal(as_of_micros)))
              .select(F.col("lat").alias("a_lat"), F.col("lon").alias("a_lon")))
    side = chord_for_km(params.base_radius_km) * _CELL_MARGIN
    cells = recent.select("a_lat", "a_lon", F.explode(neighbour_cells(cell_of("a_lat", "a_lon", side))).alias("cell"))
    if is_small(cells):
        cells = F.broadcast(cells)
    located = candidates.select("cluster_id", "center_lat", "center_lon",
                                cell_of("center_lat", "center_lon", side).alias("cell"))
    close = haversine_km("center_lat", "center_lon", "a_lat", "a_lon") < params.base_radius_km
    return located.join(cells, "cell").where(close).select("cluster_id").distinct()


def cooldown_filter(candidates: DataFrame, ledger: DataFrame, as_of_micros: int,
                    params: AlertParams = AlertParams()) -> DataFrame:
    """Candidates not blocked by a recent ledger alert; columns and order kept."""
    blocked = cooled_down(candidates, ledger, as_of_micros, params)
    return (candidates.join(blocked, "cluster_id", "left_anti")
            .orderBy(F.desc("incident_count"), F.asc("cluster_id")).select(*HOTSPOT_COLUMNS))


def ranked(candidates: DataFrame) -> DataFrame:
    """Candidates with rank = 1-based position by incident_count desc, cluster_id.

    The window sees one row per candidate hotspot of one run, not incidents.
    """
    w = Window.orderBy(F.desc("incident_count"), F.asc("cluster_id"))
    return candidates.withColumn("rank", F.row_number().over(w).cast("long"))


def greedy_suppression(ranked_cands: DataFrame, blocked: DataFrame | None = None,
                       params: AlertParams = AlertParams()) -> DataFrame:
    """Greedy acceptance in rank order as parallel rounds; returns (cluster_id, rank, accepted).

    Each round accepts every undecided candidate with no undecided conflicting
    candidate of smaller rank, then rejects the undecided candidates that
    conflict with a newly accepted one (Blelloch, Fineman and Shun, SPAA 2012).
    The result equals visiting candidates one by one: in a chain A-B-C where
    only neighbours conflict, A is accepted, B suppressed and C accepted.
    Candidates in ``blocked`` (cooldown) are suppressed up front and block nobody.
    """
    pts = ranked_cands.select("cluster_id", "rank", F.col("center_lat").alias("lat"),
                              F.col("center_lon").alias("lon"))
    near = radius_join(pts.withColumnRenamed("cluster_id", "cid"), params.base_radius_km, "cid", strict=True)
    ranks = pts.select("cluster_id", "rank")
    conflicts = (near.join(ranks.toDF("id_a", "rank_a"), "id_a").join(ranks.toDF("id_b", "rank_b"), "id_b")
                 .where("rank_a < rank_b").select(F.col("id_a").alias("first"), F.col("id_b").alias("second")))
    blocked = None if blocked is None else blocked.withColumnRenamed("cluster_id", "id")
    settled = accepted_in_order(ranks.select(F.col("cluster_id").alias("id")), conflicts, blocked)
    return ranks.join(settled.withColumnRenamed("id", "cluster_id"), "cluster_id")


def accepted_in_order(candidates: DataFrame, conflicts: DataFrame, blocked: DataFrame | None = None) -> DataFrame:
    """(id, accepted) as if candidates were visited one by one; see ``greedy_suppression``.

    ``conflicts`` holds (first, second) ids, ``first`` being visited before.
    """
    edges = cut_lineage(conflicts)
    state = candidates.select("id", F.lit("undecided").alias("state"))
    if blocked is not None:
        state = state.join(blocked.select("id").withColumn("_b", F.lit(True)), "id", "left").select(
            "id", F.when(F.col("_b"), F.lit("suppressed")).otherwise(F.col("state")).alias("state"))
    state = cut_lineage(state)
    while not (open_ := state.where(F.col("state") == "undecided").select("id")).isEmpty():
        live = (edges.join(open_.withColumnRenamed("id", "first"), "first", "left_semi")
                .join(open_.withColumnRenamed("id", "second"), "second", "left_semi"))
        accept = open_.join(live.select(F.col("second").alias("id")), "id", "left_anti")
        reject = (live.join(accept.withColumnRenamed("id", "first"), "first", "left_semi")
                  .select(F.col("second").alias("id")).distinct())
        marks = (accept.withColumn("_new", F.lit("accepted"))
                 .unionByName(reject.withColumn("_new", F.lit("suppressed"))))
        state = cut_lineage(state.join(marks, "id", "left").select("id", F.coalesce("_new", "state").alias("state")))
    return state.select("id", (F.col("state") == "accepted").alias("accepted"))


def _action(severity: Column) -> Column:
    m = F.create_map(*[x for k, v in sorted(RECOMMENDED_ACTIONS.items()) for x in (F.lit(k), F.lit(v))])
    return F.coalesce(F.element_at(m, severity), F.lit(RECOMMENDED_ACTIONS[1]))


def build_alerts(accepted: DataFrame, zones: DataFrame, as_of_micros: int | Column,
                 params: AlertParams = AlertParams(), keep: tuple[str, ...] = ()) -> DataFrame:
    """Alert records for accepted candidates (hotspot columns and ``keep`` in, alert columns and ``keep`` out).

    The id hashes (as_of, centre, cluster id), so a rerun of the same run
    yields the same ids.  ``as_of_micros`` may be a column, one time for each candidate.
    """
    as_of = as_of_micros if isinstance(as_of_micros, Column) else F.lit(int(as_of_micros))
    zone = F.col("_zone")
    sev = F.least(F.lit(4), F.greatest(F.lit(1), F.rint("avg_severity").cast("int")))
    base = F.lit(params.base_radius_km)
    radius = (F.when(F.col("incident_count") > 15, base * 1.5)
              .when(F.col("incident_count") > 10, base * 1.2).otherwise(base))
    ident = F.concat_ws("|", as_of.cast("string"), F.col("center_lat").cast("string"),
                        F.col("center_lon").cast("string"), F.col("cluster_id").cast("string"))
    return with_nearest_zone(accepted, zones, "center_lat", "center_lon").select(
        *keep, "cluster_id",
        F.concat(F.lit("ALT-"), F.upper(F.substring(F.sha2(ident, 256), 1, 12))).alias("alert_id"),
        F.timestamp_micros(as_of).alias("timestamp"),
        round_half_even("center_lat", 4).alias("lat"),
        round_half_even("center_lon", 4).alias("lon"),
        round_half_even(radius, 1).alias("radius_km"),
        sev.alias("severity"),
        F.col("incident_count").cast("long").alias("incident_count"),
        F.col("avg_severity").alias("avg_severity"),
        _action(sev).alias("recommended_action"),
        zone["zone_id"].alias("assigned_zone"),
        zone["name"].alias("assigned_zone_name"),
        round_half_even(zone["distance_km"], 1).alias("distance_to_zone_km"),
        F.lit("active").alias("status"),
        F.col("dominant_highway").alias("highway_id"))


def dispatch(hotspots: DataFrame, ledger: DataFrame, zones: DataFrame, as_of_micros: int,
             params: AlertParams = AlertParams()) -> tuple[DataFrame, DataFrame]:
    """One dispatch run: (new alert records, decision table of every candidate).

    The decision table has cluster_id, rank, cooled (blocked by the ledger)
    and accepted; suppressed candidates are those not accepted.
    """
    cands = cut_lineage(ranked(alert_candidates(hotspots, params)))
    blocked = cut_lineage(cooled_down(cands, ledger, as_of_micros, params))
    decisions = cut_lineage(greedy_suppression(cands, blocked, params)
                            .join(blocked.withColumn("cooled", F.lit(True)), "cluster_id", "left")
                            .select("cluster_id", "rank", F.coalesce("cooled", F.lit(False)).alias("cooled"),
                                    "accepted"))
    accepted = cands.join(decisions.where("accepted").select("cluster_id"), "cluster_id")
    alerts = build_alerts(accepted, zones, as_of_micros, params)
    return alerts.orderBy(F.desc("incident_count"), F.asc("cluster_id")).select(*ALERT_COLUMNS), decisions


# DuckDB SQL of the alert candidates of the last 24 hours, used to test them.
ALERT_CANDIDATES_SQL = RECENT_HOTSPOTS_SQL + """
SELECT * FROM hotspots WHERE incident_count >= 5 AND avg_severity >= 3
ORDER BY incident_count DESC, cluster_id"""

_CANDIDATES_CTE = """
, cands AS (SELECT * FROM hotspots WHERE incident_count >= 5 AND avg_severity >= 3)
, as_of AS (SELECT max(epoch_us(timestamp)) AS t FROM clean)"""

# Candidates not blocked by a ledger alert raised within 30 minutes before as_of, closer than 10 km.
COOLDOWN_FILTER_SQL = RECENT_HOTSPOTS_SQL + _CANDIDATES_CTE + f"""
, recent_alerts AS (
  SELECT DISTINCT a.alert_id, a.lat, a.lon FROM alert_ledger a, as_of
  WHERE epoch_us(a.timestamp) BETWEEN as_of.t - 1800000000 AND as_of.t)
SELECT c.* FROM cands c
WHERE NOT EXISTS (
  SELECT 1 FROM recent_alerts b
  WHERE {haversine_sql('c.center_lat', 'c.center_lon', 'b.lat', 'b.lon')} < 10.0)
ORDER BY incident_count DESC, cluster_id"""

def suppression_sql(hotspots: str) -> str:
    """DuckDB CTEs and query of the greedy walk over the candidates of ``hotspots``.

    Candidates are visited in rank order carrying the centres accepted so far;
    one is accepted when no accepted centre lies closer than 10 km.
    """
    near = haversine_sql("k.lat", "k.lon", "r.lat", "r.lon")
    return f"""
, ranked AS (
  SELECT cluster_id, center_lat AS lat, center_lon AS lon,
         row_number() OVER (ORDER BY incident_count DESC, cluster_id) AS rank
  FROM {hotspots} WHERE incident_count >= 5 AND avg_severity >= 3)
, walk(rank, kept) AS (
  SELECT 0, CAST([] AS STRUCT(cid BIGINT, lat DOUBLE, lon DOUBLE)[])
  UNION ALL
  SELECT w.rank + 1,
         CASE WHEN len(list_filter(w.kept, lambda k: {near} < 10.0)) = 0
              THEN list_append(w.kept, {{'cid': r.cluster_id, 'lat': r.lat, 'lon': r.lon}})
              ELSE w.kept END
  FROM walk w JOIN ranked r ON r.rank = w.rank + 1)
, final AS (SELECT kept FROM walk ORDER BY rank DESC LIMIT 1)
SELECT r.cluster_id, CAST(r.rank AS BIGINT) AS rank,
       coalesce(list_contains(list_transform((SELECT kept FROM final), lambda k: k.cid), r.cluster_id), false)
         AS accepted
FROM ranked r"""


# Greedy suppression of the alert candidates of the last 24 hours.
SUPPRESS_DUPLICATES_SQL = RECENT_HOTSPOTS_SQL + suppression_sql("hotspots")
