"""Many evaluations of a live feed at once.

A feed comes in numbered deliveries.  After each one the trailing window is evaluated:
the incidents known by then whose time lies in the last hour before the newest of them.
Instead of one job for each evaluation, every incident is dealt to the evaluations whose
window holds it, and clustering, ranking and suppression take the evaluation as part of
their key.  A backlog of a thousand deliveries is then one job, and how deliveries are
spread over files or batches makes no difference.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from roadpulse.config import AlertParams, ClusterParams
from roadpulse.functions.geo import chord_for_km, haversine_km
from roadpulse.functions.grid import cell_of, neighbour_cells
from roadpulse.operators import dispatch as dp
from roadpulse.operators import hotspots as hs
from roadpulse.operators.lookup import join_small
from roadpulse.sources.storage import cut_lineage

_MINUTE_US = 60_000_000
_CELL_MARGIN = 1.000001


def first_deliveries(rows: DataFrame) -> DataFrame:
    """Each incident once, as known from its first delivery on (``delivery``)."""
    others = [c for c in rows.columns if c not in ("incident_id", "delivery")]
    return rows.groupBy("incident_id", *others).agg(F.min("delivery").alias("delivery"))


def evaluation_times(rows: DataFrame, deliveries: DataFrame | None = None) -> DataFrame:
    """(evaluation, as_of): after every delivery, the latest incident time known.

    ``deliveries`` may name further deliveries that brought nothing of use.  The window
    sees one row for each delivery, not for each incident.
    """
    dated = rows.select("delivery", "timestamp")
    if deliveries is not None:
        dated = dated.unionByName(deliveries.select("delivery", F.lit(None).cast("timestamp").alias("timestamp")))
    newest = dated.groupBy(F.col("delivery").alias("evaluation")).agg(F.max("timestamp").alias("_newest"))
    so_far = Window.orderBy("evaluation").rowsBetween(Window.unboundedPreceding, 0)
    return newest.select("evaluation", F.max("_newest").over(so_far).alias("as_of"))


def window_rows(rows: DataFrame, times: DataFrame, minutes: float = 60.0) -> DataFrame:
    """Every incident once for each evaluation whose trailing window holds it.

    Both ends of the window are included.  Windows and incidents meet on slots of the
    window's length: an incident can only be in windows that end in its own slot or the next.
    """
    width = int(minutes * _MINUTE_US)
    at, end = F.unix_micros("timestamp"), F.unix_micros("as_of")
    slot = F.floor(at / width).cast("long")
    ends = times.select("evaluation", "as_of", F.floor(end / width).cast("long").alias("_slot"))
    dealt = rows.withColumn("_slot", F.explode(F.array(slot, slot + 1)))
    return (join_small(dealt, ends, "_slot", "inner")
            .where((F.col("delivery") <= F.col("evaluation")) & (at <= end) & (at >= end - width))
            .drop("_slot", "delivery"))


def hotspots_by_evaluation(rows: DataFrame, params: ClusterParams = ClusterParams()) -> DataFrame:
    """Hotspots of every evaluation, clustered on its own; ``cluster_id`` counts from 0 in each.

    ``spot`` numbers the hotspots of all evaluations.
    """
    spots = cut_lineage(hs.hotspots_of(rows, params, "evaluation"))
    first = spots.groupBy("evaluation").agg(F.min("cluster_id").alias("_first"))
    return (join_small(spots.withColumnRenamed("cluster_id", "spot"), first, "evaluation", "inner")
            .withColumn("cluster_id", F.col("spot") - F.col("_first")).drop("_first"))


def near_and_before(later: DataFrame, earlier: DataFrame, km: float, minutes: float) -> DataFrame:
    """All columns of the pairs closer than ``km`` of which ``earlier`` lies at most ``minutes`` before.

    Both have lat, lon (degrees) and at (a time); those of ``earlier`` are returned as e_lat,
    e_lon and e_at, and its other columns must not clash.  The pairs meet on grid cells and
    slots of time, so a place with alerts all year does not meet itself.
    """
    side, width = chord_for_km(km) * _CELL_MARGIN, int(minutes * _MINUTE_US)
    slot = F.floor(F.unix_micros("at") / width).cast("long")
    known = (earlier.withColumn("_slot", F.explode(F.array(slot, slot + 1)))
             .withColumn("_cell", F.explode(neighbour_cells(cell_of("lat", "lon", side))))
             .withColumnsRenamed({"lat": "e_lat", "lon": "e_lon", "at": "e_at"}))
    now = later.withColumn("_slot", slot).withColumn("_cell", cell_of("lat", "lon", side))
    since = F.unix_micros("at") - F.unix_micros("e_at")
    return (now.join(known, ["_slot", "_cell"])
            .where(since.between(0, width) & (haversine_km("lat", "lon", "e_lat", "e_lon") < km))
            .drop("_slot", "_cell"))


def alerts_by_evaluation(hotspots: DataFrame, times: DataFrame, ledger: DataFrame, zones: DataFrame,
                         params: AlertParams = AlertParams()) -> DataFrame:
    """Alert records of all evaluations, as if they had run one after the other.

    A candidate is suppressed by a ledger alert, an alert of an earlier evaluation (both
    within the cooldown) or a larger accepted one of its own evaluation, each closer than
    the base radius.  ``ledger`` has lat, lon and timestamp.
    """
    order = Window.partitionBy("evaluation").orderBy(F.desc("incident_count"), F.asc("cluster_id"))
    candidates = cut_lineage(join_small(
        hotspots.where((F.col("incident_count") >= params.count_threshold)
                       & (F.col("avg_severity") >= params.severity_threshold))
        .withColumn("rank", F.row_number().over(order)), times, "evaluation", "inner"))
    places = candidates.select(F.col("spot").alias("id"), "evaluation", "rank", F.col("center_lat").alias("lat"),
                               F.col("center_lon").alias("lon"), F.col("as_of").alias("at"))
    raised = ledger.select("lat", "lon", F.col("timestamp").alias("at"))
    blocked = near_and_before(places, raised, params.base_radius_km, params.cooldown_minutes).select("id").distinct()
    before = places.select(F.col("id").alias("first"), F.col("evaluation").alias("_evaluation"),
                           F.col("rank").alias("_rank"), "lat", "lon", "at")
    conflicts = (near_and_before(places, before, params.base_radius_km, params.cooldown_minutes)
                 .where(F.struct("_evaluation", "_rank") < F.struct("evaluation", "rank"))
                 .select("first", F.col("id").alias("second")))
    accepted = dp.accepted_in_order(places.select("id"), conflicts, blocked).where("accepted")
    chosen = candidates.join(accepted.select(F.col("id").alias("spot")), "spot", "left_semi")
    return dp.build_alerts(chosen, zones, F.unix_micros("as_of"), params, keep=("evaluation",))
