"""Space-time hotspots: clustering, summaries, baselines and emerging hotspots.

Space-time clusters are spatial DBSCAN clusters over the whole input,
subdivided by one-dimensional time clustering inside each spatial cluster.
Spatial noise stays noise.  A hotspot is one space-time cluster, summarised
by its centre, size, severity, time span, dominant highway and visibility.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roadpulse.config import ClusterParams
from roadpulse.functions.numeric import exact_mean, int_mean, round_half_even
from roadpulse.operators.dbscan import spatial_dbscan
from roadpulse.operators.sequence import with_sequence
from roadpulse.operators.temporal import in_spans, time_spans
from roadpulse.operators.zones import haversine_sql
from roadpulse.sources.incidents import CLEAN_INCIDENTS_SQL
from roadpulse.sources.schema import HOTSPOT_COLUMNS, HOTSPOT_SCHEMA
from roadpulse.sources.storage import cut_lineage


# The columns that a summary of hotspots needs besides the labels.
SUMMARY_COLUMNS = ("lat", "lon", "highway_id", "severity", "visibility_km")


def labelled_incidents(clean: DataFrame, params: ClusterParams = ClusterParams(), within: str | None = None,
                       keep: tuple[str, ...] = ()) -> DataFrame:
    """(incident_id, timestamp, cluster_id, st_cluster_id) for every incident, and the columns ``keep``.

    The columns stay with their incident through both clusterings, so labels need not be
    joined to the incidents afterwards.  ``within`` is as in ``spatial_dbscan``.
    """
    spatial = spatial_dbscan(clean, params, within=within, keep=("timestamp", *keep))
    spans = time_spans(spatial.where(F.col("cluster_id") >= 0), ["cluster_id"], params)
    numbered = cut_lineage(with_sequence(spans, ["cluster_id", "lo"], "st_cluster_id", 0))
    return in_spans(spatial, numbered, ["cluster_id"], "st_cluster_id", params)


def st_dbscan(clean: DataFrame, params: ClusterParams = ClusterParams(), within: str | None = None) -> DataFrame:
    """(incident_id, cluster_id, st_cluster_id) for every incident.

    Space-time clusters are numbered 0, 1, ... by spatial cluster, then by
    their earliest member; -1 marks rows in no space-time cluster.  ``within``
    is as in ``spatial_dbscan``.
    """
    keys = [within, "incident_id"] if within else ["incident_id"]
    return labelled_incidents(clean, params, within).select(*keys, "cluster_id", "st_cluster_id")


def drop_noise(clean: DataFrame, labels: DataFrame) -> DataFrame:
    """Incidents in some space-time cluster, with both labels."""
    return without_noise(clean.join(labels, "incident_id"))


def without_noise(rows: DataFrame) -> DataFrame:
    """drop_noise of incidents that carry their labels."""
    return rows.where(F.col("st_cluster_id") != -1).select(
        "incident_id", "timestamp", "lat", "lon", "highway_id", "severity", "road_segment_id",
        "cluster_id", "st_cluster_id")


def hotspot_summary(clean: DataFrame, labels: DataFrame, cluster_col: str = "st_cluster_id",
                    within: str | None = None) -> DataFrame:
    """One row per cluster other than -1, largest first (ties by cluster id).

    Means of fixed-decimal columns are summed as decimals so that the rounded
    centre does not depend on the order rows are added in.
    """
    keys = [within, "incident_id"] if within else ["incident_id"]
    rows = clean.join(labels.where(F.col(cluster_col) != -1).select(*keys, cluster_col), keys)
    return summarise(rows, cluster_col, within)


def summarise(rows: DataFrame, cluster_col: str = "st_cluster_id", within: str | None = None) -> DataFrame:
    """hotspot_summary of incidents that carry their labels."""
    part = [within] if within else []
    rows = rows.where(F.col(cluster_col) != -1)
    span = (F.max(F.unix_micros("timestamp")) - F.min(F.unix_micros("timestamp"))).cast("double") / 6e7
    summary = rows.groupBy(*part, F.col(cluster_col).alias("cluster_id")).agg(
        round_half_even(exact_mean("lat"), 4).alias("center_lat"),
        round_half_even(exact_mean("lon"), 4).alias("center_lon"),
        F.count(F.lit(1)).alias("incident_count"),
        round_half_even(int_mean("severity"), 2).alias("avg_severity"),
        F.max("severity").alias("max_severity"),
        round_half_even(span, 1).alias("time_span_minutes"),
        F.mode("highway_id", deterministic=True).alias("dominant_highway"),
        round_half_even(exact_mean("visibility_km", 2), 2).alias("avg_visibility"))
    return summary.orderBy(F.desc("incident_count"), F.asc("cluster_id")).select(*part, *HOTSPOT_COLUMNS)


def hotspots_of(clean: DataFrame, params: ClusterParams = ClusterParams(), within: str | None = None) -> DataFrame:
    """hotspot_summary of st_dbscan over the given rows, for each value of ``within`` if given."""
    return summarise(labelled_incidents(clean, params, within, SUMMARY_COLUMNS), within=within)


def baseline_means(baseline: DataFrame) -> tuple[float | None, float | None, int]:
    """Unweighted means of incident_count and avg_severity over baseline hotspots, and their number."""
    row = baseline.agg(
        F.try_divide(F.sum("incident_count").cast("double"), F.count("incident_count").cast("double")).alias("c"),
        exact_mean("avg_severity", 2).alias("s"),
        F.count(F.lit(1)).alias("n")).first()
    return row["c"], row["s"], row["n"]


def emerging_hotspots(current: DataFrame, baseline: DataFrame | None) -> DataFrame:
    """Score hotspots against the baseline means; emerging when the score exceeds 1.5.

    anomaly_score = round((count / max(B_count, 1) + severity / max(B_severity, 1)) / 2, 3).
    With no baseline hotspots every hotspot scores 1.0 and is emerging.
    """
    n = 0
    if baseline is not None:
        b_count, b_sev, n = baseline_means(baseline)
    if n == 0:
        scored = current.withColumn("anomaly_score", F.lit(1.0)).withColumn("is_emerging", F.lit(True))
    else:
        ratio = (F.col("incident_count").cast("double") / F.lit(max(float(b_count), 1.0))
                 + F.col("avg_severity") / F.lit(max(float(b_sev if b_sev is not None else 0.0), 1.0)))
        score = round_half_even(ratio / 2.0, 3)
        scored = current.withColumn("anomaly_score", score).withColumn("is_emerging", F.col("anomaly_score") > 1.5)
    return scored.orderBy(F.desc("anomaly_score"), F.asc("cluster_id")).select(
        *HOTSPOT_COLUMNS, "anomaly_score", "is_emerging")


def cluster_stats(labels: DataFrame, emerging: DataFrame) -> DataFrame:
    """Counts of spatial and space-time clusters, their noise rows and emerging hotspots."""
    counts = labels.agg(
        F.count_distinct(F.when(F.col("cluster_id") != -1, F.col("cluster_id"))).alias("spatial_clusters"),
        F.count_if(F.col("cluster_id") == -1).alias("spatial_noise"),
        F.count_distinct(F.when(F.col("st_cluster_id") != -1, F.col("st_cluster_id"))).alias("st_clusters"),
        F.count_if(F.col("st_cluster_id") == -1).alias("st_noise"))
    n_emerging = emerging.where(F.col("is_emerging")).count()
    return counts.withColumn("emerging", F.lit(n_emerging).cast("long"))


def hotspots_by_highway(hotspots: DataFrame) -> DataFrame:
    """Hotspots per dominant highway; a null highway is its own group, listed last on ties."""
    return (hotspots.groupBy("dominant_highway").agg(F.count(F.lit(1)).alias("hotspots"))
            .orderBy(F.desc("hotspots"), F.asc_nulls_last("dominant_highway")))


def top_hotspots(hotspots: DataFrame, n: int = 20) -> DataFrame:
    return hotspots.orderBy(F.desc("incident_count"), F.asc("cluster_id")).limit(n)


def empty_hotspots(spark) -> DataFrame:
    return spark.createDataFrame([], HOTSPOT_SCHEMA)


# DuckDB SQL of the clustering and hotspot summary, used to test them.  Built
# as common table expressions over a row source (clean incidents or a time
# slice of them) so one statement can cluster two slices; ``p`` prefixes the
# names.  Components use a keyed recursive CTE (label propagation), so the
# statement must start with WITH RECURSIVE.
def hotspot_ctes(source: str, p: str) -> str:
    hav = haversine_sql("a.lat", "a.lon", "b.lat", "b.lon")
    eps_us = 7200000000
    return f"""
, {p}pts AS (SELECT incident_id, lat, lon, row_number() OVER (ORDER BY timestamp, incident_id) AS rk FROM {source})
, {p}pairs AS (
  SELECT a.rk AS ra, b.rk AS rb FROM {p}pts a JOIN {p}pts b ON b.lat BETWEEN a.lat - 0.05 AND a.lat + 0.05
  WHERE {hav} <= 5.0)
, {p}core AS (SELECT ra AS node FROM {p}pairs GROUP BY ra HAVING count(*) >= 3)
, {p}edges AS (
  SELECT x.ra AS src, x.rb AS dst FROM {p}pairs x
  JOIN {p}core c1 ON x.ra = c1.node JOIN {p}core c2 ON x.rb = c2.node WHERE x.ra <> x.rb)
, {p}cc(node, comp) USING KEY (node) AS (
  SELECT node, node FROM {p}core
  UNION
  (SELECT e.dst, min(cc.comp) FROM {p}cc AS cc JOIN {p}edges e ON cc.node = e.src
   JOIN recurring.{p}cc AS rcc ON rcc.node = e.dst
   GROUP BY e.dst, rcc.comp HAVING min(cc.comp) < rcc.comp))
, {p}core_lab AS (SELECT node, dense_rank() OVER (ORDER BY comp) - 1 AS cid FROM {p}cc)
, {p}border AS (
  SELECT x.ra AS node, min(cl.cid) AS cid FROM {p}pairs x JOIN {p}core_lab cl ON x.rb = cl.node
  WHERE x.ra NOT IN (SELECT node FROM {p}core) GROUP BY x.ra)
, {p}spatial AS (
  SELECT q.incident_id, CAST(coalesce(cl.cid, b.cid, -1) AS BIGINT) AS cluster_id
  FROM {p}pts q LEFT JOIN {p}core_lab cl ON q.rk = cl.node LEFT JOIN {p}border b ON q.rk = b.node)
, {p}r AS (
  SELECT s.incident_id, s.cluster_id, epoch_us(c.timestamp) AS t
  FROM {p}spatial s JOIN {source} c USING (incident_id) WHERE s.cluster_id >= 0)
, {p}c AS (
  SELECT *, count(*) OVER (PARTITION BY cluster_id ORDER BY t
                           RANGE BETWEEN {eps_us} PRECEDING AND {eps_us} FOLLOWING) >= 3 AS core FROM {p}r)
, {p}tc AS (SELECT *, t - lag(t) OVER (PARTITION BY cluster_id ORDER BY t, incident_id) AS gap FROM {p}c WHERE core)
, {p}tn AS (
  SELECT incident_id, cluster_id, t,
         sum(CASE WHEN gap IS NULL OR gap > {eps_us} THEN 1 ELSE 0 END)
           OVER (PARTITION BY cluster_id ORDER BY t, incident_id ROWS UNBOUNDED PRECEDING) - 1 AS k
  FROM {p}tc)
, {p}tb AS (
  SELECT l.incident_id, l.cluster_id,
         CASE WHEN pv.t IS NOT NULL AND l.t - pv.t <= {eps_us} THEN pv.k
              WHEN nx.t IS NOT NULL AND nx.t - l.t <= {eps_us} THEN nx.k ELSE -1 END AS k
  FROM (SELECT * FROM {p}c WHERE NOT core) l
  ASOF LEFT JOIN {p}tn pv ON l.cluster_id = pv.cluster_id AND l.t >= pv.t
  ASOF LEFT JOIN {p}tn nx ON l.cluster_id = nx.cluster_id AND l.t < nx.t)
, {p}tk AS (SELECT incident_id, cluster_id, k FROM {p}tn UNION ALL SELECT incident_id, cluster_id, k FROM {p}tb)
, {p}st AS (
  SELECT s.incident_id, s.cluster_id,
         CAST(CASE WHEN tk.k >= 0 THEN dense_rank() OVER (ORDER BY CASE WHEN tk.k >= 0 THEN (s.cluster_id, tk.k) END)
                   - 1 ELSE -1 END AS BIGINT) AS st_cluster_id
  FROM {p}spatial s LEFT JOIN {p}tk tk USING (incident_id))
, {p}members AS (SELECT c.*, st.st_cluster_id FROM {source} c JOIN {p}st st USING (incident_id) WHERE st.st_cluster_id >= 0)
, {p}modal AS (
  SELECT st_cluster_id, arg_min(highway_id, (-n, highway_id)) AS dominant_highway
  FROM (SELECT st_cluster_id, highway_id, count(*) AS n FROM {p}members WHERE highway_id IS NOT NULL
        GROUP BY st_cluster_id, highway_id) GROUP BY st_cluster_id)
, {p}hotspots AS (
  SELECT m.st_cluster_id AS cluster_id,
         round_even(CAST(sum(CAST(lat AS DECIMAL(18,6))) AS DOUBLE) / count(lat) * 10000, 0) / 10000 AS center_lat,
         round_even(CAST(sum(CAST(lon AS DECIMAL(18,6))) AS DOUBLE) / count(lon) * 10000, 0) / 10000 AS center_lon,
         count(*) AS incident_count,
         round_even(CAST(sum(severity) AS DOUBLE) / count(severity) * 100, 0) / 100 AS avg_severity,
         max(severity) AS max_severity,
         round_even(CAST(max(epoch_us(timestamp)) - min(epoch_us(timestamp)) AS DOUBLE) / 6e7 * 10, 0) / 10
           AS time_span_minutes,
         any_value(md.dominant_highway) AS dominant_highway,
         round_even(CAST(sum(CAST(visibility_km AS DECIMAL(18,2))) AS DOUBLE) / count(visibility_km) * 100, 0) / 100
           AS avg_visibility
  FROM {p}members m LEFT JOIN {p}modal md USING (st_cluster_id) GROUP BY m.st_cluster_id)"""


RECURSIVE_CLEAN_SQL = CLEAN_INCIDENTS_SQL.replace("WITH clean AS", "WITH RECURSIVE clean AS", 1)

SPATIAL_DBSCAN_SQL = RECURSIVE_CLEAN_SQL + hotspot_ctes("clean", "") + """
SELECT incident_id, cluster_id FROM spatial"""

ST_DBSCAN_SQL = RECURSIVE_CLEAN_SQL + hotspot_ctes("clean", "") + """
SELECT incident_id, cluster_id, st_cluster_id FROM st"""

HOTSPOT_SUMMARY_SQL = RECURSIVE_CLEAN_SQL + hotspot_ctes("clean", "") + """
SELECT * FROM hotspots ORDER BY incident_count DESC, cluster_id"""

# Time slices of the clean view: before and from the latest time minus 24 hours.
TIME_SLICES_CTE = """
, latest AS (SELECT max(epoch_us(timestamp)) AS t FROM clean)
, past AS (SELECT c.* FROM clean c, latest WHERE epoch_us(c.timestamp) < latest.t - 86400000000)
, recent AS (SELECT c.* FROM clean c, latest WHERE epoch_us(c.timestamp) >= latest.t - 86400000000)"""


def emerging_sql(current: str, baseline: str) -> str:
    """Score rows of ``current`` against the means of ``baseline`` (both hotspot CTEs)."""
    return f"""
, bmeans AS (
  SELECT CAST(sum(incident_count) AS DOUBLE) / count(*) AS bc,
         CAST(sum(CAST(avg_severity AS DECIMAL(18,2))) AS DOUBLE) / count(*) AS bs, count(*) AS n
  FROM {baseline})
, emerging AS (
  SELECT h.*, CASE WHEN m.n = 0 THEN 1.0 ELSE
           round_even((CAST(h.incident_count AS DOUBLE) / greatest(m.bc, 1.0)
                       + h.avg_severity / greatest(m.bs, 1.0)) / 2 * 1000, 0) / 1000 END AS anomaly_score
  FROM {current} h, bmeans m)
SELECT *, CASE WHEN (SELECT n FROM bmeans) = 0 THEN true ELSE anomaly_score > 1.5 END AS is_emerging
FROM emerging ORDER BY anomaly_score DESC, cluster_id"""


_ALL = RECURSIVE_CLEAN_SQL + hotspot_ctes("clean", "")

DROP_NOISE_SQL = _ALL + """
SELECT c.incident_id, c.timestamp, c.lat, c.lon, c.highway_id, c.severity, c.road_segment_id,
       st.cluster_id, st.st_cluster_id
FROM clean c JOIN st USING (incident_id) WHERE st.st_cluster_id <> -1"""

HOTSPOTS_BY_HIGHWAY_SQL = _ALL + """
SELECT dominant_highway, count(*) AS hotspots FROM hotspots GROUP BY dominant_highway
ORDER BY hotspots DESC, dominant_highway NULLS LAST"""

TOP_HOTSPOTS_SQL = _ALL + """
SELECT * FROM hotspots ORDER BY incident_count DESC, cluster_id LIMIT 20"""

EMERGING_HOTSPOTS_SQL = _ALL + emerging_sql("hotspots", "hotspots")

CLUSTER_STATS_SQL = _ALL + """
, bmeans AS (
  SELECT CAST(sum(incident_count) AS DOUBLE) / count(*) AS bc,
         CAST(sum(CAST(avg_severity AS DECIMAL(18,2))) AS DOUBLE) / count(*) AS bs, count(*) AS n FROM hotspots)
, scored AS (
  SELECT CASE WHEN m.n = 0 THEN true ELSE
           round_even((CAST(h.incident_count AS DOUBLE) / greatest(m.bc, 1.0)
                       + h.avg_severity / greatest(m.bs, 1.0)) / 2 * 1000, 0) / 1000 > 1.5 END AS is_emerging
  FROM hotspots h, bmeans m)
SELECT count(DISTINCT cluster_id) FILTER (WHERE cluster_id <> -1) AS spatial_clusters,
       count(*) FILTER (WHERE cluster_id = -1) AS spatial_noise,
       count(DISTINCT st_cluster_id) FILTER (WHERE st_cluster_id <> -1) AS st_clusters,
       count(*) FILTER (WHERE st_cluster_id = -1) AS st_noise,
       (SELECT count(*) FROM scored WHERE is_emerging) AS emerging
FROM st"""

HOTSPOT_BASELINE_SQL = RECURSIVE_CLEAN_SQL + TIME_SLICES_CTE + hotspot_ctes("past", "b_") + """
SELECT * FROM b_hotspots ORDER BY incident_count DESC, cluster_id"""

EMERGING_HOTSPOT_RUN_SQL = (RECURSIVE_CLEAN_SQL + TIME_SLICES_CTE + hotspot_ctes("past", "b_") + hotspot_ctes("recent", "c_")
                            + emerging_sql("c_hotspots", "b_hotspots"))

RECENT_HOTSPOTS_SQL = RECURSIVE_CLEAN_SQL + TIME_SLICES_CTE + hotspot_ctes("recent", "")
