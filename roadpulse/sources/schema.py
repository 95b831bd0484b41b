"""Declared schemas of the input tables."""

from __future__ import annotations

from pyspark.sql import types as T

INCIDENT_SCHEMA = T.StructType([
    T.StructField("incident_id", T.StringType()),
    T.StructField("timestamp", T.TimestampType()),
    T.StructField("lat", T.DoubleType()),
    T.StructField("lon", T.DoubleType()),
    T.StructField("highway_id", T.StringType()),
    T.StructField("severity", T.IntegerType()),
    T.StructField("vehicle_count", T.IntegerType()),
    T.StructField("weather", T.StringType()),
    T.StructField("road_segment_id", T.StringType()),
    T.StructField("is_sandstorm", T.IntegerType()),
    T.StructField("visibility_km", T.DoubleType()),
])

INCIDENT_COLUMNS = [f.name for f in INCIDENT_SCHEMA.fields]

# A live feed: incidents with the number of the delivery that brought them.
FEED_SCHEMA = T.StructType(INCIDENT_SCHEMA.fields + [T.StructField("batch_no", T.IntegerType())])

ALERT_SCHEMA = T.StructType([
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

ALERT_COLUMNS = [f.name for f in ALERT_SCHEMA.fields]

STATUS_CHANGE_SCHEMA = T.StructType([
    T.StructField("change_id", T.LongType()),
    T.StructField("alert_id", T.StringType()),
    T.StructField("new_status", T.StringType()),
    T.StructField("changed_at", T.TimestampType()),
    T.StructField("actor", T.StringType()),
])

PING_SCHEMA = T.StructType([
    T.StructField("ping_id", T.LongType()),
    T.StructField("vehicle_id", T.LongType()),
    T.StructField("ping_time", T.TimestampType()),
    T.StructField("lat", T.DoubleType()),
    T.StructField("lon", T.DoubleType()),
    T.StructField("speed_kmh", T.DoubleType()),
])

ZONE_SCHEMA = T.StructType([
    T.StructField("zone_order", T.IntegerType()),
    T.StructField("zone_id", T.StringType()),
    T.StructField("name", T.StringType()),
    T.StructField("lat", T.DoubleType()),
    T.StructField("lon", T.DoubleType()),
])

ROAD_WEIGHT_SCHEMA = T.StructType([
    T.StructField("highway_id", T.StringType()),
    T.StructField("road_weight", T.DoubleType()),
])

WEATHER_FACTOR_SCHEMA = T.StructType([
    T.StructField("weather", T.StringType()),
    T.StructField("multiplier", T.DoubleType()),
])

HOTSPOT_SCHEMA = T.StructType([
    T.StructField("cluster_id", T.LongType()),
    T.StructField("center_lat", T.DoubleType()),
    T.StructField("center_lon", T.DoubleType()),
    T.StructField("incident_count", T.LongType()),
    T.StructField("avg_severity", T.DoubleType()),
    T.StructField("max_severity", T.IntegerType()),
    T.StructField("time_span_minutes", T.DoubleType()),
    T.StructField("dominant_highway", T.StringType()),
    T.StructField("avg_visibility", T.DoubleType()),
])

HOTSPOT_COLUMNS = [f.name for f in HOTSPOT_SCHEMA.fields]

RISK_COLUMNS = ["road_segment_id", "risk_score", "risk_level", "incident_count", "avg_severity",
                "latest_weather", "highway_id", "historical_rate_per_day"]

TABLE_SCHEMAS = {
    "incidents": INCIDENT_SCHEMA,
    "incident_feed": FEED_SCHEMA,
    "rural_incidents": INCIDENT_SCHEMA,
    "alert_ledger": ALERT_SCHEMA,
    "alert_status_changes": STATUS_CHANGE_SCHEMA,
    "position_pings": PING_SCHEMA,
    "response_zones": ZONE_SCHEMA,
    "road_weights": ROAD_WEIGHT_SCHEMA,
    "weather_factors": WEATHER_FACTOR_SCHEMA,
}
