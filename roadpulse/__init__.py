"""roadpulse: spatio-temporal road-incident analytics on Apache Spark.

The library turns a table (or stream) of geolocated crash reports into
hotspots (density clustering in space and time), time-decayed segment risk,
deduplicated alerts routed to the nearest response zone, geofence matches and
dashboard time series and KPIs.  Every operator is a function from Spark
DataFrames to a Spark DataFrame; nothing is collected to the driver except
single scalars such as a reference time.
"""

__version__ = "0.1.0"
