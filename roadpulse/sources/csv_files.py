"""Incident tables as CSV files with a header line, written and read without loss.

A plain CSV file cannot tell a missing value from an empty text.  Here a missing value
is an empty field and an empty text is a pair of quotes; the reader is told to mark the
latter, so that both come back as they were.  Quotes are doubled, white space is kept,
and times carry microseconds and their offset from UTC.

Fields may hold line breaks, so one file is read by one task; ``rows_per_file`` keeps the
files small enough for that.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from roadpulse.sources.schema import INCIDENT_COLUMNS, INCIDENT_SCHEMA

# Stands for the empty text while a file is read: two code points that are set aside as no characters.
_EMPTY = "\ufdd0\ufdd1"

_FORMAT = {
    "header": "true", "sep": ",", "quote": '"', "escape": '"', "encoding": "UTF-8", "lineSep": "\n",
    "ignoreLeadingWhiteSpace": "false", "ignoreTrailingWhiteSpace": "false",
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX", "timeZone": "UTC", "nullValue": "",
}


def write_csv(df: DataFrame, path: str, rows_per_file: int = 1_000_000) -> None:
    """Replace the folder's contents with the rows as CSV files."""
    (df.write.mode("overwrite").options(**_FORMAT, emptyValue='""')
     .option("maxRecordsPerFile", rows_per_file).csv(path))


def read_csv(spark: SparkSession, path: str, schema: T.StructType = INCIDENT_SCHEMA) -> DataFrame:
    """Read CSV files with a declared schema; other column names or malformed values are errors."""
    df = (spark.read.schema(schema).options(**_FORMAT, emptyValue=_EMPTY)
          .option("multiLine", "true").option("enforceSchema", "false").option("mode", "FAILFAST").csv(path))
    texts = {f.name for f in schema.fields if isinstance(f.dataType, T.StringType)}
    return df.select(*[F.when(F.col(c) == _EMPTY, F.lit("")).otherwise(F.col(c)).alias(c) if c in texts else F.col(c)
                       for c in df.columns])


def exchange_incidents(incidents: DataFrame, path: str) -> DataFrame:
    """Write incident rows as CSV files and return them as read back."""
    write_csv(incidents.select(*INCIDENT_COLUMNS), path)
    return read_csv(incidents.sparkSession, path)
