"""Where the library writes its own tables.

Written tables (clean incidents, quarantine, alert state, snapshots, stream
checkpoints) live under the folder the cluster names in
``spark.checkpoint.dir``, which must be shared storage on a cluster.  The
library never picks a machine-local folder by itself.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

# The folder for intermediate tables of each Spark application this process has run.
_intermediate: dict[str, str] = {}


def shared_root(spark: SparkSession) -> str:
    """The cluster's shared working folder, read from the session."""
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        # The warehouse is shared storage too; its tables are folders of their own names.
        root = spark.conf.get("spark.sql.warehouse.dir").rstrip("/") + "/roadpulse-work"
    return root.rstrip("/")


def ensure_checkpoint_dir(spark: SparkSession) -> None:
    """Make DataFrame.checkpoint() write under the shared root."""
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(f"{shared_root(spark)}/rdd-checkpoints")


def new_folder(spark: SparkSession, kind: str) -> str:
    """A fresh folder under the shared root, unique to this call."""
    return f"{shared_root(spark)}/{kind}/run-{uuid.uuid4().hex}"


def intermediate_folder(spark: SparkSession) -> str:
    """This application's folder for intermediate tables, which is deleted when its driver ends.

    Results may still be read from it until then, so it cannot go any earlier.
    """
    application = spark.sparkContext.applicationId
    if application not in _intermediate:
        folder = new_folder(spark, "lineage")
        path = spark._jvm.org.apache.hadoop.fs.Path(folder)
        system = path.getFileSystem(spark._jsc.hadoopConfiguration())
        system.mkdirs(path)
        system.deleteOnExit(path)
        _intermediate[application] = folder
    return _intermediate[application]


def cut_lineage(df: DataFrame) -> DataFrame:
    """Write a DataFrame as a Parquet table under the shared root and read it back.

    Used inside iterative jobs so that plans do not grow with every round and
    a lost executor recomputes at most one step.  Unlike an unpersisted RDD
    checkpoint, the rows are computed once.
    """
    spark = df.sparkSession
    path = f"{intermediate_folder(spark)}/{uuid.uuid4().hex}"
    df.write.mode("errorifexists").parquet(path)
    return spark.read.schema(df.schema).parquet(path)
