"""Tables that jobs update by key and later runs find again.

A stored table is a folder of Parquet parts and of numbered commits.  A commit names the
parts that make up the table at that point; a row in a later part replaces the row with
the same key in earlier ones.  An update writes a new part first and then its commit, in
one atomic rename, so readers see all of it or nothing, and of two runs that update the
table at once, the second notices and starts over from what the first one left.

An update that changes nothing leaves no commit: repeating a run adds nothing.  As parts
of about the same age are merged two by two, a table has few parts however often it is
updated.  Parts that no commit names any more are kept; they belong to earlier runs.
"""

from __future__ import annotations

import hashlib
import json
import uuid

from py4j.protocol import Py4JJavaError
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from roadpulse.sources.storage import cut_lineage, shared_root


def state_folder(spark: SparkSession, folder: str) -> str:
    """Where the jobs over one data folder keep their tables: the same place in every run."""
    name = hashlib.sha256(folder.rstrip("/").encode()).hexdigest()[:16]
    return f"{shared_root(spark)}/state/{name}"


class StoredTable:
    """The rows of ``schema``, one for each key; files are laid out by the columns ``partition_by``."""

    def __init__(self, spark: SparkSession, path: str, schema: T.StructType, keys: list[str],
                 partition_by: tuple[str, ...] = ()):
        self.spark, self.path, self.schema, self.keys = spark, path.rstrip("/"), schema, keys
        self.partition_by = partition_by

    def read(self) -> DataFrame:
        """The current row of every key; empty before the first update."""
        return self._rows(self._last_commit()[1])

    def upsert(self, rows: DataFrame) -> bool:
        """Add new keys and replace changed rows; False if nothing was new.

        ``rows`` has one row for each key; of several, any one is taken.
        """
        # Written down first: the rows may be built from this very table.
        rows = cut_lineage(rows.select(*self.schema.names).dropDuplicates(self.keys))
        while True:
            number, parts = self._last_commit()
            changed = cut_lineage(rows.exceptAll(self._rows(parts))) if parts else rows
            if changed.isEmpty():
                return False
            level, merged = 0, [changed]
            while parts and parts[-1]["level"] == level:
                merged.insert(0, self._part(parts.pop()))
                level += 1
            if self._commit(number + 1, [*parts, self._write(self._latest(merged), level)]):
                return True

    def replace(self, rows: DataFrame) -> None:
        """Make the rows, one for each key, the table's whole content."""
        part = self._write(rows.select(*self.schema.names), 0)
        while not self._commit(self._last_commit()[0] + 1, [part]):
            pass

    def _write(self, rows: DataFrame, level: int) -> dict:
        name = uuid.uuid4().hex
        rows.write.partitionBy(*self.partition_by).parquet(f"{self.path}/parts/{name}")
        return {"name": name, "level": level}

    def _part(self, part: dict) -> DataFrame:
        rows = self.spark.read.schema(self.schema).parquet(f"{self.path}/parts/{part['name']}")
        return rows.select(*self.schema.names)

    def _rows(self, parts: list[dict]) -> DataFrame:
        if not parts:
            return self.spark.createDataFrame([], self.schema)
        return self._latest([self._part(p) for p in parts])

    def _latest(self, tables: list[DataFrame]) -> DataFrame:
        """Per key, the row of the last table that has it."""
        if len(tables) == 1:
            return tables[0]
        aged = [t.withColumn("_age", F.lit(i)) for i, t in enumerate(tables)]
        both = aged[0]
        for table in aged[1:]:
            both = both.unionByName(table)
        names = self.schema.names
        return both.groupBy(*self.keys).agg(F.max_by(F.struct(*names), "_age").alias("_row")).select(
            *[F.col(f"_row.{c}").alias(c) for c in names])

    # Commits are small files, read and written through Hadoop so that any store Spark reaches will do.

    def _file(self, path: str):
        jvm = self.spark._jvm
        conf = self.spark._jsc.hadoopConfiguration()
        file = jvm.org.apache.hadoop.fs.Path(path)
        system = file.getFileSystem(conf)
        return system, system.makeQualified(file)

    def _last_commit(self) -> tuple[int, list[dict]]:
        system, folder = self._file(f"{self.path}/commits")
        if not system.exists(folder):
            return 0, []
        names = [s.getPath().getName() for s in system.listStatus(folder)]
        number = max((int(n) for n in names if n.isdigit()), default=0)
        if not number:
            return 0, []
        stream = system.open(self._file(f"{self.path}/commits/{number:012d}")[1])
        try:
            text = self.spark._jvm.org.apache.commons.io.IOUtils.toString(stream, "UTF-8")
        finally:
            stream.close()
        return number, json.loads(text)

    def _commit(self, number: int, parts: list[dict]) -> bool:
        """Make the parts the table's content; False if another run was first."""
        jvm = self.spark._jvm
        system, target = self._file(f"{self.path}/commits/{number:012d}")
        draft = self._file(f"{self.path}/commits/draft-{uuid.uuid4().hex}")[1]
        stream = system.create(draft, False)
        stream.write(bytearray(json.dumps(parts).encode()))
        stream.close()
        rename = getattr(jvm.org.apache.hadoop.fs, "Options$Rename")
        never_replace = self.spark.sparkContext._gateway.new_array(rename, 1)
        never_replace[0] = rename.NONE
        files = jvm.org.apache.hadoop.fs.FileContext.getFileContext(
            target.toUri(), self.spark._jsc.hadoopConfiguration())
        try:
            files.rename(draft, target, never_replace)
        except Py4JJavaError as error:
            if "FileAlreadyExistsException" not in error.java_exception.getClass().getName():
                raise
            system.delete(draft, False)
            return False
        return True
