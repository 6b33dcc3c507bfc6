"""A stored table that changes by batches, each applied once, and rewrites only what a batch touches.

Rows lie in hash buckets of their key. Layout under ``root``::

    versions/v=<n>/bucket=<b>/   the buckets that batch n changed
    progress/                    appended rows (version, batch, layout) written after the buckets are complete

A row's ``layout`` names the version that holds each bucket, so a reader needs the newest row only.
A stop at any point leaves either no progress row (the batch is applied again on restart, overwriting
the partial version) or a complete one (the batch is skipped).
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

PROGRESS = "version int, batch string, layout map<int, int>"

# Fixed for the life of a table: a key's bucket must not move between batches.
BUCKETS = 32


class VersionedTable:
    def __init__(self, spark: SparkSession, root: str, schema: T.StructType, keys: list[str]):
        self.spark = spark
        self.root = root.rstrip("/")
        self.schema = schema
        self.keys = keys

    def _progress(self) -> DataFrame:
        """One row per applied batch; only a missing log is an empty one."""
        try:
            return self.spark.read.schema(PROGRESS).parquet(f"{self.root}/progress")
        except AnalysisException as error:
            if error.getCondition() != "PATH_NOT_FOUND":
                raise
            return self.spark.createDataFrame([], PROGRESS)

    def _newest(self) -> tuple[int, dict[int, int]]:
        """The committed version and the version that holds each of its buckets."""
        row = self._progress().agg(F.max("version"), F.max_by("layout", "version")).first()
        return row[0] or 0, row[1] or {}

    def latest_version(self) -> int:
        return self._newest()[0]

    def applied(self, batch: str) -> bool:
        return not self._progress().where(F.col("batch") == batch).isEmpty()

    def _read(self, layout: dict[int, int]) -> DataFrame:
        if not layout:
            return self.spark.createDataFrame([], self.schema)
        folders = [f"{self.root}/versions/v={version}/bucket={bucket}" for bucket, version in sorted(layout.items())]
        return self.spark.read.schema(self.schema).parquet(*folders)

    def current(self) -> DataFrame:
        """The latest committed state (empty before the first batch)."""
        return self._read(self._newest()[1])

    def narrowed(self, rows: DataFrame) -> DataFrame:
        """The columns of a batch that a merge needs, the keys among them."""
        raise NotImplementedError

    def merged(self, current: DataFrame, rows: DataFrame) -> DataFrame:
        """``current`` with the narrowed ``rows`` merged in, key by key. Merging twice must change nothing."""
        raise NotImplementedError

    def apply(self, rows: DataFrame, batch: str) -> int:
        """Merges ``rows`` as batch ``batch`` unless that was done before; returns the committed version."""
        version, layout = self._newest()
        if self.applied(batch):
            return version
        version += 1
        bucket = F.pmod(F.xxhash64(*self.keys), F.lit(BUCKETS)).cast("int")
        rows = self.narrowed(rows).persist()
        try:
            touched = {r[0] for r in rows.select(bucket).distinct().collect()}
            old = self._read({b: v for b, v in layout.items() if b in touched})
            merged = self.merged(old, rows).withColumn("bucket", bucket)
            folder = f"{self.root}/versions/v={version}"
            merged.repartition("bucket").write.mode("overwrite").partitionBy("bucket").parquet(folder)
        finally:
            rows.unpersist()
        with_bucket = T.StructType([*self.schema.fields, T.StructField("bucket", T.IntegerType())])
        written = self.spark.read.schema(with_bucket).parquet(folder).select("bucket").distinct().collect()
        layout = {b: v for b, v in layout.items() if b not in touched} | {r[0]: version for r in written}
        marker = self.spark.createDataFrame([(version, batch, layout)], PROGRESS)
        marker.coalesce(1).write.mode("append").parquet(f"{self.root}/progress")
        return version
