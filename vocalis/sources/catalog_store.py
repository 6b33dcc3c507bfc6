"""A catalog table kept current by idempotent upserts: the latest delivery per path stays."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from vocalis.operators.catalog import accepted_paths, merge_catalog
from vocalis.sources.versioned import VersionedTable

CATALOG_SCHEMA = T.StructType(
    [
        T.StructField("clip_id", T.StringType()),
        T.StructField("path", T.StringType()),
        T.StructField("dataset", T.StringType()),
        T.StructField("speaker", T.StringType()),
        T.StructField("emotion", T.StringType()),
        T.StructField("file_id", T.LongType()),
        T.StructField("modified_at", T.TimestampNTZType()),
    ]
)


class CatalogStore(VersionedTable):
    def __init__(self, spark: SparkSession, root: str):
        super().__init__(spark, root, CATALOG_SCHEMA, ["path"])

    def narrowed(self, rows: DataFrame) -> DataFrame:
        return accepted_paths(rows.select("path", "file_id", F.col("modified_at").cast("timestamp_ntz")))

    def merged(self, current: DataFrame, rows: DataFrame) -> DataFrame:
        return merge_catalog(current, rows)
