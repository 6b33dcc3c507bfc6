"""A keyed table that keeps the latest row per key, updated by idempotent micro-batch merges.

A merge is a maximum per key (``max(struct(order..., rest...))``, a decomposable
aggregate, so every map task pre-aggregates before the shuffle and a hot key costs
one row per task). Applying a batch twice, or batches in any order, therefore gives
the same table as one merge over everything.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from vocalis.sources.versioned import VersionedTable


class LatestTable(VersionedTable):
    def __init__(self, spark: SparkSession, root: str, schema: T.StructType, keys: list[str], order: list[str]):
        super().__init__(spark, root, schema, keys)
        self.order = order
        self.rest = [f.name for f in schema.fields if f.name not in keys and f.name not in order]

    def merge(self, rows: DataFrame) -> DataFrame:
        """Latest row per key of ``rows``."""
        cols = self.order + self.rest
        best = rows.groupBy(*self.keys).agg(F.max(F.struct(*cols)).alias("_m"))
        return best.select(*self.keys, *[F.col(f"_m.{c}").alias(c) for c in cols]).select(*self.schema.fieldNames())

    def narrowed(self, rows: DataFrame) -> DataFrame:
        return rows.select(*[F.col(f.name).cast(f.dataType) for f in self.schema.fields])

    def merged(self, current: DataFrame, rows: DataFrame) -> DataFrame:
        return self.merge(current.unionByName(rows))
