"""Writers for job outputs: Parquet tables, quarantine tables and CSV exports.

Quarantine follows one pattern everywhere: a job judges each row once (a
``reason`` column, null for good rows), the judged rows are written once,
partitioned by whether they were rejected, and both sides are read back from
storage. The upstream work therefore runs a single time, lineage is cut at the
write, and the good rows continue from a stored table while the rejected ones
stay behind as their own table with the reason.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

STATUS = "status"

# Quotes are escaped by doubling, and spaces around a value belong to it.
CSV = {"header": True, "escape": '"', "ignoreLeadingWhiteSpace": False, "ignoreTrailingWhiteSpace": False}


def write_table(df: DataFrame, path: str) -> DataFrame:
    """Writes ``df`` as Parquet at ``path`` (overwrite) and returns the stored table."""
    df.write.mode("overwrite").parquet(path)
    return df.sparkSession.read.parquet(path)


def write_bucketed(df: DataFrame, path: str, key: str) -> DataFrame:
    """Stores ``df`` at ``path`` in buckets of ``key``, one sorted file each, and returns the stored table.

    Tables stored so under one number of shuffle partitions join on ``key`` where they are read, without
    moving their rows again. Spark keeps bucketing in its catalog, so the table gets a name of its own there.
    """
    spark = df.sparkSession
    buckets = int(spark.conf.get("spark.sql.shuffle.partitions"))
    name = f"vocalis_{uuid.uuid4().hex}"
    writer = df.repartition(buckets, key).write.format("parquet").option("path", path)
    writer.bucketBy(buckets, key).sortBy(key).saveAsTable(name)
    return spark.table(name)


def write_judged(judged: DataFrame, path: str, reason: str = "reason") -> tuple[DataFrame, DataFrame]:
    """Stores judged rows once and returns ``(good, quarantined)`` read back from storage.

    Good rows lie under ``<path>/status=accepted`` without the reason column; the
    quarantine table is ``<path>/status=rejected`` with it. Reading with a filter
    on the partition column prunes the other folder.
    """
    spark = judged.sparkSession
    status = F.when(F.col(reason).isNull(), F.lit("accepted")).otherwise(F.lit("rejected"))
    judged.withColumn(STATUS, status).write.mode("overwrite").partitionBy(STATUS).parquet(path)
    stored = spark.read.schema(judged.schema.add(STATUS, "string")).parquet(path)
    good = stored.where(F.col(STATUS) == "accepted").drop(STATUS, reason)
    bad = stored.where(F.col(STATUS) == "rejected").drop(STATUS)
    return good, bad


def write_csv(df: DataFrame, path: str, single_file: bool = True, by: str | None = None) -> str:
    """CSV export with a header row (quotes escaped by doubling), overwriting ``path``.

    ``single_file`` hands the rows to one writer task through a shuffle, so the
    work upstream stays parallel; ``by`` writes one folder per value instead.
    """
    out = df.repartition(1) if single_file and by is None else df
    writer = out.write.mode("overwrite").options(**CSV)
    if by is not None:
        writer = writer.partitionBy(by)
    writer.csv(path)
    return path


def write_sorted_csv(df: DataFrame, path: str, order: list[str], by: str) -> str:
    """CSV export with header, one folder per value of ``by``, whose part files in name order follow ``order``.

    ``by`` must lead ``order``. The sort and the writing run range-partitioned in parallel.
    """
    df.orderBy(*order).write.mode("overwrite").options(**CSV).partitionBy(by).csv(path)
    return path
