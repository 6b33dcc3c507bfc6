"""Dense 0-based positions in a total order, without funnelling rows into one task.

A window with no partition key moves every row to a single task. Instead the rows
are range-partitioned and sorted, each row learns its index inside its partition
from ``monotonically_increasing_id`` (partition index in the upper bits, row index
in the lower 33), and a per-partition count table, one row per partition and
group, turns local indices into global ones. That table is bounded by the
number of partitions times groups, which is what makes broadcasting it safe.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from vocalis.session import work_dir
from vocalis.sources.sinks import write_table

_LOW_BITS = 33


def positions(df: DataFrame, group: str, order: list, name: str = "position", partitions: int | None = None) -> DataFrame:
    """Adds ``name``: the 0-based rank of each row within ``group`` by ``order`` (which must be a total order)."""
    spark = df.sparkSession
    n = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    keys = [F.col(group), *[F.col(c) if isinstance(c, str) else c for c in order]]
    ranked = (
        df.repartitionByRange(n, *keys)
        .sortWithinPartitions(*keys)
        .withColumn("_mid", F.monotonically_increasing_id())
        .withColumn("_part", F.shiftright("_mid", _LOW_BITS))
        .withColumn("_local", F.col("_mid").bitwiseAND(F.lit((1 << _LOW_BITS) - 1)))
    )
    ranked = write_table(ranked, work_dir(spark, "ranked"))  # both uses below must see the same numbering
    counts = ranked.groupBy(group, "_part").agg(F.count(F.lit(1)).alias("_n"), F.min("_local").alias("_first"))
    offsets = counts.select(
        group,
        "_part",
        "_first",
        (F.sum("_n").over(Window.partitionBy(group).orderBy("_part").rowsBetween(Window.unboundedPreceding, -1))).alias("_off"),
    ).fillna(0, subset=["_off"])
    out = ranked.join(F.broadcast(offsets), [group, "_part"])
    return out.withColumn(name, (F.col("_off") + F.col("_local") - F.col("_first")).cast("long")).drop(
        "_mid", "_part", "_local", "_off", "_first"
    )
