"""The current row per key, picked without moving the rows' wide columns.

Few rows have been superseded by a later one, so these are looked for, not the current ones: keys
with more than one row come from an aggregate over the keys and ordering columns alone. The rows to
leave out are stored, so Spark knows how many they are when it plans the anti-join that drops them
from the scan: it sends them to every task while they are few, and the audio or pixels stay where
they are read. Only a table of mostly superseded rows is joined by a shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.utils import AnalysisException

from vocalis.session import work_dir
from vocalis.sources.sinks import write_table

_POSITION = ["_file", "_row"]


def _with_position(df: DataFrame) -> DataFrame | None:
    try:
        return df.select("*", F.col("_metadata.file_path").alias("_file"), F.col("_metadata.row_index").alias("_row"))
    except AnalysisException:
        return None


def superseded(rows: DataFrame, keys: list[str], order: list[str]) -> DataFrame:
    """The rows that are not the last of their ``keys`` by ``order``, stored; ``rows`` holds narrow columns only."""
    last = rows.groupBy(*keys).agg(F.max(F.struct(*order)).alias("_last"), F.count(F.lit(1)).alias("_n")).where("_n > 1")
    old = rows.join(last, keys).where(F.struct(*order) < F.col("_last")).select(*rows.columns)
    return write_table(old, work_dir(rows.sparkSession, "superseded"))


def pick_latest(df: DataFrame, keys: list[str], order: list[str]) -> DataFrame:
    """One row of ``df`` per ``keys``: the one with the largest ``order``, ties by position in the files.

    An input that is not a file scan has no positions; an aggregate over all its columns picks there.
    """
    wide = _with_position(df)
    if wide is None:
        rest = [c for c in df.columns if c not in keys and c not in order]
        best = df.groupBy(*keys).agg(F.max(F.struct(*order, *rest)).alias("_m"))
        return best.select(*keys, *[F.col(f"_m.{c}").alias(c) for c in order + rest]).select(*df.columns)
    old = superseded(wide.select(*keys, *order, *_POSITION), keys, [*order, *_POSITION])
    return wide.join(old.select(*_POSITION), _POSITION, "left_anti").select(*df.columns)
