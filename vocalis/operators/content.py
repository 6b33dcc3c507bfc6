"""Corpus hygiene: byte-identical copies, colliding basenames, leaked recordings and missing artifacts.

File content is hashed where it is read (MD5 and SHA-256 plus the byte length form
the content key), so only fixed-size keys cross the network, never the audio
itself. Groups are found with decomposable aggregates and joined back to their
members, so a group holding a third of all files costs one partial-aggregate row
per map task rather than one oversized task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vocalis.functions.names import stem
from vocalis.operators.catalog import without_superseded

CONTENT_KEY = ["length", "content_md5", "content_sha256"]


def hashed_current_files(deliveries: DataFrame) -> DataFrame:
    """``file_id, path, length, content_md5, content_sha256`` of each path's current, non-empty delivery.

    Hashes are computed in the scan stage; the pick of the current delivery then
    moves only ids and hashes.
    """
    hashed = deliveries.select(
        "file_id",
        "path",
        F.length("content").cast("long").alias("length"),
        F.md5("content").alias("content_md5"),
        F.sha2("content", 256).alias("content_sha256"),
    )
    return without_superseded(deliveries, hashed).where(F.col("length") > 0)


def duplicate_audio(deliveries: DataFrame) -> DataFrame:
    """Current files whose bytes equal another current file's.

    ``path, content_md5, length, group_size, keeper``; the keeper of a group is its
    smallest path in byte order.
    """
    files = hashed_current_files(deliveries)
    groups = (
        files.groupBy(*CONTENT_KEY)
        .agg(F.count(F.lit(1)).alias("group_size"), F.min("path").alias("_keeper"))
        .where(F.col("group_size") >= 2)
    )
    return files.join(groups, CONTENT_KEY).select(
        "path", "content_md5", "length", "group_size", (F.col("path") == F.col("_keeper")).alias("keeper")
    )


def basename_collisions(catalog: DataFrame) -> DataFrame:
    """Catalog clips whose stem (basename without its last '.wav') is shared, with the sharing count."""
    stems = catalog.select("clip_id", stem(F.col("path")).alias("stem"))
    shared = stems.groupBy("stem").agg(F.count(F.lit(1)).alias("sharing")).where(F.col("sharing") >= 2)
    return stems.join(shared, "stem").select("clip_id", "stem", "sharing")


def content_leakage(splits: DataFrame, deliveries: DataFrame) -> DataFrame:
    """Split rows whose recording is byte-identical to one in another split.

    ``clip_id, split, content_md5, splits`` where ``splits`` lists the group's
    distinct splits, sorted and comma-joined.
    """
    files = hashed_current_files(deliveries).select("path", *CONTENT_KEY)
    rows = splits.select("clip_id", "split", "path").join(files, "path")
    groups = (
        rows.groupBy(*CONTENT_KEY)
        .agg(F.array_sort(F.collect_set("split")).alias("_splits"))
        .where(F.size("_splits") >= 2)
    )
    return rows.join(groups, CONTENT_KEY).select(
        "clip_id", "split", "content_md5", F.array_join("_splits", ",").alias("splits")
    )


def missing_artifacts(catalog: DataFrame, frames: DataFrame, images: DataFrame) -> DataFrame:
    """Clip ids present in some but not all of catalog, stored frames and stored images.

    One shuffle: the three id sources are appended and aggregated per id, so a
    clip with very many frame rows is pre-counted on the map side.
    """
    ids = (
        catalog.select("clip_id", F.lit(1).alias("c"), F.lit(0).alias("f"), F.lit(0).alias("i"), F.lit(0).alias("n"))
        .unionByName(frames.select("clip_id", F.lit(0).alias("c"), F.lit(1).alias("f"), F.lit(0).alias("i"), F.lit(1).alias("n")))
        .unionByName(images.select("clip_id", F.lit(0).alias("c"), F.lit(0).alias("f"), F.lit(1).alias("i"), F.lit(0).alias("n")))
    )
    per_id = ids.groupBy("clip_id").agg(
        (F.max("c") == 1).alias("in_catalog"),
        (F.max("f") == 1).alias("has_frames"),
        (F.max("i") == 1).alias("has_image"),
        F.sum("n").cast("long").alias("frame_rows"),
    )
    return per_id.where(~(F.col("in_catalog") & F.col("has_frames") & F.col("has_image")))
