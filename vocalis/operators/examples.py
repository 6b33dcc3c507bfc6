"""Training examples: split rows paired with their stored features and images, and mini-batches.

Pairing is an equi-join on ``clip_id``; rows without an artifact are dropped and
counted per split so a data team can see what a training run is missing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def pair_with(splits: DataFrame, artifacts: DataFrame, columns: list[str]) -> DataFrame:
    """Inner join of split rows to one artifact row per clip."""
    return splits.select("split", "clip_id", "label").join(artifacts.select("clip_id", *columns), "clip_id").select(
        "split", "clip_id", "label", *columns
    )


def dropped_per_split(splits: DataFrame, artifacts: DataFrame) -> DataFrame:
    """``split, dropped``: split rows whose clip has no artifact."""
    return (
        splits.select("split", "clip_id")
        .join(artifacts.select("clip_id"), "clip_id", "left_anti")
        .groupBy("split")
        .agg(F.count(F.lit(1)).alias("dropped"))
    )


def acoustic_examples(splits: DataFrame, sequences: DataFrame) -> DataFrame:
    """``split, clip_id, label, n_frames, features`` for split rows with accepted features."""
    return pair_with(splits, sequences, ["n_frames", "features"])


def image_examples(splits: DataFrame, images: DataFrame) -> DataFrame:
    """``split, clip_id, label, height, width, pixels`` for split rows with a valid latest image."""
    return pair_with(splits, images, ["height", "width", "pixels"])


def multimodal_examples(splits: DataFrame, sequences: DataFrame, images: DataFrame) -> DataFrame:
    """Label, feature sequence and image of split rows that have both artifacts."""
    shapes = images.select("clip_id", "height", "width", "pixels")
    return pair_with(splits, sequences, ["features"]).join(shapes, "clip_id").select(
        "split", "clip_id", "label", "features", "height", "width", "pixels"
    )


def fuse_embeddings(acoustic: DataFrame, spectral: DataFrame) -> DataFrame:
    """``clip_id, dims, fused``: acoustic embedding values then spectral ones, for clips with both."""
    joined = acoustic.select("clip_id", F.col("embedding").alias("_a")).join(
        spectral.select("clip_id", F.col("embedding").alias("_s")), "clip_id"
    )
    fused = F.concat(F.col("_a").cast("array<double>"), F.col("_s").cast("array<double>"))
    return joined.select("clip_id", F.size(fused).alias("dims"), fused.alias("fused"))
