"""Stored spectrogram images: latest valid rendering, channel copies, resizing and model inputs.

The latest rendering per clip is picked from clip ids, times and row positions
alone, so pixels are not shuffled to pick it. Pixel work
runs in Arrow UDFs over packed byte buffers, a few images per batch.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from vocalis.functions import imaging as im
from vocalis.operators.latest import pick_latest
from vocalis.session import prepare_wide_rows

_LATEST = ["created_at", "height", "width", "channels", "pixels"]


def latest_renderings(images: DataFrame) -> DataFrame:
    """The rendering with the latest ``created_at`` per clip, with ``reason`` null when it is valid.

    The pick moves only clip ids, times and row positions; pixels stay in their
    scan partition (see :func:`vocalis.operators.latest.pick_latest`).
    """
    latest = pick_latest(images.select("clip_id", *_LATEST), ["clip_id"], ["created_at"])
    reason = (
        F.when(~F.col("channels").isin(1, 3), F.lit("bad_channels"))
        .when((F.col("height") <= 0) | (F.col("width") <= 0), F.lit("bad_shape"))
        .when(F.length("pixels") != F.col("height") * F.col("width") * F.col("channels"), F.lit("wrong_buffer_size"))
    )
    return latest.withColumn("reason", reason)


def _repeat3(pixels: pd.Series) -> pd.Series:
    return pd.Series([np.repeat(np.frombuffer(p, dtype=np.uint8), 3).tobytes() for p in pixels])


repeat_channels = F.pandas_udf(_repeat3, T.BinaryType())


def to_three_channels(valid: DataFrame) -> DataFrame:
    """``clip_id, height, width, pixels, created_at`` of valid renderings, single channels repeated into three."""
    prepare_wide_rows(valid.sparkSession)
    rgb = F.when(F.col("channels") == 1, repeat_channels("pixels")).otherwise(F.col("pixels"))
    return valid.select("clip_id", "height", "width", rgb.alias("pixels"), "created_at")


def load_images(images: DataFrame) -> DataFrame:
    """``clip_id, height, width, pixels, created_at``: valid latest renderings as three-channel images."""
    return to_three_channels(latest_renderings(images).where(F.col("reason").isNull()))


def image_quarantine(images: DataFrame) -> DataFrame:
    """Clips whose latest rendering is invalid, with the reason (older renderings never stand in)."""
    return latest_renderings(images).where(F.col("reason").isNotNull()).select("clip_id", "created_at", "reason")


def plan_refresh(wanted: DataFrame, images: DataFrame, size: int = 224) -> DataFrame:
    """``clip_id, action, file_id, modified_at``: what brings stored ``images`` up to date with ``wanted`` clips.

    ``wanted`` has ``clip_id, file_id, modified_at``. A stored clip is current when its latest
    rendering is valid, ``size x size`` and not older than the clip's delivery. Actions are
    'kept', 'replaced' (stored but not current), 'added' (not stored) and 'removed' (not wanted).
    """
    square = F.col("reason").isNull() & (F.col("height") == size) & (F.col("width") == size)
    stored = latest_renderings(images).select("clip_id", "created_at", F.coalesce(square, F.lit(False)).alias("usable"))
    action = (
        F.when(F.col("file_id").isNull(), F.lit("removed"))
        .when(F.col("usable").isNull(), F.lit("added"))
        .when(F.col("usable") & (F.col("created_at") >= F.col("modified_at")), F.lit("kept"))
        .otherwise(F.lit("replaced"))
    )
    return wanted.join(stored, "clip_id", "full").select("clip_id", action.alias("action"), "file_id", "modified_at")


def gray_to_rgb(images: DataFrame) -> DataFrame:
    """Every valid single-channel stored rendering with its bytes copied into three channels."""
    prepare_wide_rows(images.sparkSession)
    single = images.where((F.col("channels") == 1) & (F.length("pixels") == F.col("height") * F.col("width")))
    return single.select("clip_id", "created_at", "height", "width", repeat_channels("pixels").alias("pixels"))


def _resize_batch(size: int):
    def run(pixels: pd.Series, height: pd.Series, width: pd.Series) -> pd.Series:
        return pd.Series(
            [im.resize_antialias(im.as_image(p, h, w, 3), size, size).tobytes() for p, h, w in zip(pixels, height, width)]
        )

    return run


def resize_images(rgb: DataFrame, size: int = 224) -> DataFrame:
    """``clip_id, height, width, channels, pixels``: three-channel images resized to ``size x size`` with antialiasing."""
    prepare_wide_rows(rgb.sparkSession)
    udf = F.pandas_udf(_resize_batch(size), T.BinaryType())
    return rgb.select(
        "clip_id",
        F.lit(size).alias("height"),
        F.lit(size).alias("width"),
        F.lit(3).alias("channels"),
        udf("pixels", "height", "width").alias("pixels"),
    )


def _vectors_batch(size: int):
    def run(pixels: pd.Series, height: pd.Series, width: pd.Series) -> pd.Series:
        out = []
        for p, h, w in zip(pixels, height, width):
            x = im.resize_linear(im.as_image(p, h, w, 3), size, size)
            out.append(np.clip(np.rint(x), 0, 255).reshape(-1) / 255.0)
        return pd.Series(out)

    return run


def pixel_vectors(rgb: DataFrame, size: int = 64) -> DataFrame:
    """``clip_id, features``: ``size x size x 3`` values in [0, 1] (row, column, channel order)."""
    prepare_wide_rows(rgb.sparkSession)
    udf = F.pandas_udf(_vectors_batch(size), T.ArrayType(T.DoubleType()))
    return rgb.select("clip_id", udf("pixels", "height", "width").alias("features"))


def _tensor_batch(size: int):
    def run(pixels: pd.Series) -> pd.Series:
        return pd.Series([im.normalized_tensor(im.as_image(p, size, size, 3)).reshape(-1) for p in pixels])

    return run


def normalize_channels(rgb: DataFrame, size: int = 224) -> DataFrame:
    """``clip_id, tensor``: channel-first network input normalised by fixed channel statistics.

    The pixels are the function's only argument, so Spark runs it in the same Python pass as the
    resizing before it.
    """
    prepare_wide_rows(rgb.sparkSession)
    square = rgb.where((F.col("height") == size) & (F.col("width") == size))
    udf = F.pandas_udf(_tensor_batch(size), T.ArrayType(T.FloatType()))
    return square.select("clip_id", udf("pixels").alias("tensor"))


def _row_means(pixels: pd.Series, height: pd.Series, width: pd.Series) -> pd.Series:
    return pd.Series(
        [im.as_image(p, h, w, 3).reshape(h, -1).astype(np.float64).mean(axis=1) / 255.0 for p, h, w in zip(pixels, height, width)]
    )


row_profile = F.pandas_udf(_row_means, T.ArrayType(T.DoubleType()))


def spectral_row_embedding(rgb: DataFrame) -> DataFrame:
    """``clip_id, embedding``: per image row, the mean over columns and channels divided by 255."""
    prepare_wide_rows(rgb.sparkSession)
    return rgb.select("clip_id", row_profile("pixels", "height", "width").alias("embedding"))
