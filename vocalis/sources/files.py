"""File-format sources and sinks: WAV trees, CSV manifests, per-clip NPZ features and PNG images.

Readers are Spark data sources (``binaryFile``, ``csv``, ``image``) with per-file
decoding in Arrow UDFs. Writers that produce one file per clip write from the
executors, each task its own clips, into a shared file system mounted at the same
path on every executor; file names come from ``clip_id`` (which keeps the
folders), so clips with equal basenames never overwrite each other. Each file is
written under a temporary name and renamed, so a retried task rewrites whole files.
"""

from __future__ import annotations

import io
import os
import struct
import zlib

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from vocalis.session import prepare_wide_rows


def _relative(path: F.Column, root: str) -> F.Column:
    """Path below ``root``, whatever URI scheme the file listing adds."""
    base = root.rstrip("/").split("://")[-1].removeprefix("file:")
    return F.regexp_extract(path, "^(?:[a-zA-Z][a-zA-Z0-9+.-]*:)?(?://[^/]*)?" + _regex_escape(base) + "/(.*)$", 1)


def _regex_escape(text: str) -> str:
    return "".join("\\" + ch if ch in ".^$*+?{}[]\\|()" else ch for ch in text)


def scan_corpus(spark: SparkSession, root: str, prefix: str = "data", glob: str = "*.wav") -> DataFrame:
    """A delivery listing of the audio files below ``root``: ``file_id, path, modified_at, length, content``.

    Files are found at any depth. ``path`` is ``<prefix>/<path below root>``;
    ``file_id`` is a hash of path and modification time, so a re-delivered file
    gets a new id. As with any Spark file source, empty files and names starting
    with ``_`` or ``.`` are skipped.
    """
    files = (
        spark.read.format("binaryFile")
        .option("recursiveFileLookup", "true")
        .option("pathGlobFilter", glob)
        .load(root)
    )
    rel = F.concat(F.lit(prefix.rstrip("/") + "/"), _relative(F.col("path"), root))
    return files.select(
        F.xxhash64(rel, F.col("modificationTime")).alias("file_id"),
        rel.alias("path"),
        F.col("modificationTime").alias("modified_at"),
        "length",
        "content",
    )


def read_manifest(spark: SparkSession, path: str, schema: T.StructType | str, path_columns: tuple[str, ...] = ()) -> DataFrame:
    """Reads a catalog, split or image manifest CSV (header row, quotes escaped by doubling).

    Backslashes in ``path_columns`` (manifests written on other systems) become slashes.
    """
    from vocalis.functions.names import normalize_path

    df = spark.read.schema(schema).option("header", True).option("escape", '"').csv(path)
    for c in path_columns:
        df = df.withColumn(c, normalize_path(F.col(c)))
    return df


# ---------------------------------------------------------------- per-clip NPZ feature files

WRITTEN = T.StructType([T.StructField("clip_id", T.StringType()), T.StructField("file", T.StringType())])


def _target(folder: str, clip_id: str, suffix: str) -> str:
    path = os.path.join(folder, clip_id + suffix)
    os.makedirs(os.path.dirname(path), exist_ok=True)
    return path


def _write_atomically(path: str, data: bytes) -> None:
    """Writes under a unique temporary name, then renames, so a retried or speculative
    task attempt never leaves a half-written file behind."""
    import uuid

    tmp = f"{path}.{uuid.uuid4().hex}.tmp"
    with open(tmp, "wb") as fh:
        fh.write(data)
    os.replace(tmp, path)


def write_features_npz(sequences: DataFrame, folder: str) -> DataFrame:
    """Writes each clip's ``features`` as ``<folder>/<clip_id>.npz`` (float32, key ``features``).

    Lazy like any transformation: the files are written when the returned
    ``clip_id, file`` table is computed (for instance written or counted).
    """
    prepare_wide_rows(sequences.sparkSession)

    def run(batches):
        for pdf in batches:
            files = []
            for cid, feats in zip(pdf["clip_id"], pdf["features"]):
                target = _target(folder, cid, ".npz")
                buf = io.BytesIO()
                np.savez_compressed(buf, features=np.stack(list(feats)).astype(np.float32))
                _write_atomically(target, buf.getvalue())
                files.append(target)
            yield pd.DataFrame({"clip_id": pdf["clip_id"], "file": files})

    return sequences.select("clip_id", "features").mapInPandas(run, WRITTEN)


NPZ_FEATURES = T.StructType(
    [
        T.StructField("n_frames", T.IntegerType()),
        T.StructField("features", T.ArrayType(T.ArrayType(T.FloatType()))),
    ]
)


def _load_npz(content: pd.Series) -> pd.DataFrame:
    frames, feats = [], []
    for raw in content:
        with np.load(io.BytesIO(bytes(raw))) as z:
            x = z["features"] if "features" in z.files else z["x"]
        x = np.asarray(x, dtype=np.float32)
        frames.append(int(x.shape[0]))
        feats.append(list(x))
    return pd.DataFrame({"n_frames": frames, "features": feats})


load_npz = F.pandas_udf(_load_npz, NPZ_FEATURES)


def read_features_npz(spark: SparkSession, folder: str) -> DataFrame:
    """``clip_id, n_frames, features`` from the NPZ files below ``folder`` (key ``features``, else legacy ``x``)."""
    prepare_wide_rows(spark)
    files = spark.read.format("binaryFile").option("recursiveFileLookup", "true").option("pathGlobFilter", "*.npz").load(folder)
    rel = _relative(F.col("path"), folder)
    clip_id = F.regexp_replace(rel, r"\.npz$", "")
    return files.select(clip_id.alias("clip_id"), load_npz("content").alias("_f")).select("clip_id", "_f.*")


# ---------------------------------------------------------------- PNG images


def png_bytes(img: np.ndarray) -> bytes:
    """An 8-bit greyscale or RGB PNG of ``img`` (``(h, w)``, ``(h, w, 1)`` or ``(h, w, 3)``)."""
    img = np.asarray(img, dtype=np.uint8)
    if img.ndim == 3 and img.shape[2] == 1:
        img = img[:, :, 0]
    colour = 0 if img.ndim == 2 else 2
    h, w = img.shape[:2]
    raw = b"".join(b"\x00" + img[r].tobytes() for r in range(h))

    def chunk(kind: bytes, data: bytes) -> bytes:
        return struct.pack(">I", len(data)) + kind + data + struct.pack(">I", zlib.crc32(kind + data) & 0xFFFFFFFF)

    header = struct.pack(">IIBBBBB", w, h, 8, colour, 0, 0, 0)
    return b"\x89PNG\r\n\x1a\n" + chunk(b"IHDR", header) + chunk(b"IDAT", zlib.compress(raw, 6)) + chunk(b"IEND", b"")


def write_images_png(images: DataFrame, folder: str) -> DataFrame:
    """Writes each image (``height, width, pixels`` with three channels) as ``<folder>/<clip_id>.png``."""
    prepare_wide_rows(images.sparkSession)

    def run(batches):
        for pdf in batches:
            files = []
            for cid, h, w, px in zip(pdf["clip_id"], pdf["height"], pdf["width"], pdf["pixels"]):
                target = _target(folder, cid, ".png")
                _write_atomically(target, png_bytes(np.frombuffer(px, dtype=np.uint8).reshape(int(h), int(w), 3)))
                files.append(target)
            yield pd.DataFrame({"clip_id": pdf["clip_id"], "file": files})

    return images.select("clip_id", "height", "width", "pixels").mapInPandas(run, WRITTEN)


def _bgr_to_rgb(data: pd.Series) -> pd.Series:
    return pd.Series([np.frombuffer(d, dtype=np.uint8).reshape(-1, 3)[:, ::-1].tobytes() for d in data])


bgr_to_rgb = F.pandas_udf(_bgr_to_rgb, T.BinaryType())


def read_images(spark: SparkSession, folder: str, order: str = "RGB", format: str = "png") -> DataFrame:
    """``clip_id, height, width, pixels`` of stored images, in three channels.

    ``format='png'`` reads the PNG files below ``folder``: Spark's image source
    decodes to BGR (as classical vision libraries do), ``order='RGB'`` reverses
    the channels for network input, and greyscale files come back with their
    single channel copied into three. ``format='parquet'`` reads a table written
    by :func:`write_images` (RGB), reversed for ``order='BGR'``.
    """
    prepare_wide_rows(spark)
    if format == "parquet":
        stored = spark.read.parquet(folder)
        pixels = bgr_to_rgb(F.col("pixels")) if order.upper() == "BGR" else F.col("pixels")
        return stored.select("clip_id", "height", "width", pixels.alias("pixels"))
    if format != "png":
        raise ValueError(f"unknown image format {format!r}")
    imgs = spark.read.format("image").option("recursiveFileLookup", "true").option("pathGlobFilter", "*.png").load(folder)
    rel = _relative(F.col("image.origin"), folder)
    clip_id = F.regexp_replace(rel, r"\.png$", "")
    data = F.col("image.data")
    three = F.when(F.col("image.nChannels") == 1, _grey_to_three(data)).otherwise(data)
    pixels = bgr_to_rgb(three) if order.upper() == "RGB" else three
    return imgs.select(
        clip_id.alias("clip_id"),
        F.col("image.height").alias("height"),
        F.col("image.width").alias("width"),
        pixels.alias("pixels"),
    )


def _grey_to_three_batch(data: pd.Series) -> pd.Series:
    return pd.Series([np.repeat(np.frombuffer(d, dtype=np.uint8), 3).tobytes() for d in data])


_grey_to_three = F.pandas_udf(_grey_to_three_batch, T.BinaryType())


# ---------------------------------------------------------------- format dispatch


def write_features(sequences: DataFrame, path: str, format: str = "parquet") -> None:
    """Stores ``clip_id, n_frames, features`` as a Parquet table, or as one NPZ file per clip."""
    if format == "parquet":
        sequences.write.mode("overwrite").parquet(path)
    elif format == "npz":
        write_features_npz(sequences, path).write.format("noop").mode("overwrite").save()
    else:
        raise ValueError(f"unknown feature format {format!r}")


def read_features(spark: SparkSession, path: str, format: str = "parquet") -> DataFrame:
    """Loads feature sequences stored by :func:`write_features`."""
    if format == "parquet":
        return spark.read.parquet(path)
    if format == "npz":
        return read_features_npz(spark, path)
    raise ValueError(f"unknown feature format {format!r}")


def write_images(images: DataFrame, path: str, format: str = "parquet") -> None:
    """Stores three-channel images as a Parquet table, or as one PNG file per clip."""
    if format == "parquet":
        images.write.mode("overwrite").parquet(path)
    elif format == "png":
        write_images_png(images, path).write.format("noop").mode("overwrite").save()
    else:
        raise ValueError(f"unknown image format {format!r}")
