"""Readers for the stored tables the jobs consume.

Every table is one Parquet dataset named after the table inside a base folder.
Reading is lazy: column pruning and filters reach the Parquet scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

AUDIO_FILES = T.StructType(
    [
        T.StructField("file_id", T.LongType()),
        T.StructField("path", T.StringType()),
        T.StructField("modified_at", T.TimestampNTZType()),
        T.StructField("length", T.LongType()),
        T.StructField("content", T.BinaryType()),
    ]
)

CLIP_FRAMES = T.StructType(
    [
        T.StructField("clip_id", T.StringType()),
        T.StructField("frame", T.IntegerType()),
        T.StructField("values", T.ArrayType(T.FloatType())),
    ]
)

SPEC_IMAGES = T.StructType(
    [
        T.StructField("clip_id", T.StringType()),
        T.StructField("height", T.IntegerType()),
        T.StructField("width", T.IntegerType()),
        T.StructField("channels", T.IntegerType()),
        T.StructField("pixels", T.BinaryType()),
        T.StructField("created_at", T.TimestampNTZType()),
    ]
)

MODEL_SCORES = T.StructType(
    [
        T.StructField("score_id", T.LongType()),
        T.StructField("run_id", T.LongType()),
        T.StructField("clip_id", T.StringType()),
        T.StructField("label", T.IntegerType()),
        T.StructField("logits", T.ArrayType(T.DoubleType())),
        T.StructField("scored_at", T.TimestampNTZType()),
    ]
)

TABLE_SCHEMAS = {
    "audio_files": AUDIO_FILES,
    "clip_frames": CLIP_FRAMES,
    "spec_images": SPEC_IMAGES,
    "model_scores": MODEL_SCORES,
}


def table_path(base: str, name: str) -> str:
    return f"{base.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, base: str, name: str) -> DataFrame:
    """Read the table ``name`` stored under the folder ``base``."""
    return spark.read.parquet(table_path(base, name))
