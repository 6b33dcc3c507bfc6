"""Fused extraction jobs: from file content straight to stored features or images.

Decoding, resampling, normalisation and every feature are fused into one Python
pass per clip, so each file is read once and no intermediate waveform is
serialised between stages. Both jobs are narrow (no shuffle): partitions of the
file table become partitions of the output table.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from vocalis.functions import imaging as im
from vocalis.functions import signal as sig
from vocalis.functions import wav
from vocalis.session import prepare_wide_rows

SEQ_LEN = 200
IMAGE_SIZE = 224

FEATURES = T.StructType(
    [
        T.StructField("clip_id", T.StringType()),
        T.StructField("n_frames", T.IntegerType()),
        T.StructField("features", T.ArrayType(T.ArrayType(T.FloatType()))),
        T.StructField("error", T.StringType()),
    ]
)

IMAGES = T.StructType(
    [
        T.StructField("clip_id", T.StringType()),
        T.StructField("height", T.IntegerType()),
        T.StructField("width", T.IntegerType()),
        T.StructField("channels", T.IntegerType()),
        T.StructField("pixels", T.BinaryType()),
        T.StructField("error", T.StringType()),
    ]
)


def _prepared(raw) -> tuple[np.ndarray | None, str | None]:
    """Decoded, 16 kHz, peak-normalised samples, or an error reason."""
    try:
        rate, _, _, x = wav.decode(bytes(raw) if raw is not None else b"")
    except wav.WavError as e:
        return None, e.reason
    y = sig.peak_normalize(sig.resample(x, rate))
    if len(y) < 4096:
        return None, "too_short"
    return y, None


def extract_acoustic(files: DataFrame, frames: int = SEQ_LEN, on_error: str = "keep") -> DataFrame:
    """``clip_id, n_frames, features, error``: each recording as a ``frames x 60`` float sequence.

    ``error`` names why a clip has no features (decode failure or under 4096
    samples at 16 kHz). With ``on_error='keep'`` such rows are kept so a run never
    aborts on one file; with ``'fail'`` the job stops at the first of them.
    """
    prepare_wide_rows(files.sparkSession)
    if on_error not in ("keep", "fail"):
        raise ValueError("on_error must be 'keep' or 'fail'")

    def run(batches):
        for pdf in batches:
            out = []
            for cid, raw in zip(pdf["clip_id"], pdf["content"]):
                y, err = _prepared(raw)
                if err:
                    out.append((cid, None, None, err))
                    continue
                feats, t = sig.acoustic_features(y, frames)
                out.append((cid, t, list(feats), None))
            yield pd.DataFrame(out, columns=FEATURES.fieldNames())

    out = files.select("clip_id", "content").mapInPandas(run, FEATURES)
    if on_error == "fail":
        failed = F.raise_error(F.concat(F.lit("cannot extract "), F.col("clip_id"), F.lit(": "), F.col("error")))
        out = out.withColumn("error", F.when(F.col("error").isNotNull(), failed.cast("string")).otherwise(F.col("error")))
    return out


def spectrogram_images(files: DataFrame, size: int = IMAGE_SIZE) -> DataFrame:
    """``clip_id, height, width, channels, pixels, error``: each recording as a ``size x size`` RGB spectrogram.

    The whole clip's dB mel spectrogram (relative to its maximum) is min-max
    quantised to bytes, stretched to the square by the antialiasing filter and
    copied into three equal channels. Row 0 is the lowest mel band.
    """
    prepare_wide_rows(files.sparkSession)

    def run(batches):
        for pdf in batches:
            out = []
            for cid, raw in zip(pdf["clip_id"], pdf["content"]):
                y, err = _prepared(raw)
                if err:
                    out.append((cid, None, None, None, None, err))
                    continue
                img = im.to_rgb(im.resize_antialias(sig.clip_image(y)[:, :, None], size, size))
                out.append((cid, size, size, 3, img.tobytes(), None))
            yield pd.DataFrame(out, columns=IMAGES.fieldNames())

    return files.select("clip_id", "content").mapInPandas(run, IMAGES)
