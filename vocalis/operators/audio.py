"""Audio jobs: decoding, quarantine, inventories, resampling and frame-level features.

Every clip is processed by itself, so none of these jobs shuffles audio: content
reaches a Python worker in Arrow batches of a few rows, NumPy does the
per-clip work, and the results flow back in the same partition. Frame-level
results are emitted one row per frame by ``mapInPandas``, so no per-clip array of
frames has to be built on the JVM side. Whole-clip statistics (peak, dB maximum,
tuning, min-max) are always taken over the entire clip, never a prefix.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from vocalis.functions import signal as sig
from vocalis.operators.catalog import current_content
from vocalis.functions import wav
from vocalis.session import prepare_wide_rows

TARGET_RATE = 16000
MIN_SAMPLES = 4096

DECODED = T.StructType(
    [
        T.StructField("sample_rate", T.IntegerType()),
        T.StructField("channels", T.IntegerType()),
        T.StructField("bits", T.IntegerType()),
        T.StructField("n_samples", T.LongType()),
        T.StructField("samples", T.ArrayType(T.FloatType())),
        T.StructField("error", T.StringType()),
    ]
)


def _decode_batch(content: pd.Series) -> pd.DataFrame:
    rates, chans, bits, lens, samples, errors = [], [], [], [], [], []
    for raw in content:
        try:
            rate, ch, b, x = wav.decode(bytes(raw) if raw is not None else b"")
        except wav.WavError as e:
            rate = ch = b = n = x = None
            err = e.reason
        else:
            n, err = len(x), None
        rates.append(rate)
        chans.append(ch)
        bits.append(b)
        lens.append(n)
        samples.append(x)
        errors.append(err)
    return pd.DataFrame(
        {
            "sample_rate": pd.array(rates, dtype="Int32"),
            "channels": pd.array(chans, dtype="Int32"),
            "bits": pd.array(bits, dtype="Int32"),
            "n_samples": pd.array(lens, dtype="Int64"),
            "samples": samples,
            "error": errors,
        }
    )


decode_wav = F.pandas_udf(_decode_batch, DECODED)

HEADER = T.StructType([f for f in DECODED.fields if f.name != "samples"])


def _probe_batch(content: pd.Series) -> pd.DataFrame:
    rows = []
    for raw in content:
        try:
            rate, ch, b, n = wav.probe(bytes(raw) if raw is not None else b"")
        except wav.WavError as e:
            rows.append((None, None, None, None, e.reason))
        else:
            rows.append((rate, ch, b, n, None))
    out = pd.DataFrame(rows, columns=HEADER.fieldNames())
    for c, t in (("sample_rate", "Int32"), ("channels", "Int32"), ("bits", "Int32"), ("n_samples", "Int64")):
        out[c] = out[c].astype(t)
    return out


probe_wav = F.pandas_udf(_probe_batch, HEADER)


def catalog_files(deliveries: DataFrame) -> DataFrame:
    """``clip_id, path, file_id, dataset, emotion, content``: the current delivery of every catalog clip.

    Content stays where it is read, see :func:`vocalis.operators.catalog.current_content`.
    """
    return current_content(deliveries, "content").select("clip_id", "path", "file_id", "dataset", "emotion", "content")


def decode_audio(files: DataFrame) -> DataFrame:
    """``clip_id, sample_rate, channels, bits, n_samples, samples, error`` per file; no resampling."""
    prepare_wide_rows(files.sparkSession)
    return files.select("clip_id", decode_wav("content").alias("_d")).select("clip_id", "_d.*")


def probe_audio(files: DataFrame) -> DataFrame:
    """``sample_rate, channels, bits, n_samples, error`` from each file's header, beside the file's other columns.

    Gives the same answers as :func:`decode_audio` without building sample
    arrays, for reports that only need formats and lengths.
    """
    prepare_wide_rows(files.sparkSession)
    carried = [c for c in files.columns if c != "content"]
    return files.select(*carried, probe_wav("content").alias("_d")).select(*carried, "_d.*")


def resampled_samples(n: F.Column, rate: F.Column, target: int = TARGET_RATE) -> F.Column:
    """``ceil(n * target / rate)`` in exact integer arithmetic."""
    return F.floor((n * target + rate - 1) / rate).cast("long")


def corrupt_file_report(decoded: DataFrame, catalog: DataFrame) -> DataFrame:
    """``clip_id, path, file_id, reason`` of clips that fail to decode or are under 4096 samples at 16 kHz."""
    short = resampled_samples(F.col("n_samples"), F.col("sample_rate")) < MIN_SAMPLES
    bad = decoded.select(
        "clip_id", F.when(F.col("error").isNotNull(), F.col("error")).when(short, F.lit("too_short")).alias("reason")
    ).where(F.col("reason").isNotNull())
    return bad.join(catalog.select("clip_id", "path", "file_id"), "clip_id").select("clip_id", "path", "file_id", "reason")


def judge_files(headers: DataFrame) -> DataFrame:
    """``clip_id, path, file_id, reason`` for every probed catalog clip; ``reason`` is null when extraction accepts it."""
    short = resampled_samples(F.col("n_samples"), F.col("sample_rate")) < MIN_SAMPLES
    reason = F.when(F.col("error").isNotNull(), F.col("error")).when(short, F.lit("too_short"))
    return headers.select("clip_id", "path", "file_id", reason.alias("reason"))


def decoded_ok(decoded: DataFrame) -> DataFrame:
    return decoded.where(F.col("error").isNull())


def format_inventory(headers: DataFrame) -> DataFrame:
    """Clips and seconds per dataset, sample rate, channel count and bit depth (from probed headers)."""
    return (
        decoded_ok(headers)
        .groupBy("dataset", "sample_rate", "channels", "bits")
        .agg(F.count(F.lit(1)).alias("clips"), F.sum(F.col("n_samples") / F.col("sample_rate")).alias("seconds"))
    )


def clip_durations(headers: DataFrame, frames: int = 200, hop: int = 512) -> DataFrame:
    """Duration statistics per dataset and emotion from probed headers (null emotion is its own group)."""
    seconds = F.col("n_samples") / F.col("sample_rate")
    n_frames = F.floor(resampled_samples(F.col("n_samples"), F.col("sample_rate")) / hop) + 1
    return (
        decoded_ok(headers)
        .groupBy("dataset", "emotion")
        .agg(
            F.count(F.lit(1)).alias("clips"),
            F.min(seconds).alias("min_seconds"),
            F.max(seconds).alias("max_seconds"),
            F.avg(seconds).alias("mean_seconds"),
            F.sum((n_frames > frames).cast("long")).alias("frames_over_200"),
        )
    )


def _resample_batch(samples: pd.Series, rate: pd.Series) -> pd.Series:
    return pd.Series([sig.resample(np.asarray(x, dtype=np.float32), int(r)) for x, r in zip(samples, rate)])


resample_udf = F.pandas_udf(_resample_batch, T.ArrayType(T.FloatType()))


def resample(decoded: DataFrame, target: int = TARGET_RATE) -> DataFrame:
    """``clip_id, sample_rate, n_samples, samples`` of every decoded clip brought to ``target`` Hz."""
    prepare_wide_rows(decoded.sparkSession)
    ok = decoded_ok(decoded)
    out = F.when(F.col("sample_rate") == target, F.col("samples")).otherwise(resample_udf("samples", "sample_rate"))
    return ok.select("clip_id", F.lit(target).alias("sample_rate"), out.alias("samples")).select(
        "clip_id", "sample_rate", F.size("samples").cast("long").alias("n_samples"), "samples"
    )


PEAK_SCALED = T.StructType([T.StructField("peak", T.DoubleType()), T.StructField("samples", T.ArrayType(T.FloatType()))])


def _peak_scale_batch(samples: pd.Series) -> pd.DataFrame:
    peaks, scaled = [], []
    for x in samples:
        y = np.asarray(x, dtype=np.float32)
        peak = float(np.max(np.abs(y))) if y.size else 0.0
        peaks.append(peak)
        scaled.append(sig.peak_normalize(y))
    return pd.DataFrame({"peak": peaks, "samples": scaled})


peak_scale = F.pandas_udf(_peak_scale_batch, PEAK_SCALED)


def peak_normalize(clips: DataFrame) -> DataFrame:
    """``clip_id, peak, samples``: each clip divided by its largest magnitude; silence stays as it is.

    The peak and the scaling are one vectorised pass per clip in an Arrow UDF.
    (A column lambda referring to the clip's peak would have the peak inlined
    and recomputed for every sample.)
    """
    prepare_wide_rows(clips.sparkSession)
    return clips.select("clip_id", peak_scale("samples").alias("_p")).select("clip_id", "_p.peak", "_p.samples")


def normalized_16k(decoded: DataFrame) -> DataFrame:
    """Peak-normalised clips decoded at 16 kHz with at least 4096 samples."""
    native = decoded_ok(decoded).where((F.col("sample_rate") == TARGET_RATE) & (F.col("n_samples") >= MIN_SAMPLES))
    return peak_normalize(native)


# ---------------------------------------------------------------- frame-level features


def _frames_job(clips: DataFrame, schema: T.StructType, per_clip) -> DataFrame:
    """Runs ``per_clip(samples)``, which yields per-frame columns by name a block of frames at a time; one output row per frame."""
    prepare_wide_rows(clips.sparkSession)

    def run(batches):
        for pdf in batches:
            for cid, x in zip(pdf["clip_id"], pdf["samples"]):
                first = 0
                for block in per_clip(np.asarray(x, dtype=np.float32)):
                    columns = {n: list(v) if v.ndim > 1 else v for n, v in block.items()}
                    t = len(next(iter(columns.values())))
                    yield pd.DataFrame({"clip_id": [cid] * t, "frame": np.arange(first, first + t, dtype=np.int32)} | columns)
                    first += t

    return clips.select("clip_id", "samples").mapInPandas(run, schema)


def _in_blocks(per_frame: np.ndarray):
    """``(..., T)`` values in runs of frames."""
    for first in range(0, per_frame.shape[-1], sig.BLOCK_FRAMES):
        yield per_frame[..., first : first + sig.BLOCK_FRAMES]


def _schema(**cols) -> T.StructType:
    fields = [T.StructField("clip_id", T.StringType()), T.StructField("frame", T.IntegerType())]
    return T.StructType(fields + [T.StructField(k, v) for k, v in cols.items()])


def rms_energy(clips: DataFrame) -> DataFrame:
    """``clip_id, frame, rms`` per 2048-sample frame, hop 512, zero padding, no window."""
    return _frames_job(clips, _schema(rms=T.DoubleType()), lambda y: [{"rms": sig.rms(y)}])


def zero_crossing_rate(clips: DataFrame) -> DataFrame:
    """``clip_id, frame, zcr`` per 2048-sample frame, hop 512, edge padding."""
    return _frames_job(clips, _schema(zcr=T.DoubleType()), lambda y: [{"zcr": sig.zero_crossing_rate(y)}])


def _mel(y):
    mel = sig.mel_power(y)
    peak = float(mel.max())
    for part in _in_blocks(mel):
        yield {"mel": part.T, "mel_db": sig.power_to_db(part, ref=peak, peak=peak).T}


def mel_spectrogram(clips: DataFrame) -> DataFrame:
    """``clip_id, frame, mel, mel_db``: 128 mel-band powers and their dB relative to the clip maximum."""
    vec = T.ArrayType(T.DoubleType())
    return _frames_job(clips, _schema(mel=vec, mel_db=vec), _mel)


def mfcc(clips: DataFrame, n_mfcc: int = 13) -> DataFrame:
    """``clip_id, frame, coeffs``: orthonormal DCT-II cepstra of the mel dB spectrum (reference 1)."""

    def per_clip(y):
        mel = sig.mel_power(y)
        peak = float(mel.max())
        for part in _in_blocks(mel):
            yield {"coeffs": sig.mfcc_from_mel(part, n_mfcc, peak).T}

    return _frames_job(clips, _schema(coeffs=T.ArrayType(T.DoubleType())), per_clip)


def _chroma(y):
    votes = sig.TuningVotes()
    for _, mag in sig.spectra(y):
        votes.add(mag * mag)
    tuning = votes.tuning()
    for _, mag in sig.spectra(y):
        yield {"tuning": np.full(mag.shape[1], tuning), "chroma": sig.chroma(mag * mag, tuning).T}


def chroma(clips: DataFrame) -> DataFrame:
    """``clip_id, frame, tuning, chroma``: twelve pitch-class energies (class 0 = C) with the clip's tuning."""
    return _frames_job(clips, _schema(tuning=T.DoubleType(), chroma=T.ArrayType(T.DoubleType())), _chroma)


def spectral_contrast(clips: DataFrame) -> DataFrame:
    """``clip_id, frame, contrast``: peak-minus-valley dB in seven octave bands."""

    def per_clip(y):
        extremes = np.concatenate([sig.band_extremes(mag) for _, mag in sig.spectra(y)], axis=-1)
        for part in _in_blocks(sig.contrast_from_extremes(extremes)):
            yield {"contrast": part.T}

    return _frames_job(clips, _schema(contrast=T.ArrayType(T.DoubleType())), per_clip)


GREY = T.StructType(
    [
        T.StructField("clip_id", T.StringType()),
        T.StructField("height", T.IntegerType()),
        T.StructField("width", T.IntegerType()),
        T.StructField("channels", T.IntegerType()),
        T.StructField("pixels", T.BinaryType()),
    ]
)


def spectrogram_grey_image(clips: DataFrame) -> DataFrame:
    """``clip_id, height, width, channels, pixels``: the clip's dB mel spectrogram as an 8-bit 128 x T image."""
    prepare_wide_rows(clips.sparkSession)

    def run(batches):
        for pdf in batches:
            out = []
            for cid, x in zip(pdf["clip_id"], pdf["samples"]):
                img = sig.clip_image(np.asarray(x, dtype=np.float32))
                out.append((cid, img.shape[0], img.shape[1], 1, img.tobytes()))
            yield pd.DataFrame(out, columns=GREY.fieldNames())

    return clips.select("clip_id", "samples").mapInPandas(run, GREY)
