"""Stored acoustic feature sequences: validation, loading, derivatives and pooling.

Stored frames arrive as one row per clip and frame (``clip_id, frame, values``),
unordered, sometimes repeated, occasionally malformed. One clip can hold a large
share of all rows, so nothing here groups a whole clip into one task unless the
group is bounded: validation is a chain of decomposable aggregates over
(clip, frame) then clip, time derivatives are windows over blocks of neighbouring
frames, and only the first 200 frames of a clip are ever gathered into one
fixed-length row. Clips are judged by the width, the NaN count and a hash of each
frame, so the values themselves do not move for it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from vocalis.functions.columns import let, softmax

WIDTH = 60
SEQ_LEN = 200
N_CEPSTRA = 13


def distinct_frames(frames: DataFrame) -> DataFrame:
    """``clip_id, frame, values, copies``: identical stored rows counted once.

    Rows are hash-partitioned on (clip, frame) once; every later aggregate keyed by
    (clip, frame[, values]) reuses that partitioning, and a long clip spreads
    over all partitions by frame.
    """
    return (
        frames.repartition("clip_id", "frame")
        .groupBy("clip_id", "frame", "values")
        .agg(F.count(F.lit(1)).alias("copies"))
    )


def clip_profile(frames: DataFrame, width: int = WIDTH) -> DataFrame:
    """Per stored clip: rows, frames, duplicate rows, width range, NaN count, gaps and ``ok``.

    ``ok`` means every row has ``width`` values, no value is NaN, frames run
    0..T-1 without gaps and no frame has two different rows. ``conflicts`` counts
    frames with two or more different rows.
    """
    marks = frames.select(
        "clip_id", "frame", F.size("values").alias("width"), F.xxhash64("values").alias("hash"),
        F.size(F.filter("values", lambda x: F.isnan(x))).alias("nans"),
    )
    rows = marks.repartition("clip_id", "frame").groupBy("clip_id", "frame", "width", "hash", "nans").agg(
        F.count(F.lit(1)).alias("copies")
    )
    per_frame = rows.groupBy("clip_id", "frame").agg(
        F.count(F.lit(1)).alias("versions"),
        F.sum("copies").alias("rows"),
        F.min("width").alias("min_width"),
        F.max("width").alias("max_width"),
        F.sum(F.col("nans") * F.col("copies")).alias("nan_values"),
    )
    per_clip = per_frame.groupBy("clip_id").agg(
        F.sum("rows").cast("long").alias("rows"),
        F.count(F.lit(1)).cast("long").alias("frames"),
        F.sum("versions").cast("long").alias("_distinct"),
        F.min("min_width").cast("int").alias("min_width"),
        F.max("max_width").cast("int").alias("max_width"),
        F.sum("nan_values").cast("long").alias("nan_values"),
        F.max("frame").alias("_max_frame"),
        F.min("frame").alias("_min_frame"),
        F.sum((F.col("versions") > 1).cast("long")).alias("conflicts"),
    )
    return per_clip.select(
        "clip_id",
        "rows",
        "frames",
        (F.col("rows") - F.col("_distinct")).alias("duplicate_rows"),
        "min_width",
        "max_width",
        "nan_values",
        (F.col("_max_frame") + 1 - F.col("frames")).cast("long").alias("gaps"),
        "conflicts",
        (F.col("_min_frame") >= 0).alias("_nonneg"),
    ).withColumn(
        "ok",
        (F.col("min_width") == width)
        & (F.col("max_width") == width)
        & (F.col("nan_values") == 0)
        & (F.col("gaps") == 0)
        & (F.col("conflicts") == 0),
    )


def feature_validation(frames: DataFrame, width: int = WIDTH) -> DataFrame:
    """One row per stored clip with its checks (see :func:`clip_profile`)."""
    return clip_profile(frames, width).select(
        "clip_id", "rows", "frames", "duplicate_rows", "min_width", "max_width", "nan_values", "gaps", "ok"
    )


def rejection_reason(profile: DataFrame, width: int = WIDTH) -> F.Column:
    return (
        F.when((profile["min_width"] != width) | (profile["max_width"] != width), F.lit("width"))
        .when(profile["nan_values"] > 0, F.lit("nan"))
        .when(profile["conflicts"] > 0, F.lit("conflicting_rows"))
        .when((profile["gaps"] != 0) | ~profile["_nonneg"], F.lit("frame_gaps"))
    )


def feature_quarantine(frames: DataFrame, width: int = WIDTH, profile: DataFrame | None = None) -> DataFrame:
    """Clips that cannot be loaded, with the first failed check as ``reason``.

    ``profile`` is the clips' :func:`clip_profile` where it is stored already.
    """
    profile = profile or clip_profile(frames, width)
    return profile.where(~(F.col("ok") & F.col("_nonneg"))).select("clip_id", rejection_reason(profile, width).alias("reason"))


def _zero_frames(n: F.Column, width: int) -> F.Column:
    return F.array_repeat(F.array_repeat(F.lit(0.0).cast("float"), width), n)


def load_feature_sequences(
    frames: DataFrame, length: int = SEQ_LEN, width: int = WIDTH, profile: DataFrame | None = None
) -> DataFrame:
    """``clip_id, n_frames, features``: accepted clips as time-major ``length x width`` float sequences.

    The first ``min(T, length)`` frames are kept and zero frames pad the rest;
    ``n_frames`` is T before truncation. Only frames below ``length`` are
    gathered, so the per-clip group is bounded whatever the clip's length.
    ``profile`` is the clips' :func:`clip_profile` where it is stored already.
    """
    profile = profile or clip_profile(frames, width)
    accepted = profile.where("ok and _nonneg").select("clip_id", F.col("frames").cast("int").alias("n_frames"))
    head = frames.where(F.col("frame") < length).select("clip_id", "frame", "values")
    # Repeated rows of an accepted clip are equal, so the set holds each frame once.
    gathered = head.join(accepted, "clip_id").groupBy("clip_id", "n_frames").agg(
        F.array_sort(F.collect_set(F.struct("frame", "values"))).alias("_f")
    )
    kept = F.transform("_f", lambda s: s["values"])
    padded = F.concat(kept, _zero_frames(F.greatest(F.lit(length) - F.size(kept), F.lit(0)), width))
    return gathered.select("clip_id", "n_frames", padded.alias("features"))


# ---------------------------------------------------------------- time derivatives

DELTA_WEIGHTS = {k: k / 60.0 for k in range(-4, 5)}
DELTA2_WEIGHTS = {k: (3 * k * k - 20) / 462.0 for k in range(-4, 5)}


BLOCK_FRAMES = 512
REACH = 4


def _derivative(frames: DataFrame, weights: dict[int, float], out: str, channels: int = N_CEPSTRA, width: int = WIDTH) -> DataFrame:
    """Savitzky-Golay style derivative over k = -4..4 of the first ``channels`` values.

    Clips are cut into blocks of frames, each with four more frames on both sides, and a block is
    one window partition: a clip of any length spreads over many tasks, and only frames near a
    border are copied. Frames 0-3 copy frame 4's result and the last four copy frame T-5's. Needs
    T >= 9; clips with wrong widths, gaps or conflicting rows are left out.
    """
    profile = (
        clip_profile(frames, width)
        .where((F.col("min_width") == width) & (F.col("max_width") == width) & (F.col("gaps") == 0)
               & (F.col("conflicts") == 0) & F.col("_nonneg") & (F.col("frames") >= 2 * REACH + 1))
        .select("clip_id", F.col("frames").alias("_len"))
    )
    frame, length = F.col("frame"), F.col("_len")
    block_of = lambda f: F.floor(f / BLOCK_FRAMES)
    blocks = F.array_distinct(F.array(block_of(frame - REACH), block_of(frame), block_of(frame + REACH)))
    rows = distinct_frames(frames.select("clip_id", "frame", F.slice("values", 1, channels).alias("values")))
    dealt = (
        rows.join(profile, "clip_id")
        .select("clip_id", "frame", "_len", F.col("values").cast("array<double>").alias("x"), F.explode(blocks).alias("_block"))
        .repartition("clip_id", "_block")
    )
    order = Window.partitionBy("clip_id", "_block").orderBy("frame")
    near = {k: F.lag("x", -k).over(order) for k in weights}
    placed = dealt.select("clip_id", "frame", "_len", "_block", *[x.alias(f"_x{k + REACH}") for k, x in near.items()])
    placed = placed.where((F.col("_block") == block_of(frame)) & (frame >= REACH) & (frame < length - REACH))

    def total(channel: F.Column) -> F.Column:
        value = F.lit(0.0)
        for k, weight in weights.items():
            value = value + F.col(f"_x{k + REACH}")[channel] * weight
        return value

    copies = F.sequence(
        F.when(frame == REACH, F.lit(0)).otherwise(frame),
        F.when(frame == length - REACH - 1, length - 1).otherwise(frame).cast("int"),
    )
    derived = placed.select("clip_id", F.array(*[total(F.lit(c)) for c in range(channels)]).alias(out), copies.alias("_copies"))
    return derived.select("clip_id", F.explode("_copies").alias("frame"), out)


def delta(frames: DataFrame) -> DataFrame:
    """First time derivative of the 13 stored cepstral channels per clip and frame."""
    return _derivative(frames, DELTA_WEIGHTS, "delta")


def delta2(frames: DataFrame) -> DataFrame:
    """Second time derivative of the 13 cepstral channels, fitted directly (not delta of delta)."""
    return _derivative(frames, DELTA2_WEIGHTS, "delta2")


# ---------------------------------------------------------------- pooling over fixed-length sequences


def _sum_frames(features: F.Column, width: int) -> F.Column:
    zero = F.array_repeat(F.lit(0.0), width)
    return F.aggregate(features, zero, lambda acc, f: F.zip_with(acc, f, lambda a, b: a + b.cast("double")))


def mean_pool(sequences: DataFrame, width: int = WIDTH) -> DataFrame:
    """``clip_id, pooled``: per-channel mean over all stored frames, padding included."""
    n = F.size("features")
    return sequences.select("clip_id", F.transform(_sum_frames(F.col("features"), width), lambda s: s / n).alias("pooled"))


def max_pool(sequences: DataFrame, size: int = 2) -> DataFrame:
    """``clip_id, frame, values``: maximum of disjoint frame groups of ``size``; an odd tail is dropped."""
    f = F.col("features")
    groups = F.sequence(F.lit(0), F.floor(F.size(f) / size).cast("int") - 1)

    def pooled(j):
        out = f[j * size]
        for i in range(1, size):
            out = F.zip_with(out, f[j * size + i], lambda a, b: F.greatest(a, b))
        return out

    return sequences.where(F.size(f) >= size).select(
        "clip_id", F.posexplode(F.transform(groups, pooled)).alias("frame", "values")
    ).select("clip_id", F.col("frame").cast("int").alias("frame"), "values")


def attention_pool(sequences: DataFrame, weight: float | list[float] = 0.01, bias: float = 0.0, width: int = WIDTH) -> DataFrame:
    """``clip_id, pooled, max_weight``: softmax over time of ``w . h[t] + b``, then the weighted sum of frames."""
    w = [float(weight)] * width if isinstance(weight, (int, float)) else [float(x) for x in weight]
    wcol = F.array(*[F.lit(x) for x in w])
    scores = F.transform("features", lambda h: F.aggregate(F.zip_with(h, wcol, lambda a, b: a * b), F.lit(0.0), lambda s, v: s + v) + F.lit(bias))
    staged = sequences.select("clip_id", "features", let(scores, softmax).alias("_a"))
    weighted = F.zip_with("_a", "features", lambda a, h: F.transform(h, lambda v: v * a))
    zero = F.array_repeat(F.lit(0.0), width)
    pooled = F.aggregate(weighted, zero, lambda acc, h: F.zip_with(acc, h, lambda x, y: x + y))
    return staged.select("clip_id", pooled.alias("pooled"), F.array_max("_a").alias("max_weight"))


def channel_stats(frames: DataFrame, clip_ids: DataFrame, width: int = WIDTH) -> DataFrame:
    """``channel, frames, mean, std`` over every original frame (once) of the given accepted clips.

    The 60 per-channel aggregates are partial on the map side, so one long clip
    does not concentrate in a task.
    """
    accepted = clip_profile(frames, width).where("ok and _nonneg").select("clip_id").join(clip_ids, "clip_id", "left_semi")
    rows = distinct_frames(frames).join(accepted, "clip_id", "left_semi")
    moments = [F.struct(F.avg(F.col("values")[c]).alias("mean"), F.stddev_pop(F.col("values")[c]).alias("std")) for c in range(width)]
    total = rows.agg(F.count(F.lit(1)).alias("frames"), F.array(*moments).alias("_m")).where("frames > 0")
    return total.select("frames", F.posexplode("_m").alias("channel", "_c")).select("channel", "frames", "_c.mean", "_c.std")


# ---------------------------------------------------------------- stored against fresh features

# Channel groups of the 60-value layout: name, first channel, channel count.
CHANNEL_GROUPS = [("mfcc", 0, 13), ("delta", 13, 13), ("delta2", 26, 13), ("zcr", 39, 1), ("rms", 40, 1),
                  ("chroma", 41, 12), ("contrast", 53, 7)]


def extraction_drift(frames: DataFrame, fresh: DataFrame, width: int = WIDTH) -> DataFrame:
    """Per clip, how far the stored frames lie from a fresh extraction of the same audio.

    ``fresh`` holds ``clip_id, n_frames, features`` (time-major, padded) with a
    null ``error``; only real frames (below ``n_frames``) are compared, with the
    stored frames of accepted clips. Output: ``clip_id, frames`` compared, the
    mean absolute difference of each channel group (``<group>_mae``) and the
    largest absolute difference. NaN stored values propagate into their group.
    The per-clip aggregates are decomposable, so a very long clip is
    pre-aggregated on every map task that holds some of its frames.
    """
    accepted = clip_profile(frames, width).where("ok and _nonneg").select("clip_id")
    stored = distinct_frames(frames).join(accepted, "clip_id", "left_semi").select("clip_id", "frame", "values")
    fresh_rows = fresh.where(F.col("error").isNull()).select(
        "clip_id", "n_frames", F.posexplode("features").alias("frame", "fresh")
    ).where(F.col("frame") < F.col("n_frames"))
    joined = stored.join(fresh_rows.select("clip_id", "frame", "fresh"), ["clip_id", "frame"])
    diff = F.zip_with("values", "fresh", lambda a, b: F.abs(a.cast("double") - b.cast("double")))
    staged = joined.select("clip_id", diff.alias("_d"))
    aggs = [F.count(F.lit(1)).alias("frames")]
    for name, lo, n in CHANNEL_GROUPS:
        part = F.slice("_d", lo + 1, n)
        aggs.append((F.sum(F.aggregate(part, F.lit(0.0), lambda acc, v: acc + v)) / (F.count(F.lit(1)) * n)).alias(f"{name}_mae"))
    aggs.append(F.max(F.array_max("_d")).alias("max_abs"))
    return staged.groupBy("clip_id").agg(*aggs)


# ---------------------------------------------------------------- sequence layout as column operations


def stack_features(df: DataFrame, columns: list[str], out: str = "features") -> DataFrame:
    """Concatenates per-frame feature groups (each ``array<array<double>>``, time-major, equal lengths) into ``out``."""
    first, *rest = columns
    stacked = F.col(first)
    for c in rest:
        stacked = F.zip_with(stacked, F.col(c), lambda a, b: F.concat(a, b))
    return df.withColumn(out, stacked)


def pad_truncate(df: DataFrame, column: str = "features", frames: int = SEQ_LEN) -> DataFrame:
    """Keeps the first ``frames`` frames of a time-major sequence and appends zero frames up to ``frames``."""
    x = F.col(column)
    width = F.size(F.element_at(x, 1))
    zero = F.array_repeat(F.array_repeat(F.lit(0.0), width), F.greatest(F.lit(frames) - F.size(x), F.lit(0)))
    return df.withColumn(column, F.slice(F.concat(x, zero.cast(df.schema[column].dataType)), 1, frames))


def transpose_features(df: DataFrame, column: str = "features") -> DataFrame:
    """Swaps time-major and channel-major layout (a sequence of frames becomes a sequence of channels), as float."""
    x = F.col(column)
    rows = F.sequence(F.lit(0), F.size(F.element_at(x, 1)) - 1)
    swapped = F.transform(rows, lambda c: F.transform(x, lambda frame: F.element_at(frame, c + 1).cast("float")))
    return df.withColumn(column, swapped)
