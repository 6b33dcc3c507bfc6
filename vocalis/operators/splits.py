"""Label dictionary and repeatable speaker-disjoint splits.

Each dataset's speakers are ranked by a seeded MD5 hash, so a split never depends on
listing order or partitioning: the first ``ceil(ceil(0.3 n) / 2)`` speakers go to
test, the rest of the ``ceil(0.3 n)`` held-out speakers to val, everyone else to
train. A dataset with a single speaker cannot be split; its rows are copied into
all three splits and flagged ``leaky``.

Only distinct speakers and distinct emotions are ranked, so the windows here run
over small, bounded sets; the clip rows themselves meet them through joins.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

SPLITS = ("train", "val", "test")
DEFAULT_SEED = 42


def label_dictionary(catalog: DataFrame) -> DataFrame:
    """``emotion, label``: distinct non-null emotions numbered from 0 in code-point order.

    The set is bounded by the fixed emotion vocabulary, so the un-partitioned
    window below sees at most a handful of rows.
    """
    emotions = catalog.where(F.col("emotion").isNotNull()).select("emotion").distinct()
    return emotions.select("emotion", (F.row_number().over(Window.orderBy("emotion")) - 1).cast("int").alias("label"))


def held_out(n: F.Column) -> F.Column:
    """``ceil(0.3 n)`` in exact integer arithmetic."""
    return F.floor((n * 3 + 9) / 10).cast("long")


def rank_speakers(catalog: DataFrame, seed: int = DEFAULT_SEED) -> DataFrame:
    """``dataset, speaker, rank, dataset_speakers``: each dataset's speakers numbered from 1 in seeded hash order."""
    key = F.md5(F.concat_ws(":", F.lit(str(seed)), F.col("dataset"), F.col("speaker")))
    by_dataset = Window.partitionBy("dataset")
    return catalog.select("dataset", "speaker").distinct().select(
        "dataset",
        "speaker",
        F.row_number().over(by_dataset.orderBy(key, F.col("speaker"))).alias("rank"),
        F.count(F.lit(1)).over(by_dataset).alias("dataset_speakers"),
    )


def assign_speakers(catalog: DataFrame, seed: int = DEFAULT_SEED) -> DataFrame:
    """``dataset, speaker, split, leaky, dataset_speakers``: the split of every speaker.

    One row per speaker and split; a dataset with one speaker yields three rows
    for it (all splits, ``leaky`` true).
    """
    ranked = rank_speakers(catalog, seed)
    h = held_out(F.col("dataset_speakers"))
    n_test = F.floor((h + 1) / 2)
    single = F.col("dataset_speakers") == 1
    split = (
        F.when(single, F.array(*[F.lit(s) for s in SPLITS]))
        .when(F.col("rank") <= n_test, F.array(F.lit("test")))
        .when(F.col("rank") <= h, F.array(F.lit("val")))
        .otherwise(F.array(F.lit("train")))
    )
    return ranked.select(
        "dataset",
        "speaker",
        F.explode(split).alias("split"),
        single.alias("leaky"),
        F.col("dataset_speakers").cast("long").alias("dataset_speakers"),
    )


def shuffle_key(split: F.Column, clip_id: F.Column, seed: int = DEFAULT_SEED) -> F.Column:
    """Repeatable per-split shuffle order: hex MD5 of '<seed>:<split>:<clip_id>'."""
    return F.md5(F.concat_ws(":", F.lit(str(seed)), split, clip_id))


def make_splits(catalog: DataFrame, seed: int = DEFAULT_SEED) -> DataFrame:
    """Labelled, speaker-disjoint train/val/test rows with a shuffle key.

    Rows with a null emotion are left out. Columns: ``clip_id, path, dataset,
    speaker, emotion, label, split, shuffle_key, leaky``.
    """
    labelled = catalog.where(F.col("emotion").isNotNull())
    dictionary = label_dictionary(labelled)
    speakers = assign_speakers(labelled, seed).select("dataset", "speaker", "split", "leaky")
    rows = labelled.join(F.broadcast(dictionary), "emotion").join(speakers, ["dataset", "speaker"])
    return rows.select(
        "clip_id",
        "path",
        "dataset",
        "speaker",
        "emotion",
        "label",
        "split",
        shuffle_key(F.col("split"), F.col("clip_id"), seed).alias("shuffle_key"),
        "leaky",
    )


def extend_dictionary(stored: DataFrame, catalog: DataFrame) -> DataFrame:
    """``emotion, label``: the ``stored`` dictionary, with further emotions numbered behind it in code-point order."""
    last = stored.agg(F.max("label")).first()[0]
    new = label_dictionary(catalog.join(F.broadcast(stored), "emotion", "left_anti"))
    return stored.select("emotion", "label").unionByName(new.withColumn("label", F.col("label") + F.lit(-1 if last is None else last) + 1))


def extend_speakers(catalog: DataFrame, stored: DataFrame, seed: int = DEFAULT_SEED) -> DataFrame:
    """``dataset, speaker, split, leaky``: the split of every speaker of a grown catalog.

    Speakers in ``stored`` (``dataset, speaker, split``) stay where they are. New ones, in seeded hash
    order, fill test and then val up to the sizes that the grown dataset calls for; the others go to
    train. A dataset with fewer than two stored speakers is split afresh.
    """
    kept = stored.select("dataset", "speaker", F.col("split").alias("kept")).distinct()
    large = kept.groupBy("dataset").agg(F.countDistinct("speaker").alias("n")).where("n > 1").select("dataset")
    ranked = rank_speakers(catalog, seed).join(kept.join(large, "dataset"), ["dataset", "speaker"], "left")
    held = held_out(F.col("dataset_speakers"))
    in_test = F.floor((held + 1) / 2)
    taken = lambda split: F.count_if(F.col("kept") == split).over(Window.partitionBy("dataset"))
    to_test, to_val = F.greatest(in_test - taken("test"), F.lit(0)), F.greatest(held - in_test - taken("val"), F.lit(0))
    new = F.row_number().over(Window.partitionBy("dataset", F.col("kept").isNull()).orderBy("rank"))
    places = ranked.select("*", new.alias("new"), to_test.alias("to_test"), to_val.alias("to_val"))
    single = F.col("dataset_speakers") == 1
    split = (
        F.when(single, F.array(*[F.lit(s) for s in SPLITS]))
        .when(F.col("kept").isNotNull(), F.array("kept"))
        .when(F.col("new") <= F.col("to_test"), F.array(F.lit("test")))
        .when(F.col("new") <= F.col("to_test") + F.col("to_val"), F.array(F.lit("val")))
        .otherwise(F.array(F.lit("train")))
    )
    return places.select("dataset", "speaker", F.explode(split).alias("split"), single.alias("leaky"))


def extend_splits(catalog: DataFrame, stored: DataFrame, dictionary: DataFrame, seed: int = DEFAULT_SEED) -> DataFrame:
    """The split of a grown catalog that moves no speaker and renumbers no label of the ``stored`` one.

    ``clip_id, path, dataset, speaker, emotion, label, split, leaky, added``, one row per clip and
    split; ``added`` marks clips that the stored split lacks. Without new clips it is the stored split.
    """
    labelled = catalog.where(F.col("emotion").isNotNull())
    rows = (
        labelled.join(F.broadcast(extend_dictionary(dictionary, labelled)), "emotion")
        .join(extend_speakers(labelled, stored, seed), ["dataset", "speaker"])
        .join(stored.select("clip_id", F.lit(False).alias("added")).distinct(), "clip_id", "left")
    )
    return rows.select(
        "clip_id", "path", "dataset", "speaker", "emotion", "label", "split", "leaky", F.coalesce("added", F.lit(True)).alias("added")
    )


def image_manifest(splits: DataFrame, folder: str = "features/specs") -> DataFrame:
    """``split, clip_id, filepath, label`` for the train and val rows.

    ``filepath`` is ``<folder>/<stem>.png`` where the stem drops only the last '.wav'.
    """
    from vocalis.functions.names import stem

    return splits.where(F.col("split").isin("train", "val")).select(
        "split",
        "clip_id",
        F.concat(F.lit(folder.rstrip("/") + "/"), stem(F.col("path")), F.lit(".png")).alias("filepath"),
        "label",
    )


def split_summary(splits: DataFrame) -> DataFrame:
    """Clip and speaker counts per dataset, split and emotion."""
    return splits.groupBy("dataset", "split", "emotion").agg(
        F.count(F.lit(1)).alias("clips"), F.countDistinct("speaker").alias("speakers")
    )


def speaker_inventory(catalog: DataFrame, seed: int = DEFAULT_SEED) -> DataFrame:
    """Per dataset and speaker: clips, emotions, assigned split, dataset size and a small-dataset flag."""
    labelled = catalog.where(F.col("emotion").isNotNull())
    counts = labelled.groupBy("dataset", "speaker").agg(
        F.count(F.lit(1)).alias("clips"), F.countDistinct("emotion").alias("emotions")
    )
    assigned = (
        assign_speakers(labelled, seed)
        .groupBy("dataset", "speaker")
        .agg(
            F.when(F.first("leaky"), F.lit("all")).otherwise(F.first("split")).alias("split"),
            F.first("dataset_speakers").alias("dataset_speakers"),
        )
    )
    return counts.join(assigned, ["dataset", "speaker"]).select(
        "dataset",
        "speaker",
        "clips",
        "emotions",
        "split",
        "dataset_speakers",
        (F.col("dataset_speakers") < 4).alias("too_few"),
    )


def emotion_coverage(splits: DataFrame) -> DataFrame:
    """``dataset, split, emotion, clips``: every emotion of a dataset in each of its three splits, zeros included.

    A split with zero clips of an emotion cannot teach or test it; with speakers
    grouped by folders per emotion this happens to whole emotions. The grid is
    the dataset's emotions times the three split names (a fixed array, exploded),
    so it is bounded by the emotion vocabulary.
    """
    counts = splits.groupBy("dataset", "split", "emotion").agg(F.count(F.lit(1)).alias("clips"))
    grid = splits.select("dataset", "emotion").distinct().select(
        "dataset", "emotion", F.explode(F.array(*[F.lit(x) for x in SPLITS])).alias("split")
    )
    return grid.join(counts, ["dataset", "split", "emotion"], "left").select(
        "dataset", "split", "emotion", F.coalesce(F.col("clips"), F.lit(0)).cast("long").alias("clips")
    )


def speaker_leakage(splits: DataFrame) -> DataFrame:
    """``dataset, speaker, splits, clips, leaky``: voices whose clips lie in more than one split.

    Keyword names take the parent folder as speaker, and such folders often hold one emotion of a
    voice (``OAF_angry``, ``OAF_sad``). Splitting by folder then spreads the voice, so speakers are
    compared by the part before the first underscore there. ``leaky`` marks single-speaker
    datasets, which are copied into every split on purpose.
    """
    voice = F.when(F.col("dataset") == "KEYWORD", F.substring_index("speaker", "_", 1)).otherwise(F.col("speaker"))
    per_voice = splits.groupBy("dataset", voice.alias("speaker")).agg(
        F.array_join(F.array_sort(F.collect_set("split")), ",").alias("splits"),
        F.count(F.lit(1)).alias("clips"),
        F.max(F.col("leaky").cast("int")).cast("boolean").alias("leaky"),
    )
    return per_voice.where(F.size(F.split("splits", ",")) > 1)
