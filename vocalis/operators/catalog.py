"""Catalog jobs: from a listing of delivered files to one labelled row per clip.

A delivery listing has one row per delivered file (``file_id, path, modified_at,
length, content``). The same path can be delivered several times; the *current*
delivery of a path is the one with the latest ``modified_at``, ties going to the
larger ``file_id``. Labels come from the file name alone, so the catalog never
reads file content: the Parquet scan is pruned to three small columns and the
path tests are pushed into it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vocalis.functions import names as N
from vocalis.operators.latest import superseded

CATALOG_COLUMNS = ["clip_id", "path", "dataset", "speaker", "emotion"]


def current_deliveries(deliveries: DataFrame) -> DataFrame:
    """One row per path: ``path, file_id, modified_at`` of its current delivery.

    ``max(struct(modified_at, file_id))`` is a decomposable aggregate, so each map
    task keeps only its own latest delivery per path before the shuffle.
    """
    latest = deliveries.groupBy("path").agg(F.max(F.struct("modified_at", "file_id")).alias("_k"))
    return latest.select("path", F.col("_k.file_id").alias("file_id"), F.col("_k.modified_at").alias("modified_at"))


def without_superseded(deliveries: DataFrame, wide: DataFrame) -> DataFrame:
    """``wide`` (with ``file_id``) without the deliveries that a later one of the same path replaces.

    Only ids of replaced deliveries are sent to the wide rows; see :mod:`vocalis.operators.latest`.
    """
    old = superseded(deliveries.select("path", "file_id", "modified_at"), ["path"], ["modified_at", "file_id"])
    return wide.join(old.select("file_id"), "file_id", "left_anti")


def current_files(deliveries: DataFrame, *columns: str) -> DataFrame:
    """The current delivery rows themselves: ``file_id, path, modified_at`` with ``columns``, such as content."""
    return without_superseded(deliveries, deliveries.select("file_id", "path", "modified_at", *columns))


def current_content(deliveries: DataFrame, *columns: str) -> DataFrame:
    """Accepted, labelled current deliveries with wide ``columns`` (such as content).

    The pick of the current delivery moves only ``path, file_id, modified_at``. Labels depend on the
    path alone, so they are derived where the wide columns are read.
    """
    wide = accepted_paths(deliveries.select("file_id", "path", "modified_at", *columns))
    return label_paths(without_superseded(accepted_paths(deliveries), wide))


def accepted_paths(deliveries: DataFrame) -> DataFrame:
    """Restricts a listing to audio paths of the two datasets (pushed to the scan)."""
    path = F.col("path")
    return deliveries.where(
        (path.startswith(N.CODED_PREFIX) | path.startswith(N.KEYWORD_PREFIX)) & path.endswith(N.AUDIO_SUFFIX)
    )


def label_paths(files: DataFrame) -> DataFrame:
    """Adds ``clip_id, dataset, speaker, emotion`` from each path and drops unusable names.

    Coded names need the seven-field pattern somewhere in the basename; an unknown
    emotion code keeps the row with a null emotion. Keyword names need one of the
    keywords in the lower-cased basename; the speaker is the parent folder.
    """
    path = F.col("path")
    coded = path.startswith(N.CODED_PREFIX)
    keyword = path.startswith(N.KEYWORD_PREFIX)
    kw_emotion = N.keyword_emotion(path)
    return (
        files.where((coded & N.is_coded_match(path)) | (keyword & kw_emotion.isNotNull()))
        .withColumn("dataset", F.when(coded, F.lit("CODED")).otherwise(F.lit("KEYWORD")))
        .withColumn("speaker", F.when(coded, N.coded_speaker(path)).otherwise(N.parent_folder(path)))
        .withColumn("emotion", F.when(coded, N.coded_emotion(path)).otherwise(kw_emotion))
        .withColumn("clip_id", N.clip_id_of(path))
    )


def build_catalog(deliveries: DataFrame, with_delivery: bool = False) -> DataFrame:
    """Catalog of labelled clips: one row per accepted current path.

    Acceptance depends on the path only, so filtering before picking the current
    delivery is equivalent and lets the filter reach the scan.
    """
    listing = accepted_paths(deliveries.select("path", "file_id", "modified_at"))
    labelled = label_paths(current_deliveries(listing))
    cols = CATALOG_COLUMNS + (["file_id", "modified_at"] if with_delivery else [])
    return labelled.select(*cols)


def merge_catalog(existing: DataFrame, deliveries: DataFrame) -> DataFrame:
    """Upserts deliveries into a catalog that carries ``file_id, modified_at``.

    Keeps, per path, the later of the stored delivery and the new ones. The merge
    is a max per key, so it is idempotent and order-free: applying a batch twice,
    or batches in any order, gives the same table as one build over everything.
    """
    listing = accepted_paths(deliveries.select("path", "file_id", "modified_at"))
    stored = existing.select("path", "file_id", "modified_at")
    merged = current_deliveries(stored.unionByName(listing))
    return label_paths(merged).select(*CATALOG_COLUMNS, "file_id", "modified_at")


def filter_dataset(df: DataFrame, name: str) -> DataFrame:
    """Rows of one dataset (an equality filter that reaches the scan of a stored table)."""
    return df.where(F.col("dataset") == name)


def ambiguous_labels(catalog: DataFrame) -> DataFrame:
    """Keyword clips whose file name holds several emotion keywords, so that the first one may not be the emotion.

    ``clip_id, keywords, emotion, spoken, mislabelled``: ``spoken`` is the emotion that the name's last
    field states, if it is a keyword, and ``mislabelled`` whether the catalog has another one.
    """
    name = F.lower(N.basename(F.col("path")))
    words = F.array(*[F.lit(word) for word, _ in sorted(N.EMOTION_KEYWORDS)])
    emotions = F.create_map(*[F.lit(x) for pair in N.EMOTION_KEYWORDS for x in pair])
    found = catalog.where(F.col("dataset") == "KEYWORD").select(
        "clip_id", "emotion", F.filter(words, lambda w: F.contains(name, w)).alias("found"),
        F.try_element_at(emotions, F.regexp_extract(name, r"_([^_]*)\.wav\z", 1)).alias("spoken"),
    )
    return found.where(F.size("found") > 1).select(
        "clip_id", F.array_join("found", ",").alias("keywords"), "emotion", "spoken", (F.col("spoken") != F.col("emotion")).alias("mislabelled")
    )
