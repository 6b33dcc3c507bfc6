"""Column expressions that read labels, speakers and keys out of file paths.

All of them are built-in Spark expressions, so they run inside whole-stage code
generation and push down where they are plain prefix or suffix tests.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

CODED_PREFIX = "data/CODED/"
KEYWORD_PREFIX = "data/KEYWORD/"
AUDIO_SUFFIX = ".wav"

# Seven dash-separated two-digit fields then ".wav", searched anywhere in the basename.
CODED_NAME = r"([0-9]{2})-([0-9]{2})-([0-9]{2})-([0-9]{2})-([0-9]{2})-([0-9]{2})-([0-9]{2})\.wav"

# Emotion codes of the coded dataset (field 3 of the name).
EMOTION_CODES = {
    "01": "neutral",
    "02": "calm",
    "03": "happy",
    "04": "sad",
    "05": "angry",
    "06": "fearful",
    "07": "disgust",
    "08": "surprised",
}

# Keywords of the keyword dataset, in the priority order they are tried, with the emotion each names.
EMOTION_KEYWORDS = [
    ("angry", "angry"),
    ("disgust", "disgust"),
    ("fear", "fearful"),
    ("happy", "happy"),
    ("neutral", "neutral"),
    ("ps", "surprised"),
    ("sad", "sad"),
]

SPEAKER_PREFIX = "Actor_"


def basename(path: Column) -> Column:
    """Text after the last '/'."""
    return F.substring_index(path, "/", -1)


def parent_folder(path: Column) -> Column:
    """Name of the folder that holds the file."""
    return F.substring_index(F.substring_index(path, "/", -2), "/", 1)


def stem(path: Column) -> Column:
    """Basename with its last '.wav' removed ('a.wav.wav' gives 'a.wav')."""
    b = basename(path)
    return F.when(b.endswith(AUDIO_SUFFIX), F.substring(b, F.lit(1), F.length(b) - len(AUDIO_SUFFIX))).otherwise(b)


def artifact_key(path: Column, suffix: str = "") -> Column:
    """Per-file artifact name: the stem (last '.wav' removed) followed by ``suffix`` such as '.npz' or '.png'.

    Equal basenames in different folders give equal keys; :func:`clip_id_of`
    keeps the folders and is the collision-free key.
    """
    return F.concat(stem(path), F.lit(suffix))


def normalize_path(path: Column) -> Column:
    """Backslash-separated paths written on other systems, with forward slashes."""
    return F.translate(path, "\\", "/")


def clip_id_of(path: Column) -> Column:
    """Corpus-relative id: the path without its leading 'data/' and final '.wav'."""
    no_prefix = F.when(path.startswith("data/"), F.substring(path, F.lit(6), F.length(path))).otherwise(path)
    return F.when(no_prefix.endswith(AUDIO_SUFFIX), F.substring(no_prefix, F.lit(1), F.length(no_prefix) - len(AUDIO_SUFFIX))).otherwise(no_prefix)


def coded_field(path: Column, field: int) -> Column:
    """Two-digit field ``field`` (1-7) of the first coded match in the basename, '' on a miss."""
    return F.regexp_extract(basename(path), CODED_NAME, field)


def coded_emotion(path: Column) -> Column:
    """Emotion of a coded name; an unknown code gives null."""
    codes = F.create_map(*[F.lit(x) for kv in EMOTION_CODES.items() for x in kv])
    return F.try_element_at(codes, coded_field(path, 3))


def coded_speaker(path: Column) -> Column:
    return F.concat(F.lit(SPEAKER_PREFIX), coded_field(path, 7))


def keyword_emotion(path: Column) -> Column:
    """Emotion of the first keyword the lower-cased basename contains, else null."""
    low = F.lower(basename(path))
    out = None
    for word, emotion in EMOTION_KEYWORDS:
        cond = low.contains(word)
        out = F.when(cond, F.lit(emotion)) if out is None else out.when(cond, F.lit(emotion))
    return out


def is_coded_match(path: Column) -> Column:
    return basename(path).rlike(CODED_NAME)
