"""Removal of passages that an earlier document already holds, found by difference-cover anchors.

A window is ``WINDOW`` consecutive words. Comparing every window of a corpus with every other
would shuffle one row per word, so windows are first sampled: only word positions whose remainder
modulo ``PERIOD`` lies in ``COVER`` carry an anchor, a hash of the ``ANCHOR`` words from there on.
The remainders in ``COVER`` differ by every possible amount, so for two equal windows, however
they lie in their texts, some shift below ``PERIOD`` puts both on a cover position, and that
anchor lies inside the window. Windows around an anchor that different texts share are then
compared in full by a 128-bit hash of all their words.

Steps: anchors that several texts share; documents with their shared anchors, which yields the
candidate windows; the first document of each candidate window; the words to remove.
Exact copies of a text are recognised beforehand and yield no windows of their own.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vocalis.llm.tables import read_table, stored, texts, with_id
from vocalis.session import ship_package

WINDOW = 50
PERIOD = 31
COVER = (1, 5, 11, 24, 25, 27)  # a perfect difference set: every remainder is a difference of two
ANCHOR = WINDOW - PERIOD + 1

_MODULUS = 2**64
_BASES = (0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F)


def word_hashes(words: list[bytes]) -> np.ndarray:
    return np.fromiter(map(xxhash.xxh64_intdigest, words), np.uint64, len(words))


def window_hashes(hashes: np.ndarray, length: int, base: int = _BASES[0]) -> np.ndarray:
    """Polynomial hash, modulo 2**64, of every run of ``length`` words."""
    count = len(hashes) - length + 1
    if count <= 0:
        return np.empty(0, dtype=np.int64)
    powers = np.cumprod(np.full(len(hashes), base, np.uint64))
    inverse = np.cumprod(np.full(count, pow(base, -1, _MODULUS), np.uint64))
    sums = np.concatenate((np.zeros(1, np.uint64), np.cumsum(hashes * powers)))
    return ((sums[length:] - sums[:-length]) * inverse).view(np.int64)


def anchors(words: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """Cover positions of a text and the hashes of the anchors there."""
    hashes = window_hashes(word_hashes(words), ANCHOR)
    at = np.flatnonzero(np.isin(np.arange(len(hashes)) % PERIOD, COVER))
    return at.astype(np.int32), hashes[at]


def windows_around(at: np.ndarray, count: int) -> np.ndarray:
    """Starts of the windows that hold an anchor at one of the positions ``at``."""
    edge = np.zeros(count + PERIOD + 1, dtype=np.int64)
    np.add.at(edge, np.maximum(at - PERIOD + 1, 0), 1)
    np.add.at(edge, np.minimum(at + 1, count), -1)
    return np.flatnonzero(np.cumsum(edge[:count]) > 0).astype(np.int32)


def covered_words(starts: np.ndarray, n_words: int) -> np.ndarray:
    """Marks the words inside the windows that begin at ``starts``."""
    edge = np.zeros(n_words + 1, dtype=np.int64)
    np.add.at(edge, starts, 1)
    np.add.at(edge, starts + WINDOW, -1)
    return np.cumsum(edge[:n_words]) > 0


def _digest(words: list[bytes]) -> str:
    return hashlib.sha256(b" ".join(words)).hexdigest()


def _find_anchors(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        found = [anchors(t.encode().split()) for t in batch["text"]]
        if found:
            sizes = [len(h) for _, h in found]
            yield pd.DataFrame({
                "anchor": np.concatenate([h for _, h in found]),
                "id": np.repeat(batch["id"].to_numpy(np.int64), sizes),
                "text_key": np.repeat(batch["text_key"].to_numpy(np.int64), sizes),
                "at": np.concatenate([a for a, _ in found]),
            })


def _judge(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Finishes texts without candidate windows; passes on the others with their windows' hashes."""
    for batch in batches:
        rows = []
        for text, copy, marks in zip(batch["text"], batch["copy"], batch["marks"]):
            words = text.encode().split()
            n = len(words)
            if copy and n >= WINDOW:
                rows.append((n, n, _digest([]), None, None, None, None))
            elif copy or marks is None or not len(marks) or n < WINDOW:
                rows.append((n, 0, _digest(words), None, None, None, None))
            else:
                hashes = word_hashes(words)
                starts = windows_around(np.asarray(marks), n - WINDOW + 1)
                high, low = (window_hashes(hashes, WINDOW, b)[starts] for b in _BASES)
                rows.append((n, None, None, text, starts, high, low))
        out = pd.DataFrame(rows, columns=["n_words", "n_removed", "kept_sha256", "text", "starts", "high", "low"], dtype=object)
        yield pd.concat([batch[["id"]].reset_index(drop=True), out], axis=1)


def _remove(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        rows = []
        for text, starts in zip(batch["text"], batch["removed"]):
            words = text.encode().split()
            gone = covered_words(np.unique(np.asarray(starts if starts is not None else [], dtype=np.int64)), len(words))
            rows.append((len(words), int(gone.sum()), _digest([w for w, g in zip(words, gone.tolist()) if not g])))
        out = pd.DataFrame(rows, columns=["n_words", "n_removed", "kept_sha256"])
        yield pd.concat([batch[["id"]].reset_index(drop=True), out], axis=1)


def remove_repeated_passages(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``id_col, n_words, n_removed, kept_sha256`` for every row.

    Removed are the words of every window whose word sequence also starts in a document with a
    smaller id; windows are judged on the input. ``kept_sha256`` digests the kept words joined by
    single spaces. Null texts have no words. A row without an id neither loses words nor makes
    another lose them; rows that share an id do not count as earlier than each other.
    """
    ship_package(docs.sparkSession)
    rows = texts(docs, id_col, text_col).withColumn("id", F.col("id").cast("long"))
    keyed = rows.select("id", F.sha2("text", 256).alias("sha")).where("id is not null")
    first = keyed.groupBy("sha").agg(F.min("id").alias("first_id"))
    copies = keyed.join(first, "sha").where("id > first_id").select("id", "sha").distinct()

    found = (
        rows.where("id is not null").withColumn("text_key", F.xxhash64("text"))
        .mapInPandas(_find_anchors, "anchor long, id long, text_key long, at int")
    )
    # An anchor counts as shared between different texts only: copies are known already.
    shared = (
        found.groupBy("anchor").agg(F.min("text_key").alias("a"), F.max("text_key").alias("b")).where("a < b").select("anchor")
    )
    # What is known of each document, brought together first so that its text moves once.
    marks = found.join(shared, "anchor").select("id", "at", F.lit(None).cast("string").alias("sha"))
    known = marks.unionByName(copies.select("id", F.lit(None).cast("int").alias("at"), "sha"))
    known = known.groupBy("id").agg(F.collect_list("at").alias("marks"), F.collect_list("sha").alias("copied"))
    copy = F.coalesce(F.array_contains("copied", F.sha2("text", 256)), F.lit(False)).alias("copy")
    # Ids pass through pandas as text: as numbers, one null would turn all of them into floats.
    name, number = F.col("id").cast("string").alias("id"), F.col("id").cast("long")
    judged = stored(
        rows.join(known, "id", "left").select(name, "text", copy, "marks").mapInPandas(
            _judge,
            "id string, n_words long, n_removed long, kept_sha256 string, text string, starts array<int>, high array<long>, low array<long>",
        ).withColumn("id", number),
        "passages",
    )
    finished = judged.where("text is null").select("id", "n_words", "n_removed", "kept_sha256")
    open_rows = judged.where("text is not null").withColumn("text_key", F.xxhash64("text"))
    windows = open_rows.select("id", "text_key", F.inline(F.arrays_zip("starts", "high", "low")))
    earliest = windows.groupBy("high", "low").agg(F.min("id").alias("first_id"), F.max("id").alias("last_id")).where("first_id < last_id")
    removed = (
        windows.join(earliest, ["high", "low"]).where("id > first_id")
        .groupBy("id", "text_key").agg(F.collect_list("starts").alias("removed"))
    )
    cut = open_rows.select("id", "text_key", "text").join(removed, ["id", "text_key"], "left").select(name, "text", "removed")
    return with_id(
        finished.unionByName(cut.mapInPandas(_remove, "id string, n_words long, n_removed long, kept_sha256 string").withColumn("id", number)), id_col
    )


def repeated_passages(spark: SparkSession, tables: str) -> DataFrame:
    """What stays of every document once passages of earlier documents are removed."""
    return remove_repeated_passages(read_table(spark, tables, "documents"))
