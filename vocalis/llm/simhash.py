"""Near-duplicate detection by SimHash with covering locality-sensitive hashing.

A document's fingerprint has one bit per hash bit, set when more than half of its word shingles
have it set. Two documents link when their fingerprints differ in at most ``distance`` bits.

Candidates come from bit masks that cover every possible difference. Each of the 64 positions
gets a non-zero vector of ``distance + 1`` bits; mask ``v`` keeps the positions whose vector has
an odd inner product with ``v``. Any ``distance`` positions span at most ``distance`` dimensions,
so some ``v`` is orthogonal to all of them and its mask hides every differing bit: each pair
within the distance agrees under at least one mask. With distance 4 there are 31 masks of about
32 bits, so unrelated fingerprints hardly ever meet.
"""

from __future__ import annotations

from itertools import repeat

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import pandas_udf

from vocalis.llm.components import connected_components
from vocalis.llm.tables import read_table, stored, texts, with_id
from vocalis.session import ship_package

HASH_SEED = 42
BLOCK = 1024


def fingerprint(text: str, words_per_shingle: int) -> int:
    """64-bit SimHash of one text; zero when it has no words."""
    words = text.encode().lower().split()
    if not words:
        return 0
    line = b" ".join(words)
    ends = np.cumsum([len(w) + 1 for w in words]) - 1
    starts = np.concatenate(([0], ends[:-1] + 1))
    n = max(1, len(words) - words_per_shingle + 1)
    spans = map(slice, starts[:n].tolist(), ends[-n:].tolist())
    hashes = np.fromiter(map(xxhash.xxh64_intdigest, map(line.__getitem__, spans), repeat(HASH_SEED)), np.uint64, n)
    bits = np.unpackbits(hashes.view(np.uint8).reshape(n, 8), axis=1, bitorder="little")
    # Sums of up to 255 rows fit in a byte, which numpy adds fastest.
    blocks = n // 255
    counts = bits[: blocks * 255].reshape(blocks, 255, 64).sum(axis=1, dtype=np.uint8).sum(axis=0, dtype=np.int64)
    counts += bits[blocks * 255 :].sum(axis=0, dtype=np.uint8)
    return int(np.packbits(counts * 2 > n, bitorder="little").view(np.uint64)[0])


def covering_masks(distance: int) -> list[int]:
    """Masks under one of which any two 64-bit values within ``distance`` bits are equal."""
    top = 2 ** (distance + 1)
    vectors = [1 + i % (top - 1) for i in range(64)]
    return [sum(1 << i for i, m in enumerate(vectors) if (m & v).bit_count() % 2) for v in range(1, top)]


def _signed(x: int) -> int:
    return x - (1 << 64) if x >> 63 else x


def _forest(values: np.ndarray, distance: int) -> tuple[np.ndarray, np.ndarray]:
    """Each value beside the first value it can reach by links inside this block."""
    bits = values.view(np.uint64)
    near = np.bitwise_count(bits[:, None] ^ bits[None, :]) <= distance
    label = np.arange(len(bits))
    while True:
        lower = np.where(near, label[None, :], len(bits)).min(axis=1)
        lower = np.minimum(lower, lower[lower])
        if (lower == label).all():
            break
        label = lower
    linked = label != np.arange(len(bits))
    return values[linked], values[label[linked]]


def link_fingerprints(fingerprints: DataFrame, distance: int) -> DataFrame:
    """Links ``(a, b)`` that connect all distinct values of column ``fp`` within ``distance`` bits.

    Values equal under a mask form a bucket. A bucket of more than ``BLOCK`` values is dealt into
    blocks by hash and every pair of blocks is compared in a row of its own, so no task holds a
    whole bucket; each comparison returns a spanning forest, never all pairs.

    Spark sizes the masked values by the table they are exploded from, far too small, so the join
    asks for a merge; a broadcast would put all of them into the driver's memory.
    """
    masks = F.array(*[F.struct(F.lit(k).alias("t"), F.lit(_signed(m)).alias("mask")) for k, m in enumerate(covering_masks(distance))])
    keyed = (
        fingerprints.select("fp").withColumn("m", F.explode(masks))
        .select("fp", F.col("m.t").alias("t"), F.col("fp").bitwiseAND(F.col("m.mask")).alias("key"))
    )
    crowded = keyed.groupBy("t", "key").agg(F.count(F.lit(1)).alias("n")).where("n > 1")
    blocks = F.ceil(F.col("n") / BLOCK).cast("int")
    dealt = (
        keyed.join(crowded.hint("merge"), ["t", "key"])
        .withColumn("blocks", blocks)
        .withColumn("own", F.expr("cast(pmod(xxhash64(fp, 7), blocks) as int)"))
        .withColumn("other", F.explode(F.expr("sequence(0, blocks - 1)")))
        .groupBy("t", "key", F.least("own", "other").alias("p"), F.greatest("own", "other").alias("q"))
        .agg(F.collect_list("fp").alias("fps"))
    )

    @pandas_udf("array<struct<a: bigint, b: bigint>>")
    def forest(groups: pd.Series) -> pd.Series:
        found = []
        for fps in groups:
            a, b = _forest(np.asarray(fps, dtype=np.int64), distance)
            found.append([{"a": int(x), "b": int(y)} for x, y in zip(a, b)])
        return pd.Series(found, dtype=object)

    return dealt.select(F.inline(forest("fps"))).distinct()


def near_duplicates(
    docs: DataFrame, words_per_shingle: int = 4, distance: int = 4, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """``id_col, fingerprint`` (16 hex digits) and ``component_id``, one row per input row.

    ``component_id`` is the smallest id reachable over links. Texts without words, null texts
    included, have the fingerprint zero and link like any other. A null id is never a
    ``component_id`` unless its whole component has no id.
    """
    ship_package(docs.sparkSession)

    @pandas_udf("bigint")
    def simhash(column: pd.Series) -> pd.Series:
        return pd.Series([_signed(fingerprint(t, words_per_shingle)) for t in column], dtype="int64")

    prints = stored(texts(docs, id_col, text_col).select("id", simhash("text").alias("fp")), "fingerprints")
    distinct = prints.groupBy("fp").agg(F.min("id").alias("first_id"))
    roots = connected_components(link_fingerprints(distinct, distance)).withColumnRenamed("node", "fp")
    rooted = distinct.join(roots.hint("merge"), "fp", "left").select("fp", "first_id", F.coalesce("root", "fp").alias("root"))
    names = rooted.groupBy("root").agg(F.min("first_id").alias("component_id"))
    component = rooted.join(names.hint("merge"), "root").select("fp", "component_id")
    return with_id(
        prints.join(component.hint("merge"), "fp").select("id", F.lower(F.lpad(F.hex("fp"), 16, "0")).alias("fingerprint"), "component_id"), id_col
    )


def near_copies(spark: SparkSession, tables: str) -> DataFrame:
    """SimHash fingerprint and near-duplicate component of every document."""
    return near_duplicates(read_table(spark, tables, "documents"))
