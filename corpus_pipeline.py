"""Cleaning a text corpus for training, in five stages.

Each stage is a function of (spark, docs, tables) on what its predecessor kept. All but the last
return documents with their columns unchanged; the last returns token ids. A document is known by
its id and its text together, so rows without an id, or with an id in use, are judged one by one.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from vocalis.llm.byte_bpe import ByteBpe
from vocalis.llm.decontamination import find_leaks
from vocalis.llm.exact_dedup import find_copies
from vocalis.llm.quality import accepts, fit_quality
from vocalis.llm.simhash import near_duplicates
from vocalis.llm.tables import read_table, stored


def _key(missing_id_last: bool = True) -> Column:
    """Names a row by its id and text; rows without an id sort behind all others, or before them."""
    missing = F.col("doc_id").isNull()
    text = F.xxhash64(F.coalesce("text", F.lit("")))
    return F.struct((missing if missing_id_last else ~missing).alias("side"), F.coalesce("doc_id", F.lit(0)).alias("id"), text.alias("text"))


def _spare_name(docs: DataFrame) -> str:
    """A working column's name that the documents don't use."""
    return "_key" + "_" * max(map(len, docs.columns))


def _keep_once(docs: DataFrame, key: Column, judged: DataFrame) -> DataFrame:
    """Drops the rows that ``judged`` (``doc_id`` as key, ``kept``) rejects; of rows that repeat a kept key one stays."""
    name = _spare_name(docs)
    counted = judged.groupBy(F.col("doc_id").alias(name)).agg(F.min("kept").alias("kept"), F.count(F.lit(1)).alias("n"))
    special = stored(counted.where("not kept or n > 1").select(name, "kept"), "special-rows")
    rows = docs.withColumn(name, key)
    repeated = rows.join(special.where("kept"), name, "left_semi").dropDuplicates([name])
    return rows.join(special, name, "left_anti").unionByName(repeated).select(*docs.columns)


def keep_quality(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Drops documents that the quality classifier rejects; without any usable label all stay."""
    return docs.where(accepts(F.col("text"), fit_quality(docs, read_table(spark, tables, "labels"))))


def drop_exact_copies(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Keeps one document of each group of equal texts, that with the largest id."""
    key = _key(missing_id_last=False)
    return _keep_once(docs, key, find_copies(docs.select(key.alias("doc_id"), "text")).select("doc_id", "kept"))


def drop_near_copies(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Keeps the document with the smallest id of each near-duplicate component."""
    found = near_duplicates(docs.select(_key().alias("doc_id"), "text"))
    return _keep_once(docs, _key(), found.select("doc_id", (F.col("doc_id") == F.col("component_id")).alias("kept")))


def drop_leaks(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Drops documents that hold a benchmark item."""
    leaks = find_leaks(docs.select(_key().alias("doc_id"), "text"), read_table(spark, tables, "benchmark"))
    name = _spare_name(docs)
    leaks = leaks.select(F.col("doc_id").alias(name)).distinct()
    return docs.withColumn(name, _key()).join(leaks, name, "left_anti").select(*docs.columns)


def encode(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Token ids of every remaining document: ``doc_id, ids`` (packed unsigned 32-bit integers).

    A null text has no ids, and a repeated row is encoded each time.
    """
    return ByteBpe(spark, os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken")).encode(docs)


STAGES = [
    ("quality", keep_quality),
    ("exact dedup", drop_exact_copies),
    ("near dedup", drop_near_copies),
    ("decontamination", drop_leaks),
    ("encoding", encode),
]


def run(spark: SparkSession, tables: str) -> DataFrame:
    """Applies all stages to ``documents``, each written before the next one reads it."""
    docs = read_table(spark, tables, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, tables), name.replace(" ", "-"))
    return docs
