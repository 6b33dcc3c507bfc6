"""Shared steps of the text operators: reading tables, cutting lineage, numbering words."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from vocalis.session import work_dir


def read_table(spark: SparkSession, tables: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{tables.rstrip('/')}/{name}.parquet")


def stored(df: DataFrame, name: str) -> DataFrame:
    """Writes ``df`` once to the session's shared working folder and rereads it.

    Later steps then start from files that every executor sees, so a lost executor
    costs only the tasks it was running.
    """
    path = work_dir(df.sparkSession, name)
    df.write.option("compression", "zstd").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def texts(docs: DataFrame, id_col: str, text_col: str) -> DataFrame:
    """Only the id and the text (null read as empty), under names of their own.

    Selecting first keeps any further columns of the input, whatever their names,
    out of the way.
    """
    return docs.select(docs[id_col].alias("id"), F.coalesce(docs[text_col], F.lit("")).alias("text"))


def with_id(df: DataFrame, id_col: str) -> DataFrame:
    return df.withColumnRenamed("id", id_col)


def id_bucket(id_col: Column, modulus: int) -> Column:
    """``crc32`` of the id written as text, modulo ``modulus``: a stable fold number."""
    return F.coalesce(F.crc32(id_col.cast("string").cast("binary")) % modulus, F.lit(0)).cast("int")
