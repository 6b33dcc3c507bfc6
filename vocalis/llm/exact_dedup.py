"""Exact deduplication through an extendible-hash index kept in shared files.

Texts are indexed under a 64-bit hash. A directory addressed by the leading hash bits starts as one
bucket and doubles wherever a bucket is overfull, so every bucket is a contiguous range of hash
values. All texts of a bucket go to its one owner task, which compares those with the same hash byte
for byte: equal ones become one entry, which names the row that stays, and different ones are chained.

A hash that covers a large share of all rows would crowd its owner, so its copies collapse inside each
scan task before they are sent. Only such hashes, few by definition, are treated in this way.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from vocalis.llm.tables import read_table, stored, texts, with_id

# The directory never exceeds 2**MAX_DEPTH cells, which bounds what is sent to every task.
MAX_DEPTH = 16
BUCKET_ENTRIES = 4096
# A hash is hot when more than this share of all rows has it: at most 1,000 hashes are.
HOT_SHARE = 1e-3


def split_buckets(cell_rows: dict[int, int], capacity: int, max_depth: int = MAX_DEPTH) -> dict[int, tuple[int, int]]:
    """Extendible-hash directory: cell (leading ``max_depth`` hash bits) -> (bucket, local depth).

    Buckets holding more than ``capacity`` entries split in two by their next hash bit until
    they fit or all ``max_depth`` bits are used. A bucket's number is its first cell.
    """
    directory: dict[int, tuple[int, int]] = {}
    open_buckets = [(0, sorted(cell_rows))]
    while open_buckets:
        depth, cells = open_buckets.pop()
        if depth < max_depth and sum(cell_rows[c] for c in cells) > capacity:
            bit = max_depth - depth - 1
            halves = ([c for c in cells if not c >> bit & 1], [c for c in cells if c >> bit & 1])
            open_buckets += [(depth + 1, half) for half in halves if half]
            continue
        for c in cells:
            directory[c] = (cells[0] >> (max_depth - depth) << (max_depth - depth), depth)
    return directory


def hash_rows(docs: DataFrame, id_col: str, text_col: str, text_hash: Callable[[str], Column]) -> DataFrame:
    """``id, text, hash`` of every row."""
    return texts(docs, id_col, text_col).withColumn("hash", text_hash("text"))


def find_hot(keys: DataFrame) -> DataFrame:
    """The hashes that more than ``HOT_SHARE`` of all rows have, from one row per hash with its ``rows``."""
    total = keys.agg(F.sum("rows")).first()[0] or 0
    return keys.where(F.col("rows") > max(1.0, total * HOT_SHARE)).select("hash")


def build_index(rows: DataFrame, keys: DataFrame, hot: DataFrame, bucket_entries: int = BUCKET_ENTRIES) -> DataFrame:
    """Writes the index of ``rows`` (see :func:`hash_rows`) and returns it: one row per distinct text.

    Columns: ``bucket, depth, hash, chain`` (0 unless different texts share the hash),
    ``text_sha256, keep_id`` (largest id with the text), ``group_size``.
    """
    cell = F.shiftrightunsigned("hash", 64 - MAX_DEPTH).cast("int")
    cells = {r["cell"]: r["count"] for r in keys.groupBy(cell.alias("cell")).count().collect()}
    directory = rows.sparkSession.createDataFrame(
        [(c, b, d) for c, (b, d) in split_buckets(cells, bucket_entries).items()], "cell int, bucket int, depth int"
    )
    slot, one = ["bucket", "depth", "hash", "text"], F.lit(1).cast("long")
    routed = rows.withColumn("cell", cell).join(F.broadcast(directory), "cell").select(*slot, F.col("id").alias("keep_id"), one.alias("group_size"))
    merge = [F.max("keep_id").alias("keep_id"), F.sum("group_size").alias("group_size")]
    collapsed = routed.join(F.broadcast(hot), "hash", "left_semi").groupBy(*slot).agg(*merge)
    sent = routed.join(F.broadcast(hot), "hash", "left_anti").select(*slot, "keep_id", "group_size").unionByName(collapsed)
    entries = sent.repartition("bucket").groupBy(*slot).agg(*merge).withColumn("text_sha256", F.sha2("text", 256)).drop("text")
    in_chain = Window.partitionBy("bucket", "hash").orderBy("text_sha256")
    owned = entries.withColumn("chain", F.row_number().over(in_chain) - 1)
    return stored(owned.select("bucket", "depth", "hash", "chain", "text_sha256", "keep_id", "group_size"), "dedup-index")


def find_copies(
    docs: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    bucket_entries: int = BUCKET_ENTRIES,
    text_hash: Callable[[str], Column] = F.xxhash64,
) -> DataFrame:
    """Looks every row up in the index: ``id_col, keep_id, group_size, kept, text_sha256``.

    Of equal texts the row with the largest id stays. A null text equals the empty text. A null
    id counts as the smallest, so such a row stays only if its whole group has no id. Rows that
    repeat the id and the text that stay are one delivery repeated and are all marked kept.
    ``text_hash`` gives a text's 64-bit hash; a poor one costs time, not correctness.
    """
    rows = hash_rows(docs, id_col, text_col, text_hash)
    wanted = stored(rows.select("id", "hash", F.sha2("text", 256).alias("text_sha256")), "dedup-rows")
    keys = stored(wanted.groupBy("hash").agg(F.count(F.lit(1)).alias("rows")), "dedup-hashes")
    hot = find_hot(keys)
    index = build_index(rows, keys, hot, bucket_entries).select("hash", "text_sha256", "keep_id", "group_size")
    # The few entries under hot hashes are looked up apart, so that their many rows can stay where they are.
    found = [
        wanted.join(F.broadcast(hot), "hash", side).join(index.join(F.broadcast(hot), "hash", side), ["hash", "text_sha256"])
        for side in ("left_anti", "left_semi")
    ]
    return with_id(
        found[0].unionByName(found[1])
        .select("id", "keep_id", "group_size", F.col("id").eqNullSafe(F.col("keep_id")).alias("kept"), "text_sha256"), id_col
    )


# The same result as one statement, for checking.
EXACT_COPIES_SQL = """
SELECT doc_id, max(doc_id) OVER same AS keep_id, count(*) OVER same AS group_size,
       doc_id = max(doc_id) OVER same AS kept, sha256(coalesce(text, '')) AS text_sha256
FROM documents
WINDOW same AS (PARTITION BY coalesce(text, ''))
"""


def exact_copies(spark: SparkSession, tables: str) -> DataFrame:
    """Which documents are exact copies, and which copy stays."""
    return find_copies(read_table(spark, tables, "documents"))
