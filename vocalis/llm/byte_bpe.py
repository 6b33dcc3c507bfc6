"""Byte-level BPE: exact encoding of texts of any length, and decoding.

A text longer than one chunk is cut into overlapping chunks that are pre-tokenised by separate
tasks. A chunk may start in the middle of a pre-token, but its boundaries soon fall into step with
those of the chunk before; the first boundary both report inside their overlap is a true one, and
the text is cut there. The pieces are then encoded independently and their ids joined in order,
which gives exactly the ids of the whole text. Texts of one chunk have nothing to stitch and are
encoded where they are read.

Ids are packed as little-endian unsigned 32-bit integers in a binary column.
"""

from __future__ import annotations

import base64
import os
from collections.abc import Callable, Iterator
from functools import cached_property
from hashlib import sha256

import numpy as np
import pandas as pd
import regex
import tiktoken
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import pandas_udf

from vocalis.llm.tables import read_table, stored, texts, with_id
from vocalis.session import ship_package

GPT_SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
CHUNK_CHARS = 65_536
OVERLAP_CHARS = 1_024
# The last characters of a chunk may belong to a longer match than the chunk shows.
UNSURE_CHARS = 3


class Codec:
    """One vocabulary, read from the content of its rank file, with its split pattern."""

    def __init__(self, ranks: bytes, pattern: str):
        self.words = regex.compile(pattern)
        self.ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, ranks.splitlines())}
        self.encoding = tiktoken.Encoding("ranks", pat_str=pattern, mergeable_ranks=self.ranks, special_tokens={})

    @cached_property
    def token_bytes(self) -> dict[int, bytes]:
        return {rank: token for token, rank in self.ranks.items()}

    def encode(self, text: str) -> bytes:
        return self.encoding.encode_to_numpy(text, disallowed_special=()).astype("<u4").tobytes()

    def encode_unstitched(self, text: str) -> bytes:
        """For texts whose pre-tokens may be longer than the fast path can match."""
        piece = self.encoding._core_bpe.encode_single_piece
        ids = [i for m in self.words.finditer(text) for i in piece(m.group().encode())]
        return np.array(ids, dtype="<u4").tobytes()

    def decode(self, ids: bytes) -> bytes:
        return b"".join(map(self.token_bytes.__getitem__, np.frombuffer(ids, "<u4").tolist()))

    def cuts(self, chunk: str) -> list[int]:
        """Pre-token starts that follow a non-space character.

        Only there does the text before encode alike with and without what follows.
        """
        starts = (m.start() for m in self.words.finditer(chunk))
        return [s for s in starts if 0 < s <= len(chunk) - UNSURE_CHARS and not chunk[s - 1].isspace()]


_WORKER: dict[str, Codec] = {}


def worker_codec(key: str, ranks: bytes, pattern: str) -> Codec:
    """The codec of a Python worker, which keeps one at a time and reuses it over tasks and jobs."""
    if key not in _WORKER:
        _WORKER.clear()
        _WORKER[key] = Codec(ranks, pattern)
    return _WORKER[key]


class ByteBpe:
    """A rank file and its split pattern, ready to encode and decode columns."""

    def __init__(
        self, spark: SparkSession, ranks_path: str, pattern: str = GPT_SPLIT,
        chunk_chars: int = CHUNK_CHARS, overlap_chars: int = OVERLAP_CHARS,
    ):
        ship_package(spark)
        with open(ranks_path, "rb") as file:
            content = file.read()
        key, ranks = sha256(content + pattern.encode()).hexdigest(), spark.sparkContext.broadcast(content)
        self.codec = lambda: worker_codec(key, ranks.value, pattern)
        self.chunk, self.overlap = chunk_chars, overlap_chars
        self._encode, self._encode_unstitched = self._per_row(Codec.encode, "binary"), self._per_row(Codec.encode_unstitched, "binary")
        self._decode, self._cuts = self._per_row(Codec.decode, "binary"), self._per_row(Codec.cuts, "array<int>")

    def _per_row(self, work: Callable, returns: str):
        """A column function that applies one method of the codec to every value."""
        codec = self.codec

        def apply(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
            for column in batches:
                yield pd.Series([work(codec(), v) for v in column], dtype=object)

        return pandas_udf(apply, returns)

    def decode(self, ids: Column) -> Column:
        """Raw bytes of packed ids."""
        return self._decode(ids)

    def encode(self, docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
        """``id_col, ids``: the packed ids of every row's whole text; a null text has none."""
        rows = texts(docs, id_col, text_col)
        return with_id(self._short(rows).select("id", self._encode("text").alias("ids")).unionByName(self._long(rows)), id_col)

    def digests(self, docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
        """``id_col, n_tokens, ids_sha256, decoded_sha256`` of every row's whole text, encoded and decoded.

        A text is encoded, decoded and hashed in one go, so neither ids nor bytes leave the worker.
        """
        rows = texts(docs, id_col, text_col)
        of_ids = self._digest(lambda codec, ids: ids)
        digested = self._short(rows).select("id", self._digest(Codec.encode)("text").alias("d"))
        return with_id(digested.unionByName(self._long(rows).select("id", of_ids("ids").alias("d"))).select("id", "d.*"), id_col)

    def _digest(self, ids_of: Callable):
        codec = self.codec

        def apply(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
            for column in batches:
                digests = []
                for value in column:
                    ids = ids_of(codec(), value)
                    digests.append((len(ids) // 4, sha256(ids).hexdigest(), sha256(codec().decode(ids)).hexdigest()))
                yield pd.DataFrame(digests, columns=["n_tokens", "ids_sha256", "decoded_sha256"])

        return pandas_udf(apply, "n_tokens long, ids_sha256 string, decoded_sha256 string")

    def _short(self, rows: DataFrame) -> DataFrame:
        return rows.where(F.length("text") <= self.chunk)

    def _long(self, rows: DataFrame) -> DataFrame:
        """``id, ids`` of the texts longer than a chunk."""
        long = rows.where(F.length("text") > self.chunk).withColumn("sha", F.sha2("text", 256))
        return long.select("id", "sha").join(self._stitched(long), "sha").select("id", "ids")

    def _stitched(self, long: DataFrame) -> DataFrame:
        """``sha, ids`` of texts longer than a chunk, each distinct text once."""
        step, view = self.chunk, self.chunk + self.overlap
        first = F.explode(F.sequence(F.lit(0), F.floor((F.length("text") - 1) / step).cast("int"))).alias("chunk")
        chunks = (
            long.select("sha", "text", first)
            .select("sha", "chunk", F.substring("text", F.col("chunk") * step + 1, F.lit(view)).alias("part"))
            .distinct()
        )
        # Boundaries inside the overlaps, counted from the start of the later chunk.
        marked = chunks.withColumn("cuts", self._cuts("part")).select(
            "sha", "chunk", "part",
            F.filter("cuts", lambda c: c < self.overlap - UNSURE_CHARS).alias("head"),
            F.transform(F.filter("cuts", lambda c: c >= step), lambda c: c - step).alias("tail"),
        )
        order = Window.partitionBy("sha").orderBy("chunk")
        pieces = marked.select(
            "sha", "chunk", "part",
            F.lead("chunk").over(order).isNull().alias("last"),
            F.array_min(F.array_intersect("tail", F.lead("head").over(order))).alias("stop"),
            F.array_min(F.array_intersect("head", F.lag("tail").over(order))).alias("start"),
        )
        pieces = pieces.withColumn("in_step", F.col("last") | F.col("stop").isNotNull()).withColumn(
            "piece",
            F.when(F.col("last"), F.expr("substring(part, coalesce(start, 0) + 1)")).otherwise(
                F.expr(f"substring(part, coalesce(start, 0) + 1, coalesce(stop, 0) + {step} - coalesce(start, 0))")
            ),
        )
        encoded = pieces.select("sha", "chunk", "in_step", self._encode("piece").alias("ids"))
        joined = stored(
            encoded.groupBy("sha").agg(
                F.min("in_step").alias("in_step"),
                F.transform(F.array_sort(F.collect_list(F.struct("chunk", "ids"))), lambda p: p["ids"]).alias("parts"),
            ),
            "bpe-pieces",
        )
        concat = pandas_udf(lambda column: column.map(b"".join), "binary")
        # A pre-token longer than the overlap leaves a border without a common boundary.
        whole = long.join(joined.where("not in_step"), "sha", "left_semi").select("sha", "text").distinct()
        return joined.where("in_step").select("sha", concat("parts").alias("ids")).unionByName(
            whole.select("sha", self._encode_unstitched("text").alias("ids"))
        )


def token_digests(spark: SparkSession, tables: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Encodes and decodes every document; returns token counts and digests of ids and bytes."""
    folder = tokenizer_dir or os.environ["TOKENIZER_DIR"]
    bpe = ByteBpe(spark, os.path.join(folder, "byte_bpe_multi_50k.tiktoken"))
    return bpe.digests(read_table(spark, tables, "documents"))
