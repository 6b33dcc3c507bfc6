"""Packing documents into training sequences of a fixed length: cutting stock by column generation.

A document of more tokens than a sequence gives whole sequences and a rest. How many rests have
each length is a histogram of bounded size, and everything is planned on it. A pattern is a set of
lengths that fills a sequence exactly. A linear program chooses how often to use each pattern so
that as many sequences as possible are full without cutting a document; a knapsack over the
lengths, priced by the program's duals, finds the patterns that improve it. Rounded to whole
numbers, the patterns offer numbered places to each length. Documents are numbered within their
length and take the place of their number. Those left over are laid end to end and cut where a
sequence is full, and the last tokens fill sequences of powers of two, which need no padding.
"""

from __future__ import annotations

import os
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import pandas_udf

from vocalis.llm.byte_bpe import ByteBpe
from vocalis.llm.tables import read_table, stored, texts, with_id

SEQUENCE_TOKENS = 2048
END_ID = 1
# The program stops when no other plan can fill more sequences by more than this share.
GAP = 0.02
PROGRAM_LENGTHS = 256


def _price(prices: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Cheapest exact filling of every capacity, and the last length it takes; ``prices[k]`` is that of length ``k``."""
    size = len(prices) - 1
    cost, last = np.full(size + 1, np.inf), np.zeros(size + 1, dtype=np.int64)
    cost[0] = 0.0
    for capacity in range(1, size + 1):
        options = cost[capacity - 1 :: -1] + prices[1 : capacity + 1]
        last[capacity] = k = options.argmin()
        cost[capacity] = options[k]
    return cost, last + 1


def _pattern(last: np.ndarray, capacity: int, taken: list[int]) -> tuple[tuple[int, int], ...]:
    while capacity:
        taken.append(int(last[capacity]))
        capacity -= taken[-1]
    return tuple(sorted((k, taken.count(k)) for k in set(taken)))


def fill_patterns(counts: np.ndarray) -> list[tuple[tuple[tuple[int, int], ...], int]]:
    """Patterns ``((length, pieces), ...)`` with how often to use each, given the documents per length.

    ``counts[k]`` documents have length ``k``; a pattern fills ``len(counts)`` tokens. More than
    ``PROGRAM_LENGTHS`` different lengths are shared out over several programs. Each gets the lengths of two
    opposite remainders, which can fill a sequence among themselves. Further programs take the lengths of which
    most documents are left, while these are more than the share ``GAP`` and a program still fills as much.
    """
    size, lengths = len(counts), np.arange(len(counts))
    rest, spread, found = counts.copy(), 1, []

    def fill(chosen: np.ndarray) -> int:
        patterns = _solve(np.where(chosen, rest, 0))
        for pattern, uses in patterns:
            for length, pieces in pattern:
                rest[length] -= uses * pieces
        found.extend(patterns)
        return size * sum(uses for _, uses in patterns)

    while np.count_nonzero(counts) > PROGRAM_LENGTHS * max(1, spread // 2):
        spread *= 2
    for r in range(spread // 2 + 1):
        fill(np.isin(lengths % spread, (r, -r % spread)))
    small = GAP * (counts @ lengths)
    while rest @ lengths > small and fill(np.isin(lengths, np.argsort(-rest, kind="stable")[:PROGRAM_LENGTHS])) > small:
        pass
    return found


def _solve(counts: np.ndarray) -> list[tuple[tuple[tuple[int, int], ...], int]]:
    """The patterns of one linear program.

    The simplex method starts with no pattern, and the dual of a length is what one more such document is worth.
    """
    size = len(counts)
    lengths = np.flatnonzero(counts)
    row = np.full(size + 1, -1)
    row[lengths] = np.arange(len(lengths))
    # Uneven shares of a document keep the method from stepping in place.
    inverse, left = np.eye(len(lengths)), counts[lengths] + np.random.default_rng(0).uniform(0, 1e-3, len(lengths))
    documents = left.copy()
    basis: list = list(range(len(lengths)))
    duals = np.zeros(len(lengths))

    def enter(pattern: tuple | int, rows: np.ndarray, pieces: np.ndarray, gain: float) -> None:
        """One simplex step: the pattern, or unplaced documents of one length, replaces what runs out first."""
        nonlocal duals
        change = inverse[:, rows] @ pieces
        useful = np.flatnonzero(change > 1e-9)
        ratios = left[useful] / change[useful]
        out, step = useful[ratios.argmin()], ratios.min()
        left[:] -= step * change
        left[out], basis[out] = step, pattern
        pivot = inverse[out] / change[out]
        touched, across = np.flatnonzero(np.abs(change) > 1e-12), np.flatnonzero(pivot)
        inverse[np.ix_(touched, across)] -= np.outer(change[touched], pivot[across])
        inverse[out] = pivot
        duals = duals + gain * pivot

    while len(lengths):
        while duals.min() < -1e-6:
            k = int(duals.argmin())
            enter(k, np.array([k]), np.ones(1), -duals[k])
        prices = np.full(size + 1, np.inf)
        # A small surcharge prefers lengths of which many documents are unplaced, so that few run out early.
        unplaced = np.zeros(len(lengths))
        for x, p in zip(left, basis):
            if isinstance(p, int):
                unplaced[p] = x
        prices[lengths] = duals + 1e-3 / (1 + unplaced)
        cost, last = _price(prices)
        worth = 1.0 - (prices[lengths] + cost[size - lengths])
        # The duals over the cheapest pattern's price bound what any plan can fill; so do all tokens together.
        if worth.max() <= GAP or (documents - unplaced) @ lengths >= (1 - GAP) * (documents @ lengths):
            break
        for k in np.argsort(-worth, kind="stable").tolist():
            if worth[k] <= GAP:
                break
            pattern = _pattern(last, size - int(lengths[k]), [int(lengths[k])])
            rows, pieces = row[[length for length, _ in pattern]], np.array([n for _, n in pattern], dtype=float)
            gain = 1.0 - duals[rows] @ pieces
            if gain > worth[k] / 2:  # or an earlier pattern of this pass has changed the duals
                enter(pattern, rows, pieces, gain)
    return _rounded(counts, [(p, x) for p, x in zip(basis, left.tolist()) if isinstance(p, tuple)])


def _rounded(counts: np.ndarray, patterns: list) -> list:
    """Whole uses of the patterns, rounded down, then up while documents are left."""
    rest, uses = counts.copy(), [0] * len(patterns)
    by_fraction = sorted(range(len(patterns)), key=lambda k: -(patterns[k][1] % 1))
    for most in (lambda x: int(x + 1e-6), lambda x: 1):
        for k in by_fraction:
            pattern, x = patterns[k]
            uses[k] += (n := min(most(x), *(int(rest[length]) // pieces for length, pieces in pattern)))
            for length, pieces in pattern:
                rest[length] -= n * pieces
    return [(pattern, n) for (pattern, _), n in zip(patterns, uses) if n]


class Plan:
    """Where the document of a given length and number goes; whole sequences count as documents of full length."""

    def __init__(self, counts: np.ndarray):
        self.size = size = len(counts) - 1
        self.places: dict[int, list[list[int]]] = {size: [[0], [0], [1], [0]]}
        sequences, taken = int(counts[size]), np.zeros(size, dtype=np.int64)
        for pattern, uses in fill_patterns(counts[:size]):
            offset = 0
            for length, pieces in pattern:
                place = self.places.setdefault(length, [[], [], [], []])
                for column, value in zip(place, (int(taken[length]), sequences, pieces, offset)):
                    column.append(value)
                taken[length] += uses * pieces
                offset += length * pieces
            sequences += uses
        self.taken = taken.tolist()
        tokens = (counts[:size] - taken) * np.arange(size)
        self.starts = (np.cumsum(tokens) - tokens).tolist()
        whole, tail = divmod(int(tokens.sum()), size)
        # The cut sequences: all of full length, then one for each power of two in what is left.
        self.first_cut, self.whole = sequences, whole
        powers = [1 << b for b in range(tail.bit_length() - 1, -1, -1) if tail >> b & 1]
        self.tail = [whole * size + sum(powers[:k]) for k in range(len(powers) + 1)]

    def place(self, length: int, number: int) -> list[tuple[int, int, int, int]]:
        """Pieces ``(start, length, sequence, offset)`` of a document."""
        if length == self.size or number < self.taken[length]:
            firsts, sequences, pieces, offsets = self.places[length]
            k = int(np.searchsorted(firsts, number, side="right")) - 1
            use, nth = divmod(number - firsts[k], pieces[k])
            return [(0, length, sequences[k] + use, offsets[k] + nth * length)]
        found, start = [], self.starts[length] + (number - self.taken[length]) * length
        at, end = start, start + length
        while at < end:
            if at < self.whole * self.size:
                k = at // self.size
                low, high = k * self.size, (k + 1) * self.size
            else:
                nth = int(np.searchsorted(self.tail, at, side="right")) - 1
                k, low, high = self.whole + nth, self.tail[nth], self.tail[nth + 1]
            stop = min(end, high)
            found.append((at - start, stop - at, self.first_cut + k, at - low))
            at = stop
        return found


def _numbered(encoded: DataFrame, size: int, end_id: int) -> DataFrame:
    """``id, ids, tokens, task, whole_nth, rest_nth``: ids with the end id, and numbers within the writing task."""
    end = np.array([end_id], dtype="<u4").tobytes()

    def number(stream: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        task, whole, rests = TaskContext.get().partitionId(), 0, [0] * size
        for batch in stream:
            ids = [i + end for i in batch["ids"].to_pylist()]
            tokens, whole_nth, rest_nth = [len(i) // 4 for i in ids], [], []
            for n in tokens:
                whole_nth.append(whole)
                rest_nth.append(rests[n % size])
                whole += n // size
                rests[n % size] += 1
            yield pa.record_batch({
                "id": batch["id"], "ids": pa.array(ids, pa.binary()), "tokens": pa.array(tokens, pa.int64()),
                "task": pa.array([task] * len(ids), pa.int64()), "whole_nth": pa.array(whole_nth, pa.int64()),
                "rest_nth": pa.array(rest_nth, pa.int64()),
            })

    id_type = encoded.schema["id"].dataType.simpleString()
    return encoded.mapInArrow(number, f"id {id_type}, ids binary, tokens long, task long, whole_nth long, rest_nth long")


def pack_documents(
    docs: DataFrame, bpe: ByteBpe, id_col: str = "doc_id", text_col: str = "text", size: int = SEQUENCE_TOKENS, end_id: int = END_ID
) -> DataFrame:
    """One row per piece of a document: ``id_col, start, length, ids, doc_tokens, sequence_id, offset``.

    ``start`` counts the document's tokens before the piece, ``offset`` the sequence's, and ``ids``
    holds the piece's ids as little-endian 32-bit numbers. Every document ends with ``end_id``, so a
    null or empty text is that one token. Repeated rows are packed each. Every sequence holds
    ``size`` tokens, except a few last ones that hold a power of two. ``size`` is a power of two.
    """
    rows = stored(_numbered(bpe.encode(texts(docs, id_col, text_col), "id", "text"), size, end_id), "token-ids")
    rest, whole = (F.col("tokens") % size).cast("int"), F.floor(F.col("tokens") / size)
    parts = stored(
        rows.groupBy("task", rest.alias("length")).agg(F.count(F.lit(1)).alias("n"), F.sum(whole).alias("whole")), "length-counts"
    )
    parts = parts.where("length > 0").select("task", "length", "n").unionByName(
        parts.groupBy("task").agg(F.sum("whole").alias("n")).select("task", F.lit(size).alias("length"), "n")
    )
    counts = np.zeros(size + 1, dtype=np.int64)
    for r in parts.groupBy("length").agg(F.sum("n").alias("n")).collect():
        counts[r["length"]] = r["n"]
    plan = docs.sparkSession.sparkContext.broadcast(Plan(counts))
    before = Window.partitionBy("length").orderBy("task").rowsBetween(Window.unboundedPreceding, -1)
    # One row per writing task: how many documents of each length the tasks before it hold.
    firsts = (
        parts.select("task", "length", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("first"))
        .groupBy("task").agg(F.map_from_entries(F.collect_list(F.struct("length", "first"))).alias("firsts"))
    )

    @pandas_udf("array<struct<start: long, length: long, sequence_id: long, offset: long>>")
    def pieces(tokens: pd.Series, whole_number: pd.Series, rest_number: pd.Series) -> pd.Series:
        place, found = plan.value.place, []
        for n, whole_nth, rest_nth in zip(tokens.tolist(), whole_number.tolist(), rest_number.tolist()):
            full = n // size
            placed = [(k * size, *place(size, whole_nth + k)[0][1:]) for k in range(full)]
            if n % size:
                placed += [(full * size + start, *where) for start, *where in place(n % size, rest_nth)]
            found.append([dict(zip(("start", "length", "sequence_id", "offset"), p)) for p in placed])
        return pd.Series(found, dtype=object)

    numbered = rows.join(firsts, "task").select(
        "id", "ids", "tokens", (F.col("whole_nth") + F.element_at("firsts", F.lit(size))).alias("whole_number"),
        (F.col("rest_nth") + F.coalesce(F.try_element_at("firsts", rest), F.lit(0))).alias("rest_number"),
    )
    placed = numbered.select("id", "ids", "tokens", F.inline(pieces("tokens", "whole_number", "rest_number")))
    return with_id(
        placed.select(
            "id", "start", "length", F.expr("substring(ids, cast(4 * start + 1 as int), cast(4 * length as int))").alias("ids"),
            F.col("tokens").alias("doc_tokens"), "sequence_id", "offset",
        ),
        id_col,
    )


def sequences(pieces: DataFrame) -> DataFrame:
    """``sequence_id, ids``: the packed sequences themselves, each joined from its pieces in order."""
    ordered = F.array_sort(F.collect_list(F.struct("offset", "ids")))
    joined = pieces.groupBy("sequence_id").agg(F.transform(ordered, lambda p: F.hex(p["ids"])).alias("parts"))
    return joined.select("sequence_id", F.unhex(F.array_join("parts", "")).alias("ids"))


def packed_documents(spark: SparkSession, tables: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Where every piece of every document lies in sequences of 2048 tokens, with a checksum of its ids."""
    folder = tokenizer_dir or os.environ["TOKENIZER_DIR"]
    pieces = pack_documents(read_table(spark, tables, "documents"), ByteBpe(spark, os.path.join(folder, "byte_bpe_50k.tiktoken")))
    return pieces.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset")
