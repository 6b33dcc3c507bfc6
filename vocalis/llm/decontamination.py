"""Benchmark decontamination: rare n-gram seeds, then local alignment.

A first scan counts the benchmark's words in the corpus. An n-gram is a seed when its words are so
rare that they would hardly ever meet by chance; judging by single words keeps seeds even for a
passage that a large share of the corpus has copied. A second scan looks the seeds up in every
document and aligns the words around each hit with the item by Smith-Waterman, so copies with
words changed, dropped or added still score. Both scans run where the documents are read and
shuffle nothing but counts.

The benchmark is taken in blocks of bounded size, each sent to all tasks; a larger benchmark
means more scans, not a larger broadcast.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator
from itertools import repeat

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import pandas_udf

from vocalis.llm.tables import read_table, texts, with_id
from vocalis.session import ship_package

SEED_WORDS = 3
MIN_SIMILARITY = 0.5
# A seed's words follow each other by chance at no more than this share of word positions.
MAX_CHANCE = 1e-6
# Every Python worker holds one block, at about 45 bytes a character.
BLOCK_CHARS = 2_000_000
MATCH, MISMATCH, GAP = 2, -1, -1

# Lower-cases A-Z and turns every other ASCII character except digits into a space.
_PLAIN = bytes(c + 32 if 65 <= c <= 90 else c if c >= 128 or 97 <= c <= 122 or 48 <= c <= 57 else 32 for c in range(256))


def plain_words(text: str) -> list[bytes]:
    return text.encode().translate(_PLAIN).split()


def alignment(item: np.ndarray, passage: np.ndarray) -> tuple[int, int]:
    """Best Smith-Waterman score of two word sequences, and where it ends in the passage."""
    step = GAP * np.arange(len(passage) + 1)
    above = np.zeros(len(passage) + 1, dtype=np.int64)
    best = (0, 0)
    for word in item:
        row = np.maximum(above + GAP, 0)
        row[1:] = np.maximum(row[1:], above[:-1] + np.where(passage == word, MATCH, MISMATCH))
        row = np.maximum.accumulate(row - step) + step  # gaps along the passage
        k = int(row.argmax())
        best = max(best, (int(row[k]), k))
        above = row
    return best


class Seeds:
    """N-grams of one block of benchmark items, found in texts by word number."""

    def __init__(self, items: list[str], words: int):
        self.n = words
        self.number: dict[bytes, int] = {}
        number = lambda w: self.number.setdefault(w, len(self.number))
        self.items = [np.array([number(w) for w in plain_words(t)], dtype=np.int64) for t in items]
        places, self.short = defaultdict(list), defaultdict(list)
        for k, item in enumerate(self.items):
            if 0 < len(item) < words:
                self.short[tuple(item.tolist())].append(k)
            for at, gram in enumerate(self._grams(item).tolist()):
                places[gram].append((k, at))
        self.grams = np.array(sorted(places), dtype=np.int64)
        self.places = [places[g] for g in self.grams.tolist()]

    def count_words(self, texts: pd.Series) -> np.ndarray:
        """Occurrences of every benchmark word by number, behind those of all other words."""
        total = np.zeros(len(self.number) + 1, dtype=np.int64)
        for text in texts:
            total += np.bincount(self._numbers(text) + 1, minlength=len(total))
        return total

    def _numbers(self, text: str) -> np.ndarray:
        words = plain_words(text)
        return np.fromiter(map(self.number.get, words, repeat(-1)), np.int64, len(words))

    def _grams(self, numbers: np.ndarray) -> np.ndarray:
        """One number per n-gram; -1 where a word is not in the benchmark."""
        size, count = len(self.number) + 1, len(numbers) - self.n + 1
        if count <= 0:
            return np.empty(0, dtype=np.int64)
        total, known = np.zeros(count, dtype=np.int64), np.ones(count, dtype=bool)
        for k in range(self.n):
            part = numbers[k : k + count]
            # Word numbers are mixed, not packed, so that long n-grams of large blocks fit 63 bits.
            total = (total * 1_000_003 + part + size) & 0x7FFF_FFFF_FFFF_FFFF
            known &= part >= 0
        return np.where(known, total, -1)

    def find(self, text: str) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """The text's word numbers, positions of benchmark n-grams, and their indexes."""
        numbers = self._numbers(text)
        grams = self._grams(numbers)
        at = np.flatnonzero(grams >= 0)
        if not len(self.grams) or not len(at):
            return numbers, at[:0], at[:0]
        index = np.minimum(np.searchsorted(self.grams, grams[at]), len(self.grams) - 1)
        hit = self.grams[index] == grams[at]
        return numbers, at[hit], index[hit]

    def rare(self, counts: np.ndarray, max_chance: float = MAX_CHANCE) -> np.ndarray:
        """Marks the seeds, given ``count_words`` of the corpus.

        Every stretch of about two n-grams' words also keeps its least likely n-gram, however common.
        These do not overlap, so one changed word never takes all seeds of an item.
        """
        share = (counts[1:] + 1) / (counts.sum() + 1)
        chance = np.empty(len(self.grams))
        for g, ((k, at), *_) in enumerate(self.places):
            chance[g] = share[self.items[k][at : at + self.n]].prod()
        keep = chance <= max_chance
        for item in self.items:
            index = np.searchsorted(self.grams, self._grams(item))
            if len(item) < 2 * self.n:
                keep[index] = True
                continue
            ends = np.linspace(0, len(item), max(2, len(item) // (2 * self.n)) + 1).astype(int).tolist()
            for start, end in zip(ends, ends[1:]):
                inside = index[start : end - self.n + 1]
                keep[inside[chance[inside].argmin()]] = True
        return keep

    def align(self, text: str, rare: np.ndarray, min_similarity: float) -> list[dict]:
        """Best alignment of each item that a seed leads to, from ``min_similarity`` on."""
        numbers, at, index = self.find(text)
        whole = self.short.get(tuple(numbers.tolist()), ()) if len(numbers) < self.n else ()
        tried, best = set(), {k: (1.0, len(numbers)) for k in whole}
        for p, g in zip(at[rare[index]].tolist(), index[rare[index]].tolist()):
            for k, offset in self.places[g]:
                item = self.items[k]
                pad = len(item) // 2 + 1
                block = (p - offset) // pad  # hits on one diagonal band share a window
                if (k, block) in tried:
                    continue
                tried.add((k, block))
                start = max(0, (block - 1) * pad)
                score, end = alignment(item, numbers[start : (block + 2) * pad + len(item)])
                similarity = score / (MATCH * len(item))
                if similarity >= min_similarity and similarity > best.get(k, (0,))[0]:
                    best[k] = (similarity, start + end)
        return [{"item": k, "similarity": s, "end_word": e} for k, (s, e) in sorted(best.items())]


def _scan(docs: DataFrame, items: list, min_similarity: float, seed_words: int) -> DataFrame:
    spark = docs.sparkSession
    seeds = spark.sparkContext.broadcast(Seeds([r["text"] for r in items], seed_words))

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            counts = seeds.value.count_words(batch["text"])
            yield pd.DataFrame({"word": np.arange(len(counts)), "n": counts})

    counts = np.zeros(len(seeds.value.number) + 1, dtype=np.int64)
    for r in docs.select("text").mapInPandas(count, "word long, n long").groupBy("word").agg(F.sum("n").alias("n")).collect():
        counts[r["word"]] = r["n"]
    rare = seeds.value.rare(counts)

    @pandas_udf("array<struct<item: int, similarity: double, end_word: int>>")
    def aligned(column: pd.Series) -> pd.Series:
        return pd.Series([seeds.value.align(t, rare, min_similarity) for t in column], dtype=object)

    names = spark.createDataFrame([(k, r["item_id"]) for k, r in enumerate(items)], "item int, item_id long")
    found = docs.select("id", F.inline(aligned("text")))
    return found.join(F.broadcast(names), "item").select("id", "item_id", "similarity", "end_word")


def find_leaks(
    docs: DataFrame, benchmark: DataFrame, min_similarity: float = MIN_SIMILARITY, seed_words: int = SEED_WORDS,
    block_chars: int = BLOCK_CHARS, id_col: str = "doc_id", text_col: str = "text",
) -> DataFrame:
    """Documents that hold a benchmark item: ``id_col, item_id, similarity, end_word``.

    ``similarity`` is the alignment score over that of an exact copy; ``end_word`` counts the
    document's words up to the end of the passage. Null texts hold nothing. An item with fewer words
    than a seed says too little inside other text, so it is found where it is the whole document.
    """
    ship_package(docs.sparkSession)
    rows = texts(docs, id_col, text_col)
    items = benchmark.where("text is not null").select(F.col("item_id").cast("long").alias("item_id"), "text")
    chars = items.agg(F.sum(F.length("text"))).first()[0] or 0
    blocks = chars // block_chars + 1
    found = None
    for k in range(blocks):
        block = items.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(blocks)) == k).collect()
        part = _scan(rows, block, min_similarity, seed_words)
        found = part if found is None else found.unionByName(part)
    return with_id(found, id_col)


def leaked_documents(spark, tables: str) -> DataFrame:
    """Every document that holds a benchmark item, exact or edited, with its alignment."""
    return find_leaks(read_table(spark, tables, "documents"), read_table(spark, tables, "benchmark"))
