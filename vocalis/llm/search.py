"""Ranked lexical search: the best documents for each query text, by dual-tree search.

Documents are searched where they are read, in batches. Queries form a tree of groups, a batch's
documents a tree of nodes and leaves, and every node holds the coordinate maxima below it: the
largest weight or term score of each term. Their inner product bounds the score of every pair
below two nodes. Pairs whose bound is under the weakest k-th best score so far of the queries
concerned are dropped together, which never loses a result; what is left is scored exactly. Each
task hands on its best k documents per query, and one ranking merges them.

Term weights need the number of documents that hold each query term, which a first scan counts.
Queries are taken in blocks of bounded size, so more queries mean more scans, not larger tasks.

Scores are whole numbers, summed in doubles, and exact up to 2**53: for queries of up to 200,000
distinct terms.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from itertools import chain, repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from vocalis.llm.tables import read_table, texts
from vocalis.session import ship_package

BEST = 10
BLOCK_QUERIES = 512
BLOCK_CHARS = 100_000
GROUP_QUERIES = 16
BATCH_DOCS = 4096
BATCH_CHARS = 16_000_000
NODE_LEAVES, LEAF_DOCS = 16, 16

# Terms are runs of letters and digits, and of anything beyond ASCII; A-Z are lower-cased.
_TERMS = bytes(c + 32 if 65 <= c <= 90 else c if c >= 128 or 97 <= c <= 122 or 48 <= c <= 57 else 32 for c in range(256))


def terms(text: str) -> list[bytes]:
    return text.encode().translate(_TERMS).split()


class Queries:
    """One block of query texts as a matrix of term weights, with its groups."""

    def __init__(self, query_texts: list[str]):
        self.number: dict[bytes, int] = {}
        self.terms = [
            sorted({self.number.setdefault(t, len(self.number)) for t in terms(text)}) for text in query_texts
        ]

    def weigh(self, documents: int, all_terms: int, holding: np.ndarray) -> None:
        """Sets the weights from the number of documents, all their terms, and documents per query term."""
        self.documents, self.all_terms = documents, all_terms
        weight = np.array([math.floor(1000 * math.log((2 * documents + 2) / (2 * h + 1))) for h in holding.tolist()], dtype=float)
        # Queries that share their heaviest term lie side by side, which keeps a group's maxima low.
        heaviest = [max(t, key=weight.__getitem__, default=-1) for t in self.terms]
        self.order = np.argsort(heaviest, kind="stable")
        self.weights = np.zeros((len(self.terms), len(self.number)))
        for row, k in enumerate(self.order.tolist()):
            self.weights[row, self.terms[k]] = weight[self.terms[k]]
        self.groups = _maxima(self.weights, GROUP_QUERIES)

    def postings(self, batch: list[str]) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """Lengths in terms, then document, term number and occurrences of each query term held."""
        words = [terms(t) for t in batch]
        lengths = np.fromiter(map(len, words), np.int64, len(words))
        numbers = np.fromiter(map(self.number.get, chain.from_iterable(words), repeat(-1)), np.int64, lengths.sum())
        width = max(1, len(self.number))
        held = (np.repeat(np.arange(len(words)), lengths) * width + numbers)[numbers >= 0]
        places, times = np.unique(held, return_counts=True)
        return lengths, places // width, places % width, times

    def term_scores(self, lengths: np.ndarray, doc: np.ndarray, times: np.ndarray) -> np.ndarray:
        norm = 10 + (90 * lengths[doc] * self.documents) // self.all_terms
        return (1_000_000_000 * times) // (1000 * times + 8 * norm)


def _maxima(rows: np.ndarray, size: int) -> np.ndarray:
    """The largest value of each column in every ``size`` rows that follow each other."""
    return np.maximum.reduceat(rows, np.arange(0, len(rows), size), axis=0) if len(rows) else rows


class Best:
    """The best ``k`` documents of each query that one task has seen."""

    def __init__(self, queries: int, k: int):
        self.k = k
        self.query, self.score, self.doc = (np.empty(0, dtype=np.int64) for _ in range(3))
        self.no_id = np.empty(0, dtype=bool)
        self.weakest = np.ones(queries)  # a score of zero is no result

    def add(self, query: np.ndarray, score: np.ndarray, doc: np.ndarray, no_id: np.ndarray) -> None:
        query, score = np.concatenate((self.query, query)), np.concatenate((self.score, score))
        doc, no_id = np.concatenate((self.doc, doc)), np.concatenate((self.no_id, no_id))
        order = np.lexsort((doc, no_id, -score, query))
        query = query[order]
        place = np.arange(len(query)) - np.searchsorted(query, query)
        order = order[place < self.k]
        self.query, self.score, self.doc, self.no_id = query[place < self.k], score[order], doc[order], no_id[order]
        full = place[place < self.k] == self.k - 1
        self.weakest[self.query[full]] = self.score[full]


def search_batch(queries: Queries, batch: list[str], ids: np.ndarray, no_id: np.ndarray, best: Best) -> int:
    """Adds a batch's results to ``best``; returns how many (query, document) pairs were scored exactly."""
    lengths, doc, term, times = queries.postings(batch)
    if not len(doc):
        return 0
    scores = queries.term_scores(lengths, doc, times)
    # Documents whose heaviest query term is the same share a leaf.
    top_weight = queries.weights.max(axis=0)
    by_weight = np.lexsort((-(top_weight[term] * scores), doc))
    held, first = np.unique(doc[by_weight], return_index=True)
    order = held[np.argsort(term[by_weight][first], kind="stable")]
    row = np.full(len(batch), -1)
    row[order] = np.arange(len(order))
    by_row = np.argsort(row[doc], kind="stable")
    doc, term, scores = row[doc][by_row], term[by_row], scores[by_row].astype(float)

    leaf = doc // LEAF_DOCS
    leaves = np.zeros((leaf[-1] + 1, len(queries.number)))
    np.maximum.at(leaves, (leaf, term), scores)
    weakest_of_group = np.minimum.reduceat(best.weakest, np.arange(0, len(best.weakest), GROUP_QUERIES))
    open_nodes = queries.groups @ _maxima(leaves, NODE_LEAVES).T >= weakest_of_group[:, None]
    bounds = np.full((len(queries.weights), len(leaves)), -1.0)
    for node in np.flatnonzero(open_nodes.any(axis=0)).tolist():
        rows = np.flatnonzero(np.repeat(open_nodes[:, node], GROUP_QUERIES)[: len(bounds)])
        part = slice(node * NODE_LEAVES, (node + 1) * NODE_LEAVES)
        bounds[rows, part] = queries.weights[rows] @ leaves[part].T

    scored = 0
    starts = np.searchsorted(leaf, np.arange(len(leaves) + 1))
    for k in np.argsort(-bounds.max(axis=0), kind="stable").tolist():  # good leaves first, so that weakest scores rise early
        rows = np.flatnonzero(bounds[:, k] >= best.weakest)
        if not len(rows):
            continue
        inside = slice(starts[k], starts[k + 1])
        exact = np.zeros((LEAF_DOCS, len(queries.number)))
        exact[doc[inside] % LEAF_DOCS, term[inside]] = scores[inside]
        totals = queries.weights[rows] @ exact.T
        scored += totals.size
        q, d = np.nonzero(totals >= best.weakest[rows, None])
        if len(q):
            found = order[k * LEAF_DOCS + d]
            best.add(rows[q], totals[q, d].astype(np.int64), ids[found], no_id[found])
    return scored


def _batches(stream: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The stream in slices of bounded rows and characters."""
    for batch in stream:
        chars = np.cumsum(batch["chars"].to_numpy())
        start = 0
        while start < batch.num_rows:
            limit = BATCH_CHARS + (chars[start - 1] if start else 0)
            stop = min(start + BATCH_DOCS, max(start + 1, int(np.searchsorted(chars, limit, side="right"))))
            yield batch.slice(start, stop - start)
            start = stop


def _search_block(docs: DataFrame, items: list, k: int) -> DataFrame:
    spark = docs.sparkSession
    queries = Queries([r["text"] for r in items])
    block = spark.sparkContext.broadcast(queries)

    def count(stream: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        holding = np.zeros(len(block.value.number) + 2, dtype=np.int64)
        for batch in _batches(stream):
            lengths, _, term, _ = block.value.postings(batch["text"].to_pylist())
            holding[:-2] += np.bincount(term, minlength=len(holding) - 2)
            holding[-2:] += [np.count_nonzero(lengths), lengths.sum()]
        yield pa.record_batch({"term": np.arange(len(holding)), "n": holding})

    sums = np.zeros(len(queries.number) + 2, dtype=np.int64)
    for r in docs.mapInArrow(count, "term long, n long").groupBy("term").agg(F.sum("n").alias("n")).collect():
        sums[r["term"]] = r["n"]
    queries.weigh(int(sums[-2]), max(1, int(sums[-1])), sums[:-2])
    weighed = spark.sparkContext.broadcast(queries)

    def search(stream: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        queries = weighed.value
        best = Best(len(queries.terms), k)
        for batch in _batches(stream):
            ids = batch["id"].fill_null(0).to_numpy()
            search_batch(queries, batch["text"].to_pylist(), ids, batch["id"].is_null().to_numpy(zero_copy_only=False), best)
        yield pa.record_batch(
            {"query": queries.order[best.query], "id": pa.array(best.doc, pa.int64(), mask=best.no_id), "score": best.score}
        )

    names = spark.createDataFrame([(n, r["item_id"]) for n, r in enumerate(items)], "query long, item_id long")
    ranking = Window.partitionBy("query").orderBy(F.desc("score"), F.asc_nulls_last("id"))
    ranked = docs.mapInArrow(search, "query long, id long, score long").withColumn("rank", F.row_number().over(ranking)).where(F.col("rank") <= k)
    return ranked.join(F.broadcast(names), "query").select("item_id", "rank", F.col("id").alias("doc_id"), "score")


def best_documents(docs: DataFrame, items: DataFrame, k: int = BEST, block_queries: int = BLOCK_QUERIES) -> DataFrame:
    """``item_id, rank, doc_id, score``: the ``k`` documents (``doc_id, text``) of highest score for each item.

    Equal scores rank by ascending id, documents without an id last. Only scores above zero count, so
    null and empty texts on either side give no rows. Repeated documents are ranked each; items
    (``item_id, text``) that repeat id and text count once, and an id with two texts is ranked for each.
    """
    ship_package(docs.sparkSession)
    rows = texts(docs, "doc_id", "text").select(F.col("id").cast("long").alias("id"), "text", F.length("text").cast("long").alias("chars"))
    wanted = items.where("text is not null").select(F.col("item_id").cast("long").alias("item_id"), "text").distinct()
    size = wanted.agg(F.count(F.lit(1)).alias("n"), F.sum(F.length("text")).alias("chars")).first()
    blocks = 1 + max(size["n"] // block_queries, (size["chars"] or 0) // BLOCK_CHARS)
    found = None
    for b in range(blocks):
        block = wanted.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(blocks)) == b).collect()
        if block or found is None:
            part = _search_block(rows, block, k)
            found = part if found is None else found.unionByName(part)
    return found


def benchmark_search(spark: SparkSession, tables: str) -> DataFrame:
    """The ten documents most like each benchmark item."""
    return best_documents(read_table(spark, tables, "documents"), read_table(spark, tables, "benchmark"))
