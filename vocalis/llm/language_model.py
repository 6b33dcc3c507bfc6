"""Language-model scores from a probabilistic suffix tree over the bytes of words.

A text is read as its lower-cased words, each followed by a space, and one end symbol. The tree
keeps a context of up to ``DEPTH`` preceding symbols when it was seen ``MIN_COUNT`` times and its
next-symbol distribution diverges from that of the context one symbol shorter; distributions are
smoothed towards the shorter context. The tree is a table of grams, a context and its next symbol,
built by joining each gram to the one a symbol shorter. It grows with the corpus and is never
gathered in one place.

Counts of grams and of words come from every training text. Both are counted per bucket of
documents, summed, and returned to the buckets that use them, so a frequent word or gram costs
one row per bucket and no task holds the vocabulary or the tree.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from itertools import islice

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from vocalis.llm.tables import id_bucket, read_table, stored, texts, with_id
from vocalis.session import ship_package

DEPTH = 5
# Contexts seen less often in the training texts are not kept.
MIN_COUNT = 2
# Least log-likelihood gain (natural log, summed over the corpus) that keeps a context.
MIN_GAIN = 10.0
BUCKET_BYTES = 16_000_000
# Rows that a task hands over at once.
ROWS_OUT = 100_000

_SPACE, _END = 32, 10


def words_of(text: str) -> list[bytes]:
    return text.encode().lower().split()


def symbols(words: list[bytes]) -> bytes:
    """The symbol sequence of a text behind ``DEPTH`` end symbols as a start mark."""
    return b"".join((bytes([_END]) * DEPTH, b" ".join((*words, b"")), bytes([_END])))


def _slices(texts: pd.Series, size: int = 1_000_000) -> Iterator[list[bytes]]:
    """Symbol sequences in lists of about ``size`` symbols, which bounds a task's memory."""
    held, total = [], 0
    for text in texts:
        held.append(symbols(words_of(text)))
        total += len(held[-1])
        if total >= size:
            yield held
            held, total = [], 0
    if held:
        yield held


def _starts(sequences: list[bytes]) -> np.ndarray:
    return np.cumsum([0] + [len(s) for s in sequences[:-1]])


def _grams(sequences: list[bytes]) -> np.ndarray:
    """Every symbol with the ``DEPTH`` symbols before it, packed into one number; -1 in start marks."""
    line = np.frombuffer(b"".join(sequences), np.uint8)
    packed = np.zeros(len(line), dtype=np.int64)
    for k in range(DEPTH + 1):
        packed[k:] |= line[: len(line) - k].astype(np.int64) << (8 * k)
    packed[(_starts(sequences)[:, None] + np.arange(DEPTH)).ravel()] = -1  # the start mark is context only
    return packed


def _summed(grams: list[np.ndarray], counts: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    """The distinct grams of several lists in ascending order, and the sums of their counts."""
    if not grams:
        return np.empty(0, dtype=np.int64), np.empty(0, dtype=np.int64)
    joined = np.concatenate(grams)
    order = np.argsort(joined, kind="stable")  # merges lists that are sorted already
    joined = joined[order]
    first = np.flatnonzero(np.diff(joined, prepend=-1))
    return joined[first], np.add.reduceat(np.concatenate(counts)[order], first)


class _GramCounts:
    """Running counts of distinct grams, added up as they come so that repeats do not pile up in memory."""

    def __init__(self):
        self.grams, self.counts, self.waiting = [], [], 0

    def add(self, texts: pd.Series) -> None:
        for sequences in _slices(texts):
            packed = np.sort(_grams(sequences))
            first = np.flatnonzero(np.diff(packed, prepend=-1))
            self.grams.append(packed[first])
            self.counts.append(np.diff(first, append=len(packed)))
            self.waiting += len(first)
            if self.waiting > len(self.grams[0]):
                self.total()

    def total(self) -> tuple[np.ndarray, np.ndarray]:
        """The distinct grams in ascending order, and how often each occurs."""
        grams, counts = _summed(self.grams, self.counts)
        self.grams, self.counts, self.waiting = [grams], [counts], 0
        return grams, counts


def gram_probabilities(grams: DataFrame, min_count: int = MIN_COUNT, min_gain: float = MIN_GAIN) -> DataFrame:
    """``gram, log_prob``: log10 probability of each gram's last symbol after the symbols before it.

    ``grams`` has every gram once with its training count ``n``, which may be zero. From the empty
    context on, each context is judged against the one a symbol shorter and hands it on when it is
    not kept. A context has at most 256 next symbols, so no group is large.
    """
    shorter = None
    for size in range(DEPTH + 1):
        ending = lambda column, length: F.col(column).bitwiseAND((1 << 8 * length) - 1)
        rows = grams.groupBy(ending("gram", size + 1).alias("seen")).agg(F.sum("n").alias("n"))
        if shorter is None:
            rows = rows.withColumn("lower", F.lit(1 / 256))
        else:
            rows = rows.withColumn("ending", ending("seen", size)).join(shorter, "ending").drop("ending")
        context = Window.partitionBy(F.shiftright("seen", 8))
        rows = rows.withColumn("total", F.sum("n").over(context)).withColumn("kinds", F.sum((F.col("n") > 0).cast("long")).over(context))
        own = F.when(F.col("total") > 0, (F.col("n") + F.col("kinds") * F.col("lower")) / (F.col("total") + F.col("kinds")))
        rows = rows.withColumn("own", F.coalesce(own, "lower"))
        gain = F.sum(F.col("n") * F.log(F.col("own") / F.col("lower"))).over(context)
        kept = F.lit(True) if size == 0 else (F.col("total") >= min_count) & (gain >= min_gain)
        rows = rows.withColumn("kept", kept)
        shorter = rows.select(F.col("seen").alias("ending"), F.when(F.col("kept"), F.col("own")).otherwise(F.col("lower")).alias("lower"))
    return shorter.select(F.col("ending").alias("gram"), F.log10("lower").cast("float").alias("log_prob"))


def _count_uses(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Training count of every word and gram that the bucket uses, zero for those of held-out texts only."""
    words: Counter = Counter()
    trained, unseen = _GramCounts(), _GramCounts()
    for batch in batches:
        bucket, held_out = batch["bucket"].iloc[0], batch["held_out"].to_numpy(bool)
        for text, held in zip(batch["text"], held_out):
            if held:
                words.update(dict.fromkeys(words_of(text), 0))
            else:
                words.update(words_of(text))
        trained.add(batch["text"][~held_out])
        unseen.add(batch["text"][held_out])
    counted = iter(words.items())
    while rows := list(islice(counted, ROWS_OUT)):
        yield pd.DataFrame({"bucket": bucket, "word": [w for w, _ in rows], "gram": -1, "n": [n for _, n in rows]})
    del words, counted
    grams, n = trained.total()
    rest = np.setdiff1d(unseen.total()[0], grams, assume_unique=True)
    for found, times in ((grams, n), (rest, np.zeros_like(rest))):
        for i in range(0, len(found), ROWS_OUT):
            yield pd.DataFrame({"bucket": bucket, "word": None, "gram": found[i:i + ROWS_OUT], "n": times[i:i + ROWS_OUT]})


def _score_sequences(texts: pd.Series, grams: np.ndarray, log_prob: np.ndarray) -> np.ndarray:
    """log10 probability of each text, given those of all its grams."""
    place, totals = pd.Index(grams), [np.empty(0)]  # its hash table is several times faster than a binary search
    for sequences in _slices(texts):
        packed = _grams(sequences)
        values = log_prob.take(place.get_indexer(packed))
        values[packed < 0] = 0
        totals.append(np.add.reduceat(values, _starts(sequences)))
    return np.concatenate(totals)


def score_texts(
    docs: DataFrame, folds: int = 5, held_out_fold: int = 1, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """Scores every row by a model of the rows outside the held-out fold.

    Columns: ``id_col, held_out, n_tokens`` (words and one end), ``n_known`` (seen in training),
    ``train_tokens, base_score`` (smoothed single-word model) and ``score`` (suffix tree), both as
    log10 of the text's probability. A null text is an empty one: only its end is scored. A
    row without an id is scored under a null id and always belongs to the first fold.
    """
    spark = docs.sparkSession
    ship_package(spark)
    rows = texts(docs, id_col, text_col)
    rows = rows.withColumn("held_out", id_bucket(F.col("id"), folds) == held_out_fold)
    size = rows.agg(F.sum(F.octet_length("text")), F.sum((~F.col("held_out")).cast("long"))).first()
    buckets, trained_texts = (size[0] or 0) // BUCKET_BYTES + 1, size[1] or 0

    # Ids pass through pandas as text: as numbers, one null would turn all of them into floats.
    dealt = rows.withColumn("id", F.col("id").cast("string")).withColumn("bucket", F.pmod(F.xxhash64("id", F.length("text")), F.lit(buckets)).cast("int"))
    used = stored(dealt.groupBy("bucket").applyInPandas(_count_uses, "bucket int, word binary, gram long, n long"), "uses")
    same_word = Window.partitionBy("word")
    counts = stored(
        used.where("word is not null").select(
            "bucket", "word", "n", F.sum("n").over(same_word).alias("c"), (F.min("bucket").over(same_word) == F.col("bucket")).alias("once")
        ),
        "word-counts",
    )
    sums = counts.agg(F.sum("n"), F.sum((F.col("once") & (F.col("c") > 0)).cast("long"))).first()
    end_count = trained_texts
    tokens, distinct = (sums[0] or 0) + end_count, (sums[1] or 0) + (end_count > 0)
    scale = float(np.log10(tokens + 0.5 * (distinct + 1)))
    in_use = used.where("word is null").select("bucket", "gram", "n")
    tree = stored(gram_probabilities(stored(in_use.groupBy("gram").agg(F.sum("n").alias("n")), "grams")), "suffix-tree")
    # What a bucket needs to know: the count of each of its words and the log probability of each of its grams.
    needed = counts.select("bucket", "word", F.lit(-1).cast("long").alias("gram"), F.col("c").cast("double").alias("value")).unionByName(
        in_use.join(tree, "gram").select("bucket", F.lit(None).cast("binary").alias("word"), "gram", F.col("log_prob").cast("double").alias("value"))
    )

    def score(group: pd.DataFrame, known: pd.DataFrame) -> pd.DataFrame:
        if group.empty:
            return pd.DataFrame(columns=["id", "held_out", "n_tokens", "n_known", "train_tokens", "base_score", "score"])
        of_gram = known["gram"] >= 0
        grams, known = known[of_gram], known[~of_gram]
        place = dict(zip(known["word"], range(len(known))))
        count = known["value"].to_numpy(np.int64)
        logs = np.log10(count + 0.5)
        end_log = np.log10(end_count + 0.5)
        out = []
        for text in group["text"]:
            words = words_of(text)
            at = np.fromiter(map(place.__getitem__, words), np.int64, len(words))
            n = len(words) + 1
            out.append((n, int((count[at] > 0).sum()) + (end_count > 0), tokens, float(logs[at].sum() + end_log - n * scale)))
        result = pd.DataFrame(out, columns=["n_tokens", "n_known", "train_tokens", "base_score"])
        result.insert(0, "id", group["id"].to_numpy())
        result.insert(1, "held_out", group["held_out"].to_numpy())
        result["score"] = _score_sequences(group["text"], grams["gram"].to_numpy(), grams["value"].to_numpy())
        return result

    schema = "id string, held_out boolean, n_tokens long, n_known long, train_tokens long, base_score double, score double"
    scored = dealt.groupBy("bucket").cogroup(needed.groupBy("bucket")).applyInPandas(score, schema)
    return with_id(scored.withColumn("id", F.col("id").cast("long")), id_col)


def document_scores(spark: SparkSession, tables: str) -> DataFrame:
    """Language-model score of every document beside a single-word baseline."""
    return score_texts(read_table(spark, tables, "documents"))
