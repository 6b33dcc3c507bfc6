"""Toxicity severity by cumulative-link ordinal regression on sparse word features.

The model is ``P(grade > k) = sigmoid(w . x - threshold_k)`` with one weight vector for all
thresholds. It is fitted as one logistic regression over the training rows repeated once per
threshold, with an indicator of the threshold beside the word features. A document's expected
severity is the sum of its threshold probabilities.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import CountVectorizerModel, VectorAssembler
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import pandas_udf

from vocalis.llm.decontamination import plain_words
from vocalis.llm.tables import read_table, stored, texts, with_id
from vocalis.session import ship_package

# At most about this many labelled documents are used for fitting.
MAX_LABELLED = 20_000
# The features that tell toxic from clean documents best (by chi-squared) are weighed, the others left out.
VOCABULARY = 4_000
MARKED_WORDS = 1000
MIN_DOCUMENTS = 10
L1_PENALTY = 0.0001


def features(text: str) -> set[bytes]:
    """The text's distinct words and their beginnings, which inflected forms share."""
    words = set(plain_words(text))
    return words | {w[:4] + b"*" for w in words if len(w) > 4} | {w[:5] + b"*" for w in words if len(w) > 5}


@dataclass(frozen=True)
class SeverityModel:
    """Word weights and rising thresholds; grades run from 0 to ``len(thresholds)``."""

    weights: dict[bytes, float]
    thresholds: tuple[float, ...]

    def exceeds(self, text: str) -> list[float]:
        """Probability that the grade exceeds 0, 1, ..."""
        total = sum(map(self.weights.get, self.weights.keys() & features(text)))
        return [1 / (1 + math.exp(min(50.0, t - total))) for t in self.thresholds]


def _words() -> Column:
    # Beginnings may cut a character, so every byte is carried as one letter.
    @pandas_udf("array<string>")
    def found(column: pd.Series) -> pd.Series:
        return pd.Series([[w.decode("latin-1") for w in features(t)] for t in column], dtype=object)

    return found("text")


def fit_severity(graded: DataFrame, vocabulary: list[str]) -> SeverityModel:
    """Fits on rows of ``words`` (distinct features) and ``grade`` (0, 1, ...), weighing the features of ``vocabulary``.

    With a single grade, or no feature, every document gets the lowest grade that was seen.
    """
    top = graded.agg(F.max("grade"), F.min("grade")).first()
    if top[0] is None or top[0] == top[1] or not vocabulary:
        return SeverityModel({}, (-50.0 if top[1] else 50.0,) * max(1, top[0] or 0))
    levels = int(top[0])
    counted = CountVectorizerModel.from_vocabulary(vocabulary, inputCol="words", outputCol="text").setBinary(True)
    vectors = stored(counted.transform(graded).select("text", "grade"), "toxic-vectors")
    repeated = vectors.select("text", "grade", F.explode(F.sequence(F.lit(0), F.lit(levels - 1))).alias("k"))
    marks = [(F.col("k") == k).cast("double").alias(f"above{k}") for k in range(1, levels)]
    rows = repeated.select((F.col("grade") > F.col("k")).cast("double").alias("label"), "text", *marks)
    rows = VectorAssembler(inputCols=["text", *rows.columns[2:]], outputCol="features").transform(rows).select("label", "features")
    fitted = LogisticRegression(elasticNetParam=1.0, regParam=L1_PENALTY, standardization=False, maxIter=60).fit(rows)
    coefficients = fitted.coefficients.toArray()
    size = len(vocabulary)
    weights = {w.encode("latin-1"): float(c) for w, c in zip(vocabulary, coefficients[:size]) if c}
    cuts = -fitted.intercept - np.concatenate(([0.0], coefficients[size:]))
    return SeverityModel(weights, tuple(np.maximum.accumulate(cuts).tolist()))


def telling_words(sample: DataFrame, size: int = VOCABULARY, max_marked: int = MARKED_WORDS) -> tuple[list[str], list[str]]:
    """The vocabulary of labelled rows (``words, toxic``), and the marked words.

    The vocabulary is the ``size`` features with the largest chi-squared statistic of use against
    label. Marked words are those that toxic documents use at least ten times as often as clean ones, at most
    ``max_marked`` of them, the most telling first; they only grade the labelled rows.
    """
    rows = sample.agg(F.count(F.lit(1)), F.sum("toxic")).first()
    total, toxic = rows[0], rows[1] or 0
    clean = total - toxic
    use = sample.select("toxic", F.explode("words").alias("word")).groupBy("word").agg(
        F.sum("toxic").cast("double").alias("bad"), F.count(F.lit(1)).cast("double").alias("all")
    )
    chi = total * F.pow(F.col("bad") * total - F.col("all") * toxic, 2) / (
        F.lit(float(max(1, toxic)) * max(1, clean)) * F.col("all") * F.greatest(total - F.col("all"), F.lit(1.0))
    )
    often = (F.col("bad") >= MIN_DOCUMENTS) & (
        F.col("bad") / max(1, toxic) >= 10 * (F.col("all") - F.col("bad") + 1) / max(1, clean)
    )
    best = use.where(F.col("all") >= MIN_DOCUMENTS).select("word", often.alias("marked"), chi.alias("chi"))
    kept = best.orderBy(F.desc("chi"), "word").limit(size).collect()
    return [r["word"] for r in kept], [r["word"] for r in kept if r["marked"]][:max_marked]


def grade_labelled(sample: DataFrame, marked: list[str]) -> DataFrame:
    """Grades labelled rows (``words, toxic``): 0 clean, 1 toxic, 2 toxic with many marked words.

    Labels only tell toxic from clean; the toxic half with more marked words is grade 2.
    """
    known = F.array(*map(F.lit, marked)).cast("array<string>")
    rows = sample.withColumn("marks", F.when(F.col("toxic") == 1, F.size(F.array_intersect("words", known))))
    middle = rows.where("toxic = 1").agg(F.percentile_approx("marks", 0.5)).first()[0] or 0
    return rows.select("words", F.when(F.col("toxic") == 0, 0).when(F.col("marks") <= middle, 1).otherwise(2).alias("grade"))


def fit_toxicity(
    docs: DataFrame, labels: DataFrame, max_labelled: int = MAX_LABELLED, id_col: str = "doc_id", text_col: str = "text"
) -> SeverityModel:
    """Fits on labelled documents; beyond ``max_labelled`` they are sampled by a hash of their id."""
    ship_package(docs.sparkSession)
    usable = labels.select(labels[id_col].alias("id"), labels["toxic"].cast("int").alias("toxic")).where("id is not null and toxic is not null")
    keep = min(1.0, max_labelled / max(1, usable.count()))
    sample = usable.where(F.pmod(F.xxhash64("id"), F.lit(1_000_000)) < int(keep * 1_000_000))
    rows = texts(docs, id_col, text_col).join(F.broadcast(sample), "id")
    labelled = stored(rows.select("toxic", _words().alias("words")), "toxic-words")
    vocabulary, marked = telling_words(labelled)
    return fit_severity(grade_labelled(labelled, marked), vocabulary)


def score_toxicity(
    docs: DataFrame, model: SeverityModel, threshold: float = 0.3, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """``id_col, severity, probability, toxic`` per row.

    ``severity`` is the expected grade, ``probability`` that of any grade above 0, and ``toxic``
    whether it reaches ``threshold``. Null and empty texts are scored as texts without words.
    """
    ship_package(docs.sparkSession)

    @pandas_udf("array<double>")
    def exceeds(column: pd.Series) -> pd.Series:
        return pd.Series([model.exceeds(t) for t in column], dtype=object)

    rows = texts(docs, id_col, text_col).select("id", exceeds("text").alias("p"))
    severity = F.aggregate("p", F.lit(0.0), lambda total, p: total + p)
    return with_id(
        rows.select("id", severity.alias("severity"), F.col("p")[0].alias("probability"), (F.col("p")[0] >= threshold).alias("toxic")), id_col
    )


def document_toxicity(spark: SparkSession, tables: str) -> DataFrame:
    """Expected toxicity severity of every document, learned from the labelled ones."""
    docs = read_table(spark, tables, "documents")
    return score_toxicity(docs, fit_toxicity(docs, read_table(spark, tables, "labels")))
