"""Classical classifiers on image pixel vectors: decision tree, random forest and a linear SVM.

Training is MLlib's distributed tree and linear solvers, so the example matrix
never leaves the executors; only fitted models (trees, weight vectors) reach the
driver. The linear SVM is one-vs-one: one binary ``LinearSVCModel`` per class pair,
all fitted in shared passes over the rows (:mod:`vocalis.operators.margins`), and
the vote over the pairs is a column expression (most votes wins, the lowest class
on ties). ``C = 1`` is mapped to the averaged-loss objective as a penalty of
``1 / (C n)``, with ``n`` the pair's training rows and no feature standardisation.

Models differ from single-machine libraries in their solvers (MLlib trees bin
continuous features; depth is capped at 30), so expect comparable quality, not
equal predictions.
"""

from __future__ import annotations

import json
import uuid
from itertools import combinations

from pyspark.ml.classification import (
    DecisionTreeClassificationModel,
    DecisionTreeClassifier,
    LinearSVCModel,
    LogisticRegression,
    LogisticRegressionModel,
    RandomForestClassificationModel,
    RandomForestClassifier,
)
from pyspark.ml.functions import array_to_vector
from pyspark.ml.linalg import Vectors
from pyspark.ml.wrapper import JavaParams
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.utils import AnalysisException

from vocalis.operators.margins import separate_pairs

DEFAULT_SEED = 42


def vector_examples(vectors: DataFrame, splits: DataFrame) -> DataFrame:
    """``split, clip_id, label, features`` for split rows that have a pixel vector (features as an array)."""
    return splits.select("split", "clip_id", "label").join(vectors.select("clip_id", "features"), "clip_id").select(
        "split", "clip_id", "label", "features"
    )


def as_ml_input(examples: DataFrame) -> DataFrame:
    """Adds MLlib's ``vector`` column and a double ``target`` label."""
    return examples.withColumn("vector", array_to_vector("features")).withColumn("target", F.col("label").cast("double"))


class ConstantModel:
    """Predicts one class; stands in when the training rows hold a single class or none."""

    def __init__(self, label: int | None):
        self.label = label

    def transform(self, df: DataFrame) -> DataFrame:
        return df.withColumn("prediction", F.lit(self.label).cast("double"))

    def save(self, spark: SparkSession, path: str) -> None:
        spark.createDataFrame([(json.dumps({"kind": "constant", "label": self.label}),)], "meta string").write.mode(
            "overwrite"
        ).text(f"{path}/meta")


class OneVsOneModel:
    """Binary linear SVMs per class pair; predicts by majority vote over the pairs."""

    def __init__(self, classes: list[int], pairs: dict[tuple[int, int], LinearSVCModel]):
        self.classes = classes
        self.pairs = pairs

    def transform(self, df: DataFrame) -> DataFrame:
        out = df
        votes = {c: F.lit(0) for c in self.classes}
        for (a, b), model in sorted(self.pairs.items()):
            col = f"_vote_{a}_{b}"
            scored = model.copy()
            scored.setPredictionCol(col).setRawPredictionCol(f"_raw_{a}_{b}")
            out = scored.transform(out).drop(f"_raw_{a}_{b}")
            votes[a] = votes[a] + F.when(F.col(col) == 0.0, 1).otherwise(0)
            votes[b] = votes[b] + F.when(F.col(col) == 1.0, 1).otherwise(0)
        tally = F.array(*[votes[c] for c in self.classes])
        winner = F.element_at(F.array(*[F.lit(c) for c in self.classes]), F.array_position(tally, F.array_max(tally)).cast("int"))
        drop = [f"_vote_{a}_{b}" for a, b in self.pairs]
        return out.withColumn("prediction", winner.cast("double")).drop(*drop)

    def save(self, spark: SparkSession, path: str) -> None:
        meta = {"kind": "one_vs_one", "classes": self.classes, "pairs": [list(p) for p in sorted(self.pairs)]}
        spark.createDataFrame([(json.dumps(meta),)], "meta string").write.mode("overwrite").text(f"{path}/meta")
        for (a, b), model in self.pairs.items():
            model.write().overwrite().save(f"{path}/pair_{a}_{b}")


def _train_classes(train: DataFrame) -> list[int]:
    """Sorted distinct training labels (bounded by the class count)."""
    return sorted(r.label for r in train.select("label").distinct().collect())


def fit_decision_tree(train: DataFrame, max_depth: int = 30, seed: int = DEFAULT_SEED):
    """Gini decision tree on ``vector`` / ``target``."""
    classes = _train_classes(train)
    if len(classes) < 2:
        return ConstantModel(classes[0] if classes else None)
    return DecisionTreeClassifier(
        featuresCol="vector", labelCol="target", maxDepth=max_depth, impurity="gini", seed=seed
    ).fit(train)


def fit_random_forest(train: DataFrame, trees: int = 200, max_depth: int = 30, seed: int = DEFAULT_SEED):
    """Bagged forest of Gini trees, each split drawing sqrt(features) candidates."""
    classes = _train_classes(train)
    if len(classes) < 2:
        return ConstantModel(classes[0] if classes else None)
    return RandomForestClassifier(
        featuresCol="vector", labelCol="target", numTrees=trees, maxDepth=max_depth, impurity="gini",
        featureSubsetStrategy="sqrt", seed=seed,
    ).fit(train)


def _svc_model(weights, intercept: float) -> LinearSVCModel:
    """MLlib's model of a fitted hyperplane; pyspark has no public constructor for it."""
    name = "org.apache.spark.ml.classification.LinearSVCModel"
    fitted = JavaParams._new_java_obj(name, f"LinearSVC_{uuid.uuid4().hex[:12]}", Vectors.dense(weights), intercept)
    return LinearSVCModel(fitted).setFeaturesCol("vector")


def fit_linear_svm(train: DataFrame, max_iter: int = 3000, c: float = 1.0, tol: float = 1e-3):
    """One-vs-one linear SVMs with penalty ``c``, one per class pair.

    ``tol`` is the usual stopping tolerance of single-machine SVM solvers. A
    solver iteration is one pass over the rows for all pairs together.
    """
    classes = _train_classes(train)
    if len(classes) < 2:
        return ConstantModel(classes[0] if classes else None)
    found = separate_pairs(train, list(combinations(classes, 2)), c=c, tol=tol, max_iter=max_iter)
    return OneVsOneModel(classes, {pair: _svc_model(*plane) for pair, plane in found.items()})


def fit_logistic_head(train: DataFrame, max_iter: int = 100):
    """Multinomial logistic regression: a new class head on frozen embeddings."""
    classes = _train_classes(train)
    if len(classes) < 2:
        return ConstantModel(classes[0] if classes else None)
    return LogisticRegression(featuresCol="vector", labelCol="target", maxIter=max_iter, family="multinomial").fit(train)


ESTIMATORS = {
    "decision_tree": fit_decision_tree,
    "random_forest": fit_random_forest,
    "linear_svm": fit_linear_svm,
}


# Saved MLlib model classes this module restores, by class name.
MLLIB_MODELS = {
    "DecisionTreeClassificationModel": DecisionTreeClassificationModel,
    "RandomForestClassificationModel": RandomForestClassificationModel,
    "LogisticRegressionModel": LogisticRegressionModel,
}


def save_model(model, spark: SparkSession, path: str) -> None:
    """Stores a fitted model in MLlib's own format (or the pair layout of the one-vs-one SVM)."""
    if isinstance(model, (ConstantModel, OneVsOneModel)):
        model.save(spark, path)
    else:
        model.write().overwrite().save(path)


def load_model(spark: SparkSession, path: str):
    """Restores any model saved by :func:`save_model`, in the session ``spark``.

    The one-vs-one and constant layouts carry their own ``meta`` file; MLlib
    models are recognised by the class named in their saved metadata.
    """
    try:
        meta = json.loads(spark.read.text(f"{path}/meta").first()[0])
    except AnalysisException:
        saved = json.loads(spark.read.text(f"{path}/metadata").first()[0])
        kind = saved["class"].rsplit(".", 1)[-1]
        return MLLIB_MODELS[kind].read().session(spark).load(path)
    if meta["kind"] == "constant":
        return ConstantModel(meta["label"])
    pairs = {
        (a, b): LinearSVCModel.read().session(spark).load(f"{path}/pair_{a}_{b}") for a, b in meta["pairs"]
    }
    return OneVsOneModel(meta["classes"], pairs)


def load_tree(spark: SparkSession, path: str) -> DecisionTreeClassificationModel | ConstantModel:
    """Restores a decision tree saved by :func:`save_model` in the session ``spark``."""
    return load_model(spark, path)


def predictions(model, rows: DataFrame, name: str, transform=None) -> DataFrame:
    """``model, clip_id, label, prediction`` of ``rows`` (which carry ``vector``).

    ``transform``, a function of a DataFrame, prepares the rows first (for
    instance a different feature scaling), as a caller's preprocessing step.
    """
    if transform is not None:
        rows = transform(rows)
    return model.transform(rows).select(
        F.lit(name).alias("model"), "clip_id", "label", F.col("prediction").cast("int").alias("prediction")
    )
