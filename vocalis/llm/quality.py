"""Quality classifier: a sparse ensemble of rules over text statistics.

A small forest of shallow trees is fitted on the statistics of labelled documents. Every path
from a root to a node is a rule, a conjunction of threshold tests. A logistic regression with
an L1 penalty weighs the rules and drops most of them, and the surviving rules are compiled into
one Spark column expression, so scoring is a plain scan.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.ml.classification import LogisticRegression, RandomForestClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vocalis.llm.tables import id_bucket, read_table, stored, texts, with_id

# At most about this many labelled documents are used for fitting.
MAX_LABELLED = 20_000
TREES = 12
TREE_DEPTH = 3
L1_PENALTY = 0.002
# Score from which a document is accepted.
THRESHOLD = 0.7

Test = tuple[str, str, float]


def statistics(text: Column) -> dict[str, Column]:
    """The statistics the rules may test; all are defined for the empty text."""
    words = F.filter(F.split(text, r"[\x20\x09-\x0D]+"), lambda w: w != "")
    count = F.size(words)
    per_char = F.greatest(F.length(text), F.lit(1))
    per_word = F.greatest(count, F.lit(1))
    return {
        "words": count.cast("double"),
        "chars_per_word": F.length(text) / per_word,
        "distinct_share": F.size(F.array_distinct(words)) / per_word,
        "repeat_share": F.regexp_count(text, F.lit(r"(?<![^ ])([^ ]++)(?= \1(?![^ ]))")) / per_word,
        "upper_share": F.regexp_count(text, F.lit(r"\p{Lu}")) / per_char,
        "digit_share": F.regexp_count(text, F.lit(r"[0-9]")) / per_char,
        "symbol_share": F.regexp_count(text, F.lit(r"[^\p{L}\p{N}\s.,]")) / per_char,
        "line_share": F.regexp_count(text, F.lit(r"\n")) / per_word,
    }


@dataclass(frozen=True)
class RuleModel:
    """Weighted rules; a rule is a tuple of (statistic, "<=" or ">", threshold)."""

    intercept: float
    rules: tuple[tuple[float, tuple[Test, ...]], ...]

    def score(self, columns: dict[str, Column]) -> Column:
        """Probability of label 1 as a column expression over the statistics."""
        total = F.lit(self.intercept)
        for weight, tests in self.rules:
            total = total + F.when(_rule(tests, columns), F.lit(weight)).otherwise(F.lit(0.0))
        return 1.0 / (1.0 + F.exp(-total))


def _rule(tests: tuple[Test, ...], columns: dict[str, Column]) -> Column:
    held = F.lit(True)
    for name, side, threshold in tests:
        held = held & (columns[name] <= threshold if side == "<=" else columns[name] > threshold)
    return held


def _paths(node, names: list[str], tests: tuple[Test, ...] = ()) -> list[tuple[Test, ...]]:
    found = [tests] if tests else []
    if node.subtreeDepth() > 0:
        name, threshold = names[node.split().featureIndex()], float(node.split().threshold())
        found += _paths(node.leftChild(), names, (*tests, (name, "<=", threshold)))
        found += _paths(node.rightChild(), names, (*tests, (name, ">", threshold)))
    return found


def fit_rules(labelled: DataFrame, label_col: str = "label", seed: int = 7) -> RuleModel:
    """Fits the ensemble on rows that hold the statistics and a 0/1 label.

    With only one label present the model is that label's constant. Without any label nothing
    speaks against a document, so all are accepted.
    """
    names = [c for c in labelled.columns if c != label_col]
    shares = labelled.agg(F.avg(label_col), F.count(F.lit(1))).first()
    if not shares[1] or shares[0] in (0.0, 1.0):
        return RuleModel(-10.0 if shares[0] == 0.0 else 10.0, ())
    rows = VectorAssembler(inputCols=names, outputCol="features").transform(labelled)
    forest = RandomForestClassifier(
        labelCol=label_col, numTrees=TREES, maxDepth=TREE_DEPTH, featureSubsetStrategy="onethird", seed=seed
    ).fit(rows)
    # A rule on the other side of one test is its complement, so only "first seen" forms are kept.
    rules = list(dict.fromkeys(p for tree in forest.trees for p in _paths(tree._java_obj.rootNode(), names)))
    columns = {n: F.col(n) for n in names}
    fired = labelled.select(label_col, *[_rule(r, columns).cast("double").alias(f"rule{k}") for k, r in enumerate(rules)])
    fired = VectorAssembler(inputCols=fired.columns[1:], outputCol="features").transform(fired)
    lasso = LogisticRegression(labelCol=label_col, elasticNetParam=1.0, regParam=L1_PENALTY, standardization=False, maxIter=100).fit(
        fired.select(label_col, "features")
    )
    weighted = tuple((float(w), r) for w, r in zip(lasso.coefficients.toArray(), rules) if w)
    return RuleModel(float(lasso.intercept), weighted)


def fit_quality(
    docs: DataFrame, labels: DataFrame, label_col: str = "quality", id_col: str = "doc_id", text_col: str = "text",
    folds: int = 4, held_out_fold: int = 2, max_labelled: int = MAX_LABELLED,
) -> RuleModel:
    """Fits on labelled documents outside the held-out fold, at most about ``max_labelled``.

    Beyond the bound, labels are sampled by a hash of their id. Rows without a label are ignored.
    """
    usable = labels.select(labels[id_col].alias("id"), labels[label_col].cast("double").alias("label")).where(
        F.col("label").isNotNull() & F.col("id").isNotNull() & (id_bucket(F.col("id"), folds) != held_out_fold)
    )
    keep = min(1.0, max_labelled / max(1, usable.count()))
    sample = usable.where(F.pmod(F.xxhash64("id"), F.lit(1_000_000)) < int(keep * 1_000_000))
    rows = texts(docs, id_col, text_col).join(F.broadcast(sample), "id")
    return fit_rules(stored(rows.select("label", *[c.alias(n) for n, c in statistics(F.col("text")).items()]), "quality-sample"))


def score_quality(
    docs: DataFrame, model: RuleModel, threshold: float = THRESHOLD, folds: int = 4, held_out_fold: int = 2,
    id_col: str = "doc_id", text_col: str = "text",
) -> DataFrame:
    """``id_col, held_out, score`` (0 to 1) and ``predicted`` (1 from ``threshold`` on) per row.

    Null and empty texts are scored by the same rules, as texts without words.
    """
    stats = statistics(F.col("text"))
    rows = texts(docs, id_col, text_col).select("id", *[c.alias(n) for n, c in stats.items()])
    scored = rows.select("id", model.score({n: F.col(n) for n in stats}).alias("score"))
    return with_id(
        scored.select(
            "id", (id_bucket(F.col("id"), folds) == held_out_fold).alias("held_out"), "score",
            (F.col("score") >= threshold).cast("int").alias("predicted"),
        ),
        id_col,
    )


def accepts(text: Column, model: RuleModel, threshold: float = THRESHOLD) -> Column:
    """Whether the model accepts a text, as a condition that works out each statistic once."""
    stats = F.struct(*[c.alias(n) for n, c in statistics(F.coalesce(text, F.lit(""))).items()])
    score = lambda row: model.score({n: row[n] for n in statistics(text)})
    return F.exists(F.array(stats), lambda row: score(row) >= threshold)


def document_quality(spark, tables: str) -> DataFrame:
    """Quality score of every document, learned from the labelled ones."""
    docs = read_table(spark, tables, "documents")
    return score_quality(docs, fit_quality(docs, read_table(spark, tables, "labels")))
