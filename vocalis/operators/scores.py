"""Evaluation reports over stored model scores.

A score row holds one run's logits for one clip. Scores are cleaned first (the
latest scoring per run and clip, malformed rows quarantined), then every report
is a small aggregate per run: accuracy, a confusion matrix over the classes that
occur, per-class precision/recall/F1, their averages and the mean cross-entropy.

All reports are built from decomposable aggregates (counts and sums), so each
map task pre-aggregates before the shuffle and a run with a third of all rows
costs no more than any other.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from vocalis.functions.columns import let, softmax

_KEPT = ["scored_at", "score_id", "label", "logits"]


def _ratio(num: F.Column, den: F.Column) -> F.Column:
    """num / den with 0/0 (or x/0) taken as 0."""
    return F.coalesce(F.try_divide(num.cast("double"), den.cast("double")), F.lit(0.0))


def kept_scores(scores: DataFrame, runs: DataFrame) -> DataFrame:
    """Latest scoring per run and clip (later ``scored_at``, ties to larger ``score_id``) with a validity reason.

    ``reason`` is null for a valid row, else ``null_label``, ``nan_logit`` or
    ``wrong_width`` (logit count differs from the run's class count).
    """
    latest = scores.groupBy("run_id", "clip_id").agg(F.max(F.struct(*_KEPT)).alias("_k"))
    kept = latest.select("run_id", "clip_id", *[F.col(f"_k.{c}").alias(c) for c in _KEPT])
    classes = runs.select("run_id", "n_classes")
    reason = (
        F.when(F.col("label").isNull(), F.lit("null_label"))
        .when(F.exists("logits", lambda x: F.isnan(x)), F.lit("nan_logit"))
        .when(F.col("n_classes").isNull() | (F.size("logits") != F.col("n_classes")), F.lit("wrong_width"))
    )
    return kept.join(classes, "run_id", "left").withColumn("reason", reason)


def latest_scores(scores: DataFrame, runs: DataFrame) -> DataFrame:
    """``run_id, clip_id, score_id, label, logits``: one valid current score per run and clip."""
    return kept_scores(scores, runs).where(F.col("reason").isNull()).select("run_id", "clip_id", "score_id", "label", "logits")


def score_quarantine(scores: DataFrame, runs: DataFrame) -> DataFrame:
    """Current scores that are malformed, with the reason; they are never replaced by older rows."""
    return kept_scores(scores, runs).where(F.col("reason").isNotNull()).select(
        "run_id", "clip_id", "score_id", "scored_at", "reason"
    )


def top1(logits: F.Column) -> F.Column:
    """0-based position of the largest logit; the first maximum wins."""
    return (F.array_position(logits, F.array_max(logits)) - 1).cast("int")


def predict_class(latest: DataFrame) -> DataFrame:
    """``run_id, clip_id, label, prediction, correct`` for each current score."""
    pred = top1(F.col("logits"))
    return latest.select("run_id", "clip_id", "label", pred.alias("prediction"), (pred == F.col("label")).alias("correct"))


def accuracy(preds: DataFrame, runs: DataFrame, by=("run_id",)) -> DataFrame:
    """Rows, correct rows and their share per run, with the run's model."""
    agg = preds.groupBy(*by).agg(
        F.count(F.lit(1)).alias("rows"), F.sum(F.col("correct").cast("long")).alias("correct")
    )
    out = agg.withColumn("accuracy", F.col("correct") / F.col("rows"))
    if "run_id" in by and runs is not None:
        out = out.join(runs.select("run_id", "model"), "run_id", "left")
        return out.select(*by, "model", "rows", "correct", "accuracy")
    return out


def class_grid(preds: DataFrame) -> DataFrame:
    """``run_id, actual, predicted``: K x K pairs where K is the run's sorted union of labels and predictions.

    K is bounded by the run's class count, so the per-run class list is small.
    """
    classes = (
        preds.select("run_id", F.explode(F.array("label", "prediction")).alias("c"))
        .groupBy("run_id")
        .agg(F.array_sort(F.collect_set("c")).alias("k"))
    )
    return classes.select("run_id", F.explode("k").alias("actual"), "k").select(
        "run_id", "actual", F.explode("k").alias("predicted")
    )


def confusion_matrix(preds: DataFrame) -> DataFrame:
    """Actual-by-predicted counts per run over K x K, zeros included."""
    counts = preds.groupBy("run_id", F.col("label").alias("actual"), F.col("prediction").alias("predicted")).agg(
        F.count(F.lit(1)).alias("count")
    )
    grid = class_grid(preds)
    return grid.join(counts, ["run_id", "actual", "predicted"], "left").select(
        "run_id", "actual", "predicted", F.coalesce(F.col("count"), F.lit(0)).cast("long").alias("count")
    )


def classification_report(preds: DataFrame) -> DataFrame:
    """Precision, recall, F1 and support per run and class of K (0/0 counts as 0).

    Each score contributes one event to its label's class and one to its
    predicted class; a single aggregate then yields support, predicted count and
    correct count for every class of K.
    """
    events = preds.select(
        "run_id",
        F.explode(
            F.array(
                F.struct(F.col("label").alias("class"), F.lit(1).alias("support"), F.lit(0).alias("predicted"),
                         F.col("correct").cast("int").alias("hit")),
                F.struct(F.col("prediction").alias("class"), F.lit(0).alias("support"), F.lit(1).alias("predicted"),
                         F.lit(0).alias("hit")),
            )
        ).alias("e"),
    ).select("run_id", "e.*")
    sums = events.groupBy("run_id", "class").agg(
        F.sum("support").cast("long").alias("support"),
        F.sum("predicted").cast("long").alias("n_predicted"),
        F.sum("hit").cast("long").alias("hits"),
    )
    p = _ratio(F.col("hits"), F.col("n_predicted"))
    r = _ratio(F.col("hits"), F.col("support"))
    return sums.select(
        "run_id",
        F.col("class").cast("int").alias("class"),
        p.alias("precision"),
        r.alias("recall"),
        _ratio(2 * p * r, p + r).alias("f1"),
        "support",
    )


def report_averages(report: DataFrame) -> DataFrame:
    """Macro and support-weighted precision, recall and F1 per run."""
    total = F.sum("support")
    aggs = []
    for m in ("precision", "recall", "f1"):
        aggs.append(F.avg(m).alias(f"macro_{m}"))
    for m in ("precision", "recall", "f1"):
        aggs.append(_ratio(F.sum(F.col(m) * F.col("support")), total).alias(f"weighted_{m}"))
    return report.groupBy("run_id").agg(*aggs)


def cross_entropy(latest: DataFrame) -> DataFrame:
    """Rows and mean ``logsumexp(logits) - logits[label]`` per run (no class weights).

    The log-sum-exp is shifted by the row maximum so large logits cannot overflow.
    """
    lse = let(
        F.array_max("logits"), lambda m: m + F.log(F.aggregate("logits", F.lit(0.0), lambda acc, x: acc + F.exp(x - m)))
    )
    loss = lse - F.try_element_at("logits", F.col("label") + 1)
    return latest.groupBy("run_id").agg(F.count(F.lit(1)).alias("rows"), F.avg(loss).alias("loss"))


# Class probabilities this close count as equal.
SAME_PROBABILITY = 1e-12


def ensemble_predictions(latest: DataFrame) -> DataFrame:
    """One prediction per clip from all runs that scored it, each weighing the same.

    ``clip_id, n_classes, runs, label, prediction, confidence, agreeing``: the class with the largest
    mean probability (the first on ties) and how many runs predict it themselves. Runs with different
    class counts number their labels differently and are kept apart. A group holds one row per run.
    """
    votes = latest.select(
        "clip_id", F.size("logits").alias("n_classes"), "label",
        F.struct("run_id", top1(F.col("logits")).alias("own"), softmax(F.col("logits")).alias("p")).alias("vote"),
    )
    groups = votes.groupBy("clip_id", "n_classes").agg(F.min("label").alias("label"), F.array_sort(F.collect_list("vote")).alias("votes"))
    nothing = F.array_repeat(F.lit(0.0), F.col("n_classes"))
    total = F.aggregate("votes", nothing, lambda acc, v: F.zip_with(acc, v["p"], lambda a, b: a + b))
    mean = let(total, lambda t: F.transform(t, lambda x: x / F.size("votes")))
    first_best = lambda p: let(
        F.array_max(p),
        lambda top: F.struct(
            top.alias("confidence"),
            (F.array_position(F.transform(p, lambda x: x >= top - SAME_PROBABILITY), F.lit(True)) - 1).cast("int").alias("prediction"),
        ),
    )
    best = groups.select("clip_id", "n_classes", "label", "votes", let(mean, first_best).alias("best"))
    return best.select(
        "clip_id", "n_classes", F.size("votes").cast("long").alias("runs"), "label", "best.prediction", "best.confidence",
        let(F.col("best.prediction"), lambda c: F.size(F.filter("votes", lambda v: v["own"] == c))).cast("long").alias("agreeing"),
    )


def compare_models(acc: DataFrame, averages: DataFrame) -> DataFrame:
    """``run_id, model, accuracy, f1_macro`` per scored run."""
    return acc.join(averages, "run_id").select("run_id", "model", "accuracy", F.col("macro_f1").alias("f1_macro"))


def top_confusions(confusion: DataFrame, k: int = 3) -> DataFrame:
    """The ``k`` most frequent wrong (actual, predicted) pairs per run."""
    wrong = confusion.where((F.col("actual") != F.col("predicted")) & (F.col("count") > 0))
    w = Window.partitionBy("run_id").orderBy(F.desc("count"), "actual", "predicted")
    return (
        wrong.withColumn("rank", F.row_number().over(w))
        .where(F.col("rank") <= k)
        .select("run_id", "rank", "actual", "predicted", "count")
    )


def per_speaker_accuracy(preds: DataFrame, catalog: DataFrame) -> DataFrame:
    """Accuracy per run, dataset and speaker for scores of catalogued clips."""
    joined = preds.join(catalog.select("clip_id", "dataset", "speaker"), "clip_id")
    return joined.groupBy("run_id", "dataset", "speaker").agg(
        F.count(F.lit(1)).alias("rows"), F.avg(F.col("correct").cast("double")).alias("accuracy")
    )
