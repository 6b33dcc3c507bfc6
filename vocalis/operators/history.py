"""Training-history reports: epoch losses, cleaned epoch logs, checkpoints and summaries.

Runs can be stopped and restarted: a restart logs its epochs again later (with a
higher batch ``attempt``), and log lines can repeat. Every report here first
resolves that to one current row per run and epoch, by decomposable aggregates
keyed on (run, epoch); windows only ever span one run's epochs.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def epoch_loss(batches: DataFrame) -> DataFrame:
    """Per run and epoch, from the highest attempt that logged it: batches, examples, mean and weighted loss.

    ``train_loss`` is the plain mean of batch means (a short last batch weighs as
    much as a full one); ``weighted_loss`` weighs each batch by its rows. A NaN
    batch loss makes both NaN.
    """
    per_attempt = batches.groupBy("run_id", "epoch", "attempt").agg(
        F.count(F.lit(1)).alias("batches"),
        F.sum("batch_rows").cast("long").alias("examples"),
        F.avg("loss").alias("train_loss"),
        F.sum(F.col("loss") * F.col("batch_rows")).alias("_wsum"),
    )
    latest = per_attempt.groupBy("run_id", "epoch").agg(
        F.max(F.struct("attempt", "batches", "examples", "train_loss", "_wsum")).alias("_a")
    )
    return latest.select(
        "run_id",
        "epoch",
        F.col("_a.attempt").alias("attempt"),
        F.col("_a.batches").alias("batches"),
        F.col("_a.examples").alias("examples"),
        F.col("_a.train_loss").alias("train_loss"),
        (F.col("_a._wsum") / F.col("_a.examples")).alias("weighted_loss"),
    )


def clean_epoch_metrics(metrics: DataFrame, runs: DataFrame) -> DataFrame:
    """One row per run and epoch: the latest logging, with ``restarted`` when logged at two or more times."""
    agg = metrics.groupBy("run_id", "epoch").agg(
        F.max(F.struct("logged_at", "train_loss", "val_accuracy")).alias("_m"),
        F.countDistinct("logged_at").alias("_times"),
    )
    return agg.join(runs.select("run_id", "model"), "run_id", "left").select(
        "run_id",
        "model",
        "epoch",
        F.col("_m.train_loss").alias("train_loss"),
        F.col("_m.val_accuracy").alias("val_accuracy"),
        F.col("_m.logged_at").alias("logged_at"),
        (F.col("_times") >= 2).alias("restarted"),
    )


def checkpoint_epochs(history: DataFrame) -> DataFrame:
    """Marks epochs whose validation accuracy strictly beats every earlier one (starting from 0)."""
    earlier = Window.partitionBy("run_id").orderBy("epoch").rowsBetween(Window.unboundedPreceding, -1)
    best_before = F.coalesce(F.max("val_accuracy").over(earlier), F.lit(0.0))
    return history.select(
        "run_id",
        "epoch",
        "val_accuracy",
        best_before.alias("best_before"),
        (F.col("val_accuracy").isNotNull() & (F.col("val_accuracy") > best_before)).alias("saved"),
    )


def best_epoch(history: DataFrame) -> DataFrame:
    """Earliest epoch with the highest validation accuracy, for runs with an accuracy above 0."""
    scored = history.where(F.col("val_accuracy") > 0)
    best = scored.groupBy("run_id").agg(
        F.max(F.struct(F.col("val_accuracy"), (-F.col("epoch")).alias("neg_epoch"), F.col("model"))).alias("_b")
    )
    return best.select(
        "run_id",
        F.col("_b.model").alias("model"),
        (-F.col("_b.neg_epoch")).cast("int").alias("best_epoch"),
        F.col("_b.val_accuracy").alias("best_accuracy"),
    )


def run_summary(history: DataFrame, best: DataFrame, losses: DataFrame, batches: DataFrame, runs: DataFrame) -> DataFrame:
    """One line per run with history: epochs, completeness, restarts, best and last accuracy, final loss."""
    per_run = history.groupBy("run_id").agg(
        F.countDistinct("epoch").alias("epochs"),
        F.max(F.col("restarted").cast("int")).alias("_restarted_epoch"),
        F.max(F.struct("epoch", "val_accuracy")).alias("_last"),
    )
    retried = batches.groupBy("run_id").agg(F.max((F.col("attempt") > 0).cast("int")).alias("_retried"))
    last_loss = losses.select("run_id", F.col("epoch").alias("last_epoch"), F.col("train_loss").alias("last_loss"))
    out = (
        per_run.withColumn("last_epoch", F.col("_last.epoch"))
        .join(runs.select("run_id", "model", F.col("epochs").alias("planned")), "run_id", "left")
        .join(retried, "run_id", "left")
        .join(best.select("run_id", "best_epoch", "best_accuracy"), "run_id", "left")
        .join(last_loss, ["run_id", "last_epoch"], "left")
    )
    return out.select(
        "run_id",
        "model",
        "epochs",
        "planned",
        (F.col("epochs") == F.col("planned")).alias("complete"),
        ((F.col("_restarted_epoch") == 1) | (F.coalesce(F.col("_retried"), F.lit(0)) == 1)).alias("restarted"),
        "best_epoch",
        "best_accuracy",
        "last_epoch",
        F.col("_last.val_accuracy").alias("last_accuracy"),
        "last_loss",
    )


def learning_curve(history: DataFrame) -> DataFrame:
    """Runs, mean validation accuracy (nulls ignored) and mean training loss per model and epoch."""
    return history.groupBy("model", "epoch").agg(
        F.count(F.lit(1)).alias("runs"), F.avg("val_accuracy").alias("mean_accuracy"), F.avg("train_loss").alias("mean_loss")
    )
