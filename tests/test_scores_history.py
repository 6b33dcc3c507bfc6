"""Score reports and training-history reports against reference SQL and hand-worked cases."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import types as T

from comparing import assert_same, tables_dir
from vocalis.operators import history as H
from vocalis.operators import scores as SC
from vocalis.plans import jobs as J
from vocalis.plans import reference_sql as R

SCALES = ["sf0.01", "sf0.1", "odd"]

CASES = [
    (J.latest_scores_job, R.LATEST_SCORES_SQL),
    (J.predict_class_job, R.PREDICT_CLASS_SQL),
    (J.accuracy_job, R.ACCURACY_SQL),
    (J.confusion_matrix_job, R.CONFUSION_MATRIX_SQL),
    (J.classification_report_job, R.CLASSIFICATION_REPORT_SQL),
    (J.report_averages_job, R.REPORT_AVERAGES_SQL),
    (J.cross_entropy_job, R.CROSS_ENTROPY_SQL),
    (J.compare_models_job, R.COMPARE_MODELS_SQL),
    (J.top_confusions_job, R.TOP_CONFUSIONS_SQL),
    (J.per_speaker_accuracy_job, R.PER_SPEAKER_ACCURACY_SQL),
    (J.epoch_loss_job, R.EPOCH_LOSS_SQL),
    (J.clean_epoch_metrics_job, R.CLEAN_EPOCH_METRICS_SQL),
    (J.checkpoint_epochs_job, R.CHECKPOINT_EPOCHS_SQL),
    (J.best_epoch_job, R.BEST_EPOCH_SQL),
    (J.run_summary_job, R.RUN_SUMMARY_SQL),
    (J.learning_curve_job, R.LEARNING_CURVE_SQL),
]


@pytest.mark.parametrize("scale", SCALES)
@pytest.mark.parametrize("job, sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql(spark, scale, job, sql):
    assert_same(job(spark, tables_dir(scale)), sql, tables_dir(scale))


PRED_SCHEMA = T.StructType(
    [
        T.StructField("run_id", T.LongType()),
        T.StructField("clip_id", T.StringType()),
        T.StructField("label", T.IntegerType()),
        T.StructField("prediction", T.IntegerType()),
        T.StructField("correct", T.BooleanType()),
    ]
)


def _preds(spark):
    pairs = [(0, 0), (0, 1), (1, 1), (1, 1), (2, 1), (2, 3)]
    return spark.createDataFrame([(1, f"c{i}", a, p, a == p) for i, (a, p) in enumerate(pairs)], PRED_SCHEMA)


def test_hand_worked_metrics(spark):
    preds = _preds(spark)
    cm = SC.confusion_matrix(preds).collect()
    assert len(cm) == 16 and sum(r["count"] for r in cm) == 6
    report = {r["class"]: r for r in SC.classification_report(preds).collect()}
    assert report[0].precision == 1 and report[0].recall == 0.5 and abs(report[0].f1 - 2 / 3) < 1e-12
    assert report[1].precision == 0.5 and report[1].recall == 1
    assert report[2].f1 == 0 and report[2].support == 2
    assert report[3].support == 0 and report[3].precision == 0
    avg = SC.report_averages(SC.classification_report(preds)).collect()[0]
    assert abs(avg.macro_f1 - 1 / 3) < 1e-12 and abs(avg.weighted_f1 - 4 / 9) < 1e-12
    acc = SC.accuracy(preds, None).collect()[0]
    assert acc.accuracy == 0.5


def test_top1_first_maximum(spark):
    df = spark.createDataFrame([([1.0, 3.0, 3.0],)], "logits array<double>")
    assert df.select(SC.top1(df.logits).alias("p")).collect()[0].p == 1


def test_checkpoint_rule(spark):
    t0 = dt.datetime(2024, 1, 1)
    rows = [(1, "m", e + 1, 1.0, a, t0, False) for e, a in enumerate([0.0, 0.5, 0.5, 0.75, 0.6])]
    rows += [(2, "m", e + 1, 1.0, 0.0, t0, False) for e in range(3)]
    hist = spark.createDataFrame(
        rows,
        "run_id long, model string, epoch int, train_loss double, val_accuracy double, logged_at timestamp, restarted boolean",
    )
    saved = sorted((r.run_id, r.epoch) for r in H.checkpoint_epochs(hist).collect() if r.saved)
    assert saved == [(1, 2), (1, 4)]
    best = H.best_epoch(hist).collect()
    assert [(r.run_id, r.best_epoch, r.best_accuracy) for r in best] == [(1, 4, 0.75)]


def test_epoch_loss_restart_and_nan(spark):
    rows = [
        (1, 0, 1, 0, 32, 1.0),
        (1, 0, 1, 1, 8, 3.0),
        (1, 1, 1, 0, 32, 5.0),
        (1, 0, 2, 0, 32, 1.0),
        (1, 0, 2, 1, 8, float("nan")),
    ]
    df = spark.createDataFrame(rows, "run_id long, attempt int, epoch int, batch int, batch_rows int, loss double")
    got = {r.epoch: r for r in H.epoch_loss(df).collect()}
    assert got[1].attempt == 1 and got[1].train_loss == 5.0 and got[1].batches == 1
    assert got[2].train_loss != got[2].train_loss and got[2].weighted_loss != got[2].weighted_loss
