"""Studies of classifiers: labels in doubt, combined runs, unheard speakers, other corpora, fused features."""

from __future__ import annotations

from collections import Counter

import pytest
from pyspark.sql import functions as F

from comparing import assert_same, tables_dir
from vocalis.operators import catalog as C
from vocalis.operators import scores as SC
from vocalis.operators import sequences as Q
from vocalis.plans import reference_sql as R
from vocalis.plans import studies


def beats_majority(rows) -> bool:
    common = Counter(r.label for r in rows).most_common(1)[0][1]
    return sum(r.label == r.prediction for r in rows) > common


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_reports_match_sql(spark, scale):
    t = tables_dir(scale)
    assert_same(studies.ambiguous_labels(spark, t), R.AMBIGUOUS_LABELS_SQL, t)
    assert_same(studies.ensemble_predictions(spark, t), R.ENSEMBLE_PREDICTIONS_SQL, t)


def test_ambiguous_labels(spark):
    names = ["A_lapse_SAD", "A_lapse_angry", "A_sad", "sadhappy"]
    paths = spark.createDataFrame([(f"data/KEYWORD/x/{n}.wav", k, None) for k, n in enumerate(names)],
                                  "path string, file_id long, modified_at timestamp_ntz")
    got = {r.clip_id[10:]: tuple(r)[1:] for r in C.ambiguous_labels(C.build_catalog(paths)).collect()}
    assert got == {
        "A_lapse_SAD": ("ps,sad", "surprised", "sad", True),
        "A_lapse_angry": ("angry,ps", "angry", "angry", False),
        "sadhappy": ("happy,sad", "happy", None, None),
    }


def test_ensemble_ignores_shifts_and_keeps_class_counts_apart(spark):
    rows = [(1, "a", 0, [1.0, 0.0]), (2, "a", 0, [900.0, 903.0]), (3, "a", 2, [0.0, 0.0, 0.0])]
    latest = spark.createDataFrame(rows, "run_id long, clip_id string, label int, logits array<double>")
    two, three = SC.ensemble_predictions(latest).orderBy("n_classes").collect()
    assert (two.runs, two.prediction, two.agreeing) == (2, 1, 1)
    assert (three.runs, three.prediction, three.agreeing, three.label) == (1, 0, 1, 2)


def test_derivatives_cross_block_borders(spark):
    # a cubic over several blocks; the fitted slope of a parabola's frames is exact
    n = 3 * Q.BLOCK_FRAMES + 7
    frames = spark.range(n).select(
        F.lit("long").alias("clip_id"), F.col("id").cast("int").alias("frame"),
        F.array_repeat((F.col("id") * F.col("id") / 1024).cast("float"), Q.WIDTH).alias("values"),
    )
    got = {r.frame: r.delta for r in Q.delta(frames).collect()}
    assert sorted(got) == list(range(n))
    for t in (4, 511, 512, 513, 1023, 1024, n - 5):
        assert got[t][0] == pytest.approx(2 * t / 1024, abs=1e-3)
    assert got[0] == got[4] and got[n - 1] == got[n - 5]


def test_unheard_speakers(spark):
    rows = studies.cross_validate_speakers(spark, tables_dir("sf0.1")).collect()
    assert len({r.clip_id for r in rows}) == len(rows)
    assert all(len({r.fold for r in rows if (r.dataset, r.speaker) == s}) == 1 for s in {(r.dataset, r.speaker) for r in rows})
    assert beats_majority(rows)


def test_other_corpora(spark):
    for r in studies.cross_corpus_accuracy(spark, tables_dir("sf0.1")).collect():
        assert r.accuracy <= 1 - r.unseen / r.rows


def test_encoder_that_validates_best_is_chosen(spark):
    rows = studies.choose_image_encoder(spark, tables_dir("sf0.01")).collect()
    best = max(r.val_accuracy for r in rows)
    assert [r.val_accuracy for r in rows if r.chosen] == [best] and len({(r.val_rows, r.test_rows) for r in rows}) == 1
    assert all(r.val_rows >= 100 and r.val_accuracy > 0.35 for r in rows)
