"""Classical classifiers: separable data is learnt, saved models score the same after loading,
and degenerate training sets still give a comparison row per model."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.ml.classification import LinearSVC
from pyspark.sql import functions as F

from comparing import tables_dir
from vocalis.operators import classical as CL
from vocalis.plans import jobs as J
from vocalis.sources.tables import read_table


@pytest.fixture(scope="module")
def separable(spark):
    """Three classes of 12-value vectors, each lifted on its own four features, with noise (made up for the test)."""
    rng = np.random.default_rng(11)
    rows = []
    for i in range(90):
        label = i % 3
        x = rng.uniform(0, 0.3, 12)
        x[4 * label:4 * label + 4] += 0.7
        split = "val" if i % 5 == 0 else "train"
        rows.append((split, f"clip{i}", label, x.tolist()))
    df = spark.createDataFrame(rows, "split string, clip_id string, label int, features array<double>")
    return CL.as_ml_input(df)


@pytest.mark.parametrize("name", sorted(CL.ESTIMATORS))
def test_estimators_learn_separable_classes(separable, name):
    train = separable.where(F.col("split") == "train")
    fit = CL.ESTIMATORS[name]
    model = fit(train, trees=20) if name == "random_forest" else fit(train)
    got = CL.predictions(model, separable.where(F.col("split") == "val"), name).collect()
    assert len(got) == 18
    assert all(r.prediction == r.label for r in got)


@pytest.fixture(scope="module")
def overlapping(spark):
    """Six classes of noisy 8-value vectors that no plane separates fully (made up for the test)."""
    rng = np.random.default_rng(3)
    rows = [(i % 6, (rng.normal(0, 1, 8) + 2 * np.eye(8)[i % 6] + 5).tolist()) for i in range(360)]
    return CL.as_ml_input(spark.createDataFrame(rows, "label int, features array<double>")).persist()


def test_linear_svm_takes_no_more_jobs_for_more_class_pairs(spark, overlapping):
    def jobs(train):
        last = lambda: max(spark.sparkContext.statusTracker().getJobIdsForGroup(None))
        train.count()
        before = last()
        CL.fit_linear_svm(train)
        return last() - before

    assert jobs(overlapping) < 4 * jobs(overlapping.where("label < 2"))


def test_linear_svm_reaches_the_objective_of_a_single_pair_solver(overlapping):
    got = CL.fit_linear_svm(overlapping)
    for a, b in [(0, 1), (2, 5)]:
        rows = overlapping.where(F.col("label").isin(a, b)).withColumn("side", (F.col("label") == b).cast("double"))
        x, side = map(np.array, zip(*[(r.features, 2 * r.side - 1) for r in rows.collect()]))
        single = LinearSVC(featuresCol="vector", labelCol="side", regParam=1 / len(x), standardization=False, maxIter=3000, tol=1e-6)

        def objective(model):
            w = model.coefficients.toArray()
            return np.maximum(0, 1 - side * (x @ w + model.intercept)).mean() + w @ w / (2 * len(x))

        assert objective(got.pairs[a, b]) <= 1.01 * objective(single.fit(rows))


def test_one_vs_one_votes_lowest_class_on_ties(spark):
    classes = [0, 1, 2]

    class Fixed:
        """A stand-in pair model that always answers the same side."""

        def __init__(self, side):
            self.side = side

        def copy(self):
            return self

        def setPredictionCol(self, c):
            self.col = c
            return self

        def setRawPredictionCol(self, c):
            self.raw = c
            return self

        def transform(self, df):
            return df.withColumn(self.col, F.lit(float(self.side))).withColumn(self.raw, F.lit(0.0))

    # 0 beats 1, 1 beats 2, 2 beats 0: one vote each, so class 0 wins
    model = CL.OneVsOneModel(classes, {(0, 1): Fixed(0), (1, 2): Fixed(0), (0, 2): Fixed(1)})
    row = model.transform(spark.range(1)).first()
    assert row.prediction == 0.0


def test_tree_round_trip_in_a_new_session(spark, separable, scratch):
    train = separable.where(F.col("split") == "train")
    model = CL.fit_decision_tree(train)
    path = f"{scratch}/tree"
    CL.save_model(model, spark, path)
    fresh = spark.newSession()
    loaded = CL.load_tree(fresh, path)
    val = separable.where(F.col("split") == "val")
    before = {r.clip_id: r.prediction for r in CL.predictions(model, val, "t").collect()}
    rows = [(r.split, r.clip_id, r.label, r.features) for r in val.collect()]
    again = CL.as_ml_input(fresh.createDataFrame(rows, "split string, clip_id string, label int, features array<double>"))
    after = {r.clip_id: r.prediction for r in CL.predictions(loaded, again, "t").collect()}
    assert before == after


def test_degenerate_training_set_gives_a_row_per_model(spark):
    rows = {r.model: r for r in J.evaluate_classical_models_job(spark, tables_dir("odd")).collect()}
    assert set(rows) == set(CL.ESTIMATORS)
    assert len({r.val_rows for r in rows.values()}) == 1
    for r in rows.values():
        assert 0.0 <= r.accuracy <= 1.0 and 0.0 <= r.f1_macro <= 1.0
    for r in J.model_roundtrip_job(spark, tables_dir("odd")).collect():
        assert r.prediction_before == r.prediction_after


def test_embeddings_equal_the_newest_encoder_called_directly(spark):
    import onnxruntime

    t = tables_dir("sf0.1")
    tensors = {r.clip_id: np.asarray(r.tensor, dtype=np.float32) for r in J.tensors_of(spark, t).collect()}
    got = {r.clip_id: np.asarray(r.embedding) for r in J.embed_images_job(spark, t).collect()}
    assert set(got) == set(tensors) and len(got) > 0
    newest = max(read_table(spark, t, "image_encoders").collect(), key=lambda r: (r.released_at, r.encoder_id))
    session = onnxruntime.InferenceSession(bytes(newest.model), providers=["CPUExecutionProvider"])
    for cid, x in tensors.items():
        want = session.run(None, {"images": x.reshape(1, 3, 224, 224)})[0][0]
        assert got[cid].shape == (128,)
        assert np.allclose(got[cid], want, atol=1e-4, rtol=1e-4)


@pytest.mark.parametrize("job", [J.fit_image_classifier_job, J.fit_fusion_job])
def test_heads_on_frozen_embeddings(spark, job):
    rows = job(spark, tables_dir("sf0.1")).collect()
    assert len(rows) == 1
    r = rows[0]
    assert r.val_rows >= 1 and 0.0 <= r.accuracy <= 1.0 and 0.0 <= r.f1_macro <= 1.0


@pytest.mark.parametrize("name", sorted(CL.ESTIMATORS) + ["logistic_head"])
def test_every_saved_model_scores_the_same_after_loading(spark, separable, scratch, name):
    train = separable.where(F.col("split") == "train")
    fit = CL.fit_logistic_head if name == "logistic_head" else CL.ESTIMATORS[name]
    model = fit(train, trees=10) if name == "random_forest" else fit(train)
    path = f"{scratch}/saved-{name}"
    CL.save_model(model, spark, path)
    loaded = CL.load_model(spark.newSession(), path)
    val = separable.where(F.col("split") == "val")
    before = {r.clip_id: r.prediction for r in CL.predictions(model, val, name).collect()}
    after = {r.clip_id: r.prediction for r in CL.predictions(loaded, val, name).collect()}
    assert before == after


def test_constant_model_round_trip(spark, scratch):
    path = f"{scratch}/saved-constant"
    CL.save_model(CL.ConstantModel(4), spark, path)
    assert CL.load_model(spark, path).label == 4
