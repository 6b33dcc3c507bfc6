"""The sequence classifier: exact gradients, and distributed training that learns separable classes."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from vocalis.functions import nn, recurrent
from vocalis.operators import training as TR


def test_parameter_counts():
    assert sum(v.size for v in nn.init_cnn1d(8).values()) == 54216
    assert sum(v.size for v in recurrent.init_bilstm(8).values()) == 181384


NETWORKS = {
    "cnn1d": (lambda: nn.init_cnn1d(5, channels=4, seed=1), nn.init_buffers, nn.forward, nn.backward),
    "bilstm": (lambda: recurrent.init_bilstm(5, channels=4, seed=1), dict, recurrent.forward, recurrent.backward),
}


@pytest.mark.parametrize("name", sorted(NETWORKS))
def test_gradients_match_finite_differences(name):
    init, init_buffers, forward, backward = NETWORKS[name]
    rng = np.random.default_rng(2)
    p = init()
    buffers = init_buffers()
    x = rng.normal(size=(3, 12, 4))
    y = np.array([0, 3, 4])

    def loss_of(params):
        logits, _, _ = forward(params, buffers, x, train=True, rng=np.random.default_rng(5))
        return nn.softmax_cross_entropy(logits, y)[0]

    logits, _, cache = forward(p, buffers, x, train=True, rng=np.random.default_rng(5))
    grads = backward(p, cache, nn.softmax_cross_entropy(logits, y)[1])
    pick = np.random.default_rng(3)
    for name, value in p.items():
        for _ in range(3):
            idx = tuple(pick.integers(0, s) for s in value.shape)
            old = value[idx]
            value[idx] = old + 1e-5
            up = loss_of(p)
            value[idx] = old - 1e-5
            down = loss_of(p)
            value[idx] = old
            assert grads[name][idx] == pytest.approx((up - down) / 2e-5, rel=1e-3, abs=1e-6), name


def test_first_maximum_wins_in_prediction():
    p = nn.init_cnn1d(3, seed=0)
    p["fc2.w"][:] = 0.0
    p["fc2.b"][:] = np.array([1.0, 3.0, 3.0])
    pred, _ = nn.predict(p, nn.init_buffers(), np.zeros((2, 8, 60)))
    assert list(pred) == [1, 1]


@pytest.fixture(scope="module")
def sequences(spark):
    """Three classes of 16-frame sequences, each with a lifted channel band plus noise (made up for the test)."""
    rng = np.random.default_rng(7)
    rows = []
    for i in range(120):
        label = i % 3
        x = rng.normal(0, 0.5, (16, 60))
        x[:, 20 * label:20 * label + 20] += 1.0
        split = "val" if i % 4 == 0 else "train"
        rows.append((split, f"clip{i:03d}", label, x.astype(np.float32).tolist()))
    return spark.createDataFrame(rows, "split string, clip_id string, label int, features array<array<float>>")


def test_sequences_reach_python_as_one_run_of_values(spark, sequences):
    want = {r.clip_id: np.asarray(r.features) for r in sequences.collect()}
    flat = TR.flat_sequences(sequences)
    assert dict(flat.dtypes)["features"] == "array<float>"
    assert all(np.array_equal(np.reshape(r.features, (r.frames, -1)), want[r.clip_id]) for r in flat.collect())


@pytest.mark.parametrize("model", ["cnn1d", "bilstm"])
def test_sharded_training_learns_and_checkpoints(spark, sequences, scratch, model):
    train = sequences.where("split = 'train'")
    val = sequences.where("split = 'val'")
    path = f"{scratch}/{model}-checkpoint"
    history, _ = TR.fit(train, val, 3, path, epochs=8, batch=16, shard_rows=32, model=model)
    assert [h[0] for h in history] == list(range(1, 9))
    assert history[-1][1] < history[0][1]
    best = max(h[2] for h in history)
    assert best >= 0.9
    saved = [h[2] for h in history if h[3]]
    assert saved == sorted(set(saved))
    reloaded = TR.score(val, TR.load_checkpoint(spark, path), model)
    acc = np.mean([r.label == r.prediction for r in reloaded.collect()])
    assert acc == pytest.approx(best)


def test_a_few_thousand_rows_fill_several_partitions(spark):
    rows = spark.range(3000).select(F.col("id").cast("string").alias("clip_id"))
    sharded, shards = TR.shard(rows, seed=1)
    sizes = [r["count"] for r in sharded.groupBy(F.spark_partition_id(), "shard").count().collect()]
    partitions = sharded.select(F.spark_partition_id()).distinct().count()
    sharded.unpersist()
    assert shards == len(sizes) == partitions == 6 and max(sizes) < 700
