"""Data-parallel training of the sequence classifiers, with Spark moving the data and the weights.

Two architectures share the trainer: ``cnn1d`` (:mod:`vocalis.functions.nn`) and
``bilstm`` (:mod:`vocalis.functions.recurrent`).

Training rows are hashed into shards of bounded size and cached once,
partitioned by shard, so no epoch shuffles examples. Every epoch broadcasts the
current weights and optimiser state; each task runs mini-batch Adam over its
shard's rows (in a per-epoch shuffled order, the short last batch kept) and
emits its new state multiplied by its row count, cut into fixed-size chunks,
with its row and batch counts and the sum of its batch losses. A ``groupBy``
on the chunk index sums the shards (parameter averaging: McDonald, Hall and
Mann, 2010), so the driver receives one averaged state whatever the number of
shards, and never an example. With one shard this is exactly serial mini-batch
training.

Validation scores the val rows with the broadcast weights in the same way, and
accuracy is a Spark aggregate. An epoch whose accuracy strictly beats every
earlier one (starting from 0) is saved as the checkpoint.
"""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from vocalis.functions import nn, recurrent
from vocalis.session import prepare_wide_rows

# 16 mini-batches of 32 rows: enough shards to use every core from a few thousand rows on.
SHARD_ROWS = 512

# name -> (initial parameters, initial buffers, forward pass, backward pass)
ARCHITECTURES = {
    "cnn1d": (nn.init_cnn1d, nn.init_buffers, nn.forward, nn.backward),
    "bilstm": (recurrent.init_bilstm, dict, recurrent.forward, recurrent.backward),
}

# State values per chunk row when shards are summed.
CHUNK = 8192

SHARD_RESULT = T.StructType(
    [
        T.StructField("chunk", T.IntegerType()),
        T.StructField("rows", T.LongType()),
        T.StructField("batches", T.LongType()),
        T.StructField("loss_sum", T.DoubleType()),
        T.StructField("step", T.DoubleType()),
        T.StructField("values", T.ArrayType(T.DoubleType())),
    ]
)

PREDICTION = T.StructType(
    [
        T.StructField("clip_id", T.StringType()),
        T.StructField("label", T.IntegerType()),
        T.StructField("prediction", T.IntegerType()),
        T.StructField("logits", T.ArrayType(T.DoubleType())),
    ]
)

CHECKPOINT = T.StructType(
    [
        T.StructField("name", T.StringType()),
        T.StructField("shape", T.ArrayType(T.IntegerType())),
        T.StructField("values", T.ArrayType(T.DoubleType())),
    ]
)


def flat_sequences(examples: DataFrame) -> DataFrame:
    """``clip_id, label, frames, features``: each sequence as one run of values, which Python reads without copying frames."""
    return examples.select("clip_id", "label", F.size("features").alias("frames"), F.flatten("features").alias("features"))


def _stack(rows: pd.DataFrame) -> np.ndarray:
    """Flat sequences of equal length as ``(rows, frames, channels)``."""
    return np.stack(rows["features"].to_numpy()).reshape(len(rows), rows["frames"].iloc[0], -1)


def shard(train: DataFrame, seed: int, shard_rows: int = SHARD_ROWS) -> tuple[DataFrame, int]:
    """Training rows with a ``shard`` column, partitioned by it and cached; and the shard count."""
    n = train.count()
    shards = max(1, math.ceil(n / shard_rows))
    keyed = train.withColumn("shard", F.pmod(F.xxhash64(F.lit(seed), F.col("clip_id")), F.lit(shards)).cast("int"))
    return keyed.repartitionById(shards, "shard").persist(StorageLevel.MEMORY_AND_DISK), shards


def _epoch_task(blob, epoch: int, batch: int, lr: float, seed: int, model: str):
    _, _, forward, backward = ARCHITECTURES[model]

    def run(batches):
        keys, sequences = [], []
        for b in batches:
            if not b.empty:
                keys.append(b[["shard", "_order", "clip_id", "label"]])
                sequences.append(_stack(b))
        if not keys:
            return
        pdf, sequences = pd.concat(keys, ignore_index=True), np.concatenate(sequences)
        start = nn.unpack(blob.value)
        for shard_id, rows in pdf.groupby("shard"):
            state = {k: v.copy() for k, v in start.items()}
            params = {k[2:]: v for k, v in state.items() if k.startswith("p.")}
            buffers = {k[2:]: v for k, v in state.items() if k.startswith("b.")}
            adam = {k[2:]: v for k, v in state.items() if k.startswith("a.")}
            rows = rows.sort_values(["_order", "clip_id"])
            at = rows.index.to_numpy()
            y = rows["label"].to_numpy(dtype=np.int64)
            rng = np.random.default_rng([seed, epoch, int(shard_id)])
            loss_sum, n_batches = 0.0, 0
            for i in range(0, len(y), batch):
                logits, buffers, cache = forward(params, buffers, sequences[at[i:i + batch]], train=True, rng=rng)
                loss, dlogits = nn.softmax_cross_entropy(logits, y[i:i + batch])
                nn.adam_step(params, backward(params, cache, dlogits), adam, lr=lr)
                loss_sum += loss
                n_batches += 1
            out = {**{f"p.{k}": v for k, v in params.items()}, **{f"b.{k}": v for k, v in buffers.items()},
                   **{f"a.{k}": v for k, v in adam.items()}}
            step = float(out.pop("a.step", np.zeros(1))[0])
            flat = flatten(out) * len(y)
            chunks = range(0, len(flat), CHUNK)
            yield pd.DataFrame(
                {"chunk": [i // CHUNK for i in chunks], "rows": [len(y)] * len(chunks), "batches": [n_batches] * len(chunks),
                 "loss_sum": [loss_sum] * len(chunks), "step": [step] * len(chunks), "values": [flat[i:i + CHUNK] for i in chunks]}
            )

    return run


def flatten(state: dict[str, np.ndarray]) -> np.ndarray:
    """All arrays of ``state`` in key order, as one float vector."""
    return np.concatenate([np.asarray(state[k], dtype=np.float64).reshape(-1) for k in sorted(state)])


def unflatten(flat: np.ndarray, like: dict[str, np.ndarray]) -> dict[str, np.ndarray]:
    out, pos = {}, 0
    for k in sorted(like):
        n = like[k].size
        out[k] = flat[pos:pos + n].reshape(like[k].shape)
        pos += n
    return out


def _sum_chunks(shards: DataFrame) -> DataFrame:
    """Element-wise sums of the shards' weighted chunks, one row per chunk (a bounded group: one chunk per shard)."""
    zero = F.array_repeat(F.lit(0.0), F.lit(CHUNK))
    total = F.aggregate(F.collect_list("values"), zero, lambda acc, v: F.zip_with(acc, v, lambda a, b: a + F.coalesce(b, F.lit(0.0))))
    return shards.groupBy("chunk").agg(
        F.sum("rows").alias("rows"), F.sum("batches").alias("batches"), F.sum("loss_sum").alias("loss_sum"),
        F.max("step").alias("step"), total.alias("values"),
    )


def _average(chunks: list, like: dict[str, np.ndarray]) -> dict[str, np.ndarray]:
    """The row-weighted mean state from the summed chunks; the Adam step count is the largest."""
    ordered = sorted(chunks, key=lambda r: r.chunk)
    size = sum(v.size for v in like.values())
    flat = np.concatenate([np.asarray(r["values"], dtype=np.float64) for r in ordered])[:size] / ordered[0].rows
    out = unflatten(flat, like)
    out["a.step"] = np.array([ordered[0].step])
    return out


def score(examples: DataFrame, state: dict[str, np.ndarray], model: str = "cnn1d", transform=None) -> DataFrame:
    """``clip_id, label, prediction, logits`` of ``examples`` in evaluation mode (weights broadcast once).

    ``transform``, a function of a DataFrame, prepares the examples first.
    """
    if transform is not None:
        examples = transform(examples)
    return _score_flat(flat_sequences(examples), state, model)


def _score_flat(examples: DataFrame, state: dict[str, np.ndarray], model: str) -> DataFrame:
    """:func:`score` of :func:`flat_sequences`."""
    spark = examples.sparkSession
    prepare_wide_rows(spark)
    blob = spark.sparkContext.broadcast(nn.pack(state))
    forward = ARCHITECTURES[model][2]

    def run(batches):
        st = nn.unpack(blob.value)
        params = {k[2:]: v for k, v in st.items() if k.startswith("p.")}
        buffers = {k[2:]: v for k, v in st.items() if k.startswith("b.")}
        for pdf in batches:
            if pdf.empty:
                continue
            pred, logits = nn.predict(params, buffers, _stack(pdf), forward_fn=forward)
            yield pd.DataFrame(
                {"clip_id": pdf["clip_id"], "label": pdf["label"].astype("int32"), "prediction": pred.astype("int32"),
                 "logits": list(logits)}
            )

    return examples.mapInPandas(run, PREDICTION)


def _state_layout(state: dict[str, np.ndarray]) -> dict[str, np.ndarray]:
    """Shapes of everything a shard returns: parameters, buffers and both Adam moments (not the step)."""
    like = dict(state)
    for k, v in state.items():
        if k.startswith("p."):
            like[f"a.m.{k[2:]}"] = v
            like[f"a.v.{k[2:]}"] = v
    return like


def initial_state(n_classes: int, seed: int, model: str = "cnn1d") -> dict[str, np.ndarray]:
    init_params, init_buffers, _, _ = ARCHITECTURES[model]
    params = init_params(n_classes, seed=seed)
    return {**{f"p.{k}": v for k, v in params.items()}, **{f"b.{k}": v for k, v in init_buffers().items()}}


def save_checkpoint(spark: SparkSession, state: dict[str, np.ndarray], path: str) -> None:
    """Stores the parameters and batch-norm statistics as ``name, shape, values`` rows."""
    rows = [(k, list(map(int, v.shape)), v.reshape(-1).astype(float).tolist()) for k, v in state.items() if not k.startswith("a.")]
    spark.createDataFrame(rows, CHECKPOINT).coalesce(1).write.mode("overwrite").parquet(path)


def load_checkpoint(spark: SparkSession, path: str) -> dict[str, np.ndarray]:
    """The state saved by :func:`save_checkpoint` (a few dozen rows of weights)."""
    return {r.name: np.asarray(r["values"], dtype=np.float64).reshape(r.shape) for r in spark.read.parquet(path).collect()}


def fit(train: DataFrame, val: DataFrame, n_classes: int, checkpoint: str, epochs: int = 30, batch: int = 32,
        lr: float = 1e-3, seed: int = 42, shard_rows: int = SHARD_ROWS, model: str = "cnn1d"):
    """Trains for ``epochs``; returns the ``(epoch, train_loss, val_accuracy, saved)`` rows and the final state.

    ``train`` and ``val`` carry ``clip_id, label, features`` (time-major
    sequences). The checkpoint of the last saved epoch is written to
    ``checkpoint``; when no epoch beats 0, nothing is saved.
    """
    spark = train.sparkSession
    prepare_wide_rows(spark)
    sharded, _ = shard(flat_sequences(train), seed, shard_rows)
    # Stored examples lie in few files, so val rows are dealt to all cores once.
    cores = spark.sparkContext.defaultParallelism
    val_rows = flat_sequences(val).repartition(cores, "clip_id").persist(StorageLevel.MEMORY_AND_DISK)
    state = initial_state(n_classes, seed, model)
    like = _state_layout(state)
    best = 0.0
    history = []
    for epoch in range(1, epochs + 1):
        blob = spark.sparkContext.broadcast(nn.pack(state))
        ordered = sharded.withColumn("_order", F.xxhash64(F.lit(seed), F.lit(epoch), F.col("clip_id")))
        chunks = _sum_chunks(ordered.mapInPandas(_epoch_task(blob, epoch, batch, lr, seed, model), SHARD_RESULT)).collect()
        blob.unpersist()
        batches = chunks[0].batches if chunks else 0
        loss = chunks[0].loss_sum / batches if batches else None
        if chunks:
            state = _average(chunks, like)
        acc = _score_flat(val_rows, state, model).agg(F.avg((F.col("label") == F.col("prediction")).cast("double"))).first()[0]
        acc = float(acc) if acc is not None else 0.0
        saved = acc > best
        if saved:
            best = acc
            save_checkpoint(spark, state, checkpoint)
        history.append((epoch, loss, acc, saved))
    sharded.unpersist()
    val_rows.unpersist()
    return history, state
