"""Linear support vector machines for many class pairs at once, in shared passes over the training rows.

Each pair has its own objective, hinge loss plus an L2 penalty, and its own limited-memory
BFGS search. The searches advance together: one Spark job reads every training row once and
returns the next gradient of all pairs, so the number of jobs does not grow with the number
of pairs. The driver holds weight vectors and gradients, never rows.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark import RDD
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vocalis.session import prepare_wide_rows

BLOCK_ROWS = 256
HISTORY = 10
# A search ends when this many steps together gained less than the tolerance.
STALL_STEPS = 20
# Step lengths whose loss a pass measures beside the gradient, so that a search needs no pass per trial step.
STEPS = 2.0 ** np.arange(-24, 9)


def _pack(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Rows of a partition as blocks of one class, up to ``BLOCK_ROWS`` rows each."""
    waiting: dict[int, list[np.ndarray]] = {}

    def block(label: int) -> pd.DataFrame:
        rows = waiting.pop(label)
        return pd.DataFrame({"label": [label], "n": [len(rows)], "block": [np.stack(rows).astype(np.float32).tobytes()]})

    for batch in batches:
        for label, values in zip(batch["label"], batch["values"]):
            waiting.setdefault(label, []).append(values)
            if len(waiting[label]) == BLOCK_ROWS:
                yield block(label)
    for label in list(waiting):
        yield block(label)


def class_blocks(train: DataFrame) -> RDD:
    """``(label, matrix)`` blocks of the rows of ``train`` (``label, vector``)."""
    prepare_wide_rows(train.sparkSession)
    rows = train.select("label", vector_to_array("vector", "float32").alias("values"))
    packed = rows.mapInPandas(_pack, "label int, n int, block binary")
    return packed.rdd.map(lambda r: (r.label, np.frombuffer(r.block, dtype=np.float32).reshape(r.n, -1)))


def _add(a: tuple, b: tuple) -> tuple:
    return tuple(x + y for x, y in zip(a, b))


def _measure(pairs: list[tuple[int, int]], state):
    """Sums over a partition's blocks: per pair the losses and slopes at ``STEPS``, and the gradient at the chosen step."""

    def run(blocks: Iterator[tuple[int, np.ndarray]]) -> Iterator[tuple]:
        points, directions, chosen = state.value
        losses, slopes = np.zeros((2, len(pairs), len(STEPS)))
        gradients = np.zeros(points.shape, dtype=np.float32)
        for label, x in blocks:
            mine = [i for i, pair in enumerate(pairs) if label in pair]
            if not mine:
                continue
            side = np.array([1.0 if pairs[i][1] == label else -1.0 for i in mine])
            at = (x @ points[mine, :-1].T + points[mine, -1]) * side
            along = (x @ directions[mine, :-1].T + directions[mine, -1]) * side
            for k, step in enumerate(STEPS):
                short = 1 - at - step * along
                losses[mine, k] += np.maximum(short, 0).sum(axis=0)
                slopes[mine, k] -= np.where(short > 0, along, 0).sum(axis=0)
            pull = np.where(at + chosen[mine] * along < 1, -side, 0).astype(np.float32)
            gradients[mine, :-1] += pull.T @ x
            gradients[mine, -1] += pull.sum(axis=0)
        yield losses, slopes, gradients

    return run


class _Search:
    """Limited-memory BFGS for one pair; a point is the weights followed by the intercept, which has no penalty."""

    def __init__(self, width: int, penalty: float, tol: float, max_iter: int):
        self.point, self.direction, self.step = np.zeros(width), np.zeros(width), 1.0
        self.penalty, self.tol, self.max_iter = penalty, tol, max_iter
        self.gradient, self.moves, self.values, self.settled, self.done = None, [], [], False, False

    def take(self, losses: np.ndarray, slopes: np.ndarray, gradient: np.ndarray) -> None:
        """Takes in one pass: moves to the tried step if it is good enough, else tries the best one measured."""
        w, d = self.point[:-1], self.direction[:-1]
        values = losses + self.penalty * (w @ w + 2 * STEPS * (w @ d) + STEPS**2 * (d @ d)) / 2
        slopes = slopes + self.penalty * (w @ d + STEPS * (d @ d))
        tried = int(np.argmin(np.abs(STEPS - self.step)))
        if self.gradient is not None and not self.settled:
            downhill = self.gradient @ self.direction
            lower = values <= self.values[-1] + 1e-4 * STEPS * downhill
            good = lower & (slopes >= 0.9 * downhill)
            if not lower.any():
                self.done = not self.moves
                self.moves = []
                self._turn()
                return
            if not good[tried]:
                self.step = STEPS[np.argmin(np.where(good if good.any() else lower, values, np.inf))]
                self.settled = True
                return
        self._move(values[tried], gradient)

    def _move(self, value: float, gradient: np.ndarray) -> None:
        change = self.step * self.direction
        self.point = self.point + change
        gradient = gradient + self.penalty * np.append(self.point[:-1], 0.0)
        if self.gradient is not None:
            bend = gradient - self.gradient
            if change @ bend > 1e-12 * (bend @ bend):
                self.moves = [*self.moves, (change, bend)][-HISTORY:]
        self.gradient = gradient
        self.values.append(value)
        stalled = len(self.values) > STALL_STEPS and self.values[-STALL_STEPS - 1] - value <= self.tol * self.values[0]
        self.done = stalled or len(self.values) > self.max_iter or not gradient.any()
        self._turn()

    def _turn(self) -> None:
        """The next direction: the gradient, bent by the latest moves."""
        q, used = -self.gradient, []
        for change, bend in reversed(self.moves):
            a = (change @ q) / (change @ bend)
            q = q - a * bend
            used.append(a)
        if self.moves:
            change, bend = self.moves[-1]
            q = q * (change @ bend) / (bend @ bend)
        for (change, bend), a in zip(self.moves, reversed(used)):
            q = q + change * (a - (bend @ q) / (change @ bend))
        self.direction, self.step, self.settled = q, 1.0, False


def separate_pairs(
    train: DataFrame, pairs: list[tuple[int, int]], c: float = 1.0, tol: float = 1e-3, max_iter: int = 3000
) -> dict[tuple[int, int], tuple[np.ndarray, float]]:
    """Weights and intercept of a linear SVM with penalty ``c`` per pair ``(a, b)`` of labels; positive values mean ``b``.

    ``train`` has ``label`` and ``vector``. Values are centred in the search (not in the result),
    which leaves the solution as it is and takes fewer passes.
    """
    sc = train.sparkSession.sparkContext
    blocks = class_blocks(train).persist()
    sums = blocks.map(lambda b: (b[0], (len(b[1]), b[1].sum(axis=0, dtype=np.float64)))).reduceByKey(_add).collectAsMap()
    rows = {pair: sum(sums[label][0] for label in pair) for pair in pairs}
    means = np.array([sum(sums[label][1] for label in pair) / rows[pair] for pair in pairs])
    searches = [_Search(means.shape[1] + 1, 1 / (c * rows[pair]), tol, max_iter) for pair in pairs]

    def uncentred(points: list[np.ndarray], of: list[int]) -> np.ndarray:
        out = np.array(points)
        out[:, -1] -= (out[:, :-1] * means[of]).sum(axis=1)
        return out

    while of := [i for i, s in enumerate(searches) if not s.done]:
        live = [searches[i] for i in of]
        state = sc.broadcast((
            uncentred([s.point for s in live], of).astype(np.float32),
            uncentred([s.direction for s in live], of).astype(np.float32),
            np.array([s.step for s in live]),
        ))
        losses, slopes, gradients = blocks.mapPartitions(_measure([pairs[i] for i in of], state)).treeReduce(_add)
        state.destroy()
        gradients = gradients.astype(np.float64)
        gradients[:, :-1] -= means[of] * gradients[:, -1:]
        for k, i in enumerate(of):
            n = rows[pairs[i]]
            searches[i].take(losses[k] / n, slopes[k] / n, gradients[k] / n)
    blocks.unpersist()
    found = uncentred([s.point for s in searches], list(range(len(pairs))))
    return {pair: (point[:-1], float(point[-1])) for pair, point in zip(pairs, found)}
