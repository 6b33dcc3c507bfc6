"""Column helpers shared by the operators."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body(value)`` with ``value`` computed once per row.

    Spark copies an expression into every place that refers to it, so a row maximum used inside
    a per-element function would be searched again for each element. A lambda variable is not copied.
    """
    return F.transform(F.array(value), body)[0]


def softmax(scores: Column) -> Column:
    """Probabilities of an array of scores; adding a constant to all scores changes nothing."""
    powers = let(F.array_max(scores), lambda top: F.transform(scores, lambda s: F.exp(s - top)))
    return let(
        powers,
        lambda p: let(F.aggregate(p, F.lit(0.0), lambda total, x: total + x), lambda total: F.transform(p, lambda x: x / total)),
    )
