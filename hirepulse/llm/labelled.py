"""Labelled texts for training, and the calibration that both text classifiers share."""

from __future__ import annotations

import pickle
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: One document in so many is held out of all training.
FOLDS = 5
#: Labelled documents that a model is fitted on at most, half of each class where there are enough.
SAMPLE_DOCS = 3000


def held_out(doc_id: Column | str = "doc_id") -> Column:
    """True for the documents that training never sees."""
    return F.coalesce(F.crc32(F.col(doc_id).cast("string").cast("binary")) % FOLDS == 0, F.lit(False))


def fit_on_sample(docs: DataFrame, labels: DataFrame, label: str, build: Callable, limit: int = SAMPLE_DOCS):
    """Fit ``build(texts, labels, share of label 1)`` on the whole texts of a bounded sample outside the held-out part.

    The fit runs in one task, so that the driver only ever holds the finished model. Documents
    are drawn by their ids; a rerun takes the same ones in the same order.
    """
    drawn = F.xxhash64(F.lit(label), "doc_id")
    open_labels = labels.where(F.col(label).isin(0, 1) & ~held_out() & F.col("doc_id").isNotNull()).groupBy("doc_id").agg(F.max(label).alias("y"))
    halves = [open_labels.where(F.col("y") == y).orderBy(drawn, "doc_id").limit(limit // 2) for y in (0, 1)]
    sample = (
        docs.select("doc_id", "text").where("text is not null")
        .join(F.broadcast(halves[0].union(halves[1])), "doc_id")
        .select("doc_id", drawn.alias("turn"), "y", "text")
    )
    share = share_of_ones(labels, label)

    def fit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = sorted((r["turn"], r["doc_id"], r["text"], r["y"]) for b in batches for r in b.to_pylist())
        model = build([r[2] for r in rows], np.array([r[3] for r in rows], float), share)
        yield pa.RecordBatch.from_arrays([pa.array([pickle.dumps(model)], pa.binary())], ["model"])

    fitted = sample.repartition(1).mapInArrow(fit, "model binary").first()
    return pickle.loads(fitted["model"]) if fitted else build([], np.zeros(0), share)


class Calibration:
    """Logistic curve from raw values to the probability of label 1 at the given share of that label."""

    def __init__(self, x: np.ndarray, y: np.ndarray, share: float):
        self.mean, self.scale = (x.mean(0), x.std(0) + 1e-9) if len(x) else (0.0, 1.0)
        self.weights, self.bias = np.zeros(x.shape[1]), float(np.log(share / (1 - share)))
        if len(set(y.tolist())) < 2:
            return
        z = np.column_stack([(x - self.mean) / self.scale, np.ones(len(x))])
        balance = np.where(y == 1, share / y.mean(), (1 - share) / (1 - y.mean()))
        w = np.zeros(z.shape[1])
        ridge = np.diag([1e-3 * len(x)] * x.shape[1] + [1e-6])
        for _ in range(60):
            p = 1 / (1 + np.exp(-np.clip(z @ w, -30, 30)))
            slope = (z * (balance * (p - y))[:, None]).sum(0) + ridge @ w
            step = np.linalg.solve((z.T * (balance * p * (1 - p) + 1e-6)) @ z + ridge, slope)
            w -= step * min(1.0, 2.0 / (np.linalg.norm(step) + 1e-12))  # short steps keep separable classes from diverging
        self.weights, self.bias = w[:-1], float(w[-1])

    def __call__(self, x: np.ndarray) -> np.ndarray:
        return 1 / (1 + np.exp(-np.clip((x - self.mean) / self.scale @ self.weights + self.bias, -30, 30)))


def share_of_ones(labels: DataFrame, label: str) -> float:
    """Share of label 1 among all labelled rows outside the held-out part, kept off 0 and 1."""
    counts = labels.where(F.col(label).isin(0, 1) & ~held_out()).agg(F.count("*").alias("n"), F.sum(label).alias("ones")).first()
    return ((counts["ones"] or 0) + 1) / (counts["n"] + 2)
