"""Toxicity score: subword embeddings averaged into a linear softmax.

A text is the bag of the character sequences of its words, word ends included. Each
sequence has an embedding; their average feeds a softmax over the two classes. Embeddings
and softmax are trained jointly. A misspelt or inflected word shares most sequences with
the words seen in training, so it counts like them.

For scoring, an embedding matters only through its part along the softmax weights, so the
trained model is one number per sequence and a text's value is their mean.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hirepulse.llm.buffers import LOWER, Stretches, blocks
from hirepulse.llm.labelled import Calibration, fit_on_sample, held_out
from hirepulse.sources.tables import read_table

#: Bytes of a character sequence.
LENGTHS = (4, 6, 8)
#: Embeddings are shared by the sequences that hash to the same bucket of so many bits.
BUCKET_BITS = 19
DIMENSIONS = 8
EPOCHS = 6
#: Few words of a toxic text are toxic; the average is stretched so that these still decide.
STRETCH = 100.0
#: Share of all sequences at which one counts half.
RARE = 1e-4
RATE = 1.0
DAMPING = 0.1
TOXIC_FROM = 0.5

_TO_LETTERS = LOWER.copy()
_TO_LETTERS[[b for b in range(128) if not chr(b).isalnum()]] = 32


def sequences(data: np.ndarray, offsets: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """For every length: which starts have a sequence within one word, its ends included, and the buckets."""
    data = _TO_LETTERS[data]
    sums, inverses = Stretches(data).sums, Stretches._inverses
    ends = data == 32
    ends[offsets[1:-1][offsets[1:-1] < len(data)]] = True  # no sequence crosses into the next text
    breaks = np.concatenate([[0], np.cumsum(ends, dtype=np.int32)])
    for n in LENGTHS:
        size = max(0, len(data) - n + 1)
        inside = breaks[n - 1 : n - 1 + size] == breaks[1 : 1 + size]
        hashes = (sums[n : n + size] - sums[:size]) * inverses[:size] * np.uint64(0xD6E8FEB86659FD93)
        yield inside, (hashes >> np.uint64(64 - BUCKET_BITS)).astype(np.int32)


def bags(texts: list[str]) -> list[tuple[np.ndarray, np.ndarray]]:
    """Distinct buckets of each text and the share that each has."""
    out = []
    for text in texts:
        data = np.frombuffer((text or "").encode(), np.uint8)
        found = np.concatenate([b[inside] for inside, b in sequences(data, np.array([0, len(data)]))])
        ids, counts = np.unique(found, return_counts=True)
        out.append((ids, (counts / max(1, len(found))).astype(np.float32)))
    return out


class ToxicityModel:
    """Fit on texts and labels; ``values`` gives the raw value of every text of a column."""

    def __init__(self, texts: list[str], labels: np.ndarray, share: float):
        bag, part = bags(texts), np.arange(len(texts)) % 5 != 0  # a fifth is kept for the calibration
        train = np.flatnonzero(part)
        usual = np.full(1 << BUCKET_BITS, 1e-9, np.float32)
        for i in train:
            usual[bag[i][0]] += bag[i][1] / len(train)
        weight = RARE / (RARE + usual)  # what every text has says little
        rng = np.random.default_rng(11)
        embeddings = rng.normal(0, 0.01, (1 << BUCKET_BITS, DIMENSIONS)).astype(np.float32)
        softmax, bias = rng.normal(0, 0.5, (DIMENSIONS, 2)).astype(np.float32), np.zeros(2, np.float32)
        balance = [len(train) / (2 * max(1, (labels[train] == y).sum())) for y in (0, 1)]
        for epoch in range(EPOCHS):
            rate = RATE * (1 - epoch / EPOCHS)
            for i in rng.permutation(train):
                ids, shares = bag[i]
                pull = STRETCH * shares * weight[ids]
                hidden = pull @ embeddings[ids]
                error = np.exp(hidden @ softmax + bias - (hidden @ softmax + bias).max())
                error /= error.sum()
                error[int(labels[i])] -= 1
                error *= balance[int(labels[i])]
                embeddings[ids] -= rate / (pull @ pull + DAMPING) * np.outer(pull, softmax @ error)
                softmax -= 0.01 * rate * np.outer(hidden, error)
                bias -= 0.01 * rate * error
        self.table = (STRETCH * weight * (embeddings @ (softmax[:, 1] - softmax[:, 0]))).astype(np.float32)
        rest = np.flatnonzero(~part)
        raw = np.array([counts @ self.table[ids] for ids, counts in (bag[i] for i in rest)]).reshape(-1, 1)
        self.calibration = Calibration(raw, labels[rest], share)

    def values(self, texts: pa.Array) -> np.ndarray:
        out = [np.zeros(0)]
        for block in blocks(texts):
            total, count = np.zeros(len(block.data) + 1), np.zeros(len(block.data) + 1, np.int64)
            for inside, found in sequences(block.data, block.offsets):
                total[1 : len(found) + 1] += self.table[found] * inside
                count[1 : len(found) + 1] += inside
            total, count = np.cumsum(total)[block.offsets], np.cumsum(count)[block.offsets]
            out.append(np.diff(total) / np.maximum(1, np.diff(count)))
        return np.concatenate(out)

    def __call__(self, texts: pa.Array) -> np.ndarray:
        return self.calibration(self.values(texts).reshape(-1, 1))


def train(docs: DataFrame, labels: DataFrame) -> ToxicityModel:
    """Fit on a bounded sample of the labelled documents outside the held-out part."""
    return fit_on_sample(docs, labels, "toxic", ToxicityModel)


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """One row a document: doc_id, held_out, score (higher: more toxic), predicted (1 from TOXIC_FROM on).

    The whole text counts; null counts as empty and gets the score of an empty text.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def scored(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            scores = pa.array(shared.value(batch.column("text")), pa.float64())
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), scores], ["doc_id", "score"])

    return docs.select("doc_id", "text").mapInArrow(scored, "doc_id bigint, score double").select(
        "doc_id", held_out().alias("held_out"), "score", (F.col("score") >= TOXIC_FROM).cast("int").alias("predicted")
    )


def without_toxic(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """The documents that score below TOXIC_FROM, with all their columns, in one pass."""
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def clean(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield batch.filter(pa.array(shared.value(batch.column("text")) < TOXIC_FROM, pa.bool_()))

    return docs.mapInArrow(clean, docs.schema)


def document_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity score of every document, learned from the labelled ones."""
    docs = read_table(spark, data_dir, "documents")
    return score_toxicity(docs, train(docs, read_table(spark, data_dir, "labels")))
