"""Quality score from compression: does a text look more like good or like bad documents?

Two zstandard dictionaries are built, one from texts labelled good and one from texts
labelled bad. A text is compressed in short pieces with each; the dictionary that knows
its kind of writing gives the smaller size. The difference of the sizes over the length
of the text, calibrated on labelled texts, is the score. Pieces are short so that a long
text can't become its own dictionary.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import zstandard as zstd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hirepulse.llm.labelled import Calibration, fit_on_sample, held_out
from hirepulse.sources.tables import read_table

PIECE_BYTES = 1024
DICTIONARY_BYTES = 112 << 10
#: Predicted good from this score on.
GOOD_FROM = 0.3


class CompressionModel:
    """Fit on texts and labels; call on texts for scores from 0 to 1."""

    def __init__(self, texts: list[str], labels: np.ndarray, share: float):
        half = np.arange(len(texts)) % 2 == 0  # one half for the dictionaries, the other for the calibration
        self.dictionaries = [self._dictionary([t for t, y, h in zip(texts, labels, half) if h and y == label]) for label in (0, 1)]
        self._compressors = None
        rest = [t for t, h in zip(texts, half) if not h]
        self.calibration = Calibration(self.features(rest), labels[~half], share)

    @staticmethod
    def _dictionary(texts: list[str]) -> bytes:
        """All texts if they fit, else the passages that zstandard's trainer finds most useful for the pieces of all of them."""
        whole = [t.encode() for t in texts]
        if sum(map(len, whole)) <= DICTIONARY_BYTES:
            return b"".join(whole) or b"\n" * 64
        pieces = [data[at : at + PIECE_BYTES] for data in whole for at in range(0, len(data), PIECE_BYTES)]
        return zstd.train_dictionary(DICTIONARY_BYTES, pieces, k=PIECE_BYTES, d=8).as_bytes()

    def __getstate__(self) -> dict:
        return self.__dict__ | {"_compressors": None}

    def features(self, texts: list[str]) -> np.ndarray:
        """Size by the bad dictionary less that by the good one, over the length; the ratio of compression; their products."""
        if self._compressors is None:
            raw = [zstd.ZstdCompressionDict(d, dict_type=zstd.DICT_TYPE_RAWCONTENT) for d in self.dictionaries]
            options = {"level": 3, "write_checksum": False, "write_content_size": False, "write_dict_id": False}
            for d in raw:
                d.precompute_compress(level=3)
            self._compressors = [zstd.ZstdCompressor(dict_data=d, **options) for d in raw]
        bad, good = self._compressors
        out = np.zeros((len(texts), 2))
        for i, text in enumerate(texts):
            data = (text or "").encode()
            pieces = [data[at : at + PIECE_BYTES] for at in range(0, len(data), PIECE_BYTES)]
            by_bad, by_good = (sum(len(c.compress(p)) for p in pieces) for c in (bad, good))
            out[i] = (by_bad - by_good) / (len(data) + 16), (by_bad + by_good) / (2 * len(data) + 16)
        gain, ratio = 10 * out.T
        return np.column_stack([gain, ratio, gain * gain, gain * ratio, ratio * ratio])

    def __call__(self, texts: list[str]) -> np.ndarray:
        return self.calibration(self.features(texts))


def train(docs: DataFrame, labels: DataFrame) -> CompressionModel:
    """Fit on a bounded sample of the labelled documents outside the held-out part."""
    return fit_on_sample(docs, labels, "quality", CompressionModel)


def score_quality(docs: DataFrame, model: CompressionModel) -> DataFrame:
    """One row a document: doc_id, held_out, score (higher: better), predicted (1 from GOOD_FROM on).

    The whole text is compressed; null counts as empty and gets the score of an empty text.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def scored(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            scores = np.concatenate([shared.value(batch.column("text")[i : i + 500].to_pylist()) for i in range(0, len(batch), 500)] or [np.zeros(0)])
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(scores, pa.float64())], ["doc_id", "score"])

    return docs.select("doc_id", "text").mapInArrow(scored, "doc_id bigint, score double").select(
        "doc_id", held_out().alias("held_out"), "score", (F.col("score") >= GOOD_FROM).cast("int").alias("predicted")
    )


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality score of every document, learned from the labelled ones."""
    docs = read_table(spark, data_dir, "documents")
    return score_quality(docs, train(docs, read_table(spark, data_dir, "labels")))
