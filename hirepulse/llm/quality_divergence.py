"""Quality rules: texts that don't write like any language of the corpus are dropped.

Plain rules come first: too few words, or too many words in repeated passages. The others
are compared with references, two histograms for each language of the corpus: kinds of
characters, and the language's common words. The distance is the Jensen-Shannon distance
(0 alike, 1 nothing in common) to the nearest reference. Short texts have ragged
histograms by chance, so each comparison needs a minimum length.
"""

from __future__ import annotations

import re
from collections import Counter, defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hirepulse.llm.near_duplicates import stored
from hirepulse.sources.tables import read_table

WORD = re.compile("[^\x20\x09-\x0D]+")
SYMBOLS = "#*$%&|<>"
MIN_WORDS = 10
#: Most words, in hundredths, that may stand in repeated windows of REPEAT_WINDOW words.
MOST_REPEATED_PERCENT, REPEAT_WINDOW = 20, 5
#: A word is common if it makes up so much of a language's words.
COMMON_SHARE = 0.005
#: Each distance is judged from so many characters or words on, and fails above the limit.
MIN_CHARS_JUDGED, CHARS_LIMIT = 100, 0.25
MIN_WORDS_JUDGED, WORDS_LIMIT = 50, 0.45

#: Kinds of bytes: small and capital letters, digits, breaks, sentence marks, other marks, beyond ASCII; 7 is not counted.
_KINDS = np.array(
    [0 if c.islower() else 1 if c.isupper() else 2 if c.isdigit() else 3 if c.isspace() else 4 if c in ".,;:'\"-?()" else 5 for c in map(chr, range(128))]
    + [7] * 64 + [6] * 64
)


def character_kinds(text: str) -> np.ndarray:
    return np.bincount(_KINDS[np.frombuffer(text.encode(), np.uint8)], minlength=8)[:7]


def text_rules(text: str | None) -> tuple[int, int, int, int, int]:
    """n_words, word_chars, n_symbols, n_dup_lines, n_repeat_words of a text; null has none of each."""
    text = text or ""
    words = WORD.findall(text)
    lines = [line for line in text.split("\n") if WORD.search(line)]
    windows = list(zip(*(words[k:] for k in range(REPEAT_WINDOW))))
    repeated = 0
    if len(set(windows)) < len(windows):
        counts, covered = Counter(windows), 0
        for at, window in enumerate(windows):
            if counts[window] > 1:
                repeated += at + REPEAT_WINDOW - max(at, covered)
                covered = at + REPEAT_WINDOW
    return len(words), sum(map(len, words)), sum(map(text.count, SYMBOLS)), len(lines) - len(set(lines)), repeated


def count_features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Character kinds and words of each language in a batch, all counted: which words are common shows only in the sums."""
    for batch in batches:
        words, kinds = defaultdict(Counter), defaultdict(lambda: np.zeros(7, np.int64))
        for lang, text in zip(batch.column("lang").to_pylist(), batch.column("text").to_pylist()):
            words[lang].update(WORD.findall(text or ""))
            kinds[lang] += character_kinds(text or "")
        rows = []
        for lang, counter in words.items():
            rows += [(lang, "word", w, n) for w, n in counter.items()]
            rows += [(lang, "words", "", counter.total())] + [(lang, "kind", str(k), int(n)) for k, n in enumerate(kinds[lang])]
        columns = list(zip(*rows)) or [()] * 4
        yield pa.RecordBatch.from_arrays(
            [pa.array(c, k) for c, k in zip(columns, [pa.string()] * 3 + [pa.int64()])], ["lang", "what", "name", "n"]
        )


class References:
    """Histograms of every language of a corpus."""

    def __init__(self, docs: DataFrame):
        counts = stored(
            docs.where("lang is not null").select("lang", "text").mapInArrow(count_features, "lang string, what string, name string, n bigint")
            .groupBy("lang", "what", "name").agg(F.sum("n").alias("n")),
            "language-counts",
        )
        totals = counts.where("what = 'words'").select("lang", F.col("n").alias("total"))
        common = counts.join(totals, "lang").where((F.col("what") != "word") | (F.col("n") >= F.col("total") * COMMON_SHARE))
        table = defaultdict(dict)
        for row in common.collect():  # some 200 rows a language
            table[row["lang"]][row["what"], row["name"]] = row["n"]
        langs = [table[lang] for lang in sorted(table) if table[lang]["words", ""]]
        self.words = {w: i for i, w in enumerate(sorted({name for t in langs for what, name in t if what == "word"}))}
        self.kind_shares = np.array([[t["kind", str(k)] for k in range(7)] for t in langs], float).reshape(-1, 7)
        self.word_shares = np.zeros((len(langs), len(self.words) + 1))
        for shares, t in zip(self.word_shares, langs):
            for (what, name), n in t.items():
                if what == "word":
                    shares[self.words[name]] = n
            shares[-1] = t["words", ""] - shares.sum()

    def distances(self, text: str) -> tuple[float, float]:
        """Distance of the characters and of the common words to the nearest language."""
        words = np.bincount([self.words.get(w, len(self.words)) for w in WORD.findall(text)] or [0], minlength=len(self.words) + 1)
        return nearest(character_kinds(text), self.kind_shares), nearest(words, self.word_shares)


def nearest(counts: np.ndarray, references: np.ndarray) -> float:
    """Least Jensen-Shannon distance to a reference; 0 if there is none."""
    if not len(references) or not counts.sum():
        return 0.0
    p, q = counts / counts.sum(), references / references.sum(1, keepdims=True)
    m = (p + q) / 2
    bits = lambda x: np.where(x > 0, x * np.log2(np.maximum(x, 1e-300) / np.maximum(m, 1e-300)), 0).sum(1)
    return float(np.sqrt(max(0.0, ((bits(np.broadcast_to(p, q.shape)) + bits(q)) / 2).min())))


_RESULT = (
    "doc_id bigint, n_words bigint, word_chars bigint, n_symbols bigint, n_dup_lines bigint, n_repeat_words bigint,"
    " base_failed boolean, kept boolean, char_distance double, word_distance double"
)


def apply_rules(docs: DataFrame, references: References) -> DataFrame:
    """One row a document with its counts, base_failed, kept and both distances.

    A null text has no words and fails. Repeated rows stay.
    """
    shared = docs.sparkSession.sparkContext.broadcast(references)

    def judged(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for text in batch.column("text"):
                text = text.as_py() or ""
                counts = text_rules(text)
                failed = counts[0] < MIN_WORDS or 100 * counts[4] > MOST_REPEATED_PERCENT * counts[0]
                chars, words = shared.value.distances(text)
                odd = len(text) >= MIN_CHARS_JUDGED and chars > CHARS_LIMIT or counts[0] >= MIN_WORDS_JUDGED and words > WORDS_LIMIT
                rows.append((*counts, failed, not failed and not odd, chars, words))
            columns = list(zip(*rows)) or [()] * 9
            kinds = [pa.int64()] * 5 + [pa.bool_()] * 2 + [pa.float64()] * 2
            names = [field.split()[0] for field in _RESULT.split(",")]
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), *(pa.array(c, k) for c, k in zip(columns, kinds))], names)

    return docs.select("doc_id", "text").mapInArrow(judged, _RESULT)


def document_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which documents read like prose of the corpus's languages."""
    docs = read_table(spark, data_dir, "documents")
    return apply_rules(docs, References(docs))
