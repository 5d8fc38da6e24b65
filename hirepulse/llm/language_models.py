"""Language identification by character models, one for each language.

A text is lower-cased and every run of anything but letters becomes one space. The models
are interpolated Kneser-Ney models of up to four characters. Spark counts the n-grams of all
training documents; shorter ones are counted by the different characters before them. Four
16-bit character codes make up one 64-bit number, so a model is a few sorted arrays of such
numbers with the probabilities of all languages beside them. N-grams too rare to fit the
model give their share to the shorter ones.

The language whose model needs the fewest bits a character is chosen. How sure that choice
is, and from how many bits on a text is in none of the languages, is set on training
documents that the models haven't counted.
"""

from __future__ import annotations

import unicodedata
from collections.abc import Iterator
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from hirepulse.llm.near_duplicates import stored
from hirepulse.sources.tables import read_table

ORDER = 4
#: A model holds at most so many probabilities for each order, whatever the corpus and the number of languages.
MODEL_CELLS = 1 << 22
#: Characters that are worked on at once. A longer text is taken in pieces, each with a beginning of its own.
PIECE = 1 << 20
#: One document in so many is kept from the counts, for the calibration; at most so many of them are used there.
ASIDE, CALIBRATION_DOCS = 16, 5000
#: Share of texts in a known language that may be rejected.
REJECTED = 0.01
UNDETERMINED = "und"


@cache
def letter_codes() -> np.ndarray:
    """A 16-bit code for every letter and combining mark, 0 for all else; rare scripts beyond 16 bits share codes."""
    known = [c for c in range(0x110000) if chr(c).isalpha() or unicodedata.category(chr(c))[0] == "M"]
    codes = np.zeros(0x110000, np.uint16)
    codes[known] = [c if c < 0x10000 else 0xD800 + c % 0x800 for c in known]
    return codes


def ngrams(texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """The n-grams of ORDER characters, and how many each text has: one for every letter and every end of a word."""
    lowered = [t.lower() for t in texts]
    pad = "\0" * (ORDER - 1)
    raw = np.frombuffer("".join(f"{pad}{t}\0" for t in lowered).encode("utf-32-le", "surrogatepass"), np.uint32)
    codes = letter_codes()[raw]
    starts = np.cumsum([0, *(len(t) + ORDER for t in lowered)])
    keep = codes != 0
    keep[1:] |= codes[:-1] != 0
    for k in range(ORDER - 1):
        keep[starts[:-1] + k] = True
    sizes = np.diff(np.concatenate([[0], np.cumsum(keep)])[starts]) - (ORDER - 1)
    kept = codes[keep].astype(np.uint64)
    grams = np.zeros(max(0, len(kept) - ORDER + 1), np.uint64)
    for k in range(ORDER):
        grams = (grams << np.uint64(16)) | kept[k : k + len(grams)]
    within = np.ones(len(grams) + ORDER - 1, bool)
    ends = np.cumsum(sizes + ORDER - 1)
    for k in range(1, ORDER):
        within[ends - k] = False  # these would reach into the next text
    return grams[within[: len(grams)]], sizes


def pieces(texts: list[str | None]) -> Iterator[tuple[np.ndarray, list[str]]]:
    """Texts in groups of bounded length, each piece with the number of its row."""
    rows, group, length = [], [], 0
    for row, text in enumerate(texts):
        for at in range(0, len(text or ""), PIECE):
            rows.append(row)
            group.append(text[at : at + PIECE])
            length += len(group[-1])
            if length >= PIECE:
                yield np.array(rows), group
                rows, group, length = [], [], 0
    if group:
        yield np.array(rows), group


def count_ngrams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """How often each language's texts hold each n-gram; Spark adds up the counts of all groups."""
    for batch in batches:
        langs = np.array(batch.column("lang").to_pylist(), object)
        for rows, group in pieces(batch.column("text").to_pylist()):
            grams, sizes = ngrams(group)
            of = np.repeat(langs[rows], sizes)
            for lang in set(langs[rows]):
                found, n = np.unique(grams[of == lang], return_counts=True)
                yield pa.RecordBatch.from_arrays(
                    [pa.array([lang] * len(found), pa.string()), pa.array(found.view(np.int64)), pa.array(n, pa.int64())], ["lang", "gram", "n"]
                )


def low(order: int) -> int:
    """A mask for the last characters of an n-gram."""
    return (1 << 16 * order) - 1


class CharacterModels:
    """The models of all languages, from rows (lang, length, gram, share): each n-gram's discounted share of its context."""

    def __init__(self, rows: pa.Table, alphabet: int):
        langs = rows.column("lang").to_pylist()
        self.langs = sorted(set(langs))
        self.unseen = 1 / (alphabet + 1)
        self.grams, self.shares, self.contexts, self.rest = {}, {}, {}, {}
        number = {lang: i for i, lang in enumerate(self.langs)}
        of, length = np.array([number[lang] for lang in langs], np.int64), rows.column("length").to_numpy()
        gram, share = rows.column("gram").to_numpy().view(np.uint64), rows.column("share").to_numpy()
        for k in range(1, ORDER + 1):
            here = length == k
            grams, at = np.unique(gram[here], return_inverse=True)
            seen = np.zeros((len(grams), len(self.langs)))
            seen[at, of[here]] = share[here]
            contexts, inside = np.unique(grams >> np.uint64(16), return_inverse=True)
            rest = np.ones((len(contexts), len(self.langs)))
            np.subtract.at(rest, inside, seen)  # what discounts and rare n-grams leave goes to shorter ones
            rest = np.maximum(rest, 1e-9)
            full = seen + rest[inside] * self.probabilities(grams & np.uint64(low(k - 1)), k - 1)
            self.grams[k], self.shares[k], self.contexts[k], self.rest[k] = grams, full.astype(np.float32), contexts, rest.astype(np.float32)
        self.logs = -np.log2(self.shares[ORDER])
        self.sharpness, self.usual, self.limit = 1.0, {}, np.inf

    def probabilities(self, grams: np.ndarray, order: int) -> np.ndarray:
        """Probability of each n-gram's last character after the others, by language."""
        if order == 0:
            return np.full((len(grams), len(self.langs)), self.unseen)
        at, known = find(self.grams[order], grams)
        out = self.shares[order][at]
        if not known.all():
            out[~known] = self.shorter(grams[~known], order)
        return out

    def shorter(self, grams: np.ndarray, order: int) -> np.ndarray:
        """Probabilities of n-grams that no model of this order has."""
        at, known = find(self.contexts[order], grams >> np.uint64(16))
        weight = np.where(known[:, None], self.rest[order][at], 1)
        return weight * self.probabilities(grams & np.uint64(low(order - 1)), order - 1)

    def bits(self, grams: np.ndarray) -> np.ndarray:
        """Bits that each n-gram's last character takes in every language."""
        at, known = find(self.grams[ORDER], grams)
        out = self.logs[at]
        out[~known] = -np.log2(self.shorter(grams[~known], ORDER))
        return out

    def measure(self, texts: list[str | None]) -> tuple[np.ndarray, np.ndarray]:
        """Characters of each text, and the bits a character it takes in every language."""
        total, count = np.zeros((len(texts), len(self.langs))), np.zeros(len(texts), np.int64)
        for rows, group in pieces(texts):
            grams, sizes = ngrams(group)
            sums = np.concatenate([np.zeros((1, len(self.langs))), np.cumsum(self.bits(grams), 0, np.float64)])
            ends = np.cumsum(sizes)
            np.add.at(total, rows, sums[ends] - sums[ends - sizes])
            np.add.at(count, rows, sizes)
        return count, total / np.maximum(1, count)[:, None]

    def calibrate(self, langs: list[str], count: np.ndarray, bits: np.ndarray) -> None:
        """Set the sharpness of the scores and the limit of rejection on texts of known language."""
        truth = np.array([self.langs.index(lang) for lang in langs])
        if not len(truth):
            return
        loss = {s: -np.log(self.posterior(count, bits, s)[np.arange(len(truth)), truth] + 1e-12).mean() for s in 2.0 ** np.arange(-8, 1)}
        self.sharpness = min(loss, key=loss.get)
        own = bits[np.arange(len(truth)), truth]
        mean = np.array([own[truth == i].mean() if (truth == i).any() else own.mean() for i in range(len(self.langs))])
        # short texts differ more from their language's mean: variance = a + b / characters, fitted on its long half and its short half
        square, long = (own - mean[truth]) ** 2, count >= np.median(count)
        a = square[long].mean() + 1e-6
        b = np.maximum(0, (square - a) * count)[~long].mean() if not long.all() else 0.0
        self.usual = {"mean": mean, "a": a, "b": b}
        self.limit = np.quantile(self.excess(count, own, truth), 1 - REJECTED)

    def posterior(self, count: np.ndarray, bits: np.ndarray, sharpness: float) -> np.ndarray:
        """Probability of each language, if all were as common."""
        power = np.exp2(-sharpness * count[:, None] * (bits - bits.min(1, keepdims=True)))
        return power / power.sum(1, keepdims=True)

    def excess(self, count: np.ndarray, bits: np.ndarray, lang: np.ndarray) -> np.ndarray:
        """Deviations by which texts take more bits than is usual in a language."""
        return (bits - self.usual["mean"][lang]) / np.sqrt(self.usual["a"] + self.usual["b"] / np.maximum(1, count))

    def choose(self, texts: list[str | None]) -> tuple[list[str], np.ndarray, np.ndarray]:
        """Language, score and rejection of each text; without a letter, or without any model: UNDETERMINED, 0, rejected."""
        spoken = np.array([any(map(str.isalpha, t or "")) for t in texts], bool)
        if not self.langs:
            return [UNDETERMINED] * len(texts), np.zeros(len(texts)), np.ones(len(texts), bool)
        count, bits = self.measure(texts)
        best = bits.argmin(1)
        score = self.posterior(count, bits, self.sharpness).max(1)
        rejected = self.excess(count, bits.min(1), best) > self.limit if self.usual else np.zeros(len(texts), bool)
        return [self.langs[i] if s else UNDETERMINED for i, s in zip(best, spoken)], score * spoken, rejected | ~spoken


def find(values: np.ndarray, wanted: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Places in a sorted array, and whether the value there is the wanted one."""
    at = np.minimum(np.searchsorted(values, wanted), len(values) - 1)
    return at, values[at] == wanted


def discounted(counts: DataFrame, order: int, languages: int) -> DataFrame:
    """Each n-gram's discounted share of its context, for those common enough to fit the model."""
    every, context = Window.partitionBy("lang"), Window.partitionBy("lang", "context")
    totals = counts.groupBy("lang").agg(F.sum("n").alias("total"), F.count_if(F.col("n") == 1).alias("once"), F.count_if(F.col("n") == 2).alias("twice"))
    discount = F.greatest(F.lit(0.1), F.coalesce(F.try_divide("once", F.col("once") + 2 * F.col("twice")), F.lit(0.5)))
    rows = counts.withColumn("context", F.shiftrightunsigned("gram", 16)).withColumn("all", F.sum("n").over(context))
    return rows.join(totals, "lang").where(F.col("n") * MODEL_CELLS >= F.col("total") * languages**2).select(
        "lang", F.lit(order).alias("length"), "gram", (F.greatest(F.lit(0), F.col("n") - discount) / F.col("all")).alias("share")
    )


def train(docs: DataFrame) -> CharacterModels:
    """Models of all languages in ``lang``, from every document that has a text and a language."""
    labelled = docs.select("doc_id", "text", "lang").where("text is not null and lang is not null")
    aside = F.pmod(F.xxhash64("doc_id"), F.lit(ASIDE)) == 0
    counts = stored(
        labelled.where(~aside).select("lang", "text").mapInArrow(count_ngrams, "lang string, gram bigint, n bigint").groupBy("lang", "gram").agg(F.sum("n").alias("n")),
        "character-ngrams",
    )
    languages = max(1, counts.select("lang").distinct().count())
    levels, level = [discounted(counts, ORDER, languages)], counts
    for order in range(ORDER - 1, 0, -1):
        level = level.groupBy("lang", F.col("gram").bitwiseAND(F.lit(low(order))).alias("gram")).agg(F.count("*").alias("n"))
        levels.append(discounted(level, order, languages))
    rows = levels[0]
    for more in levels[1:]:
        rows = rows.union(more)
    model = CharacterModels(rows.toArrow(), level.select("gram").distinct().count())
    if model.langs:
        tried = measured(labelled.where(aside & F.col("lang").isin(model.langs)), model).orderBy(F.xxhash64("doc_id"), "doc_id").limit(CALIBRATION_DOCS).collect()
        model.calibrate([r["lang"] for r in tried], np.array([r["characters"] for r in tried]), np.array([r["bits"] for r in tried]))
    return model


def measured(docs: DataFrame, model: CharacterModels) -> DataFrame:
    """doc_id, lang, characters and bits a character in every language, for texts with a letter."""
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            count, bits = shared.value.measure(batch.column("text").to_pylist())
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), batch.column("lang"), pa.array(count), pa.array(list(bits), pa.list_(pa.float64()))], ["doc_id", "lang", "characters", "bits"]
            )

    return docs.select("doc_id", "lang", "text").mapInArrow(measure, "doc_id bigint, lang string, characters bigint, bits array<double>").where("characters > 0")


def identify(docs: DataFrame, model: CharacterModels) -> DataFrame:
    """One row a document: doc_id, lang_pred, score (0 to 1), rejected.

    The whole text counts. A text that is null or has no letter is UNDETERMINED with score 0
    and rejected; so is every text if no language was learned. Other texts get the likeliest
    language, and ``rejected`` says that they don't look like that language either. Repeated
    rows are judged alike.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def choose(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            langs, scores, rejected = shared.value.choose(batch.column("text").to_pylist())
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(langs, pa.string()), pa.array(scores, pa.float64()), pa.array(rejected, pa.bool_())],
                ["doc_id", "lang_pred", "score", "rejected"],
            )

    return docs.select("doc_id", "text").mapInArrow(choose, "doc_id bigint, lang_pred string, score double, rejected boolean")


def held_out() -> Column:
    """True for the quarter of documents that training never sees."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % 4 == 2, F.lit(False))


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Language of every document, learned from the documents outside the held-out quarter."""
    docs = read_table(spark, data_dir, "documents")
    found = identify(docs, train(docs.where(~held_out())))
    return found.select("doc_id", held_out().alias("held_out"), "lang_pred", "score", "rejected")
