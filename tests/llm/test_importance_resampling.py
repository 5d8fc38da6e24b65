"""Importance resampling against a plain computation on small rows."""

import math
import re
from collections import Counter
from hashlib import sha256
from zlib import crc32

import pytest

from hirepulse.llm import importance_resampling as ir

WORD = re.compile("[^\x00-\x2f\x3a-\x60\x7b-\x7f]+")


def runs(text, longest):
    words = WORD.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    return len(words), [" ".join(words[i : i + n]) for n in range(1, longest + 1) for i in range(len(words) - n + 1)]


def expected(rows, target, percent, longest, buckets, least, seed):
    place = lambda f: crc32(f.encode()) % buckets
    own, other = (Counter(place(f) for t in texts for f in runs(t, longest)[1]) for texts in ([t for _, t in rows], target))
    s, t = sum(own.values()), sum(other.values())
    gain = lambda b: math.floor(1000 * math.log((other[b] + 1) * (s + buckets) / ((own[b] + 1) * (t + buckets))))
    out, able = [], []
    for doc_id, text in rows:
        n_words, found = runs(text, longest)
        weight = sum(gain(place(f)) for f in found) // len(found) if found else 0
        h = int(sha256(f"{seed}:{doc_id}".encode()).hexdigest()[:8], 16)
        score = weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 2**32)))
        out.append((doc_id, len(found), weight, score))
        able += [(-score, doc_id)] if n_words >= least else []
    return out, sorted(able)[: len(able) * percent // 100]


@pytest.mark.parametrize("longest, percent, buckets", [(1, 10, 10_000), (3, 50, 64), (2, 100, 1000)])
def test_scores_and_ranks_match_a_plain_computation(spark, corpus, rows, longest, percent, buckets):
    target = [rows[5][1], "Of 3 words-or so, é É", None, ""]
    wanted = spark.createDataFrame([(str(i), t) for i, t in enumerate(target)], "name string, text string")
    got = ir.resample(corpus, wanted, "name", percent, longest, buckets, least_words=3)
    assert got.columns == ["doc_id", "n_features", "weight", "score", "rank"]
    out, drawn = expected(rows, target, percent, longest, buckets, 3, ir.SEED)
    found = [tuple(r) for r in got.collect()]
    assert sorted(r[:4] for r in found) == sorted(out)
    assert [(-r[3], r[0]) for r in sorted((r for r in found if r[4]), key=lambda r: r[4])] == drawn
    assert sorted(r[4] for r in found if r[4]) == list(range(1, len(drawn) + 1))


def test_texts_like_the_target_are_drawn_more_often(spark):
    texts = [(i, ("red blue green " if i % 2 else "one two three ") * 10) for i in range(400)]
    docs, like = spark.createDataFrame(texts, "doc_id long, text string"), spark.createDataFrame([("a", "one two three four " * 200)], "item_id string, text string")
    ranks = ir.resample(docs, like, "item_id", percent=25)
    drawn = ir.drawn_documents(docs, ranks)
    assert drawn.count() == 100
    assert drawn.where("doc_id % 2 = 0").count() > 90


def test_one_long_word_and_odd_rows(spark):
    docs = spark.createDataFrame([(1, "x" * 2_000_000), (2, "a b " * 300_000), (None, None), (3, " \n")], "doc_id long, text string")
    got = {r.doc_id: r.n_features for r in ir.resample(docs, docs.limit(0), "doc_id", words=2).collect()}
    assert got == {1: 1, 2: 1_199_999, None: 0, 3: 0}


def test_empty_tables(corpus, no_rows):
    assert ir.resample(no_rows, no_rows, "doc_id").count() == 0
    assert ir.resample(corpus, no_rows, "doc_id").count() == corpus.count()
