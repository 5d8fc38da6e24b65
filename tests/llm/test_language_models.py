"""Character models: counts, probabilities and held-out accuracy on made-up languages."""

import random
from collections import Counter

import numpy as np
import pytest

from hirepulse.llm import language_models as lm

SYLLABLES = {"aa": ["ka", "to", "mi", "ren", "sol"], "bb": ["schu", "ber", "gen", "ta", "ß"], "cc": ["né", "eau", "que", "ta", "mi"], "dd": ["лес", "да", "не", "мир", "то"]}


def made_up(lang, rng, words):
    return " ".join("".join(rng.choice(SYLLABLES[lang]) for _ in range(rng.randint(1, 3))) for _ in range(words))


@pytest.fixture(scope="module")
def docs(spark):
    rng = random.Random(3)
    rows = [(i, made_up(lang, rng, rng.randint(3, 60)), lang, "clash") for i, lang in enumerate(rng.choice(list(SYLLABLES)) for _ in range(1600))]
    rows += [(1600, None, "aa", None), (1601, "", "aa", None), (1602, "12 . 3!", "bb", None), (1603, made_up("aa", rng, 40_000), "aa", None), (1604, "ka to", None, None)]
    return spark.createDataFrame(rows + [(1605, "ta mi", "aa", None)] * 2 + [(None, "ka", "aa", None)], "doc_id long, text string, lang string, score string").repartition(3).cache()


@pytest.fixture(scope="module")
def model(docs):
    return lm.train(docs.where(~lm.held_out()))


def spelled(text):
    """A text as the models see it, letter by letter."""
    words = "".join(c if c.isalpha() else " " for c in text.lower()).split(" ")
    return " ".join(w for w in words if w)


def test_ngrams_follow_the_letters_of_each_text():
    texts = ["Ab, c!", "", "¡é", "7"]
    grams, sizes = lm.ngrams(texts)
    shown = ["".join(chr(int(g) >> 16 * k & 0xFFFF) or " " for k in (3, 2, 1, 0)).replace("\0", " ") for g in grams]
    assert shown == ["   a", "  ab", " ab ", "ab c", "b c ", "   é", "  é "]
    assert sizes.tolist() == [5, 0, 2, 0]


def test_pieces_hold_all_of_a_long_text(monkeypatch):
    monkeypatch.setattr(lm, "PIECE", 7)
    texts = ["abcdefghijklmnopqrst", None, "", "xyz"]
    held = ["", "", "", ""]
    for rows, group in lm.pieces(texts):
        for row, piece in zip(rows, group):
            held[row] += piece
    assert held == ["abcdefghijklmnopqrst", "", "", "xyz"]


def test_probabilities_are_kneser_ney(spark):
    text = "abab abc bca cab aab"
    rows = spark.createDataFrame([(i, text, "aa") for i in range(40)], "doc_id long, text string, lang string")
    model = lm.train(rows)
    copies = 40 - sum(r.n for r in rows.selectExpr(f"int(pmod(xxhash64(doc_id), {lm.ASIDE}) = 0) n").collect())
    full = " " * (lm.ORDER - 1) + text + " "
    counts = {lm.ORDER: Counter({g: copies * n for g, n in Counter(full[i : i + lm.ORDER] for i in range(len(full) - lm.ORDER + 1)).items()})}
    for k in range(lm.ORDER - 1, 0, -1):
        counts[k] = Counter(g[1:] for g in counts[k + 1])

    def probability(gram):
        k = len(gram)
        if not k:
            return 1 / (len(counts[1]) + 1)
        once, twice = (sum(n == m for n in counts[k].values()) for m in (1, 2))
        discount = max(0.1, once / (once + 2 * twice)) if once + twice else 0.5
        follow = {g: n for g, n in counts[k].items() if g[:-1] == gram[:-1]}
        if not follow:
            return probability(gram[1:])
        total = sum(follow.values())
        seen = lambda g: max(0, follow[g] - discount) / total if g in follow else 0
        return seen(gram) + (1 - sum(map(seen, follow))) * probability(gram[1:])

    for sample in ("abab abc", "cc ba", "az"):
        grams, _ = lm.ngrams([sample])
        padded = " " * (lm.ORDER - 1) + sample + " "
        want = [-np.log2(probability(padded[i : i + lm.ORDER])) for i in range(len(sample) + 1)]
        assert model.bits(grams)[:, 0] == pytest.approx(want, rel=1e-4)
    letters = np.array([ord(c) if c != " " else 0 for c in sorted(set(text))], np.uint64)
    context = np.uint64(ord("a") << 16)
    assert model.probabilities(letters | context, 2).sum() == pytest.approx(1, abs=0.05)


def test_held_out_documents_get_their_language(docs, model):
    found = {r.doc_id: r for r in lm.identify(docs, model).collect()}
    truth = {r.doc_id: r.lang for r in docs.where(lm.held_out()).where("doc_id < 1600").collect()}
    assert len(truth) > 300
    assert sum(found[i].lang_pred == lang for i, lang in truth.items()) >= 0.97 * len(truth)
    assert found[1603].lang_pred == "aa"
    assert all(0 <= r.score <= 1 for r in found.values())


def test_texts_without_letters_and_rejection(spark, docs, model):
    found = {r.doc_id: r for r in lm.identify(docs, model).collect()}
    assert [(found[i].lang_pred, found[i].score, found[i].rejected) for i in (1600, 1601, 1602)] == [("und", 0.0, True)] * 3
    assert lm.identify(docs, model).count() == docs.count()
    strange = spark.createDataFrame([(1, "xqzw vvkx wqqz jjxw " * 20)], "doc_id long, text string")
    assert lm.identify(strange, model).first().rejected
    known = lm.identify(docs.where("doc_id < 1600"), model)
    assert known.where("rejected").count() < 0.05 * known.count()


def test_empty_tables(docs):
    nothing = lm.train(docs.limit(0))
    assert lm.identify(docs.limit(0), nothing).count() == 0
    assert {r.lang_pred for r in lm.identify(docs.limit(5), nothing).collect()} == {"und"}
