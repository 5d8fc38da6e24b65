import random

import pytest

SCHEMA = "doc_id long, text string, lang string, source string, size string, shard string"


@pytest.fixture(scope="session")
def corpus(spark):
    """Made-up documents: copies, near copies, shared passages, and odd rows."""
    rng = random.Random(7)
    words = ["".join(rng.choice("abcdeéß") for _ in range(rng.randint(2, 7))) for _ in range(400)]
    prose = lambda n: " ".join(rng.choice(words) for _ in range(n))
    passage = prose(70)
    texts = [prose(rng.randint(3, 150)) for _ in range(40)]
    texts += [texts[3], texts[3].upper(), f"{prose(20)} {passage} {prose(9)}", f"{passage}. {prose(30)}", f"{passage} {passage}"]
    for near in range(6):
        changed = texts[5 + near].split(" ") + prose(80).split(" ")
        texts.append(" ".join(changed))
        changed[near * 3 % len(changed)] = "changed"
        texts.append(" ".join(changed))
    texts += [None, "", " \t\n", "one", "one", prose(5000), "Released under the MIT License.", "the general public license, an Apache  license"]
    rows = [(i * 3 % 997, t, "xx", f"s{i % 4}" if i % 9 else None, "clash", "clash") for i, t in enumerate(texts)]
    return spark.createDataFrame(rows + [(2000, "same row twice", "xx", None, None, None)] * 2, SCHEMA).repartition(3).cache()


@pytest.fixture(scope="session")
def rows(corpus):
    return [(r.doc_id, r.text) for r in corpus.collect()]


@pytest.fixture(scope="session")
def no_rows(spark):
    return spark.createDataFrame([], SCHEMA)
