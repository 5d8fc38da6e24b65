"""All stages of the corpus pipeline on documents that the test makes up."""

import random
from collections import Counter

import pytest

import corpus_pipeline

CLEAN, TOXIC, COPIES, NEAR, LEAKED = range(0, 300), range(1000, 1060), range(2000, 2005), range(3000, 3003), range(4000, 4004)


@pytest.fixture()
def tables(spark, scratch):
    rng = random.Random(11)
    kind = ["".join(rng.choice("aeioulmnrst") for _ in range(rng.randint(3, 8))) for _ in range(600)]
    rude = ["".join(rng.choice("xzqkgu") for _ in range(rng.randint(4, 7))) for _ in range(40)]  # stand-ins for toxic words
    prose = lambda n, words=kind: " ".join(rng.choice(words) for _ in range(n))
    item = prose(30)
    texts = {i: prose(60) for i in CLEAN} | {i: prose(40, kind[:100] + rude * 5) for i in TOXIC}
    texts |= {i: texts[7] for i in COPIES} | {i: f"{texts[8]} {prose(2)}" for i in NEAR} | {i: f"{prose(30)} {item} {prose(30)}" for i in LEAKED}
    texts |= {5000: None, 5001: ""}
    docs = [(i, t, "xx", f"s{i % 3}") for i, t in texts.items()]
    spark.createDataFrame(docs, "doc_id long, text string, lang string, source string").write.parquet(f"{scratch}/documents.parquet")
    labels = [(i, 1, int(i in TOXIC)) for i in [*CLEAN, *TOXIC]]
    spark.createDataFrame(labels, "doc_id long, quality int, toxic int").write.parquet(f"{scratch}/labels.parquet")
    spark.createDataFrame([(1, item)], "item_id long, text string").write.parquet(f"{scratch}/benchmark.parquet")
    return scratch, texts


def test_every_stage_does_its_part(spark, tables):
    data_dir, texts = tables
    docs, kept = spark.read.parquet(f"{data_dir}/documents.parquet"), []
    for _, stage in corpus_pipeline.STAGES[:4]:
        docs = stage(spark, docs, data_dir).checkpoint()
        assert docs.columns == ["doc_id", "text", "lang", "source"]
        kept.append({r.doc_id for r in docs.collect()})
    mild, different, clean, mixed = kept
    assert not mild & set(TOXIC) and mild >= set(texts) - set(TOXIC)
    assert mild - different == {*COPIES, *NEAR}
    assert different - clean == set(LEAKED)
    assert mixed <= clean


def test_the_result_holds_texts_in_even_shards(spark, tables):
    data_dir, texts = tables
    rows = corpus_pipeline.run(spark, data_dir).collect()
    assert all(r.text == (texts[r.doc_id] or "") for r in rows)
    assert not {r.doc_id for r in rows} & {*TOXIC, *COPIES, *NEAR, *LEAKED}
    sizes = Counter(r.shard for r in rows)
    assert len(sizes) == 16 and max(sizes.values()) - min(sizes.values()) <= 1
    assert sorted((r.shard, r.slot) for r in rows) == [(s, i) for s in range(16) for i in range(sizes[s])]
