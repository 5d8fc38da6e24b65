"""Corpus operators against plain Python versions, on small documents with odd rows."""

import hashlib
import os
import random
import re
import zlib
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from hirepulse.llm import (
    decontamination, license_rules, near_duplicates, quality_compression, quality_divergence, repeated_spans,
    shard_propagation, source_mixing, toxicity, url_reputation,
)

WORD = re.compile("[^\x20\x09-\x0D]+")
ALNUM = re.compile("[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def fold(text):
    return re.sub("[A-Z]", lambda m: m[0].lower(), text or "")


def by_id(df):
    return {r.doc_id: r for r in df.collect()}


def test_near_duplicates_match_all_pairs(corpus, rows):
    sets = {}
    for i, text in rows:
        w = WORD.findall(fold(text))
        sets[i] = {tuple(w[k : k + 5]) for k in range(max(1, len(w) - 4))} if w else set()
    least = {i: i for i in sets}
    for _ in sets:  # the smallest label travels at least one link a round
        for a in sets:
            for b in sets:
                shared = len(sets[a] & sets[b])
                if shared and 100 * shared >= 85 * len(sets[a] | sets[b]):
                    least[a] = least[b] = min(least[a], least[b])
    found = by_id(near_duplicates.near_duplicates(corpus))
    assert {i: (len(sets[i]), least[i], least[i] == i) for i in sets} == {i: (r.n_shingles, r.component_id, r.kept) for i, r in found.items()}


def test_a_large_group_of_near_copies_is_one_component(spark):
    base = [f"w{k}" for k in range(200)]
    texts = [(i, " ".join(base[:i] + ["edit"] + base[i + 1 :]), "x") for i in range(1, 60)]
    docs = spark.createDataFrame([(0, " ".join(base), "x"), *texts], "doc_id long, text string, lang string")
    assert {r.component_id for r in near_duplicates.near_duplicates(docs).collect()} == {0}


def test_the_pipeline_drops_documents_alike_to_four_fifths(spark):
    """The texts share 82 and 78 hundredths of their shingles with the first."""
    words = [f"w{k}" for k in range(104)]
    texts = [words, words[:86], words[:82]]
    docs = spark.createDataFrame([(i, " ".join(t)) for i, t in enumerate(texts)], "doc_id long, text string")
    assert {r.doc_id for r in corpus_pipeline.remove_near_duplicates(spark, docs.where("doc_id < 2"), "").collect()} == {0}
    assert {r.doc_id for r in corpus_pipeline.remove_near_duplicates(spark, docs.where("doc_id <> 1"), "").collect()} == {0, 2}
    assert {r.doc_id for r in near_duplicates.near_duplicates(docs.where("doc_id < 2")).where("kept").collect()} == {0, 1}


def test_contamination_matches_a_scan(spark, corpus, rows):
    texts = [t for _, t in rows if t]
    items = [(1, " ".join(texts[7].split()[:25])), (2, "ONE"), (3, None), (4, "?!"), (5, texts[9]), (6, "license, an"), (7, texts[9])]
    windows = defaultdict(set)
    for item, text in items:
        w = ALNUM.findall(fold(text))
        for k in range(max(1, len(w) - 9) if w else 0):
            windows[tuple(w[k : k + 10])].add(str(item))
    found = by_id(decontamination.contamination(corpus, spark.createDataFrame(items, "item_id long, text string")))
    for i, text in rows:
        w, hit, ids = ALNUM.findall(fold(text)), set(), set()
        for window, held in windows.items():
            for k in range(len(w) - len(window) + 1):
                if tuple(w[k : k + len(window)]) == window:
                    hit |= set(range(k, k + len(window)))
                    ids |= held
        r = found[i]
        assert (r.n_words, r.n_hit, r.items, r.contaminated) == (len(w), len(hit), sorted(ids), bool(hit))
        assert r.items_sha256 == hashlib.sha256(",".join(sorted(ids)).encode()).hexdigest()


def test_repeats_match_a_scan(corpus, rows):
    found, seen = by_id(repeated_spans.remove_repeats(corpus)), set()
    for i, text in sorted(set(rows), key=lambda r: r[0]):
        data, gone = (text or "").encode(), set()
        for k in range(len(data) - 99):
            if data[k : k + 100] in seen:
                gone.update(range(k, k + 100))
            seen.add(data[k : k + 100])
        kept = bytes(b for k, b in enumerate(data) if k not in gone)
        r = found[i]
        assert (r.n_bytes, r.n_removed, r.n_spans) == (len(data), len(gone), sum(k - 1 not in gone for k in gone))
        assert r.kept_sha256 == hashlib.sha256(kept).hexdigest()


def test_copies_of_a_suffix_are_not_held(monkeypatch):
    """One suffix in 1000 documents of each batch: repeats are reported while the bucket is still being read."""
    monkeypatch.setattr(repeated_spans, "READ_AHEAD", 2000, raising=False)
    read = []

    def batches():
        for k in range(50):
            read.append(k)
            parts = [np.full(1000, value) for value in (7, 7, 7, 8, 0, 3, 5)]
            parts[4] = np.arange(1000) + 1000 * (49 - k)
            yield pa.RecordBatch.from_pydict({"packed": [repeated_spans.pack(parts)]})

    found = repeated_spans.compare_neighbours(batches())
    first = next(found)
    assert len(read) < 5
    docs = [d for b in [first, *found] for d in b.column("doc").to_pylist()]
    assert sorted(docs) == list(range(1, 50000))


def test_suffixes_are_sorted_by_their_text():
    rng = np.random.default_rng(4)
    texts = [bytes(rng.choice([0, 97, 98, 200], 24, p=[0.02, 0.9, 0.04, 0.04]).astype(np.uint8)) for _ in range(3000)]
    keys = np.frombuffer(b"".join(texts), ">u8").reshape(-1, 3).astype(np.uint64)
    order, starts = repeated_spans.multikey_quicksort(list(keys.T))
    ordered = [texts[k] for k in order]
    assert ordered == sorted(texts) and len(set(texts)) < 3000
    assert starts.tolist() == [k == 0 or ordered[k] != ordered[k - 1] for k in range(3000)]


def test_equal_sequences_are_compared_across_buckets():
    """Every splitter lies within a common sequence: suffixes stay in order, and all that has its sequence is marked."""
    rng = np.random.default_rng(5)
    found = rng.integers(0, 3, (2000, 4)).astype(np.uint64)
    found[:, 3] = rng.integers(0, 1 << 63, 2000)
    ordered = found[np.lexsort(found.T[::-1])]
    splitters = ordered[[100, 900, 950, 1500]]
    bucket, border = repeated_spans.find_buckets(ordered, splitters)
    assert (np.diff(bucket) >= 0).all() and np.bincount(bucket).tolist() == [101, 800, 50, 550, 499]
    cut = {tuple(s[:3]) for s in splitters}
    assert border.tolist() == [tuple(s[:3]) in cut for s in ordered]


def test_mix_meets_targets(corpus, rows):
    found = source_mixing.mix_documents(corpus).collect()
    assert sorted((r.doc_id, r["size"]) for r in found) == sorted((i, len(WORD.findall(t or ""))) for i, t in rows)
    targets = {r.target: r.source_size for r in found}
    assert sum(targets) == pytest.approx(1.5 * sum(targets.values()))
    assert all(t <= 2 * size + 1e-6 for t, size in targets.items()) and all(r.taken <= 2 * r["size"] for r in found)
    taken, largest = Counter(), Counter()
    for r in found:
        taken[r.target] += r.taken
        largest[r.target] = max(largest[r.target], r["size"])
    assert all(abs(taken[t] - t) <= largest[t] / 2 + 1 for t in targets)
    mixed = source_mixing.mixed_corpus(corpus)
    assert mixed.columns == corpus.columns and Counter(r.doc_id for r in mixed.collect()) == +Counter(
        {i: sum(r.copies for r in found if r.doc_id == i) for i, _ in rows}
    )


@pytest.mark.parametrize("weight", [0.1, 0.3, 1.0])
def test_no_key_range_holds_much_of_a_source(spark, weight):
    keys = spark.range(200000).select((-F.log((F.col("id") + 0.5) / 200000) / weight).alias("key"))
    assert keys.groupBy(source_mixing.key_range(F.col("key"))).count().agg(F.max("count")).first()[0] <= 200000 * 3 / source_mixing.KEY_RANGES


def test_shards_are_even_and_keep_copies_together(corpus, rows, spark):
    found = shard_propagation.shard_documents(corpus, 5).collect()
    slots = defaultdict(list)
    for r in found:
        slots[r.shard].append(r.slot)
    assert max(map(len, slots.values())) - min(map(len, slots.values())) <= 1 and set(slots) == set(range(5))
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())
    texts = dict(rows)
    assert all((r["size"], r.text_crc32) == (len((texts[r.doc_id] or "").encode()) + 1, zlib.crc32((texts[r.doc_id] or "").encode())) for r in found)
    pairs = spark.range(2000).selectExpr("id doc_id", "concat('text ', id div 2) text")
    homes = defaultdict(set)
    for r in shard_propagation.shard_documents(pairs).collect():
        homes[r.text_crc32].add(r.shard)
    assert sum(len(h) > 1 for h in homes.values()) < 100  # of 1000; 937 if dealt at random


def test_no_group_that_fits_into_a_shard_is_cut(spark):
    sizes = [300, 120, 90, 90, 40, *range(2, 30), *[2] * 60]  # of 1600 documents in 8 shards; the first group is larger than one
    texts = [f"group {g}" for g, n in enumerate(sizes) for _ in range(n)]
    texts += [None, ""] * 5
    texts += [f"single {i}" for i in range(1600 - len(texts))]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    homes, filled = defaultdict(set), Counter()
    for r in shard_propagation.shard_documents(docs, 8).collect():
        homes[texts[r.doc_id] or ""].add(r.shard)
        filled[r.shard] += 1
    assert set(filled.values()) == {200}
    assert [t for t, shards in homes.items() if len(shards) > 1] == ["group 0"]


def test_urls_follow_the_longest_rule_and_then_the_host(spark):
    cases = {
        None: ("", "", None, "allow"), "no scheme": ("", "", None, "allow"),
        "http://A.example.ORG/es/x?q": ("a.example.org", "/es/x", "example.org/es/", "block"),
        "http://example.org/en/17": ("example.org", "/en/17", "example.org/en/1", "block"),
        "http://b.org/": ("b.org", "/", "org/", "allow"), "http://b.org": ("b.org", "", None, "allow"),
        "http://bad.com/x#/de/": ("bad.com", "/x", None, "block"), "http://good.com/x": ("good.com", "/x", None, "allow"),
    }
    urls = [*cases] + [f"http://bad.com/de/{i}" for i in range(60)] + [f"http://good.com/fr/{i}" for i in range(60)]
    pages = spark.createDataFrame(list(enumerate(urls)), "page_id long, url string")
    found = {r.page_id: (r.host, r.path, r.rule, r.verdict) for r in url_reputation.filter_urls(pages).collect()}
    assert [found[i] for i in range(len(cases))] == list(cases.values()) and len(found) == len(urls)


def test_licenses(corpus, rows):
    found = by_id(license_rules.scan_licenses(corpus))
    ids = {t: i for i, t in rows}
    r = found[ids["Released under the MIT License."]]
    assert (r.n_words, r.n_base, r.first_word, r.last_word, r.base_labels, r.labels) == (5, 1, 3, 3, "mit", "mit") and r.score == 0.95
    r = found[ids["the general public license, an Apache  license"]]
    assert (r.n_base, r.first_word, r.last_word, r.base_labels) == (2, 1, 5, "apache,gpl")
    assert all(found[i].n_words == len(ALNUM.findall(fold(t))) for i, t in rows)


def license_labels(spark, texts):
    """Labels and score of made-up license notices."""
    found = by_id(license_rules.scan_licenses(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")))
    return [(found[i].labels, found[i].score) for i in range(len(texts))]


def test_licenses_whose_name_stands_in_an_earlier_one(spark):
    texts = ["SPDX-License-Identifier: LGPL-3.0 OR GPL-3.0", "License: AGPL-3.0. Ünder License: GPL-3.0, GPL-3.0", "SPDX-License-Identifier: LGPL-3.0"]
    assert license_labels(spark, texts) == [("gpl-3.0,lgpl-3.0", 1.0), ("agpl-3.0,gpl-3.0", 0.8), ("lgpl-3.0", 1.0)]
    docs = spark.createDataFrame([(1, texts[1])] * 2, "doc_id long, text string")
    for r in license_rules.scan_licenses(docs).collect():
        assert sorted(texts[1][d.start - 1 : d.stop - 1] for d in r.detections) == ["GPL-3.0", "License: AGPL-3.0", "License: GPL-3.0"]


def test_license_statements_need_no_license_word(spark):
    texts = ["published under CC-BY-4.0", "Available under the terms of the GPLv3", "data: CC0-1.0", "Wir kommen mit dem Zug.", "0BSD"]
    assert license_labels(spark, texts) == [("cc-by-4.0", 0.95), ("gpl-3.0", 0.95), ("cc0-1.0", 0.5), ("", 0.0), ("0bsd", 0.5)]


def test_license_notices_wrap_over_lines(spark):
    texts = [
        "Licensed under the Apache License,\nVersion 2.0", "GNU General Public License\r\n  version 3", "licensed  under\tthe MIT\n\nlicense",
        "# Licensed under the Apache\n# License, Version 2.0", " * GNU Lesser General Public\n * License, version 2.1", "// under the terms of the\n//\n// GPL v2",
    ]
    labels = [set(found.split(",")) for found, _ in license_labels(spark, texts)]
    assert all(label in found for label, found in zip(["apache-2.0", "gpl-3.0", "mit", "apache-2.0", "lgpl-2.1", "gpl-2.0"], labels))


def test_every_license_match_is_placed(spark):
    """Detections equal those of a plain search with every rule, in made-up texts of many notices."""
    rng = random.Random(3)
    notices = [
        "GPL-3.0", "LGPL v3", "SPDX-License-Identifier: MIT", "licensed under the\n# Apache License, Version 2.0", "CC0", "CC-BY-SA-4.0", "copyright", "é",
        "zlib", "license: BSD-3-Clause", "Redistribution and use in source and binary forms", "used to endorse", "This software is provided", "ISC license",
        "Permission is hereby granted, free of charge", "furnished to do so. The software is provided", "all advertising materials", "gnu.org/licenses/gpl-3.0", "x", "-", "\n",
    ]
    texts = [rng.choice([" ", ", "]).join(rng.choices(notices, k=rng.randint(1, 60))) for _ in range(40)]
    docs = spark.createDataFrame([*enumerate(texts), (0, texts[0])], "doc_id long, text string")
    rules = [(r, re.compile(r.pattern.replace("\\x{80}-\\x{10FFFF}", "\x80-\U0010FFFF"), re.ASCII)) for r in license_rules.rule_table(spark).collect()]
    found = license_rules.scan_licenses(docs).collect()
    assert len(found) == len(texts) + 1
    for row in found:
        text = texts[row.doc_id]
        worded = re.search(license_rules.LICENSE_WORDS, text)
        places = {(m.start() + 1, m.end() + 1, r.label, r.rank, r.sure) for r, p in rules if worded or not r.needs_word for m in p.finditer(text)}
        inside = lambda a, b: b[0] <= a[0] and a[1] <= b[1] and (b[3] > a[3] or (b[3] == a[3] and b[:2] != a[:2]))
        assert {tuple(d) for d in row.detections} == {a for a in places if not any(inside(a, b) for b in places)}


def test_a_license_text_ends_where_the_next_begins(spark):
    """How far apart its clauses stand doesn't matter; the texts are made up."""
    forms, far = "Redistribution and use in source and binary forms are permitted. ", "and so on " * 1000
    texts = [
        f"{forms}This software is provided as is. {far} may not be used to endorse", f"{forms}{far} may not be used to endorse",
        f"{forms}{far} All advertising materials must say so. The name may not be used to endorse", f"{forms}{far}{forms} Names may not be used to endorse",
    ]
    assert [labels for labels, _ in license_labels(spark, texts)] == ["bsd-2-clause", "bsd-3-clause", "bsd-4-clause", "bsd-2-clause,bsd-3-clause"]


def test_license_texts_without_a_name(spark):
    bsd = "Redistribution and use in source and binary forms, with or without\n * modification, are permitted"
    grant = "Permission is hereby granted, free of charge, to any person"
    texts = {
        f"{grant} obtaining a copy": "mit", f"{grant} to whom it is furnished to do so.\n\nTHE SOFTWARE IS PROVIDED": "mit-0", f"{grant} or organization obtaining a copy": "bsl-1.0",
        bsd: "bsd-2-clause", f"{bsd}. Neither the name may be used to endorse": "bsd-3-clause",
        "This is free and unencumbered software released into the public domain.": "unlicense",
        "GNU General Public License as published by\nthe Free Software Foundation, either version 3 of the License": "gpl,gpl-3.0",
    }
    assert [labels for labels, _ in license_labels(spark, [*texts])] == [*texts.values()]


def test_text_rules(corpus, rows):
    found = by_id(quality_divergence.apply_rules(corpus, quality_divergence.References(corpus)))
    for i, text in rows:
        w = WORD.findall(text or "")
        counts = Counter(tuple(w[k : k + 5]) for k in range(len(w) - 4))
        repeated = {p for k in range(len(w) - 4) if counts[tuple(w[k : k + 5])] > 1 for p in range(k, k + 5)}
        r = found[i]
        assert (r.n_words, r.word_chars, r.n_repeat_words) == (len(w), sum(map(len, w)), len(repeated))
        assert r.base_failed == (len(w) < 10 or 100 * len(repeated) > 20 * len(w)) and not (r.base_failed and r.kept)


def test_language_references_count_every_document(spark):
    """'some' makes up 2 thousandths of the words of one part and 10 of the other: 6 in all."""
    texts = [" ".join(["some"] * n + ["often"] * (1000 - n)) for n in (2, 10)]
    docs = [spark.createDataFrame([(i, t, "xx")], "doc_id long, text string, lang string").coalesce(1) for i, t in enumerate(texts)]
    found = quality_divergence.References(docs[0].union(docs[1]))
    assert found.word_shares[0, found.words["some"]] == 12 and found.word_shares[0].sum() == 2000


@pytest.mark.parametrize("score, label, least, most", [(toxicity.document_toxicity, "toxic", 0.6, 0.03), (quality_compression.document_quality, "quality", 0.97, 0.2)])
def test_scores_tell_held_out_documents_apart(spark, score, label, least, most):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.1")
    labels = spark.read.parquet(f"{folder}/labels.parquet").select("doc_id", label)
    shares = {r[0]: r[1] for r in score(spark, folder).where("held_out").join(labels, "doc_id").groupBy(label).avg("predicted").collect()}
    assert shares[1] >= least and shares[0] <= most


def test_empty_tables(spark, no_rows):
    labels, items = spark.createDataFrame([], "doc_id long, quality int, toxic int"), spark.createDataFrame([], "item_id long, text string")
    pages = spark.createDataFrame([], "page_id long, url string")
    results = [
        near_duplicates.near_duplicates(no_rows), decontamination.contamination(no_rows, items), repeated_spans.remove_repeats(no_rows),
        source_mixing.mix_documents(no_rows), shard_propagation.shard_documents(no_rows), url_reputation.filter_urls(pages),
        license_rules.scan_licenses(no_rows), quality_divergence.apply_rules(no_rows, quality_divergence.References(no_rows)),
        toxicity.score_toxicity(no_rows, toxicity.train(no_rows, labels)), quality_compression.score_quality(no_rows, quality_compression.train(no_rows, labels)),
    ]
    assert [r.count() for r in results] == [0] * 10


@pytest.mark.parametrize("percent", [85, 80])
def test_sketches_never_rule_out_sets_at_the_threshold(spark, percent):
    """Random sets of many sizes, whose intersection is so many hundredths of their union."""
    rng, pairs = np.random.default_rng(11), []
    for union in (20, 40, 100, 180, 400, 1000, 4000, 20000):
        for only_first in (0, union * (100 - percent) // 200, union * (100 - percent) // 100) * 25:
            values = rng.integers(0, 1 << 63, union, dtype=np.uint64) * np.uint64(2)
            apart = union * (100 - percent) // 100
            sets = np.sort(np.concatenate([values[:only_first], values[apart:]])), np.sort(values[only_first:])
            pairs.append([(len(s), near_duplicates.odd_sketch(s).tolist()) for s in sets])
    side = "struct<n_shingles: bigint, sketch: array<bigint>>"
    sketches = spark.createDataFrame(pairs, f"x {side}, y {side}")
    assert sketches.where(~near_duplicates.may_link("x", "y", percent)).count() == 0
