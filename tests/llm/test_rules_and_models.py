"""Repetition rules, quality, toxicity, licences and benchmark leaks."""

from __future__ import annotations

import random
import re
from collections import Counter

import numpy as np
import pyarrow as pa

from starmart.llm.decontamination import common_subsequence, drop_leaks, leaked_items
from starmart.llm.licenses import license_paragraphs
from starmart.llm.quality_model import drop_low_quality, quality_scores
from starmart.llm.repetition import repetition_rules
from starmart.llm.toxicity import NEIGHBOURS, BlockMaxIndex, toxicity_scores
from tests.llm.corpus import ODD, documents, edited, prose

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def counts(text):
    text = text or ""
    words = WORD.findall(text)
    lines = [line for line in text.split("\n") if WORD.search(line)]
    runs = [tuple(words[k:k + 5]) for k in range(len(words) - 4)]
    often = Counter(runs)
    inside = {j for k, run in enumerate(runs) if often[run] > 1 for j in range(k, k + 5)}
    return (len(words), sum(map(len, words)), sum(text.count(c) for c in "#*$%&|<>"),
            len(lines) - len(set(lines)), len(inside))


def test_repetition_counts_equal_brute_force(spark):
    rng = random.Random(1)
    line = " ".join(prose(rng, 12))
    texts = [" ".join(prose(rng, 80)), f"{line}\né ß {line}\n{line}\n", "a b c d e f " * 30, "#x <y> é|é\r\n\n#x",
             " ".join(prose(rng, 60)) + "\n" + line]
    rows = list(enumerate(texts)) + ODD
    found = repetition_rules(documents(spark, rows)).collect()
    got = sorted((r.doc_id or -1, r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words) for r in found)
    assert got == sorted((-1 if k is None else k or -1, *counts(text)) for k, text in rows)
    kept = {r.doc_id: r.kept for r in found}
    assert kept[4] and not kept[1] and not kept[2] and not kept[9001]


def labelled(rng, n, change):
    """Documents of which every second is changed, and their labels (1: changed)."""
    rows = []
    for k in range(n):
        words = prose(rng, rng.randint(20, 120))
        rows.append((k, " ".join(change(words) if k % 2 else words)))
    return rows


def test_quality_on_held_out_texts(spark):
    rows = labelled(random.Random(2), 200, lambda words: [w + "***" for w in words])
    docs = documents(spark, rows + ODD)
    labels = spark.createDataFrame([(k, 1 - k % 2) for k in range(100)] + [(None, 1), (3, None)], "doc_id long, label int")
    scores = {r.doc_id: r.score for r in quality_scores(docs, labels).collect()}
    assert all(0 <= s <= 1 for s in scores.values())
    assert np.mean([(scores[k] > 0.5) == (k % 2 == 0) for k in range(100, 200)]) > 0.95
    left = drop_low_quality(docs, labels)
    assert left.columns == docs.columns and 0 < left.count() < docs.count()
    assert {r.score for r in quality_scores(docs, labels.limit(0)).collect()} == {0.5}


def test_toxicity_on_held_out_texts(spark):
    # "zonk" and its compounds are insults made up for the test.
    rows = labelled(random.Random(3), 300, lambda words: [*words[:9], "zonkerish", *words[9:], "Zonker!"])
    docs = documents(spark, rows + ODD)
    labels = spark.createDataFrame([(k, k % 2) for k in range(200)] + [(None, 1)], "doc_id long, label int")
    found = {r.doc_id: r for r in toxicity_scores(docs, labels).collect()}
    assert np.mean([(found[k].score > 0.5) == (k % 2 == 1) for k in range(200, 300)]) > 0.95
    assert all(e.toxic == 1 for e in found[201].evidence) and found[9001].score < 0.5
    assert {r.score for r in toxicity_scores(docs, labels.limit(0)).collect()} == {0.5}


def test_block_index_finds_the_exact_neighbours():
    rng = np.random.default_rng(4)
    rows = [np.sort(rng.choice(30, rng.integers(1, 8), replace=False)) for _ in range(700)]
    n = [rng.integers(1, 5, len(row)) for row in rows]
    weight = rng.uniform(0.5, 3, 31)
    index = BlockMaxIndex(pa.table({"doc_id": range(700), "term": [r.tolist() for r in rows],
                                    "n": [x.tolist() for x in n], "label": [k % 2 for k in range(700)]}), weight)
    dense = np.zeros((700, 31))
    for k, (row, x) in enumerate(zip(rows, n)):
        dense[k, row] = index._vector(row, x)[1]
    for k in range(40):
        likeness = index.nearest(*index._vector(rows[k], n[k]))[1]
        assert np.allclose(likeness, np.sort(dense @ dense[k])[::-1][:NEIGHBOURS])


def test_licence_families(spark):
    rows = [(1, "Some text.\nReleased under the MIT License.\nMore."),
            (2, "Licensed under the Apache License, Version 2.0."),
            (3, "A dog license must be renewed at the town hall every single year."), (4, "Nothing here.")]
    found = {r.doc_id: r for r in license_paragraphs(documents(spark, rows + ODD)).collect()}
    assert set(found) == {1, 2, 3}
    assert (found[1].family, found[1].confirmed) == ("MIT", True)
    assert (found[2].family, found[2].confirmed) == ("Apache-2.0", True)
    assert not found[3].confirmed


def test_licence_notices_without_the_word_licence(spark):
    notices = {1: ("BSD-3-Clause", "Redistribution and use in source and binary forms, with or without modification, "
                                   "are permitted provided that the following conditions are met:"),
               2: ("GPL-3.0", "Distributed under the terms of the GPLv3."),
               3: ("CC-BY-SA", "This text is available under CC BY-SA 4.0."),
               4: ("Apache-2.0", "Released under Apache-2.0."),
               5: ("MIT", "Permission is hereby granted, free of charge, to any person obtaining a copy of this software "
                          "and associated documentation files, to deal in the Software without restriction.")}
    rows = [(k, f"Some text.\n{text}\nMore of it.") for k, (_, text) in notices.items()]
    rows += [(10, "This text is available under the stairs. The film was released under a new name.")]
    found = {r.doc_id: r for r in license_paragraphs(documents(spark, rows + ODD)).collect()}
    assert {k: (r.family, r.confirmed) for k, r in found.items()} == {k: (name, True) for k, (name, _) in notices.items()}


def longest_common(a, b):
    table = [[0] * (len(b) + 1) for _ in range(len(a) + 1)]
    for i, x in enumerate(a):
        for j, y in enumerate(b):
            table[i + 1][j + 1] = table[i][j] + 1 if x == y else max(table[i][j + 1], table[i + 1][j])
    return table[-1][1:]


def test_common_subsequence_equals_the_usual_table():
    rng = np.random.default_rng(9)
    for _ in range(50):
        a, b = rng.integers(0, 6, rng.integers(1, 90)), rng.integers(0, 6, rng.integers(1, 90))
        assert common_subsequence(a, b).tolist() == longest_common(a.tolist(), b.tolist())


def test_copies_and_paraphrases_of_benchmark_items(spark):
    rng = random.Random(10)
    items = [prose(rng, n) for n in (15, 30, 45, 60)]
    rows = [(k, " ".join(prose(rng, 70) + item + prose(rng, 50))) for k, item in enumerate(items)]
    rows += [(10 + k, " ".join(prose(rng, 33) + edited(rng, item, len(item) // 8) + prose(rng, 9)).upper())
             for k, item in enumerate(items)]
    rows += [(20 + k, " ".join(prose(rng, 200))) for k in range(20)]
    benchmark = spark.createDataFrame([(k, " ".join(item)) for k, item in enumerate(items)] + [(77, None), (78, ""), (None, "?")],
                                      "item_id long, text string")
    docs = documents(spark, rows + ODD)
    found = {(r.doc_id, r.item_id) for r in leaked_items(docs, benchmark).collect()}
    assert found == {(k + step, k) for k in range(4) for step in (0, 10)}
    assert drop_leaks(docs, benchmark).count() == docs.count() - 8
    assert leaked_items(docs, benchmark.limit(0)).count() == 0 == leaked_items(docs.limit(0), benchmark).count()


def test_a_full_block_of_items_is_found(spark):
    rng = random.Random(12)
    items = [prose(rng, rng.randint(15, 59)) for _ in range(512)]
    docs = spark.createDataFrame([(k, " ".join(prose(rng, 41) + item + prose(rng, 37))) for k, item in enumerate(items)],
                                 "doc_id long, text string")
    benchmark = spark.createDataFrame([(k, " ".join(item)) for k, item in enumerate(items)], "item_id long, text string")
    found = {(r.doc_id, r.item_id): r.coverage for r in leaked_items(docs, benchmark).collect()}
    assert found == {(k, k): 1.0 for k in range(512)}


def test_short_and_long_items_are_found(spark):
    rng = random.Random(13)
    items = [prose(rng, n) for n in (5, 7, 10, 33, 100, 200, 250, 400) for _ in range(8)]
    rows = [(k, " ".join(prose(rng, 40 + k % 8) + item + prose(rng, 37))) for k, item in enumerate(items)]
    rows += [(1000 + k, " ".join(prose(rng, 300))) for k in range(20)]
    benchmark = spark.createDataFrame([(k, " ".join(item)) for k, item in enumerate(items)], "item_id long, text string")
    found = {(r.doc_id, r.item_id): r.coverage for r in leaked_items(documents(spark, rows), benchmark).collect()}
    assert found == {(k, k): 1.0 for k in range(len(items))}
