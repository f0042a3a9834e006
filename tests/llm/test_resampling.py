"""Importance resampling against a plain calculation of every weight, score and rank."""

from __future__ import annotations

import hashlib
import math
import random
import re
import zlib
from collections import Counter

import pyarrow as pa
import pytest

from starmart.llm import resampling
from starmart.llm.ranks import ranked
from starmart.llm.resampling import importance_sample
from starmart.llm.word_sums import run_checksums
from starmart.llm.words import Words
from tests.llm.corpus import ODD, documents, prose

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def features(text):
    words = WORD.findall("".join(c.lower() if c.isascii() else c for c in text or ""))
    return words, [" ".join(words[k:k + n]) for n in (1, 2, 3) for k in range(len(words) - n + 1)]


def plain_sample(rows, target, percent, min_words=20):
    def bucket(feature):
        return zlib.crc32(feature.encode()) % 10_000

    s = Counter(bucket(f) for _, text in rows for f in features(text)[1])
    t = Counter(bucket(f) for text in target for f in features(text)[1])
    n_s, n_t = s.total() + 10_000, t.total() + 10_000
    out, able = {}, []
    for doc_id, text in rows:
        words, runs = features(text)
        weight = sum(math.floor(1000 * math.log((t[b] + 1) * n_s / ((s[b] + 1) * n_t))) for b in map(bucket, runs))
        h = int(hashlib.sha256(f"42:{'' if doc_id is None else doc_id}".encode()).hexdigest()[:8], 16)
        score = weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 2 ** 32)))
        out[doc_id] = [len(runs), weight, score, None]
        if len(words) >= min_words:
            able.append((-score, doc_id))
    for rank, (_, doc_id) in enumerate(sorted(able)[:len(able) * percent // 100], 1):
        out[doc_id][3] = rank
    return out


@pytest.mark.parametrize("few_keys", [1, 2000])
def test_sample_equals_plain_calculation(spark, monkeypatch, few_keys):
    monkeypatch.setattr(resampling, "FEW_KEYS", few_keys)
    rng = random.Random(12)
    target = [" ".join(prose(rng, 40)) for _ in range(5)]
    rows = [(k, " ".join(prose(rng, rng.randint(0, 60)))) for k in range(300)]
    rows += [(1000 + k, target[k % 5].upper()) for k in range(10)]
    rows += [(2000 + k, "the same old text " * 6) for k in range(40)]  # copies
    rows += [(3000, "É" * 3000 + " x1y2 " + "long" * 700 + " end"), (3001, "a\x00b_c-d " * 30_000)] + ODD
    docs = documents(spark, rows).repartition(5)
    found = importance_sample(docs, spark.createDataFrame([(t,) for t in [*target, None, ""]], "text string"), percent=7)
    expected = plain_sample(rows, target, percent=7)
    assert {r.doc_id: [r.n_features, r.weight, r.score, r["rank"]] for r in found.collect()} == expected
    assert found.count() == len(rows)


def test_repeated_rows_and_empty_tables(spark):
    docs = documents(spark, [(7, "one and the same row " * 5)] * 50 + [(None, "no id has this one " * 5)] * 50)
    none = spark.createDataFrame([], "text string")
    drawn = importance_sample(docs, none, percent=10).where("rank is not null").collect()
    assert sorted(r["rank"] for r in drawn) == list(range(1, 11))
    assert importance_sample(docs.limit(0), docs).count() == 0
    assert importance_sample(docs, none, percent=0).where("rank is not null").count() == 0


def test_checksums_of_word_runs():
    texts = ["one Two  three", None, "", "x", "é" * 700 + " " + "y" * 2000 + " z", "a b c d"]
    words = Words(pa.array(texts))
    sums = run_checksums(words, 3, fold_case=True)
    for k, text in enumerate(texts):
        own = [w if "é" in w else w.lower() for w in (text or "").split()]
        for n in (1, 2, 3):
            at = int(words.first[k])
            assert [int(v) for v in sums[n - 1][at:at + max(0, len(own) - n + 1)]] == [
                zlib.crc32(" ".join(own[j:j + n]).encode()) for j in range(len(own) - n + 1)]


def test_ranks_over_many_partitions(spark):
    found = ranked(spark.range(500).selectExpr("id", "id % 7 AS rank_like").repartition(9), "rank_like", "id").collect()
    assert [r.id for r in sorted(found, key=lambda r: r["rank"])] == sorted(range(500), key=lambda k: (k % 7, k))
    assert [r["rank"] for r in sorted(found, key=lambda r: r["rank"])] == list(range(1, 501))
