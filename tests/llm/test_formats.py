"""Token files, mixing and preference examples."""

from __future__ import annotations

import os
import random
import zlib

import numpy as np
from tokenizers import Tokenizer

import corpus_pipeline
from starmart.llm.mixing import mix_sources, source_targets, take_mix
from starmart.llm.preferences import preference_examples
from starmart.llm.token_files import read_token_files, write_token_files
from starmart.session import new_run_dir
from tests.llm.corpus import ODD, documents, prose

TOKENIZER = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def test_token_files_hold_what_the_tokenizer_gives(spark):
    texts = ["Don't stop!! it's 12.5%... fine.", "É. ß! <|endoftext|>. a<|endoftext|>b", "—. ... x—. 3rd!?", "a" * 3000,
             "İstanbul ΑΣ. ﬁn x y", *(" ".join(prose(random.Random(k), 300)) for k in range(20))]
    rows = [(100 - k, text) for k, text in enumerate(texts)] + ODD
    found = read_token_files(write_token_files(documents(spark, rows), new_run_dir(spark, "t"), TOKENIZER, 1)).collect()
    tokenizer = Tokenizer.from_file(TOKENIZER)
    encoded = {k: tokenizer.encode(text or "", add_special_tokens=False).ids + [1] for k, text in rows}
    found.sort(key=lambda r: r.start)
    assert [r.doc_id for r in found] == sorted((k for k, _ in rows), key=lambda k: (k is not None, k))
    start = 0
    for r in found:
        ids = encoded[r.doc_id]
        assert (r.start, r.n_tokens, r.ids_crc32) == (start, len(ids), zlib.crc32(np.array(ids, "<u4").tobytes()))
        start += len(ids)
    empty = write_token_files(documents(spark, rows).limit(0), new_run_dir(spark, "t"), TOKENIZER, 1)
    assert read_token_files(empty).count() == 0


def test_mix_meets_its_targets(spark):
    rng = random.Random(4)
    docs = documents(spark, [(k, " ".join(["w"] * int(rng.lognormvariate(4, 1)))) for k in range(900)] + ODD)
    found = mix_sources(docs).join(docs.select("doc_id", "source").distinct(), "doc_id").collect()
    assert all(r.taken <= 2 * r.size for r in found)
    for source in ("s0", "s1", "s2"):
        own = [r for r in found if r.source == source]
        assert abs(sum(r.taken for r in own) - own[0].target) < 0.02 * own[0].target
    again = {(r.doc_id, r.text_key): r.taken for r in mix_sources(docs.repartition(5)).collect()}
    assert all(again[r.doc_id, r.text_key] == r.taken for r in found)
    mixed = take_mix(docs)
    assert mixed.columns == docs.columns and mixed.where("_id <> 'own'").count() == 0
    assert mix_sources(docs.limit(0)).count() == 0


def plain_targets(sizes, share=1.5, most=2.0):
    """Targets by giving out what is left by weight until no source is above its limit."""
    order = sorted(sizes, key=lambda s: (s is None, s or ""))
    weight = {s: (3, 1, 2)[k % 3] for k, s in enumerate(order)}
    left, open_, out = share * sum(sizes.values()), set(sizes), {}
    while open_:
        level = left / sum(weight[s] for s in open_)
        full = {s for s in open_ if weight[s] * level >= most * sizes[s]}
        for s in full or open_:
            out[s] = most * sizes[s] if full else weight[s] * level
        if not full:
            break
        left -= sum(out[s] for s in full)
        open_ -= full
    return out


def test_targets_equal_a_plain_loop(spark):
    for sizes in ({"a": 300, "b": 100, "c": 200}, dict.fromkeys("abcdef", 100), {"a": 0, "b": 50, None: 70},
                  {"a": 900, "b": 10, "c": 10, "d": 10, None: 900}, {"a": 0}, {None: 5}):
        found = source_targets(spark.createDataFrame(list(sizes.items()), "source string, size long")).collect()
        expected = plain_targets(sizes)
        assert {r.source for r in found} == set(expected)
        assert all(abs(r.target - expected[r.source]) < 1e-6 for r in found), (sizes, found, expected)


def test_preference_examples(spark):
    # Turns made up for the test.
    user, good, bad = ("user", "Hi?"), ("assistant", "Hello."), ("assistant", "Go.")
    rows = [(1, [user, good, user, good], [user, good, user, bad]), (2, [user, good], [user, good]), (3, None, [user, bad]),
            (4, [good], [bad, (None, None)]), (5, [user, good], [user])]
    found = {r.pair_id: r for r in preference_examples(spark.createDataFrame(
        rows, "pair_id int, chosen array<struct<role: string, text: string>>,"
              " rejected array<struct<role: string, text: string>>")).collect()}
    assert set(found) == {1, 4}
    one = found[1]
    assert one.n_shared == 3 and one.prompt.count("<|im_start|>") == 3
    assert [(p.text, p.in_loss) for p in one.rejected] == [("<|im_start|>assistant\n", False), ("Go.<|im_end|>\n", True)]
    assert found[4].prompt == "" and [p.in_loss for p in found[4].rejected] == [False, True, False, False]


def test_pipeline_on_small_and_odd_tables(spark):
    for name in ("sf0.001", "odd"):
        folder = os.path.join(os.environ["TEST_DATA_DIR"], name)
        assert corpus_pipeline.run(spark, folder).count() > 0
