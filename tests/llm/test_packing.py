"""Packing: tokens as the tokenizer gives them, sequences without gaps, and few of them."""

from __future__ import annotations

import os
import random
import zlib

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from starmart.llm.packing import SHORTEST, _longest_first, covering_program, pack, plan_sequences, sequences, token_pieces
from tests.llm.corpus import ODD, documents, prose

TOKENIZER = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def test_pieces_pack_whole_documents(spark):
    # Texts made up for the test, with many kinds of blanks and marks.
    texts = ["Don't stop!! it's  12.5%...\n\nfine.  ", "É. ß! <|endoftext|>. a  <|endoftext|> b", "x   y  z　\n a",
             " \n lead", "tail \t\n", "日本語。 テスト  です", "a" * 5000, "it's;'s ok.' 'twas", "\r\n\r\n",
             *(" ".join(prose(random.Random(k), 40 * k)) for k in range(30))]
    rows = [(100 + k, text) for k, text in enumerate(texts)] + ODD
    pieces = token_pieces(documents(spark, rows).repartition(3), TOKENIZER, end_id=0, capacity=100)
    packed = pack(pieces, 100)
    found = packed.collect()
    tokenizer = Tokenizer.from_file(TOKENIZER)
    encoded = {k: tokenizer.encode(text or "", add_special_tokens=False).ids + [0] for k, text in rows}
    for doc_id, ids in encoded.items():
        own = sorted((r for r in found if r.doc_id == doc_id), key=lambda r: (r.piece, r.sequence_id))
        if doc_id == 9005:  # two equal rows
            assert [np.frombuffer(r.ids, "<u4").tolist() for r in own] == [ids, ids]
            continue
        assert np.concatenate([np.frombuffer(r.ids, "<u4") for r in own]).tolist() == ids
        assert [r.piece for r in own] == list(range(-(-len(ids) // 100)))
        assert [r.start for r in own] == [sum(q.length for q in own[:k]) for k in range(len(own))]
        assert all(r.length == 100 for r in own[1:])
    whole = {r.sequence_id: np.frombuffer(r.ids, "<u4") for r in sequences(packed).collect()}
    assert sum(map(len, whole.values())) == sum(map(len, encoded.values())) + len(encoded[9005])
    assert max(map(len, whole.values())) <= 100
    for r in found:
        assert whole[r.sequence_id][r.offset:r.offset + r.length].tobytes() == bytes(r.ids)
    crc = packed.select("ids", F.crc32("ids").alias("c")).first()
    assert crc.c == zlib.crc32(crc.ids)
    assert pack(pieces.limit(0), 100).count() == 0


def check_plan(counts, capacity):
    covered = np.zeros_like(counts)
    for configuration, times in plan_sequences(counts, capacity):
        assert times > 0 and sum(length * n for length, n in configuration) <= capacity
        for length, n in configuration:
            covered[length] += times * n
    assert (covered == counts).all()
    return sum(times for _, times in plan_sequences(counts, capacity))


@pytest.mark.parametrize("capacity", [64, 300])
def test_plans_cover_all_pieces_with_few_sequences(capacity):
    rng = np.random.default_rng(13)
    for top in (3, 40, 5000):
        counts = rng.integers(0, top, capacity + 1)
        counts[0] = 0
        least = -(-int((counts * np.arange(capacity + 1)).sum()) // capacity)
        first_fit = sum(times for _, times in _longest_first(counts, capacity))
        assert least <= check_plan(counts, capacity) <= 1.01 * first_fit + 2


def test_plan_pairs_lengths_that_a_greedy_fill_would_part():
    counts = np.zeros(2049, dtype=np.int64)
    counts[[1100, 512]] = 1000  # four of 512 fill a sequence, but then those of 1100 stand alone
    assert 1000 <= check_plan(counts, 2048) <= 1050
    assert check_plan(np.bincount([2048] * 7 + [1] * 5000), 2048) == 10
    assert check_plan(np.zeros(2049, dtype=np.int64), 2048) == 0


def test_program_covers_every_length():
    counts = np.zeros(257, dtype=np.int64)
    counts[SHORTEST:256] = 50
    covered = np.zeros(257)
    for configuration, x in covering_program(counts, 256).items():
        for length, n in configuration:
            covered[length] += x * n
    assert np.allclose(covered, counts)
