"""Near duplicates and repeated passages against brute force."""

from __future__ import annotations

import itertools
import random
import re

import numpy as np
import pyarrow as pa

from starmart.llm import paragraph_duplicates, regions
from starmart.llm.components import connected_components
from starmart.llm.near_duplicates import drop_near_duplicates, near_duplicate_groups
from starmart.llm.paragraph_duplicates import repeated_passages
from tests.llm.corpus import ODD, documents, edited, prose

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def shingles(text, size=4):
    words = WORD.findall("".join(c.lower() if c.isascii() else c for c in text or ""))
    return {tuple(words[k:k + size]) for k in range(max(1, len(words) - size + 1))} if words else set()


def brute_components(rows):
    group = {k: k for k, _ in rows}
    sets = {k: shingles(text) for k, text in rows}
    for a, b in itertools.combinations(sorted(sets), 2):
        common = len(sets[a] & sets[b])
        if common and 100 * common >= 80 * len(sets[a] | sets[b]):
            low, high = sorted((group[a], group[b]))
            group = {k: low if g == high else g for k, g in group.items()}
    return group


def family(rng):
    """A hub with copies that are each like the hub and less like each other, and other texts."""
    hub = prose(rng, 150)
    texts = [hub] + [edited(rng, hub, rng.randint(1, 6)) for _ in range(40)] + [hub, hub]
    texts += [prose(rng, rng.randint(1, 200)) for _ in range(40)]
    return [(k, " ".join(words)) for k, words in enumerate(texts)]


def test_groups_equal_brute_force(spark):
    rows = family(random.Random(5))
    found = near_duplicate_groups(documents(spark, rows), shingle_words=4).collect()
    assert {r.doc_id: r.component_id for r in found} == brute_components(rows)
    assert {r.doc_id: r.n_shingles for r in found} == {k: len(shingles(text)) for k, text in rows}


def test_blocks_of_a_region_lose_no_link(spark, monkeypatch):
    monkeypatch.setattr(regions, "BLOCK_ROWS", 7)
    rows = family(random.Random(6))
    found = near_duplicate_groups(documents(spark, rows), shingle_words=4).collect()
    assert {r.doc_id: r.component_id for r in found} == brute_components(rows)


def test_large_regions_of_paragraphs_are_linked_without_pairs(spark, monkeypatch):
    rng = random.Random(7)
    hub = prose(rng, 19)
    texts = [[*hub[:k % 19], f"x{k}", *hub[k % 19 + 1:]] for k in range(200)]
    # Repeated words leave sets of fewer runs, which are alike if they differ in length only.
    texts += [(hub[:n] * 19)[k:k + length] for n in range(1, 15) for k in (0, 1) for length in range(12, 20)]
    members = spark.createDataFrame([(k % 2, k, " ".join(words), 100) for k, words in enumerate(texts)],
                                    "region long, set_key long, text string, n_bytes long")
    compared = regions.compare_blocks(regions.in_blocks(members), 0.8, 5)
    by_rest = regions.links_by_rest(members, 0.8, 5, 15)

    def groups(links):
        return {r.node: r.component for r in connected_components(links).collect()}
    assert groups(by_rest) == groups(compared) != {}
    # Paragraphs of a region larger than a block are not dealt to pairs of blocks.
    monkeypatch.setattr(regions, "BLOCK_ROWS", 2)
    largest = []
    monkeypatch.setattr(paragraph_duplicates, "compare_blocks", lambda placed, *others: largest.append(
        placed.agg({"n_blocks": "max"}).first()[0]) or regions.compare_blocks(placed, *others))
    rows = [(k, " ".join(prose(rng, 30) + hub * 3 + [f"x{k}"] + hub * 2)) for k in range(12)]
    assert {r.doc_id for r in repeated_passages(documents(spark, rows)).collect()} == set(range(1, 12))
    assert largest[0] in (None, 1)


def test_only_sets_near_a_smaller_one_leave_out_several_runs(spark, monkeypatch):
    rng = random.Random(9)
    hub, other = prose(rng, 19), prose(rng, 12)
    texts = [[*hub[:18], f"x{k}"] for k in range(100)]
    # Twelve words over and over have twelve runs; with three more before them, fifteen.
    texts += [(other * 2)[:19], ["x", "y", "z", *(other * 2)[:16]]]
    members = spark.createDataFrame([(1, k, " ".join(words)) for k, words in enumerate(texts)],
                                    "region long, set_key long, text string")
    tables = {}
    monkeypatch.setattr(regions, "stored", lambda df, label: tables.setdefault(label, df.localCheckpoint()))
    links = regions.links_by_rest(members, 0.8, 5, 15)
    found = {r.node: r.component for r in connected_components(links).collect()}
    assert found == {k: 0 for k in range(100)} | {100: 100, 101: 100}
    listed = {r.set_key: r["count"] for r in tables["rests"].groupBy("set_key").count().collect()}
    assert listed == {k: 1 + 15 for k in range(100)} | {100: 1 + 12, 101: 1 + 15 + 105 + 455}


def test_odd_rows_of_groups(spark):
    found = near_duplicate_groups(documents(spark, ODD)).collect()
    assert len(found) == len(ODD)
    assert all(r.component_id == r.doc_id and r.kept for r in found)
    docs = documents(spark, ODD)
    left = drop_near_duplicates(docs)
    assert left.columns == docs.columns
    assert sorted(r.doc_id or 0 for r in left.collect()) == [0, 9001, 9002, 9003, 9004, 9005]
    assert {r["_id"] for r in left.collect()} == {"own"}
    assert near_duplicate_groups(docs.limit(0)).count() == 0


def test_components_of_a_long_chain(spark):
    order = np.random.default_rng(3).permutation(200).tolist()
    links = spark.createDataFrame(list(zip(order, order[1:])) + [(500, 501), (7, 7), (None, 1)], "a long, b long")
    found = {r.node: r.component for r in connected_components(links).collect()}
    assert found == {k: 0 for k in range(200)} | {500: 500, 501: 500}


def test_passages_inside_other_text(spark):
    rng = random.Random(8)
    passage = prose(rng, 64)
    rows = [(k, " ".join(prose(rng, 43 + k) + passage + prose(rng, 30))) for k in range(4)]
    rows += [(10 + k, " ".join(prose(rng, 150))) for k in range(10)]
    found = repeated_passages(documents(spark, rows + ODD)).collect()
    assert {r.doc_id for r in found} == {1, 2, 3}
    # Paragraphs at the passage's edge may first occur in a later document than the others.
    assert all(0 in r.kept_doc_ids and max(r.kept_doc_ids) < r.doc_id for r in found)
    texts = dict(rows)
    for r in found:
        assert texts[r.doc_id][r.start - 1:r.start - 1 + r.length] in " ".join(passage)
    assert repeated_passages(documents(spark, ODD).limit(0)).count() == 0


def laid_out(rng, words):
    """The words as running text, in short lines, or as a list of items without full stops."""
    layout = rng.randrange(3)
    if layout == 0:
        return " ".join(words)
    if layout == 1:
        return "\n".join(" ".join(words[k:k + 12]) for k in range(0, len(words), 12))
    return "\n- ".join(" ".join(words[k:k + 4]).replace(".", "") for k in range(0, len(words), 4))


def repeated_words(rows, size):
    """By document, the words inside runs of ``size`` words that an earlier document has."""
    first, out = {}, {}
    for k, text in sorted(rows):
        words = [w.lower() for w in WORD.findall(text)]
        for at in range(len(words) - size + 1):
            if first.setdefault(tuple(words[at:at + size]), k) != k:
                out.setdefault(k, set()).update(range(at, at + size))
    return out


def test_passages_equal_brute_force(spark):
    rng = random.Random(12)
    sources = [laid_out(rng, prose(rng, 300)) for _ in range(12)]
    rows = list(enumerate(sources))
    for k in range(12, 72):
        words = WORD.findall(rng.choice(sources))
        size = rng.choice([20, 40, 50, 51, 60, 90, 200])
        at = rng.randrange(len(words) - size + 1)
        text = prose(rng, rng.randint(0, 90)) + words[at:at + size] + prose(rng, rng.randint(0, 90))
        rows.append((k, "\n".join(" ".join(text[j:j + 9]) for j in range(0, len(text), 9))))
    expected = repeated_words(rows, 50)
    found = {}
    texts = dict(rows)
    for r in repeated_passages(documents(spark, rows)).collect():
        words = [m.span() for m in WORD.finditer(texts[r.doc_id])]
        inside = {j for j, (a, b) in enumerate(words) if r.start - 1 <= a and b <= r.start - 1 + r.length}
        found.setdefault(r.doc_id, set()).update(inside)
    assert found.keys() == expected.keys()
    for k, words in expected.items():
        assert words <= found[k]


def test_passages_with_changed_words_and_of_one_word(spark):
    rng = random.Random(13)
    passage = prose(rng, 120)
    changed = list(passage)
    changed[60] = "other"
    rows = [(1, " ".join(passage)), (2, " ".join(prose(rng, 70) + changed)), (3, "so " * 5000), (4, "so " * 3000),
            (5, " ".join(prose(rng, 40_000) + passage))]
    found = {r.doc_id: r for r in repeated_passages(documents(spark, rows)).collect()}
    assert found.keys() == {2, 4, 5}
    texts = dict(rows)
    assert found[2].length == len(" ".join(changed)) and found[5].length == len(" ".join(passage))
    assert texts[5][found[5].start - 1:] == " ".join(passage)
    assert found[4].length == len("so " * 3000) - 1 and found[4].kept_doc_ids == [3]


def test_pieces_hold_whole_tasks_across_batches(monkeypatch):
    monkeypatch.setattr(regions, "BLOCK_ROWS", 4)
    task = [1] * 3 + [2] * 2 + [3] * 9 + [4, 5, 6]
    rows = pa.table({"task": pa.array(task, pa.int64()), "text": [str(k) for k in range(len(task))]})
    pieces = list(regions._whole_tasks(iter(rows.to_batches(max_chunksize=4))))
    assert pa.concat_tables(pieces).combine_chunks().equals(rows.combine_chunks())
    of_piece = [set(p.column("task").to_pylist()) for p in pieces]
    assert sum(map(len, of_piece)) == 6
    assert all(p.num_rows <= 4 or len(tasks) == 1 for p, tasks in zip(pieces, of_piece))
