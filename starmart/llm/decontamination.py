"""Benchmark decontamination by latent semantic retrieval.

1. Benchmark items are cut into pieces of at most ``PASSAGE`` words. These become TF-IDF
   vectors over their own words, weighted by how many passages of the whole corpus have each
   word. A randomised SVD of their matrix, worked out by Spark tasks over its rows, gives a
   latent space with a dimension for each piece, so that every piece keeps its whole length.
2. Every document is read as overlapping passages of ``PASSAGE`` words. Each is projected
   into that space, which tells how much of each piece it holds. This share does not depend
   on what else the passage says, so short items are found as well as long ones. A passage
   whose words weigh too little in the items' vocabulary for any piece is not projected;
   that test is exact.
3. Around each candidate, the longest common subsequence with the item's words tells copies
   and paraphrases from chance: most of the item must be there in order, or a good part of
   it together with its answer.

Large benchmarks are worked through in blocks of about ``BLOCK_PIECES`` pieces, each against
all documents.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starmart.llm.storage import stored
from starmart.llm.words import Words, slices

PASSAGE, STEP = 32, 8
BLOCK_PIECES = 512
# Shares of an item's words that must be found in order, without and with its answer.
LEAST_COVERAGE, LEAST_WITH_ANSWER, LEAST_ANSWER = 0.75, 0.55, 0.8
# Without an answer column, an item's closing words count as its answer.
ANSWER_WORDS = 6
# A match may lie among other words: so many times the item's words, and so many more.
STRETCH, MORE = 1.5, 2

_CLOSING = np.zeros(256, dtype=bool)
_CLOSING[list(b".,!?;:#*$%&|")] = True
HIT = "doc_id long, text_key long, item long, cosine double, coverage double, start int, length int"


def leaked_items(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """Benchmark items that documents contain, as copies or paraphrases.

    ``docs`` has ``doc_id`` and ``text``; ``benchmark`` has ``item_id``, ``text`` and maybe
    ``answer``. Returns ``doc_id``, ``text_key``, ``item_id``, ``cosine``, ``coverage`` (share
    of the item's words found in order), and ``start`` and ``length``, the place in
    characters. A document has one row for each item it contains. Rows that repeat count
    once. Texts without words, on either side, match nothing. An item of very few words is
    found wherever these stand in order.
    """
    answer = F.col("answer").cast("string") if "answer" in benchmark.columns else F.lit(None).cast("string")
    items = stored(benchmark.where("text IS NOT NULL").select("item_id", "text", answer.alias("answer")).distinct(),
                   "benchmark-items")
    n_words = F.size(F.split(F.trim("text"), r"[ \t-\r]+"))
    n_blocks = -(-(items.agg(F.sum(F.ceil(n_words / PASSAGE))).first()[0] or 0) // BLOCK_PIECES)
    texts = docs.select("doc_id", "text", F.xxhash64("text").alias("text_key"))
    found = docs.sparkSession.createDataFrame([], HIT.replace("item long", "item_id long"))
    for block in range(n_blocks):
        own = items.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(n_blocks)) == block)
        found = found.union(_search(texts, own))
    return (found.groupBy("doc_id", "text_key", "item_id")
            .agg(F.max(F.struct("coverage", "cosine", "start", "length")).alias("best"))
            .select("doc_id", "text_key", "item_id", "best.cosine", "best.coverage", "best.start", "best.length"))


def drop_leaks(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """The rows of ``docs`` that contain no benchmark item, all columns kept."""
    leaks = leaked_items(docs, benchmark).select(
        F.col("doc_id").alias("_id"), F.col("text_key").alias("_text")).distinct()
    return docs.join(leaks, docs["doc_id"].eqNullSafe(leaks["_id"]) & (F.xxhash64(docs["text"]) == leaks["_text"]),
                     "left_anti")


def _tokens(words: Words) -> np.ndarray:
    """Hashes of the words without closing marks, A-Z read as a-z."""
    end = words.end.copy()
    while True:
        mark = _CLOSING[words.data[end - 1]] & (end - 1 > words.start)
        if not mark.any():
            return words.span_hashes(words.start, end, fold_case=True)
        end[mark] -= 1


class _Vocabulary:
    """The items' words, numbered in ascending order of their hashes."""

    def __init__(self, hashes: np.ndarray):
        self.hashes = np.unique(hashes)
        self.hit = np.zeros(1 << 18, dtype=bool)
        self.hit[self.hashes & np.uint64((1 << 18) - 1)] = True

    def find(self, tokens: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Positions of known words among the tokens, and their numbers."""
        at = np.flatnonzero(self.hit[tokens & np.uint64((1 << 18) - 1)])
        number = np.minimum(np.searchsorted(self.hashes, tokens[at]), len(self.hashes) - 1)
        known = self.hashes[number] == tokens[at]
        return at[known], number[known]


def _pieces(first: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """First word, end and text of each piece of the texts whose words begin at ``first``.

    The last piece of a long text ends with it and is as long as the others.
    """
    counts = np.diff(first)
    n = -(-counts // PASSAGE)
    owner = np.repeat(np.arange(len(counts)), n)
    begin = (np.arange(n.sum()) - np.repeat(np.cumsum(n) - n, n)) * PASSAGE
    begin = first[:-1][owner] + np.minimum(begin, np.maximum(counts[owner] - PASSAGE, 0))
    return begin, np.minimum(begin + PASSAGE, first[1:][owner]), owner


def _search(texts: DataFrame, items: DataFrame) -> DataFrame:
    table = items.toArrow().combine_chunks()  # at most about BLOCK_PIECES rows
    words = Words(table.column("text"))
    tokens = _tokens(words)
    if not len(tokens):
        return texts.sparkSession.createDataFrame([], HIT)
    rows = [tokens[a:b] for a, b in zip(words.first[:-1], words.first[1:])]
    asked = Words(table.column("answer"))
    given = _tokens(asked)
    answers = [given[a:b] if b > a else row[-ANSWER_WORDS:]
               for row, a, b in zip(rows, asked.first[:-1], asked.first[1:])]
    vocabulary = _Vocabulary(tokens)
    weight = _weights(texts, vocabulary)
    begin, end, owner = _pieces(words.first)
    basis = _latent_basis(items, vocabulary, weight, len(owner))

    number = vocabulary.find(tokens)[1]  # of every word
    latent = np.zeros((len(owner), basis.shape[1]), dtype=np.float32)
    norm = np.zeros(len(owner), dtype=np.float32)
    for k, (a, b) in enumerate(zip(begin, end)):
        own = np.unique(number[a:b])
        norm[k] = np.sqrt((weight[own] ** 2).sum())
        latent[k] = weight[own] @ basis[own] / norm[k]
    # The least accepted part of a piece, spread over as many words as a match may take, leaves
    # this share of it in one passage.
    least = LEAST_WITH_ANSWER * np.minimum(1, PASSAGE / (STRETCH * (end - begin) + MORE))
    search = _Search(vocabulary, weight, basis, latent, owner, (least * norm).astype(np.float32),
                     float((least * norm ** 2).min()), rows, answers, table.column("item_id").to_pylist())
    return texts.mapInArrow(search, HIT)


def _weights(texts: DataFrame, vocabulary: _Vocabulary) -> np.ndarray:
    """Inverse passage frequency of each known word over the whole corpus.

    One entry more than there are words: the weight of words no item has, the median.
    """
    size = len(vocabulary.hashes)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen, passages = np.zeros(size, dtype=np.int64), 0
        for batch in slices(batches):
            words = Words(batch.column("text"))
            at, number = vocabulary.find(_tokens(words))
            seen += np.bincount(np.unique(at // PASSAGE * size + number) % size, minlength=size)
            passages += len(words) // PASSAGE + 1
        used = np.flatnonzero(seen)
        yield pa.RecordBatch.from_arrays(
            [pa.array(np.append(used, size), pa.int32()), pa.array(np.append(seen[used], passages))],
            names=["number", "n"])

    total = np.zeros(size + 1)
    for number, n in texts.select("text").mapInArrow(count, "number int, n long").groupBy("number").agg(
            F.sum("n")).collect():  # one row for each word of the items
        total[number] = n
    weight = np.log((1 + total[-1]) / (1 + total[:-1])) + 0.01
    return np.append(weight, np.median(weight)).astype(np.float32)


def _latent_basis(items: DataFrame, vocabulary: _Vocabulary, weight: np.ndarray, dimensions: int) -> np.ndarray:
    """Leading right singular vectors of the pieces' TF-IDF matrix, by a randomised SVD.

    Each pass multiplies the current vectors by the matrix and its transpose, as a sum over
    its rows: tasks add up their own rows, and only these sums reach the driver.
    """
    size = len(vocabulary.hashes)
    k = min(dimensions, size)
    vectors = np.random.Generator(np.random.PCG64(5)).standard_normal((size, k)).astype(np.float32)
    for _ in range(3):
        vectors = np.linalg.qr(vectors)[0]
        current = vectors

        def multiply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            total = np.zeros((size, k), dtype=np.float32)
            for batch in slices(batches):
                words = Words(batch.column("text"))
                number = vocabulary.find(_tokens(words))[1]  # of every word
                for a, b, _ in zip(*_pieces(words.first)):
                    own = np.unique(number[a:b])
                    value = weight[own] / max(np.sqrt((weight[own] ** 2).sum()), 1e-9)
                    total[own] += np.outer(value, value @ current[own])
            yield pa.RecordBatch.from_arrays([pa.array([total.tobytes()], pa.binary())], names=["part"])

        parts = items.select("text").mapInArrow(multiply, "part binary").toLocalIterator()
        vectors = sum(np.frombuffer(row["part"], dtype=np.float32).reshape(size, k) for row in parts)
    left, strength, _ = np.linalg.svd(vectors, full_matrices=False)
    return np.ascontiguousarray(left[:, strength > 1e-5 * strength[0]])


class _Search:
    """Finds one block's items in batches of texts."""

    def __init__(self, vocabulary, weight, basis, latent, item, needed, least_known, rows, answers, item_ids):
        self.vocabulary, self.weight, self.basis = vocabulary, weight, basis
        # Of each piece: its place in the latent space, its item, and the least product with a passage.
        self.latent, self.item, self.needed = latent, item, needed
        self.least_known = least_known
        self.rows, self.answers, self.item_ids = rows, answers, item_ids

    def __call__(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            words = Words(batch.column("text"))
            tokens = _tokens(words)
            best: dict[tuple[int, int], tuple] = {}
            for begin, item, cosine in self._candidates(words, tokens):
                doc = int(np.searchsorted(words.first, begin, side="right")) - 1
                known = best.get((doc, item))
                if known and known[1] >= 0.999:
                    continue
                match = self._match(tokens, words.first[doc], words.first[doc + 1], begin, item)
                if match and (known is None or match[0] > known[1]):
                    best[doc, item] = (cosine, *match)
            if not best:
                continue
            docs = np.array([doc for doc, _ in best])
            start = np.array([found[2] for found in best.values()])
            end = np.array([found[3] for found in best.values()])
            text = words.data
            count = lambda a, b: int(((text[a:b] & 0xC0) != 0x80).sum())
            place = [count(words.text_start[d], words.start[a]) + 1 for d, a in zip(docs, start)]
            length = [count(words.start[a], words.end[b]) for a, b in zip(start, end)]
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id").cast(pa.int64()).take(pa.array(docs)), batch.column("text_key").take(pa.array(docs)),
                 pa.array([self.item_ids[item] for _, item in best], pa.int64()),
                 pa.array([float(found[0]) for found in best.values()]), pa.array([found[1] for found in best.values()]),
                 pa.array(place, pa.int32()), pa.array(length, pa.int32())],
                names=["doc_id", "text_key", "item", "cosine", "coverage", "start", "length"])

    def _candidates(self, words: Words, tokens: np.ndarray) -> Iterator[tuple[int, int, float]]:
        """First word, item and cosine of the passages that hold enough of a piece."""
        at, number = self.vocabulary.find(tokens)
        weight = np.full(len(tokens), self.weight[-1] ** 2, dtype=np.float64)
        weight[at] = self.weight[number] ** 2
        known = np.zeros(len(tokens))
        known[at] = weight[at]
        whole, known = (np.concatenate(([0.0], np.cumsum(x))) for x in (weight, known))
        counts = words.counts
        n_passages = np.where(counts > 0, np.maximum(0, -(-(counts - PASSAGE) // STEP)) + 1, 0)
        begin = (np.arange(n_passages.sum()) - np.repeat(np.cumsum(n_passages) - n_passages, n_passages)) * STEP \
            + np.repeat(words.first[:-1], n_passages)
        end = np.minimum(begin + PASSAGE, np.repeat(words.first[1:], n_passages))
        # No piece can have more in common with the passage than all known words make up.
        norm = whole[end] - whole[begin]
        near = known[end] - known[begin] >= 0.999 * self.least_known
        begin, end, norm = begin[near], end[near], np.sqrt(norm[near])
        low, high = np.searchsorted(at, begin), np.searchsorted(at, end)
        scaled = self.basis * self.weight[:-1, None]
        for part in range(0, len(begin), 512):
            rows = slice(part, part + 512)
            length = (high - low)[rows]
            own = np.repeat(np.arange(len(length)), length)
            source = np.arange(length.sum()) + np.repeat(low[rows] - np.cumsum(length) + length, length)
            own, word = np.divmod(np.unique(own * len(self.weight) + number[source]), len(self.weight))
            projected = np.zeros((len(length), scaled.shape[1]), dtype=np.float32)
            # First words of all passages, then second words, and so on: each passage is met once a round.
            place = np.arange(len(own)) - np.searchsorted(own, own)
            turn = np.argsort(place, kind="stable")
            ends = np.cumsum(np.bincount(place))
            for a, b in zip(ends - np.bincount(place), ends):
                projected[own[turn[a:b]]] += scaled[word[turn[a:b]]]
            product = projected @ self.latent.T
            for row, piece in zip(*np.nonzero(product >= self.needed)):
                yield (int(begin[part + row]), int(self.item[piece]),
                       min(1.0, float(product[row, piece] / norm[part + row])))

    def _match(self, tokens: np.ndarray, first: int, last: int, begin: int, item: int) -> tuple | None:
        """Share of the item found in order around a passage, and its first and last word."""
        row, answer = self.rows[item], self.answers[item]
        low, high = max(first, begin - len(row)), min(last, begin + PASSAGE + len(row))
        around = tokens[low:high]
        ends = common_subsequence(row, around)
        upto = int(np.argmax(ends))
        backwards = common_subsequence(row[::-1], around[:upto + 1][::-1])
        start = upto - int(np.argmax(backwards))
        # The words must lie together: about as many as the item has.
        start = max(start, upto + 1 - int(STRETCH * len(row)) - MORE)
        inside = around[start:upto + 1]
        coverage = common_subsequence(row, inside)[-1] / len(row)
        if coverage < LEAST_COVERAGE:
            answered = common_subsequence(answer, inside)[-1] / max(len(answer), 1)
            if coverage < LEAST_WITH_ANSWER or answered < LEAST_ANSWER:
                return None
        return float(coverage), low + start, low + upto


def common_subsequence(pattern: np.ndarray, words: np.ndarray) -> np.ndarray:
    """Length of the longest common subsequence of ``pattern`` and each beginning of ``words``.

    The bits of one integer hold a column of the usual table, a cleared bit for each step up.
    """
    masks: dict[int, int] = {}
    for k, word in enumerate(pattern.tolist()):
        masks[word] = masks.get(word, 0) | 1 << k
    full = (1 << len(pattern)) - 1
    state, out = full, []
    for word in words.tolist():
        match = masks.get(word, 0)
        if match:
            common = state & match
            state = ((state + common) | (state - common)) & full
        out.append(len(pattern) - state.bit_count())
    return np.array(out or [0])
