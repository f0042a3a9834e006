"""Toxicity by the nearest labelled examples under TF-IDF cosine.

Terms are words and beginnings of words, so that inflected or compounded insults are known
by their stem. Only terms that labelled toxic texts have clearly more often make up the
vector space. Weights come from document frequencies over the whole corpus.

Examples are held in an inverted index in blocks; each term knows its largest weight in
every block. A search adds these up to a bound for each block, visits blocks from the
highest bound down, and stops when no further block can beat the neighbours found: the
result is the exact set of nearest examples. They vote by similarity.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starmart.llm.storage import stored
from starmart.llm.words import Words, as_signed, mix, slices

# Labelled rows of each class that the classifier learns from, at most.
MOST_TOXIC, MOST_CLEAN = 4_000, 8_000
# Lengths of word beginnings used as terms, in bytes.
STEMS = (4, 5, 6, 7, 8)
# A term is used if toxic examples have it this many times as often as clean ones, with
# this much evidence (signed root of the likelihood ratio), up to so many terms.
LEAST_LIFT, LEAST_EVIDENCE, MOST_TERMS = 4.0, 5.0, 2_000
NEIGHBOURS, BLOCK = 20, 64
EVIDENCE = "array<struct<doc_id: long, similarity: double, toxic: int>>"


def toxicity_scores(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """``doc_id``, ``score`` (the chance of being toxic) and ``evidence`` for each row of ``docs``.

    ``labels`` has ``doc_id`` and ``label`` (1: toxic). Of each class at most
    ``MOST_TOXIC`` or ``MOST_CLEAN`` rows are examples, chosen by a hash of their id.
    ``evidence`` lists the three nearest examples. A text without any of the terms, an
    empty or NULL one included, scores as the examples without any do. Without labels
    every score is 0.5.
    """
    example_labels = _examples(labels)
    examples = stored(docs.select("doc_id", "text").join(F.broadcast(example_labels), "doc_id"), "toxic-examples")
    terms = _telling_terms(examples)
    found = stored(docs.select("doc_id", "text").mapInArrow(
        _counter(terms), "doc_id long, term array<int>, n array<int>"), "toxic-terms")
    n_docs = found.count()
    frequency = np.zeros(len(terms) + 1)
    for term, n in found.select(F.explode("term").alias("term")).groupBy("term").count().collect():
        frequency[term] = n
    weight = np.log((1 + n_docs) / (1 + frequency)) + 0.1
    known = found.join(F.broadcast(example_labels), "doc_id").select("doc_id", "term", "n", "label").toArrow()
    index = BlockMaxIndex(known, weight)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = zip(batch.column("term").to_pylist(), batch.column("n").to_pylist())
            scores, evidence = zip(*[index.vote(term, n) for term, n in rows]) if len(batch) else ((), ())
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(scores, pa.float64()),
                 pa.array(evidence, pa.list_(pa.struct(
                     [("doc_id", pa.int64()), ("similarity", pa.float64()), ("toxic", pa.int32())])))],
                names=["doc_id", "score", "evidence"])

    return found.mapInArrow(score, f"doc_id long, score double, evidence {EVIDENCE}")


def _examples(labels: DataFrame) -> DataFrame:
    """A bounded set of labelled ids, one row each."""
    known = labels.where("doc_id IS NOT NULL AND label IN (0, 1)").groupBy("doc_id").agg(
        F.max("label").cast("int").alias("label"))
    parts = [known.where(F.col("label") == label).orderBy(F.xxhash64("doc_id"), "doc_id").limit(most)
             for label, most in ((1, MOST_TOXIC), (0, MOST_CLEAN))]
    return parts[0].union(parts[1])


def _terms(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all terms of all texts, and the text each belongs to."""
    words = Words(texts)
    owner = np.repeat(np.arange(len(texts)), words.counts)
    end = words.end.copy()
    closing = np.isin(words.data[end - 1], np.frombuffer(b".,!?;:", dtype=np.uint8)) & (end - 1 > words.start)
    end[closing] -= 1
    hashes, owners = [words.span_hashes(words.start, end, fold_case=True)], [owner]
    for size in STEMS:
        longer = end - words.start > size
        start = words.start[longer]
        hashes.append(mix(words.span_hashes(start, start + size, fold_case=True) + np.uint64(size)))
        owners.append(owner[longer])
    return np.concatenate(hashes), np.concatenate(owners)


def _telling_terms(examples: DataFrame) -> np.ndarray:
    """Hashes of the terms that tell toxic examples from clean ones, ascending."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            terms, owner = _terms(batch.column("text"))
            order = np.lexsort((owner, terms))
            terms, owner = terms[order], owner[order]
            first = np.ones(len(terms), dtype=bool)
            first[1:] = (terms[1:] != terms[:-1]) | (owner[1:] != owner[:-1])
            terms, toxic = terms[first], batch.column("label").to_numpy()[owner[first]]
            value, start = np.unique(terms, return_index=True)
            n = np.diff(np.append(start, len(terms)))
            n_toxic = np.add.reduceat(toxic, start) if len(start) else n
            yield pa.RecordBatch.from_arrays(
                [pa.array(as_signed(value)), pa.array(n_toxic.astype(np.int64)), pa.array(n)],
                names=["term", "n_toxic", "n"])

    all_toxic, everything = examples.agg(F.sum("label"), F.count("*")).first()
    if not all_toxic or all_toxic == everything:
        return np.zeros(0, dtype=np.uint64)
    share = all_toxic / everything
    in_toxic, rest = F.col("n_toxic") / F.col("n"), F.col("n") - F.col("n_toxic")
    part = lambda count, expected: F.when(count > 0, count * F.log(count / expected)).otherwise(0.0)
    evidence = F.sqrt(2 * (part(F.col("n_toxic"), F.col("n") * share) + part(rest, F.col("n") * (1 - share))))
    lift = (F.col("n_toxic") / all_toxic) / ((rest + 0.5) / (everything - all_toxic))
    terms = (examples.mapInArrow(count, "term long, n_toxic long, n long")
             .groupBy("term").agg(F.sum("n_toxic").alias("n_toxic"), F.sum("n").alias("n"))
             .where((in_toxic > share) & (lift >= LEAST_LIFT) & (evidence >= LEAST_EVIDENCE))
             .orderBy(evidence.desc(), "term").limit(MOST_TERMS).select("term").toArrow())
    return np.sort(terms.column("term").to_numpy().view(np.uint64))


def _counter(terms: np.ndarray):
    """Counts the chosen terms in each text. Term number ``len(terms)`` stands for all
    words, and is there only beside others."""
    hit = np.zeros(1 << 20, dtype=bool)
    hit[terms & np.uint64((1 << 20) - 1)] = True

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            found, owner = _terms(batch.column("text"))
            maybe = np.flatnonzero(hit[found & np.uint64((1 << 20) - 1)])
            found, owner = found[maybe], owner[maybe]
            place = np.searchsorted(terms, found)
            real = place < len(terms)
            real[real] = terms[place[real]] == found[real]
            key, n = np.unique(owner[real] * (len(terms) + 1) + place[real], return_counts=True)
            owner, term = np.divmod(key, len(terms) + 1)
            bounds = pa.array(np.searchsorted(owner, np.arange(len(batch) + 1)), pa.int32())
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id").cast(pa.int64()),
                 pa.ListArray.from_arrays(bounds, pa.array(term, pa.int32())),
                 pa.ListArray.from_arrays(bounds, pa.array(n, pa.int32()))], names=["doc_id", "term", "n"])

    return count


class BlockMaxIndex:
    """Inverted index of examples with the largest weight of each term in each block."""

    def __init__(self, examples: pa.Table, weight: np.ndarray):
        self.weight = weight
        rows = [(self._vector(term, n), doc_id, label) for doc_id, term, n, label in zip(
            *(examples.column(c).to_pylist() for c in ("doc_id", "term", "n", "label")))]
        bare = [label for (term, _), _, label in rows if not len(term)]
        self.share = sum(label for _, _, label in rows) / len(rows) if rows else 0.5
        self.bare = (sum(bare) + self.share) / (len(bare) + 1)
        # Like vectors next to each other keep the blocks' largest weights telling.
        rows = sorted((r for r in rows if len(r[0][0])), key=lambda r: (r[0][0].tolist(), r[0][1].tolist(), r[1]))
        self.doc_id, self.label = [r[1] for r in rows], np.array([r[2] for r in rows], dtype=float)
        self.n_blocks = -(-len(rows) // BLOCK)
        owner = np.repeat(np.arange(len(rows)), [len(r[0][0]) for r in rows])
        term = np.concatenate([r[0][0] for r in rows]) if rows else np.zeros(0, int)
        value = np.concatenate([r[0][1] for r in rows]) if rows else np.zeros(0)
        order = np.lexsort((owner, term))
        self.owner, self.value = owner[order], value[order]
        cells = term[order] * self.n_blocks + self.owner // BLOCK
        n_cells = len(weight) * self.n_blocks
        self.start = np.searchsorted(cells, np.arange(n_cells + 1))
        self.largest = np.zeros(n_cells)
        np.maximum.at(self.largest, cells, self.value)
        self.largest = self.largest.reshape(len(weight), self.n_blocks)
        self.known: dict[bytes, tuple] = {}

    def _vector(self, term: list[int], n: list[int]) -> tuple[np.ndarray, np.ndarray]:
        term = np.array(term, dtype=np.int64)
        value = np.log1p(np.array(n, dtype=float)) * self.weight[term]
        return term, value / max(np.sqrt((value ** 2).sum()), 1e-12)

    def nearest(self, term: np.ndarray, value: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The nearest examples and their similarities, the closest first."""
        bound = value @ self.largest[term]
        best, likeness = np.zeros(0, dtype=np.int64), np.zeros(0)
        for block in np.argsort(-bound, kind="stable"):
            if bound[block] <= 0 or len(best) == NEIGHBOURS and bound[block] <= likeness[-1]:
                break
            found = np.zeros(min(BLOCK, len(self.doc_id) - block * BLOCK))
            for t, v in zip(term, value):
                cell = t * self.n_blocks + block
                run = slice(self.start[cell], self.start[cell + 1])
                found[self.owner[run] - block * BLOCK] += v * self.value[run]
            best = np.concatenate((best, np.flatnonzero(found) + block * BLOCK))
            likeness = np.concatenate((likeness, found[found != 0]))
            order = np.lexsort((best, -likeness))[:NEIGHBOURS]
            best, likeness = best[order], likeness[order]
        return best, likeness

    def vote(self, term: list[int], n: list[int]) -> tuple[float, list[dict]]:
        """The neighbours' votes, weighted by similarity, and the three nearest."""
        if not term or not self.doc_id:
            return self.bare, []
        vector = self._vector(term, n)
        key = vector[0].tobytes() + vector[1].tobytes()
        if key not in self.known:
            if len(self.known) >= 100_000:
                self.known.clear()
            best, likeness = self.nearest(*vector)
            # The share of toxic examples counts as one more neighbour, half as near as the closest.
            prior = 0.5 * likeness[:1].sum()
            score = float((likeness @ self.label[best] + prior * self.share) / (likeness.sum() + prior)) \
                if len(best) else self.bare
            self.known[key] = score, [
                {"doc_id": self.doc_id[k], "similarity": min(1.0, float(s)), "toxic": int(self.label[k])}
                for k, s in zip(best[:3], likeness[:3])]
        return self.known[key]
