"""Packing documents into training sequences of fixed length, with as few sequences as possible.

Only lengths matter for that, and there are no more distinct lengths than a sequence has
tokens. So Spark counts the pieces of each length, a plan is made from the counts, and each
piece finds its place in the plan by its rank when pieces are ordered by length.

The plan solves the linear program over configurations, a configuration being a set of
lengths that fit one sequence: all pieces must be covered, with as few sequences as
possible. Multiplicative weights solve it: each length has a price, a knapsack by dynamic
programming finds the configuration worth most, it covers a share of the pieces, and the
prices of what it covered fall. Whole sequences of each configuration are kept; the pieces
that fractions leave over are packed by filling sequences with the longest that fit.
"""

from __future__ import annotations

from bisect import bisect_right
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import as_strided
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starmart.llm.ranks import ranked
from starmart.llm.storage import stored
from starmart.llm.token_files import WordEncoder
from starmart.llm.words import Words, slices

# How far the price of a length falls when all of its pieces are covered: by e to this power.
DECAY = 3.0
# A full-length piece starts at a price per token higher by this share: long ones are harder to place.
PREMIUM = 0.3
# Steps of the linear program, about; each covers a share of some length, this share at least.
STEPS, LEAST_SHARE = 1000, 0.02
# Shorter pieces have no part in the program: they fill gaps at the end.
SHORTEST = 16
# Pieces handed to Spark at once.
PIECES_AT_ONCE = 2000

Configuration = tuple[tuple[int, int], ...]  # (length, how many), longest first


# -- pieces -------------------------------------------------------------------

class ByteLevelEncoder(WordEncoder):
    """Token ids of whole texts for byte-level tokenizers, which keep white space.

    They never join a run of blanks to the characters before it, so a word and the blanks
    before it are a unit, tokenized once however often it occurs.
    """

    @staticmethod
    def _units(words: Words) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        data, text_start = words.data, words.text_start
        text_end = text_start[1:] - 1
        cuts = WordEncoder._units(words)[1]  # ends of words and of what stands before closing marks
        # After a blank beyond ASCII, the run of blanks has begun already.
        one, two, three = (data[np.maximum(cuts - k, 0)].astype(np.int32) for k in (1, 2, 3))
        two = two << 8 | one
        three = three << 16 | two
        wide = (np.isin(two, [0xC285, 0xC2A0]) | ((three >= 0xE28080) & (three <= 0xE2808A))
                | np.isin(three, [0xE19A80, 0xE280A8, 0xE280A9, 0xE280AF, 0xE2819F, 0xE38080]))
        # Three ascending runs, which this sort merges.
        cuts = np.sort(np.concatenate((cuts[~wide], text_start[:-1], text_end)), kind="stable")
        cuts = cuts[np.diff(cuts, append=-1) != 0]
        start, end = cuts[:-1], cuts[1:]
        owner = np.searchsorted(text_start, start, side="right") - 1
        inside = start < text_end[owner] if len(text_end) else np.zeros(0, dtype=bool)
        return start[inside], end[inside], owner[inside]


_encoders: dict[str, ByteLevelEncoder] = {}


def token_pieces(docs: DataFrame, tokenizer_file: str, end_id: int, capacity: int) -> DataFrame:
    """Every whole text of ``docs`` as pieces of at most ``capacity`` token ids.

    Each document is closed by ``end_id``. Longer ones are cut from the end, so only their
    first piece may be short. Returns ``doc_id``, ``piece`` (from 0), ``start`` (tokens of
    the document before it), ``length`` and ``ids`` (little-endian unsigned 32-bit
    integers). A NULL or empty text has the end token only; repeated rows are documents of
    their own. The tokenizer must be a byte-level one without a prefix space.
    """
    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        if tokenizer_file not in _encoders:
            _encoders[tokenizer_file] = ByteLevelEncoder(tokenizer_file)
        for batch in slices(batches):
            tokens, counts = _encoders[tokenizer_file].encode(batch.column("text"))
            upto = np.cumsum(counts + 1)
            ids = np.full(len(tokens) + len(counts), end_id, dtype="<u4")
            inner = np.ones(len(ids), dtype=bool)
            inner[upto - 1] = False
            ids[inner] = tokens
            n_pieces = -(-(counts + 1) // capacity)
            owner = np.repeat(np.arange(len(counts)), n_pieces)
            piece = np.arange(len(owner)) - (np.cumsum(n_pieces) - n_pieces)[owner]
            end = upto[owner] - (n_pieces[owner] - 1 - piece) * capacity
            start = np.maximum(end - capacity, (upto - counts - 1)[owner])
            own_id = batch.column("doc_id").cast(pa.int64())
            for at in range(0, len(owner), PIECES_AT_ONCE):
                part = slice(at, at + PIECES_AT_ONCE)
                first, last, doc = start[part], end[part], owner[part]
                offsets = np.append(first, last[-1]) - first[0]
                yield pa.RecordBatch.from_arrays(
                    [own_id.take(pa.array(doc)), pa.array(piece[part], pa.int32()),
                     pa.array(first - (upto - counts - 1)[doc]), pa.array(last - first),
                     pa.Array.from_buffers(pa.binary(), len(doc), [
                         None, pa.py_buffer((offsets * 4).astype(np.int32)), pa.py_buffer(ids[first[0]:last[-1]].copy())])],
                    names=["doc_id", "piece", "start", "length", "ids"])

    return docs.select("doc_id", "text").mapInArrow(
        cut, "doc_id long, piece int, start long, length long, ids binary")


# -- places -------------------------------------------------------------------

def pack(pieces: DataFrame, capacity: int) -> DataFrame:
    """Give each piece a place: ``sequence_id`` and ``offset``, the tokens before it there.

    ``pieces`` needs ``doc_id``, ``piece`` and ``length`` (1 to ``capacity``) and must not
    have the two new columns; other columns are kept. Sequences have no gaps. An empty
    table gives an empty result.
    """
    pieces = stored(pieces, "pieces")
    counts = np.zeros(capacity + 1, dtype=np.int64)
    for row in pieces.groupBy("length").count().collect():  # at most a row for each length
        counts[row["length"]] = row["count"]
    first, sequence, offset = _places(plan_sequences(counts, capacity), counts)

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rank = batch.column("_rank").to_numpy() - 1
            at = np.searchsorted(first, rank, side="right") - 1
            yield pa.RecordBatch.from_arrays(
                [batch.column("row"), pa.array(sequence[at] + rank - first[at]), pa.array(offset[at])],
                names=["row", "sequence_id", "offset"])

    by_length = ranked(pieces.select(F.struct("*").alias("row")), F.col("row.length"), F.col("row.doc_id"),
                       F.col("row.piece"), name="_rank")
    schema = by_length.select("row").schema.add("sequence_id", "long").add("offset", "long")
    return by_length.mapInArrow(place, schema).select("row.*", "sequence_id", "offset")


def sequences(packed: DataFrame) -> DataFrame:
    """The packed sequences: ``sequence_id`` and ``ids``, those of its pieces one after the other."""
    parts = F.array_sort(F.collect_list(F.struct("offset", "ids")))  # of one sequence, so few
    return packed.groupBy("sequence_id").agg(F.aggregate(
        parts, F.lit(b""), lambda joined, part: F.concat(joined, part["ids"])).alias("ids"))


def _places(plan: list[tuple[Configuration, int]], counts: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Stretches of pieces that fill the same slot of successive sequences.

    Pieces are numbered by length. Returns each stretch's first piece, that piece's
    sequence, and the slot's offset. There are as many stretches as configurations have
    slots, however many pieces there are.
    """
    taken = np.cumsum(counts) - counts
    stretches, n_sequences = [], 0
    for configuration, times in plan:
        at = 0
        for length, n in configuration:
            for _ in range(n):
                stretches.append((int(taken[length]), n_sequences, at))
                taken[length] += times
                at += length
        n_sequences += times
    first, sequence, offset = np.array(sorted(stretches), dtype=np.int64).reshape(-1, 3).T.copy()
    return first, sequence, offset


# -- the plan -----------------------------------------------------------------

def plan_sequences(counts: np.ndarray, capacity: int) -> list[tuple[Configuration, int]]:
    """Configurations and how many sequences each fills, for ``counts[n]`` pieces of length n."""
    left = counts.copy()
    plan = []
    shares = covering_program(counts, capacity)
    used = sum(shares.values())
    waste = sum((capacity - _filled(c)) * x for c, x in shares.items()) / used if used else 0
    for configuration, x in sorted(shares.items(), key=lambda item: (-item[1], item[0])):
        # One that wastes more than most is left to be filled anew.
        times = min([int(x + 1e-9), *[int(left[length]) // n for length, n in configuration]])
        if times and capacity - _filled(configuration) <= waste:
            plan.append((configuration, times))
            for length, n in configuration:
                left[length] -= times * n
    return plan + _longest_first(left, capacity)


def _filled(configuration: Configuration) -> int:
    return sum(length * n for length, n in configuration)


def covering_program(counts: np.ndarray, capacity: int) -> dict[Configuration, float]:
    """How many sequences, fractions included, each configuration fills to cover all lengths."""
    length = np.arange(capacity + 1.0)
    price = length * (1 + PREMIUM * length / capacity)
    wanted = (counts > 0) & (length >= SHORTEST) & (length < capacity)
    share = max(LEAST_SHARE, min(1.0, 1.6 * wanted.sum() / STEPS))
    covered = np.zeros(capacity + 1)
    found: Counter[Configuration] = Counter()
    for _ in range(STEPS):
        open_ = wanted & (covered < 1 - 1e-9)
        if not open_.any():
            break
        best = _best_configuration(np.where(open_, price * np.exp(-DECAY * covered), 0), capacity)
        own = np.array([n for n, _ in best])
        per_sequence = np.array([n for _, n in best]) / counts[own]
        # At least one whole sequence, at most what the first length to be covered needs.
        x = min(max(share / per_sequence.max(), 1), ((1 - covered[own]) / per_sequence).min())
        covered[own] += x * per_sequence
        found[best] += x
    return dict(found)


def _best_configuration(price: np.ndarray, capacity: int) -> Configuration:
    """The lengths of greatest total price that fit a sequence (each may be taken again).

    ``worth[c]`` is the best total for c tokens. It depends on totals at least one shortest
    length back, so that many are worked out at once.
    """
    shortest, longest = np.flatnonzero(price)[[0, -1]].tolist()
    price = np.where(price > 0, price, -np.inf).astype(np.float32)[shortest:longest + 1][::-1].copy()
    padded = np.full(longest + capacity + 1, -np.inf, dtype=np.float32)
    worth = padded[longest:]
    worth[:shortest] = 0
    for c in range(shortest, capacity + 1, shortest):
        n = min(shortest, capacity + 1 - c)
        fits = max(0, longest - (c + n - 1))
        before = as_strided(padded[c + fits:], (n, len(price) - fits), padded.strides * 2)
        worth[c:c + n] = np.maximum((before + price[fits:]).max(axis=1), 0)
    chosen: Counter[int] = Counter()
    c = capacity
    while worth[c] > 0:
        length = longest - int((padded[c:c + len(price)] + price).argmax())
        chosen[length] += 1
        c -= length
    return tuple(sorted(chosen.items(), reverse=True))


def _longest_first(counts: np.ndarray, capacity: int) -> list[tuple[Configuration, int]]:
    """Fill each sequence with the longest pieces that still fit, as often as the pieces last."""
    left = {length: int(counts[length]) for length in np.flatnonzero(counts).tolist()}
    lengths = sorted(left)
    plan = []
    while lengths:
        space, configuration, k = capacity, [], len(lengths) - 1
        while k >= 0:
            n = min(space // lengths[k], left[lengths[k]])
            if n:
                configuration.append((lengths[k], n))
                space -= n * lengths[k]
            k = min(k, bisect_right(lengths, space)) - 1
        times = min(left[length] // n for length, n in configuration)
        for length, n in configuration:
            left[length] -= times * n
        plan.append((tuple(configuration), times))
        lengths = [length for length in lengths if left[length]]
    return plan
