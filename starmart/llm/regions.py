"""Exact comparison of word-run sets within regions of candidates.

A region is a set of texts that candidate links hold together. Its texts are dealt to
blocks of bounded size, and every block is compared with every other block of the region,
so no pair is missed however large the region is. Short texts of large regions are linked by
what their sets have in common instead (``links_by_rest``), with the same result.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starmart.llm.storage import stored
from starmart.llm.words import Words, as_signed, mix, slices

# Rows and bytes of text compared in one task at once.
BLOCK_ROWS, BLOCK_BYTES = 1500, 8 << 20
# Small regions are taken together up to so many rows: every row costs a comparison with each other.
TOGETHER = 128


def in_blocks(members: DataFrame) -> DataFrame:
    """Deal rows of ``region``, ``set_key`` and ``n_bytes`` to blocks; regions of one are dropped."""
    blocks = (members.groupBy("region").agg(F.count("*").alias("n"), F.sum("n_bytes").alias("total"))
              .where("n > 1")
              .select("region", F.greatest(F.ceil(F.col("n") / BLOCK_ROWS), F.ceil(F.col("total") / BLOCK_BYTES))
                      .alias("n_blocks")))
    return (members.drop("n_bytes").join(blocks, "region")
            .withColumn("block", F.pmod(F.xxhash64("set_key"), "n_blocks")))


def compare_blocks(placed: DataFrame, threshold: float, size: int) -> DataFrame:
    """Links ``a``, ``b`` between set keys whose texts' runs of ``size`` words are similar.

    ``placed`` is what ``in_blocks`` returns, with the ``text`` of each row. Only as many
    links are returned as connect what similar pairs connect.
    """
    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in _whole_tasks(batches):
            task, key = rows.column("task").to_numpy(), rows.column("set_key").to_numpy()
            order = np.lexsort((key, task))
            order = order[np.concatenate(([True], (np.diff(task[order]) != 0) | (np.diff(key[order]) != 0)))]
            task, key = task[order], key[order]
            members, first = shingle_sets(Words(rows.column("text").take(pa.array(order))), size)
            # Marked by task, sets of different tasks have nothing in common.
            members = mix(members ^ np.repeat(mix(task.view(np.uint64)), np.diff(first)))
            root = similar_roots(members, first, threshold)
            linked = root != np.arange(len(root))
            yield pa.RecordBatch.from_arrays([pa.array(key[linked]), pa.array(key[root[linked]])], names=["a", "b"])

    tasks = (placed.withColumn("other", F.explode(F.sequence(F.lit(0), F.col("n_blocks") - 1)))
             .select(F.xxhash64("region", F.least("block", "other"), F.greatest("block", "other")).alias("task"),
                     "set_key", "text"))
    return tasks.repartition("task").sortWithinPartitions("task").mapInArrow(compare, "a long, b long")


def runs_to_leave_out(n_runs: int, least: int, most: int, threshold: float) -> int:
    """How many of its ``n_runs`` runs a set may have beyond those of a similar set of ``least`` to ``most``."""
    common = {other: math.ceil(threshold / (1 + threshold) * (n_runs + other) - 1e-9) for other in range(least, most + 1)}
    return max((n_runs - c for other, c in common.items() if c <= min(n_runs, other)), default=0)


def links_by_rest(placed: DataFrame, threshold: float, size: int, most: int) -> DataFrame:
    """The links of ``compare_blocks`` for short texts, of up to ``most`` runs, without comparing pairs.

    Two similar sets are equal once the few runs that only one of them has are left out. So
    each set lists what is left of it without any such few runs, and all sets of a region
    with the same rest are linked with the smallest of them, if they are similar to it; a set
    that is not is similar to none of the larger ones through this rest. The work grows with
    the rows of a region, not with their pairs. A set has more than a run or two beyond a similar
    one only if that is smaller, so only sets near a smaller one (``_least_near``) leave out more.
    """
    def run_sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            members, first = shingle_sets(Words(batch.column("text")), size)
            runs = as_signed(mix(members * np.uint64(0xA24BAED4963EE407)))
            yield pa.RecordBatch.from_arrays(
                [batch.column("region"), batch.column("set_key"), pa.array(np.diff(first), pa.int32()),
                 pa.ListArray.from_arrays(pa.array(first, pa.int32()), pa.array(runs))],
                names=["region", "set_key", "n_runs", "runs"])

    def rests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            n_runs, least = batch.column("n_runs").to_numpy(), batch.column("least").to_numpy()
            runs = batch.column("runs").flatten().to_numpy().view(np.uint64)
            first = np.cumsum(n_runs) - n_runs
            for n, low in sorted(set(zip(n_runs.tolist(), least.tolist()))):
                alike = np.flatnonzero((n_runs == n) & (least == low))
                for k in range(runs_to_leave_out(n, low, most, threshold) + 1):
                    gone = np.array(list(combinations(range(n), k)), dtype=np.int64).reshape(math.comb(n, k), k)
                    for at in range(0, len(alike), 1000):
                        rows = alike[at:at + 1000]
                        own = runs[first[rows][:, None] + np.arange(n)]
                        left = own.sum(axis=1)[:, None] - own[:, gone].sum(axis=2)
                        row = pa.array(np.repeat(rows, len(gone)))
                        yield pa.RecordBatch.from_arrays(
                            [*(batch.column(name).take(row) for name in ("region", "set_key", "n_runs")),
                             pa.array(np.full(len(row), n - k, np.int32)), pa.array(as_signed(mix(left.ravel())))],
                            names=["region", "set_key", "n_runs", "n_left", "rest"])

    sets = stored(placed.select("region", "set_key", "text").mapInArrow(
        run_sets, "region long, set_key long, n_runs int, runs array<long>").where("n_runs > 0"), "run-sets")
    found = stored(sets.join(_least_near(sets, threshold, most), ["region", "set_key"], "left")
                   .select("region", "set_key", "n_runs", F.coalesce("least", "n_runs").alias("least"), "runs")
                   .mapInArrow(rests, "region long, set_key long, n_runs int, n_left int, rest long"), "rests")
    same = ["region", "n_left", "rest"]
    shared = (found.groupBy(*same).agg(F.min(F.struct("n_runs", "set_key")).alias("low"), F.max("set_key").alias("top"),
                                       F.min("set_key").alias("bottom"))
              .where("bottom < top").select(*same, "low"))
    union = F.col("n_runs") + F.col("low.n_runs") - F.col("n_left")
    return (found.join(shared, same)
            .where((F.col("set_key") != F.col("low.set_key")) & (F.col("n_left") >= (threshold - 1e-9) * union))
            .select(F.col("set_key").alias("a"), F.col("low.set_key").alias("b")).distinct())


def _least_near(sets: DataFrame, threshold: float, most: int) -> DataFrame:
    """For each set that may be similar to a smaller one of its region, the ``least`` size of such.

    A smaller set lacks at most a few of its runs in a similar larger one. Of one run more
    than these, whichever they are, the larger set has at least one. The rarest tell most.
    """
    runs = sets.select("region", "set_key", "n_runs", F.explode("runs").alias("run"))
    lacking = F.array(*[F.lit(runs_to_leave_out(n, n + 1, most, threshold)) for n in range(1, most + 1)])
    by_rarity = F.array_sort(F.collect_list(F.struct("count", "run")))
    marks = (runs.where(F.col("n_runs") < most).join(runs.groupBy("region", "run").count(), ["region", "run"])
             .groupBy("region", "set_key", F.col("n_runs").alias("size")).agg(by_rarity.alias("runs"))
             .select("region", "size", F.explode(F.slice("runs.run", 1, F.element_at(lacking, F.col("size")) + 1)).alias("run"))
             .distinct())
    near = (F.col("size") < F.col("n_runs")) & (F.col("size") >= (threshold - 1e-9) * F.col("n_runs"))
    return (runs.join(marks, ["region", "run"]).where(near)
            .groupBy("region", "set_key").agg(F.min("size").alias("least")))


def _whole_tasks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
    """Rows sorted by ``task``, cut between tasks: each piece is a single task, or several
    that together stay within ``TOGETHER`` rows and the size of a block."""
    rest = None
    for batch in batches:
        rows = pa.Table.from_batches([batch])
        if rest is not None:
            rows = pa.concat_tables([rest, rows])
        task = rows.column("task").to_numpy()
        n_bytes = pc.fill_null(pc.binary_length(rows.column("text")), 0).to_numpy()
        before = np.concatenate(([0], np.cumsum(n_bytes, dtype=np.int64)))
        at = last = 0
        for end in np.flatnonzero(task[1:] != task[:-1]) + 1:
            if last > at and (end - at > min(TOGETHER, BLOCK_ROWS) or before[end] - before[at] > BLOCK_BYTES):
                yield rows.slice(at, last - at)
                at = last
            last = end
        if last > at:
            yield rows.slice(at, last - at)
        rest = rows.slice(last)  # its last task may go on in the next batch
    if rest is not None and rest.num_rows:
        yield rest


def shingle_sets(words: Words, size: int) -> tuple[np.ndarray, np.ndarray]:
    """The distinct shingles of each text, ascending, and where each text's begin."""
    shingles, first = words.shingles(words.hashes(fold_case=True), size)
    sets = [np.unique(shingles[a:b]) for a, b in zip(first[:-1], first[1:])]
    return (np.concatenate(sets) if sets else shingles,
            np.concatenate(([0], np.cumsum([len(s) for s in sets], dtype=np.int64))))


def set_keys(members: np.ndarray, first: np.ndarray) -> np.ndarray:
    """A hash of each set; equal sets have equal hashes."""
    sums = np.concatenate(([np.uint64(0)], np.cumsum(mix(members * np.uint64(0xA24BAED4963EE407)))))
    sizes = np.diff(first).astype(np.uint64)
    return mix(sums[first[1:]] - sums[first[:-1]] + sizes * np.uint64(0x9FB21C651E98DF25))


def similar_roots(members: np.ndarray, first: np.ndarray, threshold: float) -> np.ndarray:
    """For each set, the first set that similar pairs connect it with (maybe itself).

    Common members are counted exactly, as products of 0/1 matrices over members that at
    least two sets have.
    """
    n = len(first) - 1
    sizes = np.diff(first)
    owner = np.repeat(np.arange(n), sizes)
    order = np.argsort(members, kind="stable")
    value, owner = members[order], owner[order]
    starts = np.flatnonzero(np.concatenate(([True], value[1:] != value[:-1]))) if len(value) else np.zeros(0, int)
    count = np.diff(np.append(starts, len(value)))
    shared = np.flatnonzero(count > 1)
    shared = shared[np.argsort(owner[starts[shared]], kind="stable")]
    common = np.zeros((n, n), dtype=np.float32)
    for at in range(0, len(shared), 2048):
        part = shared[at:at + 2048]
        width = count[part]
        column = np.repeat(np.arange(len(part)), width)
        place = np.repeat(starts[part] - np.cumsum(width) + width, width) + np.arange(width.sum())
        rows, row = np.unique(owner[place], return_inverse=True)
        block = np.zeros((len(rows), len(part)), dtype=np.float32)
        block[row, column] = 1
        common[np.ix_(rows, rows)] += block @ block.T
    union = sizes[:, None] + sizes[None, :] - common
    similar = common >= (threshold - 1e-9) * union
    similar[sizes == 0] = False
    root = np.arange(n)
    while True:
        lower = np.minimum(root, np.where(similar, root[None, :], n).min(axis=1, initial=n))
        lower = lower[lower]
        if (lower == root).all():
            return root
        root = lower
