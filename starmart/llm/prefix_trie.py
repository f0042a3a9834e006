"""The trie of all conversations: which of them begin with the same turns.

Every distinct sequence of first turns is a node. The trie shows how much work a model can
share between conversations that start alike, and which prompts they start with.

It is built as a burst trie. Conversations wait in containers, at first all in one. A
container with too many different conversations bursts: the turns they all share become
head nodes, and each next turn gets a container of its own. Rounds follow branchings, not
turns, so a long common opening bursts once. What remains are containers of bounded size;
they are sorted and swept into nodes, many at once in every task. Equal conversations are
counted together beforehand and never burst.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from starmart.llm.storage import stored

# Different conversations that a container may hold.
MOST_HELD = 1000
# Burst containers whose keys (24 bytes each) are sent to all executors; more are joined by a shuffle.
MOST_SENT = 500_000
# Ids of equal conversations are joined to text in blocks of this many numbers.
ID_BLOCK = 4096

NO_ENDS = hashlib.sha256(b"").hexdigest()

_NODE = ("conv_id long, depth long, parent_conv_id long, n_convs long, n_children long, n_leaves long, "
         "saved_bytes long, ends_sha256 string, head long")


def ordered_turns(conversations: DataFrame) -> DataFrame:
    """Each turn's ``place`` in its conversation (from 0), ``turn_id`` and ``n_bytes``.

    ``conversations`` has ``conv_id``, ``turn``, ``role`` and ``text``; other columns are
    ignored. Turns are ordered by ``turn``, NULL first, then by role and text. A NULL role
    or text counts as empty. Rows without a ``conv_id`` belong to no conversation and are
    left out; repeated rows are turns of their own. ``turn_id`` is a 64-bit hash of role and
    text, ``n_bytes`` the length of the text in UTF-8.
    """
    turns = conversations.where("conv_id IS NOT NULL").select(
        F.col("conv_id").cast("long").alias("conv_id"), "turn",
        F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text"))
    order = Window.partitionBy("conv_id").orderBy("turn", "role", "text")
    return turns.select("conv_id", (F.row_number().over(order) - 1).alias("place"),
                        F.xxhash64("role", "text").alias("turn_id"),
                        F.octet_length("text").cast("long").alias("n_bytes"))


def conversation_trie(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """One row for each distinct sequence of first turns, the empty one (depth 0) included.

    ``turns`` is what ``ordered_turns`` returns; ``place`` may have gaps. ``conversations``
    lists the ``conv_id`` of those that may have no turns; they are members of the root only.

    Returns ``conv_id`` (the smallest among the conversations that begin so, which are the
    node's members), ``depth``, ``parent_conv_id`` (NULL for the root), ``n_convs``
    (members), ``n_children``, ``n_leaves`` (nodes without children at or below this one),
    ``saved_bytes`` (over all nodes at or below, the bytes of the last text times the
    members beyond the first) and ``ends_sha256`` (of the ascending ids of members with no
    further turn, joined by commas). Without any conversation there is no node.

    A conversation's turn ids and lengths (16 bytes a turn) are held in one row. The digest
    of equal conversations reads their ids in order, hence in one task, as text of whole
    blocks of ids.
    """
    waiting = stored(_distinct_sequences(turns, conversations), "sequences").withColumns({
        "key": F.lit(0).cast("long"), "depth": F.lit(0), "head": F.lit(None).cast("long"),
        "parent_conv_id": F.lit(None).cast("long")})
    settled, rounds = [], []
    while True:
        burst = stored(_oversized(waiting), "burst")
        n_burst = burst.count()
        if not n_burst:
            settled.append(waiting)
            break
        keys = burst.select("key", F.col("first").alias("head_conv"), "common")
        moved = stored(waiting.join(F.broadcast(keys) if n_burst <= MOST_SENT else keys, "key", "left"), "containers")
        settled.append(moved.where("common IS NULL").drop("head_conv", "common"))
        ends = moved.where("size(ids) = common").select("key", "ends")  # equal ones are one row, so one a key at most
        rounds.append(burst.join(ends, "key", "left"))
        waiting = moved.where("size(ids) > common").select(
            "ids", "bytes_upto", "n", "first", "ends", F.xxhash64("key", F.expr("ids[common]")).alias("key"),
            F.col("common").alias("depth"), F.col("key").alias("head"), F.col("head_conv").alias("parent_conv_id"))
    containers = settled[0]
    for more in settled[1:]:
        containers = containers.unionByName(more)
    nodes = stored(containers.repartition("key").sortWithinPartitions("key", "ids").mapInArrow(_sweep, _NODE), "nodes")
    return _with_heads(nodes, rounds).drop("head")


def _distinct_sequences(turns: DataFrame, conversations: DataFrame | None) -> DataFrame:
    """Each different conversation once: ``ids`` and ``bytes_upto`` (summed lengths) of its turns
    after a root turn, ``n`` and ``first`` of the conversations equal to it, and their digest ``ends``."""
    members = (turns if conversations is None else conversations).select("conv_id").where("conv_id IS NOT NULL").distinct()
    roots = members.select("conv_id", F.lit(-1).alias("place"), F.lit(0).cast("long").alias("turn_id"),
                           F.lit(0).cast("long").alias("n_bytes"))
    path = F.array_sort(F.collect_list(F.struct("place", "turn_id", "n_bytes")))
    blocks = (roots.unionByName(turns).groupBy("conv_id").agg(path.alias("path"))
              .groupBy(F.col("path.turn_id").alias("ids"), F.col("path.n_bytes").alias("sizes"),
                       F.floor(F.col("conv_id") / ID_BLOCK).alias("block"))
              .agg(F.count("*").alias("n"), F.min("conv_id").alias("first"),
                   F.array_join(F.array_sort(F.collect_list("conv_id")), ",").alias("members")))
    return (blocks.repartition("ids").sortWithinPartitions("ids", "block")
            .mapInArrow(_join_blocks, "ids array<long>, bytes_upto array<long>, n long, first long, ends string"))


def _join_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    last = None
    done: list[dict] = []
    for batch in batches:
        for row in batch.to_pylist():
            if last is not None and last["ids"] == row["ids"]:
                last["n"] += row["n"]
                last["first"] = min(last["first"], row["first"])
                last["ends"].update(b"," + row["members"].encode())
                continue
            if last is not None:
                done.append(last)
            last = {"ids": row["ids"], "bytes_upto": np.cumsum(row["sizes"]), "n": row["n"], "first": row["first"],
                    "ends": hashlib.sha256(row["members"].encode())}
        yield _sequence_batch(done)
        done = []
    yield _sequence_batch([last] if last else [])


def _sequence_batch(rows: list[dict]) -> pa.RecordBatch:
    schema = pa.schema([("ids", pa.list_(pa.int64())), ("bytes_upto", pa.list_(pa.int64())), ("n", pa.int64()),
                        ("first", pa.int64()), ("ends", pa.string())])
    return pa.RecordBatch.from_pylist([row | {"ends": row["ends"].hexdigest()} for row in rows], schema=schema)


def _oversized(waiting: DataFrame) -> DataFrame:
    """Containers that must burst, with the number of turns that all of their conversations share.

    What the first and the last of a sorted container share, all in between share too.
    """
    return (waiting.groupBy("key", "depth", "head", "parent_conv_id")
            .agg(F.count("*").alias("held"), F.sum("n").alias("n"), F.min("first").alias("first"),
                 F.min(F.struct("ids", "bytes_upto")).alias("low"), F.max("ids").alias("high"))
            .where(F.col("held") > MOST_HELD)
            .select("key", "depth", "head", "parent_conv_id", "n", "first",
                    (F.array_position(F.zip_with("low.ids", "high", lambda a, b: a.eqNullSafe(b)), False) - 1)
                    .cast("int").alias("common"),
                    F.col("low.bytes_upto").alias("bytes_upto")))


def _sweep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Nodes of whole containers, from rows sorted by container and turns."""
    rest = None
    for batch in batches:
        rows = pa.Table.from_batches([batch])
        if rest is not None:
            rows = pa.concat_tables([rest, rows])
        key = rows.column("key").to_numpy()
        changes = np.flatnonzero(key[1:] != key[:-1])
        cut = int(changes[-1]) + 1 if len(changes) else 0
        if cut:
            yield _container_nodes(rows.slice(0, cut))
        rest = rows.slice(cut)  # its container may go on in the next batch
    if rest is not None and rest.num_rows:
        yield _container_nodes(rest)


def _container_nodes(rows: pa.Table) -> pa.RecordBatch:
    key, top, n, first = (rows.column(c).to_numpy() for c in ("key", "depth", "n", "first"))
    turns, upto = (rows.column(c).combine_chunks() for c in ("ids", "bytes_upto"))
    length = turns.value_lengths().to_numpy()
    offsets = np.concatenate(([0], np.cumsum(length, dtype=np.int64)))
    opens = np.concatenate(([True], key[1:] != key[:-1]))
    start = np.where(opens, top, _shared(turns.flatten().to_numpy(), offsets))
    new = (length - start).astype(np.int64)
    begin = np.cumsum(new) - new
    # Nodes in the order of a walk: a row adds those that the row before does not have.
    row = np.repeat(np.arange(len(new)), new)
    node = np.arange(len(row))
    depth = node - begin[row] + start[row]
    parent, end = node - 1, np.full(len(row), len(row))
    members, smallest = np.zeros_like(node), np.full(len(row), np.iinfo(np.int64).max)
    path = np.zeros(int(length.max()), dtype=np.int64)  # the node at each depth above the current row
    last_top = last_length = 0
    for k, (at, low, high, is_new) in enumerate(zip(begin.tolist(), start.tolist(), length.tolist(), opens.tolist())):
        end[path[last_top if is_new else low:last_length]] = at
        parent[at] = -1 if is_new else path[low - 1]
        path[low:high] = node[at:at + high - low]
        last_top, last_length = int(top[k]), high
        above = path[last_top:high]
        members[above] += n[k]
        smallest[above] = np.minimum(smallest[above], first[k])
    upto = np.concatenate(([0], upto.flatten().to_numpy()))
    place = offsets[row] + depth
    n_bytes = upto[place + 1] - np.where(depth > 0, upto[place], 0)
    is_top = parent < 0
    outside = rows.select(["parent_conv_id", "head"]).take(pa.array(row))
    over_head, head = (outside.column(c).fill_null(-1).to_numpy() for c in ("parent_conv_id", "head"))
    is_root = outside.column("head").is_null().to_numpy() & is_top
    ends = np.where(depth == length[row] - 1, rows.column("ends").to_numpy()[row], NO_ENDS)
    return pa.RecordBatch.from_arrays([
        pa.array(smallest), pa.array(depth),
        pa.array(np.where(is_top, over_head, smallest[parent]), mask=is_root), pa.array(members),
        pa.array(np.bincount(parent[~is_top], minlength=len(node))),
        pa.array(_below(end == node + 1, node, end)), pa.array(_below((members - 1) * n_bytes, node, end)),
        pa.array(ends, pa.string()), pa.array(head, mask=is_root | ~is_top)],
        names=[field.split()[0] for field in _NODE.split(", ")])


def _below(values: np.ndarray, node: np.ndarray, end: np.ndarray) -> np.ndarray:
    """Sums over each node's subtree, which reaches from the node to its end."""
    upto = np.concatenate(([0], np.cumsum(values, dtype=np.int64)))
    return upto[end] - upto[node]


def _shared(ids: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """How many first turns each row has in common with the row before."""
    length = np.diff(offsets)
    if len(length) < 2:
        return np.zeros(len(length), dtype=np.int64)
    both = np.minimum(length[1:], length[:-1])
    begin = np.cumsum(both) - both
    at = np.arange(both.sum()) - np.repeat(begin, both)
    same = ids[np.repeat(offsets[1:-1], both) + at] == ids[np.repeat(offsets[:-2], both) + at]
    return np.concatenate(([0], np.minimum.reduceat(np.where(same, np.repeat(both, both), at), begin)))


def _with_heads(nodes: DataFrame, rounds: list[DataFrame]) -> DataFrame:
    """The containers' nodes and the head nodes above them, worked out from the last round up."""
    def sums(parts: DataFrame) -> DataFrame:
        return parts.groupBy("head").agg(*[F.sum(c).alias(c) for c in ("children", "leaves", "saved")])

    if not rounds:
        return nodes
    parts = tops = stored(sums(nodes.where("head IS NOT NULL").select(
        "head", F.lit(1).alias("children"), F.col("n_leaves").alias("leaves"), F.col("saved_bytes").alias("saved"))), "tops")
    for burst in reversed(rounds):
        upto = F.expr("bytes_upto[common - 1]")
        heads = stored(burst.join(sums(parts).withColumnRenamed("head", "key"), "key"), "heads")
        places = heads.withColumn("at", F.explode(F.sequence("depth", F.col("common") - 1)))
        before = F.when(F.col("at") > 0, F.expr("bytes_upto[greatest(at, 1) - 1]")).otherwise(0)
        lowest = F.col("at") == F.col("common") - 1
        nodes = nodes.unionByName(places.select(
            F.col("first").alias("conv_id"), F.col("at").cast("long").alias("depth"),
            F.when(F.col("at") > F.col("depth"), F.col("first")).otherwise(F.col("parent_conv_id")).alias("parent_conv_id"),
            F.col("n").alias("n_convs"), F.when(lowest, F.col("children")).otherwise(1).alias("n_children"),
            F.col("leaves").alias("n_leaves"),
            (F.col("saved") + (F.col("n") - 1) * (upto - before)).alias("saved_bytes"),
            F.when(lowest, F.coalesce("ends", F.lit(NO_ENDS))).otherwise(NO_ENDS).alias("ends_sha256"), "head"))
        whole = F.when(F.col("depth") > 0, F.expr("bytes_upto[greatest(depth, 1) - 1]")).otherwise(0)
        parts = tops.unionByName(heads.where("head IS NOT NULL").select(
            "head", F.lit(1).cast("long").alias("children"), "leaves",
            (F.col("saved") + (F.col("n") - 1) * (upto - whole)).alias("saved")))
    return nodes
