"""Token files: documents as flat arrays of token ids with 64-bit document offsets.

Documents are written in ascending ``doc_id`` order (NULL first, equal ids by a hash of
the text), each closed by an end token. Every task writes one set of files:

- ``<name>.bin``: the ids of its documents, one after the other, as little-endian
  unsigned integers (16 bits wide if the tokenizer's ids fit, else 32);
- ``<name>.offsets``: where each document starts in it, and its length, as unsigned
  64-bit integers;
- ``<name>.ids``: the ``doc_id`` of each document as signed 64-bit integers, the smallest
  one standing for NULL.

The index table has a row for each set of files, with ``base``, the number of tokens in
all sets before it. A document's place in the whole corpus is ``base`` plus its offset. A
task that runs again writes files of another name; the index names only those of the
attempt that counted.
"""

from __future__ import annotations

import os
import uuid
import zlib
from array import array
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from starmart.llm.storage import stored
from starmart.llm.words import Words, slices

NULL_ID = np.iinfo(np.int64).min
# Distinct words whose ids a worker remembers.
REMEMBERED = 1_000_000

_ALNUM = np.zeros(256, dtype=bool)
_ALNUM[[b for b in range(128) if chr(b).isalnum()]] = True
_MARKS = np.zeros(256, dtype=bool)
_MARKS[list(b".,!?;:#*$%&")] = True


def write_token_files(docs: DataFrame, folder: str, tokenizer_file: str, end_id: int) -> DataFrame:
    """Encode every whole text of ``docs`` into files under ``folder``; returns the index.

    ``folder`` must be reachable from all executors (a path or any URI that pyarrow
    opens). A NULL text counts as empty: it has the end token only. The tokenizer must
    drop white space and never join words across it. An empty table gives an empty index.
    """
    ordered = (docs.select("doc_id", "text", F.xxhash64("text").alias("text_key"))
               .repartitionByRange("doc_id", "text_key").sortWithinPartitions("doc_id", "text_key"))

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return _write_part(batches, folder, tokenizer_file, end_id)

    parts = stored(ordered.mapInArrow(
        write, "part int, name string, width int, n_docs long, n_tokens long"), "token-index")
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    return parts.select(F.lit(folder).alias("folder"), "*",
                        F.coalesce(F.sum("n_tokens").over(before), F.lit(0)).alias("base"))


def read_token_files(index: DataFrame) -> DataFrame:
    """One row for each document, from the files: ``doc_id``, ``start`` (tokens of all
    documents before it), ``n_tokens`` and ``ids_crc32`` (of its ids as little-endian
    unsigned 32-bit integers)."""
    return (index.repartition(max(1, index.count()))
            .mapInArrow(_read_parts, "doc_id long, start long, n_tokens long, ids_crc32 long"))


def open_array(folder: str, name: str, dtype: str) -> np.ndarray:
    """A file's numbers: memory-mapped on local and mounted file systems, else read."""
    system, path = fs.FileSystem.from_uri(f"{folder}/{name}")
    if isinstance(system, fs.LocalFileSystem):
        return np.memmap(path, dtype=dtype, mode="r") if os.path.getsize(path) else np.zeros(0, dtype)
    with system.open_input_file(path) as file:
        return np.frombuffer(file.read_buffer(), dtype=dtype)


class WordEncoder:
    """Token ids of whole texts; each distinct word is tokenized once."""

    def __init__(self, tokenizer_file: str):
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(tokenizer_file)
        self.width = 2 if self.tokenizer.get_vocab_size(with_added_tokens=True) <= 1 << 16 else 4
        self._forget()

    def _forget(self) -> None:
        self.place: dict[int, int] = {}
        self.ids, self.ends = array("I"), array("q", [0])

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all texts, and how many each text has."""
        words = Words(texts)
        start, end, owner = self._units(words)
        keys, sample, unit = np.unique(words.span_hashes(start, end), return_index=True, return_inverse=True)
        if len(self.place) + len(keys) > REMEMBERED:
            self._forget()
        keys = keys.tolist()
        new = [k for k, key in enumerate(keys) if key not in self.place]
        raw = words.data.tobytes()
        encoded = self.tokenizer.encode_batch(
            [raw[start[k]:end[k]].decode() for k in sample[new]], add_special_tokens=False)
        for k, found in zip(new, encoded):
            self.place[keys[k]] = len(self.ends) - 1
            self.ids.extend(found.ids)
            self.ends.append(len(self.ids))
        place = np.array([self.place[key] for key in keys], dtype=np.int64)[unit]
        ends = np.array(self.ends)
        length = ends[place + 1] - ends[place]
        upto = np.cumsum(length)
        source = np.repeat(ends[place] - upto + length, length) + np.arange(length.sum())
        counts = np.bincount(owner, weights=length, minlength=len(texts)).astype(np.int64)
        return np.array(self.ids, dtype=np.uint32)[source], counts

    @staticmethod
    def _units(words: Words) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Words, with closing marks such as a full stop as units of their own.

        The tokenizer parts letters and digits from other characters too, so this changes
        no ids and leaves fewer distinct units.
        """
        cut = words.end.copy()
        while True:
            mark = _MARKS[words.data[cut - 1]] & (cut - 1 > words.start)
            if not mark.any():
                break
            cut[mark] -= 1
        cut = np.where(_ALNUM[words.data[cut - 1]], cut, words.end)
        start = np.stack((words.start, cut), axis=1).ravel()
        end = np.stack((cut, words.end), axis=1).ravel()
        owner = np.repeat(np.arange(len(words.counts)), 2 * words.counts)
        real = end > start
        return start[real], end[real], owner[real]


_encoders: dict[str, WordEncoder] = {}


def _write_part(batches: Iterator[pa.RecordBatch], folder: str, tokenizer_file: str,
                end_id: int) -> Iterator[pa.RecordBatch]:
    if tokenizer_file not in _encoders:
        _encoders[tokenizer_file] = WordEncoder(tokenizer_file)
    encoder = _encoders[tokenizer_file]
    part = TaskContext.get().partitionId()
    name = f"tokens-{part:05d}-{uuid.uuid4().hex[:12]}"
    system, path = fs.FileSystem.from_uri(folder)
    lengths, ids = [], []
    file = None
    for batch in slices(batches):
        if file is None:
            system.create_dir(path)
            file = system.open_output_stream(f"{path}/{name}.bin")
        tokens, counts = encoder.encode(batch.column("text"))
        closing = np.cumsum(counts + 1) - 1
        out = np.full(len(tokens) + len(counts), end_id, dtype=f"<u{encoder.width}")
        inner = np.ones(len(out), dtype=bool)
        inner[closing] = False
        out[inner] = tokens
        file.write(out.tobytes())
        lengths.append(counts + 1)
        ids.append(batch.column("doc_id").cast(pa.int64()).fill_null(NULL_ID).to_numpy())
    if file is None:
        return
    file.close()
    length = np.concatenate(lengths)
    offsets = np.stack((np.cumsum(length) - length, length), axis=1)
    for ending, values in ((".offsets", offsets.astype("<u8")), (".ids", np.concatenate(ids).astype("<i8"))):
        with system.open_output_stream(f"{path}/{name}{ending}") as file:
            file.write(values.tobytes())
    yield pa.RecordBatch.from_pydict(
        {"part": pa.array([part], pa.int32()), "name": [name], "width": pa.array([encoder.width], pa.int32()),
         "n_docs": [len(length)], "n_tokens": [int(length.sum())]})


def _read_parts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for part in batch.to_pylist():
            folder, name = part["folder"], part["name"]
            tokens = open_array(folder, f"{name}.bin", f"<u{part['width']}")
            offsets = open_array(folder, f"{name}.offsets", "<u8").astype(np.int64).reshape(-1, 2)
            ids = open_array(folder, f"{name}.ids", "<i8")
            for at in range(0, len(ids), 10_000):
                rows = offsets[at:at + 10_000]
                own = np.array(ids[at:at + 10_000])
                sums = [zlib.crc32(tokens[start:start + n].astype("<u4")) for start, n in rows.tolist()]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(own, mask=own == NULL_ID), pa.array(rows[:, 0] + part["base"]),
                     pa.array(rows[:, 1]), pa.array(sums, pa.int64())],
                    names=["doc_id", "start", "n_tokens", "ids_crc32"])
