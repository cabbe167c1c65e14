"""Token ids in Arrow stream files of equal-length sequences, readable in place by memory mapping.

A part holds its documents' tokens one after another, cut into rows of ``length`` tokens. Each record batch has
two fixed-size-list columns: ``tokens``, and the mask ``ends``, true on the last token of each document; tokens
after the last end of a part are padding. All batches but the last have equally many rows. A small file beside each part names its documents.
"""

from __future__ import annotations

import os
import uuid
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from farebox.llm.pretokens import encoder
from farebox.llm.shared import mounted_root, stored

BATCH_SEQUENCES = 256


class SequenceWriter:
    """Writes one part; it appears under its name only when it is whole."""

    def __init__(self, path: str, length: int, dtype: np.dtype):
        self._path, self._passing, self._length = path, f"{path}.{uuid.uuid4().hex}", length
        self._dtype, self._held, self._size = dtype, [], 0
        self._schema = pa.schema([("tokens", pa.list_(pa.from_numpy_dtype(dtype), length)), ("ends", pa.list_(pa.bool_(), length))])
        self._writer = pa.ipc.new_stream(self._passing, self._schema)

    def append(self, ids: np.ndarray) -> None:
        """Add one document's tokens."""
        ends = np.zeros(len(ids), bool)
        ends[-1:] = True
        self._held.append((ids.astype(self._dtype), ends))
        self._size += len(ids)
        if self._size >= BATCH_SEQUENCES * self._length:
            self._write(BATCH_SEQUENCES * self._length)

    def _write(self, step: int) -> None:
        tokens, ends = (np.concatenate(x) for x in zip(*self._held, strict=True))
        whole = len(tokens) // step * step
        for i in range(0, whole, step):
            columns = [pa.FixedSizeListArray.from_arrays(pa.array(x[i:i + step]), self._length) for x in (tokens, ends)]
            self._writer.write_batch(pa.record_batch(columns, schema=self._schema))
        self._held, self._size = [(tokens[whole:], ends[whole:])], len(tokens) - whole

    def close(self) -> None:
        if self._size:
            rows = -(-self._size // self._length)
            padding = rows * self._length - self._size
            self._held.append((np.zeros(padding, self._dtype), np.zeros(padding, bool)))
            self._write(rows * self._length)
        self._writer.close()
        os.replace(self._passing, self._path)


class SequenceFile:
    """One part, mapped into memory: sequences and documents are views of the file."""

    def __init__(self, path: str):
        with pa.ipc.open_stream(pa.memory_map(path)) as stream:
            self.batches = list(stream)

    def __len__(self) -> int:
        return sum(map(len, self.batches))

    def __getitem__(self, i: int) -> tuple[np.ndarray, pa.Array]:
        """Tokens and end mask of sequence ``i``."""
        batch, row = divmod(i, len(self.batches[0]))
        tokens, ends = self.batches[batch].columns
        size = tokens.type.list_size
        return (tokens.values.slice((tokens.offset + row) * size, size).to_numpy(),
                ends.values.slice((ends.offset + row) * size, size))

    def documents(self) -> Iterator[np.ndarray]:
        """Tokens of each document, in file order."""
        open_part: list[np.ndarray] = []
        for batch in self.batches:
            tokens, at = batch.column("tokens").values.to_numpy(), 0
            for end in np.flatnonzero(batch.column("ends").values.to_numpy(zero_copy_only=False)) + 1:
                yield np.concatenate([*open_part, tokens[at:end]]) if open_part else tokens[at:end]
                open_part, at = [], end
            open_part.append(tokens[at:])


def write_sequences(docs: DataFrame, vocabulary: str, end_id: int, length: int = 2048, id_col: str = "doc_id",
                    text_col: str = "text") -> DataFrame:
    """Encode every text, end it with ``end_id``, and write all tokens in ascending order of the id column.

    Returns a row for each part: ``part`` (in order), ``path``, ``n_documents``, ``n_tokens``. A null text counts
    as empty, a null id comes first, and rows that share an id are ordered by text. Files go to a new folder
    under the shared folder; a task that runs again replaces its part by an equal one.
    """
    with open(vocabulary, encoding="utf-8") as f:
        spec = f.read()
    root = mounted_root(docs.sparkSession, "sequences")

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part, writer, names, total = TaskContext.get().partitionId(), None, [], 0
        path = f"{root}/part-{part:06d}.arrow"
        encode = encoder(spec)
        for b in batches:
            names.append(b.column("doc_id"))
            for text in b.column("text").to_pylist() if len(b) else ():
                writer = writer or SequenceWriter(path, length, np.dtype(np.uint16 if encode.size <= 1 << 16 else np.uint32))
                ids = np.frombuffer(encode.encode(text) + end_id.to_bytes(4, "little"), "<u4")
                writer.append(ids)
                total += len(ids)
        if writer:
            writer.close()
            ids = pa.chunked_array(names).combine_chunks()
            passing = f"{path}.{uuid.uuid4().hex}"
            with pa.ipc.new_stream(passing, pa.schema([("doc_id", ids.type)])) as index:
                index.write_batch(pa.record_batch([ids], ["doc_id"]))
            os.replace(passing, f"{path}.ids")
            yield pa.RecordBatch.from_pylist([{"part": part, "path": path, "n_documents": len(ids), "n_tokens": total}])

    ordered = docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).alias("text"))
    ordered = ordered.repartitionByRange(F.col("doc_id").asc_nulls_first()).sortWithinPartitions("doc_id", "text")
    return stored(ordered.mapInArrow(write, "part long, path string, n_documents long, n_tokens long"), "sequence-parts")


def read_documents(parts: DataFrame, id_type: str = "long") -> DataFrame:
    """Read the files of ``write_sequences`` back: ``doc_id, start, n_tokens, ids_crc32`` for each document.

    ``start`` counts the tokens of all documents before it; ``ids_crc32`` is taken over its tokens as
    little-endian unsigned 32-bit integers.
    """
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    placed = parts.withColumn("start", F.coalesce(F.sum("n_tokens").over(before), F.lit(0)))

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            for row in b.to_pylist():
                with pa.ipc.open_stream(pa.memory_map(f"{row['path']}.ids")) as index:
                    ids = index.read_all().column("doc_id").combine_chunks()
                found = [(len(d), zlib.crc32(d.astype("<u4"))) for d in SequenceFile(row["path"]).documents()]
                size, crc = (np.array(x, np.int64) for x in zip(*found, strict=True))
                yield pa.RecordBatch.from_arrays([ids, pa.array(row["start"] + np.cumsum(size) - size), pa.array(size), pa.array(crc)],
                                                 ["doc_id", "start", "n_tokens", "ids_crc32"])

    return (placed.repartitionByRange(max(1, parts.count()), "part")
            .mapInArrow(read, f"doc_id {id_type}, start long, n_tokens long, ids_crc32 long"))
