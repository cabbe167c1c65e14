"""Pack documents into training sequences: Martello-Toth dominance reduction, then best fit for the remainder.

Pieces of equal length are interchangeable, so the whole packing depends on how many pieces there are of each length. That table has at most ``capacity`` rows however many documents there are; the packing is planned on it, and tasks then
deal their pieces to the planned places.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from farebox.llm.pretokens import encoder
from farebox.llm.shared import stored

SALTS = 1024


@dataclass
class Bins:
    """``count`` sequences filled alike: ``fill`` lists a length and how many pieces of it each one holds."""

    count: int
    fill: list[tuple[int, int]]

    def room(self, capacity: int) -> int:
        return capacity - sum(length * times for length, times in self.fill)


def reduce_by_dominance(left: np.ndarray, capacity: int) -> list[Bins]:
    """Fix sets of up to three pieces that are at least as good as any other set with the same longest piece.

    ``left[n]`` counts the pieces of length n and is reduced in place. With a piece of length n fixed, the room r
    beside it is best used by nothing if no piece fits; by the longest fitting piece if it fills r or if no two pieces fit;
    and by two pieces if no three fit and the second one is as long as any second piece could be.
    """
    fixed = []
    for n in range(capacity, 0, -1):
        while left[n]:
            room, rest = capacity - n, left.copy()
            rest[n] -= 1
            fits = np.flatnonzero(rest[:room + 1])
            small = np.repeat(fits[:3], np.minimum(rest[fits[:3]], 3))[:3]
            if not len(fits):
                fill = {n: 1}
            elif fits[-1] == room or len(small) < 2 or small[0] + small[1] > room:
                fill = {n: 1}
                fill[int(fits[-1])] = fill.get(int(fits[-1]), 0) + 1
            else:
                first = int(fits[-1])
                rest[first] -= 1
                second = np.flatnonzero(rest[:room - first + 1])
                longest_second = fits[fits <= room // 2][-1]
                if (len(small) == 3 and small.sum() <= room) or not len(second) or second[-1] < longest_second:
                    break
                fill = {n: 1}
                for m in (first, int(second[-1])):
                    fill[m] = fill.get(m, 0) + 1
            # Taking pieces away makes no other set fit, so the same set stays best while its pieces last.
            times = min(int(left[m]) // k for m, k in fill.items())
            for m, k in fill.items():
                left[m] -= times * k
            fixed.append(Bins(times, list(fill.items())))
    return fixed


def best_fit(left: np.ndarray, capacity: int) -> list[Bins]:
    """Put pieces, longest first, where they leave the least room; equal pieces and equal bins are handled at once."""
    by_room: dict[int, list[Bins]] = {}
    rooms = np.zeros(capacity + 1, np.int64)
    for n in range(capacity, 0, -1):
        todo = int(left[n])
        while todo:
            open_rooms = np.flatnonzero(rooms[n:])
            room = n + int(open_rooms[0]) if len(open_rooms) else capacity
            each = room // n
            if len(open_rooms):
                bins = by_room[room].pop()
                rooms[room] -= 1
            else:
                bins = Bins(-(-todo // each), [])
            full = min(bins.count, todo // each)
            rest = todo - full * each if full < bins.count else 0
            for count, times in ((full, each), (min(1, rest), rest), (bins.count - full - min(1, rest), 0)):
                if count:
                    after = room - times * n
                    by_room.setdefault(after, []).append(Bins(count, [*bins.fill, (n, times)] if times else bins.fill))
                    rooms[after] += 1
            todo -= full * each + rest
    return [b for group in by_room.values() for b in group]


def plan_packing(counts: dict[int, int], capacity: int) -> np.ndarray:
    """Places for ``counts[n]`` pieces of each length n, as rows of length, first rank, pieces a sequence, first sequence and offset.

    Pieces of one length are numbered from 0; those from ``first rank`` to the next row's fill one sequence after another.
    """
    left = np.zeros(capacity + 1, np.int64)
    for n, count in counts.items():
        left[n] = count
    used, sequence, places = np.zeros(capacity + 1, np.int64), 0, []
    for bins in (*reduce_by_dominance(left, capacity), *best_fit(left, capacity)):
        offset = 0
        for n, times in bins.fill:
            places.append((n, used[n], times, sequence, offset))
            used[n] += bins.count * times
            offset += n * times
        sequence += bins.count
    return np.array(sorted(places), np.int64).reshape(-1, 5)


def token_pieces(docs: DataFrame, vocabulary: str, end_id: int, capacity: int, id_col: str = "doc_id",
                 text_col: str = "text") -> DataFrame:
    """Encode every text, end it with ``end_id``, and cut what is longer than ``capacity``.

    Returns ``doc_id, piece, start, length, ids_crc32`` for each piece. A null text counts as empty, and repeated rows are documents of their own.
    """
    with open(vocabulary, encoding="utf-8") as f:
        spec = f.read()
    rows = docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).alias("text"))

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        end = end_id.to_bytes(4, "little")
        for b in batches:
            found = []
            for i, text in enumerate(b.column("text").to_pylist()):
                ids = memoryview(encoder(spec).encode(text) + end)
                for piece, at in enumerate(range(0, len(ids), 4 * capacity)):
                    part = ids[at:at + 4 * capacity]
                    found.append((i, piece, at // 4, len(part) // 4, zlib.crc32(part)))
            if found:
                row, piece, start, length, crc = (np.array(x, np.int64) for x in zip(*found, strict=True))
                yield pa.RecordBatch.from_arrays(
                    [b.column("doc_id").take(pa.array(row)), pa.array(piece, pa.int32()), pa.array(start), pa.array(length), pa.array(crc)],
                    ["doc_id", "piece", "start", "length", "ids_crc32"])

    id_type = rows.schema["doc_id"].dataType.simpleString()
    return rows.mapInArrow(cut, f"doc_id {id_type}, piece int, start long, length long, ids_crc32 long")


def pack(pieces: DataFrame, capacity: int, length_col: str = "length", key_cols: tuple[str, ...] = ("doc_id", "piece")) -> DataFrame:
    """Add ``sequence_id`` and ``offset`` to every row of ``pieces``; lengths must lie between 1 and ``capacity``.

    Rows of one length are numbered within ``SALTS`` groups, so a length that most rows share is spread over tasks.
    """
    salted = stored(pieces.withColumn("_salt", F.pmod(F.xxhash64(*key_cols), F.lit(SALTS))), "pieces")
    groups = salted.groupBy(F.col(length_col).alias("_length"), F.col("_salt").alias("_group")).agg(F.count("*").alias("_count"))
    before = Window.partitionBy("_length").orderBy("_group").rowsBetween(Window.unboundedPreceding, -1)
    starts = stored(groups.withColumn("_first", F.coalesce(F.sum("_count").over(before), F.lit(0))), "piece-groups")
    counts = {r["_length"]: r["n"] for r in starts.groupBy("_length").agg(F.sum("_count").alias("n")).collect()}
    places = plan_packing(counts, capacity)
    within = F.row_number().over(Window.partitionBy(length_col, "_salt").orderBy(*key_cols)) - 1
    ranked = (salted.withColumn("_rank", within)
              .join(starts, (F.col(length_col) == F.col("_length")) & (F.col("_salt") == F.col("_group")))
              .withColumn("_rank", F.col("_rank") + F.col("_first"))
              .drop("_salt", "_group", "_first", "_count"))
    own = pieces.columns

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        most = max(counts.values(), default=0) + 1  # length * most + rank orders places by length, then rank
        firsts = places[:, 0] * most + places[:, 1]
        for b in batches:
            length, rank = (b.column(c).to_numpy().astype(np.int64) for c in ("_length", "_rank"))
            slot = places[np.searchsorted(firsts, length * most + rank, side="right") - 1]
            nth = rank - slot[:, 1]
            sequence, offset = slot[:, 3] + nth // slot[:, 2], slot[:, 4] + nth % slot[:, 2] * length
            yield pa.RecordBatch.from_arrays([*b.select(own).columns, pa.array(sequence), pa.array(offset)],
                                             [*own, "sequence_id", "offset"])

    schema = pieces.select("*", F.lit(0).cast("long").alias("sequence_id"), F.lit(0).cast("long").alias("offset")).schema
    return ranked.mapInArrow(place, schema)
