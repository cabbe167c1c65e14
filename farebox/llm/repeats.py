"""Remove repeated passages: every byte covered by a long string that also occurs earlier in the corpus.

Of all hashes in a string of ``LENGTH`` bytes the smallest marks an anchor, so equal strings have their anchor at the same
place, and only texts that share an anchor's hash need comparing. Those are lined up at the anchor and sorted column by column,
as a Burrows-Wheeler transform of many texts is built: each round puts one more symbol before every text, re-sorts them by it
in one stable pass, and derives how long a prefix neighbours share. All columns are read from mapped files.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from farebox.llm.near_duplicates import text_key
from farebox.llm.shared import mapped, mounted_root, release_memory, save_array, stored
from farebox.llm.words import slices

LENGTH = 100
GRAM = 32
BEFORE = LENGTH - GRAM
POSITION_BITS = 28
COMPARED_TEXTS = 20_000
BLOCK_TEXTS = 10_000
COUNTED = 16  # one anchor in so many is counted to find frequent ones


def anchors(data: np.ndarray, starts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Hashes and places of the anchors of all strings of LENGTH bytes that lie within one text."""
    windows = len(data) - LENGTH + 1
    if windows < 1:
        return np.zeros(0, np.int64), np.zeros(0, np.int64)
    hashes, size, factor = data.astype(np.uint64) + np.uint64(1), 1, 0x100000001B3
    while size < GRAM:
        hashes = hashes[:-size] * np.uint64(factor) + hashes[size:]
        size, factor = 2 * size, factor * factor % 2**64
    hashes = (hashes ^ hashes >> np.uint64(31)) * np.uint64(0xD6E8FEB86659FD93)
    hashes ^= hashes >> np.uint64(32)
    places = np.uint64((1 << POSITION_BITS) - 1)
    least, size = hashes & ~places | np.arange(len(hashes), dtype=np.uint64), 1
    while 2 * size <= BEFORE + 1:
        least, size = np.minimum(least[:-size], least[size:]), 2 * size
    rest = BEFORE + 1 - size
    least = np.minimum(least[:len(least) - rest], least[rest:])
    inside = np.ones(windows, bool)
    for end in starts[1:-1]:
        inside[max(0, end - LENGTH + 1):end] = False
    found = (least[inside] & places).astype(np.int64)
    found = found[np.r_[True, found[1:] != found[:-1]]] if len(found) else found
    return hashes[found].view(np.int64), found


def repeated_windows(texts: np.ndarray) -> np.ndarray:
    """Where a string of LENGTH symbols in a row of ``texts`` stands at the same place in an earlier row.

    The last column comes first. Neighbours in the new order that begin with the same symbol share one symbol more than
    the least that any two neighbours between them shared before.
    """
    rows, columns = texts.shape
    order, shared = np.arange(rows), np.zeros(rows, np.uint8)  # shared[i]: with the row before
    found = np.zeros((rows, columns - LENGTH + 1), bool)
    for column in range(columns - 1, -1, -1):
        transform = texts[order, column]
        moved = np.argsort(transform, kind="stable")
        low, high = moved[:-1] + 1, moved[1:] + 1
        same = np.r_[False, transform[moved[1:]] == transform[moved[:-1]]]
        low, high = low[same[1:]], high[same[1:]]
        level, least, table = np.frexp(high - low)[1] - 1, np.zeros(len(low), np.uint8), shared
        for k in range(int(level.max(initial=-1)) + 1):
            at = level == k
            least[at] = np.minimum(table[low[at]], table[high[at] - (1 << k)])
            table = np.minimum(table[:-(1 << k)], table[1 << k:])
        order, shared = order[moved], np.zeros(rows, np.uint8)
        shared[same] = np.minimum(least, LENGTH - 1) + 1
        if column <= columns - LENGTH:
            group = np.flatnonzero(shared < LENGTH)
            first = np.repeat(np.minimum.reduceat(order, group), np.diff(np.r_[group, rows]))
            found[order, column] = order > first
    return found


def _write_texts(docs: DataFrame, root: str) -> DataFrame:
    """Put the texts' bytes in mapped files and return all anchors, and a row with the place -1 - file for each file."""
    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        release_memory()
        file = TaskContext.get().partitionId() << 12
        for b in slices(batches):
            texts = pc.fill_null(b.column("text"), "").cast(pa.large_binary())
            starts = np.cumsum(np.r_[0, pc.binary_length(texts).to_numpy()])
            data = np.frombuffer(b"".join(texts.to_pylist()), np.uint8)
            save_array(f"{root}/{file}-text.npy", data)
            save_array(f"{root}/{file}-starts.npy", starts)
            save_array(f"{root}/{file}-ids.npy", pc.fill_null(b.column("doc_id"), -2**63).to_numpy())
            save_array(f"{root}/{file}-keys.npy", b.column("text_key").to_numpy())
            hashes, places = anchors(data, starts)
            yield pa.RecordBatch.from_arrays([pa.array(np.r_[hashes, file * 0x9E3779B97F4A7C15 & 2**63 - 1]),
                                              pa.array(np.r_[places + (file << POSITION_BITS), -1 - file])], ["hash", "place"])
            file += 1

    return docs.mapInArrow(write, "hash long, place long")


def window_keys(texts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Two independent 64-bit hashes of each string of LENGTH symbols in each row of ``texts``."""
    factors = np.random.default_rng(11).integers(1, 2**63, (2, LENGTH), dtype=np.uint64)
    columns = texts.shape[1] - LENGTH + 1
    keys = np.zeros((2, len(texts), columns), np.uint64)
    for i in range(LENGTH):
        symbols = texts[:, i:i + columns].astype(np.uint64)
        keys[0] += symbols * factors[0, i]
        keys[1] += symbols * factors[1, i]
    return keys[0].view(np.int64), keys[1].view(np.int64)


def _compare(root: str, places: np.ndarray, split: np.ndarray) -> Iterator[pa.RecordBatch]:
    """Runs of repeated strings around the anchors at ``places``; and, for anchors whose group is ``split``, the strings seen first."""
    file, at = places >> POSITION_BITS, places & (1 << POSITION_BITS) - 1
    texts = np.full((len(places), BEFORE + LENGTH), 256, np.uint16)
    ids, begin, end = (np.zeros(len(places), np.int64) for _ in range(3))
    for f in np.unique(file):
        own = np.flatnonzero(file == f)
        data, starts = mapped(f"{root}/{f}-text.npy"), mapped(f"{root}/{f}-starts.npy")
        text = np.searchsorted(starts, at[own], side="right") - 1
        begin[own], end[own], ids[own] = starts[text], starts[text + 1], mapped(f"{root}/{f}-ids.npy")[text]
        columns = at[own, None] + np.arange(-BEFORE, LENGTH)
        within = (columns >= begin[own, None]) & (columns < end[own, None])
        texts[own] = np.where(within, data[np.clip(columns, 0, len(data) - 1)], 256)
    order = np.lexsort((places, ids))
    repeated = np.zeros((len(places), BEFORE + 1), bool)
    repeated[order] = repeated_windows(texts[order])
    start = at[:, None] - BEFORE + np.arange(BEFORE + 1)
    whole = (start >= begin[:, None]) & (start + LENGTH <= end[:, None])
    change = np.diff(np.pad((repeated & whole).astype(np.int8), ((0, 0), (1, 1))), axis=1)
    (row, first), (_, last) = np.nonzero(change == 1), np.nonzero(change == -1)
    yield _found(file[row], start[row, first], last - first)
    if not split.any():
        return
    own = np.flatnonzero(split)
    row, column = np.nonzero(~repeated[own] & whole[own])
    keys = [k[row, column] for k in window_keys(texts[own])]
    row = own[row]
    yield _found(file[row], start[row, column], np.ones(len(row), np.int64), ids[row], *keys)


def _found(file: np.ndarray, start: np.ndarray, n: np.ndarray, *window: np.ndarray) -> pa.RecordBatch:
    window = [pa.array(w, pa.int64()) for w in window] or [pa.nulls(len(file), pa.int64())] * 3
    return pa.RecordBatch.from_arrays([pa.array(file, pa.int64()), pa.array(start, pa.int32()), pa.array(n, pa.int32()), *window],
                                      ["file", "start", "n", "doc_id", "key", "key2"])


def _repeats(anchors: DataFrame, root: str) -> DataFrame:
    """``file, start, n``: runs of n starts of repeated strings; each file also has a row with n = 0.

    Anchors with a frequent hash are dealt to blocks of about BLOCK_TEXTS. A block reports the strings that it sees first, and
    of equal ones all but the earliest are repeated as well. A sample of the anchors tells which hashes are frequent; the result is the same however they are dealt.
    """
    counted = anchors.where(F.pmod(F.xxhash64("place"), F.lit(COUNTED)) == 0).groupBy(F.col("hash").alias("_hash")).agg(F.count("*").alias("_n"))
    frequent = stored(counted.where(F.col("_n") * COUNTED > BLOCK_TEXTS), "frequent-anchors")
    blocks = F.ceil(F.col("_n") * COUNTED / BLOCK_TEXTS)
    dealt = (anchors.join(frequent, F.col("hash") == F.col("_hash"), "left")
             .select("hash", "place", F.coalesce(F.pmod(F.xxhash64("place", F.lit(1)), blocks), F.lit(-1)).cast("int").alias("block")))

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        release_memory()
        hashes = places = blocks = np.zeros(0, np.int64)

        def compare(upto: int) -> Iterator[pa.RecordBatch]:
            own, text, split = hashes[:upto], places[:upto], blocks[:upto] >= 0
            files = -1 - text[text < 0]
            yield _found(files, np.zeros(len(files), np.int64), np.zeros(len(files), np.int64))
            changes = np.r_[True, own[1:] != own[:-1], True] if upto else np.ones(1, bool)
            needed = (split | ~(changes[:-1] & changes[1:])) & (text >= 0)
            if needed.any():
                yield from _compare(root, text[needed], split[needed])

        for b in batches:
            hashes, places, blocks = (np.r_[held, b.column(c).to_numpy()] for held, c in ((hashes, "hash"), (places, "place"), (blocks, "block")))
            if len(hashes) >= COMPARED_TEXTS:
                ends = np.flatnonzero((hashes[1:] != hashes[:-1]) | (blocks[1:] != blocks[:-1]))
                upto = int(ends[-1]) + 1 if len(ends) else 0  # the last group may go on
                yield from compare(upto)
                hashes, places, blocks = hashes[upto:], places[upto:], blocks[upto:]
        if len(hashes):
            yield from compare(len(hashes))
        mapped.cache_clear()

    found = stored(dealt.repartition("hash", "block").sortWithinPartitions("hash", "block")
                   .mapInArrow(search, "file long, start int, n int, doc_id long, key long, key2 long"), "repeats")
    # Neighbouring anchors report the same string twice; its places tie.
    earliest = Window.partitionBy("key", "key2").orderBy("doc_id", "file", "start")
    later = found.where("key is not null").withColumn("_rank", F.rank().over(earliest)).where("_rank > 1")
    return found.where("key is null").select("file", "start", "n").union(later.select("file", "start", "n"))


def remove_repeats(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """What is left of every text: ``doc_id, text_key, n_bytes, n_removed, n_spans, kept``.

    A byte goes if a string of LENGTH bytes around it also starts earlier: in a row with a smaller id, or further up in the
    same text. ``n_spans`` counts the runs of removed bytes, and ``kept`` holds the remaining bytes, which may cut a character in two. A null text
    counts as empty, null ids come first, and rows that share an id follow one another in file order. Strings are judged on the input.
    """
    root = mounted_root(docs.sparkSession, "texts")
    rows = docs.select(F.col(id_col).cast("long").alias("doc_id"), text_key(text_col).alias("text_key"), F.col(text_col).alias("text"))
    found = _repeats(stored(_write_texts(rows, root), "anchors"), root)

    def cut(table: pa.Table) -> pa.Table:
        file = table.column("file")[0].as_py()
        data, starts, ids, keys = (mapped(f"{root}/{file}-{kind}.npy") for kind in ("text", "starts", "ids", "keys"))
        change = np.zeros(len(data) + 1, np.int32)
        first, n = (table.column(c).to_numpy() for c in ("start", "n"))
        np.add.at(change, first[n > 0], 1)
        np.add.at(change, (first + n + LENGTH - 1)[n > 0], -1)
        gone = np.cumsum(change[:-1]) > 0
        out = []
        for i, (a, b) in enumerate(zip(starts[:-1], starts[1:], strict=True)):
            own = gone[a:b]
            out.append((None if ids[i] == -2**63 else int(ids[i]), int(keys[i]), int(b - a), int(own.sum()),
                        int(np.count_nonzero(np.diff(np.r_[False, own].astype(np.int8)) == 1)), data[a:b][~own].tobytes()))
        types = [pa.int64()] * 5 + [pa.binary()]
        return pa.table([pa.array(c, t) for c, t in zip(zip(*out, strict=True), types, strict=True)],
                        ["doc_id", "text_key", "n_bytes", "n_removed", "n_spans", "kept"])

    return found.groupBy("file").applyInArrow(cut, "doc_id long, text_key long, n_bytes long, n_removed long, n_spans long, kept binary")


def cleaned(kept: bytes) -> str:
    """The remaining bytes as text, without characters that a cut divides."""
    return kept.decode("utf-8", "ignore")


def without_repeats(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``docs`` with repeated passages cut out of their texts; a text that is repeated as a whole goes.

    Of rows with the same id and text the one that loses least stands for all. Characters that a cut divides go, too.
    """
    text = F.pandas_udf(lambda kept: kept.map(cleaned), "string")
    changed = (remove_repeats(docs, id_col, text_col).where("n_removed > 0").groupBy("doc_id", "text_key")
               .agg(F.min_by(F.struct("kept"), "n_removed").alias("rest")).select("doc_id", "text_key", text("rest.kept").alias("rest")))
    # The rows travel whole in one column, so that theirs can have any names.
    rows = docs.select(F.struct("*").alias("row"), F.col(id_col).alias("id"), text_key(text_col).alias("key"))
    joined = rows.join(changed, F.col("id").eqNullSafe(F.col("doc_id")) & (F.col("key") == F.col("text_key")), "left")
    whole = F.when(F.col("rest").isNull(), F.col("row")).otherwise(F.col("row").withField(text_col, F.col("rest")))
    return joined.where("rest is null or rest != ''").select(whole.alias("row")).select("row.*")
