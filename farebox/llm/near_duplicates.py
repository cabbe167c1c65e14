"""Near duplicates: a join on the Jaccard similarity of word n-grams, pruned by Bayesian inference.

Texts with the same n-grams form a class and are compared once. Classes that agree in one band of MinHash values are
candidates. A candidate's MinHash values are compared a few at a time; once the posterior probability that the pair
reaches the threshold falls below a tolerance it is dropped, and the n-grams of those that are left are compared exactly.
"""

from __future__ import annotations

import shutil
from collections.abc import Iterator
from math import comb

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from farebox.llm.shared import mapped, mounted_root, release_memory, save_array, stored
from farebox.llm.words import slices, token_hashes

# Of pairs at a similarity of 0.8, all but three in a million agree in one of the bands.
BANDS, BAND_VALUES = 42, 6
COMPARED, STEP = 128, 16
BLOCK_TEXTS = 512
HELD_MEMBERS = 20_000
# Hashing takes some 40 bytes of memory for each byte of text.
HASHED_BYTES = 2 << 20
TOLERANCE = 1e-6
MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


def ngram_sets(texts: pa.Array, words: int) -> list[np.ndarray]:
    """The distinct word n-grams of each text, as ascending hashes; a shorter text is one n-gram, and one without words none."""
    hashes, size = token_hashes(texts)
    powers = np.array([pow(int(MULTIPLIER), i, 2**64) for i in range(words)], np.uint64)
    grams = np.zeros(len(hashes), np.uint64)
    for i, power in enumerate(powers):
        grams[:len(hashes) - i] += hashes[i:] * power
    start = np.cumsum(size) - size
    for i in np.flatnonzero(size <= words):  # no n-gram fits before the text's end
        grams[start[i]] = (hashes[start[i]:start[i] + size[i] - 1] * powers[:size[i] - 1]).sum()
    grams ^= grams >> np.uint64(29)
    grams *= np.uint64(0xBF58476D1CE4E5B9)
    grams ^= grams >> np.uint64(32)
    return [np.unique(grams[at:at + max(n - words, min(1, n - 1))]) for at, n in zip(start, size, strict=True)]


def minhash(grams: np.ndarray) -> np.ndarray:
    """BANDS * BAND_VALUES MinHash values of a set that isn't empty."""
    random = np.random.default_rng(7).integers(1, 2**32, (2, BANDS * BAND_VALUES), dtype=np.uint32) | np.uint32(1)
    folded = (grams >> np.uint64(32)).astype(np.uint32)
    values = np.full(random.shape[1], 2**32 - 1, np.uint32)
    for i in range(0, len(folded), 1024):
        mixed = (folded[i:i + 1024, None] ^ random[0]) * random[1]
        values = np.minimum(values, (mixed ^ (mixed >> np.uint32(15))).min(0))
    return values


def fewest_matches(threshold: float) -> list[int]:
    """For each multiple of STEP compared values, the matches a pair needs to stay.

    With all similarities equally likely at first, the posterior probability of reaching the threshold after m matches
    in n values is that of at most m successes in n + 1 trials at the threshold.
    """
    needed = []
    for n in range(STEP, COMPARED + 1, STEP):
        total, m = 0.0, -1
        while total < TOLERANCE:
            m += 1
            total += comb(n + 1, m) * threshold**m * (1 - threshold) ** (n + 1 - m)
        needed.append(m)
    return needed


def _write_sets(rows: DataFrame, root: str, words: int) -> DataFrame:
    """Put each text's n-grams and MinHash values in mapped files, and return where they are with its bands."""
    names = ["doc_id", "text_key", "place", "grams", "set_key", "bands"]

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        release_memory()
        file = TaskContext.get().partitionId() << 20  # room for a million batches of each task
        for b in slices(batches, HASHED_BYTES):
            sets = ngram_sets(b.column("text"), words)
            values = np.stack([minhash(s) if len(s) else np.zeros(BANDS * BAND_VALUES, np.uint32) for s in sets])
            save_array(f"{root}/{file}-grams.npy", np.concatenate(sets))
            save_array(f"{root}/{file}-starts.npy", np.cumsum([0, *map(len, sets)]))
            save_array(f"{root}/{file}-minhash.npy", values[:, :COMPARED].astype(np.uint16))
            banded = values.reshape(len(sets), BANDS, BAND_VALUES).astype(np.uint64)
            key = np.arange(1, BANDS + 1, dtype=np.uint64) * MULTIPLIER + np.zeros((len(sets), 1), np.uint64)
            for i in range(BAND_VALUES):
                key = (key ^ banded[:, :, i]) * np.uint64(0xD6E8FEB86659FD93)
                key ^= key >> np.uint64(32)
            save_array(f"{root}/{file}-bands.npy", key.astype(np.uint32))
            bands = pa.ListArray.from_arrays(np.arange(len(sets) + 1, dtype=np.int32) * BANDS, pa.array(key.view(np.int64).ravel()))
            set_key = np.array([np.bitwise_xor.reduce(s * MULTIPLIER ^ s >> np.uint64(31)) if len(s) else 0 for s in sets], np.uint64).view(np.int64)
            yield pa.RecordBatch.from_arrays([b.column("doc_id"), b.column("text_key"), pa.array((file << 24) + np.arange(len(sets))),
                                              pa.array([len(s) for s in sets], pa.int64()), pa.array(set_key), bands], names)
            file += 1

    return rows.mapInArrow(write, "doc_id long, text_key long, place long, grams long, set_key long, bands array<long>")


class _Texts:
    """The mapped values of a batch of texts, given by their places."""

    def __init__(self, root: str, places: np.ndarray):
        self.places, self._root = places, root
        file, row = places >> 24, places & 0xFFFFFF
        self.minhash = np.zeros((len(places), COMPARED), np.uint16)
        self.bands = np.zeros((len(places), BANDS), np.uint32)
        self.grams = np.zeros(len(places), np.int64)
        for f in np.unique(file):
            own = np.flatnonzero(file == f)
            starts = self._load("starts", f)
            self.minhash[own], self.bands[own] = self._load("minhash", f)[row[own]], self._load("bands", f)[row[own]]
            self.grams[own] = starts[row[own] + 1] - starts[row[own]]

    def _load(self, kind: str, file: int) -> np.ndarray:
        return mapped(f"{self._root}/{file}-{kind}.npy")

    def ngrams(self, i: int) -> np.ndarray:
        file, row = self.places[i] >> 24, self.places[i] & 0xFFFFFF
        starts = self._load("starts", file)
        return self._load("grams", file)[starts[row]:starts[row + 1]]

    def similar(self, a: np.ndarray, b: np.ndarray, band: np.ndarray, threshold: float, needed: list[int]) -> np.ndarray:
        """Which of the pairs ``a, b``, met in ``band``, are similar. A pair that meets in several bands counts in the first."""
        at = np.flatnonzero(np.minimum(self.grams[a], self.grams[b]) >= threshold * np.maximum(self.grams[a], self.grams[b]) - 1e-9)
        at = at[np.argmax(self.bands[a[at]] == self.bands[b[at]], axis=1) == band[at]]
        matches = np.zeros(len(at), np.int64)
        for i, least in enumerate(needed):
            values = slice(i * STEP, (i + 1) * STEP)
            matches += np.count_nonzero(self.minhash[a[at], values] == self.minhash[b[at], values], axis=1)
            at, matches = at[matches >= least], matches[matches >= least]
        shared = np.array([np.intersect1d(self.ngrams(a[i]), self.ngrams(b[i]), assume_unique=True).size for i in at], np.int64)
        return at[shared >= threshold * (self.grams[a[at]] + self.grams[b[at]] - shared) - 1e-9]


def stars(a: np.ndarray, b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Links from each node to the smallest one that the links ``a, b`` connect it with."""
    above: dict[int, int] = {}

    def top(x: int) -> int:
        while (up := above.get(x, x)) != x:
            above[x] = above.get(up, up)
            x = up
        return x

    for x, y in zip(a.tolist(), b.tolist(), strict=True):
        s, t = top(x), top(y)
        if s != t:
            above[max(s, t)] = min(s, t)
    return np.array(list(above), np.int64), np.array([top(x) for x in list(above)], np.int64)


def _linked(members: DataFrame, root: str, threshold: float) -> DataFrame:
    """``node, links, other``: parts of each text's number of links, and links enough to connect all groups.

    ``members`` has the texts of each bucket, ``place, number, left, right``, where ``left`` and ``right`` are the blocks to compare. Links are
    counted where they are found, so a group of n similar texts makes some n rows rather than all its pairs.
    """
    needed = fewest_matches(threshold)
    keys = ["band", "left", "right"]

    def compare(rows: pa.Table) -> pa.RecordBatch:
        band, left, right, block, number, place = (rows.column(c).to_numpy() for c in (*keys, "block", "number", "place"))
        places, at = np.unique(place, return_inverse=True)
        texts, found, step = _Texts(root, places), [], 1
        rest = np.arange(len(rows) - 1)
        while len(rest):
            rest = rest[rest + step < len(rows)]
            other = rest + step
            together = (band[rest] == band[other]) & (left[rest] == left[other]) & (right[rest] == right[other])
            rest, other = rest[together], other[together]
            new = (left[rest] == right[rest]) | (block[rest] != block[other])
            a, b = at[rest[new]], at[other[new]]
            for i in range(0, len(a), 100_000):
                part = slice(i, i + 100_000)
                own = texts.similar(a[part], b[part], number[rest[new]][part], threshold, needed)
                found.append(np.stack([a[part][own], b[part][own]]))
            step += 1
        a, b = np.concatenate([np.zeros((2, 0), np.int64), *found], axis=1)
        links = np.bincount(np.r_[a, b], minlength=len(places))
        nodes = np.flatnonzero(links)
        tied, centre = stars(places[a], places[b])
        return pa.RecordBatch.from_arrays(
            [pa.array(np.r_[places[nodes], tied]), pa.array(np.r_[links[nodes], np.zeros(len(tied), np.int64)]),
             pa.chunked_array([pa.nulls(len(nodes), pa.int64()), pa.array(centre)]).combine_chunks()], ["node", "links", "other"])

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        release_memory()
        held = None
        for b in batches:
            held = pa.Table.from_batches([b]) if held is None else pa.concat_tables([held, pa.Table.from_batches([b])])
            ends = np.zeros(len(held) - 1, bool)
            for c in keys:
                ends |= np.diff(held.column(c).to_numpy()) != 0
            if ends.any() and len(held) >= HELD_MEMBERS:
                upto = int(np.flatnonzero(ends)[-1]) + 1  # the last bucket may go on
                yield compare(held.slice(0, upto))
                held = held.slice(upto)
        if held is not None and len(held):
            yield compare(held)
        mapped.cache_clear()  # a deleted file takes up space until nobody maps it

    return members.repartition(*keys).sortWithinPartitions(*keys).mapInArrow(search, "node long, links long, other long")


def connected(links: DataFrame) -> DataFrame:
    """``node, root``: the smallest node that each node of ``links`` (``a, b``) is connected with.

    Nodes are hung, in turn, on the smallest neighbour of their larger and of their smaller neighbours, until
    every group is a star. The number of links never grows, and each round is written to the shared folder.
    """
    edges, before = stored(links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct(), "links"), None
    while True:
        state = edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == before:
            return edges.select(F.col("a").alias("node"), F.col("b").alias("root"))
        before = state
        both = edges.union(edges.select(F.col("b"), F.col("a")))
        least = both.groupBy("a").agg(F.min("b").alias("m")).select(F.col("a").alias("n"), F.least("a", "m").alias("m"))
        larger = both.where("b > a").join(least, F.col("a") == F.col("n")).select(F.col("b").alias("a"), F.col("m").alias("b"))
        larger = stored(larger.where("a != b").distinct(), "links")
        least = larger.groupBy("a").agg(F.min("b").alias("m")).select(F.col("a").alias("n"), "m")
        smaller = larger.join(least, F.col("a") == F.col("n"))
        edges = stored(smaller.select(F.col("b").alias("a"), F.col("m").alias("b")).union(least.select("n", "m")).where("a != b").distinct(), "links")


def text_key(text_col: str) -> Column:
    """Tells rows apart that share an id."""
    return F.xxhash64(F.coalesce(F.col(text_col), F.lit("")))


def near_duplicates(docs: DataFrame, words: int = 5, threshold: float = 0.8, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The group of every row: ``doc_id, text_key, class_id, n_copies, n_links, first``.

    Rows are in one group if a chain of links joins them, and ``class_id`` is the smallest id of the group. ``n_links`` counts the
    different texts that are at least ``threshold`` similar to the row's own, ``n_copies`` the rows whose n-grams are the same
    as its own, itself included. ``first`` marks the rows to keep, equal ones among them. Null texts and texts without words are copies of each other. Ids are whole numbers; a null id is never the
    smallest.
    """
    root = mounted_root(docs.sparkSession, "ngrams")
    rows = stored(_write_sets(docs.select(F.col(id_col).cast("long").alias("doc_id"), text_key(text_col).alias("text_key"), F.col(text_col).alias("text")),
                              root, words), "ngram-sets")
    key = F.struct(F.col("doc_id").isNull(), "doc_id", "text_key")
    classes = stored(rows.groupBy("set_key", "grams").agg(F.min("place").alias("place"), F.min(key).alias("least"), F.count("*").alias("n_copies"),
                                                          F.min_by("bands", "place").alias("bands")), "classes")
    buckets = classes.where("grams > 0").select("place", F.posexplode("bands").alias("number", "band"))
    shared = buckets.groupBy(F.col("band").alias("_band")).agg(F.count("*").alias("size")).where("size > 1")
    # A large bucket is cut into blocks, and each pair of blocks is compared on its own.
    blocks = F.ceil(F.col("size") / BLOCK_TEXTS).cast("int")
    block = F.pmod(F.xxhash64("place"), blocks).cast("int")
    members = (buckets.join(shared, F.col("band") == F.col("_band")).withColumn("block", block)
               .withColumn("partner", F.explode(F.sequence(F.lit(0), blocks - 1)))
               .select("place", "number", "band", "block", F.least("block", "partner").alias("left"), F.greatest("block", "partner").alias("right")))
    found = stored(_linked(members, root, threshold), "similar")
    shutil.rmtree(root)  # made above; what follows reads tables only
    links = found.where("other is not null").select(F.col("node").alias("a"), F.col("other").alias("b"))
    degree = found.groupBy(F.col("node").alias("_node")).agg(F.sum("links").alias("n_links"))
    grouped = (classes.drop("bands").join(connected(links), F.col("place") == F.col("node"), "left").drop("node")
               .join(degree, F.col("place") == F.col("_node"), "left").drop("_node")
               .withColumn("root", F.coalesce("root", "place")).withColumn("n_links", F.coalesce("n_links", F.lit(0))))
    heads = grouped.groupBy(F.col("root").alias("_root")).agg(F.min("least").alias("head"))
    members = grouped.join(heads, F.col("root") == F.col("_root")).select(
        F.col("set_key").alias("_set"), F.col("grams").alias("_grams"), "head", "n_copies", "n_links")
    return (rows.join(members, (F.col("set_key") == F.col("_set")) & (F.col("grams") == F.col("_grams")))
            .select("doc_id", "text_key", F.col("head.doc_id").alias("class_id"), "n_copies", "n_links", (key == F.col("head")).alias("first")))


def without_near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", **options) -> DataFrame:
    """``docs`` with one row of each group of near duplicates, the one with the smallest id."""
    keys = ["first_id", "first_key"]
    found = (near_duplicates(docs, id_col=id_col, text_col=text_col, **options).where("first")
             .select(F.coalesce(F.col("doc_id").cast("string"), F.lit("")).alias("first_id"), F.col("text_key").alias("first_key")))
    # The rows travel whole in one column, so that theirs can have any names. One shuffle serves the join and the choice among equal rows.
    keyed = docs.select(F.struct("*").alias("row"), F.coalesce(F.col(id_col).cast("string"), F.lit("")).alias("first_id"), text_key(text_col).alias("first_key"))
    return keyed.join(found, keys, "left_semi").dropDuplicates(keys).select("row.*")
