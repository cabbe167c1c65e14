"""An interpolated modified Kneser-Ney trigram model: counted in Spark, kept as sorted arrays, mapped by workers.

Words are numbered by the order of their hashes. A pair of words is one number, scrambled by an invertible
multiplication, so that pairs spread evenly over files whatever word is frequent, and both words can still be read
from it. Each file holds an equal stretch of these numbers: sorted lower halves, and where each upper half starts.
The words that follow a pair lie beside it, so three words in a row are found from the first two, without a hash.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from farebox.llm.shared import mapped, mounted_root, save_array, stored
from farebox.llm.words import END, slices, token_hashes

SHARD_BYTES = 16 << 20
BATCH_BYTES = 4 << 20
HELD_TOKENS = 4_000_000
SCRAMBLE = 0x9E3779B97F4A7C15F39CC0605CEDC835


def tally(keys: list[np.ndarray], counts: list[np.ndarray] | None = None) -> tuple[np.ndarray, np.ndarray]:
    """Distinct keys in ascending order, and how often each occurs."""
    joined = keys[0] if len(keys) == 1 else np.concatenate(keys) if keys else np.zeros(0, np.uint64)
    if counts is None:
        return np.unique(joined, return_counts=True)
    order = np.argsort(joined, kind="stable")
    joined = joined[order]
    start = np.flatnonzero(np.r_[True, joined[1:] != joined[:-1]]) if len(joined) else np.zeros(0, np.int64)
    return joined[start], np.add.reduceat(np.concatenate(counts)[order], start) if len(start) else np.zeros(0, np.int64)


def tally_following(pairs: np.ndarray, words: np.ndarray, counts: np.ndarray | None = None) -> tuple[np.ndarray, ...]:
    """Distinct pairs in ascending order, how many distinct words follow each, these words in turn, and how often each does."""
    distinct, owner = np.unique(pairs, return_inverse=True)
    owner = owner.view(np.uint64)
    owner <<= np.uint64(32)
    owner |= words
    keys, counts = tally([owner], None if counts is None else [counts])
    follow = np.bincount((keys >> np.uint64(32)).astype(np.int64), minlength=len(distinct))
    return distinct, follow, keys.astype(np.uint32), counts


def narrow(array: np.ndarray) -> np.ndarray:
    """Counts in the smallest type that holds them all."""
    return array.astype(np.min_scalar_type(int(array.max(initial=0))))


@dataclass(frozen=True)
class Files:
    """Where the model lies, and the numbers that all of its parts share."""

    root: str
    shards: int
    vocabulary: tuple[int, ...] = (0,)  # words before each shard, and in all
    tokens: int = 0
    discounts: tuple[tuple[float, ...], ...] = ()
    continuations: int = 0

    @property
    def words(self) -> int:
        return self.vocabulary[-1]

    @property
    def word_bits(self) -> int:
        return max(24, self.words.bit_length())

    @property
    def buckets(self) -> int:
        """Upper halves of pair numbers in one shard."""
        return (1 << (2 * self.word_bits - 32)) // self.shards

    def path(self, kind: str, shard: int) -> str:
        return f"{self.root}/{kind}-{shard:06d}.npy"

    def load(self, kind: str, shard: int) -> np.ndarray:
        return mapped(self.path(kind, shard))

    def word_ids(self, hashes: np.ndarray) -> np.ndarray:
        """Number of each hash, -1 if the model lacks the word; ``hashes`` ascend."""
        out = np.full(len(hashes), -1, np.int64)
        shard = (hashes >> np.uint64(64 - 16)).astype(np.int64) * self.shards >> 16
        cut = np.searchsorted(shard, np.arange(self.shards + 1))
        for s in np.flatnonzero(np.diff(cut)):
            known, asked = self.load("words", s), hashes[cut[s]:cut[s + 1]]
            if len(known):
                at = np.minimum(np.searchsorted(known, asked), len(known) - 1)
                out[cut[s]:cut[s + 1]] = np.where(known[at] == asked, at + self.vocabulary[s], -1)
        return out

    def of_words(self, kind: str, ids: np.ndarray) -> np.ndarray:
        """Values of an array by word; ``ids`` ascend and are known."""
        cut = np.searchsorted(ids, self.vocabulary)
        parts = [self.load(kind, s)[ids[cut[s]:cut[s + 1]] - self.vocabulary[s]] for s in np.flatnonzero(np.diff(cut))]
        return np.concatenate(parts) if parts else np.zeros(0, np.int64)

    def pairs(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        bits = np.uint64(2 * self.word_bits)
        key = (left.astype(np.uint64) << np.uint64(self.word_bits)) | right.astype(np.uint64)
        return key * np.uint64(SCRAMBLE & (2**64 - 1)) & np.uint64((1 << int(bits)) - 1)

    def unpair(self, pairs: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        size = 1 << (2 * self.word_bits)
        back = np.uint64(pow(SCRAMBLE & (2**64 - 1), -1, size))
        key = pairs * back & np.uint64(size - 1)
        return (key >> np.uint64(self.word_bits)).astype(np.int64), (key & np.uint64((1 << self.word_bits) - 1)).astype(np.int64)

    def following(self, pairs: np.ndarray, triples: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Five rows of FACTS for each pair, and how often each triple occurs; all 0 where the model lacks them.

        ``pairs`` ascend, and so do ``triples``: the place of the first two words in ``pairs``, then 32 bits for the third.
        """
        facts, often = np.zeros((len(FACTS), len(pairs)), np.int64), np.zeros(len(triples), np.int64)
        upper = (pairs >> np.uint64(32)).astype(np.int64)
        cut = np.searchsorted(upper, np.arange(self.shards + 1) * self.buckets)
        triple_cut = np.searchsorted(triples, cut.astype(np.uint64) << np.uint64(32))
        for s in np.flatnonzero(np.diff(cut)):
            here, part = slice(cut[s], cut[s + 1]), slice(triple_cut[s], triple_cut[s + 1])
            bucket, lower = upper[here] - s * self.buckets, pairs[here].astype(np.uint32)
            pair, word = (triples[part] >> np.uint64(32)).astype(np.int64) - cut[s], triples[part].astype(np.uint32)
            found, at = _search(self.load("once-starts", s), self.load("once", s), bucket, lower)
            facts[:3, here][:, found] = 1
            own = np.flatnonzero(found[pair])
            often[part][own] = self.load("once-after", s)[at[pair[own]]] == word[own]
            found, at = _search(self.load("often-starts", s), self.load("often", s), bucket, lower)
            facts[0, here][found] = self.load("often-before", s)[at[found]]
            facts[1:, here][:, found] = self.load("often-facts", s)[at[found]].T
            own = np.flatnonzero(found[pair])
            found, at = _search(self.load("after-starts", s), self.load("after", s), at[pair[own]], word[own])
            often[part][own[found]] = self.load("after-counts", s)[at[found]]
        return facts, often


#: Of a pair: its count in the lower order, how often it occurs, and how many distinct words follow it once, twice and more often.
FACTS = ("before", "count", "once", "twice", "more")


def _search(starts: np.ndarray, keys: np.ndarray, group: np.ndarray, wanted: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Binary search of all keys at once, each within its group, reading only the pages it meets."""
    low, high = starts[group].astype(np.int64), starts[group + 1].astype(np.int64)
    end = high.copy()
    if not len(keys):
        return np.zeros(len(group), bool), low
    for _ in range(int((high - low).max(initial=0)).bit_length()):
        middle = (low + high) >> 1
        right = (low < high) & (keys[np.minimum(middle, len(keys) - 1)] < wanted)
        low, high = np.where(right, middle + 1, low), np.where(right, high, middle)
    return (low < end) & (keys[np.minimum(low, len(keys) - 1)] == wanted), low


def kneser_ney_discounts(counts_of_counts: list[int]) -> tuple[float, float, float]:
    """Discounts for counts of 1, 2, and 3 or more, from how many entries occur once to four times."""
    n = [max(1, c) for c in counts_of_counts]
    y = n[0] / (n[0] + 2 * n[1])
    return tuple(min(max(k + 1 - (k + 2) * y * n[k + 1] / n[k], 0.1), k + 0.9) for k in range(3))


def discounted(counts: np.ndarray, discounts: tuple[float, ...]) -> np.ndarray:
    return np.maximum(counts - np.array([0.0, *discounts])[np.minimum(counts, 3)], 0.0)


def squeezed(array: np.ndarray) -> bytes:
    """The array compressed for its way to another task: first the lowest byte of all values, then the next, since upper ones are mostly alike."""
    return array.size.to_bytes(8, "little") + pa.compress(array.view(np.uint8).reshape(array.size, array.itemsize).T.tobytes(), "zstd", asbytes=True)


def unsqueezed(data: pa.Buffer, dtype: type) -> np.ndarray:
    """The array that ``squeezed`` compressed."""
    size, width = int.from_bytes(data[:8].to_pybytes(), "little"), np.dtype(dtype).itemsize
    planes = np.frombuffer(pa.decompress(data[8:], size * width, "zstd"), np.uint8)
    return np.ascontiguousarray(planes.reshape(width, size).T).view(dtype).ravel()


def _packed(schema: str, rows: Iterable[tuple]) -> Iterator[pa.RecordBatch]:
    """The rows in batches of about BATCH_BYTES, so that neither side of the pipe to Spark holds all of them twice."""
    names = [part.split()[0] for part in schema.split(", ")]

    def batch() -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array(c, pa.binary() if isinstance(c[0], bytes) else pa.int64()) for c in zip(*held, strict=True)], names)

    held, size = [], 0
    for row in rows:
        held.append([squeezed(x) if isinstance(x, np.ndarray) else int(x) for x in row])
        size += sum(len(x) for x in held[-1] if isinstance(x, bytes))
        if size >= BATCH_BYTES:
            yield batch()
            held, size = [], 0
    if held:
        yield batch()


def _unpacked(table: pa.Table, name: str, dtype: type) -> list[np.ndarray]:
    return [unsqueezed(x.as_buffer(), dtype) for x in table.column(name)]


COUNTS = "shard long, keys binary, counts binary"


def _count_words(docs: DataFrame, files: Files) -> Files:
    def local(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, size = [], 0

        def flush() -> Iterator[pa.RecordBatch]:
            keys, counts = tally(held)
            held.clear()
            cut = np.searchsorted((keys >> np.uint64(48)).astype(np.int64) * files.shards >> 16, np.arange(files.shards + 1))
            return _packed(COUNTS, ((s, keys[cut[s]:cut[s + 1]], counts[cut[s]:cut[s + 1]]) for s in range(files.shards)))

        for b in slices(batches):
            held.append(token_hashes(b.column("text"))[0])
            size += len(held[-1])
            if size >= HELD_TOKENS:
                yield from flush()
                size = 0
        if held:
            yield from flush()

    def merge(table: pa.Table) -> pa.Table:
        shard = table.column("shard")[0].as_py()
        keys, counts = tally(_unpacked(table, "keys", np.uint64), _unpacked(table, "counts", np.int64))
        save_array(files.path("words", shard), keys)
        save_array(files.path("counts", shard), counts)
        return pa.table({"shard": [shard], "words": [len(keys)], "tokens": [int(counts.sum())]})

    found = stored(docs.mapInArrow(local, COUNTS).groupBy("shard").applyInArrow(merge, "shard long, words long, tokens long"),
                   "word-shards").collect()
    sizes = np.zeros(files.shards, np.int64)
    for row in found:
        sizes[row["shard"]] = row["words"]
    return Files(files.root, files.shards, (0, *np.cumsum(sizes).tolist()), sum(r["tokens"] for r in found))


def _numbered(files: Files, hashes: np.ndarray) -> np.ndarray:
    distinct, back = np.unique(hashes, return_inverse=True)
    return files.word_ids(distinct)[back]


FOLLOWING = "shard long, sizes binary, keys binary, follow binary, words binary, counts binary"
PAIRS = "shard long, sizes binary, keys binary, counts binary"
TYPES = "shard long, ids binary, once binary, twice binary, more binary, before binary, total binary"


def _count_triples(docs: DataFrame, files: Files) -> Files:
    """Count each word after the two before it, then each pair by the distinct words before it, as the lower order does."""
    edges = np.arange(files.shards + 1) * files.buckets

    def dealt(keys: np.ndarray) -> Iterator[tuple[int, slice, np.ndarray, np.ndarray]]:
        """The ascending pairs of each shard: where they lie, how many each upper half has, and their lower halves."""
        upper = (keys >> np.uint64(32)).astype(np.int64)
        cut = np.searchsorted(upper, edges)
        for s in range(files.shards):
            here = slice(cut[s], cut[s + 1])
            yield s, here, np.bincount(upper[here] - edges[s], minlength=files.buckets).astype(np.uint32), keys[here].astype(np.uint32)

    def whole(shard: int, sizes: list[np.ndarray], lower: list[np.ndarray]) -> list[np.ndarray]:
        upper = (np.arange(files.buckets, dtype=np.uint64) + np.uint64(edges[shard])) << np.uint64(32)
        return [np.repeat(upper, n) | x for n, x in zip(sizes, lower, strict=True)]

    def local(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, size, end = [], 0, files.word_ids(np.array([END]))

        def flush() -> Iterator[pa.RecordBatch]:
            pairs, after = map(np.concatenate, zip(*held, strict=True))
            held.clear()
            keys, follow, words, counts = tally_following(pairs, after)
            del pairs, after
            start = np.r_[0, np.cumsum(follow)]
            parts = ((s, here, slice(start[here.start], start[here.stop]), sizes, lower) for s, here, sizes, lower in dealt(keys))
            return _packed(FOLLOWING, ((s, sizes, lower, follow[here].astype(np.uint32), words[part], counts[part].astype(np.uint32))
                                       for s, here, part, sizes, lower in parts))

        for b in slices(batches):
            ids = _numbered(files, token_hashes(b.column("text"))[0])
            # What precedes a text is an end. Nothing follows one, which another end stands for.
            held.append((files.pairs(np.r_[end, ids[:-1]], ids), np.where(ids == end, end, np.r_[ids[1:], end]).astype(np.uint32)))
            size += len(ids)
            if size >= HELD_TOKENS:
                yield from flush()
                size = 0
        if held:
            yield from flush()

    def merge(table: pa.Table) -> pa.Table:
        shard, end = table.column("shard")[0].as_py(), files.word_ids(np.array([END]))
        keys = np.concatenate(whole(shard, _unpacked(table, "sizes", np.uint32), _unpacked(table, "keys", np.uint32)))
        follow, words, counts = (np.concatenate(_unpacked(table, name, np.uint32)) for name in ("follow", "words", "counts"))
        keys, follow, words, counts = tally_following(np.repeat(keys, follow), words, counts.astype(np.int64))
        start = np.r_[0, np.cumsum(follow)]
        per_pair = lambda values: np.diff(np.r_[0, np.cumsum(values)][start])
        total = per_pair(counts)
        for kind, own in (("once", total == 1), ("often", total > 1)):
            bucket = (keys[own] >> np.uint64(32)).astype(np.int64) - edges[shard]
            save_array(files.path(f"{kind}-starts", shard), narrow(np.r_[0, np.cumsum(np.bincount(bucket, minlength=files.buckets))]))
            save_array(files.path(kind, shard), keys[own].astype(np.uint32))
        often = total > 1
        of_often = np.repeat(often, follow)
        save_array(files.path("once-after", shard), words[~of_often])
        save_array(files.path("after-starts", shard), narrow(np.r_[0, np.cumsum(follow[often])]))
        save_array(files.path("after", shard), words[of_often])
        save_array(files.path("after-counts", shard), narrow(counts[of_often]))
        save_array(files.path("often-facts", shard), narrow(np.stack([total, *map(per_pair, (counts == 1, counts == 2, counts > 2))], 1)[often]))
        middle = np.repeat(files.unpair(keys)[1], follow)
        real = middle != end
        save_array(files.path("triple-kinds", shard), np.array([np.sum(counts[real] == n) for n in (1, 2, 3, 4)]))
        later, before = tally([files.pairs(middle[real], words[real])])
        return pa.Table.from_batches(_packed(PAIRS, ((s, sizes, lower, before[here].astype(np.uint32)) for s, here, sizes, lower in dealt(later))))

    def merge_before(table: pa.Table) -> pa.Table:
        shard = table.column("shard")[0].as_py()
        known, distinct = tally(whole(shard, _unpacked(table, "sizes", np.uint32), _unpacked(table, "keys", np.uint32)),
                                [x.astype(np.int64) for x in _unpacked(table, "counts", np.uint32)])
        kinds, facts = ("once", "often"), files.load("often-facts", shard)
        keys = np.concatenate(whole(shard, [np.diff(files.load(f"{k}-starts", shard).astype(np.int64)) for k in kinds], [files.load(k, shard) for k in kinds]))
        # Nothing but an end precedes the pairs that begin a text, so these keep their own counts.
        before = np.r_[np.ones(len(keys) - len(facts), np.int64), facts[:, 0]]
        order = np.argsort(keys)
        before[order[np.searchsorted(keys, known, sorter=order)]] = distinct
        save_array(files.path("often-before", shard), narrow(before[len(keys) - len(facts):]))
        # For each word: how many distinct words follow it once, twice and more often, how many precede it, and the sum of what follows.
        left, right = files.unpair(keys)
        ids = np.union1d(left, right)
        left, right = np.searchsorted(ids, left), np.searchsorted(ids, right)
        sums = [np.bincount(left[own], minlength=len(ids)).astype(np.uint32) for own in (before == 1, before == 2, before > 2)]
        sums += [np.bincount(right, minlength=len(ids)).astype(np.uint32), np.bincount(left, before, len(ids)).astype(np.int64)]
        cut = np.searchsorted(ids, files.vocabulary)
        rows = [(s, *((x[cut[s]:cut[s + 1]]) for x in ((ids - files.vocabulary[s]).astype(np.uint32), *sums))) for s in range(files.shards)]
        rows.append((-1 - shard, *(np.array([np.sum(before == n)]) for n in (1, 2, 3, 4)), np.array([len(keys)]), files.load("triple-kinds", shard)))
        return pa.Table.from_batches(_packed(TYPES, rows))

    pairs = docs.mapInArrow(local, FOLLOWING).groupBy("shard").applyInArrow(merge, PAIRS)
    types = stored(pairs.groupBy("shard").applyInArrow(merge_before, TYPES), "pair-shards")

    def gather(table: pa.Table) -> pa.Table:
        shard = table.column("shard")[0].as_py()
        size = files.vocabulary[shard + 1] - files.vocabulary[shard]
        sums = [np.zeros(size, np.int64) for _ in range(5)]
        ids = _unpacked(table, "ids", np.uint32)
        for total, name in zip(sums, ("once", "twice", "more", "before", "total"), strict=True):
            for at, part in zip(ids, _unpacked(table, name, np.int64 if name == "total" else np.uint32), strict=True):
                total[at] += part
            save_array(files.path(f"types-{name}", shard), total)
        return pa.table({f"n{n}": [int(np.sum(sums[3] == n))] for n in (1, 2, 3, 4)})

    words = types.where("shard >= 0").groupBy("shard").applyInArrow(gather, "n1 long, n2 long, n3 long, n4 long")
    of_words = np.sum([list(r) for r in stored(words, "word-types").collect()], axis=0).tolist()
    kinds = types.where("shard < 0").drop("shard").collect()
    found = np.sum([np.concatenate([unsqueezed(pa.py_buffer(x), np.int64) for x in row]) for row in kinds], axis=0).tolist()
    return Files(files.root, files.shards, files.vocabulary, files.tokens,
                 tuple(map(kneser_ney_discounts, (found[5:], found[:4], of_words))), found[4])


def train(docs: DataFrame, text_col: str = "text") -> Files | None:
    """Count all texts and write the model under the shared folder; None if there are no rows.

    Every word, pair and triple counts, however rare. Each task tallies its own texts before anything is shuffled, and
    the number of files follows the size of the texts, so a task's part stays of the same size.
    """
    docs = docs.select(F.col(text_col).alias("text"))
    size = docs.agg(F.sum(F.octet_length(F.coalesce("text", F.lit(""))) + 1)).first()[0]
    if not size:
        return None
    shards = 1 << min(16, max(0, (int(size) // SHARD_BYTES).bit_length()))
    files = _count_words(docs, Files(mounted_root(docs.sparkSession, "language-model"), shards))
    return _count_triples(docs, files)


def score_tokens(files: Files, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Of each token of a run of whole texts: whether the model knows it, its add-one and its Kneser-Ney log10 probability."""
    distinct, back = np.unique(hashes, return_inverse=True)
    ids = files.word_ids(distinct)
    known = ids >= 0
    value = lambda kind: np.bincount(np.flatnonzero(known), files.of_words(kind, ids[known]), len(ids)).astype(np.int64)
    count, before, total = value("counts"), value("types-before"), value("types-total")
    once, twice, more = (value(f"types-{k}") for k in ("once", "twice", "more"))
    base = np.log10((count + 1) / (files.tokens + files.words + 1))

    # The lowest order counts the distinct words before a word, and leaves the rest to all words and one unknown.
    triple_discounts, pair_discounts, word_discounts = files.discounts
    lower = discounted(before, word_discounts) / files.continuations
    spare = 1 - files_mass(files)
    lower = lower + spare / (files.words + 1)
    backoff = np.where(total > 0, (np.stack([once, twice, more], 1) @ np.array(pair_discounts)) / np.maximum(total, 1), 1.0)

    token, ends = back, np.searchsorted(distinct, END)
    context = np.r_[ends, token[:-1]]
    both = known[context] & known[token]
    pairs, pair_back = np.unique(files.pairs(ids[context[both]], ids[token[both]]), return_inverse=True)
    pair = np.full(len(token), -1)
    pair[both] = pair_back
    # The first word of a text has only the end before it; all others have two words or an end and a word.
    earlier = np.where(context == ends, -1, np.r_[-1, pair[:-1]])
    asked = (earlier >= 0) & known[token]
    triples, triple_back = np.unique(earlier[asked].astype(np.uint64) << np.uint64(32) | ids[token[asked]].astype(np.uint64), return_inverse=True)
    facts, often = files.following(pairs, triples)

    seen = np.zeros(len(token))
    seen[both] = discounted(facts[0], pair_discounts)[pair_back]
    p = seen / np.maximum(total[context], 1) + backoff[context] * lower[token]
    seen = np.zeros(len(token))
    seen[asked] = discounted(often, triple_discounts)[triple_back]
    times = np.r_[np.maximum(facts[1], 1), 1]  # the last is for words without an earlier pair
    backoff = np.r_[np.where(facts[1] > 0, np.array(triple_discounts) @ facts[2:] / times[:-1], 1.0), 1.0]
    p = seen / times[earlier] + backoff[earlier] * p
    return known[token], base[token], np.log10(p)


@lru_cache(maxsize=8)
def files_mass(files: Files) -> float:
    """Probability that the discounted lower order gives to known words."""
    total = sum(float(discounted(files.load("types-before", s), files.discounts[-1]).sum()) for s in range(files.shards)
                if files.vocabulary[s + 1] > files.vocabulary[s])
    return total / files.continuations


def score(docs: DataFrame, files: Files | None, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``doc_id, n_tokens, n_known, train_tokens, base_score, score`` of every row.

    ``score`` is the text's log10 probability under the model, its end included; perplexity is
    ``10 ** (-score / n_tokens)``. ``base_score`` is that of single words with one added to each count. A null text counts as empty. Without a model
    (no training rows) all scores are 0.
    """
    schema = docs.select(F.col(id_col).alias("doc_id"), *(F.lit(0).cast("long").alias(c) for c in ("n_tokens", "n_known", "train_tokens")),
                         *(F.lit(0.0).alias(c) for c in ("base_score", "score"))).schema

    def rate(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in slices(batches):
            hashes, size = token_hashes(b.column("text"))
            start = np.cumsum(size) - size
            known, base, full = score_tokens(files, hashes) if files else (np.zeros(len(hashes), bool), *np.zeros((2, len(hashes))))
            columns = [size, np.add.reduceat(known.astype(np.int64), start), np.full(len(size), files.tokens if files else 0),
                       np.add.reduceat(base, start), np.add.reduceat(full, start)]
            yield pa.RecordBatch.from_arrays([b.column("doc_id"), *map(pa.array, columns)], schema.names)

    return docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).alias("text")).mapInArrow(rate, schema)
