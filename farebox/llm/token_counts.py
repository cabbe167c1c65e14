"""Token counts of whole texts by rank-synchronous merging of ragged numpy arrays."""

from __future__ import annotations

import json
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from farebox.llm.pretokens import CACHED_PRETOKENS, PreTokenizer
from farebox.llm.shared import kept_by_worker

NO_RANK = np.int32(2**31 - 1)
BATCH_PRETOKENS = 200_000


class MergeTable:
    """The vocabulary's merges as an open-addressing table from a pair of symbols to its rank and result."""

    def __init__(self, spec: str):
        model = json.loads(spec)["model"]
        self.vocab, self.suffix = model["vocab"], model.get("end_of_word_suffix") or ""
        merges = [m if isinstance(m, list) else m.split(" ") for m in model["merges"]]
        left, right = (np.array([self.vocab[m[i]] for m in merges], np.uint64) for i in (0, 1))
        self.result = np.array([self.vocab[a + b] for a, b in merges], np.int32)
        keys = (left << np.uint64(32)) | right
        self._bits = max(4, int(len(merges) * 4).bit_length())
        self._keys = np.full(1 << self._bits, 2**64 - 1, np.uint64)
        self._ranks = np.full(1 << self._bits, NO_RANK, np.int32)
        self.probes, todo, slot = 0, np.arange(len(keys)), self._slot(keys)
        while len(todo):
            self.probes += 1
            free = self._keys[slot[todo]] == 2**64 - 1
            first = todo[free][np.unique(slot[todo[free]], return_index=True)[1]]
            self._keys[slot[first]], self._ranks[slot[first]] = keys[first], first
            todo = np.setdiff1d(todo, first, assume_unique=True)
            slot[todo] = (slot[todo] + 1) & (len(self._keys) - 1)

    def _slot(self, keys: np.ndarray) -> np.ndarray:
        return ((keys * np.uint64(0x9E3779B97F4A7C15)) >> np.uint64(64 - self._bits)).astype(np.int64)

    def ranks(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Rank of each pair; NO_RANK where the vocabulary doesn't merge it."""
        keys = (left.astype(np.uint64) << np.uint64(32)) | right.astype(np.uint64)
        slot = self._slot(keys)
        out = np.full(len(keys), NO_RANK, np.int32)
        todo = np.arange(len(keys))
        for _ in range(self.probes):
            seen = self._keys[slot]
            hit = seen == keys[todo]
            out[todo[hit]] = self._ranks[slot[hit]]
            more = ~hit & (seen != 2**64 - 1)
            if not more.any():
                break
            todo, slot = todo[more], (slot[more] + 1) & (len(self._keys) - 1)
        return out

    def count(self, words: list[str]) -> np.ndarray:
        """Number of symbols left in each word once no pair of neighbours can merge.

        In every step each word merges its own pair of lowest rank, at all places at once.
        """
        counts = np.zeros(len(words), np.int64)
        symbols = [[*w[:-1], w[-1] + self.suffix] for w in words]
        length = np.fromiter(map(len, symbols), np.int64, len(words))
        flat = np.fromiter((self.vocab[c] for w in symbols for c in w), np.int32, int(length.sum()))
        word = np.repeat(np.arange(len(words)), length)
        while len(flat):
            inner = word[:-1] == word[1:]
            rank = np.full(len(flat), NO_RANK, np.int32)
            at = np.flatnonzero(inner)
            rank[at] = self.ranks(flat[at], flat[at + 1])
            start = np.flatnonzero(np.r_[True, ~inner])
            size = np.diff(np.r_[start, len(flat)])
            lowest = np.minimum.reduceat(rank, start)
            done = lowest == NO_RANK
            counts[word[start[done]]] = size[done]
            hit = np.flatnonzero((rank == np.repeat(lowest, size)) & (rank != NO_RANK))
            # Of overlapping places, as in "aaa", every second one merges, from the left.
            run = np.flatnonzero(np.r_[True, np.diff(hit) != 1]) if len(hit) else hit
            nth = np.arange(len(hit)) - np.repeat(run, np.diff(np.r_[run, len(hit)]))
            hit = hit[nth % 2 == 0]
            flat[hit] = self.result[rank[hit]]
            keep = np.repeat(~done, size)
            keep[hit + 1] = False
            flat, word = flat[keep], word[keep]
        return counts


class TokenCounter:
    """Counts tokens of texts; each distinct pre-token is merged once per worker."""

    def __init__(self, spec: str):
        self._split, self._merges, self._known = PreTokenizer(spec), MergeTable(spec), {}

    def _learn(self, pretokens: set[str]) -> None:
        new = [p for p in pretokens if p not in self._known]
        if len(self._known) + len(new) > CACHED_PRETOKENS:
            self._known, new = {}, list(pretokens)
        for i in range(0, len(new), BATCH_PRETOKENS):
            part = new[i:i + BATCH_PRETOKENS]
            self._known.update(zip(part, self._merges.count([self._split.symbols(p) for p in part]).tolist(), strict=True))

    def count(self, texts: list[str | None]) -> list[int]:
        """Tokens of each text; a null text has none."""
        counts, held, size = [0] * len(texts), [], 0
        for i, text in enumerate(texts):
            for pretokens, special in self._split.parts(text or ""):
                counts[i] += special is not None
                held.append((i, pretokens))
                size += len(pretokens)
                if size >= BATCH_PRETOKENS:
                    self._add(held, counts)
                    held, size = [], 0
        self._add(held, counts)
        return counts

    def _add(self, held: list[tuple[int, list[str]]], counts: list[int]) -> None:
        self._learn(set().union(*(p for _, p in held)))
        for i, pretokens in held:
            counts[i] += sum(map(self._known.__getitem__, pretokens))


@kept_by_worker(maxsize=4)
def counter(spec: str) -> TokenCounter:
    """The worker's counter for a vocabulary file's content."""
    return TokenCounter(spec)


def count_tokens(docs: DataFrame, vocabulary: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``doc_id, n_bytes, n_tokens`` of every row, for the BPE vocabulary file at ``vocabulary``.

    Rows keep their order and repeats; a null text counts as empty, a null id stays null. Nothing is
    shuffled: each task counts its own rows and remembers the pre-tokens it has merged.
    """
    with open(vocabulary, encoding="utf-8") as f:
        spec = f.read()
    rows = docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).alias("text"))
    schema = rows.select("doc_id", F.lit(0).cast("long").alias("n_bytes"), F.lit(0).cast("long").alias("n_tokens")).schema

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            texts = b.column("text")
            sizes = pa.compute.fill_null(pa.compute.binary_length(texts), 0).cast(pa.int64())
            tokens = pa.array(counter(spec).count(texts.to_pylist()), pa.int64())
            yield pa.RecordBatch.from_arrays([b.column("doc_id"), sizes, tokens], ["doc_id", "n_bytes", "n_tokens"])

    return rows.mapInArrow(count, schema)
