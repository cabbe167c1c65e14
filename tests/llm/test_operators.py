"""Corpus operators on small made-up texts, odd rows included, against brute force or exact round trips."""

import hashlib
import os
import zlib

import numpy as np
import pyarrow as pa
import pytest
import xxhash
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from farebox.llm import language_model, mixing, near_duplicates, neighbours, packing, quality, repeats, sequence_files, token_counts, winnowing, words

COMMON = " ".join(f"shared{i}" for i in range(40))
# Made up for these tests: an empty and a null text, repeated rows, a null id, special strings and a long text.
ROWS = [(1, f"one {COMMON} end"), (2, f"one {COMMON} end"), (3, f"two {COMMON} other"), (4, ""), (5, None), (6, "a b"), (6, "a b"),
        (7, "Don't <|endoftext|> ΟΔΟΣ  aaaa\n日本"), (None, "no id"), (8, " ".join(f"w{i % 3000}" for i in range(9000)))]


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(i, t, f"s{(i or 0) % 3}" if i != 3 else None, "x") for i, t in ROWS]
    return spark.createDataFrame(rows, "doc_id long, text string, source string, lang string").repartition(3)


# Names that the operators use for columns of their own.
INNER_NAMES = """row id key rest kept first_id first_key text_key own_source epochs last_key copies col site path evidence posterior overall
own_site own_path rejection rejection_0 n_removed class_id first place""".split()


@pytest.fixture(scope="module")
def named(docs):
    return docs.select("*", *(F.concat(F.lit(f"{c} of "), F.coalesce(F.col("doc_id").cast("string"), F.lit("none"))).alias(c) for c in INNER_NAMES))


def check_values(found, named):
    """The columns of ``named`` are there, in order, with the values of the row's own id."""
    rows = found.collect()
    assert found.columns == named.columns and rows
    for r in rows:
        assert all(r[c] == f"{c} of {'none' if r['doc_id'] is None else r['doc_id']}" for c in INNER_NAMES)


def test_rows_keep_columns_of_any_name(named):
    check_values(near_duplicates.without_near_duplicates(named), named)
    check_values(repeats.without_repeats(named), named)
    check_values(mixing.mixed_documents(named, mixing.mixing_plan(named, [5.0, 2.0, 1.0], share=1.5)), named)
    check_values(quality.without_rejected(named, named.select("doc_id", F.lit(1).alias("quality"), F.lit(0).alias("toxic"))), named)
    counted = mixing.copies_taken(named, mixing.mixing_plan(named, [1.0]), copies_col="copies")
    assert counted.columns == named.columns and {type(r.copies) for r in counted.collect()} == {int}


@pytest.fixture(scope="module")
def empty(docs):
    return docs.where("false")


def vocabulary(name):
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def encoded(name, text):
    return Tokenizer.from_file(vocabulary(name)).encode(text or "", add_special_tokens=False).ids


def test_token_counts_equal_the_library(docs, empty):
    found = token_counts.count_tokens(docs, vocabulary("word_bpe_49k.json"))
    want = sorted((str(i), len((t or "").encode()), len(encoded("word_bpe_49k.json", t))) for i, t in ROWS)
    assert sorted((str(r[0]), r[1], r[2]) for r in found.collect()) == want
    assert token_counts.count_tokens(empty, vocabulary("word_bpe_49k.json")).count() == 0


def test_sequence_files_return_what_was_written(docs, empty):
    parts = sequence_files.write_sequences(docs, vocabulary("byte_bpe_50k.json"), end_id=2, length=64)
    at = 0
    ordered = sorted(ROWS, key=lambda r: (r[0] is not None, r[0] or 0))
    for row, (doc_id, text) in zip(sorted(sequence_files.read_documents(parts).collect(), key=lambda r: r.start), ordered, strict=True):
        ids = [*encoded("byte_bpe_50k.json", text), 2]
        assert tuple(row) == (doc_id, at, len(ids), zlib.crc32(np.array(ids, "<u4")))
        at += len(ids)
    file = sequence_files.SequenceFile(parts.first()["path"])
    assert len(file[len(file) - 1][0]) == 64
    assert sequence_files.read_documents(sequence_files.write_sequences(empty, vocabulary("byte_bpe_50k.json"), 2)).count() == 0


def test_packing_fills_sequences_without_gaps(docs, empty):
    rows = packing.pack(packing.token_pieces(docs, vocabulary("word_bpe_49k.json"), 0, 512), 512).collect()
    bins = {}
    for r in rows:
        bins.setdefault(r.sequence_id, []).append((r.offset, r.length))
    for pieces in bins.values():
        pieces.sort()
        assert [o for o, _ in pieces] == [sum(n for _, n in pieces[:i]) for i in range(len(pieces))]
        assert sum(n for _, n in pieces) <= 512
    assert len(bins) == -(-sum(r.length for r in rows) // 512)
    assert packing.pack(packing.token_pieces(empty, vocabulary("word_bpe_49k.json"), 0, 512), 512).count() == 0


def test_packing_plan_meets_the_bound_on_many_lengths():
    counts = {int(n): int(c) for n, c in zip(range(1, 101), np.random.default_rng(1).integers(0, 50, 100), strict=True)}
    places, filled = packing.plan_packing(counts, 100), {}
    for n, count in counts.items():
        own = places[places[:, 0] == n]
        for rank in range(count):
            _, first, times, sequence, _ = own[np.searchsorted(own[:, 1], rank, side="right") - 1]
            at = int(sequence + (rank - first) // times)
            filled[at] = filled.get(at, 0) + n
    assert max(filled.values()) <= 100
    # No packing needs fewer: pieces over half a sequence never share one, and pieces from k on only fit beside some of them.
    total = lambda low, high, weigh=True: sum(c * (n if weigh else 1) for n, c in counts.items() if low <= n <= high)
    bound = max(total(51, 100, False) + max(0, -(-(total(k, 50) + total(51, 100 - k) - 100 * total(51, 100 - k, False)) // 100))
                for k in range(1, 51))
    assert bound <= len(filled) <= 1.01 * bound


def test_repeats_equal_brute_force(docs, empty, monkeypatch):
    seen, want = set(), []
    for doc_id, text in sorted(ROWS, key=lambda r: (r[0] is not None, r[0] or 0)):
        data, gone = (text or "").encode(), bytearray(len((text or "").encode()))
        for i in range(len(data) - 99):
            if data[i:i + 100] in seen:
                gone[i:i + 100] = b"\1" * 100
            seen.add(data[i:i + 100])
        kept = bytes(c for c, g in zip(data, gone, strict=True) if not g)
        want.append((str(doc_id), len(data), sum(gone), hashlib.sha256(kept).hexdigest()))
    found = repeats.remove_repeats(docs).select("doc_id", "n_bytes", "n_removed", F.sha2("kept", 256)).collect()
    assert sorted((str(r[0]), *r[1:]) for r in found) == sorted(want)
    for name, value in {"BLOCK_TEXTS": 1, "COUNTED": 1}.items():  # now every repeated anchor counts as frequent
        monkeypatch.setattr(repeats, name, value)
    split = repeats.remove_repeats(docs).select("doc_id", "n_bytes", "n_removed", F.sha2("kept", 256)).collect()
    assert sorted(map(str, split)) == sorted(map(str, found))
    assert repeats.without_repeats(docs).columns == docs.columns
    assert repeats.remove_repeats(empty).count() == 0


def test_near_duplicates_keep_one_of_each_group(docs, empty):
    groups = {r.doc_id: r for r in near_duplicates.near_duplicates(docs).collect()}
    assert groups[1].class_id == groups[2].class_id == groups[3].class_id == 1
    assert (groups[1].n_copies, groups[1].n_links, groups[3].n_links) == (2, 1, 1)
    assert groups[5].class_id == 4 and groups[8].class_id == 8
    kept = near_duplicates.without_near_duplicates(docs)
    assert kept.columns == docs.columns
    assert sorted(str(r.doc_id) for r in kept.collect()) == ["1", "4", "6", "7", "8", "None"]
    assert near_duplicates.near_duplicates(empty).count() == 0


def test_mix_meets_its_targets(docs, empty):
    plan = mixing.mixing_plan(docs, [5.0, 2.0, 1.0], share=1.5)
    targets = [r.target for r in plan.collect()]
    size = sum(len((t or "").split()) for _, t in ROWS)
    assert sum(targets) == pytest.approx(1.5 * size) and all(r.target <= 2 * r.source_size for r in plan.collect())
    assert {r.copies for r in mixing.copies_taken(docs, plan).collect()} <= {0, 1, 2}
    assert mixing.mixed_documents(empty, mixing.mixing_plan(empty, [1.0])).count() == 0


def winnowed(text):
    """The kept ``(position, hash)`` of a text, window by window."""
    def spark_hash(values):
        h = 42
        for v in values:
            h = xxhash.xxh64_intdigest(v, seed=h)
        return h

    chars = [c.encode() for c in text] or [b""]
    quarters = [spark_hash(chars[i:i + 4]).to_bytes(8, "little") for i in range(len(chars))]
    grams = [spark_hash(quarters[i:i + 16:4]) for i in range(max(1, len(chars) - 15))]
    short = [h << 28 & 2**64 - 1 for h in grams]
    signed = [(h - 2**64 if h >> 63 else h) >> 28 for h in short]
    windows = [range(i, min(i + 16, len(signed))) for i in range(max(1, len(signed) - 15))]
    return {min(((signed[j], -j) for j in w)) for w in windows}


def test_fingerprints_equal_winnowing_window_by_window(spark):
    rng = np.random.default_rng(8)
    texts = ["".join(rng.choice(list("ab é日\n😀"), n)) for n in (1, 15, 16, 17, 30, 31, 32, 200, 2000)] + ["", None, "a" * 500]
    rows = spark.createDataFrame(list(enumerate(texts)), "i long, text string").select("i", winnowing.winnow(F.col("text")).alias("f"))
    for r in rows.select("i", winnowing.positions(F.col("f")).alias("at"), F.transform("f", lambda x: F.shiftright(x, 28)).alias("h")).collect():
        assert set(zip(r.h, (-p for p in r.at), strict=True)) == winnowed(texts[r.i] or "")


def test_spliced_texts_are_fingerprinted_from_both_parts(spark):
    rng = np.random.default_rng(5)
    texts = ["".join(rng.choice(list("ab é日"), n)) for n in (0, 3, 30, 31, 32, 47, 90, 400)] + ["a" * 100, "ab" * 60]
    rows = [(a, m, b, n) for a in texts for b in texts for m in {len(a), len(a) // 2} for n in {len(b), len(b) // 2, min(len(b), 31)}]
    parts = spark.createDataFrame(rows, "a string, m int, b string, n int").repartition(8)
    a, m, b, n = (F.col(c) for c in "ambn")
    prints = parts.withColumns({"fa": winnowing.winnow(a), "fb": winnowing.winnow(b)})
    whole = winnowing.winnow(F.concat(F.substring(a, F.lit(1), m), F.substring(b, F.lit(1), n)))
    assert prints.where(winnowing.winnow_spliced(a, m, F.col("fa"), b, n, F.col("fb")) != whole).count() == 0


def test_an_edit_leaves_the_rest_of_a_fingerprint(spark):
    text = "".join(np.random.default_rng(1).choice(list("abcdefgh"), 2000))  # no white space
    row = spark.createDataFrame([(text, text[:999] + "x" + text[1000:], text[500:531] + "y" * 40)], "a string, b string, c string").select(
        *(winnowing.hashes(winnowing.winnow(F.col(c))).alias(c) for c in "abc"))
    near, part, same = row.select(*(winnowing.likeness(F.col("a"), F.col(c)) for c in "bca")).first()
    assert 0.9 < near < 1 and 0 < part < near and same == 1


def test_language_model_is_a_distribution_and_counts_exactly(docs, empty):
    model = language_model.train(docs)
    found = language_model.score(docs, model).collect()
    assert {r.train_tokens for r in found} == {sum(len((t or "").split()) + 1 for _, t in ROWS)}
    assert all(r.n_known == r.n_tokens and r.score < 0 for r in found)
    hashes = np.sort(np.concatenate([model.load("words", s) for s in range(model.shards)]))
    after_end = [10 ** language_model.score_tokens(model, np.array([h, words.END]))[2][0] for h in hashes]
    assert 0.99 < sum(after_end) <= 1
    assert language_model.train(empty) is None
    assert {r.score for r in language_model.score(docs, None).collect()} == {0.0}


def test_counts_of_the_language_model_travel_compressed():
    values = np.arange(100_000, dtype=np.uint32) * 163 % 1_000_003
    for array in (values, np.ones(100_000, np.int64), values[:0]):
        sent = language_model.squeezed(array)
        assert len(sent) < 0.7 * array.nbytes + 100
        assert np.array_equal(language_model.unsqueezed(pa.py_buffer(sent), array.dtype), array)


def test_language_model_weighs_a_word_by_the_two_before_it(spark):
    # Made-up texts: both "cold night" and "cold morning" occur as often, but after different words.
    texts = ["one cold night fell", "that cold morning fell", "one cold night came", "that cold morning came"]
    model = language_model.train(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").repartition(2))
    asked = spark.createDataFrame([(0, "one cold night fell"), (1, "one cold morning fell")], "doc_id long, text string")
    fluent, stitched = (r.score for r in language_model.score(asked, model).orderBy("doc_id").collect())
    assert fluent > stitched + 0.1
    hashes = {w: words.token_hashes(pa.array([w]))[0][0] for w in [*" ".join(texts).split(), "unknown"]} | {"": words.END}
    after = [10 ** language_model.score_tokens(model, np.array([hashes["one"], hashes["cold"], h, words.END]))[2][2] for h in hashes.values()]
    assert sum(after) == pytest.approx(1)


def test_neighbours_reach_the_recall(spark):
    points = np.random.default_rng(3).normal(size=(600, 8)).round(3)
    rows = [(i, p.tolist()) for i, p in enumerate(points)] + [(900, None), (901, [0.0] * 8), (902, [float("nan")] * 8)]
    vectors = neighbours.usable_vectors(spark.createDataFrame(rows, "vec_id long, embedding array<double>"))
    found = neighbours.nearest_neighbours(vectors, vectors.where("vec_id % 100 = 0")).collect()
    hits = 0
    for q in range(0, 600, 100):
        distance = ((points - points[q])**2).sum(1)
        distance[q] = np.inf
        hits += len(set(np.argsort(distance)[:10]) & {r.vec_id for r in found if r.query_id == q})
    assert len(found) == 60 and hits >= 54
    assert neighbours.nearest_neighbours(vectors.where("false"), vectors).count() == 0


def test_classifier_finds_held_out_junk(spark):
    # Made-up texts: junk repeats one word, good text doesn't.
    rows = [(i, " ".join([f"w{i}"] * 30) if i % 4 == 0 else " ".join(f"w{i * j % 97}" for j in range(1, 30)), "s", "p") for i in range(400)]
    docs = spark.createDataFrame([*rows, (None, None, None, None)], "doc_id long, text string, source string, lang string")
    labels = docs.where("doc_id < 200").select("doc_id", (F.col("doc_id") % 4 != 0).cast("int").alias("quality"), F.lit(0).alias("toxic"))
    found = quality.classify(docs, labels).where("doc_id >= 200").collect()
    assert np.mean([(r.rejection > 0.5) == (r.doc_id % 4 == 0) for r in found]) > 0.98
    assert quality.classify(docs, labels.where("false")).count() == 401


def test_a_later_step_frees_what_a_worker_keeps():
    from farebox.llm import shared
    made = shared.kept_by_worker(maxsize=2)(lambda name: [name])
    kept = made("a")
    assert made("a") is kept
    shared.release_memory()
    assert made("a") is not kept and made("a") == kept
