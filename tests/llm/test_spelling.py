"""Spelling variants on made-up words, against a comparison of all pairs."""

import random

import pytest
from pyspark.sql import functions as F

from farebox.llm import spelling


def near(a, b):
    if len(a) > len(b):
        a, b = b, a
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    return len(b) - len(a) == 1 and any(a == b[:i] + b[i + 1:] for i in range(len(b)))


def test_variants_equal_a_comparison_of_all_pairs(spark):
    rng = random.Random(4)
    # Few letters, so that words have many neighbours, runs of equal letters and ties; two long words differ deep inside.
    words = {"".join(rng.choice("aabé") for _ in range(rng.randint(1, 7))): rng.choice([1, 5, 5, 30, 200]) for _ in range(400)}
    words |= {"x" * 300: 7, "x" * 150 + "y" + "x" * 149: 50, "x" * 299: 1}
    rows = [*words.items(), (None, 9)]
    found = spelling.spelling_variants(spark.createDataFrame(rows, "word string, n long").repartition(5)).collect()
    assert len(found) == len(words)
    form = {r.word: r.form for r in found}
    for r in found:
        others = [u for u in words if near(r.word, u)]
        best = min(others, key=lambda u: (-words[u], u), default=None)
        want = best if best is not None and words[best] >= 5 * r.n else None
        root = r.word
        while form[root]:
            root = form[root]
        assert (r.n, r.n_near, r.form, r.form_n, r.root) == (words[r.word], len(others), want, words.get(want), root)


def test_repeated_rows_add_up_and_no_words_give_none(spark):
    twice = spark.createDataFrame([("colour", 2), ("colour", 3), ("color", 1)], "word string, n long")
    assert {tuple(r) for r in spelling.spelling_variants(twice).collect()} == {
        ("colour", None, "colour", 5, 1, None), ("color", "colour", "colour", 1, 1, 5)}
    assert spelling.spelling_variants(twice.where("false")).count() == 0
    with pytest.raises(ValueError):
        spelling.spelling_variants(twice, ratio=1)


def test_vocabulary_counts_runs_of_letters(spark):
    rows = [(1, "Straße ÉCOLE straße-1école x"), (None, "STRAßE"), (2, None), (3, "")]
    docs = spark.createDataFrame(rows, "doc_id long, text string").withColumn("run", F.lit("the user's own"))
    words = spelling.vocabulary(spelling.letter_runs(docs), "run", min_chars=5, min_count=1)
    assert {tuple(r) for r in words.collect()} == {("straße", 3), ("École", 1), ("école", 1)}
