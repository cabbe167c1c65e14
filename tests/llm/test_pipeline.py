"""The corpus pipeline stage by stage, and its joins and mixes against brute force. All texts are made up for the tests."""

import os

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

import corpus_pipeline
from farebox.llm import mixing, near_duplicates

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


def word(i):
    """A word of letters for each number."""
    return "".join("abcdefghij"[int(d)] for d in str(i))


def words_of(rng, n):
    return [word(i) for i in rng.integers(0, 5000, n)]


def test_near_duplicate_links_equal_a_comparison_of_all_pairs(spark):
    rng, texts = np.random.default_rng(4), []
    for _ in range(12):  # groups of texts with more and more changed words, so that some similarities lie close to the threshold
        base = words_of(rng, int(rng.integers(60, 200)))
        for changes in (0, 0, 1, 2, 3, 4, 5, 8):
            text = list(base)
            for at in rng.integers(0, len(text), changes):
                text[at] = f"other{rng.integers(0, 99)}"
            texts.append(" ".join(text))
    texts += ["", "a b", "A  b", "a b c d e", "a b c d"]
    grams = []
    for t in texts:
        own = t.lower().split()
        grams.append(frozenset(tuple(own[i:i + 5]) for i in range(max(1, len(own) - 4))) if own else frozenset())
    different = list(dict.fromkeys(grams))
    near = {g: [h for h in different if h != g and len(g & h) >= 0.8 * len(g | h)] for g in different}
    group = {}
    for g in different:  # everything that links lead to from g
        found, todo = {g}, [g]
        while todo:
            new = [h for h in near[todo.pop()] if h not in found]
            found.update(new)
            todo += new
        group[g] = min(i for i, own in enumerate(grams) if own in found)
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").repartition(4)
    got = {r.doc_id: (r.class_id, r.n_copies, r.n_links) for r in near_duplicates.near_duplicates(docs).collect()}
    assert got == {i: (group[g], grams.count(g), len(near[g])) for i, g in enumerate(grams)}
    assert any(0 < len(near[g]) < 6 for g in different)


def test_mix_targets_equal_filling_up_step_by_step(spark):
    rng, rows = np.random.default_rng(5), []
    for i in range(300):
        source = (None, "b", "a", "c")[int(rng.choice(4, p=[0.4, 0.3, 0.05, 0.25]))]
        rows.append((i, " ".join(words_of(rng, int(rng.integers(0, 60)))), source))
    size, order = {}, ["a", "b", "c", None]
    for _, text, source in rows:
        size[source] = size.get(source, 0) + len(text.split())
    weight, left, target = dict(zip(order, (5, 2, 1, 5), strict=True)), 1.5 * sum(size.values()), {}
    while len(target) < 4:
        open_weight = sum(w for s, w in weight.items() if s not in target)
        over = [s for s in order if s not in target and left * weight[s] / open_weight > 2 * size[s]]
        if not over:
            target |= {s: left * weight[s] / open_weight for s in order if s not in target}
        for s in over:
            target[s] = 2 * size[s]
        left = 1.5 * sum(size.values()) - sum(target[s] for s in target)
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string").repartition(3)
    plan = mixing.mixing_plan(docs, [5.0, 2.0, 1.0], share=1.5)
    assert {r.source: r.target for r in plan.collect()} == pytest.approx(target)
    assert target["a"] == 2 * size["a"]
    taken = {s: 0 for s in order}
    for r in mixing.copies_taken(docs, plan).collect():
        assert 0 <= r.copies <= 2
        taken[r.source] += r.copies * len(r.text.split())
    assert all(abs(taken[s] - target[s]) <= 30 for s in order)  # half of the longest document


@pytest.fixture(scope="module")
def corpus(spark, tmp_path_factory):
    """A folder with documents and labels. Junk repeats one word; ids 501 and 502 are near copies of 1; 503 has a passage of 3."""
    rng, folder = np.random.default_rng(6), str(tmp_path_factory.mktemp("corpus"))
    texts = {i: " ".join([word(i)] * 40 if i % 5 == 0 else words_of(rng, 80)) for i in range(1, 400)}
    texts |= {501: texts[1], 502: texts[1] + " more", 503: " ".join(words_of(rng, 40)) + " " + texts[3][50:250]}
    rows = [(i, t, "en", f"s{i % 3}", len(t)) for i, t in texts.items()]
    spark.createDataFrame(rows, SCHEMA).repartition(3).write.parquet(f"{folder}/documents.parquet")
    labels = [(i, int(i % 5 != 0), 0) for i in range(1, 200)]
    spark.createDataFrame(labels, "doc_id long, quality int, toxic int").write.parquet(f"{folder}/labels.parquet")
    return folder


def test_each_stage_works_on_what_the_one_before_kept(spark, corpus):
    docs = spark.read.parquet(f"{corpus}/documents.parquet")
    good = corpus_pipeline.keep_good(spark, docs, corpus)
    ids = {r.doc_id for r in good.collect()}
    assert ids == {r.doc_id for r in docs.collect() if r.doc_id % 5 or r.doc_id > 500}
    one = corpus_pipeline.keep_one_of_similar(spark, good, corpus)
    assert {r.doc_id for r in one.collect()} == ids - {501, 502}
    cut = corpus_pipeline.cut_repeats(spark, one, corpus)
    before, after = ({r.doc_id: r for r in d.collect()} for d in (one, cut))
    assert {i for i in before if before[i].text != after[i].text} == {503}
    assert len(before[503].text) - len(after[503].text) == 200 and after[503].n_chars == len(after[503].text)
    mixed = corpus_pipeline.mix_sources(spark, cut, corpus)
    assert {r.doc_id for r in mixed.collect()} <= set(after) and mixed.count() > cut.count()
    for stage in (good, one, cut, mixed):
        assert stage.columns == docs.columns

    packed = corpus_pipeline.pack_sequences(spark, mixed, corpus)
    encode = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")).encode
    tokens = sum(len(encode(r.text, add_special_tokens=False).ids) + 1 for r in mixed.collect())
    filled = packed.groupBy("sequence_id").agg(F.sum("length").alias("n"), F.max(F.col("offset") + F.col("length")).alias("end")).collect()
    assert sum(r.n for r in filled) == tokens and all(r.n == r.end <= 2048 for r in filled)
    assert len(filled) <= -(-tokens // 2048) + 1  # whole documents can't always fill every sequence


def test_the_whole_pipeline_runs_and_takes_no_documents(spark, corpus, tmp_path):
    packed = corpus_pipeline.run(spark, corpus)
    assert {r.doc_id for r in packed.select("doc_id").collect()} & {5, 10, 501, 502} == set() and packed.count() > 300
    spark.createDataFrame([], SCHEMA).write.parquet(f"{tmp_path}/documents.parquet")
    spark.read.parquet(f"{corpus}/labels.parquet").write.parquet(f"{tmp_path}/labels.parquet")
    assert corpus_pipeline.run(spark, str(tmp_path)).count() == 0
