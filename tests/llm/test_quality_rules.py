"""Measures of made-up texts against plain Python, and the rules over them."""

import random
import re

from pyspark.sql import functions as F

from farebox.llm import quality_rules


def measured(text):
    text = text or ""
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    runs = [tuple(words[i:i + 3]) for i in range(len(words) - 2)]
    repeated = {i + k for i, r in enumerate(runs) if runs.count(r) > 1 for k in range(3)}
    lines = [line for line in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", line)]
    return (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(repeated), len(lines), len(lines) - len(set(lines)))


def test_measures_equal_plain_python(spark):
    rng = random.Random(2)
    texts = ["".join(rng.choice(["the ", "a ", "b\t", "ö\n", " ", "x#", "\r\n", "日本 ", "$ ", "a\n"]) for _ in range(rng.randint(0, 60))) for _ in range(300)]
    texts += [None, "", " \n ", "a", "a a a a", "a b c a b", "a b c x a b c", "the\nthe\n the\nthe", "w " * 3000]
    table = spark.createDataFrame(list(enumerate(texts)), "i long, text string").withColumn("n_words", F.lit("the user's own"))
    rows = table.select("i", "n_words", quality_rules.measures(F.col("text")).alias("m")).collect()
    for r in rows:
        m = r.m
        assert (m.n_words, m.word_chars, m.n_symbols, m.n_repeat_words, m.n_lines, m.n_dup_lines) == measured(texts[r.i])
        assert r.n_words == "the user's own"


def test_rules_name_what_is_wrong(spark):
    good = "The cat sat on the mat and looked at the door for a while"
    texts = [good, good.replace(" ", " *** "), "cheap | pills | order | now | best | price", "\n".join(["the same line of text"] * 5), "", "antidisestablishmentarianism of"]
    table = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "i long, text string")
    found = table.select("i", quality_rules.measures(F.col("text")).alias("m")).select("i", "m.*")
    broken = found.select("i", quality_rules.failed_rules({c: F.col(c) for c in found.columns}).alias("broken")).orderBy("i").collect()
    assert [r.broken for r in broken] == [[], ["symbol_share"], ["symbol_share", "stop_word_share"], ["dup_line_share"],
                                          ["mean_word_chars", "stop_word_share"], []]
    only = found.select(quality_rules.failed_rules({c: F.col(c) for c in found.columns}, [("short", "n_words", "n_lines", 10, None)]).alias("b"))
    assert [r.b for r in only.collect()].count([]) == 3
