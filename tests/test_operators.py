"""Merge, sync and check operators on tiny hand-built tables."""

import contextlib
import datetime as dt
import io
import re
import tempfile

from pyspark.sql import functions as F
from farebox.operators.merge import merge_into_table, sync_columns, upsert, upsert_covering, upsert_dealt, upsert_if_newer


def as_set(df):
    return {tuple(r) for r in df.collect()}


def test_upsert_takes_source_values_and_keeps_target_only_rows(spark):
    target = spark.createDataFrame([("a", 1), ("b", 2)], "k string, v long")
    source = spark.createDataFrame([("b", None), ("c", 3)], "k string, v long")
    once = upsert(target, source, "k")
    assert as_set(once) == {("a", 1), ("b", None), ("c", 3)}
    assert as_set(upsert(once, source, "k")) == as_set(once)


def test_covering_upsert_keeps_the_few_orphans(spark):
    target = spark.createDataFrame([("a", 1), ("b", 2), ("c", 3)], "k string, v long")
    source = spark.createDataFrame([("b", 20), ("c", 30), ("d", 40)], "k string, v long")
    assert as_set(upsert_covering(target, source, "k")) == {("a", 1), ("b", 20), ("c", 30), ("d", 40)}
    assert as_set(upsert_covering(source, source, "k")) == as_set(source)


def test_newest_version_wins_whatever_the_arrival_order(spark):
    old = spark.createDataFrame([("a", 2, 10.0)], "k string, ts long, x double")
    new = spark.createDataFrame([("a", 1, 99.0), ("b", 1, 5.0)], "k string, ts long, x double")
    assert as_set(upsert_if_newer(old, new, "k", ["ts", "x"])) == {("a", 2, 10.0), ("b", 1, 5.0)}


def test_sync_columns_follows_the_source_layout(spark):
    target = spark.createDataFrame([("k1", 1.0, "old")], "key string, x double, old string")
    source = spark.createDataFrame([("k2", 2, "n")], "key string, x long, new string")
    out = sync_columns(target, source.schema)
    assert out.columns == ["key", "x", "new"]
    assert dict(out.dtypes)["x"] == "bigint"
    assert as_set(out) == {("k1", 1, None)}


def test_layout_change_rewrites_the_stored_table(spark):
    path = tempfile.mkdtemp(prefix="merge-") + "/t"
    spark.createDataFrame([("a", "p", 1.0, "x")], "k string, part string, v double, extra string") \
        .write.partitionBy("part").parquet(path)
    source = spark.createDataFrame([("b", "p", 2, 7.5)], "k string, part string, v long, added double")
    info = merge_into_table(path, source, "k", ["part"])
    assert info["mode"] == "rewrite"
    out = spark.read.parquet(path).select("k", "v", "added", "part")
    assert as_set(out) == {("a", 1, None, "p"), ("b", 2, 7.5, "p")}


def keyed_shuffles(df) -> int:
    text = io.StringIO()
    with contextlib.redirect_stdout(text):
        df.explain(mode="formatted")
    return len(re.findall(r"hashpartitioning\(", text.getvalue()))


def test_dealt_merge_equals_the_plain_ones_with_one_shuffle(spark):
    layout = "k string, day date, part string, version int, x double"
    day = dt.date(2019, 1, 1)
    stored = spark.createDataFrame([("a", day, "p", 1, 1.0), ("b", day, "p", 5, 2.0), ("c", day, "q", 1, None)], layout)
    batch = spark.createDataFrame([("b", day, "p", 4, 9.0), ("c", day, "q", 2, 8.0), ("d", day, "q", None, 7.0)], layout)
    for order, plain in ((None, upsert(stored, batch, "k")), (["version"], upsert_if_newer(stored, batch, "k", ["version"]))):
        merged = upsert_dealt(stored, batch, "k", ["part"], F.col("day"), order)
        assert keyed_shuffles(merged) == 1
        assert {tuple(r) for r in merged.select("k", "day", "part", "version", "x").collect()} == {
            tuple(r) for r in plain.select("k", "day", "part", "version", "x").collect()}
