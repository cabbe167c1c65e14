import contextlib
import io
import tempfile

from farebox.session import bounded_broadcast, recommended_conf, spread_small_input, write_partitioned


def plan(df) -> str:
    buf = io.StringIO()
    with contextlib.redirect_stdout(buf):
        df.explain()
    return buf.getvalue()


def test_broadcast_only_below_the_limit(spark):
    big = spark.range(1000).withColumnRenamed("id", "k")
    small = spark.range(10).withColumnRenamed("id", "k")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        hinted = big.join(bounded_broadcast(small, limit=100), "k")
        unhinted = big.join(bounded_broadcast(big.select("k"), limit=100), "k")
        assert "BroadcastHashJoin" in plan(hinted)
        assert "BroadcastHashJoin" not in plan(unhinted)
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")


def test_spread_only_when_the_input_is_narrow(spark):
    slots = spark.sparkContext.defaultParallelism
    narrow = spark.range(100).coalesce(1)
    wide = spark.range(0, 100, 1, slots * 2)
    assert spread_small_input(narrow).rdd.getNumPartitions() == slots
    assert spread_small_input(wide) is wide


def test_recommended_conf_sizes_shuffles_from_input():
    conf = recommended_conf(100 * 2**40, 4000)
    assert int(conf["spark.sql.shuffle.partitions"]) == 100 * 2**40 // (256 * 2**20)
    assert conf["spark.sql.adaptive.skewJoin.enabled"] == "true"
    assert int(recommended_conf(1, 8)["spark.sql.shuffle.partitions"]) == 16


def test_partitioned_writes_append_and_replace(spark):
    path, setting = tempfile.mkdtemp(prefix="parts-") + "/t", "spark.sql.maxConcurrentOutputFileWriters"
    before = spark.conf.get(setting)
    rows = spark.range(90).selectExpr("id", "id % 30 as part").coalesce(1)  # more folders than are open at once
    write_partitioned(rows, path, ["part"])
    write_partitioned(rows, path, ["part"])
    assert spark.read.parquet(path).count() == 180
    write_partitioned(rows.filter("part = 3"), path, ["part"], "dynamic")
    assert spark.read.parquet(path).groupBy("part").count().filter("count != 6").collect() == [(3, 3)]
    write_partitioned(rows.filter("part = 3"), path, ["part"], "static")
    assert spark.read.parquet(path).count() == 3
    assert spark.conf.get(setting) == before
