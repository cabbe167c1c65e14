"""Packed raw records: schema drift across months and strict typing from variants."""

import tempfile

import pytest
from pyspark.sql import functions as F

from farebox.plans.silver import valid_period
from farebox.plans.staging import stage_bronze
from farebox.sources.bronze import pack_variant


def bronze_of(raw, run_id="run_000000000001"):
    return pack_variant(raw).select(
        "v", "src_file", F.lit("2019-05-01 00:00:00").cast("timestamp_ntz").alias("ingest_ts"),
        F.lit("yellow").alias("src_service"), F.lit(2019).cast("long").alias("src_year"),
        F.lit(1).cast("long").alias("src_month"), F.lit(run_id).alias("run_id"))


def test_months_with_different_schemas_share_one_bronze_table(spark):
    path = tempfile.mkdtemp(prefix="bronze-") + "/yellow"
    # made-up rows: passenger_count is long in one month, double in the next; a third adds a column
    m1 = spark.createDataFrame([(1, "2019-01-01 00:46:40", "f1")],
                               "passenger_count long, tpep_pickup_datetime string, src_file string")
    m2 = spark.createDataFrame([(2.5, "2019-02-01 10:00:00", "f2")],
                               "passenger_count double, tpep_pickup_datetime string, src_file string")
    m3 = spark.createDataFrame([(3.0, "2019-03-01 10:00:00", 9.5, "f3")],
                               "passenger_count double, tpep_pickup_datetime string, airport_fee double, src_file string")
    for i, m in enumerate([m1, m2, m3]):
        bronze_of(m, f"run_00000000000{i}").write.mode("append").partitionBy("run_id").parquet(path)
    staged = stage_bronze(spark.read.parquet(path), "yellow")
    got = sorted((r["src_file"], r["passenger_count"], str(r["pickup_datetime"])) for r in staged.collect())
    assert got == [("f1", 1, "2019-01-01 00:46:40"), ("f2", 3, "2019-02-01 10:00:00"),
                   ("f3", 3, "2019-03-01 10:00:00")]


def test_strict_and_lenient_keys(spark):
    # made-up record: a wrongly cased rate code key and an epoch-microsecond pickup time
    raw = spark.createDataFrame([(1546303600000000, 2.5, 4.0, "f")],
                                "tpep_pickup_datetime long, passenger_count double, RateCodeID double, src_file string")
    r = stage_bronze(bronze_of(raw), "yellow").first()
    assert str(r["pickup_datetime"]) == "2019-01-01 00:46:40"
    assert r["passenger_count"] == 3
    assert r["rate_code_id"] is None


def test_bad_number_fails_the_load(spark):
    # made-up record with a non-numeric fare
    raw = spark.createDataFrame([("x", "f")], "fare_amount string, src_file string")
    with pytest.raises(Exception):
        stage_bronze(bronze_of(raw), "yellow").collect()


def test_bad_time_fails_the_load(spark):
    # made-up record with an unreadable pickup time
    raw = spark.createDataFrame([("not a time", "f")], "tpep_pickup_datetime string, src_file string")
    with pytest.raises(Exception):
        stage_bronze(bronze_of(raw), "yellow").collect()


def test_filters_do_not_unpack_records_again(spark, capsys):
    raw = spark.createDataFrame([("2019-01-01 10:00:00", "f")], "tpep_pickup_datetime string, src_file string")
    valid_period(stage_bronze(bronze_of(raw), "yellow")).explain()
    assert capsys.readouterr().out.count("variant_get(") == 3
