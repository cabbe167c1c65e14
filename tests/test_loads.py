"""Loading files as they come: own schemas, lookup files, deliveries, withdrawals and compaction."""

import os
import tempfile

import pytest
from pyspark.sql import functions as F
from farebox.sources import bronze, lookup
from farebox.sources.store import Store


def trips(spark, rows, schema):
    return spark.createDataFrame(rows, schema)


@pytest.fixture
def store():
    return Store(tempfile.mkdtemp(prefix="farebox-loads-"))


def listing(spark, *paths):
    return spark.createDataFrame([(f"landing/service=yellow/year=2019/month={m:02d}/{name}", "yellow", 2019, m, 1, "2019-08-01 00:00:00") for m, name in paths],
                                 "file_path string, service string, year bigint, month bigint, size_bytes bigint, modified_at string") \
        .withColumn("modified_at", F.col("modified_at").cast("timestamp_ntz"))


def test_a_lookup_file_is_stored_whole_or_not_at_all(spark, store):
    # Made-up lookup files; the first has quotes, a comma, a line break, padding, accents and empty fields.
    def write(name, text):
        path = f"{store.root}/{name}"
        with open(path, "w", newline="") as f:
            f.write(text)
        return path

    header = "LocationID,Borough,Zone,service_zone\n"
    good = header + '1,"A, ""B""", Élan ,\n2,NULL,"two\nlines",Null\n'
    want = {(1, 'A, "B"', " Élan ", None), (2, None, "two\nlines", "Null")}
    assert {tuple(r) for r in lookup.load_lookup_csv(spark, write("a.csv", good), store.lookup).collect()} == want
    faulty = {"id": header + "1,a,b,c\nx12,a,b,c\n", "short": header + "1,a,b,c\n2,a\n", "long": header + "1,a,b,c,d\n", "none": header,
              "header": "LocationID,Zone,Borough,service_zone\n1,a,b,c\n", "fraction": header + "1.5,a,b,c\n"}
    for name, text in faulty.items():
        with pytest.raises(lookup.LookupRefused):
            lookup.load_lookup_csv(spark, write(f"{name}.csv", text), store.lookup)
    with pytest.raises(lookup.LookupRefused):
        lookup.load_lookup_csv(spark, f"{store.root}/absent.csv", store.lookup)
    assert {tuple(r) for r in spark.read.parquet(store.lookup).collect()} == want


def records(spark, store):
    return sorted(str(tuple(r)) for r in spark.read.parquet(store.bronze("yellow")).withColumn("v", F.to_json("v")).collect())
