"""Streams end equal to the same work done at once."""

import datetime as dt
from functools import reduce

import pytest
from pyspark.sql import DataFrame
from farebox.plans.pipeline import TripPipeline
from farebox.session import fresh_root


def test_replayed_batch_changes_nothing(spark, small_dir):
    """A micro-batch merged twice (a replay after a failure) leaves the table as after one merge."""
    from farebox.operators.merge import merge_into_table
    from farebox.plans.silver import PARTITION_COLUMNS, VERSION_ORDER, with_partition_columns
    p = TripPipeline(spark, small_dir)
    path = fresh_root(spark, "replay") + "/silver"
    batch = with_partition_columns(p.silver())
    merge_into_table(path, batch, "trip_hash", PARTITION_COLUMNS, order=VERSION_ORDER)
    once = spark.read.parquet(path).cache()
    n = once.count()
    merge_into_table(path, batch, "trip_hash", PARTITION_COLUMNS, order=VERSION_ORDER)
    twice = spark.read.parquet(path)
    assert twice.count() == n
    assert twice.exceptAll(once).count() == 0


def green_trip(spark, schema, hour, minute, file):
    """A made-up green trip of ten minutes from zone 75 on 2019-03-05."""
    start = dt.datetime(2019, 3, 5, hour, minute)
    trip = {"lpep_pickup_datetime": start, "lpep_dropoff_datetime": start + dt.timedelta(minutes=10), "PULocationID": 75, "DOLocationID": 74,
            "src_file": file}
    return spark.createDataFrame([tuple(trip.get(c) for c in schema.names)], schema)
