"""A tiny hand-written data folder with known answers.

All rows are made up for the tests: four zones (ids with gaps, a shared name,
both null tokens) and twelve trips covering corrections, a reversal that ties
on ingest time, a daylight-saving gap, both period bounds, a null dropoff and
an unknown zone.
"""

from __future__ import annotations

import datetime as dt
import os

from pyspark.sql import SparkSession

T = dt.datetime.fromisoformat

ZONES = [(10, "Manhattan", "Alpha", "Core"), (20, "Queens", "Beta, East", "Outer"),
         (35, "Queens", "Alpha", "Outer"), (50, "NULL", "", "N/A")]

Y1 = "landing/service=yellow/year=2019/month=05/yellow_2019-05-a.parquet"
Y2 = "landing/service=yellow/year=2019/month=05/yellow_2019-05-b.parquet"
G1 = "landing/service=green/year=2019/month=05/green_2019-05-a.parquet"

FILES = [(Y1, "yellow", 2019, 5, 1000, T("2019-05-02 00:00:00")),
         (Y2, "yellow", 2019, 5, 1000, T("2019-05-03 00:00:00")),
         (G1, "green", 2019, 5, 1000, T("2019-05-02 00:00:00"))]

# (id, file, service, pickup, dropoff, pu, do, distance, tip, total, old_keys)
TRIPS = [
    (1, Y1, "yellow", "2019-01-01 00:46:40", "2019-01-01 00:53:20", 10, 20, 1.5, 1.00, 14.00, False),
    (2, Y2, "yellow", "2019-01-01 00:46:40", "2019-01-01 00:53:20", 10, 20, 1.4, 2.00, 12.00, False),
    (3, G1, "green", "2019-01-01 00:46:40", "2019-01-01 00:53:20", 10, 20, 2.1, 0.00, 8.00, False),
    (4, Y1, "yellow", "2019-01-06 10:00:59", "2019-01-06 10:01:01", 35, 10, 0.1, None, 3.50, False),
    (5, Y1, "yellow", "2019-02-01 12:00:00", "2019-02-01 12:00:59", 20, 20, 0.5, 0.50, 4.00, False),
    (6, Y1, "yellow", "2019-03-31 18:00:00", "2019-03-31 20:00:00", 99, None, 30.0, 10.00, 90.00, False),
    (7, G1, "green", "2019-03-10 02:50:00", "2019-03-10 03:10:00", 50, 10, 4.0, 1.00, 15.00, False),
    (8, Y1, "yellow", "2009-01-01 00:00:00", "2009-01-01 00:10:00", 10, 10, 0.0, 0.00, -5.00, True),
    (9, Y1, "yellow", "2008-12-31 23:59:59", "2009-01-01 00:05:00", 10, 20, 1.0, 0.00, 6.00, False),
    (10, Y1, "yellow", "2025-12-30 23:50:00", "2025-12-31 00:00:01", 10, 20, 1.0, 0.00, 6.00, False),
    (11, G1, "green", "2019-01-02 08:00:00", None, 10, 20, 1.0, 0.00, 6.00, False),
    (12, Y1, "yellow", "2019-02-01 12:00:00", "2019-02-01 12:00:59", 20, 20, 0.5, 0.00, -4.00, False),
]

YELLOW_SCHEMA = ("VendorID bigint, tpep_pickup_datetime timestamp_ntz, tpep_dropoff_datetime timestamp_ntz, "
                 "passenger_count double, trip_distance double, RatecodeID double, PULocationID bigint, "
                 "DOLocationID bigint, payment_type bigint, fare_amount double, tip_amount double, "
                 "total_amount double, pickup_datetime timestamp_ntz, dropoff_datetime timestamp_ntz, "
                 "src_file string")
GREEN_SCHEMA = ("VendorID bigint, lpep_pickup_datetime timestamp_ntz, lpep_dropoff_datetime timestamp_ntz, "
                "passenger_count double, trip_distance double, RatecodeID double, PULocationID bigint, "
                "DOLocationID bigint, payment_type double, fare_amount double, tip_amount double, "
                "total_amount double, src_file string")


def _ts(s):
    return None if s is None else T(s)


def write_hand_folder(spark: SparkSession, folder: str) -> str:
    yellow, green = [], []
    for (_, f, svc, p, d, pu, do, dist, tip, total, old) in TRIPS:
        fare = None if total is None else round(total - (tip or 0.0), 2)
        if svc == "yellow":
            new_p, new_d, old_p, old_d = (None, None, _ts(p), _ts(d)) if old else (_ts(p), _ts(d), None, None)
            yellow.append((1, new_p, new_d, 1.0, dist, 1.0, pu, do, 1, fare, tip, total, old_p, old_d, f))
        else:
            green.append((2, _ts(p), _ts(d), 1.0, dist, 1.0, pu, do, 1.0, fare, tip, total, f))
    spark.createDataFrame(yellow, YELLOW_SCHEMA).write.parquet(os.path.join(folder, "yellow_trips.parquet"))
    spark.createDataFrame(green, GREEN_SCHEMA).write.parquet(os.path.join(folder, "green_trips.parquet"))
    spark.createDataFrame(FILES, "file_path string, service string, year bigint, month bigint, "
                                 "size_bytes bigint, modified_at timestamp_ntz") \
        .write.parquet(os.path.join(folder, "landed_files.parquet"))
    spark.createDataFrame(ZONES, "LocationID bigint, Borough string, Zone string, service_zone string") \
        .write.parquet(os.path.join(folder, "taxi_zones.parquet"))
    return folder
