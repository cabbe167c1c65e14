"""Reading the input tables of a data folder.

A data folder holds one Parquet dataset per table (``<dir>/<name>.parquet``):
the raw trip feeds as landed (``yellow_trips``, ``green_trips``), the landing
listing (``landed_files``), the load log (``load_runs``), the zone lookup files
(``taxi_zones``, ``taxi_zones_revised``) and the coverage ledger
(``coverage_ledger``).
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

TRIP_TABLES = {"yellow": "yellow_trips", "green": "green_trips"}
SERVICES = tuple(TRIP_TABLES)


def table_path(data_dir: str, name: str) -> str:
    return os.path.join(data_dir, f"{name}.parquet")


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(data_dir, name))


def read_trips(spark: SparkSession, data_dir: str, service: str) -> DataFrame:
    """Raw trip rows of one service, columns spelled as the feed spells them."""
    return read_table(spark, data_dir, TRIP_TABLES[normalise_service(service)])


def normalise_service(service: str) -> str:
    """Trim and lower-case a service name; reject anything but yellow or green."""
    s = (service or "").strip().lower()
    if s not in TRIP_TABLES:
        raise ValueError(f"unknown service {service!r}; expected one of {sorted(TRIP_TABLES)}")
    return s
