"""Model-building jobs: staging, silver, dimension and fact from a data folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from farebox.plans.pipeline import TripPipeline
from farebox.plans.silver import with_trip_hash


def stage_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Both raw feeds typed into the common staged layout."""
    return TripPipeline(spark, data_dir).staged()


def trip_hash_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """The trip key of every staged record, no period filter."""
    staged = TripPipeline(spark, data_dir).staged()
    return with_trip_hash(staged).select(
        "service_type", "pickup_datetime", "dropoff_datetime", "pu_location_id", "do_location_id", "trip_hash")


def build_silver_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Full silver rebuild (lazy plan; the store-writing job lives in the pipeline jobs)."""
    return TripPipeline(spark, data_dir).silver()


def build_dim_zone(spark: SparkSession, data_dir: str) -> DataFrame:
    return TripPipeline(spark, data_dir).dim_zone


def build_fact_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    return TripPipeline(spark, data_dir).fact()
