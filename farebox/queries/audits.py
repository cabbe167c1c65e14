"""Audit and data-check jobs over a data folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from farebox.operators.checks import duplicate_values
from farebox.plans import audits
from farebox.plans.gold import build_dim_zone
from farebox.plans.pipeline import TripPipeline
from farebox.plans.quality import check_load_nonempty as load_checks
from farebox.plans.quality import data_tests, enforce
from farebox.sources.lookup import clean_lookup
from farebox.sources.tables import read_table


def period_filter_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Staged rows kept or dropped by the valid-period filter, by reason."""
    return audits.period_filter_audit(TripPipeline(spark, data_dir).staged())


def duplicate_trip_versions(spark: SparkSession, data_dir: str) -> DataFrame:
    return audits.duplicate_trip_versions(TripPipeline(spark, data_dir).staged())


def negative_amount_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    return audits.negative_amount_trips(TripPipeline(spark, data_dir).staged())


def correction_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    return audits.correction_impact(TripPipeline(spark, data_dir).staged())


def late_arrivals(spark: SparkSession, data_dir: str) -> DataFrame:
    return audits.late_arrivals(TripPipeline(spark, data_dir).staged())


def raw_column_presence(spark: SparkSession, data_dir: str) -> DataFrame:
    p = TripPipeline(spark, data_dir)
    return (audits.raw_column_presence(p.yellow_raw, p.files)
            .unionByName(audits.raw_column_presence(p.green_raw, p.files))
            .orderBy("service", "year", "month", "column_name"))


def approx_distinct_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    return audits.approx_distinct_trips(TripPipeline(spark, data_dir).staged())


def unknown_location_share(spark: SparkSession, data_dir: str) -> DataFrame:
    return audits.unknown_location_share(TripPipeline(spark, data_dir).silver())


def orphan_zone_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    p = TripPipeline(spark, data_dir)
    return audits.orphan_zone_trips(p.silver(), p.lookup)


def check_relationship(spark: SparkSession, data_dir: str) -> DataFrame:
    p = TripPipeline(spark, data_dir)
    return audits.relationship_failures(p.silver(), p.lookup)


def check_not_null(spark: SparkSession, data_dir: str) -> DataFrame:
    return audits.trip_null_checks(TripPipeline(spark, data_dir).staged())


def check_unique(spark: SparkSession, data_dir: str) -> DataFrame:
    """Non-unique zone keys of a dimension built from the revised lookup."""
    dim = build_dim_zone(clean_lookup(read_table(spark, data_dir, "taxi_zones_revised")))
    return duplicate_values(dim, "zone_sk").orderBy("unique_field")


def zone_duplicate_ids(spark: SparkSession, data_dir: str, table: str = "taxi_zones_revised") -> DataFrame:
    return audits.zone_duplicate_ids(read_table(spark, data_dir, table))


def zone_lookup_diff(spark: SparkSession, data_dir: str) -> DataFrame:
    old = clean_lookup(read_table(spark, data_dir, "taxi_zones"))
    new = clean_lookup(read_table(spark, data_dir, "taxi_zones_revised"))
    return audits.zone_lookup_diff(old, new)


def zone_name_collisions(spark: SparkSession, data_dir: str) -> DataFrame:
    return audits.zone_name_collisions(clean_lookup(read_table(spark, data_dir, "taxi_zones")))


def run_data_tests(spark: SparkSession, data_dir: str) -> DataFrame:
    """The six data tests on silver, fact and dimension built from the folder; raises if one fails."""
    p = TripPipeline(spark, data_dir)
    return enforce(data_tests(*p.built(), p.dim_zone))


def check_load_nonempty(spark: SparkSession, data_dir: str) -> DataFrame:
    p = TripPipeline(spark, data_dir)
    return load_checks({"yellow": p.yellow_raw, "green": p.green_raw}, p.files, p.table("taxi_zones"))
