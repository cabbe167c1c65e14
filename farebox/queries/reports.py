"""Report jobs over the trip fact built from a data folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from farebox.plans import reports, restatements, revenue, routes, zones
from farebox.plans.pipeline import TripPipeline


def _fact(spark: SparkSession, data_dir: str) -> DataFrame:
    return TripPipeline(spark, data_dir).fact()


def monthly_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trips and revenue by pickup month and service, first quarter of 2019."""
    return reports.monthly_revenue(_fact(spark, data_dir))


def borough_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Revenue and mean tip by pickup borough and service."""
    return reports.borough_revenue(_fact(spark, data_dir))


def speed_by_hour_band(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean minutes and speed by pickup hour band and service over plausible trips."""
    return reports.speed_by_hour_band(_fact(spark, data_dir))


def borough_hour_speed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean trip minutes and speed by pickup borough and hour over plausible trips."""
    return reports.borough_hour_speed(_fact(spark, data_dir))


def top_pickup_zones(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten busiest (pickup zone name, service) groups."""
    return reports.top_pickup_zones(_fact(spark, data_dir))


def weekday_hour_demand(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trips by weekday and hour for pickups in the first quarter of 2019."""
    return reports.weekday_hour_demand(_fact(spark, data_dir))


def monthly_trips_pivot(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.monthly_trips_pivot(_fact(spark, data_dir))


def borough_revenue_pivot(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.borough_revenue_pivot(_fact(spark, data_dir))


def speed_pivot(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.speed_pivot(_fact(spark, data_dir))


def demand_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.demand_matrix(_fact(spark, data_dir))


def fact_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.fact_profile(_fact(spark, data_dir))


def trips_per_service(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.trips_per_service(_fact(spark, data_dir))


def layer_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    p = TripPipeline(spark, data_dir)
    return reports.layer_reconciliation(*p.built())


def borough_flows(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.borough_flows(_fact(spark, data_dir))


def hourly_zone_demand(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.hourly_zone_demand(_fact(spark, data_dir))


def payment_type_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.payment_type_mix(_fact(spark, data_dir))


def tip_rate_by_borough(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.tip_rate_by_borough(_fact(spark, data_dir))


def trip_distance_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.trip_distance_histogram(_fact(spark, data_dir))


def daily_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.daily_revenue(_fact(spark, data_dir))


def trip_minutes(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.trip_minutes(_fact(spark, data_dir))


def plausible_trip_share(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.plausible_trip_share(_fact(spark, data_dir))


def approx_fare_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.approx_fare_quantiles(_fact(spark, data_dir))


def approx_duration_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.approx_duration_quantiles(_fact(spark, data_dir))


def zone_pair_flows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trips, revenue and mean minutes from zone to zone, for pricing by route."""
    return zones.zone_pair_flows(_fact(spark, data_dir))


def zone_taxi_balance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Where taxis pile up or run short, hour by hour."""
    return zones.zone_taxi_balance(TripPipeline(spark, data_dir).silver())


def revenue_as_reported(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly revenue as it was known at the start of every month."""
    return restatements.revenue_as_reported(TripPipeline(spark, data_dir).staged())


def revenue_by_component(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly revenue split into fares, tips, tolls, taxes and surcharges, and what they leave unexplained."""
    return revenue.revenue_by_component(revenue.trips_with_amounts(TripPipeline(spark, data_dir)))


def settled_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly revenue with and without trips that were charged and then reversed."""
    return revenue.settled_revenue(TripPipeline(spark, data_dir).staged())


def shared_ride_potential(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trips per route, and how many pairs of them left within five minutes of each other."""
    return routes.shared_ride_potential(TripPipeline(spark, data_dir).silver())


def zone_travel_times(spark: SparkSession, data_dir: str) -> DataFrame:
    """Travel minutes between all zones, over known routes where no trip ran directly."""
    return routes.zone_travel_times(TripPipeline(spark, data_dir).silver())
