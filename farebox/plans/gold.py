"""Gold: the zone dimension and the star-schema trip fact."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from farebox.operators.keys import dense_surrogate_key
from farebox.session import bounded_broadcast

DIM_ZONE_COLUMNS = ["zone_sk", "location_id", "borough", "zone_name"]

FACT_COLUMNS = [
    "trip_hash", "pickup_datetime", "dropoff_datetime", "service_type", "passenger_count",
    "trip_distance", "fare_amount", "tip_amount", "total_amount", "pu_zone_sk", "do_zone_sk",
    "pickup_borough", "dropoff_borough", "pickup_zone", "dropoff_zone", "rate_code_id",
    "payment_type_id",
]


def build_dim_zone(lookup: DataFrame) -> DataFrame:
    """One row per stored lookup row, keyed by the dense rank of location_id."""
    return dense_surrogate_key(lookup, "location_id", "zone_sk").select(*DIM_ZONE_COLUMNS)


def zone_key_map(dim: DataFrame) -> DataFrame:
    """location_id -> zone_sk, one row per id (a repeated id shares one key)."""
    return dim.filter(F.col("location_id").isNotNull()).select("location_id", "zone_sk").distinct()


def lookup_zone_keys(silver: DataFrame, dim: DataFrame) -> DataFrame:
    """Swap location ids for zone keys; a null or unknown id gets a null key."""
    keys = bounded_broadcast(zone_key_map(dim))
    pu = keys.select(F.col("location_id").alias("_pu_id"), F.col("zone_sk").alias("pu_zone_sk"))
    do = keys.select(F.col("location_id").alias("_do_id"), F.col("zone_sk").alias("do_zone_sk"))
    out = silver.join(pu, silver["pu_location_id"] == pu["_pu_id"], "left")
    return out.join(do, out["do_location_id"] == do["_do_id"], "left")


def build_fact(silver: DataFrame, dim: DataFrame) -> DataFrame:
    """One fact row per silver row; no location ids or lineage are kept."""
    return lookup_zone_keys(silver, dim).select(*FACT_COLUMNS)


# Cross-check SQL (DuckDB dialect) for the dimension and the fact, as WITH-clause
# fragments following the lookup and silver fragments.
DIM_ZONE_SQL_CTE = """
dim_zone AS (
  SELECT CAST(dense_rank() OVER (ORDER BY location_id ASC NULLS LAST) AS BIGINT) AS zone_sk,
         location_id, borough, zone_name
  FROM lookup
)"""

FACT_TRIPS_SQL_CTE = """
zone_keys AS (SELECT DISTINCT location_id, zone_sk FROM dim_zone WHERE location_id IS NOT NULL),
fact AS (
  SELECT s.trip_hash, s.pickup_datetime, s.dropoff_datetime, s.service_type, s.passenger_count,
         s.trip_distance, s.fare_amount, s.tip_amount, s.total_amount,
         kp.zone_sk AS pu_zone_sk, kd.zone_sk AS do_zone_sk,
         s.pickup_borough, s.dropoff_borough, s.pickup_zone, s.dropoff_zone,
         s.rate_code_id, s.payment_type_id
  FROM silver s
  LEFT JOIN zone_keys kp ON s.pu_location_id = kp.location_id
  LEFT JOIN zone_keys kd ON s.do_location_id = kd.location_id
)"""
