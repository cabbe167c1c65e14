"""Silver: the unified, period-filtered, deduplicated and zone-enriched trip table."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from farebox.functions.expressions import in_valid_period, trip_hash, year_month
from farebox.operators.dedup import dedup_latest
from farebox.operators.merge import merge_into_table
from farebox.plans.staging import STAGED_COLUMNS
from farebox.session import bounded_broadcast, spread_small_input
from farebox.sources.lookup import unique_lookup

ZONE_COLUMNS = ["pickup_zone", "pickup_borough", "dropoff_zone", "dropoff_borough"]

SILVER_COLUMNS = (["trip_hash"] + STAGED_COLUMNS[:12] + ZONE_COLUMNS
                  + ["run_id", "ingest_ts", "src_year", "src_month", "src_file"])

TRIP_KEY = ["pickup_datetime", "dropoff_datetime", "pu_location_id", "do_location_id", "service_type"]

# Which version of a trip wins: latest ingest, then the largest amounts and
# distance, then every other column in output order; all descending, nulls last.
VERSION_ORDER = (["ingest_ts", "total_amount", "tip_amount", "trip_distance"]
                 + [c for c in SILVER_COLUMNS
                    if c not in ("trip_hash", "ingest_ts", "total_amount", "tip_amount", "trip_distance")
                    and c not in ZONE_COLUMNS])

# Silver is stored partitioned by these columns. The trip key contains the
# service and the pickup time, so a key never leaves its partition and a merge
# only rewrites the partitions its batch touches.
PARTITION_COLUMNS = ["service_type", "pickup_month"]


def with_trip_hash(staged: DataFrame) -> DataFrame:
    """Add the trip key (spreading a few-split input over all task slots first)."""
    return spread_small_input(staged).withColumn("trip_hash", trip_hash(*TRIP_KEY))


def valid_period(staged: DataFrame) -> DataFrame:
    return staged.filter(in_valid_period("pickup_datetime", "dropoff_datetime"))


def latest_versions(hashed: DataFrame, extra: tuple[str, ...] = (), within: tuple[str, ...] = ()) -> DataFrame:
    """One row per trip_hash, by the silver version order (extra columns break final ties)."""
    return dedup_latest(hashed, "trip_hash", VERSION_ORDER + list(extra), within)


def zone_names(lookup: DataFrame) -> DataFrame:
    """One lookup row per id (location_id, borough, zone_name), broadcast after a size check."""
    return bounded_broadcast(unique_lookup(lookup))


def enrich_zones(trips: DataFrame, lookup: DataFrame, names: DataFrame | None = None) -> DataFrame:
    """Add pickup and dropoff zone and borough names; unknown or null ids get nulls.

    The lookup is reduced to one row per id and broadcast after a size check,
    so the trips never shuffle for it and a repeated id cannot duplicate trips.
    ``names`` is a prepared ``zone_names(lookup)``, for callers enriching many batches.
    """
    z = names if names is not None else zone_names(lookup)
    pu = z.select(F.col("location_id").alias("_pu_id"), F.col("zone_name").alias("pickup_zone"),
                  F.col("borough").alias("pickup_borough"))
    do = z.select(F.col("location_id").alias("_do_id"), F.col("zone_name").alias("dropoff_zone"),
                  F.col("borough").alias("dropoff_borough"))
    out = trips.join(pu, trips["pu_location_id"] == pu["_pu_id"], "left")
    out = out.join(do, out["do_location_id"] == do["_do_id"], "left")
    return out.drop("_pu_id", "_do_id")


def silver_batch(staged: DataFrame, lookup: DataFrame, extra: tuple[str, ...] = (),
                 names: DataFrame | None = None, to_store: bool = False) -> DataFrame:
    """Period filter, trip key, latest version per key, zone names; silver layout.

    Deduplication runs before enrichment so the one shuffle carries the
    narrow staged rows; the names are a function of the ids, so the result is
    the same as enriching first. With ``to_store`` rows are dealt by service and pickup
    day instead of the key, which all versions of a trip share: they move without their
    key, and each task holds few months, so that the table is written without a second shuffle.
    """
    if not to_store:
        latest = latest_versions(with_trip_hash(valid_period(staged)), extra)
        return enrich_zones(latest, lookup, names).select(*SILVER_COLUMNS, *extra)
    dealt = valid_period(staged).withColumn("_pickup_day", F.to_date("pickup_datetime")).repartition("service_type", "_pickup_day")
    latest = latest_versions(dealt.withColumn("trip_hash", trip_hash(*TRIP_KEY)), extra, ("service_type", "_pickup_day"))
    return enrich_zones(latest, lookup, names).select(*SILVER_COLUMNS, *extra)


def build_silver(staged: DataFrame, lookup: DataFrame) -> DataFrame:
    """Full rebuild of silver from all staged rows."""
    return silver_batch(staged, lookup, to_store=True)


def merge_into_silver(path: str, batch: DataFrame, order: Sequence[str] | None = None, materialize: bool = True) -> dict:
    """Merge rows that ``silver_batch`` dealt ``to_store`` into the silver table by their trip key."""
    return merge_into_table(path, with_partition_columns(batch), "trip_hash", PARTITION_COLUMNS, order=order,
                            materialize_source=materialize, dealt=True, deal_by=F.to_date("pickup_datetime"))


def with_partition_columns(silver: DataFrame) -> DataFrame:
    """Add the storage partition column (pickup month as yyyy-MM)."""
    return silver.withColumn("pickup_month", year_month("pickup_datetime"))


# Cross-check SQL (DuckDB dialect) for silver, as a WITH-clause fragment that
# follows the staged and lookup fragments.
SILVER_TRIPS_SQL_CTE = """
hashed AS (
  SELECT md5(concat_ws('|',
           coalesce(strftime(pickup_datetime, '%Y-%m-%d %H:%M:%S.%g'), ''),
           coalesce(strftime(dropoff_datetime, '%Y-%m-%d %H:%M:%S.%g'), ''),
           coalesce(CAST(pu_location_id AS VARCHAR), ''),
           coalesce(CAST(do_location_id AS VARCHAR), ''),
           coalesce(service_type, ''))) AS trip_hash, *
  FROM staged
  WHERE pickup_datetime IS NOT NULL AND dropoff_datetime IS NOT NULL
    AND pickup_datetime BETWEEN TIMESTAMP '2009-01-01 00:00:00' AND TIMESTAMP '2025-12-31 00:00:00'
    AND dropoff_datetime BETWEEN TIMESTAMP '2009-01-01 00:00:00' AND TIMESTAMP '2025-12-31 00:00:00'
),
latest AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY trip_hash ORDER BY
      ingest_ts DESC NULLS LAST, total_amount DESC NULLS LAST, tip_amount DESC NULLS LAST,
      trip_distance DESC NULLS LAST, pickup_datetime DESC NULLS LAST, dropoff_datetime DESC NULLS LAST,
      passenger_count DESC NULLS LAST, rate_code_id DESC NULLS LAST, pu_location_id DESC NULLS LAST,
      do_location_id DESC NULLS LAST, payment_type_id DESC NULLS LAST, fare_amount DESC NULLS LAST,
      service_type DESC NULLS LAST, run_id DESC NULLS LAST, src_year DESC NULLS LAST,
      src_month DESC NULLS LAST, src_file DESC NULLS LAST) AS rn
    FROM hashed) WHERE rn = 1
),
silver AS (
  SELECT l.trip_hash, l.pickup_datetime, l.dropoff_datetime, l.passenger_count, l.trip_distance,
         l.rate_code_id, l.pu_location_id, l.do_location_id, l.payment_type_id, l.fare_amount,
         l.tip_amount, l.total_amount, l.service_type,
         zp.zone_name AS pickup_zone, zp.borough AS pickup_borough,
         zd.zone_name AS dropoff_zone, zd.borough AS dropoff_borough,
         l.run_id, l.ingest_ts, l.src_year, l.src_month, l.src_file
  FROM latest l
  LEFT JOIN zones zp ON l.pu_location_id = zp.location_id
  LEFT JOIN zones zd ON l.do_location_id = zd.location_id
)"""
