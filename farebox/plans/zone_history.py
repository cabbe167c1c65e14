"""Every version of the zone lookup with the time it was in force, and trips named as their zones were called then."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from farebox.functions.expressions import ntz_literal
from farebox.operators.merge import read_if_exists
from farebox.plans.pipeline import PIPELINE_SQL_WITH
from farebox.session import bounded_broadcast, cut_lineage
from farebox.sources.lookup import LOOKUP_SQL_CTE, unique_lookup

# A null start means since ever, a null end means until further notice.
HISTORY_COLUMNS = ["location_id", "zone_name", "borough", "valid_from", "valid_to"]


def in_force(at: Column) -> Column:
    """Whether a row of the history holds at a time."""
    return (F.col("valid_from").isNull() | (F.col("valid_from") <= at)) & (F.col("valid_to").isNull() | (at < F.col("valid_to")))


def with_revision(history: DataFrame, lookup: DataFrame, since: dt.datetime | None) -> DataFrame:
    """The history once ``lookup`` is in force from ``since``; what an earlier revision of that time said is replaced.

    Zones with the same name and borough keep their row. Others end, and changed and new ones get a row that begins.
    """
    start = F.lit(None).cast("timestamp_ntz") if since is None else ntz_literal(since)
    older = history.filter(F.lit(False) if since is None else F.col("valid_from").isNull() | (F.col("valid_from") < start))
    ended = older.filter(F.col("valid_to") < start)
    current = older.filter(F.col("valid_to").isNull() | (F.col("valid_to") >= start)).alias("o")
    new = unique_lookup(lookup).alias("n")
    same = ((F.col("o.location_id") == F.col("n.location_id")) & F.col("o.zone_name").eqNullSafe(F.col("n.zone_name"))
            & F.col("o.borough").eqNullSafe(F.col("n.borough")))
    met = current.join(new, same, "full")
    stays, gone = F.col("o.location_id").isNotNull(), F.col("n.location_id").isNull()
    return ended.unionByName(met.select(
        *[F.coalesce(f"o.{c}", f"n.{c}").alias(c) for c in ("location_id", "zone_name", "borough")],
        F.when(stays, F.col("o.valid_from")).otherwise(start).alias("valid_from"), F.when(gone, start).alias("valid_to")))


def store_revision(spark: SparkSession, path: str, lookup: DataFrame, since: dt.datetime | None = None) -> DataFrame:
    """Bring the stored history up to date with a lookup in force from ``since`` on (null: since ever) and return it.

    Storing the same revision again changes nothing. A different one can't be put in before revisions that are stored already.
    """
    stored = read_if_exists(spark, path)
    if stored is None:
        stored = spark.createDataFrame([], "location_id long, zone_name string, borough string, valid_from timestamp_ntz, valid_to timestamp_ntz")
    start = F.lit(None).cast("timestamp_ntz") if since is None else ntz_literal(since)
    later = lambda c: F.col(c).isNotNull() if since is None else F.col(c) > start
    if not stored.filter(later("valid_from") | later("valid_to")).isEmpty():
        then = stored.filter(F.col("valid_from").isNull() if since is None else in_force(start)).select("location_id", "borough", "zone_name")
        new = unique_lookup(lookup)
        if then.exceptAll(new).isEmpty() and new.exceptAll(then).isEmpty():
            return stored
        raise ValueError(f"revisions later than {since} are stored already")
    cut_lineage(with_revision(stored, lookup, since).select(*HISTORY_COLUMNS).coalesce(1)).write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


def named_as_of_pickup(trips: DataFrame, history: DataFrame) -> DataFrame:
    """``trip_hash`` and the names and boroughs of both zones as in force when the trip began.

    One row of an id's history holds at a time, so no trip is doubled. The history is broadcast once its size is checked.
    """
    names, out = bounded_broadcast(history), trips
    for end, key in (("pickup", "pu_location_id"), ("dropoff", "do_location_id")):
        z = names.select(F.col("location_id").alias("_id"), F.col("zone_name").alias(f"{end}_zone"), F.col("borough").alias(f"{end}_borough"),
                         "valid_from", "valid_to")
        out = out.join(z, (F.col(key) == F.col("_id")) & in_force(F.col("pickup_datetime")), "left").drop("_id", "valid_from", "valid_to")
    return out.select("trip_hash", "pickup_zone", "pickup_borough", "dropoff_zone", "dropoff_borough")


# Cross-check SQL (DuckDB dialect): both lookups joined and one of them chosen by the pickup time.
ZONES_AS_OF_PICKUP_SQL = (PIPELINE_SQL_WITH + ","
                          + LOOKUP_SQL_CTE.format(table="taxi_zones_revised").replace("lookup", "later_lookup").replace("zones AS (", "later_zones AS (")
                          + """
SELECT s.trip_hash,
       CASE WHEN late THEN p.zone_name ELSE s.pickup_zone END AS pickup_zone, CASE WHEN late THEN p.borough ELSE s.pickup_borough END AS pickup_borough,
       CASE WHEN late THEN d.zone_name ELSE s.dropoff_zone END AS dropoff_zone, CASE WHEN late THEN d.borough ELSE s.dropoff_borough END AS dropoff_borough
FROM (SELECT *, pickup_datetime >= TIMESTAMP '2019-04-01 00:00:00' AS late FROM silver) s
LEFT JOIN later_zones p ON s.pu_location_id = p.location_id LEFT JOIN later_zones d ON s.do_location_id = d.location_id""")
