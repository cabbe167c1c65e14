"""Where revenue comes from: its components, and charges that were reversed later."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from farebox.functions.expressions import money, year_month
from farebox.plans.pipeline import PIPELINE_SQL_WITH, TripPipeline
from farebox.plans.silver import latest_versions, valid_period, with_trip_hash
from farebox.plans.staging import stage_raw

# Amounts that only the raw records hold. Of records that are the same in all staged columns, the one with the largest counts.
RAW_AMOUNTS = ["extra", "mta_tax", "tolls_amount", "improvement_surcharge", "congestion_surcharge", "airport_fee", "ehail_fee"]
COMMON_COMPONENTS = ["fare_amount", "extra", "mta_tax", "tip_amount", "tolls_amount", "improvement_surcharge", "congestion_surcharge"]
COMPONENTS = {"yellow": [*COMMON_COMPONENTS, "airport_fee"], "green": [*COMMON_COMPONENTS, "ehail_fee"]}


def trips_with_amounts(p: TripPipeline) -> DataFrame:
    """The latest version of every trip with all amounts of its raw record; amounts that a feed lacks are null."""
    parts = []
    for service in COMPONENTS:
        raw = p.raw(service)
        held = tuple((c, c) for c in RAW_AMOUNTS if c in raw.columns)
        parts.append(stage_raw(raw, service, p.files, held))
    staged = reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), parts)
    for c in set(RAW_AMOUNTS) - set(staged.columns):
        staged = staged.withColumn(c, F.lit(None).cast("double"))
    return latest_versions(with_trip_hash(valid_period(staged)), tuple(RAW_AMOUNTS))


def revenue_by_component(trips: DataFrame) -> DataFrame:
    """Per service, pickup month and component: its sum, and the trips in which it is neither null nor zero.

    ``unexplained`` is what a trip's total has beyond its components. All components are summed side by side in one pass, and
    only the finished sums become rows of their own. A component without any value sums to 0.
    """
    value = lambda c: F.coalesce(money(c), F.lit(0).cast("decimal(18,2)"))
    listed = {s: reduce(lambda a, b: a + b, map(value, names)) for s, names in COMPONENTS.items()}
    parts = F.when(F.col("service_type") == "yellow", listed["yellow"]).otherwise(listed["green"])
    names = [*dict.fromkeys(sum(COMPONENTS.values(), [])), "unexplained"]
    rows = trips.withColumn("unexplained", value("total_amount") - parts)
    sums = rows.groupBy("service_type", year_month("pickup_datetime").alias("year_month")).agg(
        *[F.struct(F.lit(c).alias("component"), F.round(F.sum(value(c)), 2).cast("double").alias("amount"),
                   F.count_if(money(c) != 0).alias("trips")).alias(c) for c in names])
    own = F.when(F.col("service_type") == "yellow", F.array(*COMPONENTS["yellow"], "unexplained")).otherwise(
        F.array(*COMPONENTS["green"], "unexplained"))
    return sums.select("service_type", "year_month", F.inline(own)).orderBy("service_type", "year_month", "component")


def settled_revenue(staged: DataFrame) -> DataFrame:
    """Reported revenue per service and pickup month, and what is left without trips that were charged and then reversed.

    A trip is void if any of its records has exactly the opposite of the amount it is reported with. Both records then share the
    trip and the size of the amount, so the first grouping finds such pairs, and the second the version that is reported. Both
    combine before they shuffle, however often a trip was sent.
    """
    versions = with_trip_hash(valid_period(staged)).select(
        "trip_hash", "service_type", year_month("pickup_datetime").alias("year_month"), "ingest_ts", money("total_amount").alias("amount"))
    trip = ["trip_hash", "service_type", "year_month"]
    sizes = versions.groupBy(*trip, F.abs("amount").alias("size")).agg(
        F.max(F.struct("ingest_ts", "amount")).alias("latest"),
        (F.coalesce(F.max(F.col("amount") > 0) & F.max(F.col("amount") < 0), F.lit(False))).alias("void"))
    trips = sizes.groupBy(*trip).agg(F.max(F.struct("latest", "void")).alias("t")).select(
        "service_type", "year_month", F.coalesce("t.latest.amount", F.lit(0)).alias("amount"), "t.void")
    total = lambda amount: F.round(F.coalesce(F.sum(amount), F.lit(0)), 2).cast("double")
    return (trips.groupBy("service_type", "year_month")
            .agg(F.count(F.lit(1)).alias("trips"), F.count_if("void").alias("void_trips"), total(F.col("amount")).alias("reported_revenue"),
                 total(F.when(~F.col("void"), F.col("amount"))).alias("settled_revenue"))
            .orderBy("service_type", "year_month"))


# Cross-check SQL (DuckDB dialect). The first finds each trip's raw record again by comparing all staged columns.
REVENUE_BY_COMPONENT_SQL = PIPELINE_SQL_WITH + """,
raw AS (
  SELECT 'yellow' AS service_type, coalesce(tpep_pickup_datetime, pickup_datetime) AS p, coalesce(tpep_dropoff_datetime, dropoff_datetime) AS d,
         extra, mta_tax, tolls_amount, improvement_surcharge, congestion_surcharge, airport_fee, CAST(NULL AS DOUBLE) AS ehail_fee,
         passenger_count, trip_distance, RatecodeID, PULocationID, DOLocationID, payment_type, fare_amount, tip_amount, total_amount, src_file
  FROM yellow_trips
  UNION ALL
  SELECT 'green', lpep_pickup_datetime, lpep_dropoff_datetime,
         extra, mta_tax, tolls_amount, improvement_surcharge, congestion_surcharge, NULL, ehail_fee,
         passenger_count, trip_distance, RatecodeID, PULocationID, DOLocationID, payment_type, fare_amount, tip_amount, total_amount, src_file
  FROM green_trips),
matched AS (
  SELECT s.*, r.extra, r.mta_tax, r.tolls_amount, r.improvement_surcharge, r.congestion_surcharge, r.airport_fee, r.ehail_fee,
         row_number() OVER (PARTITION BY s.trip_hash ORDER BY r.extra DESC NULLS LAST, r.mta_tax DESC NULLS LAST, r.tolls_amount DESC NULLS LAST,
           r.improvement_surcharge DESC NULLS LAST, r.congestion_surcharge DESC NULLS LAST, r.airport_fee DESC NULLS LAST, r.ehail_fee DESC NULLS LAST) AS rn
  FROM silver s JOIN raw r ON s.src_file = r.src_file AND s.service_type = r.service_type AND s.pickup_datetime = r.p AND s.dropoff_datetime = r.d
   AND s.passenger_count IS NOT DISTINCT FROM CAST(round(r.passenger_count) AS BIGINT) AND s.trip_distance IS NOT DISTINCT FROM r.trip_distance
   AND s.rate_code_id IS NOT DISTINCT FROM CAST(round(r.RatecodeID) AS BIGINT) AND s.pu_location_id IS NOT DISTINCT FROM r.PULocationID
   AND s.do_location_id IS NOT DISTINCT FROM r.DOLocationID AND s.payment_type_id IS NOT DISTINCT FROM CAST(round(r.payment_type) AS BIGINT)
   AND s.fare_amount IS NOT DISTINCT FROM r.fare_amount AND s.tip_amount IS NOT DISTINCT FROM r.tip_amount
   AND s.total_amount IS NOT DISTINCT FROM r.total_amount),
parts AS (
  SELECT service_type, strftime(pickup_datetime, '%Y-%m') AS year_month, total_amount, unnest([
    {'c': 'fare_amount', 'v': fare_amount}, {'c': 'extra', 'v': extra}, {'c': 'mta_tax', 'v': mta_tax}, {'c': 'tip_amount', 'v': tip_amount},
    {'c': 'tolls_amount', 'v': tolls_amount}, {'c': 'improvement_surcharge', 'v': improvement_surcharge},
    {'c': 'congestion_surcharge', 'v': congestion_surcharge}, {'c': 'airport_fee', 'v': airport_fee}, {'c': 'ehail_fee', 'v': ehail_fee},
    {'c': 'unexplained', 'v': round(coalesce(total_amount, 0) - coalesce(fare_amount, 0) - coalesce(extra, 0) - coalesce(mta_tax, 0)
       - coalesce(tip_amount, 0) - coalesce(tolls_amount, 0) - coalesce(improvement_surcharge, 0) - coalesce(congestion_surcharge, 0)
       - coalesce(airport_fee, 0) - coalesce(ehail_fee, 0), 2)}]) AS x
  FROM matched WHERE rn = 1)
SELECT service_type, year_month, x.c AS component, CAST(sum(CAST(coalesce(x.v, 0) AS DECIMAL(18, 2))) AS DOUBLE) AS amount,
       count(*) FILTER (WHERE x.v <> 0) AS trips
FROM parts WHERE x.c <> CASE service_type WHEN 'yellow' THEN 'ehail_fee' ELSE 'airport_fee' END
GROUP BY 1, 2, 3 ORDER BY 1, 2, 3"""

SETTLED_REVENUE_SQL = PIPELINE_SQL_WITH + """,
v AS (SELECT service_type, strftime(pickup_datetime, '%Y-%m') AS year_month, CAST(coalesce(total_amount, 0) AS DECIMAL(18, 2)) AS amount,
             coalesce(total_amount, 0) <> 0 AND EXISTS (SELECT 1 FROM hashed h WHERE h.trip_hash = s.trip_hash AND h.total_amount = -s.total_amount) AS void
      FROM silver s)
SELECT service_type, year_month, count(*) AS trips, count(*) FILTER (WHERE void) AS void_trips, CAST(sum(amount) AS DOUBLE) AS reported_revenue,
       CAST(coalesce(sum(amount) FILTER (WHERE NOT void), 0) AS DOUBLE) AS settled_revenue
FROM v GROUP BY 1, 2 ORDER BY 1, 2"""
