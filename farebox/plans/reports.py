"""Reports over the trip fact.

Each report is a pruned scan, an optional filter, a partial and final hash
aggregate around one small shuffle, and a sort of a small result. Money is
summed as exact decimals and rounded half away from zero only at the end.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from farebox.functions.expressions import (
    VALID_PERIOD_END, VALID_PERIOD_START, day_of_week, hour_band, hour_of_day, is_plausible,
    minutes_between, ntz_literal, rounded_count_share, rounded_mean_of_whole,
    rounded_money_mean, rounded_money_sum, safe_divide, year_month,
)
from farebox.operators.pivot import pivot_fill_zero

SERVICES = ["green", "yellow"]
FIRST_QUARTER = (dt.date(2019, 1, 1), dt.date(2019, 3, 31))


def prune_months(df: DataFrame, lo: dt.date, hi: dt.date) -> DataFrame:
    """On a table stored by pickup month, also filter the partition column so
    only the folders of the months in [lo, hi] are listed and read."""
    if "pickup_month" not in df.columns:
        return df
    return df.filter(F.col("pickup_month").between(f"{lo:%Y-%m}", f"{hi:%Y-%m}"))


def pickup_date_between(df: DataFrame, first: dt.date, last: dt.date) -> DataFrame:
    """Pickup date (time of day dropped) from ``first`` to ``last``: the whole last day counts."""
    lo = ntz_literal(dt.datetime.combine(first, dt.time()))
    hi = ntz_literal(dt.datetime.combine(last + dt.timedelta(days=1), dt.time()))
    return prune_months(df, first, last).filter((F.col("pickup_datetime") >= lo) & (F.col("pickup_datetime") < hi))


def pickup_time_between(df: DataFrame, lo: dt.datetime, hi: dt.datetime) -> DataFrame:
    """Pickup timestamp inside [lo, hi]: a date bound ends at 00:00:00 of its day."""
    return prune_months(df, lo.date(), hi.date()).filter(
        F.col("pickup_datetime").between(ntz_literal(lo), ntz_literal(hi)))


def monthly_revenue(fact: DataFrame, first: dt.date = FIRST_QUARTER[0],
                    last: dt.date = FIRST_QUARTER[1]) -> DataFrame:
    return (pickup_date_between(fact, first, last)
            .groupBy(year_month("pickup_datetime").alias("year_month"), "service_type")
            .agg(F.count(F.lit(1)).alias("trips"), rounded_money_sum("total_amount").alias("revenue"))
            .orderBy("year_month", "service_type"))


def borough_revenue(fact: DataFrame) -> DataFrame:
    return (fact.filter(F.col("pickup_borough").isNotNull())
            .groupBy(F.col("pickup_borough").alias("borough"), "service_type")
            .agg(rounded_money_sum("total_amount").alias("total_revenue"),
                 rounded_money_mean("tip_amount").alias("avg_tip"))
            .orderBy(F.desc("total_revenue"), "borough", "service_type"))


def with_minutes(fact: DataFrame) -> DataFrame:
    """Add wall-clock minutes, the plausibility flag and the pickup hour band."""
    m = minutes_between("pickup_datetime", "dropoff_datetime")
    return (fact.withColumn("minutes", m)
            .withColumn("plausible", is_plausible("trip_distance", F.col("minutes")))
            .withColumn("hour_band", hour_band("pickup_datetime")))


def speed_by_hour_band(fact: DataFrame) -> DataFrame:
    plausible = with_minutes(fact).filter("plausible")
    return (plausible.groupBy("hour_band", "service_type")
            .agg(rounded_mean_of_whole("minutes").alias("avg_minutes"),
                 F.round(F.avg(F.col("trip_distance") / F.col("minutes")) * 60, 2).alias("avg_speed"))
            .orderBy("hour_band", "service_type"))


def borough_hour_speed(fact: DataFrame) -> DataFrame:
    """Plausible trips, mean minutes and mean speed by pickup borough and pickup hour."""
    plausible = with_minutes(fact).filter(F.col("plausible") & F.col("pickup_borough").isNotNull())
    return (plausible.groupBy(F.col("pickup_borough").alias("borough"), hour_of_day("pickup_datetime").alias("hour"))
            .agg(F.count(F.lit(1)).alias("trips"),
                 rounded_mean_of_whole("minutes").alias("avg_minutes"),
                 F.round(F.avg(F.col("trip_distance") / F.col("minutes")) * 60, 2).alias("avg_speed"))
            .orderBy("borough", "hour"))


def top_pickup_zones(fact: DataFrame, k: int = 10) -> DataFrame:
    """The k busiest (zone text, service) groups; ties broken by zone, then service."""
    return (fact.filter(F.col("pickup_zone").isNotNull())
            .groupBy("pickup_zone", "service_type").agg(F.count(F.lit(1)).alias("trips"))
            .orderBy(F.desc("trips"), "pickup_zone", "service_type").limit(k))


def weekday_hour_demand(fact: DataFrame, lo: dt.datetime = dt.datetime(2019, 1, 1),
                        hi: dt.datetime = dt.datetime(2019, 3, 31)) -> DataFrame:
    return (pickup_time_between(fact, lo, hi)
            .groupBy(day_of_week("pickup_datetime").alias("day_of_week"),
                     hour_of_day("pickup_datetime").alias("hour"))
            .agg(F.count(F.lit(1)).alias("trips"))
            .orderBy("day_of_week", "hour"))


def monthly_trips_pivot(fact: DataFrame) -> DataFrame:
    return pivot_fill_zero(monthly_revenue(fact), "year_month", "service_type", SERVICES, "trips") \
        .orderBy("year_month")


def borough_revenue_pivot(fact: DataFrame) -> DataFrame:
    wide = pivot_fill_zero(borough_revenue(fact), "borough", "service_type", SERVICES, "total_revenue")
    return wide.select("borough", *[F.col(s).cast("double").alias(s) for s in SERVICES]).orderBy("borough")


def speed_pivot(fact: DataFrame) -> DataFrame:
    wide = pivot_fill_zero(speed_by_hour_band(fact), "hour_band", "service_type", SERVICES, "avg_speed")
    return wide.select("hour_band", *[F.col(s).cast("double").alias(s) for s in SERVICES]).orderBy("hour_band")


def demand_matrix(fact: DataFrame) -> DataFrame:
    """Weekday by hour; always 24 hour columns h00..h23."""
    hours = list(range(24))
    return pivot_fill_zero(weekday_hour_demand(fact), "day_of_week", "hour", hours, "trips",
                           [f"h{h:02d}" for h in hours]).orderBy("day_of_week")


def fact_profile(fact: DataFrame) -> DataFrame:
    return fact.agg(F.count(F.lit(1)).alias("rows_total"),
                    F.min("pickup_datetime").alias("min_dt"), F.max("pickup_datetime").alias("max_dt"))


def trips_per_service(fact: DataFrame) -> DataFrame:
    return fact.groupBy("service_type").agg(F.count(F.lit(1)).alias("trips")).orderBy("service_type")


def layer_reconciliation(silver: DataFrame, fact: DataFrame) -> DataFrame:
    """Silver and fact counts per service, the fact's pickup range and two verdicts."""
    s = silver.groupBy("service_type").agg(F.count(F.lit(1)).alias("silver_rows"))
    f = fact.groupBy("service_type").agg(F.count(F.lit(1)).alias("fact_rows"),
                                         F.min("pickup_datetime").alias("min_pickup"),
                                         F.max("pickup_datetime").alias("max_pickup"))
    lo, hi = ntz_literal(VALID_PERIOD_START), ntz_literal(VALID_PERIOD_END)
    j = s.join(f, "service_type", "left")
    return (j.select(
        "service_type", "silver_rows",
        F.coalesce(F.col("fact_rows"), F.lit(0)).alias("fact_rows"), "min_pickup", "max_pickup",
        (F.col("silver_rows") == F.coalesce(F.col("fact_rows"), F.lit(0))).alias("counts_match"),
        F.coalesce(F.col("min_pickup").between(lo, hi) & F.col("max_pickup").between(lo, hi),
                   F.lit(False)).alias("in_bounds"))
        .orderBy("service_type"))


def borough_flows(fact: DataFrame) -> DataFrame:
    return (fact.filter(F.col("pickup_borough").isNotNull() & F.col("dropoff_borough").isNotNull())
            .groupBy("pickup_borough", "dropoff_borough", "service_type")
            .agg(F.count(F.lit(1)).alias("trips"), rounded_money_sum("total_amount").alias("revenue"))
            .orderBy("pickup_borough", "dropoff_borough", "service_type"))


def hourly_zone_demand(fact: DataFrame) -> DataFrame:
    return (fact.filter(F.col("pickup_zone").isNotNull())
            .groupBy("pickup_zone", hour_of_day("pickup_datetime").alias("hour"))
            .agg(F.count(F.lit(1)).alias("trips"))
            .orderBy("pickup_zone", "hour"))


def payment_type_mix(fact: DataFrame) -> DataFrame:
    return (fact.groupBy("service_type", "payment_type_id")
            .agg(F.count(F.lit(1)).alias("trips"), rounded_money_sum("total_amount").alias("revenue"),
                 rounded_money_mean("tip_amount").alias("avg_tip"))
            .orderBy("service_type", F.asc_nulls_first("payment_type_id")))


def tip_rate_by_borough(fact: DataFrame, card_type: int = 1) -> DataFrame:
    """Mean of per-trip tip / fare over card trips; zero or null fares give no ratio."""
    card = fact.filter((F.col("payment_type_id") == card_type) & F.col("pickup_borough").isNotNull())
    ratio = safe_divide("tip_amount", "fare_amount")
    return (card.groupBy(F.col("pickup_borough").alias("borough"), "service_type")
            .agg(F.count(F.lit(1)).alias("trips"), F.round(F.avg(ratio), 4).alias("tip_rate"))
            .orderBy("borough", "service_type"))


def trip_distance_histogram(fact: DataFrame, top: int = 50) -> DataFrame:
    d = F.col("trip_distance")
    bucket = F.when(d < 0, F.lit(-1)).otherwise(F.least(F.floor(d), F.lit(top))).cast("long")
    return (fact.groupBy("service_type", bucket.alias("bucket"))
            .agg(F.count(F.lit(1)).alias("trips"))
            .orderBy("service_type", F.asc_nulls_first("bucket")))


def daily_revenue(fact: DataFrame) -> DataFrame:
    return (fact.groupBy(F.col("pickup_datetime").cast("date").alias("pickup_date"), "service_type")
            .agg(F.count(F.lit(1)).alias("trips"), rounded_money_sum("total_amount").alias("revenue"))
            .orderBy("pickup_date", "service_type"))


def trip_minutes(fact: DataFrame) -> DataFrame:
    return with_minutes(fact).select("trip_hash", "minutes", "plausible")


def plausible_trip_share(fact: DataFrame) -> DataFrame:
    m = with_minutes(fact)
    return (m.groupBy("service_type", "hour_band")
            .agg(F.count(F.lit(1)).alias("trips"), F.count_if("plausible").alias("plausible_trips"))
            .withColumn("share", rounded_count_share(F.col("plausible_trips"), F.col("trips")))
            .orderBy("service_type", "hour_band"))


def approx_fare_quantiles(fact: DataFrame, accuracy: int = 10000) -> DataFrame:
    """p50/p90/p99 of total_amount per service; rank error about 1/accuracy."""
    q = F.percentile_approx("total_amount", [0.5, 0.9, 0.99], accuracy)
    return (fact.filter(F.col("total_amount").isNotNull())
            .groupBy("service_type").agg(q.alias("q"))
            .select("service_type", *[F.col("q")[i].alias(n) for i, n in enumerate(["p50", "p90", "p99"])])
            .orderBy("service_type"))


def approx_duration_quantiles(fact: DataFrame, accuracy: int = 10000) -> DataFrame:
    q = F.percentile_approx(F.col("minutes").cast("double"), [0.5, 0.9], accuracy)
    return (with_minutes(fact).filter("plausible")
            .groupBy("service_type", "hour_band").agg(q.alias("q"))
            .select("service_type", "hour_band", F.col("q")[0].alias("p50"), F.col("q")[1].alias("p90"))
            .orderBy("service_type", "hour_band"))


def _with_fact(select: str) -> str:
    from farebox.plans.pipeline import PIPELINE_SQL_WITH
    return PIPELINE_SQL_WITH + ",\n" + select


# Cross-check SQL (DuckDB dialect) for each report, over the raw tables. Money is
# summed as DECIMAL and means are rounded half away from zero in integer
# arithmetic, matching the Spark plans.
_MINUTES = "date_diff('minute', pickup_datetime, dropoff_datetime)"
_BAND = ("CASE WHEN hour(pickup_datetime) BETWEEN 0 AND 5 THEN '00-05' "
         "WHEN hour(pickup_datetime) BETWEEN 6 AND 11 THEN '06-11' "
         "WHEN hour(pickup_datetime) BETWEEN 12 AND 17 THEN '12-17' ELSE '18-23' END")

MONTHLY_REVENUE_SQL = _with_fact("""
r AS (
  SELECT strftime(pickup_datetime, '%Y-%m') AS year_month, service_type, count(*) AS trips,
         CAST(round(sum(CAST(total_amount AS DECIMAL(18,2))), 2) AS DOUBLE) AS revenue
  FROM fact WHERE CAST(pickup_datetime AS DATE) BETWEEN DATE '2019-01-01' AND DATE '2019-03-31'
  GROUP BY 1, 2)
SELECT * FROM r ORDER BY year_month, service_type""")

BOROUGH_REVENUE_SQL = _with_fact("""
r AS (
  SELECT pickup_borough AS borough, service_type,
         CAST(round(sum(CAST(total_amount AS DECIMAL(18,2))), 2) AS DOUBLE) AS total_revenue,
         CASE WHEN count(tip_amount) = 0 THEN NULL ELSE
           sign(sum(CAST(CAST(tip_amount AS DECIMAL(18,2)) * 100 AS BIGINT)))
           * ((2 * abs(sum(CAST(CAST(tip_amount AS DECIMAL(18,2)) * 100 AS BIGINT))) + count(tip_amount))
              // (2 * count(tip_amount))) / 100.0 END AS avg_tip
  FROM fact WHERE pickup_borough IS NOT NULL GROUP BY 1, 2)
SELECT borough, service_type, total_revenue, CAST(avg_tip AS DOUBLE) AS avg_tip FROM r
ORDER BY total_revenue DESC, borough, service_type""")

SPEED_BY_HOUR_BAND_SQL = _with_fact(f"""
m AS (SELECT *, {_MINUTES} AS minutes, {_BAND} AS hour_band FROM fact),
p AS (SELECT * FROM m WHERE trip_distance > 0 AND minutes BETWEEN 1 AND 120)
SELECT hour_band, service_type,
       CAST(sign(sum(minutes)) * ((2 * abs(sum(minutes)) * 100 + count(*)) // (2 * count(*))) / 100.0
            AS DOUBLE) AS avg_minutes,
       round(avg(trip_distance / minutes) * 60, 2) AS avg_speed
FROM p GROUP BY 1, 2 ORDER BY 1, 2""")

TOP_PICKUP_ZONES_SQL = _with_fact("""
r AS (SELECT pickup_zone, service_type, count(*) AS trips FROM fact
      WHERE pickup_zone IS NOT NULL GROUP BY 1, 2)
SELECT * FROM r ORDER BY trips DESC, pickup_zone, service_type LIMIT 10""")

WEEKDAY_HOUR_DEMAND_SQL = _with_fact("""
r AS (SELECT CAST(dayofweek(pickup_datetime) AS BIGINT) AS day_of_week,
             CAST(hour(pickup_datetime) AS BIGINT) AS hour, count(*) AS trips
      FROM fact WHERE pickup_datetime BETWEEN TIMESTAMP '2019-01-01 00:00:00'
                                          AND TIMESTAMP '2019-03-31 00:00:00'
      GROUP BY 1, 2)
SELECT * FROM r ORDER BY 1, 2""")

FACT_PROFILE_SQL = _with_fact("""
r AS (SELECT count(*) AS rows_total, min(pickup_datetime) AS min_dt, max(pickup_datetime) AS max_dt
      FROM fact)
SELECT * FROM r""")

TRIPS_PER_SERVICE_SQL = _with_fact("""
r AS (SELECT service_type, count(*) AS trips FROM fact GROUP BY 1)
SELECT * FROM r ORDER BY 1""")

BOROUGH_FLOWS_SQL = _with_fact("""
r AS (SELECT pickup_borough, dropoff_borough, service_type, count(*) AS trips,
             CAST(round(sum(CAST(total_amount AS DECIMAL(18,2))), 2) AS DOUBLE) AS revenue
      FROM fact WHERE pickup_borough IS NOT NULL AND dropoff_borough IS NOT NULL GROUP BY 1, 2, 3)
SELECT * FROM r ORDER BY 1, 2, 3""")

HOURLY_ZONE_DEMAND_SQL = _with_fact("""
r AS (SELECT pickup_zone, CAST(hour(pickup_datetime) AS BIGINT) AS hour, count(*) AS trips
      FROM fact WHERE pickup_zone IS NOT NULL GROUP BY 1, 2)
SELECT * FROM r ORDER BY 1, 2""")

PAYMENT_TYPE_MIX_SQL = _with_fact("""
r AS (
  SELECT service_type, payment_type_id, count(*) AS trips,
         CAST(round(sum(CAST(total_amount AS DECIMAL(18,2))), 2) AS DOUBLE) AS revenue,
         CASE WHEN count(tip_amount) = 0 THEN NULL ELSE
           sign(sum(CAST(CAST(tip_amount AS DECIMAL(18,2)) * 100 AS BIGINT)))
           * ((2 * abs(sum(CAST(CAST(tip_amount AS DECIMAL(18,2)) * 100 AS BIGINT))) + count(tip_amount))
              // (2 * count(tip_amount))) / 100.0 END AS avg_tip
  FROM fact GROUP BY 1, 2)
SELECT service_type, payment_type_id, trips, revenue, CAST(avg_tip AS DOUBLE) AS avg_tip FROM r
ORDER BY 1, 2 NULLS FIRST""")

TIP_RATE_BY_BOROUGH_SQL = _with_fact("""
r AS (SELECT pickup_borough AS borough, service_type, count(*) AS trips,
             round(avg(CASE WHEN fare_amount <> 0 AND tip_amount IS NOT NULL
                            THEN tip_amount / fare_amount END), 4) AS tip_rate
      FROM fact WHERE payment_type_id = 1 AND pickup_borough IS NOT NULL GROUP BY 1, 2)
SELECT * FROM r ORDER BY 1, 2""")

TRIP_DISTANCE_HISTOGRAM_SQL = _with_fact("""
r AS (SELECT service_type,
             CAST(CASE WHEN trip_distance < 0 THEN -1 ELSE least(floor(trip_distance), 50) END AS BIGINT)
               AS bucket,
             count(*) AS trips
      FROM fact GROUP BY 1, 2)
SELECT * FROM r ORDER BY 1, 2 NULLS FIRST""")

DAILY_REVENUE_SQL = _with_fact("""
r AS (SELECT CAST(pickup_datetime AS DATE) AS pickup_date, service_type, count(*) AS trips,
             CAST(round(sum(CAST(total_amount AS DECIMAL(18,2))), 2) AS DOUBLE) AS revenue
      FROM fact GROUP BY 1, 2)
SELECT * FROM r ORDER BY 1, 2""")

TRIP_MINUTES_SQL = _with_fact(f"""
r AS (SELECT trip_hash, {_MINUTES} AS minutes,
             coalesce(trip_distance > 0 AND {_MINUTES} BETWEEN 1 AND 120, false) AS plausible
      FROM fact)
SELECT * FROM r""")

PLAUSIBLE_TRIP_SHARE_SQL = _with_fact(f"""
m AS (SELECT service_type, {_BAND} AS hour_band,
             coalesce(trip_distance > 0 AND {_MINUTES} BETWEEN 1 AND 120, false) AS plausible
      FROM fact),
r AS (SELECT service_type, hour_band, count(*) AS trips, count(*) FILTER (WHERE plausible) AS plausible_trips
      FROM m GROUP BY 1, 2)
SELECT *, CAST(((2 * plausible_trips * 10000 + trips) // (2 * trips)) / 10000.0 AS DOUBLE) AS share
FROM r ORDER BY 1, 2""")

MONTHLY_TRIPS_PIVOT_SQL = _with_fact("""
r AS (SELECT strftime(pickup_datetime, '%Y-%m') AS year_month, service_type, count(*) AS trips
      FROM fact WHERE CAST(pickup_datetime AS DATE) BETWEEN DATE '2019-01-01' AND DATE '2019-03-31'
      GROUP BY 1, 2)
SELECT year_month,
       coalesce(max(trips) FILTER (WHERE service_type = 'green'), 0) AS green,
       coalesce(max(trips) FILTER (WHERE service_type = 'yellow'), 0) AS yellow
FROM r GROUP BY 1 ORDER BY 1""")

BOROUGH_REVENUE_PIVOT_SQL = _with_fact("""
r AS (SELECT pickup_borough AS borough, service_type,
             CAST(round(sum(CAST(total_amount AS DECIMAL(18,2))), 2) AS DOUBLE) AS total_revenue
      FROM fact WHERE pickup_borough IS NOT NULL GROUP BY 1, 2)
SELECT borough,
       coalesce(max(total_revenue) FILTER (WHERE service_type = 'green'), 0.0) AS green,
       coalesce(max(total_revenue) FILTER (WHERE service_type = 'yellow'), 0.0) AS yellow
FROM r GROUP BY 1 ORDER BY 1""")

SPEED_PIVOT_SQL = _with_fact(f"""
m AS (SELECT *, {_MINUTES} AS minutes, {_BAND} AS hour_band FROM fact),
r AS (SELECT hour_band, service_type, round(avg(trip_distance / minutes) * 60, 2) AS avg_speed
      FROM m WHERE trip_distance > 0 AND minutes BETWEEN 1 AND 120 GROUP BY 1, 2)
SELECT hour_band,
       coalesce(max(avg_speed) FILTER (WHERE service_type = 'green'), 0.0) AS green,
       coalesce(max(avg_speed) FILTER (WHERE service_type = 'yellow'), 0.0) AS yellow
FROM r GROUP BY 1 ORDER BY 1""")

DEMAND_MATRIX_SQL = _with_fact("""
r AS (SELECT CAST(dayofweek(pickup_datetime) AS BIGINT) AS day_of_week,
             CAST(hour(pickup_datetime) AS BIGINT) AS hour, count(*) AS trips
      FROM fact WHERE pickup_datetime BETWEEN TIMESTAMP '2019-01-01 00:00:00'
                                          AND TIMESTAMP '2019-03-31 00:00:00'
      GROUP BY 1, 2)
SELECT day_of_week, """ + ", ".join(
    f"coalesce(max(trips) FILTER (WHERE hour = {h}), 0) AS h{h:02d}" for h in range(24)) + """
FROM r GROUP BY 1 ORDER BY 1""")

LAYER_RECONCILIATION_SQL = _with_fact("""
s AS (SELECT service_type, count(*) AS silver_rows FROM silver GROUP BY 1),
f AS (SELECT service_type, count(*) AS fact_rows, min(pickup_datetime) AS min_pickup,
             max(pickup_datetime) AS max_pickup FROM fact GROUP BY 1)
SELECT s.service_type, s.silver_rows, coalesce(f.fact_rows, 0) AS fact_rows, f.min_pickup, f.max_pickup,
       s.silver_rows = coalesce(f.fact_rows, 0) AS counts_match,
       coalesce(f.min_pickup BETWEEN TIMESTAMP '2009-01-01 00:00:00' AND TIMESTAMP '2025-12-31 00:00:00'
            AND f.max_pickup BETWEEN TIMESTAMP '2009-01-01 00:00:00' AND TIMESTAMP '2025-12-31 00:00:00',
                false) AS in_bounds
FROM s LEFT JOIN f USING (service_type) ORDER BY 1""")

BOROUGH_HOUR_SPEED_SQL = _with_fact(f"""
m AS (SELECT *, {_MINUTES} AS minutes FROM fact),
p AS (SELECT * FROM m WHERE trip_distance > 0 AND minutes BETWEEN 1 AND 120 AND pickup_borough IS NOT NULL)
SELECT pickup_borough AS borough, CAST(hour(pickup_datetime) AS BIGINT) AS hour, count(*) AS trips,
       CAST(sign(sum(minutes)) * ((2 * abs(sum(minutes)) * 100 + count(*)) // (2 * count(*))) / 100.0
            AS DOUBLE) AS avg_minutes,
       round(avg(trip_distance / minutes) * 60, 2) AS avg_speed
FROM p GROUP BY 1, 2 ORDER BY 1, 2""")
