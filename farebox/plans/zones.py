"""Zone reports: flows between pairs of zones, and where taxis pile up or run short."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from farebox.functions.expressions import hour_start, rounded_mean_of_whole, rounded_money_sum
from farebox.plans.pipeline import PIPELINE_SQL_WITH
from farebox.plans.reports import with_minutes


def zone_pair_flows(fact: DataFrame) -> DataFrame:
    """Trips, revenue and mean plausible minutes from each named pickup zone to each named dropoff zone."""
    named = with_minutes(fact).filter(F.col("pickup_zone").isNotNull() & F.col("dropoff_zone").isNotNull())
    return (named.withColumn("plausible_minutes", F.when(F.col("plausible"), F.col("minutes")))
            .groupBy("pickup_zone", "dropoff_zone")
            .agg(F.count(F.lit(1)).alias("trips"), rounded_money_sum("total_amount").alias("revenue"),
                 rounded_mean_of_whole("plausible_minutes").alias("avg_minutes"))
            .orderBy("pickup_zone", "dropoff_zone"))


def zone_taxi_balance(silver: DataFrame) -> DataFrame:
    """Per zone and hour, taxis that left and arrived, and their balance since midnight.

    Every trip takes a taxi out of its pickup zone and brings one into its dropoff zone, each in its own wall-clock hour. Both
    ends are counted in one pass; the running total then reads at most 24 rows of a zone's day.
    """
    end = lambda place, time, out: F.struct(F.col(place).alias("location_id"), hour_start(time).alias("hour_start"), F.lit(out).alias("out"))
    ends = silver.select(F.explode(F.array(end("pu_location_id", "pickup_datetime", True), end("do_location_id", "dropoff_datetime", False))).alias("e"))
    hours = (ends.select("e.*").filter(F.col("location_id").isNotNull()).groupBy("location_id", "hour_start")
             .agg(F.count_if("out").alias("taxis_out"), F.count_if(~F.col("out")).alias("taxis_in")))
    day = Window.partitionBy("location_id", F.col("hour_start").cast("date")).orderBy("hour_start")
    return (hours.withColumn("balance", F.sum(F.col("taxis_in") - F.col("taxis_out")).over(day))
            .orderBy("location_id", "hour_start"))


# Cross-check SQL (DuckDB dialect) for both reports.
ZONE_PAIR_FLOWS_SQL = PIPELINE_SQL_WITH + """,
m AS (SELECT *, date_diff('minute', pickup_datetime, dropoff_datetime) AS minutes FROM fact
      WHERE pickup_zone IS NOT NULL AND dropoff_zone IS NOT NULL),
p AS (SELECT *, CASE WHEN trip_distance > 0 AND minutes BETWEEN 1 AND 120 THEN minutes END AS good FROM m)
SELECT pickup_zone, dropoff_zone, count(*) AS trips, CAST(sum(CAST(total_amount AS DECIMAL(18, 2))) AS DOUBLE) AS revenue,
       CAST((sum(good) * 200 + count(good)) // (2 * count(good)) AS DOUBLE) / 100 AS avg_minutes
FROM p GROUP BY 1, 2 ORDER BY 1, 2"""

ZONE_TAXI_BALANCE_SQL = PIPELINE_SQL_WITH + """,
e AS (SELECT pu_location_id AS location_id, date_trunc('hour', pickup_datetime) AS hour_start, 1 AS o, 0 AS i FROM silver
      UNION ALL SELECT do_location_id, date_trunc('hour', dropoff_datetime), 0, 1 FROM silver),
h AS (SELECT location_id, hour_start, CAST(sum(o) AS BIGINT) AS taxis_out, CAST(sum(i) AS BIGINT) AS taxis_in
      FROM e WHERE location_id IS NOT NULL GROUP BY 1, 2)
SELECT *, CAST(sum(taxis_in - taxis_out) OVER (PARTITION BY location_id, CAST(hour_start AS DATE) ORDER BY hour_start) AS BIGINT) AS balance
FROM h ORDER BY 1, 2"""
