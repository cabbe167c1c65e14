"""Monthly revenue as it was known at past dates, to reproduce published figures and explain later restatements."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from farebox.functions.expressions import money, year_month
from farebox.plans.pipeline import PIPELINE_SQL_WITH
from farebox.plans.silver import valid_period, with_trip_hash


def _next_month(col: str) -> F.Column:
    return F.add_months(F.trunc(F.col(col).cast("date"), "month"), 1)


def revenue_as_reported(staged: DataFrame) -> DataFrame:
    """``report_date, year_month, service_type, trips, revenue, restated``: each month's figures on the first day of every month.

    A report knows the records that arrived before its day and counts each trip once, in its latest version. A version
    therefore counts from the report after its arrival up to the one that first knows a newer version. Each adds its amount at
    the first and takes it away at the second, so the trips are read once, however many reports there are, and the sums of these
    changes up to a date are its report. ``restated`` is the change since the report before, null for a month's first.
    """
    versions = (with_trip_hash(valid_period(staged)).filter(F.col("ingest_ts").isNotNull())
                .select("trip_hash", "service_type", year_month("pickup_datetime").alias("year_month"), _next_month("ingest_ts").alias("known"),
                        "ingest_ts", money("total_amount").alias("amount")))
    # Of the versions first known to the same report the latest counts, and of equally late ones the largest amount. One shuffle serves the
    # grouping and the ordering.
    known = (versions.repartition("trip_hash").groupBy("trip_hash", "service_type", "year_month", "known")
             .agg(F.max(F.struct("ingest_ts", "amount"))["amount"].alias("amount")))
    until = F.lead("known").over(Window.partitionBy("trip_hash").orderBy("known"))
    amount = F.coalesce("amount", F.lit(0))
    change = lambda date, trips, revenue: F.struct(date.alias("report_date"), F.lit(trips).alias("trips"), revenue.alias("revenue"))
    both = F.array(change(F.col("known"), 1, amount), change(F.col("until"), -1, -amount))
    changes = (known.withColumn("until", until).select("year_month", "service_type", F.explode(both).alias("c"))
               .select("year_month", "service_type", "c.*").filter(F.col("report_date").isNotNull())
               .groupBy("year_month", "service_type", "report_date").agg(F.sum("trips").alias("trips"), F.sum("revenue").alias("revenue")))
    # From here on there is one row per month, service and date of a change.
    last = changes.agg(F.max("report_date")).scalar()
    dates = (changes.groupBy("year_month", "service_type").agg(F.min("report_date").alias("first"))
             .select("year_month", "service_type", F.explode(F.sequence("first", last, F.expr("interval 1 month"))).alias("report_date")))
    order = Window.partitionBy("year_month", "service_type").orderBy("report_date")
    reports = (dates.join(changes, ["year_month", "service_type", "report_date"], "left")
               .withColumn("trips", F.sum(F.coalesce("trips", F.lit(0))).over(order))
               .withColumn("revenue", F.sum(F.coalesce("revenue", F.lit(0))).over(order)))
    return (reports.withColumn("restated", F.col("revenue") - F.lag("revenue").over(order))
            .select("report_date", "year_month", "service_type", "trips", F.round("revenue", 2).cast("double").alias("revenue"),
                    F.round("restated", 2).cast("double").alias("restated"))
            .orderBy("report_date", "year_month", "service_type"))


# Cross-check SQL (DuckDB dialect): every report date against all versions known by then.
REVENUE_AS_REPORTED_SQL = PIPELINE_SQL_WITH + """,
dates AS (SELECT CAST(unnest(generate_series(date_trunc('month', min(ingest_ts)) + INTERVAL 1 MONTH,
                                             date_trunc('month', max(ingest_ts)) + INTERVAL 1 MONTH, INTERVAL 1 MONTH)) AS DATE) AS report_date FROM hashed),
v AS (SELECT d.report_date, h.*, row_number() OVER (PARTITION BY d.report_date, trip_hash ORDER BY ingest_ts DESC, total_amount DESC NULLS LAST) AS rn
      FROM dates d JOIN hashed h ON h.ingest_ts < d.report_date),
r AS (SELECT report_date, strftime(pickup_datetime, '%Y-%m') AS year_month, service_type, count(*) AS trips,
             sum(CAST(coalesce(total_amount, 0) AS DECIMAL(18, 2))) AS revenue
      FROM v WHERE rn = 1 GROUP BY 1, 2, 3)
SELECT report_date, year_month, service_type, trips, CAST(revenue AS DOUBLE) AS revenue,
       CAST(revenue - lag(revenue) OVER (PARTITION BY year_month, service_type ORDER BY report_date) AS DOUBLE) AS restated
FROM r ORDER BY 1, 2, 3"""
