"""Routes between zones: rides that could have been shared, and travel times over any number of legs."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from farebox.functions.expressions import wallclock_seconds_between
from farebox.plans.pipeline import PIPELINE_SQL_WITH
from farebox.plans.reports import with_minutes
from farebox.session import cut_lineage

DAY_SECONDS = 86_400


def shared_ride_potential(silver: DataFrame, max_wait: int = 300) -> DataFrame:
    """Per route, its trips and the most pairs of them that leave within ``max_wait`` seconds; each trip is in one pair at most.

    Trips whose neighbours in time all leave within the limit form a run, and a run of n trips holds n // 2 pairs. Runs are first
    found within each day, so that a busy route is spread over many tasks. Only a run that begins or ends close to midnight can go
    on in the next day: a day passes on two of them at most, and these are joined up per route.
    """
    route = ["pu_location_id", "do_location_id"]
    epoch = F.lit("1970-01-01 00:00:00").cast("timestamp_ntz")
    left = (silver.filter(F.col("pu_location_id").isNotNull() & F.col("do_location_id").isNotNull())
            .select(*route, wallclock_seconds_between(epoch, "pickup_datetime").alias("at"))
            .groupBy(*route, "at").agg(F.count(F.lit(1)).alias("n")).withColumn("day", F.floor(F.col("at") / DAY_SECONDS)))

    def numbered(rows: DataFrame, keys: list[str], start: str, end: str) -> DataFrame:
        """Add ``run``: it goes up wherever the gap since the row before is too long."""
        order = Window.partitionBy(*keys).orderBy(start)
        rows = rows.withColumn("gap", F.col(start) - F.lag(end).over(order))
        return rows.withColumn("run", F.count_if(F.col("gap") > max_wait).over(order))

    day = [*route, "day"]
    runs = (numbered(left, day, "at", "at").groupBy(*day, "run")
            .agg(F.min("at").alias("first"), F.max("at").alias("last"), F.sum("n").alias("n")))
    open_run = (F.col("first") - F.col("day") * DAY_SECONDS < max_wait) | ((F.col("day") + 1) * DAY_SECONDS - F.col("last") <= max_wait)
    pairs = F.floor(F.col("n") / 2)
    days = runs.groupBy(*day).agg(
        F.sum(F.when(~open_run, F.col("n"))).alias("closed_trips"), F.sum(F.when(~open_run, pairs)).alias("closed_pairs"),
        F.collect_list(F.when(open_run, F.struct("first", "last", "n"))).alias("open"))
    closed = F.struct(F.lit(None).cast("long").alias("first"), F.lit(None).cast("long").alias("last"), F.lit(0).cast("long").alias("n"))
    ends = days.select(*route, F.posexplode(F.when(F.size("open") > 0, F.col("open")).otherwise(F.array(closed))).alias("i", "r"),
                       "closed_trips", "closed_pairs")
    ends = ends.select(*route, "r.*", *[F.when(F.col("i") == 0, F.col(c)).alias(c) for c in ("closed_trips", "closed_pairs")])
    # Days without open runs sort first and add nothing to the run they are numbered with.
    joined = numbered(ends, route, "first", "last").groupBy(*route, "run").agg(
        F.sum("n").alias("n"), F.sum("closed_trips").alias("closed_trips"), F.sum("closed_pairs").alias("closed_pairs"))
    total = lambda closed, opened: (F.coalesce(F.sum(closed), F.lit(0)) + F.sum(opened)).cast("long")
    return (joined.groupBy(*route).agg(total("closed_trips", F.col("n")).alias("trips"), total("closed_pairs", pairs).alias("shared_rides"))
            .orderBy(*route))


def zone_travel_times(silver: DataFrame) -> DataFrame:
    """The fewest legs from each location to every other one it reaches, and the least minutes of a chain with that many.

    A leg is a pair of locations with plausible trips and takes their mean minutes. Each step extends the pairs found last by one leg
    and keeps those not reached before. A fewest-legs chain begins with one, so nothing else needs to be extended. The work follows the
    number of pairs; trips are read once.
    """
    trips = with_minutes(silver).filter(F.col("plausible") & (F.col("pu_location_id") != F.col("do_location_id")))
    legs = cut_lineage(trips.groupBy(F.col("pu_location_id").alias("from_location_id"), F.col("do_location_id").alias("to_location_id"))
                       .agg(F.avg("minutes").alias("minutes")))
    onward = legs.select(F.col("from_location_id").alias("via"), F.col("to_location_id").alias("next"), F.col("minutes").alias("more"))
    pair = ["from_location_id", "to_location_id"]
    newest = known = legs.select(*pair, F.lit(1).cast("long").alias("legs"), "minutes")
    step = 1
    while not newest.isEmpty():
        step += 1
        longer = (newest.join(onward, F.col("to_location_id") == F.col("via")).filter(F.col("from_location_id") != F.col("next"))
                  .groupBy("from_location_id", F.col("next").alias("to_location_id")).agg(F.min(F.col("minutes") + F.col("more")).alias("minutes")))
        newest = cut_lineage(longer.join(known.select(*pair), pair, "left_anti").select(*pair, F.lit(step).cast("long").alias("legs"), "minutes"))
        known = known.union(newest)
    return known.orderBy(*pair)


# Cross-check SQL (DuckDB dialect): runs over each whole route.
SHARED_RIDE_POTENTIAL_SQL = PIPELINE_SQL_WITH + """,
g AS (SELECT pu_location_id, do_location_id, pickup_datetime,
             pickup_datetime - lag(pickup_datetime) OVER (PARTITION BY pu_location_id, do_location_id ORDER BY pickup_datetime) > INTERVAL 300 SECOND AS apart
      FROM silver WHERE pu_location_id IS NOT NULL AND do_location_id IS NOT NULL),
r AS (SELECT *, count(*) FILTER (WHERE apart) OVER (PARTITION BY pu_location_id, do_location_id ORDER BY pickup_datetime) AS run FROM g),
n AS (SELECT pu_location_id, do_location_id, run, count(*) AS n FROM r GROUP BY 1, 2, 3)
SELECT pu_location_id, do_location_id, CAST(sum(n) AS BIGINT) AS trips, CAST(sum(n // 2) AS BIGINT) AS shared_rides FROM n GROUP BY 1, 2 ORDER BY 1, 2"""
