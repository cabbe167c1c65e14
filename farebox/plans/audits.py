"""Audits over staged rows, silver and the zone lookup.

These explain what the pipeline did with the data: which rows the period
filter dropped and why, which trips were re-sent or corrected, which files
arrived late, and which lookup entries are missing, repeated or ambiguous.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from farebox.functions.expressions import (
    VALID_PERIOD_END, VALID_PERIOD_START, exact_ratio_round, money, month_text, ntz_literal,
    rounded_count_share, trip_hash, wallclock_seconds_between, year_month,
)
from farebox.operators.checks import null_counts, orphan_rows
from farebox.plans.silver import TRIP_KEY, valid_period, with_trip_hash
from farebox.plans.staging import NUMERIC_KEYS
from farebox.session import bounded_broadcast

TRIP_CHECK_COLUMNS = ["pickup_datetime", "dropoff_datetime"] + [c for _, c, _ in NUMERIC_KEYS]


def period_filter_audit(staged: DataFrame) -> DataFrame:
    """Staged rows kept and dropped by the valid-period filter, with the reason."""
    p, d = F.col("pickup_datetime"), F.col("dropoff_datetime")
    lo, hi = ntz_literal(VALID_PERIOD_START), ntz_literal(VALID_PERIOD_END)
    reason = (F.when(p.isNull() | d.isNull(), "null_time")
              .when((p < lo) | (d < lo), "before_range")
              .when((p > hi) | (d > hi), "after_range")
              .otherwise("kept"))
    return (staged.groupBy("service_type", "src_year", "src_month", reason.alias("reason"))
            .agg(F.count(F.lit(1)).alias("rows"))
            .orderBy("service_type", "src_year", "src_month", "reason"))


def duplicate_trip_versions(staged: DataFrame) -> DataFrame:
    """Trip keys sent more than once, and whether their versions disagree on the total.

    All versions of a trip share its service and pickup day. Rows are dealt by these once, without their key, and counted where they arrive.
    """
    dealt = valid_period(staged).withColumn("_pickup_day", F.to_date("pickup_datetime")).repartition("service_type", "_pickup_day")
    amount = F.col("total_amount")
    return (dealt.withColumn("trip_hash", trip_hash(*TRIP_KEY)).groupBy("service_type", "_pickup_day", "trip_hash")
            .agg(F.count(F.lit(1)).alias("versions"),
                 F.count_distinct("src_file").alias("files"),
                 ((F.count(amount) > 0) & ((F.min(amount) != F.max(amount)) | (F.count_if(amount.isNull()) > 0))).alias("amounts_differ"),
                 F.min("ingest_ts").alias("first_ingest"),
                 F.max("ingest_ts").alias("last_ingest"))
            .filter(F.col("versions") > 1)
            .select("trip_hash", "service_type", "versions", "files", "amounts_differ", "first_ingest", "last_ingest"))


def negative_amount_trips(staged: DataFrame) -> DataFrame:
    """Negative-total records (reversals, refunds) per service and pickup month, before dedup."""
    neg = F.col("total_amount") < 0
    return (valid_period(staged)
            .groupBy("service_type", year_month("pickup_datetime").alias("year_month"))
            .agg(F.count(F.lit(1)).alias("rows"), F.count_if(neg).alias("negative_rows"),
                 F.coalesce(F.round(F.sum(F.when(neg, money("total_amount"))), 2).cast("double"),
                            F.lit(0.0)).alias("negative_total"))
            .orderBy("service_type", "year_month"))


def correction_impact(staged: DataFrame) -> DataFrame:
    """How later versions changed revenue: latest minus first total of each corrected key.

    Only the totals of the two chosen versions matter, and the tie-breakers
    after the total only separate rows with equal totals. So the latest total
    is the largest total among the rows of the latest ingest time, and the
    first total the largest among the rows of the earliest one (nulls last;
    rows without an ingest time count only when no row has one). Both come
    from two hash aggregations that combine map-side, so a key with very many
    versions is reduced before it is shuffled.
    """
    hashed = with_trip_hash(valid_period(staged))
    per_ingest = (hashed.groupBy("trip_hash", "ingest_ts")
                  .agg(F.min("service_type").alias("service_type"),
                       F.min("pickup_datetime").alias("pickup_datetime"),
                       F.max(money("total_amount")).alias("top_total")))
    per_key = per_ingest.groupBy("trip_hash").agg(
        F.min("service_type").alias("service_type"),
        F.min("pickup_datetime").alias("pickup_datetime"),
        F.max("ingest_ts").alias("last_ingest"),
        F.max_by("top_total", "ingest_ts").alias("latest_timed"),
        F.min_by("top_total", "ingest_ts").alias("first_timed"),
        F.max(F.when(F.col("ingest_ts").isNull(), F.col("top_total"))).alias("untimed"))
    untimed_only = F.col("last_ingest").isNull()
    latest = F.when(untimed_only, F.col("untimed")).otherwise(F.col("latest_timed"))
    first = F.when(untimed_only, F.col("untimed")).otherwise(F.col("first_timed"))
    corrected = per_key.select("service_type", "pickup_datetime", latest.alias("latest_total"),
                               first.alias("first_total")) \
        .filter(~F.col("latest_total").eqNullSafe(F.col("first_total")))
    change = F.coalesce(F.col("latest_total"), F.lit(0)) - F.coalesce(F.col("first_total"), F.lit(0))
    return (corrected.groupBy("service_type", year_month("pickup_datetime").alias("year_month"))
            .agg(F.count(F.lit(1)).alias("corrected_trips"),
                 F.round(F.sum(change), 2).cast("double").alias("revenue_change"))
            .orderBy("service_type", "year_month"))


def late_arrivals(staged: DataFrame) -> DataFrame:
    """Trips whose pickup month differs from their file's month, with the largest gap in days."""
    rows = valid_period(staged).withColumn("file_month", month_text("src_year", "src_month")) \
        .withColumn("pickup_month", year_month("pickup_datetime")) \
        .filter(F.col("file_month") != F.col("pickup_month"))
    month_start = F.make_timestamp_ntz(F.col("src_year"), F.col("src_month"), F.lit(1),
                                       F.lit(0), F.lit(0), F.lit(0))
    next_start = F.make_timestamp_ntz(F.col("src_year") + (F.col("src_month") == 12).cast("int"),
                                      F.col("src_month") % 12 + 1, F.lit(1), F.lit(0), F.lit(0), F.lit(0))
    p = F.col("pickup_datetime")
    gap_seconds = F.when(p < month_start, wallclock_seconds_between(p, month_start)) \
        .otherwise(wallclock_seconds_between(next_start, p))
    gap_days = F.floor(gap_seconds / 86400).cast("long")
    return (rows.groupBy("service_type", "file_month", "pickup_month")
            .agg(F.count(F.lit(1)).alias("rows"), F.max(gap_days).alias("max_gap_days"))
            .orderBy("service_type", "file_month", "pickup_month"))


def raw_column_presence(raw: DataFrame, files: DataFrame) -> DataFrame:
    """Per landed service-month: rows, and non-null rows of each raw column (except src_file)."""
    listing = bounded_broadcast(files.select(F.col("file_path").alias("_file"), "service", "year", "month"))
    columns = [c for c in raw.columns if c != "src_file"]
    joined = raw.join(listing, raw["src_file"] == listing["_file"], "inner")
    wide = joined.groupBy("service", "year", "month").agg(
        F.count(F.lit(1)).alias("rows"), *[F.count(F.col(f"`{c}`")).alias(f"nn_{c}") for c in columns])
    long = wide.unpivot(["service", "year", "month", "rows"], [f"nn_{c}" for c in columns],
                        "column_name", "non_null")
    return long.withColumn("column_name", F.expr("substring(column_name, 4)")) \
        .select("service", "year", "month", "column_name", "rows", "non_null")


def approx_distinct_trips(staged: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Estimated distinct trip keys per service and pickup month (HyperLogLog++)."""
    hashed = with_trip_hash(valid_period(staged))
    return (hashed.groupBy("service_type", year_month("pickup_datetime").alias("year_month"))
            .agg(F.approx_count_distinct("trip_hash", rsd).cast("double").alias("approx_trips"))
            .orderBy("service_type", "year_month"))


def unknown_location_share(silver: DataFrame) -> DataFrame:
    return (silver.groupBy("service_type", year_month("pickup_datetime").alias("year_month"))
            .agg(F.count(F.lit(1)).alias("trips"), F.count_if(F.col("pickup_zone").isNull()).alias("unnamed"))
            .withColumn("share", rounded_count_share(F.col("unnamed"), F.col("trips")))
            .orderBy("service_type", "year_month"))


ROLES = [("pickup", "pu_location_id"), ("dropoff", "do_location_id")]


def relationship_failures(silver: DataFrame, lookup: DataFrame) -> DataFrame:
    """One row per silver row and role whose non-null id is missing from the lookup."""
    parts = [orphan_rows(silver.select(F.col(fk).alias("from_field")), "from_field", lookup, "location_id")
             .select(F.lit(role).alias("role"), "from_field") for role, fk in ROLES]
    return parts[0].unionByName(parts[1])


def orphan_zone_trips(silver: DataFrame, lookup: DataFrame) -> DataFrame:
    return (relationship_failures(silver, lookup)
            .groupBy("role", F.col("from_field").alias("location_id"))
            .agg(F.count(F.lit(1)).alias("trips"))
            .orderBy("role", "location_id"))


def trip_null_checks(staged: DataFrame) -> DataFrame:
    """Null counts per staged trip column and service, with a verdict per pair."""
    counts = null_counts(staged, TRIP_CHECK_COLUMNS, ["service_type"])
    return (counts.select("column_name", "service_type", "failures",
                          (F.col("failures") > 0).alias("should_error"))
            .orderBy("column_name", "service_type"))


def zone_duplicate_ids(raw_lookup: DataFrame) -> DataFrame:
    return (raw_lookup.filter(F.col("LocationID").isNotNull())
            .groupBy(F.col("LocationID").cast("long").alias("location_id"))
            .agg(F.count(F.lit(1)).alias("n_records")).filter("n_records > 1")
            .orderBy("location_id"))


def zone_lookup_diff(old: DataFrame, new: DataFrame) -> DataFrame:
    """Ids added, removed, repeated or changed between two cleaned lookups.

    Each side is folded to one row per id (row count and the sorted set of its
    rows); the lookups have a few hundred rows, so the fold is small.
    """
    def side(df: DataFrame, tag: str) -> DataFrame:
        return (df.filter(F.col("location_id").isNotNull()).groupBy("location_id")
                .agg(F.count(F.lit(1)).alias(f"{tag}_rows"),
                     F.sort_array(F.collect_list(F.struct("borough", "zone_name", "service_zone")))
                     .alias(f"{tag}_content")))
    j = side(old, "old").join(side(new, "new"), "location_id", "full")
    o = F.coalesce(F.col("old_rows"), F.lit(0))
    n = F.coalesce(F.col("new_rows"), F.lit(0))
    change = (F.when(n > 1, "repeated").when(o == 0, "added").when(n == 0, "removed")
              .when(~F.col("old_content").eqNullSafe(F.col("new_content")), "changed"))
    return (j.select("location_id", change.alias("change"), o.alias("old_rows"), n.alias("new_rows"))
            .filter(F.col("change").isNotNull()).orderBy("location_id"))


def zone_name_collisions(lookup: DataFrame) -> DataFrame:
    """Zone names shared by several ids once case and surrounding spaces are ignored."""
    named = lookup.filter(F.col("zone_name").isNotNull() & F.col("location_id").isNotNull()) \
        .withColumn("name_key", F.lower(F.trim(F.col("zone_name"))))
    return (named.groupBy("name_key")
            .agg(F.count_distinct("location_id").alias("n_ids"),
                 F.sort_array(F.collect_set("location_id")).alias("location_ids"),
                 F.count_distinct("zone_name").alias("variants"))
            .filter("n_ids > 1").orderBy("name_key"))


def size_mb(size_bytes: F.Column) -> F.Column:
    """Bytes as MiB, rounded half away from zero to 2 decimals."""
    return exact_ratio_round(size_bytes, F.lit(1048576), 2)


def _with_pipeline(select: str) -> str:
    from farebox.plans.pipeline import PIPELINE_SQL_WITH
    return PIPELINE_SQL_WITH + ",\n" + select


_VALID = ("pickup_datetime IS NOT NULL AND dropoff_datetime IS NOT NULL "
          "AND pickup_datetime BETWEEN TIMESTAMP '2009-01-01 00:00:00' AND TIMESTAMP '2025-12-31 00:00:00' "
          "AND dropoff_datetime BETWEEN TIMESTAMP '2009-01-01 00:00:00' AND TIMESTAMP '2025-12-31 00:00:00'")

# Cross-check SQL (DuckDB dialect) for the audits, over the raw tables.
PERIOD_FILTER_AUDIT_SQL = _with_pipeline("""
r AS (SELECT service_type, src_year, src_month,
             CASE WHEN pickup_datetime IS NULL OR dropoff_datetime IS NULL THEN 'null_time'
                  WHEN pickup_datetime < TIMESTAMP '2009-01-01 00:00:00'
                    OR dropoff_datetime < TIMESTAMP '2009-01-01 00:00:00' THEN 'before_range'
                  WHEN pickup_datetime > TIMESTAMP '2025-12-31 00:00:00'
                    OR dropoff_datetime > TIMESTAMP '2025-12-31 00:00:00' THEN 'after_range'
                  ELSE 'kept' END AS reason
      FROM staged)
SELECT service_type, src_year, src_month, reason, count(*) AS rows FROM r GROUP BY 1, 2, 3, 4
ORDER BY 1, 2, 3, 4""")

DUPLICATE_TRIP_VERSIONS_SQL = _with_pipeline("""
r AS (SELECT trip_hash, min(service_type) AS service_type, count(*) AS versions,
             count(DISTINCT src_file) AS files,
             count(DISTINCT total_amount) + max(CAST(total_amount IS NULL AS INTEGER)) > 1 AS amounts_differ,
             min(ingest_ts) AS first_ingest, max(ingest_ts) AS last_ingest
      FROM hashed GROUP BY trip_hash)
SELECT * FROM r WHERE versions > 1""")

NEGATIVE_AMOUNT_TRIPS_SQL = _with_pipeline(f"""
r AS (SELECT service_type, strftime(pickup_datetime, '%Y-%m') AS year_month, count(*) AS rows,
             count(*) FILTER (WHERE total_amount < 0) AS negative_rows,
             CAST(coalesce(round(sum(CASE WHEN total_amount < 0 THEN CAST(total_amount AS DECIMAL(18,2)) END), 2),
                           0) AS DOUBLE) AS negative_total
      FROM staged WHERE {_VALID} GROUP BY 1, 2)
SELECT * FROM r ORDER BY 1, 2""")

_ORDER_REST = ("total_amount DESC NULLS LAST, tip_amount DESC NULLS LAST, trip_distance DESC NULLS LAST, "
               "pickup_datetime DESC NULLS LAST, dropoff_datetime DESC NULLS LAST, passenger_count DESC NULLS LAST, "
               "rate_code_id DESC NULLS LAST, pu_location_id DESC NULLS LAST, do_location_id DESC NULLS LAST, "
               "payment_type_id DESC NULLS LAST, fare_amount DESC NULLS LAST, service_type DESC NULLS LAST, "
               "run_id DESC NULLS LAST, src_year DESC NULLS LAST, src_month DESC NULLS LAST, src_file DESC NULLS LAST")

CORRECTION_IMPACT_SQL = _with_pipeline(f"""
ranked AS (SELECT *, row_number() OVER (PARTITION BY trip_hash ORDER BY ingest_ts DESC NULLS LAST, {_ORDER_REST}) AS rl,
                     row_number() OVER (PARTITION BY trip_hash ORDER BY ingest_ts ASC NULLS LAST, {_ORDER_REST}) AS rf
           FROM hashed),
k AS (SELECT l.service_type, l.pickup_datetime, l.total_amount AS latest_total, f.total_amount AS first_total
      FROM ranked l JOIN ranked f ON l.trip_hash = f.trip_hash AND l.rl = 1 AND f.rf = 1
      WHERE l.total_amount IS DISTINCT FROM f.total_amount)
SELECT service_type, strftime(pickup_datetime, '%Y-%m') AS year_month, count(*) AS corrected_trips,
       CAST(round(sum(coalesce(CAST(latest_total AS DECIMAL(18,2)), 0)
                      - coalesce(CAST(first_total AS DECIMAL(18,2)), 0)), 2) AS DOUBLE) AS revenue_change
FROM k GROUP BY 1, 2 ORDER BY 1, 2""")

LATE_ARRIVALS_SQL = _with_pipeline(f"""
v AS (SELECT service_type, printf('%04d-%02d', src_year, src_month) AS file_month,
             strftime(pickup_datetime, '%Y-%m') AS pickup_month, pickup_datetime,
             make_timestamp(src_year, src_month, 1, 0, 0, 0) AS ms
      FROM staged WHERE {_VALID} AND src_year IS NOT NULL),
r AS (SELECT service_type, file_month, pickup_month, count(*) AS rows,
             CAST(max(floor(CASE WHEN pickup_datetime < ms THEN date_diff('second', pickup_datetime, ms)
                                 ELSE date_diff('second', ms + INTERVAL 1 MONTH, pickup_datetime) END / 86400))
                  AS BIGINT) AS max_gap_days
      FROM v WHERE file_month <> pickup_month GROUP BY 1, 2, 3)
SELECT * FROM r ORDER BY 1, 2, 3""")

UNKNOWN_LOCATION_SHARE_SQL = _with_pipeline("""
r AS (SELECT service_type, strftime(pickup_datetime, '%Y-%m') AS year_month, count(*) AS trips,
             count(*) FILTER (WHERE pickup_zone IS NULL) AS unnamed FROM silver GROUP BY 1, 2)
SELECT *, CAST(((2 * unnamed * 10000 + trips) // (2 * trips)) / 10000.0 AS DOUBLE) AS share FROM r ORDER BY 1, 2""")

CHECK_RELATIONSHIP_SQL = _with_pipeline("""
ids AS (SELECT DISTINCT location_id FROM lookup WHERE location_id IS NOT NULL),
r AS (SELECT 'pickup' AS role, pu_location_id AS from_field FROM silver
      WHERE pu_location_id IS NOT NULL AND pu_location_id NOT IN (SELECT location_id FROM ids)
      UNION ALL
      SELECT 'dropoff', do_location_id FROM silver
      WHERE do_location_id IS NOT NULL AND do_location_id NOT IN (SELECT location_id FROM ids))
SELECT * FROM r""")

ORPHAN_ZONE_TRIPS_SQL = _with_pipeline("""
ids AS (SELECT DISTINCT location_id FROM lookup WHERE location_id IS NOT NULL),
f AS (SELECT 'pickup' AS role, pu_location_id AS location_id FROM silver
      WHERE pu_location_id IS NOT NULL AND pu_location_id NOT IN (SELECT location_id FROM ids)
      UNION ALL
      SELECT 'dropoff', do_location_id FROM silver
      WHERE do_location_id IS NOT NULL AND do_location_id NOT IN (SELECT location_id FROM ids))
SELECT role, location_id, count(*) AS trips FROM f GROUP BY 1, 2 ORDER BY 1, 2""")

CHECK_NOT_NULL_SQL = _with_pipeline("""
r AS (""" + "\n      UNION ALL\n      ".join(
    f"SELECT '{c}' AS column_name, service_type, count(*) FILTER (WHERE {c} IS NULL) AS failures "
    f"FROM staged GROUP BY service_type" for c in TRIP_CHECK_COLUMNS) + """)
SELECT column_name, service_type, failures, failures > 0 AS should_error FROM r ORDER BY 1, 2""")

ZONE_DUPLICATE_IDS_SQL = """
SELECT CAST(LocationID AS BIGINT) AS location_id, count(*) AS n_records FROM taxi_zones_revised
WHERE LocationID IS NOT NULL GROUP BY 1 HAVING count(*) > 1 ORDER BY 1"""


def _lookup_sql(table: str, name: str) -> str:
    from farebox.sources.lookup import LOOKUP_SQL_CTE
    cte = LOOKUP_SQL_CTE.format(table=table)
    return cte.replace("lookup AS (", f"{name} AS (", 1).split(",\nzones AS")[0]


ZONE_LOOKUP_DIFF_SQL = "WITH " + _lookup_sql("taxi_zones", "old_l") + "," + _lookup_sql(
    "taxi_zones_revised", "new_l") + """,
o AS (SELECT location_id, count(*) AS old_rows,
             list(struct_pack(b := borough, z := zone_name, s := service_zone) ORDER BY borough, zone_name, service_zone)
               AS old_content
      FROM old_l WHERE location_id IS NOT NULL GROUP BY 1),
n AS (SELECT location_id, count(*) AS new_rows,
             list(struct_pack(b := borough, z := zone_name, s := service_zone) ORDER BY borough, zone_name, service_zone)
               AS new_content
      FROM new_l WHERE location_id IS NOT NULL GROUP BY 1),
j AS (SELECT coalesce(o.location_id, n.location_id) AS location_id, coalesce(old_rows, 0) AS old_rows,
             coalesce(new_rows, 0) AS new_rows, old_content, new_content
      FROM o FULL JOIN n ON o.location_id = n.location_id),
r AS (SELECT location_id,
             CASE WHEN new_rows > 1 THEN 'repeated' WHEN old_rows = 0 THEN 'added' WHEN new_rows = 0 THEN 'removed'
                  WHEN old_content IS DISTINCT FROM new_content THEN 'changed' END AS change, old_rows, new_rows
      FROM j)
SELECT * FROM r WHERE change IS NOT NULL ORDER BY location_id"""

ZONE_NAME_COLLISIONS_SQL = "WITH " + _lookup_sql("taxi_zones", "lookup") + """,
r AS (SELECT lower(trim(zone_name, ' ')) AS name_key, count(DISTINCT location_id) AS n_ids,
             list(DISTINCT location_id ORDER BY location_id) AS location_ids,
             count(DISTINCT zone_name) AS variants
      FROM lookup WHERE zone_name IS NOT NULL AND location_id IS NOT NULL GROUP BY 1)
SELECT * FROM r WHERE n_ids > 1 ORDER BY name_key"""

CHECK_UNIQUE_SQL = "WITH " + _lookup_sql("taxi_zones_revised", "lookup") + """,
dim AS (SELECT dense_rank() OVER (ORDER BY location_id ASC NULLS LAST) AS zone_sk FROM lookup)
SELECT CAST(zone_sk AS BIGINT) AS unique_field, count(*) AS n_records FROM dim
WHERE zone_sk IS NOT NULL GROUP BY 1 HAVING count(*) > 1 ORDER BY 1"""

RUN_DATA_TESTS_SQL = _with_pipeline("""
keys AS (SELECT DISTINCT zone_sk FROM dim_zone WHERE zone_sk IS NOT NULL),
r AS (
  SELECT 1 AS pos, 'not_null_silver_trips_trip_hash' AS test_name,
         (SELECT count(*) FROM silver WHERE trip_hash IS NULL) AS failures
  UNION ALL SELECT 2, 'not_null_fct_trips_trip_hash', (SELECT count(*) FROM fact WHERE trip_hash IS NULL)
  UNION ALL SELECT 3, 'not_null_dim_zone_zone_sk', (SELECT count(*) FROM dim_zone WHERE zone_sk IS NULL)
  UNION ALL SELECT 4, 'unique_dim_zone_zone_sk',
         (SELECT count(*) FROM (SELECT zone_sk FROM dim_zone WHERE zone_sk IS NOT NULL
                                GROUP BY 1 HAVING count(*) > 1))
  UNION ALL SELECT 5, 'relationships_fct_trips_pu_zone_sk',
         (SELECT count(*) FROM fact WHERE pu_zone_sk IS NOT NULL AND pu_zone_sk NOT IN (SELECT zone_sk FROM keys))
  UNION ALL SELECT 6, 'relationships_fct_trips_do_zone_sk',
         (SELECT count(*) FROM fact WHERE do_zone_sk IS NOT NULL AND do_zone_sk NOT IN (SELECT zone_sk FROM keys)))
SELECT test_name, failures, failures <> 0 AS should_warn, failures <> 0 AS should_error FROM r ORDER BY pos""")

TRIP_HASH_KEYS_SQL = _with_pipeline("""
h AS (SELECT service_type, pickup_datetime, dropoff_datetime, pu_location_id, do_location_id,
             md5(concat_ws('|',
               coalesce(strftime(pickup_datetime, '%Y-%m-%d %H:%M:%S.%g'), ''),
               coalesce(strftime(dropoff_datetime, '%Y-%m-%d %H:%M:%S.%g'), ''),
               coalesce(CAST(pu_location_id AS VARCHAR), ''), coalesce(CAST(do_location_id AS VARCHAR), ''),
               coalesce(service_type, ''))) AS trip_hash
      FROM staged)
SELECT * FROM h""")

# Nulls are unpivoted as the text chr(0) so every column keeps its row.
RAW_COLUMN_PRESENCE_SQL = """
WITH f AS (SELECT file_path, service, year, month FROM landed_files),
y AS (SELECT f.service, f.year, f.month, count(*) OVER (PARTITION BY f.service, f.year, f.month) AS rows_,
             coalesce(COLUMNS(t.* EXCLUDE (src_file))::VARCHAR, chr(0))
      FROM yellow_trips t JOIN f ON t.src_file = f.file_path),
g AS (SELECT f.service, f.year, f.month, count(*) OVER (PARTITION BY f.service, f.year, f.month) AS rows_,
             coalesce(COLUMNS(t.* EXCLUDE (src_file))::VARCHAR, chr(0))
      FROM green_trips t JOIN f ON t.src_file = f.file_path),
yu AS (UNPIVOT y ON COLUMNS(* EXCLUDE (service, year, month, rows_)) INTO NAME column_name VALUE v),
gu AS (UNPIVOT g ON COLUMNS(* EXCLUDE (service, year, month, rows_)) INTO NAME column_name VALUE v),
u AS (SELECT * FROM yu UNION ALL SELECT * FROM gu)
SELECT service, year, month, column_name, any_value(rows_) AS rows,
       count(*) FILTER (WHERE v <> chr(0)) AS non_null
FROM u GROUP BY service, year, month, column_name ORDER BY 1, 2, 3, 4"""
