"""Store-writing jobs: landing, bronze, lookup, silver, gold, merges, coverage, loads.

Each job writes under a fresh folder inside ``spark.checkpoint.dir`` and
returns what it stored, read back.
"""

from __future__ import annotations

import datetime as dt
import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from farebox.plans import coverage as cov
from farebox.plans import delivery, jobs, zone_history
from farebox.plans.gold import FACT_COLUMNS, build_dim_zone
from farebox.plans.pipeline import TripPipeline
from farebox.plans.silver import (
    PARTITION_COLUMNS, SILVER_COLUMNS, latest_versions, merge_into_silver, valid_period, with_partition_columns, with_trip_hash,
)
from farebox.plans.withdrawal import withdraw_from_stores
from farebox.session import fresh_root, write_partitioned
from farebox.sources import bronze as bronze_src
from farebox.sources import landing
from farebox.sources.lookup import LOOKUP_COLUMNS, clean_lookup, reload_lookup
from farebox.sources.store import Store
from farebox.sources.tables import SERVICES, normalise_service, read_table

RESEND_SUFFIX = "-resend.parquet"


def _tables(spark: SparkSession, data_dir: str):
    return lambda name: read_table(spark, data_dir, name)


def _all_periods(spark: SparkSession, data_dir: str) -> list[tuple[str, int, int]]:
    listing = bronze_src.candidate_files(read_table(spark, data_dir, "landed_files"))
    return [tuple(r) for r in listing.select("service", "year", "month").distinct()
            .orderBy("service", "year", "month").collect()]


def land_month(spark: SparkSession, data_dir: str, service: str = "yellow", year: int = 2019,
               month: int = 3) -> DataFrame:
    """Land one service-month under service=/year=/month= of a landing root."""
    service = normalise_service(service)
    p = TripPipeline(spark, data_dir)
    store = Store(fresh_root(spark, "land"))
    return landing.land_month(p.raw(service), p.files, store.landing, service, year, month)


def scan_service_month(spark: SparkSession, data_dir: str, service: str = "yellow", year: int = 2019,
                       month: int = 3) -> DataFrame:
    """Every raw record of one landed service-month, whatever its files' schema."""
    p = TripPipeline(spark, data_dir)
    s = service.strip().lower()
    return landing.rows_of_files(p.raw(s), landing.month_listing(p.files, s, year, month))


def landing_inventory(spark: SparkSession, data_dir: str, prefix: str | None = None) -> DataFrame:
    return landing.landing_inventory(read_table(spark, data_dir, "landed_files"), prefix)


def files_to_load(spark: SparkSession, data_dir: str) -> DataFrame:
    return bronze_src.files_to_load(read_table(spark, data_dir, "landed_files"),
                                    read_table(spark, data_dir, "load_runs")).orderBy("file_path")


def load_bronze_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append new or changed landed files to bronze, using the folder's load log."""
    t = _tables(spark, data_dir)
    store = Store(fresh_root(spark, "bronze"))
    t("load_runs").write.parquet(store.load_runs)
    out = bronze_src.load_bronze(spark, {s: t(f"{s}_trips") for s in SERVICES}, t("landed_files"),
                                 spark.read.parquet(store.load_runs), store.bronze, store.load_runs)
    return out.orderBy("file_path")


def replay_loaded_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load every candidate, then load again: the second run appends nothing and succeeds."""
    t = _tables(spark, data_dir)
    store = Store(fresh_root(spark, "replay"))
    raw = {s: t(f"{s}_trips") for s in SERVICES}
    bronze_src.load_bronze(spark, raw, t("landed_files"), None, store.bronze, store.load_runs)
    again = bronze_src.load_bronze(spark, raw, t("landed_files"), spark.read.parquet(store.load_runs),
                                   store.bronze, store.load_runs)
    cands = bronze_src.candidate_files(t("landed_files")).select("file_path")
    j = cands.join(again.select("file_path", F.col("rows_appended").alias("_n")), "file_path", "left")
    return j.select("file_path",
                    F.when(F.col("_n").isNull(), "skipped").otherwise("loaded").alias("status"),
                    F.coalesce(F.col("_n"), F.lit(0)).cast("long").alias("rows_appended")).orderBy("file_path")


def reload_zone_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    store = Store(fresh_root(spark, "lookup"))
    return reload_lookup(read_table(spark, data_dir, "taxi_zones"), store.lookup).select(*LOOKUP_COLUMNS)


def build_silver_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild silver whole into a store and return it."""
    store = Store(fresh_root(spark, "silver"))
    jobs.write_silver_full(TripPipeline(spark, data_dir).silver(to_store=True), store.silver)
    return jobs.read_silver(spark, store)


def build_dim_zone_table(spark: SparkSession, data_dir: str) -> DataFrame:
    store = Store(fresh_root(spark, "dim"))
    build_dim_zone(TripPipeline(spark, data_dir).lookup).write.mode("overwrite").parquet(store.dim_zone)
    return spark.read.parquet(store.dim_zone)


def build_fact_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build silver and the dimension into a store, then merge all of silver into the fact."""
    store = Store(fresh_root(spark, "fact"))
    p = TripPipeline(spark, data_dir)
    jobs.write_silver_full(p.silver(to_store=True), store.silver)
    p.lookup.write.parquet(store.lookup)
    jobs.build_gold(spark, store)
    return jobs.read_fact(spark, store)


def merge_silver_incremental(spark: SparkSession, data_dir: str, cutoff: str = "2019-04-01 00:00:00") -> DataFrame:
    """Silver from files modified before the cutoff, then an incremental merge of everything after the mark."""
    store = Store(fresh_root(spark, "incremental"))
    p = TripPipeline(spark, data_dir)
    early = p.files.filter(F.col("modified_at") < F.lit(cutoff).cast("timestamp_ntz"))
    jobs.write_silver_full(p.silver(early, to_store=True), store.silver)
    jobs.merge_silver_incremental(p.staged, p.files, p.lookup, store.silver)
    return jobs.read_silver(spark, store)


def _first_and_resent(p: TripPipeline) -> tuple[DataFrame, DataFrame]:
    resent = F.col("file_path").endswith(RESEND_SUFFIX)
    return p.files.filter(~resent), p.files.filter(resent)


def merge_upsert_corrections(spark: SparkSession, data_dir: str) -> DataFrame:
    """Silver of the first sendings, then the re-sent files merged in by trip_hash."""
    store = Store(fresh_root(spark, "corrections"))
    p = TripPipeline(spark, data_dir)
    first, resent = _first_and_resent(p)
    jobs.write_silver_full(p.silver(first, to_store=True), store.silver)
    merge_into_silver(store.silver, p.silver(resent, to_store=True))
    return jobs.read_silver(spark, store)


def sync_columns_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge re-sent trips into a table stored in an older layout; the table adopts the new one."""
    store = Store(fresh_root(spark, "sync"))
    p = TripPipeline(spark, data_dir)
    first, resent = _first_and_resent(p)
    old = (p.silver(first, extra=(("VendorID", "vendor_id"),), to_store=True)
           .withColumn("passenger_count", F.col("passenger_count").cast("double")))
    write_partitioned(with_partition_columns(old), store.silver, PARTITION_COLUMNS)
    merge_into_silver(store.silver, p.silver(resent, extra=(("congestion_surcharge", "congestion_surcharge"),), to_store=True))
    return spark.read.parquet(store.silver).select(*SILVER_COLUMNS, "congestion_surcharge")


def full_refresh_models(spark: SparkSession, data_dir: str, withdrawn: str = RESEND_SUFFIX) -> DataFrame:
    """Load every file, withdraw those whose path ends in ``withdrawn``, store the revised lookup, and rebuild all tables whole."""
    store = Store(fresh_root(spark, "refresh"))
    t = _tables(spark, data_dir)
    bronze_src.load_bronze(spark, {s: t(f"{s}_trips") for s in SERVICES}, t("landed_files"), None, store.bronze, store.load_runs,
                           raise_on_empty=False)
    reload_lookup(t("taxi_zones"), store.lookup)
    jobs.refresh_models(spark, store)
    bronze_src.withdraw_files(spark.read.parquet(store.load_runs), F.col("file_path").endswith(withdrawn), store.load_runs)
    reload_lookup(t("taxi_zones_revised"), store.lookup)
    jobs.refresh_models(spark, store)
    return jobs.read_fact(spark, store)


def withdraw_landed_files(spark: SparkSession, data_dir: str, service: str = "yellow", year: int = 2019, month: int = 2,
                          suffix: str = RESEND_SUFFIX) -> DataFrame:
    """Load every file, then take one service-month's files whose path ends in ``suffix`` back out of all layers."""
    store = Store(fresh_root(spark, "withdraw"))
    t = _tables(spark, data_dir)
    files = t("landed_files")
    bronze_src.load_bronze(spark, {s: t(f"{s}_trips") for s in SERVICES}, files, None, store.bronze, store.load_runs, raise_on_empty=False)
    reload_lookup(t("taxi_zones"), store.lookup)
    jobs.refresh_models(spark, store)
    faulty = ((F.lower(F.trim("service")) == normalise_service(service)) & (F.col("year") == year) & (F.col("month") == month)
              & F.col("file_path").endswith(suffix))
    return withdraw_from_stores(spark, store, files, faulty)


def keep_zone_history(spark: SparkSession, data_dir: str, revised_on: dt.datetime = dt.datetime(2019, 4, 1)) -> DataFrame:
    """Store the lookup and its revision with their dates, and name every trip's zones as they were called at pickup."""
    path = f"{fresh_root(spark, 'zone-history')}/zones"
    p = TripPipeline(spark, data_dir)
    zone_history.store_revision(spark, path, p.lookup)
    history = zone_history.store_revision(spark, path, clean_lookup(p.table("taxi_zones_revised")), revised_on)
    return zone_history.named_as_of_pickup(latest_versions(with_trip_hash(valid_period(p.staged()))), history)


def load_complete_months(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check every delivery against its announced row count and load only complete service-months."""
    t = _tables(spark, data_dir)
    store = Store(fresh_root(spark, "deliveries"))
    return delivery.load_complete_months(spark, {s: t(f"{s}_trips") for s in SERVICES}, t("landed_files"), t("delivery_manifest"),
                                         store).orderBy("file_path")


def load_months_in_any_order(spark: SparkSession, data_dir: str, periods: list[tuple[str, int, int]] | None = None) -> DataFrame:
    """One load run per service-month into stores that start empty, the first one once more at the end; returns silver.

    By default the latest month comes first, and yellow before green.
    """
    store = Store(fresh_root(spark, "any-order"))
    order = periods or sorted(_all_periods(spark, data_dir), key=lambda p: (-p[1], -p[2], p[0] != "yellow"))
    jobs.load_months(spark, _tables(spark, data_dir), store, [*order, order[0]])
    return jobs.read_silver(spark, store)


def report_failures(tests: DataFrame) -> None:
    """Log every data test that failed, without stopping the job."""
    for row in tests.filter("failures > 0").collect():
        logging.getLogger(__name__).warning("data test %s: %d failures", row["test_name"], row["failures"])


def rekey_fact_after_zone_change(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build silver and gold with the lookup, swap in its revision, rebuild the dimension and rekey the fact."""
    store = Store(fresh_root(spark, "rekey"))
    p = TripPipeline(spark, data_dir)
    jobs.write_silver_full(p.silver(to_store=True), store.silver)
    reload_lookup(p.table("taxi_zones"), store.lookup)
    jobs.build_gold(spark, store)
    report_failures(jobs.rekey_fact(spark, store, p.table("taxi_zones_revised")))
    return jobs.read_fact(spark, store).select(*FACT_COLUMNS)


def coverage_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    p = TripPipeline(spark, data_dir)
    bronze = cov.bronze_counts_from_raw(p.yellow_raw, p.files).unionByName(
        cov.bronze_counts_from_raw(p.green_raw, p.files))
    bronze = bronze.groupBy(*cov.KEY).agg(F.sum("rows").alias("rows"))
    return cov.coverage_counts(bronze, *p.built())


def coverage_upsert(spark: SparkSession, data_dir: str, service: str = "yellow", year: int = 2019,
                    month: int = 2, flags: tuple[bool, bool, bool] = (True, True, True),
                    counts: tuple[int, int, int] = (100, 90, 90)) -> DataFrame:
    """Replace one service-month's ledger row and write the ledger back."""
    store = Store(fresh_root(spark, "ledger"))
    new = spark.createDataFrame([(service, year, month, *flags, *counts)],
                                "service string, year bigint, month bigint, bronze_loaded boolean, "
                                "silver_loaded boolean, gold_loaded boolean, rows_bronze bigint, "
                                "rows_silver bigint, rows_gold bigint")
    return cov.write_ledger(cov.upsert_ledger(read_table(spark, data_dir, "coverage_ledger"), new), store.ledger)


def update_coverage_ledger(spark: SparkSession, data_dir: str) -> DataFrame:
    store = Store(fresh_root(spark, "ledger"))
    new = coverage_counts(spark, data_dir)
    return cov.write_ledger(cov.upsert_ledger(read_table(spark, data_dir, "coverage_ledger"), new), store.ledger)


def load_month(spark: SparkSession, data_dir: str, service: str = "yellow", year: int = 2019, month: int = 3,
               full_refresh: bool = False) -> DataFrame:
    """One service-month end to end from empty stores; returns its coverage row."""
    store = Store(fresh_root(spark, "month"))
    return jobs.run_periods(spark, _tables(spark, data_dir), store, [(service, year, month)], full_refresh)


def backfill_periods(spark: SparkSession, data_dir: str, periods: list[tuple[str, int, int]] | None = None
                     ) -> DataFrame:
    """Many service-months in one run from empty stores (default: every landed trip month)."""
    store = Store(fresh_root(spark, "backfill"))
    return jobs.run_periods(spark, _tables(spark, data_dir), store, periods or _all_periods(spark, data_dir),
                            fail_on_empty=False)


def restart_interrupted_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """A backfill that stops right after its bronze append, then the same run again; returns silver."""
    store = Store(fresh_root(spark, "restart"))
    periods = _all_periods(spark, data_dir)
    try:
        jobs.run_periods(spark, _tables(spark, data_dir), store, periods, stop_after_bronze_append=True,
                         fail_on_empty=False)
    except RuntimeError:
        pass
    jobs.run_periods(spark, _tables(spark, data_dir), store, periods, fail_on_empty=False)
    return jobs.read_silver(spark, store)


def run_row_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows written to bronze by each load run of a full backfill."""
    store = Store(fresh_root(spark, "runs"))
    jobs.run_periods(spark, _tables(spark, data_dir), store, _all_periods(spark, data_dir), fail_on_empty=False)
    parts = [jobs.committed_bronze(spark, store, s) for s in SERVICES]
    b = None
    for part in parts:
        if part is not None:
            b = part if b is None else b.unionByName(part)
    return (b.groupBy(F.col("src_service").alias("service"), F.col("src_year").cast("long").alias("year"),
                      F.col("src_month").cast("long").alias("month"), "run_id")
            .agg(F.count(F.lit(1)).alias("rows")).orderBy("service", "year", "month"))
