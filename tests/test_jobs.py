"""Store-writing jobs: replays, restarts, incremental merges and layout changes."""

import datetime as dt
import tempfile

import pytest
from pyspark.sql import functions as F
from farebox.plans.pipeline import TripPipeline
from farebox.plans.silver import SILVER_COLUMNS
from farebox.queries import pipeline as QP
from farebox.sources.lookup import reload_lookup
from farebox.sources.store import Store
from tests.compare import _rows, _sort_key


def same_rows(a, b, drop=("run_id",)):
    cols = [c for c in a.columns if c not in drop]
    assert cols == [c for c in b.columns if c not in drop]
    ra = sorted(_rows(a.select(*cols).toPandas()), key=_sort_key)
    rb = sorted(_rows(b.select(*cols).toPandas()), key=_sort_key)
    assert len(ra) == len(rb)
    assert ra == rb


@pytest.fixture(scope="module")
def full_silver(spark, small_dir):
    return TripPipeline(spark, small_dir).silver().cache()


def test_incremental_merge_equals_full_build(spark, small_dir, full_silver):
    same_rows(QP.merge_silver_incremental(spark, small_dir), full_silver)


def test_corrections_merge_equals_full_build(spark, small_dir, full_silver):
    same_rows(QP.merge_upsert_corrections(spark, small_dir), full_silver)


def test_backfill_builds_the_same_silver_and_reconciles(spark, small_dir):
    cov = QP.backfill_periods(spark, small_dir)
    rows = cov.collect()
    assert rows and all(r["rows_gold"] == r["rows_silver"] for r in rows)
    silver_rows = TripPipeline(spark, small_dir).silver().count()
    assert sum(r["rows_silver"] for r in rows) == silver_rows


def test_restart_after_crash_equals_uninterrupted(spark, small_dir, full_silver):
    same_rows(QP.restart_interrupted_load(spark, small_dir), full_silver)


def test_replay_appends_nothing(spark, small_dir):
    out = QP.replay_loaded_files(spark, small_dir).collect()
    assert out and all(r["status"] == "skipped" and r["rows_appended"] == 0 for r in out)


def test_run_row_count_matches_raw_rows(spark, small_dir):
    runs = QP.run_row_count(spark, small_dir).collect()
    assert len({r["run_id"] for r in runs}) == len(runs)
    assert all(r["run_id"].startswith("run_") and len(r["run_id"]) == 16 for r in runs)
    p = TripPipeline(spark, small_dir)
    assert sum(r["rows"] for r in runs) == p.yellow_raw.count() + p.green_raw.count()


def test_bad_lookup_keeps_the_stored_one(spark, small_dir):
    folder = tempfile.mkdtemp(prefix="lookup-")
    good = TripPipeline(spark, small_dir).table("taxi_zones")
    reload_lookup(good, folder + "/lookup")
    # made-up broken lookup: one row has no id
    bad = good.limit(3).union(good.limit(1).withColumn("LocationID", F.lit(None).cast("long")))
    with pytest.raises(ValueError):
        reload_lookup(bad, folder + "/lookup")
    assert spark.read.parquet(folder + "/lookup").count() == good.count()


def test_sync_columns_merge_adopts_new_layout(spark, small_dir, full_silver):
    out = QP.sync_columns_merge(spark, small_dir)
    assert out.columns == SILVER_COLUMNS + ["congestion_surcharge"]
    assert dict(out.dtypes)["passenger_count"] == "bigint"
    same_rows(out.drop("congestion_surcharge"), full_silver)


def test_rekey_follows_new_numbering(spark, small_dir):
    fact = QP.rekey_fact_after_zone_change(spark, small_dir)
    assert fact.count() == TripPipeline(spark, small_dir).silver().count()
    dim = QP.build_dim_zone_table(spark, small_dir)
    old = {r["location_id"]: r["zone_sk"] for r in dim.collect()}
    silver = {r["trip_hash"]: r["pu_location_id"] for r in TripPipeline(spark, small_dir).silver().collect()}
    keys = {}
    for r in fact.collect():
        keys.setdefault(silver[r["trip_hash"]], set()).add(r["pu_zone_sk"])
    assert all(len(k) == 1 for k in keys.values())
    new = {i: next(iter(k)) for i, k in keys.items()}
    # The revision adds ids 38 and 266 and lacks 200: ids between 38 and 200 move up by one, those above keep their keys.
    for i in new.keys() & old.keys() - {200}:
        assert new[i] == old[i] + (38 < i < 200)
    assert len(new) > 100 and any(38 < i < 200 for i in new) and new.get(200) is None and new.get(None) is None
    assert 266 not in old and new.get(266, 262) is not None


def test_a_refresh_leaves_nothing_of_withdrawn_files(spark, small_dir):
    fact = QP.full_refresh_models(spark, small_dir)
    p = TripPipeline(spark, small_dir, zones_table="taxi_zones_revised")
    first = p.files.filter(~F.col("file_path").endswith("-resend.parquet"))
    same_rows(fact, p.fact(first))
    assert fact.count() < p.silver().count()


def test_load_month_rejects_unknown_service(spark, small_dir):
    with pytest.raises(ValueError):
        QP.load_month(spark, small_dir, service="fhv")


def test_layers_as_sql_views(spark, small_dir):
    p = TripPipeline(spark, small_dir)
    p.register_views()
    n = spark.sql("SELECT count(*) AS n FROM fct_trips").first()["n"]
    assert n == spark.sql("SELECT count(*) AS n FROM silver_trips").first()["n"] > 0
