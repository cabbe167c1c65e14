"""Jobs without cross-check SQL, checked against exact or brute-force versions."""

import glob

from pyspark.sql import functions as F
from farebox.plans.pipeline import TripPipeline
from farebox.plans.reports import with_minutes
from farebox.plans.silver import valid_period, with_trip_hash
from farebox.functions.expressions import year_month
from farebox.queries import audits as QA
from farebox.queries import pipeline as QP
from farebox.queries import reports as QR


def test_approx_distinct_within_five_percent(spark, small_dir):
    exact = {(r[0], r[1]): r[2] for r in with_trip_hash(valid_period(TripPipeline(spark, small_dir).staged()))
             .groupBy("service_type", year_month("pickup_datetime")).agg(F.count_distinct("trip_hash")).collect()}
    got = {(r[0], r[1]): r[2] for r in QA.approx_distinct_trips(spark, small_dir).collect()}
    assert set(got) == set(exact)
    assert all(abs(got[k] - exact[k]) <= 0.05 * exact[k] for k in exact)


def _rank_ok(values, v, q, n):
    below = sum(1 for x in values if x < v)
    at_most = sum(1 for x in values if x <= v)
    return below <= (q + 0.01) * n and at_most >= (q - 0.01) * n


def test_fare_quantiles_within_rank_error(spark, small_dir):
    fact = TripPipeline(spark, small_dir).fact()
    for r in QR.approx_fare_quantiles(spark, small_dir).collect():
        vals = [x[0] for x in fact.filter((F.col("service_type") == r["service_type"])
                                          & F.col("total_amount").isNotNull()).select("total_amount").collect()]
        for q, name in [(0.5, "p50"), (0.9, "p90"), (0.99, "p99")]:
            assert _rank_ok(vals, r[name], q, len(vals))


def test_duration_quantiles_within_rank_error(spark, small_dir):
    m = with_minutes(TripPipeline(spark, small_dir).fact()).filter("plausible")
    for r in QR.approx_duration_quantiles(spark, small_dir).collect():
        vals = [x[0] for x in m.filter((F.col("service_type") == r["service_type"])
                                       & (F.col("hour_band") == r["hour_band"])).select("minutes").collect()]
        assert _rank_ok(vals, r["p50"], 0.5, len(vals)) and _rank_ok(vals, r["p90"], 0.9, len(vals))


def test_bronze_load_counts_match_raw_rows(spark, small_dir):
    p = TripPipeline(spark, small_dir)
    raw = p.yellow_raw.select("src_file").union(p.green_raw.select("src_file"))
    want = {r[0]: r[1] for r in raw.groupBy("src_file").count().collect()}
    for r in QP.load_bronze_trips(spark, small_dir).collect():
        assert r["rows_appended"] == want.get(r["file_path"], 0)


def test_load_month_counts_its_own_files(spark, small_dir):
    row = QP.load_month(spark, small_dir).first()
    assert (row["service"], row["year"], row["month"]) == ("yellow", 2019, 3)
    p = TripPipeline(spark, small_dir)
    files = p.files.filter("service = 'yellow' AND year = 2019 AND month = 3").select("file_path")
    assert row["rows_bronze"] == p.yellow_raw.join(files, F.col("src_file") == F.col("file_path")).count()
    assert row["rows_gold"] == row["rows_silver"] > 0 and row["gold_loaded"]


def test_load_checks_flag_empty_files(spark, small_dir):
    rows = QA.check_load_nonempty(spark, small_dir).collect()
    assert {r["scope"] for r in rows} == {"file", "month", "lookup"}
    p = TripPipeline(spark, small_dir)
    want = {r[0]: r[1] for r in p.yellow_raw.select("src_file").union(p.green_raw.select("src_file")).groupBy("src_file").count().collect()}
    files = {r["name"]: (r["rows"], r["passed"]) for r in rows if r["scope"] == "file"}
    assert files == {r["file_path"]: (want.get(r["file_path"], 0), r["file_path"] in want) for r in p.files.filter("service != 'fhv'").collect()}
    assert (0, False) in files.values()
    assert [r for r in rows if r["scope"] == "lookup"][0]["passed"]
