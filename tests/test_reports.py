import pytest

from pyspark.sql import functions as F

from farebox.plans import reports as R
from farebox.plans.pipeline import FACT_TRIPS_SQL, SILVER_TRIPS_SQL, TripPipeline
from farebox.plans.restatements import REVENUE_AS_REPORTED_SQL
from farebox.plans.staging import STAGED_TRIPS_SQL
from farebox.plans.zones import ZONE_PAIR_FLOWS_SQL, ZONE_TAXI_BALANCE_SQL
from farebox.queries import reports as QR
from tests.compare import assert_same_rows

REPORTS = [
    ("monthly_revenue", R.MONTHLY_REVENUE_SQL, True),
    ("borough_revenue", R.BOROUGH_REVENUE_SQL, False),
    ("speed_by_hour_band", R.SPEED_BY_HOUR_BAND_SQL, True),
    ("top_pickup_zones", R.TOP_PICKUP_ZONES_SQL, True),
    ("weekday_hour_demand", R.WEEKDAY_HOUR_DEMAND_SQL, True),
    ("monthly_trips_pivot", R.MONTHLY_TRIPS_PIVOT_SQL, True),
    ("borough_revenue_pivot", R.BOROUGH_REVENUE_PIVOT_SQL, False),
    ("speed_pivot", R.SPEED_PIVOT_SQL, True),
    ("demand_matrix", R.DEMAND_MATRIX_SQL, True),
    ("fact_profile", R.FACT_PROFILE_SQL, False),
    ("trips_per_service", R.TRIPS_PER_SERVICE_SQL, False),
    ("borough_flows", R.BOROUGH_FLOWS_SQL, False),
    ("hourly_zone_demand", R.HOURLY_ZONE_DEMAND_SQL, False),
    ("payment_type_mix", R.PAYMENT_TYPE_MIX_SQL, False),
    ("tip_rate_by_borough", R.TIP_RATE_BY_BOROUGH_SQL, False),
    ("trip_distance_histogram", R.TRIP_DISTANCE_HISTOGRAM_SQL, False),
    ("daily_revenue", R.DAILY_REVENUE_SQL, False),
    ("trip_minutes", R.TRIP_MINUTES_SQL, False),
    ("plausible_trip_share", R.PLAUSIBLE_TRIP_SHARE_SQL, False),
    ("borough_hour_speed", R.BOROUGH_HOUR_SPEED_SQL, True),
]


@pytest.mark.parametrize("which", ["small_dir", "odd_dir"])
def test_staged_silver_fact_match_sql(spark, request, which):
    d = request.getfixturevalue(which)
    p = TripPipeline(spark, d)
    assert_same_rows(p.staged(), STAGED_TRIPS_SQL, d)
    assert_same_rows(p.silver(), SILVER_TRIPS_SQL, d)
    assert_same_rows(p.fact(), FACT_TRIPS_SQL, d)


@pytest.mark.parametrize("name,sql,ordered", REPORTS)
@pytest.mark.parametrize("which", ["small_dir", "odd_dir"])
def test_report_matches_sql(spark, request, which, name, sql, ordered):
    d = request.getfixturevalue(which)
    if name == "layer_reconciliation":
        p = TripPipeline(spark, d)
        df = R.layer_reconciliation(p.silver(), p.fact())
    else:
        df = getattr(R, name)(TripPipeline(spark, d).fact())
    assert_same_rows(df, sql, d, ordered=ordered)


@pytest.mark.parametrize("which", ["small_dir", "odd_dir"])
def test_zone_and_restatement_reports_match_sql(spark, request, which):
    d = request.getfixturevalue(which)
    assert_same_rows(QR.zone_pair_flows(spark, d), ZONE_PAIR_FLOWS_SQL, d, ordered=True)
    balance = QR.zone_taxi_balance(spark, d)
    assert_same_rows(balance, ZONE_TAXI_BALANCE_SQL, d, ordered=True)
    silver = TripPipeline(spark, d).silver()
    ends = silver.agg(F.count("pu_location_id"), F.count("do_location_id")).first()
    assert tuple(balance.agg(F.sum("taxis_out"), F.sum("taxis_in")).first()) == tuple(ends)
    reported = QR.revenue_as_reported(spark, d)
    assert_same_rows(reported, REVENUE_AS_REPORTED_SQL, d, ordered=True)
    last = reported.groupBy("report_date").agg(F.sum("trips").alias("n")).orderBy(F.desc("report_date")).first()
    assert last["n"] == silver.count()


def test_layer_reconciliation(spark, small_dir):
    p = TripPipeline(spark, small_dir)
    assert_same_rows(R.layer_reconciliation(p.silver(), p.fact()), R.LAYER_RECONCILIATION_SQL, small_dir)
