"""Physical plan shape: broadcast lookups, one keyed shuffle, no Python in the hot path, pruning."""

import contextlib
import io
import re

import pytest

from farebox.plans import reports
from farebox.plans.pipeline import TripPipeline


@pytest.fixture(autouse=True)
def no_cached_plans(spark):
    # other tests cache the same plans; a cached plan would replace the shuffle being checked
    spark.catalog.clearCache()


def plan_text(df) -> str:
    buf = io.StringIO()
    with contextlib.redirect_stdout(buf):
        df.explain(mode="formatted")
    return buf.getvalue()


def test_silver_shuffles_once_on_the_trip_key(spark, small_dir):
    text = plan_text(TripPipeline(spark, small_dir).silver())
    hash_shuffles = [a.split("#")[0] for a in re.findall(r"hashpartitioning\(([^)]*)\)", text)]
    assert hash_shuffles.count("trip_hash") == 1
    # the only other keyed shuffles reduce the zone lookup to one row per id (broadcast side)
    assert set(hash_shuffles) <= {"trip_hash", "location_id"}
    assert "BroadcastHashJoin" in text
    assert "SortMergeJoin" not in text


@pytest.mark.parametrize("report", ["monthly_revenue", "borough_revenue", "speed_by_hour_band",
                                    "top_pickup_zones", "weekday_hour_demand", "demand_matrix"])
def test_reports_stay_in_the_jvm(spark, small_dir, report):
    text = plan_text(getattr(reports, report)(TripPipeline(spark, small_dir).fact()))
    assert not re.search(r"PythonUDF|BatchEvalPython|ArrowEvalPython|FlatMapGroupsInPandas", text)


def test_stored_silver_moves_trips_once_and_without_their_key(spark, small_dir):
    text = plan_text(TripPipeline(spark, small_dir).silver(to_store=True))
    shuffles = [[c.split("#")[0].strip() for c in keys.split(",")] for keys in re.findall(r"hashpartitioning\(([^)]*)\)", text)]
    # the others reduce the zone lookup to one row per id
    assert [keys[:-1] for keys in shuffles if keys[0] != "location_id"] == [["service_type", "_pickup_day"]]
