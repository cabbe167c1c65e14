import datetime as dt
import tempfile

import pytest

from farebox.plans import reports as R
from farebox.plans.pipeline import TripPipeline
from tests.hand_fixture import write_hand_folder


@pytest.fixture(scope="module")
def hand(spark):
    folder = write_hand_folder(spark, tempfile.mkdtemp(prefix="hand-"))
    p = TripPipeline(spark, folder)
    return p, p.fact().cache(), p.silver().cache()


def rows(df):
    return [tuple(r) for r in df.collect()]


def test_silver_keeps_latest_versions(hand):
    _, _, silver = hand
    hashes = {r["trip_hash"]: r for r in silver.collect()}
    assert len(hashes) == 7
    row2 = hashes["466e1ab35543f9cc89d728b764bd21ab"]
    assert row2["total_amount"] == 12.0 and row2["tip_amount"] == 2.0
    expected = {"e38d1c4a8cd8d5f5bf2588b2608bc4f5", "ce6a1143e561f259a82ae834048d77dc",
                "39abeffbba66a981c248c122cd8b7a61", "735435b555a58325777cbdef8a6db7df",
                "23ad5787d29d0acec6a63ac7dc8c1b64", "29bd2c1564ea643e7eafe99b60f83ce7"}
    assert expected <= set(hashes)
    assert hashes["39abeffbba66a981c248c122cd8b7a61"]["total_amount"] == 4.0  # reversal loses the tie
    assert hashes["23ad5787d29d0acec6a63ac7dc8c1b64"]["pickup_zone"] is None
    assert hashes["735435b555a58325777cbdef8a6db7df"]["pickup_borough"] is None


def test_profile(hand):
    _, fact, _ = hand
    assert rows(R.fact_profile(fact)) == [(7, dt.datetime(2009, 1, 1), dt.datetime(2019, 3, 31, 18, 0))]


def test_monthly_revenue(hand):
    _, fact, _ = hand
    assert rows(R.monthly_revenue(fact)) == [
        ("2019-01", "green", 1, 8.0), ("2019-01", "yellow", 2, 15.5), ("2019-02", "yellow", 1, 4.0),
        ("2019-03", "green", 1, 15.0), ("2019-03", "yellow", 1, 90.0)]


def test_borough_revenue(hand):
    _, fact, _ = hand
    assert rows(R.borough_revenue(fact)) == [
        ("Manhattan", "green", 8.0, 0.0), ("Queens", "yellow", 7.5, 0.5), ("Manhattan", "yellow", 7.0, 1.0)]


def test_speed_by_hour_band(hand):
    _, fact, _ = hand
    assert rows(R.speed_by_hour_band(fact)) == [
        ("00-05", "green", 13.5, 15.0), ("00-05", "yellow", 7.0, 12.0),
        ("06-11", "yellow", 1.0, 6.0), ("18-23", "yellow", 120.0, 15.0)]


def test_top_pickup_zones(hand):
    _, fact, _ = hand
    assert rows(R.top_pickup_zones(fact)) == [
        ("Alpha", "yellow", 3), ("Alpha", "green", 1), ("Beta, East", "yellow", 1)]


def test_weekday_hour_demand(hand):
    _, fact, _ = hand
    assert rows(R.weekday_hour_demand(fact)) == [(0, 2, 1), (0, 10, 1), (2, 0, 2), (5, 12, 1)]


def test_demand_matrix_has_24_hours(hand):
    _, fact, _ = hand
    m = R.demand_matrix(fact)
    assert m.columns == ["day_of_week"] + [f"h{h:02d}" for h in range(24)]
    assert rows(m.select("day_of_week", "h02", "h10"))[0] == (0, 1, 1)


def test_trip_minutes(hand):
    _, fact, _ = hand
    got = {r["trip_hash"]: (r["minutes"], r["plausible"]) for r in R.trip_minutes(fact).collect()}
    assert got["ce6a1143e561f259a82ae834048d77dc"] == (1, True)
    assert got["39abeffbba66a981c248c122cd8b7a61"] == (0, False)
    assert got["23ad5787d29d0acec6a63ac7dc8c1b64"] == (20, True)
    assert got["29bd2c1564ea643e7eafe99b60f83ce7"] == (10, False)
