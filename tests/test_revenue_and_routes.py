"""Revenue components, reversed charges, shared rides, travel times and zone names as of the pickup."""

import datetime as dt
import tempfile

import pytest

from farebox.plans import routes, zone_history
from farebox.plans.pipeline import TripPipeline
from farebox.plans.revenue import REVENUE_BY_COMPONENT_SQL, SETTLED_REVENUE_SQL
from farebox.plans.routes import SHARED_RIDE_POTENTIAL_SQL
from farebox.plans.zone_history import ZONES_AS_OF_PICKUP_SQL
from farebox.queries import pipeline as QP
from farebox.queries import reports as QR
from tests.compare import assert_same_rows


@pytest.mark.parametrize("which", ["small_dir", "odd_dir"])
@pytest.mark.parametrize("job,sql", [
    (QR.revenue_by_component, REVENUE_BY_COMPONENT_SQL), (QR.settled_revenue, SETTLED_REVENUE_SQL),
    (QR.shared_ride_potential, SHARED_RIDE_POTENTIAL_SQL), (QP.keep_zone_history, ZONES_AS_OF_PICKUP_SQL)])
def test_matches_sql(spark, request, which, job, sql):
    d = request.getfixturevalue(which)
    assert_same_rows(job(spark, d), sql, d)


def trips(spark, rows):
    """Made-up trips: pickup, minutes, from, to."""
    t = dt.datetime.fromisoformat
    return spark.createDataFrame([(t(p), t(p) + dt.timedelta(minutes=m), a, b, 1.0) for p, m, a, b in rows],
                                 "pickup_datetime timestamp_ntz, dropoff_datetime timestamp_ntz, pu_location_id long, do_location_id long, trip_distance double")


def test_rides_are_shared_across_midnight(spark):
    at = lambda times, a, b: [(f"2019-03-{x}", 5, a, b) for x in times]
    rows = (at(["09 10:00:00", "09 10:04:00", "09 10:08:00"], 1, 2) + at(["09 10:00:00", "09 10:04:00", "09 10:08:00", "09 10:12:00"], 2, 1)
            # Open at both ends of a day, on through three days, and apart by one second too much.
            + at(["09 23:57:00", "10 00:02:00", "10 00:06:00", "10 12:00:00", "10 23:58:00", "11 00:03:00"], 3, 3)
            + at(["09 23:58:00", "10 00:03:01"], 4, 4) + at(["09 12:00:00"] * 5, 5, 5) + [("2019-03-09 10:00:00", 5, None, 1)])
    got = {(r[0], r[1]): (r[2], r[3]) for r in routes.shared_ride_potential(trips(spark, rows)).collect()}
    assert got == {(1, 2): (3, 1), (2, 1): (4, 2), (3, 3): (6, 2), (4, 4): (2, 0), (5, 5): (5, 2)}


def shortest_chains(legs):
    """Brute force: the best total of every number of legs, from every start."""
    out = {}
    for start in {a for a, _ in legs}:
        reached, n = {start: 0.0}, 0
        while reached:
            n, step = n + 1, {}
            for (a, b), m in legs.items():
                if a in reached and b != start and (start, b) not in out:
                    step[b] = min(step.get(b, 1e9), reached[a] + m)
            out.update({(start, b): (n, m) for b, m in step.items()})
            reached = step
    return out


def test_travel_times_take_the_fewest_legs(spark, small_dir):
    made_up = trips(spark, [("2019-03-09 10:00:00", m, a, b) for m, a, b in
                            [(50, 1, 2), (10, 1, 3), (10, 3, 2), (5, 2, 4), (9, 3, 4), (1, 4, 5), (3, 5, 1), (8, 6, 6), (0, 1, 5), (7, 7, 1)]])
    silver = TripPipeline(spark, small_dir).silver()
    for rows in (made_up, silver.filter("pu_location_id % 4 = 1 or do_location_id % 9 = 2")):
        legs = {(r[0], r[1]): r[2] for r in rows.select("pu_location_id", "do_location_id", "pickup_datetime", "dropoff_datetime", "trip_distance")
                .toPandas().dropna(subset=["pu_location_id", "do_location_id"])
                .assign(m=lambda d: (d.dropoff_datetime.dt.floor("min") - d.pickup_datetime.dt.floor("min")).dt.total_seconds() / 60)
                .query("1 <= m <= 120 and trip_distance > 0 and pu_location_id != do_location_id")
                .groupby(["pu_location_id", "do_location_id"]).m.mean().reset_index().itertuples(index=False)}
        got = {(r[0], r[1]): (r[2], r[3]) for r in routes.zone_travel_times(rows).collect()}
        want = shortest_chains(legs)
        assert got.keys() == want.keys() and max(n for n, _ in got.values()) > 2
        assert all(got[k][0] == want[k][0] and got[k][1] == pytest.approx(want[k][1]) for k in want)


def test_zone_history_keeps_one_row_per_unbroken_span(spark):
    path = f"{tempfile.mkdtemp(prefix='farebox-history-')}/zones"
    lookup = lambda *rows: spark.createDataFrame([(i, b, z, None) for i, z, b in rows], "location_id long, borough string, zone_name string, service_zone string")
    first, second = lookup((1, "a", "x"), (2, "b", None), (3, "c", "x")), lookup((1, "a", "x"), (2, "b", "y"), (4, "d", "x"), (4, "e", "x"))
    day, later = dt.datetime(2019, 4, 1), dt.datetime(2019, 5, 1)
    state = lambda: {tuple(r) for r in spark.read.parquet(path).collect()}
    zone_history.store_revision(spark, path, first)
    want = {(1, "a", "x", None, None), (2, "b", None, None, day), (2, "b", "y", day, None), (3, "c", "x", None, day), (4, "d", "x", day, None)}
    for revision, since in ((second, day), (second, day), (first, None)):
        zone_history.store_revision(spark, path, revision, since)
        assert state() == want
    with pytest.raises(ValueError):
        zone_history.store_revision(spark, path, second)
    zone_history.store_revision(spark, path, first, later)
    assert {(2, "b", "y", day, later), (2, "b", None, later, None), (3, "c", "x", None, day), (3, "c", "x", later, None)} < state()
    # Another revision of the same day replaces what the one before it said.
    zone_history.store_revision(spark, path, second, later)
    assert state() == want
