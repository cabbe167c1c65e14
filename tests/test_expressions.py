import datetime as dt

from pyspark.sql import functions as F

from farebox.functions import expressions as E


def one(spark, *cols):
    return spark.range(1).select(*cols).first()


def test_rounding_half_away_from_zero(spark):
    r = one(spark, E.round_to_long(F.lit(2.5)), E.round_to_long(F.lit(-2.5)), E.round_to_long(F.lit(1.49)))
    assert tuple(r) == (3, -3, 1)


def test_exact_ratio_rounding_on_ties(spark):
    r = one(spark, E.exact_ratio_round(F.lit(25), F.lit(2), 2, num_scale=2),
            E.exact_ratio_round(F.lit(-25), F.lit(2), 2, num_scale=2),
            E.exact_ratio_round(F.lit(1), F.lit(3), 4),
            E.exact_ratio_round(F.lit(1), F.lit(0), 4))
    assert tuple(r) == (0.13, -0.13, 0.3333, None)


def test_money_mean_is_exact(spark):
    df = spark.createDataFrame([(0.10,), (0.15,)], "x double")
    assert df.agg(E.rounded_money_mean("x")).first()[0] == 0.13


def test_timestamp_text_and_hash(spark):
    p = F.lit("2019-01-01 00:46:40").cast("timestamp_ntz")
    d = F.lit("2019-01-01 00:53:20").cast("timestamp_ntz")
    frac = F.lit("2019-01-01 00:46:40.123456").cast("timestamp_ntz")
    r = one(spark, E.ts_text_millis(p), E.ts_text_millis(frac),
            E.trip_hash(p, d, F.lit(10), F.lit(20), F.lit("yellow")))
    assert tuple(r) == ("2019-01-01 00:46:40.000", "2019-01-01 00:46:40.123", "466e1ab35543f9cc89d728b764bd21ab")


def test_minutes_cross_boundaries_and_dst(spark):
    def m(a, b):
        return E.minutes_between(F.lit(a).cast("timestamp_ntz"), F.lit(b).cast("timestamp_ntz"))
    r = one(spark, m("2019-01-06 10:00:59", "2019-01-06 10:01:01"),
            m("2019-02-01 12:00:00", "2019-02-01 12:00:59"),
            m("2019-03-10 02:50:00", "2019-03-10 03:10:00"),
            m("2019-11-03 01:50:00", "2019-11-03 01:10:00"))
    assert tuple(r) == (1, 0, 20, -40)


def test_calendar_fields(spark):
    ts = F.lit("2019-03-10 02:30:00").cast("timestamp_ntz")
    r = one(spark, E.day_of_week(ts), E.hour_of_day(ts), E.year_month(ts), E.hour_band(ts),
            E.hour_band(F.lit(None).cast("timestamp_ntz")))
    assert tuple(r) == (0, 2, "2019-03", "00-05", "18-23")


def test_valid_period_bounds(spark):
    def ok(p, d):
        return E.in_valid_period(F.lit(p).cast("timestamp_ntz"), F.lit(d).cast("timestamp_ntz"))
    r = one(spark, ok("2009-01-01 00:00:00", "2025-12-31 00:00:00"), ok("2008-12-31 23:59:59", "2009-01-01"),
            ok("2025-12-30 00:00:00", "2025-12-31 00:00:01"))
    assert tuple(r) == (True, False, False)
    assert E.ntz_literal(dt.datetime(2009, 1, 1)) is not None
