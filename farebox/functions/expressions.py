"""Column expressions shared by every layer.

All of them are built from ``pyspark.sql.functions`` so they stay inside
whole-stage code generation, and none depends on the session time zone:
trip times are wall-clock ``timestamp_ntz`` values, and every calendar
field is read from them without converting to an instant.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

# Inclusive bounds of the valid trip period used by the silver layer.
VALID_PERIOD_START = dt.datetime(2009, 1, 1, 0, 0, 0)
VALID_PERIOD_END = dt.datetime(2025, 12, 31, 0, 0, 0)

# Pickup hour bands of the speed reports, as (label, first hour, last hour).
HOUR_BANDS = [("00-05", 0, 5), ("06-11", 6, 11), ("12-17", 12, 17), ("18-23", 18, 23)]


def _c(col: Column | str) -> Column:
    return F.col(col) if isinstance(col, str) else col


def ntz_literal(value: dt.datetime) -> Column:
    """A ``timestamp_ntz`` literal that no session zone can shift."""
    return F.lit(value.strftime("%Y-%m-%d %H:%M:%S.%f")).cast("timestamp_ntz")


def round_to_long(col: Column | str) -> Column:
    """Numeric value as bigint, fractions rounded half away from zero (2.5 -> 3)."""
    return F.round(_c(col).cast("double"), 0).cast("long")


def ts_text_millis(col: Column | str) -> Column:
    """Wall-clock text ``yyyy-MM-dd HH:mm:ss.SSS`` of a timestamp_ntz.

    Built from the zone-free string cast (``date_format`` would go through the
    session zone); the fraction is padded or cut to exactly three digits.
    """
    s = _c(col).cast("string")
    return F.concat(F.substring(s, 1, 19), F.lit("."), F.rpad(F.substring(s, 21, 9), 3, "0"))


def trip_hash(pickup: Column | str, dropoff: Column | str, pu: Column | str,
              do: Column | str, service: Column | str) -> Column:
    """Trip key: lower-case hex MD5 of ``P|D|PU|DO|S`` with null parts as ''."""
    parts = [
        F.coalesce(ts_text_millis(pickup), F.lit("")),
        F.coalesce(ts_text_millis(dropoff), F.lit("")),
        F.coalesce(_c(pu).cast("string"), F.lit("")),
        F.coalesce(_c(do).cast("string"), F.lit("")),
        F.coalesce(_c(service).cast("string"), F.lit("")),
    ]
    return F.md5(F.concat_ws("|", *parts))


def in_valid_period(pickup: Column | str = "pickup_datetime",
                    dropoff: Column | str = "dropoff_datetime",
                    lo: dt.datetime = VALID_PERIOD_START,
                    hi: dt.datetime = VALID_PERIOD_END) -> Column:
    """Pickup and dropoff both non-null and inside [lo, hi]."""
    lo_c, hi_c = ntz_literal(lo), ntz_literal(hi)
    p, d = _c(pickup), _c(dropoff)
    return (p.isNotNull() & d.isNotNull() & p.between(lo_c, hi_c) & d.between(lo_c, hi_c))


def year_month(col: Column | str) -> Column:
    """``yyyy-MM`` of a wall-clock timestamp or date."""
    c = _c(col)
    return F.concat(F.lpad(F.year(c).cast("string"), 4, "0"), F.lit("-"),
                    F.lpad(F.month(c).cast("string"), 2, "0"))


def month_text(year: Column | str, month: Column | str) -> Column:
    """``yyyy-MM`` from integer year and month columns."""
    return F.concat(F.lpad(_c(year).cast("string"), 4, "0"), F.lit("-"),
                    F.lpad(_c(month).cast("string"), 2, "0"))


def hour_of_day(col: Column | str) -> Column:
    return F.hour(_c(col)).cast("long")


def hour_start(col: Column | str) -> Column:
    """The wall-clock hour a timestamp_ntz falls in, as timestamp_ntz."""
    c = _c(col)
    return F.make_timestamp_ntz(F.year(c), F.month(c), F.dayofmonth(c), F.hour(c), F.lit(0), F.lit(0))


def day_of_week(col: Column | str) -> Column:
    """0 for Sunday through 6 for Saturday, of the wall-clock date."""
    return (F.dayofweek(_c(col).cast("date")) - 1).cast("long")


def hour_band(col: Column | str) -> Column:
    """Pickup hour band; a null time falls into the last band."""
    h = F.hour(_c(col))
    expr = None
    for label, lo, hi in HOUR_BANDS[:-1]:
        expr = (F.when(h.between(lo, hi), label) if expr is None
                else expr.when(h.between(lo, hi), label))
    return expr.otherwise(HOUR_BANDS[-1][0])


def wallclock_seconds_between(start: Column | str, end: Column | str) -> Column:
    """Elapsed wall-clock seconds from start to end (end - start), zone-free."""
    a, b = _c(start), _c(end)
    return (F.datediff(b.cast("date"), a.cast("date")).cast("long") * 86400
            + (F.hour(b) - F.hour(a)).cast("long") * 3600
            + (F.minute(b) - F.minute(a)).cast("long") * 60
            + (F.second(b) - F.second(a)).cast("long"))


def minutes_between(start: Column | str, end: Column | str) -> Column:
    """Minute boundaries crossed on the wall clock (10:00:59 -> 10:01:01 is 1)."""
    a, b = _c(start), _c(end)
    return (F.datediff(b.cast("date"), a.cast("date")).cast("long") * 1440
            + (F.hour(b) - F.hour(a)).cast("long") * 60
            + (F.minute(b) - F.minute(a)).cast("long"))


def is_plausible(distance: Column | str, minutes: Column, lo: int = 1, hi: int = 120) -> Column:
    """Positive distance and a duration of lo..hi minutes; unknowns are not plausible."""
    return F.coalesce((_c(distance) > 0) & minutes.between(lo, hi), F.lit(False))


def safe_divide(num: Column | str, den: Column | str) -> Column:
    """num / den, null when den is zero or null."""
    return F.try_divide(_c(num), F.nullif(_c(den), F.lit(0)))


def money(col: Column | str) -> Column:
    """A stored two-decimal amount as an exact decimal."""
    return _c(col).cast("decimal(18,2)")


def cents(col: Column | str) -> Column:
    """A stored two-decimal amount as a whole number of cents."""
    return (money(col) * 100).cast("long")


def money_sum(col: Column | str) -> Column:
    """Exact decimal sum of two-decimal amounts (null when all are null)."""
    return F.sum(money(col))


def rounded_money_sum(col: Column | str) -> Column:
    """Sum of amounts, rounded half away from zero to 2 decimals, as double."""
    return F.round(money_sum(col), 2).cast("double")


def exact_ratio_round(num: Column, den: Column, scale: int, num_scale: int = 0) -> Column:
    """(num / 10**num_scale) / den rounded half away from zero to ``scale`` decimals.

    ``num`` and ``den`` are whole numbers (counts, cents, minutes). The quotient
    is rounded once, in integer arithmetic, so no intermediate rounding can move
    a result across a tie. Null when ``den`` is zero or either side is null.
    """
    shift = scale - num_scale
    n = num.cast("long") * F.lit(10 ** shift) if shift >= 0 else num.cast("long")
    d = den.cast("long") if shift >= 0 else den.cast("long") * F.lit(10 ** (-shift))
    q = F.call_function("div", F.abs(n) * 2 + d, d * 2)
    signed = F.when(n < 0, -q).otherwise(q)
    return F.when(d.isNull() | (d == 0) | n.isNull(), F.lit(None).cast("double")).otherwise(
        signed.cast("double") / F.lit(float(10 ** scale)))


def rounded_money_mean(col: Column | str) -> Column:
    """Mean of non-null amounts, rounded half away from zero to 2 decimals."""
    c = _c(col)
    return exact_ratio_round(F.sum(cents(c)), F.count(c), 2, num_scale=2)


def rounded_mean_of_whole(col: Column | str, scale: int = 2) -> Column:
    """Mean of a whole-number column (such as minutes), rounded exactly."""
    c = _c(col)
    return exact_ratio_round(F.sum(c.cast("long")), F.count(c), scale)


def rounded_count_share(part: Column, whole: Column, scale: int = 4) -> Column:
    """part / whole of two counts, rounded half away from zero."""
    return exact_ratio_round(part, whole, scale)
