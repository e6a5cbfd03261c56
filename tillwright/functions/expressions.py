"""Column expressions shared by the models.

All of them return ``Column`` objects built from Spark built-ins, so the
optimizer sees through them and they stay inside whole-stage code generation.
"""

from __future__ import annotations

from datetime import date
from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F

from tillwright.config import DEFAULT_PARAMS, Params


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def not_deleted(tombstone: Column | str = "_fivetran_deleted") -> Column:
    """True for rows whose tombstone is false or null.

    Written as ``is null or not flag`` rather than ``coalesce`` so that the
    predicate reaches the Parquet reader as a pushed filter.
    """
    c = _col(tombstone)
    return c.isNull() | ~c


def safe_divide(numerator: Column | str, denominator: Column | str, default: float = 0.0) -> Column:
    """``default`` when the denominator is 0, null when it is null, else the quotient.

    Both sides are divided as doubles, so the result is a double whatever the
    input types.
    """
    n = _col(numerator).cast("double")
    d = _col(denominator)
    return F.when(d == 0, F.lit(default).cast("double")).otherwise(n / d.cast("double"))


def classify_customer_tier(value: Column | str, params: Params = DEFAULT_PARAMS) -> Column:
    """Customer tier from lifetime revenue: platinum, gold, silver, else bronze (null too)."""
    v = _col(value)
    return (
        F.when(v >= F.lit(params.platinum), "platinum")
        .when(v >= F.lit(params.gold), "gold")
        .when(v >= F.lit(params.silver), "silver")
        .otherwise("bronze")
    )


def price_tier(unit_price: Column | str) -> Column:
    """Product price band: premium from 100, mid-range from 50, else budget (null too)."""
    p = _col(unit_price)
    return (
        F.when(p >= F.lit(Decimal("100")), "premium")
        .when(p >= F.lit(Decimal("50")), "mid-range")
        .otherwise("budget")
    )


def flag(predicate: Column) -> Column:
    """A boolean that is false, never null, where the predicate is unknown."""
    return F.coalesce(predicate, F.lit(False))


# Calendar helpers work on the wall-clock fields of zone-less timestamps, so
# their results never depend on the session time zone (``date_trunc`` would
# return a zoned timestamp and shift around daylight-saving changes).

def month_start(ts: Column | str) -> Column:
    """First instant of the month, as a timestamp without zone."""
    return F.trunc(F.to_date(_col(ts)), "month").cast("timestamp_ntz")


def year_start(ts: Column | str) -> Column:
    """First instant of the year, as a timestamp without zone."""
    return F.trunc(F.to_date(_col(ts)), "year").cast("timestamp_ntz")


def week_start(ts: Column | str) -> Column:
    """The Monday (a date) of the week holding ``ts``."""
    day = F.to_date(_col(ts))
    return F.date_sub(day, (F.dayofweek(day) + F.lit(5)) % F.lit(7))


def hour_start(ts: Column | str) -> Column:
    """The wall-clock hour holding ``ts``, as a timestamp without zone."""
    c = _col(ts)
    return F.make_timestamp_ntz(F.year(c), F.month(c), F.dayofmonth(c), F.hour(c), F.lit(0), F.lit(0))


def day_of_week_sunday_zero(ts: Column | str) -> Column:
    """Day of the week, 0 for Sunday through 6 for Saturday."""
    return (F.dayofweek(_col(ts)) - 1).cast("int")


def days_between(start: Column | str, end: Column | str) -> Column:
    """Midnights crossed from ``start`` to ``end`` (negative when end is earlier)."""
    return F.datediff(_col(end), _col(start)).cast("int")


def hour_boundaries_between(start: Column | str, end: Column | str) -> Column:
    """Hour boundaries crossed from ``start`` to ``end``: 10:59 to 11:01 gives 1.

    Both times are truncated to the hour before they are differenced; null
    when either is null.
    """
    return F.timestamp_diff("HOUR", hour_start(start), hour_start(end)).cast("long")


def as_of_date(params: Params = DEFAULT_PARAMS) -> Column:
    """The reporting date as a date literal, or the current date when unset."""
    if params.as_of is None:
        return F.current_date()
    return F.lit(params.as_of if isinstance(params.as_of, date) else date.fromisoformat(str(params.as_of)))


def round_half_away(x: Column | str, places: int = 2) -> Column:
    """Round a double half away from zero, identically in any IEEE engine."""
    v = _col(x).cast("double")
    scale = float(10**places)
    return F.signum(v) * F.floor(F.abs(v) * F.lit(scale) + F.lit(0.5)) / F.lit(scale)


def line_net_revenue(line_total: Column | str, discount_pct: Column | str) -> Column:
    """Line revenue after its percent discount, exact in decimal; a null discount counts as 0."""
    total = _col(line_total)
    pct = F.coalesce(_col(discount_pct), F.lit(Decimal("0.00")))
    return (total * (F.lit(Decimal("100")) - pct) * F.lit(Decimal("0.01"))).cast("decimal(27,6)")
