"""Business rules as Spark column expressions."""

from __future__ import annotations

import datetime as _dt
from decimal import Decimal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

__all__ = [
    "AS_OF", "TAX_RATE", "FEE_RATE", "text_key", "status_is", "canonical_status",
    "canonical_content_type", "canonical_resolution", "is_active_status",
    "tax_of", "with_tax", "revenue_band", "month_label", "month_boundaries",
    "storage_rate", "email_is_valid", "lit_ts", "lit_date", "minus_calendar_months",
    "add_years_to_date", "add_tax_columns", "add_revenue_band",
]

# Reporting instant used when a job is not given one.
AS_OF = _dt.datetime(2026, 7, 15, 0, 0, 0)
# Sales tax applied to every invoice subtotal.
TAX_RATE = Decimal("0.16")
# Share of billing the platform keeps as its fee.
FEE_RATE = Decimal("0.20")


def lit_ts(value: _dt.datetime | _dt.date | str) -> Column:
    """A zone-free timestamp literal.  It is built from text, so neither the
    Python process's nor the session's time zone can shift it."""
    if isinstance(value, str):
        value = _dt.datetime.fromisoformat(value)
    if not isinstance(value, _dt.datetime):
        value = _dt.datetime(value.year, value.month, value.day)
    return F.lit(value.isoformat(sep=" ")).cast("timestamp_ntz")


def lit_date(value: _dt.date | str) -> Column:
    """A date literal (built from text, like :func:`lit_ts`)."""
    if isinstance(value, str):
        value = _dt.date.fromisoformat(value)
    if isinstance(value, _dt.datetime):
        value = value.date()
    return F.lit(value.isoformat()).cast("date")


def minus_calendar_months(ts: _dt.datetime, months: int) -> _dt.datetime:
    """``ts`` moved back by whole calendar months, keeping the time of day;
    the day is clamped to the end of the target month."""
    import calendar

    total = ts.year * 12 + (ts.month - 1) - months
    year, month = divmod(total, 12)
    month += 1
    day = min(ts.day, calendar.monthrange(year, month)[1])
    return ts.replace(year=year, month=month, day=day)


def text_key(col: str | Column, upper: bool = False) -> Column:
    """Comparison key that ignores case and trailing spaces (accents kept)."""
    c = F.rtrim(F.col(col) if isinstance(col, str) else col)
    return F.upper(c) if upper else F.lower(c)


def status_is(col: str | Column, status: str) -> Column:
    """True when a subscription status equals ``status`` ignoring case and
    trailing spaces."""
    return text_key(col) == F.lit(status.lower())


def is_active_status(col: str | Column = "status") -> Column:
    """True for active subscriptions (status ``Activa``)."""
    return status_is(col, "Activa")


def _canonical(col: str | Column, values: list[str]) -> Column:
    c = F.lower(F.trim(F.col(col) if isinstance(col, str) else col))
    expr = None
    for v in values:
        cond = c == F.lit(v.lower())
        expr = F.when(cond, F.lit(v)) if expr is None else expr.when(cond, F.lit(v))
    return expr.otherwise(F.lit(None).cast("string"))


def canonical_status(col: str | Column = "status") -> Column:
    """Status in canonical spelling, matched ignoring case and surrounding
    spaces; null when it is none of the three."""
    return _canonical(col, ["Activa", "Cancelada", "Vencida"])


def canonical_content_type(col: str | Column = "content_type") -> Column:
    """Content type in canonical spelling, or null when unknown."""
    return _canonical(col, ["VIDEO", "TEXTO", "IMAGEN"])


def canonical_resolution(col: str | Column = "resolution") -> Column:
    """Video resolution in canonical spelling, or null when unknown."""
    return _canonical(col, ["720p", "1080p", "4K"])


def tax_of(subtotal: str | Column, rate: Decimal | str = TAX_RATE) -> Column:
    """Tax on a subtotal, rounded to cents with halves away from zero;
    null for a null subtotal."""
    c = F.col(subtotal) if isinstance(subtotal, str) else subtotal
    return F.round(c * F.lit(Decimal(str(rate))), 2).cast("decimal(10,2)")


def with_tax(subtotal: str | Column, rate: Decimal | str = TAX_RATE) -> tuple[Column, Column]:
    """(tax, total) for a subtotal."""
    c = F.col(subtotal) if isinstance(subtotal, str) else subtotal
    tax = tax_of(c, rate)
    return tax, (c + tax).cast("decimal(10,2)")


def revenue_band(amount: str | Column) -> Column:
    """Revenue band: above 1000 ``Diamante``, 500 to 1000 inclusive ``Oro``,
    anything else, null included, ``Plata``."""
    c = F.col(amount) if isinstance(amount, str) else amount
    return (F.when(c > 1000, F.lit("Diamante"))
            .when(c >= 500, F.lit("Oro"))
            .otherwise(F.lit("Plata")))


def month_label(ts: str | Column) -> Column:
    """Calendar month as ``yyyy-MM``."""
    c = F.col(ts) if isinstance(ts, str) else ts
    return F.date_format(c, "yyyy-MM")


def month_boundaries(later: Column, earlier: Column) -> Column:
    """Number of month boundaries crossed from ``earlier`` to ``later``
    (Jan 31 to Feb 1 is 1)."""
    return ((F.year(later) - F.year(earlier)) * 12
            + F.month(later) - F.month(earlier))


def storage_rate(resolution: str | Column) -> Column:
    """Estimated gigabytes per minute of video: 4K 0.5, 1080p 0.1, else 0.05,
    matching the resolution ignoring case and trailing spaces."""
    key = text_key(resolution)
    return (F.when(key == "4k", F.lit(Decimal("0.50")))
            .when(key == "1080p", F.lit(Decimal("0.10")))
            .otherwise(F.lit(Decimal("0.05"))))


def email_is_valid(col: str | Column = "email") -> Column:
    """The address rule: one or more characters, '@', two or more, '.', two or
    more.  Null passes (a check on a null is not a violation)."""
    c = F.col(col) if isinstance(col, str) else col
    return c.like("%_@__%.__%")


def add_years_to_date(date: str | Column, years: int) -> Column:
    """A date moved by whole calendar years; 29 February lands on 28 February."""
    c = F.col(date) if isinstance(date, str) else date
    return F.add_months(c, 12 * years)


def add_tax_columns(df: DataFrame, amount: str, rate: Decimal | str = TAX_RATE) -> DataFrame:
    """``df`` with ``tax`` and ``total`` computed from an amount column."""
    tax, total = with_tax(amount, rate)
    return df.withColumn("tax", tax).withColumn("total", total)


def add_revenue_band(df: DataFrame, amount: str) -> DataFrame:
    """``df`` with the revenue ``band`` of an amount column."""
    return df.withColumn("band", revenue_band(amount))
