"""Calendar helpers that do not depend on the session time zone.

Cohorts and ages are defined in UTC.  Working from ``unix_micros`` keeps the
result the same whatever ``spark.sql.session.timeZone`` a caller uses.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

SECONDS_PER_YEAR = 31_536_000.0  # 365-day years

# Age bands of the calibration charts: label and exclusive upper bound.
AGE_BANDS = [("[18; 30[", 30), ("[30; 45[", 45), ("[45; 55[", 55), ("[55; 65[", 65)]
AGE_BAND_TOP = "[65+]"

_MICROS_PER_DAY = 86_400_000_000


def utc_date(ts: Column) -> Column:
    """Calendar date (UTC) of a timestamp."""
    return F.date_from_unix_date(F.floor(F.unix_micros(ts) / F.lit(_MICROS_PER_DAY)).cast("int"))


def cohort_start(ts: Column, period: str) -> Column:
    """Start date of the UTC day, ISO week (Monday), month, quarter or year,
    or of an n-day bucket counted from 1970-01-01 (``'7D'`` style)."""
    d = utc_date(ts)
    p = period.strip().upper()
    if p in ("D", "DAY"):
        return d
    if p in ("W", "WEEK"):
        return F.date_trunc("week", d.cast("timestamp_ntz")).cast("date")
    if p in ("M", "MONTH"):
        return F.trunc(d, "month")
    if p in ("Q", "QUARTER"):
        return F.trunc(d, "quarter")
    if p in ("Y", "YEAR"):
        return F.trunc(d, "year")
    if p.endswith("D") and p[:-1].isdigit() and int(p[:-1]) > 0:
        n = int(p[:-1])
        days = F.unix_date(d)
        return F.date_from_unix_date((F.floor(days / n) * n).cast("int"))
    raise ValueError(f"unknown cohort period {period!r}")


def trim_blanks(text: Column) -> Column:
    """Text without white space of any kind at its ends."""
    return F.btrim(text, F.lit(" \t\n\x0b\x0c\r"))


def parse_birth_date(text: Column, trim: bool = True) -> Column:
    """Birth date typed as YYYY-MM-DD or DD/MM/YYYY, as a UTC midnight
    timestamp; empty, malformed or impossible dates give null, as do dates
    with white space around them unless ``trim``."""
    t = trim_blanks(text) if trim else text
    iso = F.when(t.rlike(r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$"), F.try_to_date(t, "yyyy-MM-dd"))
    eu = F.when(t.rlike(r"^[0-9]{2}/[0-9]{2}/[0-9]{4}$"), F.try_to_date(t, "dd/MM/yyyy"))
    d = F.coalesce(iso, eu)
    return date_to_utc_midnight(d)


def date_to_utc_midnight(d: Column) -> Column:
    return F.timestamp_micros(F.unix_date(d).cast("long") * F.lit(_MICROS_PER_DAY))


def age_years(at: Column, birth: Column) -> Column:
    """Elapsed time in 365-day years, fractional; null if either side is null."""
    return (F.unix_micros(at) - F.unix_micros(birth)) / F.lit(1e6 * SECONDS_PER_YEAR)


def age_band(age: Column) -> Column:
    """Band of the first strict upper bound; null stays null."""
    expr = F.when(age.isNull(), F.lit(None).cast("string"))
    for label, bound in AGE_BANDS:
        expr = expr.when(age < bound, F.lit(label))
    return expr.otherwise(F.lit(AGE_BAND_TOP))
