"""Calendar helpers: integer date keys, the July-June calendar season and the
15-minute match band."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Spanish month names, January to December, as stored in the calendar dimension.
MONTH_NAMES = [
    "Enero", "Febrero", "Marzo", "Abril", "Mayo", "Junio",
    "Julio", "Agosto", "Septiembre", "Octubre", "Noviembre", "Diciembre",
]

# The last band collects minutes 90 and later (stoppage and extra time).
LAST_BAND = 6
BAND_MINUTES = 15


def _col(c):
    return F.col(c) if isinstance(c, str) else c


def date_key(d: Column | str) -> Column:
    """The date as the integer yyyyMMdd."""
    d = _col(d)
    return (F.year(d) * 10000 + F.month(d) * 100 + F.dayofmonth(d)).cast("int")


def date_from_key(k: Column | str) -> Column:
    """Inverse of :func:`date_key`."""
    k = _col(k)
    return F.make_date(F.floor(k / 10000).cast("int"), F.pmod(F.floor(k / 100), F.lit(100)).cast("int"), F.pmod(k, F.lit(100)).cast("int"))


def year_of_key(k: Column | str) -> Column:
    return F.floor(_col(k) / 10000).cast("int")


def calendar_season(d: Column | str) -> Column:
    """Season running July to June, named by its starting year."""
    d = _col(d)
    return F.when(F.month(d) >= 7, F.year(d)).otherwise(F.year(d) - 1).cast("smallint")


def calendar_season_of_key(k: Column | str) -> Column:
    k = _col(k)
    year = F.floor(k / 10000)
    month = F.pmod(F.floor(k / 100), F.lit(100))
    return F.when(month >= 7, year).otherwise(year - 1).cast("smallint")


def minute_band(minute: Column | str) -> Column:
    """15-minute band 0-6 of a match minute; NULL stays NULL."""
    m = _col(minute)
    return F.when(m.isNotNull(), F.least(F.floor(m / BAND_MINUTES), F.lit(LAST_BAND))).cast("smallint")


def month_name(d: Column | str) -> Column:
    return F.element_at(F.array(*[F.lit(n) for n in MONTH_NAMES]), F.month(_col(d)))
