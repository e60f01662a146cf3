"""Parsers from landed text to typed values.

Every parser returns NULL for text it does not accept instead of raising, so
one bad cell never stops a load while ANSI mode stays on.  The grammars are
deliberately narrow: no exponents, no thousands separators, ASCII digits only.
"""

from __future__ import annotations

import operator
from collections.abc import Callable
from functools import reduce

import numpy as np
from pyspark.sql import Column
from pyspark.sql import functions as F

# Placeholder written into required text columns that arrive blank.
UNKNOWN = "Desconocido"

# Whole numbers: outer whitespace, optional sign, 1-15 digits, optional '.digits'.
INT_GRAMMAR = r"^\s*[-+]?\d{1,15}(\.\d+)?\s*$"
# Decimals additionally accept '5.' and '.5'.
DEC_GRAMMAR = r"^\s*[-+]?(\d{1,15}(\.\d*)?|\.\d+)\s*$"

# The same numbers as INT_GRAMMAR; the group ends after the first fraction digit.
_INT_TO_TENTHS = r"^\s*([-+]?\d{1,15}(?:\.\d)?)(?:(?<=\.\d)\d*)?\s*$"
_DEC_PARTS = r"^\s*([-+]?)(\d{0,15})(?:\.(\d*))?\s*$"

# Fraction digits kept exactly; anything beyond only matters for range tests.
_FRACTION_DIGITS = 20
_EXACT_TYPE = f"decimal({15 + _FRACTION_DIGITS},{_FRACTION_DIGITS})"

INT32_MIN, INT32_MAX = -(2**31), 2**31 - 1
INT16_MIN, INT16_MAX = -(2**15), 2**15 - 1


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def blank_to_null(c: Column | str) -> Column:
    """Trim spaces (U+0020 only) and turn the empty string into NULL."""
    return F.nullif(F.trim(_col(c)), F.lit(""))


def clean_text(c: Column | str, default: str | None = UNKNOWN) -> Column:
    """Trimmed text; blank or NULL becomes ``default``."""
    trimmed = blank_to_null(c)
    return trimmed if default is None else F.coalesce(trimmed, F.lit(default))


#: The least whole number of 1, 2, ... 15 digits.
_LEAST_OF_LENGTH = np.array([0, *(10**n for n in range(1, 15))], dtype="int64")


def _is_plain_integer(c: Column) -> Column:
    """True for up to 15 digits without sign, space or leading zero: only then has the number
    as many digits as the text has characters.  Most cells are such, and this test costs far
    less than a pattern, which is left for the others."""
    least = F.get(F.lit(_LEAST_OF_LENGTH), F.octet_length(c) - 1)
    return F.coalesce(c.try_cast("long") >= least, F.lit(False))


def _unusual(c: Column, parse: Callable[[Column], Column]) -> Column:
    """``parse`` of a cell that has no plain form, as a function on an array of it.  In line,
    the patterns of a table's many columns make the loop over its rows too large for the
    JVM to compile, and all cells slow."""
    return F.transform(F.array(c), parse)[0]


def parse_int(c: Column | str) -> Column:
    """Whole number as bigint, rounded half away from zero; NULL if the text
    does not follow the integer grammar.

    Rounding to an integer only depends on the first fraction digit, so the
    result is exact however long the fraction is.  One pattern both tests and
    cuts the text: tables have many such cells in every row.
    """
    c = _col(c)
    rounded = lambda c: F.round(F.regexp_extract(c, _INT_TO_TENTHS, 1).try_cast("decimal(16,1)")).cast("long")
    return F.when(_is_plain_integer(c), c.try_cast("long")).when(c.isNotNull(), _unusual(c, rounded))


def fits_int32(v: Column) -> Column:
    """``v`` as int when it lies in the 32-bit range, else NULL."""
    return F.when(v.between(INT32_MIN, INT32_MAX), v).cast("int")


def fits_int16(v: Column) -> Column:
    """``v`` as smallint when it lies in the 16-bit range, else NULL."""
    return F.when(v.between(INT16_MIN, INT16_MAX), v).cast("smallint")


class _ExactDecimal:
    """A decimal literal split into a truncated exact value and a flag for
    non-zero digits beyond the kept fraction, so that range tests stay exact."""

    def __init__(self, c: Column):
        self.ok = c.rlike(DEC_GRAMMAR)
        sign = F.regexp_extract(c, _DEC_PARTS, 1)
        whole = F.regexp_extract(c, _DEC_PARTS, 2)
        fraction = F.regexp_extract(c, _DEC_PARTS, 3)
        kept = F.rpad(F.substring(fraction, 1, _FRACTION_DIGITS), _FRACTION_DIGITS, "0")
        text = F.concat(sign, F.when(whole == "", F.lit("0")).otherwise(whole), F.lit("."), kept)
        self.value = text.try_cast(_EXACT_TYPE)
        self.tail = F.substring(fraction, _FRACTION_DIGITS + 1, 1 << 20).rlike("[1-9]")
        self.negative = sign == F.lit("-")

    # Comparisons against bounds with at most _FRACTION_DIGITS fraction digits.
    def ge(self, b) -> Column:
        return (self.value > b) | ((self.value == b) & ~(self.tail & self.negative))

    def gt(self, b) -> Column:
        return (self.value > b) | ((self.value == b) & self.tail & ~self.negative)

    def le(self, b) -> Column:
        return (self.value < b) | ((self.value == b) & ~(self.tail & ~self.negative))

    def lt(self, b) -> Column:
        return (self.value < b) | ((self.value == b) & self.tail & self.negative)


def parse_decimal(
    c: Column | str,
    scale: int,
    precision: int = 38,
    lo=None,
    hi=None,
    lo_inclusive: bool = True,
    hi_inclusive: bool = True,
) -> Column:
    """Decimal text rounded half away from zero to ``scale`` places.

    The value must follow the decimal grammar and, before rounding, lie within
    the optional bounds; otherwise the result is NULL.
    """
    c = _col(c)
    result = f"decimal({precision},{scale})"
    bounds = [("ge" if lo_inclusive else "gt", lo), ("le" if hi_inclusive else "lt", hi)]
    bounds = [(test, F.lit(str(b)).cast(_EXACT_TYPE)) for test, b in bounds if b is not None]

    def exact(c: Column) -> Column:
        d = _ExactDecimal(c)
        keep = reduce(operator.and_, (getattr(d, test)(b) for test, b in bounds), d.ok & d.value.isNotNull())
        return F.when(keep, F.round(d.value, scale)).cast(result)

    whole = c.try_cast("long")
    keep = reduce(operator.and_, (getattr(operator, test)(whole, b) for test, b in bounds), F.lit(True))
    return F.when(_is_plain_integer(c), F.when(keep, whole).cast(result)).when(c.isNotNull(), _unusual(c, exact))


def _bad_cell(c: Column, grammar: str) -> Column:
    bad = lambda c: (blank_to_null(c).isNotNull() & ~c.rlike(grammar)).cast("int")
    return F.when(c.isNull() | _is_plain_integer(c), F.lit(0)).otherwise(F.coalesce(_unusual(c, bad), F.lit(0)))


def bad_integer_cell(c: Column | str) -> Column:
    """1 when a non-blank cell fails the integer grammar, else 0."""
    return _bad_cell(_col(c), INT_GRAMMAR)


def bad_decimal_cell(c: Column | str) -> Column:
    """1 when a non-blank cell fails the decimal grammar, else 0."""
    return _bad_cell(_col(c), DEC_GRAMMAR)


# Accepted dates at the start of the trimmed text: four-digit year, month and day, or
# day, month and year, joined by '-' or '/'.  Trailing text such as a time of day is
# ignored.
_YEAR_FIRST = r"^((?!0000)\d{4}(?:-\d{2}-|/\d{2}/)\d{2})"
_DAY_FIRST = r"^(\d{1,2}([-/])\d{1,2}\2(?!0000)\d{4})"


def parse_date(c: Column | str) -> Column:
    """Date from the start of the trimmed text, year first or day first;
    impossible dates and year 0 give NULL.  Only text other than yyyy-MM-dd is matched
    with patterns."""
    c = _col(c)
    plain = (F.length(c) == 10) & (c >= "0001") & (c.try_cast("date").cast("string") == c)

    def matched(c: Column) -> Column:
        t = F.trim(c)
        year_first = F.translate(F.regexp_extract(t, _YEAR_FIRST, 1), "/", "-")
        day_first = F.regexp_replace(F.regexp_extract(t, _DAY_FIRST, 1), r"^(\d+).(\d+).(\d+)$", "$3-$2-$1")
        return F.coalesce(year_first.try_cast("date"), day_first.try_cast("date"))

    return F.when(plain, c.try_cast("date")).when(c.isNotNull(), _unusual(c, matched))
