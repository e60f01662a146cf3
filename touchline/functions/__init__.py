"""Column expressions shared by the jobs: text parsers, hashes, calendar parts
and exact decimal rounding."""

from touchline.functions.parse import (
    UNKNOWN,
    bad_decimal_cell,
    bad_integer_cell,
    blank_to_null,
    clean_text,
    fits_int16,
    fits_int32,
    parse_date,
    parse_decimal,
    parse_int,
)
from touchline.functions.calendar import calendar_season, date_key, date_from_key, minute_band
from touchline.functions.hashing import md5_prefix_uint32
from touchline.functions.numeric import round_div

__all__ = [
    "UNKNOWN",
    "bad_decimal_cell",
    "bad_integer_cell",
    "blank_to_null",
    "calendar_season",
    "clean_text",
    "date_from_key",
    "date_key",
    "fits_int16",
    "fits_int32",
    "md5_prefix_uint32",
    "minute_band",
    "parse_date",
    "parse_decimal",
    "parse_int",
    "round_div",
]
