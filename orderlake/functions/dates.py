"""Strict ``timestamp_ntz`` parsing, independent of the session time zone and ANSI mode."""

import re
from collections.abc import Sequence
from datetime import datetime, timezone

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    concat,
    expr,
    hour,
    length,
    lit,
    substring,
    timestamp_add,
    timestamp_diff,
    to_date,
    trunc,
    try_to_timestamp,
    unix_micros,
    when,
)

# The formats in which stores send order dates, in the order they are tried.
ORDER_DATE_FORMATS = (
    "yyyy-MM-dd'T'HH:mm:ss",
    "yyyy-MM-dd HH:mm:ss",
    "dd/MM/yyyy HH:mm",
    "MM-dd-yyyy",
)

# Maps each ISO timestamp field to its leading separator and its default if a pattern omits it.
_ISO_FIELDS = {
    "yyyy": ("", "1970"),
    "MM": ("-", "01"),
    "dd": ("-", "01"),
    "HH": (" ", "00"),
    "mm": (":", "00"),
    "ss": (":", "00"),
}
_ISO_PATTERNS = ("yyyy-MM-dd'T'HH:mm:ss", "yyyy-MM-dd HH:mm:ss", "yyyy-MM-dd")
_FIXED_WIDTH_FIELD = re.compile(r"yyyy|yy|MM|dd|HH|hh|mm|ss|S+")
_PATTERN_TOKEN = re.compile(
    r"(?s)'(?P<quoted>(?:[^']|'')*)'|(?P<letter>[A-Za-z])(?P=letter)*|."
)
_ZONE_LETTERS = frozenset("VzOXxZ")


def parse_time(text: Column, pattern: str) -> Column:
    """Parse a string as ``timestamp_ntz``; null unless it fully matches the Spark pattern.

    Spark's datetime parser throws a costly JVM exception on every mismatch, and most rows fail
    most patterns, so values are checked with a regex first. Simple numeric patterns bypass the
    parser entirely: their fields are rearranged into ISO order and cast, which is several times
    faster.
    """
    tokens = list(_PATTERN_TOKEN.finditer(pattern))
    fields = [token[0] for token in tokens if token["letter"]]
    matches_regex = text.rlike(rf"\A{''.join(map(_token_to_regex, tokens))}\z")
    if "[" in pattern or len(set(fields) & set(_ISO_FIELDS)) < len(fields):
        return when(matches_regex, _parse_in_utc(text, pattern, fields))

    width, starts = 0, {}
    for token in tokens:
        starts[token[0]] = width + 1
        width += len(_unquote_token(token))
    iso_parts = []
    for field, (separator, default) in _ISO_FIELDS.items():
        value = (
            substring(text, starts[field], len(field))
            if field in starts
            else lit(default)
        )
        iso_parts += [lit(separator), value]
    iso_text = text if pattern in _ISO_PATTERNS else concat(*iso_parts)
    return when(
        (length(text) == width) & matches_regex, iso_text.try_cast("timestamp_ntz")
    )


def parse_time_with_fallback(
    text: Column, patterns: Sequence[str] = ORDER_DATE_FORMATS
) -> Column:
    """Parse with the first matching pattern; null if none matches or ``patterns`` is empty."""
    candidates = [parse_time(text, pattern) for pattern in patterns]
    return coalesce(*candidates, lit(None).cast("timestamp_ntz"))


def first_matching_format(
    text: Column, patterns: Sequence[str] = ORDER_DATE_FORMATS
) -> Column:
    """Return the 1-based index of the pattern :func:`parse_time_with_fallback` uses, or null."""
    positions = [
        when(parse_time(text, pattern).isNotNull(), position)
        for position, pattern in enumerate(patterns, start=1)
    ]
    return coalesce(*positions, lit(None).cast("int"))


def utc_stamp() -> str:
    """Format the current UTC time, to the second, for use in names that sort chronologically."""
    return datetime.now(timezone.utc).strftime("%Y%m%dT%H%M%SZ")


def to_utc_ntz(timestamp: Column) -> Column:
    """Convert a time-zone-aware timestamp to a ``timestamp_ntz`` in UTC."""
    epoch = expr("TIMESTAMP_NTZ '1970-01-01 00:00:00'")
    return timestamp_add("MICROSECOND", unix_micros(timestamp), epoch)


def epoch_micros(timestamp_ntz: Column) -> Column:
    """Convert a ``timestamp_ntz`` to microseconds since 1970-01-01 00:00."""
    epoch = expr("TIMESTAMP_NTZ '1970-01-01 00:00:00'")
    return timestamp_diff("MICROSECOND", epoch, timestamp_ntz)


def hour_start(timestamp_ntz: Column) -> Column:
    """Truncate to the hour without ``date_trunc``, which depends on the session time zone."""
    midnight = to_date(timestamp_ntz).cast("timestamp_ntz")
    return timestamp_add("HOUR", hour(timestamp_ntz), midnight)


def month_start(timestamp_ntz: Column) -> Column:
    """Return the first day of the month as a date."""
    return trunc(to_date(timestamp_ntz), "month")


def _parse_in_utc(text: Column, pattern: str, fields: Sequence[str]) -> Column:
    # Parsing in the session time zone would shift a timestamp in a DST gap by an hour.
    if not any(field[0] in _ZONE_LETTERS for field in fields):
        text = concat(text, lit(" Z"))
        pattern = pattern + " X"
    return to_utc_ntz(try_to_timestamp(text, lit(pattern)))


def _unquote_token(piece: re.Match) -> str:
    """Strip the enclosing quotes from a pattern token and unescape doubled quotes."""
    return (
        piece[0]
        if piece["quoted"] is None
        else piece["quoted"].replace("''", "'") or "'"
    )


def _token_to_regex(piece: re.Match) -> str:
    """Convert a pattern token to a regex, with exact ASCII digit counts for fixed-width fields."""
    if piece["letter"]:
        return (
            f"[0-9]{{{len(piece[0])}}}"
            if _FIXED_WIDTH_FIELD.fullmatch(piece[0])
            else ".+"
        )
    return {"[": "(?:", "]": ")?"}.get(piece[0], re.escape(_unquote_token(piece)))
