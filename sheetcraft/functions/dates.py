"""Reading and writing dates typed as text.

Office data carries dates in many spellings.  Each accepted spelling is a
regular expression whose groups feed ``try_make_timestamp_ntz``, so an
impossible calendar date (30 February, month 13) becomes NULL instead of an
error, and nothing depends on the session time zone.
"""

from __future__ import annotations

import re

from pyspark.sql import Column
from pyspark.sql import functions as F

from sheetcraft.functions.text import strip

# Accepted spellings as (regular expression, order of the year, month, day,
# hour, minute and second groups).  Year is four digits, month and day one or
# two digits.
YMD = (r"^(\d{4})-(\d{1,2})-(\d{1,2})$", "ymd")
YMD_HMS = (r"^(\d{4})-(\d{1,2})-(\d{1,2}) (\d{1,2}):(\d{1,2}):(\d{1,2})$", "ymdHMS")
YMD_SLASH = (r"^(\d{4})/(\d{1,2})/(\d{1,2})$", "ymd")
YMD_CHINESE = (r"^(\d{4})年(\d{1,2})月(\d{1,2})日$", "ymd")
MDY_SLASH = (r"^(\d{1,2})/(\d{1,2})/(\d{4})$", "mdy")
DMY_SLASH = (r"^(\d{1,2})/(\d{1,2})/(\d{4})$", "dmy")
YMD_STRICT = (r"^(\d{4})-(\d{2})-(\d{2})$", "ymd")
YMD_HMS_STRICT = (r"^(\d{4})-(\d{2})-(\d{2}) (\d{2}):(\d{2}):(\d{2})$", "ymdHMS")
DMY_SLASH_STRICT = (r"^(\d{2})/(\d{2})/(\d{4})$", "dmy")

# Month-first is the fallback for ambiguous slashed dates.
DEFAULT_FORMATS = (YMD, YMD_HMS, YMD_SLASH, YMD_CHINESE, MDY_SLASH)


def _parse_one(text: Column, spec) -> Column:
    pattern, order = spec
    parts = {}
    for i, key in enumerate(order, start=1):
        parts[key] = F.regexp_extract(text, pattern, i).cast("int")
    zero = F.lit(0)
    ts = F.try_make_timestamp_ntz(
        parts["y"], parts["m"], parts["d"],
        parts.get("H", zero), parts.get("M", zero), parts.get("S", zero).cast("decimal(16,6)"))
    return F.when(text.rlike(pattern), ts)


def parse_datetime(c: Column, formats=DEFAULT_FORMATS, serial_days: tuple[int, int] | None = None) -> Column:
    """Text to ``timestamp_ntz`` by the first matching spelling, else NULL.

    The text is trimmed of Unicode white space first.  With ``serial_days``
    a whole number in that inclusive range is read as a 1900-system
    spreadsheet day serial (days after 1899-12-30).
    """
    return parse_trimmed_datetime(strip(c), formats, serial_days)


def parse_trimmed_datetime(text: Column, formats=DEFAULT_FORMATS, serial_days: tuple[int, int] | None = None) -> Column:
    """:func:`parse_datetime` for text without white space around it."""
    candidates = [_parse_one(text, spec) for spec in formats]
    if serial_days is not None:
        lo, hi = serial_days
        n = F.when(text.rlike(r"^\d{1,9}$"), text.cast("long"))
        serial = F.when(n.between(lo, hi),
                        F.date_add(F.lit("1899-12-30").cast("date"), n.cast("int")).cast("timestamp_ntz"))
        candidates.append(serial)
    return F.coalesce(*candidates)


# Date-format directives that can be read, as (pattern, timestamp part).
READ_DIRECTIVES = {"%Y": (r"(\d{4})", "y"), "%m": (r"(\d{1,2})", "m"), "%d": (r"(\d{1,2})", "d"),
                   "%H": (r"(\d{1,2})", "H"), "%M": (r"(\d{1,2})", "M"), "%S": (r"(\d{1,2})", "S")}


def parse_by_format(c: Column, date_format: str) -> Column:
    """Text that matches ``date_format`` (such as ``%d/%m/%Y``) from its first
    to its last character, as ``timestamp_ntz``; anything else is NULL."""
    pattern, order = "", ""
    for piece in re.findall(r"%.|[^%]+", date_format):
        if piece.startswith("%"):
            if piece not in READ_DIRECTIVES:
                raise ValueError(f"cannot read {piece!r} in the date format {date_format!r}")
            pattern += READ_DIRECTIVES[piece][0]
            order += READ_DIRECTIVES[piece][1]
        else:
            pattern += re.escape(piece)
    if not {"y", "m", "d"} <= set(order) or len(set(order)) < len(order):
        raise ValueError(f"the date format {date_format!r} needs %Y, %m and %d, each once")
    return _parse_one(c, (rf"^{pattern}\z", order))


# strftime directives and the Spark datetime pattern letters that render them
# the same way.
STRFTIME_TO_SPARK = {
    "%Y": "yyyy", "%m": "MM", "%d": "dd", "%H": "HH", "%M": "mm", "%S": "ss",
    "%B": "MMMM", "%b": "MMM", "%y": "yy", "%I": "hh", "%p": "a", "%A": "EEEE",
    "%a": "EEE", "%j": "DDD", "%f": "SSSSSS", "%%": "%",
}


def spark_pattern(strftime: str) -> str:
    """Translate a ``strftime`` format to a Spark datetime pattern.

    Literal text between directives is quoted so letters in it are not read
    as pattern letters.
    """
    out, literal, i = [], [], 0

    def flush():
        if literal:
            text = "".join(literal).replace("'", "''")
            out.append(f"'{text}'")
            literal.clear()

    while i < len(strftime):
        two = strftime[i:i + 2]
        if two in STRFTIME_TO_SPARK:
            flush()
            out.append(STRFTIME_TO_SPARK[two])
            i += 2
        else:
            literal.append(strftime[i])
            i += 1
    flush()
    return "".join(out)


def format_datetime(c: Column, strftime: str) -> Column:
    return F.date_format(c, spark_pattern(strftime))


def wall_micros(c: Column) -> Column:
    """Microseconds from 1970-01-01 00:00 to a wall-clock timestamp.

    Built from the date and the clock fields, so no session time zone (and no
    daylight-saving shift) enters: Spark's own ``timestamp_diff`` and
    ``unix_micros`` go through the session zone.
    """
    days = F.datediff(F.to_date(c), F.lit("1970-01-01").cast("date")).cast("long")
    minutes = F.hour(c).cast("long") * 60 + F.minute(c).cast("long")
    second_micros = (F.date_part(F.lit("SECOND"), c) * F.lit(1_000_000)).cast("long")
    return days * F.lit(86_400_000_000) + minutes * F.lit(60_000_000) + second_micros


def micros_between(start: Column, end: Column) -> Column:
    return wall_micros(end) - wall_micros(start)


def floor_days_between(start: Column, end: Column) -> Column:
    """Whole 24-hour days from start to end, rounded down (negative allowed)."""
    return F.floor(micros_between(start, end) / F.lit(86_400_000_000)).cast("long")


def hours_between(start: Column, end: Column) -> Column:
    return micros_between(start, end) / F.lit(3_600_000_000.0)


# The last day serial that spreadsheets accept, 9999-12-31.
LAST_SERIAL = 2_958_465


def serial_date(serial: Column, from_1904: Column) -> Column:
    """A spreadsheet day serial as ``timestamp_ntz``.

    The 1900 system counts a 29 February 1900 that never was, so serials
    from 60 on are one day ahead.
    """
    days = F.floor(serial).cast("int")
    first = F.when(from_1904, F.lit("1904-01-01")).when(days < 60, F.lit("1899-12-31")).otherwise(F.lit("1899-12-30"))
    seconds = F.round((serial - days) * 86_400).cast("decimal(18,6)")
    zero = F.lit(0)
    return F.when(serial.between(0, LAST_SERIAL),
                  F.date_add(first.cast("date"), days).cast("timestamp_ntz") + F.make_dt_interval(zero, zero, zero, seconds))
