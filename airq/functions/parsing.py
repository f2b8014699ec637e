"""Typing of raw text and floating values.

All parsers return NULL for text they cannot read instead of failing the job;
callers that must reject bad rows set them aside with the quarantine product.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Live payload timestamp layouts, both UTC.
LIVE_TS_FORMATS = ("yyyy-MM-dd HH:mm:ss", "yyyy-MM-dd'T'HH:mm:ss'Z'")
# Legacy export timestamp layout: month and day padded or not, 24-hour clock.
LEGACY_TS_FORMAT = "M/d/yyyy H:mm"
# Layout legacy exports are written with (zero-padded).
EXPORT_TS_WRITE_FORMAT = "MM/dd/yyyy HH:mm"

WHITE_SPACE = " \t\n\v\f\r"
# Decimal numbers as text; Java would also read 5d, 7F and hexadecimal.
NUMBER = r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def trim_space(c: Column | str) -> Column:
    """Text without white space of any kind around it."""
    return F.trim(_col(c), F.lit(WHITE_SPACE))


def parse_serial(c: Column | str) -> Column:
    """Serial text, trimmed of white space, as a whole base-10 64-bit integer."""
    return _col(c).try_cast("bigint")


def parse_live_timestamp(c: Column | str) -> Column:
    """Payload time text in either live layout as a UTC timestamp, else NULL."""
    c = _col(c)
    return F.coalesce(*[F.try_to_timestamp(c, F.lit(f)) for f in LIVE_TS_FORMATS])


def parse_legacy_timestamp(c: Column | str) -> Column:
    """Export time text ``M/D/YYYY H:MM`` (padded or not) as UTC, else NULL."""
    return F.try_to_timestamp(trim_space(c), F.lit(LEGACY_TS_FORMAT))


def nan_to_null(c: Column | str) -> Column:
    """NaN becomes NULL so that means skip it and caps cannot compare it."""
    return F.nanvl(_col(c), F.lit(None).cast("double"))


def parse_number(c: Column | str) -> Column:
    """Text cell as a double; text that isn't a decimal number becomes NULL."""
    text = trim_space(c)
    return F.when(text.rlike(NUMBER), text.try_cast("double"))


def parse_int(c: Column | str) -> Column:
    """Text cell as a whole 32-bit integer, else NULL."""
    return trim_space(c).try_cast("int")


def parse_bool_text(c: Column | str) -> Column:
    """Exactly ``True`` or ``False`` as a boolean, anything else NULL."""
    c = _col(c)
    return (F.when(c == F.lit("True"), F.lit(True))
            .when(c == F.lit("False"), F.lit(False)))


def bool_text(c: Column | str) -> Column:
    """Boolean as the ``True``/``False`` text used in names and exports."""
    c = _col(c)
    return F.when(c, F.lit("True")).when(~c, F.lit("False"))
