"""Strict text-to-value parsing for the raw GPS trip feed.

Missing and malformed values are kept apart: a null field is *missing* and
gets a default, while a present but malformed field makes the whole row
unparseable.  Everything is a native expression (regular expression plus a
``try_*`` conversion), so parsing runs inside whole-stage code generation
and never throws under ANSI mode.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# yyyy-MM-dd HH:mm:ss with every field zero-padded to its width.
TIME_SHAPE = r"^\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}\z"
# A plain decimal number, optionally signed and with an exponent.
DECIMAL_SHAPE = r"^[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?\z"


def strict_utc_timestamp(text: Column) -> Column:
    """The UTC instant of ``yyyy-MM-dd HH:mm:ss`` text, or null unless well formed.

    A real calendar date (no 30 February), hour 0-23, minute and second 0-59.
    """
    def part(start: int, length: int) -> Column:
        return F.substring(text, start, length).try_cast("int")

    ok = text.rlike(TIME_SHAPE) & (part(15, 2) < 60) & (part(18, 2) < 60)
    return F.when(ok, F.try_make_timestamp(part(1, 4), part(6, 2), part(9, 2), part(12, 2),
                                           part(15, 2), part(18, 2), F.lit("UTC")))


def strict_double(text: Column) -> Column:
    """A finite double from decimal text after trimming spaces, or null."""
    trimmed = F.trim(text)
    value = trimmed.try_cast("double")
    finite = value.isNotNull() & ~F.isnan(value) & (F.abs(value) < F.lit(float("inf")))
    return F.when(trimmed.rlike(DECIMAL_SHAPE) & finite, value)


def well_formed(text: Column, parsed: Column) -> Column:
    """True when the field is missing (null) or parsed; false when malformed."""
    return text.isNull() | parsed.isNotNull()
