"""Column expressions: calendar parts, time differences, text tests and names.

All are compositions of ``pyspark.sql.functions`` so they stay inside
whole-stage code generation; none calls back into Python.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Unicode White_Space code points: tab to carriage return, space, next line,
# no-break space, ogham space mark, en quad to hair space, line separator,
# paragraph separator, narrow no-break space, medium mathematical space,
# ideographic space.
WHITE_SPACE_CLASS = (
    r"[\x{9}-\x{D}\x{20}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}"
    r"\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]"
)

MICROS_PER_SECOND = 1_000_000
MICROS_PER_MINUTE = 60 * MICROS_PER_SECOND
MICROS_PER_DAY = 86_400 * MICROS_PER_SECOND

_EPOCH_NTZ = "1970-01-01 00:00:00"


def col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def calendar_year(c: str | Column) -> Column:
    """Calendar year of a date or timestamp as ``int``; NULL stays NULL."""
    return F.year(col(c)).cast("int")


def calendar_month(c: str | Column) -> Column:
    """Calendar month, 1 to 12, as ``int``; NULL stays NULL."""
    return F.month(col(c)).cast("int")


def micros_between(start: str | Column, end: str | Column) -> Column:
    """``end - start`` in microseconds, as ``bigint``; NULL if either is NULL.

    Works on wall-clock (``timestamp_ntz``) values without any time zone.
    """
    return F.timestamp_diff("MICROSECOND", col(start), col(end))


def minutes_between(start: str | Column, end: str | Column) -> Column:
    """``end - start`` in fractional minutes (microseconds count)."""
    return micros_between(start, end) / F.lit(float(MICROS_PER_MINUTE))


def epoch_ntz() -> Column:
    return F.lit(_EPOCH_NTZ).cast("timestamp_ntz")


def wall_clock_instant(c: str | Column) -> Column:
    """Read a wall-clock ``timestamp_ntz`` as an instant (``timestamp``) on a UTC clock.

    Event-time watermarks need ``timestamp``; this keeps hour boundaries where
    the wall clock has them, whatever the session time zone.
    """
    return F.timestamp_micros(micros_between(epoch_ntz(), col(c)))


def instant_wall_clock(c: str | Column) -> Column:
    """Inverse of ``wall_clock_instant``: back to ``timestamp_ntz``."""
    return F.timestamp_add("MICROSECOND", F.unix_micros(col(c)), epoch_ntz())


def is_blank(c: str | Column) -> Column:
    """True when the text is NULL, empty, or only Unicode white space."""
    text = col(c)
    return text.isNull() | F.regexp_like(text, F.lit("^" + WHITE_SPACE_CLASS + "*$"))


def strip_white_space(c: str | Column) -> Column:
    """Remove leading and trailing Unicode white space."""
    return F.regexp_replace(
        col(c), "^" + WHITE_SPACE_CLASS + "+|" + WHITE_SPACE_CLASS + "+$", ""
    )


def full_name(catalog: str | Column, schema: str | Column, table: str | Column) -> Column:
    """``catalog.schema.table``, the three parts joined by dots, unchanged."""
    return F.concat(col(catalog), F.lit("."), col(schema), F.lit("."), col(table))


def type_family(type_text: str | Column) -> Column:
    """Declared type text reduced to its family: trimmed, lower-cased, cut at '(' or '<'."""
    return F.regexp_extract(F.lower(strip_white_space(type_text)), r"^[^(<]*", 0)


def empty_if_null(c: str | Column) -> Column:
    return F.coalesce(col(c), F.lit(""))
