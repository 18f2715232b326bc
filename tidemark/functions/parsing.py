"""Typing of raw event text.

Raw fields arrive as text. The curated layer types them with strict rules so
that the same text always gives the same value, whatever the Spark version or
ANSI setting:

* ids are base-10 integers with an optional sign and leading zeros that fit
  in 64 bits, white space around them ignored; anything else is NULL;
* event times are ISO-8601 text (a date, or a date and a time joined by a
  space or ``T``, optional fraction, optional ``Z`` or offset), taken to UTC;
  anything else, impossible dates included, is NULL.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

#: ISO-8601 calendar date or date-time: yyyy[-MM[-dd[(T| )HH:mm[:ss[.f+]][Z|+hh[:mm]|-hh[:mm]]]]].
#: A bare year means January 1. Spark's own cast also accepts forms outside
#: ISO-8601 (a time alone gets today's date, one-digit fields, zone names),
#: so the text is checked against this pattern first.
ISO_8601_TIMESTAMP = (
    r"^\d{4}(-\d{2}(-\d{2}([T ]\d{2}:\d{2}(:\d{2}(\.\d+)?)?(Z|[+-]\d{2}(:?\d{2})?)?)?)?)?$"
)


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def parse_id(c: str | Column) -> Column:
    """Text to BIGINT: trimmed base-10 integer with optional sign and leading zeros, else NULL.

    ``try_cast`` parses exactly (no fractions, exponents or overflow) in every ANSI mode.
    """
    return _col(c).try_cast("long")


def is_iso_timestamp(c: str | Column) -> Column:
    """True when the text has ISO-8601 date or date-time form (validity of the date is not checked)."""
    return _col(c).rlike(ISO_8601_TIMESTAMP)


def parse_event_ts(c: str | Column) -> Column:
    """ISO-8601 text to TIMESTAMP in UTC; other text and impossible dates give NULL.

    Zone-less text is read in the session time zone, which ``tidemark.session.use_utc`` sets to UTC.
    """
    col = _col(c)
    return F.when(is_iso_timestamp(col), col.try_cast("timestamp"))


def utc_date(c: str | Column) -> Column:
    """Reporting day of a timestamp (the session runs in UTC)."""
    return F.to_date(_col(c))


def decoded_base_name(c: str | Column) -> Column:
    """Base name of a file URI with percent-encoding undone (``a%20b.csv`` -> ``a b.csv``).

    A literal ``+`` stays a plus sign (form decoding would turn it into a space).
    """
    base = F.substring_index(_col(c), "/", -1)
    return F.try_url_decode(F.replace(base, F.lit("+"), F.lit("%2B")))
