"""Parsing vendor text into typed values, without ever raising.

Vendor feeds carry times, page counts and ratings as text.  These parsers
return NULL for anything they cannot read, whatever the session's ANSI
setting, so one bad record never stops a load.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Accepted time text: a year, year-month or date, optionally followed by 'T'
# or a blank and a time hh:mm:ss with an optional fraction, then an optional
# 'Z' or +hh:mm / -hh:mm offset.
INSTANT_PATTERN = (
    r"^(\d{4})(?:-(\d{2})(?:-(\d{2}))?)?"
    r"(?:[T ](\d{2}):(\d{2}):(\d{2})(?:\.(\d+))?)?"
    r"(Z|[+-]\d{2}:\d{2})?$"
)


# Pattern for reading text that passed the check above, with a zone added
# when it had none; optional sections default to the period's first instant.
INSTANT_FORMAT = "yyyy[-MM[-dd]][['T'][' ']HH:mm:ss[.SSSSSSSSS]]XXX"
ZONE_SUFFIX = r"(Z|[+-]\d{2}:\d{2})$"


def parse_instant(text: Column) -> Column:
    """Read ISO-like time text as an instant (TIMESTAMP).

    Surrounding blanks are ignored.  Text without a zone is UTC; a missing
    month, day or time takes the first instant of the period, so ``'1948'``
    is 1948-01-01T00:00:00Z and ``'2026-01-09 00:54:34'`` is that UTC time.
    Impossible fields (hour 25, month 13, 30 February, second 60) and any
    other text give NULL.  The result does not depend on the session zone:
    text is first checked against the accepted shape, then read with one
    fixed pattern after a 'Z' is appended to zone-less text.
    """
    trimmed = F.regexp_replace(F.trim(text), r"(\.\d{6})\d+", "$1")  # instants hold microseconds
    zoned = F.when(trimmed.rlike(ZONE_SUFFIX), trimmed).otherwise(F.concat(trimmed, F.lit("Z")))
    return F.when(trimmed.rlike(INSTANT_PATTERN), F.try_to_timestamp(zoned, F.lit(INSTANT_FORMAT)))


def parse_whole_number(text: Column, data_type: str = "bigint") -> Column:
    """Read text as a decimal number and truncate it toward zero.

    ``'231.5'`` gives 231, ``' 250 '`` gives 250 and ``'-3.7'`` gives -3;
    empty, non-numeric (``'unknown'``, ``'five'``) or out-of-range text gives
    NULL.  Going through a decimal keeps large integers exact, where a double
    would round them.
    """
    trimmed = F.trim(text)
    # Plain decimals lose their fraction as text: a cast would round a long one.
    whole = F.regexp_replace(trimmed, r"^([+-]?)(\d*)\.\d*$", "$10$2")
    plain = F.when(trimmed.rlike(r"^[+-]?(\d+\.\d*|\.\d+)$"), whole).otherwise(trimmed)
    return plain.try_cast("decimal(38,10)").try_cast(data_type)
