"""Date parsing for text exports, without any time zone.

A value parses when its trimmed text wholly matches one of: ``yyyy-MM-dd``,
``yyyy-MM-dd HH:mm:ss``, ``M/d/yyyy`` (month first, one or two digits) or
``d-MMM-yyyy`` (English month abbreviation, any case), and names a real
calendar date and time. Components are pulled out with patterns and the
timestamp is built by ``try_make_timestamp_ntz``, which is NULL for
impossible dates such as 31 February.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from loanbook.functions.text import trim_unicode

ISO_DATE = r"^([0-9]{4})-([0-9]{2})-([0-9]{2})$"
ISO_DATETIME = r"^([0-9]{4})-([0-9]{2})-([0-9]{2}) ([0-9]{2}):([0-9]{2}):([0-9]{2})$"
US_DATE = r"^([0-9]{1,2})/([0-9]{1,2})/([0-9]{4})$"
DAY_MON_YEAR = r"^([0-9]{1,2})-([A-Za-z]{3})-([0-9]{4})$"
# English month abbreviations, January first.
MONTH_ABBREVIATIONS = ["jan", "feb", "mar", "apr", "may", "jun", "jul", "aug", "sep", "oct", "nov", "dec"]


def _num(text: Column, pattern: str, group: int) -> Column:
    return F.regexp_extract(text, pattern, group).cast("int")


def parse_export_timestamp(c, trimmed: bool = False) -> Column:
    """TIMESTAMP_NTZ from text in one of the accepted layouts; NULL otherwise.

    The text is read many times; pass ``trimmed=True`` with a column that
    already holds the trimmed text (see :func:`trimmed_text`) so the trim is
    computed once per value.
    """
    raw = F.col(c) if isinstance(c, str) else c
    t = raw.cast("string") if trimmed else trim_unicode(raw.cast("string"))
    zero = F.lit(0)

    def make(y, m, d, hh=zero, mi=zero, ss=zero):
        return F.try_make_timestamp_ntz(y, m, d, hh, mi, ss.cast("decimal(16,6)"))

    # Every accepted layout starts with a digit and is 8 to 19 characters long.
    plausible = t.rlike("^[0-9]") & (F.length(t) >= 8) & (F.length(t) <= 19)
    month_names = F.array(*[F.lit(m) for m in MONTH_ABBREVIATIONS])
    mon = F.array_position(month_names, F.lower(F.regexp_extract(t, DAY_MON_YEAR, 2))).cast("int")
    return F.when(plausible, F.when(t.rlike(ISO_DATE), make(_num(t, ISO_DATE, 1), _num(t, ISO_DATE, 2), _num(t, ISO_DATE, 3)))
            .when(t.rlike(ISO_DATETIME),
                  make(_num(t, ISO_DATETIME, 1), _num(t, ISO_DATETIME, 2), _num(t, ISO_DATETIME, 3),
                       _num(t, ISO_DATETIME, 4), _num(t, ISO_DATETIME, 5), _num(t, ISO_DATETIME, 6)))
            .when(t.rlike(US_DATE), make(_num(t, US_DATE, 3), _num(t, US_DATE, 1), _num(t, US_DATE, 2)))
            .when(t.rlike(DAY_MON_YEAR) & (mon > 0),
                  make(_num(t, DAY_MON_YEAR, 3), mon, _num(t, DAY_MON_YEAR, 1))))


def trimmed_text(c) -> Column:
    """The trimmed text that :func:`parse_export_timestamp` reads with ``trimmed=True``."""
    raw = F.col(c) if isinstance(c, str) else c
    return trim_unicode(raw.cast("string"))
