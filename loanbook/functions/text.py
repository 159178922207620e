"""Text clean-up expressions. ``(?U)`` makes ``\\s`` cover Unicode white space
such as the no-break space, which plain ``trim`` leaves in place."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def trim_unicode(c) -> Column:
    """Remove leading and trailing Unicode white space."""
    return F.regexp_replace(_col(c), r"(?U)^\s+|\s+$", "")


def collapse_whitespace(c) -> Column:
    """Trim, then turn each inner run of white space into one ASCII space."""
    return F.regexp_replace(trim_unicode(c), r"(?U)\s+", " ")


def has_outer_whitespace(c) -> Column:
    return _col(c).rlike(r"(?U)^\s|\s$")
