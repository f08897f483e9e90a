"""Text normalisation for joining on symbols and bidding areas."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from solarcast.constants import UNKNOWN_AREA


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip_space(c) -> Column:
    """Remove surrounding white space (spaces, tabs, line breaks)."""
    return F.regexp_replace(_col(c), r"(?U)^\s+|\s+$", "")


def symbol_key(c) -> Column:
    """Weather symbol as matched against the condition lookup."""
    return F.lower(strip_space(c))


def area_key(c) -> Column:
    """Bidding area trimmed and upper-cased; NULL stays NULL."""
    return F.upper(strip_space(c))


def area_or_unknown(c) -> Column:
    """Bidding area key, or the unknown-area label when NULL."""
    return F.coalesce(area_key(c), F.lit(UNKNOWN_AREA))
