"""Date parsing as native expressions.

Order feeds carry dates as text in two shapes: ``M/d/yy`` with a two-digit year
and ``yyyy-M-d``. Parsing with a ``yy`` pattern would put ``7/2/96`` in 2096, so
the century is chosen explicitly by a pivot, as Python's ``%y`` does: two-digit
years from the pivot up belong to the 1900s, the rest to the 2000s.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from tessera.functions.strings import strip

SHORT_YEAR_PATTERN = r"^(\d{1,2})/(\d{1,2})/(\d{2})$"
ISO_PATTERN = r"^(\d{4})-(\d{1,2})-(\d{1,2})$"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def parse_short_year_date(c: Column | str, pivot: int = 69) -> Column:
    """``M/d/yy`` to a date; impossible dates and other text give null."""
    s = strip(_col(c))
    yy = F.regexp_extract(s, SHORT_YEAR_PATTERN, 3).try_cast("int")
    year = F.when(yy >= pivot, yy + 1900).otherwise(yy + 2000)
    month = F.regexp_extract(s, SHORT_YEAR_PATTERN, 1)
    day = F.regexp_extract(s, SHORT_YEAR_PATTERN, 2)
    text = F.concat_ws("-", year.cast("string"), month, day)
    return F.when(s.rlike(SHORT_YEAR_PATTERN), F.try_to_date(text, "yyyy-M-d"))


def parse_iso_date(c: Column | str) -> Column:
    """Unpadded ``yyyy-M-d`` to a date; impossible dates give null."""
    s = strip(_col(c))
    return F.when(s.rlike(ISO_PATTERN), F.try_to_date(s, "yyyy-M-d"))


def parse_order_date(c: Column | str, pivot: int = 69) -> Column:
    """Either accepted shape, after trimming; anything else is null."""
    return F.coalesce(parse_short_year_date(c, pivot), parse_iso_date(c))


def parse_compact_date(c: Column | str) -> Column:
    """``yyyyMMdd`` to a date; unreadable text gives null."""
    s = _col(c)
    return F.when(s.rlike(r"^\d{8}$"), F.try_to_date(s, "yyyyMMdd"))
