"""Date parsing for exports that mix ISO and day-first dates."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

ISO_DATE = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$"
DAY_FIRST_DATE = r"^[0-9]{2}-[0-9]{2}-[0-9]{4}$"
MONTH_FIRST_DATE = r"^[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}$"


def parse_month_first_date(c) -> Column:
    """``yyyy-MM-dd``, otherwise ``M/d/yyyy`` (month first, one or two digits);
    null for anything else and for days that don't exist."""
    col = F.col(c) if isinstance(c, str) else c
    iso = F.when(col.rlike(ISO_DATE), F.try_to_date(col, "yyyy-MM-dd"))
    month_first = F.when(col.rlike(MONTH_FIRST_DATE), F.try_to_date(col, "M/d/yyyy"))
    return F.coalesce(iso, month_first)


def parse_two_format_date(c) -> Column:
    """``yyyy-MM-dd`` when the text is exactly that form and a valid date,
    otherwise ``dd-MM-yyyy`` (day first, never month first); else null."""
    col = F.col(c) if isinstance(c, str) else c
    iso = F.when(col.rlike(ISO_DATE), F.try_to_date(col, "yyyy-MM-dd"))
    day_first = F.when(col.rlike(DAY_FIRST_DATE), F.try_to_date(col, "dd-MM-yyyy"))
    return F.coalesce(iso, day_first)
