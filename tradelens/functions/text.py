"""Text expressions shared by the catalog, review and upload operators."""

from __future__ import annotations

import re

from pyspark.sql import Column
from pyspark.sql import functions as F

# A word character is a Unicode letter, a Unicode digit or the underscore.
WORD_RUN = r"[\p{L}\p{N}_]+"
TERM_RUN = r"[\p{L}\p{N}_]{2,}"
LETTER_RUN = r"\p{L}+"
ASCII_KEYWORD = r"^[a-z]{3,15}$"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def tokens(c, pattern: str = WORD_RUN) -> Column:
    """Array of the maximal runs matching ``pattern`` in the lower-cased text."""
    return F.regexp_extract_all(F.lower(F.coalesce(_col(c), F.lit(""))), F.lit(pattern), 0)


def normalize_name_expr(c) -> Column:
    """Column-name normal form: trimmed, lower case, spaces and hyphens as ``_``."""
    trimmed = F.regexp_replace(_col(c), r"(?U)^\s+|\s+$", "")
    return F.regexp_replace(F.lower(trimmed), "[ -]", "_")


def normalize_name(name: str) -> str:
    """The same normal form for a Python string (used for DataFrame headers)."""
    return re.sub(r"[ -]", "_", name.strip().lower())


def with_ellipsis(c, n: int) -> Column:
    """The first ``n`` characters followed by ``...``, always appended."""
    return F.concat(F.substring(F.coalesce(_col(c), F.lit("")), 1, n), F.lit("..."))
