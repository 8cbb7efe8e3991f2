"""Column expressions that turn dirty text into numbers.

Spark's ``try_cast`` to double also accepts ``1d``, ``1f``, ``nan`` and
``Infinity``; a single NaN would then poison every mean and maximum.  A text
therefore counts as a number only when, once trimmed, it is an optional sign,
digits with an optional decimal part (or a decimal part alone) and an optional
exponent.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

NUMBER_PATTERN = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?$"
EDGE_SPACE = r"^\s+|\s+$"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def trim_space(c) -> Column:
    """Remove leading and trailing white space, tabs included (``trim`` keeps tabs)."""
    return F.regexp_replace(_col(c), EDGE_SPACE, "")


def parse_number(c) -> Column:
    """Double value of a numeric text, or null when it is not one."""
    t = trim_space(_col(c).cast("string"))
    return F.when(t.rlike(NUMBER_PATTERN), t.try_cast("double"))


def number_column(df: DataFrame, name: str) -> Column:
    """A column as double; in a text column, whatever is not a number becomes null."""
    return parse_number(name) if isinstance(df.schema[name].dataType, StringType) else F.col(name).cast("double")


def coerce_numeric(c, default: float | None) -> Column:
    """Parse a text column; null or unparseable values become ``default``."""
    parsed = parse_number(c)
    return parsed if default is None else F.coalesce(parsed, F.lit(float(default)))


def parse_amount(c, symbols: str = "", default: float | None = 0.0) -> Column:
    """Remove every currency symbol in ``symbols`` and every comma, then parse."""
    stripped = F.translate(_col(c).cast("string"), symbols + ",", "")
    return coerce_numeric(stripped, default)


def ratio_or_one(num, den) -> Column:
    """``num / den`` with a zero denominator read as 1 (null stays null)."""
    d = _col(den)
    return _col(num).cast("double") / F.when(d == 0, F.lit(1)).otherwise(d).cast("double")
