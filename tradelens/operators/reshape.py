"""Melting wide result rows into the long ``(section, item, measure, value,
text_value)`` layout that report pages and exports consume."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def melt(df: DataFrame, section: str, item: Column | None, measures: Mapping[str, Column],
         texts: Mapping[str, Column] | None = None, item_name: str = "item",
         row_text: Column | None = None) -> DataFrame:
    """One output row per input row and measure.

    ``measures`` maps a measure name to a numeric column (cast to double);
    ``texts`` maps a measure name to a string column placed in ``text_value``
    (a name may appear in both); ``row_text`` fills ``text_value`` on every
    measure row instead.
    """
    texts = dict(texts or {})
    names = list(measures) + [n for n in texts if n not in measures]
    entries = []
    for name in names:
        value = measures[name].cast("double") if name in measures else F.lit(None).cast("double")
        if row_text is not None:
            text = row_text.cast("string")
        elif name in texts:
            text = texts[name].cast("string")
        else:
            text = F.lit(None).cast("string")
        entries.append(F.struct(F.lit(name).alias("measure"), value.alias("value"), text.alias("text_value")))
    item_col = (item if item is not None else F.lit(None)).cast("string")
    return df.select(F.lit(section).alias("section"), item_col.alias(item_name), F.inline(F.array(*entries)))
