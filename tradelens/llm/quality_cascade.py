"""Quality rules as a short-circuit cascade.

Each rule says when a text is rejected.  A sample shows what a rule costs and
how often it rejects; the rules then run in the order of rejections per cost,
and a rejected text skips the rest.  Everything is built from Spark's own
functions.
"""

from __future__ import annotations

import time
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tradelens.llm.storage import stored

_WORD = r"[^\x20\x09-\x0D]+"
_SYMBOLS = "#*$%&|<>"


def _let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body(value)`` with the value computed once, however often the body uses it."""
    return F.element_at(F.transform(F.array(value), body), 1)


def _covered(positions: Column) -> Column:
    """Number of words in the 3-word windows that start at the given rising positions."""
    start = F.struct(F.lit(-3).alias("last"), F.lit(0).alias("words"))
    return F.aggregate(positions, start, lambda a, p: F.struct(
        p.alias("last"), (a["words"] + F.least(F.lit(3), p - a["last"])).alias("words")), lambda a: a["words"])


def repeated_words(words: Column) -> Column:
    """Number of words inside 3-word windows that occur more than once.

    Most texts repeat no window, which one pass over a hash set tells.  For the
    others, sorting (hash, position) brings equal windows together.
    """
    def positions(hashes: Column) -> Column:
        pairs = F.array_sort(F.transform(hashes, lambda h, k: F.struct(h.alias("h"), k.alias("k"))))
        again = _let(pairs, lambda p: F.filter(p, lambda x, k: (
            F.coalesce(F.get(p, k - 1)["h"] == x["h"], F.lit(False)) | F.coalesce(F.get(p, k + 1)["h"] == x["h"], F.lit(False)))))
        return F.array_sort(F.transform(again, lambda x: x["k"]))

    def windows(w: Column) -> Column:
        return F.transform(F.sequence(F.lit(0), F.size(w) - 3), lambda k: F.xxhash64(F.get(w, k), F.get(w, k + 1), F.get(w, k + 2)))

    def count(w: Column) -> Column:
        return F.when(F.size(w) < 4, 0).otherwise(_let(windows(w), lambda h: F.when(
            F.size(F.array_distinct(h)) == F.size(h), 0).otherwise(_covered(positions(h)))))

    return _let(words, count).cast("long")


def text_measures(text: Column) -> dict[str, Column]:
    """What the rules look at; null counts as an empty text.

    n_words; word_chars (characters in words); n_symbols; n_lines and
    n_dup_lines (lines with a word, and those equal to an earlier line);
    n_repeat_words.
    """
    text = F.coalesce(text, F.lit(""))
    words = F.regexp_extract_all(text, F.lit(_WORD), F.lit(0))
    lines = F.filter(F.split(text, "\n", -1), lambda x: x.rlike(_WORD))
    both = _let(lines, lambda x: F.struct(F.size(x).alias("all"), F.size(F.array_distinct(x)).alias("distinct")))
    words_and_repeats = _let(words, lambda w: F.struct(F.size(w).cast("long").alias("n"), repeated_words(w).alias("repeated")))
    return {
        "words": words_and_repeats,
        "lines": both,
        "word_chars": F.length(F.regexp_replace(text, r"[\x20\x09-\x0D]+", "")).cast("long"),
        "n_symbols": (F.length(text) - F.length(F.translate(text, _SYMBOLS, ""))).cast("long"),
    }


def measured(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per document with its measures; other columns are left out, whatever their names."""
    rows = docs.select(F.col(id_col), *(c.alias(f"_{k}") for k, c in text_measures(F.col(text_col)).items()))
    return rows.select(
        id_col, F.col("_words.n").alias("n_words"), F.col("_word_chars").alias("word_chars"), F.col("_n_symbols").alias("n_symbols"),
        F.col("_lines.all").cast("long").alias("n_lines"), (F.col("_lines.all") - F.col("_lines.distinct")).cast("long").alias("n_dup_lines"),
        F.col("_words.repeated").alias("n_repeat_words"))


#: Texts that a rule's condition holds for are rejected.
RULES = {
    "short": "n_words < 50",
    "repeats_itself": "100 * n_repeat_words > 50 * n_words",
    "symbols": "10 * n_symbols > n_words",
    "same_lines": "2 * n_dup_lines > n_lines",
    "odd_word_length": "word_chars < 2 * n_words or word_chars > 15 * n_words",
}


def cascade_order(docs: DataFrame, rules: dict[str, str], sample_rows: int = 2000,
                  prepare: Callable[[DataFrame], DataFrame] = measured) -> list[str]:
    """Names of the rules by rejections per second on up to ``sample_rows`` rows.

    Each rule runs alone over the sample, with only the measures it needs.  The
    order changes what a cascade costs and never what it keeps.
    """
    sample = stored(docs.limit(sample_rows))
    worth = {}
    for name, rule in rules.items():
        began = time.perf_counter()
        rejected = prepare(sample).agg(F.count_if(F.expr(rule))).first()[0]
        worth[name] = rejected / (time.perf_counter() - began)
    return sorted(rules, key=lambda name: (-worth[name], name))


def first_failure(rules: dict[str, str], order: list[str]) -> Column:
    """Name of the first rule in ``order`` that rejects a row, or null; later rules aren't evaluated."""
    found = F.lit(None).cast("string")
    for name in reversed(order):
        found = F.when(F.expr(rules[name]), F.lit(name)).otherwise(found)
    return found


def document_quality(spark: SparkSession, root: str) -> DataFrame:
    """Measures and verdict for every row of the whole ``documents`` table."""
    docs = spark.read.parquet(f"{root}/documents.parquet").select("doc_id", "text")
    order = cascade_order(docs, RULES)
    rows = measured(docs).withColumn("rejected_by", first_failure(RULES, order))
    failed = F.expr(f"({RULES['short']}) or ({RULES['repeats_itself']})")
    return rows.select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
                       failed.alias("base_failed"), F.col("rejected_by").isNull().alias("kept"))
