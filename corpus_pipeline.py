"""Cleaning pipeline for a training corpus.

Each stage takes the documents that the one before kept, and its result is
written as Parquet before the next one reads it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tradelens.llm.decontamination import with_contamination
from tradelens.llm.language_id import UNKNOWN, fit_profiles, language
from tradelens.llm.line_dedup import remove_repeated_lines
from tradelens.llm.near_duplicates import near_duplicates
from tradelens.llm.source_mixing import mix_sources, word_count
from tradelens.session import new_run_folder


def _with_text(row: str, text: str, columns: list[str]) -> list:
    """The columns of struct ``row`` with a new text, and n_chars to match."""
    new = {"text": F.col(text), "n_chars": F.length(text).cast("long")}
    return [new.get(c, F.col(row)[c]).alias(c) for c in columns]


def keep_known_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents whose language can't be told: null texts and texts without letters."""
    profiles = fit_profiles(docs)
    if not profiles:
        return docs.where(F.col("text").rlike(r"\p{L}"))
    judged = docs.select(F.struct("*").alias("row"), language(F.col("text"), profiles).alias("found"))
    return judged.where(F.col("found.lang") != UNKNOWN).select("row.*")


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Delete blocks of lines that an earlier document has; documents of which nothing is left go."""
    cleaned = remove_repeated_lines(docs)
    left = F.col("lines.removed").eqNullSafe(0) | (F.trim("lines.text") != "") & F.col("lines.text").rlike(r"[^\s]")
    return cleaned.where(left).select(*_with_text("document", "lines.text", docs.columns))


def keep_one_of_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the first document of each group of near duplicates."""
    others = near_duplicates(docs).where("not kept").select("doc_id").distinct()
    return docs.join(others, "doc_id", "left_anti").select(*docs.columns)


def remove_benchmark_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Cut benchmark passages out of the texts, and drop documents that consist mostly of them."""
    judged = with_contamination(spark, docs, spark.read.parquet(f"{sf_dir}/benchmark.parquet"), clean=True)
    kept = judged.where(F.col("found.cleaned").isNotNull() | F.col("row.text").isNull())
    return kept.select(*_with_text("row", "found.cleaned", docs.columns))


def mix_to_target_weights(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Repeat or leave out documents so that each source has its share of words; copy numbers them from 1."""
    mixed = mix_sources(docs, word_count(F.col("text"))).where("mix.copies > 0 and mix.size > 0")
    numbered = mixed.select("document", F.explode(F.sequence(F.lit(1), F.col("mix.copies").cast("int"))).alias("copy_number"))
    return numbered.select(*(F.col("document")[c].alias(c) for c in docs.columns), F.col("copy_number").alias("copy"))


STAGES = [
    ("language", keep_known_languages),
    ("repeated lines", drop_repeated_lines),
    ("near duplicates", keep_one_of_near_duplicates),
    ("benchmark passages", remove_benchmark_passages),
    ("mixing", mix_to_target_weights),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the ``documents`` table under ``sf_dir``."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    folder = new_run_folder(spark, "pipeline")
    for number, (_, stage) in enumerate(STAGES):
        path = f"{folder}/{number}"
        stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
