"""The raw input tables, one Parquet dataset per table under a root folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

ORDER_LINES = "order_lines"
SHOPPERS = "shoppers"
SUBSCRIBERS = "subscribers"
STORE_WEEKS = "store_weeks"
AD_CAMPAIGNS = "ad_campaigns"
PRODUCT_REVIEWS = "product_reviews"
CHAT_QUESTIONS = "chat_questions"
UPLOADS = "uploads"
POLARITY_LEXICON = "polarity_lexicon"
STOP_WORDS = "stop_words"

RAW_TABLES = (ORDER_LINES, SHOPPERS, SUBSCRIBERS, STORE_WEEKS, AD_CAMPAIGNS, PRODUCT_REVIEWS,
              CHAT_QUESTIONS, UPLOADS, POLARITY_LEXICON, STOP_WORDS)


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """A raw table as stored: column pruning and filters reach the Parquet scan."""
    return spark.read.parquet(table_path(root, name))


def stop_words(spark: SparkSession, root: str, list_name: str) -> DataFrame:
    """Words of one stop-word list (``terms`` or ``keywords``)."""
    from pyspark.sql import functions as F

    return (read_table(spark, root, STOP_WORDS).where(F.col("list") == list_name)
            .select("word").distinct())
