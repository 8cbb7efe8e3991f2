"""Questions classified as they arrive, with running counts per intent.

Two streaming queries share the question stream:

* each question's intent goes to a Parquet file sink, which commits every
  micro-batch exactly once through its own log;
* a stateful aggregation keeps, per intent, the count and the first and last
  question time.  No watermark is set, so late questions count fully (the
  state is one row per intent).  Each micro-batch appends its updated rows,
  tagged with the batch id, to a Parquet log; a replayed batch writes the
  same rows again and readers drop the duplicates.

Both checkpoints live in the job's state folder, so stopping and restarting
at any point resumes without losing or double-counting a question.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tradelens.operators.questions import intent_of
from tradelens.session import path_exists

COUNTS_SCHEMA = "intent string, questions long, first_asked_at timestamp, last_asked_at timestamp"


def start_question_streams(questions: DataFrame, state: str, available_now: bool = True):
    """Start both streaming queries; returns them (already running)."""
    classified = questions.select("question_id", "asked_at", intent_of(F.col("message")).alias("intent"))
    trigger = {"availableNow": True} if available_now else {"processingTime": "10 seconds"}
    per_question = (classified.writeStream.format("parquet").option("path", f"{state}/intents")
                    .option("checkpointLocation", f"{state}/checkpoints/intents").trigger(**trigger).start())
    counts = classified.groupBy("intent").agg(
        F.count(F.lit(1)).alias("questions"), F.min("asked_at").alias("first_asked_at"),
        F.max("asked_at").alias("last_asked_at"))

    def append_batch(batch: DataFrame, batch_id: int) -> None:
        batch.withColumn("batch_id", F.lit(batch_id)).write.mode("append").parquet(f"{state}/counts")

    running = (counts.writeStream.outputMode("update").foreachBatch(append_batch)
               .option("checkpointLocation", f"{state}/checkpoints/counts").trigger(**trigger).start())
    return per_question, running


def intent_counts(spark: SparkSession, state: str) -> DataFrame:
    """The latest running count of every intent seen so far."""
    if not path_exists(spark, f"{state}/counts"):
        return spark.createDataFrame([], COUNTS_SCHEMA)
    log = spark.read.parquet(f"{state}/counts").dropDuplicates(["intent", "batch_id"])
    latest = F.row_number().over(Window.partitionBy("intent").orderBy(F.col("batch_id").desc()))
    return log.withColumn("_r", latest).where(F.col("_r") == 1).select(
        "intent", F.col("questions").cast("long"), "first_asked_at", "last_asked_at")


def classified_questions(spark: SparkSession, state: str) -> DataFrame:
    """Every question's intent as written by the file sink."""
    return spark.read.parquet(f"{state}/intents")


def question_intent_stream(spark: SparkSession, questions: DataFrame, state: str) -> DataFrame:
    """Process all questions available now, then return the running counts."""
    for query in start_question_streams(questions, state):
        query.awaitTermination()
    return intent_counts(spark, state)


def _stream_sql() -> str:
    from tradelens.operators.questions import QUESTION_INTENTS_SQL

    return f"""
SELECT i.intent, CAST(count(*) AS BIGINT) AS questions, CAST(min(q.asked_at) AS TIMESTAMP) AS first_asked_at,
       CAST(max(q.asked_at) AS TIMESTAMP) AS last_asked_at
FROM chat_questions q JOIN ({QUESTION_INTENTS_SQL}) i ON q.question_id = i.question_id
GROUP BY i.intent
"""


# Reference SQL (DuckDB dialect) for the final result over the whole
# ``chat_questions`` table.
QUESTION_INTENT_STREAM_SQL = _stream_sql()
