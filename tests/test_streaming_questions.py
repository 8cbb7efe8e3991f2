"""Question intents (batch and streaming with restarts), answers and insight
tables, and streamed upload ingestion."""

from __future__ import annotations

import datetime as dt
import tempfile

import pytest
from pyspark.sql import functions as F

from tradelens import jobs
from tradelens.operators import questions as q
from tradelens.plans import insights
from tradelens.streaming import questions as qs

from table_checks import assert_same_rows, duck, duck_rows, spark_rows


@pytest.mark.parametrize("which", ["root", "odd_root"])
def test_intents_match_reference_sql(spark, request, which):
    folder = request.getfixturevalue(which)
    assert_same_rows(spark_rows(jobs.question_intents(spark, folder)),
                     duck_rows(duck(folder), q.QUESTION_INTENTS_SQL))


def test_action_plan_matches_reference_sql(spark, root):
    assert_same_rows(spark_rows(jobs.action_plan(spark, root)), duck_rows(duck(root), insights.ACTION_PLAN_SQL))


def test_intent_examples(spark):
    # Made-up questions.
    df = spark.createDataFrame([(1, "forecast churn"), (2, "glossy"), (3, "hello"), (4, None), (5, ""),
                                (6, "  TOP PRODUCT?"), (7, "top marketing and churn")],
                               "question_id long, message string")
    got = {r.question_id: r.intent for r in q.classify_questions(df).collect()}
    assert got == {1: "churn", 2: "losses", 3: "help", 4: "help", 5: "help", 6: "best_product", 7: "campaign_roi"}


def test_kpis_equal_their_sources(spark, root):
    kpi = {r.indicator: r.value for r in jobs.executive_kpis(spark, root).collect()}
    assert kpi["total_revenue"] == pytest.approx(jobs.sales_kpis(spark, root).first().total_sales)
    assert kpi["churn_rate"] == pytest.approx(jobs.churn_base_rate(spark, root).first().base_churn_rate)
    assert kpi["forecast_growth"] == pytest.approx(
        jobs.forecast_insights(spark, root).first().predicted_growth_percentage)
    pos = [r for r in jobs.sentiment_distribution(spark, root).collect() if r.sentiment == "Positive"][0]
    assert kpi["positive_share"] == pytest.approx(pos.percentage)


def test_answers_are_one_per_intent(spark, root):
    answers = jobs.chat_answers(spark, root)
    per_intent = answers.groupBy("intent").agg(F.countDistinct("answer").alias("n")).collect()
    assert all(r.n == 1 for r in per_intent)
    assert answers.where(F.col("answer").isNull()).count() == 0


QSCHEMA = "question_id long, session_id long, asked_at timestamp, message string"


def test_question_stream_survives_restarts(spark):
    src = tempfile.mkdtemp(prefix="questions-src-")
    state = tempfile.mkdtemp(prefix="questions-state-")
    base = dt.datetime(2022, 5, 1)
    # Made-up questions in three files; the last file holds late rows.
    parts = [
        [(1, 1, base, "top product?"), (2, 1, base + dt.timedelta(hours=1), "why did sales drop")],
        [(3, 2, base + dt.timedelta(days=1), "churn"), (4, 2, base + dt.timedelta(days=2), None)],
        [(5, 3, base - dt.timedelta(days=3), "Churn again"), (6, 3, base - dt.timedelta(days=2), "arima")],
    ]
    all_rows = []
    for i, rows in enumerate(parts):
        spark.createDataFrame(rows, QSCHEMA).coalesce(1).write.parquet(f"{src}/part{i}")
        all_rows += rows
        stream = spark.readStream.schema(QSCHEMA).option("recursiveFileLookup", True).parquet(src)
        result = qs.question_intent_stream(spark, stream, state)
    expected = (spark.createDataFrame(all_rows, QSCHEMA)
                .select(q.intent_of(F.col("message")).alias("intent"), "asked_at")
                .groupBy("intent").agg(F.count(F.lit(1)).alias("questions"), F.min("asked_at"), F.max("asked_at")))
    assert_same_rows(spark_rows(result), spark_rows(expected))
    written = qs.classified_questions(spark, state)
    assert written.count() == len(all_rows) == written.select("question_id").distinct().count()


USCHEMA = "upload_id long, file_name string, kind string, received_at timestamp, body string"
