"""Churn labels, encoding, the forest's laws, model reuse and the rule outputs."""

from __future__ import annotations

import tempfile

import pytest
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.sql import functions as F

from tradelens import jobs
from tradelens.functions.frames import spread
from tradelens.operators import churn as c
from tradelens.sources.tables import read_table

from table_checks import assert_same_rows, duck, duck_rows, spark_rows

SQL_CASES = [
    (jobs.churn_labels, c.CHURN_LABELS_SQL),
    (jobs.churn_base_rate, c.CHURN_BASE_RATE_SQL),
    (jobs.churn_drivers, c.CHURN_DRIVERS_SQL),
    (jobs.subscriber_charges_clean, c.SUBSCRIBER_CHARGES_CLEAN_SQL),
    (jobs.retention_actions, c.RETENTION_ACTIONS_SQL),
]


@pytest.mark.parametrize("job,sql", SQL_CASES, ids=[j.__name__ for j, _ in SQL_CASES])
@pytest.mark.parametrize("which", ["root", "odd_root"])
def test_churn_rules_match_reference_sql(spark, request, which, job, sql):
    folder = request.getfixturevalue(which)
    assert_same_rows(spark_rows(job(spark, folder)), duck_rows(duck(folder), sql))


def test_label_variants(spark):
    df = spark.createDataFrame([("a", " yes"), ("b", "YES"), ("c", "NO "), ("d", None), ("e", "\tYes\t"), ("f", "y")],
                               "customerid string, churn string")
    assert {r.customerid: r.churn_label for r in c.churn_labels(df).collect()} == \
        {"a": 1, "b": 1, "c": 0, "d": 0, "e": 1, "f": 0}


def test_scoring_uses_every_core(spark, root):
    subs = read_table(spark, root, "subscribers").coalesce(1)
    model = c.train_churn_model(subs, trees=2, depth=2)
    assert model.forest.getCacheNodeIds()
    assert c.score_churn(model, subs).rdd.getNumPartitions() >= spark.sparkContext.defaultParallelism


def test_rows_of_one_row_group_are_dealt_to_every_core(spark, tmp_path):
    cores, path = spark.sparkContext.defaultParallelism, str(tmp_path / "subscribers")
    spark.range(40_000).select(F.col("id").cast("string").alias("customerid"), F.rand(1).alias("monthlycharges"),
                               F.when(F.col("id") % 3 == 0, "Yes").otherwise("No").alias("churn")).coalesce(1).write.parquet(path)
    before = {name: spark.conf.get(name) for name in ("spark.sql.files.maxPartitionBytes", "spark.sql.files.openCostInBytes")}
    try:
        for name in before:
            spark.conf.set(name, "16k")
        subs = spark.read.parquet(path)
        assert subs.rdd.getNumPartitions() >= cores and subs.select(F.spark_partition_id()).distinct().count() == 1
        part = F.spark_partition_id().alias("part")
        most = spread(subs).groupBy(part).count().agg(F.max("count")).first()[0]
        assert most * cores <= 2 * 40_000
        even = subs.repartition(cores)
        assert spread(even) is even
    finally:
        for name, value in before.items():
            spark.conf.set(name, value)


def test_unseen_level_scores_as_zeros(spark):
    train = spark.createDataFrame([("1", "a", 1.0), ("2", "b", None), ("3", "c", 3.0)],
                                  "customerid string, plan string, monthlycharges double")
    enc = c.fit_encoding(train)
    assert enc.features == ["monthlycharges", "plan_b", "plan_c"]
    assert enc.medians["monthlycharges"] == 2.0
    score = spark.createDataFrame([("4", "d", None)], "customerid string, plan string, monthlycharges double")
    row = c.encode(score, enc, keep=["customerid"]).first()
    assert (row["monthlycharges"], row["plan_b"], row["plan_c"]) == (2.0, 0.0, 0.0)


def test_retention_example(spark):
    df = spark.createDataFrame(
        [("x", "Two year", "No internet service", "No internet service", 75.0),
         ("y", " month-to-month", "no", "No", 80.0), ("z", None, None, None, None)],
        "customerid string, contract string, onlinesecurity string, techsupport string, monthlycharges double")
    got = {}
    for r in c.retention_actions(df).collect():
        got.setdefault(r.customerid, []).append((r.action_no, r.action))
    assert got["x"] == [(1, c.DEFAULT_ACTION)]
    assert [a for _, a in sorted(got["y"])] == ["Convert to a 1-Year Contract", "Free Security Trial",
                                               "Priority Support offer", "Loyalty Bundle Plan"]
    assert got["z"] == [(1, c.DEFAULT_ACTION)]


def test_risk_bands_are_strict(spark):
    df = spark.createDataFrame([("a", 0.3), ("b", 0.6), ("c", 0.61), ("d", 0.31)], "customerid string, churn_probability double")
    assert {r.customerid: r.risk_level for r in c.churn_risk_levels(df).collect()} == \
        {"a": "Low", "b": "Medium", "c": "High", "d": "Medium"}


def test_one_class_is_an_error(spark):
    df = spark.createDataFrame([("1", "No", 1.0), ("2", "no", 2.0)], "customerid string, churn string, tenure double")
    with pytest.raises(ValueError):
        c.train_churn_model(df)


def test_model_laws_reuse_and_invalidation(spark, root):
    subs = read_table(spark, root, "subscribers")
    model_root = tempfile.mkdtemp(prefix="churn-models-")
    model = c.fit_or_load(spark, subs, model_root)
    scored = c.score_churn(model, subs)
    probs = [r.churn_probability for r in scored.collect()]
    assert len(probs) == subs.count() and all(0.0 <= p <= 1.0 for p in probs)
    labeled = scored.join(c.churn_labels(subs), "customerid").select(
        F.col("churn_probability").alias("rawPrediction"), F.col("churn_label").cast("double").alias("label"))
    auc = BinaryClassificationEvaluator(rawPredictionCol="rawPrediction", labelCol="label").evaluate(labeled)
    assert auc > 0.7
    imp = c.churn_feature_importance(model).orderBy("rank").collect()
    assert len(imp) == 8 and all(r.importance >= 0 for r in imp)
    assert [r.importance for r in imp] == sorted((r.importance for r in imp), reverse=True)
    assert sum(model.forest.featureImportances.toArray()) == pytest.approx(1.0)
    again = c.fit_or_load(spark, subs, model_root)
    assert again.path == model.path
    assert_same_rows(spark_rows(c.score_churn(again, subs)), spark_rows(scored))
    c.invalidate_churn_models(spark, model_root)
    assert c.fit_or_load(spark, subs, model_root).path != model.path


def test_risk_profile_restricts_to_ids(spark, root):
    subs = read_table(spark, root, "subscribers")
    scored = subs.select("customerid", (F.lit(72) - F.col("tenure")) / F.lit(80.0)).toDF("customerid",
                                                                                        "churn_probability")
    some = [r.customerid for r in subs.limit(3).collect()] + ["unknown-id"]
    rows = c.customer_risk_profile(subs, scored, some).collect()
    assert sorted(r.customer_id for r in rows) == sorted(some[:3])
    assert all(r.actions for r in rows)


def test_levels_that_differ_only_in_case(spark):
    rows = [("a", "Yes"), ("b", "yes"), ("c", "No")]
    encoded = c.churn_feature_encoding(spark.createDataFrame(rows, "customerid string, partner string"))
    on = {(r.customerid, r.feature) for r in encoded.collect() if r.value == 1.0}
    assert on == {("a", "partner_Yes"), ("b", "partner_yes")}


def test_model_evaluation_covers_every_subscriber_once(spark, root):
    got = {r.risk_level: r for r in jobs.churn_model_evaluation(spark, root).collect()}
    base = jobs.churn_base_rate(spark, root).first()
    assert set(got) == {"High", "Medium", "Low", "All"}
    assert got["All"].subscribers == base.total_customers and got["All"].churn_rate == pytest.approx(base.base_churn_rate)
    assert sum(got[k].subscribers for k in ("High", "Medium", "Low")) == base.total_customers
    assert got["All"].auc > 0.7 and got["High"].auc is None and got["High"].churn_rate > got["Low"].churn_rate
