"""Medians, standardisation, k-means laws, PCA and sampling."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from tradelens import jobs
from tradelens.functions import stats
from tradelens.operators import segmentation as seg
from tradelens.plans.segmentation_report import run_segmentation
from tradelens.sources.tables import read_table


def test_exact_median_small_and_even(spark):
    df = spark.createDataFrame([(1.0,), (2.0,), (3.0,), (10.0,), (None,)], "income double")
    assert stats.exact_median(df, "income") == 2.5
    assert stats.exact_median(df.where("income is null"), "income") is None


@pytest.mark.parametrize("n", [1001, 1000])
def test_bracket_median_matches_numpy(spark, n):
    rng = np.random.default_rng(n)
    # Heavy ties and a far outlier make the brackets uneven.
    values = np.concatenate([rng.integers(0, 50, n - 3).astype(float), [650000.0, 1e9, -5.0]])
    df = spark.createDataFrame([(float(v),) for v in values], "income double").repartition(5)
    assert stats.exact_median(df, "income", direct_limit=17, buckets=8) == pytest.approx(float(np.median(values)))


def test_bracket_median_between_two_repeated_values(spark):
    df = spark.range(1000).selectExpr("cast(id % 2 as double) as income")
    assert stats.exact_median(df, "income", direct_limit=17, buckets=8) == 0.5 == stats.exact_median(df, "income")


def test_medians_of_large_columns_share_their_passes(spark):
    rng = np.random.default_rng(5)
    columns = {"even": rng.normal(size=1000), "ties": rng.integers(0, 3, 1000).astype(float), "two": np.arange(1000) % 2.0,
               "far": np.append(rng.normal(size=999), -np.inf), "one": np.ones(1000)}
    df = spark.createDataFrame(list(zip(*(x.tolist() for x in columns.values()))), list(columns)).repartition(5)

    def jobs_for(names):
        spark.sparkContext.setJobGroup(f"medians of {len(names)}", "")
        found = stats.exact_medians(df, names, direct_limit=17)
        assert found == {name: float(np.median(columns[name])) for name in names}
        return len(spark.sparkContext.statusTracker().getJobIdsForGroup(f"medians of {len(names)}"))

    try:
        assert jobs_for(["even"]) == jobs_for(list(columns))
    finally:
        spark.sparkContext.setLocalProperty("spark.jobGroup.id", None)


def test_approx_median_rank_law(spark, root):
    shoppers = read_table(spark, root, "shoppers")
    row = jobs.income_median_approx(spark, root).first()
    incomes = [r.income for r in shoppers.where("income is not null").collect()]
    r = sum(1 for v in incomes if v <= row.median_income)
    assert row.n == len(incomes) and abs(r - row.n / 2) <= 0.001 * row.n + 1


def test_standardized_laws(spark, root):
    z = jobs.standardized_features(spark, root)
    stats_row = z.agg(*[F.avg(c).alias(f"m{i}") for i, c in enumerate(seg.SCALED)],
                      *[F.stddev_pop(c).alias(f"s{i}") for i, c in enumerate(seg.SCALED)]).first()
    for i in range(4):
        assert stats_row[f"m{i}"] == pytest.approx(0.0, abs=1e-9)
        assert stats_row[f"s{i}"] == pytest.approx(1.0)
    feats = seg.customer_features(read_table(spark, root, "shoppers"))
    shifted = feats.withColumn("income", F.col("income") * 3 + 7)
    a = {r.id: r.z_income for r in seg.standardize(feats, seg.fit_scaling(feats)).collect()}
    b = {r.id: r.z_income for r in seg.standardize(shifted, seg.fit_scaling(shifted)).collect()}
    assert all(a[k] == pytest.approx(b[k]) for k in a)


def test_cluster_laws_and_profiles(spark, root):
    run = run_segmentation(read_table(spark, root, "shoppers"))
    assigned = seg.assign(run.scaled, run.model).join(run.scaled, "id").collect()
    centres = np.array(run.model.centres)
    for r in assigned:
        x = np.array([r[c] for c in seg.SCALED])
        d = ((centres - x) ** 2).sum(axis=1)
        assert r.cluster == int(np.argmin(d)) and r.distance_sq == pytest.approx(d.min())
    for c in range(3):
        members = np.array([[r[z] for z in seg.SCALED] for r in assigned if r.cluster == c])
        assert len(members) > 0
        assert members.mean(axis=0) == pytest.approx(centres[c], abs=1e-6)
    prof = seg.segment_profiles(run.clustered()).orderBy("cluster_id").collect()
    assert sum(p["count"] for p in prof) == len(assigned)
    assert sum(p.percentage for p in prof) == pytest.approx(100.0)
    assert sum(p.spending_contribution for p in prof) == pytest.approx(100.0)
    spend = [p.avg_spending for p in prof]
    assert spend == sorted(spend, reverse=True)
    assert [p.segment_name for p in prof] == list(seg.SEGMENT_NAMES)


def test_pca_matches_numpy(spark, root):
    feats = seg.customer_features(read_table(spark, root, "shoppers"))
    scaled = seg.standardize(feats, seg.fit_scaling(feats))
    comps = seg.pca_components(scaled)
    x = np.array([[r[c] for c in seg.SCALED] for r in scaled.collect()])
    vals, vecs = np.linalg.eigh(np.cov(x.T, bias=True))
    top = vecs[:, np.argsort(vals)[::-1][:2]].T
    for c, t in zip(comps, top):
        assert abs(np.dot(c, t)) == pytest.approx(1.0)
        assert c[np.argmax(np.abs(c))] > 0
    proj = np.array([[r.pca_x, r.pca_y] for r in seg.project_pca(scaled, comps).collect()])
    assert proj.mean(axis=0) == pytest.approx([0, 0], abs=1e-9)
    assert np.var(proj[:, 0]) >= np.var(proj[:, 1])
    assert abs(np.corrcoef(proj.T)[0, 1]) < 1e-6


def test_sample_is_exact_and_repeatable(spark, root):
    shoppers = read_table(spark, root, "shoppers")
    a = sorted(r.id for r in seg.sample(shoppers).collect())
    b = sorted(r.id for r in seg.sample(shoppers.repartition(7)).collect())
    assert a == b and len(a) == min(200, shoppers.count()) == len(set(a))
    tiny = shoppers.limit(5)
    assert seg.sample(tiny).count() == 5


def test_income_imputation(spark):
    df = spark.createDataFrame([(1, 1.0), (2, 2.0), (3, 3.0), (4, 10.0), (5, None)], "id long, income double")
    got = {r.id: (r.income, r.income_was_null) for r in seg.shopper_income_imputed(df).collect()}
    assert got[5] == (2.5, True) and got[4] == (10.0, False)


def test_restarts_keep_decoded_vectors(spark, monkeypatch):
    cached, fit = [], seg.KMeans.fit
    monkeypatch.setattr(seg.KMeans, "fit", lambda self, rows: (cached.append(rows.storageLevel.useMemory), fit(self, rows))[1])
    rows = [(i, *[float(i % 3 * 10 + i % 2)] * 5) for i in range(30)]
    scaled = spark.createDataFrame(rows, "id long, total_spending double, z_income double, z_recency double, z_spending double, z_frequency double")
    model = seg.fit_clusters(scaled, restarts=2)
    assert cached == [False, False]
    assert [c[0] for c in model.centres] == [20.5, 10.5, 0.5]
