"""Customer segmentation: features, standardisation, k-means, segment names
and profiles, PCA coordinates and a plotting sample.

Only model-sized values reach the driver: the income median, four means and
deviations, the cluster centres and a 4 x 4 covariance matrix.
"""

from __future__ import annotations

from collections.abc import Sequence
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass, field

import numpy as np
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tradelens.functions.frames import spread
from tradelens.functions.hashing import unit_uniform
from tradelens.functions.stats import approx_median, exact_median

SPEND_COLUMNS = ("mntwines", "mntfruits", "mntmeatproducts", "mntfishproducts", "mntsweetproducts",
                 "mntgoldprods")
PURCHASE_COLUMNS = ("numwebpurchases", "numcatalogpurchases", "numstorepurchases")
FEATURES = ("income", "recency", "total_spending", "purchase_frequency")
SCALED = ("z_income", "z_recency", "z_spending", "z_frequency")
SEGMENT_NAMES = ("Premium Customers", "Loyal / Frequent Buyers", "Low-Value / At-Risk Customers")
K, RESTARTS, MAX_ITER, SEED = 3, 10, 300, 42
SAMPLE_SIZE = 200


def _sum_filled(cols) -> Column:
    total = F.lit(0)
    for c in cols:
        total = total + F.coalesce(F.col(c), F.lit(0))
    return total


def impute_income(shoppers: DataFrame, median: float | None = None) -> DataFrame:
    """``income`` with nulls filled by the exact median of known incomes, plus
    ``income_was_null``."""
    m = exact_median(shoppers, "income") if median is None else median
    filled = F.coalesce(F.col("income").cast("double"), F.lit(m).cast("double"))
    return shoppers.withColumn("income_was_null", F.col("income").isNull()).withColumn("income", filled)


def shopper_income_imputed(shoppers: DataFrame) -> DataFrame:
    return impute_income(shoppers).select("id", "income", "income_was_null")


def customer_features(shoppers: DataFrame, median: float | None = None) -> DataFrame:
    """``id, income, recency, total_spending, purchase_frequency``."""
    filled = impute_income(shoppers, median)
    return filled.select(
        "id", "income", "recency",
        _sum_filled(SPEND_COLUMNS).cast("double").alias("total_spending"),
        _sum_filled(PURCHASE_COLUMNS).cast("long").alias("purchase_frequency"),
    )


@dataclass
class Scaling:
    means: dict[str, float]
    stds: dict[str, float]


def fit_scaling(features: DataFrame) -> Scaling:
    row = features.agg(*[F.avg(c).alias(f"m_{c}") for c in FEATURES],
                       *[F.stddev_pop(c).alias(f"s_{c}") for c in FEATURES]).first()
    return Scaling({c: float(row[f"m_{c}"] or 0.0) for c in FEATURES},
                   {c: float(row[f"s_{c}"] or 0.0) for c in FEATURES})


def standardize(features: DataFrame, scaling: Scaling, keep: Sequence[str] = ()) -> DataFrame:
    """(x - mean) / population deviation, after the columns of ``keep``; a constant feature becomes 0."""
    cols = []
    for c, z in zip(FEATURES, SCALED):
        s = scaling.stds[c]
        expr = (F.col(c) - F.lit(scaling.means[c])) / F.lit(s) if s > 0 else F.lit(0.0)
        cols.append(expr.cast("double").alias(z))
    return features.select("id", *keep, *cols)


@dataclass
class ClusterModel:
    centres: list[list[float]]          # renumbered: index = cluster id
    cost: float
    seed: int
    scaling: Scaling | None = None
    extra: dict = field(default_factory=dict)


def _squared_distance(i: int, centre) -> Column:
    return sum(((F.col(z) - F.lit(float(c))) ** 2 for z, c in zip(SCALED, centre)), F.lit(0.0))


def fit_clusters(scaled: DataFrame, k: int = K, restarts: int = RESTARTS,
                 max_iter: int = MAX_ITER, seed: int = SEED) -> ClusterModel:
    """Best of ``restarts`` seeded k-means fits (least within-cluster sum of
    squares, ties to the lower seed), with clusters renumbered by mean total
    spending, descending, for which ``scaled`` also has total_spending.  The restarts run as concurrent Spark jobs over the
    same cached vectors."""
    vectors = spread(VectorAssembler(inputCols=list(SCALED), outputCol="features").transform(scaled).select(
        "id", "features")).cache()

    def one(run_seed: int):
        # From a table that is itself cached, k-means would decode every vector again in each iteration; of others it keeps the vectors.
        model = KMeans(k=k, seed=run_seed, maxIter=max_iter, tol=0.0, featuresCol="features",
                       predictionCol="cluster").fit(vectors.select("features"))
        return model.summary.trainingCost, run_seed, [list(map(float, c)) for c in model.clusterCenters()]

    with ThreadPoolExecutor(max_workers=max(1, restarts)) as pool:
        fits = list(pool.map(one, [seed + r for r in range(restarts)]))
    vectors.unpersist()
    cost, used_seed, centres = min(fits, key=lambda f: (f[0], f[1]))
    raw = ClusterModel(centres, cost, used_seed)
    # Renumber by the unscaled mean spending of each cluster's members.
    assigned = assign(scaled, raw, ["total_spending"])
    spend = {r["cluster"]: float(r["s"] or 0.0) for r in
             assigned.groupBy("cluster").agg(F.avg("total_spending").alias("s")).collect()}
    order = sorted(range(len(centres)), key=lambda c: (-spend.get(c, float("-inf")), c))
    return ClusterModel([centres[c] for c in order], cost, used_seed)


def assign(scaled: DataFrame, model: ClusterModel, keep: Sequence[str] = ()) -> DataFrame:
    """Nearest centre per shopper (ties to the lower cluster) and its squared distance, after the columns of ``keep``."""
    dists = [_squared_distance(i, c) for i, c in enumerate(model.centres)]
    best_d, best_c = dists[0], F.lit(0)
    for i, d in enumerate(dists[1:], start=1):
        closer = d < best_d
        best_c = F.when(closer, F.lit(i)).otherwise(best_c)
        best_d = F.when(closer, d).otherwise(best_d)
    return scaled.select("id", *keep, best_c.cast("long").alias("cluster"), best_d.alias("distance_sq"))


def segment_names(clustered: DataFrame, names=SEGMENT_NAMES) -> DataFrame:
    """Clusters ranked by mean total spending (ties by id) get ``names`` in order."""
    per = clustered.groupBy(F.col("cluster").cast("long").alias("cluster_id")).agg(
        F.avg("total_spending").alias("avg_spending"))
    # One row per cluster.
    w = Window.orderBy(F.col("avg_spending").desc_nulls_last(), F.col("cluster_id").asc())
    ranked = per.withColumn("_r", F.row_number().over(w))
    name = F.element_at(F.array(*[F.lit(n) for n in names]), F.col("_r").cast("int"))
    return ranked.select("cluster_id", name.alias("segment_name"), "avg_spending")


def segment_profiles(clustered: DataFrame, names=SEGMENT_NAMES) -> DataFrame:
    """Per cluster: size and share, feature means, and share of all spending."""
    per = clustered.groupBy(F.col("cluster").cast("long").alias("cluster_id")).agg(
        F.count(F.lit(1)).alias("count"),
        F.avg("income").alias("avg_income"),
        F.avg("total_spending").alias("avg_spending"),
        F.avg("purchase_frequency").alias("avg_frequency"),
        F.avg("recency").alias("avg_recency"),
        F.sum("total_spending").alias("spend"),
    )
    # k rows: the overall totals are windows over the aggregate.
    everyone = Window.partitionBy(F.lit(1))
    total_n = F.sum("count").over(everyone)
    total_s = F.sum("spend").over(everyone)
    named = segment_names(clustered, names).select("cluster_id", "segment_name")
    return per.join(named, "cluster_id").select(
        "cluster_id", "segment_name", F.col("count").cast("long").alias("count"),
        (F.col("count") * 100.0 / total_n).alias("percentage"),
        "avg_income", "avg_spending", "avg_frequency", "avg_recency",
        F.when(total_s != 0, F.col("spend") * 100.0 / total_s).alias("spending_contribution"),
        total_n.cast("long").alias("total_customers"), total_s.alias("total_spending"))


def pca_components(scaled: DataFrame, k: int = 2) -> np.ndarray:
    """Top-k eigenvectors (rows) of the population covariance of the scaled
    features, each signed so its largest-magnitude entry is positive."""
    n_feat = len(SCALED)
    sums = [F.sum(F.col(a) * F.col(b)).alias(f"{i}_{j}") for i, a in enumerate(SCALED)
            for j, b in enumerate(SCALED) if j >= i]
    means = [F.avg(z).alias(f"m{i}") for i, z in enumerate(SCALED)]
    row = scaled.agg(F.count(F.lit(1)).alias("n"), *sums, *means).first()
    n = row["n"]
    mu = np.array([row[f"m{i}"] or 0.0 for i in range(n_feat)])
    cov = np.zeros((n_feat, n_feat))
    for i in range(n_feat):
        for j in range(i, n_feat):
            v = (row[f"{i}_{j}"] or 0.0) / max(n, 1) - mu[i] * mu[j]
            cov[i, j] = cov[j, i] = v
    vals, vecs = np.linalg.eigh(cov)
    order = np.argsort(vals)[::-1][:k]
    comps = vecs[:, order].T
    for c in comps:
        if c[np.argmax(np.abs(c))] < 0:
            c *= -1.0
    return comps


def project_pca(scaled: DataFrame, components: np.ndarray, keep: Sequence[str] = ()) -> DataFrame:
    def dot(c) -> Column:
        return sum((F.col(z) * F.lit(float(w)) for z, w in zip(SCALED, c)), F.lit(0.0))

    return scaled.select("id", *keep, dot(components[0]).alias("pca_x"), dot(components[1]).alias("pca_y"))


def sample(df: DataFrame, n: int = SAMPLE_SIZE, seed: int = SEED) -> DataFrame:
    """Exactly min(n, rows) rows, drawn by a seeded hash of the id: the same
    ids on every run and partitioning (a bounded top-n)."""
    return df.orderBy(unit_uniform("id", seed=seed), F.col("id")).limit(n)


def income_median_approx(shoppers: DataFrame) -> DataFrame:
    return approx_median(shoppers, "income")


# Reference SQL (DuckDB dialect) over the raw ``shoppers`` table.

_FILLED_SQL = """
SELECT id, coalesce(CAST(income AS DOUBLE), (SELECT median(income) FROM shoppers)) AS income,
       income IS NULL AS income_was_null, recency,
       CAST(coalesce(mntwines, 0) + coalesce(mntfruits, 0) + coalesce(mntmeatproducts, 0)
            + coalesce(mntfishproducts, 0) + coalesce(mntsweetproducts, 0) + coalesce(mntgoldprods, 0)
            AS DOUBLE) AS total_spending,
       CAST(coalesce(numwebpurchases, 0) + coalesce(numcatalogpurchases, 0) + coalesce(numstorepurchases, 0)
            AS BIGINT) AS purchase_frequency
FROM shoppers
"""

SHOPPER_INCOME_IMPUTED_SQL = f"SELECT id, income, income_was_null FROM ({_FILLED_SQL}) f"

CUSTOMER_FEATURES_SQL = f"SELECT id, income, recency, total_spending, purchase_frequency FROM ({_FILLED_SQL}) f"


def _z(col: str) -> str:
    return (f"CASE WHEN stddev_pop({col}) OVER () > 0 THEN ({col} - avg({col}) OVER ()) / stddev_pop({col}) OVER () "
            f"ELSE 0.0 END")


STANDARDIZED_FEATURES_SQL = f"""
SELECT id, {_z('income')} AS z_income, {_z('recency')} AS z_recency, {_z('total_spending')} AS z_spending,
       {_z('purchase_frequency')} AS z_frequency
FROM ({CUSTOMER_FEATURES_SQL}) f
"""
