"""Customer segmentation run: fit once, then profile, project and sample.

The features and their scaled form are cached for the k-means restarts; the
fitted centres, scaling and PCA components are small and are saved with the
per-shopper assignments so later jobs can reuse them.
"""

from __future__ import annotations

import json
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tradelens.operators import segmentation as seg


@dataclass
class SegmentationRun:
    """``scaled`` has each shopper's features beside their standardised form, so clusters, names and coordinates are worked out row by row."""

    scaled: DataFrame
    model: seg.ClusterModel
    components: object

    def clustered(self, keep=seg.FEATURES) -> DataFrame:
        """Features with the renumbered ``cluster`` and ``distance_sq``."""
        return seg.assign(self.scaled, self.model, keep)

    def labeled(self, keep=seg.FEATURES) -> DataFrame:
        # One name per cluster.
        names = seg.segment_names(self.clustered()).select(F.col("cluster_id").alias("cluster"), "segment_name")
        return self.clustered(keep).join(F.broadcast(names), "cluster")

    def sample_points(self, n: int = seg.SAMPLE_SIZE) -> DataFrame:
        labeled = self.labeled([*seg.FEATURES, *seg.SCALED])
        points = seg.project_pca(labeled, self.components, ["income", "recency", "total_spending", "purchase_frequency", "segment_name"])
        return seg.sample(points, n)


def run_segmentation(shoppers: DataFrame) -> SegmentationRun:
    features = seg.customer_features(shoppers).cache()
    scaling = seg.fit_scaling(features)
    scaled = seg.standardize(features, scaling, seg.FEATURES).cache()
    model = seg.fit_clusters(scaled)
    features.unpersist()
    model.scaling = scaling
    return SegmentationRun(scaled, model, seg.pca_components(scaled))


def customer_segmentation(shoppers: DataFrame, out_dir: str | None = None) -> DataFrame:
    """Segment profiles of the fitted clusters.  With ``out_dir``, also writes
    ``assignments`` (id, cluster_id, segment_name), ``sample_points`` and
    ``model`` (centres, scaling and PCA components as one JSON row)."""
    run = run_segmentation(shoppers)
    profiles = seg.segment_profiles(run.clustered())
    if out_dir:
        run.labeled().select("id", F.col("cluster").alias("cluster_id"), "segment_name").write.parquet(
            f"{out_dir}/assignments")
        run.sample_points().write.parquet(f"{out_dir}/sample_points")
        params = {"centres": run.model.centres, "cost": run.model.cost, "seed": run.model.seed,
                  "means": run.model.scaling.means, "stds": run.model.scaling.stds,
                  "components": [list(map(float, c)) for c in run.components]}
        spark = SparkSession.getActiveSession()
        spark.createDataFrame([(json.dumps(params),)], "model string").coalesce(1).write.text(f"{out_dir}/model")
    return profiles
