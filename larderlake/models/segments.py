"""Customer segmentation using k-means on recency, frequency and spend (RFM)."""

from __future__ import annotations

from datetime import date

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from larderlake.analytics.customers import SCORING_DATE, build_rfm_profiles
from larderlake.functions.money import ratio
from larderlake.models.store import ModelStore
from larderlake.plans.views import SilverViews
from larderlake.runtime import materialize_with_metrics

RFM_COLUMNS = ("recency_days", "order_count", "total_spend")


def cluster_buyers(profiles: DataFrame, segments: int, store: ModelStore) -> DataFrame:
    """Add each buyer's ``segment``, and save the scaling parameters and cluster centres.

    Features are log-transformed so that an outlier such as a trade account doesn't form its own
    cluster, and standardized so that no feature dominates the distance.
    """
    log_features = {
        name: F.log1p(F.greatest(F.col(name).cast("double"), F.lit(0.0)))
        for name in RFM_COLUMNS
    }
    profiles, scaling = materialize_with_metrics(
        profiles,
        buyers=F.count("*"),
        **{f"{name}_mean": F.avg(value) for name, value in log_features.items()},
        **{
            f"{name}_deviation": F.stddev_pop(value)
            for name, value in log_features.items()
        },
    )
    store.save_numbers("scaling", scaling)
    if not scaling["buyers"]:
        return profiles.withColumn("segment", F.lit(0))

    scaled_features = [
        F.zeroifnull(
            ratio(value - scaling[f"{name}_mean"], F.lit(scaling[f"{name}_deviation"]))
        )
        for name, value in log_features.items()
    ]
    features_df = profiles.withColumn(
        "features", array_to_vector(F.array(scaled_features))
    )
    model = KMeans(
        k=segments, predictionCol="segment", maxIter=100, tol=0.01, seed=1
    ).fit(features_df)
    centres = store.spark.tvf.posexplode(
        F.lit([centre.tolist() for centre in model.clusterCenters()])
    )
    centre_exprs = [f"col[{index}] AS {name}" for index, name in enumerate(RFM_COLUMNS)]
    store.save("centres", centres.selectExpr("pos AS segment", *centre_exprs))
    return model.transform(features_df).drop("features")


def customer_segments(
    spark: SparkSession,
    data_dir: str,
    *,
    segments: int = 5,
    today: date = SCORING_DATE,
    out_dir: str | None = None,
) -> DataFrame:
    """Cluster buyers into segments by recency, frequency and spend.

    Returns one row per customer with a delivered order. Segment IDs start at 0 and are not ranked;
    use the cluster centres and scaling parameters saved under ``out_dir`` to interpret them.
    """
    profiles = build_rfm_profiles(SilverViews(spark, data_dir).orders, today)
    return cluster_buyers(
        profiles, segments, ModelStore(spark, "customer_segments", out_dir)
    )
