"""K-means clustering of series by their monthly seasonal profile."""

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfcast.functions import sequences
from shelfcast.functions.money import total
from shelfcast.operators.filters import filter_not_null
from shelfcast.series import SERIES_KEYS
from shelfcast.sources.folders import materialized

MONTHS = 12

# Maximum number of k-means runs. A run that leaves a cluster empty is retried with a new seed.
MAX_ATTEMPTS = 5


def seasonal_profiles(sales: DataFrame) -> DataFrame:
    """Return ``peak_month`` and monthly shares (``profile``) for series that sell every month."""
    monthly_sales = (
        filter_not_null(sales, "date", *SERIES_KEYS)
        .groupBy(*SERIES_KEYS, F.month("date").alias("month"))
        .agg(total("sale_dollars").alias("sales"))
        .filter("sales > 0")
    )
    sales_by_month = F.sort_array(F.collect_list(F.struct("month", "sales")))["sales"]
    series = monthly_sales.groupBy(*SERIES_KEYS).agg(
        sales_by_month.alias("sums"), F.sum("sales").cast("double").alias("all")
    )
    return series.filter(F.size("sums") == MONTHS).select(
        *SERIES_KEYS,
        F.array_position("sums", F.array_max("sums")).cast("int").alias("peak_month"),
        F.transform("sums", lambda month_total: month_total / F.col("all")).alias(
            "profile"
        ),
    )


def cluster_profiles(profiles: DataFrame, k: int = 4) -> DataFrame:
    """Replace ``profile`` with a ``cluster_id`` and the Euclidean ``distance`` to its centroid."""
    features_df = materialized(profiles).withColumn(
        "features", array_to_vector(F.col("profile"))
    )
    clustered_df = _assign_clusters(features_df, k)
    centroid = F.array(*(F.avg(F.col("profile")[month]) for month in range(MONTHS)))
    centroids = clustered_df.groupBy("cluster_id").agg(centroid.alias("centre"))
    squared_diffs = F.zip_with(
        "profile", "centre", lambda share, mean: (share - mean) ** 2
    )
    joined_df = clustered_df.join(F.broadcast(centroids), "cluster_id")
    distance = F.sqrt(sequences.array_sum(squared_diffs)).alias("distance")
    return joined_df.select(*profiles.columns, "cluster_id", distance).drop("profile")


def _assign_clusters(features_df: DataFrame, k: int) -> DataFrame:
    num_clusters = features_df.select("profile").distinct().limit(k).count()
    if num_clusters < 2:
        return features_df.withColumn("cluster_id", F.lit(0))
    kmeans = KMeans(k=num_clusters, maxIter=200, tol=1e-5, predictionCol="cluster_id")
    for seed in range(MAX_ATTEMPTS):
        model = kmeans.setSeed(seed).fit(features_df)
        if all(model.summary.clusterSizes):
            return model.transform(features_df)
    raise RuntimeError(
        f"k-means left one of {num_clusters} groups empty in all {MAX_ATTEMPTS} attempts"
    )
