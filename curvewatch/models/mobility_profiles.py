"""Cluster areas by their changes in mobility."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import avg, count

from curvewatch.operators.clustering import k_means
from curvewatch.sources.mobility import AREA_KEY, mobility_rows, read_mobility
from curvewatch.sources.schemas import CATEGORIES
from curvewatch.sources.stored import store


def mobility_profile_clusters(
    spark: SparkSession, data_dir: str, output_dir: str | None = None, k: int = 5
) -> DataFrame:
    """Run k-means on the mean change per category, for the areas that report all six categories.

    The features share the same unit, so they are not scaled. Each cluster's size and centroid are stored in
    ``mobility_cluster_centres``.
    """
    means = [avg(category).alias(category) for category in CATEGORIES]
    profiles = (
        mobility_rows(read_mobility(spark, data_dir)).groupBy(*AREA_KEY).agg(*means)
    )
    clustered = k_means(profiles.dropna(subset=CATEGORIES), CATEGORIES, k)
    centroids = clustered.groupBy("cluster").agg(count("*").alias("n_areas"), *means)
    store(centroids, output_dir, "mobility_cluster_centres")
    return clustered
