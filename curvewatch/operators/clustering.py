"""K-means with deterministic initialisation.

MLlib's ``KMeans`` initialises randomly, so its clusters depend on the partitioning, and it fails when
outliers or duplicates leave fewer initial centroids than clusters. Each iteration of Lloyd's algorithm
is one small aggregation, so it is implemented directly here.
"""

import itertools
import json
import logging
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_min,
    avg,
    col,
    count_if,
    floor,
    from_json,
    lit,
    struct,
    transform,
)

from curvewatch.operators.ordering import add_global_row_number
from curvewatch.sources.workspace import checkpoint

_LOG = logging.getLogger(__name__)


def nearest_centre(
    columns: Sequence[str], centroids: Mapping[int, Sequence[float]]
) -> Column:
    """Return the ID of the nearest centroid by Euclidean distance, breaking ties by the lowest ID."""

    def distance_with_id(centroid: Column) -> Column:
        squared_distance = sum(
            F.pow(col(name) - centroid["position"][axis], 2)
            for axis, name in enumerate(columns)
        )
        return struct(
            squared_distance.alias("distance"), centroid["number"].alias("number")
        )

    # Pass the centroids as one array value. Scalar literals would be inlined by codegen and recompiled every iteration.
    centroids_json = json.dumps(
        [
            {"number": cluster_id, "position": position}
            for cluster_id, position in centroids.items()
        ]
    )
    centroid_array = from_json(
        lit(centroids_json), "array<struct<number: int, position: array<double>>>"
    )
    return array_min(transform(centroid_array, distance_with_id))["number"]


def k_means(
    points: DataFrame, columns: Sequence[str], k: int, tolerance: float = 0.01
) -> DataFrame:
    """Assign each row a ``cluster`` from 0 to ``k - 1``. The feature ``columns`` must not contain nulls.

    Clusters are initialised as ``k`` equal-sized buckets ordered by the first column, and the squared error
    never increases between iterations. In the result, the fraction of rows closer to another cluster's
    centroid than to their own is at most ``tolerance``.
    """
    points = checkpoint(points)
    n_points = points.count()
    sort_columns = [*columns, *(name for name in points.columns if name not in columns)]
    numbered = add_global_row_number(points, sort_columns, "_number", n_points)
    cluster = floor((col("_number") - 1) * k / max(n_points, 1)).cast("int")
    prev_cluster = lit(-1)
    for iteration in itertools.count():
        summaries = (
            numbered.groupBy(cluster)
            .agg(count_if(cluster != prev_cluster), *map(avg, columns))
            .collect()
        )
        n_reassigned = sum(count for _, count, *_ in summaries)
        _LOG.info(
            "K-means, iteration %d: %d of %d points moved",
            iteration,
            n_reassigned,
            n_points,
        )
        if n_reassigned <= tolerance * n_points and (
            iteration > 1 or n_reassigned == 0
        ):
            return numbered.select(*points.columns, prev_cluster.alias("cluster"))
        prev_cluster = cluster
        cluster = nearest_centre(
            columns, {cluster_id: centroid for cluster_id, _, *centroid in summaries}
        )
