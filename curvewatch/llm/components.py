"""Distributed connected components for graphs whose edges do not fit on one machine."""

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, coalesce, col, count, greatest, least

from curvewatch.llm.lookups import skew_aware_lookup
from curvewatch.sources.workspace import checkpoint, checkpoint_with_metric


def connected_components(edges: DataFrame) -> DataFrame:
    """Map each ``node`` in a two-column edge list to its ``root``, the smallest node in its component.

    Root nodes have no output row. Large-star and small-star steps (Kiveris et al., 2014) alternate until every
    component is a star, which takes few iterations even for a long chain. A node's neighbours are only
    aggregated and joined in chunks, never collected, so there is no limit on node degree.
    """
    node = col("node")
    root = col("root")
    min_root = col("least")
    directed_edges = edges.select(
        greatest(*edges.columns).alias("node"), least(*edges.columns).alias("root")
    )
    edges, n_edges = checkpoint_with_metric(
        directed_edges.filter(node != root).distinct(), count("*")
    )
    while True:
        min_roots = edges.groupBy("node").agg(F.min(root)).toDF("root", "least")
        large_star = skew_aware_lookup(edges, min_roots, "root", n_edges).select(
            node,
            coalesce(min_root, root).alias("root"),
            min_root.isNotNull().alias("moved"),
        )
        large_star = checkpoint(large_star)
        not_converged = bool_or("moved") | (count("*") > 1)
        min_roots = large_star.groupBy("node").agg(
            F.min(root).alias("least"), not_converged.alias("unsettled")
        )
        min_roots, should_continue = checkpoint_with_metric(
            min_roots, bool_or("unsettled")
        )
        if not should_continue:
            return edges
        relinked = (
            skew_aware_lookup(large_star, min_roots, "node", n_edges)
            .filter(root != min_root)
            .select(root, min_root)
        )
        small_star = (
            min_roots.select(node, min_root.alias("root")).union(relinked).distinct()
        )
        edges, n_edges = checkpoint_with_metric(small_star, count("*"))


def reduce_to_star_edges(edges: np.ndarray) -> np.ndarray:
    """Reduce a two-row edge array to one edge from each non-root node to its root, preserving connectivity."""
    nodes, endpoints = np.unique(edges, return_inverse=True)
    endpoints = endpoints.reshape(edges.shape)
    roots = np.arange(len(nodes))
    while (roots[endpoints[0]] != roots[endpoints[1]]).any():
        np.minimum.at(roots, roots[endpoints].max(axis=0), roots[endpoints].min(axis=0))
        while (roots[roots] != roots).any():
            roots = roots[roots]
    star_edges = np.stack([nodes, nodes[roots]])
    return star_edges[:, star_edges[0] != star_edges[1]]
