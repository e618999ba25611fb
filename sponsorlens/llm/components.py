"""In-memory and distributed connected components."""

from contextlib import ExitStack

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, coalesce, count

from sponsorlens.operators.hot_keys import join_key_aggregates
from sponsorlens.sources.scratch import materialized


def label_components(
    node_count: int, left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    """Label each node with the smallest node ID in its connected component."""
    roots = np.arange(node_count)
    while (roots_differ := roots[left] != roots[right]).any():
        endpoint_roots = roots[left[roots_differ]], roots[right[roots_differ]]
        np.minimum.at(roots, np.maximum(*endpoint_roots), np.minimum(*endpoint_roots))
        while (roots != roots[roots]).any():
            roots = roots[roots]
    return roots


def component_roots(edges: DataFrame, scratch: ExitStack) -> DataFrame:
    """Map each `node` to the smallest node in its component, given edges from `node` to a smaller `root`.

    Each iteration of small-star and large-star steps (Kiveris et al., 2014) roughly halves every path
    without adding edges. Iterations are materialized in tables that last until `scratch` is closed.
    """
    while True:
        edges = scratch.enter_context(materialized(edges.distinct()))
        if _is_star_forest(edges):
            return edges
        min_roots = edges.groupBy("node").agg(F.min("root").alias("least"))
        small_star = join_key_aggregates(edges, min_roots, ["node"]).selectExpr(
            "if(root = least, node, root) AS node", "least AS root"
        )
        large_star = join_key_aggregates(
            small_star, min_roots.withColumnRenamed("node", "root"), ["root"], "left"
        )
        edges = large_star.select("node", coalesce("least", "root").alias("root"))


def _is_star_forest(edges: DataFrame) -> bool:
    """Check that every node has exactly one root and no root points to another node."""
    endpoints = edges.selectExpr("stack(2, node, true, root, false) AS (id, is_node)")
    violation_flags = endpoints.groupBy("id").agg(
        (bool_or("is_node") & (count("*") > 1)).alias("is_tangled")
    )
    return violation_flags.filter("is_tangled").count() == 0
