"""PageRank on the bipartite graph of brands and the creators they hire."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit

from sponsorlens.models.solver import (
    CREATOR,
    explode_node_pairs,
    build_node_name,
    split_node_name,
    solve_linear_system,
)
from sponsorlens.operators.frames import Tables, count_rows_per_key
from sponsorlens.sources.scratch import materialize


def hires(tables: Tables) -> DataFrame:
    """Inner join collaborations to their creators, campaigns and brands."""
    campaigns = tables["campaigns"].join(tables["brands"], "brand_id")
    # Join creators first to avoid skew: if joined last, grouping by creator would keep a hot key in one task.
    return (
        tables["collaborations"]
        .join(tables["creators"], "creator_id")
        .join(campaigns, "campaign_id")
    )


def creator_ranks(
    tables: Tables, damping: float = 0.85, relative_error: float = 0.009
) -> DataFrame:
    """Compute each hired creator's PageRank, with edges weighted by collaboration count.

    On an undirected graph, score divided by weighted degree satisfies a symmetric linear system, which
    takes about half as many passes to solve as power iteration. The inverse matrix is non-negative, so
    if every residual is within `relative_error` of its constant term, every score has the same error bound.
    """
    pair_counts = materialize(
        count_rows_per_key(hires(tables), ["creator_id", "brand_id"])
    )
    endpoints = explode_node_pairs(
        build_node_name(CREATOR, "creator_id"), build_node_name("brand", "brand_id")
    )
    edges = pair_counts.select(
        endpoints, "row_count", (-damping * col("row_count")).alias("coupling")
    )
    nodes = edges.groupBy(col("source").alias("node")).agg(
        count("*").alias("links"),
        F.sum("row_count").alias("diagonal"),
        lit(1 - damping).alias("constant"),
        lit((1 - damping) * relative_error).alias("tolerance"),
    )
    solution = solve_linear_system(nodes, edges)
    node_type, entity_id = split_node_name()
    return solution.filter(node_type == CREATOR).select(
        entity_id.cast("bigint").alias("creator_id"),
        col("links").alias("brand_count"),
        col("diagonal").alias("collab_count"),
        (col("diagonal") * col("solution") / solution.count()).alias("score"),
    )
