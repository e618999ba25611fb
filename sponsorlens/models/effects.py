"""Decomposition of engagement into creator, brand and platform effects."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, count, explode, isnotnull

from sponsorlens.models.solver import (
    CREATOR,
    explode_node_pairs,
    build_node_name,
    split_node_name,
    solve_linear_system,
)
from sponsorlens.sources.scratch import materialize

# Maps each factor to the KPI column that identifies its levels.
FACTORS = {CREATOR: "creator_id", "brand": "brand_id", "platform": "platform_name"}


def engagement_effects(
    kpi: DataFrame, penalty: float = 10.0, tolerance: float = 0.008
) -> DataFrame:
    """Model each engagement rate as the overall mean plus one effect per factor.

    Ridge regression minimises the squared errors plus `penalty` times the squared effects, which
    shrinks factor levels with few rows toward zero. In the normal equations, the coefficient
    linking two levels is the number of rows they share. At convergence, refitting any one effect
    with the others held fixed would change it by at most `tolerance`.
    """
    group_totals = materialize(
        kpi.filter(isnotnull("engagement_rate"))
        .groupBy(*FACTORS.values())
        .agg(
            count("*").alias("days"),
            F.sum("engagement_rate").cast("double").alias("rate_sum"),
        )
    )
    row_count = F.sum("days")
    mean = F.sum("rate_sum") / F.sum("days")
    overall_mean = group_totals.agg(mean).first()[0]
    node_names = [build_node_name(factor, column) for factor, column in FACTORS.items()]
    nodes = (
        group_totals.withColumn("node", explode(array(*node_names)))
        .groupBy("node")
        .agg(
            row_count.alias("metric_rows"),
            mean.alias("mean_engagement"),
            count("*").alias("links"),
            (row_count + penalty).alias("diagonal"),
            (row_count * (mean - overall_mean)).alias("constant"),
            ((row_count + penalty) * tolerance).alias("tolerance"),
        )
    )
    edges = group_totals.select(explode_node_pairs(*node_names), "days")
    edges = edges.groupBy("source", "target").agg(row_count.alias("coupling"))
    factor, level = split_node_name()
    return solve_linear_system(nodes, edges).select(
        factor.alias("factor"),
        level.alias("member"),
        "metric_rows",
        "mean_engagement",
        col("solution").alias("effect"),
    )
