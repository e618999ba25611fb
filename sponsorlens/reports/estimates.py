"""Approximate reports using mergeable sketches, which shuffle a few kilobytes per group instead of raw rows."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    count,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    isnotnull,
    month,
    percentile_approx,
    year,
)

# The relative rank error of percentile_approx is at most 1 / accuracy.
PERCENTILE_ACCURACY = 1000

# HyperLogLog distinct counts use 2^14 registers, for a standard error below 1%.
LOG2_REGISTERS = 14


def industry_thresholds(
    kpi: DataFrame, accuracy: int = PERCENTILE_ACCURACY
) -> DataFrame:
    """Estimate the three percentile-based red-flag thresholds for each industry."""
    utilisation_percentiles = percentile_approx(
        "budget_utilisation_pct", [0.90, 0.75], accuracy
    )
    return kpi.groupBy("industry").agg(
        count("*").alias("metric_rows"),
        utilisation_percentiles[0].alias("utilisation_p90"),
        utilisation_percentiles[1].alias("utilisation_p75"),
        percentile_approx("engagement_rate", 0.25, accuracy).alias("engagement_p25"),
    )


def cost_quartiles(kpi: DataFrame, accuracy: int = PERCENTILE_ACCURACY) -> DataFrame:
    """Estimate the quartiles of each cost KPI per platform and niche, omitting groups with only nulls."""
    quartiles = percentile_approx("cost", [0.25, 0.50, 0.75], accuracy)
    return (
        kpi.unpivot(["platform_name", "niche"], ["cpm", "cpl", "cpa"], "kpi", "cost")
        .filter(isnotnull("cost"))
        .groupBy("platform_name", "niche", "kpi")
        .agg(
            count("*").alias("value_count"),
            *[
                quartiles[index].alias(name)
                for index, name in enumerate(("p25", "p50", "p75"))
            ],
        )
    )


def active_creators(kpi: DataFrame, log2_registers: int = LOG2_REGISTERS) -> DataFrame:
    """Estimate active creator and campaign counts per platform and month. A null month marks a yearly total."""
    id_columns = {"creators_active": "creator_id", "campaigns_active": "campaign_id"}
    group_keys = ["platform_name", "year", "month"]
    monthly_sketches_df = kpi.groupBy(
        "platform_name",
        year("metric_date").alias("year"),
        month("metric_date").alias("month"),
    ).agg(
        count("*").alias("metric_rows"),
        *[
            hll_sketch_agg(id_column, log2_registers).alias(name)
            for name, id_column in id_columns.items()
        ],
    )
    return monthly_sketches_df.groupingSets(
        [group_keys, group_keys[:2]], *group_keys
    ).agg(
        F.sum("metric_rows").alias("metric_rows"),
        *[hll_sketch_estimate(hll_union_agg(name)).alias(name) for name in id_columns],
    )
