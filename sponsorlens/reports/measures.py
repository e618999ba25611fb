"""Aggregate and sort expressions shared across reports."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    count,
    count_distinct,
    desc_nulls_first,
    grouping,
)

from sponsorlens.functions.arithmetic import decimal_ratio, exact_mean
from sponsorlens.operators.frames import create_literal_df, add_missing_keys


def average(column: str, alias: str | None = None) -> Column:
    """Return the exact mean rounded to two decimal places, aliased as `avg_<column>` by default."""
    return exact_mean(column).alias(alias or f"avg_{column}")


def total(column: str, alias: str | None = None) -> Column:
    """Return the sum, aliased as `total_<column>` by default."""
    return F.sum(column).alias(alias or f"total_{column}")


def distinct(column: str, alias: str) -> Column:
    """Return the exact distinct count."""
    return count_distinct(column).alias(alias)


def mean_min_max(column: str) -> list[Column]:
    """Return the mean, minimum and maximum aggregates."""
    return [
        average(column),
        F.min(column).alias(f"min_{column}"),
        F.max(column).alias(f"max_{column}"),
    ]


def partial_average(column: str) -> list[Column]:
    """Return the partial sum and count that `merged_average` combines at a coarser grain."""
    return [
        F.sum(column).alias(f"{column}_sum"),
        count(column).alias(f"{column}_count"),
    ]


def merged_average(column: str, alias: str | None = None) -> Column:
    """Compute `average` from the sums and counts produced by `partial_average`."""
    return decimal_ratio(f"sum({column}_sum)", f"sum({column}_count)").alias(
        alias or f"avg_{column}"
    )


def ascending(*columns: str) -> list[Column]:
    """Return ascending sort expressions with nulls last."""
    return [asc_nulls_last(column) for column in columns]


def descending(column: str) -> Column:
    """Return a descending sort expression with nulls first."""
    return desc_nulls_first(column)


def aggregate_by_goal_with_total(df: DataFrame, *aggregates: Column) -> DataFrame:
    """Aggregate by goal and include a grand total row flagged by `is_total`, even for empty input."""
    is_total = (grouping("campaign_goal") == 1).alias("is_total")
    summary_df = df.rollup("campaign_goal").agg(is_total, *aggregates)
    total_key_df = create_literal_df(
        df.sparkSession, [{"is_total": True}], "is_total boolean, campaign_goal string"
    )
    return add_missing_keys(summary_df, total_key_df)
