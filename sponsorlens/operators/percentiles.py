"""Exact distributed percentiles. Unlike Spark's `percentile`, these never collect a column in a single task."""

from collections.abc import Sequence
from decimal import Decimal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, floor, isnotnull, when

from sponsorlens.operators.frames import count_rows_per_key
from sponsorlens.operators.ranking import with_running_total


def compute_distributions(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return each column's distinct non-null values with their counts and cumulative counts in value order."""
    values = df.unpivot([], list(columns), "measure", "value").filter(
        isnotnull("value")
    )
    value_counts = count_rows_per_key(values, ["measure", "value"])
    return with_running_total(value_counts, ["measure"], ["value"], col("row_count"))


def percentile(column: str, fraction: Decimal) -> Column:
    """Aggregate `compute_distributions` output to the linearly interpolated value at position `fraction * (n - 1)`."""
    position = (col("group_weight") - 1) * fraction
    lower = floor(position)
    upper_weight = (position - lower).cast("decimal(5,4)")
    weight = _weight_at_position(lower, 1 - upper_weight) + _weight_at_position(
        lower + 1, upper_weight
    )
    return F.sum(when(col("measure") == column, col("value") * weight))


def _weight_at_position(position: Column, weight: Column) -> Column:
    """Return `weight` if this row's value occupies `position` in sorted order, otherwise zero."""
    contains_position = (position - col("weight_before")).between(
        0, col("row_count") - 1
    )
    return when(contains_position, weight).otherwise(0)
