"""Mergeable partial aggregates of KPI rows, so that multiple reports can share one rollup.

Each totals row covers one or more days. Additive measures such as impressions store their sum,
averaged measures store a `_sum` and a `_count`, and the two rates also store a `_min` and a `_max`.
Reports that don't need daily granularity are written against this schema, and return the same
result on daily rows as on any rollup that has the required columns.
"""

from collections.abc import Callable, Sequence
from functools import wraps

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    col,
    count,
    datediff,
    dayofweek,
    expr,
    isnotnull,
    lit,
    year,
)

from sponsorlens.functions.tiers import campaign_phase, is_high_risk
from sponsorlens.operators.kpi import CONTEXT_COLUMNS
from sponsorlens.reports.measures import merged_average, total

_RATE_COLUMNS = ("engagement_rate", "ctr")
_DAILY_COLUMNS = (*_RATE_COLUMNS, "impressions_per_day")
_STATIC_COLUMNS = ("budget", "budget_utilisation_pct")
_AVG_COLUMNS = (*_DAILY_COLUMNS, *_STATIC_COLUMNS, "impressions")
_SUM_COLUMNS = ("impressions", "unique_reach", "clicks")
_EXCLUDED_COLUMNS = ("company_id", "start_date", "end_date", "content_type")
_GRAIN = [
    *[name for name in CONTEXT_COLUMNS if name not in _EXCLUDED_COLUMNS],
    "budget_utilisation_pct",
    "year",
]
_CAMPAIGN_GRAIN = [
    "campaign_id",
    "campaign_name",
    "campaign_type",
    "campaign_goal",
    "campaign_duration_days",
    "budget",
    "brand_id",
    "brand_name",
    "industry",
    "company_name",
]
_CALENDAR_GRAIN = ["campaign_goal", "campaign_phase", "day_number"]


def to_daily_totals(kpi_df: DataFrame) -> DataFrame:
    """Convert each KPI row to a single-day totals row. Spark prunes the columns that a report doesn't read."""
    phase = campaign_phase(
        datediff("metric_date", "start_date"), col("campaign_duration_days")
    )
    return kpi_df.withColumns(
        {
            "year": year("metric_date"),
            "day_number": dayofweek("metric_date") - 1,
            "campaign_phase": phase,
        }
        | {"metric_rows": lit(1), "is_high_risk": is_high_risk()}
        | {f"{name}_sum": col(name) for name in _AVG_COLUMNS}
        | {f"{name}_count": isnotnull(name).cast("bigint") for name in _AVG_COLUMNS}
        | {
            f"{name}_{stat}": col(name)
            for name in _RATE_COLUMNS
            for stat in ("min", "max")
        }
    )


def rollup(kpi_df: DataFrame) -> DataFrame:
    """Aggregate KPI rows by collaboration, platform, year and high-risk flag.

    Sums of columns that are constant within a group are computed afterwards as value * days to reduce shuffle size.
    """
    min_max_aggs = [
        expr(f"{stat}({name}_{stat}) AS {name}_{stat}")
        for name in _RATE_COLUMNS
        for stat in ("min", "max")
    ]
    day_count = count("*").alias("days")
    grouped = (
        to_daily_totals(kpi_df)
        .fillna(False, "is_high_risk")
        .groupBy(*_GRAIN, "is_high_risk")
    )
    totals = grouped.agg(
        day_count, *_build_sum_aggregates(_SUM_COLUMNS, _DAILY_COLUMNS), *min_max_aggs
    )
    sum_types = kpi_df.select(*[total(name, name) for name in _STATIC_COLUMNS]).dtypes
    return totals.withColumns(
        {
            f"{name}_sum": expr(f"({name} * days::decimal(10,0))::{sum_type}")
            for name, sum_type in sum_types
        }
        | {
            f"{name}_count": expr(f"if({name} IS NULL, 0, days)")
            for name in _STATIC_COLUMNS
        }
    ).drop("days")


def build_campaign_rollup(totals: DataFrame) -> DataFrame:
    """Re-aggregate totals by campaign, for reports that don't group by creator, platform or year."""
    return totals.groupBy(_CAMPAIGN_GRAIN).agg(
        *_build_sum_aggregates(["impressions"], [*_DAILY_COLUMNS, *_STATIC_COLUMNS])
    )


def build_calendar_rollup(kpi_df: DataFrame) -> DataFrame:
    """Aggregate KPI rows by goal, campaign phase and day of the week, for the daily average reports."""
    return (
        to_daily_totals(kpi_df)
        .groupBy(_CALENDAR_GRAIN)
        .agg(*_build_sum_aggregates(["metric_rows"], [*_RATE_COLUMNS, "impressions"]))
    )


def _build_sum_aggregates(
    sum_columns: Sequence[str], avg_columns: Sequence[str]
) -> list[Column]:
    names = [
        *sum_columns,
        *[f"{name}_{stat}" for name in avg_columns for stat in ("sum", "count")],
    ]
    return [total(name, name) for name in names]


def from_totals(report: Callable[..., DataFrame]) -> Callable[..., DataFrame]:
    """Wrap a totals-based report to accept KPI rows. The original function is exposed as `of_totals`."""

    @wraps(report)
    def wrapper(kpi_df: DataFrame, *args, **kwargs) -> DataFrame:
        return report(to_daily_totals(kpi_df), *args, **kwargs)

    wrapper.of_totals = report
    return wrapper


def build_rate_aggregates() -> list[Column]:
    """Return aggregate expressions for the average engagement and click-through rates."""
    return [merged_average(name) for name in _RATE_COLUMNS]


def build_performance_aggregates() -> list[Column]:
    """Return the aggregate expressions most reports use: both average rates and total impressions."""
    return [*build_rate_aggregates(), total("impressions")]
