"""Performance trends by campaign phase, day of the week and year."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, get, lit, rpad, year

from sponsorlens.functions.arithmetic import decimal_ratio, positive_or_null
from sponsorlens.reports.measures import (
    ascending,
    average,
    distinct,
    merged_average,
    total,
)
from sponsorlens.reports.totals import (
    from_totals,
    build_performance_aggregates,
    build_rate_aggregates,
)

# English day names, indexed from Sunday = 0. The report right-pads them to the longest name.
DAY_NAMES = (
    "Sunday",
    "Monday",
    "Tuesday",
    "Wednesday",
    "Thursday",
    "Friday",
    "Saturday",
)


def _build_daily_aggregates() -> list[Column]:
    return [
        total("metric_rows", "metric_rows"),
        *build_rate_aggregates(),
        merged_average("impressions"),
    ]


@from_totals
def campaign_phase_trend(totals: DataFrame) -> DataFrame:
    """Return daily averages by goal and campaign phase (early, mid, late). A zero-day campaign counts as late."""
    return (
        totals.groupBy("campaign_goal", "campaign_phase")
        .agg(*_build_daily_aggregates())
        .orderBy(*ascending("campaign_goal", "campaign_phase"))
    )


@from_totals
def weekday_performance(totals: DataFrame) -> DataFrame:
    """Return daily averages by day of the week."""
    day_name = rpad(
        get(lit(list(DAY_NAMES)), "day_number"), max(map(len, DAY_NAMES)), " "
    )
    return (
        totals.groupBy("day_number")
        .agg(*_build_daily_aggregates())
        .select(day_name.alias("day_of_week"), "*")
        .orderBy("day_number")
    )


@from_totals
def yearly_performance(totals: DataFrame) -> DataFrame:
    """Aggregate activity and performance by calendar year."""
    return (
        totals.groupBy("year")
        .agg(
            distinct("campaign_id", "campaigns_active"),
            distinct("creator_id", "creators_active"),
            *build_performance_aggregates(),
            merged_average("budget", "avg_campaign_budget"),
        )
        .orderBy("year")
    )


def year_over_year_change(kpi_df: DataFrame) -> DataFrame:
    """Compute year-over-year changes per platform. Changes are null if the previous calendar year is missing."""
    prev_year_window = (
        Window.partitionBy("platform_name").orderBy("year").rangeBetween(-1, -1)
    )
    impressions = col("total_impressions")
    engagement = col("avg_engagement_rate")
    impressions_growth = decimal_ratio(
        "total_impressions - earlier",
        positive_or_null("earlier"),
        times=100,
        precision=22,
    )
    engagement_change = (engagement - F.max(engagement).over(prev_year_window)).cast(
        "decimal(18,2)"
    )
    return (
        kpi_df.groupBy("platform_name", year("metric_date").alias("year"))
        .agg(total("impressions"), average("engagement_rate"))
        .withColumn("earlier", F.max(impressions).over(prev_year_window))
        .withColumns(
            {
                "impressions_growth_pct": impressions_growth,
                "engagement_change": engagement_change,
            }
        )
        .drop("earlier")
    )
