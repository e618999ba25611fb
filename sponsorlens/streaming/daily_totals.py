"""Daily dashboard aggregates, updated incrementally from each batch's changes."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, isnotnull, lit, when

from sponsorlens.functions.arithmetic import decimal_ratio
from sponsorlens.operators.kpi import with_kpis
from sponsorlens.sources.warehouse import Release
from sponsorlens.streaming.feed import increment_counters
from sponsorlens.streaming.first_arrivals import ChangeSet

DAILY_TOTALS_TABLE = "kpi_daily_totals"

_GROUP_KEY = ["metric_date", "platform_name", "campaign_goal"]
_MEASURES = ("impressions", "clicks", "engagement_rate")


def update_daily_totals(
    release: Release, changes: ChangeSet, context: DataFrame
) -> None:
    """Add inserted metrics to the daily totals and subtract removed ones.

    Each sum is stored with its non-null count to distinguish a zero total from a null one.
    """
    sign = col("sign")
    inserted = changes.gained.withColumn("sign", lit(1))
    removed = changes.lost.withColumn("sign", lit(-1))
    deltas = with_kpis(inserted.unionByName(removed), context).select(
        *_GROUP_KEY,
        sign.alias("metric_rows"),
        *[
            (sign * col(name).cast("decimal(18,2)")).alias(f"{name}_sum")
            for name in _MEASURES
        ],
        *[when(isnotnull(name), sign).alias(f"{name}_count") for name in _MEASURES],
    )
    counters = increment_counters(
        release, f"state/{DAILY_TOTALS_TABLE}/counters", deltas, _GROUP_KEY
    )
    totals = counters.filter(col("metric_rows") > 0).select(
        *_GROUP_KEY,
        "metric_rows",
        *[
            when(col(f"{name}_count") > 0, col(f"{name}_sum").cast("bigint")).alias(
                f"total_{name}"
            )
            for name in ("impressions", "clicks")
        ],
        decimal_ratio("engagement_rate_sum", "engagement_rate_count").alias(
            "avg_engagement_rate"
        ),
    )
    release.write(DAILY_TOTALS_TABLE, totals)
