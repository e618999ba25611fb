"""Data quality counts for the metric feed by received date and platform."""

from functools import reduce
from operator import or_

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, count_if, datediff, isnull, when

from sponsorlens.operators.audits import FILLED_COLUMNS
from sponsorlens.operators.constraints import satisfies_row_constraints
from sponsorlens.operators.frames import Tables, flag_matches
from sponsorlens.schema import METRICS
from sponsorlens.sources.scratch import materialized
from sponsorlens.sources.warehouse import Release
from sponsorlens.streaming.feed import increment_counters

FEED_QUALITY_TABLE = "feed_quality"

# A report is late when it is received more than this many days after its metric date.
LATE_AFTER_DAYS = 7

_SEEN_REPORTS_TABLE = f"state/{FEED_QUALITY_TABLE}/seen_reports"
_GROUP_KEY = ["received_date", "platform_id"]
_QUALITY_FLAGS = ("unverified", "incomplete", "late")


def update_feed_quality(release: Release, batch: DataFrame, parents: Tables) -> None:
    """Add the batch's reports to the quality counts, deduplicating within and across batches."""
    reports = _flag_quality_issues(batch).distinct()
    if _SEEN_REPORTS_TABLE in release.warehouse:
        with materialized(reports) as incoming:
            # Finding the duplicates first lets Spark broadcast a small batch instead of shuffling history.
            seen = release.warehouse.in_months_of(_SEEN_REPORTS_TABLE, incoming)
            duplicates = seen.join(incoming, "arrival_id", "left_semi")
            new_reports = release.write(
                _SEEN_REPORTS_TABLE,
                incoming.join(duplicates, "arrival_id", "left_anti"),
                append=True,
            )
    else:
        new_reports = release.write(_SEEN_REPORTS_TABLE, reports)
    increment_counters(
        release,
        FEED_QUALITY_TABLE,
        _count_quality_issues(new_reports, parents),
        _GROUP_KEY,
    )


def _flag_quality_issues(arrivals: DataFrame) -> DataFrame:
    received_date = col("received_at").cast("date")
    return arrivals.select(
        "arrival_id",
        received_date.alias("received_date"),
        "platform_id",
        "collaboration_id",
        (~satisfies_row_constraints(METRICS)).alias("impossible"),
        (~col("is_verified")).alias("unverified"),
        reduce(or_, map(isnull, FILLED_COLUMNS[METRICS.name])).alias("incomplete"),
        (datediff(received_date, "metric_date") > LATE_AFTER_DAYS).alias("late"),
    )


def _count_quality_issues(reports: DataFrame, parents: Tables) -> DataFrame:
    """Count quality issues per day, platform and collaboration, checking foreign keys once per group."""
    counts = reports.groupBy(*_GROUP_KEY, "collaboration_id").agg(
        count("*").alias("arrivals"),
        *[count_if(name).alias(name) for name in ("impossible", *_QUALITY_FLAGS)],
    )
    counts = flag_matches(
        counts, parents["platforms"].select("platform_id"), "has_platform"
    )
    counts = flag_matches(
        counts,
        parents["collaborations"].select("collaboration_id"),
        "has_collaboration",
    )
    has_parents = col("has_platform") & col("has_collaboration")
    rejected = when(has_parents, col("impossible")).otherwise(col("arrivals"))
    return counts.select(
        *_GROUP_KEY, "arrivals", rejected.alias("rejected"), *_QUALITY_FLAGS
    )
