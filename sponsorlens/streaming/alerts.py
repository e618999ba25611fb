"""Maintain one current alert per collaboration with high-risk days."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, lit

from sponsorlens.functions.tiers import is_high_risk
from sponsorlens.operators.frames import union_all
from sponsorlens.operators.kpi import with_kpis
from sponsorlens.sources.warehouse import Release
from sponsorlens.streaming.first_arrivals import ChangeSet

ALERTS_TABLE = "red_flag_alerts"

_FLAGGED_DAYS_TABLE = f"state/{ALERTS_TABLE}/flagged_days"
_COLLABORATION_COLUMNS = [
    "collaboration_id",
    "creator_id",
    "campaign_id",
    "budget_utilisation_pct",
]


def update_alerts(release: Release, changes: ChangeSet, context: DataFrame) -> None:
    """Insert, update or delete alerts for the collaborations affected by a batch.

    A minimum can't be updated incrementally when rows are removed, so flagged days are stored
    and the affected alerts are recomputed. `revision` is the number of the release that last
    recomputed the alert.
    """
    warehouse = release.warehouse
    new_high_risk = with_kpis(changes.gained, context).filter(is_high_risk())
    flagged_days = release.write(
        _FLAGGED_DAYS_TABLE,
        new_high_risk.select(
            *_COLLABORATION_COLUMNS, "arrival_id", "metric_date", "engagement_rate"
        ),
        append=True,
    )
    if ALERTS_TABLE in warehouse:
        affected_ids = union_all(
            df.select("collaboration_id") for df in (flagged_days, changes.lost)
        ).distinct()
        stale_alerts = warehouse[ALERTS_TABLE].join(
            affected_ids, "collaboration_id", "left_semi"
        )
        release.withdraw(
            ALERTS_TABLE, stale_alerts.select("collaboration_id", "revision")
        )
        release.withdraw(_FLAGGED_DAYS_TABLE, changes.lost.select("arrival_id"))
        existing_days = warehouse[_FLAGGED_DAYS_TABLE].join(
            affected_ids, "collaboration_id", "left_semi"
        )
        flagged_days = flagged_days.unionByName(
            existing_days.join(changes.lost, "arrival_id", "left_anti")
        )
    alerts = flagged_days.groupBy(*_COLLABORATION_COLUMNS).agg(
        count("*").alias("flagged_rows"),
        F.min("metric_date").alias("first_flag_date"),
        F.max("metric_date").alias("last_flag_date"),
        F.min("engagement_rate").alias("min_engagement_rate"),
        lit(release.number).alias("revision"),
    )
    release.write(ALERTS_TABLE, alerts, append=True)
