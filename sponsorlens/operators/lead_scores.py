"""Rule-based scoring of daily leads from the creator's niche-industry match and daily engagement."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, expr, least, lit, when, zeroifnull

from sponsorlens.functions.arithmetic import positive_or_null
from sponsorlens.functions.text import is_allowed_for_key
from sponsorlens.operators.frames import Tables
from sponsorlens.operators.kpi import INTERACTIONS
from sponsorlens.operators.metrics import get_deduplicated_metrics
from sponsorlens.operators.repairs import title_case_table
from sponsorlens.schema import METRIC_KEY
from sponsorlens.vocabulary import INDUSTRIES_BY_NICHE, LEAD_GENERATION

MATCH_POINTS = 30
POINTS_PER_ENGAGEMENT_PCT = 2
MAX_ENGAGEMENT_POINTS = 50
MAX_SCORE = 100


def compute_lead_scores(tables: Tables, adjustment: Column | int = 0) -> DataFrame:
    """Score each stored Lead Generation metric, verified or not; `adjustment` is added to all."""
    is_industry_match = is_allowed_for_key(
        col("niche"), col("industry"), INDUSTRIES_BY_NICHE
    )
    match_scores = (
        title_case_table(tables, "campaigns")
        .filter(col("campaign_goal") == LEAD_GENERATION)
        .join(title_case_table(tables, "brands"), "brand_id", "left")
        .join(tables["collaborations"], "campaign_id")
        .join(title_case_table(tables, "creators"), "creator_id", "left")
        .select(
            "collaboration_id",
            when(is_industry_match, MATCH_POINTS).otherwise(0).alias("match_points"),
        )
    )
    uncapped_points = expr(
        f"{POINTS_PER_ENGAGEMENT_PCT} * 100 * {INTERACTIONS} div {positive_or_null('impressions')}"
    )
    engagement_points = least(zeroifnull(uncapped_points), lit(MAX_ENGAGEMENT_POINTS))
    score = least(col("match_points") + engagement_points + adjustment, lit(MAX_SCORE))
    return (
        get_deduplicated_metrics(tables)
        .join(match_scores, "collaboration_id")
        .join(tables["platforms"], "platform_id")
        .select(
            *METRIC_KEY,
            "match_points",
            engagement_points.alias("engagement_points"),
            score.alias("score"),
        )
    )
