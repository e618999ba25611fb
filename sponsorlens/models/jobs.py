"""Job entry points for the models. Prediction jobs publish a quality report alongside their results."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from sponsorlens.functions.tiers import FIXED_THRESHOLDS, RiskLimits
from sponsorlens.models import (
    backtests,
    effects,
    network,
    niches,
    payments,
    recommendations,
    segments,
)
from sponsorlens.models.outcomes import ENGAGEMENT, LEAD_QUALITY, Outcome
from sponsorlens.operators.frames import Tables
from sponsorlens.operators.repairs import fill_nulls, compute_tier_mean_payments
from sponsorlens.sources.insertions import open_with_output
from sponsorlens.sources.kpi_store import read_kpi
from sponsorlens.sources.scratch import materialize
from sponsorlens.sources.tables import Source, open_tables
from sponsorlens.sources.warehouse import Warehouse

# Default train/test split: models train on data before this date and are evaluated on the rest.
CUTOFF = date(2025, 1, 1)


def creator_adjusted_engagement(
    spark: SparkSession, source: Source, **options
) -> DataFrame:
    """Separate each creator's effect on engagement from the effects of brands and platforms."""
    return effects.engagement_effects(read_kpi(spark, source), **options)


def creator_network_rank(spark: SparkSession, source: Source, **options) -> DataFrame:
    """Score creators by PageRank in the brand-creator graph."""
    return network.creator_ranks(open_tables(spark, source), **options)


def predict_engagement(
    spark: SparkSession,
    source: Source,
    output: str | None = None,
    cutoff: date | str = CUTOFF,
) -> DataFrame:
    """Predict engagement for collaborations starting on or after the cutoff, and save the model."""
    predictions = _predict(
        open_tables(spark, source), Warehouse(spark, output), ENGAGEMENT, cutoff
    )
    return predictions.toDF(
        "collaboration_id", "actual_engagement", "predicted_engagement"
    )


def predict_lead_quality(
    spark: SparkSession,
    source: Source,
    output: str | None = None,
    cutoff: date | str = CUTOFF,
) -> DataFrame:
    """Predict lead quality for collaborations starting on or after the cutoff, and save the model."""
    predictions = _predict(
        open_tables(spark, source), Warehouse(spark, output), LEAD_QUALITY, cutoff
    )
    return predictions.toDF("collaboration_id", "actual_quality", "predicted_quality")


def _predict(
    tables: Tables, warehouse: Warehouse, outcome: Outcome, cutoff: date | str
) -> DataFrame:
    with warehouse.release() as release:
        result = backtests.backtest(release, tables, outcome, cutoff)
        predictions = result.predictions.select(
            "collaboration_id", "actual", "predicted"
        )
        predictions = release.write(f"predictions/{outcome.name}", predictions)
        release.write(
            f"quality/{outcome.name}",
            backtests.error_report(predictions, result.past_mean),
        )
    return predictions


def predict_red_flag(
    spark: SparkSession,
    source: Source,
    output: str | None = None,
    cutoff: date | str = CUTOFF,
    limits: RiskLimits = FIXED_THRESHOLDS,
) -> DataFrame:
    """Estimate the probability of very low engagement for high-cost collaborations, and save the model."""
    _, utilisation_threshold, engagement_threshold, _ = map(float, limits)
    with Warehouse(spark, output).release() as release:
        result = backtests.backtest(
            release, open_tables(spark, source), ENGAGEMENT, cutoff
        )
        risk_scores = result.predictions.filter(
            col("budget_utilisation_pct") > utilisation_threshold
        ).select(
            "collaboration_id",
            (col("actual") < engagement_threshold).alias("is_red_flag"),
            result.model.chance_below(engagement_threshold).alias("risk"),
        )
        risk_scores = release.write("predictions/red_flag", risk_scores)
        release.write("quality/red_flag", backtests.ranking_report(risk_scores))
    return risk_scores


def estimate_payments(
    spark: SparkSession,
    source: Source,
    output: str | None = None,
    overpayment_factor: float = 2.0,
    fill_gaps: bool = False,
) -> DataFrame:
    """Estimate each collaboration's expected payment, to impute missing values and detect overpayment.

    Payments above `overpayment_factor` times their estimate are listed in `reports/overpayments`.
    If `fill_gaps` is set, `collaborations` is published with missing payments imputed.
    """
    tables, warehouse = open_with_output(spark, source, output)
    estimates = payments.payment_estimates(tables)
    is_overpaid = col("payment_amount") > overpayment_factor * col("estimated_payment")
    results = {
        "predictions/payments": estimates.drop("budget_tier"),
        "quality/payments": payments.error_report(
            estimates, compute_tier_mean_payments(tables)
        ),
        "reports/overpayments": estimates.filter(is_overpaid),
    }
    if fill_gaps:
        fill_values = estimates.select("collaboration_id", "estimated_payment")
        results["collaborations"] = fill_nulls(
            tables["collaborations"], "payment_amount", fill_values
        )
    return warehouse.publish(results)["predictions/payments"]


def infer_creator_niche(
    spark: SparkSession,
    source: Source,
    output: str | None = None,
    fill_gaps: bool = False,
) -> DataFrame:
    """Infer each hired creator's niche from the brands that hire them and the platforms they use.

    If `fill_gaps` is set, `creators` is published with missing niches imputed.
    """
    tables, warehouse = open_with_output(spark, source, output)
    with warehouse.release() as release:
        predictions = release.write("predictions/niches", niches.predict_niches(tables))
        release.write("quality/niches", niches.accuracy_report(predictions))
        if fill_gaps:
            fill_values = predictions.select("creator_id", "predicted_niche")
            release.write(
                "creators", fill_nulls(tables["creators"], "niche", fill_values)
            )
    return predictions


def segment_creators(
    spark: SparkSession, source: Source, output: str | None = None, **options
) -> DataFrame:
    """Cluster creators into five segments by audience, engagement and click-through, and save the centroids."""
    with Warehouse(spark, output).release() as release:
        assignments = segments.creator_segments(read_kpi(spark, source), **options)
        assignments = release.write("predictions/segments", assignments)
        release.write("models/segments", segments.segment_centres(assignments))
    return assignments


def recommend_creators(
    spark: SparkSession,
    source: Source,
    output: str | None = None,
    cutoff: date | str = CUTOFF,
    count: int = 10,
) -> DataFrame:
    """Recommend `count` new creators to each brand, based on hires before the cutoff.

    The quality report counts the recommendations that later became hires and compares them with
    a popularity baseline that recommends the most hired creators to every brand.
    """
    hires = materialize(
        recommendations.label_hires_by_cutoff(open_tables(spark, source), cutoff)
    )
    recs = recommendations.recommend(hires.filter("is_past"), count)
    with Warehouse(spark, output).release() as release:
        recs = recs._replace(
            learned=release.write("predictions/recommendations", recs.learned)
        )
        quality_report = recommendations.hit_report(recs, hires.filter(~col("is_past")))
        release.write("quality/recommendations", quality_report)
    return recs.learned
