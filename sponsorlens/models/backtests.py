"""Backtesting for outcome models, using a time-based train/test split."""

from datetime import date
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, count_if, lit, try_divide

from sponsorlens.models.outcomes import BOOKING_COLUMNS, Outcome, OutcomeModel
from sponsorlens.operators import kpi
from sponsorlens.operators.frames import Tables
from sponsorlens.operators.metrics import get_deduplicated_metrics
from sponsorlens.operators.ranking import with_running_total
from sponsorlens.sources.scratch import materialize
from sponsorlens.sources.warehouse import Release


class Backtest(NamedTuple):
    """A trained model, `actual` and `predicted` outcomes per test collaboration, and the pre-cutoff mean."""

    model: OutcomeModel
    predictions: DataFrame
    past_mean: float | None


def backtest(
    release: Release, tables: Tables, outcome: Outcome, cutoff: date | str
) -> Backtest:
    """Train a model and score the labelled collaborations whose campaigns start on or after the cutoff.

    To avoid leakage, training excludes their metrics and all metrics dated on or after the cutoff.
    Their platforms come from the bookings, since which platforms later report is part of the outcome.
    """
    placements = materialize(
        kpi.build_placements_from_raw(tables).select(
            *BOOKING_COLUMNS,
            "platform_id",
            "start_date",
            "end_date",
            "budget",
            "payment_amount",
        )
    )
    is_test = (col("start_date") >= cutoff).eqNullSafe(True)
    outcome_totals = materialize(
        kpi.with_kpis(get_deduplicated_metrics(tables), placements)
        .filter(outcome.is_measured())
        .groupBy(
            *BOOKING_COLUMNS,
            "budget_utilisation_pct",
            is_test.alias("is_later"),
            (col("metric_date") < cutoff).alias("is_past"),
        )
        .agg(F.sum(outcome.column).alias("total"), count("*").alias("days"))
    )
    training_data = outcome_totals.filter(col("is_past") & ~col("is_later"))
    model = OutcomeModel.train(
        release,
        outcome,
        training_data.withColumn("actual", col("total").cast("double") / col("days")),
    )
    mean = (F.sum("total").cast("double") / F.sum("days")).alias("actual")
    actuals = (
        outcome_totals.filter("is_later")
        .groupBy("collaboration_id", "budget_utilisation_pct")
        .agg(mean)
    )
    predictions = actuals.join(
        model.predict(placements.filter(is_test)), "collaboration_id"
    )
    return Backtest(
        model, predictions, outcome_totals.filter("is_past").agg(mean).first()[0]
    )


def error_report(predictions: DataFrame, baseline: float | None) -> DataFrame:
    """Compute the mean absolute error of the predictions and of a constant `baseline`."""
    actual = col("actual")
    return predictions.agg(
        count("*").alias("collaborations"),
        avg(F.abs(actual - col("predicted"))).alias("model_error"),
        avg(F.abs(actual - baseline)).alias("baseline_error"),
    )


def ranking_report(risk_scores: DataFrame) -> DataFrame:
    """Compute ROC AUC: the probability that a flagged row outranks an unflagged one, counting ties as half."""
    flagged = col("flagged")
    unflagged = col("unflagged")
    counts_by_score = risk_scores.groupBy("risk").agg(
        count_if("is_red_flag").alias("flagged"),
        count_if(~col("is_red_flag")).alias("unflagged"),
        lit("risk").alias("measure"),
    )
    u_statistic = F.sum(flagged * (col("weight_before") + unflagged / 2))
    return with_running_total(counts_by_score, ["measure"], ["risk"], unflagged).agg(
        F.sum(flagged).alias("flagged"),
        F.sum(unflagged).alias("unflagged"),
        try_divide(u_statistic, F.sum(flagged).cast("double") * F.sum(unflagged)).alias(
            "area_under_roc"
        ),
    )
