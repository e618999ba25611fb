"""Expected payment estimation for collaborations.

The base estimate is an even split of the campaign's typical payment budget. A regression adjusts it
for the creator's audience relative to the campaign's other creators, and for the budget remaining
after the other known payments. Estimates are out-of-fold, with folds grouped by campaign, and no
feature uses the row's own payment, so they are a leakage-free benchmark for actual payments.
"""

from itertools import product

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    broadcast,
    col,
    count,
    exp,
    expr,
    greatest,
    least,
    lit,
    log,
    log2,
    percentile_approx,
    pmod,
    zeroifnull,
)

from sponsorlens.functions.arithmetic import clamp, positive_or_null
from sponsorlens.functions.tiers import budget_tier
from sponsorlens.operators.business_rules import PAYMENT_SHARE_RANGE_PCT
from sponsorlens.operators.frames import Tables, create_literal_df
from sponsorlens.operators.hot_keys import join_key_aggregates
from sponsorlens.sources.scratch import materialize

TYPICAL_POOL_SHARE = sum(PAYMENT_SHARE_RANGE_PCT) / 200
FOLDS = 5

# Campaigns with 1, 2-3, 4-7, 8-15 and 16+ collaborations get separate coefficients.
SIZE_BANDS = 5

# Minimum remaining budget per collaboration, as a fraction of an even share. Also applies when overspent.
MIN_REMAINDER = 0.1

# Clipping bound for the natural log of the ratio of a payment to an even share.
MAX_LOG_RATIO = 5.0

FEATURES = ("intercept", "relative_audience", "relative_remainder")


def payment_estimates(tables: Tables) -> DataFrame:
    """Return the `estimated_payment` of each collaboration whose campaign has a positive budget."""
    examples = materialize(_build_training_examples(tables))
    log_ratio = sum(
        col(name) * col("coefficients")[index] for index, name in enumerate(FEATURES)
    )
    estimate = col("even_share") * exp(clamp(log_ratio, -MAX_LOG_RATIO, MAX_LOG_RATIO))
    return examples.join(broadcast(_fit_ridge(examples)), ["fold", "size_band"]).select(
        "collaboration_id",
        "payment_amount",
        F.round(estimate, 2).alias("estimated_payment"),
        "budget_tier",
    )


def _build_training_examples(tables: Tables) -> DataFrame:
    payment = expr(positive_or_null("payment_amount"))
    log_followers = log("follower_count")
    collaborations = tables["collaborations"].join(
        tables["creators"], "creator_id", "left"
    )
    campaign_stats = (
        collaborations.groupBy("campaign_id")
        .agg(
            count("*").alias("hires"),
            count(payment).alias("payments"),
            F.sum(payment).alias("paid"),
            avg(log_followers).alias("mean_audience"),
        )
        .join(tables["campaigns"].filter(col("budget") > 0), "campaign_id")
    )
    payment_budget = TYPICAL_POOL_SHARE * col("budget")
    even_share = payment_budget / col("hires")
    other_payment_total = zeroifnull("paid") - zeroifnull(payment)
    other_payment_count = col("payments") - payment.isNotNull().cast("int")
    remaining_share = (payment_budget - other_payment_total) / (
        col("hires") - other_payment_count
    )
    return join_key_aggregates(collaborations, campaign_stats, ["campaign_id"]).select(
        "collaboration_id",
        "payment_amount",
        budget_tier(col("budget")).alias("budget_tier"),
        pmod(F.hash("campaign_id"), FOLDS).alias("fold"),
        least(log2("hires").cast("int"), lit(SIZE_BANDS - 1)).alias("size_band"),
        even_share.alias("even_share"),
        lit(1.0).alias("intercept"),
        zeroifnull(log_followers - col("mean_audience")).alias("relative_audience"),
        log(greatest(remaining_share / even_share, lit(MIN_REMAINDER))).alias(
            "relative_remainder"
        ),
        clamp(log(payment / even_share), -MAX_LOG_RATIO, MAX_LOG_RATIO).alias("label"),
    )


def _fit_ridge(examples: DataFrame) -> DataFrame:
    """Fit out-of-fold ridge coefficients per fold and size band, collecting sufficient statistics in one pass."""
    feature_count = len(FEATURES)
    cross_products = array(
        *[F.sum(col(a) * col(b)) for a, b in product(FEATURES, (*FEATURES, "label"))]
    )
    moments = np.zeros((FOLDS, SIZE_BANDS, feature_count, feature_count + 1))
    labelled = examples.dropna(subset="label")
    for fold, band, values in (
        labelled.groupBy("fold", "size_band").agg(cross_products).collect()
    ):
        moments[fold, band] = np.reshape(values, (feature_count, feature_count + 1))

    models = []
    for fold, band in product(range(FOLDS), range(SIZE_BANDS)):
        train_sums = np.delete(moments[:, band], fold, axis=0).sum(axis=0)
        coefs = np.linalg.solve(
            train_sums[:, :feature_count] + np.eye(feature_count),
            train_sums[:, feature_count],
        )
        models.append({"fold": fold, "size_band": band, "coefficients": coefs.tolist()})
    return create_literal_df(
        examples.sparkSession,
        models,
        "fold int, size_band int, coefficients array<double>",
    )


def error_report(estimates: DataFrame, tier_means: DataFrame) -> DataFrame:
    """Compute the median absolute error of the estimates and the tier-mean baseline on positive payments."""
    payment = col("payment_amount").cast("double")
    return (
        estimates.filter(payment > 0)
        .join(broadcast(tier_means), "budget_tier")
        .agg(
            count("*").alias("collaborations"),
            percentile_approx(F.abs(payment - col("estimated_payment")), 0.5).alias(
                "model_error"
            ),
            percentile_approx(F.abs(payment - col("tier_mean")), 0.5).alias(
                "baseline_error"
            ),
        )
    )
