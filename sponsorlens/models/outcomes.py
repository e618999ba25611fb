"""Collaboration outcome prediction from features available at booking time.

A linear model covers the placement features: platform, content type, goal, audience size and the
niche-industry interaction. Creator effects and then brand effects are fitted to its residuals and
shrunk toward zero where data is sparse. Unseen creators and brands fall back to the linear model.
"""

import math
from dataclasses import dataclass

from pyspark.ml.feature import FeatureHasher
from pyspark.ml.regression import LinearRegression, LinearRegressionModel
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    concat_ws,
    count,
    exp,
    expm1,
    isnotnull,
    isnull,
    lit,
    log,
    log1p,
    lower,
    sqrt,
)

from sponsorlens.functions.arithmetic import clamp
from sponsorlens.operators.frames import create_literal_df, union_all
from sponsorlens.sources.scratch import materialized
from sponsorlens.sources.warehouse import Release, Warehouse
from sponsorlens.vocabulary import LEAD_GENERATION

# Placement columns required by the model.
BOOKING_COLUMNS = [
    "collaboration_id",
    "creator_id",
    "brand_id",
    "platform_name",
    "content_type",
    "campaign_goal",
    "niche",
    "industry",
    "follower_count",
]

# Categorical features are hashed so that model size doesn't depend on their cardinality.
HASHED_FEATURES = 1024
RIDGE_PENALTY = 0.001

# The number of collaborations at which a creator or brand effect gets half its weight.
CREATOR_SHRINKAGE = 1.0
BRAND_SHRINKAGE = 5.0

# Lower bound on the error standard deviation, to avoid overconfidence with very little training data.
MIN_SPREAD = 0.05

_COLLABORATION_KEYS = ["collaboration_id", "creator_id", "brand_id"]


@dataclass(frozen=True)
class Outcome:
    """A target KPI column ranging from 0 to `highest`. `typical` is the prediction without training data."""

    name: str
    column: str
    typical: float
    highest: float
    is_multiplicative: bool = False
    goal: str | None = None

    def is_measured(self) -> Column:
        """Return a predicate for KPI rows with a non-null target and, if `goal` is set, that campaign goal."""
        has_value = isnotnull(self.column)
        return (
            has_value & (col("campaign_goal") == self.goal) if self.goal else has_value
        )

    def to_score(self, value: Column) -> Column:
        """Transform a value to the model's additive scale, using log1p for multiplicative outcomes."""
        return (
            log1p(clamp(value, 0.0, self.highest)) if self.is_multiplicative else value
        )

    def from_score(self, score: Column) -> Column:
        return clamp(
            expm1(score) if self.is_multiplicative else score, 0.0, self.highest
        )


ENGAGEMENT = Outcome(
    "engagement",
    "engagement_rate",
    typical=14.59,
    highest=1000.0,
    is_multiplicative=True,
)
LEAD_QUALITY = Outcome(
    "lead_quality",
    "lead_quality_score",
    typical=50.0,
    highest=100.0,
    goal=LEAD_GENERATION,
)


@dataclass(frozen=True)
class OutcomeModel:
    """A trained linear model with tables of creator and brand effects."""

    outcome: Outcome
    setting: LinearRegressionModel
    creators: DataFrame
    brands: DataFrame

    @classmethod
    def train(
        cls, release: Release, outcome: Outcome, training_data: DataFrame
    ) -> "OutcomeModel":
        """Train on placements labelled with their `actual` outcome, and write the model to the release."""
        model_dir = f"models/{outcome.name}"
        # One example with near-zero weight lets the fit succeed when the training data is empty.
        prior = create_literal_df(
            release.spark,
            [{"actual": outcome.typical, "weight": 1e-6}],
            "actual double, weight double",
        )
        examples = _with_features(
            union_all([training_data.withColumn("weight", lit(1.0)), prior])
        )
        examples = examples.withColumn("label", outcome.to_score(col("actual")))
        linear_model = LinearRegression(
            solver="normal", regParam=RIDGE_PENALTY, weightCol="weight"
        ).fit(examples)
        linear_model.save(release.new_folder(f"{model_dir}/setting"))

        mean_residuals = (
            linear_model.transform(examples.filter(isnotnull("collaboration_id")))
            .groupBy(*_COLLABORATION_KEYS)
            .agg(avg(col("label") - col("prediction")).alias("residual"))
        )
        with materialized(mean_residuals) as residuals:
            creator_effects = release.write(
                f"{model_dir}/creators", _creator_effects(residuals)
            )
            brand_effects = release.write(
                f"{model_dir}/brands", _brand_effects(residuals, creator_effects)
            )
        return cls(outcome, linear_model, creator_effects, brand_effects)

    @classmethod
    def load(cls, warehouse: Warehouse, outcome: Outcome) -> "OutcomeModel":
        """Load a published model from the warehouse."""
        model_dir = f"models/{outcome.name}"
        linear_model = LinearRegressionModel.load(
            *warehouse.folders(f"{model_dir}/setting")
        )
        return cls(
            outcome,
            linear_model,
            warehouse[f"{model_dir}/creators"],
            warehouse[f"{model_dir}/brands"],
        )

    def predict(self, placements: DataFrame) -> DataFrame:
        """Return the `predicted` outcome of each collaboration, based on its booked placements."""
        score = col("score") + col("creator_effect") + col("brand_effect")
        return (
            self.setting.transform(_with_features(placements.select(BOOKING_COLUMNS)))
            .groupBy(*_COLLABORATION_KEYS)
            .agg(avg("prediction").alias("score"))
            .join(self.creators, "creator_id", "left")
            .join(self.brands, "brand_id", "left")
            .fillna(0.0, ["creator_effect", "brand_effect"])
            .select(
                "collaboration_id",
                F.round(self.outcome.from_score(score), 4).alias("predicted"),
            )
        )

    def chance_below(self, threshold: float) -> Column:
        """Return the probability that the outcome is below `threshold`, given `predicted`.

        Assumes logistic errors with a standard deviation estimated from the training errors.
        """
        rmse = self.brands.agg(sqrt(F.sum("squared_errors") / F.sum("errors"))).first()[
            0
        ]
        scale = max(rmse or 0.0, MIN_SPREAD) * math.sqrt(3) / math.pi
        margin = self.outcome.to_score(col("predicted")) - self.outcome.to_score(
            lit(threshold)
        )
        return 1 / (1 + exp(margin / round(scale, 6)))


def _with_features(placements: DataFrame) -> DataFrame:
    derived_features = {
        "content": lower("content_type"),
        "pairing": concat_ws("/", "niche", "industry"),
        "log_followers": log("follower_count"),
        "audience_unknown": isnull(log("follower_count")),
    }
    input_cols = [
        "platform_name",
        "campaign_goal",
        "niche",
        "industry",
        *derived_features,
    ]
    hasher = FeatureHasher(
        numFeatures=HASHED_FEATURES, inputCols=input_cols, outputCol="features"
    )
    return hasher.transform(placements.withColumns(derived_features))


def _creator_effects(residuals: DataFrame) -> DataFrame:
    smoothed_count = count("*") + CREATOR_SHRINKAGE
    return residuals.groupBy("creator_id").agg(
        (F.sum("residual") / smoothed_count).alias("creator_effect"),
        smoothed_count.alias("evidence"),
    )


def _brand_effects(residuals: DataFrame, creator_effects: DataFrame) -> DataFrame:
    """Fit brand effects to the residuals left after subtracting leave-one-out creator effects."""
    smoothed_count = col("evidence")
    error = (
        (col("residual") - col("creator_effect"))
        * smoothed_count
        / (smoothed_count - 1)
    )
    return (
        residuals.join(creator_effects, "creator_id")
        .groupBy("brand_id")
        .agg(
            (F.sum(error) / (count("*") + BRAND_SHRINKAGE)).alias("brand_effect"),
            F.sum(error * error).alias("squared_errors"),
            count("*").alias("errors"),
        )
    )
