"""Creator niche classification by weighted voting over shared signals.

Each of a creator's signals (a brand that hired them, that brand's industry, a platform they use)
votes for the niches of the other creators with the same signal. Counts are leave-one-out: a
creator's own label never contributes to their prediction, so accuracy on labelled creators is
a leakage-free estimate for unlabelled ones.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    count_if,
    desc,
    isnotnull,
    lit,
    when,
)

from sponsorlens.operators.frames import Tables, get_top_n_per_key, count_rows_per_key
from sponsorlens.operators.hot_keys import join_key_aggregates
from sponsorlens.operators.repairs import title_case_table
from sponsorlens.sources.scratch import materialize

# Weight per collaboration or platform link. Votes are integers so that ties compare exactly.
SIGNAL_WEIGHTS = {"industry": 10_000, "brand": 5_000, "platform": 3_000}

# The number of creators at which a signal gets half its weight.
SIGNAL_SHRINKAGE = 5

_SIGNAL_KEYS = ["kind", "clue"]


def predict_niches(tables: Tables) -> DataFrame:
    """Return the `known_niche` and `predicted_niche` of each creator with at least one collaboration."""
    creators = title_case_table(tables, "creators").select(
        "creator_id", col("niche").alias("known_niche")
    )
    signals = materialize(_extract_signals(tables).join(creators, "creator_id"))
    vote_totals = (
        _compute_votes(signals)
        .groupBy("creator_id", "niche")
        .agg(F.sum("vote").alias("votes"))
    )
    top_niches = get_top_n_per_key(
        vote_totals, ["creator_id"], [desc("votes"), "niche"]
    )
    predicted = coalesce("niche", _most_common_niche(creators))
    return (
        creators.join(
            tables["collaborations"].select("creator_id").distinct(), "creator_id"
        )
        .join(top_niches, "creator_id", "left")
        .select("creator_id", "known_niche", predicted.alias("predicted_niche"))
    )


def _extract_signals(tables: Tables) -> DataFrame:
    collaboration_signals = (
        title_case_table(tables, "brands")
        .join(tables["campaigns"], "brand_id")
        .join(tables["collaborations"], "campaign_id")
        .withColumn("brand", col("brand_id").cast("string"))
        .unpivot("creator_id", ["industry", "brand"], *_SIGNAL_KEYS)
    )
    platform_signals = (
        tables["creator_platforms"]
        .distinct()
        .withColumn("platform", col("platform_id").cast("string"))
        .unpivot("creator_id", "platform", *_SIGNAL_KEYS)
    )
    signals = collaboration_signals.unionByName(platform_signals)
    weight = coalesce(
        *[when(col("kind") == kind, weight) for kind, weight in SIGNAL_WEIGHTS.items()]
    )
    return (
        signals.dropna()
        .groupBy("creator_id", *_SIGNAL_KEYS)
        .agg(F.sum(weight).alias("weight"))
    )


def _compute_votes(signals: DataFrame) -> DataFrame:
    labelled = signals.withColumnRenamed("known_niche", "niche").filter(
        isnotnull("niche")
    )
    totals = labelled.groupBy(*_SIGNAL_KEYS).agg(F.count("*").alias("holders"))
    counts = materialize(
        join_key_aggregates(
            count_rows_per_key(labelled, [*_SIGNAL_KEYS, "niche"]), totals, _SIGNAL_KEYS
        )
    )
    # Most signals belong to a few industries and platforms. Materialised separately, their counts are
    # small enough for Spark to broadcast, which avoids a shuffle on these skewed keys.
    is_brand = col("kind") == "brand"
    brand_signals = join_key_aggregates(
        signals.filter(is_brand), counts.filter(is_brand), _SIGNAL_KEYS
    )
    other_signals = join_key_aggregates(
        signals.filter(~is_brand), materialize(counts.filter(~is_brand)), _SIGNAL_KEYS
    )
    niche_peer_count = col("row_count") - col("known_niche").eqNullSafe(
        col("niche")
    ).cast("int")
    peer_count = col("holders") - isnotnull("known_niche").cast("int")
    return (
        brand_signals.unionByName(other_signals)
        .filter(niche_peer_count > 0)
        .withColumn(
            "vote",
            ceil(niche_peer_count / (peer_count + SIGNAL_SHRINKAGE) * col("weight")),
        )
    )


def _most_common_niche(creators: DataFrame) -> Column:
    """Return the most common niche among the other creators, as the fallback for a creator with no votes."""
    counts = count_rows_per_key(
        creators.filter(isnotnull("known_niche")), ["known_niche"]
    )
    top_two = counts.orderBy(desc("row_count"), "known_niche").take(2)
    if not top_two:
        return lit(None).cast("string")
    # Excluding the creator's own label may drop the top niche to second place or reduce its count to zero.
    (top_niche, top_count), *runner_up = top_two
    candidates = [
        (-count, niche)
        for niche, count in [(top_niche, top_count - 1), *runner_up]
        if count
    ]
    leave_one_out_mode = min(candidates)[1] if candidates else None
    return when(col("known_niche") == top_niche, leave_one_out_mode).otherwise(
        top_niche
    )


def accuracy_report(predictions: DataFrame) -> DataFrame:
    """Compute model accuracy and majority-class baseline accuracy for creators with a known niche."""
    is_correct = col("known_niche") == col("predicted_niche")
    niche_counts = (
        predictions.filter(isnotnull("known_niche"))
        .groupBy("known_niche")
        .agg(F.count("*").alias("creators"), count_if(is_correct).alias("hits"))
    )
    return niche_counts.agg(
        F.sum("creators").alias("creators"),
        (F.sum("hits") / F.sum("creators")).alias("accuracy"),
        (F.max("creators") / F.sum("creators")).alias("baseline_accuracy"),
    )
