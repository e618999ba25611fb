"""Recommend creators to brands based on hiring history.

Label propagation groups brands that hire the same creators into communities (the `circle` column).
It runs from several random initializations, so a brand belongs to several overlapping communities,
plus a global community of all brands. A creator's score is their highest hire rate in any of the
brand's communities. No step compares brands pairwise or scores all creators for a brand, so the
cost is linear in the number of hires.
"""

from datetime import date
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    asc,
    col,
    concat_ws,
    desc,
    explode,
    floor,
    greatest,
    isnotnull,
    lit,
    log2,
    max_by,
    posexplode,
    sequence,
    struct,
    xxhash64,
)

from sponsorlens.models.network import hires
from sponsorlens.operators.frames import (
    Tables,
    get_top_n_per_key,
    count_table_rows,
    count_rows_per_key,
    union_all,
)
from sponsorlens.operators.hot_keys import join_key_aggregates, salted_join
from sponsorlens.operators.ranking import with_running_total
from sponsorlens.sources.scratch import materialize

NUM_STARTS = 6

# The community size, in brands, at which hire rates are shrunk by half.
COMMUNITY_SHRINKAGE = 20

PAIR_KEYS = ["brand_id", "creator_id"]

_ALL_BRANDS = 0


class Recommendations(NamedTuple):
    """Top new creators per brand, ranked by `place`, from the model and from a popularity baseline."""

    learned: DataFrame
    most_hired: DataFrame


def label_hires_by_cutoff(tables: Tables, cutoff: date | str) -> DataFrame:
    """Return each brand-creator pair, with `is_past` set if its first hire precedes the cutoff."""
    dated_hires = hires(tables).filter(isnotnull("start_date"))
    return dated_hires.groupBy(*PAIR_KEYS).agg(
        (F.min("start_date") < cutoff).alias("is_past")
    )


def recommend(pairs: DataFrame, count: int = 10) -> Recommendations:
    """Recommend `count` creators that each brand has not hired, given distinct brand-creator pairs."""
    popularity = pairs.groupBy("creator_id").agg(F.count("*").alias("popularity"))
    pairs = materialize(
        join_key_aggregates(pairs.select(PAIR_KEYS), popularity, ["creator_id"])
    )
    brands = pairs.groupBy("brand_id").agg(F.count("*").alias("hires"))
    memberships = materialize(
        union_all(
            [
                _detect_communities(pairs).join(brands, "brand_id"),
                brands.withColumn("circle", lit(_ALL_BRANDS)),
            ]
        )
    )
    candidates = _offers(
        memberships, _rank_community_creators(memberships, pairs), count
    )
    return Recommendations(
        _top_unhired_creators(candidates, pairs, count),
        _top_unhired_creators(
            candidates.filter(col("circle") == _ALL_BRANDS), pairs, count
        ),
    )


def hit_report(recommendations: Recommendations, later_hires: DataFrame) -> DataFrame:
    """Count the recommendations that later became hires, per method."""
    hits = {
        method: df.join(later_hires, PAIR_KEYS)
        for method, df in recommendations._asdict().items()
    }
    return count_table_rows(hits, "method").withColumnRenamed("row_count", "hits")


def _detect_communities(pairs: DataFrame) -> DataFrame:
    """Assign each brand to one community per random initialization.

    A brand's initial label comes from one creator it shares with other brands. Each creator then
    takes the most common label among their brands, and each brand the most common among its creators.
    """
    shared_pairs = pairs.filter(col("popularity") > 1)
    min_hashes = [
        F.min(xxhash64("creator_id", lit(seed))) for seed in range(NUM_STARTS)
    ]
    labels = shared_pairs.groupBy("brand_id").agg(array(*min_hashes).alias("draws"))
    labels = labels.select("brand_id", posexplode("draws").alias("start", "circle"))
    for source_key, target_key in (PAIR_KEYS, reversed(PAIR_KEYS)):
        label_counts = count_rows_per_key(
            join_key_aggregates(shared_pairs, labels, [source_key]),
            [target_key, "start", "circle"],
        )
        majority_label = max_by("circle", struct("row_count", xxhash64("circle")))
        labels = label_counts.groupBy(target_key, "start").agg(
            majority_label.alias("circle")
        )
    return labels.drop("start")


def _rank_community_creators(memberships: DataFrame, pairs: DataFrame) -> DataFrame:
    """Return each community's creators with their `score` and 1-based `rank` in recommendation order."""
    community_sizes = memberships.groupBy("circle").agg(F.count("*").alias("brands"))
    memberships_with_size = salted_join(
        memberships, community_sizes, "circle", spread_by="brand_id"
    )
    hire_counts = count_rows_per_key(
        pairs.join(memberships_with_size, "brand_id"),
        ["circle", "brands", "creator_id", "popularity"],
    )
    score = col("row_count") / (col("brands") + COMMUNITY_SHRINKAGE)
    scored = hire_counts.withColumn("score", score).drop("row_count", "brands")
    ranked = with_running_total(scored, ["circle"], _ranking_order(), lit(1))
    return ranked.withColumn("rank", col("weight_before") + 1)


def _offers(
    memberships: DataFrame, ranked_creators: DataFrame, count: int
) -> DataFrame:
    """Generate enough top-ranked candidates per brand and community to include `count` new creators.

    Ranks are joined in buckets that double in size, so a brand matches at most about twice the
    rows it needs, and a brand with very many hires needs only a few dozen buckets.
    Every brand joins to the first buckets of the global community, so those hot keys are salted.
    """
    max_rank = col("hires") + count
    brand_buckets = memberships.withColumn(
        "stretch", explode(sequence(lit(0), _rank_bucket(max_rank, count)))
    )
    creator_buckets = ranked_creators.withColumn(
        "stretch", _rank_bucket(col("rank"), count)
    )
    join_key = concat_ws(":", "circle", "stretch")
    creator_buckets = creator_buckets.withColumn("part", join_key).drop(
        "circle", "stretch"
    )
    candidates = salted_join(
        brand_buckets.withColumn("part", join_key),
        creator_buckets,
        "part",
        spread_by="brand_id",
    )
    return candidates.filter(col("rank") <= max_rank)


def _rank_bucket(rank: Column, count: int) -> Column:
    return greatest(floor(log2(rank / count)), lit(0))


def _ranking_order() -> list[Column]:
    return [desc("score"), desc("popularity"), asc("creator_id")]


def _top_unhired_creators(
    candidates: DataFrame, pairs: DataFrame, count: int
) -> DataFrame:
    scores = candidates.groupBy(*PAIR_KEYS).agg(
        F.max("score").alias("score"), F.max("popularity").alias("popularity")
    )
    top_creators = get_top_n_per_key(
        scores.join(pairs, PAIR_KEYS, "left_anti"),
        ["brand_id"],
        _ranking_order(),
        count,
    )
    return top_creators.select("brand_id", "place", "creator_id")
