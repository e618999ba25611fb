"""Deduplicate same-name creators and companies by merging matches into the record with the smallest id.

A shared name alone is not a match, and an incorrect merge is hard to undo, so the other attributes
must also match; nulls never do. Records are grouped by blocking key and compared with a few anchor
records rather than pairwise, so the cost stays linear even for very common names.

Tables with one row per record or grid cell use sort-merge join hints. They compress so well that
Spark would otherwise underestimate their size and broadcast them.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_min,
    coalesce,
    col,
    collect_list,
    count,
    explode,
    floor,
    greatest,
    least,
    lit,
    log,
    lower,
    nullif,
    regexp_replace,
    struct,
    transform,
    trim,
    when,
)

from sponsorlens.functions.text import title_case
from sponsorlens.operators.frames import Tables, union_all
from sponsorlens.operators.hot_keys import join_key_aggregates
from sponsorlens.operators.namesakes import (
    count_brands_by_company,
    count_collaborations_by_creator,
    filter_duplicate_name_rows,
)
from sponsorlens.sources.scratch import materialize

# Maximum difference between the counts in two snapshots of one creator, as a fraction of the smaller count.
FOLLOWER_TOLERANCE = 0.1

_BLOCKING_KEY = ["creator_name", "niche"]
_COUNT_COLUMNS = ["follower_count", "post_count"]

# Each count is bucketed into log-scale bands as wide as the tolerance. A grid cell is a (follower band,
# post band) pair, encoded as a single id with these strides.
_FOLLOWER_STEP, _POST_STEP = 2**32, 1
_CELL_KEY = [*_BLOCKING_KEY, "cell"]
_ADJACENT_BAND_OFFSETS = (-1, 0, 1)
_NEIGHBOUR_CELL_OFFSETS = [
    followers * _FOLLOWER_STEP + posts * _POST_STEP
    for followers in _ADJACENT_BAND_OFFSETS
    for posts in _ADJACENT_BAND_OFFSETS
]

# A chain requires records at each of these distances (in bands), so a single outlier cannot form one.
_CHAIN_DISTANCES = (2, 3, 4)
# At the end of a uniform chain, the ratio of nearby to distant bands is 3:1. A cluster must be denser than that.
_DENSITY_RATIO_THRESHOLD = 4


def resolve_duplicate_companies(companies: DataFrame, brands: DataFrame) -> DataFrame:
    """Return a merge decision for each company with a duplicate name, matching on founding date."""
    duplicates = filter_duplicate_name_rows(companies, "company_name")
    grouped = _with_survivor_id(
        duplicates, "company_id", ["company_name", "founding_date"]
    )
    return _build_merge_decisions(
        grouped, "parent_companies", "company_name", count_brands_by_company(brands)
    )


def resolve_duplicate_creators(
    creators: DataFrame,
    collaborations: DataFrame,
    follower_tolerance: float = FOLLOWER_TOLERANCE,
) -> DataFrame:
    """Return a merge decision for each creator with a duplicate name.

    Within each name and niche, the record with the smallest id becomes an anchor, and records whose
    follower and post counts are both within the tolerance are merged into it. This repeats on the
    remaining records until none are left. Records with identical counts are always merged.

    Records that continue at a similar density well beyond the tolerance are treated as a chain of
    distinct creators. Proximity does not imply a match there, so none of them becomes an anchor.
    Negative counts are treated as missing.
    """
    if follower_tolerance <= 0:
        raise ValueError("follower_tolerance must be positive")
    duplicates = filter_duplicate_name_rows(creators, "creator_name").withColumn(
        "niche", title_case("nullif(trim(niche), '')")
    )
    follower_band, post_band = (
        _compute_band(column, follower_tolerance) for column in _COUNT_COLUMNS
    )
    snapshots = (
        duplicates.filter(
            "niche IS NOT NULL AND follower_count >= 0 AND post_count >= 0"
        )
        .groupBy(*_BLOCKING_KEY, *_COUNT_COLUMNS)
        .agg(F.min("creator_id").alias("first_id"))
        .withColumn("cell", follower_band * _FOLLOWER_STEP + post_band * _POST_STEP)
    )
    entity_mapping = (
        _with_entity_id(snapshots, follower_tolerance)
        .select(*_BLOCKING_KEY, *_COUNT_COLUMNS, "person")
        .hint("merge")
    )
    # A record with a missing count or niche is treated as a distinct entity.
    entity_id = coalesce("person", "creator_id").alias("person")
    resolved = join_key_aggregates(
        duplicates, entity_mapping, [*_BLOCKING_KEY, *_COUNT_COLUMNS], "left"
    ).select("creator_id", "creator_name", entity_id)
    grouped = _with_survivor_id(resolved, "creator_id", ["person"])
    return _build_merge_decisions(
        grouped,
        "creators",
        "creator_name",
        count_collaborations_by_creator(collaborations),
    )


def _compute_band(count_column: str, tolerance: float) -> Column:
    """Bucket a count so that values within the tolerance get the same or adjacent bands. The epsilon absorbs rounding."""
    return coalesce(floor(log((1.0 + tolerance) * (1 + 1e-9), count_column)), lit(-1))


def _get_cell_statistic(column: str, offset: int) -> Column:
    """Return `column` for the cell at `offset`, or null. Cells per window partition are bounded regardless of skew."""
    return F.max(column).over(
        Window.partitionBy(*_BLOCKING_KEY).orderBy("cell").rangeBetween(offset, offset)
    )


def _with_chain_flag(snapshots: DataFrame) -> DataFrame:
    """Add `in_chain`, true when the local-to-background density ratio is at most the threshold along either count."""

    def sum_cell_sizes(offsets: list[int]) -> Column:
        return sum(
            coalesce(_get_cell_statistic("size", offset), lit(0)) for offset in offsets
        )

    def get_min_ring_size(axis_step: int, cross_step: int) -> Column:
        rings = (
            [
                sign * distance * axis_step + offset * cross_step
                for sign in (-1, 1)
                for offset in _ADJACENT_BAND_OFFSETS
            ]
            for distance in _CHAIN_DISTANCES
        )
        return least(*map(sum_cell_sizes, rings))

    background_density = greatest(
        get_min_ring_size(_FOLLOWER_STEP, _POST_STEP),
        get_min_ring_size(_POST_STEP, _FOLLOWER_STEP),
    )
    in_chain = (
        sum_cell_sizes(_NEIGHBOUR_CELL_OFFSETS)
        <= _DENSITY_RATIO_THRESHOLD * background_density
    )
    cells = snapshots.groupBy(_CELL_KEY).agg(count("*").alias("size"))
    return join_key_aggregates(
        snapshots,
        cells.select(*_CELL_KEY, in_chain.alias("in_chain")).hint("merge"),
        _CELL_KEY,
    )


def _with_entity_id(snapshots: DataFrame, tolerance: float) -> DataFrame:
    """Add `person`: the id of the snapshot's anchor, or its own id if it is in a chain and matches no anchor."""
    merged = []
    remaining = materialize(snapshots.withColumn("person", lit(None).cast("long")))
    while True:
        # Recompute chain flags on the remaining rows so that merged records don't inflate their neighbours' density.
        flagged = materialize(_with_chain_flag(remaining))
        candidates = flagged.filter("person IS NULL AND NOT in_chain")
        if candidates.isEmpty():
            return union_all(
                [
                    *merged,
                    remaining.withColumn("person", coalesce("person", "first_id")),
                ]
            )
        assignments = materialize(
            _assign_next_anchors(remaining, candidates, tolerance)
        )
        merged.append(assignments.filter("person <> first_id"))
        remaining = assignments.filter("person IS NULL OR person = first_id")


def _assign_next_anchors(
    snapshots: DataFrame, candidates: DataFrame, tolerance: float
) -> DataFrame:
    """Set `person` on snapshots that match an anchor: a candidate with the smallest id in its cell neighbourhood."""
    first_per_cell = candidates.groupBy(_CELL_KEY).agg(
        F.min(struct("first_id", *_COUNT_COLUMNS)).alias("anchor")
    )
    neighbour_cell = explode(
        array(*(col("cell") + offset for offset in _NEIGHBOUR_CELL_OFFSETS))
    )
    anchors = (
        first_per_cell.withColumn(
            "first_near",
            least(
                *(
                    _get_cell_statistic("anchor.first_id", offset)
                    for offset in _NEIGHBOUR_CELL_OFFSETS
                )
            ),
        )
        .filter("anchor.first_id = first_near")
        .select(*_BLOCKING_KEY, "anchor", neighbour_cell.alias("cell"))
        .groupBy(_CELL_KEY)
        .agg(collect_list("anchor").alias("anchors"))
    )

    def get_matching_anchor_id(anchor: Column) -> Column:
        followers_match, posts_match = (
            _is_within_tolerance(col(column), anchor[column], tolerance)
            for column in _COUNT_COLUMNS
        )
        return when(
            followers_match & posts_match & (anchor["first_id"] <= col("first_id")),
            anchor["first_id"],
        )

    entity_id = coalesce(
        "person", array_min(transform("anchors", get_matching_anchor_id))
    )
    return (
        join_key_aggregates(snapshots, anchors.hint("merge"), _CELL_KEY, "left")
        .withColumn("person", entity_id)
        .drop("anchors")
    )


def _is_within_tolerance(left: Column, right: Column, tolerance: float) -> Column:
    return greatest(left, right) <= least(left, right) * (1 + tolerance)


def with_normalised_name(df: DataFrame, name_column: str) -> DataFrame:
    """Lowercase names and normalise whitespace so that re-entered names match. Blank names become null."""
    normalised = lower(trim(regexp_replace(name_column, r"\s+", " ")))
    return df.withColumn(name_column, nullif(normalised, lit("")))


def _with_survivor_id(
    df: DataFrame, id_column: str, match_columns: Sequence[str]
) -> DataFrame:
    survivors = df.groupBy(*match_columns).agg(
        F.min(id_column).alias("surviving_id"), count("*").alias("records")
    )
    return join_key_aggregates(df, survivors.hint("merge"), match_columns, "left")


def _build_merge_decisions(
    grouped: DataFrame, table: str, name_column: str, child_counts: DataFrame
) -> DataFrame:
    id_column, count_column = child_counts.columns
    is_merged = col("surviving_id") != col(id_column)
    decision = (
        when(is_merged, "merged")
        .when(col("records") > 1, "survivor")
        .otherwise("distinct")
    )
    return grouped.join(child_counts.hint("merge"), id_column, "left").select(
        lit(table).alias("table_name"),
        col(id_column).alias("row_id"),
        col(name_column).alias("name"),
        decision.alias("decision"),
        coalesce("surviving_id", id_column).alias("surviving_id"),
        coalesce(when(is_merged, col(count_column)), lit(0)).alias("repointed_rows"),
    )


def apply_merges(tables: Tables, decisions: DataFrame) -> dict[str, DataFrame]:
    """Return the five affected tables with merged records removed and foreign keys remapped to the survivors."""
    merged = decisions.filter(col("decision") == "merged")

    def get_id_mapping(table: str, id_column: str) -> DataFrame:
        table_merges = merged.filter(col("table_name") == table)
        return table_merges.select(col("row_id").alias(id_column), "surviving_id")

    creator_mapping = get_id_mapping("creators", "creator_id")
    company_mapping = get_id_mapping("parent_companies", "company_id")
    return {
        "creators": tables["creators"].join(creator_mapping, "creator_id", "left_anti"),
        "collaborations": _remap_foreign_keys(
            tables["collaborations"], creator_mapping
        ),
        "creator_platforms": _remap_foreign_keys(
            tables["creator_platforms"], creator_mapping
        ).distinct(),
        "parent_companies": tables["parent_companies"].join(
            company_mapping, "company_id", "left_anti"
        ),
        "brands": _remap_foreign_keys(tables["brands"], company_mapping),
    }


def brand_clashes(before: DataFrame, after: DataFrame) -> DataFrame:
    """Return brands whose names conflict within a company as a result of a company merge."""
    key = ["brand_name", "company_id"]
    original = before.select("brand_id", col("company_id").alias("former_company_id"))
    joined = after.join(original.hint("merge"), "brand_id")
    conflict_flags = joined.groupBy(key).agg(
        (F.min("former_company_id") < F.max("former_company_id")).alias("clashes")
    )
    return join_key_aggregates(joined, conflict_flags.filter("clashes"), key).select(
        *key, "brand_id", "former_company_id"
    )


def _remap_foreign_keys(df: DataFrame, id_mapping: DataFrame) -> DataFrame:
    id_column = id_mapping.columns[0]
    remapped = df.join(id_mapping, id_column, "left").withColumn(
        id_column, coalesce("surviving_id", id_column)
    )
    return remapped.select(df.columns)
