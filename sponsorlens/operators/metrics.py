"""Validate and deduplicate incoming metric reports, keeping the first valid report for each key."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bitwise_not,
    col,
    convert_timezone,
    count_distinct,
    expr,
    lit,
    localtimestamp,
    monotonically_increasing_id,
    struct,
    when,
)

from sponsorlens.operators.constraints import (
    satisfies_row_constraints,
    filter_valid_foreign_keys,
    with_rejection_reasons,
)
from sponsorlens.operators.frames import Tables, get_top_n_per_key, flag_matches
from sponsorlens.operators.hot_keys import pre_aggregate_hot_ids
from sponsorlens.schema import (
    ARRIVAL_ORDER,
    ARRIVALS,
    LOADED_METRICS,
    METRIC_KEY,
    METRICS,
)
from sponsorlens.sources.scratch import materialize

MEASURES = [name for name in METRICS.columns if name not in METRIC_KEY]


def first_possible_arrivals(arrivals: DataFrame) -> DataFrame:
    """Return the first arrival per metric key that satisfies the row constraints. Foreign keys are not checked."""
    valid_arrivals = arrivals.filter(satisfies_row_constraints(METRICS))
    return get_top_n_per_key(valid_arrivals, METRIC_KEY, ARRIVAL_ORDER).drop("place")


def get_deduplicated_metrics(tables: Tables) -> DataFrame:
    """Return the loaded metrics if present, otherwise the first arrival per key that satisfies the row constraints.

    Arrivals are repartitioned by `collaboration_id` to avoid a second shuffle when joining to collaborations.
    """
    if LOADED_METRICS in tables:
        return tables[LOADED_METRICS]
    pre_aggregated = pre_aggregate_hot_ids(
        tables[ARRIVALS.name], "collaboration_id", first_possible_arrivals
    )
    return first_possible_arrivals(pre_aggregated.repartition("collaboration_id"))


def convert_entries_to_arrivals(entries: DataFrame, id_column: str) -> DataFrame:
    """Convert user-entered metrics to the arrivals schema. Negative arrival ids distinguish them from the feed."""
    received_at = convert_timezone(None, lit("UTC"), localtimestamp())
    arrival_columns = {
        "arrival_id": bitwise_not(col(id_column).cast("bigint")),
        "received_at": received_at,
    }
    return entries.withColumns(arrival_columns).select(ARRIVALS.columns)


def convert_legacy_to_arrivals(legacy_metrics: DataFrame) -> DataFrame:
    """Convert legacy metrics without arrival metadata to the arrivals schema, using `metric_date` as `received_at`.

    The generated ids depend on row order in the input files, so write the result before relying on them.
    """
    received_at = expr("coalesce(metric_date, DATE '1970-01-01')::timestamp_ntz")
    arrival_columns = {
        "arrival_id": monotonically_increasing_id(),
        "received_at": received_at,
    }
    return legacy_metrics.withColumns(arrival_columns).select(ARRIVALS.columns)


def with_merge_outcome(
    batch: DataFrame,
    existing: DataFrame,
    parents: Tables,
    order: Sequence[str],
    rejection_outcome: str,
) -> DataFrame:
    """Add the rejection `reasons` and merge `outcome` to each row of a batch.

    Invalid rows get `rejection_outcome`, and valid rows whose key exists get 'already_stored'.
    For each new key, the first row by `order` gets 'inserted' and the rest get 'repeat_in_batch'.
    The last column of `order` must uniquely identify a row.
    """
    validated = with_rejection_reasons(batch, METRICS, parents)
    first_row_ids = get_top_n_per_key(
        batch.filter(satisfies_row_constraints(METRICS)), METRIC_KEY, order
    ).select(order[-1])
    flagged = flag_matches(validated, first_row_ids, "_is_first")
    flagged = flag_matches(flagged, existing.select(*METRIC_KEY), "_is_stored")
    outcome = (
        when(col("reasons").isNotNull(), rejection_outcome)
        .when(col("_is_stored"), "already_stored")
        .when(col("_is_first"), "inserted")
        .otherwise("repeat_in_batch")
    )
    return flagged.select(*validated.columns, outcome.alias("outcome"))


def get_inserted_metrics(outcomes: DataFrame) -> DataFrame:
    """Filter the output of `with_merge_outcome` to the rows to append."""
    return outcomes.filter(col("outcome") == "inserted")


def find_restated_metrics(arrivals: DataFrame, parents: Tables) -> DataFrame:
    """Return keys whose latest valid report differs from the first (stored) report in any measure."""
    report = struct(*ARRIVAL_ORDER, struct(*MEASURES).alias("measures"))
    valid_arrivals = arrivals.filter(satisfies_row_constraints(METRICS))
    key = list(METRIC_KEY)
    first_and_latest = valid_arrivals.groupBy(key).agg(
        F.min(report).alias("stored"), F.max(report).alias("latest")
    )
    restated = materialize(
        filter_valid_foreign_keys(
            first_and_latest.filter("stored.measures != latest.measures"),
            METRICS,
            parents,
        )
    )
    # Duplicates don't affect the min or max, so deduplicate only when counting, and only for restated keys.
    reports = valid_arrivals.join(restated, key, "left_semi").groupBy(key)
    return restated.join(
        reports.agg(count_distinct("arrival_id").alias("arrivals")), key
    ).select(
        *METRIC_KEY,
        "arrivals",
        col("stored.arrival_id").alias("stored_arrival_id"),
        col("latest.arrival_id").alias("latest_arrival_id"),
        col("stored.measures.impressions").alias("stored_impressions"),
        col("latest.measures.impressions").alias("latest_impressions"),
        col("stored.measures.is_verified").alias("stored_is_verified"),
        col("latest.measures.is_verified").alias("latest_is_verified"),
    )
