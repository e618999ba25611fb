"""Skew-resistant joins and aggregations that avoid sending all rows of a hot key to one task."""

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, explode, expr, isnull, lit, pmod, sequence, when

from sponsorlens.operators.frames import count_rows_per_key

# A key is hot if it accounts for this fraction of the rows, so there are at most 100 hot keys.
HOT_KEY_SHARE_THRESHOLD = 0.01

# The row count above which an id is hot, and the maximum number of hot ids to inline in a query plan.
HOT_ID_ROW_THRESHOLD = 1000
MOST_BUSY_IDS = 10_000


def pre_aggregate_hot_ids(
    rows: DataFrame, id_column: str, reduce_fn: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    """Pre-aggregate rows with a hot or null id to prevent skew, leaving the other rows unchanged.

    Spark only aggregates map-side when the shuffle is on the aggregation's own key. After this step,
    the caller can repartition as downstream steps require and finish aggregating without a second
    shuffle. `reduce_fn` must preserve the schema, never merge different ids, and be safe to reapply
    to its own output. If there are too many hot ids to inline, it is applied to all rows.
    """
    id_counts = count_rows_per_key(rows.select(id_column).dropna(), [id_column])
    hot_ids = id_counts.filter(col("row_count") > HOT_ID_ROW_THRESHOLD).take(
        MOST_BUSY_IDS + 1
    )
    if len(hot_ids) > MOST_BUSY_IDS:
        return reduce_fn(rows)
    is_hot = isnull(id_column)
    if hot_ids:
        is_hot |= expr(f"{id_column} IN ({', '.join(f'{row[0]}L' for row in hot_ids)})")
    return rows.filter(~is_hot).unionByName(reduce_fn(rows.filter(is_hot)))


def join_key_aggregates(
    rows: DataFrame, aggregates_df: DataFrame, key: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join per-key aggregates back to rows whose keys may be skewed.

    A window would process a hot key in a single task. Adaptive query execution splits skewed join
    partitions, but only when both sides come directly from a shuffle, and an aggregate needs none
    since it is already partitioned by its key. The rebalance hint reintroduces that shuffle.
    """
    return rows.join(aggregates_df.hint("rebalance"), list(key), how)


def salted_join(
    rows: DataFrame,
    lookup_df: DataFrame,
    key: str,
    spread_by: str,
    hot_keys: list | None = None,
) -> DataFrame:
    """Inner join two large tables, salting the hot keys of `rows` to spread them over all partitions.

    If `hot_keys` is not given, they are detected in one pass over the key column. Only the lookup
    rows of hot keys are replicated, once per salt.
    """
    num_salts = 4 * int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    if hot_keys is None:
        [hot_keys] = (
            rows.select(key).dropna().freqItems([key], HOT_KEY_SHARE_THRESHOLD).first()
        )
    salts_per_key = when(col(key).isin(hot_keys), num_salts).otherwise(1)
    salted_df = rows.withColumn("_salt", pmod(F.hash(spread_by), salts_per_key))
    replicated_df = lookup_df.withColumn(
        "_salt", explode(sequence(lit(0), salts_per_key - 1))
    )
    return salted_df.join(replicated_df.hint("merge"), [key, "_salt"]).drop("_salt")
