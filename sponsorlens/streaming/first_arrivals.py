"""Deduplicate out-of-order reports, keeping the earliest valid report per metric key.

The stored table serves as the deduplication state. Without a watermark, Spark's state store
would have to retain a second copy of every metric indefinitely.
"""

from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, struct

from sponsorlens.schema import ARRIVAL_ORDER, METRIC_KEY
from sponsorlens.sources.scratch import materialized
from sponsorlens.sources.warehouse import Release


class ChangeSet(NamedTuple):
    """The reports a batch inserted (`gained`) and those it replaced with an earlier report (`lost`)."""

    gained: DataFrame
    lost: DataFrame


def upsert_first_arrivals(
    release: Release, table: str, candidates: DataFrame
) -> ChangeSet:
    """Upsert a batch's earliest report per key, keeping the earlier report on a key conflict.

    Replaced reports are archived in `displaced/<table>`. Writes scale with batch size, not table size.
    """
    if table not in release.warehouse:
        inserted = release.write(table, candidates)
        return ChangeSet(inserted, inserted.limit(0))

    key_columns = list(METRIC_KEY)
    arrival_order = struct(*ARRIVAL_ORDER)
    with materialized(candidates) as batch:
        existing = release.warehouse.in_months_of(table, batch)
        matched = existing.join(
            batch.select(*key_columns, arrival_order.alias("rival")), key_columns
        )
        with materialized(
            matched.withColumn("is_displaced", col("rival") < arrival_order)
        ) as conflicts:
            unchanged = conflicts.filter(~col("is_displaced"))
            written = release.write_all(
                append={
                    table: batch.join(unchanged, key_columns, "left_anti").select(
                        batch.columns
                    ),
                    f"displaced/{table}": conflicts.filter("is_displaced").select(
                        batch.columns
                    ),
                }
            )
    changes = ChangeSet(written[table], written[f"displaced/{table}"])
    release.withdraw(table, changes.lost.select("arrival_id", *key_columns))
    return changes
