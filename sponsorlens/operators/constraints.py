"""Validate database-style schema constraints by filtering, flagging or counting invalid rows."""

from collections.abc import Callable, Iterable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat_ws,
    count,
    explode,
    expr,
    isnotnull,
    lit,
    split,
    struct,
    when,
)

from sponsorlens.operators.frames import (
    Tables,
    get_top_n_per_key,
    flag_matches,
    find_duplicate_keys,
    count_rows_per_key,
    union_all,
)
from sponsorlens.operators.hot_keys import pre_aggregate_hot_ids
from sponsorlens.schema import ARRIVAL_ORDER, ARRIVALS, SCHEMA_TABLES, Table
from sponsorlens.sources.scratch import materialize


def conform_to_schema(
    df: DataFrame, table: Table, passthrough_columns: Sequence[str] = ()
) -> DataFrame:
    """Select and cast columns to match the table's schema, dropping any retired columns.

    Missing columns are filled with their default, or null. Nulls in existing columns are preserved.
    Unknown columns raise an error unless listed in `passthrough_columns`.
    """
    df = df.drop(*table.retired)
    if unknown := sorted(set(df.columns) - {*table.columns, *passthrough_columns}):
        raise ValueError(f"{table.name} has no columns {unknown}")
    missing_columns = {
        field.name: lit(field.default)
        for field in table.fields
        if field.name not in df.columns
    }
    cast_exprs = [
        f"{field.name}::{field.type} AS {field.name}" for field in table.fields
    ]
    return df.withColumns(missing_columns).selectExpr(*passthrough_columns, *cast_exprs)


def build_row_constraints(table: Table) -> dict[str, str]:
    """Map each not-null, length and check constraint name to a SQL predicate that is false on violation."""
    constraints = {}
    for field in table.fields:
        if field.required:
            constraints[f"not_null:{field.name}"] = f"{field.name} IS NOT NULL"
        if field.max_length:
            constraints[f"length:{field.name}"] = (
                f"coalesce(length({field.name}) <= {field.max_length}, true)"
            )
    return constraints | {
        name: f"coalesce({check}, true)" for name, check in table.checks.items()
    }


def satisfies_row_constraints(table: Table) -> Column:
    """Return whether a row satisfies all of the table's row constraints; never null."""
    return expr(" AND ".join(build_row_constraints(table).values()))


def with_rejection_reasons(
    df: DataFrame,
    table: Table,
    parents: Tables | None = None,
    store: Callable[[DataFrame], DataFrame] = materialize,
) -> DataFrame:
    """Add a `reasons` array of the constraints each row violates, or null if the row is valid.

    Foreign keys are checked only if `parents` is given. A null foreign key passes. Invalid
    references are found among the distinct key values and materialized with `store`, so Spark knows
    their size. If they are small enough it broadcasts them, and the input is never shuffled.
    """
    constraints = build_row_constraints(table)
    flagged_df = df
    if parents is not None and table.foreign_keys:
        fk_struct = struct(*[field.name for field in table.foreign_keys])
        orphan_keys = store(_find_invalid_foreign_keys(df, table, parents))
        flagged_df = df.join(
            orphan_keys, fk_struct == orphan_keys["_references"], "left"
        )
        constraints |= {
            f"foreign_key:{field.name}": f"_lacks_{field.name} IS NOT TRUE"
            for field in table.foreign_keys
        }
    # `concat_ws` skips nulls and supports codegen; `array_compact` would fall back to interpreted evaluation.
    violations = concat_ws(
        ",",
        *[
            expr(f"if({predicate}, NULL, '{name}')")
            for name, predicate in constraints.items()
        ],
    )
    reasons = when(~expr(" AND ".join(constraints.values())), split(violations, ","))
    return flagged_df.select(*df.columns, reasons.alias("reasons"))


def _find_invalid_foreign_keys(
    df: DataFrame, table: Table, parents: Tables
) -> DataFrame:
    """Return distinct foreign key combinations that reference a missing parent, with a flag per key."""
    fk_columns = [field.name for field in table.foreign_keys]
    fk_values = df.select(fk_columns).distinct()
    for field in table.foreign_keys:
        fk_values = flag_matches(
            fk_values, parents[field.parent].select(field.name), f"_has_{field.name}"
        )
    orphan_flags = {
        f"_lacks_{name}": isnotnull(name) & ~col(f"_has_{name}") for name in fk_columns
    }
    return (
        fk_values.withColumns(orphan_flags)
        .filter(" OR ".join(orphan_flags))
        .select(struct(*fk_columns).alias("_references"), *orphan_flags)
    )


def filter_valid_rows(validated_df: DataFrame) -> DataFrame:
    """Return the valid rows from `with_rejection_reasons`, without the `reasons` column."""
    return validated_df.filter(col("reasons").isNull()).drop("reasons")


def rejected(validated_df: DataFrame) -> DataFrame:
    """Return the invalid rows from `with_rejection_reasons`, including their `reasons`."""
    return validated_df.filter(col("reasons").isNotNull())


def validate_and_deduplicate(
    df: DataFrame,
    table: Table,
    parents: Tables,
    range_columns: Sequence[str] = (),
    is_validated: bool = False,
) -> DataFrame:
    """Return one valid row per declared key: the earliest arrival for metrics, otherwise the smallest id.

    A bulk load can pass key columns as `range_columns`. The result is then range-partitioned by
    them in a single shuffle, at the cost of a few extra scans.

    With `is_validated`, `df` must come from `with_rejection_reasons`, and parent lookups are skipped.
    This also takes a single shuffle, by the key unless `range_columns` is given.
    """
    if range_columns or is_validated:
        valid_df = filter_valid_rows(
            df if is_validated else with_rejection_reasons(df, table, parents)
        )
        key_columns = table.keys[0]
        reduced_df = pre_aggregate_hot_ids(
            valid_df, key_columns[0], lambda hot_df: _deduplicate_by_keys(hot_df, table)
        )
        return _deduplicate_by_keys(
            (
                reduced_df.repartitionByRange(*range_columns)
                if range_columns
                else reduced_df.repartition(*key_columns)
            ),
            table,
        )
    candidate_df = df.filter(satisfies_row_constraints(table))
    if all(field.name in table.keys[0] for field in table.foreign_keys):
        # Rows with the same key have the same parents, so hot keys can be deduplicated before the lookups.
        return filter_valid_foreign_keys(
            _deduplicate_by_keys(candidate_df, table), table, parents
        )
    return _deduplicate_by_keys(
        filter_valid_foreign_keys(candidate_df, table, parents), table
    )


def filter_valid_foreign_keys(
    df: DataFrame, table: Table, parents: Tables
) -> DataFrame:
    """Keep rows whose foreign keys all reference an existing parent, or are null where allowed.

    Parent ids are unique, so these joins act as semi joins. Spark would push actual semi joins
    below the deduplication, where a frequently polled collaboration is still a hot key.
    """
    valid_df = df
    for field in table.foreign_keys:
        parent_ids = parents[field.parent].select(field.name)
        if field.required:
            valid_df = valid_df.join(parent_ids, field.name)
        else:
            valid_df = (
                flag_matches(valid_df, parent_ids, "_found")
                .filter(f"_found OR {field.name} IS NULL")
                .drop("_found")
            )
    return valid_df.select(df.columns)


def _deduplicate_by_keys(df: DataFrame, table: Table) -> DataFrame:
    if table.is_link:
        return df.distinct()
    order = ARRIVAL_ORDER if table == ARRIVALS else table.columns
    for key_columns in table.keys:
        df = get_top_n_per_key(df, key_columns, order).drop("place")
    return df


def list_constraint_violations(rejected_by_table: Tables) -> DataFrame:
    """Explode rejected rows into one row per table, row id and violated constraint."""
    return union_all(
        df.select(
            lit(name).alias("table_name"),
            col(df.columns[0]).alias("row_id"),
            explode("reasons").alias("rule"),
        )
        for name, df in rejected_by_table.items()
    ).distinct()


def count_key_violations(
    tables: Tables, schemas: Iterable[Table] = SCHEMA_TABLES.values()
) -> DataFrame:
    """Count the duplicated values of each primary or unique key, and their rows beyond the first.

    As in SQL, keys that contain a null are never duplicates.
    """
    return union_all(
        find_duplicate_keys(
            tables[table.name].select(*key_columns).dropna(), key_columns
        ).agg(
            lit(table.name).alias("table_name"),
            lit(",".join(key_columns)).alias("key_columns"),
            count("*").alias("duplicate_groups"),
            coalesce(F.sum(col("row_count") - 1), lit(0)).alias("surplus_rows"),
        )
        for table in schemas
        for key_columns in table.keys
    )


def count_orphan_rows(
    tables: Tables, schemas: Iterable[Table] = SCHEMA_TABLES.values()
) -> DataFrame:
    """Count the rows that reference a missing parent, per foreign key."""
    return union_all(
        count_rows_per_key(
            tables[table.name].filter(col(field.name).isNotNull()), [field.name]
        )
        .join(tables[field.parent], field.name, "left_anti")
        .agg(
            lit(table.name).alias("table_name"),
            lit(field.name).alias("column_name"),
            lit(field.parent).alias("parent_table"),
            coalesce(F.sum("row_count"), lit(0)).alias("orphan_rows"),
        )
        for table in schemas
        for field in table.foreign_keys
    )
