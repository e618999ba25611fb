"""Tracking of rows that were inserted directly into output tables rather than read from a source.

The output records their keys in `inserted/<table>`. Every job that writes to it merges these rows
with its source, so they survive refreshes and their ids are never reused.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import struct

from sponsorlens.operators.frames import union_all
from sponsorlens.operators.ranking import with_new_ids
from sponsorlens.schema import SCHEMA_TABLES, Table
from sponsorlens.sources.tables import Source, SourceTables, open_tables
from sponsorlens.sources.warehouse import Warehouse


class IdConflictError(ValueError):
    """A source row uses an id that the output has already assigned to a different row."""


def get_inserted_keys_table_name(name: str) -> str:
    """Return the name of the table that tracks the keys inserted into the named table."""
    return f"inserted/{name}"


def prepare_insert(table: Table, df: DataFrame) -> dict[str, DataFrame]:
    """Return the rows and their keys to append to an output, keyed by target table name."""
    return {
        table.name: df.select(table.columns),
        get_inserted_keys_table_name(table.name): df.select(*table.keys[0]),
    }


def assign_new_ids(
    df: DataFrame, order: str, warehouse: Warehouse, table: Table, source_df: DataFrame
) -> DataFrame:
    """Assign sequential ids, starting after the largest source, stored or previously assigned id."""
    stored_dfs = [
        warehouse[name]
        for name in (table.name, get_inserted_keys_table_name(table.name))
        if name in warehouse
    ]
    used_ids_df = union_all(
        existing_df.select(table.id_column) for existing_df in [source_df, *stored_dfs]
    )
    return with_new_ids(df, order, used_ids_df, table.id_column)


def open_with_output(
    spark: SparkSession, source: Source, output: str | None
) -> tuple[SourceTables, Warehouse]:
    """Return the source tables merged with the output's inserted rows, and the output warehouse."""
    tables = open_tables(spark, source)
    warehouse = Warehouse(spark, output)
    merged_tables = {
        name: with_inserted_rows(tables[name], warehouse, table)
        for name, table in SCHEMA_TABLES.items()
        if get_inserted_keys_table_name(name) in warehouse
        and name in tables
        and not tables.comes_from(warehouse, name)
    }
    return tables.new_child(merged_tables), warehouse


def with_inserted_rows(
    source_df: DataFrame, warehouse: Warehouse, table: Table
) -> DataFrame:
    """Upsert the current version of the output's inserted rows into the source rows.

    The source may already contain inserted rows, for example if it is an export. Raises
    `IdConflictError` if it uses an inserted id for a row with a different name or foreign keys.
    """
    if get_inserted_keys_table_name(table.name) not in warehouse:
        return source_df
    primary_key = list(table.keys[0])
    inserted_keys_df = warehouse[get_inserted_keys_table_name(table.name)]
    inserted_df = warehouse[table.name].join(inserted_keys_df, primary_key, "left_semi")
    identity = struct(
        *[
            field.name
            for field in table.fields
            if field.parent or field.name.endswith("_name")
        ]
    )
    matched_df = source_df.select(*primary_key, identity.alias("given")).join(
        inserted_df.select(*primary_key, identity.alias("stored")), primary_key
    )
    if conflict := matched_df.filter("given != stored").first():
        raise IdConflictError(
            f"{warehouse.root} has issued {table.name} {conflict[0]} to another row than the source's"
        )
    return (
        source_df.join(inserted_keys_df, primary_key, "left_anti")
        .unionByName(inserted_df)
        .select(source_df.columns)
    )
