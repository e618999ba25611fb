"""General DataFrame utilities shared by the other operators."""

import json
from collections.abc import Iterable, Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, from_json, inline, lit

Tables = Mapping[str, DataFrame]


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union the DataFrames by column name, filling missing columns with null."""
    return reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), dfs
    )


def build_literal_array(rows: Iterable[Mapping], schema: str) -> Column:
    """Build a literal array of structs from a small set of rows."""
    return from_json(
        lit(json.dumps(list(rows), default=str)), f"array<struct<{schema}>>"
    )


def create_literal_df(
    spark: SparkSession, rows: Iterable[Mapping], schema: str
) -> DataFrame:
    """Create a small DataFrame as a query plan literal; `createDataFrame` would start Python workers."""
    return spark.range(1, numPartitions=1).select(
        inline(build_literal_array(rows, schema))
    )


def count_table_rows(tables: Tables, name_column: str = "table_name") -> DataFrame:
    """Return the `row_count` of each table, including empty tables."""
    return union_all(
        df.agg(lit(name).alias(name_column), count("*").alias("row_count"))
        for name, df in tables.items()
    )


def add_missing_keys(summary: DataFrame, expected_keys: DataFrame) -> DataFrame:
    """Add a row of nulls for each expected key missing from the summary. Key columns come first."""
    agg_exprs = [
        F.max(name).alias(name)
        for name in summary.columns
        if name not in expected_keys.columns
    ]
    return (
        union_all([summary, expected_keys])
        .groupBy(expected_keys.columns)
        .agg(*agg_exprs)
    )


def get_top_n_per_key(
    df: DataFrame, key_columns: Sequence[str], order: Sequence[str | Column], n: int = 1
) -> DataFrame:
    """Return the top `n` rows per key, with a 1-based row number in `place`.

    Spark applies the limit in every task before the shuffle, so hot keys stay cheap.
    """
    row_number = F.row_number().over(Window.partitionBy(*key_columns).orderBy(*order))
    return df.withColumn("place", row_number).filter(col("place") <= n)


def count_rows_per_key(df: DataFrame, key_columns: Sequence[str | Column]) -> DataFrame:
    """Return the `row_count` of each key. Joining these counts instead of the raw rows avoids skew."""
    return df.groupBy(*key_columns).agg(count("*").alias("row_count"))


def find_duplicate_keys(df: DataFrame, key_columns: Sequence[str]) -> DataFrame:
    """Return keys that occur more than once, with their `row_count`. Nulls are treated as equal."""
    return count_rows_per_key(df, key_columns).filter(col("row_count") > 1)


def flag_matches(df: DataFrame, lookup_df: DataFrame, flag_column: str) -> DataFrame:
    """Add a boolean column marking rows that have a match in `lookup_df`, which must have no duplicates."""
    joined_df = df.join(
        lookup_df.withColumn(flag_column, lit(True)), lookup_df.columns, "left"
    )
    return joined_df.select(
        *df.columns, col(flag_column).isNotNull().alias(flag_column)
    )
