"""Cleaning transformations that title-case labels and impute missing payments. No rows are dropped."""

from collections import ChainMap
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, coalesce, col, count, lit

from sponsorlens.functions.arithmetic import decimal_ratio
from sponsorlens.functions.text import title_case
from sponsorlens.functions.tiers import budget_tier
from sponsorlens.operators.frames import Tables, count_table_rows, union_all
from sponsorlens.schema import COLLABORATIONS, SCHEMA_TABLES

# Categorical columns to title-case. Entity names and content types are left unchanged.
LABEL_COLUMNS = {
    "creators": ("niche",),
    "brands": ("industry",),
    "platforms": ("platform_name",),
    "campaigns": ("campaign_goal", "campaign_type"),
}


def title_case_table(tables: Tables, name: str) -> DataFrame:
    """Return the named table with its categorical columns in title case."""
    return tables[name].withColumns(
        {label: title_case(label) for label in LABEL_COLUMNS[name]}
    )


def title_case_tables(tables: Tables) -> Tables:
    """Return all tables, with the columns in `LABEL_COLUMNS` in title case."""
    return ChainMap(
        {name: title_case_table(tables, name) for name in LABEL_COLUMNS}, tables
    )


def needs_title_case(label: str) -> Column:
    """Return whether title-casing would change the column's value."""
    return col(label) != title_case(label)


def find_label_changes(tables: Tables) -> DataFrame:
    """Return one row for each value that title-casing changes."""
    return union_all(
        tables[name]
        .filter(needs_title_case(label))
        .select(
            lit(name).alias("table_name"),
            lit(label).alias("column_name"),
            col(SCHEMA_TABLES[name].id_column).alias("row_id"),
            col(label).alias("old_value"),
            title_case(label).alias("new_value"),
        )
        for name, labels in LABEL_COLUMNS.items()
        for label in labels
    )


def _get_campaign_tiers(campaigns: DataFrame) -> DataFrame:
    return campaigns.select(
        "campaign_id", budget_tier(col("budget")).alias("budget_tier")
    )


def compute_tier_mean_payments(tables: Tables) -> DataFrame:
    """Return the mean non-null payment per budget tier (at most three rows)."""
    return (
        tables["collaborations"]
        .groupBy("campaign_id")
        .agg(
            F.sum("payment_amount").alias("paid"),
            count("payment_amount").alias("payments"),
        )
        .join(_get_campaign_tiers(tables["campaigns"]), "campaign_id")
        .groupBy("budget_tier")
        .agg(
            decimal_ratio("sum(paid)", "sum(payments)", precision=10).alias("tier_mean")
        )
    )


def impute_payments(df: DataFrame, tier_means: DataFrame) -> DataFrame:
    """Fill each null `payment_amount` with the mean for its `budget_tier` and add a `was_imputed` flag."""
    payment = col("payment_amount")
    mean = col("tier_mean")
    imputed_columns = {
        "payment_amount": coalesce(payment, mean),
        "was_imputed": payment.isNull() & mean.isNotNull(),
    }
    return (
        df.join(broadcast(tier_means), "budget_tier", "left")
        .withColumns(imputed_columns)
        .drop("tier_mean")
    )


def impute_collaboration_payments(tables: Tables) -> DataFrame:
    """Impute missing collaboration payments. Rows without a campaign have no tier and are left unchanged."""
    with_tiers = tables["collaborations"].join(
        _get_campaign_tiers(tables["campaigns"]), "campaign_id", "left"
    )
    return impute_payments(with_tiers, compute_tier_mean_payments(tables)).select(
        *COLLABORATIONS.columns, "budget_tier", "was_imputed"
    )


def fill_nulls(df: DataFrame, column: str, fill_values: DataFrame) -> DataFrame:
    """Fill nulls in `column` from an (id, value) lookup table, ignoring values that can't be cast to its type."""
    id_column, value_column = fill_values.columns
    filled = coalesce(column, col(value_column).try_cast(df.schema[column].dataType))
    return (
        df.join(fill_values, id_column, "left")
        .withColumn(column, filled)
        .select(df.columns)
    )


def repair_tables(tables: Tables) -> dict[str, DataFrame]:
    """Return the five tables modified by cleaning, each with its original columns."""
    repaired = {name: title_case_table(tables, name) for name in LABEL_COLUMNS}
    return repaired | {
        "collaborations": impute_collaboration_payments(tables).select(
            COLLABORATIONS.columns
        )
    }


def count_repaired_rows(tables: Tables) -> DataFrame:
    """Count the rows per table in which `repair_tables` changes at least one value."""
    changed = {
        name: tables[name].filter(reduce(or_, map(needs_title_case, labels)))
        for name, labels in LABEL_COLUMNS.items()
    }
    changed["collaborations"] = impute_collaboration_payments(tables).filter(
        "was_imputed"
    )
    return count_table_rows(changed).withColumnRenamed("row_count", "repaired_rows")
