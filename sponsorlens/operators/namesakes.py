"""Find records with duplicate names and gather the context needed to decide whether they are the same entity."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import asc_nulls_last, col, count, isnotnull, lit

from sponsorlens.operators.frames import Tables, find_duplicate_keys, union_all
from sponsorlens.operators.hot_keys import join_key_aggregates

# Each table's name column and, if any, the parent key within which names should be unique.
NAME_SCOPES = {
    "creators": ("creator_name",),
    "parent_companies": ("company_name",),
    "brands": ("brand_name", "company_id"),
    "campaigns": ("campaign_name", "brand_id"),
}


def find_duplicate_names(tables: Tables) -> DataFrame:
    """Return duplicate names within each table and parent. Null names are treated as equal."""
    return union_all(
        find_duplicate_keys(tables[table], scope)
        .withColumnsRenamed(dict(zip(scope, ("name", "parent_id"))))
        .withColumn("table_name", lit(table))
        for table, scope in NAME_SCOPES.items()
    ).select("table_name", "name", "parent_id", "row_count")


def filter_duplicate_name_rows(df: DataFrame, name_column: str) -> DataFrame:
    """Return rows whose non-null name appears more than once."""
    duplicates = join_key_aggregates(
        df,
        find_duplicate_keys(df, [name_column]).hint("merge"),
        [name_column],
        "left_semi",
    )
    # Rebalance because Spark won't split a skewed join partition if a later aggregation could reuse the partitioning.
    return duplicates.select(df.columns).hint("rebalance")


def count_collaborations_by_creator(collaborations: DataFrame) -> DataFrame:
    """Return `collab_count` for each non-null creator id in `collaborations`."""
    with_creator = collaborations.filter(isnotnull("creator_id"))
    return with_creator.groupBy("creator_id").agg(count("*").alias("collab_count"))


def count_brands_by_company(brands: DataFrame) -> DataFrame:
    """Return `brand_count` for each non-null company id in `brands`."""
    with_company = brands.filter(isnotnull("company_id"))
    return with_company.groupBy("company_id").agg(count("*").alias("brand_count"))


def build_creator_profiles(creators: DataFrame, collaborations: DataFrame) -> DataFrame:
    """Return the creators with their collaboration counts (zero if none), sorted by name."""
    return (
        creators.join(
            count_collaborations_by_creator(collaborations), "creator_id", "left"
        )
        .fillna(0, "collab_count")
        .orderBy(asc_nulls_last("creator_name"), "creator_id")
    )


def join_company_brands(companies: DataFrame, brands: DataFrame) -> DataFrame:
    """Return one row per company and brand, with `brand_count`. Companies without brands get a single row."""
    with_counts = companies.join(
        count_brands_by_company(brands), "company_id", "left"
    ).fillna(0, "brand_count")
    # Use an inner join plus a union: Spark can't split a left join skewed by a company with many brands.
    with_brands = join_key_aggregates(brands, with_counts, ["company_id"])
    return union_all([with_brands, with_counts.filter(col("brand_count") == 0)]).select(
        *with_counts.columns, "brand_id", "brand_name", "industry"
    )
