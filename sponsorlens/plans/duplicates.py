"""Jobs for inspecting and merging potential duplicate records."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array_compact, array_distinct, col, explode

from sponsorlens.operators import merging, namesakes
from sponsorlens.operators.frames import Tables
from sponsorlens.schema import EXTRA_TABLES
from sponsorlens.sources.insertions import open_with_output
from sponsorlens.sources.tables import Source, open_tables
from sponsorlens.sources.warehouse import Warehouse


def duplicate_names(spark: SparkSession, source: Source) -> DataFrame:
    """Find duplicate names among creators, companies, brands within a company and campaigns within a brand."""
    return namesakes.find_duplicate_names(open_tables(spark, source))


def namesake_creators(
    spark: SparkSession, source: Source, creator_ids: Sequence[int] | None = None
) -> DataFrame:
    """Return profiles and collaboration counts for creators with duplicate names, or for `creator_ids` if given."""
    tables = open_tables(spark, source)
    if creator_ids is None:
        creators = namesakes.filter_duplicate_name_rows(
            tables["creators"], "creator_name"
        )
    else:
        creators = _filter_by_ids(tables["creators"], "creator_id", creator_ids)
    return namesakes.build_creator_profiles(creators, tables["collaborations"])


def namesake_company_brands(
    spark: SparkSession,
    source: Source,
    company_name: str | None = None,
    company_ids: Sequence[int] | None = None,
) -> DataFrame:
    """Return the brands of companies with duplicate names, or of companies matching the given name or ids."""
    tables = open_tables(spark, source)
    companies = _filter_by_ids(tables["parent_companies"], "company_id", company_ids)
    if company_name is not None:
        companies = companies.filter(col("company_name") == company_name)
    elif company_ids is None:
        companies = namesakes.filter_duplicate_name_rows(companies, "company_name")
    return namesakes.join_company_brands(companies, tables["brands"])


def collab_count_by_creator(
    spark: SparkSession, source: Source, creator_ids: Sequence[int] | None = None
) -> DataFrame:
    """Count collaborations per creator id, optionally filtered to `creator_ids`."""
    collaborations = open_tables(spark, source)["collaborations"]
    return namesakes.count_collaborations_by_creator(
        _filter_by_ids(collaborations, "creator_id", creator_ids)
    )


def brand_count_by_company(
    spark: SparkSession, source: Source, company_ids: Sequence[int] | None = None
) -> DataFrame:
    """Count brands per company id, optionally filtered to `company_ids`."""
    brands = open_tables(spark, source)["brands"]
    return namesakes.count_brands_by_company(
        _filter_by_ids(brands, "company_id", company_ids)
    )


def _filter_by_ids(
    df: DataFrame, id_column: str, ids: Sequence[int] | None
) -> DataFrame:
    return df if ids is None else df.filter(col(id_column).isin(list(ids)))


def merge_namesakes(
    spark: SparkSession,
    source: Source,
    output: str | None = None,
    follower_tolerance: float = merging.FOLLOWER_TOLERANCE,
) -> DataFrame:
    """Merge duplicate creators and companies and remap the foreign keys that reference them.

    Creators must match on name, niche and, within the tolerance, follower and post counts. Companies
    must match on name and founding date. For each record with a duplicate name, returns the `decision`
    (merged, survivor or distinct), the `surviving_id` and the number of remapped collaborations or brands.
    The decisions are published with the five updated tables as an audit trail, and
    `reports/brand_clashes` lists the brands that now share a name within a company.
    """
    tables, warehouse = open_with_output(spark, source, output)
    return _merge_duplicates(tables, tables, warehouse, follower_tolerance)


def merge_second_register(
    spark: SparkSession,
    source: Source,
    output: str | None = None,
    follower_tolerance: float = 0.3,
) -> DataFrame:
    """Add another team's records from the `extra_` tables and deduplicate across both sources.

    The matching rules and output are the same as in `merge_namesakes`, except that name matching
    ignores case and extra whitespace, and the default tolerance is higher to allow for more drift.
    Extra rows whose id already exists in the schema table are treated as the same record and skipped.
    """
    tables, warehouse = open_with_output(spark, source, output)
    new_records = {
        name: tables[extra_table.name].join(
            tables[name].hint("merge"), extra_table.id_column, "left_anti"
        )
        for name, extra_table in EXTRA_TABLES.items()
    }
    platform_id = explode(array_distinct(array_compact("platform_ids"))).alias(
        "platform_id"
    )
    new_records["creator_platforms"] = new_records["creators"].select(
        "creator_id", platform_id
    )
    combined = {
        name: tables[name].unionByName(df.select(tables[name].columns))
        for name, df in new_records.items()
    }
    match_tables = {
        "creators": merging.with_normalised_name(combined["creators"], "creator_name"),
        "parent_companies": merging.with_normalised_name(
            combined["parent_companies"], "company_name"
        ),
    }
    return _merge_duplicates(combined, match_tables, warehouse, follower_tolerance)


def _merge_duplicates(
    tables: Tables,
    match_tables: Tables,
    warehouse: Warehouse,
    follower_tolerance: float,
) -> DataFrame:
    creator_decisions = merging.resolve_duplicate_creators(
        match_tables["creators"], tables["collaborations"], follower_tolerance
    )
    company_decisions = merging.resolve_duplicate_companies(
        match_tables["parent_companies"], tables["brands"]
    )
    with warehouse.release() as release:
        decisions = release.write(
            "reports/namesake_decisions",
            creator_decisions.unionByName(company_decisions),
        )
        merged = release.write_all(merging.apply_merges(tables, decisions))
        release.write(
            "reports/brand_clashes",
            merging.brand_clashes(tables["brands"], merged["brands"]),
        )
    return decisions
