"""Tests for looking up and deduplicating records that share a name."""

from sponsorlens.plans import checks, duplicates
from sponsorlens.sources.warehouse import Warehouse
from tests.support.tables import DEFAULT_ROWS, build_source, write_tables


def test_creator_profiles_filter_by_id_and_keep_zero_counts(spark, tmp_path):
    source = build_source(
        tmp_path, creators=[{}, {"creator_name": None}, {"creator_name": "Ada"}, {}]
    )
    profiles_df = duplicates.namesake_creators(spark, source, creator_ids=[1, 2, 3, 99])
    assert profiles_df.select("creator_id", "collab_count").collect() == [
        (3, 0),
        (1, 1),
        (2, 0),
    ]
    assert duplicates.collab_count_by_creator(
        spark, source, creator_ids=[1, 3]
    ).collect() == [(1, 1)]
    assert duplicates.namesake_creators(spark, source, creator_ids=[]).collect() == []


def test_company_lookup_filters_by_name_or_id(spark, tmp_path):
    source = build_source(
        tmp_path, parent_companies=[{}, {"company_name": "Birch"}], brands=[{}, {}]
    )

    def get_company_brands(**filters):
        brands_df = duplicates.namesake_company_brands(spark, source, **filters)
        return sorted(
            brands_df.select("company_id", "brand_count", "brand_id").collect()
        )

    assert get_company_brands(company_name="Acorn Group") == [(1, 2, 1), (1, 2, 2)]
    assert get_company_brands(company_ids=[2]) == [(2, 0, None)]
    assert duplicates.brand_count_by_company(
        spark, source, company_ids=[1, 2]
    ).collect() == [(1, 2)]


def test_merges_same_name_records_only_when_attributes_match(spark, tmp_path, output):
    source = build_source(
        tmp_path,
        creators=[
            {},
            {"niche": "gaming ", "follower_count": 21_000},
            {"niche": "Food"},
            {"follower_count": 900_000},
            {"follower_count": None},
            {"creator_name": None},
            {"creator_name": None},
        ],
        collaborations=[
            {},
            {"creator_id": 2},
            {"creator_id": 2},
            {"creator_id": 3},
            {"creator_id": None},
        ],
        creator_platforms=[{}, {}, {"creator_id": 2, "platform_id": 5}],
        parent_companies=[
            {},
            {},
            *[{"founding_date": day} for day in ("1999-01-01", None, None)],
        ],
        brands=[{}, {"company_id": 2, "brand_name": "Oak"}, {"company_id": 3}],
    )
    decisions_df = duplicates.merge_namesakes(spark, source, output)
    assert sorted(decisions_df.drop("name").collect()) == [
        ("creators", 1, "survivor", 1, 0),
        ("creators", 2, "merged", 1, 2),
        *[("creators", row_id, "distinct", row_id, 0) for row_id in (3, 4, 5)],
        ("parent_companies", 1, "survivor", 1, 0),
        ("parent_companies", 2, "merged", 1, 1),
        *[("parent_companies", row_id, "distinct", row_id, 0) for row_id in (3, 4, 5)],
    ]
    warehouse = Warehouse(spark, output)
    assert sorted(row.creator_id for row in warehouse["creators"].collect()) == [
        1,
        3,
        4,
        5,
        6,
        7,
    ]
    assert [
        row.creator_id for row in sorted(warehouse["collaborations"].collect())
    ] == [1, 1, 1, 3, None]
    assert sorted(warehouse["creator_platforms"].collect()) == [(1, 1), (1, 5)]
    assert [row.company_id for row in sorted(warehouse["brands"].collect())] == [
        1,
        1,
        3,
    ]


def test_merges_only_exact_duplicates_in_transitive_match_chain(spark, tmp_path):
    chain = [{"follower_count": round(10_000 * 1.09**step)} for step in range(55)]
    decisions_df = duplicates.merge_namesakes(
        spark, build_source(tmp_path, creators=[*chain, chain[7]])
    )
    assert decisions_df.filter("decision = 'merged'").select(
        "row_id", "surviving_id"
    ).collect() == [(56, 8)]


def run_creator_merge(spark, folder, counts):
    creators = [
        {"follower_count": followers, "post_count": posts}
        for followers, posts in counts
    ]
    decisions_df = duplicates.merge_namesakes(
        spark, build_source(folder, creators=creators)
    )
    return dict(
        decisions_df.filter("decision = 'merged'")
        .select("row_id", "surviving_id")
        .collect()
    )


def test_merges_large_cluster_around_anchor_despite_outlier(spark, tmp_path):
    near_duplicates = [
        (100_000 + 600 * step, 500 - 2 * step) for step in range(-15, 16)
    ]
    survivor_by_id = run_creator_merge(
        spark, tmp_path, [(100_000, 500), *near_duplicates, (118_000, 500)]
    )
    assert survivor_by_id == dict.fromkeys(range(2, 33), 1)


def test_records_outside_first_anchor_tolerance_form_separate_clusters(spark, tmp_path):
    counts = [
        (1000, 100),
        (1090, 100),
        (1150, 100),
        (1200, 105),
        (1000, 500),
        (1010, 510),
        (1000, 0),
        (1020, 0),
    ]
    assert run_creator_merge(spark, tmp_path, counts) == {2: 1, 4: 3, 6: 5, 8: 7}


def test_merges_dense_cluster_but_not_adjacent_match_chain(spark, tmp_path):
    near_duplicates = [(100_000 + 600 * step, 500) for step in range(-15, 16)]
    chain = [(round(100_000 * 1.09**step), 500) for step in range(2, 30)]
    survivor_by_id = run_creator_merge(
        spark, tmp_path, [(100_000, 500), *near_duplicates, *chain]
    )
    assert survivor_by_id == dict.fromkeys(range(2, 33), 1)


def test_merge_requires_similar_post_counts_and_reports_new_brand_conflicts(
    spark, tmp_path, output
):
    source = build_source(
        tmp_path,
        creators=[{"post_count": count} for count in (None, 100, 105, 500)],
        parent_companies=[{}, {}],
        brands=[{}, {"company_id": 2}, {"brand_name": "Oak"}, {"brand_name": "Oak"}],
    )
    merged_df = duplicates.merge_namesakes(spark, source, output).filter(
        "decision = 'merged' AND table_name = 'creators'"
    )
    assert merged_df.select("row_id", "surviving_id").collect() == [(3, 2)]
    conflicts_df = Warehouse(spark, output)["reports/brand_clashes"]
    assert sorted(conflicts_df.collect()) == [("Acorn", 1, 1, 1), ("Acorn", 1, 2, 2)]


def test_second_register_is_appended_and_deduplicated_by_normalized_name(
    spark, tmp_path, output
):
    tables = {name: [row] for name, row in DEFAULT_ROWS.items()}
    overrides = {
        "creator_name": " ROBIN\t",
        "follower_count": 25_000,
        "platform_ids": [1, 2, None],
    }
    robin = DEFAULT_ROWS["creators"] | overrides
    tables["extra_creators"] = [
        robin | {"creator_id": 50},
        robin | {"creator_id": 51, "creator_name": "Kit "},
    ]
    tables["extra_collaborations"] = [
        DEFAULT_ROWS["collaborations"] | {"collaboration_id": 60, "creator_id": 50}
    ]
    tables["extra_parent_companies"] = [
        DEFAULT_ROWS["parent_companies"] | {"company_id": row_id} for row_id in (1, 70)
    ]
    tables["extra_brands"] = [{"brand_id": 80, "brand_name": "Oak", "company_id": 70}]
    duplicates.merge_second_register(
        spark, write_tables(tmp_path / "source", tables), output
    )

    merged_tables = {
        name: sorted(df.collect()) for name, df in Warehouse(spark, output).items()
    }
    assert [row[:2] for row in merged_tables["creators"]] == [
        (1, "Robin"),
        (51, "Kit "),
    ]
    assert merged_tables["creator_platforms"] == [(1, 1), (1, 2), (51, 1), (51, 2)]
    assert [row.creator_id for row in merged_tables["collaborations"]] == [1, 1]
    assert [
        row.company_id
        for row in merged_tables["parent_companies"] + merged_tables["brands"]
    ] == [1, 1, 1]
