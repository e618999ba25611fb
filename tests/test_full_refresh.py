"""Tests for restarting the nightly full refresh and querying its output."""

from pathlib import Path

import pytest

from sponsorlens.plans import kpi_table
from sponsorlens.plans.adhoc import adhoc_kpi_sql
from sponsorlens.sources.warehouse import Warehouse
from tests.support.tables import build_source


def read_file_contents(folder):
    return {
        path: path.read_bytes() for path in Path(folder).rglob("*") if path.is_file()
    }


def test_adhoc_sql_resolves_cleaned_tables_with_standalone_kpi_table_and_from_own_output(
    spark, tmp_path, output
):
    raw_path = build_source(tmp_path, creators=[{"niche": "gaming"}])
    kpi_path = str(tmp_path / "measured")
    kpi_table.kpi_summary(spark, raw_path, kpi_path)
    assert adhoc_kpi_sql(
        spark, kpi_path, statement="SELECT niche FROM kpi_summary"
    ).collect() == [("Gaming",)]
    statement = "SELECT c.niche, k.niche FROM creators AS c JOIN kpi_summary AS k USING (creator_id), products;"
    assert adhoc_kpi_sql(spark, [kpi_path, raw_path], output, statement).collect() == [
        ("Gaming", "Gaming")
    ]
    assert adhoc_kpi_sql(spark, output, kpi_path, statement).collect() == [
        ("Gaming", "Gaming")
    ]
    assert "creators" not in Warehouse(spark, kpi_path)
