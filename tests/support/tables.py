"""Builders for small source datasets. All names in the tests are fictional."""

from collections.abc import Iterable, Mapping
from datetime import date, datetime
from decimal import Decimal
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from sponsorlens.schema import INPUT_TABLES

_ARROW_TYPES = {
    "bigint": pa.int64(),
    "int": pa.int32(),
    "string": pa.string(),
    "boolean": pa.bool_(),
    "date": pa.date32(),
    "timestamp_ntz": pa.timestamp("us"),
    "array<bigint>": pa.list_(pa.int64()),
    "array<string>": pa.list_(pa.string()),
    **{
        f"decimal({precision},2)": pa.decimal128(precision, 2)
        for precision in (3, 5, 10, 12)
    },
}
_PARSERS = {
    "date": date.fromisoformat,
    "timestamp_ntz": datetime.fromisoformat,
    "decimal": Decimal,
}

# One valid row per table. Together they form a clean dataset with one KPI row.
DEFAULT_ROWS = {
    "platforms": {"platform_id": 1, "platform_name": "Clipper"},
    "parent_companies": {
        "company_id": 1,
        "company_name": "Acorn Group",
        "founding_date": "2001-02-03",
    },
    "brands": {
        "brand_id": 1,
        "brand_name": "Acorn",
        "company_id": 1,
        "industry": "Tech",
    },
    "products": {"product_id": 1, "product_name": "Acorn One", "brand_id": 1},
    "creators": {
        "creator_id": 1,
        "creator_name": "Robin",
        "niche": "Gaming",
        "follower_count": 20_000,
        "post_count": 100,
    },
    "creator_platforms": {"creator_id": 1, "platform_id": 1},
    "campaigns": {
        "campaign_id": 1,
        "brand_id": 1,
        "product_id": 1,
        "campaign_name": "Launch",
        "campaign_type": "Sponsored Post",
        "campaign_goal": "Reach",
        "start_date": "2024-01-01",
        "end_date": "2024-01-31",
        "budget": "1000.00",
    },
    "collaborations": {
        "collaboration_id": 1,
        "campaign_id": 1,
        "creator_id": 1,
        "content_type": "Reel",
        "payment_amount": "700.00",
    },
    "collaboration_platforms": {"collaboration_id": 1, "platform_id": 1},
    "performance_metrics": {
        "arrival_id": 1,
        "collaboration_id": 1,
        "platform_id": 1,
        "metric_date": "2024-01-07",
        "impressions": 1000,
        "unique_reach": 0,
        "clicks": 0,
        "likes": 0,
        "shares": 0,
        "comments": 0,
        "is_verified": True,
        "received_at": "2024-01-08 06:00:00",
    },
    "creator_bookings": {
        "booking_id": 1,
        "campaign_id": 1,
        "creator_id": 1,
        "content_type": "Reel",
        "weight": "1.00",
        "pool_fraction": "0.70",
        "platform_names": ["Clipper"],
    },
    "csv_uploads": {
        "upload_id": 1,
        "target_table": "creators",
        "header_line": "creator_name",
        "record_line": "Kit",
    },
}


def write_table(path: Path, table: str, rows: Iterable[Mapping]) -> None:
    """Write one Parquet file. Dates, timestamps and decimals may be passed as strings; omitted values are null."""
    fields = INPUT_TABLES[table].fields

    def parse_value(value, data_type):
        parser = _PARSERS.get(data_type.partition("(")[0])
        return parser(value) if parser and isinstance(value, str) else value

    records = [
        {field.name: parse_value(row.get(field.name), field.type) for field in fields}
        for row in rows
    ]
    schema = pa.schema([(field.name, _ARROW_TYPES[field.type]) for field in fields])
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(pa.Table.from_pylist(records, schema), path)


def write_tables(folder: Path, tables: Mapping[str, Iterable[Mapping]]) -> str:
    """Write all input tables to a source folder and return its path. Omitted tables are written empty."""
    for name in INPUT_TABLES:
        write_table(
            folder / f"{name}.parquet" / "part-0.parquet", name, tables.get(name, [])
        )
    return str(folder)


def build_rows(table: str, overrides: Iterable[Mapping]) -> list[dict]:
    """Build one row per override from the table's default row. IDs default to a sequence starting at 1."""
    id_column = INPUT_TABLES[table].id_column
    return [
        {**DEFAULT_ROWS[table], id_column: row_id, **override}
        for row_id, override in enumerate(overrides, 1)
    ]


def build_source(folder: Path, **overrides: Iterable[Mapping]) -> str:
    """Write the default dataset with row overrides for the named tables, and return its path."""
    tables = {
        name: build_rows(name, overrides.get(name, [{}])) for name in DEFAULT_ROWS
    }
    return write_tables(folder / "source", tables)
