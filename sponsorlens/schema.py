"""Table schemas: columns, keys, foreign keys and check constraints.

The data files enforce none of these. Readers take column types from here, and
`operators.constraints` builds validation jobs from the rest.
"""

from collections.abc import Mapping
from dataclasses import dataclass, field


@dataclass(frozen=True)
class Field:
    """A column definition. For a foreign key, `parent` is the referenced table, whose id column has the same name."""

    name: str
    type: str
    required: bool = False
    max_length: int | None = None
    parent: str | None = None
    default: object = None
    generated: bool = False


@dataclass(frozen=True)
class Table:
    """A table schema and its constraints.

    `keys` lists the primary key, then any unique keys. A check is a SQL predicate that must
    not be false; null passes. `retired` lists removed columns that older files may still contain.
    """

    name: str
    fields: tuple[Field, ...]
    keys: tuple[tuple[str, ...], ...]
    checks: Mapping[str, str] = field(default_factory=dict)
    retired: tuple[str, ...] = ()

    @property
    def columns(self) -> list[str]:
        return [column.name for column in self.fields]

    @property
    def id_column(self) -> str:
        return self.fields[0].name

    @property
    def ddl(self) -> str:
        return ", ".join(f"{column.name} {column.type}" for column in self.fields)

    @property
    def foreign_keys(self) -> list[Field]:
        return [column for column in self.fields if column.parent]

    @property
    def is_link(self) -> bool:
        """Whether this is a junction table, containing only foreign keys."""
        return len(self.foreign_keys) == len(self.fields)

    def without_generated(self) -> "Table":
        """Return the schema without system-generated columns or the keys that use them."""
        user_fields = tuple(column for column in self.fields if not column.generated)
        names = {column.name for column in user_fields}
        keys = tuple(key for key in self.keys if names.issuperset(key))
        return Table(self.name, user_fields, keys, self.checks, self.retired)


def _id(name: str) -> Field:
    return Field(name, "bigint", required=True, generated=True)


def _foreign_key(name: str, parent: str, required: bool = True) -> Field:
    return Field(name, "bigint", required=required, parent=parent)


METRIC_KEY = ("collaboration_id", "platform_id", "metric_date")
ARRIVAL_ORDER = ("received_at", "arrival_id")

PLATFORMS = Table(
    "platforms",
    (
        _id("platform_id"),
        Field("platform_name", "string", required=True, max_length=50),
    ),
    keys=(("platform_id",), ("platform_name",)),
)

PARENT_COMPANIES = Table(
    "parent_companies",
    (
        _id("company_id"),
        Field("company_name", "string", required=True, max_length=100),
        Field("founding_date", "date"),
    ),
    keys=(("company_id",),),
    retired=("registration_number",),
)

BRANDS = Table(
    "brands",
    (
        _id("brand_id"),
        Field("brand_name", "string", required=True, max_length=100),
        _foreign_key("company_id", "parent_companies"),
        Field("industry", "string", max_length=80),
    ),
    keys=(("brand_id",), ("brand_name", "company_id")),
)

PRODUCTS = Table(
    "products",
    (
        _id("product_id"),
        Field("product_name", "string", required=True, max_length=100),
        _foreign_key("brand_id", "brands"),
    ),
    keys=(("product_id",),),
)

CREATORS = Table(
    "creators",
    (
        _id("creator_id"),
        Field("creator_name", "string", max_length=100),
        Field("niche", "string", max_length=80),
        Field("follower_count", "int"),
        Field("post_count", "int"),
    ),
    keys=(("creator_id",),),
    retired=("creator_handle",),
)

CREATOR_PLATFORMS = Table(
    "creator_platforms",
    (_foreign_key("creator_id", "creators"), _foreign_key("platform_id", "platforms")),
    keys=(("creator_id", "platform_id"),),
)

CAMPAIGNS = Table(
    "campaigns",
    (
        _id("campaign_id"),
        _foreign_key("brand_id", "brands"),
        _foreign_key("product_id", "products", required=False),
        Field("campaign_name", "string", required=True, max_length=150),
        Field("campaign_type", "string", max_length=80),
        Field("campaign_goal", "string", max_length=80),
        Field("start_date", "date"),
        Field("end_date", "date"),
        Field("budget", "decimal(12,2)"),
    ),
    keys=(("campaign_id",),),
    checks={"chk_campaign_dates": "end_date >= start_date"},
)

COLLABORATIONS = Table(
    "collaborations",
    (
        _id("collaboration_id"),
        _foreign_key("campaign_id", "campaigns"),
        _foreign_key("creator_id", "creators"),
        Field("content_type", "string", max_length=80),
        Field("payment_amount", "decimal(10,2)"),
    ),
    keys=(("collaboration_id",),),
)

COLLABORATION_PLATFORMS = Table(
    "collaboration_platforms",
    (
        _foreign_key("collaboration_id", "collaborations"),
        _foreign_key("platform_id", "platforms"),
    ),
    keys=(("collaboration_id", "platform_id"),),
)

# Raw daily metrics as received. The same metric key may be reported multiple times.
ARRIVALS = Table(
    "performance_metrics",
    (
        _id("arrival_id"),
        _foreign_key("collaboration_id", "collaborations"),
        _foreign_key("platform_id", "platforms"),
        Field("metric_date", "date", required=True),
        Field("impressions", "int"),
        Field("unique_reach", "int"),
        Field("clicks", "int"),
        Field("likes", "int"),
        Field("shares", "int"),
        Field("comments", "int"),
        Field("leads", "int"),
        Field("conversions", "int"),
        Field("revenue_generated", "decimal(12,2)"),
        Field("is_verified", "boolean", default=True),
        Field("lead_quality_score", "int"),
        Field("received_at", "timestamp_ntz", required=True, generated=True),
    ),
    keys=(METRIC_KEY,),
    checks={
        "chk_reach": "unique_reach <= impressions",
        "chk_clicks": "clicks <= impressions",
        "chk_likes": "likes <= impressions",
        "chk_lead_score": "lead_quality_score BETWEEN 0 AND 100",
    },
)

# User-facing daily metrics: one row per metric key, without the arrival metadata columns.
METRICS = ARRIVALS.without_generated()

# An alias for a source's metrics table, available only if the metrics have been loaded.
LOADED_METRICS = "loaded_metrics"

CREATOR_BOOKINGS = Table(
    "creator_bookings",
    (
        _id("booking_id"),
        _foreign_key("campaign_id", "campaigns"),
        _foreign_key("creator_id", "creators"),
        Field("content_type", "string", max_length=80),
        Field("weight", "decimal(5,2)", required=True),
        Field("pool_fraction", "decimal(3,2)"),
        Field("platform_names", "array<string>"),
    ),
    keys=(("booking_id",),),
    checks={"chk_weight": "weight > 0"},
)

CSV_UPLOADS = Table(
    "csv_uploads",
    (
        _id("upload_id"),
        Field("target_table", "string"),
        Field("header_line", "string"),
        Field("record_line", "string"),
    ),
    keys=(("upload_id",),),
)

# The ten tables that hold the campaign history, in dependency order (parents first).
SCHEMA_TABLES = {
    table.name: table
    for table in (
        PLATFORMS,
        PARENT_COMPANIES,
        BRANDS,
        PRODUCTS,
        CREATORS,
        CREATOR_PLATFORMS,
        CAMPAIGNS,
        COLLABORATIONS,
        COLLABORATION_PLATFORMS,
        ARRIVALS,
    )
}


def _derive_extra_table(table: Table, *extra_fields: Field) -> Table:
    return Table(f"extra_{table.name}", table.fields + extra_fields, table.keys)


# Another team's records, keyed by the schema table whose id space they share. Creator rows embed their platform ids.
EXTRA_TABLES = {
    PARENT_COMPANIES.name: _derive_extra_table(PARENT_COMPANIES),
    BRANDS.name: _derive_extra_table(BRANDS),
    CREATORS.name: _derive_extra_table(
        CREATORS, Field("platform_ids", "array<bigint>")
    ),
    COLLABORATIONS.name: _derive_extra_table(COLLABORATIONS),
}

# All tables a source folder may contain: the schema tables and the staging tables of pending inserts.
INPUT_TABLES = SCHEMA_TABLES | {
    table.name: table
    for table in (CREATOR_BOOKINGS, CSV_UPLOADS, *EXTRA_TABLES.values())
}
