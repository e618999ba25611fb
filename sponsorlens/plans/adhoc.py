"""Ad hoc SQL queries over the KPI table and the ten cleaned tables."""

from collections.abc import Mapping

from pyspark.errors import ParseException
from pyspark.sql import DataFrame, SparkSession

from sponsorlens.operators.frames import Tables
from sponsorlens.plans.refresh import STAGES, is_refreshed
from sponsorlens.schema import SCHEMA_TABLES
from sponsorlens.session import create_child_session
from sponsorlens.sources.insertions import open_with_output
from sponsorlens.sources.kpi_store import KPI_TABLE, read_stored_kpi
from sponsorlens.sources.tables import Source

# Default query: compare product campaigns with brand campaigns, which no built-in report covers.
PRODUCT_FOCUS_SQL = """
    SELECT k.industry,
           p.product_id IS NOT NULL AS promotes_product,
           count(DISTINCT k.campaign_id) AS campaign_count,
           sum(k.impressions) AS total_impressions,
           sum(k.clicks) AS total_clicks,
           sum(k.revenue_generated) AS total_revenue
    FROM kpi_summary AS k
    JOIN campaigns AS c ON c.campaign_id = k.campaign_id
    LEFT JOIN products AS p ON p.product_id = c.product_id
    GROUP BY ALL
    ORDER BY ALL
"""


def adhoc_kpi_sql(
    spark: SparkSession,
    source: Source,
    output: str | None = None,
    statement: str = PRODUCT_FOCUS_SQL,
    parameters: Mapping[str, object] | None = None,
) -> DataFrame:
    """Run a SQL query with `kpi_summary` and the ten cleaned tables registered as temporary views.

    The output of `full_refresh` or a standalone KPI table is queried directly. Any other source,
    including an output modified since its refresh, first goes through the load, clean and measure
    stages into `output`. DDL and DML statements are rejected. `:name` markers are bound from
    `parameters`. The views are registered in a separate session to avoid shadowing the caller's.
    """
    session = create_child_session(spark)
    _require_query(session, statement)
    tables, warehouse = open_with_output(session, source, output)
    if is_refreshed(tables) or not any(name in tables for name in SCHEMA_TABLES):
        register_views(tables)
    else:
        for name in ("load", "clean", "measure"):
            with warehouse.release() as release:
                STAGES[name](release, tables)
        register_views(warehouse)
    return session.sql(statement, args=dict(parameters or {}))


def register_views(tables: Tables) -> None:
    """Register the stored tables as temporary views in their session, e.g. for use in a notebook."""
    read_stored_kpi(tables).createOrReplaceTempView(KPI_TABLE)
    for name in SCHEMA_TABLES:
        if name in tables:
            tables[name].createOrReplaceTempView(name)


def _require_query(spark: SparkSession, statement: str) -> None:
    """Validate that the statement parses as a single query, since `spark.sql` executes commands eagerly."""
    try:
        spark._jsparkSession.sessionState().sqlParser().parseQuery(
            statement.rstrip("; \t\r\n")
        )
    except ParseException as error:
        raise ValueError(f"Only a single query can be run: {error}") from None
