"""Exact column profiling for detecting data loss after a transfer."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bit_count,
    col,
    count,
    expr,
    inline,
    isnull,
    length,
    when,
    zeroifnull,
)
from pyspark.sql.types import DecimalType, StructField

from sponsorlens.operators.frames import Tables, create_literal_df, union_all

# Types with a lossless bigint encoding. Grouping by integers is much faster than grouping by strings.
_BIGINT_SQL_BY_TYPE = {
    "int": "bigint({})",
    "bigint": "{}",
    "boolean": "bigint({})",
    "date": "bigint(unix_date({}))",
    # Wall-clock microseconds. With a cast, times in a DST gap of the session time zone would collide with later ones.
    "timestamp_ntz": "(unix_date(date({0})) * 1440L + hour({0}) * 60 + minute({0})) * 60000000"
    " + bigint(extract(SECOND FROM {0}) * 1000000)",
}
_MAX_BIGINT_DIGITS = 18
_MICROS_PER_SECOND = 1_000_000
_BITS = 64


def profile_columns(tables: Tables) -> DataFrame:
    """Return row, null and distinct counts per table and column, plus total code points for strings.

    All columns are unpivoted to a common schema so that one aggregation covers them all, and partial
    aggregation collapses skewed values before the shuffle. Each range of 64 consecutive numbers, days or
    seconds is packed into a bitmap, so tasks don't hold one row per value for ids and timestamps.
    """
    columns = [(table, *column) for table, df in tables.items() for column in df.dtypes]
    column_indexes = {
        (table, name): index for index, (table, name, _) in enumerate(columns)
    }
    cells = union_all(
        df.select(
            inline(
                array(
                    *[
                        _encode_cell(column_indexes[table, field.name], field)
                        for field in df.schema
                    ]
                )
            )
        )
        for table, df in tables.items()
    )
    bit_position = f"pmod(whole div step, {_BITS})"
    is_null = isnull("base") & isnull("text")
    counts = (
        cells.groupBy(
            "place", expr(f"whole - {bit_position} * step").alias("base"), "text"
        )
        .agg(
            count("*").alias("row_count"),
            expr(f"bit_or(shiftleft(1L, int({bit_position})))").alias("bits"),
        )
        .groupBy("place")
        .agg(
            F.sum("row_count").alias("row_count"),
            F.sum(when(is_null, col("row_count"))).alias("null_count"),
            (zeroifnull(F.sum(bit_count("bits"))) + count("text")).alias(
                "distinct_count"
            ),
            F.sum(length("text") * col("row_count")).alias("total_chars"),
        )
    )
    column_metadata = create_literal_df(
        cells.sparkSession,
        [
            {
                "place": index,
                "table_name": table,
                "column_name": name,
                "is_text": data_type == "string",
            }
            for index, (table, name, data_type) in enumerate(columns)
        ],
        "place int, table_name string, column_name string, is_text boolean",
    )
    return (
        column_metadata.join(counts, "place", "left")
        .fillna(0)
        .withColumn("total_chars", when(col("is_text"), col("total_chars")))
        .drop("place", "is_text")
    )


def _encode_cell(column_index: int, field: StructField) -> Column:
    """Encode a value as a string (`text`) or a bigint (`whole`). `step` is the interval between bitmap positions."""
    column = f"`{field.name}`"
    data_type = field.dataType
    type_name = data_type.simpleString()
    bigint_sql = "bigint(NULL)"
    string_sql = "string(NULL)"
    if type_name in _BIGINT_SQL_BY_TYPE:
        bigint_sql = _BIGINT_SQL_BY_TYPE[type_name].format(column)
    elif (
        isinstance(data_type, DecimalType) and data_type.precision <= _MAX_BIGINT_DIGITS
    ):
        bigint_sql = f"bigint({column} * {10**data_type.scale}BD)"
    else:
        string_sql = f"string({column})"
    step = _MICROS_PER_SECOND if type_name == "timestamp_ntz" else 1
    return expr(
        f"struct({column_index} AS place, {bigint_sql} AS whole, {step} AS step, {string_sql} AS text)"
    )
