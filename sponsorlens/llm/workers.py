"""Utilities for Python code on executors: package distribution, batch sizing and shared file access."""

import io
import zipfile
from collections.abc import Callable, Iterator, Sequence
from importlib import resources
from threading import Lock
from urllib.parse import urlsplit

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyarrow.fs import FileSystem
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import array, arrow_udf, col, inline
from pyspark.sql.pandas.types import from_arrow_schema

from sponsorlens.llm.arrays import sizes_to_bounds, find_runs
from sponsorlens.sources.files import SharedPath, TemporaryFolder
from sponsorlens.sources.scratch import get_shared_folder

# Target slice size. Vectorised code needs tens of bytes of memory per byte of text.
SLICE_BYTES = 2**21

_shipped_to: set[str] = set()
_ship_lock = Lock()


def ship_package(spark: SparkSession) -> None:
    """Distribute this package to the executors, so it only needs to be installed on the driver."""
    sc = spark.sparkContext
    with _ship_lock:
        if sc.applicationId in _shipped_to:
            return
        buffer = io.BytesIO()
        with zipfile.ZipFile(buffer, "w") as archive:
            for name, source in _iter_source_files(
                resources.files("sponsorlens"), "sponsorlens"
            ):
                archive.writestr(name, source)
        path = f"{TemporaryFolder(spark, get_shared_folder(spark)).location}/sponsorlens-sources.zip"
        SharedPath(spark, path).write_bytes(buffer.getvalue())
        sc.addPyFile(path)
        _shipped_to.add(sc.applicationId)


def _iter_source_files(folder, prefix: str) -> Iterator[tuple[str, bytes]]:
    for child in folder.iterdir():
        if child.is_dir():
            yield from _iter_source_files(child, f"{prefix}/{child.name}")
        elif child.name.endswith(".py"):
            yield f"{prefix}/{child.name}", child.read_bytes()


def resolve_filesystem(uri: str) -> tuple[FileSystem, str]:
    """Resolve a directory's Hadoop URI to an Arrow filesystem and path, for use inside a task."""
    parts = urlsplit(uri)
    return FileSystem.from_uri(
        parts._replace(scheme="s3").geturl() if parts.scheme == "s3a" else uri
    )


def slices(texts: pa.Array, slice_bytes: int = SLICE_BYTES) -> Iterator[slice]:
    """Return contiguous row slices with about `slice_bytes` of text each. A single text is never split."""
    offsets = sizes_to_bounds(pc.binary_length(texts).fill_null(0).to_numpy())[:-1]
    return (
        slice(start, start + size)
        for start, size in np.column_stack(find_runs(offsets // slice_bytes))
    )


def quote_identifier(name: str) -> str:
    """Quote a column name so that Spark reads it literally, including any dots."""
    return "`" + name.replace("`", "``") + "`"


def passthrough_columns(df: DataFrame, *excluded: str) -> list[str]:
    """Return the quoted names of all columns except `excluded`, which must be given in lower case."""
    return [
        quote_identifier(name) for name in df.columns if name.lower() not in excluded
    ]


def as_bytes(text_col: str | Column) -> Column:
    """Cast a text column to UTF-8 bytes."""
    return (
        (col(text_col) if isinstance(text_col, str) else text_col)
        .cast("string")
        .cast("binary")
    )


def with_text_results(
    df: DataFrame,
    text_col: str | Column,
    batch_fn: Callable[[pa.Array], Sequence],
    schema: pa.Schema,
    slice_bytes: int = SLICE_BYTES,
) -> DataFrame:
    """Apply `batch_fn` to slices of `text_col` and add its output columns, replacing any of the same name."""
    ship_package(df.sparkSession)

    @arrow_udf(from_arrow_schema(schema))
    def text_results(texts: pa.Array) -> pa.Array:
        results = [
            batch_fn(texts[row_slice]) for row_slice in slices(texts, slice_bytes)
        ]
        batches = [pa.record_batch(list(columns), schema=schema) for columns in results]
        return pa.Table.from_batches(batches, schema).to_struct_array().combine_chunks()

    # Filters on a generator's output are never pushed below it, so the UDF runs once regardless of downstream use.
    return df.select(
        *passthrough_columns(df, *schema.names),
        inline(array(text_results(as_bytes(text_col)))),
    )


def shuffle_partitions(spark: SparkSession) -> int:
    """Return the session's configured number of shuffle partitions."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))
