"""Batch large numbers of small records into one row per (sender, recipient) pair for shuffling.

Using one Spark row per record would take several times the space and far more time.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql.pandas.types import from_arrow_schema

from sponsorlens.llm.arrays import (
    binary_array,
    sizes_to_bounds,
    flatten_bytes,
    find_runs,
)

_ARROW_SCHEMA = pa.schema(
    {
        "recipient": pa.int32(),
        "sender": pa.int32(),
        "records": pa.binary(),
        "texts": pa.binary(),
    }
)
SCHEMA = from_arrow_schema(_ARROW_SCHEMA)


def records(dtype: np.dtype, **fields: np.ndarray | int) -> np.ndarray:
    """Build a structured array from field values. Omitted fields default to zero."""
    record_array = np.zeros(len(next(iter(fields.values()))), dtype)
    for name, values in fields.items():
        record_array[name] = values
    return record_array


def pack(
    sender: int,
    recipients: np.ndarray,
    record_array: np.ndarray,
    texts: pa.Array | None = None,
) -> pa.Table:
    """Serialise records into one row per recipient.

    If `texts` is given, each record's `size` field must hold the byte length of its text.
    """
    order = np.argsort(recipients, kind="stable")
    starts, counts = find_runs(recipients[order])
    bounds = sizes_to_bounds(counts)
    packed_texts = pa.nulls(len(starts), pa.binary())
    if texts is not None:
        data, text_bounds = flatten_bytes(texts.take(order))
        packed_texts = binary_array(data, text_bounds[bounds])
    routing_columns = [recipients[order[starts]], np.full(len(starts), sender)]
    return pa.table(
        [*routing_columns, binary_array(record_array[order], bounds), packed_texts],
        schema=_ARROW_SCHEMA,
    )


def unpack(batches: pa.Table, dtype: np.dtype) -> tuple[np.ndarray, np.ndarray]:
    """Deserialise packed rows into parallel arrays of senders and records."""
    data, bounds = flatten_bytes(batches["records"])
    return np.repeat(
        batches["sender"].to_numpy(), np.diff(bounds) // dtype.itemsize
    ), data.view(dtype)


def unpack_texts(batches: pa.Table, record_array: np.ndarray) -> pa.Array:
    """Return the text of each unpacked record."""
    return binary_array(
        flatten_bytes(batches["texts"])[0], sizes_to_bounds(record_array["size"])
    )
