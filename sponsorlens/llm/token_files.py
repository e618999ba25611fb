"""Store a tokenised corpus as flat files of unsigned integers that training loops can memory-map.

    <folder>/manifest.json     the token dtype, and the shards in order with their global token offsets
    <folder>/<shard>.tokens    the concatenated token ids of the shard's documents
    <folder>/<shard>.offsets   each document's start offset in that file, plus the final end offset (uint64)
    <folder>/<shard>.docs      each document's id (int64)

All numbers are little-endian and no file has a header. Token ids are 16-bit if the vocabulary allows.
"""

import json
import uuid
from collections.abc import Iterator
from contextlib import ExitStack
from functools import partial
from itertools import accumulate, chain
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyarrow.fs import LocalFileSystem
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, xxhash64
from pyspark.sql.pandas.types import from_arrow_schema

from sponsorlens.llm import arrays
from sponsorlens.llm.tokens import Encoding
from sponsorlens.llm.workers import as_bytes, resolve_filesystem, ship_package, slices
from sponsorlens.sources.files import SharedPath

MANIFEST = "manifest.json"

_TOKENS_PER_BATCH = 2**20
_DOCUMENT_SCHEMA = pa.schema(
    {
        "doc_id": pa.int64(),
        "start": pa.int64(),
        "n_tokens": pa.int64(),
        "ids": pa.binary(),
    }
)


class Shard(NamedTuple):
    """A shard's three files as arrays. Document `i` is `tokens[offsets[i]:offsets[i + 1]]`."""

    tokens: np.ndarray
    offsets: np.ndarray
    doc_ids: np.ndarray


def write_token_files(docs: DataFrame, folder: str, encoding: Encoding) -> dict:
    """Write the untruncated token ids of each `text` in ascending `doc_id` order, and return the manifest.

    Null text is treated as empty and gets only the end-of-document token. Rows that share a
    `doc_id` are all written, ordered by text hash. Rows with a null `doc_id` are dropped, other
    columns are ignored, and empty input produces a manifest with no shards.

    Each task attempt writes to unique file names, and the manifest is written last and lists only
    successful attempts, so a lost executor leaves at most orphaned files. Raises `FileExistsError`
    if the folder already has a manifest.
    """
    spark = docs.sparkSession
    manifest_path = SharedPath(spark, f"{folder}/{MANIFEST}")
    if manifest_path.exists():
        raise FileExistsError(f"{folder} already holds token files")
    dtype = "<u2" if encoding.largest_id < 2**16 else "<u4"
    write_partition = partial(
        _write_shard,
        uri=SharedPath(spark, folder).uri(),
        encoding=encoding,
        dtype=dtype,
    )
    shards = (
        docs.where(col("doc_id").isNotNull())
        .select(col("doc_id").cast("long"), as_bytes("text").alias("text"))
        .repartitionByRange("doc_id")
        .sortWithinPartitions("doc_id", xxhash64("text"))
        .mapInArrow(
            write_partition,
            "first_doc_id long, name string, n_docs long, n_tokens long",
        )
        .collect()
    )
    # There is at most one row per partition, so compute the prefix sums on the driver.
    shards.sort()
    base_offsets = accumulate((shard.n_tokens for shard in shards), initial=0)
    shard_entries = [
        shard.asDict() | {"base": base_offset}
        for shard, base_offset in zip(shards, base_offsets)
    ]
    manifest = {"dtype": dtype, "end_id": encoding.end_id, "shards": shard_entries}
    if not manifest_path.create_whole(json.dumps(manifest, indent=1)):
        raise FileExistsError(f"{folder} got token files from another job meanwhile")
    return manifest


def _write_shard(
    batches: Iterator[pa.RecordBatch], uri: str, encoding: Encoding, dtype: str
) -> Iterator[pa.RecordBatch]:
    if (first_batch := next(batches, None)) is None:
        return
    fs, folder = resolve_filesystem(uri)
    fs.create_dir(folder)
    first_doc_id = first_batch["doc_id"][0].as_py()
    name = f"from-{first_doc_id}-{uuid.uuid4().hex[:12]}"
    n_docs = 0
    n_tokens = 0
    with ExitStack() as stack:
        tokens_file, offsets_file, doc_ids_file = (
            stack.enter_context(fs.open_output_stream(f"{folder}/{name}.{extension}"))
            for extension in ("tokens", "offsets", "docs")
        )
        offsets_file.write(np.zeros(1, "<u8"))
        for batch in chain([first_batch], batches):
            doc_ids_file.write(batch["doc_id"].to_numpy().astype("<i8"))
            n_docs += len(batch)
            for row_slice in slices(batch["text"]):
                token_ids, bounds = encoding.encode(batch["text"][row_slice])
                tokens_file.write(token_ids.astype(dtype))
                offsets_file.write((n_tokens + bounds[1:]).astype("<u8"))
                n_tokens += len(token_ids)
    yield pa.RecordBatch.from_pylist(
        [
            {
                "first_doc_id": first_doc_id,
                "name": name,
                "n_docs": n_docs,
                "n_tokens": n_tokens,
            }
        ]
    )


def open_shard(uri: str, name: str, dtype: str) -> Shard:
    """Memory-map a shard's files, or read them into memory if the filesystem is not local."""
    fs, folder = resolve_filesystem(uri)
    open_file = pa.memory_map if isinstance(fs, LocalFileSystem) else fs.open_input_file

    def load_array(extension: str, item_dtype: str) -> np.ndarray:
        with open_file(f"{folder}/{name}.{extension}") as file:
            return np.frombuffer(file.read_buffer(), item_dtype)

    shard = Shard(
        load_array("tokens", dtype),
        load_array("offsets", "<u8"),
        load_array("docs", "<i8"),
    )
    if len(shard.offsets) != len(shard.doc_ids) + 1 or shard.offsets[-1] != len(
        shard.tokens
    ):
        raise OSError(f"The files of {name} in {uri} don't fit together")
    return shard


def read_token_files(spark: SparkSession, folder: str) -> DataFrame:
    """Read one row per document: `doc_id`, `start` (global token offset), `n_tokens`, and `ids` as uint32 bytes."""
    ship_package(spark)
    manifest = spark.sparkContext.broadcast(
        json.loads(SharedPath(spark, f"{folder}/{MANIFEST}").read_bytes())
    )
    uri = SharedPath(spark, folder).uri()
    num_shards = len(manifest.value["shards"])

    def read_shards(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for shard_idx in chain.from_iterable(
            batch["id"].to_pylist() for batch in batches
        ):
            entry = manifest.value["shards"][shard_idx]
            yield from _iter_document_batches(
                open_shard(uri, entry["name"], manifest.value["dtype"]), entry["base"]
            )

    return spark.range(num_shards, numPartitions=max(num_shards, 1)).mapInArrow(
        read_shards, from_arrow_schema(_DOCUMENT_SCHEMA)
    )


def _iter_document_batches(shard: Shard, base_offset: int) -> Iterator[pa.RecordBatch]:
    for start, n_docs in zip(
        *arrays.find_runs(shard.offsets[:-1] // _TOKENS_PER_BATCH)
    ):
        bounds = shard.offsets[start : start + n_docs + 1].astype(np.int64)
        token_ids = arrays.binary_array(
            shard.tokens[bounds[0] : bounds[-1]].astype("<u4"), bounds - bounds[0]
        )
        doc_ids = shard.doc_ids[start : start + n_docs]
        yield pa.record_batch(
            [doc_ids, base_offset + bounds[:-1], np.diff(bounds), token_ids],
            schema=_DOCUMENT_SCHEMA,
        )
