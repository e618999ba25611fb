"""Nearest-neighbour search by Euclidean distance: filter with binary codes, then rerank by exact distance.

Vectors are hash-partitioned into shards by id, so dense regions cannot skew a task, and each shard
is split into cells. The index is a DataFrame with one row per cell. Queries are batched into blocks,
and each (block, shard) pair forms a *tile* of bounded size that returns only its nearest neighbours.
"""

import io
import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    exists,
    explode,
    forall,
    lit,
    pmod,
    sequence,
    size,
    xxhash64,
)
from pyspark.sql.pandas.types import from_arrow_schema

from sponsorlens.llm import arrays, bit_codes
from sponsorlens.llm.cells import Cell, Search, make_cells
from sponsorlens.llm.workers import ship_package, shuffle_partitions
from sponsorlens.operators.frames import get_top_n_per_key

# Shards are replicated per query block and blocks per shard, so both are as large as a task can handle.
SHARD_BYTES = 2**25
QUERY_BLOCK_BYTES = 2**25
CELL_ROWS = 1024
MIN_CODE_BITS = 256

# Skip the exact distance when a vector's estimate exceeds the cutoff by this many standard errors.
# At 3.5, fewer than 1 in 4,000 true neighbours are missed.
CONFIDENCE = 3.5

_ROW_BYTES = 64
_MIN_SHARD_BYTES = 2**20
_SERIALISED_SCHEMA = pa.schema(
    {"part": pa.int32(), "dimension": pa.int32(), "content": pa.binary()}
)
_NEIGHBOUR_SCHEMA = pa.schema(
    {"query_id": pa.int64(), "vec_id": pa.int64(), "score": pa.float64()}
)


@dataclass(frozen=True)
class VectorIndex:
    """A sharded vector index, with the parameters needed to encode queries like the indexed vectors."""

    cells: DataFrame
    shard_count: int
    min_bits: int
    seed: int

    def search(
        self,
        queries: DataFrame,
        k: int = 10,
        confidence: float = CONFIDENCE,
        block_bytes: int = QUERY_BLOCK_BYTES,
    ) -> DataFrame:
        """Return each query's `k` nearest neighbours as `query_id`, `rank`, `vec_id` and `score`.

        The score is the exact distance in double precision, with ties broken by ascending id.
        Queries follow the same schema and validation rules as indexed vectors, and match only
        vectors with the same dimension and a different id.
        """
        if k < 1:
            raise ValueError("k must be at least 1")
        queries, estimated_bytes = _filter_valid_vectors(queries)
        block_count = max(math.ceil(estimated_bytes / block_bytes), 1)
        blocks = _group_by_id_hash(queries, block_count).applyInArrow(
            _serialise_queries, from_arrow_schema(_SERIALISED_SCHEMA)
        )
        replicated_blocks = blocks.withColumns(
            {"block": col("part"), "shard": _explode_range(self.shard_count)}
        )
        replicated_cells = self.cells.withColumns(
            {"shard": col("part"), "block": _explode_range(block_count)}
        )

        tile_id = col("block") * self.shard_count + col("shard")
        tile_count = block_count * self.shard_count
        search_tile = partial(
            _search_tile,
            k=k,
            confidence=confidence,
            min_bits=self.min_bits,
            seed=self.seed,
        )
        candidates = (
            _group_by_partition(replicated_cells, tile_id, tile_count)
            .cogroup(_group_by_partition(replicated_blocks, tile_id, tile_count))
            .applyInArrow(
                lambda cells, block: search_tile(cells, block),
                from_arrow_schema(_NEIGHBOUR_SCHEMA),
            )
        )
        ranked = get_top_n_per_key(candidates, ["query_id"], ["score", "vec_id"], k)
        return ranked.select("query_id", col("place").alias("rank"), "vec_id", "score")


def build_index(
    vectors: DataFrame,
    shard_bytes: int = SHARD_BYTES,
    cell_rows: int = CELL_ROWS,
    min_bits: int = MIN_CODE_BITS,
    seed: int = 0,
) -> VectorIndex:
    """Build an index of `embedding` keyed by `vec_id`; other columns are ignored.

    Drops rows with a null id, and vectors that are null, empty, all zero or contain a null or
    non-finite component. Vectors are deduplicated by id and dimension, keeping the
    lexicographically smallest. Empty input produces an index that returns no results.
    """

    def index_shard(shard: pa.Table) -> pa.Table:
        rows = [
            _serialise_arrays(shard, **cell._asdict())
            for ids, points in _split_by_dimension(shard)
            for cell in make_cells(
                ids,
                points,
                cell_rows,
                bit_codes.rotation(points.shape[1], min_bits, seed),
            )
        ]
        return pa.Table.from_pylist(rows, _SERIALISED_SCHEMA)

    ship_package(vectors.sparkSession)
    vectors, estimated_bytes = _filter_valid_vectors(vectors)
    min_shards = min(
        shuffle_partitions(vectors.sparkSession),
        1 + estimated_bytes // _MIN_SHARD_BYTES,
    )
    shard_count = max(math.ceil(estimated_bytes / shard_bytes), min_shards)
    cells = _group_by_id_hash(vectors, shard_count).applyInArrow(
        index_shard, from_arrow_schema(_SERIALISED_SCHEMA)
    )
    return VectorIndex(cells, shard_count, min_bits, seed)


def _filter_valid_vectors(vectors: DataFrame) -> tuple[DataFrame, int]:
    """Return the valid vectors and their estimated size in bytes, preserving single precision if used."""
    is_float32 = vectors.select("embedding").dtypes[0][1] == "array<float>"
    array_type, element_bytes = (
        ("array<float>", 4) if is_float32 else ("array<double>", 8)
    )
    vectors = vectors.select(
        col("vec_id").cast("long"), col("embedding").cast(array_type)
    ).dropna()
    estimated_bytes = (
        vectors.agg(
            F.sum(size("embedding").cast("long") * element_bytes + _ROW_BYTES)
        ).first()[0]
        or 0
    )
    is_finite = forall("embedding", lambda value: F.abs(value) < float("inf"))
    return (
        vectors.where(is_finite & exists("embedding", lambda value: value != 0)),
        estimated_bytes,
    )


def _explode_range(count: int) -> Column:
    return explode(sequence(lit(0), lit(count - 1)))


def _group_by_id_hash(vectors: DataFrame, partition_count: int) -> GroupedData:
    return _group_by_partition(
        vectors, pmod(xxhash64("vec_id"), lit(partition_count)), partition_count
    )


def _group_by_partition(
    df: DataFrame, partition_id: Column, partition_count: int
) -> GroupedData:
    """Repartition and group by explicit id, since size-based coalescing would put many groups in one task."""
    task_count = min(partition_count, shuffle_partitions(df.sparkSession))
    return (
        df.withColumn("part", partition_id.cast("int"))
        .repartitionById(task_count, "part")
        .groupBy("part")
    )


def _split_by_dimension(part: pa.Table) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield the sorted, deduplicated ids and their vectors for each vector dimension."""
    dimensions = pc.list_value_length(part["embedding"])
    for dimension in pc.unique(dimensions):
        rows = part.filter(pc.equal(dimensions, dimension))
        ids = rows["vec_id"].to_numpy()
        points = pc.list_flatten(rows["embedding"]).to_numpy().reshape(len(ids), -1)
        order = (
            np.argsort(ids)
            if len(np.unique(ids)) == len(ids)
            else np.lexsort([*points.T[::-1], ids])
        )
        unique_indices = order[arrays.find_runs(ids[order])[0]]
        yield ids[unique_indices], points[unique_indices]


def _serialise_arrays(part: pa.Table, **fields: np.ndarray) -> dict:
    buffer = io.BytesIO()
    np.savez(buffer, **fields)
    return {
        "part": part["part"][0].as_py(),
        "dimension": fields["points"].shape[1],
        "content": buffer.getvalue(),
    }


def _deserialise_arrays(table: pa.Table) -> Iterator[dict[str, np.ndarray]]:
    return (dict(np.load(io.BytesIO(content.as_py()))) for content in table["content"])


def _serialise_queries(block: pa.Table) -> pa.Table:
    rows = [
        _serialise_arrays(block, ids=ids, points=points)
        for ids, points in _split_by_dimension(block)
    ]
    return pa.Table.from_pylist(rows, _SERIALISED_SCHEMA)


def _search_tile(
    cells: pa.Table,
    block: pa.Table,
    k: int,
    confidence: float,
    min_bits: int,
    seed: int,
) -> pa.Table:
    batches = []
    for queries in _deserialise_arrays(block):
        dimension = queries["points"].shape[1]
        search = Search(
            queries["ids"],
            queries["points"],
            k,
            confidence,
            bit_codes.rotation(dimension, min_bits, seed),
        )
        search.visit(
            [
                Cell(**fields)
                for fields in _deserialise_arrays(
                    cells.filter(pc.field("dimension") == dimension)
                )
            ]
        )
        batches.append(pa.record_batch(list(search.found()), schema=_NEIGHBOUR_SCHEMA))
    return pa.Table.from_batches(batches, _NEIGHBOUR_SCHEMA)
