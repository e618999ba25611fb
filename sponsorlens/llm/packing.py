"""Pack tokenised documents into as few training sequences as possible, splitting only oversized documents."""

import math
from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    col,
    collect_list,
    expr,
    lit,
    monotonically_increasing_id,
    pmod,
    sort_array,
    struct,
    xxhash64,
)
from pyspark.sql.pandas.types import from_arrow_schema

from sponsorlens.llm import arrays, bins
from sponsorlens.llm.tokens import Encoding
from sponsorlens.llm.workers import as_bytes, passthrough_columns, ship_package, slices
from sponsorlens.sources.scratch import materialize

SEQUENCE_TOKENS = 4096

# Each group is packed by a single task and leaves about one sequence underfilled.
GROUP_PIECES = 2**14

_TARGET_FILL_RATIO = 0.99
_PLACEMENT_SCHEMA = pa.schema(
    dict.fromkeys(
        ("key", "doc_id", "piece", "length", "sequence_id", "offset", "fill"),
        pa.int64(),
    )
)
_PIECE_SCHEMA = pa.schema(
    {
        "doc_id": pa.int64(),
        "piece": pa.int32(),
        "start": pa.int64(),
        "length": pa.int64(),
        "ids": pa.binary(),
    }
)


def tokenize_and_split(
    docs: DataFrame, encoding: Encoding, capacity: int = SEQUENCE_TOKENS
) -> DataFrame:
    """Tokenise each `text` in full, then split it into pieces of `capacity` tokens plus any remainder.

    Returns `doc_id`, `piece` (zero-based), `start` (token offset in the document), `length`, and `ids`
    as little-endian uint32 bytes. Null text is treated as empty and yields a piece with only the end token.
    Rows are not deduplicated, rows with a null `doc_id` are dropped, and other columns are ignored.
    """

    def tokenize_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in (
            batch[row_slice] for batch in batches for row_slice in slices(batch["text"])
        ):
            token_ids, doc_bounds = encoding.encode(rows["text"])
            piece_counts = -(-np.diff(doc_bounds) // capacity)
            piece_indices = arrays.concat_ranges(0, piece_counts)
            piece_bounds = np.append(
                np.repeat(doc_bounds[:-1], piece_counts) + piece_indices * capacity,
                len(token_ids),
            )
            doc_ids = np.repeat(rows["doc_id"].to_numpy(), piece_counts)
            token_bytes = arrays.binary_array(
                token_ids.astype("<u4", copy=False), piece_bounds
            )
            yield pa.record_batch(
                [
                    doc_ids,
                    piece_indices,
                    piece_indices * capacity,
                    np.diff(piece_bounds),
                    token_bytes,
                ],
                schema=_PIECE_SCHEMA,
            )

    texts = docs.select(
        col("doc_id").cast("long"), as_bytes("text").alias("text")
    ).dropna(subset="doc_id")
    return texts.mapInArrow(tokenize_batches, from_arrow_schema(_PIECE_SCHEMA))


def pack_pieces(
    pieces: DataFrame, capacity: int = SEQUENCE_TOKENS, group_pieces: int = GROUP_PIECES
) -> DataFrame:
    """Assign each piece a `sequence_id` and an `offset` within it, replacing any columns with those names.

    Pieces are hash-partitioned into groups of about `group_pieces`, so the groups have similar
    length distributions. Underfilled sequences are then regrouped for a second pass of local
    search. Sequences have no gaps. Pieces of equal length are assigned in `doc_id` and `piece`
    order, so the result is reproducible.
    """
    ship_package(pieces.sparkSession)

    def pack_groups(
        df: DataFrame, hash_columns: list[str], group_ids: range
    ) -> DataFrame:
        group_id = group_ids.start + pmod(xxhash64(*hash_columns), lit(len(group_ids)))
        grouped = df.withColumn("group", group_id).groupBy("group")
        return grouped.applyInArrow(
            lambda group: _place(group, capacity), from_arrow_schema(_PLACEMENT_SCHEMA)
        )

    def get_group_count(df: DataFrame) -> int:
        return max(math.ceil(df.count() / group_pieces), 1)

    row = struct(*passthrough_columns(pieces, "sequence_id", "offset"))
    # Materialise the pieces to keep the generated join keys stable and avoid tokenising twice.
    keyed_pieces = materialize(
        pieces.select(monotonically_increasing_id().alias("key"), row.alias("row"))
    )
    group_count = get_group_count(keyed_pieces)
    lengths = keyed_pieces.select("key", "row.doc_id", "row.piece", "row.length")
    placements = pack_groups(lengths, ["doc_id", "piece"], range(group_count))
    if group_count > 1:
        placements = materialize(placements)
        is_underfilled = col("fill") < _TARGET_FILL_RATIO * capacity
        underfilled = placements.where(is_underfilled)
        repacked = pack_groups(
            underfilled,
            ["sequence_id"],
            range(group_count, group_count + get_group_count(underfilled)),
        )
        placements = placements.where(~is_underfilled).unionByName(repacked)
    return keyed_pieces.join(placements.hint("shuffle_hash"), "key").select(
        "row.*", "sequence_id", "offset"
    )


def _place(group: pa.Table, capacity: int) -> pa.Table:
    group = group.sort_by(
        [("doc_id", "descending"), ("piece", "descending"), ("key", "descending")]
    )
    indices_by_length = defaultdict(list)
    for index, length in enumerate(group["length"].to_pylist()):
        indices_by_length[length].append(index)
    if not all(length and 0 < length <= capacity for length in indices_by_length):
        raise ValueError(f"Every piece must hold between 1 and {capacity} tokens")
    packing = bins.improve_packing(_initial_bins(group, capacity), capacity)
    piece_counts = [len(sizes) for sizes in packing]
    piece_sizes = [size for sizes in packing for size in sizes]
    sequence_sizes = [sum(sizes) for sizes in packing]
    ordered_pieces = group.select(["key", "doc_id", "piece", "length"]).take(
        [indices_by_length[size].pop() for size in piece_sizes]
    )
    sequence_ids = np.repeat(
        (group["group"][0].as_py() << 32) + np.arange(len(packing)), piece_counts
    )
    offsets = arrays.sizes_to_bounds(piece_sizes)[:-1] - np.repeat(
        arrays.sizes_to_bounds(sequence_sizes)[:-1], piece_counts
    )
    return pa.table(
        [
            *ordered_pieces.columns,
            sequence_ids,
            offsets,
            np.repeat(sequence_sizes, piece_counts),
        ],
        schema=_PLACEMENT_SCHEMA,
    )


def _initial_bins(group: pa.Table, capacity: int) -> list[list[int]]:
    """Return piece lengths per sequence, from existing assignments or else by best-fit decreasing."""
    if "sequence_id" not in group.column_names:
        return bins.best_fit_decreasing(group["length"].to_pylist(), capacity)
    sequences = group.group_by("sequence_id", use_threads=False).aggregate(
        [("length", "list")]
    )
    return sorted(map(sorted, sequences["length_list"].to_pylist()))


def assemble_sequences(packed_pieces: DataFrame) -> DataFrame:
    """Return one row per sequence, with its concatenated `ids` and the `offset` and `doc_id` of its `pieces`."""
    return packed_pieces.groupBy("sequence_id").agg(
        expr("listagg(ids) WITHIN GROUP (ORDER BY offset)").alias("ids"),
        sort_array(collect_list(struct("offset", "doc_id", "piece"))).alias("pieces"),
    )
