"""Partition a corpus into small collections so that identical windows always land in the same one.

A suffix index only finds repeats within the text it indexes, and a corpus does not fit in one task.
Shuffling every window individually would move the text dozens of times. Instead:

1. Documents are hash-partitioned into shards of a few megabytes. Each window gets an *anchor* (its
   minimizer): the smallest hash among its half-length substrings. Identical windows share an
   anchor, as do most adjacent windows.
2. Shards emit their distinct anchors. If an anchor occurs only once, its windows are unique. Every
   other anchor gets a *route* (a partition key) derived from one of the text chunks that contain
   it, so that consecutive anchors of a duplicated passage mostly get the same route.
3. Shards extract *excerpts* (runs of windows with the same route), deduplicate them and shuffle
   them by route. To avoid skew, windows whose anchor is too frequent for one task are routed
   individually by their own hash.
4. A suffix index over each collection finds the repeated spans, which are sent back to their shards.

Hashes are only used for partitioning. Repeats are detected on the text itself, so results are exact.
"""

import math
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, GroupedData
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    lit,
    octet_length,
    pmod,
    struct,
    xxhash64,
    zeroifnull,
)
from pyspark.sql.pandas.types import from_arrow_schema, to_arrow_type
from pyspark.sql.types import StructType

from sponsorlens.llm import arrays, parcels
from sponsorlens.llm.workers import (
    as_bytes,
    passthrough_columns,
    ship_package,
    shuffle_partitions,
)

SHARD_BYTES = 2**22

SPANS_TYPE = pa.list_(pa.struct({"start": pa.int64(), "end": pa.int64()}))

# Units per chunk. Longer excerpts overlap less, but are less often identical and slower to index.
_CHUNK_SIZE = 64
_MAX_WINDOWS = 2 * _CHUNK_SIZE
_CACHED_UNITS = 2**15
_MAX_COUNT = 2**16 - 1
_ROW_BYTES = 64
_MIN_TASK_BYTES = 2**16

_UNIQUE, _COMMON, _FIRST_ROUTE = 0, 1, 2

_OCCURRENCE_DTYPE = np.dtype([("anchor", "<u4"), ("stretch", "<u2"), ("count", "<u2")])
_ROUTE_DTYPE = np.dtype([("anchor", "<u4"), ("route", "<u4")])
# `origin` is the start of the excerpt that a span was found in. An empty span is a *reference*: it marks
# a copy of that excerpt in the same document. An excerpt without text is a span passed back to its shard.
_SPAN_DTYPE = np.dtype([("start", "<u4"), ("end", "<u4"), ("origin", "<u4")])
_EXCERPT_DTYPE = np.dtype(
    [*_SPAN_DTYPE.descr, ("doc_id", "<i8"), ("size", "<u4"), ("copies", "u1")]
)


class TextUnits(NamedTuple):
    """A shard's texts as a sequence of the units that windows are measured in, such as bytes or words."""

    bounds: np.ndarray
    hashes: Callable[[slice | np.ndarray], np.ndarray]
    byte_spans: Callable[[np.ndarray, np.ndarray], tuple[np.ndarray, np.ndarray]]


class ExcerptCollection(NamedTuple):
    """Distinct excerpts, each with the minimum `doc_id` it occurs in and whether it has duplicates."""

    texts: pa.Array
    first_doc_ids: np.ndarray
    has_copies: np.ndarray


@dataclass(frozen=True)
class RepeatMethod:
    """A deduplication strategy: how to split text into units, find repeats and remove them.

    `units` parses a shard's bytes and bounds. `find` returns the starts and ends of the spans to remove
    from each excerpt's first document, as unit offsets into the whole collection; in later documents
    the entire excerpt is removed. `remove` takes a shard's bytes, bounds and spans, and returns the
    columns of the `results` schema. `usual_unit_bytes` is only used for load balancing.
    """

    window: int
    usual_unit_bytes: int
    units: Callable[[np.ndarray, np.ndarray], TextUnits]
    find: Callable[[ExcerptCollection], tuple[np.ndarray, np.ndarray]]
    remove: Callable[[np.ndarray, np.ndarray, np.ndarray, np.ndarray], Sequence]
    results: pa.Schema


def remove_repeats(
    docs: DataFrame, method: RepeatMethod, shard_bytes: int = SHARD_BYTES
) -> DataFrame:
    """Remove repeats, replacing `text` with the method's result columns. Rows with a null `doc_id` are dropped."""
    if not 0 < method.window < 2**15:
        raise ValueError("The window must hold between 1 and 32,767 units")
    ship_package(docs.sparkSession)
    docs = docs.where(col("doc_id").isNotNull())
    total_bytes = (
        docs.agg(F.sum(zeroifnull(octet_length("text")) + _ROW_BYTES)).first()[0] or 0
    )
    num_partitions = min(
        shuffle_partitions(docs.sparkSession), 2 + total_bytes // _MIN_TASK_BYTES
    )
    num_shards = num_partitions * max(
        math.ceil(total_bytes / shard_bytes / num_partitions), 1
    )
    skew_threshold = (
        total_bytes
        // num_shards
        // (method.usual_unit_bytes * (_CHUNK_SIZE + method.window))
    )
    search = _RepeatSearch(
        method, num_shards, common=int(np.clip(skew_threshold, 64, _MAX_COUNT))
    )

    def repartition_and_group(df: DataFrame, id_col: str) -> GroupedData:
        """Partition by id so every task gets the same number of groups; hash partitioning would be skewed."""
        return df.repartitionById(num_partitions, id_col).groupBy(id_col)

    # All three consumers read the same columns, so Spark shuffles the texts only once.
    passthrough_cols = passthrough_columns(docs, "text", *method.results.names)
    sharded_df = docs.select(
        pmod(xxhash64("doc_id", "text"), lit(num_shards)).cast("int").alias("shard"),
        col("doc_id").cast("long"),
        as_bytes("text").alias("text"),
        struct(*passthrough_cols).alias("others"),
    )
    shards = repartition_and_group(sharded_df, "shard")

    def apply_per_recipient(messages_df: DataFrame, func: Callable) -> DataFrame:
        return repartition_and_group(messages_df, "recipient").applyInArrow(
            lambda table: func(table), parcels.SCHEMA
        )

    def apply_per_shard(
        messages_df: DataFrame, func: Callable, schema: StructType = parcels.SCHEMA
    ) -> DataFrame:
        cogrouped = shards.cogroup(repartition_and_group(messages_df, "recipient"))
        return cogrouped.applyInArrow(
            lambda shard, messages: func(_sort_shard(shard), messages), schema
        )

    occurrences_df = shards.applyInArrow(
        lambda shard: search.report_anchors(_sort_shard(shard)), parcels.SCHEMA
    )
    routes_df = apply_per_recipient(occurrences_df, search.choose_routes)
    excerpts_df = apply_per_shard(routes_df, search.cut_excerpts)
    spans_df = apply_per_recipient(excerpts_df, search.find_spans)
    schema = from_arrow_schema(method.results).add(
        "others", docs.select(passthrough_cols).schema
    )
    remove_spans = partial(
        search.remove_spans, others=to_arrow_type(schema["others"].dataType)
    )
    return apply_per_shard(spans_df, remove_spans, schema).select(
        "others.*", *method.results.names
    )


def summarise_spans(
    starts: np.ndarray, ends: np.ndarray, bounds: np.ndarray
) -> tuple[np.ndarray, pa.Array]:
    """Return each document's total span length and its spans as document-relative offsets. Spans must be merged."""
    span_bounds = np.searchsorted(starts, bounds)
    doc_starts = np.repeat(bounds[:-1], np.diff(span_bounds))
    spans = arrays.struct_array(start=starts - doc_starts, end=ends - doc_starts)
    return arrays.segment_sums(ends - starts, span_bounds), arrays.list_array(
        spans, span_bounds
    )


def remove_byte_spans(
    data: np.ndarray, bounds: np.ndarray, starts: np.ndarray, ends: np.ndarray
) -> pa.Array:
    """Return the texts with the given byte spans removed. Spans must be merged."""
    removed_before = arrays.sizes_to_bounds(ends - starts)[
        np.searchsorted(starts, bounds)
    ]
    return arrays.binary_array(
        data[~arrays.span_mask(starts, ends, len(data))], bounds - removed_before
    )


def _sort_shard(shard: pa.Table) -> pa.Table:
    """Sort a shard deterministically, so that offsets do not depend on shuffle order."""
    return shard.sort_by([("doc_id", "ascending"), ("text", "ascending")])


def _hash_to_routes(hashes: np.ndarray) -> np.ndarray:
    return np.maximum(arrays.splitmix64(hashes).astype(np.uint32), _FIRST_ROUTE)


def _min_by_group(
    values: np.ndarray, group_ids: np.ndarray, num_groups: int
) -> np.ndarray:
    minima = np.full(num_groups, np.iinfo(np.int64).max)
    np.minimum.at(minima, group_ids, values)
    return minima


def _resolve_span_references(records: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the starts and ends of a shard's spans, expanding each reference to the spans of its origin."""
    is_ref = records["start"] == records["end"]
    refs, spans = records[is_ref], records[~is_ref]
    spans = spans[np.argsort(spans["origin"])]
    lo, hi = np.searchsorted(spans["origin"], [refs["origin"], refs["origin"] + 1])
    origin_spans = spans[arrays.concat_ranges(lo, hi - lo)]
    shift = np.repeat(refs["start"] - refs["origin"], hi - lo)
    return np.append(spans["start"], origin_spans["start"] + shift), np.append(
        spans["end"], origin_spans["end"] + shift
    )


@dataclass(frozen=True)
class _RepeatSearch:
    """The five stages of the search. `count` is the number of shards, of anchor buckets and of collections.

    `common` is the hot-key threshold: an anchor that occurs this often would fill a collection by itself.
    """

    method: RepeatMethod
    count: int
    common: int

    def report_anchors(self, shard: pa.Table) -> pa.Table:
        starts, _, anchors = self._anchor_runs(
            self.method.units(*arrays.flatten_bytes(shard["text"]))
        )
        order = np.argsort(anchors)
        run_starts, counts = arrays.find_runs(anchors[order])
        distinct_anchors = anchors[order[run_starts]]
        occurrences = parcels.records(
            _OCCURRENCE_DTYPE,
            anchor=distinct_anchors,
            stretch=np.minimum.reduceat(starts[order], run_starts) // _CHUNK_SIZE,
            count=np.minimum(counts, _MAX_COUNT),
        )
        return parcels.pack(
            shard["shard"][0].as_py(),
            (distinct_anchors >> 32).astype(np.int32),
            occurrences,
        )

    def choose_routes(self, messages: pa.Table) -> pa.Table:
        shard_ids, occurrences = parcels.unpack(messages, _OCCURRENCE_DTYPE)
        order = np.argsort(occurrences["anchor"])
        run_starts, shard_counts = arrays.find_runs(occurrences["anchor"][order])
        totals = np.add.reduceat(
            occurrences["count"][order], run_starts, dtype=np.int64
        )
        chunk_routes = _hash_to_routes(
            shard_ids.astype(np.int64) << 16 | occurrences["stretch"]
        )
        anchor_routes = np.where(
            totals < self.common,
            np.minimum.reduceat(chunk_routes[order], run_starts),
            _COMMON,
        )
        routes = np.empty(len(occurrences), np.uint32)
        routes[order] = np.repeat(
            np.where(totals > 1, anchor_routes, _UNIQUE), shard_counts
        )
        is_repeated = routes != _UNIQUE
        assignments = parcels.records(
            _ROUTE_DTYPE,
            anchor=occurrences["anchor"][is_repeated],
            route=routes[is_repeated],
        )
        return parcels.pack(
            messages["recipient"][0].as_py(), shard_ids[is_repeated], assignments
        )

    def cut_excerpts(self, shard: pa.Table, messages: pa.Table) -> pa.Table:
        data, bounds = arrays.flatten_bytes(shard["text"])
        units = self.method.units(data, bounds)
        shard_id = shard["shard"][0].as_py()
        starts, ends, routes = self._excerpts(
            self._window_routes(units, messages), units.bounds
        )
        doc_ids = shard["doc_id"].to_numpy()[arrays.find_segments(units.bounds, starts)]

        text, text_to_id = data.tobytes(), {}
        byte_starts, byte_ends = units.byte_spans(starts, ends)
        id_iter = (
            text_to_id.setdefault(text[a:b], len(text_to_id))
            for a, b in zip(byte_starts.data, byte_ends.data)
        )
        excerpt_ids = np.fromiter(id_iter, np.int64, len(starts))
        first_idx = _min_by_group(
            np.arange(len(excerpt_ids)), excerpt_ids, len(text_to_id)
        )
        distinct = parcels.records(
            _EXCERPT_DTYPE,
            start=starts[first_idx],
            end=ends[first_idx],
            origin=starts[first_idx],
            doc_id=doc_ids[first_idx],
            size=(byte_ends - byte_starts)[first_idx],
            copies=np.minimum(np.bincount(excerpt_ids), 2),
        )

        # Duplicates are sent without text: those in a later document are removed, and the rest reference the first.
        in_later_doc = doc_ids > doc_ids[first_idx][excerpt_ids]
        origins = starts[first_idx][excerpt_ids]
        removal_starts, removal_ends = arrays.merge_spans(
            starts[in_later_doc], ends[in_later_doc], units.bounds
        )
        removals = parcels.records(
            _EXCERPT_DTYPE,
            start=removal_starts,
            end=removal_ends,
            origin=removal_starts,
        )
        is_ref = ~in_later_doc & (starts > origins)
        refs = parcels.records(
            _EXCERPT_DTYPE,
            start=starts[is_ref],
            end=starts[is_ref],
            origin=origins[is_ref],
        )
        local_spans = np.concatenate([removals, refs])
        return pa.concat_tables(
            [
                parcels.pack(
                    shard_id,
                    routes[first_idx] % self.count,
                    distinct,
                    pa.array(list(text_to_id), pa.large_binary()),
                ),
                parcels.pack(
                    shard_id, np.full(len(local_spans), shard_id), local_spans
                ),
            ]
        )

    def find_spans(self, messages: pa.Table) -> pa.Table:
        shard_ids, excerpts = parcels.unpack(messages, _EXCERPT_DTYPE)
        has_text = excerpts["size"] > 0
        encoded = parcels.unpack_texts(messages, excerpts[has_text]).dictionary_encode()
        excerpt_ids = encoded.indices.to_numpy()
        doc_ids = excerpts["doc_id"][has_text]
        first_doc_ids = _min_by_group(doc_ids, excerpt_ids, len(encoded.dictionary))
        sizes = _min_by_group(
            (excerpts["end"] - excerpts["start"])[has_text].astype(np.int64),
            excerpt_ids,
            len(first_doc_ids),
        )
        bounds = arrays.sizes_to_bounds(sizes)
        has_copies = np.bincount(excerpt_ids, excerpts["copies"][has_text]) > 1
        repeated_spans = self.method.find(
            ExcerptCollection(encoded.dictionary, first_doc_ids, has_copies)
        )
        starts, ends = arrays.merge_spans(*repeated_spans, bounds)

        # In an excerpt's first document, remove only the repeated spans. Elsewhere, remove the entire excerpt.
        in_first_doc = doc_ids == first_doc_ids[excerpt_ids]
        first_doc_idx = np.flatnonzero(has_text)[in_first_doc]
        excerpt_ids = excerpt_ids[in_first_doc]
        span_bounds = np.searchsorted(starts, bounds)
        span_counts = np.diff(span_bounds)[excerpt_ids]
        span_idx = arrays.concat_ranges(span_bounds[excerpt_ids], span_counts)
        shift = np.repeat(
            excerpts["start"][first_doc_idx] - bounds[excerpt_ids], span_counts
        )
        remaining_idx = np.delete(np.arange(len(excerpts)), first_doc_idx)
        source_idx = np.concatenate(
            [np.repeat(first_doc_idx, span_counts), remaining_idx]
        )
        spans = parcels.records(
            _SPAN_DTYPE,
            start=np.concatenate(
                [starts[span_idx] + shift, excerpts["start"][remaining_idx]]
            ),
            end=np.concatenate(
                [ends[span_idx] + shift, excerpts["end"][remaining_idx]]
            ),
            origin=excerpts["origin"][source_idx],
        )
        return parcels.pack(
            messages["recipient"][0].as_py(), shard_ids[source_idx], spans
        )

    def remove_spans(
        self, shard: pa.Table, messages: pa.Table, others: pa.DataType
    ) -> pa.Table:
        _, spans = parcels.unpack(messages, _SPAN_DTYPE)
        columns = self.method.remove(
            *arrays.flatten_bytes(shard["text"]), *_resolve_span_references(spans)
        )
        # Timestamps arrive in the session time zone and must be returned in UTC.
        return pa.table(list(columns), schema=self.method.results).append_column(
            "others", shard["others"].cast(others)
        )

    def _anchor_runs(
        self, units: TextUnits
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the first window, window count and anchor value of each anchor occurrence.

        An anchor's upper 32 bits identify the bucket that aggregates its counts.
        """
        window = self.method.window
        num_units = units.bounds[-1]
        ngram_size = max(window // 2 - 1, 1)
        minima = np.zeros(num_units, np.uint64)
        is_run_start = np.zeros(num_units + 1, bool)
        for start in range(0, num_units, _CACHED_UNITS):
            hashes = arrays.window_hashes(
                units.hashes(slice(start, start + _CACHED_UNITS + window - 1)),
                ngram_size,
            )
            block_minima = arrays.window_minima(hashes, window - ngram_size + 1)
            minima[start : start + len(block_minima)] = block_minima
            # Once the anchor slides out of the window, an equal one that follows is a new occurrence.
            is_run_start[start + 1 : start + 1 + len(block_minima)] = (
                block_minima == hashes[: len(block_minima)]
            )
        is_run_start[1:num_units] |= minima[1:] != minima[:-1]
        window_limits = np.maximum(units.bounds[1:] - window + 1, units.bounds[:-1])
        is_run_start[units.bounds] = is_run_start[window_limits] = True
        run_bounds = np.flatnonzero(is_run_start)
        within_doc = (
            run_bounds[:-1]
            < window_limits[arrays.find_segments(units.bounds, run_bounds[:-1])]
        )
        starts = run_bounds[:-1][within_doc]
        return (
            starts,
            np.diff(run_bounds)[within_doc],
            arrays.splitmix64(minima[starts]) % np.uint64(self.count << 32),
        )

    def _window_routes(self, units: TextUnits, messages: pa.Table) -> np.ndarray:
        bucket_ids, assignments = parcels.unpack(messages, _ROUTE_DTYPE)
        starts, sizes, anchors = self._anchor_runs(units)
        match_idx = pc.index_in(
            anchors,
            value_set=pa.array(
                bucket_ids.astype(np.uint64) << 32 | assignments["anchor"]
            ),
        )
        has_route = match_idx.is_valid().to_numpy(False)
        routes = np.full(units.bounds[-1], _UNIQUE, np.uint32)
        anchor_routes = assignments["route"][match_idx.drop_null().to_numpy()]
        routes[arrays.concat_ranges(starts[has_route], sizes[has_route])] = np.repeat(
            anchor_routes, sizes[has_route]
        )
        hot_windows = np.flatnonzero(routes == _COMMON)
        window = self.method.window
        span_starts, span_ends = arrays.merge_spans(
            hot_windows, hot_windows + window, units.bounds
        )
        covered_idx = arrays.concat_ranges(span_starts, span_ends - span_starts)
        hashes = arrays.window_hashes(units.hashes(covered_idx), window)
        routes[hot_windows] = _hash_to_routes(
            hashes[np.searchsorted(covered_idx, hot_windows)]
        )
        return routes

    def _excerpts(
        self, routes: np.ndarray, bounds: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the start, end and route of each excerpt. Long runs of one route are split into several excerpts."""
        starts = np.sort(
            np.concatenate([arrays.find_runs(routes)[0], bounds[bounds < len(routes)]])
        )
        sizes = np.diff(starts, append=len(routes))
        excerpt_counts = np.where(
            routes[starts] == _UNIQUE, 0, -(-sizes // _MAX_WINDOWS)
        )
        first_windows = (
            np.repeat(starts, excerpt_counts)
            + arrays.concat_ranges(0, excerpt_counts) * _MAX_WINDOWS
        )
        last_windows = (
            np.minimum(
                first_windows + _MAX_WINDOWS, np.repeat(starts + sizes, excerpt_counts)
            )
            - 1
        )
        return first_windows, last_windows + self.method.window, routes[first_windows]
