"""Detect benchmark questions and answers in training text with an Aho-Corasick scan."""

import math
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    coalesce,
    col,
    collect_list,
    expr,
    flatten,
    length,
    lit,
    pmod,
    sha2,
    size,
    sort_array,
    struct,
    xxhash64,
)

from sponsorlens.llm import arrays
from sponsorlens.llm.word_automaton import UNKNOWN, WordAutomaton
from sponsorlens.llm.words import Words, split_words
from sponsorlens.llm.workers import as_bytes, passthrough_columns, with_text_results
from sponsorlens.operators.hot_keys import join_key_aggregates

WINDOW_WORDS = 10

# An automaton uses about 30 bytes per byte of benchmark text and is broadcast to every executor.
AUTOMATON_TEXT_BYTES = 2**22

_SEPARATORS = bytes(code for code in range(128) if not chr(code).isalnum())
_SPAN_TYPE = pa.struct(
    {name: pa.int64() for name in ("first_word", "end_word", "first_byte", "end_byte")}
)
_RESULT_SCHEMA = pa.schema(
    {
        "n_words": pa.int64(),
        "item_ids": pa.list_(pa.string()),
        "hit_spans": pa.list_(_SPAN_TYPE),
    }
)

_MERGE_SPANS_SQL = """
    aggregate(sort_array(flatten(collect_list(hit_spans))), slice(first(hit_spans), 1, 0), (merged, span) ->
        CASE WHEN span.first_word <= try_element_at(merged, -1).end_word
        THEN array_append(slice(merged, 1, size(merged) - 1), named_struct(
            'first_word', element_at(merged, -1).first_word,
            'end_word', greatest(element_at(merged, -1).end_word, span.end_word),
            'first_byte', element_at(merged, -1).first_byte,
            'end_byte', greatest(element_at(merged, -1).end_byte, span.end_byte)))
        ELSE array_append(merged, span) END)
"""


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    window: int = WINDOW_WORDS,
    automaton_text_bytes: int = AUTOMATON_TEXT_BYTES,
) -> DataFrame:
    """Flag the words in each `text` covered by an n-gram of `window` words from a benchmark item.

    Words are runs of ASCII letters, digits and non-ASCII characters; only A-Z are lowercased.
    Items shorter than `window` must match in full. Adds or overwrites these columns:
    `n_words`; `n_hit`; `contaminated`; `item_ids`, sorted as strings; and `hit_spans`, the
    maximal runs of matched words with end-exclusive offsets into the original UTF-8 text.

    Each row is matched independently on its full text, regardless of other columns; null text has no
    words. Duplicate item IDs are listed once. Items with a null ID still match but are not listed.
    A benchmark larger than `automaton_text_bytes` is sharded, and the text is scanned once per shard.
    """
    items = benchmark.select(
        col("item_id").cast("string"), as_bytes("text").alias("text")
    )
    items = items.filter(length("text") > 0).distinct()
    total_bytes = items.agg(F.sum(length("text"))).first()[0] or 1
    shard_count = math.ceil(total_bytes / automaton_text_bytes)
    shards = [
        items.filter(pmod(xxhash64("item_id", "text"), lit(shard_count)) == shard_id)
        for shard_id in range(shard_count)
    ]
    scanned_docs = (
        _scan(docs, shards[0], window)
        if shard_count == 1
        else _scan_in_parts(docs, shards, window)
    )
    hit_word_count = expr(
        "aggregate(hit_spans, 0L, (total, span) -> total + span.end_word - span.first_word)"
    )
    return scanned_docs.withColumns(
        {"n_hit": hit_word_count, "contaminated": size("hit_spans") > 0}
    )


def _scan(docs: DataFrame, items: DataFrame, window: int) -> DataFrame:
    index = docs.sparkSession.sparkContext.broadcast(
        BenchmarkIndex(items.toArrow(), window)
    )
    return with_text_results(
        docs, "text", lambda texts: index.value.search(texts), _RESULT_SCHEMA
    )


def _scan_in_parts(docs: DataFrame, shards: list[DataFrame], window: int) -> DataFrame:
    """Scan once per shard and merge the hits. Hits depend only on the text, so its digest is the join key."""
    digest = sha2(coalesce(as_bytes("text"), lit(b"")), 256).alias("digest")
    scan_results = reduce(
        DataFrame.unionByName,
        [_scan(docs.select("text"), shard, window) for shard in shards],
    )
    hits = (
        scan_results.filter(size("hit_spans") > 0)
        .select(digest, "item_ids", "hit_spans")
        .distinct()
        .groupBy("digest")
        .agg(
            sort_array(array_distinct(flatten(collect_list("item_ids")))).alias(
                "all_items"
            ),
            expr(_MERGE_SPANS_SQL).alias("all_spans"),
        )
    )
    keyed_docs = docs.select(
        struct(*passthrough_columns(docs, *_RESULT_SCHEMA.names)).alias("row"),
        "text",
        digest,
    )
    docs_with_word_counts = _scan(keyed_docs, shards[0].limit(0), window).drop("text")
    return join_key_aggregates(docs_with_word_counts, hits, ["digest"], "left").select(
        "row.*",
        "n_words",
        coalesce("all_items", "item_ids").alias("item_ids"),
        coalesce("all_spans", "hit_spans").alias("hit_spans"),
    )


def _normalised_words(texts: pa.Array) -> tuple[Words, np.ndarray]:
    """Return the lowercased words and each text's byte bounds. Word offsets remain valid for the original texts."""
    data, bounds = arrays.flatten_bytes(texts)
    return (
        split_words(
            np.frombuffer(data.tobytes().lower(), np.uint8), bounds, _SEPARATORS
        ),
        bounds,
    )


class BenchmarkIndex:
    """An automaton over benchmark n-grams, with an inverted index from each n-gram to its source items."""

    def __init__(self, items: pa.Table, window: int):
        words, _ = _normalised_words(items["text"])
        encoded = words.values.dictionary_encode()
        lengths = np.diff(words.bounds)
        ngram_counts = np.maximum(lengths - window + 1, lengths > 0)
        self.vocabulary = encoded.dictionary
        self.automaton, patterns = WordAutomaton.build(
            encoded.indices.to_numpy(),
            arrays.concat_ranges(words.bounds[:-1], ngram_counts),
            np.repeat(np.minimum(lengths, window), ngram_counts),
        )
        self.item_ids = pc.unique(items["item_id"]).drop_null().sort()
        item_indices = np.repeat(
            pc.index_in(items["item_id"], self.item_ids).fill_null(-1).to_numpy(),
            ngram_counts,
        )
        self.pattern_items = np.unique(
            patterns[item_indices >= 0] << 32 | item_indices[item_indices >= 0]
        )

    def search(self, texts: pa.Array) -> tuple[np.ndarray, pa.Array, pa.Array]:
        """Return the word count, matched item IDs and hit spans for each text."""
        words, bounds = _normalised_words(texts)
        word_ids = (
            pc.index_in(words.values, self.vocabulary).fill_null(UNKNOWN).to_numpy()
        )
        ends, patterns = self.automaton.scan(word_ids)
        starts = ends - self.automaton.depths(patterns)
        rows = arrays.find_segments(words.bounds, starts)
        is_within_row = ends <= words.bounds[rows + 1]

        starts, ends = arrays.merge_spans(
            starts[is_within_row], ends[is_within_row], words.bounds
        )
        span_rows = arrays.find_segments(words.bounds, starts)
        spans = arrays.struct_array(
            first_word=starts - words.bounds[span_rows],
            end_word=ends - words.bounds[span_rows],
            first_byte=words.starts[starts] - bounds[span_rows],
            end_byte=words.ends[ends - 1] - bounds[span_rows],
        )
        hit_spans = arrays.list_array(spans, np.searchsorted(starts, words.bounds))
        return (
            np.diff(words.bounds),
            self._items(rows[is_within_row], patterns[is_within_row], len(texts)),
            hit_spans,
        )

    def _items(
        self, rows: np.ndarray, patterns: np.ndarray, row_count: int
    ) -> pa.Array:
        rows, patterns = np.divmod(np.unique(rows << 32 | patterns), 2**32)
        starts, ends = np.searchsorted(
            self.pattern_items, [patterns << 32, patterns + 1 << 32]
        )
        item_indices = (
            self.pattern_items[arrays.concat_ranges(starts, ends - starts)] % 2**32
        )
        rows, item_indices = np.divmod(
            np.unique(np.repeat(rows, ends - starts) << 32 | item_indices), 2**32
        )
        return arrays.list_array(
            self.item_ids.take(item_indices),
            np.searchsorted(rows, np.arange(row_count + 1)),
        )
