"""Word-level substring deduplication: remove long repeated sequences using prefix-partitioned suffix trees."""

from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from sponsorlens.llm import arrays, repeats
from sponsorlens.llm.suffix_tree import maximal_repeats
from sponsorlens.llm.words import split_words

WINDOW_WORDS = 35
GROUP_SUFFIXES = 2**14

_TYPICAL_WORD_BYTES = 6
_RESULT_SCHEMA = pa.schema(
    {
        "text": pa.string(),
        "n_words": pa.int64(),
        "n_removed": pa.int64(),
        "removed_spans": repeats.SPANS_TYPE,
    }
)


def remove_repeated_passages(
    docs: DataFrame,
    window: int = WINDOW_WORDS,
    group_suffixes: int = GROUP_SUFFIXES,
    shard_bytes: int = repeats.SHARD_BYTES,
) -> DataFrame:
    """Remove every sequence of `window` consecutive words that occurs more than once in the corpus.

    Words are split on ASCII whitespace and compared without normalisation. All occurrences are
    removed, including those within one document, and all are matched against the original input.
    `text` keeps its spacing, except for the whitespace after each removed word. Adds `n_words`,
    `n_removed` and `removed_spans` (zero-based word offsets, end exclusive), replacing any
    existing columns with these names.

    Null text becomes empty, and long text is never truncated. Rows that share a `doc_id` are
    separate documents, so duplicate rows remove each other's text. Rows with a null `doc_id` are
    dropped. `group_suffixes` and `shard_bytes` limit task memory and do not affect the result.
    """
    find = partial(_find, window=window, group_suffixes=group_suffixes)
    method = repeats.RepeatMethod(
        window,
        _TYPICAL_WORD_BYTES,
        _read_word_units,
        find,
        _remove_spans,
        _RESULT_SCHEMA,
    )
    return repeats.remove_repeats(docs, method, shard_bytes)


def _read_word_units(data: np.ndarray, bounds: np.ndarray) -> repeats.TextUnits:
    words = split_words(data, bounds)
    return repeats.TextUnits(
        words.bounds,
        words.hashes().__getitem__,
        lambda starts, ends: (words.starts[starts], words.ends[ends - 1]),
    )


def _find(
    collection: repeats.ExcerptCollection, window: int, group_suffixes: int
) -> tuple[np.ndarray, np.ndarray]:
    """Find repeated word spans. Excerpts with duplicates are indexed twice, which is enough to detect a repeat."""
    words = split_words(*arrays.flatten_bytes(collection.texts))
    symbols = words.numbers()
    sizes = np.diff(words.bounds)
    has_copies = collection.has_copies
    starts, ends = maximal_repeats(
        np.concatenate([symbols, symbols[np.repeat(has_copies, sizes)]]),
        arrays.sizes_to_bounds(np.concatenate([sizes, sizes[has_copies]])),
        window,
        group_suffixes,
    )
    return starts[starts < len(symbols)], ends[starts < len(symbols)]


def _remove_spans(
    data: np.ndarray, bounds: np.ndarray, starts: np.ndarray, ends: np.ndarray
) -> tuple:
    words = split_words(data, bounds)
    starts, ends = arrays.merge_spans(starts, ends, words.bounds)
    next_word_starts = np.append(words.starts, len(data))[ends]
    doc_ends = bounds[arrays.find_segments(words.bounds, starts) + 1]
    deduped = repeats.remove_byte_spans(
        data, bounds, words.starts[starts], np.minimum(next_word_starts, doc_ends)
    )
    return (
        deduped.view(pa.large_string()),
        np.diff(words.bounds),
        *repeats.summarise_spans(starts, ends, words.bounds),
    )
