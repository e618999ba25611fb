"""Byte-level deduplication: remove substrings seen in an earlier document, using column-wise suffix arrays."""

from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from sponsorlens.llm import arrays, repeats
from sponsorlens.llm.column_bwt import build_suffix_array
from sponsorlens.llm.workers import resolve_filesystem
from sponsorlens.sources.files import TemporaryFolder
from sponsorlens.sources.scratch import get_shared_folder

WINDOW_BYTES = 50

_BYTE_HASHES = arrays.splitmix64(np.arange(256))
_RESULT_SCHEMA = pa.schema(
    {
        "kept": pa.binary(),
        "n_bytes": pa.int64(),
        "n_removed": pa.int64(),
        "removed_spans": repeats.SPANS_TYPE,
    }
)


def remove_duplicate_bytes(
    docs: DataFrame,
    window: int = WINDOW_BYTES,
    work_folder: str | None = None,
    shard_bytes: int = repeats.SHARD_BYTES,
) -> DataFrame:
    """Remove every sequence of `window` consecutive bytes that also occurs in a document with a smaller id.

    Texts are read as UTF-8 and matched against the original input; the first document containing a
    substring keeps it. `text` is replaced by `kept`, the remaining bytes, which may be cut
    mid-character. Adds `n_bytes`, `n_removed` and `removed_spans` (merged byte ranges, end
    exclusive), replacing any existing columns with these names.

    Null text is treated as empty, and long text is never truncated. Rows that share a `doc_id` each
    get a result and are not deduplicated against each other. Rows with a null `doc_id` are dropped.

    Tasks stream their scratch files through the session's shared folder, unless `work_folder` gives
    the URI of faster storage. `shard_bytes` limits memory and does not affect the result.
    """
    spark = docs.sparkSession
    find = partial(
        _find,
        window=window,
        folder=work_folder or TemporaryFolder(spark, get_shared_folder(spark)).uri(),
    )
    return repeats.remove_repeats(
        docs,
        repeats.RepeatMethod(
            window, 1, _read_byte_units, find, _remove_spans, _RESULT_SCHEMA
        ),
        shard_bytes,
    )


def _read_byte_units(data: np.ndarray, bounds: np.ndarray) -> repeats.TextUnits:
    return repeats.TextUnits(
        bounds,
        lambda idx: _BYTE_HASHES.take(data[idx]),
        lambda starts, ends: (starts, ends),
    )


def _find(
    collection: repeats.ExcerptCollection, window: int, folder: str
) -> tuple[np.ndarray, np.ndarray]:
    """Find windows that also occur in an earlier document. Identical windows are adjacent in the suffix array."""
    data, bounds = arrays.flatten_bytes(collection.texts)
    suffix_array = build_suffix_array(data, bounds, *resolve_filesystem(folder))
    matches_previous = suffix_array.lcp >= window
    is_repeated = matches_previous | np.roll(matches_previous, -1)
    starts = suffix_array.starts[is_repeated]
    doc_ids = np.repeat(collection.first_doc_ids, np.diff(bounds))[starts]
    run_starts = np.flatnonzero(~matches_previous[is_repeated])
    min_doc_ids = np.repeat(
        np.minimum.reduceat(doc_ids, run_starts),
        np.diff(run_starts, append=len(starts)),
    )
    starts = np.sort(starts[doc_ids > min_doc_ids])
    return starts, starts + window


def _remove_spans(
    data: np.ndarray, bounds: np.ndarray, starts: np.ndarray, ends: np.ndarray
) -> tuple:
    starts, ends = arrays.merge_spans(starts, ends, bounds)
    deduped = repeats.remove_byte_spans(data, bounds, starts, ends)
    return deduped, np.diff(bounds), *repeats.summarise_spans(starts, ends, bounds)
