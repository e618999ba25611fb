"""Word tokenisation for batches of UTF-8 texts, without allocating a Python object per word."""

from typing import NamedTuple

import numpy as np
import pyarrow as pa
import xxhash

from sponsorlens.llm.arrays import binary_array, sizes_to_bounds

WHITE_SPACE = b" \t\n\v\f\r"


class Words(NamedTuple):
    """A tokenised batch. `starts` and `ends` are byte offsets; `bounds` holds text boundaries as word offsets."""

    values: pa.Array
    starts: np.ndarray
    ends: np.ndarray
    bounds: np.ndarray

    def numbers(self) -> np.ndarray:
        """Return a dictionary-encoded ID for each word. IDs are only comparable within this batch."""
        return self.values.dictionary_encode().indices.to_numpy()

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash for each word that is stable across batches."""
        encoded = self.values.dictionary_encode()
        vocab_hashes = np.fromiter(
            map(xxhash.xxh3_64_intdigest, encoded.dictionary.to_numpy(False)), np.uint64
        )
        return vocab_hashes[encoded.indices.to_numpy()]


def byte_mask(data: np.ndarray, byte_values: bytes) -> np.ndarray:
    """Return a boolean mask of the bytes in `data` that occur in `byte_values`."""
    lookup_table = np.zeros(256, np.uint8)
    lookup_table[list(byte_values)] = 1
    return np.frombuffer(data.tobytes().translate(lookup_table), bool)


def split_words(
    data: np.ndarray,
    bounds: np.ndarray,
    separators: bytes = WHITE_SPACE,
    cuts: np.ndarray | None = None,
) -> Words:
    """Split `data` into words at separator bytes, text boundaries and any extra offsets in `cuts`."""
    in_word = ~byte_mask(data, separators)
    continues_word = np.zeros(len(data) + 1, bool)
    np.logical_and(in_word[:-1], in_word[1:], out=continues_word[1:-1])
    continues_word[bounds if cuts is None else np.concatenate([bounds, cuts])] = False
    starts = np.flatnonzero(in_word & ~continues_word[:-1])
    ends = np.flatnonzero(in_word & ~continues_word[1:]) + 1
    word_bytes = np.frombuffer(data.tobytes().translate(None, separators), np.uint8)
    values = binary_array(word_bytes, sizes_to_bounds(ends - starts))
    return Words(values, starts, ends, np.searchsorted(starts, bounds))
