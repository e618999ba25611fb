"""Word shingling, MinHash signatures, and Bayesian pruning of candidate pairs.

Pruning follows Satuluri and Parthasarathy, "Bayesian Locality Sensitive Hashing", 2012.
"""

import math
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from numpy.lib.stride_tricks import sliding_window_view

from sponsorlens.llm import arrays
from sponsorlens.llm.words import Words, split_words

NUM_HASHES = 256
HASH_BYTES = 2

# Number of hashes compared in each pruning step.
HASHES_PER_STEP = 32

_MULTIPLIERS = arrays.splitmix64(np.arange(NUM_HASHES)).astype(np.uint32) | 1
_SHINGLES_PER_BATCH = 4096


def _split_lowercase_words(texts: pa.Array) -> Words:
    strings = arrays.binary_array(*arrays.flatten_bytes(texts)).view(pa.large_string())
    return split_words(*arrays.flatten_bytes(pc.utf8_lower(strings)))


def _pad_short_texts(
    values: np.ndarray, bounds: np.ndarray, width: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Zero-pad short, non-empty texts to `width` words. Return the padded values, shingle starts and shingle counts."""
    lengths = np.diff(bounds)
    padding = np.where(lengths > 0, np.maximum(width - lengths, 0), 0)
    counts = np.maximum(lengths + padding - width + 1, 0)
    starts = arrays.concat_ranges(
        arrays.sizes_to_bounds(lengths + padding)[:-1], counts
    )
    return np.insert(values, np.repeat(bounds[1:], padding), 0), starts, counts


def signatures(texts: pa.Array, width: int) -> tuple[np.ndarray, pa.Array]:
    """Return each text's shingle count and MinHash signature. Only 16 bits of each minimum hash are kept."""
    words = _split_lowercase_words(texts)
    hashes, starts, counts = _pad_short_texts(words.hashes(), words.bounds, width)
    shingles = (
        arrays.splitmix64(arrays.window_hashes(hashes, width)[starts]).astype(np.uint32)
        | 1
    )
    text_offsets = arrays.sizes_to_bounds(counts)[:-1][counts > 0]
    min_hashes = np.empty((NUM_HASHES, len(text_offsets)), np.uint32)
    permuted = np.empty_like(shingles)
    for row, multiplier in zip(min_hashes, _MULTIPLIERS):
        np.minimum.reduceat(
            np.multiply(shingles, multiplier, out=permuted), text_offsets, out=row
        )
    signature_matrix = np.zeros((len(counts), NUM_HASHES), "<u2")
    signature_matrix[counts > 0] = min_hashes.T >> 1
    return counts, arrays.binary_array(
        signature_matrix.ravel(), np.arange(len(counts) + 1) * NUM_HASHES
    )


def probability_above_threshold(threshold: float, matches: int, compared: int) -> float:
    """Return the posterior probability that a pair's similarity reaches `threshold`, under a uniform prior.

    The posterior is a beta distribution, whose upper tail is a binomial sum.
    """
    trials = compared + 1
    return sum(
        math.comb(trials, n) * threshold**n * (1 - threshold) ** (trials - n)
        for n in range(matches + 1)
    )


@lru_cache(maxsize=16)
def fewest_matches(threshold: float, tolerance: float) -> list[int]:
    """Return the minimum match count after each step for the posterior probability to be at least `tolerance`."""
    return [
        next(
            (
                n
                for n in range(compared)
                if probability_above_threshold(threshold, n, compared) >= tolerance
            ),
            compared,
        )
        for compared in range(HASHES_PER_STEP, NUM_HASHES + 1, HASHES_PER_STEP)
    ]


def prune_candidates(
    signature_matrix: np.ndarray,
    left: np.ndarray,
    right: np.ndarray,
    threshold: float,
    tolerance: float,
) -> tuple[np.ndarray, np.ndarray]:
    """Return the row pairs whose probability of reaching `threshold` never falls below `tolerance`."""
    matches = np.zeros(len(left), np.int64)
    for start, min_matches in zip(
        range(0, NUM_HASHES, HASHES_PER_STEP), fewest_matches(threshold, tolerance)
    ):
        step_hashes = signature_matrix[:, start : start + HASHES_PER_STEP]
        matches += np.count_nonzero(step_hashes[left] == step_hashes[right], axis=1)
        is_candidate = matches >= min_matches
        left = left[is_candidate]
        right = right[is_candidate]
        matches = matches[is_candidate]
    return left, right


def exact_jaccard(
    texts: pa.Array, left: np.ndarray, right: np.ndarray, width: int
) -> np.ndarray:
    """Compute the exact Jaccard similarity of each row pair's shingle sets, using words rather than hashes."""
    if not len(left):
        return np.zeros(0)
    paired_rows = np.union1d(left, right)
    words = _split_lowercase_words(texts.take(paired_rows))
    word_ids, starts, counts = _pad_short_texts(
        words.numbers() + 1, words.bounds, width
    )
    shingles = sliding_window_view(word_ids, width)[starts]
    packed = arrays.binary_array(shingles.ravel(), np.arange(len(starts) + 1) * width)
    keys = np.sort(
        packed.dictionary_encode().indices.to_numpy().astype(np.int64) << 32
        | np.repeat(paired_rows, counts)
    )
    keys = keys[arrays.find_runs(keys)[0]]
    rows, (_, doc_frequencies) = keys & (2**32 - 1), arrays.find_runs(keys >> 32)
    set_sizes = np.bincount(rows, minlength=len(texts))

    # Count shared shingles by multiplying incidence matrices, which is cheap for dense groups.
    rows = rows[np.repeat(doc_frequencies > 1, doc_frequencies)]
    doc_frequencies = doc_frequencies[doc_frequencies > 1]
    columns = np.repeat(np.arange(len(doc_frequencies)), doc_frequencies)
    (left_rows, left_idx), (right_rows, right_idx) = (
        np.unique(side, return_inverse=True) for side in (left, right)
    )
    shared_counts = np.zeros((len(left_rows), len(right_rows)))
    for start in range(0, len(doc_frequencies), _SHINGLES_PER_BATCH):
        batch = slice(*np.searchsorted(columns, [start, start + _SHINGLES_PER_BATCH]))
        incidence = np.zeros(
            (len(texts), min(_SHINGLES_PER_BATCH, len(doc_frequencies) - start)),
            np.float32,
        )
        incidence[rows[batch], columns[batch] - start] = 1
        shared_counts += incidence[left_rows] @ incidence[right_rows].T
    intersection_sizes = shared_counts[left_idx, right_idx]
    return intersection_sizes / (
        set_sizes[left] + set_sizes[right] - intersection_sizes
    )
