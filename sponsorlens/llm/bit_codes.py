"""Binary vector quantization with error bounds (Gao and Long, "RaBitQ", 2024).

Each vector's residual from a centroid is normalised, randomly rotated and stored as sign bits.
Two scalars, the residual norm and the cosine similarity between the rotated residual and its sign
vector, then give an unbiased estimate of its inner product with any query, and an error bound.
"""

from functools import lru_cache
from typing import NamedTuple

import numpy as np

# Query components are quantized to this many bits and compared with the codes one bit plane at a time.
_QUERY_BITS = 4
_ROUNDING_TOLERANCE = 1e-9


class BinaryCodes(NamedTuple):
    """Sign bits packed into 64-bit words, residual norm and cosine similarity to the code, per vector."""

    bits: np.ndarray
    radii: np.ndarray
    alignments: np.ndarray


@lru_cache(maxsize=4)
def rotation(dimension: int, min_bits: int, seed: int) -> np.ndarray:
    """Return a random rotation matrix with at least `min_bits` output dimensions.

    The output dimension is rounded up to a multiple of 64. More bits reduce the quantization error.
    """
    num_bits = -(-max(dimension, min_bits) // 64) * 64
    q, r = np.linalg.qr(
        np.random.default_rng(seed).standard_normal((num_bits, dimension))
    )
    return (q * np.sign(np.diag(r))).T


def encode(residuals: np.ndarray, rotation_matrix: np.ndarray) -> BinaryCodes:
    """Quantize residuals (vectors minus their centroid) into binary codes."""
    norms, unit_vectors = _normalise_and_rotate(residuals, rotation_matrix)
    alignments = np.abs(unit_vectors).sum(axis=1) / np.sqrt(rotation_matrix.shape[1])
    return BinaryCodes(
        _pack_bits(unit_vectors > 0), norms, np.where(norms > 0, alignments, 1)
    )


def estimate_squared_distances(
    codes: BinaryCodes, query_residuals: np.ndarray, rotation_matrix: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return estimated squared distances and their standard errors, each shaped (queries, codes)."""
    num_bits = rotation_matrix.shape[1]
    query_norms, unit_vectors = _normalise_and_rotate(query_residuals, rotation_matrix)
    min_values = unit_vectors.min(axis=1, keepdims=True)
    step = np.ptp(unit_vectors, axis=1, keepdims=True) / (2**_QUERY_BITS - 1)
    quantized = np.rint(
        (unit_vectors - min_values) / np.where(step > 0, step, 1)
    ).astype(np.uint8)

    bit_dots = np.zeros((len(query_residuals), len(codes.bits)), np.int32)
    code_words = np.ascontiguousarray(codes.bits.T)
    for plane in reversed(range(_QUERY_BITS)):
        bit_dots *= 2
        for query_word, code_word in zip(
            _pack_bits(quantized >> plane & 1).T, code_words
        ):
            bit_dots += np.bitwise_count(query_word[:, None] & code_word)
    popcounts = np.bitwise_count(codes.bits).sum(axis=1, dtype=np.int32)
    signed_dots = step * (
        2 * bit_dots - quantized.sum(axis=1, keepdims=True, dtype=np.int32)
    ) + min_values * (2 * popcounts - num_bits)

    cosines = signed_dots / (np.sqrt(num_bits) * codes.alignments)
    std_errors = (
        np.sqrt(np.maximum(1 - codes.alignments**2, 0) / (num_bits - 1) + step**2 / 12)
        / codes.alignments
    )
    squared_norm_sums = query_norms[:, None] ** 2 + codes.radii**2
    cross_factors = 2 * query_norms[:, None] * codes.radii
    return (
        squared_norm_sums - cross_factors * cosines,
        cross_factors * std_errors + _ROUNDING_TOLERANCE * squared_norm_sums,
    )


def _normalise_and_rotate(
    residuals: np.ndarray, rotation_matrix: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    norms = np.linalg.norm(residuals, axis=1)
    return norms, residuals / np.where(norms > 0, norms, 1)[:, None] @ rotation_matrix


def _pack_bits(bits: np.ndarray) -> np.ndarray:
    return np.packbits(bits, axis=1).view(np.uint64)
