"""Suffix array construction for a string collection, using a column-wise external-memory BWT.

Each round adds the next longer suffixes of every string to the collection's Burrows-Wheeler
transform (BWT) and updates the longest common prefixes (LCP) of adjacent suffixes. Both are stored in a
file that is only read and written sequentially, so a round needs memory for one block
and a few numbers per string and symbol (Bauer, Cox and Rosone, 2013; Cox, Garofalo, Rosone and Sciortino, 2016).

A symbol is a pair of bytes, which halves the number of passes over the file. To cover every suffix, each
string is read as two *chains* of symbols, starting at its first and second byte. In one of them
the last symbol is a single byte.

Each row of the file represents a suffix: the high bits hold the preceding symbol, the low bits its LCP in bytes.
"""

import uuid
from collections.abc import Generator, Iterable
from contextlib import ExitStack
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyarrow.fs import FileSystem

from sponsorlens.llm.arrays import sizes_to_bounds

BLOCK_ROWS = 2**17

# A byte is followed by either the end of its string or one of 256 byte values.
_SUCCESSOR_VALUES = 257
_LCP_BITS = 20


class SuffixArray(NamedTuple):
    """Start offsets of all non-empty suffixes in sorted order, and each suffix's LCP with its predecessor."""

    starts: np.ndarray
    lcp: np.ndarray


class _Alphabet(NamedTuple):
    """The first byte and byte width of each distinct symbol, in sorted order."""

    first_bytes: np.ndarray
    widths: np.ndarray


class _Insertions(NamedTuple):
    """One round's insert positions and LCP updates, in ascending row order."""

    rows: np.ndarray
    lcp_rows: np.ndarray
    lcp: np.ndarray


def build_suffix_array(
    data: np.ndarray,
    bounds: np.ndarray,
    files: FileSystem,
    folder: str,
    block_rows: int = BLOCK_ROWS,
) -> SuffixArray:
    """Build the suffix and LCP arrays of the non-empty strings concatenated in `data`.

    Temporary files are written to a new subfolder of `folder`, which is deleted afterwards.
    """
    sizes = np.diff(bounds)
    if not len(sizes):
        return SuffixArray(sizes, sizes)
    alphabet, symbol_ids = _encode_symbols(data, bounds)
    # A chain becomes active when the column index reaches its end, so all chains finish in the last round.
    padded_sizes = np.concatenate([sizes, sizes + 1])
    longest_first = np.argsort(-padded_sizes, kind="stable")
    starts = (np.tile(bounds[:-1], 2) + padded_sizes % 2)[longest_first]
    lengths = padded_sizes[longest_first] // 2
    work_dir = f"{folder}/transform-{uuid.uuid4().hex}"
    files.create_dir(work_dir)
    with ExitStack() as cleanup:
        cleanup.callback(files.delete_dir, work_dir)
        bwt, blocks = (
            _IncrementalBwt(
                files, work_dir, alphabet, np.min_scalar_type(sizes.max()), block_rows
            ),
            [],
        )
        chains = rows = symbols = np.zeros(0, np.int64)
        for column in range(lengths[0], -1, -1):
            new_chains = np.arange(
                len(chains), np.searchsorted(-lengths, -column, side="right")
            )
            insertions = bwt.locate(
                blocks, rows, empty_suffixes=len(chains) + len(new_chains)
            )
            chains = np.concatenate(
                [new_chains, chains.take(np.argsort(symbols, kind="stable"))]
            )
            rows = np.concatenate([new_chains, insertions.rows])
            symbols = symbol_ids.take(
                starts.take(chains) + 2 * (column - 1), mode="clip"
            )
            blocks = bwt.insert(insertions._replace(rows=rows), symbols)
            cleanup.callback(blocks.close)
        symbols, lcp = bwt.columns(blocks)
    return SuffixArray(
        _recover_suffix_starts(symbols, rows, starts, lengths), lcp[len(starts) :]
    )


def _encode_symbols(
    data: np.ndarray, bounds: np.ndarray
) -> tuple[_Alphabet, np.ndarray]:
    """Return the alphabet and the ID of the symbol that starts at each byte offset."""
    pairs = data.astype(np.int32) * _SUCCESSOR_VALUES
    pairs[:-1] += data[1:] + np.int32(1)
    pairs[bounds[1:] - 1] -= pairs[bounds[1:] - 1] % _SUCCESSOR_VALUES
    is_present = np.bincount(pairs) > 0
    first_bytes, successors = np.divmod(np.flatnonzero(is_present), _SUCCESSOR_VALUES)
    pair_to_id = (np.cumsum(is_present) - is_present).astype(
        np.min_scalar_type(len(first_bytes))
    )
    return _Alphabet(first_bytes, 1 + (successors > 0)), pair_to_id.take(pairs)


def _recover_suffix_starts(
    symbols: np.ndarray,
    full_chain_rows: np.ndarray,
    starts: np.ndarray,
    lengths: np.ndarray,
) -> np.ndarray:
    """Recover suffix start offsets by following each chain's LF mapping back to its row in `full_chain_rows`."""
    symbol_rows = np.delete(np.arange(len(symbols), dtype=np.int32), full_chain_rows)
    lf_mapping = np.zeros(len(symbols), np.int32)
    symbol_order = np.argsort(symbols.take(symbol_rows), kind="stable")
    lf_mapping[symbol_rows.take(symbol_order)] = np.arange(
        len(starts), len(symbols), dtype=np.int32
    )
    suffix_starts = np.zeros(len(symbols), np.int64)
    rows = np.arange(len(starts))
    ends = starts + 2 * lengths
    for length in range(1, lengths[0] + 1):
        rows = lf_mapping.take(rows[: np.searchsorted(-lengths, -length, side="right")])
        suffix_starts[rows] = ends[: len(rows)] - 2 * length
    return suffix_starts[len(starts) :]


class _IncrementalBwt:
    """The BWT and LCP values of the suffixes inserted so far, stored in one file per round."""

    def __init__(
        self,
        files: FileSystem,
        folder: str,
        alphabet: _Alphabet,
        lcp_dtype: np.dtype,
        block_rows: int,
    ):
        self._files = files
        self._folder = folder
        self._alphabet = alphabet
        self._block_rows = block_rows
        # The bits below the symbol hold the LCP in a file entry, or the row offset and a flag bit in a sort key.
        self._shift = max(8 * lcp_dtype.itemsize, (2 * block_rows - 1).bit_length())
        self._dtype = np.min_scalar_type(len(alphabet.widths) << self._shift)
        self._lcp_dtype = lcp_dtype
        self._low_bits = self._dtype.type(2**self._shift - 1)
        self._round = self._size = 0
        self._symbol_counts = np.zeros(len(alphabet.widths), np.int64)
        self._places = np.arange(block_rows, dtype=self._dtype) << 1
        self._minima = _RangeMinimumTable(block_rows, lcp_dtype)
        files.open_output_stream(self._path(0)).close()

    def columns(self, blocks: Iterable[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
        """Unpack the blocks into a symbol array and an LCP array."""
        entries = np.concatenate(list(blocks))
        symbols = (entries >> self._shift).astype(
            np.min_scalar_type(len(self._symbol_counts))
        )
        return symbols, entries.astype(self._lcp_dtype)

    def locate(
        self, blocks: Iterable[np.ndarray], rows: np.ndarray, empty_suffixes: int
    ) -> _Insertions:
        """Compute insert positions and LCP updates for the suffixes in `rows` with their symbols prepended.

        The n-th row containing a symbol maps to the n-th suffix starting with it (LF mapping). The LCP of
        two such adjacent suffixes is the symbol's width plus the minimum LCP between their source rows.
        """
        widths = self._alphabet.widths
        next_row = empty_suffixes + sizes_to_bounds(self._symbol_counts)[:-1]
        running_min_lcp = self._first_lcp() - widths
        new_rows, lcp_updates = [np.zeros(0, np.int64)], [np.zeros(0, np.int64)]
        for block_index, block in enumerate(blocks):
            block_slice = slice(
                *np.searchsorted(
                    rows,
                    [
                        block_index * self._block_rows,
                        (block_index + 1) * self._block_rows,
                    ],
                )
            )
            keys = self._by_symbol(
                block, rows[block_slice] - block_index * self._block_rows
            )
            lcp = block.astype(self._lcp_dtype)
            self._minima.load(lcp)

            # Inserting a suffix updates its own LCP and its successor's, which may come from a later block.
            is_new = (keys.astype(np.uint8) & 1).view(bool)
            is_first = np.append(True, keys[1:] ^ keys[:-1] > self._low_bits)
            is_changed = is_new | is_first
            is_changed[1:] |= is_new[:-1]
            changed = np.flatnonzero(is_changed)
            changed_keys = keys.take(changed)
            group_starts = np.flatnonzero(is_first.take(changed))
            symbols = (changed_keys >> self._shift).astype(np.int64)
            present_symbols = symbols.take(group_starts)
            first_indices = changed.take(group_starts)
            previous_rows = self._row_of(keys.take(changed - 1))
            last_rows = previous_rows.take(np.append(group_starts[1:], 0))
            previous_rows[group_starts] = -1
            min_lcp = self._minima.least(previous_rows + 1, self._row_of(changed_keys))
            min_lcp[group_starts] = np.minimum(
                min_lcp.take(group_starts), running_min_lcp.take(present_symbols)
            )
            next_row[present_symbols] -= first_indices
            target_rows = next_row.take(symbols) + changed
            new_rows.append(target_rows.compress(is_new.take(changed)))
            lcp_updates.append(
                target_rows << _LCP_BITS | min_lcp + widths.take(symbols)
            )

            running_min_lcp = np.minimum(running_min_lcp, lcp.min())
            running_min_lcp[present_symbols] = self._minima.least(
                last_rows + 1, len(block)
            )
            next_row[present_symbols] += np.append(first_indices[1:], len(block))
        # Each block's output is already sorted, and a stable sort merges sorted runs.
        new_rows, lcp_updates = (
            np.sort(np.concatenate(parts), kind="stable")
            for parts in (new_rows, lcp_updates)
        )
        return _Insertions(
            new_rows, lcp_updates >> _LCP_BITS, lcp_updates & (2**_LCP_BITS - 1)
        )

    def insert(
        self, insertions: _Insertions, symbols: np.ndarray
    ) -> Generator[np.ndarray, None, None]:
        """Write the next round's file, merging in the new rows and applying the LCP updates.

        Blocks are written lazily as they are consumed, so the next round's scan does not have to reread them.
        """
        self._round, self._size = self._round + 1, self._size + len(symbols)
        self._symbol_counts += np.bincount(symbols, minlength=len(self._symbol_counts))
        return self._copy(insertions, symbols)

    def _copy(
        self, insertions: _Insertions, symbols: np.ndarray
    ) -> Generator[np.ndarray, None, None]:
        shifted_symbols = symbols.astype(self._dtype) << self._shift
        lcp = insertions.lcp.astype(self._dtype)
        with (
            self._files.open_input_stream(self._path(self._round - 1)) as source,
            self._files.open_output_stream(self._path(self._round)) as target,
        ):
            for block_start in range(0, self._size, self._block_rows):
                block = np.empty(
                    min(self._block_rows, self._size - block_start), self._dtype
                )
                insert_slice = slice(
                    *np.searchsorted(
                        insertions.rows, [block_start, block_start + len(block)]
                    )
                )
                is_existing = np.ones(len(block), bool)
                offsets = insertions.rows[insert_slice] - block_start
                is_existing[offsets], block[offsets] = (
                    False,
                    shifted_symbols[insert_slice],
                )
                block[is_existing] = self._read(source, len(block) - len(offsets))
                update_slice = slice(
                    *np.searchsorted(
                        insertions.lcp_rows, [block_start, block_start + len(block)]
                    )
                )
                offsets = insertions.lcp_rows[update_slice] - block_start
                block[offsets] = (
                    block.take(offsets) & ~self._low_bits | lcp[update_slice]
                )
                target.write(block)
                yield block
        self._files.delete_file(self._path(self._round - 1))

    def _first_lcp(self) -> np.ndarray:
        """Return the LCP of the first suffix starting with each symbol, which is at most one byte."""
        present_symbols = np.flatnonzero(self._symbol_counts)
        lcp = np.zeros_like(self._symbol_counts)
        lcp[present_symbols[1:]] = (
            np.diff(self._alphabet.first_bytes[present_symbols]) == 0
        )
        return lcp

    def _by_symbol(self, block: np.ndarray, flagged_rows: np.ndarray) -> np.ndarray:
        """Return sorted keys that pack each row's symbol, its offset and a low bit set for `flagged_rows`."""
        keys = block & ~self._low_bits
        keys |= self._places[: len(block)]
        keys[flagged_rows] |= 1
        keys.sort()
        return keys

    def _row_of(self, keys: np.ndarray) -> np.ndarray:
        return ((keys & self._low_bits) >> 1).astype(np.int64)

    def _path(self, round_number: int) -> str:
        return f"{self._folder}/round-{round_number}"

    def _read(self, stream: pa.NativeFile, count: int) -> np.ndarray:
        return np.frombuffer(
            stream.read_buffer(count * self._dtype.itemsize), self._dtype, count
        )


class _RangeMinimumTable:
    """A sparse table that answers range minimum queries on a block using two overlapping power-of-two ranges."""

    def __init__(self, block_rows: int, dtype: np.dtype):
        self._table = np.empty(((block_rows + 1).bit_length(), block_rows + 1), dtype)
        self._levels = (np.frexp(np.arange(1, block_rows + 2))[1] - 1).astype(np.uint8)

    def load(self, values: np.ndarray) -> None:
        """Build the table from a block's values, appending a sentinel that cannot lower any minimum."""
        size = len(values) + 1
        self._table[0, : len(values)], self._table[0, len(values)] = (
            values,
            np.iinfo(values.dtype).max,
        )
        for level in range(size.bit_length() - 1):
            half_width = 2**level
            level_minima = self._table[level, :size]
            size = size - half_width
            np.minimum(
                level_minima[:size],
                level_minima[half_width:],
                out=self._table[level + 1, :size],
            )

    def least(self, first_rows: np.ndarray, last_rows: np.ndarray | int) -> np.ndarray:
        levels = self._levels.take(last_rows - first_rows).astype(np.int64)
        offsets = levels * self._table.shape[1]
        left_indices = offsets + first_rows
        right_indices = offsets + last_rows + 1 - (1 << levels)
        return np.minimum(
            self._table.take(left_indices), self._table.take(right_indices)
        ).astype(np.int64)
