"""Word shingles of texts as sorted sets of 64-bit hashes."""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from outreach.llm.arrays import (
    distinct,
    lengths_to_offsets,
    iter_text_batches,
    unpack_column,
)

_DENSE_COLUMNS = 4096


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finaliser, a bijective hash of unsigned 64-bit integers."""
    values = (values ^ (values >> 30)) * 0xBF58476D1CE4E5B9
    values = (values ^ (values >> 27)) * 0x94D049BB133111EB
    return values ^ (values >> 31)


def iter_shingle_sets(texts: pa.Array, shingle_size: int) -> Iterator[np.ndarray]:
    """Yield the distinct hashes of each text's shingles of `shingle_size` words.

    A text with fewer words forms a single shingle. Words are split on ASCII whitespace, and ASCII
    letters are lowercased.
    """
    for batch in iter_text_batches(texts):
        word_hashes, word_offsets = _hash_words(batch)
        remaining_words = np.repeat(
            word_offsets[1:], np.diff(word_offsets)
        ) - np.arange(len(word_hashes))
        shingles = word_hashes.copy()
        for shift in range(1, shingle_size):
            shingles *= 0x9E3779B97F4A7C15
            shingles[:-shift] += word_hashes[shift:] * (
                remaining_words[:-shift] > shift
            )
        shingles = mix64(shingles)
        for start, end in pairwise(word_offsets.tolist()):
            yield distinct(
                shingles[start : min(end, max(start + 1, end - shingle_size + 1))]
            )


def _hash_words(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Hash every word in 8-byte chunks, returning the hashes and each text's offset into them."""
    data, offsets = unpack_column(pc.ascii_lower(texts))
    is_word_byte = (data != 0x20) & (data - 0x09 > 4)
    is_boundary = np.ones(len(data) + 1, bool)
    is_boundary[1:-1] = is_word_byte[1:] != is_word_byte[:-1]
    is_boundary[offsets] = True
    starts = np.flatnonzero(is_boundary[:-1] & is_word_byte)
    lengths = np.flatnonzero(is_boundary[1:] & is_word_byte) + 1 - starts

    uint64_windows = np.ndarray(
        len(data), "<u8", np.append(data, np.zeros(8, np.uint8)), strides=(1,)
    )
    chunk_counts = (lengths + 7) >> 3
    chunk_offsets = lengths_to_offsets(chunk_counts)
    word_idx = np.repeat(np.arange(len(starts)), chunk_counts)
    byte_offsets = (np.arange(len(word_idx)) - chunk_offsets[word_idx]) << 3
    remaining_bytes = (lengths[word_idx] - byte_offsets).view(np.uint64)
    chunks = uint64_windows[starts[word_idx] + byte_offsets] << (
        8 - np.minimum(remaining_bytes, 8) << 3
    )
    hashes = np.add.reduceat(mix64(chunks ^ mix64(remaining_bytes)), chunk_offsets[:-1])
    return mix64(hashes), np.searchsorted(starts, offsets)


def count_intersections(
    left: Sequence[np.ndarray], right: Sequence[np.ndarray]
) -> np.ndarray:
    """Return the matrix of pairwise intersection sizes between the `left` and `right` sets."""
    counts = np.zeros((len(left), len(right)), np.int64)
    if not counts.size:
        return counts
    unions = [distinct(np.concatenate(sets)) for sets in (left, right)]
    common = np.intersect1d(*unions, assume_unique=True)
    for left_block, right_block in zip(
        _iter_incidence_matrices(left, common), _iter_incidence_matrices(right, common)
    ):
        counts += (left_block @ right_block.T).astype(np.int64)
    return counts


def _iter_incidence_matrices(
    sets: Sequence[np.ndarray], members: np.ndarray
) -> Iterator[np.ndarray]:
    """Yield the incidence matrix of `sets` by sorted `members` in blocks of `_DENSE_COLUMNS`."""
    if not len(members):
        return
    values = np.concatenate(sets)
    order = np.argsort(values)
    rows = np.repeat(np.arange(len(sets)), [len(hash_set) for hash_set in sets])[order]
    columns = np.searchsorted(members, values[order])
    is_member = members.take(columns, mode="clip") == values[order]
    rows = rows[is_member]
    columns = columns[is_member]
    for start in range(0, len(members), _DENSE_COLUMNS):
        block_slice = slice(*np.searchsorted(columns, [start, start + _DENSE_COLUMNS]))
        matrix = np.zeros(
            (len(sets), min(_DENSE_COLUMNS, len(members) - start)), np.float32
        )
        matrix[rows[block_slice], columns[block_slice] - start] = 1
        yield matrix
