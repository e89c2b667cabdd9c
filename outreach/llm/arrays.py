"""NumPy views of Arrow batches, and helpers that bound memory usage within a task."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

_SLICE_BYTES = 1 << 19
_WINDOW_BYTES = 1 << 21
_KNOWN_BYTES = 1 << 24
_IDS = pa.list_(pa.int32())


def lengths_to_offsets(lengths) -> np.ndarray:
    """Return the start offset of each consecutive segment, followed by the final end offset."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def distinct(values: np.ndarray) -> np.ndarray:
    """Return the sorted distinct values. For hashes, sorting is much faster than `np.unique`."""
    ordered = np.sort(values)
    return np.concatenate([ordered[:1], ordered[1:][ordered[1:] != ordered[:-1]]])


def pack(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Pack array segments into binary values, which Spark transfers without per-element work."""
    byte_offsets = pa.array(offsets * values.itemsize).cast(pa.int32())
    buffers = [
        None,
        byte_offsets.buffers()[1],
        pa.py_buffer(np.ascontiguousarray(values)),
    ]
    return pa.Array.from_buffers(pa.binary(), len(offsets) - 1, buffers)


def unpack_column(
    column: pa.Array | pa.ChunkedArray, dtype=np.uint8
) -> tuple[np.ndarray, np.ndarray]:
    """Return the flat values and row offsets of a binary or string column. Nulls are empty rows."""
    filled = pc.fill_null(column.cast(pa.large_binary()), b"")
    if isinstance(filled, pa.ChunkedArray):
        filled = filled.combine_chunks()
    _, offsets_buffer, data = filled.buffers()
    offsets = np.frombuffer(offsets_buffer, np.int64)[
        filled.offset : filled.offset + len(filled) + 1
    ]
    values = np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]].view(dtype)
    return values, (offsets - offsets[0]) // values.itemsize


def iter_text_batches(
    texts: pa.Array, max_bytes: int = _SLICE_BYTES, max_rows: int | None = None
) -> Iterator[pa.Array]:
    """Yield consecutive batches of whole texts. A text over `max_bytes` gets its own batch."""
    offsets = lengths_to_offsets(pc.fill_null(pc.binary_length(texts), 0).to_numpy())
    start = 0
    while start < len(texts):
        rows_in_budget = (
            np.searchsorted(offsets, offsets[start] + max_bytes, "right") - 1 - start
        )
        batch_size = max(1, min(rows_in_budget, max_rows or rows_in_budget))
        yield texts.slice(start, batch_size)
        start += batch_size


class WordTokenCache:
    """Cache of token ids by word, which is cleared when it exceeds its size limit."""

    def __init__(self) -> None:
        self._words = pa.array([], pa.string())
        self._ids = pa.array([], _IDS)

    def ids(
        self, words: pa.Array, encode: Callable[[list[str]], list[list[int]]]
    ) -> pa.ListArray:
        """Return token ids for the distinct `words`, calling `encode` only on cache misses."""
        if self._words.nbytes + self._ids.nbytes > _KNOWN_BYTES:
            self._words, self._ids = self._words[:0], self._ids[:0]
        # Look up cached words in the input, so that the hash table is built on the smaller side.
        matches = pc.fill_null(pc.index_in(self._words, words), -1).to_numpy()
        cache_indices = np.full(len(words), -1)
        cache_indices[matches[matches >= 0]] = np.flatnonzero(matches >= 0)
        new_words = words.filter(cache_indices < 0)
        cache_indices[cache_indices < 0] = len(self._words) + np.arange(len(new_words))
        batches = iter_text_batches(new_words, max_rows=512)
        encoded = (pa.array(encode(batch.to_pylist()), _IDS) for batch in batches)
        self._ids = pa.concat_arrays([self._ids, *encoded])
        self._words = pa.concat_arrays([self._words, new_words])
        return self._ids.take(cache_indices)


def encode_by_segments(
    texts: pa.Array,
    find_boundaries: Callable[[np.ndarray, np.ndarray], np.ndarray],
    encode: Callable[[list[str]], list[list[int]]],
    earlier: WordTokenCache | None = None,
) -> Iterator[pa.ListArray]:
    """Yield batches of token ids per text in input order, encoding each distinct word only once.

    `find_boundaries` takes UTF-8 bytes and text offsets, and returns a mask of the bytes before
    which a text can be split without changing its token ids. `earlier` is a cache shared with other
    calls that use the same `encode`.
    """
    earlier = earlier or WordTokenCache()
    for window in iter_text_batches(texts, _WINDOW_BYTES):
        segments, batch_offsets = zip(
            *(
                _split_segments(batch, find_boundaries)
                for batch in iter_text_batches(window)
            )
        )
        segments = pa.chunked_array(segments).dictionary_encode()
        indices = pa.chunked_array(
            [chunk.indices for chunk in segments.chunks], pa.int32()
        )
        word_tokens = (
            earlier.ids(segments.chunk(0).dictionary, encode)
            if len(segments)
            else pa.array([], _IDS)
        )
        for offsets in batch_offsets:
            ids = word_tokens.take(indices[: offsets[-1]].combine_chunks())
            indices = indices[offsets[-1] :]
            yield pa.ListArray.from_arrays(ids.offsets.take(offsets), ids.values)
    # Python workers are reused across tasks and would otherwise retain the window's memory.
    pa.default_memory_pool().release_unused()


def _split_segments(
    texts: pa.Array, find_boundaries: Callable[[np.ndarray, np.ndarray], np.ndarray]
) -> tuple[pa.Array, np.ndarray]:
    """Split texts into zero-copy segments, and return them with each text's segment offsets."""
    data, offsets = unpack_column(texts)
    is_boundary = np.append(find_boundaries(data, offsets), True)
    is_boundary[offsets] = True
    starts = np.flatnonzero(is_boundary)
    return pack(data, starts).view(pa.string()), np.searchsorted(starts, offsets)
