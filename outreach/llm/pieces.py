"""SentencePiece encoding and decoding for unigram and BPE models.

Each text is normalised with the model's own normaliser. `PieceLattice` then segments each distinct
word once per batch. Texts are split into words only at boundaries that no piece spans, so the ids
match those from encoding the whole text.

Every operator returns one row per input row. A null text is treated as empty and has no ids.
"""

from __future__ import annotations

import re
import struct
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from itertools import pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from sentencepiece import SentencePieceProcessor

from outreach.llm.arrays import (
    encode_by_segments,
    lengths_to_offsets,
    iter_text_batches,
    unpack_column,
)
from outreach.llm.corpus import select_texts
from outreach.llm.piece_lattice import PieceLattice

# Piece type and model type enum values from the SentencePiece model format.
_NORMAL, _UNKNOWN, _CONTROL, _USER_DEFINED, _UNUSED, _BYTE = range(1, 7)
_UNIGRAM, _BYTE_PAIR = 1, 2
_SPACE_MARKER = "▁"
_INVALID_BYTE_REPLACEMENTS = dict.fromkeys(range(0xDC80, 0xDD00), "\ufffd")
_DECODE_BATCH_ROWS = 256


@dataclass(frozen=True)
class PieceModel:
    """A parsed SentencePiece model. It is serialized with tasks, so executors don't need the file.

    `pieces` holds the text (with space markers replaced by spaces), score and type of each id.
    """

    serialized: bytes
    pieces: tuple[tuple[str, float, int], ...]
    merges_pairs: bool
    adds_blank: bool

    @classmethod
    def load(cls, path: str) -> PieceModel:
        serialized = Path(path).read_bytes()
        sections = [
            (field_number, dict(_fields(body)))
            for field_number, body in _fields(serialized)
        ]
        pieces = tuple(
            (
                piece[1].decode().replace(_SPACE_MARKER, " "),
                struct.unpack("<f", piece.get(2, bytes(4)))[0],
                piece.get(3, _NORMAL),
            )
            for field_number, piece in sections
            if field_number == 1
        )
        specs = {
            (field_number, key): value
            for field_number, spec in sections
            for key, value in spec.items()
        }
        model_type = specs.get((2, 3), _UNIGRAM)
        whitespace_as_suffix = specs.get((2, 24), False)
        if model_type not in (_UNIGRAM, _BYTE_PAIR) or whitespace_as_suffix:
            raise ValueError(
                f"{path} is not a unigram or byte-pair model with leading blanks"
            )
        return cls(
            serialized, pieces, model_type == _BYTE_PAIR, bool(specs.get((3, 3), True))
        )

    def ids_of(self, *piece_types: int) -> dict[str, int]:
        return {
            text: id_
            for id_, (text, _, piece_type) in enumerate(self.pieces)
            if piece_type in piece_types
        }


def encode_texts(docs: DataFrame, model: PieceModel) -> DataFrame:
    """Encode texts and return `doc_id` and `ids`, using byte fallback if the model supports it.

    Texts are never truncated, and empty input produces no rows. As in SentencePiece, ties between
    segmentations go to the one with the longest final piece.
    """

    def encode_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return (batch.drop_columns("text") for batch in _encode_batches(batches, model))

    return select_texts(docs).mapInArrow(
        encode_partition, "doc_id bigint, ids array<int>"
    )


def decode_ids(encoded: DataFrame, model: PieceModel) -> DataFrame:
    """Decode `ids` and return `doc_id` and `text`.

    A null list is treated as empty, and null or out-of-range ids decode as the unknown piece.
    Control pieces produce no text, and invalid UTF-8 bytes become U+FFFD.
    """

    def decode_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        decode = _build_decoder(model)
        for batch in batches:
            for start in range(0, len(batch), _DECODE_BATCH_ROWS):
                rows = batch.slice(start, _DECODE_BATCH_ROWS)
                yield pa.record_batch(
                    {"doc_id": rows["doc_id"], "text": decode(rows["ids"])}
                )

    typed = encoded.selectExpr(
        "bigint(doc_id) AS doc_id", "CAST(ids AS array<int>) AS ids"
    )
    return typed.mapInArrow(decode_partition, "doc_id bigint, text string")


def encode_and_verify(docs: DataFrame, model: PieceModel) -> DataFrame:
    """Encode like `encode_texts`, adding `round_trips`: whether the ids decode to the original text.

    The round trip fails if normalisation changes the text or it contains the space marker, "▁".
    """

    def verify_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        decode = _build_decoder(model)
        for batch in _encode_batches(batches, model):
            round_trips = pc.equal(decode(batch["ids"]), batch["text"])
            yield batch.drop_columns("text").append_column("round_trips", round_trips)

    return select_texts(docs).mapInArrow(
        verify_partition, "doc_id bigint, ids array<int>, round_trips boolean"
    )


def _encode_batches(
    batches: Iterator[pa.RecordBatch], model: PieceModel
) -> Iterator[pa.RecordBatch]:
    normalize = SentencePieceProcessor(model_proto=model.serialized).normalize
    find_boundaries = _build_boundary_finder(model)
    encode_words = _build_word_encoder(model)
    for batch in batches:
        normalized_chunks = (
            pa.array(
                [
                    normalize(text).replace(_SPACE_MARKER, " ")
                    for text in chunk.to_pylist()
                ]
            )
            for chunk in iter_text_batches(batch["text"])
        )
        texts = pa.chunked_array(normalized_chunks, pa.string()).combine_chunks()
        row_offset = 0
        for ids in encode_by_segments(texts, find_boundaries, encode_words):
            yield batch.slice(row_offset, len(ids)).append_column("ids", ids)
            row_offset += len(ids)


def _build_boundary_finder(
    model: PieceModel,
) -> Callable[[np.ndarray, np.ndarray], np.ndarray]:
    """Build a function that marks character boundaries no piece spans, based on adjacent bytes."""
    can_split = np.ones((256, 256), bool)
    can_split[:, 0x80:0xC0] = False
    piece_ids = model.ids_of(_NORMAL, _USER_DEFINED)
    for left, right in {pair for piece in piece_ids for pair in pairwise(piece)}:
        can_split[left.encode()[-1], right.encode()[0]] = False
    if not model.ids_of(_BYTE):
        # Without byte fallback, a run of unknown characters is one piece, so split only before a
        # known character.
        can_split[
            :, [byte for byte in range(256) if byte > 127 or chr(byte) not in piece_ids]
        ] = False

    def find_boundaries(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        return can_split.take(np.roll(data, 1).astype(np.uint16) << 8 | data)

    return find_boundaries


def _build_word_encoder(model: PieceModel) -> Callable[[list[str]], list[list[int]]]:
    scores = {
        text: score for text, score, piece_type in model.pieces if piece_type == _NORMAL
    }
    lattice = (
        PieceLattice.for_merges if model.merges_pairs else PieceLattice.for_unigram
    )(scores)
    piece_ids, (unknown_id,) = (
        model.ids_of(_NORMAL, _USER_DEFINED),
        model.ids_of(_UNKNOWN).values(),
    )
    byte_ids = {
        _parse_byte_piece(text): id_ for text, id_ in model.ids_of(_BYTE).items()
    }
    symbols = sorted(model.ids_of(_USER_DEFINED), key=len, reverse=True)
    symbol_pattern = re.compile(f"({'|'.join(map(re.escape, symbols))})")

    def segment_around_symbols(word: str) -> Iterator[str]:
        for index, part in enumerate(symbol_pattern.split(word)):
            yield from [part] if index % 2 else lattice.segment(part)

    segment = segment_around_symbols if symbols else lattice.segment

    def encode(word: str) -> list[int]:
        ids = []
        for piece in segment(word):
            if piece in piece_ids:
                ids.append(piece_ids[piece])
            elif byte_ids:
                ids += [byte_ids[byte] for byte in piece.encode()]
            elif ids[-1:] != [unknown_id]:
                ids.append(unknown_id)
        return ids

    return lambda words: list(map(encode, words))


def _build_decoder(model: PieceModel) -> Callable[[pa.ListArray], pa.Array]:
    def piece_to_bytes(text: str, piece_type: int) -> bytes:
        if piece_type == _BYTE:
            return bytes([_parse_byte_piece(text)])
        return {_UNKNOWN: " ⁇ ", _CONTROL: ""}.get(piece_type, text).encode()

    piece_bytes = pa.array(
        [piece_to_bytes(text, piece_type) for text, _, piece_type in model.pieces],
        pa.large_binary(),
    )
    has_dummy_prefix = [
        model.adds_blank and text.startswith(" ") for text, _, _ in model.pieces
    ]
    (unknown_id,) = model.ids_of(_UNKNOWN).values()

    def decode(id_lists: pa.ListArray) -> pa.Array:
        ids = pc.fill_null(id_lists.flatten(), unknown_id).to_numpy()
        ids = np.where((ids >= 0) & (ids < len(piece_bytes)), ids, unknown_id)
        data, piece_offsets = unpack_column(piece_bytes.take(ids))
        text_offsets = piece_offsets[
            lengths_to_offsets(pc.fill_null(id_lists.value_lengths(), 0).to_numpy())
        ]
        first_piece_indices = np.searchsorted(piece_offsets, text_offsets, "right") - 1
        texts = [
            (
                _decode_utf8(
                    data[start + has_dummy_prefix[ids[first_index]] : end].tobytes()
                )
                if start < end
                else ""
            )
            for first_index, (start, end) in zip(
                first_piece_indices, pairwise(text_offsets)
            )
        ]
        return pa.array(texts, pa.string())

    return decode


def _decode_utf8(data: bytes) -> str:
    try:
        return data.decode()
    except UnicodeDecodeError:
        return data.decode(errors="surrogateescape").translate(
            _INVALID_BYTE_REPLACEMENTS
        )


def _parse_byte_piece(piece: str) -> int:
    """Return the byte value of a piece such as `<0x0A>`."""
    return int(piece.strip("<>"), 16)


def _fields(message: bytes) -> Iterator[tuple[int, int | bytes]]:
    """Yield the (field number, value) pairs of a serialized protobuf message."""
    position = 0

    def read_varint() -> int:
        nonlocal position
        value = shift = 0
        while True:
            byte, position = message[position], position + 1
            value, shift = value | (byte & 0x7F) << shift, shift + 7
            if byte < 0x80:
                return value

    while position < len(message):
        field_number, wire_type = divmod(read_varint(), 8)
        if wire_type == 0:
            yield field_number, read_varint()
        else:
            size = read_varint() if wire_type == 2 else {1: 8, 5: 4}[wire_type]
            position += size
            yield field_number, message[position - size : position]
