"""Tokenization with a `tokenizers` vocabulary file, encoding each distinct word only once."""

from __future__ import annotations

import json
import string
from collections.abc import Iterator
from dataclasses import dataclass
from pathlib import Path

import numpy as np
import pyarrow as pa
from tokenizers import Tokenizer

from outreach.llm.arrays import WordTokenCache, encode_by_segments

_UNSURE, _BLANK, _BREAK, _SOLID, _LETTER, _MARK = range(6)


def _classify_lead_byte(byte: int) -> int:
    """Return the character class that can be inferred from a UTF-8 lead byte."""
    for char_class, characters in (
        (_BLANK, " "),
        (_BREAK, "\t\n\r"),
        (_LETTER, string.ascii_letters),
        (_MARK, string.punctuation),
        (_SOLID, string.digits),
    ):
        if chr(byte) in characters:
            return char_class
    # All non-ASCII whitespace starts with C2, E1, E2 or E3.
    return _SOLID if byte > 0xC2 and byte not in (0xE1, 0xE2, 0xE3) else _UNSURE


_BYTE_KINDS = bytes(map(_classify_lead_byte, range(256)))


@dataclass(frozen=True)
class Vocabulary:
    """A tokenizer definition. It is serialized with the tasks, so executors don't need the file."""

    definition: str
    added_tokens: tuple[bytes, ...]
    splits_words: bool

    @classmethod
    def load(cls, path: str) -> Vocabulary:
        definition = Path(path).read_text(encoding="utf-8")
        config = json.loads(definition)
        pre_tokenizer = config["pre_tokenizer"] or {}
        added = config["added_tokens"]
        splits_words = (
            config["normalizer"] is None
            and pre_tokenizer.get("type") == "ByteLevel"
            and pre_tokenizer.get("use_regex", True)
            and not pre_tokenizer["add_prefix_space"]
            and not any(
                token["lstrip"] or token["rstrip"] or token["single_word"]
                for token in added
            )
        )
        return cls(
            definition,
            tuple(token["content"].encode() for token in added),
            splits_words,
        )

    def encoder(self):
        """Return a function that encodes texts into batches of token id lists.

        The ids match the library's own output, with no special tokens added. Only byte-level
        tokenizers are known to encode words independently; others receive each text unsplit.
        """
        tokenizer = Tokenizer.from_str(self.definition)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        cache = WordTokenCache()

        def encode_words(words: list[str]) -> list[list[int]]:
            return [
                enc.ids
                for enc in tokenizer.encode_batch_fast(words, add_special_tokens=False)
            ]

        def encode(texts: pa.Array) -> Iterator[pa.ListArray]:
            return encode_by_segments(texts, self._cuts, encode_words, cache)

        return encode

    def _cuts(self, data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Return a mask of the positions where the byte-level regex always starts a new word."""
        boundaries = np.zeros(len(data), bool)
        if not self.splits_words or not len(data):
            return boundaries
        raw_bytes = data.tobytes()
        classes = np.frombuffer(raw_bytes.translate(_BYTE_KINDS), np.uint8)
        before_non_space = np.append(classes[1:] >= _SOLID, False)
        before_non_space[offsets - 1] = False
        is_last_break = before_non_space & (classes == _BREAK)
        boundaries = is_last_break | before_non_space & (classes == _BLANK)
        boundaries[1:] |= is_last_break[:-1] | (classes[:-1] == _LETTER) & (
            classes[1:] == _MARK
        )
        # Never split an added token or the whitespace before it, which is tokenized as if it were
        # at the end of the text.
        for token in self.added_tokens:
            start = -1
            while (start := raw_bytes.find(token, start + 1)) >= 0:
                boundaries[max(start - 1, 0) : start + len(token)] = False
        return boundaries
