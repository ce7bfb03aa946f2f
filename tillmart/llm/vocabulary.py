"""A byte-level BPE vocabulary in the ``tokenizers`` JSON format, and pre-tokenization of texts into words.

Tokens never cross word boundaries, and words repeat far more often than texts. Each batch is therefore split into words
in one pass, each distinct word is encoded once, and the ids are reassembled in the original order.
"""

from __future__ import annotations

import json
import os
import re
from collections.abc import Callable
from functools import cache, cached_property
from pathlib import Path

import numpy as np
import pyarrow as pa
from tokenizers.pre_tokenizers import ByteLevel

from tillmart.llm.workers import build_binary_array, flatten_binary_array

DEFAULT_FILE = "byte_bpe_50k.json"

# The byte-level alphabet maps these bytes to their Latin-1 characters, and the rest, in order, to U+0100 onwards.
_PRINTABLE = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
_BYTE_TO_SUBSTITUTE = {
    byte: 0x100 + index
    for index, byte in enumerate(sorted(set(range(0x100)) - set(_PRINTABLE)))
}
_BYTE_TO_CODE_POINT = [_BYTE_TO_SUBSTITUTE.get(byte, byte) for byte in range(0x100)]
_SUBSTITUTE_TO_BYTE = {
    substitute: byte for byte, substitute in _BYTE_TO_SUBSTITUTE.items()
}

# English contraction suffixes, which form one word with the preceding apostrophe.
_CONTRACTION_SUFFIXES = (b"s", b"t", b"re", b"ve", b"m", b"ll", b"d")

# A word is a run of one character class. These samples cover letters, digits and symbols; whitespace is the fourth.
_CHAR_CLASS_SAMPLES = "a1!"
_WHITESPACE_CLASS = len(_CHAR_CLASS_SAMPLES)


def spelled(word: bytes) -> str:
    """Convert a word's bytes to the vocabulary's byte-level alphabet."""
    return word.decode("latin-1").translate(_BYTE_TO_CODE_POINT)


class Vocabulary:
    """A parsed tokenizer file. Its truncation and padding settings are ignored."""

    def __init__(self, definition: str):
        self.definition = definition
        config = json.loads(definition)
        _require_plain_byte_level(config)
        self.specials = {
            token["content"].encode(): token["id"] for token in config["added_tokens"]
        }
        self.size = 1 + max(
            [*config["model"]["vocab"].values(), *self.specials.values()]
        )

    @classmethod
    def from_file(cls, path: str | None = None) -> Vocabulary:
        """Load ``path``, defaulting to `DEFAULT_FILE` in ``TOKENIZER_DIR``. Executors don't need the file."""
        if path is None and "TOKENIZER_DIR" not in os.environ:
            raise ValueError("give the path of a tokenizer file, or set TOKENIZER_DIR")
        return cls(
            Path(path or Path(os.environ["TOKENIZER_DIR"], DEFAULT_FILE)).read_text(
                encoding="utf-8"
            )
        )

    @cached_property
    def tokens(self) -> list[bytes]:
        """The bytes of each token, indexed by token id."""
        tokens = [b""] * self.size
        for token, token_id in json.loads(self.definition)["model"]["vocab"].items():
            tokens[token_id] = token.translate(_SUBSTITUTE_TO_BYTE).encode(
                "latin-1", "replace"
            )
        for token, token_id in self.specials.items():
            tokens[token_id] = token
        return tokens

    def words(self, texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
        """Return all words as a flat binary array, and each text's offset into it followed by the total word count."""
        data, offsets = flatten_binary_array(texts)
        special_spans = self._find_specials(data, offsets)
        is_boundary = np.zeros(len(data) + 1, bool)
        is_boundary[offsets] = is_boundary[special_spans.ravel()] = True
        is_word_start = _word_starts(data, is_boundary)
        for start, end in special_spans:
            is_word_start[start + 1 : end] = False
        word_offsets = np.flatnonzero(is_word_start)
        return build_binary_array(data, word_offsets), np.searchsorted(
            word_offsets, offsets
        )

    def encode(
        self, texts: pa.Array, encode_words: Callable[[pa.Array], pa.Array]
    ) -> pa.Array:
        """Return the packed token ids of each text, using ``encode_words`` to encode the distinct words."""
        words, text_offsets = self.words(texts)
        dict_encoded = words.dictionary_encode()
        ids, offsets = flatten_binary_array(
            encode_words(dict_encoded.dictionary).take(dict_encoded.indices)
        )
        return build_binary_array(ids, offsets[text_offsets])

    def _find_specials(self, data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        spans, content = [], data.tobytes()
        if any(token in content for token in self.specials):
            pattern = re.compile(
                b"|".join(map(re.escape, sorted(self.specials, key=len, reverse=True)))
            )
            text_spans = zip(offsets[:-1].tolist(), offsets[1:].tolist())
            spans = [
                match.span()
                for start, end in text_spans
                for match in pattern.finditer(content, start, end)
            ]
        return np.array(spans, np.int64).reshape(-1, 2)


def _require_plain_byte_level(config: dict) -> None:
    model = config["model"]
    pre_tokenizer = config["pre_tokenizer"] or {}
    unsupported_options = [
        config["normalizer"],
        pre_tokenizer.get("add_prefix_space"),
        not pre_tokenizer.get("use_regex", True),
        *(
            model.get(name)
            for name in (
                "dropout",
                "continuing_subword_prefix",
                "end_of_word_suffix",
                "ignore_merges",
            )
        ),
        *(
            token[name]
            for token in config["added_tokens"]
            for name in ("single_word", "lstrip", "rstrip")
        ),
    ]
    if (model.get("type"), pre_tokenizer.get("type")) != ("BPE", "ByteLevel") or any(
        unsupported_options
    ):
        raise ValueError(
            "only plain byte-level BPE is supported: no normalizer, prefix space, affixes or dropout"
        )


@cache
def _classify_code_point(point: int) -> int:
    """Get a code point's character class from ``tokenizers``, since Unicode versions differ on recent characters."""
    pre_tokenizer = ByteLevel(add_prefix_space=False)
    class_matches = (
        len(pre_tokenizer.pre_tokenize_str(sample + chr(point))) == 1
        for sample in _CHAR_CLASS_SAMPLES
    )
    return next(
        (char_class for char_class, is_match in enumerate(class_matches) if is_match),
        _WHITESPACE_CLASS,
    )


def _classify_bytes(
    data: np.ndarray, lead_positions: np.ndarray, widths: np.ndarray
) -> np.ndarray:
    """Return the character class of each byte, given the positions and widths of the multi-byte UTF-8 characters."""
    code_points = (data[lead_positions] & (0x7F >> widths)).astype(np.int32)
    for offset in (1, 2, 3):
        has_byte = widths > offset
        code_points[has_byte] = (
            code_points[has_byte] << 6 | data[lead_positions[has_byte] + offset] & 0x3F
        )
    distinct_code_points = np.flatnonzero(np.bincount(code_points))
    class_lookup = np.zeros(code_points.max(initial=0) + 1, np.uint8)
    class_lookup[distinct_code_points] = [
        _classify_code_point(point) for point in distinct_code_points.tolist()
    ]

    classes = np.frombuffer(
        bytearray(data).translate(bytes(map(_classify_code_point, range(0x100)))),
        np.uint8,
    )
    for offset in (0, 1, 2, 3):
        has_byte = widths > offset
        classes[lead_positions[has_byte] + offset] = class_lookup[code_points[has_byte]]
    return classes


def _word_starts(data: np.ndarray, is_boundary: np.ndarray) -> np.ndarray:
    """Return a mask of word starts, with a final entry for the end of the data. ``is_boundary`` marks forced splits."""
    lead_positions = np.flatnonzero(data >= 0xC0)
    widths = (
        2
        + (data[lead_positions] >= 0xE0).astype(np.int8)
        + (data[lead_positions] >= 0xF0)
    )
    classes = _classify_bytes(data, lead_positions, widths)

    # Split off the last character of a whitespace run. If it is a space, it becomes the start of the next word.
    is_last_whitespace = np.zeros(len(data), bool)
    is_last_whitespace[:-1] = (
        (classes[:-1] == _WHITESPACE_CLASS)
        & (classes[1:] != _WHITESPACE_CLASS)
        & ~is_boundary[1:-1]
    )
    is_word_start = is_boundary.copy()
    is_word_start[1:-1] |= (classes[1:] != classes[:-1]) & (data[:-1] != ord(" "))
    is_word_start[:-1] |= is_last_whitespace & (data < 0x80)
    is_word_start[lead_positions] |= is_last_whitespace[lead_positions + widths - 1]

    apostrophes = np.flatnonzero(is_word_start[:-1] & (data == ord("'")))
    for suffix in _CONTRACTION_SUFFIXES:
        matches = apostrophes
        for offset, letter in enumerate(suffix, 1):
            matches = matches[~is_boundary[matches + offset]]
            matches = matches[data[matches + offset] == letter]
        is_word_start[matches + 1], is_word_start[matches + 1 + len(suffix)] = (
            False,
            True,
        )
    return is_word_start
