"""Word splitting for shingling: split on ASCII whitespace and lowercase A-Z."""

from __future__ import annotations

import re
from collections.abc import Iterator

_WHITE_SPACE = re.compile(rb"\s")
_CHUNK_BYTES = 1 << 18


def iter_word_chunks(text: bytes, shingle_size: int = 1) -> Iterator[list[bytes]]:
    """Yield a text's words in bounded-size chunks that overlap so that each shingle falls in exactly one chunk.

    Each chunk has at least ``shingle_size`` words, unless the text has fewer. A text with no words yields nothing.
    """
    words: list[bytes] = []
    position, is_first_chunk = 0, True
    while position < len(text):
        separator = _WHITE_SPACE.search(text, position + _CHUNK_BYTES)
        end = separator.end() if separator else len(text)
        words += text[position:end].lower().split()
        position = end
        if len(words) >= shingle_size:
            yield words
            words = words[len(words) - shingle_size + 1 :]
            is_first_chunk = False
    if words and is_first_chunk:
        yield words
