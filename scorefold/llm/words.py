"""Iterate over the words of a text in a Python worker, using bounded memory."""

from __future__ import annotations

import re
from collections.abc import Iterator

import pyarrow as pa

_BLOCK_BYTES = 2**18
_WHITESPACE_PATTERN = re.compile(rb"\s")


def iter_utf8_texts(texts: pa.Array) -> Iterator[bytes]:
    """Yield each text in a batch as UTF-8 bytes, treating null as empty."""
    return (text.as_py() or b"" for text in texts.cast(pa.large_binary()))


def iter_word_blocks(text: bytes) -> Iterator[list[bytes]]:
    """Split text on ASCII whitespace and yield the words in order, in blocks of bounded size."""
    start = 0
    while start < len(text):
        whitespace_match = _WHITESPACE_PATTERN.search(text, start + _BLOCK_BYTES)
        stop = whitespace_match.end() if whitespace_match else len(text)
        yield text[start:stop].split()
        start = stop
