"""Tokenise text using a ``tokenizers`` file, storing token ids as little-endian uint32 values in a binary column."""

from __future__ import annotations

import os
from collections.abc import Iterator
from functools import partial
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from scorefold.llm.frames import limit_arrow_batch_bytes
from scorefold.llm.word_cache import WordCache, split_at_offsets, join_by_offsets
from scorefold.llm.words import iter_utf8_texts

_WORD_SEPARATOR = b" \x01 "
_WORDS_PER_CALL = 256


def _encode_text(tokenizer: Tokenizer, text: bytes) -> np.ndarray:
    (encoding,) = tokenizer.encode_batch_fast(
        [text.decode(errors="replace")], add_special_tokens=False
    )
    return np.array(encoding.ids, "<u4")


def _encode_words(tokenizer: Tokenizer, words: pa.Array) -> pa.Array:
    """Tokenise words in separator-delimited batches, falling back to one call per word if the split is ambiguous."""
    separator_ids = _encode_text(tokenizer, _WORD_SEPARATOR)
    chunks = [words[:0]]
    for start in range(0, len(words), _WORDS_PER_CALL):
        batch = words[start : start + _WORDS_PER_CALL]
        ids = _encode_text(
            tokenizer,
            join_by_offsets(batch, [0, len(batch)], _WORD_SEPARATOR)[0].as_py()
            + _WORD_SEPARATOR,
        )
        word_ends = (
            np.flatnonzero(ids == separator_ids[0]) if len(separator_ids) == 1 else ()
        )
        if len(word_ends) == len(batch):
            chunks.append(
                split_at_offsets(
                    ids[ids != separator_ids[0]],
                    4 * np.append(0, word_ends - np.arange(len(word_ends))),
                )
            )
        else:
            chunks.append(
                pa.array(
                    [
                        _encode_text(tokenizer, word).tobytes()
                        for word in batch.to_pylist()
                    ],
                    pa.binary(),
                )
            )
    return pa.concat_arrays(chunks)


def _encode_texts_by_word(
    tokenizer: Tokenizer, texts: pa.Array, cache: WordCache
) -> pa.Array:
    words = pc.ascii_split_whitespace(texts.fill_null(""))
    ids = cache.resolve(
        words.flatten().cast(pa.binary()), partial(_encode_words, tokenizer)
    )
    return join_by_offsets(ids, words.offsets.to_numpy())


def tokenize(
    docs: DataFrame,
    tokenizer_path: str | Path,
    *,
    end_id: int | None = None,
    by_word: bool = False,
) -> DataFrame:
    """Add the token ``ids`` of each full ``text``, treating null as empty. Only the driver needs the tokenizer file.

    Args:
        end_id: Token id to append to each text. No other special tokens are added.
        by_word: Tokenise each distinct word once and cache its ids, which is several times faster. The result is the
            same only if the tokenizer discards whitespace and never uses context across it.
    """
    sc = docs.sparkSession.sparkContext
    limit_arrow_batch_bytes(docs.sparkSession)
    tokenizer_json = sc.broadcast(Path(tokenizer_path).read_text(encoding="utf-8"))
    # Each worker deserialises a broadcast variable once, so state stored in this list persists across tasks.
    worker_state = sc.broadcast([])
    end_token_bytes = b"" if end_id is None else end_id.to_bytes(4, "little")

    @F.arrow_udf("binary")
    def token_ids(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        if not worker_state.value:
            os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
            worker_state.value.extend(
                [Tokenizer.from_str(tokenizer_json.value), WordCache()]
            )
        tokenizer, cache = worker_state.value
        tokenizer.no_truncation()
        tokenizer.no_padding()
        for texts in batches:
            if by_word:
                ids = _encode_texts_by_word(tokenizer, texts, cache)
            else:
                ids = pa.array(
                    [
                        _encode_text(tokenizer, text).tobytes()
                        for text in iter_utf8_texts(texts)
                    ],
                    pa.binary(),
                )
            yield pc.binary_join_element_wise(ids, end_token_bytes, b"")

    return docs.withColumn("ids", token_ids(F.col("text").cast("string")))
