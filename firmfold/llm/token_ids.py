"""Encode text as token ids with the ``tokenizers`` library, using a per-word cache to avoid repeated work."""

import json
import os
import re
from array import array
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, SparkSession
from tokenizers import Tokenizer

from firmfold.llm.tasks import cache_per_worker, apply_arrow_udf
from firmfold.llm.text import sanitize_utf8
from firmfold.llm.tokenizer_file import DEFAULT_FILE, normalisers, get_word_patterns

ID_BYTES = 4

# Per-worker cache limits: number of words and bytes per word. On overflow, the less frequently used half is evicted.
REMEMBERED_WORDS = 500_000
_MAX_CACHED_WORD_LENGTH = 48
_TEXT_BATCH_SIZE = 2048

# Words made of these letters need no normalization or splitting, so they go directly to the tokenizer's model.
_PLAIN_WORD = re.compile(" ?([a-zß-öø-ÿ]+)")

# This pattern drops whitespace and never joins a letter to a period or comma.
_WORD_PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"


def _supports_per_word_encoding(settings: dict) -> bool:
    """Return whether splitting a text with ``_cut`` is guaranteed to preserve its token ids."""
    steps = normalisers(settings)
    added_tokens_are_simple = all(
        re.fullmatch(r"<\|\w+\|>", token["content"])
        and not (token["single_word"] or token["normalized"])
        for token in settings["added_tokens"]
    )
    return (
        get_word_patterns(settings) == [_WORD_PATTERN]
        and None not in steps
        and str.lower in steps
        and added_tokens_are_simple
    )


def _cut(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Split texts into a flat array of words. Also return each text's offset into it, followed by the total count.

    A word starts at whitespace, which is normalized to a space, or at a period or comma that follows a letter.
    A leading capital is lowercased unless a combining accent might follow. This reduces the number of distinct
    spellings of each word.
    """
    text_offsets = np.append(0, np.cumsum(pc.binary_length(texts).to_numpy()))
    data = np.frombuffer(b"".join(texts.cast(pa.binary()).to_pylist()), np.uint8).copy()
    data[data - ord("\t") <= ord("\r") - ord("\t")] = ord(" ")
    is_word_start = np.append(data == ord(" "), True)
    data[1:-1][
        is_word_start[:-3] & (data[1:-1] - ord("A") < 26) & (data[2:] < 0x80)
    ] += ord("a") - ord("A")
    # In UTF-8, all characters with the lead byte C3 are letters, except × and ÷.
    punct_offsets = 2 + np.flatnonzero((data[2:] == ord(".")) | (data[2:] == ord(",")))
    follows_accented = (data[punct_offsets - 2] == 0xC3) & ~np.isin(
        data[punct_offsets - 1], list("×÷".encode())
    )
    is_word_start[
        punct_offsets[(data[punct_offsets - 1] - ord("a") < 26) | follows_accented]
    ] = True
    is_word_start[text_offsets] = True
    word_offsets = np.flatnonzero(is_word_start).astype(np.int32)
    words = pa.StringArray.from_buffers(
        len(word_offsets) - 1, pa.py_buffer(word_offsets), pa.py_buffer(data)
    )
    return words, word_offsets.searchsorted(text_offsets)


class _CachingEncoder:
    """Tokenizer wrapper that caches token ids per word, stored in Arrow arrays rather than Python objects."""

    def __init__(self, tokenizer_json: str):
        self.by_word = _supports_per_word_encoding(json.loads(tokenizer_json))
        self.tokenizer = Tokenizer.from_str(tokenizer_json)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        self.model = self.tokenizer.model
        self.alphabet = {}
        for char in (
            filter(_PLAIN_WORD.fullmatch, map(chr, range(256))) if self.by_word else ()
        ):
            self.alphabet[ord(char)] = self.tokenizer.pre_tokenizer.pre_tokenize_str(
                char
            )[0][0]
        self.words = pa.array([], pa.string())
        self.ids = pa.array([], pa.binary())
        self.uses = np.zeros(0, np.int64)

    def __call__(self, texts: pa.Array) -> pa.Array:
        if not self.by_word:
            return pa.array(map(self._ids_of, texts.to_pylist()), pa.binary())
        words, text_offsets = _cut(texts)
        dict_encoded = pa.concat_arrays([self.words, words]).dictionary_encode()
        word_indices = dict_encoded.indices[len(self.words) :]
        uncached_words = dict_encoded.dictionary[len(self.words) :]
        ids = pa.concat_arrays(
            [
                self.ids,
                pa.array(map(self._ids_of, uncached_words.to_pylist()), pa.binary()),
            ]
        )
        self._remember(
            dict_encoded.dictionary, ids, np.bincount(word_indices, minlength=len(ids))
        )
        ids_per_text = pa.ListArray.from_arrays(
            pa.array(text_offsets, pa.int32()), ids.take(word_indices)
        )
        return pc.binary_join(ids_per_text, pa.scalar(b""))

    def _ids_of(self, text: str) -> bytes:
        if self.by_word and (match := _PLAIN_WORD.fullmatch(text)):
            return array(
                "I",
                [
                    token.id
                    for token in self.model.tokenize(match[1].translate(self.alphabet))
                ],
            ).tobytes()
        return array(
            "I", self.tokenizer.encode(text, add_special_tokens=False).ids
        ).tobytes()

    def _remember(self, words: pa.Array, ids: pa.Array, counts: np.ndarray) -> None:
        counts[: len(self.uses)] += self.uses
        keep_indices = np.flatnonzero(
            pc.binary_length(words).to_numpy() <= _MAX_CACHED_WORD_LENGTH
        )
        if len(keep_indices) > REMEMBERED_WORDS:
            keep_indices = keep_indices[
                np.argsort(counts[keep_indices], kind="stable")[
                    len(keep_indices) - REMEMBERED_WORDS // 2 :
                ]
            ]
            counts -= counts // 2
        if len(keep_indices) < len(words):
            words = words.take(keep_indices)
            ids = ids.take(keep_indices)
            counts = counts[keep_indices]
        self.words, self.ids, self.uses = words, ids, counts


def encode_token_ids(
    spark: SparkSession, text: Column | str, tokenizer_path: str | None = None
) -> Column:
    """Encode each text as token ids, packed as little-endian uint32 values. Null and empty texts produce no ids.

    ``tokenizer_path`` can point to any ``tokenizers`` file and defaults to ``DEFAULT_FILE`` in ``$TOKENIZER_DIR``.
    No special tokens are added, and truncation and padding are disabled.
    """
    tokenizer_json = Path(
        tokenizer_path or Path(os.environ["TOKENIZER_DIR"], DEFAULT_FILE)
    ).read_text(encoding="utf-8")
    get_encoder = cache_per_worker(spark, _CachingEncoder, tokenizer_json)
    return apply_arrow_udf(
        lambda texts: get_encoder()(texts),
        "binary",
        sanitize_utf8(text),
        rows=_TEXT_BATCH_SIZE,
    )
