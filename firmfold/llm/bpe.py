"""Byte-pair encoding (BPE) using dynamic programming over prefixes, and the corresponding decoding.

A token sequence is the encoding of its text if and only if every adjacent pair is compatible, meaning that
the pair's concatenated text encodes to those same two tokens (Berglund and van der Merwe, "Formalizing BPE
Tokenization", 2023). For each prefix of a word, the vocabulary's suffix automaton lists the tokens that are
suffixes of that prefix. Exactly one of them is compatible with the last token of the preceding text. Storing
that token for every prefix and backtracking from the end yields the same ids as iterative pair merging, in
time linear in the word length.
"""

import json
import re
import sys
from array import array
from collections import defaultdict
from collections.abc import Callable, Iterable, Iterator
from functools import cached_property, lru_cache
from itertools import accumulate, chain, count, groupby, pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from firmfold.llm.frames import nest_columns, unnest_columns
from firmfold.llm.suffix_automaton import SuffixAutomaton
from firmfold.llm.tasks import cache_per_worker, apply_arrow_udf
from firmfold.llm.text import sanitize_utf8
from firmfold.llm.tokenizer_file import (
    build_char_to_byte_map,
    get_merge_pairs,
    normalisers,
    read_tokenizer,
    get_word_patterns,
)

# Per-worker limits: bytes in the word cache, and entries in each other cache. A cache is cleared when full.
WORD_CACHE_BYTES = 32 << 20
MAX_CACHE_ENTRIES = 75_000
_WORD_OVERHEAD_BYTES = 128
_MAX_CACHE_KEY_LENGTH = 256
# Size (a prime) of the direct-mapped pair cache. Each slot holds the last token pair that hashed to it.
_PAIR_SLOTS = 1_000_003

# Texts are batched by character count, and each batch's uncached words are encoded in one vectorized pass.
# The few words longer than _MAX_VECTORIZED_LENGTH would slow the whole batch, so they are encoded individually.
_CHARACTERS_AT_ONCE = 1 << 20
_MAX_VECTORIZED_LENGTH = 24

# End-of-word marker. Byte-level alphabets map a space to another character, so no token contains it.
_WORD_END = " "
# Characters with the Unicode White_Space property.
_WHITESPACE_CHARS = r"\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000"
# Python and the tokenizers library may use different Unicode versions, which matters outside Latin, basic Cyrillic
# and common punctuation. These patterns match any other character, and a word containing one with its leading whitespace.
_UNCOMMON_CHAR_PATTERN = r"[^\t-\r -\u02af\u0400-\u045f\u2010-\u2027]"
_UNCOMMON_CHUNK_PATTERN = re.compile(
    f"((?:(?<![{_WHITESPACE_CHARS}])[{_WHITESPACE_CHARS}]++|^)(?=[^{_WHITESPACE_CHARS}]*?{_UNCOMMON_CHAR_PATTERN})[^{_WHITESPACE_CHARS}]++)"
)
# Exclusive upper bound on code points in text without uncommon characters, even after normalisation.
_COMMON_CODE_POINTS = 0x3000
_ID_BYTES = 4


class _Cache(dict):
    """Bounded memoization cache for a single-argument function."""

    def __init__(self, compute: Callable):
        super().__init__()
        self.compute = compute

    def __missing__(self, key):
        value = self.compute(key)
        if len(self) >= MAX_CACHE_ENTRIES:
            self.clear()
        if sys.getsizeof(key) <= _MAX_CACHE_KEY_LENGTH:
            self[key] = value
        return value


class PrefixEncoder:
    """Encodes individual words with a BPE model. Tokens are indexed internally in merge order."""

    def __init__(self, model: dict):
        merges = get_merge_pairs(model)
        suffix = model.get("end_of_word_suffix") or ""
        merged_tokens = {left + right: None for left, right in merges}
        names = [
            *(name for name in model["vocab"] if name not in merged_tokens),
            *merged_tokens,
        ]
        index_by_name = {name: index for index, name in enumerate(names)}
        self.n_tokens = len(names)
        self.n_letters = len(names) - len(merged_tokens)
        self.halves = [None] * self.n_letters + [
            (index_by_name[left], index_by_name[right]) for left, right in merges
        ]
        self.merged = {pair: token for token, pair in enumerate(self.halves) if pair}
        self.ids = array("I", (model["vocab"][name] for name in names))
        self.word_end = _WORD_END if suffix else ""
        self.fits = _Cache(
            lambda pair: self._compatible(*divmod(pair, self.n_tokens), self.n_tokens)
        )

        # Tokens that merging can never produce get an empty string, which excludes them from the automaton.
        base_tokens = names[: self.n_letters]
        token_texts = [
            {"": name, suffix: name[:1] + self.word_end}.get(name[1:], "")
            for name in base_tokens
        ]
        for token, (left, right) in enumerate(
            self.halves[self.n_letters :], self.n_letters
        ):
            reachable = (
                token_texts[left]
                and token_texts[right]
                and self._compatible(left, right, token)
            )
            token_texts.append(
                token_texts[left] + token_texts[right] if reachable else ""
            )
        self.lengths = array("i", map(len, token_texts))
        self.suffixes = SuffixAutomaton(token_texts)

    @cached_property
    def tested(self) -> np.ndarray:
        """The pair cache used by ``_fit_all``, allocated lazily in the process that uses it."""
        return np.full(_PAIR_SLOTS, -1, np.int64)

    def _compatible(self, left: int, right: int, before: int) -> bool:
        """Return whether no merge ranked earlier than ``before`` would cross the boundary between two tokens.

        Merges on both sides of the boundary are undone in reverse order. At each step, the pair spanning
        the boundary must not take priority over the merge that was just undone.
        """
        while self.merged.get((left, right), before) >= before:
            if max(left, right) < self.n_letters:
                return True
            if left > right:
                before, left = left, self.halves[left][1]
            else:
                before, right = right + 1, self.halves[right][0]
        return False

    def last_tokens(self, chars: str) -> list[int]:
        """Return the last token of each prefix's encoding, indexed by the prefix's last character position."""
        last_tokens = []
        lengths = self.lengths
        is_compatible = self.fits
        n_tokens = self.n_tokens
        for end, token in enumerate(self.suffixes.longest_words(chars)):
            while (prev_end := end - lengths[token]) >= 0 and not is_compatible[
                last_tokens[prev_end] * n_tokens + token
            ]:
                token = self.suffixes.shorter[token]
            last_tokens.append(token)
        return last_tokens

    def encode(self, word: str) -> bytes:
        """Return the token ids of a word as packed bytes."""
        last_tokens = self.last_tokens(word + self.word_end)
        ids = array("I")
        end = len(last_tokens) - 1
        while end >= 0:
            ids.append(self.ids[last_tokens[end]])
            end -= self.lengths[last_tokens[end]]
        ids.reverse()
        return ids.tobytes()

    def encode_all(self, words: list[str]) -> list[bytes]:
        """Encode a batch of words. Equivalent to calling ``encode`` on each."""
        short_words = sorted(
            (word for word in words if 0 < len(word) <= _MAX_VECTORIZED_LENGTH),
            key=len,
            reverse=True,
        )
        encoded = (
            dict(zip(short_words, self._encode_in_step(short_words), strict=True))
            if short_words
            else {}
        )
        return [encoded.get(word) or self.encode(word) for word in words]

    def _fit_all(self, pairs: np.ndarray) -> np.ndarray:
        """Return whether each token pair is compatible. A cache slot stores its pair with the result in the lowest bit."""
        entries = self.tested[pairs % _PAIR_SLOTS]
        misses = np.flatnonzero(entries >> 1 != pairs)
        entries[misses] = [
            pair << 1 | self.fits[pair] for pair in pairs[misses].tolist()
        ]
        self.tested[pairs[misses] % _PAIR_SLOTS] = entries[misses]
        return entries & 1 == 1

    def _last_tokens_in_step(self, chars: np.ndarray) -> np.ndarray:
        """Vectorized ``last_tokens``. Expects one zero-padded word per column, longest first."""
        lengths = np.asarray(self.lengths)
        suffix_links = np.asarray(self.suffixes.shorter)
        last_tokens = np.zeros(chars.shape, np.int64)
        steps = (row[row > 0] for row in chars)
        for end, tokens in enumerate(
            self.suffixes.longest_words_in_step(chars.shape[1], steps)
        ):
            pending = np.arange(len(tokens))
            while len(pending := pending[lengths[tokens[pending]] <= end]):
                pairs = (
                    last_tokens[end - lengths[tokens[pending]], pending] * self.n_tokens
                    + tokens[pending]
                )
                pending = pending[~self._fit_all(pairs)]
                tokens[pending] = suffix_links[tokens[pending]]
            last_tokens[end, : len(tokens)] = tokens
        return last_tokens

    def _encode_in_step(self, words: list[str]) -> list[bytes]:
        chars = (
            np.array([word + self.word_end for word in words])
            .view(np.uint32)
            .reshape(len(words), -1)
            .T
        )
        last_tokens = self._last_tokens_in_step(chars)
        is_token_end = np.zeros(chars.shape, bool)
        active = np.arange(len(words))
        ends = np.count_nonzero(chars, axis=0) - 1
        while len(active):
            is_token_end[ends, active] = True
            ends = ends - np.asarray(self.lengths)[last_tokens[ends, active]]
            active, ends = active[ends >= 0], ends[ends >= 0]
        ids = np.asarray(self.ids)[last_tokens.T[is_token_end.T]].tobytes()
        return [
            ids[start:end]
            for start, end in pairwise(
                [0, *(is_token_end.sum(axis=0).cumsum() * _ID_BYTES).tolist()]
            )
        ]


def _compile_for_common_text(pattern: str) -> re.Pattern:
    """Compile a pattern with ``re``, which is faster than ``regex`` but needs Unicode properties expanded."""
    alphabet = "".join(map(chr, range(_COMMON_CODE_POINTS)))

    def expand_unicode_properties(atom: re.Match) -> str:
        if r"\p{" not in atom[0].lower():
            return atom[0]
        matching_chars = "".join(regex.findall(atom[0], alphabet))
        return f"[{re.escape(matching_chars)}]" if matching_chars else r"[^\s\S]"

    return re.compile(
        re.sub(
            r"\[(?:\\.|[^\]\\])+\]|\\[pP]\{\w+\}|\\.",
            expand_unicode_properties,
            pattern,
        )
    )


class _TextEncoder:
    """Pre-tokenizes texts according to the tokenizer file and encodes each word with ``PrefixEncoder``.

    Spans of common characters are normalised and split here in one pass. Words with uncommon characters
    fall back to the ``tokenizers`` library, which is slower but guarantees the same output as the library.
    """

    def __init__(self, tokenizer_json: str):
        config = json.loads(tokenizer_json)
        self.encoder = PrefixEncoder(config["model"])
        self.added = {token["content"]: token["id"] for token in config["added_tokens"]}
        longest_first = sorted(self.added, key=len, reverse=True)
        self.added_token = re.compile(
            f"({'|'.join(map(re.escape, longest_first)) or '(?!)'})"
        )
        self.normalisers = normalisers(config)
        self.word = _compile_for_common_text(get_word_patterns(config)[0])
        self.bytes = build_char_to_byte_map()
        self.letters = {byte: char for char, byte in self.bytes.items()}
        config_without_model = {
            **config,
            "added_tokens": [],
            "model": {"type": "BPE", "vocab": {}, "merges": []},
        }
        self.library = Tokenizer.from_str(json.dumps(config_without_model))
        self.unusual_words = _Cache(self._cut_unusual)
        self._forget_words()

    def _forget_words(self) -> None:
        self.known: dict[str | int, bytes] = {
            token_id: array("I", [token_id]).tobytes()
            for token_id in self.added.values()
        }
        self.known_bytes = 0

    def _cut_ordinary(self, text: str) -> list[str]:
        for normalise in self.normalisers:
            text = normalise(text)
        return self.word.findall(text)

    def _cut_unusual(self, chunk: str) -> list[str]:
        normalised = (
            self.library.normalizer.normalize_str(chunk)
            if self.library.normalizer
            else chunk
        )
        pre_tokens = self.library.pre_tokenizer.pre_tokenize_str(normalised)
        return [bytes(map(self.bytes.get, chars)).decode() for chars, _ in pre_tokens]

    def _cut(self, text: str) -> list[str | int]:
        """Split a text into words, with added tokens replaced by their ids."""
        words = []
        for segment_index, segment in enumerate(self.added_token.split(text)):
            if segment_index % 2:
                words.append(self.added[segment])
                continue
            for chunk_index, chunk in enumerate(
                _UNCOMMON_CHUNK_PATTERN.split(segment)
                if re.search(_UNCOMMON_CHAR_PATTERN, segment)
                else [segment]
            ):
                words += (
                    self.unusual_words[chunk]
                    if chunk_index % 2
                    else self._cut_ordinary(chunk)
                )
        return words

    def _ids_of(self, words: list[str | int]) -> list[bytes]:
        if self.known_bytes > WORD_CACHE_BYTES:
            self._forget_words()
        cached_ids = list(map(self.known.get, words))
        uncached_words = [
            word for word, ids in zip(words, cached_ids, strict=True) if ids is None
        ]
        encoded = self.encoder.encode_all(
            [
                word.encode().decode("latin-1").translate(self.letters)
                for word in uncached_words
            ]
        )
        self.known.update(zip(uncached_words, encoded, strict=True))
        self.known_bytes += sum(
            map(len, chain(uncached_words, encoded))
        ) + _WORD_OVERHEAD_BYTES * len(uncached_words)
        encoded_iter = iter(encoded)
        return [next(encoded_iter) if ids is None else ids for ids in cached_ids]

    def _encode_together(self, texts: Iterable[str]) -> list[bytes]:
        index_by_word = defaultdict(count().__next__)
        word_indices = []
        offsets = [0]
        for text in texts:
            word_indices += map(index_by_word.__getitem__, self._cut(text))
            offsets.append(len(word_indices))
        ids = pa.array(self._ids_of(list(index_by_word)), pa.binary()).take(
            pa.array(word_indices, pa.int32())
        )
        return pc.binary_join(
            pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), ids), pa.scalar(b"")
        ).to_pylist()

    def encode(self, texts: list[str]) -> Iterator[bytes]:
        """Yield the token ids of each text as packed bytes."""
        texts_with_offsets = zip(accumulate(map(len, texts)), texts, strict=True)
        for _, batch in groupby(
            texts_with_offsets, lambda entry: entry[0] // _CHARACTERS_AT_ONCE
        ):
            yield from self._encode_together(text for _, text in batch)


class _Decoder:
    """Decodes ids to text by joining tokens with spaces, or concatenating their bytes for a byte-level decoder."""

    def __init__(self, tokenizer_json: str):
        config = json.loads(tokenizer_json)
        name_by_id = {
            token_id: name for name, token_id in config["model"]["vocab"].items()
        }
        name_by_id |= {
            token["id"]: token["content"] for token in config["added_tokens"]
        }
        char_to_byte = build_char_to_byte_map() if config["decoder"] else {}
        names = (
            name_by_id.get(token_id, "") for token_id in range(max(name_by_id) + 1)
        )
        tokens = [
            (
                bytes(map(char_to_byte.get, name))
                if set(name) <= char_to_byte.keys()
                else name.encode()
            )
            for name in names
        ]
        self.tokens = pa.array(tokens, pa.binary())
        self.separator = b"" if char_to_byte else b" "

    def decode(self, ids: pa.Array) -> pa.Array:
        """Decode each row of ids, given as either a list or packed bytes."""
        id_lists = (
            _to_list_array(ids.fill_null(b"").to_pylist())
            if pa.types.is_binary(ids.type)
            else ids
        )
        offsets = np.r_[
            0, np.cumsum(pc.list_value_length(id_lists).fill_null(0).to_numpy())
        ]
        tokens = pa.ListArray.from_arrays(
            pa.array(offsets, pa.int32()), self.tokens.take(id_lists.flatten())
        )
        texts = pc.binary_join(tokens, pa.scalar(self.separator)).to_pylist()
        return pa.array([text.decode(errors="replace") for text in texts], pa.string())


def _to_list_array(rows: list[bytes]) -> pa.ListArray:
    offsets = np.cumsum([0, *map(len, rows)]) // _ID_BYTES
    return pa.ListArray.from_arrays(
        pa.array(offsets, pa.int32()), np.frombuffer(b"".join(rows), "<i4")
    )


@lru_cache(4)
def _serialize_models(tokenizer_json: str, *kinds: type) -> bytes:
    return cloudpickle.dumps([model_cls(tokenizer_json) for model_cls in kinds])


def _distribute_models(
    rows: DataFrame, tokenizer: str | None, *kinds: type
) -> Callable[[], list]:
    """Send prebuilt models to the workers, since building the automaton takes far more memory than using it."""
    return cache_per_worker(
        rows.sparkSession,
        cloudpickle.loads,
        _serialize_models(read_tokenizer(tokenizer), *kinds),
    )


def encode(
    docs: DataFrame, tokenizer: str | None = None, as_bytes: bool = False
) -> DataFrame:
    """Tokenize ``text`` and add ``ids`` and ``n_tokens`` columns. ``tokenizer`` is the path to a tokenizer JSON file.

    ``ids`` is an integer array or, with ``as_bytes``, packed little-endian unsigned 32-bit integers, the
    format that training data loaders read. No special tokens are inserted and there is no truncation or
    padding, but a special token that appears literally in the text is mapped to its id. Null or empty text
    produces no ids. Rows are encoded independently, without a shuffle.
    """
    get_models = _distribute_models(docs, tokenizer, _TextEncoder)

    def encode_batch(texts: pa.Array) -> pa.Array:
        packed_ids = list(get_models()[0].encode(texts.to_pylist()))
        return (
            pa.array(packed_ids, pa.binary())
            if as_bytes
            else _to_list_array(packed_ids)
        )

    encoded_df = nest_columns(
        docs,
        ids=apply_arrow_udf(
            encode_batch, "binary" if as_bytes else "array<int>", sanitize_utf8("text")
        ),
    )
    n_tokens = F.octet_length("ids") / _ID_BYTES if as_bytes else F.size("ids")
    return unnest_columns(
        encoded_df.withColumn("n_tokens", n_tokens.cast("bigint")), "ids", "n_tokens"
    )


def decode(encoded_df: DataFrame, tokenizer: str | None = None) -> DataFrame:
    """Decode ``ids`` (an array or packed bytes) into a ``decoded`` text column, keeping special tokens.

    Null or empty ids decode to an empty string. An id beyond the vocabulary range fails the job.
    """
    get_models = _distribute_models(encoded_df, tokenizer, _Decoder)
    decoded_col = apply_arrow_udf(
        lambda ids: get_models()[0].decode(ids), "string", F.col("ids")
    )
    return unnest_columns(nest_columns(encoded_df, decoded=decoded_col), "decoded")


def round_trip(docs: DataFrame, tokenizer: str | None = None) -> DataFrame:
    """Apply ``encode`` with ``as_bytes`` and then ``decode`` in a single UDF. Duplicate rows get identical results.

    Chaining the two functions would use two Python workers per task, each eventually holding both models.
    """
    get_models = _distribute_models(docs, tokenizer, _Decoder, _TextEncoder)

    def encode_and_decode(texts: pa.Array) -> pa.Array:
        decoder, encoder = get_models()
        ids = pa.array(list(encoder.encode(texts.to_pylist())), pa.binary())
        return pa.StructArray.from_arrays(
            [ids, decoder.decode(ids)], ["ids", "decoded"]
        )

    result_df = nest_columns(
        docs,
        both=apply_arrow_udf(
            encode_and_decode, "ids binary, decoded string", sanitize_utf8("text")
        ),
    )
    n_tokens = (F.octet_length("both.ids") / _ID_BYTES).cast("bigint").alias("n_tokens")
    return unnest_columns(
        result_df.select("row", "both.*", n_tokens), "ids", "n_tokens", "decoded"
    )
