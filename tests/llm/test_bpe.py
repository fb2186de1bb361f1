"""Test BPE encoding and decoding against the tokenizers library and a naive pairwise merge implementation."""

import json
import os
import random
import struct
from pathlib import Path

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from firmfold import InputError
from firmfold.llm import bpe
from firmfold.llm.tokenizer_file import read_tokenizer
from tests.llm.corpus import make_documents, prose
from tests.support import frame, collect_sorted_rows

# Synthetic edge cases: case mapping, combining characters, unusual whitespace, special tokens and very long words.
TEXTS = [
    None,
    "",
    " \n\t",
    "Hello, World!  It's 2024's  'best' ...",
    "ΟΔΟΣ İstanbul ǅ ẞ ﬁ",
    "e\N{COMBINING ACUTE ACCENT} x",
    " \N{COMBINING ACUTE ACCENT}",
    "a\x1cb\x85c\xa0 d\N{IDEOGRAPHIC SPACE}\N{ZERO WIDTH SPACE}e !\x1f \x00",
    "日本語 한국어 👩‍🔬",
    "a<|endoftext|>b <|startoftext|> <|ENDOFTEXT|> <|endoftext",
    "x</w> </w>",
    "½ ٣4 Ⅷ",
    "a" * 50_001,
    "!?" * 9000,
    "trailing   ",
    "\n\n\nlines\r\n\r\n  indented",
    prose(1, 100_000),
]


def tokenizer_path(name: str) -> str:
    return str(Path(os.environ["TOKENIZER_DIR"], name))


def random_texts(count: int) -> list[str]:
    rng = random.Random(0)
    alphabet = [
        *"aaeetthhinrs   ''\n.,!0éÜ" * 30,
        *(chr(code_point) for code_point in rng.sample(range(0xD800), 200)),
    ]
    return ["".join(rng.choices(alphabet, k=rng.randrange(200))) for _ in range(count)]


@pytest.mark.parametrize("name", ["word_bpe_49k.json", "byte_bpe_50k.json"])
def test_encode_and_decode_match_tokenizers_library(spark, name):
    path, texts = tokenizer_path(name), TEXTS + random_texts(1000)
    texts += [
        f"{c}a{c} {c}{c}1 '{c}. {c}"
        for c in map(chr, [*range(0x500), *range(0x2000, 0x2070)])
    ]
    reference = Tokenizer.from_file(path)
    texts.append(
        " ".join(
            token.removesuffix("</w>")
            for token in reference.get_vocab()
            if token.isascii()
        )
    )
    expected_ids = [
        reference.encode(text or "", add_special_tokens=False).ids for text in texts
    ]
    actual = collect_sorted_rows(
        bpe.decode(bpe.encode(make_documents(spark, texts), path), path),
        "doc_id",
        "ids",
        "n_tokens",
        "decoded",
    )
    assert actual == [
        (doc_id, ids, len(ids), reference.decode(ids, skip_special_tokens=False))
        for doc_id, ids in enumerate(expected_ids)
    ]


def test_binary_ids_are_little_endian_and_round_trip(spark):
    encoded = bpe.encode(
        make_documents(spark, [(1, "A cat"), (1, "A cat"), (None, None)]), as_bytes=True
    )
    expected_row = (1, struct.pack("<2I", 320, 2368), 2, "a</w> cat</w>")
    assert collect_sorted_rows(
        bpe.decode(encoded), "doc_id", "ids", "n_tokens", "decoded"
    ) == [(None, b"", 0, ""), expected_row, expected_row]
    assert collect_sorted_rows(
        bpe.round_trip(encoded.drop("ids", "n_tokens"))
    ) == collect_sorted_rows(bpe.decode(encoded))


@pytest.mark.parametrize("form", ["binary", "array<int>"])
def test_null_ids_decode_to_empty_string(spark, form):
    assert collect_sorted_rows(
        bpe.decode(frame(spark, f"ids {form}", [(None,)])), "decoded"
    ) == [("",)]


@settings(max_examples=300, deadline=None, database=None)
@given(st.randoms(use_true_random=False), st.text("abc", max_size=30))
def test_prefix_encoder_matches_naive_bpe_for_random_merges(rng, word):
    vocab, merges = ["a", "b", "c"], []
    for _ in range(25):
        if "".join(pair := rng.choices(vocab, k=2)) not in vocab:
            merges.append(pair)
            vocab.append("".join(pair))
    tokens = list(word)
    while applicable_merges := [
        (merges.index(tokens[pos : pos + 2]), pos)
        for pos in range(len(tokens))
        if tokens[pos : pos + 2] in merges
    ]:
        pos = min(applicable_merges)[1]
        tokens[pos : pos + 2] = [tokens[pos] + tokens[pos + 1]]
    encoder = bpe.PrefixEncoder(
        {
            "vocab": {token: token_id for token_id, token in enumerate(vocab)},
            "merges": merges,
        }
    )
    assert encoder.encode(word) == struct.pack(
        f"<{len(tokens)}I", *map(vocab.index, tokens)
    )
    substrings = [word[start:end] for start in range(3) for end in range(len(word) + 1)]
    assert encoder.encode_all(substrings) == list(map(encoder.encode, substrings))


def test_small_batches_and_cache_eviction_do_not_change_ids(monkeypatch):
    monkeypatch.setattr(bpe, "WORD_CACHE_BYTES", 20_000)
    monkeypatch.setattr(bpe, "_CHARACTERS_AT_ONCE", 500)
    monkeypatch.setattr(bpe, "_PAIR_SLOTS", 7)
    definition = read_tokenizer()
    texts = [f"{text}<|endoftext|>" for text in random_texts(100)]
    expected_ids = [
        encoding.ids
        for encoding in Tokenizer.from_str(definition).encode_batch(
            texts, add_special_tokens=False
        )
    ]
    assert list(bpe._TextEncoder(definition).encode(texts)) == [
        struct.pack(f"<{len(ids)}I", *ids) for ids in expected_ids
    ]


def test_rejects_tokenizer_with_bpe_dropout(tmp_path):
    definition = json.loads(read_tokenizer())
    definition["model"]["dropout"] = 0.1
    (tmp_path / "random.json").write_text(json.dumps(definition))
    with pytest.raises(InputError, match="plain BPE"):
        read_tokenizer(str(tmp_path / "random.json"))


def test_rejects_tokenizer_with_missing_end_of_word_token(tmp_path):
    definition = json.loads(read_tokenizer())
    del definition["model"]["vocab"]["q</w>"]
    (tmp_path / "gappy.json").write_text(json.dumps(definition))
    with pytest.raises(InputError, match="letters missing"):
        read_tokenizer(str(tmp_path / "gappy.json"))
