"""Parse and validate byte-level BPE tokenizer files in the JSON format of the ``tokenizers`` library."""

import json
import os
import unicodedata
from collections.abc import Callable
from functools import partial
from pathlib import Path

from firmfold.errors import InputError

DEFAULT_FILE = "word_bpe_49k.json"

# The pattern a byte-level pre-tokenizer splits words with, unless ``use_regex`` is disabled.
_BYTE_LEVEL_WORD_PATTERN = (
    r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
)


def get_merge_pairs(model: dict) -> list[list[str]]:
    """Return the token pair of each BPE merge, in rank order."""
    return [
        merge.split(" ") if isinstance(merge, str) else merge
        for merge in model["merges"]
    ]


def build_char_to_byte_map() -> dict[str, int]:
    """Map each character of the byte-level alphabet to its byte value. Printable bytes map to themselves."""
    printable = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    non_printable = [byte for byte in range(256) if byte not in printable]
    return {chr(byte): byte for byte in printable} | {
        chr(256 + index): byte for index, byte in enumerate(non_printable)
    }


def _flatten_steps(component: dict | None) -> list[dict]:
    """Return the steps of a normalizer or pre-tokenizer, flattening nested sequences."""
    if component and component["type"] == "Sequence":
        return [
            step
            for child in component.get("normalizers") or component.get("pretokenizers")
            for step in _flatten_steps(child)
        ]
    return [component] if component else []


def get_word_patterns(settings: dict) -> list[str | None]:
    """Return the word regex of each pre-tokenizer step that splits text, or None for an unsupported step."""
    patterns = []
    for step in _flatten_steps(settings["pre_tokenizer"]):
        if step["type"] == "Split" and step["invert"] and step["behavior"] == "Removed":
            patterns.append(step["pattern"].get("Regex"))
        elif step["type"] != "ByteLevel" or step["add_prefix_space"]:
            patterns.append(None)
        elif step["use_regex"]:
            patterns.append(_BYTE_LEVEL_WORD_PATTERN)
    return patterns


def _collapse_whitespace(text: str) -> str:
    """Replace each whitespace run with one space. The sentinel dots stop leading and trailing runs being stripped."""
    return " ".join(f".{text}.".split())[1:-1]


def _get_normalizer(step: dict) -> Callable[[str], str] | None:
    if step["type"] == "Replace" and (step["pattern"], step["content"]) == (
        {"Regex": r"\s+"},
        " ",
    ):
        return _collapse_whitespace
    return {"NFC": partial(unicodedata.normalize, "NFC"), "Lowercase": str.lower}.get(
        step["type"]
    )


def normalisers(settings: dict) -> list[Callable[[str], str] | None]:
    """Return a function for each normalizer step, or None for an unsupported step."""
    return list(map(_get_normalizer, _flatten_steps(settings["normalizer"])))


def read_tokenizer(path: str | None = None) -> str:
    """Read and validate a byte-level BPE tokenizer's JSON, by default from ``DEFAULT_FILE`` in ``$TOKENIZER_DIR``.

    Raises ``InputError`` if encoding with this file would not exactly match the ``tokenizers`` library.
    """
    tokenizer_json = Path(
        path or Path(os.environ["TOKENIZER_DIR"], DEFAULT_FILE)
    ).read_text(encoding="utf-8")
    settings = json.loads(tokenizer_json)
    model = settings["model"]
    pre_tokenizers = _flatten_steps(settings["pre_tokenizer"])
    alphabet = {
        char + suffix
        for char in build_char_to_byte_map()
        for suffix in ("", model.get("end_of_word_suffix") or "")
    }
    unsupported = {
        "a model other than plain BPE": model["type"] != "BPE"
        or any(
            model.get(option)
            for option in ("dropout", "continuing_subword_prefix", "ignore_merges")
        ),
        "letters missing from its byte-level alphabet": not any(
            step["type"] == "ByteLevel" for step in pre_tokenizers
        )
        or not alphabet <= dict(model["vocab"]).keys(),
        "no single pattern for its words": len(patterns := get_word_patterns(settings))
        != 1
        or None in patterns,
        "an unknown normaliser": None in normalisers(settings),
        "added tokens that depend on their surroundings": any(
            token[option]
            for token in settings["added_tokens"]
            for option in ("single_word", "lstrip", "rstrip", "normalized")
        ),
        "a decoder other than the byte-level one": settings["decoder"]
        and settings["decoder"]["type"] != "ByteLevel",
    }
    if errors := [message for message, is_present in unsupported.items() if is_present]:
        raise InputError(f"the tokenizer has {' and '.join(errors)}")
    return tokenizer_json
