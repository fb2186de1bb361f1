"""Tests that packing keeps each token exactly once and is as dense as per-piece greedy packing. Texts are synthetic."""

import os
import random
import zlib
from collections import Counter, defaultdict
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from firmfold import InputError
from firmfold.llm import token_ids
from firmfold.llm.packing import (
    split_into_pieces,
    pack,
    assign_pieces,
    shortest_pack_first,
)
from firmfold.llm.queries import packed_pieces
from tests import support
from tests.llm.corpus import make_documents, prose, add_conflicting_columns
from tests.support import get_data_dir, frame, collect_sorted_rows, read_table_rows

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\n",
    "It's 3.14, Mr. J\u030c... A\u0300 la\u00a0<|endoftext|> <|ENDOFTEXT|> ΟΔΟΣ a.,b 'S 😀\x1c\x00",
    "x" * 3000,
]


def tokenizer_path(name: str = "word_bpe_49k.json") -> str:
    return str(Path(os.environ["TOKENIZER_DIR"], name))


def reference_token_ids(
    texts: list[str | None], name: str = "word_bpe_49k.json"
) -> list[list[int]]:
    tokenizer = Tokenizer.from_file(tokenizer_path(name))
    return [
        tokenizer.encode(text or "", add_special_tokens=False).ids + [2]
        for text in texts
    ]


def reference_sequence_sizes(lengths: list[int], capacity: int) -> list[int]:
    sizes = []
    for length in sorted(lengths, reverse=True):
        if sizes and sizes[0] + length <= capacity:
            sizes[0] += length
        else:
            sizes.append(length)
        sizes.sort()
    return sizes


def sequence_sizes(assigned_pieces: list) -> list[int]:
    """Return the sorted token counts of the sequences, asserting that sequence IDs and offsets are contiguous."""
    sizes = defaultdict(int)
    for piece in sorted(
        assigned_pieces, key=lambda piece: (piece.sequence_id, piece.offset)
    ):
        assert piece.offset == sizes[piece.sequence_id]
        sizes[piece.sequence_id] += piece.length
    assert list(sizes) == list(range(len(sizes)))
    return sorted(sizes.values())


@settings(deadline=None, database=None)
@given(st.dictionaries(st.integers(1, 24), st.integers(1, 30)))
def test_histogram_packing_matches_per_piece_packing(histogram):
    patterns = shortest_pack_first(histogram, 24)
    packed_counts = Counter()
    for pattern in patterns:
        assert pattern.tokens == sum(
            length * repeats for length, repeats in pattern.pieces
        )
        packed_counts.update(
            {length: repeats * pattern.sequences for length, repeats in pattern.pieces}
        )
    assert packed_counts == histogram and len(patterns) <= 3 * len(histogram)
    sizes = sorted(
        pattern.tokens for pattern in patterns for _ in range(pattern.sequences)
    )
    assert sizes == reference_sequence_sizes(list(Counter(histogram).elements()), 24)


def test_packing_plan_stays_small_for_a_trillion_pieces():
    patterns = shortest_pack_first(
        {length: 10**12 // length for length in range(1, 4097)}
    )
    assert len(patterns) <= 3 * 4096
    assert sum(pattern.sequences for pattern in patterns if pattern.tokens < 4096) <= 1


def test_token_ids_match_reference_tokenizer_under_cache_eviction(monkeypatch):
    monkeypatch.setattr(token_ids, "REMEMBERED_WORDS", 200)
    fragments = [
        *"aZJ.,'s7 \n\t\u030c\u0300\u00a0\u2000Σé<|",
        " A",
        "<|endoftext|>",
        "<|EndOfText|>",
        "ll",
        "İ",
    ]
    rng = random.Random(3)
    encoder = token_ids._CachingEncoder(
        Path(tokenizer_path()).read_text(encoding="utf-8")
    )
    texts = ["".join(rng.choices(fragments, k=rng.randrange(12))) for _ in range(6000)]
    batches = [
        texts[:1],
        [""],
        texts[1:3],
        *(texts[start : start + 100] for start in range(3, len(texts), 100)),
    ]
    actual = [ids for batch in batches for ids in encoder(pa.array(batch)).to_pylist()]
    assert encoder.by_word and len(encoder.words) <= 200
    assert [
        np.frombuffer(ids, "<u4").tolist() + [2] for ids in actual
    ] == reference_token_ids(sum(batches, []))


@pytest.mark.parametrize("name", ["word_bpe_49k.json", "byte_bpe_50k.json"])
def test_unpacking_sequences_restores_every_document(spark, name):
    texts = [*EDGE_CASE_TEXTS, *(prose(size, size) for size in range(1, 70))]
    pieces_by_doc = defaultdict(dict)
    for sequence in pack(
        make_documents(spark, texts), 48, tokenizer_path(name), pad_id=255
    ).collect():
        ids = np.frombuffer(sequence.ids, "<u4").tolist()
        assert ids[sequence.n_tokens :] == [255] * (
            0 if sequence.n_tokens.bit_count() == 1 else 48 - sequence.n_tokens
        )
        for piece in sequence.pieces:
            pieces_by_doc[piece.doc_id][piece.start] = ids[
                piece.offset : piece.offset + piece.length
            ]
    restored_ids = [
        sum((ids for _, ids in sorted(pieces_by_doc[doc_id].items())), [])
        for doc_id in range(len(texts))
    ]
    assert restored_ids == reference_token_ids(texts, name)


def test_sequence_with_power_of_two_length_is_not_padded(spark):
    assert collect_sorted_rows(
        pack(make_documents(spark, ["a b c"]), 6).selectExpr(
            "n_tokens", "length(ids) DIV 4"
        )
    ) == [(4, 4)]
    assert collect_sorted_rows(
        pack(make_documents(spark, ["a b"]), 6).selectExpr(
            "n_tokens", "length(ids) DIV 4"
        )
    ) == [(3, 6)]


def test_packed_pieces_assigns_all_sample_and_edge_case_rows_with_little_padding(
    spark, tmp_path
):
    rows = [
        (row["doc_id"], row["text"])
        for row in read_table_rows(get_data_dir("sf0.01"), "documents")
    ]
    rows += [
        *enumerate(EDGE_CASE_TEXTS, -9),
        rows[0],
        (None, "no id"),
        (-1, "a " * 4095),
        (-2, prose(1, 20_000)),
    ]
    add_conflicting_columns(make_documents(spark, rows)).write.parquet(
        f"{tmp_path}/documents.parquet"
    )
    expected = Counter(
        (
            doc_id,
            start,
            len(piece := ids[start : start + 4096]),
            zlib.crc32(np.array(piece, "<u4")),
            len(ids),
        )
        for (doc_id, _), ids in zip(
            rows, reference_token_ids([text for _, text in rows])
        )
        for start in range(0, len(ids), 4096)
    )
    assigned_pieces = packed_pieces(spark, str(tmp_path)).collect()
    assert Counter(piece[:5] for piece in assigned_pieces) == expected
    sizes = sequence_sizes(assigned_pieces)
    assert sizes == reference_sequence_sizes(
        [piece.length for piece in assigned_pieces], 4096
    )
    assert sum(sizes) > 0.99 * 4096 * len(sizes)


def test_identical_pieces_are_packed_densely_without_partition_skew(spark):
    pieces_df = spark.range(0, 9000, 1, 4).selectExpr(
        "7 AS doc_id", "0 AS start", "10 AS length"
    )
    with support.settings(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    ):
        assigned_pieces = (
            assign_pieces(pieces_df, 100)
            .withColumn("task", F.spark_partition_id())
            .collect()
        )
    assert sequence_sizes(assigned_pieces) == [100] * 900
    assert max(Counter(piece.task for piece in assigned_pieces).values()) < 2000


def test_preserves_extra_columns_accepts_empty_input_and_rejects_invalid_lengths(spark):
    docs = add_conflicting_columns(make_documents(spark, ["a"])).withColumn(
        "Offset", F.lit("own")
    )
    [piece] = assign_pieces(split_into_pieces(docs)).collect()
    assert (piece.row, piece["a.b`c"], piece.offset, len(piece.ids)) == (
        "own row",
        "own a.b`c",
        0,
        8,
    )
    assert pack(make_documents(spark, [])).collect() == []
    for length in (None, 0, 11):
        with pytest.raises(InputError):
            assign_pieces(frame(spark, "length int", [(length,)]), 10, order=())
