"""Tests for columns that queries derive from operator output, against Python references on synthetic edge cases."""

import hashlib
import struct
import zlib
from itertools import combinations

import pytest
from tokenizers import Tokenizer

from firmfold.llm import queries
from firmfold.llm.tokenizer_file import read_tokenizer
from tests.llm.corpus import make_documents, prose, add_conflicting_columns
from tests.llm.test_simhash import (
    reference_components,
    hamming_distance,
    plain_fingerprint,
)
from tests.support import collect_sorted_rows

TEXTS = [
    None,
    "",
    " \n",
    "é𝄞",
    prose(1, 30_000),
    prose(1, 30_001),
    *(prose(n, n) for n in range(90)),
]
ROWS = [
    (n, text, [None, "en", "de"][n % 3], [None, "web"][n % 2])
    for n, text in enumerate(TEXTS)
]
ROWS.insert(3, ROWS[3])


@pytest.fixture(scope="module")
def tables(spark, tmp_path_factory):
    data_dir = tmp_path_factory.mktemp("odd")
    add_conflicting_columns(make_documents(spark, ROWS)).write.parquet(
        f"{data_dir}/documents.parquet"
    )
    return str(data_dir)


def test_shards_are_balanced_hilbert_ranges_with_correct_sizes_and_checksums(
    spark, tables
):
    actual = sorted(
        queries.hilbert_shards(spark, tables).collect(),
        key=lambda row: (row.shard, row.slot),
    )
    encoded = [(doc_id, (text or "").encode()) for doc_id, text, *_ in ROWS]
    assert sorted((*row[:4], row.grown_shard) for row in actual) == [
        (doc_id, len(text) + 16, zlib.crc32(text), "rows", None)
        for doc_id, text in encoded
    ]
    assert actual == sorted(
        actual, key=lambda row: (row.curve_index, row.text_crc32, row.doc_id)
    )
    slots_by_shard = [
        [row.slot for row in actual if row.shard == shard] for shard in range(40)
    ]
    assert all(slots in ([0, 1], [0, 1, 2]) for slots in slots_by_shard) and sum(
        map(len, slots_by_shard)
    ) == len(ROWS)


def test_token_digests_match_reference_tokenizer(spark, tables):
    tokenizer = Tokenizer.from_str(read_tokenizer())
    expected = []
    for doc_id, text, *_ in ROWS:
        ids = tokenizer.encode(text or "", add_special_tokens=False).ids
        payloads = (
            struct.pack(f"<{len(ids)}I", *ids),
            tokenizer.decode(ids, skip_special_tokens=False).encode(),
        )
        expected.append(
            (
                doc_id,
                len(ids),
                *(hashlib.sha256(payload).hexdigest() for payload in payloads),
            )
        )
    assert collect_sorted_rows(queries.token_digests(spark, tables)) == expected


def test_near_copies_returns_hex_fingerprint_and_min_id_of_connected_component(
    spark, tables
):
    fingerprints = {doc_id: plain_fingerprint(text) for doc_id, text, *_ in ROWS}
    component_ids = reference_components(
        fingerprints,
        [
            (a, b)
            for a, b in combinations(fingerprints, 2)
            if hamming_distance(fingerprints[a], fingerprints[b]) <= 4
        ],
    )
    expected = [
        (doc_id, f"{fingerprints[doc_id] % 2**64:016x}", component_ids[doc_id])
        for doc_id, *_ in ROWS
    ]
    assert collect_sorted_rows(queries.near_copies(spark, tables)) == expected
