"""Remove passages that already occur in an earlier document, using sharded Aho-Corasick automata.

Documents are partitioned into blocks of a few megabytes. Matching every block against every shard of phrases
would take quadratic time, so each block gets its own shard with only the repeated phrases it may contain.

1. Each block emits short hashes of its word windows. The hashes are bucketed to find those that repeat.
2. Each block emits the text behind its repeated hashes. These candidates are verified by exact comparison
   and tagged with the first document that contains them.
3. Each block compiles its confirmed passages into an automaton and streams all of its documents through it.

Hashes only generate candidates, so a collision adds work but never changes the result. Hashes are
pre-aggregated per block, so a passage that occurs in a third of the corpus costs one entry per block.
Document texts are shuffled once.
"""

import math
import re
from collections.abc import Iterator
from itertools import groupby, islice, pairwise
from operator import itemgetter

import ahocorasick
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from firmfold.errors import InputError
from firmfold.llm.frames import LookupTable, get_shuffle_partitions
from firmfold.llm.fuse_filter import scrambled
from firmfold.llm.tasks import SLICE_ROWS, iter_rows
from firmfold.llm.text import sanitize_utf8
from firmfold.runtime import stage_as_parquet

WINDOW_WORDS = 13
MAX_WINDOW_WORDS = 1000
BLOCK_BYTES = 4 << 20

# Each bucket holds the hashes for about this many blocks of text.
_BLOCKS_PER_BUCKET = 2
# A window found in more blocks than this is verified separately from adjacent windows to avoid skew.
_CROWDED_BLOCKS = 64
# Total passage words per automaton. Bounds memory use and keeps the alphabet within the Unicode range.
_AUTOMATON_WORDS = 500_000
# Longer passages are shuffled and matched in overlapping chunks of this many windows.
_PASSAGE_WINDOWS = 1000
_ROW_OVERHEAD_BYTES = 16
_HASH_BITS = 32
_MAX_RANK = 2**63 - 1

_BLOCK_HASHES_SCHEMA = "bucket bigint, block bigint, hashes array<int>"
_REPEATED_HASHES_SCHEMA = (
    "block bigint, bucket bigint, hashes array<int>, venues array<int>"
)
_CANDIDATES_SCHEMA = (
    "venue bigint, first_rank bigint, last_rank bigint, block bigint, passage string"
)
_CONFIRMED_SCHEMA = "block bigint, first_rank bigint, passage string"
_SPANS_TYPE = "array<struct<start bigint, end bigint>>"
_RESULT_SCHEMA = f"doc_id bigint, n_words bigint, n_removed bigint, removed {_SPANS_TYPE}, text string, copies bigint"


def _find_run_boundaries(*columns: np.ndarray) -> np.ndarray:
    """Return the start index of each run that is constant across all columns, followed by the end of the last run."""
    is_boundary = np.ones(len(columns[0]) + 1, bool)
    is_boundary[1:-1] = np.any(
        [column[1:] != column[:-1] for column in columns], axis=0
    )
    return np.flatnonzero(is_boundary)


def _build_list_array(
    offsets: np.ndarray, values: np.ndarray | pa.Array
) -> pa.ListArray:
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


class _DocumentBlock:
    """A block of tokenized documents, sorted by id and dictionary-encoded with a block-local vocabulary."""

    def __init__(self, docs: pa.Table):
        docs = docs.sort_by("doc_id")
        self.doc_ids = docs["doc_id"]
        self.copies = docs["copies"]
        self.ranks = self.doc_ids.fill_null(_MAX_RANK).to_numpy()
        tokens = pc.ascii_split_whitespace(docs["text"].combine_chunks())
        is_word = pc.binary_length(tokens.values).to_numpy() > 0
        self.doc_bounds = np.r_[0, np.cumsum(is_word)][tokens.offsets.to_numpy()]
        encoded = tokens.values.filter(is_word).dictionary_encode()
        self.vocabulary = encoded.dictionary
        self.words = encoded.indices.to_numpy()
        self.word_docs = np.repeat(
            np.arange(len(docs), dtype=np.int32), np.diff(self.doc_bounds)
        )

    def windows(self, size: int, buckets: int) -> tuple[np.ndarray, np.ndarray]:
        """Return each window's start position and key, with the bucket in the high bits and the hash in the low bits."""
        n_windows = max(len(self.words) - size + 1, 0)
        vocabulary_bytes = self.vocabulary.cast(pa.binary()).to_pylist()
        word_hashes = np.fromiter(
            map(xxhash.xxh3_64_intdigest, vocabulary_bytes), np.uint64
        )[self.words]
        hashes = np.zeros(n_windows, np.uint64)
        for offset in range(size):
            hashes *= np.uint64(0x9E3779B97F4A7C15)
            hashes += word_hashes[offset : offset + n_windows]
        starts = np.flatnonzero(
            self.word_docs[:n_windows] == self.word_docs[size - 1 :]
        )
        return starts, (
            scrambled(hashes[starts], 0) % np.uint64(buckets << _HASH_BITS)
        ).astype(np.int64)

    def joined(self, positions: np.ndarray, offsets: np.ndarray) -> pa.Array:
        """Join the words at ``positions`` with spaces, producing one string per pair of consecutive ``offsets``."""
        return pc.binary_join(
            _build_list_array(offsets, self.vocabulary.take(self.words[positions])), " "
        )


def _bucket_block_hashes(
    number: int, docs: pa.Table, size: int, buckets: int
) -> pa.Table:
    """Group a block's window hashes by bucket, emitting each once, or twice if it occurs in multiple documents."""
    block = _DocumentBlock(docs)
    starts, keys = block.windows(size, buckets)
    order = np.argsort(keys)
    keys = keys[order]
    doc_idx = block.word_docs[starts[order]]
    run_starts = _find_run_boundaries(keys)[:-1]
    in_multiple_docs = np.minimum.reduceat(doc_idx, run_starts) != np.maximum.reduceat(
        doc_idx, run_starts
    )
    keys = np.repeat(keys[run_starts], 1 + in_multiple_docs)
    bounds = _find_run_boundaries(keys >> _HASH_BITS)
    return pa.table(
        {
            "bucket": keys[bounds[:-1]] >> _HASH_BITS,
            "block": np.full(len(bounds) - 1, number),
            "hashes": _build_list_array(
                bounds, (keys % (1 << _HASH_BITS)).astype(np.int32)
            ),
        }
    )


def _explode_list_column(
    table: pa.Table, list_col: str, scalar_col: str
) -> tuple[np.ndarray, np.ndarray]:
    """Flatten ``list_col`` and repeat each row's ``scalar_col`` value once per element."""
    lengths = pc.list_value_length(table[list_col]).to_numpy()
    return pc.list_flatten(table[list_col]).to_numpy(), np.repeat(
        table[scalar_col].to_numpy(), lengths
    )


def _find_repeated_hashes(bucket: int, block_hashes: pa.Table) -> pa.Table:
    """Return each block's repeated hashes, along with the partition key (``venue``) used to verify each one.

    The key is the lowest block id containing the hash, so a passage's windows mostly stay co-located and no
    key receives more distinct windows than a block has. A hot hash gets its own key.
    """
    hashes, blocks = _explode_list_column(block_hashes, "hashes", "block")
    entries = np.sort(hashes.astype(np.int64) << 32 | blocks)
    hashes = (entries >> 32).astype(np.int32)
    blocks = entries.astype(np.int32)
    equals_next = hashes[1:] == hashes[:-1]
    is_repeated = np.r_[equals_next, False] | np.r_[False, equals_next]
    hashes = hashes[is_repeated]
    blocks = blocks[is_repeated]

    bounds = _find_run_boundaries(hashes)
    run_starts, counts = bounds[:-1], np.diff(bounds)
    dedicated_keys = ~((hashes[run_starts] ^ bucket) & 0x7FFFFFFF)
    partition_keys = np.repeat(
        np.where(counts > _CROWDED_BLOCKS, dedicated_keys, blocks[run_starts]), counts
    )
    order = np.argsort(blocks, kind="stable")
    bounds = _find_run_boundaries(blocks[order])
    return pa.table(
        {
            "block": blocks[order[bounds[:-1]]].astype(np.int64),
            "bucket": np.full(len(bounds) - 1, bucket),
            "hashes": _build_list_array(bounds, hashes[order]),
            "venues": _build_list_array(bounds, partition_keys[order]),
        }
    )


def _has_distinct_neighbors(
    phrase_ids: np.ndarray, first_idx: np.ndarray, neighbors: np.ndarray
) -> np.ndarray:
    """Return whether each distinct phrase occurs with more than one distinct neighbor."""
    is_branching = np.zeros(len(first_idx), bool)
    is_branching[phrase_ids[neighbors != neighbors[first_idx][phrase_ids]]] = True
    return is_branching


def _build_candidate_passages(
    number: int, docs: pa.Table, repeated_hashes: pa.Table, size: int, buckets: int
) -> pa.Table:
    """Deduplicate a block's candidate windows and merge them into passages, each with its first and last document.

    Two windows are merged only if they always occur together, so every occurrence of a window in the block
    is part of an occurrence of its whole passage.
    """
    block = _DocumentBlock(docs)
    starts, keys = block.windows(size, buckets)
    hashes, bucket_ids = _explode_list_column(repeated_hashes, "hashes", "bucket")
    match_idx = pc.index_in(
        pa.array(keys), pa.array(bucket_ids << _HASH_BITS | hashes.view(np.uint32))
    )
    starts = starts[match_idx.is_valid().to_numpy(zero_copy_only=False)]
    partition_keys = pc.list_flatten(repeated_hashes["venues"]).to_numpy()[
        match_idx.drop_null().to_numpy()
    ]
    doc_idx = block.word_docs[starts]

    window_words = np.stack(
        [block.words[starts + offset] for offset in range(size)], axis=1
    )
    _, first_idx, phrase_ids = np.unique(
        window_words.view(f"V{4 * size}").ravel(),
        return_index=True,
        return_inverse=True,
    )
    last_doc_idx = np.zeros(len(first_idx), np.int32)
    np.maximum.at(last_doc_idx, phrase_ids, doc_idx)
    is_consecutive = (starts - 1 == np.roll(starts, 1)) & (
        doc_idx == np.roll(doc_idx, 1)
    )
    is_merge_point = _has_distinct_neighbors(
        phrase_ids, first_idx, np.where(is_consecutive, np.roll(phrase_ids, 1), -1)
    )
    is_branch_point = _has_distinct_neighbors(
        phrase_ids,
        first_idx,
        np.where(np.roll(is_consecutive, -1), np.roll(phrase_ids, -1), -1),
    )
    is_passage_start = (
        ~is_consecutive
        | is_merge_point[phrase_ids]
        | is_branch_point[np.roll(phrase_ids, 1)]
    )

    first_idx.sort()
    bounds = _find_run_boundaries(
        np.cumsum(is_passage_start)[first_idx],
        partition_keys[first_idx],
        first_idx // _PASSAGE_WINDOWS,
    )
    first_windows = first_idx[bounds[:-1]]
    lengths = np.diff(bounds) + size - 1
    offsets = np.r_[0, np.cumsum(lengths)]
    return pa.table(
        {
            "venue": partition_keys[first_windows].astype(np.int64),
            "first_rank": block.ranks[doc_idx[first_windows]],
            "last_rank": block.ranks[last_doc_idx[phrase_ids[first_windows]]],
            "block": np.full(len(first_windows), number),
            "passage": block.joined(
                np.repeat(starts[first_windows] - offsets[:-1], lengths)
                + np.arange(offsets[-1]),
                offsets,
            ),
        }
    )


def _verify_passage_group(candidates: Iterator[tuple], size: int) -> Iterator[dict]:
    """Yield the parts of one ``venue`` group's passages that are true duplicates. Input must be in document order."""
    first_ranks = {}
    for _, rank, last_rank, block, passage in candidates:
        words = passage.split(" ")
        windows = zip(*(words[offset:] for offset in range(size)))
        start = 0
        for first_rank, run in groupby(
            [first_ranks.setdefault(window, rank) for window in windows]
        ):
            end = start + len(list(run))
            if first_rank < last_rank:
                yield {
                    "block": block,
                    "first_rank": first_rank,
                    "passage": " ".join(words[start : end + size - 1]),
                }
            start = end


def _verify_candidate_batches(
    batches: Iterator[pa.RecordBatch], size: int
) -> Iterator[pa.RecordBatch]:
    groups = groupby(iter_rows(batches), itemgetter(0))
    confirmed = (
        passage
        for _, candidates in groups
        for passage in _verify_passage_group(candidates, size)
    )
    while rows := list(islice(confirmed, SLICE_ROWS)):
        yield pa.RecordBatch.from_pylist(rows)


def _to_symbol_string(codes: np.ndarray) -> str:
    return codes.astype("<u4").tobytes().decode("utf-32-le", "surrogatepass")


def _find_passage_matches(
    block: _DocumentBlock, passages: pa.ListArray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Match tokenized passages against the block with Aho-Corasick, returning each match's span and passage index.

    Each word is encoded as one symbol. Words that appear in no passage map to symbol 0, which always resets
    the automaton, so segments between them that are too short to match are skipped.
    """
    word_ids = pc.index_in(passages.flatten(), block.vocabulary).to_numpy()
    lengths = passages.value_lengths().to_numpy()
    is_used = np.zeros(len(block.vocabulary), bool)
    is_used[word_ids] = True
    symbols = np.cumsum(is_used, dtype=np.uint32) * is_used
    automaton = ahocorasick.Automaton(ahocorasick.STORE_INTS)
    encoded_passages = _to_symbol_string(symbols[word_ids])
    for index, (start, end) in enumerate(pairwise([0, *np.cumsum(lengths).tolist()])):
        automaton.add_word(encoded_passages[start:end], index)
    automaton.make_automaton()

    segments = re.finditer(
        f"[^\0]{{{lengths.min()},}}", _to_symbol_string(symbols[block.words])
    )
    matches = (
        (segment.start() + last, index)
        for segment in segments
        for last, index in automaton.iter(segment[0])
    )
    last_pos, passage_idx = np.fromiter(matches, np.dtype((np.int64, 2))).T
    starts = last_pos + 1 - lengths[passage_idx]
    in_one_document = block.word_docs[starts] == block.word_docs[last_pos]
    return (
        starts[in_one_document],
        last_pos[in_one_document] + 1,
        passage_idx[in_one_document],
    )


def _cut(docs: pa.Table, confirmed: pa.Table) -> pa.Table:
    """Remove passages that occur in an earlier document from a block's documents."""
    block = _DocumentBlock(docs)
    passages = pc.split_pattern(confirmed["passage"].combine_chunks(), " ")
    first_ranks = confirmed["first_rank"].to_numpy()
    coverage_deltas = np.zeros(len(block.words) + 1, np.int32)
    for chunk_start, chunk_end in pairwise(
        _find_run_boundaries(passages.offsets.to_numpy()[:-1] // _AUTOMATON_WORDS)
    ):
        starts, ends, passage_idx = _find_passage_matches(
            block, passages[chunk_start:chunk_end]
        )
        is_duplicate = (
            first_ranks[chunk_start + passage_idx]
            < block.ranks[block.word_docs[starts]]
        )
        np.add.at(coverage_deltas, starts[is_duplicate], 1)
        np.add.at(coverage_deltas, ends[is_duplicate], -1)
    is_removed = np.cumsum(coverage_deltas[:-1], dtype=np.int32) > 0

    run_bounds = _find_run_boundaries(is_removed, block.word_docs)
    starts = run_bounds[:-1][is_removed[run_bounds[:-1]]]
    ends = run_bounds[1:][is_removed[run_bounds[:-1]]]
    doc_starts = block.doc_bounds[block.word_docs[starts]]
    spans = pa.StructArray.from_arrays(
        [starts - doc_starts, ends - doc_starts], ["start", "end"]
    )
    kept_positions = np.flatnonzero(~is_removed)
    kept_bounds = np.searchsorted(kept_positions, block.doc_bounds)
    return pa.table(
        {
            "doc_id": block.doc_ids,
            "n_words": np.diff(block.doc_bounds),
            "n_removed": np.diff(block.doc_bounds - kept_bounds),
            "removed": _build_list_array(
                np.searchsorted(starts, block.doc_bounds), spans
            ),
            "text": block.joined(kept_positions, kept_bounds),
            "copies": block.copies,
        }
    )


def _assign_blocks(docs: DataFrame, block_bytes: int) -> tuple[DataFrame, int]:
    """Return the texts with their ``block`` and the number of ``copies`` each row represents, plus the block count.

    Duplicate rows would all hash to the same block, so they are collapsed into counts to avoid skew. Each count
    is split into salted rows that represent about one block of data each, which also distributes the work of
    expanding the results back into duplicates.
    """
    texts = docs.select(
        F.col("doc_id").cast("bigint"), sanitize_utf8("text").alias("text")
    )
    hashed = texts.withColumn("row_hash", F.xxhash64("doc_id", "text"))
    row_bytes = F.octet_length("text") + _ROW_OVERHEAD_BYTES
    hash_stats = stage_as_parquet(
        hashed.groupBy("row_hash").agg(
            F.count("*").alias("copies"), F.sum(row_bytes).alias("bytes")
        )
    )
    total_bytes, n_duplicate_hashes = hash_stats.agg(
        F.sum("bytes"), F.count_if(F.col("copies") > 1)
    ).first()
    n_blocks = max(
        math.ceil((total_bytes or 0) / block_bytes), 2 * get_shuffle_partitions(docs)
    )

    rows = hashed.withColumn("copies", F.lit(1).cast("bigint"))
    if n_duplicate_hashes:
        duplicate_hashes = LookupTable(
            hash_stats.filter("copies > 1").select("row_hash"), ["row_hash"]
        )
        duplicate_counts = (
            duplicate_hashes.join_to(hashed, "left_semi")
            .groupBy(*hashed.columns)
            .count()
        )
        copies_per_salt = F.ceil(block_bytes / row_bytes)
        salted = duplicate_counts.withColumn(
            "first",
            F.explode(F.sequence(F.lit(0), F.col("count") - 1, copies_per_salt)),
        ).select(
            *texts.columns,
            F.xxhash64("row_hash", "first").alias("row_hash"),
            F.least(copies_per_salt, F.col("count") - F.col("first")).alias("copies"),
        )
        rows = duplicate_hashes.join_to(rows, "left_anti").unionByName(salted)
    return (
        rows.withColumn("block", F.pmod("row_hash", F.lit(n_blocks))).drop("row_hash"),
        n_blocks,
    )


def remove_repeated_passages(
    docs: DataFrame, size: int = WINDOW_WORDS, block_bytes: int = BLOCK_BYTES
) -> DataFrame:
    """Return each row's ``doc_id``, ``n_words``, ``n_removed``, ``removed`` word spans and remaining ``text``.

    A word is removed if it falls in a window of ``size`` words that also occurs in a document with a smaller
    id. Windows are evaluated on the original input, so repeats within their first document are kept. Spans
    are zero-based, end-exclusive word offsets, and the remaining words are joined by single spaces. Texts
    shorter than a window lose no words. Rows with the same id, or with null ids, are not deduplicated
    against each other.

    Each task needs Python memory of about 40 times ``block_bytes`` or its longest text, whichever is larger.
    Larger blocks produce fewer, larger shuffle records, so increase ``block_bytes`` with the corpus size as
    far as executor memory allows.
    """
    if not 1 <= size <= MAX_WINDOW_WORDS:
        raise InputError(f"a window must have 1 to {MAX_WINDOW_WORDS} words")
    texts, n_blocks = _assign_blocks(docs, block_bytes)
    blocks = texts.groupBy("block")
    buckets = n_blocks // _BLOCKS_PER_BUCKET

    block_hashes = blocks.applyInArrow(
        lambda key, rows: _bucket_block_hashes(key[0].as_py(), rows, size, buckets),
        _BLOCK_HASHES_SCHEMA,
    )
    repeated_hashes = block_hashes.groupBy("bucket").applyInArrow(
        lambda key, rows: _find_repeated_hashes(key[0].as_py(), rows),
        _REPEATED_HASHES_SCHEMA,
    )
    candidates = blocks.cogroup(repeated_hashes.groupBy("block")).applyInArrow(
        lambda key, rows, hashes: _build_candidate_passages(
            key[0].as_py(), rows, hashes, size, buckets
        ),
        _CANDIDATES_SCHEMA,
    )
    sorted_candidates = candidates.repartition("venue").sortWithinPartitions(
        "venue", "first_rank"
    )
    confirmed = sorted_candidates.mapInArrow(
        lambda batches: _verify_candidate_batches(batches, size), _CONFIRMED_SCHEMA
    )
    deduplicated = blocks.cogroup(confirmed.groupBy("block")).applyInArrow(
        _cut, _RESULT_SCHEMA
    )
    return deduplicated.withColumn(
        "copy", F.explode(F.sequence(F.lit(1), "copies"))
    ).drop("copy", "copies")
