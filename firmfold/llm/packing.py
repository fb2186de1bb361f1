"""Pack documents into training sequences using shortest-pack-first histogram packing.

See Krell et al., "Efficient Sequence Packing without Cross-contamination" (2021). Pieces of equal length are
interchangeable, so planning needs only a length histogram, and the plan stores only the number of sequences
per pattern. The plan's size depends on the sequence capacity, not on the corpus size.
Pieces are then ranked by descending length and joined to their slot in the plan by rank.
"""

import heapq
import math
from collections.abc import Iterator, Mapping, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from firmfold.errors import InputError
from firmfold.llm.frames import MAX_BROADCAST_BYTES, nest_columns, unnest_columns
from firmfold.llm.token_ids import ID_BYTES, encode_token_ids
from firmfold.operators.grouping import number_rows
from firmfold.runtime import stage_as_parquet

SEQUENCE_CAPACITY = 4096
EOS_TOKEN_ID = 2
# Bounds the histogram, which is collected to the driver with at most one row per length.
MAX_CAPACITY = 1 << 20

# Number of buckets in the range join between ranks and slots, so that each piece is compared with few slots.
_NUM_RANK_RANGES = 1 << 14
_SLOT_COLUMNS = (
    "first_rank",
    "end_rank",
    "per_sequence",
    "first_sequence",
    "first_offset",
)
_SLOT_BYTES = 8 * (len(_SLOT_COLUMNS) + 1)


class Pattern(NamedTuple):
    """A layout shared by ``sequences`` sequences of ``tokens`` tokens each, with ``pieces`` as (length, repeats) pairs."""

    tokens: int
    pieces: tuple[tuple[int, int], ...]
    sequences: int

    def extended(self, length: int, repeats: int, n_sequences: int) -> "Pattern":
        """Return a pattern for ``n_sequences`` sequences with ``repeats`` more pieces, each no longer than the last one."""
        pieces, existing_repeats = self.pieces, 0
        if pieces and pieces[-1][0] == length:
            pieces, existing_repeats = pieces[:-1], pieces[-1][1]
        return Pattern(
            self.tokens + length * repeats,
            (*pieces, (length, existing_repeats + repeats)),
            n_sequences,
        )


def shortest_pack_first(
    histogram: Mapping[int, int], capacity: int = SEQUENCE_CAPACITY
) -> list[Pattern]:
    """Compute packing patterns by adding each piece, longest first, to the shortest sequence that can fit it.

    A new sequence is started only if the piece fits in no existing one. Each length adds at most three patterns.
    """
    patterns, empty_pattern = [], Pattern(0, (), 0)
    for length, n_remaining in sorted(histogram.items(), reverse=True):
        while n_remaining and patterns and patterns[0].tokens + length <= capacity:
            shortest = heapq.heappop(patterns)
            n_assigned = min(n_remaining, shortest.sequences)
            heapq.heappush(patterns, shortest.extended(length, 1, n_assigned))
            if n_assigned < shortest.sequences:
                heapq.heappush(
                    patterns,
                    shortest._replace(sequences=shortest.sequences - n_assigned),
                )
            n_remaining -= n_assigned
        n_full, remainder = divmod(n_remaining, capacity // length)
        for repeats, n_sequences in ((capacity // length, n_full), (remainder, 1)):
            if repeats and n_sequences:
                heapq.heappush(
                    patterns, empty_pattern.extended(length, repeats, n_sequences)
                )
    return sorted(patterns, key=lambda pattern: pattern.pieces, reverse=True)


def _iter_slots(patterns: Sequence[Pattern]) -> Iterator[tuple[int, ...]]:
    """Yield a ``_SLOT_COLUMNS`` row for each length in each pattern. Piece ranks are zero-based, longest first."""
    slots, first_sequence = [], 0
    for pattern in patterns:
        offset = 0
        for length, repeats in pattern.pieces:
            slots.append((-length, first_sequence, offset, repeats, pattern.sequences))
            offset += length * repeats
        first_sequence += pattern.sequences
    rank = 0
    for _, first_sequence, offset, repeats, n_sequences in sorted(slots):
        yield rank, (
            rank := rank + repeats * n_sequences
        ), repeats, first_sequence, offset


def _validate_capacity(capacity: int) -> None:
    if not 1 <= capacity <= MAX_CAPACITY:
        raise InputError(f"a sequence must hold between 1 and {MAX_CAPACITY} tokens")


def split_into_pieces(
    docs: DataFrame,
    capacity: int = SEQUENCE_CAPACITY,
    tokenizer: str | None = None,
    eos_id: int = EOS_TOKEN_ID,
) -> DataFrame:
    """Split documents into one row per piece, replacing ``text`` with ``start``, ``length``, ``doc_tokens`` and ``ids``.

    Each document is encoded with ``encode_token_ids`` and terminated by ``eos_id``, so a null or empty text is one token.
    Only documents that exceed the capacity are split, into full pieces and a remainder. Duplicate rows are preserved.
    """
    _validate_capacity(capacity)
    token_ids = F.concat(
        encode_token_ids(docs.sparkSession, "text", tokenizer),
        F.lit(eos_id.to_bytes(ID_BYTES, "little")),
    )
    encoded_df = nest_columns(docs, whole=token_ids).withColumn(
        "doc_tokens", F.expr(f"octet_length(whole) DIV {ID_BYTES}")
    )
    exploded_df = encoded_df.withColumn(
        "start",
        F.explode(F.sequence(F.lit(0), F.col("doc_tokens") - 1, F.lit(capacity))),
    )
    pieces_df = exploded_df.withColumns(
        {
            "length": F.least(F.lit(capacity), F.col("doc_tokens") - F.col("start")),
            "ids": F.substring(
                "whole",
                (F.col("start") * ID_BYTES + 1).cast("int"),
                capacity * ID_BYTES,
            ),
        }
    )
    return unnest_columns(pieces_df, "start", "length", "doc_tokens", "ids").drop(
        "text"
    )


def assign_pieces(
    pieces_df: DataFrame,
    capacity: int = SEQUENCE_CAPACITY,
    order: Sequence[str] = ("doc_id", "start"),
) -> DataFrame:
    """Assign each piece a ``sequence_id`` and ``offset`` based on its ``length``. Both start at 0 and have no gaps.

    Pieces of equal length are ranked by the ``order`` columns, nulls last; remaining ties, such as duplicate
    rows, get consecutive ranks in arbitrary order. The sort is range-partitioned, so it tolerates skewed
    lengths. All columns are shuffled, so drop ``ids`` first if only the plan is needed.
    Raises ``InputError`` if a length is null, below 1 or above the capacity.
    """
    _validate_capacity(capacity)
    staged_df = stage_as_parquet(
        nest_columns(pieces_df, length=F.col("length").cast("bigint"))
    )
    histogram = dict(
        staged_df.groupBy(F.when(F.col("length").between(1, capacity), F.col("length")))
        .count()
        .collect()
    )
    if None in histogram:
        raise InputError(
            f"{histogram[None]} pieces have no length between 1 and {capacity}"
        )

    plan = np.array(
        list(_iter_slots(shortest_pack_first(histogram, capacity))), np.int64
    ).reshape(-1, len(_SLOT_COLUMNS))
    bucket_width = max(math.ceil(sum(histogram.values()) / _NUM_RANK_RANGES), 1)
    slots_df = staged_df.sparkSession.createDataFrame(
        pa.table(list(plan.T), _SLOT_COLUMNS)
    ).withColumn(
        "stretch",
        F.expr(
            f"explode(sequence(first_rank DIV {bucket_width}, (end_rank - 1) DIV {bucket_width}))"
        ),
    )
    if (len(plan) + _NUM_RANK_RANGES) * _SLOT_BYTES <= MAX_BROADCAST_BYTES:
        slots_df = F.broadcast(slots_df)

    sort_keys = [
        F.desc("length"),
        *(F.col("row").getField(name).asc_nulls_last() for name in order),
        "arrival",
    ]
    ranked_df = number_rows(
        staged_df.withColumn("arrival", F.monotonically_increasing_id()),
        sort_keys,
        "rank",
        start=0,
    )
    joined_df = ranked_df.withColumn(
        "stretch", F.expr(f"rank DIV {bucket_width}")
    ).join(slots_df, "stretch")
    assigned_df = joined_df.filter("first_rank <= rank AND rank < end_rank").selectExpr(
        "row",
        "first_sequence + (rank - first_rank) DIV per_sequence AS sequence_id",
        "first_offset + (rank - first_rank) % per_sequence * length AS offset",
    )
    return unnest_columns(assigned_df, "sequence_id", "offset")


def assemble_sequences(
    assigned_df: DataFrame, capacity: int = SEQUENCE_CAPACITY, pad_id: int = 0
) -> DataFrame:
    """Aggregate assigned pieces by ``sequence_id`` into ``n_tokens``, ``ids``, and ``pieces`` for attention masks.

    Each sequence is padded to the capacity unless its token count is a power of two.
    """
    sorted_pieces = F.sort_array(
        F.collect_list(F.struct("offset", "length", "doc_id", "start", "ids"))
    )
    grouped_df = assigned_df.groupBy("sequence_id").agg(
        F.sum("length").alias("n_tokens"), sorted_pieces.alias("listed")
    )
    pad_length = (
        F.when(F.bit_count("n_tokens") == 1, 0)
        .otherwise(capacity - F.col("n_tokens"))
        .cast("int")
    )
    # array_join and repeat accept only strings, but operate on raw bytes, so casting binary to string is safe.
    token_ids = F.array_join(F.col("listed.ids").cast("array<string>"), "")
    padding = F.repeat(
        F.lit(pad_id.to_bytes(ID_BYTES, "little")).cast("string"), pad_length
    )
    piece_metadata = F.transform("listed", lambda piece: piece.dropFields("ids"))
    return grouped_df.select(
        "sequence_id",
        "n_tokens",
        F.concat(token_ids, padding).cast("binary").alias("ids"),
        piece_metadata.alias("pieces"),
    )


def pack(
    docs: DataFrame,
    capacity: int = SEQUENCE_CAPACITY,
    tokenizer: str | None = None,
    eos_id: int = EOS_TOKEN_ID,
    pad_id: int = 0,
) -> DataFrame:
    """Pack documents into training sequences that contain every token of every document exactly once."""
    pieces_df = split_into_pieces(
        docs.select("doc_id", "text"), capacity, tokenizer, eos_id
    )
    return assemble_sequences(assign_pieces(pieces_df, capacity), capacity, pad_id)
