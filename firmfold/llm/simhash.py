"""Near-duplicate detection by SimHash, with a grid range join over segment popcounts.

Each fingerprint is split into 32 two-bit segments, whose popcounts are the coordinates of a point. The
Manhattan distance between two points is a lower bound on the Hamming distance between their fingerprints.

A single grid over all 32 axes would have tens of thousands of neighboring cells, so the axes are split into
groups. Points within distance r differ in at most r groups, so they share a unit cell in the grid that
excludes those groups. Candidate pairs in a cell are filtered by Manhattan distance, then by Hamming distance.
"""

import math
from collections.abc import Iterator
from functools import partial
from itertools import combinations, islice, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from firmfold.errors import InputError
from firmfold.functions.literals import typed_literal
from firmfold.llm.frames import (
    IDENTITY_COLUMNS,
    LookupTable,
    identity_exprs,
    dedup_priority,
    filter_kept_documents,
)
from firmfold.llm.tasks import apply_row_udf
from firmfold.llm.text import to_utf8_bytes
from firmfold.operators.clusters import CHUNK_SIZE, connected_components
from firmfold.operators.grouping import skew_safe_join
from firmfold.runtime import checkpoint, stage_as_parquet

SHINGLE_WORDS = 4
MAX_DISTANCE = 4
HASH_SEED = 42

# Larger cells are split into parts of about this many points. Each pair of parts (a tile) is a unit of work.
POINTS_PER_PART = 512

_NUM_SEGMENTS = 32
_LOW_BITS_MASK = 0x5555555555555555
# Probability that two random segments have equal popcounts: (1 + 4 + 1) / 16.
_SEGMENT_COLLISION_PROBABILITY = 0.375
_MAX_GRIDS = 256
_SHINGLE_BATCH_SIZE = 1 << 16
_POINT_BATCH_SIZE = 1 << 16


def _simhash(text: bytes, shingle_words: int) -> int:
    words = text.lower().split()
    shingles = map(
        b" ".join,
        zip(
            *(
                islice(words, offset, None)
                for offset in range(min(shingle_words, len(words)))
            )
        ),
    )
    hashes = map(xxhash.xxh64_digest, shingles, repeat(HASH_SEED))
    bit_counts, n_shingles = np.zeros(64, np.int64), 0
    while digests := b"".join(islice(hashes, _SHINGLE_BATCH_SIZE)):
        bit_counts += (
            np.unpackbits(np.frombuffer(digests, np.uint8))
            .reshape(-1, 64)
            .sum(axis=0, dtype=np.int32)
        )
        n_shingles += len(digests) // 8
    return int.from_bytes(
        np.packbits(2 * bit_counts > n_shingles).tobytes(), "big", signed=True
    )


def fingerprint(text: Column | str, shingle_words: int = SHINGLE_WORDS) -> Column:
    """Compute the 64-bit SimHash of a text.

    A bit is set if it is set in more than half of the shingles' XXH64 hashes, counting repeated shingles.
    Only ASCII letters are lowercased. A text shorter than a shingle is treated as a single shingle, and a
    text with no words hashes to 0.
    """
    return apply_row_udf(
        partial(_simhash, shingle_words=shingle_words), "bigint", to_utf8_bytes(text)
    )


def segment_counts(bits: Column) -> Column:
    """Convert a fingerprint to a point, encoding each segment's popcount in unary: 00, 01 or 11.

    With this encoding, the Manhattan distance between two points is the popcount of their XOR.
    """
    low = bits.bitwiseAND(_LOW_BITS_MASK)
    high = F.shiftrightunsigned(bits, 1).bitwiseAND(_LOW_BITS_MASK)
    return low.bitwiseOR(high).bitwiseOR(F.shiftleft(low.bitwiseAND(high), 1))


def build_grid_masks(max_distance: int, n_points: int) -> list[int]:
    """Return the axis bitmask of each grid. Larger inputs use more and finer grids, which find the same matches."""
    groups_per_grid = 2
    while (
        n_points
        * _SEGMENT_COLLISION_PROBABILITY
        ** (_NUM_SEGMENTS * groups_per_grid / (max_distance + groups_per_grid))
        > POINTS_PER_PART / 8
        and math.comb(max_distance + groups_per_grid + 1, max_distance) <= _MAX_GRIDS
        and max_distance + groups_per_grid < _NUM_SEGMENTS
    ):
        groups_per_grid += 1
    n_groups = max_distance + groups_per_grid
    group_masks = [
        sum(0b11 << 2 * axis for axis in range(first_axis, _NUM_SEGMENTS, n_groups))
        for first_axis in range(n_groups)
    ]
    return [
        (sum(selected) + 2**63) % 2**64 - 2**63
        for selected in combinations(group_masks, groups_per_grid)
    ]


def _assign_tiles(
    points: DataFrame, masks: list[int], points_per_part: int
) -> DataFrame:
    """Assign each point to its cell in every grid, replicating it once per part in oversized cells."""
    grid_points = points.select(
        "fingerprint",
        "point",
        F.explode(typed_literal(masks, "array<bigint>")).alias("mask"),
    )
    cells = grid_points.select(
        "fingerprint",
        F.xxhash64("mask", F.col("point").bitwiseAND(F.col("mask"))).alias("cell"),
    )
    oversized_cells = (
        cells.groupBy("cell")
        .agg(F.ceil(F.count("*") / points_per_part).alias("parts"))
        .filter("parts > 1")
    )
    with_part_counts = (
        LookupTable(oversized_cells, ["cell"]).join_to(cells).fillna(1, ["parts"])
    )
    replicated = with_part_counts.withColumn(
        "other", F.explode(F.sequence(F.lit(0), F.col("parts") - 1))
    )
    part_id = F.pmod(F.xxhash64("fingerprint"), F.col("parts"))
    tile = F.xxhash64("cell", F.least(part_id, "other"), F.greatest(part_id, "other"))
    return replicated.select(tile.alias("tile"), "fingerprint")


def _union_components(
    roots: np.ndarray, src: np.ndarray, dst: np.ndarray
) -> np.ndarray:
    """Union the edges from ``src`` to ``dst`` and return each node's root, the smallest node in its component."""
    while (disconnected := roots[src] != roots[dst]).any():
        src, dst = src[disconnected], dst[disconnected]
        np.minimum.at(
            roots,
            np.maximum(roots[src], roots[dst]),
            np.minimum(roots[src], roots[dst]),
        )
        while ((grandparents := roots[roots]) != roots).any():
            roots = grandparents
    return roots


def _build_spanning_forest(rows: np.ndarray, max_distance: int) -> pa.RecordBatch:
    """Build a spanning forest of the matching pairs in the given tiles, with at most one edge per fingerprint."""
    tiles, bits, points = rows.view(np.uint64)
    fingerprints, nodes = np.unique(rows[1], return_inverse=True)
    roots = np.arange(len(fingerprints))
    left = np.arange(len(tiles))
    offset = 0
    while len(left):
        offset += 1
        left = left[left + offset < len(tiles)]
        left = left[tiles[left] == tiles[left + offset]]
        candidates = left[
            np.bitwise_count(points[left] ^ points[left + offset]) <= max_distance
        ]
        matches = candidates[
            np.bitwise_count(bits[candidates] ^ bits[candidates + offset])
            <= max_distance
        ]
        roots = _union_components(roots, nodes[matches], nodes[matches + offset])
    non_roots = np.flatnonzero(roots != np.arange(len(roots)))
    return pa.record_batch(
        {"a": fingerprints[non_roots], "b": fingerprints[roots[non_roots]]}
    )


def _iter_spanning_forests(
    batches: Iterator[pa.RecordBatch], max_distance: int
) -> Iterator[pa.RecordBatch]:
    buffer = np.empty((3, 0), np.int64)
    for batch in batches:
        buffer = np.hstack([buffer, [column.to_numpy() for column in batch.columns]])
        if buffer.shape[1] >= _POINT_BATCH_SIZE:
            complete_tiles, buffer = np.hsplit(
                buffer, [np.searchsorted(buffer[0], buffer[0, -1])]
            )
            yield _build_spanning_forest(complete_tiles, max_distance)
    yield _build_spanning_forest(buffer, max_distance)


def find_similarity_edges(
    fingerprints: DataFrame, max_distance: int, points_per_part: int = POINTS_PER_PART
) -> DataFrame:
    """Return edges (``a``, ``b``) with the same connected components as the distinct fingerprints' similarity graph.

    No match is missed, but a cluster of near-duplicates yields a spanning tree per task instead of all pairs.
    """
    if not 0 <= max_distance <= _NUM_SEGMENTS - 2:
        raise InputError(f"the distance must be between 0 and {_NUM_SEGMENTS - 2} bits")
    point = segment_counts(F.col("fingerprint"))
    masks = build_grid_masks(max_distance, fingerprints.count())
    tiles = _assign_tiles(
        fingerprints.withColumn("point", point), masks, points_per_part
    )
    sorted_tiles = (
        tiles.repartition("tile")
        .sortWithinPartitions("tile")
        .withColumn("point", point)
    )
    return sorted_tiles.mapInArrow(
        partial(_iter_spanning_forests, max_distance=max_distance), "a bigint, b bigint"
    ).distinct()


def find_near_duplicates(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Return each row's ``IDENTITY_COLUMNS``, ``fingerprint``, ``component_id`` and ``kept`` flag.

    Fingerprints match if their Hamming distance is at most ``max_distance``. Each connected component is
    identified by its smallest ``doc_id``, and that document is kept. Texts with no words are matched like
    any other. Duplicate rows get the same ``kept`` value; ``drop_near_duplicates`` keeps one of them.
    """
    identity_cols = (column.alias(name) for name, column in identity_exprs().items())
    fingerprinted = stage_as_parquet(
        docs.select(
            *identity_cols, fingerprint("text", shingle_words).alias("fingerprint")
        )
    )
    distinct_fingerprints = checkpoint(
        fingerprinted.groupBy("fingerprint").agg(F.min(dedup_priority()).alias("first"))
    )

    edges = checkpoint(
        find_similarity_edges(distinct_fingerprints.select("fingerprint"), max_distance)
    )
    # Coalesce into full chunks so each task merges more edges locally, which saves contraction rounds.
    labels = connected_components(edges.coalesce(edges.count() // CHUNK_SIZE + 1))
    labeled = skew_safe_join(
        distinct_fingerprints,
        labels.withColumnRenamed("node", "fingerprint"),
        ["fingerprint"],
        "inner",
    )
    representatives = labeled.groupBy("label").agg(F.min("first").alias("head"))
    clustered = skew_safe_join(labeled, representatives, ["label"]).select(
        "fingerprint", "head"
    )

    components = distinct_fingerprints.join(clustered, "fingerprint", "left")
    assigned = skew_safe_join(
        fingerprinted,
        components.select("fingerprint", F.coalesce("head", "first").alias("head")),
        ["fingerprint"],
    )
    is_kept = F.col("head") == dedup_priority()
    return assigned.select(
        *IDENTITY_COLUMNS,
        "fingerprint",
        F.col("head.doc_id").alias("component_id"),
        is_kept.alias("kept"),
    )


def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Keep one unmodified document from each connected component of near-duplicates."""
    return filter_kept_documents(
        docs, find_near_duplicates(docs, shingle_words, max_distance)
    )
