"""Group the spelling variants in a corpus by searching a trie of letter-frequency vectors.

The vocabulary grows with the corpus, so the trie is distributed. Words are sorted by trie path and split
into equal-sized shards. Each word first searches a top-level trie that holds only the shard boundaries, and
is routed as a query to every shard within its edit budget. Each shard builds its part of the trie, streams
its queries through it, and verifies the candidates in the matching leaves. Word pairs are never shuffled:
each task emits only a neighbor count and the most frequent neighbor for each word.
"""

import math
from collections.abc import Iterator
from functools import partial
from itertools import groupby, pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from firmfold.errors import InputError
from firmfold.llm.frames import get_shuffle_partitions
from firmfold.llm.frequency_trie import (
    COUNT_MODULUS,
    LEVELS,
    FrequencyTrie,
    compute_paths,
)
from firmfold.llm.tasks import cache_per_worker, apply_arrow_udf, expand_ranges
from firmfold.llm.text import ascii_lower, null_to_empty
from firmfold.operators.grouping import skew_safe_join, number_rows
from firmfold.runtime import stage_as_parquet

LETTERS = r"A-Za-zÀ-ÿ"
MIN_LENGTH = 5
MIN_COUNT = 3
# A word is treated as a variant of a neighbor that is at least this many times as frequent.
FORM_RATIO = 2

WORDS_PER_SHARD = 50_000
# Shard boundaries are collected and broadcast, so cap the shard count and use larger shards beyond it.
MAX_SHARDS = 1 << 16

# Number of most frequent letters to balance across trie levels. The rest are assigned by code point.
_MAX_GROUPED_CODE_POINT = 512
_WORD_BATCH_SIZE = 8192
_MEMBERS_AT_ONCE = 1 << 18
_CROWDED_LEAF_WORDS = 64
# Odd hash multipliers with well-mixed bits.
_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
_HEAD_MULTIPLIER = np.uint64(0xBF58476D1CE4E5B9)

_NEIGHBOR_STATS_SCHEMA = "rank bigint, n_near bigint, best_n bigint, best string"


def word_occurrences(
    docs: DataFrame, letters: str = LETTERS, min_length: int = MIN_LENGTH
) -> DataFrame:
    """Return one (``doc_id``, ``word``) row per maximal run of at least ``min_length`` letters, ASCII-lowercased."""
    tokens = F.regexp_extract_all(
        null_to_empty("text"), F.lit(f"[{letters}]{{{max(min_length, 1)},}}"), 0
    )
    token = F.col("run")
    lowercased = F.when(
        F.octet_length(token) == F.length(token), F.lower(token)
    ).otherwise(ascii_lower(token))
    return docs.select("doc_id", F.explode(tokens).alias("run")).select(
        "doc_id", lowercased.alias("word")
    )


def count_words(
    occurrences: DataFrame, min_length: int = MIN_LENGTH, min_count: int = MIN_COUNT
) -> DataFrame:
    """Return each distinct ``word`` that meets ``min_length`` and ``min_count``, with its occurrence count ``n``."""
    word_counts = occurrences.groupBy("word").agg(F.count("*").alias("n"))
    return word_counts.filter(
        (F.col("n") >= min_count) & (F.length("word") >= min_length)
    )


def _expand_ranges_in_chunks(
    starts: np.ndarray, sizes: np.ndarray
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Apply ``expand_ranges`` in chunks of bounded size, without splitting a range across chunks."""
    split_points = np.flatnonzero(np.diff(np.cumsum(sizes) // _MEMBERS_AT_ONCE)) + 1
    for start, end in pairwise([0, *split_points, len(sizes)]):
        range_idx, values = expand_ranges(starts[start:end], sizes[start:end])
        yield range_idx + start, values


class _CodePointBuffer:
    """The code points of a batch of words, stored in one contiguous array."""

    def __init__(self, words: pa.Array):
        self.letters = np.frombuffer(
            "".join(words.to_pylist()).encode("utf-32-le"), "<u4"
        )
        self.lengths = pc.utf8_length(words).to_numpy().astype(np.int64)
        self.starts = np.cumsum(self.lengths) - self.lengths
        self.owners, self.places = expand_ranges(
            np.zeros_like(self.lengths), self.lengths
        )


class _RankedWords(_CodePointBuffer):
    """A batch of vocabulary rows sorted by rank."""

    def __init__(self, rows: pa.RecordBatch):
        super().__init__(rows["word"])
        self.words = rows["word"]
        self.ranks = rows["rank"].to_numpy()
        self.counts = rows["n"].to_numpy()
        self.paths, self.first_on_path, self.path_of_word, self.n_on_path = (
            np.unique_all(rows["path"].to_numpy())
        )
        weights = np.cumprod(np.full(self.lengths.max(), _MULTIPLIER))
        offsets_by_direction = self.places, self.lengths[self.owners] - 1 - self.places
        self._sums = [
            np.append(np.uint64(0), np.cumsum(self.letters * weights[offsets]))
            for offsets in offsets_by_direction
        ]
        self.by_preference = (
            pc.sort_indices(rows, [("n", "descending"), ("word", "ascending")])
            .to_numpy()
            .astype(int)
        )
        self.preference = np.argsort(self.by_preference)

    def gap_key(
        self,
        words: np.ndarray,
        prefix_lens: np.ndarray,
        suffix_lens: np.ndarray,
        leaves: np.ndarray,
    ) -> np.ndarray:
        """Build a lookup key from each word's leaf and a hash of its prefix and suffix of the given lengths."""
        start = self.starts[words]
        end = self.starts[words] + self.lengths[words]
        forward, backward = self._sums
        affix_hashes = (
            (forward[start + prefix_lens] - forward[start]) * _HEAD_MULTIPLIER
            + backward[end]
            - backward[end - suffix_lens]
        )
        return leaves.astype(np.uint64) << np.uint64(32) | affix_hashes >> np.uint64(32)


def _edit_places(
    left: _RankedWords, a: np.ndarray, right: _RankedWords, b: np.ndarray
) -> np.ndarray:
    """Return the common prefix length of each pair of distinct words, or -1 if their edit distance is not 1."""
    min_lens, max_lens = np.sort([left.lengths[a], right.lengths[b]], axis=0)
    prefix_lens = min_lens.copy()
    suffix_lens = min_lens.copy()
    for pair_idx, offsets in _expand_ranges_in_chunks(
        np.zeros_like(min_lens), min_lens
    ):
        left_pos = left.starts[a[pair_idx]]
        right_pos = right.starts[b[pair_idx]]
        is_mismatch = (
            left.letters[left_pos + offsets] != right.letters[right_pos + offsets]
        )
        np.minimum.at(prefix_lens, pair_idx[is_mismatch], offsets[is_mismatch])
        left_pos = left_pos + left.lengths[a[pair_idx]] - 1
        right_pos = right_pos + right.lengths[b[pair_idx]] - 1
        is_mismatch = (
            left.letters[left_pos - offsets] != right.letters[right_pos - offsets]
        )
        np.minimum.at(suffix_lens, pair_idx[is_mismatch], offsets[is_mismatch])
    return np.where(
        (max_lens - min_lens <= 1) & (prefix_lens + suffix_lens >= max_lens - 1),
        prefix_lens,
        -1,
    )


class _NeighborStats:
    """Accumulates the neighbor count and best neighbor among ``others`` for each word in ``own``."""

    def __init__(self, own: _RankedWords, others: _RankedWords):
        self.own, self.others = own, others
        self.n_near = np.zeros(len(own.ranks), np.int64)
        self.best = np.full(len(own.ranks), len(others.ranks))

    def add(self, words: np.ndarray, neighbors: np.ndarray) -> None:
        np.add.at(self.n_near, words, 1)
        np.minimum.at(self.best, words, self.others.preference[neighbors])

    def meetings(self) -> pa.RecordBatch:
        matched = np.flatnonzero(self.n_near)
        best = self.others.by_preference[self.best[matched]]
        columns = [
            self.own.ranks[matched],
            self.n_near[matched],
            self.others.counts[best],
            self.others.words.take(best),
        ]
        return pa.record_batch(columns, ["rank", "n_near", "best_n", "best"])


class _TrieShard:
    """An index over a contiguous range of trie leaves and their words.

    A leaf can hold many anagrams, so a query is never verified against the whole leaf. Each word is split into
    gaps (wildcard spans), one of which must contain the edit, and is compared only with words that have the same
    prefix and suffix around a gap. Two halves are enough for most leaves. In large leaves every letter is its
    own gap, so even words with a shared stem do not become candidate pairs.
    """

    def __init__(self, rows: pa.RecordBatch):
        self.residents = indexed = _RankedWords(rows)
        self.trie = FrequencyTrie(indexed.paths, indexed.paths)
        word_idx, prefix_lens, suffix_lens, _ = map(
            np.concatenate,
            zip(*self._gaps(indexed.path_of_word, indexed.lengths), strict=True),
        )
        keys = indexed.gap_key(
            word_idx, prefix_lens, suffix_lens, indexed.path_of_word[word_idx]
        )
        order = np.argsort(keys)
        self.keys = keys[order]
        self.key_words = word_idx[order]
        self.key_heads = prefix_lens[order]

    def _gaps(
        self, leaves: np.ndarray, lengths: np.ndarray
    ) -> Iterator[tuple[np.ndarray, ...]]:
        """Yield each gap's word index, prefix length, suffix length and width, given the words' leaves and lengths."""
        last_pos = np.maximum(lengths - 1, 0)
        widths = np.where(
            self.residents.n_on_path[leaves] > _CROWDED_LEAF_WORDS, 1, last_pos // 2 + 1
        )
        for word_idx, gap_idx in _expand_ranges_in_chunks(
            np.zeros_like(last_pos), last_pos // widths + 1
        ):
            prefix_lens = gap_idx * widths[word_idx]
            yield word_idx, prefix_lens, np.maximum(
                lengths[word_idx] - prefix_lens - widths[word_idx], 0
            ), widths[word_idx]

    def _arrivals(self, queries: _RankedWords) -> Iterator[tuple[np.ndarray, ...]]:
        """Yield the expected neighbor length and a probe for each gap, for every query and matching leaf."""
        leaf_lengths = self.residents.lengths[self.residents.first_on_path]
        for path_idx, matched_leaves, _ in self.trie.search(queries.paths):
            for match_idx, query_idx in _expand_ranges_in_chunks(
                queries.first_on_path[path_idx], queries.n_on_path[path_idx]
            ):
                leaves = matched_leaves[match_idx]
                min_lens = queries.lengths[query_idx] - 1
                # A leaf determines word length modulo COUNT_MODULUS, which selects one of the three possible lengths.
                lengths = min_lens + (leaf_lengths[leaves] - min_lens) % COUNT_MODULUS
                for idx, prefix_lens, suffix_lens, widths in self._gaps(
                    leaves, lengths
                ):
                    yield query_idx[idx], lengths[
                        idx
                    ], prefix_lens, widths, queries.gap_key(
                        query_idx[idx], prefix_lens, suffix_lens, leaves[idx]
                    )

    def _near_pairs(
        self, queries: _RankedWords
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield neighbor pairs. A pair that matches on several gaps counts only at the gap with its first mismatch."""
        indexed = self.residents
        for *probe_columns, keys in self._arrivals(queries):
            starts = self.keys.searchsorted(keys)
            for probe_idx, entry_idx in _expand_ranges_in_chunks(
                starts, self.keys.searchsorted(keys, "right") - starts
            ):
                query_idx, lengths, prefix_lens, widths = (
                    column[probe_idx] for column in probe_columns
                )
                candidate_idx = self.key_words[entry_idx]
                is_candidate = queries.ranks[query_idx] < indexed.ranks[candidate_idx]
                is_candidate &= (indexed.lengths[candidate_idx] == lengths) & (
                    self.key_heads[entry_idx] == prefix_lens
                )
                unit_gaps = np.flatnonzero(
                    is_candidate & (widths == 1) & (prefix_lens < lengths - 1)
                )
                query_letters = queries.letters[
                    queries.starts[query_idx[unit_gaps]] + prefix_lens[unit_gaps]
                ]
                is_candidate[unit_gaps] = (
                    query_letters
                    != indexed.letters[
                        indexed.starts[candidate_idx[unit_gaps]]
                        + prefix_lens[unit_gaps]
                    ]
                )
                query_idx = query_idx[is_candidate]
                candidate_idx = candidate_idx[is_candidate]
                prefix_lens = prefix_lens[is_candidate]
                edit_pos = np.minimum(
                    _edit_places(queries, query_idx, indexed, candidate_idx),
                    np.maximum(lengths[is_candidate] - 1, 0),
                )
                is_neighbor = (prefix_lens <= edit_pos) & (
                    edit_pos < prefix_lens + widths[is_candidate]
                )
                yield query_idx[is_neighbor], candidate_idx[is_neighbor]

    def meet(self, queries: _RankedWords) -> Iterator[pa.RecordBatch]:
        """Match queries against indexed words with a greater ``rank`` and yield neighbor stats for both sides."""
        query_stats = _NeighborStats(queries, self.residents)
        indexed_stats = _NeighborStats(self.residents, queries)
        for query_idx, neighbor_idx in self._near_pairs(queries):
            query_stats.add(query_idx, neighbor_idx)
            indexed_stats.add(neighbor_idx, query_idx)
        yield from (query_stats.meetings(), indexed_stats.meetings())


def _search_shards(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Yield neighbor stats from rows sorted by ``turn``: an even turn holds a shard's words, the next its queries."""

    def split_by_turn() -> Iterator[tuple[int, pa.RecordBatch]]:
        for batch in batches:
            turns, starts, _, sizes = np.unique_all(batch["turn"].to_numpy())
            yield from zip(turns.tolist(), map(batch.slice, starts, sizes), strict=True)

    for turn, slices in groupby(split_by_turn(), lambda item: item[0]):
        if turn % 2 == 0:
            shard = _TrieShard(pa.concat_batches([rows for _, rows in slices]))
            yield from shard.meet(shard.residents)
        else:
            for _, rows in slices:
                yield from shard.meet(_RankedWords(rows))


def _assign_letter_levels(vocabulary: DataFrame) -> np.ndarray:
    """Map code points up to the highest frequent letter to trie levels, greedily balancing the frequent letters."""
    letters = vocabulary.select(
        F.explode(F.regexp_extract_all("word", F.lit("(?s)."), 0)).alias("letter")
    )
    top_letters = (
        letters.groupBy("letter")
        .count()
        .orderBy(F.desc("count"), "letter")
        .take(_MAX_GROUPED_CODE_POINT)
    )
    levels = (
        np.arange(max((ord(letter) for letter, _ in top_letters), default=0) + 1)
        % LEVELS
    ).astype(np.uint8)
    loads = np.zeros(LEVELS)
    for letter, count in top_letters:
        levels[ord(letter)] = least_loaded = loads.argmin()
        loads[least_loaded] += count
    return levels


def _compute_trie_paths(words: pa.Array, groups: np.ndarray) -> pa.Array:
    buffer = _CodePointBuffer(words)
    letters = buffer.letters
    levels = np.where(
        letters < len(groups), groups.take(letters, mode="clip"), letters % LEVELS
    )
    return pa.array(compute_paths(buffer.owners, levels, len(words)))


def _route_words_to_shards(ranked: DataFrame, shard_words: int) -> DataFrame:
    """Replicate each word to its own shard and to every later shard that may hold a neighbor, sorted by ``turn``."""
    home_shard = F.expr(f"rank DIV {shard_words}")
    shard_bounds = sorted(
        ranked.groupBy(home_shard).agg(F.min("path"), F.max("path")).collect()
    )
    path_ranges = np.array(shard_bounds, np.int64).reshape(-1, 3).T[1:].copy()
    get_routing_trie = cache_per_worker(
        ranked.sparkSession, lambda ranges: FrequencyTrie(*ranges), path_ranges
    )
    n_shards = len(shard_bounds)

    def find_target_shards(paths: pa.Array) -> pa.Array:
        unique_paths, inverse = np.unique_inverse(paths.to_numpy())
        route_keys = []
        for path_idx, starts, sizes in get_routing_trie().search(unique_paths):
            match_idx, shards = expand_ranges(starts, sizes)
            route_keys.append(path_idx[match_idx] * n_shards + shards)
        path_idx, shards = np.divmod(np.unique(np.concatenate(route_keys)), n_shards)
        offsets = pa.array(
            path_idx.searchsorted(np.arange(len(unique_paths) + 1)), pa.int32()
        )
        return pa.ListArray.from_arrays(offsets, shards).take(inverse)

    routed = ranked.withColumn(
        "shards",
        apply_arrow_udf(
            find_target_shards, "array<bigint>", F.col("path"), rows=_WORD_BATCH_SIZE
        ),
    )
    replicated = routed.select(
        *ranked.columns, F.explode("shards").alias("shard")
    ).filter(F.col("shard") >= home_shard)
    partitioned = replicated.repartitionById(
        max(n_shards, 1), F.col("shard").cast("int")
    )
    turn = 2 * F.col("shard") + (F.col("shard") > home_shard).cast("bigint")
    return (
        partitioned.withColumn("turn", turn)
        .drop("shard")
        .sortWithinPartitions("turn", "rank")
    )


def find_edit_neighbors(
    vocabulary: DataFrame, shard_words: int = WORDS_PER_SHARD
) -> DataFrame:
    """Return each ``word`` with ``n``, its neighbor count ``n_near``, its ``best`` neighbor and that word's ``best_n``.

    Neighbors are one edit apart: an insertion, deletion or substitution of a single code point. The best
    neighbor has the largest ``n``, with ties broken by code point order, and is null if there are no
    neighbors. Counts for duplicate words are summed, a null ``n`` counts as 0, and null words are dropped.
    ``shard_words`` does not affect the result.
    """
    valid_word = F.make_valid_utf8("word").alias("word")
    counts = (
        vocabulary.filter("word IS NOT NULL")
        .groupBy(valid_word)
        .agg(F.sum(F.col("n").cast("bigint")).alias("n"))
    )
    words = stage_as_parquet(counts.fillna(0))
    path = apply_arrow_udf(
        partial(_compute_trie_paths, groups=_assign_letter_levels(words)),
        "bigint",
        F.col("word"),
        rows=_WORD_BATCH_SIZE,
    )
    ranked = number_rows(
        stage_as_parquet(words.withColumn("path", path)),
        ["path", "word"],
        "rank",
        start=0,
    )

    n_words = words.count()
    words_per_partition = math.ceil(n_words / get_shuffle_partitions(words))
    routed = _route_words_to_shards(
        ranked,
        max(min(shard_words, words_per_partition), math.ceil(n_words / MAX_SHARDS), 1),
    )
    neighbor_stats = (
        routed.mapInArrow(_search_shards, _NEIGHBOR_STATS_SCHEMA)
        .groupBy("rank")
        .agg(
            F.sum("n_near").alias("n_near"),
            F.min(F.struct(-F.col("best_n"), "best", "best_n")).alias("first"),
        )
    )
    joined = ranked.join(neighbor_stats, "rank", "left").fillna(0, ["n_near"])
    return joined.select("word", "n", "n_near", "first.best", "first.best_n")


def _resolve_roots(forms: DataFrame) -> DataFrame:
    """Resolve the ``root`` of each word that has a ``form`` by pointer jumping, doubling the hops on each pass.

    Counts grow geometrically along a chain, so chains are short: with a ratio of 2, six passes resolve any chain.
    """
    pointers = forms.filter("form IS NOT NULL").selectExpr("word", "form AS root")
    while True:
        next_hops = skew_safe_join(
            pointers, pointers.selectExpr("word AS root", "root AS further"), ["root"]
        )
        updated = stage_as_parquet(
            next_hops.selectExpr(
                "word",
                "coalesce(further, root) AS root",
                "further IS NOT NULL AS moved",
            )
        )
        pointers = updated.drop("moved")
        if updated.filter("moved").isEmpty():
            return pointers


def group_variants(
    vocabulary: DataFrame, ratio: float = FORM_RATIO, shard_words: int = WORDS_PER_SHARD
) -> DataFrame:
    """Group (``word``, ``n``) rows into variants, adding each word's ``form``, ``root``, ``n_near`` and ``form_n``.

    A word's form is its best neighbor from ``find_edit_neighbors`` if that neighbor is at least ``ratio``
    times as frequent, and null otherwise. Its root is the end of its chain of forms, or the word itself if
    it has no form. Words with the same root make up a variant group. Other input columns are ignored, and
    an empty vocabulary returns no rows.
    """
    if ratio <= 1:
        raise InputError("a form must be more frequent than its variant")
    is_variant = (F.col("best_n") >= F.col("n") * ratio) & (
        F.col("best_n") > F.col("n")
    )
    form_cols = {
        "form": F.when(is_variant, F.col("best")),
        "form_n": F.when(is_variant, F.col("best_n")),
    }
    forms = stage_as_parquet(
        find_edit_neighbors(vocabulary, shard_words)
        .withColumns(form_cols)
        .drop("best", "best_n")
    )
    with_roots = forms.join(_resolve_roots(forms), "word", "left")
    return with_roots.selectExpr(
        "word", "form", "coalesce(root, word) AS root", "n", "n_near", "form_n"
    )


def find_spelling_variants(
    docs: DataFrame, min_length: int = MIN_LENGTH, min_count: int = MIN_COUNT
) -> DataFrame:
    """Tokenize documents and apply ``group_variants``. Null and empty texts add no words; duplicate rows each count."""
    return group_variants(
        count_words(
            word_occurrences(docs, min_length=min_length), min_length, min_count
        )
    )
