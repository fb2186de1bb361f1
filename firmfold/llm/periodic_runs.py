"""Detect periodic runs (consecutive repeats of a word sequence) using block convolution.

Each text is split into blocks at power-of-two scales. A run with enough repeats fully contains a block
at some scale, and that block occurs again one period later. An exact number-theoretic transform (NTT)
computes the sums of squared differences between a block and the window that follows it, which locates
every occurrence in that window. The match distances are seeds, which are extended and verified word by word.
Time complexity is O(n log(n)^2) for a text of n words, regardless of its periods.
"""

from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from firmfold.errors import InputError
from firmfold.llm.frames import nest_columns, unnest_columns, with_struct_fields
from firmfold.llm.ntt import squared_differences
from firmfold.llm.tasks import apply_arrow_udf, expand_ranges
from firmfold.llm.text import sanitize_utf8

MIN_WORDS = 6
MIN_REPEATS = 4

# Number of word IDs transformed per batch, sized to fit in the CPU cache.
_WORD_BATCH_SIZE = 1 << 15

_RUN_TYPE = pa.struct({"start": pa.int64(), "length": pa.int64(), "period": pa.int64()})
_RESULT_SCHEMA = "n_words bigint, runs array<struct<start: bigint, length: bigint, period: bigint>>, collapsed string"

# Maps each run's (start, exclusive end) word offsets to its period, for a single text.
_Runs = dict[tuple[int, int], int]


class SearchScale(NamedTuple):
    """Block size, search window size (from the block's start) and minimum match distance (``nearest``), in words."""

    block: int
    window: int
    nearest: int


def iter_scales(n_words: int, min_repeats: int) -> Iterator[SearchScale]:
    """Yield scales whose distance ranges cover every possible period of a text exactly once.

    In a run of period q, at least (min_repeats - 1) * q consecutive words recur q words later. That span
    fully contains a block of at most half its length, regardless of where the run starts.
    """
    min_distance = 1
    while min_distance * min_repeats <= n_words:
        block_size = 1 << ((min_repeats - 1) * min_distance + 1).bit_length() - 2
        window_size = 1 << (block_size + 2 * min_distance - 1).bit_length()
        yield SearchScale(block_size, window_size, min_distance)
        min_distance = window_size - block_size + 1


def _find_block_matches(
    word_ids: np.ndarray, starts: np.ndarray, ends: np.ndarray, scale: SearchScale
) -> np.ndarray:
    """Return a (distance, block) mask of whether each block recurs at that distance within its own text."""
    offsets = np.arange(scale.window)[:, None]
    batch_size = max(_WORD_BATCH_SIZE // scale.window, 1)
    matches = (
        offsets[scale.nearest : scale.window - scale.block + 1]
        <= ends - starts - scale.block
    )
    for i in range(0, len(starts), batch_size):
        windows = word_ids.take(starts[i : i + batch_size] + offsets, mode="clip")
        matches[:, i : i + batch_size] &= (
            squared_differences(windows, scale.block)[scale.nearest :] == 0
        )
    return matches


@dataclass(frozen=True)
class _RunFinder:
    """Find runs in a batch of texts, encoded as one flat array of word IDs delimited by ``text_offsets``."""

    min_words: int
    min_repeats: int

    def __call__(self, texts: pa.Array) -> pa.Array:
        tokens = pc.ascii_split_whitespace(texts)
        is_word = pc.binary_length(tokens.flatten()).to_numpy() > 0
        text_offsets = _prefix_counts(is_word)[tokens.offsets.to_numpy()]
        words = tokens.flatten().filter(is_word)
        runs_by_text = self._runs(
            words.dictionary_encode().indices.to_numpy().astype(np.int64), text_offsets
        )

        keep_mask = np.ones(len(words), bool)
        run_lists = [[] for _ in texts]
        for text_idx, text_runs in runs_by_text.items():
            for (start, end), period in sorted(
                text_runs.items(), key=lambda run: (run[0][0], run[1])
            ):
                keep_mask[
                    text_offsets[text_idx]
                    + start
                    + period : text_offsets[text_idx]
                    + end
                ] = False
                run_lists[text_idx].append((start, end - start, period))
        retained_words = pa.ListArray.from_arrays(
            pa.array(_prefix_counts(keep_mask)[text_offsets], pa.int32()),
            words.filter(keep_mask),
        )
        columns = [
            np.diff(text_offsets),
            pa.array(run_lists, pa.list_(_RUN_TYPE)),
            pc.binary_join(retained_words, " "),
        ]
        return pa.StructArray.from_arrays(columns, ["n_words", "runs", "collapsed"])

    def _runs(self, word_ids: np.ndarray, text_offsets: np.ndarray) -> dict[int, _Runs]:
        """Return runs by text index. Distances are tried in ascending order, so each run gets its smallest period."""
        runs_by_text = defaultdict(dict)
        for scale in iter_scales(
            np.diff(text_offsets).max(initial=0), self.min_repeats
        ):
            # A run also matches at every multiple of its period. Those redundant seeds start in its first block.
            runs_by_first_block = defaultdict(list)
            for text_idx, text_runs in runs_by_text.items():
                for (start, end), period in text_runs.items():
                    runs_by_first_block[text_idx, start + -start % scale.block].append(
                        (end, period)
                    )
            for text_idx, seed_start, seed_end, distance in self._seeds(
                word_ids, text_offsets, scale
            ):
                known_runs = runs_by_first_block.get((text_idx, seed_start), ())
                if any(
                    distance % period == 0 and seed_end + distance <= end
                    for end, period in known_runs
                ):
                    continue
                text_word_ids = word_ids[
                    text_offsets[text_idx] : text_offsets[text_idx + 1]
                ]
                for start, end in self._extended(
                    text_word_ids,
                    seed_start - scale.block,
                    seed_end + scale.block,
                    distance,
                ):
                    period = runs_by_text[text_idx].setdefault((start, end), distance)
                    runs_by_first_block[text_idx, start + -start % scale.block].append(
                        (end, period)
                    )
        return runs_by_text

    def _seeds(
        self, word_ids: np.ndarray, text_offsets: np.ndarray, scale: SearchScale
    ) -> list[list[int]]:
        """Return candidate runs as [text index, start, end, distance], merging adjacent blocks that match at one distance."""
        text_lengths = np.diff(text_offsets)
        n_blocks = np.where(
            text_lengths >= scale.nearest * self.min_repeats,
            (text_lengths - scale.nearest) // scale.block,
            0,
        )
        text_indices, block_indices = expand_ranges(
            np.zeros_like(text_lengths), n_blocks
        )
        matches = _find_block_matches(
            word_ids,
            text_offsets[text_indices] + block_indices * scale.block,
            text_offsets[text_indices + 1],
            scale,
        )
        contiguous = np.zeros((len(matches), len(text_indices) + 1), bool)
        contiguous[:, 1:-1] = matches[:, :-1] & matches[:, 1:] & (block_indices[1:] > 0)
        (rows, first_blocks), (_, last_blocks) = np.nonzero(
            matches & ~contiguous[:, :-1]
        ), np.nonzero(matches & ~contiguous[:, 1:])
        seed_text_indices = text_indices[first_blocks]
        distances = rows + scale.nearest
        starts = block_indices[first_blocks] * scale.block
        ends = (block_indices[last_blocks] + 1) * scale.block
        max_lengths = ends - starts + 2 * (scale.block - 1) + distances
        is_candidate = max_lengths >= np.maximum(
            self.min_words, self.min_repeats * distances
        )
        return np.column_stack([seed_text_indices, starts, ends, distances])[
            is_candidate
        ].tolist()

    def _extended(
        self, word_ids: np.ndarray, low: int, high: int, distance: int
    ) -> list[list[int]]:
        """Return the spans of runs with period ``distance`` whose recurring words lie between ``low`` and ``high``.

        The range includes the block on each side of a seed, which is known to contain a mismatch.
        The seed itself is verified too, because a sum of squares that is a multiple of the NTT prime is a false match.
        """
        low = max(low, 0)
        high = min(high, len(word_ids) - distance)
        mismatches = low + np.flatnonzero(
            word_ids[low:high] != word_ids[low + distance : high + distance]
        )
        spans = np.column_stack(
            [np.append(low, mismatches + 1), np.append(mismatches, high) + distance]
        )
        return spans[
            spans[:, 1] - spans[:, 0]
            >= max(self.min_words, self.min_repeats * distance)
        ].tolist()


def _prefix_counts(mask: np.ndarray) -> np.ndarray:
    return np.append(0, np.cumsum(mask))


def find_runs(
    docs: DataFrame, min_words: int = MIN_WORDS, min_repeats: int = MIN_REPEATS
) -> DataFrame:
    """Add ``n_words``, ``runs`` and ``collapsed`` columns for each text.

    A run is a maximal periodic span of words that is at least ``min_words`` long and at least ``min_repeats``
    times its smallest ``period``. Runs may overlap or be nested. They are sorted by ``start`` (a zero-based
    word offset), then period, and include their ``length``. Collapsing removes every word after the first
    period of each run and joins the remaining words with single spaces.

    Null, empty and blank texts have no words or runs and collapse to ''. Each text is processed in full and
    independently, without a shuffle, so duplicate rows get identical results and IDs are not used.
    """
    if min_repeats < 2:
        raise InputError("a run must hold its period at least twice")
    return with_struct_fields(
        docs,
        apply_arrow_udf(
            _RunFinder(min_words, min_repeats), _RESULT_SCHEMA, sanitize_utf8("text")
        ),
    )


def collapse_runs(
    docs: DataFrame, min_words: int = MIN_WORDS, min_repeats: int = MIN_REPEATS
) -> DataFrame:
    """Replace ``text`` with its ``collapsed`` form in documents that have a run. Other values are unchanged."""
    runs_df = find_runs(nest_columns(docs, text=docs["text"]), min_words, min_repeats)
    collapsed_df = runs_df.selectExpr(
        "row", "IF(size(runs) > 0, collapsed, text) AS text"
    )
    return unnest_columns(
        collapsed_df.withColumn(
            "row", collapsed_df["row"].withField("text", collapsed_df["text"])
        )
    )
