"""Quality filtering based on repetition counts and histogram distance from per-language reference profiles.

Each language's profile is computed from the corpus: the median proportion of each character class, and the
frequencies of its most common words and of standalone symbols. Keyword lists, all-caps text and symbol-heavy
text have a high Jensen-Shannon distance from the profile, while prose does not. Languages with too few texts
for their own profile fall back to a generic one that approximates prose in any script.
"""

import math
import unicodedata
from collections import Counter, defaultdict
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from itertools import accumulate, islice

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from firmfold.llm.frames import (
    LookupTable,
    nest_columns,
    unnest_columns,
    with_struct_fields,
)
from firmfold.llm.tasks import apply_row_udf, iter_rows
from firmfold.llm.text import to_utf8_bytes
from firmfold.runtime import collect_at_most, stage_as_parquet

# Base rules: the minimum word count, and the maximum percentage of words in repeated n-grams.
MIN_WORDS = 10
MAX_REPEATED_PERCENT = 20
REPEAT_WINDOW = 5
SYMBOLS = b"#*$%&|<>"

NUM_COMMON_WORDS = 16
# Minimum relative frequency of a common word, which caps the candidates to rank at 500 per language.
MIN_COMMON_SHARE = 0.002
MIN_REFERENCE_TEXTS = 10
MAX_LANGUAGES = 10_000
# Texts above this symbol-to-word ratio or distance from generic prose are still scored, but excluded from profiles.
MAX_REFERENCE_SYMBOLS = 0.1
MAX_REFERENCE_DISTANCE = 0.4
# Total weight of all words in a text, regardless of its length, so that no single text dominates a profile.
TEXT_WEIGHT = 1 << 24

CHARACTER_CLASSES = (
    "other",
    "ascii_lower",
    "lower",
    "upper",
    "uncased",
    "digit",
    "space",
    "punctuation",
    "symbol",
)

# Language-independent character class percentages for prose. The first bin pools the classes that vary by script.
GENERIC_PROSE_DISTRIBUTION = {
    ("ascii_lower", "lower", "uncased", "space"): 93,
    ("upper",): 2.5,
    ("digit",): 1,
    ("punctuation",): 3,
    ("symbol", "other"): 0.5,
}
WILDCARD_LANGUAGE = "*"

# Sentence punctuation and quotes, which are stripped from words. Other marks count as symbols.
_PUNCTUATION = ".,;:!?'\"()"
_CLASS_OF_CATEGORY = {
    "Ll": "lower",
    "Lu": "upper",
    "L": "uncased",
    "M": "uncased",
    "N": "digit",
    "Z": "space",
}
# Higher Unicode planes contain only tags and private-use characters.
_CLASSIFIED_CODE_POINTS = 0x40000
_BATCH_BYTES = 4 << 20
_POOLING_MATRIX = np.array(
    [
        [name in class_group for name in CHARACTER_CLASSES]
        for class_group in GENERIC_PROSE_DISTRIBUTION
    ],
    int,
)
# Characters of one class cluster together (e.g. in phone numbers), which reduces the effective sample size.
_CHARACTERS_PER_SAMPLE = 2
# Short texts can't estimate per-word frequencies, so common words are pooled into bins with this expected count.
_WORDS_PER_BIN = 15
# Sentinel key for the total over all words. It cannot collide because words are never empty.
_WILDCARD_WORD = b""
# Single-symbol tokens act as list separators. They get their own bin so they aren't counted as rare words.
_SYMBOL_TOKENS = [bytes([symbol]) for symbol in SYMBOLS]

_COUNTS_SCHEMA = pa.schema(
    {
        "lang": pa.string(),
        "word": pa.binary(),
        "class": pa.int32(),
        "percent": pa.int32(),
        "n": pa.int64(),
    }
)
_METRICS_SCHEMA = (
    "n_words bigint, word_chars bigint, n_symbols bigint, n_dup_lines bigint, n_repeat_words bigint,"
    " base_failed boolean, kept boolean, reference_lang string, class_distance double, word_distance double"
)


@dataclass(frozen=True)
class QualityThresholds:
    """Maximum distances (0 to 1) from a reference profile, and the minimum word counts at which they apply.

    Short texts deviate because of sampling noise, so the thresholds are widened by ``noise`` times the
    expected divergence of a same-length sample drawn from the reference.
    """

    class_distance: float = 0.25
    word_distance: float = 0.20
    min_words_for_classes: int = 20
    min_words_for_words: int = 50
    noise: float = 3.0


@dataclass(frozen=True)
class LanguageProfile:
    """Character class and word histograms for one language.

    ``word_counts`` has one entry for each of the common ``words``, followed by the total for all other words.
    ``lone_symbols`` is the portion of that total made up of single-symbol tokens.
    """

    class_percents: tuple[float, ...]
    words: tuple[bytes, ...]
    word_counts: tuple[float, ...]
    lone_symbols: float = 0.0

    def bins_for(self, n_words: int) -> list[int]:
        """Return each bin's start index in ``word_counts`` for this text length. Non-common words form the last bin."""
        min_bin_count = _WORDS_PER_BIN * sum(self.word_counts) / n_words
        prefix_sums = list(accumulate(self.word_counts[:-1], initial=0))
        bin_starts = [0]
        for index, count in enumerate(prefix_sums):
            if (
                min(count - prefix_sums[bin_starts[-1]], prefix_sums[-1] - count)
                >= min_bin_count
            ):
                bin_starts.append(index)
        return [*bin_starts, len(self.words)] if self.words else bin_starts


def _classify_character(character: str) -> str:
    category = unicodedata.category(character)
    if character.isspace():
        return "space"
    if "a" <= character <= "z":
        return "ascii_lower"
    if character in _PUNCTUATION + "-" or (
        category[0] == "P" and not character.isascii()
    ):
        return "punctuation"
    if category[0] in "PS":
        return "symbol"
    return _CLASS_OF_CATEGORY.get(category) or _CLASS_OF_CATEGORY.get(
        category[0], "other"
    )


def _build_class_table() -> np.ndarray:
    class_ids = {name: class_id for class_id, name in enumerate(CHARACTER_CLASSES)}
    return np.array(
        [
            class_ids[_classify_character(chr(code_point))]
            for code_point in range(_CLASSIFIED_CODE_POINTS)
        ],
        np.uint8,
    )


def _count_character_classes(text: str, table: np.ndarray) -> np.ndarray:
    code_points = np.frombuffer(text.encode("utf-32-le"), "<u4")
    return np.bincount(
        table.take(code_points, mode="clip"), minlength=len(CHARACTER_CLASSES)
    )


def _normalize_text(text: str) -> bytes:
    return text.lower().encode().translate(None, _PUNCTUATION.encode())


def _normalized_language() -> Column:
    return F.lower(F.trim(F.col("lang").cast("string")))


def _count_repeated_words(words: list[bytes]) -> int:
    """Count the words covered by an n-gram that occurs more than once in the text."""
    ngrams = list(
        zip(*(islice(words, offset, None) for offset in range(REPEAT_WINDOW)))
    )
    if len(set(ngrams)) == len(ngrams):
        return 0
    counts = Counter(ngrams)
    starts = [start for start, ngram in enumerate(ngrams) if counts[ngram] > 1]
    return REPEAT_WINDOW + int(np.minimum(np.diff(starts), REPEAT_WINDOW).sum())


def _count_symbols(raw: bytes) -> int:
    return len(raw) - len(raw.translate(None, SYMBOLS))


def _fails_base_rules(n_words: int, n_repeated: int) -> bool:
    return n_words < MIN_WORDS or 100 * n_repeated > MAX_REPEATED_PERCENT * n_words


def jensen_shannon_distance(counts: np.ndarray, other_counts: np.ndarray) -> float:
    """Return the base-2 Jensen-Shannon distance of two histograms: 0 for equal distributions, 1 for disjoint ones."""
    probs = np.array([counts, other_counts], float)
    probs /= probs.sum(axis=1, keepdims=True)
    ratios = np.divide(
        2 * probs, probs.sum(axis=0), out=np.ones_like(probs), where=probs > 0
    )
    return math.sqrt(max((probs * np.log2(ratios)).sum() / 2, 0))


def _count_weighted_words(
    lang: str | None, normalized_texts: list[bytes]
) -> pa.RecordBatch:
    """Return weighted word counts for a batch of texts. Integer weights keep sums exact and order-independent."""
    tokens = pc.ascii_split_whitespace(pa.array(normalized_texts, pa.string()))
    is_word = pc.binary_length(tokens.flatten()).to_numpy() > 0
    text_indices = tokens.value_parent_indices().to_numpy()[is_word]
    words = tokens.flatten().filter(is_word).cast(pa.binary()).dictionary_encode()
    weights = np.maximum(TEXT_WEIGHT // np.bincount(text_indices).clip(1), 1)[
        text_indices
    ]
    counts = np.append(np.bincount(words.indices, weights), weights.sum()).astype(
        np.int64
    )
    vocabulary = pa.concat_arrays([words.dictionary, pa.array([_WILDCARD_WORD])])
    nulls = pa.nulls(len(counts), pa.int32())
    lang_column = pa.repeat(pa.scalar(lang, pa.string()), len(counts))
    return pa.record_batch(
        [lang_column, vocabulary, nulls, nulls, counts], _COUNTS_SCHEMA
    )


def _count_partition(
    batches: Iterator[pa.RecordBatch], table: np.ndarray
) -> Iterator[pa.RecordBatch]:
    """Yield a partition's partial counts by language: word weights, and text counts per character class percentage."""
    texts_by_lang = defaultdict(list)
    percent_counts = Counter()
    buffered_bytes = 0

    def flush() -> Iterator[pa.RecordBatch]:
        while texts_by_lang:
            yield _count_weighted_words(*texts_by_lang.popitem())
        if rows := [
            (lang, None, *class_percent, n_texts)
            for (lang, *class_percent), n_texts in percent_counts.items()
        ]:
            yield pa.record_batch(list(zip(*rows, strict=True)), _COUNTS_SCHEMA)
        percent_counts.clear()

    for raw, lang in iter_rows(batches):
        n_words = len(raw_words := raw.split())
        if _count_symbols(raw) > MAX_REFERENCE_SYMBOLS * n_words or _fails_base_rules(
            n_words, _count_repeated_words(raw_words)
        ):
            continue
        class_counts = _count_character_classes(
            text := raw.decode(errors="replace"), table
        )
        if _distance_from_generic_prose(class_counts) > MAX_REFERENCE_DISTANCE:
            continue
        texts_by_lang[lang].append(_normalize_text(text))
        class_percents = np.rint(100 * class_counts / len(text)).astype(int).tolist()
        percent_counts.update(
            (lang, class_id, percent) for class_id, percent in enumerate(class_percents)
        )
        if (buffered_bytes := buffered_bytes + len(raw)) >= _BATCH_BYTES:
            yield from flush()
            buffered_bytes = 0
    yield from flush()


def _distance_from_generic_prose(class_counts: np.ndarray) -> float:
    return jensen_shannon_distance(
        _POOLING_MATRIX @ class_counts, list(GENERIC_PROSE_DISTRIBUTION.values())
    )


def build_language_profiles(
    docs: DataFrame,
    common_words: int = NUM_COMMON_WORDS,
    min_texts: int = MIN_REFERENCE_TEXTS,
) -> dict[str | None, LanguageProfile]:
    """Build a reference profile for each ``lang`` with at least ``min_texts`` eligible texts.

    A text is eligible if it passes the base rules and resembles prose. Texts with a null language form one group.
    Language labels are trimmed and lowercased.
    Only the final profiles are collected to the driver; more than ``MAX_LANGUAGES`` raises an error.
    """
    texts_df = docs.select(to_utf8_bytes("text"), _normalized_language())
    partial_counts_df = texts_df.mapInArrow(
        partial(_count_partition, table=_build_class_table()),
        from_arrow_schema(_COUNTS_SCHEMA),
    )
    counts_df = stage_as_parquet(
        partial_counts_df.groupBy("lang", "word", "class", "percent").agg(
            F.sum("n").alias("n")
        )
    )

    is_class_row = F.isnotnull("class")
    is_word_total = F.col("word") == F.lit(_WILDCARD_WORD)
    is_symbol = F.col("word").isin(_SYMBOL_TOKENS)
    class_stats_df = (
        counts_df.where(is_class_row | is_word_total | is_symbol)
        .groupBy("lang", "class")
        .agg(
            F.sum(F.when(is_class_row | is_word_total, F.col("n"))).alias("total"),
            F.sum(F.when(is_symbol, F.col("n")).otherwise(0)).alias("lone_symbols"),
            F.percentile("percent", 0.5, F.col("n")).alias("median"),
        )
    )
    lang_stats_df = class_stats_df.groupBy("lang").agg(
        F.max(F.when(is_class_row, F.col("total"))).alias("n_texts"),
        F.max(F.when(~is_class_row, F.col("total"))).alias("n_words"),
        F.sum("lone_symbols").alias("lone_symbols"),
        F.sort_array(F.collect_list(F.when(is_class_row, F.struct("class", "median"))))[
            "median"
        ].alias("percents"),
    )
    lang_lookup = LookupTable(
        lang_stats_df.where((F.col("n_texts") >= min_texts) & (F.col("n_words") > 0)),
        ["lang"],
    )
    frequent_words_df = lang_lookup.join_to(
        counts_df.where(~is_class_row), "inner"
    ).where(f"n >= {MIN_COMMON_SHARE} * n_words")
    ranked_words = F.sort_array(
        F.collect_list(F.when(~is_word_total, F.struct(-F.col("n"), "word", "n")))
    )
    profiles_df = frequent_words_df.groupBy(
        "lang", "percents", "n_words", "lone_symbols"
    ).agg(F.slice(ranked_words, 1, common_words))

    profiles = {}
    for lang, percents, n_words, lone_symbols, top_words in collect_at_most(
        profiles_df, MAX_LANGUAGES, "languages"
    ):
        words = tuple(bytes(row.word) for row in top_words)
        word_counts = [row.n for row in top_words]
        profiles[lang] = LanguageProfile(
            tuple(percents),
            words,
            (*word_counts, n_words - sum(word_counts)),
            lone_symbols,
        )
    return dict(
        sorted(profiles.items(), key=lambda entry: (entry[0] is None, entry[0]))
    )


@dataclass(frozen=True)
class _QualityScorer:
    references: dict[str | None, LanguageProfile]
    limits: QualityThresholds
    table: np.ndarray

    def __call__(self, raw: bytes, lang: str | None) -> tuple:
        words = raw.split()
        text = raw.decode(errors="replace")
        lines = [line for line in raw.split(b"\n") if line.strip()]
        n_repeated = _count_repeated_words(words)
        base_failed = _fails_base_rules(len(words), n_repeated)
        threshold_ratio, *best_match = self._nearest(text, len(words), lang)
        return (
            len(words),
            len(text) - (len(raw) - sum(map(len, words))),
            _count_symbols(raw),
            len(lines) - len(set(lines)),
            n_repeated,
            base_failed,
            not base_failed and threshold_ratio <= 1,
            *best_match,
        )

    def _nearest(self, text: str, n_words: int, lang: str | None) -> tuple:
        """Return the larger distance-to-threshold ratio, the matched language, and the class and word distances."""
        if n_words < max(self.limits.min_words_for_classes, 1):
            return 0, None, None, None
        histograms = _count_character_classes(text, self.table), Counter(
            _normalize_text(text).split()
        )
        if (
            lang in self.references
            and (own_lang_result := self._compare(*histograms, lang))[0] <= 1
        ):
            return own_lang_result
        comparisons = [
            self._compare(*histograms, candidate_lang)
            for candidate_lang in self.references
        ]
        if not comparisons or (lang is not None and lang not in self.references):
            comparisons.append(self._compare_with_any_prose(*histograms))
        return min(comparisons, key=lambda comparison: comparison[0])

    def _compare_with_any_prose(
        self, class_counts: np.ndarray, word_counts: Counter
    ) -> tuple:
        """Compare with generic prose. It has no common words, so the word bins are standalone symbols and all others."""
        class_distance = _distance_from_generic_prose(class_counts)
        word_distance = None
        n_words = word_counts.total()
        sample_size = int(class_counts.sum()) / _CHARACTERS_PER_SAMPLE
        threshold_ratio = class_distance / self._widened(
            self.limits.class_distance, len(GENERIC_PROSE_DISTRIBUTION), sample_size
        )
        if n_words >= max(self.limits.min_words_for_words, 1):
            n_symbol_tokens = sum(word_counts[symbol] for symbol in _SYMBOL_TOKENS)
            word_distance = jensen_shannon_distance(
                [n_words - n_symbol_tokens, n_symbol_tokens], [1, 0]
            )
            threshold_ratio = max(
                threshold_ratio,
                word_distance / self._widened(self.limits.word_distance, 2, n_words),
            )
        return threshold_ratio, WILDCARD_LANGUAGE, class_distance, word_distance

    def _compare(
        self, class_counts: np.ndarray, word_counts: Counter, lang: str | None
    ) -> tuple:
        profile = self.references[lang]
        n_words = word_counts.total()
        class_distance = jensen_shannon_distance(class_counts, profile.class_percents)
        word_distance = None
        sample_size = int(class_counts.sum()) / _CHARACTERS_PER_SAMPLE
        threshold_ratio = class_distance / self._widened(
            self.limits.class_distance, len(class_counts), sample_size
        )
        if n_words >= max(self.limits.min_words_for_words, 1):
            common_counts = [word_counts[word] for word in profile.words]
            bin_starts = profile.bins_for(n_words)
            binned = np.add.reduceat(
                [[*common_counts, n_words - sum(common_counts)], profile.word_counts],
                bin_starts,
                axis=1,
            )
            symbol_counts = [
                sum(word_counts[symbol] for symbol in _SYMBOL_TOKENS),
                profile.lone_symbols,
            ]
            word_distance = jensen_shannon_distance(
                *np.column_stack(
                    [binned[:, :-1], binned[:, -1] - symbol_counts, symbol_counts]
                )
            )
            threshold_ratio = max(
                threshold_ratio,
                word_distance
                / self._widened(self.limits.word_distance, len(bin_starts), n_words),
            )
        return threshold_ratio, lang, class_distance, word_distance

    def _widened(self, limit: float, n_bins: int, sample_size: float) -> float:
        expected_divergence = (n_bins - 1) / (8 * math.log(2) * sample_size)
        return math.sqrt(limit**2 + self.limits.noise * expected_divergence)


def judge_quality(
    docs: DataFrame,
    profiles: dict[str | None, LanguageProfile] | None = None,
    thresholds: QualityThresholds = QualityThresholds(),
) -> DataFrame:
    """Add count metrics, ``base_failed``, distances from ``reference_lang``, and ``kept`` to each document.

    The counts are ``n_words``, ``word_chars``, ``n_symbols``, ``n_dup_lines`` (non-blank lines that duplicate
    an earlier one) and ``n_repeat_words``. A document is kept if it passes the base rules and is within the
    ``thresholds`` for its own ``lang`` or, since labels may be null or wrong, for the nearest other language.
    If its language has no profile, it may also match ``GENERIC_PROSE_DISTRIBUTION``, reported as
    ``WILDCARD_LANGUAGE``. Null and empty texts fail the base rules. If a text is too short to score, the distance
    is null and does not cause rejection. ``profiles`` are built from ``docs`` unless provided. Rows are scored
    independently, so duplicate rows get identical results and no text is shuffled.
    """
    scorer = _QualityScorer(
        build_language_profiles(docs) if profiles is None else profiles,
        thresholds,
        _build_class_table(),
    )
    return with_struct_fields(
        docs,
        apply_row_udf(
            scorer, _METRICS_SCHEMA, to_utf8_bytes("text"), _normalized_language()
        ),
    )


def drop_low_quality(
    docs: DataFrame,
    profiles: dict[str | None, LanguageProfile] | None = None,
    thresholds: QualityThresholds = QualityThresholds(),
) -> DataFrame:
    """Return the documents that ``judge_quality`` marks as ``kept``, with their original columns."""
    nested_df = nest_columns(docs, text=F.col("text"), lang=F.col("lang"))
    return unnest_columns(judge_quality(nested_df, profiles, thresholds).where("kept"))
