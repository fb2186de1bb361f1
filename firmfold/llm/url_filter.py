"""Rule-based URL filtering, with a fallback classifier over the words in the host and path.

Names (runs of letters such as ``bestcasinodeals``) are segmented by a unigram Viterbi search, and the resulting words
are scored by a multinomial naive Bayes model. Word frequencies are computed over all pages and remain in a
DataFrame, which is joined to the substrings of the distinct names. The model is trained on labeled URLs; only its
hashed weights are collected to the driver.
"""

import math
import re
from collections.abc import Collection, Sequence
from dataclasses import dataclass
from typing import NamedTuple
from urllib.parse import unquote

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from firmfold.functions.literals import typed_literal, create_literal_df
from firmfold.llm.frames import LookupTable, nest_columns, unnest_columns
from firmfold.llm.tasks import apply_row_udf
from firmfold.llm.text import ascii_lower, sanitize_utf8
from firmfold.llm.url_seeds import ALLOWED_SEEDS, BLOCKED_SEEDS
from firmfold.operators.grouping import (
    with_columns_evaluated_once,
    collect_sorted,
    skew_safe_join,
)
from firmfold.runtime import stage_as_parquet

ALLOW, BLOCK = "allow", "block"

NUM_FEATURES = 1 << 20
SMOOTHING = 0.1
# Assumed fraction of hosts in a crawl that should be blocked. The fraction among hand-picked examples is much higher.
BLOCKED_PRIOR = 0.05

# Common words in site names. Included in every lexicon, regardless of the corpus language.
URL_STOP_WORDS = frozenset(
    [
        "www",
        "com",
        "net",
        "org",
        "edu",
        "gov",
        "info",
        "example",
        "index",
        "html",
        "php",
        "best",
        "top",
        "free",
        "cheap",
        "easy",
        "fast",
        "good",
        "great",
        "big",
        "hot",
        "live",
        "new",
        "real",
        "super",
        "buy",
        "get",
        "play",
        "win",
        "find",
        "learn",
        "track",
        "watch",
        "online",
        "web",
        "site",
        "blog",
        "news",
        "daily",
        "today",
        "world",
        "city",
        "home",
        "club",
        "hub",
        "zone",
        "shop",
        "store",
        "deals",
        "bonus",
        "cash",
        "money",
        "market",
        "farm",
        "books",
        "games",
        "music",
        "photo",
        "video",
        "sports",
        "travel",
        "health",
        "food",
        "school",
        "science",
    ]
)

SEED_WORDS = frozenset(re.findall("[a-z]+", " ".join(BLOCKED_SEEDS + ALLOWED_SEEDS)))

_KNOWN_WORD_SHARE = 1e-4
# Maximum length of the word prefix used as the join key. Longer words are verified in full after the join.
_MAX_KEY_LENGTH = 24
# Minimum word lengths that guard against chance matches: for names made entirely of known words, and for the first
# and last word of any other name.
_SHORTEST_SURE_WORD, _SHORTEST_END_WORD = 3, 5
# Per-letter penalty for an out-of-vocabulary word, as a natural log probability.
_UNKNOWN_LETTER_LOG_PROB = math.log(1 / 26)
_LETTERS_PATTERN = re.compile(r"[^\W\d_]+")
# Columns holding the runs of letters in a URL. URLs with equal values segment into the same words.
_NAME_COLUMNS = ("host_names", "path_names")

# Match words in prose or in hyphenated names. Address and markup fragments are excluded by their adjacent punctuation.
_PROSE_WORD_PATTERN = r"(?<![^\s>])\p{L}++(?=[.,;:!?]?(?:[\s<]|\z))"
_HYPHENATED_WORD_PATTERN = r"(?<=-)\p{L}++|(?<!\p{L})\p{L}++(?=-)"
_HOST_PATH_PATTERN = r"://([^/?#]*+)([^?#]*+)"


class UrlRule(NamedTuple):
    """An allow or block rule that applies to a host and all its subdomains, for paths starting with ``path``."""

    verdict: str
    host: str
    path: str = "/"


class Lexicon:
    """Unigram language model for segmenting names that have no separators.

    Segmenting a name requires only the words that occur in it, plus the full model's ``unknown_word`` score.
    """

    def __init__(
        self, log_probs: dict[str, float], unknown_log_prob: float | None = None
    ):
        self.log_shares = log_probs
        self.lengths = set(map(len, log_probs))
        self.unknown_word = (
            min(log_probs.values(), default=0.0) - 1
            if unknown_log_prob is None
            else unknown_log_prob
        )

    def segment(self, name: str) -> list[str]:
        """Return the most likely segmentation of a name. A run of unmatched letters is kept as a single word."""
        best_scores, backpointers = [0.0], [0]
        unknown_score, unknown_start = -math.inf, 0
        for end in range(1, len(name) + 1):
            unknown_score, unknown_start = max(
                (unknown_score, unknown_start),
                (best_scores[-1] + self.unknown_word, end - 1),
            )
            unknown_score += _UNKNOWN_LETTER_LOG_PROB
            known_candidates = (
                (best_scores[start] + self.log_shares[word], start)
                for start in (end - length for length in self.lengths if length <= end)
                if (word := name[start:end]) in self.log_shares
            )
            score, start = max([(unknown_score, unknown_start), *known_candidates])
            best_scores.append(score)
            backpointers.append(start)
        words, end = [], len(name)
        while end:
            words.append(name[backpointers[end] : end])
            end = backpointers[end]
        return words[::-1]


@dataclass(frozen=True)
class LexiconTable:
    """The full lexicon of a corpus: a (``word``, ``log_share``) DataFrame and the out-of-vocabulary score."""

    log_shares: DataFrame
    unknown_word: float


@dataclass(frozen=True)
class UrlModel:
    """Naive Bayes model over hashed words, with the prior log odds of blocking and a log-odds weight per feature."""

    lexicon: LexiconTable
    prior: float
    weights: np.ndarray


def extract_url_parts(url: Column | str) -> dict[str, Column]:
    """Extract the ASCII-lowercased ``host`` and the ``path`` after the first ``://``. Both are empty if it is absent."""
    url = sanitize_utf8(url)
    return {
        "host": ascii_lower(F.regexp_extract(url, _HOST_PATH_PATTERN, 1)),
        "path": F.regexp_extract(url, _HOST_PATH_PATTERN, 2),
    }


def match_longest_rule(host: Column, path: Column, rules: Sequence[UrlRule]) -> Column:
    """Return the longest matching rule as a struct, or null if none matches. Block rules win ties."""
    sorted_rules = sorted(
        rules,
        key=lambda rule: (-len(rule.host + rule.path), rule.verdict != BLOCK, rule),
    )
    rules_array = typed_literal(
        [rule._asdict() for rule in sorted_rules],
        "array<struct<verdict string, host string, path string>>",
    )

    def matches_url(rule: Column) -> Column:
        host_matches = (host == rule["host"]) | F.endswith(
            host, F.concat(F.lit("."), rule["host"])
        )
        return host_matches & F.startswith(path, rule["path"])

    return F.get(F.filter(rules_array, matches_url), 0)


def fit_lexicon(
    pages: DataFrame, known: Collection[str] = SEED_WORDS | URL_STOP_WORDS
) -> LexiconTable:
    """Build a lexicon from the words in the pages' ``html`` and hyphenated ``url`` parts, plus the ``known`` words."""
    extracted_words = F.concat(
        F.regexp_extract_all(sanitize_utf8("html"), F.lit(_PROSE_WORD_PATTERN), 0),
        F.regexp_extract_all(sanitize_utf8("url"), F.lit(_HYPHENATED_WORD_PATTERN), 0),
    )
    words_df = pages.select(F.explode(extracted_words).alias("word"))
    counts_df = stage_as_parquet(
        words_df.groupBy(F.lower("word").alias("word")).count()
    )
    total_count = counts_df.agg(F.sum("count")).first()[0] or 1
    probs_df = counts_df.select("word", (F.col("count") / total_count).alias("share"))
    min_probs_df = pages.sparkSession.range(1, numPartitions=1).select(
        F.explode(typed_literal(sorted(known), "array<string>")).alias("word"),
        F.lit(_KNOWN_WORD_SHARE).alias("share"),
    )
    is_known = F.col("word").isin(sorted(known))
    known_probs_df = (
        probs_df.filter(is_known)
        .unionByName(min_probs_df)
        .groupBy("word")
        .agg(F.max("share").alias("share"))
    )
    log_probs_df = (
        probs_df.filter(~is_known)
        .unionByName(known_probs_df)
        .select("word", F.log("share").alias("log_share"))
    )
    return LexiconTable(
        log_probs_df, (log_probs_df.agg(F.min("log_share")).first()[0] or 0.0) - 1
    )


def _with_url_names(urls_df: DataFrame) -> DataFrame:
    """Parse ``url`` and add the ``host``, ``path`` and ``_NAME_COLUMNS`` columns."""

    def extract_names(*parts: str) -> tuple[list[str], ...]:
        return tuple(_LETTERS_PATTERN.findall(unquote(part).lower()) for part in parts)

    names_col = apply_row_udf(
        extract_names,
        "host_names array<string>, path_names array<string>",
        F.col("host"),
        F.col("path"),
    )
    return (
        with_columns_evaluated_once(urls_df, **extract_url_parts("url"))
        .withColumn("names", names_col)
        .select("*", "names.*")
        .drop("names")
    )


def _distinct_with_id(df: DataFrame) -> DataFrame:
    """Deduplicate and stage rows with a surrogate ``id``, so exploded rows can carry it instead of long values."""
    return stage_as_parquet(
        df.distinct().withColumn("id", F.monotonically_increasing_id())
    )


def _substrings(name: str) -> list[str]:
    lengths = range(1, _MAX_KEY_LENGTH + 1)
    return sorted(
        {
            name[start : start + length]
            for length in lengths
            for start in range(len(name) - length + 1)
        }
    )


def _segment_names(names_df: DataFrame, lexicon: LexiconTable) -> DataFrame:
    """Segment each distinct ``name`` into ``words``, with the high-confidence subset in ``sure_words``."""
    names_df = _distinct_with_id(names_df)
    unknown_log_prob = lexicon.unknown_word

    def segment_name(
        name: str, candidates: list[dict] | None
    ) -> tuple[list[str], list[str]]:
        log_probs = {
            candidate["word"]: candidate["log_share"] for candidate in candidates or ()
        }
        words = Lexicon(log_probs, unknown_log_prob).segment(name)
        is_confident = len(words) == 1 or all(
            len(word) >= _SHORTEST_SURE_WORD and word in log_probs for word in words
        )
        return words, (
            words
            if is_confident
            else [
                word
                for word in (words[0], words[-1])
                if len(word) >= _SHORTEST_END_WORD
            ]
        )

    substrings_df = names_df.select(
        "id",
        apply_row_udf(_substrings, "array<string>", F.col("name")).alias("substrings"),
    )
    lexicon_df = lexicon.log_shares.withColumn(
        "key", F.left("word", F.lit(_MAX_KEY_LENGTH))
    )
    prefix_matches_df = skew_safe_join(
        substrings_df.select("id", F.explode("substrings").alias("key")),
        lexicon_df,
        ["key"],
        "inner",
    )
    matches_df = prefix_matches_df.join(names_df, "id").filter(
        "word = key OR contains(name, word)"
    )
    candidates_df = names_df.join(
        collect_sorted(matches_df, ["id"], F.struct("word", "log_share"), "candidates"),
        "id",
        "left",
    )
    segmentation = apply_row_udf(
        segment_name,
        "words array<string>, sure_words array<string>",
        F.col("name"),
        F.col("candidates"),
    )
    return candidates_df.select("name", segmentation.alias("best")).select(
        "name", "best.*"
    )


def _build_feature_table(parsed_df: DataFrame, lexicon: LexiconTable) -> LookupTable:
    """Build a lookup table of ``host_words`` and ``features``, keyed by ``_NAME_COLUMNS``.

    The features are the hashes of the high-confidence words in the host and path.
    """
    urls_df = _distinct_with_id(parsed_df.select(*_NAME_COLUMNS))
    names_df = urls_df.select(
        "id", F.posexplode(F.concat(*_NAME_COLUMNS)).alias("place", "name")
    )
    segmented_df = skew_safe_join(
        names_df, _segment_names(names_df.select("name"), lexicon), ["name"]
    )
    grouped_df = urls_df.join(
        collect_sorted(
            segmented_df, ["id"], F.struct("place", "words", "sure_words"), "splits"
        ),
        "id",
        "left",
    )
    splits = F.coalesce("splits", F.array())
    host_splits = F.slice(splits, 1, F.size("host_names"))
    features = F.transform(
        F.flatten(splits["sure_words"]),
        lambda word: F.crc32(word.cast("binary")) % NUM_FEATURES,
    )
    features_df = grouped_df.select(
        *_NAME_COLUMNS,
        F.flatten(host_splits["words"]).alias("host_words"),
        F.sort_array(F.array_distinct(features)).cast("array<int>").alias("features"),
    )
    return LookupTable(features_df, _NAME_COLUMNS)


def load_seed_labels(spark: SparkSession) -> DataFrame:
    """Return the bundled hand-labeled examples as (``url``, ``blocked``) rows, with spaces removed from the URLs."""
    rows = [
        {"url": f"http://{seed.replace(' ', '')}", "blocked": seed in BLOCKED_SEEDS}
        for seed in BLOCKED_SEEDS + ALLOWED_SEEDS
    ]
    return create_literal_df(spark, rows, "url: string, blocked: boolean")


def fit_model(
    labeled_df: DataFrame,
    lexicon: LexiconTable,
    smoothing: float = SMOOTHING,
    blocked_prior: float | None = None,
) -> UrlModel:
    """Fit a naive Bayes model on all (``url``, ``blocked``) rows with a non-null label.

    Each word is counted once per host, so hosts with many pages do not dominate. Additive ``smoothing`` is
    scaled by class size, so frequently seen words get larger weights. The prior is ``blocked_prior`` if given,
    otherwise the blocked fraction of the labeled hosts. If either class has no examples, all word weights
    are zero.
    """
    parsed_df = _with_url_names(
        labeled_df.filter("blocked IS NOT NULL").select("url", "blocked")
    )
    return _fit_naive_bayes(
        _build_feature_table(parsed_df, lexicon).join_to(parsed_df),
        lexicon,
        smoothing,
        blocked_prior,
    )


def _fit_naive_bayes(
    features_df: DataFrame,
    lexicon: LexiconTable,
    smoothing: float,
    blocked_prior: float | None,
) -> UrlModel:
    examples_df = features_df.select(
        F.col("blocked").cast("int"), F.xxhash64("host").alias("host"), "features"
    )
    # Append a sentinel feature to every row so the same aggregation also counts the hosts in each class.
    exploded_df = examples_df.select(
        "blocked",
        "host",
        F.explode(F.array_append("features", NUM_FEATURES)).alias("feature"),
    )
    host_counts = (
        exploded_df.groupBy("blocked", "feature")
        .agg(F.count_distinct("host").alias("n"))
        .toArrow()
    )
    counts = np.zeros((2, NUM_FEATURES + 1))
    counts[host_counts["blocked"].to_numpy(), host_counts["feature"].to_numpy()] = (
        host_counts["n"].to_numpy()
    )
    (allowed_hosts, blocked_hosts), counts = counts[:, -1], counts[:, :-1]

    weights = np.zeros(NUM_FEATURES, np.float32)
    class_totals = counts.sum(axis=1, keepdims=True)
    is_observed = counts.any(axis=0)
    if class_totals.min():
        smoothed_counts = (
            counts[:, is_observed] + smoothing * class_totals / class_totals.mean()
        )
        likelihoods = smoothed_counts / smoothed_counts.sum(axis=1, keepdims=True)
        weights[is_observed] = np.log(likelihoods[1] / likelihoods[0])
    prior = blocked_prior or (blocked_hosts + 0.5) / (blocked_hosts + allowed_hosts + 1)
    return UrlModel(lexicon, math.log(prior / (1 - prior)), weights)


def judge_urls(
    pages: DataFrame, rules: Sequence[UrlRule] = (), model: UrlModel | None = None
) -> DataFrame:
    """Classify each ``url``, adding ``host``, ``path``, the matching ``rule``, ``verdict``, ``host_words`` and ``score``.

    A matching rule determines the verdict; otherwise a URL is blocked if its score (the model's log odds) is
    above 0. If no model is given, one is fitted on ``load_seed_labels`` with a lexicon built from the pages.
    Null or malformed URLs have no words, so the prior alone decides their verdict. Duplicate rows are preserved
    and get the same result. Each distinct name is segmented once, regardless of length. Words and scores are
    joined back through a ``LookupTable``, so pages are shuffled only if it is too large to broadcast.
    """
    lexicon = fit_lexicon(pages) if model is None else model.lexicon
    urls_df = pages.select("url")
    seeds_df = load_seed_labels(pages.sparkSession)
    feature_table = _build_feature_table(
        _with_url_names(
            urls_df.union(seeds_df.select("url")) if model is None else urls_df
        ),
        lexicon,
    )
    if model is None:
        model = _fit_naive_bayes(
            feature_table.join_to(_with_url_names(seeds_df)),
            lexicon,
            SMOOTHING,
            BLOCKED_PRIOR,
        )
    prior = model.prior
    broadcast_weights = pages.sparkSession.sparkContext.broadcast(model.weights)
    score = apply_row_udf(
        lambda features: prior + float(broadcast_weights.value[features].sum()),
        "double",
        F.col("features"),
    )
    score_table = LookupTable(
        feature_table.rows.select(*_NAME_COLUMNS, "host_words", score.alias("score")),
        _NAME_COLUMNS,
    )

    scored_df = score_table.join_to(
        _with_url_names(nest_columns(pages, url=F.col("url")))
    )
    with_rule_df = with_columns_evaluated_once(
        scored_df, fitting=match_longest_rule(F.col("host"), F.col("path"), rules)
    )
    verdict = F.coalesce(
        "fitting.verdict", F.when(F.col("score") > 0, BLOCK).otherwise(ALLOW)
    )
    classified_df = with_rule_df.withColumns(
        {"rule": F.concat("fitting.host", "fitting.path"), "verdict": verdict}
    )
    return unnest_columns(
        classified_df, "host", "path", "rule", "verdict", "host_words", "score"
    )
