"""Find near-duplicate company names by the Jaccard similarity of their character trigrams.

The similarity join is exact. It uses prefix filtering (Xiao, Wang, Lin and Yu, WWW 2008), extended to keys
of several trigrams: with each name's trigrams sorted from rare to common, two similar names must share
k trigrams in their prefixes. Words common to many names therefore don't generate candidate pairs.
"""

import math
from bisect import bisect

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from firmfold.functions.literals import typed_literal
from firmfold.functions.text import is_missing
from firmfold.operators.grouping import with_columns_evaluated_once, skew_safe_join
from firmfold.operators.reshape import explode_populated_cells
from firmfold.runtime import checkpoint, repartition_evenly

# Each extra trigram in a key cuts false-positive candidates about tenfold and roughly doubles the key count.
# Keys start at two trigrams and gain one at each of these name counts.
_KEY_LENGTH_THRESHOLDS = (50_000, 1_000_000, 20_000_000)

# Long names use shorter keys to stay within this limit. Very long names fall back to single trigrams.
MAX_KEYS_PER_NAME = 1000
_MAX_PRECOMPUTED_SIZE = 250

# Names indexed under the same signature are salted into chunks of about this size.
JOIN_CHUNK_SIZE = 1000

_EPSILON = 1e-9


def trigrams(name: str) -> Column:
    """Return the distinct trigrams (three consecutive code points) of the named column."""
    return F.array_distinct(F.regexp_extract_all(name, F.lit("(?s)(?=(...))."), 1))


def _sort_trigrams_by_frequency(names: DataFrame) -> DataFrame:
    """Return each name with its trigram count (``size``) and its ``grams``, sorted by ascending document frequency."""
    name_grams = names.select("name", F.explode(trigrams("name")).alias("gram"))
    # Spark estimates the size of exploded rows from the input names. A left join prevents it from broadcasting them.
    gram_frequencies = skew_safe_join(
        name_grams, name_grams.groupBy("gram").count(), ["gram"]
    )
    sorted_grams = gram_frequencies.groupBy("name").agg(
        F.sort_array(F.collect_list(F.struct("count", "gram"))).alias("grams")
    )
    return sorted_grams.withColumn("size", F.size("grams"))


def _compute_key_lengths(threshold: float, max_key_length: int) -> list[int]:
    """Build a lookup table of index key length by trigram count, from 0. The last entry covers all larger counts."""

    def get_key_length(size: int) -> int:
        min_overlap = math.floor(size * threshold)
        max_unmatched = math.ceil(size / threshold) - size
        lengths = range(2, min(max_key_length, min_overlap) + 1)
        return max(
            (
                k
                for k in lengths
                if math.comb(max_unmatched + k, k) <= MAX_KEYS_PER_NAME
            ),
            default=1,
        )

    return [*map(get_key_length, range(_MAX_PRECOMPUTED_SIZE)), 1]


def _build_signatures(
    names: DataFrame, shared: Column, key_lengths: Column, max_key_length: int
) -> DataFrame:
    """Generate join keys of each given length, so that names with at least ``shared`` common trigrams match.

    ``reach`` is the upper bound on the overlap with a name whose first common trigrams are those of the key.
    Trigrams unique to one name generate no keys.
    """
    keys = names.withColumn("length", F.explode(key_lengths)).withColumns(
        {
            "spare": (F.col("size") - shared).cast("int"),
            "last": F.lit(-1),
            "signature": F.xxhash64("length"),
        }
    )
    for depth in range(max_key_length):
        next_positions = F.expr(
            f"IF(length > {depth}, sequence(last + 1, spare + {depth}), array(last))"
        )
        keys = keys.withColumn("last", F.explode(next_positions)).filter(
            "grams[last].count > 1"
        )
        keys = keys.withColumn(
            "signature", F.expr("xxhash64(signature, grams[last].gram)")
        )
    return keys.selectExpr(
        "name", "size", "signature", "size - last - 1 + length AS reach"
    )


def find_similar_pairs(
    names: DataFrame,
    threshold: float = 0.8,
    chunk_size: int = JOIN_CHUNK_SIZE,
    max_key_length: int | None = None,
) -> DataFrame:
    """Return all pairs of the distinct ``name`` values whose similarity is at least ``threshold``.

    ``chunk_size`` and ``max_key_length`` affect only performance.
    """
    sorted_grams = checkpoint(_sort_trigrams_by_frequency(names))
    max_key_length = max_key_length or 2 + bisect(
        _KEY_LENGTH_THRESHOLDS, sorted_grams.count()
    )
    size = F.col("size")

    def get_min_overlap(total_size: Column) -> Column:
        """Return how many trigrams two names must share if their sizes add up to ``total_size``."""
        return F.ceil(total_size * (threshold / (1 + threshold)) - _EPSILON)

    def get_key_lengths(min_size: Column) -> Column:
        """Return the distinct key lengths for sizes from ``min_size`` up to this name's size."""
        first, last = (
            F.least(bound, F.lit(_MAX_PRECOMPUTED_SIZE)).cast("int")
            for bound in (min_size, size)
        )
        lookup = typed_literal(
            _compute_key_lengths(threshold, max_key_length), "array<int>"
        )
        return F.array_distinct(F.slice(lookup, first + 1, last - first + 1))

    min_match_size = F.ceil(size * threshold - _EPSILON)
    index_signatures = _build_signatures(
        sorted_grams, get_min_overlap(2 * size), get_key_lengths(size), max_key_length
    )
    probe_signatures = _build_signatures(
        sorted_grams, min_match_size, get_key_lengths(min_match_size), max_key_length
    )

    # Spark estimates size from the names, which signatures far outnumber, so these joins must not be broadcast.
    chunk_counts = (
        index_signatures.groupBy("signature")
        .agg(F.ceil(F.count("*") / chunk_size).alias("lots"))
        .hint("merge")
    )
    index_side = skew_safe_join(
        index_signatures, chunk_counts, ["signature"], "inner"
    ).withColumn("lot", F.pmod(F.xxhash64("name"), "lots") + 1)
    probe_side = skew_safe_join(
        probe_signatures, chunk_counts, ["signature"], "inner"
    ).withColumn("lot", F.explode(F.sequence(F.lit(1), "lots")))
    ordered_by_size = F.struct("small.size", "small.name") < F.struct(
        "large.size", "large.name"
    )
    positional_filter = F.least("small.reach", "large.reach") >= get_min_overlap(
        F.col("small.size") + F.col("large.size")
    )
    candidates = (
        index_side.alias("small")
        .join(probe_side.hint("merge").alias("large"), ["signature", "lot"])
        .filter(ordered_by_size & positional_filter)
        .selectExpr(
            "least(small.name, large.name) AS name_a",
            "greatest(small.name, large.name) AS name_b",
        )
        .distinct()
    )
    pair_grams = repartition_evenly(candidates).withColumns(
        {"a": trigrams("name_a"), "b": trigrams("name_b")}
    )
    overlaps = with_columns_evaluated_once(
        pair_grams,
        shared=F.size(F.array_intersect("a", "b")),
        sizes=F.size("a") + F.size("b"),
    )
    scored = overlaps.selectExpr(
        "name_a", "name_b", "shared / (sizes - shared) AS similarity"
    )
    return scored.filter(F.col("similarity") >= threshold)


def find_similar_company_names(sheet: DataFrame, threshold: float = 0.8) -> DataFrame:
    """Run ``find_similar_pairs`` on the sheet's non-missing names, trimmed and lowercased."""
    names = (
        explode_populated_cells(sheet, ["name"])
        .filter(~is_missing("text"))
        .select(F.lower("text").alias("name"))
    )
    return find_similar_pairs(names.distinct(), threshold)
