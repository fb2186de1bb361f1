"""Tests for source mixing: target sizes, sampling rates and copy counts."""

import math
from collections import Counter, defaultdict

import pytest
import xxhash
from pyspark.sql import functions as F

from firmfold import InputError
from firmfold.llm.mixing import (
    BALANCED_DRAWS,
    cyclic_weights,
    mix,
    named_weights,
    plan_mix,
)
from firmfold.llm.queries import source_mix
from tests.llm.corpus import make_documents, split_words
from tests.support import collect_sorted_rows

WEIGHTS = cyclic_weights([5, 2, 1])


def make_sized_documents(spark, sizes: list[tuple]):
    return make_documents(
        spark,
        [
            (n, "w\t" * size or None, "en", source)
            for n, (source, size) in enumerate(sizes)
        ],
    )


def test_excess_from_capped_sources_is_redistributed_until_none_exceeds_cap(spark):
    # Weights in code point order: Z 5, a 2, b 1, é 5, null 2. Z and é are capped first; their excess then caps a.
    plan_df = plan_mix(
        make_sized_documents(
            spark, [("a", 60), ("Z", 10), (None, 630), ("é", 0), ("b", 300)]
        ),
        WEIGHTS,
    )
    assert collect_sorted_rows(plan_df, "source", "source_size", "target", "rate") == [
        (None, 630, pytest.approx(790 * 2 / 3), pytest.approx(790 * 2 / 3 / 630)),
        ("Z", 10, 30, 3),
        ("a", 60, 180, 3),
        ("b", 300, pytest.approx(790 / 3), pytest.approx(790 / 3 / 300)),
        ("é", 0, 0, 0),
    ]


def test_sampling_approximates_source_targets_and_is_deterministic(spark):
    docs = make_sized_documents(
        spark, [(source, 1 + n % 20) for n, source in enumerate("abbccc" * 1500)]
    )
    plan_rows = plan_mix(docs, WEIGHTS).collect()
    sampled_sizes = Counter()
    for row in plan_rows:
        assert (
            row.copies in (math.floor(row.rate), math.ceil(row.rate))
            and row.copies <= 3
        )
        sampled_sizes[row.source, row.target] += row.size * row.copies
    assert all(
        n_words == pytest.approx(target, rel=0.06)
        for (_, target), n_words in sampled_sizes.items()
    )

    mixed_df = mix(docs.repartition(7), WEIGHTS)
    assert mixed_df.columns == docs.columns
    assert Counter(row.doc_id for row in mixed_df.collect()) == {
        row.doc_id: row.copies for row in plan_rows if row.copies
    }
    assert collect_sorted_rows(mix(docs, WEIGHTS, seed=1)) != collect_sorted_rows(
        mixed_df
    )


def test_balanced_sampling_is_more_accurate_than_independent_sampling_for_small_sources(
    spark,
):
    docs = make_sized_documents(
        spark, [(f"source {n % 20}", 1 + n * n % 97) for n in range(600)]
    )

    def max_relative_error(**kwargs) -> float:
        totals_df = (
            plan_mix(docs, WEIGHTS, **kwargs)
            .groupBy("source", "target")
            .agg(F.expr("sum(size * copies)"))
        )
        return max(
            abs(n_words / target - 1) for _, target, n_words in totals_df.collect()
        )

    assert max_relative_error() <= 0.05 and max_relative_error(balanced_draws=0) > 0.2


@pytest.mark.parametrize("sizes", [[7], [900, 30, 30, 30, 1]])
@pytest.mark.parametrize("rate", [0.375, 1.75])
def test_mean_copy_count_equals_rate_regardless_of_document_size(spark, sizes, rate):
    # The sources are identical, so each acts as an independent trial with its own random draws.
    docs = spark.range(6000).select(
        F.col("id").alias("source"), F.posexplode(F.lit(sizes)).alias("n", "words")
    )
    docs = docs.selectExpr(
        "source * 1000 + n AS doc_id", "'' AS text", "string(source) AS source", "words"
    )
    plan_df = plan_mix(
        docs,
        named_weights({}, default=1),
        share=rate,
        size=F.col("words"),
        balanced_draws=3,
    )
    mean_copies = dict(plan_df.groupBy("size").avg("copies").collect())
    assert mean_copies == pytest.approx(dict.fromkeys(sizes, rate), abs=0.02)


def test_source_mix_matches_python_reference(spark, tmp_path):
    rows = [
        (n, "w " * (n * n % 97), "en", [None, "a", "a", "a", "b", "c"][n % 6])
        for n in range(1500)
    ]
    rows += [rows[7], (-1, None, None, "a"), (-2, "long " * 9000, "en", "b")]
    make_documents(spark, rows).write.parquet(f"{tmp_path}/documents.parquet")
    sizes = defaultdict(Counter)
    weights = {"a": 5, "b": 2, "c": 1, None: 5}
    for doc_id, text, _, source in rows:
        sizes[source][doc_id] += len(split_words(text))
    targets = {
        source: sum(doc_sizes.total() for doc_sizes in sizes.values()) * weight / 13
        for source, weight in weights.items()
    }

    def hash_int64(value: int, seed: int = 42) -> int:
        return xxhash.xxh64_intdigest((value % 2**64).to_bytes(8, "little"), seed)

    def hash_doc_id(doc_id: int) -> int:
        return hash_int64(doc_id, xxhash.xxh64_intdigest(bytes(4), 42))

    copies = {}
    for source, doc_sizes in sizes.items():
        (base_copies, probability), remaining_size = (
            divmod(targets[source] / doc_sizes.total(), 1),
            doc_sizes.total(),
        )
        for rank, doc_id in enumerate(
            sorted(
                doc_sizes,
                key=lambda doc_id: (-doc_sizes[doc_id], hash_doc_id(doc_id) ^ 1 << 63),
            )
        ):
            selected = (hash_int64(hash_doc_id(doc_id)) >> 11) / 2**53 < probability
            remaining_size = remaining_size - doc_sizes[doc_id]
            copies[doc_id] = int(base_copies) + selected
            if rank < BALANCED_DRAWS and 0 < probability < 1:
                step_size = min(
                    doc_sizes[doc_id] / remaining_size if remaining_size else 1,
                    probability / (1 - probability),
                    (1 - probability) / probability,
                )
                probability -= (selected - probability) * step_size
    assert collect_sorted_rows(
        source_mix(spark, str(tmp_path)),
        "doc_id",
        "size",
        "source_size",
        "target",
        "taken",
    ) == [
        (
            n,
            size := len(split_words(text)),
            sizes[source].total(),
            pytest.approx(targets[source]),
            size * copies[n],
        )
        for n, text, _, source in sorted(rows, key=lambda row: row[0])
    ]


def test_named_weights_and_custom_size_column_with_infeasible_budget(spark):
    docs = make_sized_documents(
        spark, [("books", 1), ("web", 1), (None, 1)]
    ).withColumn("tokens", F.lit(100))
    plan_df = plan_mix(docs, named_weights({"books": 1}), share=2, size=F.col("tokens"))
    assert collect_sorted_rows(plan_df, "source", "target", "copies") == [
        (None, 0, 0),
        ("books", 300, 3),
        ("web", 0, 0),
    ]
    with pytest.raises(InputError):
        plan_mix(docs, named_weights({"web": -1}))


def test_source_size_includes_duplicate_rows_null_ids_and_long_texts(spark):
    docs = make_documents(
        spark, [(1, "a b"), (1, "a b"), (None, "w " * 500_000), (2, " ")]
    )
    assert collect_sorted_rows(
        plan_mix(docs, WEIGHTS), "doc_id", "size", "source_size", "copies"
    ) == [
        (None, 500_000, 500_004, 1),
        (1, 2, 500_004, 1),
        (1, 2, 500_004, 1),
        (2, 0, 500_004, 1),
    ]
