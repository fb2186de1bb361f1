"""Tests for the pipeline and its stages, and for operator handling of empty tables and column name conflicts."""

from collections import Counter

import duckdb
import pytest

import corpus_pipeline
from firmfold.llm import (
    bpe,
    html_extraction,
    mixing,
    quality,
    queries,
    sharding,
    statements,
    url_filter,
    warc,
)
from firmfold.llm.substring_dedup import remove_repeated_passages
from firmfold.runtime import stage_as_parquet
from tests.llm.corpus import make_documents, make_pages, prose, add_conflicting_columns
from tests.support import get_data_dir, collect_sorted_rows

CLEAN_DOCS = [(n, prose(n, 400), "en", "abc"[n % 3]) for n in range(1, 31)]
LONG_DOC = (31, prose(31, 60_000), "en", "c")
WHITESPACE_DUPLICATE = (41, CLEAN_DOCS[0][1].replace(" ", "  "), "en", "b")
UNLABELED_DOC = (None, prose(44, 400), None, None)
CORPUS = [
    *CLEAN_DOCS,
    LONG_DOC,
    CLEAN_DOCS[5],
    (40, prose(40, 400).upper(), "en", "a"),
    WHITESPACE_DUPLICATE,
    (42, LONG_DOC[1] + " Thanks.", "en", "a"),
    (43, None, None, None),
    (45, "", "en", "a"),
    UNLABELED_DOC,
]

COLUMN_ADDING_OPERATORS = {
    "quality": (quality.judge_quality, {"kept"}),
    "encoding": (lambda docs: bpe.decode(bpe.encode(docs)), {"ids"}),
    "sharding": (
        lambda docs: sharding.assign_shards(docs, ["lang", "a.b`c"], 2),
        {"shard"},
    ),
    "mixing": (
        lambda docs: mixing.plan_mix(docs, mixing.cyclic_weights([1])),
        {"Size", "copies"},
    ),
    "urls": (url_filter.judge_urls, {"host"}),
    "extraction": (html_extraction.extract_text, {"text"}),
}


def ids_of(docs) -> Counter:
    return Counter(row.doc_id for row in docs.select("doc_id").collect())


def test_each_stage_processes_previous_output_and_preserves_columns(spark):
    docs = add_conflicting_columns(make_documents(spark, CORPUS))
    results = []
    for _, stage in corpus_pipeline.STAGES:
        results.append(
            stage_as_parquet(stage(spark, results[-1] if results else docs, ""))
        )
    filtered_ids, exact_dedup_ids, near_dedup_ids, mixed_ids, encoded_ids = map(
        ids_of, results
    )
    assert ids_of(docs) - filtered_ids == Counter([40, 43, 45])
    assert filtered_ids - exact_dedup_ids == Counter([1, 6])
    assert exact_dedup_ids - near_dedup_ids == Counter([42])
    assert (
        mixed_ids == encoded_ids
        and mixed_ids.keys() <= near_dedup_ids.keys()
        and mixed_ids[3] == mixed_ids[None] == 3
    )
    for result in results[:-1]:
        assert result.columns == docs.columns and set(
            collect_sorted_rows(result)
        ) <= set(collect_sorted_rows(docs))


def test_full_pipeline_returns_token_digests_of_retained_documents(spark):
    data_dir = get_data_dir("sf0.001")
    columns = ["doc_id", "n_tokens", "ids_sha256", "decoded_sha256"]
    output_rows = set(
        collect_sorted_rows(corpus_pipeline.run(spark, data_dir), *columns)
    )
    assert len(output_rows) > 80 and output_rows < set(
        collect_sorted_rows(queries.token_digests(spark, data_dir), *columns)
    )


@pytest.mark.parametrize("name", COLUMN_ADDING_OPERATORS)
def test_operators_overwrite_conflicting_columns_and_preserve_others(spark, name):
    operator, overwritten_columns = COLUMN_ADDING_OPERATORS[name]
    docs = make_documents(
        spark, [CLEAN_DOCS[0], CLEAN_DOCS[0], (None, None, None, None)]
    )
    input_df = add_conflicting_columns(
        docs.selectExpr("*", "source AS url", "lang AS html")
    )
    before, after = (
        [row.asDict() for row in df.orderBy("doc_id").collect()]
        for df in (input_df, operator(input_df))
    )
    assert len(after) == 3
    assert {
        column for column, value in before[-1].items() if after[-1].get(column) != value
    } == overwritten_columns


def test_extra_columns_do_not_affect_substring_or_warc_dedup(spark):
    deduped_df = remove_repeated_passages(
        add_conflicting_columns(make_documents(spark, [prose(1)] * 2))
    )
    assert collect_sorted_rows(deduped_df, "doc_id", "n_removed") == [(0, 0), (1, 120)]
    records_df = warc.deduplicate(
        warc.build_response_records(
            add_conflicting_columns(make_pages(spark, [(1, "u", "x")]))
        )
    )
    assert collect_sorted_rows(records_df, "page_id", "payload") == [(1, b"x")]


@pytest.fixture(scope="module")
def empty_tables(spark, tmp_path_factory):
    data_dir = tmp_path_factory.mktemp("empty")
    make_documents(spark, []).write.parquet(f"{data_dir}/documents.parquet")
    make_pages(spark, []).write.parquet(f"{data_dir}/pages.parquet")
    return str(data_dir)


@pytest.mark.parametrize(
    "query",
    [
        queries.url_verdicts,
        queries.archived_pages,
        queries.quality_verdicts,
        queries.token_digests,
        queries.hilbert_shards,
        queries.source_mix,
        queries.repeated_passages,
        queries.main_texts,
        queries.exact_copies,
        queries.near_copies,
        corpus_pipeline.run,
    ],
)
def test_empty_tables_return_empty_results(spark, empty_tables, query):
    assert query(spark, empty_tables).collect() == []


@pytest.mark.parametrize(
    ("query", "sql"),
    [
        (queries.exact_copies, statements.EXACT_DUPLICATES_SQL),
        (queries.repeated_passages, statements.REPEATED_PASSAGES_SQL),
        (queries.archived_pages, statements.ARCHIVED_PAGES_SQL),
    ],
    ids=["exact copies", "repeated passages", "archived pages"],
)
def test_query_matches_reference_sql(spark, query, sql):
    data_dir = get_data_dir("sf0.01")
    with duckdb.connect() as conn:
        for table in ("documents", "pages"):
            conn.sql(f"CREATE VIEW {table} AS FROM '{data_dir}/{table}.parquet'")
        assert collect_sorted_rows(query(spark, data_dir)) == sorted(
            conn.sql(sql).fetchall()
        )
