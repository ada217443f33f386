"""Test queries against reference SQL, and operators on empty tables and column name collisions."""

import os
import subprocess
import sys
from functools import partial
from pathlib import Path

import duckdb
import pytest
from pyspark.sql.functions import col, lit

from tests.llm.support import collect_sorted_by_id, make_documents
from tests.support import assert_same_rows, collect_tuples
from vitalpanel.cli import discover_queries
from vitalpanel.llm import defaults, queries, sql
from vitalpanel.llm.embedding_dedup import group_near_vectors
from vitalpanel.llm.exact_dedup import drop_equal_texts
from vitalpanel.llm.inputs import DOCUMENTS, EMBEDDINGS, LABELS, tokenizer_path
from vitalpanel.llm.line_dedup import drop_repeated_lines
from vitalpanel.llm.pii import replace_personal_data
from vitalpanel.llm.sentence_pieces import encode_pieces
from vitalpanel.llm.substring_dedup import drop_repeated_passages
from vitalpanel.llm.token_counts import count_tokens
from vitalpanel.sources.literals import create_literal_df

STATEMENTS = {
    queries.line_dedup: sql.LINE_DEDUP,
    queries.substring_dedup: sql.SUBSTRING_DEDUP,
    queries.exact_dedup: sql.EXACT_DEDUP,
}
EXPECTED_SCHEMAS = {
    queries.line_dedup: "doc_id long, n_lines long, n_dropped long, kept_sha256 string",
    queries.best_fit_packing: (
        "doc_id long, piece int, start long, length long, ids_crc32 long, sequence_id long, "
        "offset long"
    ),
    queries.token_counts: "doc_id long, n_bytes long, n_tokens long, over_limit boolean",
    queries.substring_dedup: "doc_id long, n_words long, n_removed long, kept_sha256 string",
    queries.pii_surrogates: "doc_id long, text string, n_replaced long",
    queries.sentencepiece_round_trip: "doc_id long, n_pieces long, piece_ids array<int>",
    queries.embedding_near_dedup: "vec_id long, n_links long, component_id long, kept boolean",
    queries.simhash_near_dedup: "doc_id long, fingerprint string, component_id long",
    queries.toxicity_scores: "doc_id long, held_out boolean, score double, predicted int",
    queries.exact_dedup: (
        "doc_id long, keep_id long, group_size long, kept boolean, text_sha256 string"
    ),
}
PASSTHROUGH_COLUMNS = [
    "_work",
    "_WORK_",
    "size",
    "hash",
    "group",
    "node",
    "spans",
    "version",
    "a.b c",
]


@pytest.fixture(scope="module")
def empty_corpus(spark, tmp_path_factory):
    corpus_dir = str(tmp_path_factory.mktemp("empty_corpus"))
    for source in (DOCUMENTS, LABELS, EMBEDDINGS):
        create_literal_df(spark, [], source.schema).write.parquet(
            source.path(corpus_dir)
        )
    return corpus_dir


@pytest.mark.parametrize("query", STATEMENTS)
def test_query_matches_reference_sql(spark, small_dir, query):
    with duckdb.connect() as connection:
        connection.read_parquet(DOCUMENTS.path(small_dir)).create_view("documents")
        expected = connection.sql(STATEMENTS[query]).fetchall()
    assert_same_rows(collect_tuples(query(spark, small_dir)), expected)


@pytest.mark.parametrize("query", EXPECTED_SCHEMAS)
def test_empty_input_returns_no_rows_with_expected_schema(spark, empty_corpus, query):
    result = query(spark, empty_corpus)
    expected = create_literal_df(spark, [], EXPECTED_SCHEMAS[query]).dtypes
    assert result.dtypes[: len(expected)] == expected
    assert collect_tuples(result) == []


def test_cli_discovers_exactly_the_expected_queries():
    assert set(discover_queries([queries]).values()) == set(EXPECTED_SCHEMAS)


def test_models_run_on_workers_that_cannot_import_the_package(small_dir, tmp_path):
    script = f"""
import sys
sys.path.insert(0, {str(Path(queries.__file__).parents[2])!r})
from vitalpanel.llm import queries
from vitalpanel.session import build_session
spark = build_session({{"spark.master": "local[2]", "spark.sql.shuffle.partitions": "2"}})
for query in (queries.toxicity_scores, queries.token_counts, queries.best_fit_packing):
    assert query(spark, {small_dir!r}).collect()
"""
    environment = {
        name: value for name, value in os.environ.items() if name != "PYTHONPATH"
    }
    subprocess.run(
        [sys.executable, "-c", script], cwd=tmp_path, env=environment, check=True
    )


def counting(docs):
    return count_tokens(docs, tokenizer_path(defaults.COUNTING_TOKENIZER))


def encoding(docs):
    return encode_pieces(docs, tokenizer_path(defaults.PIECE_MODEL))


@pytest.mark.parametrize(
    ("operator", "result"),
    [
        (drop_repeated_lines, "n_dropped"),
        (partial(drop_repeated_passages, window=2, levels=1), "removed_spans"),
        (partial(replace_personal_data, key="key"), "replacements"),
        (group_near_vectors, "component_id"),
        (counting, "n_tokens"),
        (encoding, "piece_ids"),
        (drop_equal_texts, None),
    ],
)
def test_operator_overwrites_only_its_output_columns(spark, operator, result):
    docs = make_documents(spark, ["one shared line", "one shared line\nand another"])
    extra_columns = {
        name: lit("mine") for name in [*PASSTHROUGH_COLUMNS, result or "kept"]
    }
    vector_columns = {"vec_id": col("doc_id"), "embedding": lit([1.0])}
    output_df = operator(docs.withColumns({**vector_columns, **extra_columns}))
    assert len(set(output_df.columns)) == len(output_df.columns)
    assert (
        collect_sorted_by_id(output_df, *(f"`{name}`" for name in PASSTHROUGH_COLUMNS))
        == [("mine",) * len(PASSTHROUGH_COLUMNS)] * 2
    )
    assert (("mine",) in collect_sorted_by_id(output_df, result or "kept")) == (
        result is None
    )
