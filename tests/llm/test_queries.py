"""Validate the built-in queries on the sample tables against SQL, brute-force references or held-out labels."""

import zlib

import duckdb
import pytest
from tokenizers import Tokenizer

from starweave.llm import queries, queries_sql
from starweave.llm.packing import SequenceLimits
from tests.llm.test_packing import (
    serialize_token_ids,
    collect_and_validate_sequences,
    reference_token_ids,
    get_tokenizer_path,
)
from tests.llm.test_repetition import BASE_COLUMNS, reference_base_metrics
from tests.llm.test_simhash import (
    find_pairs_within_distance,
    find_connected_components,
    reference_simhash,
)
from tests.support import assert_same_rows, get_sample_data_dir


@pytest.fixture(scope="module")
def data_dir():
    return get_sample_data_dir("sf0.01")


@pytest.fixture(scope="module")
def database(data_dir):
    with duckdb.connect() as connection:
        for name in ("documents", "labels", "benchmark", "pages"):
            connection.execute(
                f"CREATE VIEW {name} AS FROM '{data_dir}/{name}.parquet'"
            )
        yield connection


@pytest.fixture(scope="module")
def texts(database):
    return database.sql("SELECT doc_id, text FROM documents").fetchall()


@pytest.mark.parametrize(
    ("query", "sql"),
    [
        (queries.archived_pages, queries_sql.ARCHIVED_PAGES),
        (queries.deduplicated_lines, queries_sql.DEDUPLICATED_LINES),
    ],
    ids=["archived_pages", "deduplicated_lines"],
)
def test_query_matches_reference_sql(spark, data_dir, database, query, sql):
    result = query(spark, data_dir).toArrow()
    expected = database.sql(sql).to_arrow_table()
    assert (result.column_names, result.schema.types) == (
        expected.column_names,
        expected.schema.types,
    )
    assert_same_rows(result, expected)


@pytest.mark.parametrize(
    ("query", "predicted", "truth", "fold", "accuracy"),
    [
        (queries.document_languages, "lang_pred", "lang FROM documents", (5, 0), 0.99),
        (queries.toxicity_scores, "predicted", "toxic FROM labels", (3, 1), 0.96),
        (queries.quality_scores, "predicted", "quality FROM labels", (5, 0), 0.97),
    ],
)
def test_held_out_accuracy(
    spark, data_dir, database, texts, query, predicted, truth, fold, accuracy
):
    rows = query(spark, data_dir).collect()
    true_labels = dict(database.sql(f"SELECT doc_id, {truth}").fetchall())
    assert len(rows) == len(texts) and all(0 <= row.score <= 1 for row in rows)
    assert all(
        row.held_out == (zlib.crc32(str(row.doc_id).encode()) % fold[0] == fold[1])
        for row in rows
    )
    is_correct = [
        row[predicted] == true_labels[row.doc_id]
        for row in rows
        if row.held_out and row.doc_id in true_labels
    ]
    assert sum(is_correct) >= accuracy * len(is_correct) > 0


def test_detects_license_notices(spark, data_dir, texts):
    notices = {
        "Released under the MIT License.": "MIT",
        "Licensed under the Apache License, Version 2.0.": "Apache-2.0",
        "licensed under the GNU General Public License, version 3.": "GPL-3.0",
        "Licensed under CC BY-NC 4.0.": "CC-BY-NC-4.0",
        "All rights reserved.": "All-Rights-Reserved",
    }
    expected = [
        (doc_id, next((notices[line] for line in notices if line in text), None))
        for doc_id, text in texts
    ]
    assert_same_rows(
        queries.document_licenses(spark, data_dir).select("doc_id", "license"), expected
    )


def test_contamination_flags_exactly_the_documents_containing_benchmark_text(
    spark, data_dir, database
):
    sql = "SELECT doc_id, EXISTS (FROM benchmark b WHERE contains(d.text, b.text)) FROM documents d"
    result = queries.benchmark_contamination(spark, data_dir).select(
        "doc_id", "contaminated"
    )
    assert_same_rows(result, database.sql(sql).fetchall())


def test_repetition_metrics_match_reference(spark, data_dir, texts):
    expected = [(doc_id, *reference_base_metrics(text)) for doc_id, text in texts]
    assert_same_rows(
        queries.repetition_verdicts(spark, data_dir).select(BASE_COLUMNS), expected
    )


def test_near_duplicates_match_reference(spark, data_dir, texts):
    fingerprints = {doc_id: reference_simhash(text) for doc_id, text in texts}
    components = find_connected_components(
        fingerprints.values(), find_pairs_within_distance(fingerprints.values(), 3)
    )
    canonical_ids = {
        components[fingerprints[doc_id]]: doc_id
        for doc_id in sorted(fingerprints, reverse=True)
    }
    expected = [
        (doc_id, f"{value % 2**64:016x}", canonical_ids[components[value]])
        for doc_id, value in fingerprints.items()
    ]
    assert_same_rows(
        queries.near_duplicates(spark, data_dir).drop("component_size"), expected
    )


def test_packed_conversations_respect_all_limits(spark, data_dir):
    limits = queries.CONVERSATION_LIMITS
    pieces = queries.packed_conversations(spark, data_dir).collect()
    sequences = collect_and_validate_sequences(pieces, limits)
    loss_token_counts = [
        sum(piece.loss_tokens for piece in sequence) for sequence in sequences
    ]
    assert (
        0.98 * limits.loss_tokens < max(loss_token_counts) <= limits.loss_tokens
        and max(map(len, sequences)) == limits.segments
    )
    assert sum(piece.length for piece in pieces) == sum(
        piece.conv_tokens for piece in pieces if not piece.start
    )


def test_packed_documents_match_tokenizer_with_minimal_padding(spark, data_dir, texts):
    tokenizer = Tokenizer.from_file(get_tokenizer_path())
    pieces = queries.packed_documents(spark, data_dir).collect()
    expected = [
        (
            doc_id,
            start,
            len(ids[start : start + 2048]),
            zlib.crc32(serialize_token_ids(ids[start : start + 2048])),
            len(ids),
        )
        for doc_id, ids in (
            (doc_id, [*reference_token_ids(tokenizer, text), 1])
            for doc_id, text in texts
        )
        for start in range(0, len(ids), 2048)
    ]
    assert_same_rows([piece[:5] for piece in pieces], expected)
    assert sum(piece.length for piece in pieces) > 0.995 * 2048 * len(
        collect_and_validate_sequences(pieces, SequenceLimits())
    )
