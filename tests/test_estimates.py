"""Test approximate queries against exact results."""

import numpy as np
import pytest

from starweave.plans import matrix, matrix_sql, similarity
from starweave.plans.inputs_sql import TRAIN, build_query
from starweave.plans.similarity_sql import BUSINESS_JACCARD
from tests import brute_force
from tests.support import collect_sorted_rows, run_duckdb_query

pytestmark = pytest.mark.parametrize("data", ["awkward", "empty", "sample"])


@pytest.mark.parametrize("query", [matrix.cardinalities_approx])
def test_cardinalities_are_within_three_percent(result, folder):
    exact = run_duckdb_query(folder, matrix_sql.MATRIX_SUMMARY).select(
        result.column_names
    )
    for estimated_row, exact_row in zip(
        collect_sorted_rows(result), collect_sorted_rows(exact), strict=True
    ):
        assert estimated_row[:2] == exact_row[:2]
        assert estimated_row[2:] == pytest.approx(exact_row[2:], rel=0.03)


@pytest.mark.parametrize("query", [matrix.neighborhood_sizes_approx])
def test_neighborhood_sizes_are_within_ten_percent(result, folder):
    rows = collect_sorted_rows(run_duckdb_query(folder, "SELECT * FROM train_ratings"))
    users = brute_force.vectors(rows)
    businesses = brute_force.vectors(rows, by_business=True)
    assert result.num_rows == len(users) + len(businesses)
    for kind, entity_id, n_ratings, n_neighbors in collect_sorted_rows(result):
        vectors, transposed = (
            (users, businesses) if kind == "user" else (businesses, users)
        )
        assert n_ratings == len(vectors[entity_id])
        assert n_neighbors == pytest.approx(
            len(set().union(*[transposed[other_id] for other_id in vectors[entity_id]]))
            - 1,
            rel=0.1,
        )


@pytest.mark.parametrize("query", [similarity.jaccard_pairs_approx])
def test_minhash_has_high_recall_and_no_false_positives(result, folder):
    select = "SELECT business_id_1, business_id_2, similarity FROM pairs WHERE similarity >= 0.5"
    expected = set(
        collect_sorted_rows(
            run_duckdb_query(
                folder, build_query(TRAIN, BUSINESS_JACCARD, select=select)
            )
        )
    )
    actual = collect_sorted_rows(result)
    assert len(actual) == len(expected.intersection(actual)) >= 0.95 * len(expected)
    assert all(jaccard < 1 for _, _, jaccard in expected.difference(actual))
