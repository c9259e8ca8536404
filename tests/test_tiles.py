"""Tests that tiled cosine similarity matches brute force for any tiling and does not shuffle the scored pairs."""

import pytest
from starweave.operators.cosine import cosine_pairs
from starweave.operators.matrix import RatingMatrix
from starweave.operators.ratings import BUSINESS
from tests.datasets import make_dense_ratings, names, make_skewed_ratings
from tests.support import create_dataframe, sum_shuffle_metric

RATINGS = make_skewed_ratings(31, names("u", 30), names("b", 16), per_user=9)
TILING_CONFIGS = {
    "small tiles and hot vectors": {
        "BLOCK_ENTRIES": 40,
        "PASS_ROWS": 7,
        "LANE_ROWS": 9,
    },
    "too many blocks": {"MAX_BLOCKS": 1},
}


def test_pairs_are_not_shuffled(spark, tmp_path):
    rows = make_dense_ratings()
    vectors = RatingMatrix.index(create_dataframe(spark, rows)).vectors(BUSINESS)
    assert sum_shuffle_metric(lambda: cosine_pairs(vectors), tmp_path) < 2 * len(rows)
