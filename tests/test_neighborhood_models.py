from itertools import product

import pytest

from starweave.models.item_based import ItemBasedModel
from starweave.operators import holders, skew
from starweave.operators.cosine import cosine_pairs
from starweave.operators.evaluation import rmse, score
from starweave.operators.holders import IndexLimits
from starweave.operators.matrix import RatingMatrix
from tests import brute_force
from tests.datasets import (
    TINY_EXPECTED,
    TINY_TEST,
    TINY_TRAIN,
    names,
    make_skewed_ratings,
)
from tests.support import assert_same_rows, precompute_results, create_dataframe

PAIRS_SCHEMA = "user_id string, business_id string"
USERS, BUSINESSES = names("u", 30), names("b", 24)
# The near-zero rating produces products on both sides of the noise threshold.
RATINGS = [
    *make_skewed_ratings(11, USERS, BUSINESSES),
    ("u0", "faint", 4e-10),
    *[("u0", name, 2.0) for name in names("own", 8)],
]
REQUESTS = set(
    product([*USERS[:12], "stranger"], [*BUSINESSES, "faint", "own3", "unknown"])
)

# Low limits make this small dataset exercise every code path used for a large, skewed matrix.
LIMITS_BY_STRATEGY = {
    "broadcast": IndexLimits(),
    "broadcast with long vectors": IndexLimits(short_vector=5, cheap_visits=0),
    "packed": IndexLimits(broadcast_entries=0),
    "packed with long vectors": IndexLimits(
        broadcast_entries=0, short_vector=5, cheap_visits=0
    ),
    "charts": IndexLimits(short_vector=9, cheap_visits=0, cheap_crowds=0, most_links=9),
    "charts of many blocks": IndexLimits(
        short_vector=9, cheap_visits=0, cheap_crowds=0, block_size=8
    ),
}
NEIGHBOR_SETTINGS = [(3, 2), (12, None)]


@pytest.fixture(scope="module")
def tiny(spark):
    return RatingMatrix.build(create_dataframe(spark, TINY_TRAIN))


@pytest.fixture(scope="module")
def skewed(spark):
    return RatingMatrix.build(create_dataframe(spark, RATINGS).repartition(3))


@pytest.fixture(scope="module", autouse=True)
def narrow_slices():
    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(skew, "SLICE_ROWS", 4)
        patch.setattr(skew, "BAND_ROWS", 8)
        patch.setattr(holders, "LANE_ROWS", 6)
        yield


@pytest.fixture(scope="module")
def answers(request, spark, skewed):
    def compute_neighbors_and_predictions(model, method, k, max_overlap):
        fitted_model = model(skewed, k, max_overlap, limits=LIMITS_BY_STRATEGY[method])
        pairs = create_dataframe(spark, REQUESTS, PAIRS_SCHEMA)
        return (
            fitted_model.neighbors(pairs).toArrow(),
            fitted_model.predict(pairs).toArrow(),
        )

    yield from precompute_results(request, compute_neighbors_and_predictions)


@pytest.mark.parametrize(("model", "column", "error"), [(ItemBasedModel, 4, 2.141400)])
def test_predictions_match_hand_computed_values(spark, tiny, model, column, error):
    test = create_dataframe(spark, TINY_TEST)
    predictions = spark.createDataFrame(model(tiny).predict(test).toArrow())
    assert_same_rows(
        predictions,
        [(*row[:2], row[column], row[column] == 0) for row in TINY_EXPECTED],
        1e-6,
    )
    assert rmse(score(test, predictions)).first().rmse == pytest.approx(error, abs=1e-6)


@pytest.mark.parametrize("model", [ItemBasedModel])
def test_predict_returns_fallback_without_usable_neighbors(spark, tiny, model):
    pairs = [("u5", "b1"), ("u1", "b9"), ("u9", "b1")]
    predictions = model(tiny).predict(
        create_dataframe(spark, [*pairs, pairs[0], (None, "b1")], PAIRS_SCHEMA),
        fallback=3,
    )
    assert_same_rows(predictions, [(*pair, 3.0, True) for pair in pairs])


@pytest.mark.parametrize("settings", [{"k": 0}, {"max_overlap": 0}])
@pytest.mark.parametrize("model", [ItemBasedModel])
def test_rejects_zero_k_or_max_overlap(tiny, model, settings):
    with pytest.raises(ValueError, match="at least 1"):
        model(tiny, **settings)


@pytest.mark.parametrize(("k", "max_overlap"), [*NEIGHBOR_SETTINGS, (28, 3)])
@pytest.mark.parametrize("method", LIMITS_BY_STRATEGY)
@pytest.mark.parametrize("model", [ItemBasedModel])
def test_item_based_matches_brute_force(answers, model, method, k, max_overlap):
    neighbors, predictions = answers[model, method, k, max_overlap].result()
    expected = brute_force.find_item_neighbors(RATINGS, REQUESTS, k, max_overlap)
    assert_same_rows(neighbors, expected)
    assert_same_rows(predictions, brute_force.predictions(expected, REQUESTS))


@pytest.mark.parametrize(
    "limits", [IndexLimits(), IndexLimits(short_vector=2, cheap_visits=0)]
)
def test_overflow_threshold_applies_with_at_least_k_candidates(spark, tiny, limits):
    model = ItemBasedModel(tiny, k=3, overflow_threshold=1.0, limits=limits)
    predictions = model.predict(
        create_dataframe(
            spark, [("u1", "b4"), ("u1", "b1"), ("u2", "b1")], PAIRS_SCHEMA
        )
    )
    assert_same_rows(
        predictions,
        [
            ("u1", "b4", 0.0, True),
            ("u1", "b1", 3.602742, False),
            ("u2", "b1", 0.0, True),
        ],
        1e-6,
    )
