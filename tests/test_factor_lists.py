"""Test top-N recommendations from a factor model and its integer-encoded training ratings."""

import numpy as np

from starweave.models import factors
from starweave.models.als import TrainingSet
from starweave.models.factors import AlsSettings
from tests.datasets import make_dense_ratings
from tests.support import assert_same_rows, create_dataframe
from tests.test_factor_models import collect_factors


def test_recommendations_from_encoded_ratings_exclude_rated_businesses_and_flag_hits(
    spark, monkeypatch
):
    monkeypatch.setattr(factors, "LANE_ROWS", 8)
    rows = make_dense_ratings(40, 20, 4) + [("busy", f"b{i}", 3.0) for i in range(14)]
    hits = [
        *make_dense_ratings(40, 20, 9) * 2,
        ("stranger", "b0", 1.0),
        (None, "b0", 1.0),
    ]
    training_set = TrainingSet.encode(create_dataframe(spark, rows))
    model = training_set.fit(AlsSettings(iterations=1, implicit=True))
    vectors = collect_factors(model)
    rated_pairs = {row[:2] for row in rows}
    hit_pairs = {row[:2] for row in hits}
    expected = []
    for user, p in vectors["user"].items():
        ranked = sorted(
            (-np.dot(p, q), business)
            for business, q in vectors["business"].items()
            if (user, business) not in rated_pairs
        )
        expected += [
            (user, i + 1, business, (user, business) in hit_pairs)
            for i, (_, business) in enumerate(ranked[:3])
        ]
    recommendations = model.recommend(
        training_set.ratings, n=3, hits=create_dataframe(spark, hits)
    )
    assert_same_rows(
        recommendations.select("user_id", "rank", "business_id", "is_hit"), expected
    )
