"""Tests that branch-and-bound search matches brute force while pruning most candidates."""

import random
from collections import defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from starweave.operators import profile_index
from starweave.operators.measures import co_rated_cosine, weighted_mean_measure
from starweave.operators.profile_index import ProfileIndex, build_queries
from tests import brute_force
from tests.support import assert_same_rows, precompute_results, create_dataframe

STARS = [1.0, 2.0, 3.0, 4.0, 5.0]
DEVIATIONS = [-2.0, -0.5, 0.0, 0.75, 1.5, 3e-10]
# (head, depth) per query: of the top `depth` results, the first `head` are aggregated and the rest returned as rows.
SHORT_SIZE_RANGES = [(0, 1), (0, 5), (0, 14)]
MIXED_SIZE_RANGES = [*SHORT_SIZE_RANGES, (3, 5), (60, 64), (90, 90), (190, 190)]
# Each case is (token count, token density, values to sample from, max overlap, query sizes).
PROFILE_CASES = {
    "few tokens with ties, zeros and noise": (
        3,
        0.8,
        DEVIATIONS,
        None,
        MIXED_SIZE_RANGES,
    ),
    "mostly opposed": (
        2,
        1.0,
        [-2.0] * 9 + [-1.0] * 9 + [-3e-10, 1.0],
        None,
        MIXED_SIZE_RANGES,
    ),
    "more tokens than the limit": (40, 0.85, DEVIATIONS, 14, MIXED_SIZE_RANGES),
    "sparse": (60, 0.04, STARS, 2, MIXED_SIZE_RANGES),
    "settled in different tiers": (12, 0.2, STARS, None, SHORT_SIZE_RANGES),
}


def make_random_profiles(
    count: int, n_tokens: int, density: float, values: list[float], seed: int
) -> list[dict[int, float]]:
    rng = random.Random(seed)
    return [
        {
            token: rng.choice(values)
            for token in range(n_tokens)
            if rng.random() < density
        }
        for _ in range(count)
    ]


def search(
    spark,
    candidates: list[dict],
    queries: list[tuple[dict, int, int]],
    measure,
    block_size: int,
):
    """Index the candidates and run (profile, head, depth) queries. Candidate i has id i and ``via_value`` i mod 7."""
    members = [
        (0, len(candidates), idx, float(idx % 7)) for idx in range(len(candidates))
    ]
    entries = [
        (0, idx, token, value, 1000)
        for idx, profile in enumerate(candidates)
        for token, value in profile.items()
    ]
    index = ProfileIndex.build(
        create_dataframe(
            spark, members, "via long, via_size long, entity_2 long, via_value double"
        ),
        create_dataframe(
            spark,
            entries,
            "via long, entity_2 long, token long, value double, token_size long",
        ),
        measure,
        block_size,
        len(candidates),
    )
    query_entries = [
        (0, query_id, *entry, len(candidates), *sizes)
        for query_id, (profile, *sizes) in enumerate(queries)
        for entry in profile.items()
    ]
    query_entries = create_dataframe(
        spark,
        query_entries,
        "via long, query long, token long, value double, via_size long, head long, depth long",
    )
    return index.search(build_queries(query_entries, "via_size", "head", "depth"))


@pytest.fixture(scope="module")
def searches(request, spark):
    def compute_actual_and_expected(shape):
        *profile_args, max_overlap, sizes = PROFILE_CASES[shape]
        candidates = make_random_profiles(190, *profile_args, seed=1)
        queries = [
            (profile, *sizes[i % len(sizes)])
            for i, profile in enumerate(
                make_random_profiles(140, *profile_args, seed=2)
            )
        ]
        queries += [
            ({token: -value for token, value in profile.items()}, *rest)
            for profile, *rest in queries
        ]
        expected_ranks, expected_heads = [], []
        for query_id, (profile, head, depth) in enumerate(queries):
            scores = {
                idx: brute_force.cosine_similarity(profile, candidate, max_overlap)
                for idx, candidate in enumerate(candidates)
            }
            top_ids = brute_force.best(scores, depth) if profile else []
            expected_ranks += [
                (query_id, position, idx, scores[idx])
                for position, idx in enumerate(top_ids)
                if position >= head
            ]
            if head_ids := top_ids[:head]:
                expected_heads.append(
                    (
                        query_id,
                        head,
                        sum(scores[i] * (i % 7) for i in head_ids),
                        sum(abs(scores[i]) for i in head_ids),
                    )
                )
        rankings = search(
            spark, candidates, queries, co_rated_cosine(max_overlap), block_size=12
        )
        return [
            (
                rankings.places.select(
                    "query", "position", "entity_2", "similarity"
                ).toArrow(),
                expected_ranks,
            ),
            (
                rankings.heads.select("query", "n", "total", "weight").toArrow(),
                expected_heads,
            ),
        ]

    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(profile_index, "FAN_OUT", 4)
        patch.setattr(profile_index, "BAND_LOAD", 2000)
        yield from precompute_results(request, compute_actual_and_expected)


@pytest.mark.parametrize("shape", PROFILE_CASES)
def test_rankings_and_head_aggregates_match_brute_force(searches, shape):
    for actual, expected in searches[shape,].result():
        assert_same_rows(actual, expected)


def reference_weighted_score(query: dict, candidate: dict) -> float:
    shared = query.keys() & candidate.keys()
    total = sum(query[token] * candidate[token] for token in shared)
    weight = sum(query[token] for token in shared)
    return (
        round(total / weight * 1e9) + len(shared) / (len(shared) + 1)
        if shared
        else -np.inf
    )


@pytest.mark.parametrize("max_overlap", [None, 2, "mean"])
def test_candidate_scores_never_exceed_block_upper_bound(spark, max_overlap):
    measure = (
        weighted_mean_measure()
        if max_overlap == "mean"
        else co_rated_cosine(max_overlap)
    )
    rng, rows, max_scores = random.Random(3), [], {}

    def norm(vector: dict) -> float:
        return (
            float(np.linalg.norm(list(vector.values())))
            if measure.by_direction
            else 1.0
        )

    def score(*pair: dict) -> float:
        return (
            reference_weighted_score(*pair)
            if max_overlap == "mean"
            else round(brute_force.cosine_similarity(*pair, max_overlap) * 1e9)
        )

    for case in range(3000):
        query, center = (
            {token: rng.uniform(-2, 2) for token in range(4) if rng.random() < 0.8}
            for _ in range(2)
        )
        query = (
            query
            if measure.by_direction
            else {token: abs(value) for token, value in query.items()}
        )
        stddev, density = rng.choice([0, 0.1, 1]), rng.choice([1, 1, 0.7])
        block = [
            {
                t: v + rng.gauss(0, stddev)
                for t, v in center.items()
                if rng.random() < density
            }
            for _ in range(5)
        ]
        max_scores[case] = max(score(query, candidate) for candidate in block)
        for position, (token, value) in enumerate(query.items(), start=1):
            if matches := [candidate for candidate in block if token in candidate]:
                values = [candidate[token] / norm(candidate) for candidate in matches]
                value_stats = min(values), max(values), len(matches) == len(block)
                size_stats = min(map(norm, matches)), max(map(len, matches))
                rows.append(
                    (
                        case,
                        value / norm(query),
                        norm(query),
                        position,
                        *value_stats,
                        *size_stats,
                    )
                )
    schema = "id long, value double, length double, nth int, "
    schema += "low double, high double, everywhere boolean, shortest double, widest int"
    bounds = dict(
        create_dataframe(spark, rows, schema).groupBy("id").agg(measure.bound).collect()
    )
    assert all(bound >= max_scores[case] for case, bound in bounds.items())
    assert (
        np.median([bound - max_scores[case] for case, bound in bounds.items()]) < 0.3e9
    )


def test_block_visits_grow_sublinearly_with_tier_size(spark, monkeypatch):
    visits_by_tier = defaultdict(int)
    original_visit = ProfileIndex._visit

    def counting_visit(index, visits):
        visits_by_tier.update(visits.groupBy("tier").agg(F.count("*")).collect())
        return original_visit(index, visits)

    monkeypatch.setattr(ProfileIndex, "_visit", counting_visit)
    monkeypatch.setattr(profile_index, "FAN_OUT", 16)
    vectors = np.random.default_rng(4).normal(size=(16_384 + 100, 4))
    candidates = [dict(enumerate(row)) for row in vectors[100:].tolist()]
    queries = vectors[:100]
    rankings = search(
        spark,
        candidates,
        [(dict(enumerate(row)), 0, 5) for row in queries.tolist()],
        co_rated_cosine(14),
        64,
    )
    top_ids = np.argsort(
        -queries
        @ (vectors[100:] / np.linalg.norm(vectors[100:], axis=1, keepdims=True)).T
    )[:, :5]
    expected = [
        (query, position, idx) for (query, position), idx in np.ndenumerate(top_ids)
    ]
    assert_same_rows(rankings.places.select("query", "position", "entity_2"), expected)
    # Tiers 3 and 4 have 48 and 192 blocks, respectively.
    assert (
        visits_by_tier[4] < 1.5 * visits_by_tier[3]
        and visits_by_tier[4] < 100 * 192 / 10
    )
