"""Brute-force reference implementations of the models, used to verify the distributed versions."""

import math
from collections import defaultdict
from itertools import combinations
from statistics import fmean


def snap_to_zero(value: float) -> float:
    return 0.0 if abs(value) < 1e-9 else value


def vectors(
    rows: list[tuple], by_business: bool = False, centered: bool = False
) -> dict[str, dict[str, float]]:
    grouped_stars = defaultdict(lambda: defaultdict(list))
    for user, business, stars in rows:
        if None not in (user, business, stars) and math.isfinite(stars):
            entity, token = (business, user) if by_business else (user, business)
            grouped_stars[entity][token].append(stars)
    result = {}
    for entity, stars_by_token in grouped_stars.items():
        vector = {token: fmean(values) for token, values in stars_by_token.items()}
        mean = fmean(vector.values())
        result[entity] = (
            {token: snap_to_zero(value - mean) for token, value in vector.items()}
            if centered
            else vector
        )
    return result


def cosine_similarity(
    left: dict, right: dict, max_overlap: int | None, without: str | None = None
) -> float:
    shared_tokens = sorted(left.keys() & right.keys() - {without})[:max_overlap]
    dot_product = snap_to_zero(
        sum(left[token] * right[token] for token in shared_tokens)
    )
    norms = [
        math.hypot(*[vector[token] for token in shared_tokens])
        for vector in (left, right)
    ]
    return dot_product and dot_product / math.prod(norms)


def best(scores: dict[str, float], k: int) -> list[str]:
    return sorted(
        scores, key=lambda candidate: (-round(scores[candidate], 9), candidate)
    )[:k]


def find_user_neighbors(
    rows: list[tuple], pairs: set[tuple], k: int, max_overlap: int | None
) -> list[tuple]:
    users = vectors(rows, centered=True)
    neighbors = []
    for user, business in pairs:
        raters = [
            rater for rater in users if business in users[rater] and user in users
        ]
        scores = {
            rater: cosine_similarity(
                users[user], users[rater], max_overlap, without=business
            )
            for rater in raters
        }
        for rank, neighbor in enumerate(best(scores, k), start=1):
            neighbors.append(
                (
                    user,
                    business,
                    neighbor,
                    rank,
                    scores[neighbor],
                    users[neighbor][business],
                )
            )
    return neighbors


def find_item_neighbors(
    rows: list[tuple], pairs: set[tuple], k: int, max_overlap: int | None
) -> list[tuple]:
    users = vectors(rows)
    businesses = vectors(rows, by_business=True)
    neighbors = []
    for user, business in pairs:
        rated = users.get(user, {}).keys() - {business}
        scores = {
            item: cosine_similarity(
                businesses.get(business, {}), businesses[item], max_overlap
            )
            for item in rated
        }
        for rank, neighbor in enumerate(best(scores, k), start=1):
            neighbors.append(
                (
                    user,
                    business,
                    neighbor,
                    rank,
                    scores[neighbor],
                    users[user][neighbor],
                )
            )
    return neighbors


def predictions(
    neighbors: list[tuple], pairs: set[tuple], baselines: dict[str, float] | None = None
) -> list[tuple]:
    """Return (user, business, prediction, is_fallback), predicting the user baseline plus weighted neighbor mean."""
    weighted_sums = defaultdict(float)
    weights = defaultdict(float)
    for user, business, _, _, similarity, value in neighbors:
        weighted_sums[user, business] += similarity * value
        weights[user, business] += abs(similarity)
    return [
        (
            (
                *pair,
                (baselines[pair[0]] if baselines else 0)
                + weighted_sums[pair] / weights[pair],
                False,
            )
            if weights[pair]
            else (*pair, 0.0, True)
        )
        for pair in pairs
    ]


def user_based_recommendations(
    rows: list[tuple], target_users: list[str], n: int = 10, k: int = 14
) -> list[tuple]:
    """Return each target user's top ``n`` as (user, business, rank, prediction, supporting neighbor count)."""
    stars = vectors(rows)
    users = vectors(rows, centered=True)
    results = []
    for user in target_users:
        vector, mean = users[user], fmean(stars[user].values())
        candidates = [
            other
            for other in users
            if other != user and len(vector.keys() & users[other].keys()) >= 3
        ]
        scores = {
            other: score
            for other in candidates
            if (score := cosine_similarity(vector, users[other], 14)) > 0
        }
        votes = defaultdict(list)
        for neighbor in best(scores, k):
            for business in users[neighbor].keys() - vector.keys():
                votes[business].append((users[neighbor][business], scores[neighbor]))
        predicted = {
            business: snap_to_zero(mean + fmean(*zip(*terms)))
            for business, terms in votes.items()
        }
        ranked = sorted(
            votes,
            key=lambda business: (
                -round(predicted[business], 9),
                -len(votes[business]),
                business,
            ),
        )
        results += [
            (user, item, rank, predicted[item], len(votes[item]))
            for rank, item in enumerate(ranked[:n], start=1)
        ]
    return results


def jaccard_pairs(sets: dict[str, dict]) -> list[tuple]:
    """Return (smaller ID, larger ID, intersection size, union size) for all overlapping pairs."""
    pairs = [
        (a, b, len(sets[a].keys() & sets[b]), len(sets[a] | sets[b]))
        for a, b in combinations(sorted(sets), 2)
    ]
    return [row for row in pairs if row[2]]


def compute_k_core(rows: list[tuple], min_degree: int) -> list[tuple]:
    """Return (user, business, stars, user degree, business degree) for each rating in the k-core."""
    while True:
        users, businesses = vectors(rows), vectors(rows, by_business=True)
        edges = [
            (u, b, stars, len(users[u]), len(businesses[b]))
            for u in users
            for b, stars in users[u].items()
        ]
        rows = [edge[:3] for edge in edges if min(edge[3:]) >= min_degree]
        if len(rows) == len(edges):
            return edges
