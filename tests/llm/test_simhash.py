import random
import re
from collections import Counter
from collections.abc import Iterable
from itertools import combinations

import pytest
import xxhash

from starweave.llm import joins
from starweave.llm.hamming import find_hamming_edges
from starweave.llm.simhash import near_duplicate_groups, remove_near_duplicates
from tests.llm.corpus import (
    documents,
    get_sorted_ids,
    make_edge_case_rows,
    generate_text,
    with_conflicting_columns,
)
from tests.support import assert_same_rows, create_dataframe


def to_signed_int64(value: int) -> int:
    return value - (value >> 63 << 64)


def reference_simhash(text: str | None) -> int:
    words = re.findall(
        r"[^\x20\x09-\x0D]+",
        re.sub("[A-Z]", lambda match: match[0].lower(), text or ""),
    )
    shingles = (
        [" ".join(words[i : i + 3]) for i in range(max(len(words) - 2, 1))]
        if words
        else []
    )
    hashes = [
        f"{xxhash.xxh64(shingle.encode(), seed=42).intdigest():064b}"
        for shingle in shingles
    ]
    return to_signed_int64(
        int(
            "0"
            + "".join(
                str(int(2 * bits.count("1") > len(hashes))) for bits in zip(*hashes)
            ),
            2,
        )
    )


def find_connected_components(
    nodes: Iterable[int], edges: Iterable[tuple]
) -> dict[int, frozenset]:
    components = {node: {node} for node in nodes}
    for a, b in edges:
        if components[a] is not components[b]:
            components[a] |= components[b]
            components.update(dict.fromkeys(components[b], components[a]))
    return {node: frozenset(component) for node, component in components.items()}


def find_pairs_within_distance(
    fingerprints: Iterable[int], max_distance: int
) -> list[tuple]:
    return [
        (a, b)
        for a, b in combinations(set(fingerprints), 2)
        if ((a ^ b) % 2**64).bit_count() <= max_distance
    ]


def make_near_duplicates() -> list[tuple]:
    rows = []
    for cluster in range(5):
        words = generate_text(cluster, 800).split()
        for variant in range(8):
            rows.append((100 * variant + cluster, " ".join(words)))
            words[variant * 50] = "changed"
    return [
        *rows,
        (1000, "Two Words"),
        (1001, "two\t words\n"),
        (1002, "É a b"),
        (1003, "é a b"),
        (1004, "a b c d"),
    ]


@pytest.mark.parametrize(
    ("distance", "bucket_limit"), [(3, 1024), (3, 6), (1, 1024), (0, 1024), (4, 40)]
)
def test_connected_components_match_brute_force(spark, distance, bucket_limit):
    rng = random.Random(distance)
    fingerprints = {0, 2**63, 2**64 - 1}
    for _ in range(25):
        fingerprint = rng.getrandbits(64)
        for _ in range(12):
            fingerprint ^= sum(
                1 << bit for bit in rng.sample(range(64), rng.randint(1, 5))
            )
            fingerprints.add(fingerprint)
    # A dense cluster that differs in only 12 bits overflows its buckets at several recursion depths.
    fingerprints |= {fingerprint ^ rng.getrandbits(12) << 3 for _ in range(60)}
    fingerprints = set(map(to_signed_int64, fingerprints))
    edges = find_hamming_edges(
        create_dataframe(spark, zip(fingerprints), "fingerprint long"),
        distance,
        bucket_limit,
    ).collect()
    assert find_connected_components(fingerprints, edges) == find_connected_components(
        fingerprints, find_pairs_within_distance(fingerprints, distance)
    )


def test_dense_cluster_is_connected_without_enumerating_all_pairs(spark):
    cluster_df = spark.range(2048).selectExpr("id AS fingerprint")
    edges = find_hamming_edges(cluster_df, 3).collect()
    assert len(find_connected_components(range(2048), edges)[0]) == 2048
    assert len(edges) < len(find_pairs_within_distance(range(2048), 3)) / 5


def test_near_duplicate_groups_match_brute_force(spark, monkeypatch):
    monkeypatch.setattr(joins, "HOT_KEYS", 15)
    rows = make_near_duplicates() + make_edge_case_rows()
    doc_fingerprints = [(doc_id, reference_simhash(text)) for doc_id, text in rows]
    fingerprints = [fingerprint for _, fingerprint in doc_fingerprints]
    components = find_connected_components(
        fingerprints, find_pairs_within_distance(fingerprints, 3)
    )
    assert max(map(len, components.values())) > 3
    expected = []
    for doc_id, fingerprint in doc_fingerprints:
        member_ids = [
            other_id
            for other_id, other_fingerprint in doc_fingerprints
            if other_fingerprint in components[fingerprint]
        ]
        expected.append(
            (
                doc_id,
                fingerprint,
                min(set(member_ids) - {None}, default=None),
                len(member_ids),
            )
        )
    docs = with_conflicting_columns(documents(spark, rows))
    assert_same_rows(near_duplicate_groups(docs), expected)

    deduplicated = remove_near_duplicates(docs)
    assert deduplicated.columns == docs.columns
    deduplicated = deduplicated.collect()
    assert Counter(
        components[reference_simhash(row.text)] for row in deduplicated
    ) == Counter(set(components.values()))
    assert get_sorted_ids(deduplicated) == get_sorted_ids(
        {
            components[fingerprint]: (canonical_id,)
            for _, fingerprint, canonical_id, _ in expected
        }.values()
    )


def test_empty_input(spark):
    assert remove_near_duplicates(documents(spark, [])).collect() == []
