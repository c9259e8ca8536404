import random
import re
from collections import Counter
from itertools import combinations, product

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from starweave.llm import gram_index
from starweave.llm.gram_index import GramDictionary, find_one_edit_pairs, signature
from starweave.llm.spelling import count_words, group_variants, extract_words
from tests.llm.corpus import documents, make_edge_case_rows, with_conflicting_columns
from tests.support import assert_same_rows, create_dataframe

VOCABULARY_SCHEMA = "word string, n long"


def is_one_edit_apart(word: str, other: str) -> bool:
    shorter, longer = sorted((word, other), key=len)
    prefix_length = next(
        (i for i, (a, b) in enumerate(zip(shorter, longer)) if a != b), len(shorter)
    )
    return (
        word != other
        and longer[prefix_length + 1 :]
        == shorter[prefix_length + (len(shorter) == len(longer)) :]
    )


def reference_corrections(counts: dict[str, int]) -> list[tuple]:
    neighbors = {
        word: [other for other in counts if is_one_edit_apart(word, other)]
        for word in counts
    }
    corrections = {}
    for word, candidates in neighbors.items():
        best = min(
            candidates,
            key=lambda candidate: (-counts[candidate], candidate),
            default=None,
        )
        corrections[word] = (
            best if best is not None and counts[best] >= 5 * counts[word] else None
        )

    def find_root(word: str) -> str:
        return word if corrections[word] is None else find_root(corrections[word])

    return [
        (
            word,
            corrections[word],
            find_root(word),
            n,
            len(neighbors[word]),
            counts.get(corrections[word]),
        )
        for word, n in counts.items()
    ]


def make_random_words(count: int) -> list[str]:
    rng = random.Random(4)
    return sorted(
        {"".join(rng.choices("aab<é😀", k=rng.randint(0, 9))) for _ in range(count)}
    )


@pytest.mark.parametrize(("longest_list", "short_word"), [(4096, 48), (12, 4)])
def test_variant_groups_match_brute_force(spark, monkeypatch, longest_list, short_word):
    monkeypatch.setattr(gram_index, "LONGEST_LIST", longest_list)
    monkeypatch.setattr(gram_index, "_SHORT_WORD", short_word)
    rng = random.Random(5)
    counts = {
        word: rng.choice([1, 1, 1, 4, 5, 5, 25, 125, 700])
        for word in make_random_words(1200)
    }
    expected = reference_corrections(counts)
    assert any(correction not in (None, root) for _, correction, root, *_ in expected)
    assert_same_rows(
        group_variants(
            with_conflicting_columns(
                create_dataframe(spark, counts.items(), VOCABULARY_SCHEMA)
            )
        ),
        expected,
    )


def test_corrections_and_roots_match_hand_computed_example(spark):
    rows = [
        ("colour", 100),
        ("colour", 25),
        ("color", 25),
        ("colr", 5),
        ("colar", 6),
        ("collr", 25),
        ("alone", 9),
    ]
    expected = [
        ("colour", None, "colour", 125, 1, None),
        ("color", "colour", "colour", 25, 4, 125),
        ("collr", None, "collr", 25, 3, None),
        ("colr", "collr", "collr", 5, 3, 25),
        ("colar", None, "colar", 6, 3, None),
        ("alone", None, "alone", 9, 0, None),
    ]
    vocabulary = create_dataframe(
        spark, [*rows, (None, 7), ("colours", None), ("alane", 0)], VOCABULARY_SCHEMA
    )
    assert_same_rows(group_variants(vocabulary), expected)
    with pytest.raises(ValueError, match="must exceed 1"):
        group_variants(vocabulary, dominance=1)


def test_handles_edge_case_rows_and_very_long_words(spark):
    rows = [
        *make_edge_case_rows(),
        (1, "x" * 150_000 + "y" + "x" * 150_000),
        (2, "ÉCOLES écoles Écoles a×b÷cd œuvres_straße9"),
    ]
    tokens = (
        token for _, text in rows for token in re.findall("[A-Za-zÀ-ÿ]{6,}", text or "")
    )
    counts = Counter(token.encode().lower().decode() for token in tokens)
    word_counts_df = count_words(
        extract_words(with_conflicting_columns(documents(spark, rows))), min_count=1
    )
    assert_same_rows(word_counts_df, counts.items())
    edge_case_counts = {
        word: n for word, n in counts.items() if len(word) > 8 or not word.isascii()
    }
    assert_same_rows(
        group_variants(
            create_dataframe(spark, edge_case_counts.items(), VOCABULARY_SCHEMA)
        ),
        reference_corrections(edge_case_counts),
    )


def test_empty_input(spark):
    assert (
        group_variants(count_words(extract_words(documents(spark, [])))).collect() == []
    )


def test_skewed_posting_lists_do_not_explode_candidate_pairs(spark, monkeypatch):
    candidate_counts = []
    original_within_bound = gram_index._within_bound
    monkeypatch.setattr(gram_index, "LONGEST_LIST", 64)
    monkeypatch.setattr(
        gram_index,
        "_within_bound",
        lambda candidates: candidate_counts.append(candidates.count())
        or original_within_bound(candidates),
    )
    # With no frequent grams in the dictionary, each posting list holds a ninth or a third of these words.
    words = [("".join(letters), 1) for letters in product("abc", repeat=7)]
    assert find_one_edit_pairs(
        create_dataframe(spark, words, VOCABULARY_SCHEMA), GramDictionary({})
    ).count() == 7 * len(words)
    assert sum(candidate_counts) < 50 * len(words)


def test_dictionary_learns_frequent_substrings_within_max_size(spark):
    words = make_random_words(400)
    padded = [f"<{word}>" for word in words]
    counts = Counter(
        word[start:end]
        for word in padded
        for start, end in combinations(range(len(word) + 1), 2)
        if 2 <= end - start < 5
    )
    vocabulary = create_dataframe(
        spark, [(word, 1) for word in words], VOCABULARY_SCHEMA
    )
    dictionary = GramDictionary.learn(vocabulary, longest=5, min_frequency=9)
    assert dictionary.frequent == {
        substring: count for substring, count in counts.items() if count > 9
    }
    assert (
        0
        < len(
            GramDictionary.learn(
                vocabulary, longest=5, min_frequency=9, max_size=100
            ).frequent
        )
        < 100
    )


def test_frequent_substrings_produce_longer_grams():
    dictionary = GramDictionary({"<t": 90, "<th": 80, "th": 99, "in": 70})
    assert dictionary.decompose("thinks", 6) == [
        "<thi",
        "thi",
        "hi",
        "ink",
        "nk",
        "ks",
        "s>",
    ]
    assert gram_index.max_affected_grams(dictionary.decompose("thinks", 6)) == 4


@settings(deadline=None, max_examples=500)
@given(
    st.text("ab>", min_size=1, max_size=12),
    st.dictionaries(st.text("ab<>", max_size=4), st.integers(1, 99)),
    st.data(),
)
def test_single_edit_matches_a_probe_and_satisfies_signature_bound(
    word, frequent_grams, data
):
    dictionary = GramDictionary(frequent_grams)
    edit_position = data.draw(st.integers(0, len(word) - 1))
    edited_word = (
        word[:edit_position]
        + data.draw(st.text("abc", max_size=1))
        + word[edit_position + 1 :]
    )
    grams = dictionary.decompose(edited_word, len(edited_word))
    probes = dictionary.probes(word, len(edited_word))
    assert any(grams[probe["position"]] == probe["gram"] for probe in probes)
    assert all(
        (probe["wanted"] & ~signature(grams)).bit_count() <= probe["affected"]
        for probe in probes
    )
