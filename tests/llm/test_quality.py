import math
from collections import Counter

import numpy as np
import pytest

from starweave.llm.quality import (
    RATIO_FEATURES,
    SIZE_FEATURES,
    document_statistics,
    fit_quality_model,
)
from starweave.workspace import materialize
from tests.llm.corpus import (
    collect_by_id,
    documents,
    get_sorted_ids,
    make_edge_case_rows,
    generate_text,
    with_conflicting_columns,
)
from tests.support import create_dataframe

LABELS_SCHEMA = "doc_id long, quality int"
# Synthetic corruptions used to generate low-quality documents.
TEXT_CORRUPTIONS = [
    lambda text: text.upper().replace(" ", "!! "),
    lambda text: text.replace(" ", " | "),
    lambda text: " ".join(text.split()[:3] * 30),
]


def make_labelled_document(doc_id: int) -> tuple[int, str, int]:
    text = generate_text(doc_id, 20 + doc_id % 90)
    is_good = doc_id % 4 > 0
    return doc_id, text if is_good else TEXT_CORRUPTIONS[doc_id % 3](text), int(is_good)


@pytest.fixture(scope="module")
def statistics(spark):
    return materialize(
        document_statistics(
            documents(
                spark, [make_labelled_document(doc_id)[:2] for doc_id in range(300)]
            )
        )
    )


@pytest.fixture(scope="module")
def labels(spark):
    rows = [make_labelled_document(doc_id)[::2] for doc_id in range(200)] + [
        (None, 1),
        (250, None),
        (1, 1),
        (9999, 0),
    ]
    return with_conflicting_columns(create_dataframe(spark, rows, LABELS_SCHEMA))


def test_statistics_match_hand_computed_values(spark):
    values = (
        document_statistics(documents(spark, [(1, "Ab ab 12\nab ab 12 #étoile.")]))
        .first()
        .statistics
    )
    assert np.expm1(values[: len(SIZE_FEATURES)]) == pytest.approx([7, 20 / 7, 3.5])
    ratios = dict(
        zip(RATIO_FEATURES, np.sin(values[len(SIZE_FEATURES) :]) ** 2, strict=True)
    )
    assert list(ratios.values()) == pytest.approx(
        [1 / 14, 4 / 20, 1 / 20, 1 / 20, 6 / 7, 2 / 7, 4 / 7, 3 / 7, 1 / 7]
    )


def test_classifies_unlabelled_documents_correctly(statistics, labels):
    results = collect_by_id(fit_quality_model(statistics, labels).score(statistics))
    assert [int(results[doc_id].score >= 0.5) for doc_id in range(200, 300)] == [
        make_labelled_document(doc_id)[2] for doc_id in range(200, 300)
    ]


def reference_statistics(text: str) -> list[float]:
    words = text.lower().split()
    non_whitespace = "".join(text.split())
    n_letters = sum(map(str.isalpha, non_whitespace))
    n_digits = sum(map(str.isdigit, non_whitespace))
    n_punctuation = sum(character in ".,;:?'\"()-" for character in non_whitespace)
    trigrams = list(zip(words, words[1:], words[2:]))
    word_level_counts = [
        sum(len(word) <= 3 for word in words),
        sum(not any(map(str.isalpha, word)) for word in words),
        len(words) - len(set(words)),
        max(Counter(words).values()) - 1,
        len(trigrams) - len(set(trigrams)),
    ]
    sizes = [
        len(words),
        len(non_whitespace) / len(words),
        len(words) / len(text.split("\n")),
    ]
    ratios = [sum(map(str.isupper, non_whitespace)) / n_letters]
    ratios += [
        count / len(non_whitespace)
        for count in (
            n_digits,
            n_punctuation,
            len(non_whitespace) - n_letters - n_digits - n_punctuation,
        )
    ]
    ratios += [count / len(words) for count in word_level_counts]
    return [*map(math.log1p, sizes), *(math.asin(math.sqrt(ratio)) for ratio in ratios)]


def test_log_densities_and_scores_match_reference_formula(statistics, labels):
    model = fit_quality_model(statistics, labels, pooling=0.3, shrinkage=0.2)
    densities_df = statistics.select(
        "*",
        *(
            class_model.log_density("statistics")
            for class_model in (model.bad, model.good)
        )
    )
    _, actual_features, *log_densities = map(
        np.array, zip(*sorted(densities_df.collect()))
    )
    expected_features = np.array(
        [
            reference_statistics(make_labelled_document(doc_id)[1])
            for doc_id in range(300)
        ]
    )
    assert actual_features == pytest.approx(expected_features)
    scores = [score for _, score in sorted(model.score(statistics).collect())]
    assert scores == pytest.approx(
        np.exp(log_densities[1] - np.logaddexp(*log_densities))
    )
    samples_by_class = [
        expected_features[
            [
                doc_id
                for doc_id in range(200)
                if make_labelled_document(doc_id)[2] == label
            ]
        ]
        for label in (0, 1)
    ]
    pooled_covariance = (
        sum(len(samples) * np.cov(samples.T, bias=True) for samples in samples_by_class)
        / 200
    )
    for samples, actual in zip(samples_by_class, log_densities):
        covariance = 0.8 * (
            0.7 * np.cov(samples.T, bias=True) + 0.3 * pooled_covariance
        )
        covariance += 0.2 * np.diag(
            np.maximum(expected_features[:200].var(axis=0), 1e-6)
        )
        centered = expected_features - samples.mean(axis=0)
        squared_distances = (centered @ np.linalg.inv(covariance) * centered).sum(
            axis=1
        )
        prior = (len(samples) + 1) / 202
        assert actual == pytest.approx(
            np.log(prior) - (np.linalg.slogdet(covariance)[1] + squared_distances) / 2
        )


def test_edge_case_scores_are_valid_probabilities(spark, statistics, labels):
    model = fit_quality_model(statistics, labels)
    edge_case_df = document_statistics(
        with_conflicting_columns(documents(spark, make_edge_case_rows()))
    )
    assert get_sorted_ids(
        row for row in edge_case_df.collect() if not any(row.statistics)
    ) == [-1, -2, -3, None]
    scores = model.score(edge_case_df).collect()
    assert get_sorted_ids(scores) == get_sorted_ids(make_edge_case_rows()) and all(
        0 <= row.score <= 1 for row in scores
    )
    assert model.score(document_statistics(documents(spark, []))).collect() == []


@pytest.mark.parametrize(
    ("rows", "expected"), [([], 0.5), ([(1, 1), (2, 1)], 0.75), ([(0, 0), (1, 1)], 0.0)]
)
def test_fits_with_few_or_no_labels(spark, statistics, rows, expected):
    model = fit_quality_model(statistics, create_dataframe(spark, rows, LABELS_SCHEMA))
    assert collect_by_id(model.score(statistics))[0].score == pytest.approx(
        expected, abs=1e-9
    )
