import math
import re
from collections import Counter
from dataclasses import replace
from itertools import combinations

import numpy as np
import pytest

from starweave.llm.language import LanguageModel, fit_language_model, fit_svm
from starweave.llm.training import balanced_sample
from tests.llm.corpus import (
    collect_by_id,
    documents,
    get_sorted_ids,
    make_edge_case_rows,
    generate_text,
    with_conflicting_columns,
)
from tests.support import assert_same_rows, create_dataframe

LABELLED_SCHEMA = "doc_id long, text string, lang string"
# Synthetic languages with real language codes. Languages in the same family differ by only two syllables.
SYLLABLES = {
    "da": "ke ne sk ig de er øj æg",
    "nb": "ke ne sk ig de er øy kj",
    "sv": "ke ne sk ig de er ök än",
    "es": "la os ra do ci ta ña ón",
    "pt-BR": "la os ra do ci ta nh ão",
    "el": "κα το νο με ρι ος",
}


def sample(first_id: int, docs_per_language: int) -> list[tuple]:
    languages = list(SYLLABLES) * docs_per_language
    return [
        (i, generate_text(i, 30, SYLLABLES[lang]), lang)
        for i, lang in enumerate(languages, first_id)
    ]


@pytest.fixture(scope="module")
def model(spark):
    invalid_rows = [(-1, None, "xx"), (-2, "123", "yy"), (-3, generate_text(1), None)]
    return fit_language_model(
        with_conflicting_columns(
            create_dataframe(spark, sample(0, 25) + invalid_rows, LABELLED_SCHEMA)
        )
    )


def test_each_family_has_one_svm_per_language_pair(model):
    actual = {
        family.name: (family.languages, len(family.duels)) for family in model.families
    }
    assert actual == {
        "germanic": (("da", "nb", "sv"), 3),
        "romance": (("es", "pt-BR"), 1),
        "el": (("el",), 0),
    }


def reference_prediction(model: LanguageModel, text: str) -> tuple[str, str, float]:
    """Return (family, language, score) using plain loops over the n-grams and one-vs-one classifiers."""
    normalized = "   " + "".join(
        f"{word} " for word in re.findall(r"[^\W\d_]+", text.lower())
    )
    counts = Counter()
    for end in range(4, len(normalized) + 1):
        for ngram in (normalized[end - 2 : end], normalized[end - 4 : end]):
            ngram_hash = 0
            for char in reversed(ngram):
                ngram_hash = (
                    (ngram_hash ^ ngram_hash >> 15 ^ ord(char)) * 0x9E3779B1 % 2**32
                )
            counts[ngram_hash >> 17] += 1

    def compute_margin(weights: np.ndarray) -> float:
        return sum(
            float(weights[feature]) * math.sqrt(count / counts.total())
            for feature, count in counts.items()
        )

    family, runner_up, *_ = sorted(
        model.families, key=lambda family: -compute_margin(family.weights)
    )
    margins = {language: [math.inf] for language in family.languages}
    for (first, second), pair_weights in zip(
        combinations(family.languages, 2), family.duels
    ):
        margins[first].append(compute_margin(pair_weights))
        margins[second].append(-compute_margin(pair_weights))
    best_lang = max(
        margins,
        key=lambda lang: (
            sum(margin > 0 for margin in margins[lang]),
            min(margins[lang]),
        ),
    )
    best_margins = (
        compute_margin(family.weights) - compute_margin(runner_up.weights)
    ) / 2, min(margins[best_lang])
    return (
        family.name,
        best_lang,
        math.prod(1 / (1 + math.exp(-3 * margin)) for margin in best_margins),
    )


def test_mixed_language_predictions_match_reference(spark, model):
    mixed_syllables = [
        f"{first} {second} 7" for first, second in combinations(SYLLABLES.values(), 2)
    ] * 4
    texts = [
        generate_text(i, 2 + i, syllables) + " a"
        for i, syllables in enumerate(mixed_syllables)
    ]
    expected = [(i, *reference_prediction(model, text)) for i, text in enumerate(texts)]
    assert_same_rows(model.predict(documents(spark, enumerate(texts))), expected, 1e-5)


def test_distinguishes_related_languages_on_held_out_texts(spark, model):
    rows = sample(1000, 20)
    predictions = collect_by_id(
        model.predict(documents(spark, [row[:2] for row in rows]))
    )
    assert [predictions[doc_id].lang_pred for doc_id, _, _ in rows] == [
        lang for _, _, lang in rows
    ]
    assert all(0.5 < row.score <= 1 for row in predictions.values())


def test_prediction_uses_full_text_and_is_independent_of_batch(model):
    text = (
        generate_text(1, 2000, SYLLABLES["es"])
        + generate_text(2, 60_000, SYLLABLES["sv"])
    ).encode()
    single = model.classify([text])
    batched = model.classify([b"laos", text, b"", b"a"])
    assert (
        single[0].as_py() == batched[1].as_py()
        and single[0]["lang_pred"].as_py() == "sv"
    )


def test_texts_without_letters_are_undetermined(spark, model):
    rows = [*make_edge_case_rows(), (1, "12 + 3 = 15 ́"), (2, "a")]
    predictions = model.predict(
        with_conflicting_columns(documents(spark, rows))
    ).collect()
    assert get_sorted_ids(predictions) == get_sorted_ids(rows)
    assert get_sorted_ids(
        row for row in predictions if row[1:] == (None, "und", 0.0)
    ) == [-1, -2, -3, 1, None]
    assert (
        sum(row.lang_pred in SYLLABLES and 0 <= row.score <= 1 for row in predictions)
        == len(rows) - 5
    )
    assert model.predict(documents(spark, [])).collect() == []


@pytest.mark.parametrize(
    ("rows", "expected"), [([], "und"), ([(1, "kene", "da")], "da")]
)
def test_handles_fewer_than_two_training_languages(spark, rows, expected):
    assert (
        fit_language_model(create_dataframe(spark, rows, LABELLED_SCHEMA))
        .classify([b"laos"])[0]["lang_pred"]
        .as_py()
        == expected
    )


def test_tie_resolves_to_first_language(model):
    germanic = model.families[1]
    tied_model = LanguageModel(
        (replace(germanic, duels=np.zeros_like(germanic.duels)),)
    )
    assert tied_model.classify([b"kene"]).to_pylist() == [
        {"family": "germanic", "lang_pred": "da", "score": 0.5}
    ]


def test_svm_converges_to_known_optimum():
    positive, negative = (
        (np.array([feature]), np.ones(1, np.float32)) for feature in (0, 1)
    )
    # The magnitude w of each weight minimizes w² / 2 + (1 - w)².
    assert fit_svm([positive], [negative], cost=1.0)[:2] == pytest.approx(
        [2 / 3, -2 / 3]
    )


def test_balanced_sample_is_bounded_and_keeps_all_rare_class_rows(spark):
    df = spark.range(5000).selectExpr(
        "id AS doc_id", "IF(id < 20, 'rare', 'common') AS label"
    )
    counts = (
        balanced_sample(df, 200)
        .groupBy("label", "weight")
        .count()
        .orderBy("label")
        .collect()
    )
    assert (
        counts[1] == ("rare", 1.0, 20)
        and counts[0].weight == 49.8
        and 60 < counts[0]["count"] < 140
    )
    assert (
        balanced_sample(
            df.selectExpr("doc_id % 3 AS doc_id", "'one' AS label"), 4000
        ).count()
        <= 4000
    )
