import math
import random
import re
from dataclasses import replace

import numpy as np
import pytest

from starweave.llm import toxicity
from starweave.llm.descent import minimize
from starweave.llm.toxicity import fit_toxicity_model
from starweave.llm.training import resolve_document_labels
from tests.llm.corpus import (
    collect_by_id,
    documents,
    get_sorted_ids,
    make_edge_case_rows,
    generate_text,
    with_conflicting_columns,
)
from tests.support import create_dataframe, collect_sorted_rows

LABELS_SCHEMA = "doc_id long, toxic int"
# Synthetic insults, made up for these tests.
INSULTS = [
    "grobnik",
    "snarfwit",
    *(f"quaxx{suffix}" for suffix in ("er", "ing", "ish", "oid", "y")),
]


def make_labelled_document(doc_id: int) -> tuple[int, str, int]:
    words = generate_text(doc_id).split()
    label = int(doc_id % 4 == 0)
    rng = random.Random(doc_id)
    if label:
        words.insert(rng.randrange(len(words)), rng.choice(INSULTS))
    return doc_id, " ".join(words), label


def fit(spark, rows: list[tuple], **kwargs):
    docs = with_conflicting_columns(documents(spark, [row[:2] for row in rows]))
    return fit_toxicity_model(
        docs,
        with_conflicting_columns(
            create_dataframe(spark, [row[::2] for row in rows], LABELS_SCHEMA)
        ),
        **kwargs,
    )


@pytest.fixture(scope="module")
def model(spark):
    return fit(
        spark,
        [
            *map(make_labelled_document, range(400)),
            *((*row, 0) for row in make_edge_case_rows()),
            (400, "", 1),
            (401, "a", None),
        ],
    )


def test_classifies_unseen_documents_correctly(spark, model):
    rows = [make_labelled_document(doc_id) for doc_id in range(1000, 1200)]
    results = collect_by_id(model.score(documents(spark, [row[:2] for row in rows])))
    assert [int(results[doc_id].score >= 0.7) for doc_id, _, _ in rows] == [
        label for _, _, label in rows
    ]


def test_detects_and_locates_toxic_sentences_in_long_document(spark, model):
    clean_text = generate_text(1, 50_000)
    text = f"É {clean_text}\nLo GROBNIK na! Ba de. Ki quaxxation."
    results = collect_by_id(model.score(documents(spark, [(1, text), (2, clean_text)])))
    assert results[1].score >= 0.7 > results[2].score
    assert [text[start:end] for start, end, _ in results[1].sentences] == [
        "Lo GROBNIK na",
        "Ki quaxxation",
    ]


def test_document_score_is_noisy_or_of_sentence_scores(spark, model):
    result = model.score(
        documents(spark, [(1, "Ba gro de. Ki sna\nlo? Mu 3.5 na")]),
        sentence_threshold=0,
    ).first()
    assert len(result.sentences) == 4
    assert result.score == pytest.approx(
        1 - math.exp(-model.leak) * math.prod(1 - p for _, _, p in result.sentences)
    )


def test_scores_match_string_based_reference(spark):
    rng = random.Random(8)
    texts = [
        generate_text(seed, 40).replace(". ", rng.choice([". ", "!\n", "? ", ", "]))
        for seed in range(60)
    ]
    texts = [f"{text} " * rng.randint(1, 2) for text in texts]

    def extract_features(word: str) -> list[str]:
        return [f"{word}$", *(word[:size] for size in range(3, min(len(word), 8) + 1))]

    hashes = {}
    for word in sorted(set(re.findall(r"\w+", " ".join(texts).lower())))[::9]:
        hashes.update(
            zip(
                extract_features(word),
                toxicity._SentenceFeatures([word.encode()])._features[0],
            )
        )
    weights = {
        feature: rng.uniform(0, 0.9) for feature in sorted(hashes, key=hashes.get)
    }
    model = toxicity.ToxicityModel(
        np.array(sorted(hashes.values())),
        np.array(list(weights.values())),
        0.02,
        floor=3.0,
    )

    def reference_score(text: str) -> float:
        clean_probability = math.exp(-0.02)
        for words in {
            tuple(sorted(re.findall(r"\w+", sentence)))
            for sentence in re.split(r"[.!?]\s|\n", text.lower())
        }:
            total_weight = sum(
                weights.get(feature, 0)
                for word in set(words)
                for feature in extract_features(word)
            )
            clean_probability *= (
                (1 + math.exp(-8)) / (1 + math.exp(total_weight - 8))
                if total_weight > 3
                else 1
            )
        return 1 - clean_probability

    results = collect_by_id(model.score(documents(spark, enumerate(texts))))
    assert [results[doc_id].score for doc_id in range(len(texts))] == pytest.approx(
        list(map(reference_score, texts))
    )


def test_weak_signals_do_not_accumulate_in_long_clean_document(spark, model):
    long_doc_df = documents(spark, [(1, generate_text(2, 1_000_000))])
    assert model.score(long_doc_df).first().score < min(
        0.1, replace(model, floor=0).score(long_doc_df).first().score / 2
    )


def test_labels_without_text_do_not_count_toward_max_examples(spark):
    rows = list(map(make_labelled_document, range(400)))
    extra_labels = spark.range(1000, 41_000).selectExpr(
        "id AS doc_id", "int(id % 2) AS toxic"
    )
    docs = documents(spark, [row[:2] for row in rows]).union(
        extra_labels.selectExpr("doc_id", "''").filter("doc_id < 20000")
    )
    model = fit_toxicity_model(
        docs,
        create_dataframe(spark, [row[::2] for row in rows], LABELS_SCHEMA).union(
            extra_labels
        ),
        max_examples=600,
    )
    assert model.weights == pytest.approx(fit(spark, rows).weights)


def test_repeated_words_and_sentences_do_not_increase_score(spark, model):
    downweighted_model = replace(model, weights=model.weights / 3)
    texts = [
        "Ba grobnik.",
        "Ba" + " grobnik" * 200 + ".",
        "Ba grobnik.\n" * 200,
        "Ba grobnik. Lo grobnik.",
    ]
    results = collect_by_id(
        downweighted_model.score(
            documents(spark, enumerate(texts)).coalesce(1), sentence_threshold=0
        )
    )
    assert [results[1].score, results[2].score] == pytest.approx([results[0].score] * 2)
    assert results[0].score < results[3].score < 0.7
    assert [sentence.score for sentence in results[2].sentences] == [
        results[0].sentences[0].score
    ] * 200


def test_toxic_near_duplicates_do_not_bias_benign_words(spark):
    near_duplicates = [
        (doc_id, f"Ba wyvern de grobnik ki. {generate_text(doc_id, 5)}", 1)
        for doc_id in range(1000, 1200)
    ]
    model = fit(spark, [*map(make_labelled_document, range(400)), *near_duplicates])
    assert model.score(documents(spark, [(1, "Lo wyvern mu.")])).first().score < 0.1


def test_learns_insults_despite_heavy_repetition_in_training_data(spark):
    # Synthetic toxic documents, made up for this test.
    toxic_rows = [
        (doc_id, f"{generate_text(doc_id, 5)} Ba{' grobnik' * 100_000}.", 1)
        for doc_id in range(1000, 1021)
    ]
    model = fit(spark, [*map(make_labelled_document, range(400)), *toxic_rows])
    assert (
        model.remove_toxic(
            documents(spark, enumerate(f"Lo {insult} mu." for insult in INSULTS))
        ).collect()
        == []
    )


def test_learns_weight_for_every_word_in_large_toxic_vocabulary(spark):
    # Synthetic vocabulary, made up for this test.
    words = [f"x{i:05d}" for i in range(60_000)]
    toxic_rows = [
        (doc_id, " ".join(random.Random(doc_id).sample(words, len(words))), 1)
        for doc_id in range(1000, 1004)
    ]
    model = fit(spark, [*map(make_labelled_document, range(400)), *toxic_rows])
    result = model.score(
        documents(spark, [(1, ". ".join(words))]), sentence_threshold=0
    ).first()
    assert sum(sentence.score > 0 for sentence in result.sentences) == len(words)


def test_distributed_fit_matches_driver_fit(spark, monkeypatch):
    rows = list(map(make_labelled_document, range(400)))
    driver_model = fit(spark, rows, max_examples=300)
    monkeypatch.setattr(toxicity, "COLLECTED_HITS", 0)
    distributed_model = fit(spark, rows, max_examples=300)
    assert distributed_model.features.tolist() == driver_model.features.tolist()
    assert [*distributed_model.weights, distributed_model.leak] == pytest.approx(
        [*driver_model.weights, driver_model.leak]
    )


def test_minimize_satisfies_kkt_conditions_in_few_passes():
    rng = np.random.default_rng(1)
    residual_history = []
    matrix = rng.normal(size=(80, 30)) * rng.uniform(0.3, 30, 30)
    target = rng.normal(size=80)

    def objective(point: np.ndarray) -> tuple:
        residual_history.append(residual := matrix @ point - target)
        return residual @ residual / 2, matrix.T @ residual, (matrix**2).sum(axis=0)

    solution = minimize(
        objective, np.ones(30), np.zeros(30), tolerance=1e-12, max_passes=300
    )
    gradient = objective(solution)[1]
    assert (
        np.abs(gradient[solution > 0]).max() < 0.01 < gradient[solution == 0].min()
        and len(residual_history) < 60
    )


def test_edge_case_rows_are_non_toxic_and_preserve_columns(spark, model):
    docs = with_conflicting_columns(
        documents(
            spark, [*make_edge_case_rows(), (None, "Grobnik."), (-4, "Ba snarfwit.")]
        )
    )
    scores = model.score(docs).collect()
    assert get_sorted_ids(scores) == get_sorted_ids(docs.collect())
    assert [row.score for row in scores if row.doc_id in (-1, -2, -3)] == pytest.approx(
        [1 - math.exp(-model.leak)] * 3
    )
    assert collect_sorted_rows(model.remove_toxic(docs)) == collect_sorted_rows(
        with_conflicting_columns(documents(spark, make_edge_case_rows()))
    )
    assert model.score(documents(spark, [])).collect() == []


@pytest.mark.parametrize("rows", [[], [(1, "Grobnik.", 0)], [(1, None, 1)]])
def test_score_is_zero_without_toxic_training_examples(spark, rows):
    assert (
        fit(spark, rows).score(documents(spark, [(1, "Grobnik.")])).first().score == 0
    )


def test_fit_respects_max_features(spark):
    assert (
        0
        < len(
            fit(
                spark,
                list(map(make_labelled_document, range(400))),
                max_examples=150,
                max_features=3,
            ).features
        )
        <= 3
    )


def test_conflicting_labels_are_resolved_by_majority_vote(spark):
    labels = create_dataframe(
        spark,
        [(1, 0), (1, 1), (2, 0), (2, 0), (2, 1), (3, None), (4, 7), (None, 1)],
        LABELS_SCHEMA,
    )
    assert collect_sorted_rows(resolve_document_labels(labels, "toxic")) == [
        (1, 1),
        (2, 0),
    ]
