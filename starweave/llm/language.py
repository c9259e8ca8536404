"""Two-stage language identification: predict the language family, then the language within that family.

Both stages use linear SVMs over hashed character n-grams. Families are classified one-vs-rest. Languages within
a family are classified one-vs-one, so each pairwise classifier can concentrate its weights on the few n-grams
that distinguish closely related languages.
"""

from collections.abc import Mapping
from dataclasses import dataclass
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starweave.llm.text import (
    CodePointBuffer,
    is_letter_or_mark,
    to_list_array,
    lowercase_code_point,
    map_texts,
    to_struct_array,
)
from starweave.llm.training import balanced_sample

UNDETERMINED = "und"

# ISO 639-1 codes of closely related languages.
FAMILIES = {
    "germanic": "af da de en fo fy is lb nb nl nn no sv yi",
    "romance": "ca es fr gl it la oc pt ro",
    "slavic": "be bg bs cs hr mk pl ru sk sl sr uk",
    "baltic": "lt lv",
    "celtic": "br cy ga gd",
    "uralic": "et fi hu",
    "turkic": "az kk ky tk tr tt uz",
    "indo-aryan": "as bn gu hi mr ne or pa si ur",
    "iranian": "fa ku ps tg",
    "dravidian": "kn ml ta te",
    "semitic": "am ar he mt ti",
    "austronesian": "id jv mg ms su tl",
    "bantu": "rw sn sw xh zu",
}

NGRAM_LENGTHS = (2, 4)
FEATURE_BITS = 15

_SPACE = ord(" ")
_HASH_MULTIPLIER = np.uint32(0x9E3779B1)
_PROFILE_SCHEMA = "array<struct<feature: int, value: float>>"
_MAX_EPOCHS = 30
_TOLERANCE = 0.05
# Maps a margin of 1 to a confidence of 0.95.
_SIGMOID_SCALE = 3.0


@dataclass(frozen=True)
class FamilyClassifier:
    """``duels`` holds one-vs-one weights, one row per pair of ``languages``; a positive margin votes for the first."""

    name: str
    languages: tuple[str, ...]
    weights: np.ndarray
    duels: np.ndarray

    def choose(self, profiles: pa.ListArray) -> tuple[np.ndarray, np.ndarray]:
        """Return the language with the most one-vs-one votes and its minimum margin, which also breaks ties."""
        n_languages = len(self.languages)
        margins = np.full((len(profiles), n_languages, n_languages), np.inf)
        for (first, second), margin in zip(
            combinations(range(n_languages), 2), _compute_margins(profiles, self.duels)
        ):
            margins[:, first, second], margins[:, second, first] = margin, -margin
        min_margins = margins.min(axis=2)
        best_indices = (
            (margins > 0).sum(axis=2) + _margins_to_confidence(min_margins) / 2
        ).argmax(axis=1)
        return (
            np.array(self.languages, object)[best_indices],
            min_margins[np.arange(len(profiles)), best_indices],
        )


@dataclass(frozen=True)
class LanguageModel:
    families: tuple[FamilyClassifier, ...]

    def predict(self, docs: DataFrame) -> DataFrame:
        """Return (doc_id, family, lang_pred, score) for each document, based only on its full text.

        ``score`` ranges from 0 to 1 and increases with the margins of both stages; it is not a calibrated
        probability. If the text is null, empty or has no letters, or if the model is empty, the result is ``und``
        with a null family and score 0. Exact ties are broken alphabetically. Duplicate rows each get a result.
        """
        prediction = map_texts(
            F.col("text"),
            self.classify,
            "struct<family: string, lang_pred: string, score: double>",
        )
        return docs.select("doc_id", prediction.alias("verdict")).select(
            "doc_id", "verdict.*"
        )

    def classify(self, texts: list[bytes]) -> pa.StructArray:
        family_names = np.full(len(texts), None)
        languages = np.full(len(texts), UNDETERMINED, object)
        scores = np.zeros(len(texts))
        if self.families:
            profiles = _ngram_profiles(texts)
            margins = _compute_margins(
                profiles, np.array([family.weights for family in self.families])
            )
            sorted_margins = np.sort(
                np.vstack([margins, np.full(len(texts), -np.inf)]), axis=0
            )
            family_margin = (sorted_margins[-1] - sorted_margins[-2]) / 2
            family_indices = np.where(
                np.diff(profiles.offsets) > 0, margins.argmax(axis=0), -1
            )
            for index, family in enumerate(self.families):
                rows = np.flatnonzero(family_indices == index)
                family_names[rows] = family.name
                languages[rows], language_margin = family.choose(profiles.take(rows))
                scores[rows] = _margins_to_confidence(
                    family_margin[rows]
                ) * _margins_to_confidence(language_margin)
        return to_struct_array(
            family=pa.array(family_names, pa.string()),
            lang_pred=pa.array(languages, pa.string()),
            score=scores,
        )


def fit_language_model(
    docs: DataFrame,
    max_examples: int = 6000,
    cost: float = 1.0,
    families: Mapping[str, str] = FAMILIES,
) -> LanguageModel:
    """Train a model that predicts a document's ``lang`` from its full ``text``.

    The SVMs are trained on at most ``max_examples`` documents, roughly balanced across languages. Only their n-gram
    profiles are collected to the driver, each with at most ``2 ** FEATURE_BITS`` entries regardless of text length.
    Rows with a null ``lang`` or no letters are ignored. ``families`` maps each family to space-separated language
    codes. The lookup ignores region subtags, as in ``pt-BR``, and an unlisted language forms its own family.
    """
    labelled = docs.select("doc_id", F.col("lang").alias("label"), "text").dropna(
        subset="label"
    )
    sample = balanced_sample(
        labelled,
        max_examples,
        text=map_texts(F.col("text"), _ngram_profiles, _PROFILE_SCHEMA),
    )
    examples = sample.select("label", "text").toArrow()
    family_by_code = {
        code: name for name, codes in families.items() for code in codes.split()
    }
    vectors_by_family: dict[str, dict[str, list]] = {}
    for label, profile in zip(examples["label"].to_pylist(), examples["text"]):
        if len(profile):
            name = family_by_code.get(
                label.lower().replace("_", "-").partition("-")[0], label
            )
            vector = tuple(field.to_numpy() for field in profile.values.flatten())
            vectors_by_family.setdefault(name, {}).setdefault(label, []).append(vector)
    return LanguageModel(
        tuple(
            _fit_family(name, vectors_by_family, cost)
            for name in sorted(vectors_by_family)
        )
    )


def _fit_family(
    name: str, vectors_by_family: dict[str, dict[str, list]], cost: float
) -> FamilyClassifier:
    vectors_by_lang = vectors_by_family[name]
    languages = tuple(sorted(vectors_by_lang))
    positives = [vector for vectors in vectors_by_lang.values() for vector in vectors]
    other_families = (
        group for family, group in vectors_by_family.items() if family != name
    )
    negatives = [
        vector
        for group in other_families
        for vectors in group.values()
        for vector in vectors
    ]
    pairwise_weights = [
        fit_svm(vectors_by_lang[first], vectors_by_lang[second], cost)
        for first, second in combinations(languages, 2)
    ]
    return FamilyClassifier(
        name, languages, fit_svm(positives, negatives, cost), np.array(pairwise_weights)
    )


def fit_svm(positives: list, negatives: list, cost: float) -> np.ndarray:
    """Fit a linear SVM with squared hinge loss on sparse unit vectors (features, values) and return its weights.

    Uses dual coordinate descent (Hsieh et al., ICML 2008).
    """
    examples = [(1, *vector) for vector in positives] + [
        (-1, *vector) for vector in negatives
    ]
    weights = np.zeros(1 << FEATURE_BITS, np.float32)
    duals = [0.0] * len(examples)
    ridge = 1 / (2 * cost)
    rng = np.random.default_rng(0)
    for _ in range(_MAX_EPOCHS):
        max_step = 0.0
        for index in rng.permutation(len(examples)):
            label, features, values = examples[index]
            gradient = (
                label * float(weights.take(features) @ values)
                - 1
                + ridge * duals[index]
            )
            if step := max(-duals[index], -gradient / (1 + ridge)):
                duals[index] += step
                weights[features] += label * step * values
                max_step = max(max_step, abs(step))
        if max_step < _TOLERANCE:
            break
    return weights


def _ngram_profiles(texts: list[bytes]) -> pa.ListArray:
    """Encode each text as a sparse unit vector of square-rooted n-gram frequencies, empty if it has no letters."""
    characters = CodePointBuffer(texts)
    has_letter = np.logical_or.reduceat(
        characters.map(str.isalpha), characters.bounds[:-1]
    )
    codes = characters.map(
        lambda character: (
            lowercase_code_point(character) if is_letter_or_mark(character) else _SPACE
        ),
        "u4",
    )
    # Collapse each run of separators into a single space.
    kept_positions = np.flatnonzero((codes != _SPACE) | (np.roll(codes, 1) != _SPACE))
    codes = codes[kept_positions]
    text_indices = characters.text_at(kept_positions)
    keys, hashes = [], codes * _HASH_MULTIPLIER
    for length in range(2, max(NGRAM_LENGTHS) + 1):
        lag = length - 1
        lagged_codes = np.full_like(codes, _SPACE)
        lagged_codes[lag:] = np.where(
            text_indices[:-lag] == text_indices[lag:], codes[:-lag], _SPACE
        )
        hashes = (hashes ^ (hashes >> 15) ^ lagged_codes) * _HASH_MULTIPLIER
        if length in NGRAM_LENGTHS:
            keys.append(text_indices << FEATURE_BITS | hashes >> (32 - FEATURE_BITS))
    unique_keys, counts = np.unique(np.concatenate(keys), return_counts=True)
    valid_mask = has_letter[unique_keys >> FEATURE_BITS]
    (text_indices, features), counts = (
        np.divmod(unique_keys[valid_mask], 1 << FEATURE_BITS),
        counts[valid_mask],
    )
    values = np.sqrt(counts / np.bincount(text_indices, counts)[text_indices])
    return to_list_array(
        to_struct_array(
            feature=features.astype(np.int32), value=values.astype(np.float32)
        ),
        text_indices,
        len(texts),
    )


def _compute_margins(profiles: pa.ListArray, weight_matrix: np.ndarray) -> np.ndarray:
    """Return the SVM margins, with one row per classifier and one column per profile."""
    profile_indices = profiles.value_parent_indices().to_numpy()
    features, values = (field.to_numpy() for field in profiles.flatten().flatten())
    return np.array(
        [
            np.bincount(profile_indices, weights[features] * values, len(profiles))
            for weights in weight_matrix
        ]
    )


def _margins_to_confidence(margins: np.ndarray) -> np.ndarray:
    return (1 + np.tanh(_SIGMOID_SCALE * margins / 2)) / 2
