"""A quality classifier: regularised quadratic discriminant analysis (Friedman, 1989) of document statistics.

Good prose clusters tightly in this feature space while low-quality text varies widely, so each class has its own
covariance matrix. Spark aggregates the moments over all labelled documents, and scoring is a column expression.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starweave.llm.text import (
    CodePointBuffer,
    SpanHasher,
    is_letter_or_mark,
    map_texts,
    max_per_group,
    runs,
    totals,
)
from starweave.llm.training import resolve_document_labels

# Features in the ``statistics`` vector. Sizes are transformed with log(1 + x) and ratios with arcsin(sqrt(x)).
SIZE_FEATURES = ("words", "word_length", "words_per_line")
RATIO_FEATURES = (
    "capitals",
    "digits",
    "punctuation",
    "symbols",
    "short_words",
    "letterless_words",
    "repeated_words",
    "commonest_word",
    "repeated_trigrams",
)

_PUNCTUATION = ".,;:?'\"()-‘’“”«»–—、。，"
_SHORT_WORD = 3
_DOC_INDEX_BITS = 24


def document_statistics(docs: DataFrame) -> DataFrame:
    """Return (doc_id, statistics), computed over each full text. A null or empty text gets all zeros."""
    return docs.select(
        "doc_id",
        map_texts(F.col("text"), _compute_statistics, "array<double>").alias(
            "statistics"
        ),
    )


@dataclass(frozen=True)
class ClassGaussian:
    """The Gaussian of one class. ``whitener`` is the inverse Cholesky factor of its covariance, computed at fit time."""

    mean: np.ndarray
    whitener: np.ndarray
    log_prior: float

    def log_density(self, statistics_col: str) -> Column:
        """Return log(prior * density), up to a constant shared by all classes."""
        offsets = self.whitener @ self.mean
        whitened_exprs = [
            " + ".join(
                [
                    *(
                        f"{weight:.17e} * {statistics_col}[{i}]"
                        for i, weight in enumerate(row[: axis + 1])
                    )
                ]
            )
            + f" - {offsets[axis]:.17e}"
            for axis, row in enumerate(self.whitener)
        ]
        squared_mahalanobis = F.expr(
            " + ".join(f"pow({expr}, 2)" for expr in whitened_exprs)
        )
        return (
            float(self.log_prior + np.log(np.diag(self.whitener)).sum())
            - squared_mahalanobis / 2
        )


@dataclass(frozen=True)
class QualityModel:
    bad: ClassGaussian
    good: ClassGaussian

    def score(self, statistics: DataFrame) -> DataFrame:
        """Return (doc_id, score) for every row of ``document_statistics``. The score is the probability of label 1.

        Null and empty texts are scored like any other, and duplicate rows are scored individually.
        """
        log_odds = self.good.log_density("statistics") - self.bad.log_density(
            "statistics"
        )
        return statistics.select("doc_id", (1 / (1 + F.exp(-log_odds))).alias("score"))


def fit_quality_model(
    statistics: DataFrame,
    labels: DataFrame,
    label_col: str = "quality",
    pooling: float = 0.05,
    shrinkage: float = 0.05,
) -> QualityModel:
    """Fit on all rows of ``document_statistics`` whose ``doc_id`` has a 0/1 ``label_col`` value in ``labels``.

    Each class covariance is shrunk towards the pooled covariance by the fraction ``pooling``, and then towards the
    overall variances by ``shrinkage``. This keeps it invertible for constant features and very small classes. Null
    labels are ignored. If either class is missing, every text is scored with the smoothed prior of label 1, which
    is 0.5 when there are no labels.
    """
    n_features = len(SIZE_FEATURES) + len(RATIO_FEATURES)
    labelled = statistics.join(resolve_document_labels(labels, label_col), "doc_id")
    counts, means, scatters = _class_moments(labelled, n_features)
    log_priors = np.log((counts + 1) / (counts.sum() + 2))
    if not counts.all():
        return QualityModel(
            *(
                ClassGaussian(np.zeros(n_features), np.eye(n_features), log_prior)
                for log_prior in log_priors
            )
        )
    pooled_cov = scatters.sum(axis=0) / counts.sum()
    between_class_var = counts.prod() / counts.sum() ** 2 * (means[1] - means[0]) ** 2
    variances = np.diag(np.maximum(np.diag(pooled_cov) + between_class_var, 1e-6))
    gaussians = []
    for count, mean, scatter, log_prior in zip(counts, means, scatters, log_priors):
        covariance = (1 - shrinkage) * (
            (1 - pooling) * scatter / count + pooling * pooled_cov
        ) + shrinkage * variances
        gaussians.append(
            ClassGaussian(
                mean, np.linalg.inv(np.linalg.cholesky(covariance)), log_prior
            )
        )
    return QualityModel(*gaussians)


def _class_moments(
    labelled: DataFrame, n_features: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the count, mean and scatter matrix of each class."""
    augmented = labelled.select("label", F.array_append("statistics", 1.0).alias("x"))
    exploded = augmented.select("label", "x", F.posexplode("x").alias("row", "value"))
    sums = exploded.groupBy("label", "row").agg(
        F.array(*(F.sum(exploded.value * exploded.x[i]) for i in range(n_features + 1)))
    )
    gram = np.zeros((2, n_features + 1, n_features + 1))
    for label, row, values in sums.collect():
        gram[label, row] = values
    counts = gram[:, n_features, n_features]
    means = gram[:, n_features, :n_features] / np.maximum(counts, 1)[:, None]
    return (
        counts,
        means,
        gram[:, :n_features, :n_features]
        - np.einsum("c,ci,cj->cij", counts, means, means),
    )


def _compute_statistics(texts: list[bytes]) -> pa.ListArray:
    chars, n_docs = CodePointBuffer(texts), len(texts)

    def count_per_doc(mask: np.ndarray) -> np.ndarray:
        return np.add.reduceat(mask, chars.bounds[:-1], dtype=np.int64)

    is_non_space = ~chars.map(str.isspace)
    is_letter = chars.map(is_letter_or_mark)
    starts, ends = runs(is_non_space)
    doc_idx = chars.text_at(starts)
    n_words = totals(doc_idx, n_docs)
    n_non_space = count_per_doc(is_non_space)
    n_letters = count_per_doc(is_letter)
    n_digits = count_per_doc(chars.map(str.isdigit))
    n_punctuation = count_per_doc(chars.map(lambda char: char in _PUNCTUATION))

    word_hashes = chars.caseless_hashes()(starts, ends)
    trigram_starts = np.flatnonzero(doc_idx[:-2] == doc_idx[2:])
    word_doc_idx, word_counts = _count_hashes_per_doc(word_hashes, doc_idx)
    trigram_doc_idx, trigram_counts = _count_hashes_per_doc(
        SpanHasher(word_hashes)(trigram_starts, trigram_starts + 3),
        doc_idx[trigram_starts],
    )

    ratios = {
        "words": (n_words, 1),
        "word_length": (n_non_space, n_words),
        "words_per_line": (n_words, count_per_doc(chars.codes == ord("\n"))),
        "capitals": (count_per_doc(chars.map(str.isupper) & is_letter), n_letters),
        "digits": (n_digits, n_non_space),
        "punctuation": (n_punctuation, n_non_space),
        "symbols": (n_non_space - n_letters - n_digits - n_punctuation, n_non_space),
        "short_words": (totals(doc_idx[ends - starts <= _SHORT_WORD], n_docs), n_words),
        "letterless_words": (
            totals(doc_idx[~np.logical_or.reduceat(is_letter, starts)], n_docs),
            n_words,
        ),
        "repeated_words": (totals(word_doc_idx, n_docs, word_counts - 1), n_words),
        "commonest_word": (
            max_per_group(word_doc_idx, n_docs, word_counts - 1),
            n_words,
        ),
        "repeated_trigrams": (
            totals(trigram_doc_idx, n_docs, trigram_counts - 1),
            n_words,
        ),
    }
    values = {
        name: numerator / np.maximum(denominator, 1)
        for name, (numerator, denominator) in ratios.items()
    }
    columns = [np.log1p(values[name]) for name in SIZE_FEATURES] + [
        np.arcsin(np.sqrt(values[name])) for name in RATIO_FEATURES
    ]
    offsets = np.arange(n_docs + 1, dtype=np.int32) * len(columns)
    return pa.ListArray.from_arrays(offsets, np.column_stack(columns).ravel())


def _count_hashes_per_doc(
    hashes: np.ndarray, doc_idx: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return (document index, count) for each distinct hash in each document."""
    shift = np.uint64(64 - _DOC_INDEX_BITS)
    keys, counts = np.unique(
        doc_idx.astype(np.uint64) << shift | hashes >> np.uint64(_DOC_INDEX_BITS),
        return_counts=True,
    )
    return (keys >> shift).astype(np.intp), counts
