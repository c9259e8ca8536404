"""Toxicity classifier based on multiple-instance learning: trained on document labels, it scores sentences.

A sentence is toxic with probability ``p``, a logistic function of the summed weights of its words and their stems,
or 0 if none has a weight. The document score is the noisy-OR of its sentences, ``1 - prod(1 - p)``, with a small
per-document leak term for labels that no sentence explains. One toxic sentence is therefore enough to flag a text
of any length. Weights are non-negative, so padding an insult with benign words cannot lower its score.

Many weak signals would add up to a false positive on any long text. A sentence therefore contributes to the document
score only if its summed weight exceeds a floor: the maximum over the negative examples, capped at about ``p = 0.1``.

Words are deduplicated within a sentence, and sentences within a document. Otherwise spam that repeats a weakly
toxic word would outscore any insult.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starweave.llm.descent import minimize
from starweave.llm.text import (
    CodePointBuffer,
    is_letter_or_mark,
    to_list_array,
    map_texts,
    to_struct_array,
    runs,
    mix64,
)
from starweave.llm.training import balanced_sample, resolve_document_labels
from starweave.operators.skew import repartition_full_width
from starweave.workspace import materialize, scratch_scope

STEM_LENGTHS = (3, 4, 5, 6, 7, 8)
# Fit on the driver up to this many examples plus feature hits; above it, each pass is a distributed aggregation.
COLLECTED_HITS = 2_000_000

# A candidate feature needs this many toxic examples, and this lift over its rate in the non-toxic examples.
_MIN_TOXIC_EXAMPLES = 3
_MIN_LIFT = 4.0
# The highest log-likelihood ratio expected by chance among roughly ten thousand uninformative features.
_CHANCE_EVIDENCE_THRESHOLD = 9.0
# The summed weight at which a sentence has a toxicity probability of 0.5.
_LOGIT_OFFSET = 8.0
_MAX_FLOOR = _LOGIT_OFFSET - math.log(9)
# Bound the leak so that a text with no weighted features scores low, however many labels are unexplained.
_MIN_LEAK, _MAX_LEAK = 1e-8, 0.1
_TOLERANCE = 1e-6
_MAX_PASSES = 300
_PREDICTION_SCHEMA = "struct<score: double, sentences: array<struct<start: long, end: long, score: double>>>"


class _SentenceFeatures:
    """Sentence spans and hashed word features for a batch of texts. Spans with no words are skipped.

    ``is_new`` is false for a sentence with the same words as an earlier sentence in the same text.
    """

    def __init__(self, texts: list[bytes]):
        chars = CodePointBuffer(texts)
        starts, ends = runs(
            chars.map(lambda char: char.isdigit() or is_letter_or_mark(char))
        )
        is_terminator = chars.map(lambda char: char in ".!?") & np.roll(
            chars.map(str.isspace), -1
        )
        breaks = np.flatnonzero(
            is_terminator | chars.map(lambda char: char in "\n。！？")
        )
        bounds = np.unique(np.append(0, np.searchsorted(starts, breaks)))
        self.count = len(bounds) - 1
        self.text = chars.text_at(starts[bounds[:-1]])
        self.start = starts[bounds[:-1]] - chars.bounds[self.text]
        self.end = ends[bounds[1:] - 1] - chars.bounds[self.text]
        self._of_word = np.repeat(np.arange(self.count), np.diff(bounds))

        hash_spans = chars.caseless_hashes()
        word_hashes, self._word_type = np.unique(
            hash_spans(starts, ends), return_inverse=True
        )
        sentence_hashes = np.add.reduceat(
            word_hashes[self._word_type], bounds[:-1]
        ) + self.text.astype(np.uint64)
        self.is_new = np.zeros(self.count, bool)
        self.is_new[np.unique(sentence_hashes, return_index=True)[1]] = True

        representative_idx = np.empty(len(word_hashes), np.intp)
        representative_idx[self._word_type] = np.arange(len(starts))
        starts, ends = starts[representative_idx], ends[representative_idx]
        stems = [
            hash_spans(starts, np.minimum(starts + size, ends))
            * (ends - starts >= size)
            for size in STEM_LENGTHS
        ]
        # One row per distinct word, with 0 for stem lengths that exceed the word length.
        self._features = np.column_stack([mix64(word_hashes), *stems]).view(np.int64)

    def tally(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return (text index, feature, context) arrays with one entry per distinct feature of each text.

        The context is a hash of the words on either side of the feature's first occurrence.
        """
        vocabulary, feature_idx = np.unique(self._features, return_inverse=True)
        word_idx, columns = np.nonzero((self._features != 0)[self._word_type])
        text_idx = self.text[self._of_word[word_idx]]
        feature_idx = feature_idx[self._word_type[word_idx], columns]
        _, first_idx = np.unique(
            text_idx * len(vocabulary) + feature_idx, return_index=True
        )
        padded = np.pad(self._features[self._word_type, 0], 1)
        same_text = np.pad(np.diff(self.text[self._of_word]) == 0, 1)
        contexts = padded[:-2] * same_text[:-1] - padded[2:] * same_text[1:]
        return (
            text_idx[first_idx],
            vocabulary[feature_idx[first_idx]],
            contexts[word_idx[first_idx]],
        )

    def occurrences(self, vocabulary: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return (sentence index, index in the sorted ``vocabulary``) for matches in each sentence's distinct words."""
        vocab_idx = np.searchsorted(vocabulary, self._features)
        in_vocab = (np.append(vocabulary, 0)[vocab_idx] == self._features) & (
            self._features != 0
        )
        word_idx = np.flatnonzero(in_vocab.any(axis=1)[self._word_type])
        _, first_idx = np.unique(
            self._of_word[word_idx] * len(in_vocab) + self._word_type[word_idx],
            return_index=True,
        )
        word_idx = word_idx[first_idx]
        rows, columns = np.nonzero(in_vocab[self._word_type[word_idx]])
        return (
            self._of_word[word_idx[rows]],
            vocab_idx[self._word_type[word_idx[rows]], columns],
        )


@dataclass(frozen=True)
class ToxicityModel:
    """Fitted model. ``features`` holds sorted word and stem hashes; ``floor`` is a threshold on summed weights."""

    features: np.ndarray
    weights: np.ndarray
    leak: float
    floor: float

    def score(self, docs: DataFrame, sentence_threshold: float = 0.3) -> DataFrame:
        """Return (doc_id, score, sentences) for every document, computed only from its own full text.

        ``sentences`` lists (start, end, score) for each sentence scoring at least ``sentence_threshold``.
        Offsets are zero-based code point positions, with the end exclusive. A text that is null, empty or has
        no words has no sentences and gets the minimum score, which comes from the leak alone.
        Duplicate rows are not removed.
        """
        predictions = docs.select(
            "doc_id", self._verdict(sentence_threshold).alias("verdict")
        )
        return predictions.select("doc_id", "verdict.*")

    def remove_toxic(self, docs: DataFrame, threshold: float = 0.7) -> DataFrame:
        """Return the documents that score below ``threshold``, with all their columns. Requires no shuffle."""
        return docs.filter(
            self._verdict(sentence_threshold=np.inf)["score"] < threshold
        )

    def _verdict(self, sentence_threshold: float) -> Column:
        def predict_batch(texts: list[bytes]) -> pa.StructArray:
            sentences = _SentenceFeatures(texts)
            sentence_idx, feature_idx = sentences.occurrences(self.features)
            sums = np.bincount(sentence_idx, self.weights[feature_idx], sentences.count)
            hazards = _hazard(sums)
            contributes = sentences.is_new & (sums > self.floor)
            scores = -np.expm1(-hazards)
            flagged = scores >= sentence_threshold
            spans = to_struct_array(
                start=sentences.start[flagged],
                end=sentences.end[flagged],
                score=scores[flagged],
            )
            return to_struct_array(
                score=1
                - np.exp(
                    -self.leak
                    - np.bincount(sentences.text, hazards * contributes, len(texts))
                ),
                sentences=to_list_array(spans, sentences.text[flagged], len(texts)),
            )

        return map_texts(F.col("text"), predict_batch, _PREDICTION_SCHEMA)


def fit_toxicity_model(
    docs: DataFrame,
    labels: DataFrame,
    label: str = "toxic",
    max_examples: int = 30_000,
    max_features: int | None = None,
    penalty: float = 0.2,
) -> ToxicityModel:
    """Fit a sentence-level toxicity model from the 0/1 column ``label`` of ``labels``, keyed by ``doc_id``.

    Samples at most ``max_examples`` labelled documents, untruncated, and reweights them to the true class ratio.
    Every feature associated with toxic labels is fitted, regardless of frequency, unless ``max_features`` limits the
    model to the strongest ones. A ridge ``penalty`` shrinks each weight towards a prior derived from the feature's
    counts; without it, an insult that always co-occurs with others would be explained away.

    Null labels, labels without a document, and null or empty texts are dropped before sampling. Examples are
    deduplicated by text and label. If there are no toxic examples, every text scores 0.
    """
    with scratch_scope():
        valid_docs = docs.select("doc_id", "text").filter("text != ''")
        doc_labels = resolve_document_labels(labels, label).join(
            valid_docs.select("doc_id").distinct(), "doc_id"
        )
        sampled_docs = valid_docs.join(
            F.broadcast(balanced_sample(materialize(doc_labels), max_examples)),
            "doc_id",
        )
        by_content = sampled_docs.withColumn("content", F.xxhash64("text")).groupBy(
            "content", "label", "weight"
        )
        examples = materialize(
            repartition_full_width(
                by_content.agg(F.first("text").alias("text")), "content"
            )
        )
        features, prior_weights = _select_candidate_features(examples, max_features)
        bags = materialize(_build_bags(examples, features))
        weights, leak = _fit_noisy_or(bags, prior_weights, penalty)
        floor = min(_max_sentence_weight(bags.filter("label = 0"), weights), _MAX_FLOOR)
    return ToxicityModel(features[weights > 0], weights[weights > 0], leak, floor)


def _select_candidate_features(
    examples: DataFrame, max_features: int | None
) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted candidate features and a count-based prior weight for each."""

    def extract_features(texts: list[bytes]) -> pa.ListArray:
        text_idx, features, contexts = _SentenceFeatures(texts).tally()
        return to_list_array(
            to_struct_array(feature=features, context=contexts), text_idx, len(texts)
        )

    feature_contexts = map_texts(
        F.col("text"), extract_features, "array<struct<feature: long, context: long>>"
    )
    feature_counts = (
        examples.select("label", feature_contexts.alias("tallies"))
        .select("label", F.inline("tallies"))
        .groupBy("feature")
        .agg(
            F.sum("label").alias("toxic"),
            F.sum(1 - F.col("label")).alias("clean"),
            F.count_distinct(F.when(F.col("label") == 1, F.col("context"))).alias(
                "contexts"
            ),
        )
    )
    class_counts = dict(examples.groupBy("label").count().collect())
    base_rate = (class_counts.get(1, 0) + 0.5) / (sum(class_counts.values()) + 1)
    clean_count = F.col("clean")

    def log_lift(toxic_count: Column) -> Column:
        return F.log(toxic_count / (clean_count + 0.5) * (1 - base_rate) / base_rate)

    # Discount by context diversity: insults occur in many contexts, unlike the other words of a duplicated toxic text.
    effective_count = F.pow("contexts", 2) / F.col("toxic")
    rate = (effective_count + 0.01) / (effective_count + clean_count + 0.02)
    llr = effective_count * F.log(rate / base_rate) + clean_count * F.log(
        (1 - rate) / (1 - base_rate)
    )
    prior_weight = (
        F.greatest(log_lift(effective_count), F.lit(0.0))
        / 2
        / (1 + F.exp(_CHANCE_EVIDENCE_THRESHOLD - llr))
    )

    raw_log_lift = log_lift(F.col("toxic"))
    candidates = feature_counts.filter(
        (F.col("toxic") >= _MIN_TOXIC_EXAMPLES) & (raw_log_lift >= np.log(_MIN_LIFT))
    )
    if max_features is not None:
        candidates = candidates.orderBy(
            F.desc(F.col("contexts") * raw_log_lift), "feature"
        ).limit(max_features)
    selected = (
        candidates.select("feature", prior_weight.alias("weight"))
        .toArrow()
        .sort_by("feature")
    )
    return selected["feature"].to_numpy(), selected["weight"].to_numpy()


def _build_bags(examples: DataFrame, features: np.ndarray) -> DataFrame:
    """Encode each example as a bag: the occurrences of ``features`` in its distinct sentences."""

    def encode(texts: list[bytes]) -> pa.ListArray:
        sentences = _SentenceFeatures(texts)
        sentence_idx, feature_idx = sentences.occurrences(features)
        is_new = sentences.is_new[sentence_idx]
        sentence_idx = sentence_idx[is_new]
        feature_idx = feature_idx[is_new]
        return to_list_array(
            to_struct_array(
                sentence=sentences.start[sentence_idx], feature=feature_idx
            ),
            sentences.text[sentence_idx],
            len(texts),
        )

    hits = map_texts(
        F.col("text"), encode, "array<struct<sentence: long, feature: long>>"
    )
    return examples.select("content", "label", "weight", hits.alias("hits"))


class _BagBatch:
    """A batch of ``_build_bags`` rows as NumPy arrays."""

    def __init__(self, bags: pa.Table):
        self._labels = bags["label"].to_numpy()
        self._importance = bags["weight"].to_numpy()
        hits = bags["hits"].combine_chunks()
        bag_idx = hits.value_parent_indices().to_numpy()
        offsets, self._features = (
            field.to_numpy() for field in hits.flatten().flatten()
        )
        is_sentence_start = (np.diff(bag_idx, prepend=-1) != 0) | (
            np.diff(offsets, prepend=-1) != 0
        )
        self._sentence = np.cumsum(is_sentence_start) - 1
        self._bag = bag_idx[is_sentence_start]

    def sentence_sums(self, weights: np.ndarray) -> np.ndarray:
        return np.bincount(self._sentence, weights[self._features])

    def misfit(self, parameters: np.ndarray) -> np.ndarray:
        """Return the negative log-likelihood, its gradient and its curvatures as one array, additive over bags.

        ``parameters`` holds the feature weights followed by the log of the leak.
        """
        weights = parameters[:-1]
        leak = np.exp(parameters[-1])
        sums = self.sentence_sums(weights)
        hazards = leak + np.bincount(self._bag, _hazard(sums), len(self._labels))
        p_doc = -np.expm1(-hazards)
        p_sentence = 1 / (1 + np.exp(_LOGIT_OFFSET - sums))
        loss = self._importance @ np.where(self._labels, -np.log(p_doc), hazards)
        # First and second derivatives of the loss with respect to each document's hazard.
        hazard_grad = self._importance * (1 - self._labels / p_doc)
        hazard_hess = self._importance * self._labels * (1 - p_doc) / p_doc**2

        def sum_by_parameter(
            sentence_terms: np.ndarray, leak_term: float
        ) -> np.ndarray:
            return np.append(
                np.bincount(
                    self._features, sentence_terms[self._sentence], len(weights)
                ),
                leak_term,
            )

        gradient = sum_by_parameter(
            hazard_grad[self._bag] * p_sentence, hazard_grad.sum() * leak
        )
        curvature = sum_by_parameter(
            hazard_hess[self._bag] * p_sentence**2
            + np.maximum(hazard_grad, 0)[self._bag] * p_sentence * (1 - p_sentence),
            hazard_hess.sum() * leak**2 + np.maximum(hazard_grad, 0).sum() * leak,
        )
        return np.concatenate([[loss], gradient, curvature])


def _total_loss(bags: DataFrame, parameters: np.ndarray) -> np.ndarray:
    """Sum ``_BagBatch.misfit`` over all bags. Each task holds one batch in memory at a time."""
    size = 1 + 2 * len(parameters)

    def sum_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = sum(
            (_BagBatch(pa.table(batch)).misfit(parameters) for batch in batches),
            np.zeros(size),
        )
        nonzero_idx = np.flatnonzero(total)
        yield pa.record_batch({"place": nonzero_idx, "amount": total[nonzero_idx]})

    sums = (
        bags.mapInArrow(sum_partition, "place long, amount double")
        .groupBy("place")
        .sum("amount")
        .toArrow()
    )
    return np.bincount(sums[0].to_numpy(), sums[1].to_numpy(), size)


def _max_sentence_weight(bags: DataFrame, weights: np.ndarray) -> float:
    """Return the largest summed sentence weight, plus a small margin as floating-point sums are order-dependent."""

    def max_per_batch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pa.record_batch(
                {
                    "weight": [
                        float(
                            _BagBatch(pa.table(batch))
                            .sentence_sums(weights)
                            .max(initial=0)
                        )
                    ]
                }
            )

    return (
        bags.mapInArrow(max_per_batch, "weight double").agg(F.max("weight")).first()[0]
        or 0.0
    ) * (1 + 1e-9)


def _fit_noisy_or(
    bags: DataFrame, start: np.ndarray, penalty: float
) -> tuple[np.ndarray, float]:
    """Fit the weights and leak to the materialized ``bags`` by maximum likelihood, regularized towards ``start``."""
    size, min_weight, toxic_fraction = bags.agg(
        F.sum(F.size("hits") + 1),
        F.min("weight"),
        F.sum(F.col("label") * F.col("weight")) / F.sum("weight"),
    ).first()
    if not toxic_fraction:
        return np.zeros_like(start), 0.0
    bags = bags.withColumn("weight", F.col("weight") / min_weight)
    if size <= COLLECTED_HITS:
        loss_fn = _BagBatch(
            bags.toArrow().sort_by([("content", "ascending"), ("label", "ascending")])
        ).misfit
    else:
        # Each pass is a separate Spark job, so coalesce to a single wave of tasks.
        loss_fn = partial(
            _total_loss,
            bags.coalesce(bags.sparkSession.sparkContext.defaultParallelism),
        )

    def objective(parameters: np.ndarray) -> tuple[float, np.ndarray, np.ndarray]:
        (loss,), gradient, curvature = np.split(
            loss_fn(parameters), [1, 1 + len(parameters)]
        )
        delta = np.append(parameters[:-1] - start, 0)
        return (
            loss + penalty * delta @ delta / 2,
            gradient + penalty * delta,
            curvature + max(penalty, _TOLERANCE),
        )

    lower_bounds = np.append(np.zeros_like(start), np.log(_MIN_LEAK))
    solution = minimize(
        objective,
        np.append(start, np.log(toxic_fraction / 10 + _MIN_LEAK)),
        lower_bounds,
        _TOLERANCE,
        _MAX_PASSES,
    )
    return solution[:-1], min(float(np.exp(solution[-1])), _MAX_LEAK)


def _hazard(sums: np.ndarray) -> np.ndarray:
    """Return ``-log(1 - p)`` per sentence. Under a noisy-OR, these plus the leak sum to the document's hazard."""
    return np.logaddexp(0, sums - _LOGIT_OFFSET) - np.logaddexp(0, -_LOGIT_OFFSET)
