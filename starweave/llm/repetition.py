"""Quality filters for repetitive text. Repetition is measured exactly with a word-level suffix array."""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starweave.llm.suffix_array import maximal_repeats
from starweave.llm.text import (
    to_list_array,
    map_texts,
    max_per_group,
    to_struct_array,
    runs,
    totals,
)

SYMBOLS = b"#*$%&|<>"

_METRICS_SCHEMA = (
    "struct<n_words: long, word_chars: long, n_symbols: long, n_dup_lines: long, n_repeat_words: long, "
    "repeat_chars: long, longest_repeat: long, repeat_spans: array<struct<start: long, end: long>>>"
)


@dataclass(frozen=True)
class RepetitionRules:
    """Repetition thresholds. A repeat is a sequence of at least ``min_repeat`` words that occurs twice in one text.

    The occurrences may overlap. A text fails the base rules if it has fewer than ``min_words`` words, or more than
    ``max_word_percent`` of its words are in repeats. It is also rejected if repeats cover more than
    ``max_char_percent`` of its word characters, or if any repeat is longer than ``max_repeat`` words. A text exactly
    at a threshold passes.
    """

    min_repeat: int = 5
    min_words: int = 10
    max_word_percent: int = 20
    max_char_percent: int = 30
    max_repeat: int = 100

    def apply(self, docs: DataFrame) -> DataFrame:
        """Return each document's id, the metrics of its full text, and the ``base_failed`` and ``kept`` flags.

        Words are separated by ASCII whitespace. ``word_chars`` counts their code points, ``n_symbols`` the
        characters in ``SYMBOLS``, and ``n_dup_lines`` the non-blank lines that duplicate an earlier line.
        ``repeat_spans`` is the union of all repeat occurrences, as zero-based, end-exclusive word offsets;
        ``n_repeat_words`` and ``repeat_chars`` are its size. ``longest_repeat`` is 0 if there are no repeats.

        Null and empty texts get 0 for every metric and fail ``min_words``. Duplicate rows are evaluated individually.
        """
        with_metrics = docs.select("doc_id", self._measures().alias("measures"))
        base_failed, is_kept = self._verdicts(F.col("measures"))
        return with_metrics.select(
            "doc_id",
            "measures.*",
            base_failed.alias("base_failed"),
            is_kept.alias("kept"),
        )

    def remove_failing(self, docs: DataFrame) -> DataFrame:
        """Return the documents that pass the rules, with all their columns. Does not shuffle."""
        with_metrics = docs.select(
            F.struct("*").alias("row"), self._measures().alias("measures")
        )
        _, is_kept = self._verdicts(F.col("measures"))
        return with_metrics.filter(is_kept).select("row.*")

    def _measures(self) -> Column:
        min_repeat = self.min_repeat
        return map_texts(
            F.col("text"),
            lambda texts: _compute_repetition_metrics(texts, min_repeat),
            _METRICS_SCHEMA,
        )

    def _verdicts(self, metrics: Column) -> tuple[Column, Column]:
        too_short = metrics.n_words < self.min_words
        base_failed = too_short | (
            100 * metrics.n_repeat_words > self.max_word_percent * metrics.n_words
        )
        exceeds_char_limit = (
            100 * metrics.repeat_chars > self.max_char_percent * metrics.word_chars
        )
        return base_failed, ~(
            base_failed
            | exceeds_char_limit
            | (metrics.longest_repeat > self.max_repeat)
        )


def _compute_repetition_metrics(texts: list[bytes], min_repeat: int) -> pa.StructArray:
    n_docs = len(texts)
    word_ids, char_offsets, doc_offsets = _words(texts)
    doc_idx = np.repeat(np.arange(n_docs), np.diff(doc_offsets))
    # Give each text a disjoint range of word ids, so one suffix array covers the batch and no repeat crosses texts.
    starts, ends = maximal_repeats(doc_idx * len(word_ids) + word_ids)
    starts, ends = (bounds[ends - starts >= min_repeat] for bounds in (starts, ends))
    longest_repeat = max_per_group(doc_idx[starts], n_docs, ends - starts)

    is_span_start = np.ones(len(starts), bool)
    is_span_start[1:] = (starts[1:] > ends[:-1]) | (np.diff(doc_idx[starts]) > 0)
    starts, ends = starts[is_span_start], ends[np.roll(is_span_start, -1)]
    span_doc_idx = doc_idx[starts]
    return to_struct_array(
        n_words=np.diff(doc_offsets),
        word_chars=np.diff(char_offsets[doc_offsets]),
        n_symbols=np.array(
            [len(text) - len(text.translate(None, SYMBOLS)) for text in texts]
        ),
        n_dup_lines=np.array([_count_duplicate_lines(text) for text in texts]),
        n_repeat_words=totals(span_doc_idx, n_docs, ends - starts),
        repeat_chars=totals(
            span_doc_idx, n_docs, char_offsets[ends] - char_offsets[starts]
        ),
        longest_repeat=longest_repeat,
        repeat_spans=to_list_array(
            to_struct_array(
                start=starts - doc_offsets[span_doc_idx],
                end=ends - doc_offsets[span_doc_idx],
            ),
            span_doc_idx,
            n_docs,
        ),
    )


def _words(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return dictionary-encoded words, each word's code point offset (ignoring whitespace) and each text's word offset."""
    data = np.frombuffer(b"\n".join(texts), np.uint8)
    in_word = (data != ord(" ")) & ((data < ord("\t")) | (data > ord("\r")))
    starts, ends = runs(in_word)
    word_bytes = data[in_word]
    offsets = np.append(0, np.cumsum(ends - starts))
    words = pa.Array.from_buffers(
        pa.large_binary(),
        len(starts),
        [None, pa.py_buffer(offsets), pa.py_buffer(word_bytes)],
    )
    continuation_bytes = np.flatnonzero(word_bytes >> 6 == 0b10)
    return (
        words.dictionary_encode().indices.to_numpy(),
        offsets - np.searchsorted(continuation_bytes, offsets),
        np.searchsorted(starts, np.cumsum([0, *(len(text) + 1 for text in texts)])),
    )


def _count_duplicate_lines(text: bytes) -> int:
    lines = [line for line in text.split(b"\n") if line.strip()]
    return len(lines) - len(set(lines))
