"""Test that vectorized steps process each text independently of the others in its batch."""

import numpy as np
import pytest
from hypothesis import example, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from starweave.llm import decontamination, language, quality, repetition, toxicity
from starweave.llm.templates import Templates
from starweave.llm.text import map_texts, to_struct_array
from tests.llm.corpus import documents


def get_sentence_counts(texts: list[bytes]) -> list[list]:
    rows = list(zip(*toxicity._SentenceFeatures(texts).tally()))
    return [
        [row[1:] for row in rows if row[0] == text_index]
        for text_index in range(len(texts))
    ]


def get_all_windows(texts: list[bytes]) -> list:
    tokens = Templates(texts, is_sought=lambda hashes: hashes % 2 == 0)
    return decontamination._extract_windows(
        tokens, [2, 3], 3, 1, lambda hashes, *_: np.ones(len(hashes), bool)
    ).to_pylist()


STEPS = {
    "profiles": lambda texts: language._ngram_profiles(texts).to_pylist(),
    "statistics": lambda texts: quality._compute_statistics(texts).to_pylist(),
    "repeats": lambda texts: repetition._compute_repetition_metrics(
        texts, 2
    ).to_pylist(),
    "sentences": get_sentence_counts,
    "windows": get_all_windows,
}
TEXT_FRAGMENT_STRATEGY = st.sampled_from(
    [
        b"a",
        b"ab ",
        b"Cd",
        b" ",
        b"\n",
        b".",
        b"1",
        b"%",
        "é漢".encode(),
        b"\xff",
        b"\xc3",
    ]
)
TEXT_STRATEGY = st.lists(
    TEXT_FRAGMENT_STRATEGY | st.text(max_size=2).map(str.encode), max_size=12
).map(b"".join)


@pytest.mark.parametrize("step", STEPS)
@settings(deadline=None, max_examples=150)
@given(st.lists(TEXT_STRATEGY, min_size=1, max_size=4))
@example([b""])
@example([b"a", b"", b"b"])
def test_batched_results_match_single_text_results(step, texts):
    assert STEPS[step](texts) == [STEPS[step]([text])[0] for text in texts]


def test_character_values_do_not_collide_with_text_indices():
    texts = [b"ba %d" % (i % 2 + 1) for i in range(100)]
    assert toxicity._SentenceFeatures(texts).is_new.all()


def test_batch_size_is_bounded_without_splitting_texts(spark):
    def compute_sizes(texts: list[bytes]):
        return to_struct_array(
            own=np.array(list(map(len, texts))),
            total=np.full(len(texts), sum(map(len, texts))),
        )

    lengths = [10] * 50 + [5000] + [10] * 50
    docs = documents(spark, enumerate("x" * length for length in lengths))
    actual = docs.select(
        "doc_id",
        map_texts(F.col("text"), compute_sizes, "struct<own: long, total: long>", 100),
    ).collect()
    assert [size.own for _, size in sorted(actual)] == lengths
    assert all(size.total % 5000 <= 100 for _, size in actual)
