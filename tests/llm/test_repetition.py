import random
import re
from collections import Counter

import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st

from starweave.llm.repetition import RepetitionRules
from starweave.llm.suffix_array import maximal_repeats, build_suffix_array
from tests.llm.corpus import (
    collect_by_id,
    documents,
    get_sorted_ids,
    make_edge_case_rows,
    with_conflicting_columns,
)
from tests.support import assert_same_rows

WORD_PATTERN = re.compile(r"[^\x20\x09-\x0D]+")
BASE_COLUMNS = [
    "doc_id",
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "base_failed",
]


def reference_base_metrics(text: str | None) -> tuple:
    words = WORD_PATTERN.findall(text or "")
    ngrams = [tuple(words[start : start + 5]) for start in range(len(words) - 4)]
    counts = Counter(ngrams)
    repeated_positions = {
        start + offset
        for start, ngram in enumerate(ngrams)
        if counts[ngram] > 1
        for offset in range(5)
    }
    lines = [line for line in (text or "").split("\n") if WORD_PATTERN.search(line)]
    n_symbols = len(re.findall("[#*$%&|<>]", text or ""))
    failed = len(words) < 10 or 100 * len(repeated_positions) > 20 * len(words)
    return (
        len(words),
        sum(map(len, words)),
        n_symbols,
        len(lines) - len(set(lines)),
        len(repeated_positions),
        failed,
    )


def make_numbered_words(prefix: str, count: int) -> str:
    return " ".join(f"{prefix}{number}" for number in range(count))


@settings(deadline=None, max_examples=300)
@given(st.lists(st.integers(0, 2), max_size=40))
def test_maximal_repeats_match_brute_force(symbols):
    with_sentinel = [*symbols, -1]
    assert build_suffix_array(np.array(with_sentinel)).tolist() == sorted(
        range(len(with_sentinel)), key=lambda start: with_sentinel[start:]
    )
    spans = [(start, end) for end in range(len(with_sentinel)) for start in range(end)]
    counts = Counter(tuple(symbols[start:end]) for start, end in spans)
    repeats = {
        (start, end) for start, end in spans if counts[tuple(symbols[start:end])] > 1
    }
    maximal = sorted(
        span
        for span in repeats
        if not repeats & {(span[0] - 1, span[1]), (span[0], span[1] + 1)}
    )
    assert list(zip(*maximal_repeats(np.array(symbols, np.int64)))) == maximal


def test_metrics_match_reference_on_random_and_edge_case_rows(spark):
    rng = random.Random(1)
    fragments = ["a ", "a ", "b ", "é# ", "\n", "\t", "<😀>", " ", "\r\n"]
    rows = [
        (doc_id, "".join(rng.choices(fragments, k=rng.randint(0, 120))))
        for doc_id in range(300)
    ] + make_edge_case_rows()
    rows += [
        (300, "again " * 200_000),
        (301, "one two three four five"),
        (302, "one two three four five"),
    ]
    result = RepetitionRules().apply(with_conflicting_columns(documents(spark, rows)))
    assert_same_rows(
        result.select(BASE_COLUMNS),
        [(doc_id, *reference_base_metrics(text)) for doc_id, text in rows],
    )
    assert result.filter("base_failed AND kept").isEmpty()
    assert RepetitionRules().apply(documents(spark, [])).collect() == []


def test_thresholds_are_inclusive(spark):
    def repeat_with_filler(passage: str, num_filler_words: int) -> str:
        return f"{passage} {make_numbered_words('filler', num_filler_words)} {passage}"

    texts = {
        1: repeat_with_filler(make_numbered_words("a", 5), 40),
        2: repeat_with_filler(make_numbered_words("a", 5), 39),
        3: repeat_with_filler(make_numbered_words("a", 100), 2000),
        4: repeat_with_filler(make_numbered_words("a", 101), 2000),
        5: repeat_with_filler(make_numbered_words("a" * 40, 5), 60),
        6: make_numbered_words("a", 10),
        7: make_numbered_words("a", 9),
    }
    docs = with_conflicting_columns(documents(spark, texts.items()))
    results = collect_by_id(RepetitionRules().apply(docs))
    assert [doc_id for doc_id in texts if results[doc_id].base_failed] == [2, 7]
    assert [doc_id for doc_id in texts if results[doc_id].kept] == [1, 3, 6]
    assert (results[4].longest_repeat, results[4].repeat_spans) == (
        101,
        [(0, 101), (2101, 2202)],
    )
    filtered_df = RepetitionRules().remove_failing(docs)
    assert filtered_df.columns == docs.columns and get_sorted_ids(
        filtered_df.collect()
    ) == [1, 3, 6]


def test_overlapping_repeats_merge_into_one_span(spark):
    result = (
        RepetitionRules(min_repeat=2)
        .apply(documents(spark, [(1, "x a b a b a y")]))
        .first()
    )
    assert (result.longest_repeat, result.repeat_spans, result.repeat_chars) == (
        3,
        [(1, 6)],
        5,
    )
