import math
import os
import random
import zlib
from collections import defaultdict
from dataclasses import astuple
from fractions import Fraction

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from starweave.llm import tokenization
from starweave.llm.packing import (
    SequenceLimits,
    assemble_sequences,
    split_examples,
    dot_product_packing,
    pack_pieces,
)
from starweave.llm.queries import build_packing_plan
from starweave.llm.tokenization import tokenize_documents, tokenize_instructions
from tests.llm.corpus import (
    documents,
    make_edge_case_rows,
    generate_text,
    with_conflicting_columns,
)
from tests.support import assert_same_rows, create_dataframe

EXAMPLES_SCHEMA = "doc_id long, ids binary, prompt_tokens long"


def get_tokenizer_path(name: str = "byte_bpe_50k.json") -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def serialize_token_ids(ids) -> bytes:
    return np.array(ids, "<u4").tobytes()


def reference_token_ids(tokenizer: Tokenizer, text: str | None) -> list[int]:
    return tokenizer.encode(text or "", add_special_tokens=False).ids


def collect_and_validate_sequences(pieces: list, limits: SequenceLimits) -> list[list]:
    sequences = defaultdict(list)
    for piece in sorted(pieces, key=lambda piece: piece.offset):
        assert piece.offset == sum(
            previous.length for previous in sequences[piece.sequence_id]
        )
        sequences[piece.sequence_id].append(piece)
    for sequence in sequences.values():
        assert (
            len(sequence) <= limits.segments
            and sum(piece.length for piece in sequence) <= limits.tokens
        )
    return list(sequences.values())


def count_first_fit_decreasing_bins(
    demands: list[tuple], limits: SequenceLimits
) -> int:
    remaining_capacity = np.tile(astuple(limits), (len(demands), 1))
    for demand in sorted(demands, reverse=True):
        remaining_capacity[
            (remaining_capacity >= demand).all(axis=1).argmax()
        ] -= demand
    return np.count_nonzero(remaining_capacity[:, 0] < limits.tokens)


@pytest.fixture(scope="module")
def tokenizer():
    return Tokenizer.from_file(get_tokenizer_path())


@pytest.fixture(scope="module")
def encoder(tokenizer):
    return tokenization._CachingEncoder(tokenizer.to_str())


TEXT_FRAGMENTS = [
    "a",
    "the",
    " ",
    " ",
    "  ",
    "\n",
    "\t",
    "'s",
    "1",
    "é",
    " ",
    " ",
    "\x85",
    "\x1c",
    "!",
    "<|endoftext|>",
]


@settings(deadline=None, max_examples=300)
@given(
    st.lists(
        st.lists(
            st.sampled_from(TEXT_FRAGMENTS) | st.text(max_size=2), max_size=12
        ).map("".join),
        min_size=1,
    )
)
def test_caching_encoder_matches_tokenizer(tokenizer, encoder, texts):
    expected = [
        serialize_token_ids(reference_token_ids(tokenizer, text)) for text in texts
    ]
    assert encoder([text.encode() for text in texts]).to_pylist() == expected


def test_word_cache_resets_when_full(tokenizer, encoder, monkeypatch):
    monkeypatch.setattr(tokenization, "_CACHE_BYTES", 10)
    for text in map(generate_text, range(3)):
        assert encoder([text.encode()]).to_pylist() == [
            serialize_token_ids(reference_token_ids(tokenizer, text))
        ]


def test_other_tokenizer_types_encode_full_text(spark):
    tokenizer_path = get_tokenizer_path("word_bpe_49k.json")
    text = generate_text(1)
    ids = (
        tokenize_documents(documents(spark, [(1, text)]), tokenizer_path, end_id=7)
        .first()
        .ids
    )
    assert ids == serialize_token_ids(
        [*reference_token_ids(Tokenizer.from_file(tokenizer_path), text), 7]
    )


def test_token_ids_round_trip_through_packing_including_edge_case_rows(
    spark, tokenizer
):
    rows = [
        (doc_id, generate_text(doc_id, 3 * doc_id)) for doc_id in range(300)
    ] + make_edge_case_rows()
    examples_df = tokenize_documents(
        with_conflicting_columns(documents(spark, rows)), get_tokenizer_path(), end_id=1
    )
    packed_df = pack_pieces(split_examples(examples_df), pool_size=300)
    sequences = collect_and_validate_sequences(packed_df.collect(), SequenceLimits())
    assert sum(
        piece.length for sequence in sequences for piece in sequence
    ) > 0.98 * 2048 * len(sequences)
    unpacked = [
        (
            segment.doc_id,
            segment.start,
            sequence.ids[4 * segment.offset : 4 * (segment.offset + segment.length)],
        )
        for sequence in assemble_sequences(packed_df).collect()
        for segment in sequence.segments
    ]
    tokenized_docs = [
        (doc_id, [*reference_token_ids(tokenizer, text), 1]) for doc_id, text in rows
    ]
    expected = [
        (doc_id, start, serialize_token_ids(ids[start : start + 2048]))
        for doc_id, ids in tokenized_docs
        for start in range(0, len(ids), 2048)
    ]
    assert_same_rows(unpacked, expected)


def test_packing_respects_all_limits_and_is_no_worse_than_first_fit_decreasing(spark):
    rng = random.Random(3)
    limits = SequenceLimits(tokens=128, segments=6, loss_tokens=64)
    # Long prompts stress the token limit, long responses the loss-token limit, and tiny examples the segment limit.
    sizes = [
        rng.choice([(rng.randint(20, 40), 2), (0, rng.randint(10, 25)), (1, 2)])
        for _ in range(400)
    ]
    sizes += [(200, 10), (10, 200), (0, 0), (64, 64)]
    rows = [
        (
            doc_id,
            serialize_token_ids(range(prompt_len + response_len)),
            prompt_len or None,
        )
        for doc_id, (prompt_len, response_len) in enumerate(sizes)
    ]
    pieces = pack_pieces(
        split_examples(create_dataframe(spark, rows, EXAMPLES_SCHEMA), limits), limits
    ).collect()
    sequences = collect_and_validate_sequences(pieces, limits)
    assert (
        max(sum(piece.loss_tokens for piece in sequence) for sequence in sequences)
        <= 64
    )
    assert sum(piece.loss_tokens for piece in pieces) == sum(
        response_len for _, response_len in sizes
    )
    assert {piece.doc_id for piece in pieces if piece.start} == {400, 401}
    assert len(sequences) <= count_first_fit_decreasing_bins(
        [(piece.length, 1, piece.loss_tokens) for piece in pieces], limits
    )


def test_packer_selects_piece_that_best_matches_remaining_capacity():
    # After the first piece, the second is the longest that fits, but only the third uses the remaining loss-token capacity.
    demands = np.array([[6, 4, 3, 5], [1, 1, 1, 1], [5, 0, 3, 5]])
    bins, offsets = dot_product_packing(demands, np.array([10, 8, 8]))
    assert (bins.tolist(), offsets.tolist()) == ([0, 1, 0, 1], [0, 5, 6, 0])
    with pytest.raises(ValueError, match="exceeds"):
        dot_product_packing(demands, np.array([5, 8, 8]))


def reference_packing(demands: list[tuple], capacity: tuple) -> list[tuple[int, int]]:
    """Return (bin, offset) for each demand by scoring all unplaced demands against the open bin in exact arithmetic."""
    weights = [
        Fraction(sum(dimension_demands), limit**3)
        for dimension_demands, limit in zip(zip(*demands), capacity)
    ]
    placements, current_bin, remaining = {}, 0, capacity
    while len(placements) < len(demands):
        candidates = [
            i
            for i, demand in enumerate(demands)
            if i not in placements and all(map(int.__le__, demand, remaining))
        ]
        if candidates:
            best = max(
                candidates,
                key=lambda i: sum(map(math.prod, zip(weights, demands[i], remaining))),
            )
            placements[best], remaining = (
                current_bin,
                capacity[0] - remaining[0],
            ), tuple(map(int.__sub__, remaining, demands[best]))
        else:
            current_bin, remaining = current_bin + 1, capacity
    return [placements[i] for i in range(len(demands))]


@settings(deadline=None, max_examples=200)
@given(
    st.lists(
        st.tuples(st.integers(1, 64), st.just(1), st.integers(0, 32)),
        min_size=1,
        max_size=40,
    )
)
def test_dot_product_packing_matches_reference(demands):
    bins, offsets = dot_product_packing(np.array(demands).T, np.array([64, 4, 32]))
    assert list(zip(bins, offsets)) == reference_packing(demands, (64, 4, 32))


@pytest.mark.parametrize("words", [range(2, 9), [2]])
def test_short_texts_pack_into_power_of_two_sequence_lengths(spark, tokenizer, words):
    rng = random.Random(4)
    rows = [
        (doc_id, " ".join(rng.choices(["the", "of", "and"], k=rng.choice(words))))
        for doc_id in range(3000)
    ]
    pieces = build_packing_plan(documents(spark, rows)).collect()
    sizes = [
        sum(piece.length for piece in sequence)
        for sequence in collect_and_validate_sequences(pieces, SequenceLimits())
    ]
    assert sum(2048 - size for size in sizes if size.bit_count() > 1) < 0.05 * sum(
        sizes
    )
    remaining_ids = {
        doc_id: [*reference_token_ids(tokenizer, text), 1] for doc_id, text in rows
    }
    for piece in sorted(pieces, key=lambda piece: piece.start):
        ids = remaining_ids[piece.doc_id]
        assert piece.start == piece.doc_tokens - len(ids)
        assert piece.ids_crc32 == zlib.crc32(serialize_token_ids(ids[: piece.length]))
        del ids[: piece.length]
    assert not any(remaining_ids.values())


def test_loss_mask_covers_only_response_and_eos_tokens(spark, tokenizer):
    # The prompt and response are synthetic test data.
    rows = [(1, "What is two and two?", " Four."), (2, None, None)]
    instructions_df = create_dataframe(
        spark, rows, "doc_id long, prompt string, response string"
    )
    pieces_df = split_examples(
        tokenize_instructions(instructions_df, get_tokenizer_path(), end_id=1)
    )
    ids = serialize_token_ids(
        [*reference_token_ids(tokenizer, "What is two and two? Four."), 1]
    )
    assert_same_rows(
        pieces_df.select("doc_id", "ids", "loss_tokens"),
        [(1, ids, 3), (2, serialize_token_ids([1]), 1)],
    )
    assert_same_rows(
        pieces_df.select("doc_id", "loss_mask"),
        [(1, bytes([0] * 6 + [1] * 3)), (2, bytes([1]))],
    )


def test_duplicate_rows_are_distributed_across_pools_with_columns_preserved(spark):
    columns = [
        "CAST(NULL AS long) AS doc_id",
        "0 AS start",
        "1 AS length",
        "1 AS loss_tokens",
    ]
    pieces_df = spark.range(400).selectExpr(
        *columns, "'mine' AS pool", "'mine' AS serial", "'old' AS offset"
    )
    packed = pack_pieces(
        pieces_df, SequenceLimits(segments=2048), pool_size=100
    ).collect()
    assert (
        len(collect_and_validate_sequences(packed, SequenceLimits(segments=150))) == 4
    )
    assert len(packed) == 400 and {(piece.pool, piece.serial) for piece in packed} == {
        ("mine", "mine")
    }


def test_empty_input(spark):
    pieces_df = split_examples(
        tokenize_documents(documents(spark, []), get_tokenizer_path(), end_id=1)
    )
    assert assemble_sequences(pack_pieces(pieces_df)).collect() == []
