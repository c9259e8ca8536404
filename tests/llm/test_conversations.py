import random
from collections import defaultdict

import pyarrow.parquet as pq
import pytest
from tokenizers import Tokenizer

from starweave.llm.conversations import split_conversations, tokenize_turns
from starweave.llm.packing import SequenceLimits, assemble_sequences, pack_pieces
from tests.llm.corpus import generate_text, with_conflicting_columns
from tests.llm.test_packing import (
    serialize_token_ids,
    reference_token_ids,
    get_tokenizer_path,
)
from tests.support import (
    assert_same_rows,
    create_dataframe,
    collect_sorted_rows,
    get_sample_data_dir,
)

TURNS_SCHEMA = "conv_id long, turn long, role string, text string"
LIMITS = SequenceLimits(tokens=512, segments=5, loss_tokens=200)
END, PAD = 1, 7


def make_edge_case_turns() -> list[tuple]:
    """Return synthetic turns covering nulls, ties, duplicate rows, very long turns and a very long conversation."""
    long_conversation = [
        (-5, turn, ("user", "assistant")[turn % 2], generate_text(turn, 3))
        for turn in range(1500)
    ]
    return long_conversation + [
        (-1, 0, None, None),
        (-1, None, "assistant", ""),
        (-1, 1, "user", "é 漢字 <|endoftext|>"),
        (None, 1, "assistant", generate_text(1, 5)),
        (None, 0, "user", generate_text(2, 5)),
        (-2, 0, "user", "Ba?"),
        (-2, 0, "user", "Ba?"),
        (-2, 0, "assistant", "De."),
        (-3, 0, "user", generate_text(3, 4000)),
        (-3, 1, "assistant", "Ki."),
        (-4, 0, "assistant", generate_text(4, 4000)),
    ]


def expected_segments(rows: list[tuple]) -> list[tuple]:
    tokenizer = Tokenizer.from_file(get_tokenizer_path())
    conversations = defaultdict(list)
    segments = []
    for conv_id, turn, role, text in rows:
        header = reference_token_ids(tokenizer, f"{role or ''}:\n")
        body = [*reference_token_ids(tokenizer, text), END]
        mask = bytes([0] * len(header) + [role == "assistant"] * len(body))
        conversations[conv_id].append(
            (turn is None, turn or 0, serialize_token_ids(header + body), mask)
        )
    for conv_id, turns in conversations.items():
        ids, mask = (
            b"".join(turn[field] for turn in sorted(turns)) for field in (2, 3)
        )
        step = LIMITS.tokens if sum(mask) <= LIMITS.loss_tokens else LIMITS.loss_tokens
        segments += [
            (conv_id, i, ids[4 * i :][: 4 * step], mask[i:][:step])
            for i in range(0, len(mask), step)
        ]
    return segments


@pytest.fixture(scope="module")
def rows():
    sample = pq.read_table(f"{get_sample_data_dir('sf0.001')}/conversations.parquet")
    rows = (
        collect_sorted_rows(sample.select(["conv_id", "turn", "role", "text"]))
        + make_edge_case_turns()
    )
    return random.Random(1).sample(rows, len(rows))


@pytest.fixture(scope="module")
def sequences(spark, rows):
    turns = tokenize_turns(
        with_conflicting_columns(create_dataframe(spark, rows, TURNS_SCHEMA)),
        get_tokenizer_path(),
        END,
    )
    return assemble_sequences(
        pack_pieces(split_conversations(turns, LIMITS), LIMITS), LIMITS.tokens, PAD
    ).collect()


def test_packing_preserves_token_order_and_loss_mask(rows, sequences):
    actual_segments = [
        (
            doc_id,
            start,
            sequence.ids[4 * offset :][: 4 * length],
            sequence.loss_mask[offset:][:length],
        )
        for sequence in sequences
        for offset, length, _, doc_id, start in sequence.segments
    ]
    assert_same_rows(actual_segments, expected_segments(rows))


def test_sequences_respect_limits_and_exclude_padding_from_loss(sequences):
    for _, ids, mask, segments in sequences:
        n_tokens = sum(segment.length for segment in segments)
        assert len(segments) <= LIMITS.segments and len(mask) == LIMITS.tokens
        assert (
            sum(mask)
            == sum(mask[:n_tokens])
            == sum(segment.loss_tokens for segment in segments)
            <= LIMITS.loss_tokens
        )
        assert ids[4 * n_tokens :] == serialize_token_ids(
            [PAD] * (LIMITS.tokens - n_tokens)
        )


def test_empty_input_returns_no_rows(spark):
    assert (
        split_conversations(
            tokenize_turns(
                create_dataframe(spark, [], TURNS_SCHEMA), get_tokenizer_path(), END
            )
        ).collect()
        == []
    )
