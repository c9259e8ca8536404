"""Convert multi-turn conversations into pieces for ``packing.pack_pieces``, with loss only on model responses."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starweave.llm.joins import skew_aware_join
from starweave.llm.packing import SequenceLimits, concat_binary, loss_mask
from starweave.llm.tokenization import ID_BYTES, token_ids
from starweave.operators.ranking import with_running_aggregates
from starweave.workspace import materialize


def tokenize_turns(
    turns: DataFrame,
    tokenizer_file: str,
    eos_id: int,
    loss_roles: Sequence[str] = ("assistant",),
    header: str = "%s:\n",
) -> DataFrame:
    """Tokenize (conv_id, turn, role, text) rows into (doc_id, turn, ids, prompt_tokens); ``doc_id`` is ``conv_id``.

    Each turn is encoded as ``header`` formatted with its role, followed by its text and ``eos_id``. For roles in
    ``loss_roles``, all tokens after the header contribute to the loss. A null role or text is treated as empty.
    """
    role = F.coalesce("role", F.lit(""))
    encoded = turns.select(
        F.col("conv_id").alias("doc_id"),
        "turn",
        role.isin(list(loss_roles)).alias("bears_loss"),
        token_ids(F.format_string(header, role), tokenizer_file).alias("header"),
        token_ids(F.col("text"), tokenizer_file).alias("text"),
    )
    ids = F.concat("header", "text", F.lit(eos_id.to_bytes(ID_BYTES, "little")))
    prompt_tokens = (
        F.length(F.when(F.col("bears_loss"), F.col("header")).otherwise(ids)) / ID_BYTES
    )
    return encoded.select(
        "doc_id",
        "turn",
        ids.alias("ids"),
        prompt_tokens.cast("long").alias("prompt_tokens"),
    )


def split_conversations(
    turns: DataFrame, limits: SequenceLimits = SequenceLimits()
) -> DataFrame:
    """Split the output of ``tokenize_turns`` into pieces, using the schema and rules of ``packing.split_examples``.

    Turns with the same ``doc_id``, including null, form one example. They are ordered by ``turn``, nulls last, with
    ties broken by token ids. Duplicate rows are retained, and empty input produces no pieces.

    Turn offsets are computed with running totals and turns are grouped by piece, so no task has to hold an entire
    long conversation.
    """
    non_empty_turns = materialize(
        turns.filter(F.length("ids") > 0).select(
            F.struct("doc_id").alias("conversation"),
            "turn",
            "ids",
            (F.length("ids") / ID_BYTES).cast("long").alias("size"),
            F.col("prompt_tokens").alias("prompt"),
        )
    )
    totals = non_empty_turns.groupBy("conversation").agg(
        F.count("*").alias("n_turns"),
        F.sum("size").alias("doc_tokens"),
        limits.piece_length(F.sum(F.col("size") - F.col("prompt"))).alias("step"),
    )
    with_offsets = with_running_aggregates(
        non_empty_turns,
        ["conversation"],
        [F.asc_nulls_last("turn"), "ids", "prompt"],
        {"before": "size"},
    )
    with_offsets = skew_aware_join(
        materialize(with_offsets.fillna({"before": 0})),
        materialize(totals),
        "conversation",
        "n_turns",
    )
    segment = F.struct(
        "before", "ids", loss_mask("length", "loss_tokens").alias("loss_mask")
    )
    return (
        _split_turns_by_piece(with_offsets)
        .groupBy("conversation", "start", "doc_tokens")
        .agg(
            F.sum("length").alias("length"),
            F.sum("loss_tokens").alias("loss_tokens"),
            F.sort_array(F.collect_list(segment)).alias("parts"),
        )
        .withColumns(
            {name: concat_binary(f"parts.{name}") for name in ("ids", "loss_mask")}
        )
        .select(
            "conversation.doc_id",
            "start",
            "length",
            "loss_tokens",
            "doc_tokens",
            "ids",
            "loss_mask",
        )
    )


def _split_turns_by_piece(turns: DataFrame) -> DataFrame:
    """Explode each turn into one row per piece it overlaps, with the token ids that fall within that piece."""
    offset = F.col("before")
    size = F.col("size")
    step = F.col("step")

    def build_segment(piece_start):
        start = F.greatest(piece_start - offset, F.lit(0))
        stop = F.least(piece_start + step - offset, size)
        return F.struct(
            piece_start.alias("start"),
            (stop - start).alias("length"),
            F.greatest(stop - F.greatest(start, "prompt"), F.lit(0)).alias(
                "loss_tokens"
            ),
            F.substring(
                "ids",
                (start * ID_BYTES + 1).cast("int"),
                ((stop - start) * ID_BYTES).cast("int"),
            ).alias("ids"),
        )

    segments = F.transform(
        F.sequence(offset - offset % step, offset + size - 1, step), build_segment
    )
    return turns.select("conversation", "doc_tokens", "before", F.inline(segments))
