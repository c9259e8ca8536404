"""Pack examples into training sequences subject to three limits: tokens, segments and loss tokens.

This is vector bin packing, solved with the dot-product heuristic (Panigrahy et al., 2011): among the pieces that
still fit, the open sequence takes the one whose demand has the largest dot product with its remaining capacity.
A sequence with little loss-token capacity left thus prefers long prompts with short answers, and vice versa.
"""

from collections import deque
from dataclasses import dataclass
from itertools import islice

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from starweave.llm.tokenization import ID_BYTES
from starweave.operators.skew import repartition_full_width
from starweave.workspace import materialize

_PLACEMENT_COLUMNS = ["sequence_id", "offset", "skipped", "kept"]
# Sequences at or above this fill ratio are not worth re-splitting.
_MIN_FILL_RATIO = 0.98


@dataclass(frozen=True)
class SequenceLimits:
    """Capacity limits for a single sequence."""

    tokens: int = 2048
    segments: int = 128
    loss_tokens: int = 2048

    def __post_init__(self):
        if min(self.tokens, self.segments, self.loss_tokens) < 1:
            raise ValueError("every limit must be at least 1")

    def piece_length(self, loss_tokens: Column) -> Column:
        """Return the length at which to split an example with the given ``loss_tokens`` so that each piece fits."""
        return F.when(loss_tokens <= self.loss_tokens, self.tokens).otherwise(
            min(self.tokens, self.loss_tokens)
        )


def split_examples(
    examples: DataFrame, limits: SequenceLimits = SequenceLimits()
) -> DataFrame:
    """Split (doc_id, ids) rows into pieces of (doc_id, start, length, loss_tokens, doc_tokens, ids, loss_mask).

    The first ``prompt_tokens`` tokens of an example are masked from the loss; if that column is missing or null,
    none are. An example that fits in a sequence is not split. A longer one is split into consecutive pieces that
    fit, so each token belongs to exactly one piece. An example without tokens produces no pieces.
    """
    prompt_tokens = (
        F.coalesce("prompt_tokens", F.lit(0))
        if "prompt_tokens" in examples.columns
        else F.lit(0)
    )
    token_count = (F.length("ids") / ID_BYTES).cast("long")
    non_empty = examples.select(
        "doc_id", "ids", token_count.alias("doc_tokens"), prompt_tokens.alias("prompt")
    ).filter("doc_tokens > 0")
    step = limits.piece_length(F.col("doc_tokens") - F.col("prompt"))
    piece_array = F.transform(
        F.sequence(F.lit(0), F.col("doc_tokens") - 1, step),
        lambda start: F.struct(
            start.alias("start"),
            F.substring(
                "ids", (start * ID_BYTES + 1).cast("int"), step * ID_BYTES
            ).alias("ids"),
        ),
    )
    pieces = non_empty.select(
        "doc_id", "doc_tokens", "prompt", F.inline(piece_array)
    ).withColumn("length", token_count)
    loss_tokens = F.least(
        "length",
        F.greatest(F.col("start") + F.col("length") - F.col("prompt"), F.lit(0)),
    )
    pieces = pieces.select(
        "doc_id",
        "start",
        "length",
        loss_tokens.alias("loss_tokens"),
        "doc_tokens",
        "ids",
    )
    return pieces.withColumn("loss_mask", loss_mask("length", "loss_tokens"))


def loss_mask(length_col: str, loss_tokens_col: str) -> Column:
    """Build a mask of ``length_col`` bytes, one per token: 1 for the last ``loss_tokens_col`` tokens, otherwise 0."""
    n_masked, n_unmasked = (
        size.cast("int")
        for size in (F.col(length_col) - F.col(loss_tokens_col), F.col(loss_tokens_col))
    )
    return F.concat(
        F.repeat(F.lit("\0"), n_masked), F.repeat(F.lit("\1"), n_unmasked)
    ).cast("binary")


def concat_binary(array_col: str) -> Column:
    """Concatenate an array of binary values."""
    return F.aggregate(array_col, F.lit(b""), lambda acc, x: F.concat(acc, x))


def pack_pieces(
    pieces: DataFrame,
    limits: SequenceLimits = SequenceLimits(),
    pool_size: int = 4096,
    recut_up_to: int = 0,
) -> DataFrame:
    """Add ``sequence_id`` and ``offset`` to the pieces produced by ``split_examples`` with the same limits.

    Packing uses only ``doc_id``, ``start``, ``length`` and ``loss_tokens``. Other columns go through one shuffle, so
    drop the ids and masks first if you only need the packing plan. The pieces of a sequence are contiguous from
    offset 0. Sequence ids are unique but not consecutive. Existing ``sequence_id`` and ``offset`` columns are replaced.

    Pieces are distributed evenly into pools of about ``pool_size``, regardless of ``doc_id``, and each pool is packed
    independently. Duplicate rows and null doc ids get no special treatment. Ties go to the smallest ``doc_id``.
    The pool assignment is materialized, so a retried task produces the same sequences.

    Short pieces reach a sequence's segment limit long before its token limit. If the trainer accepts any power-of-two
    length, such sequences can be re-split to one and need no padding. This applies only where no piece is longer than
    ``recut_up_to`` and all tokens are loss tokens, so instructions are never re-split. ``ids`` and ``loss_mask`` are
    sliced to match.
    """
    materialized = materialize(
        pieces.drop("sequence_id", "offset").select(
            F.struct("*").alias("piece"),
            F.monotonically_increasing_id().alias("serial"),
        )
    )
    n_pools = max(1, -(-materialized.count() // pool_size))
    capacity = np.array([limits.tokens, limits.segments, limits.loss_tokens])

    def pack_pool(pool: pa.Table) -> pa.Table:
        flattened = pool.flatten()
        order = pc.sort_indices(
            flattened,
            [(key, "ascending") for key in ("piece.doc_id", "piece.start", "serial")],
        )
        lengths, loss_tokens = (
            flattened[f"piece.{name}"].take(order).to_numpy()
            for name in ("length", "loss_tokens")
        )
        sequences, offsets = dot_product_packing(
            np.array([lengths, np.ones_like(lengths), loss_tokens]), capacity
        )
        placements = np.array(
            [
                np.arange(len(lengths)),
                sequences,
                offsets,
                np.zeros_like(lengths),
                lengths,
            ]
        )
        piece_indices, sequences, *slice_columns = _resplit_underfilled(
            placements, (lengths <= recut_up_to) & (loss_tokens == lengths), limits
        )
        sequence_ids = sequences * n_pools + pool["pool"][0].as_py()
        return pa.table(
            [
                pool["piece"].take(order.take(piece_indices)),
                sequence_ids,
                *slice_columns,
            ],
            ["piece", *_PLACEMENT_COLUMNS],
        )

    schema = StructType(
        [
            materialized.schema["piece"],
            *(StructField(name, LongType()) for name in _PLACEMENT_COLUMNS),
        ]
    ).toNullable()
    pools = repartition_full_width(
        materialized.withColumn("pool", F.pmod(F.xxhash64("serial"), F.lit(n_pools))),
        "pool",
    ).groupBy("pool")
    slice_start = F.col("skipped").cast("int")
    slice_length = F.col("kept").cast("int")
    sliced_fields = {
        "start": F.col("piece.start") + slice_start,
        "length": F.col("kept"),
        "loss_tokens": F.least("piece.loss_tokens", slice_length),
        "ids": F.substring(
            "piece.ids", slice_start * ID_BYTES + 1, slice_length * ID_BYTES
        ),
        "loss_mask": F.substring("piece.loss_mask", slice_start + 1, slice_length),
    }
    output_columns = [
        sliced_fields.get(name, F.col("piece")[name]).alias(name)
        for name in materialized.schema["piece"].dataType.names
    ]
    return pools.applyInArrow(pack_pool, schema).select(
        *output_columns, "sequence_id", "offset"
    )


def _resplit_underfilled(
    placements: np.ndarray, is_splittable: np.ndarray, limits: SequenceLimits
) -> np.ndarray:
    """Repack underfilled sequences of short pieces to power-of-two lengths, carrying overflow into the next sequence.

    ``placements`` has one column per piece: piece index, sequence, offset, slice start (``skipped``) and slice
    length (``kept``).
    """
    _, sequences, offsets, _, lengths = placements
    needs_resplit = (np.bincount(sequences, ~is_splittable) == 0) & (
        np.bincount(sequences, lengths) < _MIN_FILL_RATIO * limits.tokens
    )
    sorted_placements = placements[:, np.lexsort((offsets, sequences))]
    pending = deque(
        sorted_placements[:, needs_resplit[sorted_placements[1]]][[0, 3, 4]].T.tolist()
    )
    placed = placements[:, ~needs_resplit[sequences]].T.tolist()
    sequence = sequences.max()
    while pending:
        max_length = min(
            sum(
                slice_length for _, _, slice_length in islice(pending, limits.segments)
            ),
            limits.tokens,
            limits.loss_tokens,
        )
        sequence = sequence + 1
        offset = 0
        target_length = 1 << max_length.bit_length() - 1
        while offset < target_length:
            piece_index, slice_start, length = pending.popleft()
            slice_length = min(length, target_length - offset)
            placed.append([piece_index, sequence, offset, slice_start, slice_length])
            offset += slice_length
            if slice_length < length:
                pending.appendleft(
                    [piece_index, slice_start + slice_length, length - slice_length]
                )
    return np.array(placed, np.int64).T


def assemble_sequences(
    packed: DataFrame, pad_to: int = 0, pad_id: int = 0
) -> DataFrame:
    """Build (sequence_id, ids, loss_mask, segments) training rows from packed pieces that include ids and masks.

    ``segments`` lists (offset, length, loss_tokens, doc_id, start) in offset order. Sequences shorter than ``pad_to``
    tokens are padded with ``pad_id``, and the padding is masked from the loss. Longer ones are never truncated.
    """
    piece = F.struct(
        "offset", "length", "loss_tokens", "doc_id", "start", "ids", "loss_mask"
    )
    sequences = packed.groupBy("sequence_id").agg(
        F.sort_array(F.collect_list(piece)).alias("pieces"),
        F.greatest(F.sum("length"), F.lit(pad_to)).cast("int").alias("size"),
    )
    pad_bytes = F.lit(pad_id.to_bytes(ID_BYTES, "little"))
    return sequences.select(
        "sequence_id",
        F.rpad(concat_binary("pieces.ids"), F.col("size") * ID_BYTES, pad_bytes).alias(
            "ids"
        ),
        F.rpad(concat_binary("pieces.loss_mask"), F.col("size"), F.lit(b"\0")).alias(
            "loss_mask"
        ),
        F.transform("pieces", lambda piece: piece.dropFields("ids", "loss_mask")).alias(
            "segments"
        ),
    )


def dot_product_packing(
    demands: np.ndarray, capacity: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return each item's bin and its offset within that bin, measured in the first resource.

    ``demands`` has one row per resource and one column per item. Resources are normalised by ``capacity`` and
    weighted by their total demand, so the scarcest resource has the most weight.
    """
    if (demands > capacity[:, None]).any():
        raise ValueError("a piece exceeds the limits of a sequence")
    normalized_demands = demands / capacity[:, None]
    weighted_demands = (
        normalized_demands * (normalized_demands.sum(axis=1) / capacity)[:, None]
    )
    bins, offsets = np.zeros((2, demands.shape[1]), np.int64)
    unassigned = np.ones(demands.shape[1], bool)
    remaining_capacity = capacity
    current_bin = 0
    for _ in range(demands.shape[1]):
        fits = unassigned & (demands <= remaining_capacity[:, None]).all(axis=0)
        if not fits.any():
            fits = unassigned
            remaining_capacity = capacity
            current_bin = current_bin + 1
        item = np.where(fits, remaining_capacity @ weighted_demands, -1).argmax()
        bins[item], offsets[item], unassigned[item] = (
            current_bin,
            capacity[0] - remaining_capacity[0],
            False,
        )
        remaining_capacity = remaining_capacity - demands[:, item]
    return bins, offsets
