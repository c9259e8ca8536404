"""A prefix trie of conversations, used to find shared prefixes and measure how much a prefix cache would save.

A *node* is a distinct prefix of turns, identified by a 128-bit digest, and its *members* are the conversations that
start with it. Nodes are partitioned into shards. Each shard indexes its nodes with a minimal perfect hash, scatters
their counts into flat arrays, and aggregates them bottom-up through an array of parent slots.

This requires parents and children to be in the same shard, but a third of the trie may sit under one system prompt.
The trie is therefore split into *pieces* of bounded size, wherever the member count drops below a power of
``MAX_PIECE_LEAVES`` and after every ``MAX_PIECE_DEPTH`` turns. A first pass computes the totals of each piece. These
are propagated to the *boundary nodes*, which have children in other pieces, and a second pass includes them.
"""

import hashlib
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import batched, groupby
from operator import itemgetter
from typing import Self

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from starweave.llm.joins import skew_aware_join, split_by_key_count
from starweave.llm.perfect_hash import PerfectHash
from starweave.operators.frames import union_all
from starweave.operators.ranking import with_position, with_running_aggregates
from starweave.operators.skew import repartition_full_width, task_count
from starweave.workspace import IterationCheckpoint, materialize

# A piece has fewer nodes than the product of these two limits. They do not affect results.
MAX_PIECE_LEAVES = 64
MAX_PIECE_DEPTH = 1024
NODES_PER_SHARD = 200_000
# Maximum number of turns of one conversation to sort in a single task.
TURNS_PER_TASK = 50_000

_WORD_PATTERN = r"[^\x20\x09-\x0D]+"
_DIGEST_BYTES = 16
_IDS_PER_CHUNK = 4096
_SUBTREE_SUMS = ["n_leaves", "saved_tokens"]
_TURN_ORDER = ["turn", "role", "content"]
_RUNNING_SUMS = {"low_before": "low", "high_before": "high"}


@dataclass(frozen=True)
class PrefixTrie:
    """A conversation prefix trie. ``nodes`` has one row per node, including the root at depth 0:

    node, parent
        Digests. They depend only on the turns, so they are comparable across tries.
    conv_id, parent_conv_id
        The minimum member id of the node and of its parent. Both parent columns are null for the root.
    depth, n_convs, n_ends, n_children
        The number of turns, members, members that end at this node, and children.
    n_leaves, saved_tokens
        Totals over the subtree, including the node itself: the number of leaves, and the word count of each node's
        last turn times (n_convs - 1).

    ``endings`` is (conv_id, node): each conversation's terminal node. Identical conversations end at the same node.
    """

    nodes: DataFrame
    endings: DataFrame

    @classmethod
    def build(cls, turns: DataFrame, conversations: DataFrame | None = None) -> Self:
        """Build the trie from (conv_id, turn, role, text) rows with integer ids. Extra columns are ignored.

        A ``conv_id`` found only in ``conversations`` has no turns and ends at the root. Rows with a null id are
        dropped, and the trie is empty if there are no conversations. A null role or text is treated as empty.
        Turns are ordered by ``turn``, nulls first, then by role and the SHA-256 of the text. Duplicate rows count
        as separate turns. Texts are read once, in full, and never shuffled.
        """
        prefixes = materialize(_build_prefixes(turns, conversations))
        endings = materialize(
            prefixes.groupBy("conv_id").agg(F.max_by("node", "depth").alias("node"))
        )
        nodes = materialize(_distinct_nodes(prefixes, endings))
        n_shards = max(4 * task_count(nodes), nodes.count() // NODES_PER_SHARD)
        boundary_nodes = _aggregate_boundary_nodes(
            nodes, _accumulate_subtree_counts(nodes, n_shards).filter("node = piece")
        )
        aggregated = _accumulate_subtree_counts(
            union_all([nodes, boundary_nodes]), n_shards
        )
        count_cols = ["n_convs", "n_ends", "n_children", *_SUBTREE_SUMS]
        return cls(
            aggregated.select(
                "node", "parent", "conv_id", "parent_conv_id", "depth", *count_cols
            ),
            endings,
        )

    def with_ending_digests(self) -> DataFrame:
        """Return ``nodes`` with ``ends_sha256``, the hash of the ascending, comma-joined decimal ids that end there.

        SHA-256 cannot be computed in parallel, so a node's ids are concatenated in bounded chunks across tasks and
        the chunks are then streamed through the hash in order.
        """
        joined_ids = F.array_join(
            F.sort_array(F.collect_list("conv_id")).cast("array<string>"), ","
        )
        chunk_id = F.expr(f"conv_id div {_IDS_PER_CHUNK} AS stretch")
        chunks = self.endings.groupBy("node", chunk_id).agg(joined_ids.alias("ids"))
        sorted_chunks = repartition_full_width(chunks, "node").sortWithinPartitions(
            "node", "stretch"
        )
        digests = sorted_chunks.mapInArrow(
            _hash_chunks, "node binary, ends_sha256 string"
        )
        return self.nodes.join(digests, "node", "left").fillna(
            {"ends_sha256": hashlib.sha256().hexdigest()}
        )


def _build_prefixes(turns: DataFrame, conversations: DataFrame | None) -> DataFrame:
    """Return (conv_id, depth, node, parent, words) for every prefix of every conversation, including the empty one.

    A prefix is identified by the sum of the hashes of its numbered turns. Unlike a hash chain, running sums can be
    computed in parallel, so no single task has to process all of a very long conversation.
    """
    text = F.coalesce("text", F.lit(""))
    hashed = turns.filter("conv_id IS NOT NULL").select(
        F.col("conv_id").cast("long"),
        "turn",
        F.coalesce("role", F.lit("")).alias("role"),
        F.unhex(F.sha2(text, 256)).alias("content"),
        F.regexp_count(text, F.lit(_WORD_PATTERN)).cast("long").alias("words"),
    )
    parent_sums = {
        hash_col: F.coalesce(sum_col, F.lit(0))
        for sum_col, hash_col in _RUNNING_SUMS.items()
    }
    non_root_prefixes = _cumulative_turn_hashes(materialize(hashed)).select(
        "conv_id",
        "depth",
        _digest(
            *[
                parent_sum + F.col(hash_col)
                for hash_col, parent_sum in parent_sums.items()
            ]
        ).alias("node"),
        _digest(*parent_sums.values()).alias("parent"),
        "words",
    )
    tables = [turns] if conversations is None else [turns, conversations]
    conv_ids = union_all(
        table.select(F.col("conv_id").cast("long")) for table in tables
    )
    zero = F.lit(0).cast("long")
    roots = (
        conv_ids.dropna()
        .distinct()
        .withColumns({"depth": zero, "node": _digest(zero, zero), "words": zero})
    )
    return union_all([non_root_prefixes, roots])


def _cumulative_turn_hashes(turns: DataFrame) -> DataFrame:
    """Apply ``_hash_turns`` to materialized turns and add running sums over each conversation's preceding turns.

    Regular conversations need a single shuffle. Only very long ones are range-partitioned and sorted across tasks.
    """
    regular_turns, skewed_turns = split_by_key_count(turns, "conv_id", TURNS_PER_TASK)
    conv_window = Window.partitionBy("conv_id")
    position = F.row_number().over(conv_window.orderBy(*_TURN_ORDER)).cast("long") - 1
    preceding_window = conv_window.orderBy("depth").rowsBetween(
        Window.unboundedPreceding, -1
    )
    running_sums = {
        sum_col: F.sum(hash_col).over(preceding_window)
        for sum_col, hash_col in _RUNNING_SUMS.items()
    }
    summed = _hash_turns(regular_turns.withColumn("position", position)).withColumns(
        running_sums
    )
    if skewed_turns is None:
        return summed
    numbered = with_position(skewed_turns, ["conv_id"], _TURN_ORDER)
    return summed.unionByName(
        with_running_aggregates(
            _hash_turns(numbered), ["conv_id"], ["depth"], _RUNNING_SUMS
        )
    )


def _hash_turns(turns: DataFrame) -> DataFrame:
    """Return (conv_id, depth, words, low, high); the last two are 64-bit hashes of a turn and its ``position``."""
    turn_hash = F.sha2(F.concat_ws(":", "position", F.hex("content"), "role"), 256)
    halves = {
        "low": F.substring(turn_hash, 1, 16),
        "high": F.substring(turn_hash, 17, 16),
    }
    hash_cols = [
        F.conv(hex_digits, 16, 10).cast("decimal(24)").alias(name)
        for name, hex_digits in halves.items()
    ]
    return turns.select(
        "conv_id", (F.col("position") + 1).alias("depth"), "words", *hash_cols
    )


def _digest(*sums: Column) -> Column:
    return F.unhex(
        F.substring(F.sha2(F.concat_ws(":", *sums), 256), 1, 2 * _DIGEST_BYTES)
    )


def _distinct_nodes(prefixes: DataFrame, endings: DataFrame) -> DataFrame:
    """Return each node with its own counts, the root of its piece (``piece``) and that root's parent (``above``)."""
    occurrences = union_all(
        [
            prefixes.select("node", "conv_id"),
            endings.select("node", F.lit(True).alias("ends")),
        ]
    )
    counts = materialize(
        occurrences.groupBy("node").agg(
            F.min("conv_id").alias("first"),
            F.count("conv_id").alias("n_convs"),
            F.count("ends").alias("n_ends"),
        )
    )
    size_bucket = F.floor(F.log(float(MAX_PIECE_LEAVES), F.col("n_convs") + 0.5))
    piece_window = Window.partitionBy(
        "conv_id", F.expr(f"depth div {MAX_PIECE_DEPTH}"), size_bucket
    ).orderBy("depth")
    nodes = (
        skew_aware_join(prefixes, counts, "node", "n_convs")
        .withColumns(
            {
                "piece": F.first("node").over(piece_window),
                "above": F.first("parent").over(piece_window),
            }
        )
        .filter("conv_id = first")
        .withColumns(
            {
                "n_children": F.lit(0).cast("long"),
                "n_leaves": (F.col("n_ends") == F.col("n_convs")).cast("long"),
                "saved_tokens": (F.col("n_convs") - 1) * F.col("words"),
            }
        )
        .drop("first", "words")
    )
    parents = counts.selectExpr(
        "node AS parent", "first AS parent_conv_id", "n_convs AS n_parent_convs"
    )
    return skew_aware_join(
        materialize(nodes), parents, "parent", "n_parent_convs", "left"
    ).drop("n_parent_convs")


def _accumulate_subtree_counts(rows: DataFrame, n_shards: int) -> DataFrame:
    shards = repartition_full_width(
        rows.withColumn("shard", F.pmod(F.xxhash64("piece"), F.lit(n_shards))), "shard"
    )
    return (
        shards.groupBy("shard")
        .applyInArrow(accumulate_shard, shards.schema.toNullable())
        .drop("shard")
    )


def accumulate_shard(rows: pa.Table) -> pa.Table:
    """Sum each node's counts over its subtree within its piece. ``rows`` must contain complete pieces.

    A row with a null ``depth`` is not a node itself; its counts are added to the node it references.
    """
    nodes = rows.filter(rows["depth"].is_valid())
    digests = _digests_to_uint64(rows["node"])
    node_index = PerfectHash(digests)
    counts, row_slots = {}, node_index.slots(digests)
    for name in ("n_children", *_SUBTREE_SUMS):
        counts[name] = np.zeros(len(node_index), np.int64)
        np.add.at(counts[name], row_slots, rows[name].to_numpy())

    slots, parents, piece_roots = (
        node_index.slots(_digests_to_uint64(nodes[name]))
        for name in ("node", "parent", "piece")
    )
    parent_slot, depth = np.full((2, len(node_index)), -1)
    parent_slot[slots], depth[slots] = parents, nodes["depth"].to_numpy()
    # Measure depth from each piece's root so that pieces from anywhere in the trie share the same iterations.
    local_depth = depth[slots] - depth[piece_roots]
    order = np.argsort(local_depth, kind="stable")
    for level in reversed(
        np.split(slots[order], np.flatnonzero(np.diff(local_depth[order])) + 1)[1:]
    ):
        np.add.at(counts["n_children"], parent_slot[level], 1)
        for name in _SUBTREE_SUMS:
            np.add.at(counts[name], parent_slot[level], counts[name][level])
    return pa.table(
        {
            name: counts[name][slots] if name in counts else nodes[name]
            for name in rows.column_names
        }
    )


def _digests_to_uint64(digests: pa.ChunkedArray) -> np.ndarray:
    return np.frombuffer(
        b"".join(digests.fill_null(bytes(_DIGEST_BYTES)).to_pylist()), np.uint64
    ).reshape(-1, 2)


def _aggregate_boundary_nodes(nodes: DataFrame, piece_roots: DataFrame) -> DataFrame:
    """Return (node, piece, n_children, n_leaves, saved_tokens): the totals of the pieces under each boundary node.

    Uses pointer jumping: each iteration adds a boundary node's sums to its ``above`` ancestor and then doubles that
    distance, so even a conversation with millions of turns needs few iterations.
    """
    sums = [F.sum(name).alias(name) for name in _SUBTREE_SUMS]
    child_totals = piece_roots.groupBy(F.col("parent").alias("node")).agg(
        F.count("*").alias("n_children"), *sums
    )
    checkpoint = IterationCheckpoint()
    boundary_nodes = checkpoint.replace(
        child_totals.join(nodes.select("node", "piece", "above"), "node")
    )
    while not (active := boundary_nodes.filter("above IS NOT NULL")).isEmpty():
        totals = boundary_nodes.select("node", *_SUBTREE_SUMS).union(
            active.select("above", *_SUBTREE_SUMS)
        )
        jumps = active.select("node", "above").join(
            active.selectExpr("node AS above", "above AS next"), "above"
        )
        parts = [
            totals,
            boundary_nodes.select("node", "piece", "n_children"),
            jumps.selectExpr("node", "next AS above"),
        ]
        passthrough_cols = [
            F.max(name).alias(name) for name in ("piece", "n_children", "above")
        ]
        boundary_nodes = checkpoint.replace(
            union_all(parts).groupBy("node").agg(*sums, *passthrough_cols)
        )
    return boundary_nodes.drop("above")


def _hash_chunks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    def iter_digests() -> Iterator[dict]:
        rows = (
            row
            for batch in batches
            for row in zip(batch["node"].to_pylist(), batch["ids"].to_pylist())
        )
        for node, chunks in groupby(rows, itemgetter(0)):
            digest = hashlib.sha256()
            for i, (_, ids) in enumerate(chunks):
                digest.update((f",{ids}" if i else ids).encode())
            yield {"node": node, "ends_sha256": digest.hexdigest()}

    for rows in batched(iter_digests(), 10_000):
        yield pa.RecordBatch.from_pylist(list(rows))
