"""Block-partitioned ALS half-steps that shuffle only factor vectors, once per rating block that needs them.

The ratings are cached twice, partitioned by user and by business. Each block solves for its own ids and sends one
message to each block of the other kind. Sender and receiver both know which ids a message covers, so it carries the
factor values without their ids.

The ratings of a *hot* (skewed) id are partitioned by the opposite id, so no single task holds them all. Its partial
least-squares systems are sent instead of a vector, and each receiver sums and solves them.

*Vectors* are a table (idx, n_ratings, features) for the ids of one kind.
"""

import math
import sys
from collections.abc import Callable, Iterator, Mapping, Sequence
from contextlib import contextmanager
from dataclasses import dataclass
from itertools import batched, pairwise
from types import SimpleNamespace

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame, GroupedData, SparkSession
from pyspark.sql import functions as F

from starweave.models import alternating
from starweave.models.factors import AlsSettings
from starweave.operators.matrix import other_kind
from starweave.operators.ratings import BUSINESS, USER
from starweave.session import rebind_to_session, create_child_session
from starweave.workspace import IterationCheckpoint

# Pickle this module by value so that executors don't need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# A block of this many ratings takes about 70 MB of cache. Fewer blocks mean fewer shuffled copies of each vector.
BLOCK_RATINGS = 7_000_000
# Solving is cheap compared with shuffling, so ratings that fit in fewer blocks are not spread across every core.
CORES_PER_BLOCK = 3
# Maximum number of ids whose linear systems a task holds in memory at once.
IDS_PER_PASS = 16_384

# Per id: ids, degrees and bounds (offsets of its ratings). Per rating: picks (index into the distinct stars) and slots
# (index of the opposite id's vector among the received vectors, with hot_others last). routes lists the ids for each
# outgoing message, delimited by route_bounds. picks uses as many bytes per entry as the number of distinct stars needs.
_BLOCK_ARRAYS = {
    "ids": np.int64,
    "degrees": np.int64,
    "bounds": np.int32,
    "stars": np.float64,
    "picks": np.uint8,
    "slots": np.int32,
    "hot_others": np.int64,
    "routes": np.int32,
    "route_bounds": np.int32,
}
_BLOCKS_SCHEMA = ", ".join(["block int", *[f"{name} binary" for name in _BLOCK_ARRAYS]])
_MESSAGES_SCHEMA = "block int, sender int, vectors binary, gram binary, hot_ids binary, hot_systems binary"
_VECTORS_SCHEMA = "idx bigint, n_ratings bigint, features array<double>, squares double"

_SPARK_CONF = {
    # The block layout already determines partition sizes and handles skew, so AQE is not needed.
    "spark.sql.adaptive.enabled": "false",
    "spark.sql.artifact.isolation.enabled": "false",
    # Messages are read once, so delete their shuffle files when the job ends instead of waiting for garbage collection.
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true",
}


@dataclass(frozen=True)
class RatingBlocks:
    """Cached rating blocks of each kind, in a dedicated ``session``. Ids with over ``hot_from`` ratings are hot."""

    session: SparkSession
    blocks: dict[str, DataFrame]
    n_blocks: int
    hot_from: int
    largest_degree: Mapping[str, int]

    def half_steps(
        self, vectors: DataFrame, kinds: Sequence[str], settings: AlsSettings
    ) -> DataFrame:
        """Solve for each of ``kinds`` in order, in a single job, and return the final vectors.

        ``squares`` is the sum of squared errors over an id's ratings. It is null for a hot id, because no single task
        sees all of its ratings.
        """
        solver = _BlockSolver(
            self.n_blocks,
            self.hot_from,
            settings.rank,
            settings.penalty,
            settings.implicit,
        )

        def cogroup_with_blocks(
            kind: str, rows: GroupedData, func: Callable, schema: str
        ) -> DataFrame:
            blocks = self.blocks[kind].toDF(*self.blocks[kind].columns).groupBy("block")
            return blocks.cogroup(rows).applyInArrow(
                lambda key, block, inputs: func(key, block, inputs), schema
            )

        initial = self._at_home(
            rebind_to_session(
                vectors.select("idx", "n_ratings", "features"), self.session
            )
        )
        messages = cogroup_with_blocks(
            other_kind(kinds[0]), initial, solver.send, _MESSAGES_SCHEMA
        )
        for kind in kinds[:-1]:
            messages = cogroup_with_blocks(
                kind, self._by_block(messages), solver.solve_and_send, _MESSAGES_SCHEMA
            )
        solved = cogroup_with_blocks(
            kinds[-1], self._by_block(messages), solver.solve_and_list, _VECTORS_SCHEMA
        )
        if self.largest_degree[kinds[-1]] <= self.hot_from:
            return solved
        is_hot = F.col("n_ratings") > self.hot_from
        hot_vectors = self._at_home(solved.filter(is_hot)).applyInArrow(
            lambda rows: solver.finish_hot(rows), _VECTORS_SCHEMA
        )
        return solved.filter(~is_hot).union(hot_vectors)

    def alternate(
        self, initial_users: DataFrame, settings: AlsSettings
    ) -> tuple[DataFrame, DataFrame]:
        """Run ALS and return checkpointed business vectors and lazy user vectors, in the input's session."""
        spark = initial_users.sparkSession
        vectors = initial_users
        checkpoint = IterationCheckpoint()
        for kinds in batched(
            [BUSINESS, *[USER, BUSINESS] * (settings.iterations - 1)],
            alternating.STEPS_PER_JOB,
        ):
            vectors = checkpoint.replace(
                self.half_steps(vectors, kinds, settings).drop("squares")
            )
        return rebind_to_session(vectors, spark), rebind_to_session(
            self.half_steps(vectors, [USER], settings), spark
        )

    def _at_home(self, vectors: DataFrame) -> GroupedData:
        return self._by_block(
            vectors.withColumn("block", (F.col("idx") % self.n_blocks).cast("int"))
        )

    def _by_block(self, rows: DataFrame) -> GroupedData:
        return rows.repartitionById(self.n_blocks, "block").groupBy("block")


@contextmanager
def rating_blocks(
    ratings: DataFrame, largest_degree: Mapping[str, int]
) -> Iterator[RatingBlocks]:
    """Partition the ratings into blocks and cache them for the duration of the context.

    ``ratings`` has columns (user, business, stars, user_degree, business_degree), with dense integer ids.
    """
    n_ratings = ratings.count()
    cores = ratings.sparkSession.sparkContext.defaultParallelism
    target_parallelism = min(
        cores // CORES_PER_BLOCK, math.ceil(n_ratings / alternating.LANE_ROWS)
    )
    n_blocks = max(2, target_parallelism, math.ceil(n_ratings / BLOCK_RATINGS))
    # A hot id sends a partial system from every block to every block, and these must not outnumber its ratings.
    hot_threshold = max(alternating.LANE_ROWS, n_blocks**2)
    session = create_child_session(ratings.sparkSession, _SPARK_CONF)
    ratings = rebind_to_session(ratings, session)

    def build_blocks(kind: str) -> DataFrame:
        other = other_kind(kind)
        block = F.expr(
            f"int(IF({kind}_degree > {hot_threshold}, `{other}`, `{kind}`) % {n_blocks})"
        ).alias("block")
        rows = ratings.select(
            block,
            kind,
            other,
            "stars",
            f"{kind}_degree",
            F.col(f"{other}_degree") > hot_threshold,
        )
        grouped = rows.repartitionById(n_blocks, "block").groupBy("block")
        packed = grouped.applyInArrow(
            lambda table: _pack_block(table, n_blocks, hot_threshold), _BLOCKS_SCHEMA
        )
        return packed.repartitionById(n_blocks, "block").sortWithinPartitions("block")

    blocks = {kind: build_blocks(kind).persist() for kind in (USER, BUSINESS)}
    try:
        yield RatingBlocks(session, blocks, n_blocks, hot_threshold, largest_degree)
    finally:
        for cached in blocks.values():
            cached.unpersist()


def _pack_block(ratings: pa.Table, n_blocks: int, hot_threshold: int) -> pa.Table:
    """Serialize one block's ratings into a row of ``_BLOCK_ARRAYS``, independently of the input row order."""
    order = np.lexsort([ratings.column(index).to_numpy() for index in (3, 2, 1)])

    def sorted_column(index: int) -> np.ndarray:
        values = ratings.column(index).to_numpy()
        return (
            values.astype(np.int32)
            if values.dtype == np.int64 and values.max() < 2**31
            else values
        )[order]

    stars = np.unique(sorted_column(3))
    star_indices = np.searchsorted(stars, sorted_column(3)).astype(
        np.min_scalar_type(len(stars))
    )
    own = sorted_column(1)
    other = sorted_column(2)
    other_is_hot = sorted_column(5)
    bounds = np.append(np.flatnonzero(np.diff(own, prepend=-1)), len(own))
    ids = own[bounds[:-1]]
    degrees = sorted_column(4)[bounds[:-1]]
    counts = np.diff(bounds)
    span = np.int64(other.max()) + 1
    routes = np.where(other_is_hot, own, other) % n_blocks * np.int64(
        len(ids)
    ) + np.arange(len(ids)).repeat(counts)
    routes = _dedupe_sorted(routes[(degrees <= hot_threshold).repeat(counts)])
    source_keys = np.where(other_is_hot, n_blocks, other % n_blocks) * span + other
    distinct_keys = _dedupe_sorted(source_keys)
    arrays = {
        "ids": ids,
        "degrees": degrees,
        "bounds": bounds,
        "stars": stars,
        "picks": star_indices.view(np.uint8),
        "slots": np.searchsorted(distinct_keys, source_keys),
        "hot_others": distinct_keys[distinct_keys >= n_blocks * span] % span,
        "routes": routes % len(ids),
        "route_bounds": np.searchsorted(routes, np.arange(n_blocks + 1) * len(ids)),
    }
    packed = {
        name: [arrays[name].astype(dtype).tobytes()]
        for name, dtype in _BLOCK_ARRAYS.items()
    }
    return pa.table({"block": ratings["block"][:1], **packed})


def _dedupe_sorted(values: np.ndarray) -> np.ndarray:
    values = np.sort(values)
    return values[np.diff(values, prepend=-1) > 0]


@dataclass(frozen=True)
class _BlockSolver:
    """Executor-side solver for one block. A *system* is an augmented matrix: the right-hand side is its last column."""

    n_blocks: int
    hot_from: int
    rank: int
    penalty: float
    implicit: bool

    def send(self, key: tuple, block: pa.Table, vectors: pa.Table) -> pa.Table:
        """Build messages from existing vectors. A hot id's vector is sent as a system with an identity matrix."""
        vectors = vectors.sort_by("idx")
        features = _features(vectors).reshape(-1, self.rank)
        is_hot = vectors["n_ratings"].to_numpy() > self.hot_from
        systems = np.tile(np.eye(self.rank, self.rank + 1), (is_hot.sum(), 1, 1))
        systems[:, :, -1] = features[is_hot]
        block = _unpack_block(block)
        local_vectors = np.zeros((len(block.ids), self.rank))
        local_vectors[block.degrees <= self.hot_from] = features[~is_hot]
        return self._parcels(
            key, block, local_vectors, vectors["idx"].to_numpy()[is_hot], systems
        )

    def solve_and_send(
        self, key: tuple, block: pa.Table, messages: pa.Table
    ) -> pa.Table:
        block = _unpack_block(block)
        vectors, hot_systems = self._solve(block, *self._received(block, messages))
        return self._parcels(
            key, block, vectors, block.ids[block.degrees > self.hot_from], hot_systems
        )

    def solve_and_list(self, _: tuple, block: pa.Table, messages: pa.Table) -> pa.Table:
        """Solve for the block's vectors. For a hot id, ``features`` holds a partial system until ``finish_hot``."""
        block = _unpack_block(block)
        fixed_vectors, gram = self._received(block, messages)
        (vectors, hot_systems), is_hot = (
            self._solve(block, fixed_vectors, gram),
            block.degrees > self.hot_from,
        )
        errors = block.stars[block.picks]
        for i in range(self.rank):
            errors -= (
                vectors[:, i].repeat(np.diff(block.bounds))
                * fixed_vectors[block.slots, i]
            )
        squares = np.add.reduceat(errors * errors, block.bounds[:-1])
        solved = _listed(
            block.ids[~is_hot],
            block.degrees[~is_hot],
            vectors[~is_hot],
            squares[~is_hot],
        )
        return pa.concat_tables(
            [solved, _listed(block.ids[is_hot], block.degrees[is_hot], hot_systems)]
        )

    def finish_hot(self, parts: pa.Table) -> pa.Table:
        ids, first_indices, solved = self._solve_parts(
            parts["idx"].to_numpy(), _features(parts)
        )
        return _listed(ids, parts["n_ratings"].to_numpy()[first_indices], solved)

    def _received(
        self, block: SimpleNamespace, messages: pa.Table
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the vectors indexed by the block's slots, and the Gram matrix V^T V of all vectors of their kind."""
        rank = self.rank
        messages = pa.concat_tables(
            [
                messages[:0],
                *[messages.slice(i, 1) for i in np.argsort(messages["sender"])],
            ]
        )
        hot_ids, _, hot_vectors = self._solve_parts(
            _binary_column_to_numpy(messages, "hot_ids", np.int64),
            _binary_column_to_numpy(messages, "hot_systems"),
        )
        received = [
            np.frombuffer(value.as_buffer()).reshape(-1, rank)
            for value in messages["vectors"]
        ]
        fixed_vectors = np.concatenate(
            [*received, hot_vectors[np.searchsorted(hot_ids, block.hot_others)]]
        )
        return (
            fixed_vectors,
            _binary_column_to_numpy(messages, "gram")
            .reshape(-1, rank, rank)
            .sum(axis=0)
            + hot_vectors.T @ hot_vectors,
        )

    def _solve(
        self, block: SimpleNamespace, fixed_vectors: np.ndarray, gram: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Solve as in ``alternating.least_squares``. Return the vectors (0 for hot ids) and the hot ids' systems."""
        rank = self.rank
        vectors = np.zeros((len(block.ids), rank))
        hot_systems = [np.zeros((0, rank, rank + 1))]
        for offset in range(0, len(block.ids), IDS_PER_PASS):
            id_slice = slice(offset, offset + IDS_PER_PASS)
            bounds = block.bounds[offset : offset + IDS_PER_PASS + 1]
            rating_slice = slice(bounds[0], bounds[-1])
            starts = bounds[:-1] - bounds[0]
            counts = np.diff(bounds)
            factors = np.ascontiguousarray(
                fixed_vectors.take(block.slots[rating_slice], axis=0).T
            )
            stars = block.stars[block.picks[rating_slice]]
            systems = np.empty((len(counts), rank, rank + 1), order="F")
            for i in range(rank):
                weighted = factors[i] * stars if self.implicit else factors[i]
                for j in range(i, rank):
                    systems[:, i, j] = systems[:, j, i] = np.add.reduceat(
                        weighted * factors[j], starts
                    )
                systems[:, i, i] += self.penalty * counts
                systems[:, i, rank] = np.add.reduceat(
                    factors[i] * (1 + stars if self.implicit else stars), starts
                )
            if self.implicit:
                # Split the Gram term across a hot id's partial systems in proportion to their rating counts.
                systems[:, :, :rank] += (
                    gram * (counts / block.degrees[id_slice])[:, None, None]
                )
            is_hot = block.degrees[id_slice] > self.hot_from
            hot_systems.append(systems[is_hot])
            vectors[id_slice] = np.where(
                is_hot[:, None], 0.0, _solve_gauss_jordan(systems)
            )
        return vectors, np.concatenate(hot_systems)

    def _solve_parts(
        self, part_ids: np.ndarray, parts: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Sum and solve the partial systems per id. Return the distinct ids, their first indices and the solutions."""
        ids, first_indices, inverse = np.unique(
            part_ids, return_index=True, return_inverse=True
        )
        systems = np.zeros((len(ids), self.rank, self.rank + 1))
        np.add.at(systems, inverse, parts.reshape(-1, self.rank, self.rank + 1))
        return ids, first_indices, _solve_gauss_jordan(systems)

    def _parcels(
        self,
        key: tuple,
        block: SimpleNamespace,
        vectors: np.ndarray,
        hot_ids: np.ndarray,
        hot_systems: np.ndarray,
    ) -> pa.Table:
        bounds = block.route_bounds if len(block.ids) else [0] * (self.n_blocks + 1)
        shared_payload = {
            "gram": vectors.T @ vectors,
            "hot_ids": hot_ids,
            "hot_systems": hot_systems,
        }
        return pa.table(
            {
                "block": np.arange(self.n_blocks, dtype=np.int32),
                "sender": pa.repeat(key[0], self.n_blocks),
                "vectors": [
                    vectors.take(block.routes[start:end], axis=0).tobytes()
                    for start, end in pairwise(bounds)
                ],
                **{
                    name: [values.tobytes()] * self.n_blocks
                    for name, values in shared_payload.items()
                },
            }
        )


def _solve_gauss_jordan(systems: np.ndarray) -> np.ndarray:
    """Solve in place by Gauss-Jordan elimination, which needs no pivoting as the matrices are positive definite."""
    for pivot in range(systems.shape[1]):
        row_tail = systems[:, pivot, pivot + 1 :]
        divisor = systems[:, pivot, pivot, None]
        ratios = np.divide(
            row_tail, divisor, out=np.zeros_like(row_tail), where=divisor != 0
        )
        for row in range(systems.shape[1]):
            systems[:, row, pivot + 1 :] -= systems[:, row, pivot, None] * ratios
        row_tail[:] = ratios
    return systems[:, :, -1]


def _unpack_block(block: pa.Table) -> SimpleNamespace:
    arrays = SimpleNamespace(
        **{
            name: _binary_column_to_numpy(block, name, dtype)
            for name, dtype in _BLOCK_ARRAYS.items()
        }
    )
    arrays.picks = arrays.picks.view(np.min_scalar_type(len(arrays.stars)))
    return arrays


def _binary_column_to_numpy(
    table: pa.Table, column: str, kind: type = np.float64
) -> np.ndarray:
    return np.frombuffer(b"".join(value.as_buffer() for value in table[column]), kind)


def _features(vectors: pa.Table) -> np.ndarray:
    return vectors["features"].combine_chunks().flatten().to_numpy()


def _listed(
    ids: np.ndarray,
    degrees: np.ndarray,
    values: np.ndarray,
    squares: np.ndarray | None = None,
) -> pa.Table:
    offsets = np.arange(len(ids) + 1, dtype=np.int32) * math.prod(values.shape[1:])
    features = pa.ListArray.from_arrays(offsets, values.ravel())
    squares = pa.nulls(len(ids), pa.float64()) if squares is None else squares
    return pa.table(
        {"idx": ids, "n_ratings": degrees, "features": features, "squares": squares}
    )
