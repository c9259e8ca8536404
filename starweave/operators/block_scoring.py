"""Executor-side step of a profile search: score a batch of queries against one block of candidates by matrix products.

See ``operators.profile_index`` for the terminology.
"""

import sys
from collections.abc import Callable, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle

from starweave.functions.numeric import EPSILON

# Pickle this module by value so that executors don't need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Sentinel token whose entry carries each candidate's ``via_value``. Real tokens are never negative.
PRESENCE = -1

RUNS_SCHEMA = (
    "via long, query long, summed long, wanted long, tier int, block long, "
    "place long, n long, total double, weight double, "
    "first_grade double, first_entity long, grade double, entity_2 long, via_value double, similarity double"
)

# Queries and tokens are processed in chunks, which bounds the dense arrays however sparse the profiles are.
_MAX_CHUNK_CELLS = 1 << 17
_PANEL_TOKENS = 16


def cosine_scores(
    products: np.ndarray, squares_1: np.ndarray, squares_2: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the cosine similarities and their sort keys, following the rules in ``functions.numeric``."""
    norms = np.sqrt(squares_1 * squares_2)
    scores = np.divide(
        products, norms, out=np.zeros_like(products), where=np.abs(products) >= EPSILON
    )
    return scores, np.rint(scores * 1e9)


def mean_scores(
    totals: np.ndarray, weights: np.ndarray, counts: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the weighted means and their sort keys. More shared tokens win ties; with none, the sort key is -inf."""
    scores = np.divide(totals, weights, out=np.zeros_like(totals), where=counts > 0)
    return scores, np.where(
        counts > 0, np.rint(scores * 1e9) + counts / (counts + 1), -np.inf
    )


class _SparseVectors:
    """``count`` sparse vectors, built from coordinate (COO) entries in any order."""

    def __init__(
        self,
        count: int,
        row_indices: np.ndarray,
        tokens: np.ndarray,
        values: np.ndarray,
    ):
        order = np.argsort(tokens)
        self.count = count
        self.owners = row_indices[order]
        self.tokens = tokens[order]
        self.values = values[order]

    def dense(self, panel: np.ndarray) -> np.ndarray:
        """Return a value matrix and a 0/1 presence mask, with one column per token in the sorted ``panel``."""
        start, stop = np.searchsorted(self.tokens, [panel[0], panel[-1] + 1])
        columns = np.searchsorted(panel, self.tokens[start:stop])
        matches = np.flatnonzero(panel[columns] == self.tokens[start:stop])
        matrices = np.zeros((2, self.count, len(panel)))
        matrices[:, self.owners[start + matches], columns[matches]] = self.values[
            start + matches
        ], np.ones(len(matches))
        return matrices


@dataclass(frozen=True)
class BlockScorer:
    """Scores queries against one block of candidates.

    For each (p, q) in ``powers``, ``finish`` receives sum(x^p * y^q) over the first ``max_overlap`` shared tokens.
    """

    powers: Sequence[tuple[int, int]]
    finish: Callable[..., tuple[np.ndarray, np.ndarray]]
    max_overlap: int | None = None

    def runs(self, probes: pa.Table, entries: pa.Table) -> pa.Table:
        """Return ``RUNS_SCHEMA`` rows for the probes of one block, whose ``entries`` are (entity_2, token, value).

        Each probe ranks the candidates whose sort key (``grade``) exceeds its ``floor`` and keeps the top ``depth``.
        The first ``head`` candidates form one run, and the rest form runs of ``stride``. Each run holds the sums over
        its ``n`` candidates and the details of the last one, whose rank within the block is ``place``.
        """
        tokens = entries["token"].to_numpy()
        values = entries["value"].to_numpy()
        entity_ids, row_indices = np.unique(
            entries["entity_2"].to_numpy(), return_inverse=True
        )
        via_values = np.bincount(row_indices, np.where(tokens == PRESENCE, values, 0))
        candidates = _SparseVectors(len(entity_ids), row_indices, tokens, values)
        results = []
        for batch in probes.to_batches(max(1, _MAX_CHUNK_CELLS // len(entity_ids))):
            tokens, values = batch["tokens"], batch["values"]
            row_indices = np.repeat(np.arange(len(batch)), tokens.value_lengths())
            queries = _SparseVectors(
                len(batch),
                row_indices,
                tokens.flatten().to_numpy(),
                values.flatten().to_numpy(),
            )
            results.append(
                _select_top_runs(
                    batch,
                    entity_ids,
                    via_values,
                    *self.finish(*self._sums(queries, candidates))
                )
            )
        return pa.Table.from_batches(results)

    def _sums(self, queries: _SparseVectors, candidates: _SparseVectors) -> np.ndarray:
        tokens = np.intersect1d(queries.tokens, candidates.tokens)
        sums = np.zeros((len(self.powers), queries.count, candidates.count))
        may_exceed_limit = (
            self.max_overlap is not None
            and np.bincount(queries.owners).max() > self.max_overlap
        )
        n_shared = np.zeros(sums.shape[1:])
        for start in range(0, len(tokens), _PANEL_TOKENS):
            panel = tokens[start : start + _PANEL_TOKENS]
            (x, has_x), (y, has_y) = queries.dense(panel), candidates.dense(panel)
            rows = np.flatnonzero(has_x.any(axis=1))
            x, has_x = x[rows], has_x[rows]
            factors = [(has_x * x**p, has_y * y**q) for p, q in self.powers]
            terms = np.array([left @ right.T for left, right in factors])
            if may_exceed_limit:
                remaining = self.max_overlap - n_shared[rows]
                panel_overlap = has_x @ has_y.T
                n_shared[rows] += panel_overlap
                terms *= panel_overlap <= remaining
                # Only the pairs that reach the limit within this panel are summed token by token.
                x_idx, y_idx = np.nonzero((panel_overlap > remaining) & (remaining > 0))
                within_limit = (
                    np.cumsum(has_x[x_idx] * has_y[y_idx], axis=1)
                    <= remaining[x_idx, y_idx, None]
                )
                terms[:, x_idx, y_idx] = [
                    (left[x_idx] * right[y_idx] * within_limit).sum(axis=1)
                    for left, right in factors
                ]
            sums[:, rows] += terms
        return sums


def _select_top_runs(
    probes: pa.RecordBatch,
    entity_ids: np.ndarray,
    via_values: np.ndarray,
    scores: np.ndarray,
    sort_keys: np.ndarray,
) -> pa.RecordBatch:
    floor, head, depth, stride = (
        probes[name].to_numpy() for name in ("floor", "head", "depth", "stride")
    )
    is_eligible = sort_keys > floor[:, None]
    if depth.max() < len(entity_ids):
        is_eligible &= (
            sort_keys
            >= np.partition(sort_keys, -depth.max(), axis=1)[:, [-depth.max()]]
        )
    probe_idx, candidate_idx = np.nonzero(is_eligible)
    # The sort is stable, so candidates with equal sort keys stay in entity id order.
    candidate_idx = candidate_idx[
        np.lexsort((-sort_keys[probe_idx, candidate_idx], probe_idx))
    ]
    n_eligible = is_eligible.sum(axis=1)
    rank = np.arange(1, len(probe_idx) + 1) - np.repeat(
        np.cumsum(n_eligible) - n_eligible, n_eligible
    )
    within_depth = rank <= depth[probe_idx]
    probe_idx, candidate_idx, rank = (
        probe_idx[within_depth],
        candidate_idx[within_depth],
        rank[within_depth],
    )

    head_offset = rank - head[probe_idx]
    is_last = rank == np.minimum(n_eligible, depth)[probe_idx]
    run_ends = np.flatnonzero(
        is_last | ((head_offset >= 0) & (head_offset % stride[probe_idx] == 0))
    )
    sizes = np.diff(run_ends, prepend=-1)
    run_starts = run_ends - sizes + 1
    scores = scores[probe_idx, candidate_idx]
    sort_keys = sort_keys[probe_idx, candidate_idx]
    return pa.record_batch(
        {
            **{
                name: probes[name].take(probe_idx[run_ends])
                for name in ("via", "query", "summed", "wanted", "tier", "block")
            },
            "place": rank[run_ends],
            "n": sizes,
            "total": np.add.reduceat(scores * via_values[candidate_idx], run_starts),
            "weight": np.add.reduceat(np.abs(scores), run_starts),
            "first_grade": sort_keys[run_starts],
            "first_entity": entity_ids[candidate_idx[run_starts]],
            "grade": sort_keys[run_ends],
            "entity_2": entity_ids[candidate_idx[run_ends]],
            "via_value": via_values[candidate_idx[run_ends]],
            "similarity": scores[run_ends],
        }
    )
