"""Link 64-bit fingerprints by Hamming distance using deletion variants (based on Zhang et al., SSDBM 2013).

When split into ``distance // 2 + 1`` segments, two fingerprints within ``distance`` have a segment that differs in
at most one bit. A *cell* is the set of fingerprints with the same value in a given segment. Each cell is indexed
under all of its one-bit wildcard variants, and an equi-join on the variants finds cells that are one bit apart. The
join is one-to-one, so dense clusters of fingerprints cannot skew it.

A *bucket* is a single cell or a pair of cells one bit apart, and every pair within ``distance`` shares a bucket.
Small buckets are verified directly. Oversized buckets are split recursively on the remaining bits until they are
small enough. The search is exact, and no task has to process an oversized bucket.
"""

from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starweave.llm.joins import skew_aware_join
from starweave.operators.frames import union_all
from starweave.operators.skew import repartition_full_width
from starweave.workspace import materialize

BUCKET_LIMIT = 1024

_COMPARISON_BATCH_SIZE = 1 << 21


def find_hamming_edges(
    fingerprints: DataFrame, distance: int, bucket_limit: int = BUCKET_LIMIT
) -> DataFrame:
    """Return distinct edges (a, b) between the values of a materialized ``fingerprint`` column, which must be unique.

    The edges yield the same connected components as linking every pair within Hamming distance ``distance``. Each
    bucket emits fewer edges than it has members, so not every such pair is returned, and an edge may span several hops.
    """
    n_segments, width = distance // 2 + 1, 64
    members = fingerprints.select(
        F.lit(0).alias("bucket"), "fingerprint", F.col("fingerprint").alias("rest")
    )
    edges = []
    while True:
        cells = _split_into_segments(members, width, n_segments)
        buckets = _find_candidate_buckets(cells)
        members = skew_aware_join(cells, buckets, "cell", "n").select(
            "fingerprint", "rest", F.inline("buckets")
        )
        width -= width // n_segments
        # Once too few bits remain to split, bucket size is bounded by those bits and the wildcards used so far.
        if (
            width < n_segments
            or buckets.filter(F.array_max("buckets.size") > bucket_limit).count() == 0
        ):
            return materialize(
                union_all([*edges, _link_within_buckets(members, distance)]).distinct()
            )
        members = materialize(members)
        edges.append(
            _link_within_buckets(
                members.filter(F.col("size") <= bucket_limit), distance
            )
        )
        members = members.filter(F.col("size") > bucket_limit)


def _split_into_segments(members: DataFrame, width: int, n_segments: int) -> DataFrame:
    """Emit one row per segment of the ``width`` bits in ``rest``. The new ``rest`` concatenates the remaining bits."""

    def extract_bits(start: int, stop: int) -> Column:
        return F.shiftrightunsigned("rest", start).bitwiseAND(
            (1 << stop - start) - 1 if stop - start < 64 else -1
        )

    segments = [
        F.struct(
            F.xxhash64("bucket", F.lit(start)).alias("segment"),
            F.lit(stop - start).alias("bits"),
            extract_bits(start, stop).alias("value"),
            extract_bits(0, start)
            .bitwiseOR(F.shiftleft(extract_bits(stop, width), start))
            .alias("rest"),
        )
        for start, stop in pairwise(
            width * index // n_segments for index in range(n_segments + 1)
        )
    ]
    return members.select("fingerprint", F.inline(F.array(*segments))).withColumn(
        "cell", F.xxhash64("segment", "value")
    )


def _find_candidate_buckets(members: DataFrame) -> DataFrame:
    """Return (cell, n, buckets) for each cell that belongs to a bucket with at least two fingerprints."""
    cells = materialize(
        members.groupBy("segment", "bits", "value").agg(F.count("*").alias("n"))
    )
    mask = F.expr("shiftleft(1L, wildcard)")
    variants = (
        repartition_full_width(cells, "segment", "value")
        .withColumn("wildcard", F.explode(F.sequence(F.lit(0), F.col("bits") - 1)))
        .withColumn("variant", F.col("value").bitwiseOR(mask))
    )
    join_keys = ["segment", "wildcard", "variant"]
    bit_unset = variants.filter("value != variant").select(
        *join_keys, F.col("n").alias("n_zero")
    )
    bit_set = variants.filter("value = variant").select(
        *join_keys, F.col("n").alias("n_one")
    )
    both_cells = F.stack(
        F.lit(2), F.col("variant").bitwiseXOR(mask), "n_zero", "variant", "n_one"
    ).alias("value", "n")
    size = (F.col("n_zero") + F.col("n_one")).alias("size")
    pairs = bit_unset.join(bit_set.hint("merge"), join_keys[::-1])
    two_cell = pairs.select(
        "segment", F.xxhash64(*join_keys).alias("bucket"), size, both_cells
    )
    single_cell = cells.filter("n > 1").withColumns(
        {"bucket": F.xxhash64("segment", "value"), "size": F.col("n")}
    )
    by_cell = two_cell.unionByName(single_cell.drop("bits")).groupBy(
        F.xxhash64("segment", "value").alias("cell"), "n"
    )
    return materialize(
        by_cell.agg(F.collect_list(F.struct("bucket", "size")).alias("buckets"))
    )


def _link_within_buckets(members: DataFrame, distance: int) -> DataFrame:
    """Link each fingerprint to the smallest fingerprint in its connected component within the bucket."""

    def emit_edges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            values = batch[0].values.to_numpy()
            offsets = batch[0].offsets.to_numpy()
            sizes = np.diff(offsets)
            for size in np.unique(sizes).tolist():
                starts = offsets[:-1][sizes == size]
                chunk_size = max(1, _COMPARISON_BATCH_SIZE // size**2)
                for i in range(0, len(starts), chunk_size):
                    buckets = values[starts[i : i + chunk_size, None] + np.arange(size)]
                    roots = np.take_along_axis(
                        buckets, _label_components(buckets, distance), axis=1
                    )
                    yield pa.record_batch(
                        {"a": roots[roots != buckets], "b": buckets[roots != buckets]}
                    )

    buckets = members.groupBy("bucket").agg(
        F.sort_array(F.collect_list("fingerprint")).alias("members")
    )
    return buckets.select("members").mapInArrow(emit_edges, "a long, b long")


def _label_components(buckets: np.ndarray, distance: int) -> np.ndarray:
    """Label each entry with the lowest column index in its connected component. Each matrix row is one bucket."""
    unsigned = buckets.view(np.uint64)
    adjacency = (
        np.bitwise_count(unsigned[:, :, None] ^ unsigned[:, None, :]) <= distance
    )
    labels = adjacency.argmax(axis=2).astype(np.int32)
    while True:
        min_labels = np.where(adjacency, labels[:, None, :], buckets.shape[1]).min(
            axis=2
        )
        if np.array_equal(min_labels, labels):
            return labels
        labels = np.take_along_axis(min_labels, min_labels, axis=1)
