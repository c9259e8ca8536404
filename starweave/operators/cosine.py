"""Cosine similarities between the sparse vectors of a rating matrix.

The neighbourhood models use the *co-rated* cosine: both norms are computed over the shared tokens only, limited to
the ``max_overlap`` tokens with the smallest ids. ``None`` disables the limit.
"""

from collections.abc import Iterator

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starweave.functions.numeric import (
    EPSILON,
    score_desc,
    cosine_from_sums,
    cosine_similarity,
)
from starweave.operators.overlap import (
    ENTITY_PAIR,
    SIZED_PAIR,
    symmetrize_pairs,
    canonicalize_pairs,
    long_overlap_sums,
    overlap_sums,
    shared_entries,
)
from starweave.operators.ranking import top_k
from starweave.operators.skew import salted_join
from starweave.operators.tiles import Tile, Tiling
from starweave.workspace import materialize

# Inlined tokens are compared pairwise on every joined row, so keep their number small.
MAX_INLINED_TOKENS = 3


def cosine_pairs(
    vectors: DataFrame,
    min_shared: int = 1,
    max_overlap: int | None = None,
    names: DataFrame | None = None,
) -> DataFrame:
    """Return (entity_1, entity_2, n_shared, similarity) for all pairs with at least ``min_shared`` common tokens.

    If ``names`` (entity, name) is given, the names replace the encoded ids, which saves two joins on the pairs.
    """
    if min_shared < 1:
        raise ValueError(f"min_shared must be at least 1, not {min_shared}")
    vectors = vectors.filter(F.col("size") >= min_shared)
    tiling = Tiling.of(vectors)
    if not tiling.pays_off:
        return decode_entity_pairs(
            joined_cosine_pairs(vectors, min_shared, max_overlap), names
        )

    def score_tile(tile: Tile) -> Iterator[dict]:
        for matches in tile.overlaps(min_shared):
            n_shared, similarity = tile.cosines(matches, max_overlap)
            yield tile.ends(matches) | {"n_shared": n_shared, "similarity": similarity}

    id_type = "bigint" if names is None else "string"
    pairs = tiling.apply(
        score_tile,
        f"entity_1 {id_type}, entity_2 {id_type}, n_shared long, similarity double",
        names=names,
    )
    if not tiling.leaves_out:
        return pairs
    return pairs.union(
        decode_entity_pairs(
            joined_cosine_pairs(vectors, min_shared, max_overlap, tiling.longest), names
        )
    )


def joined_cosine_pairs(
    vectors: DataFrame,
    min_shared: int,
    max_overlap: int | None,
    size_threshold: int = 0,
) -> DataFrame:
    """Compute ``cosine_pairs`` with a join on tokens, which can split any vector across tasks.

    Only pairs with at least one vector longer than ``size_threshold`` are returned.
    """

    def compute_sums(df: DataFrame, n_inlined: int = 0) -> DataFrame:
        return (
            long_overlap_sums(df, size_threshold)
            if size_threshold
            else overlap_sums(df, n_inlined)
        )

    # With fewer than ``min_shared`` inlined tokens, a qualifying pair must also share a token that is not inlined.
    sums = compute_sums(vectors, n_inlined=min(min_shared - 1, MAX_INLINED_TOKENS))
    similarity = cosine_from_sums(
        F.col("products"), F.col("squares_1"), F.col("squares_2")
    )
    scored = sums.filter(F.col("n_shared") >= min_shared).select(
        *SIZED_PAIR, "n_shared", similarity.alias("similarity")
    )
    if max_overlap is None or not _can_exceed_overlap(vectors, max_overlap):
        return scored.drop("size_1", "size_2")
    if min_shared > 1:
        overlap_counts = scored = materialize(scored)
    else:
        # There are too many pairs to store twice, so recounting overlaps among the long vectors is cheaper.
        overlap_counts = compute_sums(vectors.filter(F.col("size") > max_overlap))
    return _rescore_within_limit(
        scored,
        overlap_counts.filter(F.col("n_shared") > max_overlap),
        vectors,
        max_overlap,
    )


def decode_entity_pairs(pairs: DataFrame, names: DataFrame | None) -> DataFrame:
    """Replace the encoded ids in entity_1 and entity_2 using ``names`` (entity, name), if given."""
    for entity_col in ENTITY_PAIR if names is not None else ():
        joined = pairs.join(names.withColumnRenamed("entity", entity_col), entity_col)
        pairs = joined.withColumn(entity_col, F.col("name")).select(pairs.columns)
    return pairs


def add_cosine_similarity(
    pairs: DataFrame,
    vectors: DataFrame,
    max_overlap: int | None,
    size_threshold: int = 0,
) -> DataFrame:
    """Add ``n_shared`` and ``similarity`` to pairs that have size columns. Both are 0 for pairs without overlap.

    Duplicate and reversed pairs are scored only once. ``pairs`` is read several times.
    """
    distinct_pairs = canonicalize_pairs(pairs).select(*SIZED_PAIR).distinct()
    scored = (
        shared_entries(distinct_pairs, vectors, size_threshold)
        .groupBy(*ENTITY_PAIR)
        .agg(
            F.count("*").alias("n_shared"),
            cosine_similarity(F.col("value_1"), F.col("value_2")).alias("similarity"),
        )
    )
    if max_overlap is not None:
        both_long = (F.col("size_1") > max_overlap) & (F.col("size_2") > max_overlap)
        scored = _rescore_within_limit(
            scored, distinct_pairs.filter(both_long), vectors, max_overlap
        )
    join_keys = {"_low": F.least(*ENTITY_PAIR), "_high": F.greatest(*ENTITY_PAIR)}
    joined = pairs.withColumns(join_keys).join(
        scored.toDF(*join_keys, "n_shared", "similarity"), list(join_keys), "left"
    )
    return joined.drop(*join_keys).fillna(0, ["n_shared", "similarity"])


def nearest_neighbors(pairs: DataFrame, k: int) -> DataFrame:
    """Return the top ``k`` ``neighbor`` rows for each ``entity``, among the pairs with a positive similarity."""
    directed = symmetrize_pairs(
        pairs.filter(F.col("similarity") > 0), ENTITY_PAIR, "entity", "neighbor"
    )
    return top_k(directed, ["entity"], [score_desc("similarity"), "neighbor"], k)


def whole_vector_cosine_pairs(vectors: DataFrame, threshold: float) -> DataFrame:
    """Return (entity_1, entity_2, similarity) for the pairs whose full-vector cosine is at least ``threshold``.

    By the Cauchy-Schwarz inequality, tokens that account for less than ``threshold`` of both squared norms cannot
    make a pair qualify on their own. Candidate generation can therefore skip the most frequent ones without loss.
    """
    if not 0 < threshold <= 1:
        raise ValueError(f"threshold must lie in (0, 1], not {threshold}")
    norms = vectors.groupBy("entity", "size").agg(
        F.sqrt(F.sum(F.col("value") ** 2)).alias("length")
    )
    with_norm = salted_join(
        norms.filter(F.col("length") > 0), vectors, ["entity"], "size", "token"
    )
    unit_vectors = materialize(
        with_norm.withColumn("value", F.col("value") / F.col("length")).drop("length")
    )
    min_similarity = threshold - EPSILON
    sums = overlap_sums(unit_vectors, MAX_INLINED_TOKENS, rider_weight=min_similarity)
    return sums.filter(F.col("products") >= min_similarity).select(
        *ENTITY_PAIR, F.col("products").alias("similarity")
    )


def _can_exceed_overlap(vectors: DataFrame, max_overlap: int) -> bool:
    """Return whether any pair can share more than ``max_overlap`` tokens."""
    return bool(
        vectors.filter(F.col("size") > max_overlap)
        .agg(F.min("entity") < F.max("entity"))
        .first()[0]
    )


def _rescore_within_limit(
    scored: DataFrame, candidates: DataFrame, vectors: DataFrame, max_overlap: int
) -> DataFrame:
    """Rescore the pairs that share more than ``max_overlap`` tokens, using only their smallest token ids.

    Selecting those tokens requires a sort, so it is done only for the ``candidates`` that may exceed the limit. All
    other scored pairs pass through without another shuffle.
    """
    shared = shared_entries(
        candidates.select(*SIZED_PAIR), vectors.filter(F.col("size") > max_overlap)
    )
    counts = shared.groupBy(*ENTITY_PAIR).agg(F.count("*").alias("n_shared"))
    capped_scores = (
        top_k(shared, ENTITY_PAIR, ["token"], max_overlap)
        .groupBy(*ENTITY_PAIR)
        .agg(cosine_similarity(F.col("value_1"), F.col("value_2")).alias("similarity"))
    )
    exceeds_limit = F.col("n_shared") > max_overlap
    rescored = counts.filter(exceeds_limit).join(capped_scores, ENTITY_PAIR)
    return scored.filter(~exceeds_limit).select(*rescored.columns).union(rescored)
