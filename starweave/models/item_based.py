"""Item-based collaborative filtering (after Sarwar et al., WWW 2001).

For a request (user, business), every other business that the user rated is a candidate. Its similarity is
the cosine between the two businesses' uncentred ratings over the ``max_overlap`` common raters with the
smallest ids, or 0 if there are none. The top ``k`` candidates are the neighbours, with ties broken by smaller id.
The prediction is the similarity-weighted mean of the user's own ratings of them.

In the column names of ``operators.holders``, entity_1 is the requested business, ``via`` the user, entity_2 the
candidate and ``via_value`` the user's rating of the candidate.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starweave.functions.numeric import score_desc, clip, ranking_score, weighted_mean
from starweave.models.requests import (
    REQUEST,
    as_asks,
    check_neighborhood,
    resolve,
    with_fallback,
)
from starweave.operators.crowds import CrowdSearch
from starweave.operators.frames import union_all
from starweave.operators.holders import (
    LOOKUP_KEY,
    COMPARISON_KEY,
    SALTED_BAND_KEY,
    HolderIndex,
    IndexLimits,
    select_top_holders,
    cosine_within_overlap,
    top_k_per_salt,
    shared_token_rank,
)
from starweave.operators.matrix import RatingMatrix
from starweave.operators.overlap import shared_entries
from starweave.operators.ranking import top_k
from starweave.operators.ratings import (
    BUSINESS,
    HIGHEST_STARS,
    LOWEST_STARS,
    PAIR_KEY,
    USER,
    average_duplicates,
    distinct_pairs,
)
from starweave.operators.skew import salted_join
from starweave.workspace import materialize

NEIGHBORS = 4000
MAX_OVERLAP = 4000


class ItemBasedModel:
    """Item-based k-nearest-neighbour model, built once from a rating matrix and reused across requests.

    With an ``overflow_threshold``, a request with ``k`` or more candidates uses only the similarities above it.
    Cosine similarity never exceeds 1, so a threshold of 1 gives such requests the fallback.
    """

    def __init__(
        self,
        matrix: RatingMatrix,
        k: int = NEIGHBORS,
        max_overlap: int | None = MAX_OVERLAP,
        overflow_threshold: float | None = None,
        limits: IndexLimits = IndexLimits(),
    ):
        check_neighborhood(k, max_overlap)
        self.matrix = matrix
        self.k = k
        self.max_overlap = max_overlap
        self.overflow_threshold = overflow_threshold
        self.index = HolderIndex.build(matrix.vectors(BUSINESS), limits)

    def predict(self, pairs: DataFrame, fallback: float = 0.0) -> DataFrame:
        """Return (user_id, business_id, prediction, is_fallback) per distinct pair. Predictions are not clipped.

        ``fallback`` is used when an id is untrained or all neighbours have similarity 0.
        """
        return with_fallback(self._with_estimates(pairs), F.col("estimate"), fallback)

    def predict_with_mean_fallbacks(self, pairs: DataFrame) -> DataFrame:
        """Return (user_id, business_id, prediction, source), falling back to a mean and clipping to the rating scale."""
        sources = {
            "item_based": F.col("estimate"),
            "user_mean": F.col("user_mean"),
            "business_mean": F.col("business_mean"),
            "global_mean": F.lit(self.matrix.mean_stars),
        }
        return self._with_estimates(pairs).select(
            *PAIR_KEY,
            clip(F.coalesce(*sources.values()), LOWEST_STARS, HIGHEST_STARS).alias(
                "prediction"
            ),
            F.coalesce(
                *[F.when(value.isNotNull(), name) for name, value in sources.items()]
            ).alias("source"),
        )

    def neighbors(self, pairs: DataFrame) -> DataFrame:
        """Return the ratings behind each prediction as (user_id, business_id, neighbor_id, rank, similarity, stars)."""
        requests = resolve(self.matrix, pairs)
        direct_scores, indirect_parts, crowd_parts = self._candidates(
            as_asks(requests, BUSINESS), with_zeros=True
        )
        order = [score_desc("similarity"), "entity_2"]

        def decode_neighbor_ids(df: DataFrame) -> DataFrame:
            return self.matrix.decode(
                df.withColumn("neighbor", F.col("entity_2")),
                BUSINESS,
                neighbor="neighbor_id",
            )

        # Join the request's raw ids after the last shuffle to avoid shuffling them with each of its neighbours.
        candidates = decode_neighbor_ids(
            union_all([direct_scores, *indirect_parts, *crowd_parts])
        )
        ranked = top_k(
            candidates, LOOKUP_KEY, order, self.k, self.matrix.largest_degree(USER)
        )
        trained_neighbors = ranked.join(
            requests.selectExpr(*PAIR_KEY, "business AS entity_1", "user AS via"),
            LOOKUP_KEY,
        )
        all_neighbors = union_all(
            [
                trained_neighbors,
                decode_neighbor_ids(self._neighbors_of_untrained(requests)),
            ]
        )
        return all_neighbors.selectExpr(
            *PAIR_KEY, "neighbor_id", "rank", "similarity", "via_value AS stars"
        )

    def _neighbors_of_untrained(self, requests: DataFrame) -> DataFrame:
        """Return neighbours for untrained businesses. All similarities are 0, so the user's history is ranked by id."""
        n_neighbors = F.least("user_degree", F.lit(self.k)).alias("n_kept")
        cold_start_requests = requests.filter(
            "business IS NULL AND user IS NOT NULL"
        ).select(*PAIR_KEY, "user", n_neighbors)
        history = self.matrix.entries.join(
            cold_start_requests, "user", "left_semi"
        ).select(
            "user",
            n_neighbors,
            F.col("business").alias("entity_2"),
            F.col("stars").alias("via_value"),
        )
        first_k = top_k(
            history, ["user"], ["entity_2"], self.k, self.matrix.largest_degree(USER)
        )
        return salted_join(
            cold_start_requests, first_k, ["user"], "n_kept", "entity_2"
        ).withColumn("similarity", F.lit(0.0))

    def _with_estimates(self, pairs: DataFrame) -> DataFrame:
        """Return the resolved requests with an ``estimate``, which is null if no neighbour contributes."""
        requests = resolve(self.matrix, pairs)
        threshold = self.overflow_threshold
        lookups = as_asks(requests, BUSINESS)
        overflow_lookups = self._with_own(
            lookups.filter(F.col("via_size") >= self.k), self.k
        ).filter(F.col("via_size") - F.isnotnull("own").cast("int") >= self.k)
        if threshold is not None and threshold >= 1:
            lookups = materialize(
                lookups.join(overflow_lookups, LOOKUP_KEY, "left_anti")
            )
            threshold = None
        direct_scores, indirect_parts, crowd_parts = self._candidates(
            lookups, with_zeros=False, summed=threshold is None
        )
        terms = {
            "total": F.expr("similarity * via_value"),
            "weight": F.abs("similarity"),
        }
        # A history shorter than k needs no ranking, so it is pre-aggregated into a single row.
        ranking_cols = {
            name: F.when(F.col("via_size") >= self.k, F.col(name))
            for name in ("entity_2", "similarity")
        }
        direct_sums = (
            direct_scores.withColumns(terms | ranking_cols)
            .groupBy(*LOOKUP_KEY, "via_size", "entity_2")
            .agg(*[F.sum(name).alias(name) for name in (*terms, "similarity")])
            .withColumn("n_candidates", F.lit(None).cast("long"))
        )
        parts = [
            self.index.in_lanes(direct_sums),
            *[part.withColumns(terms) for part in indirect_parts],
        ]
        top_neighbors = union_all(
            [
                select_top_holders(
                    union_all(top_k_per_salt(part, self.k) for part in parts), self.k
                ),
                *crowd_parts,
            ]
        )
        if threshold is not None:
            exceeds_threshold = ranking_score("similarity") > ranking_score(
                F.lit(threshold)
            )
            flagged = top_neighbors.join(
                overflow_lookups.select(*LOOKUP_KEY, F.lit(True).alias("overflows")),
                LOOKUP_KEY,
                "left",
            )
            top_neighbors = flagged.filter(F.isnull("overflows") | exceeds_threshold)
        estimates = top_neighbors.groupBy(*LOOKUP_KEY).agg(
            F.try_divide(F.sum("total"), F.sum("weight"))
        )
        return requests.join(
            estimates.toDF("business", "user", "estimate"), REQUEST, "left"
        )

    def _candidates(
        self, lookups: DataFrame, with_zeros: bool, summed: bool = False
    ) -> tuple[DataFrame, list[DataFrame], list[DataFrame]]:
        """Return scored candidates covering every neighbour, split by strategy: direct, indirect and ``CrowdSearch``.

        Without ``with_zeros``, candidates with no overlap are omitted where they cannot affect the result.
        """
        direct_lookups, indirect_lookups = self.index.set_apart(
            lookups, walked="via_size"
        )
        indirect_parts, crowd_parts = [], []
        if indirect_lookups is not None:
            crowd_search = CrowdSearch(self.index, skip_via=False)
            indirect_lookups, crowd_lookups = crowd_search.set_apart(indirect_lookups)
            if crowd_lookups is not None:
                crowd_parts.append(
                    crowd_search.best(crowd_lookups, self.k, self.max_overlap, summed)
                )
            else:
                # A business the user already rated overlaps with their whole history. Score these few lookups directly.
                with_own_rating = materialize(
                    self._with_own(indirect_lookups, self.index.limits.short_vector)
                )
                direct_lookups = direct_lookups.unionByName(
                    with_own_rating.filter("own IS NOT NULL").drop("own")
                )
                indirect_lookups = with_own_rating.filter("own IS NULL").drop("own")
            indirect_parts.append(
                self._long_history_candidates(indirect_lookups, with_zeros)
            )
        keep_empty = F.lit(with_zeros) | (F.col("via_size") >= self.k)
        return (
            self.index.cosines(direct_lookups, self.max_overlap, keep_empty),
            indirect_parts,
            crowd_parts,
        )

    def _with_own(self, lookups: DataFrame, min_history_size: int) -> DataFrame:
        """Add the user's ``own`` rating of the requested business, if any."""
        history = self.index.as_holders().filter(F.col("via_size") >= min_history_size)
        return lookups.join(
            history.select("entity_2", "via", "via_value").toDF(*LOOKUP_KEY, "own"),
            LOOKUP_KEY,
            "left",
        )

    def _long_history_candidates(
        self, lookups: DataFrame, with_zeros: bool
    ) -> DataFrame:
        """Score the businesses in a long history that share another rater with the requested, unrated business.

        All others have similarity 0, and only the first ``k`` of them can be neighbours.
        """
        overlaps = self.index.indirect_overlaps(lookups)
        if with_zeros:
            overlaps = union_all([overlaps, self.index.first_holders(lookups, self.k)])
        return (
            self.index.in_lanes(overlaps)
            .withColumn("nth", shared_token_rank())
            .groupBy(*COMPARISON_KEY, *SALTED_BAND_KEY)
            .agg(cosine_within_overlap(self.max_overlap).alias("similarity"))
            .withColumn("n_candidates", F.col("via_size"))
        )


def predict_from_similarities(
    train: DataFrame, pairs: DataFrame, similarities: DataFrame, fallback: float = 0.0
) -> DataFrame:
    """Return (user_id, business_id, prediction, n_neighbors) from a stored table (business_id, neighbor_id, similarity).

    Missing similarities count as 0 and all the user's ratings are used. Each request intersects two sparse
    vectors, the user's ratings and the business's similarities, by scanning the shorter one.
    """

    def build_entity_key(kind: str) -> Column:
        return F.concat(F.lit(kind[0]), f"{kind}_id")

    ratings = average_duplicates(train).select(
        build_entity_key(USER), "business_id", "stars"
    )
    valid_similarities = similarities.filter(
        "similarity != 0 AND business_id != neighbor_id"
    )
    weights = valid_similarities.select(
        build_entity_key(BUSINESS), "neighbor_id", "similarity"
    )
    vectors = materialize(ratings.union(weights).toDF("entity", "token", "value"))
    vector_sizes = materialize(vectors.groupBy("entity").count())
    requests = distinct_pairs(pairs)
    requests_with_sizes = (
        requests.withColumns(
            {"entity_1": build_entity_key(USER), "entity_2": build_entity_key(BUSINESS)}
        )
        .join(vector_sizes.toDF("entity_1", "size_1"), "entity_1")
        .join(vector_sizes.toDF("entity_2", "size_2"), "entity_2")
    )
    estimates = (
        shared_entries(requests_with_sizes, vectors)
        .groupBy(*PAIR_KEY)
        .agg(
            weighted_mean("value_1", "value_2").alias("prediction"),
            F.count("*").alias("n_neighbors"),
        )
    )
    return requests.join(estimates, PAIR_KEY, "left").fillna(
        {"prediction": float(fallback), "n_neighbors": 0}
    )
