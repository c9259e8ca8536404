"""Compare an entity with every *holder* of a token, that is, every entity whose vector contains it.

Both neighbourhood models do this for each request: a user is compared with the raters of a business, or a
business with the businesses that a user rated. A *lookup* is a row (entity_1, via, size_1, via_size), where
entity_1 is the query entity and ``via`` is the token. A *comparison* adds the holder, entity_2, and the
holder's ``via_value`` at that token.

Each comparison uses one of three strategies, so that no hot entity or token makes the work quadratic:

inline
    For short vectors, which is nearly always the case. They are intersected inside the join that pairs them,
    so these comparisons are never shuffled.
listed
    For vectors that are too long to intersect inline. The pairs are enumerated, and each distinct pair is
    evaluated once.
indirect
    For tokens with many holders. Instead of scanning them all, those that overlap with the query entity are
    found through its other tokens. If those tokens are also hot, ``operators.crowds`` handles the lookup.
"""

import math
from abc import ABC, abstractmethod
from collections.abc import Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from starweave.functions.numeric import score_desc, cosine_from_sums, cosine_similarity
from starweave.operators.cosine import add_cosine_similarity
from starweave.operators.frames import union_all
from starweave.operators.overlap import SIZED_PAIR, shared_entries
from starweave.operators.ranking import position_in_run, get_run_id, with_position
from starweave.operators.skew import (
    LANE_ROWS,
    explode_range,
    assign_slice,
    repartition_full_width,
    prefilter_by_keys,
    tiled_join,
    with_bands,
)
from starweave.workspace import materialize

LOOKUP_KEY = ["entity_1", "via"]
SIZED_LOOKUP_KEY = [*LOOKUP_KEY, "size_1", "via_size"]
COMPARISON_KEY = [*LOOKUP_KEY, "via_size", "entity_2", "via_value"]
# With the lookup key, these columns identify a group of comparisons within one task. ``lane`` is the salt bucket.
SALTED_BAND_KEY = ["band", "lane"]

# Number of query vector entries, about 12 bytes each, that one task keeps in a hash table.
BAND_ENTRIES = 20_000_000
# Size of one row of that hash table, measured in entries.
ROW_ENTRIES = 10
# Number of comparisons, up to about 150 bytes each, that one task can rank in memory.
BAND_COMPARISONS = 2_000_000
# Maximum number of passes over one shuffled copy of the vectors. Each pass adds a branch to the query plan.
MOST_TURNS = 12
# Shuffling a row for a shared token costs as much as shuffling this many packed entries.
ENTRIES_PER_PROBE = 5
# Number of salt buckets for holders. Each extra bucket replicates the query vectors and adds top-k candidates.
HOLDER_SALT_BUCKETS = 2
# Up to this many bands, working out which ones need a vector shuffles more data than replicating it to all.
FEW_BANDS = 4
# Low bits of a packed entry that index the vector's distinct values. They are 0 if there are too many values.
SELECTION_BITS = 4

_WHOLE_GROUP = (Window.unboundedPreceding, Window.unboundedFollowing)


@dataclass(frozen=True)
class IndexLimits:
    """Size thresholds that select the execution strategy. They never affect results."""

    # Vectors are broadcast up to this many entries in total, about 20 MB.
    broadcast_entries: int = 500_000
    # Maximum size of a short vector, which limits a packed vector to about 8 kB.
    short_vector: int = 512
    # Lookups that would scan at most this many rows in total do not justify a separate query plan.
    cheap_visits: int = 500_000
    # The same threshold for ``operators.crowds``, whose query plan has many more steps.
    cheap_crowds: int = 5_000_000
    # Holders per ``ProfileIndex`` block. Defaults to 4 per requested holder, with a minimum of 2048.
    block_size: int | None = None
    # A lookup linked to more holders than this by rarer tokens falls back to a comparison with all of them.
    most_links: int = LANE_ROWS
    # A refresh compares vectors up to this size in ``operators.tiles`` and uses a join for longer ones.
    tiled_vector: int = LANE_ROWS

    def block_for(self, k: int) -> int:
        return self.block_size or max(2048, min(4 * k, LANE_ROWS))


@dataclass(frozen=True)
class HolderIndex(ABC):
    """Sparse vectors indexed for holder lookups."""

    vectors: DataFrame
    limits: IndexLimits
    has_long_vectors: bool

    @staticmethod
    def build(vectors: DataFrame, limits: IndexLimits = IndexLimits()) -> "HolderIndex":
        extents = [
            F.max(extract("token")) + 1 for extract in (get_run_id, position_in_run)
        ]
        n_entries, max_size, n_runs, run_length = vectors.agg(
            F.count("*"), F.max("size"), *extents
        ).first()
        has_long_vectors = (max_size or 0) > limits.short_vector
        if n_entries <= limits.broadcast_entries:
            return BroadcastIndex(vectors, limits, has_long_vectors)
        code_type = "int" if n_runs * run_length << SELECTION_BITS < 2**31 else "bigint"

        def to_compact_code(name: str) -> Column:
            return (get_run_id(name) * run_length + position_in_run(name)).cast(
                code_type
            )

        short_vectors = vectors.filter(F.col("size") <= limits.short_vector).withColumn(
            "token", to_compact_code("token")
        )
        fits_dictionary = f"size(distinct_values) < {1 << SELECTION_BITS}"
        value_index = f"IF({fits_dictionary}, int(array_position(distinct_values, entry.value)), 0)"
        # Partial aggregation doesn't shrink lists, so repartition first and collect them after the shuffle.
        packed = (
            repartition_full_width(short_vectors, "entity")
            .groupBy("entity")
            .agg(F.sort_array(F.collect_list(F.struct("token", "value"))).alias("e"))
            .withColumn("distinct_values", F.array_distinct("e.value"))
            .selectExpr(
                "entity",
                f"transform(e, entry -> shiftleft(entry.token, {SELECTION_BITS}) + {value_index}) AS entries",
                f"IF({fits_dictionary}, distinct_values, e.value) AS choices",
            )
        )
        return PackedIndex(
            vectors,
            limits,
            has_long_vectors,
            materialize(packed),
            n_entries,
            to_compact_code("via"),
        )

    @abstractmethod
    def inline_cosines(
        self,
        lookups: DataFrame,
        keep_empty: Column,
        skip_via: bool,
        overlaps: Sequence[int | None],
    ) -> DataFrame:
        """Return inline comparisons with ``SALTED_BAND_KEY``, ``n_shared`` and ``cosines`` per limit in ``overlaps``.

        Comparisons with no overlap are kept where ``keep_empty`` is true. ``skip_via`` excludes the lookup token
        from the overlap.
        """

    @abstractmethod
    def shared_entries(self, pairs: DataFrame, vectors: DataFrame) -> DataFrame:
        """Run ``overlap.shared_entries`` for listed or indirect comparisons, on these vectors or their transpose."""

    @abstractmethod
    def in_lanes(self, comparisons: DataFrame) -> DataFrame:
        """Partition by lookup and ``SALTED_BAND_KEY``, salting tokens that have too many holders for one task.

        This single shuffle is reused to number the shared tokens, aggregate them and run the first ranking stage.
        """

    @abstractmethod
    def _fan_out(
        self, lookups: DataFrame, members: DataFrame, key: str, size: str, member: str
    ) -> DataFrame:
        """Join lookups to ``members`` on ``key`` (entity_1 or via), balancing the output across tasks."""

    @abstractmethod
    def _is_inline(self) -> Column:
        """Return whether a comparison is computed inline, based on size_1 and size_2."""

    def set_apart(
        self, lookups: DataFrame, walked: str
    ) -> tuple[DataFrame, DataFrame | None]:
        """Split off the lookups whose scanned side, ``walked`` (via_size or size_1), is long and exceeds the other.

        The second result is None if scanning them anyway is cheaper than a separate query plan.
        """
        is_costly = F.col(walked) > F.greatest(
            F.least("size_1", "via_size"), F.lit(self.limits.short_vector)
        )
        scan_cost = (
            lookups.filter(is_costly)
            .agg(F.sum(F.col(walked).cast("double")))
            .first()[0]
            or 0
        )
        if scan_cost <= self.limits.cheap_visits:
            return lookups, None
        return lookups.filter(~is_costly), lookups.filter(is_costly)

    def cosines(
        self, lookups: DataFrame, max_overlap: int | None, keep_empty: Column
    ) -> DataFrame:
        """Return inline and listed comparisons, excluding self-pairs, with ``n_shared`` and ``similarity``."""
        inline = self.inline_cosines(
            lookups, keep_empty, skip_via=False, overlaps=[max_overlap]
        )
        scored = inline.filter("entity_1 != entity_2").selectExpr(
            *COMPARISON_KEY, "n_shared", "cosines[0] AS similarity"
        )
        if not self.has_long_vectors:
            return scored
        listed = materialize(
            self.listed_comparisons(lookups).filter("entity_1 != entity_2")
        )
        long_scored = add_cosine_similarity(
            listed, self.vectors, max_overlap, self.limits.short_vector
        )
        return scored.union(long_scored.select(*scored.columns))

    def listed_comparisons(self, lookups: DataFrame) -> DataFrame:
        """Return all comparisons for ``lookups`` that are not computed inline, with size_1 and size_2."""
        listed = self._fan_out(
            lookups, self._holders_to_list(lookups), "via", "via_size", "entity_2"
        )
        return listed.filter(~self._is_inline()).select(
            *COMPARISON_KEY, "size_1", "size_2"
        )

    def _holders_to_list(self, lookups: DataFrame) -> DataFrame:
        return self.as_holders()

    def indirect_overlaps(self, lookups: DataFrame) -> DataFrame:
        """Return one row per comparison and shared ``token`` other than ``via``, with value_1 and value_2."""
        return self.common_holders(self.own_tokens(lookups).filter("token != via"))

    def common_holders(self, lookup_tokens: DataFrame) -> DataFrame:
        """Join each row to every holder of both its ``via`` and its ``token``, adding entity_2, via_value, value_2."""
        # In the transposed matrix, these holders are the intersection of the vectors of ``via`` and the other token.
        transposed = self.vectors.toDF("token", "entity", "value", "token_size", "size")
        passthrough_cols = [
            name
            for name in lookup_tokens.columns
            if name not in ("token", "token_size", *SALTED_BAND_KEY)
        ]
        pairs = lookup_tokens.select(
            "via", "token", "via_size", "token_size", *passthrough_cols
        )
        common = self.shared_entries(
            pairs.toDF(*SIZED_PAIR, *[f"kept_{name}" for name in passthrough_cols]),
            transposed,
        )
        return common.selectExpr(
            *[f"kept_{name} AS {name}" for name in passthrough_cols],
            "token AS entity_2",
            "value_1 AS via_value",
            "entity_2 AS token",
            "value_2",
        )

    def first_holders(self, lookups: DataFrame, n_extra: int) -> DataFrame:
        """Return comparisons with the holders that have the smallest codes.

        Enough are returned to include ``n_extra`` holders not found by ``indirect_overlaps``, if that many exist.
        """
        lookup_tokens = self.own_tokens(lookups).filter("token != via")
        match_bounds = lookup_tokens.groupBy(*LOOKUP_KEY).agg(
            F.sum("token_size").alias("most_reached")
        )
        n_holders = F.least("via_size", F.coalesce("most_reached", F.lit(0)) + n_extra)
        holders = self.as_holders().filter(
            F.col("via_size") >= lookups.agg(F.min("via_size")).scalar()
        )
        positions = explode_range(
            lookups.join(match_bounds, LOOKUP_KEY, "left"),
            LOOKUP_KEY,
            n_holders,
            "position",
        )
        ordered = with_position(
            holders.drop("size_2", "via_size"), ["via"], ["entity_2"]
        )
        return positions.join(ordered, ["via", "position"]).select(
            *lookups.columns, "entity_2", "via_value"
        )

    def as_holders(self) -> DataFrame:
        return self.vectors.toDF("entity_2", "via", "via_value", "size_2", "via_size")

    def own_tokens(self, lookups: DataFrame) -> DataFrame:
        """Expand each lookup to one row per ``token`` of its query entity, with value_1 and token_size."""
        entries = self.vectors.toDF(
            "entity_1", "token", "value_1", "size_1", "token_size"
        )
        return self._fan_out(lookups, entries, "entity_1", "size_1", "token")


class BroadcastIndex(HolderIndex):
    """Index for small inputs: all entries are broadcast, and a short vector probes the other without a shuffle."""

    def inline_cosines(
        self,
        lookups: DataFrame,
        keep_empty: Column,
        skip_via: bool,
        overlaps: Sequence[int | None],
    ) -> DataFrame:
        effective_limits = [
            limit if limit is not None and limit < self.limits.short_vector else None
            for limit in overlaps
        ]
        pairs = self._fan_out(lookups, self.as_holders(), "via", "via_size", "entity_2")
        probes = shared_entries(
            pairs.filter(self._is_inline()), F.broadcast(self.vectors), keep_misses=True
        )
        is_shared = (
            F.isnotnull("value_1")
            & F.isnotnull("value_2")
            & (F.expr("token != via") | F.lit(not skip_via))
        )
        shared = probes.filter(is_shared | keep_empty).select(
            *COMPARISON_KEY,
            *SALTED_BAND_KEY,
            *[
                F.when(is_shared, F.col(name)).alias(name)
                for name in ("token", "value_1", "value_2")
            ],
        )
        if any(limit is not None for limit in effective_limits):
            # A comparison's unmatched probes are now identical rows, so deduplicate them before sorting.
            shared = shared.distinct().withColumn("nth", shared_token_rank())
        return aggregate_cosines(shared, effective_limits)

    def shared_entries(self, pairs: DataFrame, vectors: DataFrame) -> DataFrame:
        return shared_entries(pairs, F.broadcast(vectors))

    def in_lanes(self, comparisons: DataFrame) -> DataFrame:
        return repartition_full_width(comparisons, *LOOKUP_KEY).withColumns(
            {name: F.lit(0) for name in SALTED_BAND_KEY}
        )

    def _fan_out(
        self, lookups: DataFrame, members: DataFrame, key: str, size: str, member: str
    ) -> DataFrame:
        return self.in_lanes(lookups).join(F.broadcast(members.drop(size)), key)

    def _is_inline(self) -> Column:
        return (F.col("size_1") <= self.limits.short_vector) | (
            F.col("size_2") <= self.limits.short_vector
        )


@dataclass(frozen=True)
class PackedIndex(HolderIndex):
    """Index for inputs of any size: short vectors are packed into sorted arrays on both sides of the join.

    Lookups are partitioned into *bands*, and a vector is shuffled once per band that needs it, regardless of how many
    comparisons it has there. A band's lookups are split into *passes* (the ``turn`` column), whose tasks all read that
    one copy through Spark's exchange reuse. This keeps tasks small without writing additional shuffle data.

    Each of a vector's ``entries`` is a token's compact code (``short_via`` is the one for ``via``) followed by an index
    into its value dictionary, ``choices``. Compact codes preserve the order of the original codes.
    """

    packed: DataFrame
    n_entries: int
    short_via: Column

    def inline_cosines(
        self,
        lookups: DataFrame,
        keep_empty: Column,
        skip_via: bool,
        overlaps: Sequence[int | None],
    ) -> DataFrame:
        """Split query entities into passes and holders into salt buckets, joining each combination in one task."""
        lookups = lookups.filter(self._is_short("size_1")).select(*SIZED_LOOKUP_KEY)
        n_lookups, n_entries = lookups.agg(F.count("*"), F.sum("size_1")).first()
        weight = min(n_entries or 0, self.n_entries) + ROW_ENTRIES * n_lookups
        n_bands, n_passes = _plan_bands_and_passes(self._shares_for(weight))
        lookups = _assign_bands(lookups, "entity_1", "via", n_bands, n_passes)
        holders = self._holders_in_lanes(lookups, n_bands).withColumn(
            "asked", F.explode("tokens_2")
        )

        def score_pass(pass_lookups: DataFrame) -> DataFrame:
            salted_lookups = (
                _replicate_across_salts(pass_lookups, n_bands)
                .withColumn("asked", self.short_via)
                .hint("shuffle_hash")
            )
            query_vectors = _unpack_entries(
                _replicate_across_salts(self._askers_for(pass_lookups), n_bands), 1
            ).hint("shuffle_hash")
            pairs = holders.join(salted_lookups, ["band", "asked"]).join(
                query_vectors, ["band", "entity_1"]
            )
            overlapping = _with_shared_tokens(pairs, skip_via).filter(
                (F.col("n_shared") > 0) | keep_empty
            )
            return self._with_cosines(overlapping, overlaps).select(
                *COMPARISON_KEY, *SALTED_BAND_KEY, "n_shared", "cosines"
            )

        return union_all(
            score_pass(_filter_to_pass(lookups, turn)) for turn in range(n_passes)
        )

    def nearest(
        self,
        lookups: DataFrame,
        k: int,
        overlaps: Sequence[int | None],
        with_zeros: bool,
        listed: DataFrame | None = None,
        names: DataFrame | None = None,
    ) -> DataFrame:
        """Return holders with ``rank`` up to ``k`` for each ``max_overlap``, excluding the lookup token from the overlap.

        Lookups are partitioned into bands by token, so each is ranked in the task that computes its comparisons, and a
        holder is sent only to the bands of its own tokens, regardless of the band count. The ``listed`` comparisons,
        whose ``cosines`` are precomputed, are merged in there. Extra columns of ``lookups`` are preserved, as are those
        of ``names``, which is joined on entity_2.
        """
        weight = F.when(self._is_short("size_1"), F.col("size_1") + ROW_ENTRIES)
        totals = lookups.agg(F.count("*"), F.sum(weight), F.sum("via_size")).first()
        n_lookups, weight, n_comparisons = (total or 0 for total in totals)
        parallelism = min(2 * self._cores, math.ceil(n_comparisons / LANE_ROWS))
        n_tasks = max(
            parallelism, math.ceil((n_comparisons + 2 * n_lookups) / BAND_COMPARISONS)
        )
        min_bands = max(
            2, min(parallelism, self._cores // 2), math.ceil(weight / BAND_ENTRIES)
        )
        n_bands, n_passes = _plan_bands_and_passes(n_tasks, min_bands)
        extra_cols = [name for name in lookups.columns if name not in SIZED_LOOKUP_KEY]
        lookups, score_cols = _assign_bands(
            lookups, "via", "entity_1", n_bands, n_passes
        ), [*LOOKUP_KEY, "via_size", "via_value", "cosines"]

        inline = lookups.filter(self._is_short("size_1")).drop(*extra_cols)
        holders = self._holders_for(inline, n_bands, names)
        if listed is not None:
            listed = listed.drop(*SALTED_BAND_KEY).join(
                lookups.select(*LOOKUP_KEY, "band", "turn"), LOOKUP_KEY
            )
            listed = listed.select(
                "band", "entity_2", F.struct(*score_cols, "turn").alias("given")
            )
            holders = union_all(
                [holders, listed if names is None else listed.join(names, "entity_2")]
            )
        holders = _unpack_entries(_repartition_by_band(holders, n_bands), 2).withColumn(
            "asked", F.explode_outer("tokens_2")
        )
        query_vectors = _unpack_entries(
            _repartition_by_band(self._askers_for(inline), n_bands), 1
        )

        def rank_pass(turn: int) -> DataFrame:
            def as_build_side(rows: DataFrame) -> DataFrame:
                return _repartition_by_band(_filter_to_pass(rows, turn), n_bands).hint(
                    "shuffle_hash"
                )

            is_listed = (
                F.lit(False) if listed is None else F.col("given.turn").eqNullSafe(turn)
            )
            pairs = (
                holders.join(
                    as_build_side(inline).withColumn("asked", self.short_via),
                    ["band", "asked"],
                    "left",
                )
                .filter(F.isnotnull("entity_1") | is_listed)
                .join(query_vectors.hint("shuffle_hash"), ["band", "entity_1"], "left")
            )
            pairs = _with_shared_tokens(pairs, skip_via=True).filter(
                (F.col("n_shared") > 0) | is_listed | F.lit(with_zeros)
            )
            scored = self._with_cosines(pairs, overlaps)
            if listed is not None:
                scored = scored.withColumns(
                    {name: F.coalesce(f"given.{name}", name) for name in score_cols}
                )
            scored = scored.select(
                "band", *score_cols, *(["entity_2"] if names is None else names.columns)
            )
            top_k = _top_holders_in_bands(scored, k, overlaps, with_zeros)
            return (
                top_k.join(
                    as_build_side(
                        lookups.select("band", "turn", *LOOKUP_KEY, *extra_cols)
                    ),
                    ["band", *LOOKUP_KEY],
                )
                if extra_cols
                else top_k
            )

        return union_all(map(rank_pass, range(n_passes)))

    def reached_cosines(
        self, lookups: DataFrame, k: int, overlaps: Sequence[int | None]
    ) -> list[DataFrame] | None:
        """Return inline comparisons that share a token other than ``via``, found through the query entity's tokens.

        The result has one DataFrame per pass, partitioned by ``SALTED_BAND_KEY``. Negative cosines are clamped to 0 if
        at least ``k`` holders are guaranteed to have no overlap. Each pass reads the holders of its band's lookup
        tokens; the result is None if that would move more data than ``indirect_overlaps``.
        """
        match_bounds = self.vectors.groupBy(F.col("entity").alias("entity_1")).agg(
            F.sum("token_size").alias("reach")
        )
        lookups = (
            lookups.select(*SIZED_LOOKUP_KEY)
            .join(self._packed_as(1), "entity_1")
            .join(match_bounds, "entity_1")
        )
        max_matches = F.col("reach") - F.when(
            F.array_contains("tokens_1", self.short_via), F.col("via_size")
        ).otherwise(0)
        lookups = materialize(
            _unpack_entries(lookups, 1).withColumn("reach", max_matches)
        )
        n_lookup_tokens, n_probes = (
            total or 0 for total in lookups.agg(F.sum("size_1"), F.sum("reach")).first()
        )
        n_bands, n_passes = _plan_bands_and_passes(
            self._shares_for(n_lookup_tokens * ROW_ENTRIES)
        )
        if n_bands * n_passes * self.n_entries > ENTRIES_PER_PROBE * (
            n_probes + self.n_entries
        ):
            return None
        lookups = _assign_bands(lookups, "entity_1", "via", n_bands, n_passes)
        holders = self._holders_in_lanes(lookups, n_bands).withColumn(
            "token", F.explode("tokens_2")
        )
        lower_bound = F.when(F.col("reach") + k <= F.col("via_size"), 0.0)
        cosines = F.array(
            *[
                F.greatest(F.col("cosines")[index], lower_bound)
                for index in range(len(overlaps))
            ]
        )

        def score_pass(pass_lookups: DataFrame) -> DataFrame:
            token = F.explode("tokens_1").alias("token")
            lookup_tokens = _replicate_across_salts(pass_lookups, n_bands).select(
                "band", *LOOKUP_KEY, "via_size", "reach", token
            )
            query_vectors = pass_lookups.select(
                "band", "entity_1", "tokens_1", "values_1"
            ).distinct()
            pairs = (
                holders.join(
                    lookup_tokens.filter(F.col("token") != self.short_via).hint(
                        "shuffle_hash"
                    ),
                    ["band", "token"],
                )
                .withColumn("asked", self.short_via)
                .filter("array_contains(tokens_2, asked)")
                .join(
                    _replicate_across_salts(query_vectors, n_bands).hint(
                        "shuffle_hash"
                    ),
                    ["band", "entity_1"],
                )
            )
            # The join matches a pair once per shared token, so deduplicate by keeping only the first one.
            scored = self._with_cosines(
                _with_shared_tokens(pairs, skip_via=True).filter(
                    "token = get(shared, 0)"
                ),
                overlaps,
            )
            return scored.select(
                *COMPARISON_KEY, *SALTED_BAND_KEY, "n_shared", cosines.alias("cosines")
            )

        return [score_pass(_filter_to_pass(lookups, turn)) for turn in range(n_passes)]

    def long_overlaps(self, lookups: DataFrame) -> DataFrame:
        """Return the ``indirect_overlaps`` that involve a long vector, which ``reached_cosines`` omits."""
        long_holder_index = replace(
            self, vectors=self.vectors.filter(~self._is_short("size"))
        )
        lookup_tokens = self.own_tokens(
            lookups.filter(self._is_short("size_1"))
        ).filter("token != via")
        long_query_overlaps = self.indirect_overlaps(
            lookups.filter(~self._is_short("size_1"))
        )
        return long_query_overlaps.unionByName(
            long_holder_index.common_holders(lookup_tokens)
        )

    def indirect_overlaps(self, lookups: DataFrame) -> DataFrame:
        lookup_tokens = materialize(self.own_tokens(lookups).filter("token != via"))
        tokens = lookup_tokens.select(F.explode(F.array("via", "token")))
        return replace(
            self, vectors=prefilter_by_keys(self.vectors, "token", tokens)
        ).common_holders(lookup_tokens)

    def own_tokens(self, lookups: DataFrame) -> DataFrame:
        query_index = replace(
            self,
            vectors=prefilter_by_keys(
                self.vectors, "entity", lookups.select("entity_1")
            ),
        )
        return HolderIndex.own_tokens(query_index, lookups)

    def _holders_to_list(self, lookups: DataFrame) -> DataFrame:
        holders = self.as_holders()
        is_short = self._is_short("size_2")
        long_query_vias = lookups.filter(~self._is_short("size_1")).select("via")
        return holders.filter(~is_short).union(
            prefilter_by_keys(holders.filter(is_short), "via", long_query_vias)
        )

    def _shares_for(self, weight: int) -> int:
        """Return the number of lookup shards needed to use all cores after salting and fit each hash table in memory."""
        return max(
            2,
            math.ceil(self._cores / HOLDER_SALT_BUCKETS),
            math.ceil(weight / BAND_ENTRIES),
        )

    def _holders_in_lanes(self, lookups: DataFrame, n_bands: int) -> DataFrame:
        salt = F.pmod(F.hash("entity_2"), F.lit(HOLDER_SALT_BUCKETS))
        return _unpack_entries(
            _repartition_by_salt(self._holders_for(lookups, n_bands), n_bands, salt), 2
        )

    def _holders_for(
        self, lookups: DataFrame, n_bands: int, names: DataFrame | None = None
    ) -> DataFrame:
        """Replicate each short holder vector to at least every ``band`` that looks up one of its tokens."""
        min_via_size, max_via_size, n_comparisons = lookups.agg(
            F.min("via_size"), F.max("via_size"), F.sum("via_size")
        ).first()
        holders = (
            self._packed_as(2)
            if names is None
            else self._packed_as(2).join(names, "entity_2")
        )
        if n_bands <= FEW_BANDS and (n_comparisons or 0) >= self.n_entries:
            return holders.select(
                F.explode(F.lit(list(range(n_bands)))).alias("band"), *holders.columns
            )
        # Collect the bands that need a holder in a bitmask of 64-bit words.
        token_masks = lookups.groupBy("via", F.expr("band div 64").alias("word")).agg(
            F.bit_or(F.expr("shiftleft(1L, int(band % 64))")).alias("bits")
        )
        # The size filter keeps hot tokens that are never looked up out of the join.
        is_candidate = self._is_short("size_2") & F.col("via_size").between(
            min_via_size or 0, max_via_size or 0
        )
        masks_by_holder = (
            self.as_holders()
            .filter(is_candidate)
            .join(token_masks, "via")
            .groupBy("entity_2", "word")
        )
        return (
            holders.join(
                masks_by_holder.agg(F.bit_or("bits").alias("bits")), "entity_2"
            )
            .withColumn(
                "bit", F.explode(F.sequence(F.lit(0), F.lit(min(n_bands, 64) - 1)))
            )
            .filter("bit_get(bits, bit) = 1")
            .select(F.expr("word * 64 + bit").alias("band"), *holders.columns)
        )

    def _askers_for(self, lookups: DataFrame) -> DataFrame:
        return self._packed_as(1).join(
            lookups.select("entity_1", "band").distinct(), "entity_1"
        )

    def _with_cosines(
        self, pairs: DataFrame, overlaps: Sequence[int | None]
    ) -> DataFrame:
        """Add ``via_value`` and ``cosines`` to rows with both vectors, the ``asked`` token and the ``shared`` tokens."""

        def compute_cosine(limit: int | None) -> Column:
            terms = (
                "terms"
                if limit is None or limit >= self.limits.short_vector
                else f"slice(terms, 1, {limit})"
            )
            sums = [
                f"aggregate({terms}, 0D, (total, t) -> total + t.{a} * t.{b})"
                for a, b in ("xy", "xx", "yy")
            ]
            return cosine_from_sums(*map(F.expr, sums))

        def value_sql(end: int, token: str = "token") -> str:
            return (
                f"element_at(values_{end}, int(array_position(tokens_{end}, {token})))"
            )

        return (
            pairs.withColumn(
                "terms",
                F.expr(
                    f"transform(shared, token -> struct({value_sql(1)} AS x, {value_sql(2)} AS y))"
                ),
            )
            .withColumn("via_value", F.expr(value_sql(2, "asked")))
            .withColumn(
                "cosines", F.explode(F.array(F.array(*map(compute_cosine, overlaps))))
            )
        )

    @property
    def _cores(self) -> int:
        return self.packed.sparkSession.sparkContext.defaultParallelism

    def _is_short(self, size: str) -> Column:
        return F.col(size) <= self.limits.short_vector

    def _packed_as(self, end: int) -> DataFrame:
        return self.packed.toDF(*[f"{name}_{end}" for name in self.packed.columns])

    def shared_entries(self, pairs: DataFrame, vectors: DataFrame) -> DataFrame:
        return shared_entries(pairs, vectors, one_longer_than=self.limits.short_vector)

    def in_lanes(self, comparisons: DataFrame) -> DataFrame:
        salt_cols = {
            "band": F.lit(0),
            "lane": assign_slice("entity_2", "via_size", LANE_ROWS),
        }
        return repartition_full_width(
            comparisons.withColumns(salt_cols), *LOOKUP_KEY, "lane"
        )

    def _fan_out(
        self, lookups: DataFrame, members: DataFrame, key: str, size: str, member: str
    ) -> DataFrame:
        return tiled_join(
            lookups,
            members,
            key,
            size,
            member,
            row="entity_1" if key == "via" else "via",
        )

    def _is_inline(self) -> Column:
        return self._is_short("size_1") & self._is_short("size_2")


def _plan_bands_and_passes(n_shards: int, min_bands: int = 1) -> tuple[int, int]:
    """Return the band count and passes per band that give at least ``n_shards`` shards with the least replication."""
    n_bands = max(min_bands, math.ceil(n_shards / MOST_TURNS))
    return n_bands, max(1, math.ceil(n_shards / n_bands))


def _assign_bands(
    lookups: DataFrame, key: str, secondary_key: str, n_bands: int, n_passes: int
) -> DataFrame:
    """Add ``band`` and ``turn``, co-locating lookups with the same ``key`` unless there are too many for one task."""
    n_shards = n_bands * n_passes
    shard = (F.pmod(F.xxhash64(key), F.lit(n_shards)) + F.col("band")) % n_shards
    return with_bands(lookups, key, secondary_key)[0].withColumns(
        {"band": shard % n_bands, "turn": F.floor(shard / n_bands)}
    )


def _filter_to_pass(lookups: DataFrame, turn: int) -> DataFrame:
    return lookups.filter(F.col("turn") == turn).drop("turn")


def _repartition_by_band(
    rows: DataFrame, n_partitions: int, partition_expr: str = "band"
) -> DataFrame:
    return rows.withColumn("band", F.expr(f"int({partition_expr})")).repartitionById(
        n_partitions, "band"
    )


def _repartition_by_salt(rows: DataFrame, n_bands: int, lane: Column) -> DataFrame:
    """Repartition by band and the salt ``lane``. Afterwards, ``band`` numbers the salt buckets across all bands."""
    return _repartition_by_band(
        rows.withColumn("lane", lane),
        n_bands * HOLDER_SALT_BUCKETS,
        f"band * {HOLDER_SALT_BUCKETS} + lane",
    )


def _replicate_across_salts(rows: DataFrame, n_bands: int) -> DataFrame:
    return _repartition_by_salt(
        rows, n_bands, F.explode(F.lit(list(range(HOLDER_SALT_BUCKETS))))
    ).drop("lane")


def _unpack_entries(rows: DataFrame, end: int) -> DataFrame:
    """Decode the packed entries and value dictionary of one side of a pair into token and value arrays."""
    entries = f"entries_{end}"
    dictionary = f"choices_{end}"
    value_index = f"int(entry % {1 << SELECTION_BITS})"
    tokens = f"transform({entries}, entry -> shiftright(entry, {SELECTION_BITS}))"
    values = f"transform({entries}, (entry, at) -> {dictionary}[IF({value_index} = 0, at, {value_index} - 1)])"
    return rows.selectExpr(
        "*", f"stack(1, {tokens}, {values}) AS (tokens_{end}, values_{end})"
    ).drop(entries, dictionary)


def _with_shared_tokens(pairs: DataFrame, skip_via: bool) -> DataFrame:
    shared = F.array_intersect("tokens_1", "tokens_2")
    if skip_via:
        shared = F.array_remove(shared, F.col("asked"))
    # A single-row generator blocks predicate pushdown, so later filters don't recompute the column.
    return pairs.withColumn("shared", F.explode(F.array(shared))).withColumn(
        "n_shared", F.size("shared").cast("long")
    )


def _top_holders_in_bands(
    scored: DataFrame, k: int, overlaps: Sequence[int | None], with_zeros: bool
) -> DataFrame:
    """Rank holders like ``select_top_holders`` for each ``max_overlap`` (0 means no limit).

    All comparisons of a lookup must be in one ``band``. Limits that don't truncate the overlap give the same cosine,
    so it is sorted once, with a flag for each limit it applies to.
    """
    limit_flags = {
        f"counts_{index}": F.expr(f"cosines[{index}] = similarity")
        for index in range(len(overlaps))
    }
    rows = scored.withColumn(
        "similarity", F.explode(F.array_distinct("cosines"))
    ).withColumns(limit_flags)
    lookup_window = Window.partitionBy("via", "entity_1", "band").orderBy(
        score_desc("similarity"), "entity_2"
    )

    def rank_for_limit(index: int) -> Column:
        applies = F.col(f"counts_{index}")
        rank = F.count_if(applies).over(
            lookup_window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
        )
        n_unscored = F.col("via_size") - F.count_if(applies).over(
            lookup_window.rowsBetween(*_WHOLE_GROUP)
        )
        rank = F.when(
            applies, rank + F.when(F.col("similarity") < 0, n_unscored).otherwise(0)
        )
        return F.struct(
            F.lit(overlaps[index] or 0).alias("max_overlap"), rank.alias("rank")
        )

    return (
        rows.filter((F.col("similarity") != 0) | F.lit(with_zeros))
        .withColumn("ranks", F.array(*map(rank_for_limit, range(len(overlaps)))))
        .select(*scored.drop("cosines").columns, "similarity", F.inline("ranks"))
        .filter(F.col("rank") <= k)
        .withColumn("rank", F.col("rank").cast("int"))
    )


def cosine_within_overlap(max_overlap: float | None, nth: str = "nth") -> Column:
    """Aggregate the cosine of value_1 and value_2 over the rows whose ``nth`` is at most ``max_overlap``."""
    within_limit = F.lit(True) if max_overlap is None else F.col(nth) <= max_overlap
    return cosine_similarity(
        F.when(within_limit, F.col("value_1")), F.when(within_limit, F.col("value_2"))
    )


def aggregate_cosines(shared: DataFrame, overlaps: Sequence[int | None]) -> DataFrame:
    """Aggregate shared tokens to one row per comparison, with ``n_shared`` and ``cosines`` per limit in ``overlaps``."""
    return shared.groupBy(*COMPARISON_KEY, *SALTED_BAND_KEY).agg(
        F.count(F.col("value_1") * F.col("value_2")).alias("n_shared"),
        F.array(*map(cosine_within_overlap, overlaps)).alias("cosines"),
    )


def shared_token_rank(among: Column | None = None) -> Column:
    """Return the rank of a row's ``token`` within its comparison, for rows partitioned by ``in_lanes``.

    If the condition ``among`` is given, only matching rows are ranked, and the others get null.
    """
    comparison_window = Window.partitionBy(
        "entity_2", *LOOKUP_KEY, "via_size", *SALTED_BAND_KEY
    ).orderBy(F.asc_nulls_last("token"))
    if among is None:
        return F.row_number().over(comparison_window)
    return F.when(
        among,
        F.count_if(among).over(
            comparison_window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
        ),
    )


def top_k_per_salt(
    scored: DataFrame, k: int, group_cols: Sequence[str] = ()
) -> DataFrame:
    """Return the ``k`` most similar holders per lookup, salt bucket and ``group_cols``."""
    salt_window = Window.partitionBy(
        *LOOKUP_KEY, "via_size", *SALTED_BAND_KEY, *group_cols
    ).orderBy(score_desc("similarity"), "entity_2")
    rank_cols = {
        "lane_rank": F.row_number().over(salt_window),
        "n_in_lane": F.count("*").over(salt_window.rowsBetween(*_WHOLE_GROUP)),
    }
    return scored.withColumns(rank_cols).filter(F.col("lane_rank") <= k)


def select_top_holders(
    partial_top_k: DataFrame, k: int, group_cols: Sequence[str] = ()
) -> DataFrame:
    """Keep the rows whose ``rank`` among all candidates of their lookup is at most ``k``, breaking ties by smaller code.

    Candidates with similarity 0 may be left unscored as long as ``n_candidates`` counts them: they still rank
    ahead of the negative ones. Where ``n_candidates`` is null, all candidates are assumed to have been scored.
    """
    lookup_window = Window.partitionBy(*LOOKUP_KEY, *group_cols).orderBy(
        score_desc("similarity"), "entity_2"
    )
    n_scored = F.sum(F.when(F.col("lane_rank") == 1, F.col("n_in_lane"))).over(
        lookup_window.rowsBetween(*_WHOLE_GROUP)
    )
    return (
        partial_top_k.withColumns(
            {"rank": F.row_number().over(lookup_window), "n_scored": n_scored}
        )
        .withColumn("n_candidates", F.coalesce("n_candidates", "n_scored"))
        .withColumn(
            "rank", F.expr("rank + IF(similarity < 0, n_candidates - n_scored, 0)")
        )
        .filter(F.col("rank") <= k)
        .withColumn("rank", F.col("rank").cast("int"))
    )
