"""Graph operators on the rating matrix: connected components and the k-core."""

from itertools import count

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starweave.operators.matrix import RatingMatrix
from starweave.operators.overlap import symmetrize_pairs
from starweave.operators.ratings import BUSINESS, USER
from starweave.operators.skew import salted_join
from starweave.workspace import IterationCheckpoint, materialize, scratch_scope

# k-core peeling usually converges within this many passes. Otherwise, removals are cascading along long chains.
PASSES_BEFORE_SHORTCUT = 8


def connected_components(edges: DataFrame) -> DataFrame:
    """Return (node, component) for a two-column edge list. Each component is labelled by one of its nodes.

    Uses randomized contraction (after Bögeholz et al., ICDE 2020): each pass merges every node into the node
    with the smallest reseeded hash within two hops. This removes a constant fraction of the nodes in expectation
    for any topology, so even a long chain needs only O(log n) passes over a shrinking graph. A star needs one.
    """
    checkpoint = IterationCheckpoint()
    with scratch_scope():
        return checkpoint.replace(_contract_edges(edges.toDF("a", "b")))


def _contract_edges(edges: DataFrame) -> DataFrame:
    mappings = []
    hop_checkpoint = IterationCheckpoint()
    edges_checkpoint = IterationCheckpoint()
    for seed in count():
        neighbors = edges.select(
            F.stack(F.lit(4), "a", "b", "b", "a", "a", "a", "b", "b").alias(
                "node", "near"
            )
        )
        representative = F.min_by(
            "component", F.xxhash64(F.lit(seed), "component")
        ).alias("component")
        one_hop = hop_checkpoint.replace(
            neighbors.toDF("near", "component").groupBy("near").agg(representative)
        )
        mapping = materialize(
            neighbors.join(one_hop, "near").groupBy("node").agg(representative)
        )
        mappings.append(mapping)
        contracted = (
            edges.join(mapping.toDF("a", "x"), "a")
            .join(mapping.toDF("b", "y"), "b")
            .filter("x != y")
        )
        edges = edges_checkpoint.replace(
            contracted.selectExpr("least(x, y) AS a", "greatest(x, y) AS b").distinct()
        )
        if edges.isEmpty():
            break
    labels = mappings.pop()
    for mapping in reversed(mappings):
        labels = mapping.join(
            labels.toDF("component", "final"), "component", "left"
        ).select("node", F.coalesce("final", "component").alias("component"))
    return labels


def summarize_rating_components(matrix: RatingMatrix) -> DataFrame:
    """Return (island_id, n_users, n_businesses, n_ratings) per component, keyed by its smallest business id."""
    # Users only link businesses, so contract each user into the highest-degree business they rated.
    hubs = matrix.entries.groupBy("user", "user_degree").agg(
        F.max(F.struct("business_degree", "business"))["business"].alias("hub")
    )
    edges = materialize(
        salted_join(hubs, matrix.entries, ["user"], "user_degree", "business")
        .groupBy("hub", "business")
        .agg(F.count("*").alias("n_ratings"))
    )
    hub_users = F.when(F.col("hub") == F.col("business"), F.col("n_ratings")).otherwise(
        0
    )
    businesses = edges.groupBy("business").agg(
        F.sum(hub_users).alias("n_users"), F.sum("n_ratings").alias("n_ratings")
    )
    components = connected_components(edges.select("hub", "business")).toDF(
        "business", "component"
    )
    component_stats = (
        businesses.join(components, "business")
        .groupBy("component")
        .agg(
            F.min("business").alias("island"),
            F.sum("n_users").alias("n_users"),
            F.count("*").alias("n_businesses"),
            F.sum("n_ratings").alias("n_ratings"),
        )
    )
    return matrix.decode(
        component_stats.drop("component"), BUSINESS, island="island_id"
    )


def extract_k_core(matrix: RatingMatrix, min_degree: int = 5) -> DataFrame:
    """Extract the largest set of ratings in which every user and business has at least ``min_degree`` ratings.

    Returns (user_id, business_id, stars, user_degree, business_degree), with degrees counted within the core.
    """
    core = matrix.entries.filter(
        F.least("user_degree", "business_degree") >= min_degree
    ).select(USER, BUSINESS, "stars")
    core_checkpoint = IterationCheckpoint()
    degrees_checkpoint = IterationCheckpoint()
    for iteration in count(1):
        edges = symmetrize_pairs(core, [USER, BUSINESS], "node", "other")
        degrees = degrees_checkpoint.replace(
            edges.groupBy("node").agg(F.count("*").alias("degree"))
        )
        to_remove = degrees.filter(F.col("degree") < min_degree).select("node")
        if to_remove.isEmpty():
            break
        with scratch_scope():
            if iteration % PASSES_BEFORE_SHORTCUT == 0:
                to_remove = _cascade_removals(
                    to_remove,
                    core,
                    degrees.filter(F.col("degree") <= min_degree).select("node"),
                )
            core = core_checkpoint.replace(
                _filter_by_nodes(core, to_remove, "left_anti")
            )
    with_degrees = core.join(degrees.toDF(BUSINESS, "business_degree"), BUSINESS).join(
        degrees.toDF(USER, "user_degree"), USER
    )
    rows = with_degrees.select(
        USER, BUSINESS, "stars", "user_degree", "business_degree"
    )
    return matrix.decode(
        matrix.decode(rows, USER, user="user_id"), BUSINESS, business="business_id"
    )


def _cascade_removals(
    to_remove: DataFrame, core: DataFrame, low_degree_nodes: DataFrame
) -> DataFrame:
    """Extend ``to_remove`` with every node reachable from it through nodes at or below the minimum degree."""
    components = connected_components(
        materialize(
            _filter_by_nodes(core, low_degree_nodes, "left_semi").select(USER, BUSINESS)
        )
    )
    affected_components = materialize(
        components.join(to_remove, "node", "left_semi").select("component").distinct()
    )
    return to_remove.union(
        components.join(affected_components, "component", "left_semi").select("node")
    )


def _filter_by_nodes(ratings: DataFrame, nodes: DataFrame, how: str) -> DataFrame:
    """Semi-join or anti-join the ratings against ``nodes`` on both the user and the business."""
    return ratings.join(nodes.toDF(USER), USER, how).join(
        nodes.toDF(BUSINESS), BUSINESS, how
    )
