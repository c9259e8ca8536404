"""User-user and business-business similarities."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starweave.jobs.similar_pairs import run_pairs_audit
from starweave.jobs.similarity_tables import CosineTable
from starweave.models import recommend, user_based
from starweave.operators import cosine, jaccard
from starweave.operators.matrix import RatingMatrix
from starweave.operators.minhash import minhash_pairs
from starweave.operators.ratings import BUSINESS, USER
from starweave.plans.inputs import (
    load_supplied_pairs,
    load_training_matrix,
    load_training_rows,
)
from starweave.workspace import create_output_path


def user_similarity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the mean-centred cosine similarity of user pairs with at least three co-rated businesses."""
    matrix = load_training_matrix(spark, data_dir)
    return _user_cosine_pairs(matrix, matrix.names(USER)).toDF(
        "user_id_1", "user_id_2", "n_shared", "similarity"
    )


def similar_users_top_k(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each user's 14 nearest neighbours by cosine similarity, as a neighbour graph for serving."""
    matrix = load_training_matrix(spark, data_dir)
    neighbors = cosine.nearest_neighbors(
        _user_cosine_pairs(matrix), user_based.NEIGHBORS
    )
    rows = neighbors.select("entity", "neighbor", "rank", "n_shared", "similarity")
    return matrix.decode(rows, USER, entity="user_id", neighbor="neighbor_id")


def business_similarity(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write and return the cosine similarity of businesses with a common rater, one row per unordered pair."""
    table = CosineTable(
        spark, output or create_output_path(spark, "business_similarity")
    )
    table.build(load_training_matrix(spark, data_dir))
    return table.read()


def business_similarity_centered(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute cosine similarity, centred on each business's mean, for pairs with at least three common raters."""
    matrix = load_training_matrix(spark, data_dir)
    return matrix.decode_pairs(
        cosine.cosine_pairs(
            matrix.vectors(BUSINESS, centered_on=BUSINESS), min_shared=3
        ),
        BUSINESS,
    )


def related_businesses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each business's 10 nearest neighbours by Jaccard similarity of their rater sets."""
    matrix = load_training_matrix(spark, data_dir)
    neighbors = jaccard.jaccard_neighbors(matrix.vectors(BUSINESS), k=10)
    return matrix.decode(
        neighbors, BUSINESS, entity="business_id", neighbor="neighbor_id"
    )


def lookalike_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find possible duplicate accounts and rating rings: users with 5+ ratings and Jaccard similarity >= 0.5."""
    matrix = load_training_matrix(spark, data_dir)
    pairs = jaccard.jaccard_pairs(
        matrix.vectors(USER).filter(F.col("size") >= 5), threshold=0.5
    )
    return matrix.decode_pairs(pairs.drop("n_either"), USER)


def jaccard_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find all business pairs whose rater sets have an exact Jaccard similarity >= 0.5."""
    matrix = load_training_matrix(spark, data_dir)
    return matrix.decode_pairs(
        jaccard.jaccard_pairs(matrix.vectors(BUSINESS), threshold=0.5), BUSINESS
    )


def jaccard_threshold_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the similar pairs and businesses retained at each Jaccard threshold from 20% to 100%."""
    sweep = jaccard.threshold_sweep(
        load_training_matrix(spark, data_dir).vectors(BUSINESS), range(20, 101, 10)
    )
    return sweep.withColumnRenamed("n_entities", "n_businesses")


def similar_pairs_audit(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Reconcile the supplied similar pairs with the ratings, labelling each pair confirmed, wrong or missed."""
    output = output or create_output_path(spark, "pairs_audit")
    return run_pairs_audit(
        load_supplied_pairs(spark, data_dir),
        load_training_rows(spark, data_dir),
        output,
    )


def similar_business_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find connected components of businesses linked by Jaccard similarity >= 0.5, such as duplicate listings."""
    matrix = load_training_matrix(spark, data_dir)
    groups = jaccard.similar_groups(matrix.vectors(BUSINESS), threshold=0.5)
    return matrix.decode(groups, BUSINESS, entity="business_id", group="group_id")


def jaccard_pairs_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find business pairs with Jaccard similarity >= 0.5 using MinHash signatures; a few pairs may be missed."""
    return minhash_pairs(load_training_rows(spark, data_dir), threshold=0.5)


def cosine_pairs_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find business pairs with full-vector cosine similarity >= 0.5, generating candidates from low-frequency raters."""
    matrix = load_training_matrix(spark, data_dir)
    return matrix.decode_pairs(
        cosine.whole_vector_cosine_pairs(matrix.vectors(BUSINESS), threshold=0.5),
        BUSINESS,
    )


def _user_cosine_pairs(
    matrix: RatingMatrix, id_lookup: DataFrame | None = None
) -> DataFrame:
    centered_vectors = matrix.vectors(USER, centered_on=USER)
    return cosine.cosine_pairs(
        centered_vectors, recommend.MIN_SHARED, user_based.MAX_OVERLAP, id_lookup
    )
