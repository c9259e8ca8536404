"""Predictions, explanations and recommendation lists from the neighbourhood models and the simple baselines."""

from pyspark.sql import DataFrame, SparkSession

from starweave.models import baseline, recommend
from starweave.models.item_based import ItemBasedModel, predict_from_similarities
from starweave.models.user_based import UserBasedModel
from starweave.operators.pair_lists import merge_listed_pairs, symmetrize
from starweave.plans.inputs import (
    load_test_rows,
    load_supplied_pairs,
    load_training_matrix,
    load_training_rows,
)
from starweave.sources.tables import overwrite_table
from starweave.workspace import create_output_path


def user_neighbors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 14 nearest neighbours used for each user-based prediction."""
    return UserBasedModel(load_training_matrix(spark, data_dir)).neighbors(
        load_test_rows(spark, data_dir)
    )


def user_based_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each test pair as the user's mean plus the weighted deviations of the 14 most similar raters."""
    return UserBasedModel(load_training_matrix(spark, data_dir)).predict(
        load_test_rows(spark, data_dir)
    )


def item_neighbors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the user's own ratings used for each item-based prediction, with their similarity weights."""
    return ItemBasedModel(load_training_matrix(spark, data_dir)).neighbors(
        load_test_rows(spark, data_dir)
    )


def item_based_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each test pair as the similarity-weighted mean of the user's own ratings."""
    return ItemBasedModel(load_training_matrix(spark, data_dir)).predict(
        load_test_rows(spark, data_dir)
    )


def item_based_from_stored_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each test pair from the supplied, precomputed similarities."""
    similarities = symmetrize(merge_listed_pairs(load_supplied_pairs(spark, data_dir)))
    return predict_from_similarities(
        load_training_rows(spark, data_dir),
        load_test_rows(spark, data_dir),
        similarities,
    )


def cold_start_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each test pair with the item-based model, falling back to the user, business or global mean."""
    return ItemBasedModel(
        load_training_matrix(spark, data_dir)
    ).predict_with_mean_fallbacks(load_test_rows(spark, data_dir))


def bias_baseline_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each test pair as the global mean plus the user bias and the business bias."""
    return baseline.predict_bias_baseline(
        load_training_matrix(spark, data_dir), load_test_rows(spark, data_dir)
    )


def item_based_recommendations(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write and return each user's top 10 unrated businesses, ranked by item-based predicted rating."""
    recommendations = recommend.recommend_item_based(
        load_training_matrix(spark, data_dir)
    )
    return overwrite_table(
        recommendations, output or create_output_path(spark, "item_based_lists")
    )


def user_based_recommendations(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write and return each user's top 10 unrated businesses, ranked by user-based predicted rating."""
    recommendations = recommend.recommend_user_based(
        load_training_matrix(spark, data_dir)
    )
    return overwrite_table(
        recommendations, output or create_output_path(spark, "user_based_lists")
    )


def popular_recommendations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 10 most-rated businesses that each user hasn't rated, including for cold-start users."""
    return recommend.recommend_popular(
        load_training_matrix(spark, data_dir), load_test_rows(spark, data_dir)
    )
