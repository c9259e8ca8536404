"""Tests for averaging duplicate ratings while keeping the result partitioned by business."""

from pyspark.sql import functions as F

from starweave.operators import ratings
from starweave.operators.matrix import RatingMatrix
from starweave.operators.ratings import average_by_business, average_duplicates
from starweave.plans.inputs import load_training_matrix
from tests.datasets import make_dense_ratings
from tests.support import (
    assert_same_rows,
    create_dataframe,
    collect_sorted_rows,
    sum_shuffle_metric,
    write_data_dir,
)


def test_only_hot_businesses_are_split_across_partitions(spark, monkeypatch):
    monkeypatch.setattr(ratings, "SPOT_ONE_IN", 2)
    monkeypatch.setattr(ratings, "LANE_ROWS", 100)
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.enabled", "false")
    rows = make_dense_ratings(20, 20, 10) + [(f"u{i}", "hot", 4.0) for i in range(1000)]
    rows = create_dataframe(
        session,
        [
            *rows,
            ("u0", "hot", 1.0),
            (None, "hot", 1.0),
            ("u1", None, 2.0),
            ("u2", "hot", None),
        ],
    )
    averaged = average_by_business(rows)
    assert_same_rows(averaged, average_duplicates(rows))
    partition_counts = (
        averaged.select("business_id", F.spark_partition_id())
        .distinct()
        .groupBy("business_id")
        .count()
    )
    assert collect_sorted_rows(
        partition_counts.filter("count > 1").select("business_id")
    ) == [("hot",)]


def test_id_encoding_shuffles_averaged_ratings_only_once(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(ratings, "SPOT_ONE_IN", 2)
    monkeypatch.setattr(ratings, "LANE_ROWS", 100)
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    rows = make_dense_ratings(300, 200, 40) + [
        (f"u{i % 300}", "hot", 1.0 + i % 7) for i in range(310)
    ]
    data_dir = write_data_dir(tmp_path / "data", train_ratings=rows)
    assert sum_shuffle_metric(
        lambda: load_training_matrix(session, data_dir).entries, tmp_path
    ) < 1.5 * len(rows)
    assert_same_rows(
        *(
            matrix.decode(
                matrix.decode(matrix.entries, "user", user="user_id"),
                "business",
                business="business_id",
            )
            for matrix in (
                load_training_matrix(session, data_dir),
                RatingMatrix.build(create_dataframe(session, rows)),
            )
        )
    )
