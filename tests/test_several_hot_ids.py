"""With multiple hot keys, processed rows must scale roughly linearly with input size and results must stay exact."""

import random
import uuid
from contextvars import ContextVar
from statistics import fmean

import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrame

from starweave import workspace
from starweave.jobs.prediction import run_user_based
from starweave.models.item_based import ItemBasedModel
from starweave.operators.holders import IndexLimits
from starweave.operators.matrix import RatingMatrix
from starweave.sources.exports import write_ratings
from tests import brute_force
from tests.support import assert_same_rows, create_dataframe

PAIRS_SCHEMA = "user_id string, business_id string"
LIMITS = IndexLimits(broadcast_entries=0, cheap_visits=0, cheap_crowds=0)
SIZES = (4000, 8000)
N_CHECKED = 20

row_counts: ContextVar[list[int]] = ContextVar("row_counts")


def make_three_hot_groups(size: int) -> list[tuple]:
    """Generate (member, group, stars) rows with each member in two or three hot groups and one small group.

    Most ratings are zero or negative.
    """
    rng = random.Random(5)
    return [
        (f"m{member}", group, rng.choice([-1.0, 0.0, 4.0]))
        for member in range(size)
        for group in [
            *rng.sample(["hot0", "hot1", "hot2"], rng.randint(2, 3)),
            f"small{member // 2}",
        ]
    ]


def make_many_hot_groups(
    size: int, n_hot: int = 8, hot_fraction: float = 0.7
) -> list[tuple]:
    """Generate ratings where each hot group contains about ``hot_fraction`` of the members.

    Each member is also in up to six small groups. Duplicate profiles are rare.
    """
    rng = random.Random(6)
    return [
        (f"m{member}", group, float(rng.randint(1, 5)))
        for member in range(size)
        for group in [
            *(f"hot{i}" for i in range(n_hot) if rng.random() < hot_fraction),
            *(f"small{i}" for i in rng.sample(range(size), rng.randint(1, 6))),
        ]
    ]


def transpose_ratings(rows: list[tuple]) -> list[tuple]:
    return [(group, member, stars) for member, group, stars in rows]


def expected_user_based_predictions(
    rows: list[tuple], pairs: list[tuple]
) -> list[tuple]:
    means = {
        user: fmean(vector.values())
        for user, vector in brute_force.vectors(rows).items()
    }
    return brute_force.predictions(
        brute_force.find_user_neighbors(rows, pairs, 14, 14), pairs, means
    )


def run_job_from_files(spark, size: int) -> tuple[DataFrame, list[tuple]]:
    rows = make_many_hot_groups(size)
    pairs = [(f"m{member}", "hot0") for member in range(size)]
    train_path, test_path, output_path = (
        workspace.create_scratch_path(spark) for _ in range(3)
    )
    write_ratings(create_dataframe(spark, rows), train_path)
    write_ratings(create_dataframe(spark, [(*pair, 3.0) for pair in pairs]), test_path)
    expected = [
        row[:3] for row in expected_user_based_predictions(rows, pairs[:N_CHECKED])
    ]
    return (
        run_user_based(spark, train_path, test_path, output_path).predictions,
        expected,
    )


def predict_for_hot_user(
    make_groups, spark, size: int
) -> tuple[DataFrame, list[tuple]]:
    """Return a hot user's predictions and a sample of expected rows. Most requested pairs are already rated."""
    rows = transpose_ratings(make_groups(size))
    pairs = [("hot0", f"m{member}") for member in range(size)]
    model = ItemBasedModel(
        RatingMatrix.index(create_dataframe(spark, rows)), limits=LIMITS
    )
    sample_pairs = pairs[:N_CHECKED]
    expected = brute_force.predictions(
        brute_force.find_item_neighbors(rows, sample_pairs, 4000, 4000), sample_pairs
    )
    return model.predict(create_dataframe(spark, pairs, PAIRS_SCHEMA)), expected


def count_plan_output_rows(node) -> int:
    """Sum ``numOutputRows`` over all nodes of an executed physical plan."""
    name = node.nodeName()
    if name == "AdaptiveSparkPlan":
        return count_plan_output_rows(node.executedPlan())
    if name.endswith("QueryStage"):
        return count_plan_output_rows(node.plan())
    metric = node.metrics().get("numOutputRows")
    children = node.children()
    node_rows = metric.get().value() if metric.isDefined() else 0
    return node_rows + sum(
        count_plan_output_rows(children.apply(index))
        for index in range(children.size())
    )


def collect_and_record_row_count(df: DataFrame):
    table = df.toArrow()
    row_counts.get([]).append(
        count_plan_output_rows(df._jdf.queryExecution().executedPlan())
    )
    return table


@pytest.mark.parametrize("block_size", [None, 1100])
def test_predictions_are_exact_at_4000_candidate_boundary(spark, block_size):
    rng = random.Random(8)
    rating_counts = {f"rated{count}": count for count in range(3999, 4003)}
    rows = transpose_ratings(make_many_hot_groups(4100, n_hot=4))
    rows += [
        (user, f"m{member}", float(rng.randint(1, 5)))
        for user, n in rating_counts.items()
        for member in range(n)
    ]
    pairs = [
        (user, f"m{member}") for user in rating_counts for member in (1, 2, 4050, 4051)
    ]
    limits = IndexLimits(cheap_visits=0, cheap_crowds=0, block_size=block_size)
    model = ItemBasedModel(
        RatingMatrix.index(create_dataframe(spark, rows)), limits=limits
    )
    predictions = model.predict(create_dataframe(spark, pairs, PAIRS_SCHEMA))
    assert_same_rows(
        predictions,
        brute_force.predictions(
            brute_force.find_item_neighbors(rows, pairs, 4000, 4000), pairs
        ),
    )
